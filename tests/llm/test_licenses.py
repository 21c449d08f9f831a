import random

import pyarrow as pa

from tally.llm.licenses import TEMPLATES, _matches, find_licenses

GPL_3 = dict(TEMPLATES)["GPL-3.0-or-later"]


def test_notices_are_found_anywhere(spark):
    random.seed(3)
    noise = lambda n: " ".join(f"w{random.randrange(10**5)}" for _ in range(n))
    rows = [(k, f"{noise(k * 7)}\n{text.upper()}\n{noise(50 - k)}") for k, (_, text) in enumerate(TEMPLATES)]
    cut = GPL_3.split()
    rows += [(50, " ".join(cut[4:])), (51, " ".join(cut[:20])), (52, None), (53, ""), (54, noise(3000)), (55, TEMPLATES[2][1])]
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert len(got) == len(rows)
    assert all(name in got[k].licenses and got[k].containment == 1 for k, (name, _) in enumerate(TEMPLATES))
    assert got[50].licenses == ["GPL-3.0-or-later"] and 0.8 < got[50].containment < 1
    assert got[55].licenses == ["MIT"] and not any(got[k].licenses for k in (51, 52, 53, 54))


def test_edited_notices_near_the_limit_are_found_at_any_offset():
    random.seed(5)
    noise = lambda n: [f"w{random.randrange(10**9)}" for _ in range(n)]
    texts = []
    for k in range(4000):
        words = GPL_3.split()
        words[1], words[random.randrange(10, 30)] = noise(2)
        texts.append(" ".join([*noise(40 + k % 40), *words, *noise(60)]))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    found = [names for part in _matches(iter([batch]), TEMPLATES, 0.8) for names in part["licenses"].to_pylist()]
    assert found == [["GPL-3.0-or-later"]] * len(texts)


def test_notices_that_resemble_each_other_keep_their_names(spark):
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution. "
    )
    third = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
    warranty = "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties are disclaimed."
    creative = "This work is licensed under the Creative Commons Attribution 4.0 International License. To view a copy of this license, visit http://creativecommons.org/licenses/by/4.0/ or send a letter to Creative Commons."
    texts = [(["BSD-2-Clause"], bsd + warranty), (["BSD-3-Clause"], bsd + third + warranty), (["CC-BY-4.0"], creative)]
    texts += [([name], f"Copyright holder, this year.\n{text}\nAll else is forbidden.") for name, text in TEMPLATES]
    both = " ".join(dict(TEMPLATES)[name] for name in ("GPL-2.0-or-later", "AGPL-3.0-or-later"))
    texts.append((["AGPL-3.0-or-later", "GPL-2.0-or-later"], both))
    docs = spark.createDataFrame([(k, text, 1) for k, (_, text) in enumerate(texts)], "doc_id long, text string, licenses int")
    found = {r.doc_id: r.licenses for r in find_licenses(docs).collect()}
    assert found == {k: names for k, (names, _) in enumerate(texts)}
    assert find_licenses(docs.limit(0)).collect() == []
