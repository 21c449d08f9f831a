import random

from tally.llm.repeated_passages import remove_repeats


def _brute(rows):
    seen, result = set(), {}
    for key, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            part = data[at : at + 100]
            if part in seen:
                gone[at : at + 100] = [True] * 100
            seen.add(part)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        result[key] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return result


def test_removed_bytes_match_search_of_every_string(spark):
    random.seed(8)
    text = lambda n: " ".join(random.choice(["é", "the", "of", "w%d" % random.randrange(999)]) for _ in range(n))
    passages = [text(n) for n in (20, 30, 60, 200)]
    rows = [(0, None), (1, ""), (2, "x" * 99), (3, "x" * 350), (4, "ab " * 200), (5, "ab " * 100 + "c"), (6, "x" * 100)]
    for _ in range(60):
        parts = [text(random.randrange(1, 60))]
        for _ in range(random.choice([0, 1, 2, 3])):
            p = random.choice(passages)
            cut = random.choice([0, 0, random.randrange(len(p) // 2)])
            parts += [p[cut : len(p) - random.choice([0, cut])], text(random.randrange(0, 30))]
        rows.append((len(rows), random.choice([" ", ""]).join(parts)))
    for key in range(20, 40):
        base = list(rows[key][1])
        for _ in range(random.choice([0, 1, 4])):
            base[random.randrange(len(base))] = "#"
        rows.append((len(rows), "".join(base)))
    docs = spark.createDataFrame([(k, t, 5) for k, t in rows], "doc_id bigint, text string, start int").repartition(3)
    want = _brute(rows)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert got == want
    assert remove_repeats(docs.limit(0)).count() == 0
