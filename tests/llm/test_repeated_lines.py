import re
from collections import Counter

from pyspark.sql import functions as F

from tally.llm.repeated_lines import judge_documents, without_lines

SCHEMA = "doc_id bigint, text string, source string, kept int"


def _measures(text):
    find = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    words = find(text)
    seen, duplicates = set(), 0
    for line in text.split("\n"):
        if find(line):
            duplicates += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(covered)


def test_measures_match_plain_python(spark):
    texts = [None, "", "\n\n", " a\n a\na\n", "é😀 #x\tb\x0b c\n\n", "a b c a b c a b", "x " * 5000, "one\ntwo\none\none", "#\n#", "a b\n\na b"]
    rows = [(k, t, None, 1) for k, t in enumerate(texts)]
    for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measures(texts[r.doc_id] or "")
    assert judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_lines_of_a_host_are_removed_and_depleted_documents_rejected(spark):
    own = lambda k, n: " ".join(f"{chr(97 + k)}{chr(97 + i % 26)}{chr(97 + i // 26)}x" for i in range(n))
    menu = own(25, 40)
    rows = [(k, f"{menu.upper()} 1{k}\n{own(k, 60 if k else 20)}", "site", 1) for k in range(12)]
    rows += [(20, f"{menu}\n{own(20, 20)}", "other", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in judge_documents(docs).join(docs.drop("kept"), "doc_id")
           .withColumn("left", without_lines(F.col("text"), F.col("removed_lines"))).collect()}
    assert {k for k, r in got.items() if not r.kept} == {0}
    assert got[3].left == own(3, 60) and got[20].removed_lines == []


def test_a_footer_counts_in_sources_of_any_size(spark):
    rows = [(k, f"own{chr(97 + k)}\nfooter", "large", 1) for k in range(12)]
    rows += [(100 + k, "".join(chr(97 + int(d)) for d in str(k)), "large", 1) for k in range(1500)]
    rows += [(5000 + k, f"own{chr(97 + k)}\nfooter", "small", 1) for k in range(4)]
    rows += [(6000 + k, f"own{chr(97 + k)}\n{'pair' if k < 2 else chr(97 + k)}", "pairs", 1) for k in range(3)]
    got = {r.doc_id: r.removed_lines for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k for k, lines in got.items() if lines == [1]} == {*range(12), *range(5000, 5004)}
    assert sum(map(len, got.values())) == 16
