import random
import re

from tally.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id bigint, text string, component string, shingles int"


def _brute(rows, words, similarity):
    sets = {}
    for key, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(words, len(found)) or 1
        sets[key] = {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set()
    label = {key: key for key in sets}
    changed = True
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= round(100 * similarity) * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = low
    return {key: (len(sets[key]), label[key]) for key in sets}


def test_groups_match_comparison_of_all_pairs(spark):
    random.seed(5)
    word = lambda: "".join(random.choices("abcdefgh", k=4))
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "One"), (4, "one"), (5, "one two"), (6, "x " * 3000), (7, "x " * 9)]
    for _ in range(6):  # made-up texts, each with copies that differ in a few words or at the end
        base = [word() for _ in range(random.choice([30, 80, 150]))]
        for _ in range(25):
            copy = list(base)
            for _ in range(random.choice([0, 1, 2, 3, 6])):
                copy[random.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy[: len(copy) - random.choice([0, 0, 5, 12])])))
    docs = spark.createDataFrame([(k, t, "clash", 1) for k, t in rows], SCHEMA)
    for words, similarity in ((3, 0.85), (5, 0.8)):
        got = near_duplicates(docs, words, similarity).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _brute(rows, words, similarity)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_empty_table_missing_and_repeated_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c", "", 1), (1, "a b c", "", 1), (1, "a b c", "", 1), (2, "d e f", "", 1)]
    got = sorted(near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect(), key=str)
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got) == [
        ("1", "1", True), ("1", "1", True), ("2", "2", True), ("None", "None", True),
    ]
