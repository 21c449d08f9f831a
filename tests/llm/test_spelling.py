import random

from tally.llm.spelling import letter_runs, spelling_variants


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts, ratio=10):
    """Every pair of words compared letter by letter."""
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= ratio * counts[w] else None
    rows = {}
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        rows[w] = (forms[w], root, counts[w], len(near[w]), counts.get(forms[w]))
    return rows


def found(spark, counts, **options):
    words = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, times int")
    repeated = words.selectExpr("word", "explode(sequence(1, times)) AS form", "times AS n")
    rows = spelling_variants(repeated, **options).collect()
    assert len(rows) == len({r.word for r in rows})
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def made_up_words(seed):
    draw = random.Random(seed)
    words = set()
    while len(words) < 300:
        word = "".join(draw.choice("aenxéЖ") for _ in range(draw.randint(7, 9)))
        words |= {word, word[1:] + "a", word[:3] + draw.choice("aeЖ") + word[4:], word + "n"}
    return {w: draw.choice([2, 3, 30, 400]) for w in sorted(words) if len(w) >= 7}


def test_equals_a_comparison_of_all_pairs(spark):
    counts = made_up_words(1)
    assert found(spark, counts) == expected(counts)


def test_a_crowded_block_is_cut_without_losing_or_repeating_pairs(spark):
    counts = made_up_words(2)
    assert found(spark, counts, block_letters=100) == expected(counts)


def test_forms_are_followed_to_the_last(spark):
    counts = {"letterx": 2, "lettery": 20, "letteryy": 200, "letteryyz": 2000}
    rows = found(spark, counts)
    assert rows == expected(counts)
    assert rows["letterx"][:2] == ("lettery", "letteryyz")


def test_odd_words(spark):
    words = spark.createDataFrame([(None,), ("",), ("short",), ("onceonly",), ("repeated",), ("repeated",)], "word string")
    assert [tuple(r) for r in spelling_variants(words).collect()] == [("repeated", None, "repeated", 2, 0, None)]
    assert spelling_variants(words.limit(0)).collect() == []


def test_very_long_words(spark):
    long = "ab" * 5000
    counts = {long: 30, long + "c": 2, long[:-1] + "x": 3}
    assert found(spark, counts) == expected(counts)


def test_letter_runs_cover_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Été-ÜBER it's" + " x" * 50_000 + " Last"), (2, None), (3, "")], "doc_id long, text string")
    runs = [r.word for r in letter_runs(docs, least=3).collect()]
    assert runs == ["Été", "Über", "last"]
    assert letter_runs(docs).count() == 50_005
