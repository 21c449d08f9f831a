from collections import Counter

from conftest import as_dict, lines_df

from tally.plans import text

WORD_LINES = ["to be  or not to be", "To be, again ", ""]


def test_word_count_drops_empty_pieces(spark):
    counts = as_dict(text.word_counts(lines_df(spark, WORD_LINES)), "word", "count")
    assert counts == {"to": 2, "be": 2, "or": 1, "not": 1, "To": 1, "be,": 1, "again": 1}


def test_word_count_keep_empty_counts_the_empty_word(spark):
    counts = as_dict(text.word_counts(lines_df(spark, WORD_LINES), keep_empty=True), "word", "count")
    assert counts[""] == 3
    assert sum(counts.values()) == len(WORD_LINES) + sum(line.count(" ") for line in WORD_LINES)


def test_only_space_separates_words(spark):
    counts = as_dict(text.word_counts(lines_df(spark, ["a\tb c d  e"])), "word", "count")
    assert counts == {"a\tb": 1, "c d": 1, "e": 1}


def test_csv_records_lose_text_after_unquoted_comma(spark):
    raw = ["x y, z", "", '"q, r",s', ",lead"]
    from pyspark.sql import functions as F

    records = lines_df(spark, raw).select(F.from_csv("line", "line string").getField("line").alias("line"))
    got = sorted((r.line for r in records.collect()), key=lambda v: (v is None, v))
    assert got[:2] == ["q, r", "x y"]
    counts = as_dict(text.csv_record_words(records), "word", "count")
    assert counts == {"x": 1, "y": 1, "q,": 1, "r": 1}


def test_top_words_rank_order_and_ties(spark):
    lines = lines_df(spark, ["b a c", "a b", "c d"])
    rows = text.ranked_words(text.word_counts(lines), 3).collect()
    assert [(r.rank, r.word, r["count"]) for r in rows] == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]


def test_bigrams_match_brute_force(spark):
    raw = ["a b  c a b", "", " x ", "p q r s"]
    want = Counter()
    for line in raw:
        w = [p for p in line.split(" ") if p]
        want.update(zip(w, w[1:]))
    got = {(r.first, r.second): r["count"] for r in text.bigrams(lines_df(spark, raw)).collect()}
    assert got == dict(want)


def test_normalized_words_fold_case_and_unicode_form(spark):
    nfd = "Café"
    raw = ["Café, CAFÉ! café's", nfd, "naïve_test 42x"]
    got = as_dict(text.normalized_word_counts(lines_df(spark, raw)), "word", "count")
    assert got == {"café": 4, "s": 1, "naïve": 1, "test": 1, "42x": 1}


def test_text_stats_per_file(spark):
    df = spark.createDataFrame(
        [("f1", 1, "ab c"), ("f1", 2, ""), ("f2", 1, "é  x ")], "file_name string, line_no int, line string"
    )
    got = {r.file_name: (r.n_lines, r.n_empty, r.n_words, r.n_chars) for r in text.text_stats(df).collect()}
    assert got == {"f1": (2, 1, 2, 4), "f2": (1, 0, 2, 5)}


def test_repeated_lines_trim_spaces_only(spark):
    df = spark.createDataFrame(
        [("f1", " same "), ("f2", "same"), ("f2", "\tsame"), ("f3", "  "), ("f3", "  ")], "file_name string, line string"
    )
    got = {r.line: (r.n_rows, r.n_files) for r in text.repeated_lines(df).collect()}
    assert got == {"same": (2, 2)}


def test_tfidf_scores_match_definition(spark):
    import math

    df = spark.createDataFrame(
        [("f1", "apple apple pear"), ("f2", "pear plum"), ("f3", "plum")], "file_name string, line string"
    )
    got = {(r.file_name, r.word): r.score for r in text.tfidf_top(df, 10).collect()}
    assert math.isclose(got[("f1", "apple")], 2 / 3 * math.log(3 / 1))
    assert math.isclose(got[("f1", "pear")], 1 / 3 * math.log(3 / 2))
    assert math.isclose(got[("f3", "plum")], 1.0 * math.log(3 / 2))


def test_word_count_whole_table_law(spark, small_dir):
    lines = [r.line for r in spark.read.parquet(f"{small_dir}/prose_lines.parquet").collect()]
    got = as_dict(text.word_count(spark, small_dir), "word", "count")
    want = Counter(p for line in lines for p in line.split(" ") if p)
    assert got == dict(want)
    assert all(w and " " not in w for w in got)


def test_normalized_matches_python_on_table(spark, small_dir):
    import unicodedata

    import regex

    lines = [r.line for r in spark.read.parquet(f"{small_dir}/prose_lines.parquet").collect()]
    want = Counter(
        m.lower() for line in lines for m in regex.findall(r"[\p{L}\p{M}\p{N}]+", unicodedata.normalize("NFC", line))
    )
    got = as_dict(text.word_count_normalized(spark, small_dir), "word", "count")
    assert got == dict(want)


def test_approx_distinct_words_within_bound(spark, small_dir):
    row = text.approx_distinct_words(spark, small_dir).first()
    exact = text.word_count(spark, small_dir)
    assert abs(row.approx_words - exact.count()) <= 0.02 * exact.count()
    assert row.n_tokens == exact.agg({"count": "sum"}).first()[0]


def test_no_python_in_word_count_plan(spark, small_dir):
    plan = text.word_count(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_plans_as_take_ordered(spark, small_dir):
    plan = text.word_count(spark, small_dir).orderBy("count").limit(5)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_regex_split_and_drop_last_char(spark):
    from pyspark.sql import functions as F

    from tally.functions.text import drop_last_char, regex_split

    df = lines_df(spark, ["#Spark rocks, #été!", "", "ab"])
    rows = df.select(regex_split(F.col("line")).alias("p"), drop_last_char(F.col("line")).alias("d")).collect()
    assert rows[0].p == ["", "Spark", "rocks", "t", ""]
    assert not any("#" in piece for r in rows for piece in r.p)
    assert [r.d for r in rows] == ["#Spark rocks, #été", "", "a"]


def test_tokenisers_stay_in_generated_code(spark, small_dir):
    from tally.plans import posts

    for df in (text.word_count(spark, small_dir), posts.top_hashtags(spark, small_dir), text.bigram_counts(spark, small_dir)):
        plan = df._jdf.queryExecution().executedPlan().toString().lower()
        assert "lambdafunction" not in plan
        assert "python" not in plan


def test_inverted_index_equals_a_walk_over_the_lines(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/prose_lines.parquet")
    index = {(r.word, r.file_name): (r.n_occurrences, r.line_nos) for r in text.inverted_index(lines, part_lines=3).collect()}
    expected = {}
    for row in lines.select("file_name", "line_no", text.normalized_words("line").alias("words")).collect():
        for word in row.words:
            expected.setdefault((word, row.file_name), []).append(row.line_no)
    assert index == {key: (len(found), sorted(set(found))) for key, found in expected.items()}


def test_search_finds_lines_with_all_words(spark):
    rows = [("a", 1, "Été one"), ("a", 2, "one, one TWO"), ("a", 9, "two one"), ("b", 1, "one"), ("b", 2, "two"), ("c", 1, None)]
    index = text.inverted_index(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    assert [tuple(r) for r in text.word_lines(index, "Two one!").collect()] == [("a", [2, 9])]
    assert [tuple(r) for r in text.word_lines(index, "été").collect()] == [("a", [1])]
    assert text.word_lines(index, "absent one").collect() == []
