"""Approximate jobs checked against exact counts on the small and odd tables."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tally.functions.feed import utc_day
from tally.functions.text import hashtags
from tally.plans import feed, posts, ratings, text


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_raters_within_bound(spark, folder):
    approx = ratings.approx_distinct_raters_per_movie(spark, folder)
    exact = spark.read.parquet(f"{folder}/movie_ratings.parquet").groupBy("movie_id").agg(F.count_distinct("user_id").alias("x"))
    joined = approx.join(exact, "movie_id", "full")
    ok = F.abs(F.col("approx_raters") - F.col("x")) <= F.greatest(0.05 * F.col("x"), F.lit(2))
    assert joined.filter(~F.coalesce(ok, F.lit(False))).count() == 0


def test_daily_distinct_tags_within_bound(spark, folder):
    approx = feed.approx_distinct_hashtags_daily(spark, folder)
    p = feed.posts_table(feed._feed(spark, folder)).filter(F.col("created_at").isNotNull())
    tags = p.select(utc_day(F.col("created_at")).alias("day"), F.explode(hashtags(F.col("text"))).alias("h"), "id")
    exact = tags.groupBy("day").agg(F.count_distinct("h").alias("x"), F.count_distinct("id").alias("np"))
    joined = approx.join(exact, "day", "full")
    ok = (F.abs(F.col("approx_tags") - F.col("x")) <= F.greatest(0.02 * F.col("x"), F.lit(2))) & (F.col("n_posts") == F.col("np"))
    assert joined.filter(~F.coalesce(ok, F.lit(False))).count() == 0


def test_median_within_rank_error(spark, folder):
    approx = ratings.approx_median_rating_per_movie(spark, folder)
    valid = ratings.valid_ratings(spark.read.parquet(f"{folder}/movie_ratings.parquet")).select("movie_id", "rating")
    j = valid.join(approx, "movie_id").groupBy("movie_id", "n", "approx_median").agg(
        F.sum((F.col("rating") <= F.col("approx_median")).cast("int")).alias("le"),
        F.sum((F.col("rating") < F.col("approx_median")).cast("int")).alias("lt"),
        F.sum((F.col("rating") == F.col("approx_median")).cast("int")).alias("eq"),
        F.count("*").alias("nn"),
    )
    tol = F.greatest(0.01 * F.col("n"), F.lit(1))
    ok = (F.col("le") >= 0.5 * F.col("n") - tol) & (F.col("lt") <= 0.5 * F.col("n") + tol) & (F.col("eq") > 0) & (F.col("nn") == F.col("n"))
    assert j.filter(~ok).count() == 0
    assert approx.count() == valid.select("movie_id").distinct().count()


def test_heavy_hitter_tags_within_bounds(spark, folder):
    import regex

    lines = [r.line for r in spark.read.parquet(f"{folder}/post_files.parquet").collect()]
    pattern = regex.compile(r"(?<![\p{L}\p{M}\p{N}_])#[\p{L}\p{M}\p{N}_]+")
    exact = Counter(m.lower() for line in lines for m in pattern.findall(line))
    total = sum(exact.values())
    got = {r.hashtag: r.approx_count for r in posts.approx_hashtag_heavy_hitters(spark, folder).collect()}
    for tag, c in exact.items():
        if c >= 0.01 * total:
            assert tag in got
        if c < 0.005 * total:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.001 * total


def test_approx_top_words_within_bounds(spark, folder):
    exact = {r.word: r["count"] for r in text.word_count(spark, folder).collect()}
    total = sum(exact.values())
    c100 = sorted(exact.values(), reverse=True)[99]
    got = {r.word: r.approx_count for r in text.approx_top_words(spark, folder).collect()}
    assert len(got) <= 100
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.001 * total
        assert exact[w] >= c100 - 0.002 * total
    for w, c in exact.items():
        if c >= c100 + 0.002 * total:
            assert w in got


def test_distinct_words_within_two_percent(spark, folder):
    row = text.approx_distinct_words(spark, folder).first()
    exact = text.word_count(spark, folder).count()
    assert abs(row.approx_words - exact) <= 0.02 * exact
