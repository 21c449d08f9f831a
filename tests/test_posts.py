from collections import Counter

import pytest

from conftest import as_dict, lines_df

from tally.plans import posts

TAG_LINES = ["#Spark is fast #spark", "love #Spark, and C#", "no tags here", "#Été a#b #", "##x #12 page#top _#no"]


def test_strict_hashtags(spark):
    got = as_dict(posts.hashtag_counts(lines_df(spark, TAG_LINES)), "hashtag", "count")
    assert got == {"#spark": 3, "#été": 1, "#x": 1, "#12": 1}


def test_token_hashtags(spark):
    got = as_dict(posts.hashtag_counts(lines_df(spark, TAG_LINES[:4]), mode="token"), "hashtag", "count")
    assert got == {"#spark": 2, "#spark,": 1, "c#": 1, "#été": 1, "a#b": 1, "#": 1}


def test_mentions(spark):
    from pyspark.sql import functions as F

    from tally.functions.text import mentions

    df = lines_df(spark, ["@Ann hi @bob_2, a@b @ @x.y"])
    got = sorted(df.select(F.explode(mentions(F.col("line"))).alias("m")).rdd.map(lambda r: r.m).collect())
    assert got == ["@ann", "@bob_2", "@x"]


def test_decode_matches_python_replacement(spark):
    from pyspark.sql import functions as F

    from tally.functions.kafka import decode_utf8

    # Deliberately invalid UTF-8 byte strings, made up for the test.
    samples = [b"\xff\xfe", b"a\xe2\x82b", b"\xed\xa0\x80x", b"\xf0\x9f\x98", "été".encode(), b"\xc0\xaf", b"ok"]
    df = spark.createDataFrame([(bytearray(b),) for b in samples] + [(None,)], "value binary")
    got = [r.t for r in df.select(decode_utf8(F.col("value")).alias("t")).collect()]
    assert got == [b.decode("utf-8", "replace") for b in samples] + [None]


def test_retry_dedupe_brute_force(spark):
    import datetime as dt

    base = dt.datetime(2026, 1, 1, 0, 59, 30)
    recs = [
        (None, b"v", 0, 0, 0),
        (None, b"v", 0, 1, 30),
        (None, b"v", 0, 2, 200),
        (b"k", b"v", 0, 3, 31),
        (None, b"v", 1, 0, 10),
        (None, b"w", 0, 4, 61),
        (None, b"v", 0, 5, 259),
    ]
    rows = [(k, v, "t", p, o, base + dt.timedelta(seconds=s)) for k, v, p, o, s in recs]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    got = sorted((r.partition, r.offset) for r in posts.without_retries(df).collect())
    want = []
    for k, v, p, o, s in recs:
        retry = any(k2 == k and v2 == v and p2 == p and o2 < o and abs(s2 - s) <= 60 for k2, v2, p2, o2, s2 in recs)
        if not retry:
            want.append((p, o))
    assert got == sorted(want)


def test_heavy_hitters_bounds(spark):
    from tally.operators.sketches import heavy_hitters

    words = ["hot"] * 3000 + [f"w{i % 700}" for i in range(7000)] + ["warm"] * 400
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    exact = Counter(words)
    total = len(words)
    got = {r.word: (r.approx_count, r.total) for r in heavy_hitters(df, "word", capacity=50).collect()}
    assert got["hot"][1] == total
    for w, (est, _) in got.items():
        assert exact[w] - total / 51 <= est <= exact[w]
    assert "hot" in got and "warm" in got


def test_top_hashtags_equal_batch_counts(spark, small_dir):
    import regex

    lines = [r.line for r in spark.read.parquet(f"{small_dir}/post_files.parquet").collect()]
    pattern = regex.compile(r"(?<![\p{L}\p{M}\p{N}_])#[\p{L}\p{M}\p{N}_]+")
    want = Counter(m.lower() for line in lines for m in pattern.findall(line))
    got = posts.top_hashtags(spark, small_dir).collect()
    ranked = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r.hashtag, r["count"]) for r in got] == ranked
    assert [r.rank for r in got] == list(range(1, len(got) + 1))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_retry_dedupe_on_table_matches_brute_force(spark, data_root, name):
    import os
    from collections import defaultdict

    folder = os.path.join(data_root, name)
    rows = spark.read.parquet(f"{folder}/post_messages.parquet").filter("topic = 'region-posts' AND value IS NOT NULL").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.partition, None if r.key is None else bytes(r.key), bytes(r.value))].append((r.offset, r.timestamp))
    want = set()
    for (p, _, _), recs in groups.items():
        for o, t in recs:
            if not any(o2 < o and abs((t2 - t).total_seconds()) <= 60 for o2, t2 in recs):
                want.add((p, o))
    got = {(r.partition, r.offset) for r in posts.kafka_retry_dedupe(spark, folder).collect()}
    assert got == want
