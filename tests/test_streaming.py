import datetime as dt
import os
import time

import pytest

from tally.streaming import jobs
from tally.streaming.runner import latest_snapshot
from tally.sources.streams import text_folder_stream
from tally.streaming.windows import WindowedCounts


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def _run_counts(spark, folder, out, ck):
    lines = text_folder_stream(spark, folder, max_files_per_trigger=1)
    jobs.start_complete(jobs.running_word_counts(lines), out, ck, available=True)
    return {r.word: r["count"] for r in latest_snapshot(spark, out, "word string, count long").collect()}


def test_restart_neither_loses_nor_repeats(spark, scratch):
    folder, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    _write(folder, "f1.txt", ["a b"])
    assert _run_counts(spark, folder, out, ck) == {"a": 1, "b": 1}
    _write(folder, "f2.txt", ["a"])
    assert _run_counts(spark, folder, out, ck) == {"a": 2, "b": 1}


def test_stream_equals_batch_over_several_files(spark, scratch):
    from tally.plans import posts

    folder = f"{scratch}/landing"
    texts = ["#Spark is fast #spark", "love #Spark, and C#", "#Été a#b #", "##x #12"]
    for i, t in enumerate(texts):
        _write(folder, f"f{i}.txt", [t])
    got = {r.hashtag: r["count"] for r in jobs.trending_hashtags_folder(spark, folder, f"{scratch}/o", f"{scratch}/c").collect()}
    batch_df = spark.createDataFrame([(t,) for t in texts], "line string")
    want = {r.hashtag: r["count"] for r in posts.hashtag_counts(batch_df).collect()}
    assert got == want


MESSAGES = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def _land_messages(spark, folder, *rows):
    """Add one file of made-up messages, given as text and minutes after midnight."""
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    records = [(None, text.encode(), "region-posts", 0, i, start + dt.timedelta(minutes=m), 0) for i, (text, m) in enumerate(rows)]
    spark.createDataFrame(records, MESSAGES).coalesce(1).write.mode("append").parquet(f"{folder}/post_messages.parquet")
    time.sleep(0.01)


def _hourly(spark, folder, *places):
    rows = jobs.hashtag_hourly_counts(spark, folder, *places).collect()
    return sorted((r.window_start.hour, r.hashtag, r["count"]) for r in rows)


def test_windowed_counts_include_open_windows(spark, scratch):
    _land_messages(spark, scratch, ("#a x #a", 5), ("#a", 50), ("#b", 125))
    assert _hourly(spark, scratch) == [(0, "#a", 3), (2, "#b", 1)]


@pytest.mark.parametrize("newest", ["#a", "no tags"])
def test_late_records_are_dropped_within_one_run(spark, scratch, newest):
    # One file is one micro-batch; the 12:05 record comes right after the batch that holds 12:55.
    _land_messages(spark, scratch, ("#a", 720))
    _land_messages(spark, scratch, (newest, 775))
    _land_messages(spark, scratch, ("#late", 725), ("#intime", 765), ("#b", 900))
    _land_messages(spark, scratch, ("#later", 770), ("#b", 901))
    expected = [(12, "#a", 2 if newest == "#a" else 1), (12, "#intime", 1), (15, "#b", 2)]
    assert _hourly(spark, scratch) == expected


def test_windowed_counts_resume_and_close_every_window_once(spark, scratch):
    data, out, checkpoint = f"{scratch}/data", f"{scratch}/out", f"{scratch}/ck"
    parts = [[("#a", 5), ("#b", 30)], [("#a", 58), ("#a", 61)], [("#b", 59), ("#c", 200)], [("#c", 201)]]
    for part in parts:
        _land_messages(spark, data, *part)
        found = _hourly(spark, data, out, checkpoint)
    assert found == [(0, "#a", 2), (0, "#b", 2), (1, "#a", 1), (3, "#c", 2)]
    closed = WindowedCounts(out, 3600, 600, "hashtag string").closed(spark).collect()
    assert sorted((r.window // 3600 % 24, r.hashtag, r["count"]) for r in closed) == found[:3]


def test_upsert_stream_replay_is_noop(spark, scratch):
    from tally.operators.merge import upsert, read_current
    from tally.plans.ratings import CURRENT_SCHEMA

    df = spark.createDataFrame([(1, 1, 3.0, 10), (1, 1, 4.0, 20)], CURRENT_SCHEMA)
    target = f"{scratch}/t"
    upsert(spark, target, df, ["batch-0"], ["user_id", "movie_id"], ["rated_epoch", "rating"], CURRENT_SCHEMA)
    newer = spark.createDataFrame([(1, 1, 1.0, 30)], CURRENT_SCHEMA)
    upsert(spark, target, newer, ["batch-0"], ["user_id", "movie_id"], ["rated_epoch", "rating"], CURRENT_SCHEMA)
    assert [(r.rating, r.rated_epoch) for r in read_current(spark, target, CURRENT_SCHEMA).collect()] == [(4.0, 20)]


def test_feed_stream_ingest_restart_is_exactly_once(spark, scratch):
    import json

    from tally.streaming.runner import appended

    folder = f"{scratch}/feed"
    os.makedirs(folder)

    def land(name, lines):
        rows = [("2026-01-01 00:00:00", x) for x in lines]
        from pyspark.sql import functions as F

        spark.createDataFrame(rows, "received_at string, line string").withColumn(
            "received_at", F.to_timestamp("received_at")
        ).coalesce(1).write.parquet(f"{folder}/{name}")

    # A made-up feed post and reject lines for the test.
    post = json.dumps({"text": "#in", "lang": "en", "lon": 80.0, "lat": 20.0})
    out, quarantine, ck = f"{scratch}/out", f"{scratch}/q", f"{scratch}/ck"
    land("part1", [post, "", post])
    stream = spark.readStream.schema("received_at timestamp, line string").option("recursiveFileLookup", "true").parquet(folder)
    jobs.start_feed_ingest(stream, out, quarantine, ck, available=True)
    land("part2", [post, '{"text":7}'])
    stream = spark.readStream.schema("received_at timestamp, line string").option("recursiveFileLookup", "true").parquet(folder)
    jobs.start_feed_ingest(stream, out, quarantine, ck, available=True)
    assert [r.text for r in appended(spark, out, "text string").collect()] == ["#in"] * 3
    reasons = sorted(r.reason for r in appended(spark, quarantine, "received_at timestamp, line string, reason string").collect())
    assert reasons == ["malformed", "non_string_text"]


def test_published_messages_decode_to_running_counts(spark, small_dir):
    published = {(r.hashtag, r["count"]) for r in jobs.kafka_publish_counts(spark, small_dir).collect()}
    running = {(r.hashtag, r["count"]) for r in jobs.kafka_trending_tokens(spark, small_dir).collect()}
    assert published == running and published


def test_pair_text_messages(spark, small_dir):
    from pyspark.sql import functions as F

    counts = spark.createDataFrame([("#a", 3)], "hashtag string, count long")
    msg = jobs.count_messages(counts, as_text=True).select(F.col("value").cast("string").alias("v")).first().v
    assert msg == "{#a, 3}"


def test_line_stream_hashtags_equal_batch(spark, small_dir):
    from tally.plans import posts

    streamed = {(r.hashtag, r["count"]) for r in jobs.socket_trending_hashtags(spark, small_dir).collect()}
    batch = {(r.hashtag, r["count"]) for r in posts.hashtag_counts(spark.read.parquet(f"{small_dir}/post_files.parquet")).collect()}
    assert streamed == batch


def test_days_do_not_depend_on_session_time_zone(spark, small_dir):
    from tally.plans import ratings

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        streamed = {(r.day, r.n_ratings) for r in jobs.stream_windowed_rating_counts(spark, small_dir).collect()}
        batch = {(r.day, r.n_ratings) for r in ratings.daily_rating_counts(spark, small_dir).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert streamed == batch


def test_late_records_of_open_windows_are_dropped(spark, scratch):
    import datetime as dt

    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    at = lambda *t: dt.datetime(2026, 1, 1, *t)
    batches = [[at(12, 50), at(12, 1)], [at(12, 5), at(12, 40), at(12, 45)]]
    for i, times in enumerate(batches):
        rows = [(None, b"#a", "region-posts", 0, 10 * i + j, t, 0) for j, t in enumerate(times)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/post_messages.parquet")
        got = jobs.hashtag_hourly_counts(spark, scratch, f"{scratch}/o", f"{scratch}/c").collect()
        assert [(r.window_start, r["count"]) for r in got] == [(at(12), (2, 4)[i])]


def test_late_ratings_of_open_days_are_dropped(spark, scratch):
    day = 86_400
    batches = [[0, 5 * day + 100], [3 * day + 99, 3 * day + 100, 4 * day]]
    for epochs in batches:
        rows = [(i, 1, 3.0, e) for i, e in enumerate(epochs)]
        df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_epoch long")
        df.coalesce(1).write.mode("append").parquet(f"{scratch}/movie_ratings.parquet")
        result = jobs.stream_windowed_rating_counts(spark, scratch, f"{scratch}/o", f"{scratch}/c").collect()
    assert {(str(r.day), r.n_ratings) for r in result} == {("1970-01-01", 1), ("1970-01-04", 1), ("1970-01-05", 1), ("1970-01-06", 1)}
