import os

import pytest

from tally.sources import sinks, streams
from tally.streaming import jobs
from tally.streaming.runner import latest_snapshot


def test_kafka_reader_options():
    # Made-up broker address for the test.
    opts = streams.kafka_options("broker-a:9092", "region-posts")
    assert opts == {
        "kafka.bootstrap.servers": "broker-a:9092",
        "subscribe": "region-posts",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    with pytest.raises(ValueError):
        streams.kafka_options("", "region-posts")
    with pytest.raises(ValueError):
        sinks.kafka_sink_options("broker-a:9092", "")
    assert sinks.kafka_sink_options("broker-a:9092", "counts") == {"kafka.bootstrap.servers": "broker-a:9092", "topic": "counts"}


def test_socket_options():
    assert streams.socket_options("feedhost", 9999) == {"host": "feedhost", "port": "9999"}


def test_kafka_schema_matches_record_table(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/post_messages.parquet").schema
    assert [f.name for f in table.fields] == [f.name for f in streams.KAFKA_SCHEMA.fields]


def test_live_job_starts_drains_and_stops(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        f.write("#Spark and #spark\nno tags\n")
    lines = streams.text_folder_stream(spark, folder, 1)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    query = jobs.live_trending_hashtags(spark, lines, out, ck, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert {(r.hashtag, r["count"]) for r in latest_snapshot(spark, out, "hashtag string, count long").collect()} == {("#spark", 2)}


def test_console_writer_options(spark, scratch):
    lines = streams.text_folder_stream(spark, scratch)
    writer = sinks.console_writer(jobs.running_word_counts(lines), truncate=False, num_rows=10)
    assert writer is not None


def test_csv_folder_stream_keeps_first_field_only(spark, scratch):
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "posts.csv"), "w", encoding="utf-8") as f:
        f.write('#a b, #c\n\n"#q, r",s\n')
    stream = streams.csv_folder_stream(spark, folder, "tweet string", 1)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    lines = stream.select(stream.tweet.alias("value"))
    query = jobs.live_trending_hashtags(spark, lines, out, ck)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = {(r.hashtag, r["count"]) for r in latest_snapshot(spark, out, "hashtag string, count long").collect()}
    assert got == {("#a", 1), ("#q", 1)}
