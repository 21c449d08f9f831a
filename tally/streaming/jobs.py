"""Structured Streaming jobs: running counts, rankings, windowed counts, feed ingestion and upserts.

Each job is split in two: a transformation of a streaming DataFrame (any
source: landing folder, socket, Kafka, or a table read as a file stream)
and a ``start_*`` function that attaches a checkpointed, idempotent sink.
The functions named after a job run it over a table of a data folder read
as a file stream, process everything available, and return the result; the
``live_*`` functions start the same jobs on sockets, folders or Kafka.

Running counts keep all-time state per key in the state store and re-emit
the whole table after every micro-batch (complete mode), so their state
grows with the vocabulary; use the RocksDB state store provider for large
vocabularies.  Windowed counts are in :mod:`tally.streaming.windows`.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.feed import OK
from tally.functions.kafka import count_json, count_pair_text, decode_utf8, encode_utf8
from tally.functions.ratings import is_valid
from tally.functions.text import hash_tokens, hashtags, space_split
from tally.operators.counting import top_k
from tally.operators.merge import read_current, upsert
from tally.plans.feed import classify, text_of_accepted
from tally.plans.ratings import CURRENT_SCHEMA
from tally.sources.files import table_path
from tally.sources.sinks import console_writer, write_kafka
from tally.sources.streams import parquet_stream
from tally.sources.paths import is_folder
from tally.streaming.runner import (
    appended,
    batch_folders,
    checkpoint_or_new,
    is_finished,
    latest_snapshot,
    output_or_new,
    run_available,
    snapshot_writer,
    state_per_core,
    write_batch,
    with_trigger,
)
from tally.streaming.windows import WindowedCounts

KAFKA_TRIGGER = {"processingTime": "180 seconds"}
POSTS_TOPIC = "region-posts"
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
# Micro-batches that the files of a table waiting at the start are dealt into, at most.
BACKLOG_BATCHES = 8


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A table of a data folder read as a file stream (its Parquet files picked up as they land).

    A table stored as a folder is watched as that folder; a table stored as a
    single file is watched through its parent folder with a name filter.  Most jobs write
    their whole result after every micro-batch, so unless told otherwise the waiting files make up at
    most ``BACKLOG_BATCHES`` micro-batches: the work then grows with the table, not with its square.
    """
    path = table_path(data_dir, name)
    table = spark.read.parquet(path)
    schema = table.schema
    if is_folder(spark, path):
        files_per_trigger = files_per_trigger or max(1, math.ceil(len(table.inputFiles()) / BACKLOG_BATCHES))
        return parquet_stream(spark, path, schema, max_files_per_trigger=files_per_trigger)
    return parquet_stream(spark, data_dir, schema, glob=f"{name}.parquet", max_files_per_trigger=files_per_trigger or 1)


# ---------------------------------------------------------------- transformations


def running_word_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """All-time ``(word, count)`` of U+0020-separated words over a line stream."""
    return lines.select(F.explode(space_split(F.col(column))).alias("word")).groupBy("word").count()


def running_tag_counts(lines: DataFrame, column: str = "value", mode: str = "strict") -> DataFrame:
    """All-time ``(hashtag, count)``: real hashtags (``strict``) or '#'-tokens (``token``), lower-cased."""
    if mode == "token":
        tokens = hash_tokens(F.col(column))
        lines = lines.filter(F.col(column).contains("#"))
    else:
        tokens = hashtags(F.col(column))
    return lines.select(F.explode(tokens).alias("hashtag")).groupBy("hashtag").count()


def ranked(counts: DataFrame, key: str) -> DataFrame:
    """Counts ranked by count descending, then key; valid in complete mode only."""
    return counts.orderBy(F.col("count").desc(), F.col(key).asc())


# Ranks a micro-batch's hashtag counts where they are written; a sort within the stream would update its state twice.
BY_COUNT = partial(ranked, key="hashtag")


def kafka_texts(records: DataFrame, topic: str = POSTS_TOPIC) -> DataFrame:
    """Decoded payloads of one topic's records as ``text`` (null payloads dropped), with the record time."""
    kept = records.filter((F.col("topic") == topic) & F.col("value").isNotNull())
    return kept.select(decode_utf8(F.col("value")).alias("text"), "timestamp")


def count_messages(counts: DataFrame, as_text: bool = False) -> DataFrame:
    """One Kafka message per token: key the token, value ``{"hashtag":..,"count":..}`` or the pair as text."""
    token, n = F.col("hashtag"), F.col("count")
    value = count_pair_text(token, n) if as_text else count_json(token, n)
    return counts.select(encode_utf8(token).alias("key"), encode_utf8(value).alias("value"))


# ---------------------------------------------------------------- sinks


def start_complete(
    counts: DataFrame, out_dir: str, checkpoint: str, prepare=None, trigger: dict | None = None, available: bool = False, send=None
):
    """Write the whole result table after every micro-batch into its own snapshot folder, and ``send`` it if asked."""
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(
        snapshot_writer(out_dir, prepare, send)
    )
    with state_per_core(counts.sparkSession):
        return run_available(writer) if available else with_trigger(writer, trigger).start()


def _top_words_prepare(k: int):
    def prepare(batch: DataFrame) -> DataFrame:
        return top_k(batch, [F.col("count").desc(), F.col("word").asc()], k)

    return prepare


def kafka_sender(servers: str | None, topic: str | None):
    """A function that publishes message rows to a topic; None without servers or topic."""
    return partial(write_kafka, servers=servers, topic=topic) if servers and topic else None


def start_feed_ingest(
    feed: DataFrame, out_dir: str, quarantine_dir: str, checkpoint: str, available: bool = False, send=None, trigger: dict | None = None, **filters
):
    """Append accepted, filtered post text to ``out_dir`` and rejected lines with their reason to ``quarantine_dir``.

    ``send`` also gets each new batch's text as messages. Both outputs are written by one ``foreachBatch`` into per-batch folders, so
    the source is read once and a replayed batch rewrites the same folders.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify(batch).persist()
        texts = text_of_accepted(classified, **filters)
        if send and not is_finished(batch.sparkSession, out_dir, batch_id):
            send(texts.select(encode_utf8(F.col("text")).alias("value")))
        write_batch(texts, out_dir, batch_id)
        rejects = classified.filter(F.col("reason") != OK).select("received_at", "line", "reason")
        write_batch(rejects, quarantine_dir, batch_id)
        classified.unpersist()

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return run_available(writer) if available else with_trigger(writer, trigger).start()


def start_ratings_upsert(ratings: DataFrame, target: str, checkpoint: str, available: bool = False):
    """Upsert each micro-batch's valid ratings into ``target``; a replayed batch id is a no-op."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        upsert(spark, target, batch.filter(is_valid()), [f"batch-{batch_id}"], ["user_id", "movie_id"], ["rated_epoch", "rating"], CURRENT_SCHEMA)

    writer = ratings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return run_available(writer) if available else writer.start()


# ---------------------------------------------------------------- jobs over tables


def stream_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Running word count over ``prose_lines`` read as a stream; returns the final complete table."""
    out = output_or_new(spark, out_dir, "stream_word_count")
    lines = table_stream(spark, data_dir, "prose_lines").select(F.col("line").alias("value"))
    start_complete(running_word_counts(lines), out, checkpoint_or_new(spark, checkpoint, "stream_word_count"), available=True)
    return latest_snapshot(spark, out, "word string, count long")


def stream_top_words(spark: SparkSession, data_dir: str, k: int = 20, out_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Running top-k words over ``prose_lines`` read as a stream; returns the final ranking."""
    out = output_or_new(spark, out_dir, "stream_top_words")
    lines = table_stream(spark, data_dir, "prose_lines").select(F.col("line").alias("value"))
    start_complete(
        running_word_counts(lines), out, checkpoint_or_new(spark, checkpoint, "stream_top_words"), prepare=_top_words_prepare(k), available=True
    )
    return latest_snapshot(spark, out, "rank int, word string, count long").orderBy("rank")


def socket_trending_hashtags(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Ranked all-time hashtags over ``post_files`` lines delivered as a line stream."""
    out = output_or_new(spark, out_dir, "trending_hashtags")
    lines = table_stream(spark, data_dir, "post_files").select(F.col("line").alias("value"))
    start_complete(running_tag_counts(lines), out, checkpoint_or_new(spark, checkpoint, "trending_hashtags"), prepare=BY_COUNT, available=True)
    return latest_snapshot(spark, out, "hashtag string, count long").orderBy(F.col("count").desc(), "hashtag")


def trending_hashtags_folder(
    spark: SparkSession, folder: str, out_dir: str | None = None, checkpoint: str | None = None, files_per_trigger: int = 1
) -> DataFrame:
    """Ranked all-time hashtags over text files landing in ``folder``, at most one new file per micro-batch."""
    from tally.sources.streams import text_folder_stream

    out = output_or_new(spark, out_dir, "file_trending_hashtags")
    lines = text_folder_stream(spark, folder, files_per_trigger)
    start_complete(running_tag_counts(lines), out, checkpoint_or_new(spark, checkpoint, "file_trending_hashtags"), prepare=BY_COUNT, available=True)
    return latest_snapshot(spark, out, "hashtag string, count long").orderBy(F.col("count").desc(), "hashtag")


def kafka_trending_tokens(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Ranked '#'-token counts of the posts topic, over ``post_messages`` read as a Kafka-shaped stream."""
    out = output_or_new(spark, out_dir, "kafka_trending_tokens")
    texts = kafka_texts(table_stream(spark, data_dir, "post_messages"))
    counts = running_tag_counts(texts, "text", mode="token")
    start_complete(counts, out, checkpoint_or_new(spark, checkpoint, "kafka_trending_tokens"), prepare=BY_COUNT, available=True)
    return latest_snapshot(spark, out, "hashtag string, count long").orderBy(F.col("count").desc(), "hashtag")


def kafka_publish_counts(
    spark: SparkSession,
    data_dir: str,
    servers: str | None = None,
    topic: str | None = None,
    as_text: bool = False,
    out_dir: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Publish running '#'-token counts, one message per token per micro-batch; returns the last batch decoded.

    Messages go to Kafka when ``servers`` and ``topic`` are given; every
    batch's messages are also kept in a per-batch folder.
    """
    out = output_or_new(spark, out_dir, "kafka_publish_counts")
    texts = kafka_texts(table_stream(spark, data_dir, "post_messages"))
    counts = running_tag_counts(texts, "text", mode="token")
    start_complete(
        counts,
        out,
        checkpoint_or_new(spark, checkpoint, "kafka_publish_counts"),
        prepare=partial(count_messages, as_text=as_text),
        available=True,
        send=kafka_sender(servers, topic),
    )
    messages = latest_snapshot(spark, out, "key binary, value binary")
    parsed = F.from_json(decode_utf8(F.col("value")), "hashtag string, count long")
    return messages.select(parsed.alias("m")).select("m.hashtag", "m.count")


def hashtag_hourly_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Hourly hashtag counts by message time; closed hours appended once, open hours added at the end.

    Records that are over ten minutes older than the newest record of earlier micro-batches are dropped.
    """
    out = output_or_new(spark, out_dir, "hashtag_hourly_counts")
    windows = WindowedCounts(out, HOUR_SECONDS, 600, "hashtag string")
    texts = kafka_texts(table_stream(spark, data_dir, "post_messages"))
    tags = texts.select(F.unix_micros("timestamp").alias("micros"), hashtags(F.col("text")).alias("hashtag"))
    windows.start(tags, checkpoint_or_new(spark, checkpoint, "hashtag_hourly_counts"), available=True)
    rows = windows.closed(spark).unionByName(windows.still_open(spark))
    return rows.select(F.timestamp_seconds("window").alias("window_start"), "hashtag", "count")


def stream_windowed_rating_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Valid ratings per UTC day; days closed by a two-day watermark are appended once, open days added at the end."""
    out = output_or_new(spark, out_dir, "stream_windowed_rating_counts")
    windows = WindowedCounts(out, DAY_SECONDS, 2 * DAY_SECONDS)
    ratings = table_stream(spark, data_dir, "movie_ratings").filter(is_valid())
    times = ratings.select((F.col("rated_epoch") * 1_000_000).alias("micros"))
    windows.start(times, checkpoint_or_new(spark, checkpoint, "stream_windowed_rating_counts"), available=True)
    rows = windows.closed(spark).unionByName(windows.still_open(spark))
    return rows.select(F.date_from_unix_date((F.col("window") / DAY_SECONDS).cast("int")).alias("day"), F.col("count").alias("n_ratings"))


def stream_rating_histogram(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Running histogram of rating values over ``movie_ratings`` read as a stream."""
    out = output_or_new(spark, out_dir, "stream_rating_histogram")
    ratings = table_stream(spark, data_dir, "movie_ratings")
    by_rating = lambda counts: counts.orderBy(F.col("rating").asc_nulls_first())
    start_complete(
        ratings.groupBy("rating").count(), out, checkpoint_or_new(spark, checkpoint, "stream_rating_histogram"), prepare=by_rating, available=True
    )
    return by_rating(latest_snapshot(spark, out, "rating double, count long"))


def stream_ratings_upsert(spark: SparkSession, data_dir: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Current ratings kept up to date by upserting every micro-batch; returns the target table."""
    tgt = target or output_or_new(spark, None, "stream_ratings_current")
    start_ratings_upsert(table_stream(spark, data_dir, "movie_ratings"), tgt, checkpoint_or_new(spark, checkpoint, "stream_ratings_upsert"), available=True)
    return read_current(spark, tgt, CURRENT_SCHEMA)


def feed_stream_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, quarantine_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Feed lines validated and filtered as a stream, accepted text appended once; returns the text."""
    out = output_or_new(spark, out_dir, "feed_stream_ingest")
    quarantine = output_or_new(spark, quarantine_dir, "feed_stream_quarantine")
    start_feed_ingest(table_stream(spark, data_dir, "feed_lines"), out, quarantine, checkpoint_or_new(spark, checkpoint, "feed_stream_ingest"), available=True)
    return appended(spark, out, "text string")


# ---------------------------------------------------------------- live sources


def live_word_count(spark: SparkSession, lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Start the running word count on any line stream (socket, folder) with a ``value`` column."""
    return start_complete(running_word_counts(lines), out_dir, checkpoint, trigger=trigger)


def live_trending_hashtags(spark: SparkSession, lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Start ranked all-time hashtag counts on any line stream with a ``value`` column."""
    return start_complete(running_tag_counts(lines), out_dir, checkpoint, prepare=BY_COUNT, trigger=trigger)


def live_kafka_trending_tokens(
    spark: SparkSession, servers: str, topic: str, out_dir: str, checkpoint: str, trigger: dict | None = KAFKA_TRIGGER
):
    """Start ranked '#'-token counts on a Kafka topic from the earliest offsets, every 180 seconds by default."""
    from tally.sources.streams import kafka_stream

    texts = kafka_texts(kafka_stream(spark, servers, topic, "earliest"), topic)
    return start_complete(running_tag_counts(texts, "text", mode="token"), out_dir, checkpoint, prepare=BY_COUNT, trigger=trigger)


def live_publish_counts(
    spark: SparkSession, servers: str, topic: str, to_topic: str, out_dir: str, checkpoint: str, trigger: dict | None = KAFKA_TRIGGER
):
    """Publish the running '#'-token counts of one Kafka topic to another, one message per token and micro-batch."""
    from tally.sources.streams import kafka_stream

    counts = running_tag_counts(kafka_texts(kafka_stream(spark, servers, topic, "earliest"), topic), "text", mode="token")
    return start_complete(counts, out_dir, checkpoint, prepare=count_messages, trigger=trigger, send=kafka_sender(servers, to_topic))


def live_publish_posts(lines: DataFrame, servers: str, to_topic: str, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Publish the text of accepted, filtered JSON posts of a line stream to Kafka; rejects go to ``out_dir/rejected``."""
    feed = lines.select(F.current_timestamp().alias("received_at"), F.col("value").alias("line"))
    root = out_dir.rstrip("/")
    return start_feed_ingest(feed, f"{root}/sent", f"{root}/rejected", checkpoint, send=kafka_sender(servers, to_topic), trigger=trigger)


def live_console(lines: DataFrame, job: str, checkpoint: str, trigger: dict | None = None):
    """Print running word counts or ranked hashtags of a line stream after every micro-batch."""
    counts = running_word_counts(lines) if job == "stream-word-count" else ranked(running_tag_counts(lines), "hashtag")
    return with_trigger(console_writer(counts).option("checkpointLocation", checkpoint), trigger).start()
