"""Jobs over landed post files (``post_files``, one row per text line) and Kafka post records (``post_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.kafka import decode_utf8
from tally.functions.text import hash_tokens, hashtags, mentions
from tally.operators.counting import count_tokens, top_k, top_k_per_group
from tally.operators.sketches import heavy_hitters
from tally.sources.files import read_table

POST_FILES = "post_files"
MESSAGES = "post_messages"
POSTS_TOPIC = "region-posts"
RETRY_WINDOW_SECONDS = 60


def _post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POST_FILES, spread_narrow=True)


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MESSAGES, spread_narrow=True)


# ---------------------------------------------------------------- transformations


def hashtag_counts(lines: DataFrame, column: str = "line", mode: str = "strict") -> DataFrame:
    """``(hashtag, count)``: real hashtags (``strict``) or '#'-containing tokens (``token``), lower-cased."""
    if mode == "strict":
        tokens = hashtags(F.col(column))
    elif mode == "token":
        tokens = hash_tokens(F.col(column))
    else:
        raise ValueError("mode must be 'strict' or 'token'")
    return count_tokens(lines, tokens, "hashtag")


def ranked_tags(counts: DataFrame, k: int | None = None, rank_col: str | None = "rank") -> DataFrame:
    """Tag counts ranked by count then tag; with ``k`` only the first k, numbered."""
    order = [F.col("count").desc(), F.col("hashtag").asc()]
    if k is None:
        return counts.orderBy(*order)
    return top_k(counts, order, k, rank_col)


def topic_texts(messages: DataFrame, topic: str = POSTS_TOPIC) -> DataFrame:
    """Records of one topic with their decoded payload as ``text``; null payloads dropped."""
    return messages.filter((F.col("topic") == topic) & F.col("value").isNotNull()).withColumn(
        "text", decode_utf8(F.col("value"))
    )


def without_retries(messages: DataFrame, window_seconds: int = RETRY_WINDOW_SECONDS) -> DataFrame:
    """Records that are not producer retries of an earlier offset in the same partition.

    A retry repeats the key (null equals null) and value of a smaller offset
    within ``window_seconds`` either way.  Time is cut into cells of that
    length.  All copies in a cell lie within the time limit of each other, so
    only the smallest offset of a cell can be a first delivery, and it is one
    unless a close enough copy in a neighbouring cell has a smaller offset.
    Work grows with the number of copies, not with its square.
    """
    span_us = window_seconds * 1_000_000
    rows = messages.select(
        "topic",
        "partition",
        "offset",
        F.unix_micros("timestamp").alias("_t"),
        F.coalesce(F.col("key"), F.lit(b"")).alias("_k"),
        F.col("key").isNull().alias("_kn"),
        "value",
        F.floor(F.unix_micros("timestamp") / span_us).alias("_cell"),
    )
    copies = ["topic", "partition", "_k", "_kn", "value", "_cell"]
    first = rows.withColumn("_first", F.min("offset").over(Window.partitionBy(*copies))).filter("offset = _first")
    near = rows.select(
        *copies[:-1],
        F.explode(F.array(F.col("_cell") - 1, F.col("_cell") + 1)).alias("_cell"),
        F.col("offset").alias("_near_offset"),
        F.col("_t").alias("_near_t"),
    )
    same = [first[c] == near[c] for c in copies]
    earlier = (F.col("_near_offset") < F.col("offset")) & (F.abs(F.col("_near_t") - F.col("_t")) <= span_us)
    return first.join(near, [*same, earlier], "left_anti").select("topic", "partition", "offset")


# ---------------------------------------------------------------- table jobs


def top_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most used real hashtags of the landed post files, ranked and numbered."""
    return ranked_tags(hashtag_counts(_post_lines(spark, data_dir)), k)


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every @mention of an ASCII account name, lower-cased and counted."""
    return count_tokens(_post_lines(spark, data_dir), mentions(F.col("line")), "mention")


def approx_hashtag_heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Tags above ``share`` of all tag uses, from a Misra-Gries summary with error at most total / 4001.

    A tag is reported when its estimate reaches three quarters of the share, so
    every tag at or above the share is reported and none below half of it.
    """
    tags = _post_lines(spark, data_dir).select(F.explode(hashtags(F.col("line"))).alias("hashtag"))
    summary = heavy_hitters(tags, "hashtag", capacity=4000)
    return summary.filter(F.col("approx_count") >= 0.75 * share * F.col("total")).select("hashtag", "approx_count")


def kafka_value_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Kafka record's payload as text, invalid UTF-8 replaced, null kept."""
    return _messages(spark, data_dir).select("topic", "partition", "offset", decode_utf8(F.col("value")).alias("text"))


def kafka_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, offset range, missing offsets, null payloads and time range."""
    msgs = _messages(spark, data_dir)
    per_offset = msgs.groupBy("topic", "partition", "offset").agg(
        F.count("*").alias("_n"), F.count(F.when(F.col("value").isNull(), 1)).alias("_nulls"),
        F.min("timestamp").alias("_t0"), F.max("timestamp").alias("_t1"),
    )
    return per_offset.groupBy("topic", "partition").agg(
        F.sum("_n").cast("bigint").alias("n_records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count("*")).alias("n_missing"),
        F.sum("_nulls").cast("bigint").alias("n_null_values"),
        F.min("_t0").alias("first_ts"),
        F.max("_t1").alias("last_ts"),
    )


def kafka_retry_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets of the posts topic that are not producer retries of an earlier offset."""
    msgs = _messages(spark, data_dir).filter((F.col("topic") == POSTS_TOPIC) & F.col("value").isNotNull())
    return without_retries(msgs)


def kafka_trending_tokens_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time '#'-token counts of the posts topic, computed over the whole table at once."""
    return ranked_tags(hashtag_counts(topic_texts(_messages(spark, data_dir)), "text", mode="token"))


def hashtag_sliding_top(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top k tags of every one-hour window starting each quarter hour, by message time."""
    texts = topic_texts(_messages(spark, data_dir))
    tags = texts.select("timestamp", F.explode(hashtags(F.col("text"))).alias("hashtag"))
    counts = tags.groupBy(F.window("timestamp", "1 hour", "15 minutes").alias("w"), "hashtag").count()
    ranked = top_k_per_group(
        counts.select(F.col("w.start").alias("window_start"), "hashtag", "count"),
        ["window_start"],
        [F.col("count").desc(), F.col("hashtag").asc()],
        k,
    )
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "hashtag", "count")
