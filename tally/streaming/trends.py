"""The live route from the raw post feed to ranked trends, as two streams joined by a topic.

:func:`start_publishing` validates and filters the feed and publishes the accepted texts; :func:`start_ranking` reads them from
the topic and ranks their '#'-tokens.  Each can be stopped and started again on its own checkpoint without changing
the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.functions.feed import OK
from tally.functions.kafka import encode_utf8
from tally.plans.feed import classify, text_of_accepted
from tally.sources.sinks import DEFAULT_LINES_PER_FILE, write_rolling_text
from tally.sources.topics import FolderTopic, Topic
from tally.streaming.jobs import KAFKA_TRIGGER, count_messages, kafka_texts, ranked, running_tag_counts, table_stream
from tally.streaming.runner import (
    is_finished,
    latest_snapshot,
    output_or_new,
    run_available,
    with_trigger,
    write_batch,
)


def print_all(rows: DataFrame) -> None:
    """Print every row in full, tab-separated, fetching one partition at a time."""
    print("\t".join(rows.columns))
    for row in rows.toLocalIterator():
        print(*row, sep="\t")
    print(flush=True)


def start_publishing(
    feed: DataFrame,
    posts: Topic,
    quarantine_dir: str,
    archive_dir: str,
    checkpoint: str,
    lines_per_file: int = DEFAULT_LINES_PER_FILE,
    trigger: dict | None = None,
    available: bool = False,
    **filters,
) -> StreamingQuery:
    """Publish the text of every accepted post that passes the filters, and archive it in text files.

    ``feed`` is a stream of ``received_at, line``; rejected lines go to ``quarantine_dir`` with their reason.  The quarantine
    is written last and marks a micro-batch as done.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if is_finished(batch.sparkSession, quarantine_dir, batch_id):
            return
        classified = classify(batch).persist()
        try:
            texts = text_of_accepted(classified, **filters)
            if not is_finished(batch.sparkSession, archive_dir, batch_id):
                posts.publish(texts.select(encode_utf8(F.col("text")).alias("value")), batch_id)
                write_batch(texts, archive_dir, batch_id, lambda rows, path: write_rolling_text(rows, "text", path, lines_per_file))
            write_batch(classified.filter(F.col("reason") != OK).select("received_at", "line", "reason"), quarantine_dir, batch_id)
        finally:
            classified.unpersist()

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return run_available(writer) if available else with_trigger(writer, trigger).start()


def start_ranking(
    spark: SparkSession,
    posts: Topic,
    checkpoint: str,
    out_dir: str | None = None,
    counts: Topic | None = None,
    show: bool = True,
    trigger: dict | None = KAFKA_TRIGGER,
    available: bool = False,
) -> StreamingQuery:
    """Rank the '#'-tokens of all posts in a topic after every micro-batch.

    The whole ranking is printed, published to topic ``counts`` (a message per token) and written to ``out_dir``, each if
    wanted.  A micro-batch whose ranking was written is not repeated after a restart.
    """
    tokens = running_tag_counts(kafka_texts(posts.stream(spark), posts.name), "text", mode="token")

    def write(batch: DataFrame, batch_id: int) -> None:
        if out_dir and is_finished(batch.sparkSession, out_dir, batch_id):
            return
        ranking = batch.persist()
        try:
            if show:
                print_all(ranking)
            if counts:
                counts.publish(count_messages(ranking), batch_id)
            if out_dir:
                write_batch(ranking, out_dir, batch_id)
        finally:
            ranking.unpersist()

    writer = ranked(tokens, "hashtag").writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return run_available(writer) if available else with_trigger(writer, trigger).start()


def live_post_trends(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    posts: Topic | None = None,
    counts: Topic | None = None,
    **filters,
) -> DataFrame:
    """Run the whole route over ``feed_lines`` read as a stream and return the final ranking.

    Topics default to folders under ``root``, which also gets the quarantine, the archive, the rankings and the
    checkpoints.  Called again with the same ``root``, both streams resume where they stopped.
    """
    root = (root or output_or_new(spark, None, "live_post_trends")).rstrip("/")
    posts = posts or FolderTopic(f"{root}/posts", "posts")
    counts = counts or FolderTopic(f"{root}/counts", "counts")
    feed = table_stream(spark, data_dir, "feed_lines")
    start_publishing(feed, posts, f"{root}/quarantine", f"{root}/archive", f"{root}/checkpoints/posts", available=True, **filters)
    start_ranking(spark, posts, f"{root}/checkpoints/ranking", f"{root}/ranking", counts, available=True)
    return latest_snapshot(spark, f"{root}/ranking", "hashtag string, count long").orderBy(F.col("count").desc(), "hashtag")
