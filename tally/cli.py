"""Command-line entry points: ``python -m tally.cli <job> ...``.

Batch jobs read raw inputs (text files, CSV exports, JSON feed files) from a
path argument and write Parquet results to an output folder; stream jobs
take a landing folder, a socket host and port, or Kafka servers and a topic,
and run until stopped.  The master comes from ``spark-submit``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from tally.plans import feed, graph, posts, ratings, text
from tally.session import build_session
from tally.sources.files import read_lines
from tally.sources.sinks import rolling_text_stream
from tally.sources.streams import socket_stream, text_folder_stream
from tally.sources.topics import FolderTopic, KafkaTopic
from tally.streaming import jobs
from tally.streaming.runner import with_trigger
from tally.streaming.trends import start_publishing, start_ranking

STREAM_JOBS = ["stream-word-count", "trending-hashtags", "kafka-trending-tokens", "publish-counts", "publish-posts", "post-trends", "rolling-text"]


def _batch(args) -> None:
    spark = build_session(f"tally-{args.job}")
    if args.job == "word-count":
        lines = read_lines(spark, args.input, "line")
        result = text.word_counts(lines, keep_empty=args.keep_empty)
    elif args.job == "word-count-csv":
        result = text.word_count_csv(spark, args.input)
    elif args.job == "rating-histogram":
        result = ratings.rating_histogram_csv(spark, args.input)
    elif args.job == "degrees":
        result = graph.degrees(graph.parse_adjacency(read_lines(spark, args.input), "value", keep_empty=args.keep_empty))
    elif args.job == "hashtags":
        counts = posts.hashtag_counts(read_lines(spark, args.input, "line"), mode=args.mode)
        result = posts.ranked_tags(counts)
    elif args.job == "top-connected":
        adjacency = graph.parse_adjacency(read_lines(spark, args.input), "value")
        names = graph.parse_names(read_lines(spark, args.names))
        joined = graph.named_degrees(adjacency, names)
        result = joined.orderBy(F.col("degree").desc(), "node_id", "name").limit(args.k)
    elif args.job == "feed-ingest":
        lines = read_lines(spark, args.input, "line").withColumn("received_at", F.current_timestamp())
        feed.ingest(spark, lines, args.output, match=args.match)
        return
    else:
        raise SystemExit(f"unknown batch job {args.job}")
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.k, truncate=False)


def _stream(args) -> None:
    spark = build_session(f"tally-{args.job}")
    if args.folder:
        lines = text_folder_stream(spark, args.folder, 1 if args.job == "trending-hashtags" else None)
    elif args.host:
        lines = socket_stream(spark, args.host, args.port)
    else:
        lines = None
    once = {"availableNow": True} if args.once else None
    if not args.output and not args.console:
        raise SystemExit("give --output, or --console to print the results")
    if args.job == "kafka-trending-tokens" and args.console:
        posts = KafkaTopic(args.servers, args.topic)
        query = start_ranking(spark, posts, args.checkpoint, args.output, trigger=once or jobs.KAFKA_TRIGGER)
    elif args.job == "post-trends":
        posts = KafkaTopic(args.servers, args.topic) if args.servers else FolderTopic(f"{args.output}/posts", "posts")
        counts = KafkaTopic(args.servers, args.to_topic) if args.servers else FolderTopic(f"{args.output}/counts", "counts")
        feed = lines.select(F.current_timestamp().alias("received_at"), F.col("value").alias("line"))
        out, checkpoint = args.output.rstrip("/"), args.checkpoint.rstrip("/")
        first = start_publishing(feed, posts, f"{out}/quarantine", f"{out}/archive", f"{checkpoint}/posts", trigger=once)
        if args.once:
            first.awaitTermination()
        query = start_ranking(
            spark, posts, f"{checkpoint}/ranking", f"{out}/ranking", counts, args.console, trigger=once or jobs.KAFKA_TRIGGER
        )
        spark.streams.awaitAnyTermination()
    elif args.console:
        if args.job not in ("stream-word-count", "trending-hashtags"):
            raise SystemExit(f"{args.job} cannot print to the console")
        query = jobs.live_console(lines, args.job, args.checkpoint, once)
    elif args.job == "stream-word-count":
        query = jobs.live_word_count(spark, lines, args.output, args.checkpoint, once)
    elif args.job == "trending-hashtags":
        query = jobs.live_trending_hashtags(spark, lines, args.output, args.checkpoint, once)
    elif args.job == "kafka-trending-tokens":
        query = jobs.live_kafka_trending_tokens(spark, args.servers, args.topic, args.output, args.checkpoint, once or jobs.KAFKA_TRIGGER)
    elif args.job == "publish-counts":
        query = jobs.live_publish_counts(
            spark, args.servers, args.topic, args.to_topic, args.output, args.checkpoint, once or jobs.KAFKA_TRIGGER
        )
    elif args.job == "publish-posts":
        query = jobs.live_publish_posts(lines, args.servers, args.to_topic, args.output, args.checkpoint, once)
    elif args.job == "rolling-text":
        query = with_trigger(rolling_text_stream(lines, "value", args.output, args.checkpoint), once).start()
    else:
        raise SystemExit(f"unknown stream job {args.job}")
    query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one batch or stream job."""
    parser = argparse.ArgumentParser(prog="tally")
    sub = parser.add_subparsers(dest="kind", required=True)

    batch = sub.add_parser("batch", help="run a batch job over files")
    batch.add_argument(
        "job", choices=["word-count", "word-count-csv", "rating-histogram", "degrees", "hashtags", "top-connected", "feed-ingest"]
    )
    batch.add_argument("input", help="input file, folder or glob")
    batch.add_argument("--names", help="name list for top-connected")
    batch.add_argument("--output", help="output folder (Parquet); prints the first rows when omitted")
    batch.add_argument("--k", type=int, default=20)
    batch.add_argument("--keep-empty", action="store_true")
    batch.add_argument("--match", choices=["all", "any"], default="all")
    batch.add_argument("--mode", choices=["strict", "token"], default="strict", help="real hashtags or '#'-tokens")
    batch.set_defaults(run=_batch)

    stream = sub.add_parser("stream", help="run a streaming job until stopped")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("--folder", help="landing folder of text files")
    stream.add_argument("--host")
    stream.add_argument("--port", type=int)
    stream.add_argument("--servers", help="Kafka bootstrap servers")
    stream.add_argument("--topic", help="Kafka topic to read")
    stream.add_argument("--to-topic", help="Kafka topic to publish to")
    stream.add_argument("--output", help="folder for the results of every micro-batch")
    stream.add_argument("--console", action="store_true", help="print the results instead of writing them")
    stream.add_argument("--once", action="store_true", help="process what is there, then stop")
    stream.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    stream.set_defaults(run=_stream)

    args = parser.parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main()
