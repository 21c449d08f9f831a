"""Writers: rolling text files, Kafka topics, the console and tables.

Kafka writers take a DataFrame that already holds ``value`` (and optionally
``key``) and only add the connector options; the connector itself must be on
the classpath of the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tally.functions.text import replace_line_breaks

# Posts per file of the rolling text writer.
DEFAULT_LINES_PER_FILE = 100_000


def write_rolling_text(df: DataFrame, column: str, folder: str, lines_per_file: int = DEFAULT_LINES_PER_FILE) -> None:
    """Write one newline-terminated line per row; no file holds more than ``lines_per_file``.

    Line breaks inside a value become one space so that every row stays one line.
    Files are written once and never appended to; Spark picks their names.
    """
    (
        df.select(replace_line_breaks(F.col(column)).alias("value"))
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", lines_per_file)
        .text(folder)
    )


def rolling_text_stream(
    df: DataFrame, column: str, folder: str, checkpoint: str, lines_per_file: int = DEFAULT_LINES_PER_FILE
) -> DataStreamWriter:
    """The streaming form of :func:`write_rolling_text`: append-only text files with a checkpoint."""
    return (
        df.select(replace_line_breaks(F.col(column)).alias("value"))
        .writeStream.format("text")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", lines_per_file)
        .outputMode("append")
    )


def kafka_sink_options(servers: str, topic: str) -> dict[str, str]:
    """Options of Spark's Kafka sink for one topic."""
    if not servers or not topic:
        raise ValueError("bootstrap servers and topic are required")
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def write_kafka(df: DataFrame, servers: str, topic: str) -> None:
    """Publish a batch of ``value`` (and optional ``key``) rows; write errors fail the job."""
    df.write.format("kafka").options(**kafka_sink_options(servers, topic)).save()


def kafka_stream_writer(df: DataFrame, servers: str, topic: str, checkpoint: str, mode: str = "append") -> DataStreamWriter:
    """A checkpointed streaming writer to one Kafka topic."""
    return (
        df.writeStream.format("kafka")
        .options(**kafka_sink_options(servers, topic))
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
    )


def console_writer(df: DataFrame, mode: str = "complete", truncate: bool = True, num_rows: int = 20) -> DataStreamWriter:
    """Print the result table after every micro-batch (for watching a job, not for output)."""
    return (
        df.writeStream.format("console")
        .outputMode(mode)
        .option("truncate", str(truncate).lower())
        .option("numRows", num_rows)
    )


def show(df: DataFrame, n: int = 20, truncate: bool = True) -> None:
    """Print the first ``n`` rows."""
    df.show(n, truncate)
