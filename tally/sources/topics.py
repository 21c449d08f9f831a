"""Message topics that stream jobs publish to and read from: Kafka, or a folder where no broker runs.

Both give records with Kafka's columns and take rows with ``value`` and, if wanted, ``key``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources.paths import file_system
from tally.sources.sinks import write_kafka
from tally.sources.streams import KAFKA_SCHEMA, kafka_stream, parquet_stream


@dataclass(frozen=True)
class KafkaTopic:
    """A topic of a Kafka cluster.  A micro-batch that is published again after a failure sends its messages again."""

    servers: str
    name: str

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Send one micro-batch's messages."""
        write_kafka(messages, self.servers, self.name)

    def stream(self, spark: SparkSession) -> DataFrame:
        """The topic's records from its earliest offsets."""
        return kafka_stream(spark, self.servers, self.name, "earliest")


@dataclass(frozen=True)
class FolderTopic:
    """A topic kept as Parquet files under ``folder``; a micro-batch that was published is not published again.

    A batch is written aside and then renamed into place, so readers never see half of it.  That needs a file system
    that renames folders at once, such as HDFS.  Publish from one query only, as batches are known by their number.
    """

    folder: str
    name: str

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Add one micro-batch's messages, unless they are there already."""
        spark = messages.sparkSession
        target = f"{self.folder.rstrip('/')}/messages/{batch_id:09d}"
        fs, path = file_system(spark, target)
        if fs.exists(path):
            return
        aside = f"{self.folder.rstrip('/')}/unfinished/{uuid.uuid4().hex}"
        key = F.col("key") if "key" in messages.columns else F.lit(None).cast("binary")
        messages.select(
            key.alias("key"),
            "value",
            F.lit(self.name).alias("topic"),
            F.lit(0).alias("partition"),
            (F.lit(batch_id).cast("long") * F.lit(1 << 42) + F.monotonically_increasing_id() % (1 << 42)).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        ).write.parquet(aside)
        fs.mkdirs(path.getParent())
        if not fs.rename(file_system(spark, aside)[1], path):
            raise RuntimeError(f"could not move the messages of batch {batch_id} to {target}")

    def stream(self, spark: SparkSession) -> DataFrame:
        """The topic's records from the first, as they are published."""
        fs, path = file_system(spark, f"{self.folder.rstrip('/')}/messages")
        fs.mkdirs(path)
        return parquet_stream(spark, f"{self.folder.rstrip('/')}/messages/*", KAFKA_SCHEMA)

    def records(self, spark: SparkSession) -> DataFrame:
        """All records published so far, as a table."""
        return spark.read.schema(KAFKA_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{self.folder.rstrip('/')}/messages")


Topic = KafkaTopic | FolderTopic
