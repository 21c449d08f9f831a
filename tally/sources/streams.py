"""Stream readers: landing folders, sockets and Kafka topics.

Each reader returns a streaming DataFrame.  Line sources give one ``value``
string column; the Kafka reader gives Spark's fixed Kafka columns.  Paths,
hosts and topics are always arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns of a record read from Kafka, in Spark's order.
KAFKA_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)


def text_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Whole lines of text files landing in a folder; each file is read once."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def csv_folder_stream(
    spark: SparkSession, folder: str, schema: StructType | str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Headerless CSV files landing in a folder, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files landing in a folder (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def socket_options(host: str, port: int) -> dict[str, str]:
    """Options of Spark's socket source."""
    return {"host": host, "port": str(int(port))}


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket; the source cannot replay, so it suits demos, not recovery."""
    return spark.readStream.format("socket").options(**socket_options(host, port)).load()


def kafka_options(
    servers: str, topic: str, starting_offsets: str = "earliest", fail_on_data_loss: bool = True
) -> dict[str, str]:
    """Options of Spark's Kafka source for one topic from the given starting offsets."""
    if not servers or not topic:
        raise ValueError("bootstrap servers and topic are required")
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Records of one Kafka topic from the given starting offsets (needs the Kafka connector)."""
    return spark.readStream.format("kafka").options(**kafka_options(servers, topic, starting_offsets)).load()
