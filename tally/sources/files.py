"""Batch readers: Parquet tables, text files one row per line, and CSV.

Every reader returns a plain DataFrame; jobs never see where rows came from.
Line sources are normalised to a single string column so that text jobs can
take a text file, a CSV column or a table column alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that scans as far fewer tasks than the cluster has cores.

    A table written as one large row group is read by a single task; a
    round-robin repartition lets every core tokenise and pre-aggregate.  Only
    inputs scanning as fewer tasks than half the cores are spread: Spark
    splits large tables into one task per 128 MB, so those never qualify and
    pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < max(2, cores // 2):
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str, spread_narrow: bool = False) -> DataFrame:
    """One Parquet table of a data folder; filters and projections reach the scan.

    Jobs with heavy per-row work (JSON parsing, regular expressions,
    tokenising) pass ``spread_narrow`` so a table stored as one large row group
    is still parsed by every core; light per-row jobs skip the extra shuffle.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return spread(df) if spread_narrow else df


def input_version(spark: SparkSession, path: str) -> str:
    """A name for the files now under ``path``; it changes when one is added, replaced or removed."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    number, mark = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
    return f"{path}@{number}-{mark}"


def read_lines(spark: SparkSession, path: str, column: str = "value", with_file: bool = False) -> DataFrame:
    """Text files (a file, folder or glob) as one row per line, line breaks removed."""
    df = spark.read.text(path)
    if with_file:
        df = df.withColumn("file_name", F.input_file_name())
    return df.withColumnRenamed("value", column) if column != "value" else df


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with column types inferred from the data (costs one extra pass)."""
    return spark.read.csv(path, header=True, inferSchema=True)


def read_csv_schema(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Headerless CSV with a declared schema: surplus fields are dropped, blank lines skipped."""
    return spark.read.schema(schema).csv(path)
