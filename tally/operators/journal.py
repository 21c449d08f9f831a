"""A table of current rows per key that takes in one unit of input after another, such as the days of an export.

The winning row of each key and unit is kept under ``changes``, and a mark under ``merged`` says that a unit is in the
table.  Reading picks the winner over all merged units, which gives the same rows as merging them one by one.  So taking in
a unit means setting its mark: nothing that is there is rewritten, and a unit is in the table wholly or not at all.  One
Spark job prepares all pending units.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.dedupe import latest_per_key
from tally.sources.paths import file_system


def _marks(spark: SparkSession, target: str) -> dict[str, str]:
    """Merged units, and the folder that holds each."""
    fs, folder = file_system(spark, f"{target.rstrip('/')}/merged")
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    pairs = (name.rpartition("@") for name in names if not name.startswith("."))
    return {unquote(unit): changes for unit, _, changes in pairs}


def merged_units(spark: SparkSession, target: str) -> list[str]:
    """Units that the table holds, in order of their names."""
    return sorted(_marks(spark, target))


def set_mark(fs, mark) -> None:
    """Take one prepared unit into the table; the mark is an empty folder."""
    fs.mkdirs(mark)


def merge_units(spark: SparkSession, target: str, rows: DataFrame, unit: str, keys: Sequence[str], order: Sequence[str]) -> None:
    """Merge the rows of every unit that the table lacks, in ascending order of the units' names.

    Column ``unit`` names the unit of a row; ``order`` says which row of a key wins.  A run that is stopped has merged
    the units up to some point, and the next run goes on with the one after it.
    """
    target = target.rstrip("/")
    done = merged_units(spark, target)
    columns = [name for name in rows.columns if name not in (unit, *keys)]
    named = rows.withColumn(unit, F.col(unit).cast("string")).filter(F.col(unit).isNotNull())
    pending = named.filter(~F.col(unit).isin(done)) if done else named
    changes = uuid.uuid4().hex
    latest_per_key(pending.withColumnRenamed(unit, "unit"), ["unit", *keys], order, columns).write.parquet(f"{target}/changes/{changes}")
    units = spark.read.parquet(f"{target}/changes/{changes}").select("unit").distinct().collect()
    fs, _ = file_system(spark, target)
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    for name in sorted(row.unit for row in units):
        set_mark(fs, new_path(f"{target}/merged/{quote(name, safe='')}@{changes}"))


def read_current(spark: SparkSession, target: str, schema: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The winning row per key over all merged units; empty before the first."""
    units = defaultdict(list)
    for unit, changes in _marks(spark, target).items():
        units[changes].append(unit)
    if not units:
        return spark.createDataFrame([], schema)
    columns = [field.split()[0] for field in schema.split(",")]
    read = spark.read.schema(f"unit string, {schema}")
    parts = [read.parquet(f"{target.rstrip('/')}/changes/{c}").filter(F.col("unit").isin(names)) for c, names in units.items()]
    merged = reduce(DataFrame.unionByName, parts)
    return latest_per_key(merged, keys, order, [name for name in columns if name not in keys]).select(*columns)
