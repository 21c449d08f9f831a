"""Keyed upserts into a Parquet table that keeps the current row per key.

The target folder holds immutable snapshots (``snapshots/v=N-<id>``, a fresh
folder for every attempt) and a commit log (``_commits``) naming, for every
snapshot, its folder and the units of input merged into it (days, input
tables or micro-batch ids).  Nothing in the target is ever overwritten or
removed.  A merge reads the latest committed snapshot,
combines it with the incoming rows, keeps the winning row per key as a
grouped aggregate, writes the next snapshot and then appends its commit
rows.  Units already in the log are skipped, so re-running a merged day or
replaying a micro-batch changes nothing, and a run stopped between the two
writes leaves an uncommitted snapshot that the next run ignores.  Because
"keep the latest row" is associative and idempotent, merging several pending
units in one commit gives the same table as merging them one at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tally.operators.dedupe import earliest_per_key, latest_per_key


def _commits_path(target: str) -> str:
    return f"{target.rstrip('/')}/_commits"


def _new_snapshot_path(target: str, version: int) -> str:
    return f"{target.rstrip('/')}/snapshots/v={version:06d}-{uuid.uuid4().hex[:12]}"


def _commits(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.parquet(_commits_path(target))
    except AnalysisException:
        return None


def _current(spark: SparkSession, target: str) -> tuple[int, str | None]:
    commits = _commits(spark, target)
    if commits is None:
        return 0, None
    row = commits.orderBy(F.col("version").desc()).select("version", "folder").first()
    return (int(row.version), row.folder) if row else (0, None)


def current_version(spark: SparkSession, target: str) -> int:
    """The latest committed version of the table (0 before the first commit)."""
    return _current(spark, target)[0]


def merged_units(spark: SparkSession, target: str) -> set[str]:
    """Units (as text) already merged into the table."""
    commits = _commits(spark, target)
    if commits is None:
        return set()
    return {r[0] for r in commits.select("unit").distinct().collect()}


def read_current(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The latest committed snapshot, or an empty table of ``schema`` before the first commit."""
    v, folder = _current(spark, target)
    if v == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def upsert(
    spark: SparkSession,
    target: str,
    incoming: DataFrame,
    units: Iterable[str],
    keys: Sequence[str],
    order: Sequence[Column | str],
    schema: str,
    unit_col: str | None = None,
    keep: str = "latest",
    partition_by: Sequence[str] = (),
) -> int:
    """Merge ``incoming`` (the rows of ``units``) into the table; return the new version.

    Units already merged are ignored (rows of theirs are dropped when ``unit_col``
    names the unit of each row); when all are, nothing is written.  ``keep``
    chooses whether the largest (``latest``) or smallest (``earliest``) row in
    ``order`` wins; ``partition_by`` lays the snapshot out in folders by value.
    """
    wanted = sorted({str(u) for u in units})
    commits = _commits(spark, target)
    done: set[str] = set()
    version, folder = 0, None
    if commits is not None:
        done = {r[0] for r in commits.filter(F.col("unit").isin(wanted)).select("unit").distinct().collect()}
        head = commits.orderBy(F.col("version").desc()).select("version", "folder").first()
        if head is not None:
            version, folder = int(head.version), head.folder
    pending = [u for u in wanted if u not in done]
    if not pending:
        return version
    columns = [f.split()[0] for f in schema.split(",")]
    current = spark.createDataFrame([], schema) if folder is None else spark.read.schema(schema).parquet(folder)
    payload = [c for c in columns if c not in keys]
    if unit_col is not None:
        incoming = incoming.filter(F.col(unit_col).cast("string").isin(pending))
    combined = current.unionByName(incoming.select(*columns))
    pick = latest_per_key if keep == "latest" else earliest_per_key
    merged = pick(combined, keys, order, payload).select(*columns)
    version += 1
    folder = _new_snapshot_path(target, version)
    writer = merged.write.mode("errorifexists")
    if partition_by:
        merged = merged.hint("rebalance", *partition_by)
        writer = merged.write.mode("errorifexists").partitionBy(*partition_by)
    writer.parquet(folder)
    log = spark.createDataFrame([(version, u, folder) for u in pending], "version int, unit string, folder string")
    log.coalesce(1).write.mode("append").parquet(_commits_path(target))
    return version


def delete_keys(
    spark: SparkSession,
    target: str,
    doomed: DataFrame,
    keys: Sequence[str],
    unit: str,
    schema: str,
    partition_by: Sequence[str] = (),
) -> int:
    """Remove every row whose key appears in ``doomed`` as a new snapshot; return the version.

    ``unit`` names this pass in the commit log, so repeating a pass changes
    nothing; a pass with a new unit (new notices or newly landed rows) runs again.
    """
    commits = _commits(spark, target)
    if commits is None:
        return 0
    if not commits.filter(F.col("unit") == unit).isEmpty():
        return current_version(spark, target)
    version, folder = _current(spark, target)
    columns = [f.split()[0] for f in schema.split(",")]
    kept = spark.read.schema(schema).parquet(folder).join(doomed.select(*keys).distinct(), list(keys), "left_anti")
    kept = kept.select(*columns)
    version += 1
    new_folder = _new_snapshot_path(target, version)
    if partition_by:
        kept.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(new_folder)
    else:
        kept.write.mode("errorifexists").parquet(new_folder)
    log = spark.createDataFrame([(version, unit, new_folder)], "version int, unit string, folder string")
    log.coalesce(1).write.mode("append").parquet(_commits_path(target))
    return version
