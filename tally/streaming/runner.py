"""Running streams: triggers, idempotent per-batch outputs and reading results back.

Complete-mode results are written by ``foreachBatch`` as one snapshot folder
per micro-batch (``batch=N``), each write in its own ``attempt=<id>``
subfolder.  A replayed micro-batch whose earlier attempt finished is skipped,
and readers take one finished attempt per batch, so output is exactly once
although the sink runs at least once, and nothing is ever overwritten.
Readers of complete-mode output take the newest batch; append-mode outputs
use the same layout with each batch holding only its own rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tally.session import work_path
from tally.sources.paths import file_system, finished_subfolders


def _batch_base(out_dir: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/batch={batch_id:09d}"


def batch_folders(spark: SparkSession, out_dir: str) -> list[int]:
    """Micro-batch ids that have a finished output attempt under ``out_dir``."""
    fs, p = file_system(spark, out_dir)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            if finished_subfolders(spark, status.getPath().toString(), "attempt="):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def batch_path(spark: SparkSession, out_dir: str, batch_id: int) -> str:
    """The finished attempt of a micro-batch's output."""
    base = _batch_base(out_dir, batch_id)
    return f"{base}/{finished_subfolders(spark, base, 'attempt=')[0]}"


def is_finished(spark: SparkSession, out_dir: str, batch_id: int) -> bool:
    """Whether a micro-batch has a finished output attempt."""
    return bool(finished_subfolders(spark, _batch_base(out_dir, batch_id), "attempt="))


def write_batch(
    rows: DataFrame, out_dir: str, batch_id: int, write: Callable[[DataFrame, str], None] = lambda rows, path: rows.write.parquet(path)
) -> None:
    """Write one micro-batch's rows once, as Parquet unless ``write`` says how: a batch with a finished attempt is skipped."""
    spark = rows.sparkSession
    base = _batch_base(out_dir, batch_id)
    if is_finished(spark, out_dir, batch_id):
        return
    write(rows, f"{base}/attempt={uuid.uuid4().hex[:12]}")


def snapshot_writer(
    out_dir: str, prepare: Callable[[DataFrame], DataFrame] | None = None, send: Callable[[DataFrame], None] | None = None
):
    """A ``foreachBatch`` function writing each micro-batch (optionally transformed) to its own folder.

    ``send`` also gets the rows, before they are written; a batch that was finished is not sent again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if is_finished(batch.sparkSession, out_dir, batch_id):
            return
        if prepare is None and send is None:
            write_batch(batch, out_dir, batch_id)
            return
        # A sort or a second output would compute the batch, and with it the stream's state, again.
        batch = batch.persist()
        try:
            rows = prepare(batch) if prepare else batch
            if send:
                send(rows)
            write_batch(rows, out_dir, batch_id)
        finally:
            batch.unpersist()

    return write


def latest_snapshot(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The newest complete-mode snapshot, or an empty table before the first batch."""
    ids = batch_folders(spark, out_dir)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(spark, out_dir, ids[-1]))


def appended(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All rows of an append-mode output written one folder per micro-batch."""
    ids = batch_folders(spark, out_dir)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[batch_path(spark, out_dir, i) for i in ids])


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments, e.g. ``{"processingTime": "180 seconds"}``."""
    return writer.trigger(**trigger) if trigger else writer


def run_available(writer: DataStreamWriter, timeout: float | None = None) -> StreamingQuery:
    """Process everything available now, then stop; raise the query's error if it failed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    if query.isActive:
        query.stop()
    return query


@contextmanager
def state_per_core(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in no more partitions than the cluster has cores.

    Each partition of the state is loaded and saved in every micro-batch, which is most of the time of a stream of many small ones.
    A stream that resumes from a checkpoint keeps the partitions it began with.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_or_new(spark: SparkSession, checkpoint: str | None, name: str) -> str:
    """The given checkpoint folder, or a fresh one under the session's checkpoint root."""
    return checkpoint or work_path(spark, f"{name}-checkpoint")


def output_or_new(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """The given output folder, or a fresh one under the session's checkpoint root."""
    return out_dir or work_path(spark, f"{name}-output")
