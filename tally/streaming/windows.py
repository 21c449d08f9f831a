"""Counts per time window of a stream, without the rows that come too late.

The watermark of a micro-batch is the newest time in all earlier micro-batches minus an allowed delay, and every row is
compared with it.  Spark's own windowed aggregate keeps late rows as long as their window is open, and judges chained ones
by the watermark of the batch before, so the counts are kept here: each micro-batch writes its counts per window, and the
windows that the next watermark passes are summed up and written once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.streaming.runner import appended, batch_folders, batch_path, is_finished, run_available, with_trigger, write_batch

MICROS = 1_000_000
# Newest time up to a micro-batch, its last window, and the first micro-batch with a window that is still open.
MARK = "batch int, newest long, last_window long, first_open int"


@dataclass(frozen=True)
class WindowedCounts:
    """Row counts per window of ``seconds`` and per key, kept under ``out_dir``.

    ``keys`` are column definitions such as ``"tag string"``; a window begins at a multiple of ``seconds`` since 1970 UTC.
    """

    out_dir: str
    seconds: int
    delay_seconds: int
    keys: str = ""

    @property
    def _schema(self) -> str:
        return ", ".join(filter(None, ["window long", self.keys, "count long"]))

    @property
    def _groups(self) -> list[str]:
        return ["window", *(key.split()[0] for key in self.keys.split(",") if key)]

    def _mark(self, spark: SparkSession, batch_ids: range) -> dict:
        """What was noted of some micro-batches: one small row each."""
        folder = f"{self.out_dir}/marks"
        paths = [batch_path(spark, folder, i) for i in batch_ids if is_finished(spark, folder, i)]
        return {r.batch: r for r in spark.read.schema(MARK).parquet(*paths).collect()} if paths else {}

    def _watermark(self, newest: int | None) -> int | None:
        return None if newest is None else newest - self.delay_seconds * MICROS

    def _sums(self, spark: SparkSession, batch_ids: list[int], after: int | None, until: int | None) -> DataFrame:
        """Total counts, in some micro-batches, of the windows that end after one watermark and not after another."""
        end = (F.col("window") + self.seconds) * MICROS
        counts = spark.read.schema(self._schema).parquet(*[batch_path(spark, f"{self.out_dir}/counts", i) for i in batch_ids])
        wanted = F.lit(True) if after is None else end > after
        wanted = wanted if until is None else wanted & (end <= until)
        return counts.filter(wanted).groupBy(*self._groups).agg(F.sum("count").alias("count"))

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = self._mark(spark, range(batch_id - 1, batch_id)).get(batch_id - 1)
        watermark = self._watermark(before.newest) if before else None
        rows = batch.filter("micros IS NOT NULL").persist()
        try:
            newest = rows.agg(F.max("micros")).first()[0]
            kept = rows if watermark is None else rows.filter(F.col("micros") >= watermark)
            window = (F.floor(F.col("micros") / (self.seconds * MICROS)) * self.seconds).alias("window")
            keys = []
            for name in self._groups[1:]:
                is_list = rows.schema[name].dataType.typeName() == "array"
                keys.append((F.explode(name) if is_list else F.col(name)).alias(name))
            write_batch(kept.select(window, *keys).groupBy(*self._groups).agg(F.count("*").alias("count")), f"{self.out_dir}/counts", batch_id)
        finally:
            rows.unpersist()
        newest = max((x for x in (newest, before and before.newest) if x is not None), default=None)
        passed = self._watermark(newest)
        last = self._sums(spark, [batch_id], None, None).agg(F.max("window")).first()[0]
        # Micro-batches whose windows were all closed are not read again.
        first_open = before.first_open if before else batch_id
        lasts = {i: mark.last_window for i, mark in self._mark(spark, range(first_open, batch_id)).items()} | {batch_id: last}
        if passed is not None:
            write_batch(self._sums(spark, sorted(lasts), watermark, passed), f"{self.out_dir}/closed", batch_id)
        still = [i for i, window in lasts.items() if window is not None and (window + self.seconds) * MICROS > passed]
        mark = spark.createDataFrame([(batch_id, newest, last, min(still, default=batch_id + 1))], MARK)
        write_batch(mark.coalesce(1), f"{self.out_dir}/marks", batch_id)

    def start(self, rows: DataFrame, checkpoint: str, trigger: dict | None = None, available: bool = False) -> StreamingQuery:
        """Count a stream with event times in ``micros`` (since 1970) and the keys; a key that is an array counts once per entry.

        Rows without a time are ignored, and rows without entries still move the watermark.
        """
        writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self._add)
        return run_available(writer) if available else with_trigger(writer, trigger).start()

    def closed(self, spark: SparkSession) -> DataFrame:
        """Counts of the windows that the watermark has passed; ``window`` is the start in seconds since 1970."""
        return appended(spark, f"{self.out_dir}/closed", self._schema)

    def still_open(self, spark: SparkSession) -> DataFrame:
        """Counts so far of the windows that later rows can still change; take them as final when the input has ended."""
        done = batch_folders(spark, f"{self.out_dir}/marks")
        last = self._mark(spark, range(done[-1], done[-1] + 1))[done[-1]] if done else None
        if last is None or last.first_open > done[-1]:
            return spark.createDataFrame([], self._schema)
        return self._sums(spark, list(range(last.first_open, done[-1] + 1)), self._watermark(last.newest), None)
