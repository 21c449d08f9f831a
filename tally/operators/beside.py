"""Read a value from the row before or after, per key, without sorting all rows of a key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_beside(rows: DataFrame, keys: Sequence[str], time: str, value: str, name: str, period: int, after: bool = False) -> DataFrame:
    """Add column ``name``: ``value`` of the key's row before this one in ``time``, or after it; null at the end.

    ``time`` is a number that is unique per key, and ``value`` is never null.  Rows are compared within periods of ``period``
    time units; only one value per key and period is carried across, so a key with very many rows is
    spread over its periods.
    """
    rows = rows.withColumn("_period", F.floor(F.col(time) / period))
    look, edge = (F.lead, F.min_by) if after else (F.lag, F.max_by)
    within = Window.partitionBy(*keys, "_period").orderBy(time)
    across = Window.partitionBy(*keys).orderBy("_period")
    edges = rows.groupBy(*keys, "_period").agg(edge(value, time).alias("_edge"))
    edges = edges.select(*keys, "_period", look("_edge").over(across).alias("_outside")).filter("_outside IS NOT NULL")
    looked = rows.withColumn("_inside", look(value).over(within)).join(edges, [*keys, "_period"], "left")
    return looked.withColumn(name, F.coalesce("_inside", "_outside")).drop("_period", "_inside", "_outside")
