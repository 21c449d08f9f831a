"""Keep one row per key, chosen by an ordering, as a grouped aggregate.

``max(struct(order..., payload...))`` picks the winning row in the same
partial-then-final aggregation Spark uses for counts, so a key holding a
third of all rows is reduced inside every map task before the shuffle.  A
window with ``row_number`` would instead sort all of that key's rows in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], payload: Sequence[str], largest: bool):
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)] + [F.col(p).alias(p) for p in payload]
    agg = F.max if largest else F.min
    best = agg(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], payload: Sequence[str]) -> DataFrame:
    """Per key, the payload of the row that is largest in ``order`` (compared left to right)."""
    return _pick(df, keys, order, payload, largest=True)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], payload: Sequence[str]) -> DataFrame:
    """Per key, the payload of the row that is smallest in ``order`` (compared left to right)."""
    return _pick(df, keys, order, payload, largest=False)
