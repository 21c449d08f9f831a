"""Counting and ranking operators.

Counts are grouped aggregates, so Spark computes a partial count in every map
task before the shuffle; a hot key costs one row per task, not one per
occurrence.  Global top-k uses ``orderBy().limit()``, which Spark plans as a
per-task top-k followed by a merge of k rows per task, and per-group top-k
uses a ranked window whose ``rank <= k`` filter Spark pushes below the
shuffle as a group limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_tokens(df: DataFrame, tokens: Column, name: str) -> DataFrame:
    """One row per distinct element of an array column over all rows: ``(name, count)``."""
    return df.select(F.explode(tokens).alias(name)).groupBy(name).count()


def value_histogram(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value of a column, ascending with nulls first: ``(column, count)``."""
    return df.groupBy(column).count().orderBy(F.col(column).asc_nulls_first())


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first k rows in ``order``, optionally numbered 1..k in a ``rank`` column.

    The rank window runs over the k rows that are left after the limit.
    """
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    ranked = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *[c for c in df.columns]).orderBy(rank_col)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first k rows of every group in ``order``, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
