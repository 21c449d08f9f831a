"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

Distinct counts use Spark's DataSketches HyperLogLog sketch and quantiles its
Greenwald-Khanna aggregate.  Heavy hitters use a Misra-Gries summary (Misra & Gries 1982),
which is mergeable (Agarwal et al. 2012): every task summarises its own rows
into at most ``capacity`` counters, only those counters are shuffled, and a
final reduction brings the merged summary back to ``capacity`` counters.
Every estimate undercounts its key by at most ``total / (capacity + 1)``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.session import checkpoint_root


def approx_distinct(c: Column, lg_k: int = 14) -> Column:
    """HyperLogLog distinct count with 2**lg_k buckets (relative error about 1.04 / 2**(lg_k/2)).

    Uses Spark's DataSketches sketch, whose buffer is one binary value, so
    precise sketches stay cheap to generate code for and to merge; sketches
    of small groups stay exact.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_median(c: Column, accuracy: int = 10_000) -> Column:
    """An element of the data whose rank is within ``n / accuracy`` of the median."""
    return F.percentile_approx(c, 0.5, accuracy)


def _reduce(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    d = counts.nlargest(capacity + 1).iloc[-1]
    kept = counts[counts > d] - d
    return kept


def _summarise(column: str, capacity: int):
    def run(batches):
        counts = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            vc = pdf[column].dropna().value_counts()
            total += int(vc.sum())
            counts = counts.add(vc, fill_value=0).astype("int64")
            if len(counts) > 2 * capacity:
                counts = _reduce(counts, capacity)
        counts = _reduce(counts, capacity)
        keys = [None] + [str(k) for k in counts.index]
        values = [0] + [int(v) for v in counts.values]
        totals = [total] + [0] * len(counts)
        yield pd.DataFrame({"key": keys, "c": values, "t": totals})

    return run


def heavy_hitters(df: DataFrame, column: str, capacity: int = 1000) -> DataFrame:
    """Misra-Gries heavy hitters of a string column: ``(column, approx_count, total)``.

    The merged summaries (at most ``capacity`` rows per task) are checkpointed
    once, so the input is summarised once for the total, the cut and the result.

    ``total`` is the exact number of non-null values; each ``approx_count`` is at
    most its true count and at least the true count minus ``total / (capacity + 1)``.
    """
    partial = df.select(column).mapInPandas(_summarise(column, capacity), "key string, c long, t long")
    checkpoint_root(df.sparkSession)
    partial = partial.groupBy("key").agg(F.sum("c").alias("c"), F.sum("t").alias("t")).checkpoint(eager=True)
    total = partial.filter(F.col("key").isNull()).select(F.coalesce(F.sum("t"), F.lit(0))).scalar()
    merged = partial.filter(F.col("key").isNotNull()).select("key", "c")
    cut_rows = merged.orderBy(F.col("c").desc()).limit(capacity + 1)
    cut = cut_rows.select(
        F.when(F.count("*") > capacity, F.min("c")).otherwise(F.lit(0)).alias("d")
    ).scalar()
    return merged.select(
        F.col("key").alias(column), (F.col("c") - cut).alias("approx_count"), total.alias("total")
    ).filter(F.col("approx_count") > 0)
