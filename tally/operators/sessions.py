"""Gap-based sessions per key that stay balanced when one key holds a large share of rows.

A window partitioned by key would sort a hot key's rows in one task.  Instead
rows are first reduced to distinct ``(key, time)`` with counts, then range
partitioned on ``(key, time)`` so that a hot key is spread over many
contiguous partitions.  Each task cuts its sorted slice into session
fragments with pandas; only the first and last fragment of a slice can
continue into a neighbouring slice, so those few edge fragments (two per
partition at most) are stitched together in a second, small pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.session import checkpoint_root

_FRAGMENT_SCHEMA = "k long, start long, end long, n long, edge boolean"


def _cut(gap: int):
    columns = ["k", "start", "end", "n", "edge"]

    def run(batches):
        carry = None  # the open fragment: [k, start, end, n, edge]
        first = True
        for pdf in batches:
            if pdf.empty:
                continue
            k = pdf["k"].to_numpy()
            t = pdf["t"].to_numpy()
            n = pdf["n"].to_numpy()
            brk = np.ones(len(pdf), dtype=bool)
            brk[1:] = (k[1:] != k[:-1]) | (t[1:] - t[:-1] > gap)
            if carry is not None:
                brk[0] = bool(k[0] != carry[0] or t[0] - carry[2] > gap)
            groups = (
                pd.DataFrame({"g": np.cumsum(brk), "k": k, "t": t, "n": n})
                .groupby("g", sort=True)
                .agg(k=("k", "first"), start=("t", "min"), end=("t", "max"), n=("n", "sum"))
                .to_numpy()
            )
            if carry is not None and not brk[0]:
                carry[2] = int(groups[0][2])
                carry[3] += int(groups[0][3])
                groups = groups[1:]
            done = []
            for g in groups:
                if carry is not None:
                    done.append(carry)
                carry = [int(g[0]), int(g[1]), int(g[2]), int(g[3]), first]
                first = False
            if done:
                yield pd.DataFrame(done, columns=columns)
        if carry is not None:
            carry[4] = True
            yield pd.DataFrame([carry], columns=columns)

    return run


def gap_sessions(df: DataFrame, key: str, time_col: str, gap: int, partitions: int | None = None) -> DataFrame:
    """Sessions of rows per integer key, split where consecutive times differ by more than ``gap``.

    Returns ``(key, session_start, session_end, n)`` with integer times; rows with
    equal times share a session.
    """
    spark = df.sparkSession
    counted = df.groupBy(F.col(key).alias("k"), F.col(time_col).alias("t")).agg(F.count("*").alias("n"))
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counted.repartitionByRange(n_parts, "k", "t").sortWithinPartitions("k", "t")
    checkpoint_root(spark)
    fragments = ranged.mapInPandas(_cut(gap), _FRAGMENT_SCHEMA).checkpoint(eager=True)
    interior = fragments.filter(~F.col("edge")).select("k", "start", "end", "n")
    edges = fragments.filter(F.col("edge"))
    order = Window.orderBy("k", "start")
    prev_k = F.lag("k").over(order)
    prev_end = F.lag("end").over(order)
    opens = F.when(prev_k.isNull() | (prev_k != F.col("k")) | (F.col("start") - prev_end > gap), 1).otherwise(0)
    stitched = (
        edges.withColumn("_open", opens)
        .withColumn("_sid", F.sum("_open").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("_sid")
        .agg(F.first("k").alias("k"), F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n"))
        .select("k", "start", "end", "n")
    )
    return interior.unionByName(stitched).select(
        F.col("k").alias(key), F.col("start").alias("session_start"), F.col("end").alias("session_end"), "n"
    )
