"""Separate what a value owes to its row from what it owes to its column: regularised least squares on Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.graph import edges_in_place
from tally.session import staged


def _spread_over_rows(per_row: DataFrame, by_row: DataFrame, parts: int, row: str, column: str, penalty: float) -> DataFrame:
    """Per column, the sum over its rows of (sum of the row's entries) / (number of the row's entries + penalty).

    ``per_row`` has sums and numbers of entries.  They go to where the row's values are kept in ``by_row``.
    """
    shares = per_row.select(row, (F.col("total") / (F.col("n") + penalty)).alias("share")).repartition(parts, row)
    return by_row.join(shares.hint("shuffle_hash"), row).groupBy(column).agg(F.sum("share").alias("spread"))


def column_effects(values: DataFrame, row: str, column: str, value: str, penalty: float, tolerance: float = 1e-6, most_steps: int = 200) -> DataFrame:
    """``(column, n, effect)``: the column effects b that, with row effects a, minimise

        sum of (value - a(row) - b(column))^2  +  penalty * (sum of a^2 + sum of b^2).

    ``values`` has each pair of row and column once.  The row effects are eliminated, and the rest is solved by preconditioned
    conjugate gradients.  Vectors stay tables with one line per column value; only a few sums reach the driver.
    The pairs are kept by row and by column, and each step sends only sums to them.
    The smallest eigenvalue of the system is at least ``penalty``, so the length of the residual bounds the error: no effect
    is off by more than ``tolerance``.
    """
    values = staged(values.select(row, column, F.col(value).alias("entry")), "effect-values")
    sums = values.groupBy(column).agg(F.count("*").alias("n"), F.sum("entry").alias("total"))
    per_row = values.groupBy(row).agg(F.count("*").alias("n"), F.sum("entry").alias("total"))
    rest = F.col("total") - F.col("spread")
    pairs = values.select(row, column)
    with edges_in_place(pairs, row) as (by_row, parts), edges_in_place(pairs, column) as (by_column, _):
        spread = _spread_over_rows(per_row, by_row, parts, row, column, penalty)
        state = sums.join(spread.hint("shuffle_hash"), column).select(
            column, "n", F.lit(0.0).alias("effect"), rest.alias("rest"), (rest / (F.col("n") + penalty)).alias("way")
        )
        state = staged(state, "effects")
        for _ in range(most_steps):
            ways = state.select(column, "way").repartition(parts, column)
            per_row = by_column.join(ways.hint("shuffle_hash"), column).groupBy(row).agg(F.count("*").alias("n"), F.sum("way").alias("total"))
            spread = _spread_over_rows(per_row, by_row, parts, row, column, penalty)
            bent = (F.col("n") + penalty) * F.col("way") - F.col("spread")
            state = staged(state.join(spread.hint("shuffle_hash"), column).withColumn("bent", bent).drop("spread"), "effects")
            weight = F.col("n") + penalty
            sums = state.agg(
                F.sum(F.col("rest") * F.col("rest")).alias("length"),
                F.sum(F.col("rest") * F.col("rest") / weight).alias("now"),
                F.sum(F.col("rest") * F.col("bent") / weight).alias("cross"),
                F.sum(F.col("bent") * F.col("bent") / weight).alias("square"),
                F.sum(F.col("way") * F.col("bent")).alias("curve"),
            ).first()
            if sums.length is None or sums.length <= (tolerance * penalty) ** 2:
                return state.select(column, "n", "effect")
            step = sums.now / sums.curve
            after = sums.now - 2 * step * sums.cross + step * step * sums.square
            rest = F.col("rest") - step * F.col("bent")
            state = state.select(
                column,
                "n",
                (F.col("effect") + step * F.col("way")).alias("effect"),
                rest.alias("rest"),
                (rest / weight + max(after, 0.0) / sums.now * F.col("way")).alias("way"),
            )
    raise RuntimeError(f"no solution within {tolerance} after {most_steps} steps")
