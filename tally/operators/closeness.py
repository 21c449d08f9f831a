"""Mean distances from every node of a graph at once, by sketches of what each node reaches in t steps."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.graph import both_directions, component_stars
from tally.session import staged

# Nodes whose sketches one task joins at most.
PART_NODES = 32_768
SORT_ABOVE = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"


@contextmanager
def _joined_in_memory(spark: SparkSession) -> Iterator[None]:
    """Sketches of a part are joined in memory; by default Spark would sort all that are sent, once there are over 128 nodes."""
    before = spark.conf.get(SORT_ABOVE)
    spark.conf.set(SORT_ABOVE, str(2 * PART_NODES))
    try:
        yield
    finally:
        spark.conf.set(SORT_ABOVE, before)


def mean_distances(edges: DataFrame, log_registers: int = 12) -> DataFrame:
    """``(node_id, mean_hops)``: the estimated mean number of steps from each node to all others of its component.

    ``edges`` has every undirected edge once, as ``src, dst``.  Each node keeps a HyperLogLog sketch of the nodes within t steps,
    and one more step is the union with its neighbours' sketches; the rounds end when nothing new is reached.  The mean is
    the sum over t of the share of the component that is farther than t steps.  Shares at 0 and 1 steps and the
    component's size are exact; others are estimates relative to the node's last one, whose error is about
    1.04 / 2 ** (log_registers / 2).
    """
    directed = staged(both_directions(edges), "directed-edges")
    stars = component_stars(edges)
    nodes = directed.groupBy(F.col("src").alias("node_id")).agg(F.count("*").alias("degree"))
    named = nodes.join(stars, nodes.node_id == stars.node, "left").select("node_id", "degree", F.coalesce("component", "node_id").alias("component"))
    sizes = named.groupBy("component").agg(F.count("*").alias("size"))
    nodes = staged(named.join(sizes, "component").select("node_id", "degree", "size"), "nodes")
    near = directed.unionByName(nodes.select(F.col("node_id").alias("src"), F.col("node_id").alias("dst")))
    sketch = F.hll_sketch_agg("dst", F.lit(log_registers)).alias("sketch")
    reached = staged(near.groupBy(F.col("src").alias("node_id")).agg(sketch).withColumn("counts", F.array(F.hll_sketch_estimate("sketch"))), "reached")
    # A sketch is sent once to every part that has neighbours of its node, not once along every edge.
    parts = max(edges.sparkSession.sparkContext.defaultParallelism, math.ceil(nodes.count() / PART_NODES))
    part = F.pmod(F.xxhash64("src"), F.lit(parts)).cast("int").alias("part")
    receivers = staged(directed.groupBy(F.col("dst").alias("node_id"), part).agg(F.collect_list("src").alias("neighbours")), "receivers")
    reached = reached.withColumn("changed", F.lit(True))
    total = None
    while True:
        sent = receivers.join(reached.filter("changed").select("node_id", "sketch"), "node_id").repartitionById(parts, F.col("part"))
        passed = sent.select("part", F.explode("neighbours").alias("node_id"), "sketch")
        joined = passed.groupBy("part", "node_id").agg(F.hll_union_agg("sketch").alias("theirs")).drop("part")
        wider = F.when(F.col("theirs").isNull(), F.col("sketch")).otherwise(F.hll_union("sketch", "theirs"))
        joined = reached.join(joined, "node_id", "left").select("node_id", "counts", "sketch", wider.alias("wider"))
        with _joined_in_memory(edges.sparkSession):
            reached = staged(
                joined.select(
                    "node_id",
                    F.col("wider").alias("sketch"),
                    F.concat("counts", F.array(F.hll_sketch_estimate("wider"))).alias("counts"),
                    (F.col("wider") != F.col("sketch")).alias("changed"),
                ),
                "reached",
            )
        # Registers only grow, so equal sums mean that no sketch changed.
        before, total = total, reached.agg(F.sum(F.element_at("counts", -1))).first()[0]
        if total is None or total == before:
            break
    others = F.col("size") - 1
    beyond = F.aggregate(
        F.slice("counts", 2, F.size("counts")), F.lit(0.0), lambda sum_, n: sum_ + F.greatest(1 - n / F.element_at("counts", -1), F.lit(0.0))
    )
    mean = 1 + (others - F.col("degree")) / others + beyond * F.col("size") / others
    return reached.join(nodes, "node_id").select("node_id", F.when(F.col("degree") == others, 1.0).otherwise(mean).alias("mean_hops"))
