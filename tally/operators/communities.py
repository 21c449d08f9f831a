"""Communities of a graph: groups of nodes with more edges inside than chance would give.

Nodes move to the neighbouring community that raises modularity most, all at once and a random half per
round; then every community becomes one node and the moves start again (Blondel and others, 2008).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.graph import both_directions
from tally.session import staged

LEAST_GAIN = 1e-4
PATIENCE = 3


def _moved(links: DataFrame, places: DataFrame, twice: float, turn: int) -> DataFrame:
    """Every node with its community, the one it moves to, and what modularity is summed from."""
    theirs = links.join(places.select(F.col("node").alias("dst"), "community"), "dst")
    near = theirs.select(F.col("src").alias("node"), "community", "weight").unionByName(
        places.select("node", "community", F.lit(0.0).alias("weight"))
    )
    near = near.groupBy("node", "community").agg(F.sum("weight").alias("weight"))
    totals = places.groupBy("community").agg(F.sum("degree").alias("total"))
    own = places.select("node", F.col("community").alias("own"), "degree")
    stays = F.col("community") == F.col("own")
    score = F.col("weight") - F.col("degree") * (F.col("total") - F.when(stays, F.col("degree")).otherwise(0.0)) / twice
    best = near.join(totals, "community").join(own, "node").withColumn("score", score).groupBy("node", "own", "degree").agg(
        F.max(F.struct("score", "community")).alias("best"),
        F.max(F.when(stays, F.col("score"))).alias("score"),
        F.max(F.when(stays, F.col("weight"))).alias("inside"),
        F.max(F.when(stays, F.col("total"))).alias("total"),
    )
    moves = (F.col("best.score") > F.col("score") + 1e-9) & (F.xxhash64("node", F.lit(turn)) % 2 == 0)
    return best.select(
        "node", "own", "degree", "inside", "total", F.when(moves, F.col("best.community")).otherwise(F.col("own")).alias("community"),
    )


def _settled(links: DataFrame, nodes: DataFrame, twice: float) -> tuple[DataFrame, float, float]:
    """The best division that rounds of moves find, its modularity, and that of every node by itself."""
    linked = links.agg(F.sum("weight")).first()[0] or 0.0
    places, first, best, found, idle, turn = nodes.withColumn("community", F.col("node")), None, None, None, 0, 0
    while idle < PATIENCE:
        moved = staged(_moved(links, places, twice, turn), "communities")
        inside, squares = moved.agg(F.sum("inside"), F.sum(F.col("degree") * F.col("total"))).first()
        quality = (twice - linked + inside) / twice - squares / twice**2
        first = quality if first is None else first
        idle = 0 if best is None or quality > best + LEAST_GAIN else idle + 1
        if best is None or quality > best:
            best, found = quality, moved.select("node", F.col("own").alias("community"), "degree")
        places, turn = moved.select("node", "community", "degree"), turn + 1
    return found, best, first


def communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node_id, community)``: every node with the smallest node id of its community.

    ``nodes`` has ``node_id``; ``edges`` has every undirected edge once, as ``src, dst``, without loops.  A node without edges
    is alone, and no community spans two connected components.  The driver sees two sums a round.
    """
    links = staged(both_directions(edges).withColumn("weight", F.lit(1.0)), "links")
    twice = float(links.count())
    places = links.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("degree"))
    members = places.select(F.col("node").alias("node_id"), "node")
    while twice:
        found, best, first = _settled(links, places, twice)
        if best <= first + LEAST_GAIN:
            break
        named = found.select("node", "community")
        members = staged(members.join(named, "node").select("node_id", F.col("community").alias("node")), "members")
        places = staged(found.groupBy(F.col("community").alias("node")).agg(F.sum("degree").alias("degree")), "places")
        ends = links.join(named.toDF("src", "a"), "src").join(named.toDF("dst", "b"), "dst").filter("a != b")
        links = staged(ends.groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.sum("weight").alias("weight")), "links")
    names = members.groupBy("node").agg(F.min("node_id").alias("community"))
    named = members.join(names, "node").select("node_id", "community")
    return nodes.join(named, "node_id", "left").select("node_id", F.coalesce("community", "node_id").alias("community"))
