"""Graph operators over adjacency-list lines: degrees, edges, and iterative algorithms.

An adjacency line is a head id followed by the ids it appears with.  The
graph stays a pair of DataFrames (``nodes(node_id)`` and undirected
``edges(src, dst)`` with ``src < dst``); there is no graph library.

Iterative algorithms (breadth-first search, connected components, PageRank)
run one join-and-aggregate per round and checkpoint the state to the
session's checkpoint folder every round, so the plan never grows and a lost
executor only costs the current round.  Triangle counting orients every
edge from the lower- to the higher-degree end, which bounds each node's
out-list by the square root of twice the edge count, and intersects the two
out-lists of each edge instead of enumerating pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.text import space_split
from tally.session import checkpoint_root, staged

# Edges that one partition of a graph holds at most, but for those of a hub.
PARTITION_EDGES = 4_000_000


def parse_adjacency(lines: DataFrame, column: str = "value", keep_empty: bool = False) -> DataFrame:
    """``(head, mentions)`` per line, split on U+0020.

    Without ``keep_empty`` empty pieces are dropped and lines with no piece left are
    ignored; with it every piece counts and a blank line heads the empty id.
    """
    pieces = space_split(F.col(column), keep_empty=keep_empty)
    parsed = lines.select(pieces.alias("_p"))
    if not keep_empty:
        parsed = parsed.filter(F.size("_p") > 0)
    return parsed.select(
        F.get(F.col("_p"), 0).alias("head"),
        F.slice(F.col("_p"), 2, F.greatest(F.size("_p") - 1, F.lit(0))).alias("mentions"),
    )


def degrees(adjacency: DataFrame) -> DataFrame:
    """Mentions summed over the lines each head heads: ``(node_id, degree)``."""
    return adjacency.groupBy(F.col("head").alias("node_id")).agg(
        F.sum(F.size("mentions")).cast("bigint").alias("degree")
    )


def mention_pairs(adjacency: DataFrame) -> DataFrame:
    """One row per mention that is not a self-loop: ``(head, mention)``."""
    return adjacency.select("head", F.explode("mentions").alias("mention")).filter(
        F.col("mention") != F.col("head")
    )


def undirected_edges(adjacency: DataFrame) -> DataFrame:
    """Distinct undirected edges ``(src, dst)`` with ``src < dst``; self-loops dropped."""
    pairs = mention_pairs(adjacency)
    return pairs.select(
        F.least("head", "mention").alias("src"), F.greatest("head", "mention").alias("dst")
    ).distinct()


def graph_nodes(adjacency: DataFrame) -> DataFrame:
    """Every id occurring as a head or a mention: ``(node_id)``."""
    heads = adjacency.select(F.col("head").alias("node_id"))
    mentioned = adjacency.select(F.explode("mentions").alias("node_id"))
    return heads.unionByName(mentioned).distinct()


def both_directions(edges: DataFrame) -> DataFrame:
    """Each undirected edge as two directed rows ``(src, dst)``."""
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def edges_in_place(edges: DataFrame, node: str) -> Iterator[tuple[DataFrame, int]]:
    """``edges`` dealt out by ``node`` once and kept where they are, and the number of their partitions.

    Values of nodes that are dealt to as many partitions meet their edges there, so a round moves no edges.  Few, large partitions
    also let Spark add up most of what is sent to a node before it is sent.
    """
    parts = max(edges.sparkSession.sparkContext.defaultParallelism, math.ceil(edges.count() / PARTITION_EDGES))
    kept = edges.repartition(parts, node).sortWithinPartitions(node).persist()
    try:
        kept.count()  # Spark knows how the edges are dealt out only once they are kept.
        yield kept, parts
    finally:
        kept.unpersist()


def bfs_hops(nodes: DataFrame, edges: DataFrame, source: str) -> DataFrame:
    """Shortest hop counts from ``source`` to every reachable node: ``(node_id, hops)``."""
    directed = _checkpoint(both_directions(edges))
    start = nodes.filter(F.col("node_id") == source).select("node_id", F.lit(0).alias("hops"))
    visited = _checkpoint(start)
    frontier = visited
    hops = 0
    while not frontier.isEmpty():
        hops += 1
        reached = (
            frontier.join(directed, frontier.node_id == directed.src)
            .select(F.col("dst").alias("node_id"))
            .distinct()
            .join(visited, "node_id", "left_anti")
            .select("node_id", F.lit(hops).alias("hops"))
        )
        frontier = _checkpoint(reached)
        visited = _checkpoint(visited.unionByName(frontier))
    return visited


def component_stars(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that is not the smallest of its component.

    Alternates two contractions until the edges stop changing: every node hands its larger
    neighbours to the smallest node it knows, then does the same with its smaller ones.  What is
    left is one star per component around its smallest node, after a number of rounds that grows
    with the logarithm of the component, not with its diameter.
    """
    stars = staged(
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("component"))
        .distinct(),
        "components",
    )
    mark = None
    while True:
        found = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if found == mark or found[0] == 0:
            return stars
        mark = found
        known = stars.unionByName(stars.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = staged(known.groupBy("node").agg(F.min("component").alias("_m")), "least")
        larger = staged(
            stars.select(F.col("component").alias("node"), F.col("node").alias("_far"))
            .join(least, "node")
            .select(F.col("_far").alias("node"), F.least("node", "_m").alias("component"))
            .distinct(),
            "larger",
        )
        least = staged(larger.groupBy("node").agg(F.min("component").alias("_m")), "least")
        smaller = (
            larger.join(least, "node")
            .filter(F.col("component") != F.col("_m"))
            .select(F.col("component").alias("node"), F.col("_m").alias("component"))
        )
        stars = staged(
            smaller.unionByName(least.select("node", F.col("_m").alias("component"))).distinct(), "components"
        )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component: ``(node_id, component)``."""
    stars = component_stars(edges)
    return nodes.join(stars, nodes.node_id == stars.node, "left").select(
        "node_id", F.coalesce("component", "node_id").alias("component")
    )


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-8,
    max_rounds: int = 500,
) -> DataFrame:
    """PageRank of an undirected graph with dangling mass spread evenly: ``(node_id, rank)``.

    Iterates r(v) = (1-d)/N + d * (sum of r(u)/deg(u) over neighbours u + dangling/N)
    until the largest relative change of a round is below ``tol``; the error
    left is then below ``tol * d / (1 - d)`` relative.  Each round is one
    checkpointed join-and-aggregate plus one small aggregate that yields both
    the change and the next round's dangling mass.  Edges stay in place;
    only ranks and their sums per partition are shuffled.
    """
    spark = nodes.sparkSession
    directed = both_directions(edges)
    out_deg = directed.groupBy("src").agg(F.count("*").alias("_deg"))
    weighted = staged(directed.join(out_deg, "src").select("src", "dst", (1.0 / F.col("_deg")).alias("w")), "edges")
    node_deg = nodes.join(out_deg.withColumnRenamed("src", "node_id"), "node_id", "left").select(
        "node_id", F.coalesce("_deg", F.lit(0)).alias("deg")
    )
    n = node_deg.count()
    if n == 0:
        return spark.createDataFrame([], "node_id string, rank double")
    ranks = _checkpoint(node_deg.select("node_id", "deg", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.filter(F.col("deg") == 0).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    with edges_in_place(weighted, "src") as (placed, parts):
        for _ in range(max_rounds):
            contrib = (
                placed.join(ranks.select(F.col("node_id").alias("src"), "rank").repartition(parts, "src"), "src")
                .groupBy(F.col("dst").alias("node_id"))
                .agg(F.sum(F.col("rank") * F.col("w")).alias("_c"))
            )
            base = (1.0 - damping) / n + damping * dangling / n
            new_ranks = _checkpoint(
                ranks.join(contrib, "node_id", "left").select(
                    "node_id",
                    "deg",
                    (F.lit(base) + damping * F.coalesce("_c", F.lit(0.0))).alias("rank"),
                    F.col("rank").alias("_old"),
                )
            )
            stats = new_ranks.agg(
                F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")).alias("delta"),
                F.coalesce(F.sum(F.when(F.col("deg") == 0, F.col("rank"))), F.lit(0.0)).alias("dangling"),
            ).first()
            ranks = new_ranks.drop("_old")
            dangling = stats.dangling
            if stats.delta is None or stats.delta < tol:
                return ranks.select("node_id", "rank")
    raise RuntimeError(f"ranks still change by more than {tol} after {max_rounds} rounds")


def core_numbers(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The k-core number of every node: ``(node_id, core)``; nodes without edges have core 0.

    Every node starts at its degree and repeatedly takes the h-index of its
    neighbours' values, capped at its own (Montresor, De Pellegrini and
    Miorandi, 2013); the fixed point is the core number.  Capping commutes
    with the h-index, so each round caps once per node after computing the
    h-index from a per-node histogram of neighbour values, which has at most
    one row per distinct value; no neighbour list is ever collected. 
    """
    directed = staged(both_directions(edges), "edges")
    deg = directed.groupBy(F.col("src").alias("node_id")).agg(F.count("*").alias("core"))
    est = _checkpoint(
        nodes.join(deg, "node_id", "left").select("node_id", F.coalesce("core", F.lit(0)).cast("long").alias("core"))
    )
    with edges_in_place(directed, "dst") as (placed, parts):
        while True:
            theirs = est.select(F.col("node_id").alias("dst"), F.col("core").alias("c")).repartition(parts, "dst")
            values = placed.join(theirs, "dst").select(F.col("src").alias("node_id"), "c")
            hist = values.groupBy("node_id", "c").agg(F.count("*").alias("n"))
            down = Window.partitionBy("node_id").orderBy(F.col("c").desc()).rowsBetween(Window.unboundedPreceding, 0)
            h = (
                hist.withColumn("at_least", F.sum("n").over(down))
                .groupBy("node_id")
                .agg(F.max(F.least("c", "at_least")).alias("h"))
            )
            new_est = _checkpoint(
                est.join(h, "node_id", "left").select(
                    "node_id", F.least("core", F.coalesce("h", F.lit(0))).cast("long").alias("core"), F.col("core").alias("_old")
                )
            )
            changed = not new_est.filter(F.col("core") != F.col("_old")).isEmpty()
            est = new_est.select("node_id", "core")
            if not changed:
                break
    return est


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Triangles through every node with at least one edge: ``(node_id, triangles)``."""
    directed = _checkpoint(both_directions(edges))
    deg = directed.groupBy(F.col("src").alias("node_id")).agg(F.count("*").alias("deg"))
    with_deg = (
        edges.join(deg.select(F.col("node_id").alias("src"), F.col("deg").alias("ds")), "src")
        .join(deg.select(F.col("node_id").alias("dst"), F.col("deg").alias("dd")), "dst")
    )
    src_first = (F.col("ds") < F.col("dd")) | ((F.col("ds") == F.col("dd")) & (F.col("src") < F.col("dst")))
    oriented = with_deg.select(
        F.when(src_first, F.col("src")).otherwise(F.col("dst")).alias("u"),
        F.when(src_first, F.col("dst")).otherwise(F.col("src")).alias("v"),
    )
    oriented = staged(oriented, "oriented")
    out = staged(oriented.groupBy("u").agg(F.collect_set("v").alias("out")), "neighbours")
    out_u = out.select(F.col("u"), F.col("out").alias("out_u"))
    out_v = out.select(F.col("u").alias("v"), F.col("out").alias("out_v"))
    closing = (
        oriented.join(out_u, "u")
        .join(out_v, "v")
        .select("u", "v", F.array_intersect("out_u", "out_v").alias("w"))
        .filter(F.size("w") > 0)
    )
    closing = _checkpoint(closing)
    credits = (
        closing.select(F.col("u").alias("node_id"), F.size("w").alias("t"))
        .unionByName(closing.select(F.col("v").alias("node_id"), F.size("w").alias("t")))
        .unionByName(closing.select(F.explode("w").alias("node_id"), F.lit(1).alias("t")))
        .groupBy("node_id")
        .agg(F.sum("t").cast("bigint").alias("triangles"))
    )
    return deg.select("node_id").join(credits, "node_id", "left").select(
        "node_id", F.coalesce("triangles", F.lit(0).cast("bigint")).alias("triangles")
    )
