"""Co-appearance graph jobs over adjacency lines (``hero_graph``) and an id-to-name list (``hero_names``).

Ids are text compared exactly, so ``042`` and ``42`` are different nodes.
Degree-style jobs count mentions with repeats; the graph algorithms use the
undirected graph with repeated edges merged and self-loops dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.closeness import mean_distances
from tally.operators.communities import communities
from tally.operators.counting import top_k
from tally.operators.graph import (
    bfs_hops,
    connected_components,
    core_numbers,
    degrees,
    graph_nodes,
    mention_pairs,
    pagerank,
    parse_adjacency,
    triangle_counts,
    undirected_edges,
)
from tally.operators.links import link_suggestions
from tally.sources.files import read_table

GRAPH = "hero_graph"
NAMES = "hero_names"


def _adjacency(spark: SparkSession, data_dir: str, keep_empty: bool = False) -> DataFrame:
    return parse_adjacency(read_table(spark, data_dir, GRAPH), "value", keep_empty=keep_empty)


def parse_names(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(node_id, name)`` from ``<id> "<name>"`` lines; lines without a double quote are dropped.

    The id is the text before the first quote and the name runs to the second
    quote (or the end of the line); both are trimmed of spaces only.
    """
    parts = F.split(F.col(column), '"', -1)
    return lines.filter(F.col(column).contains('"')).select(
        F.trim(F.get(parts, 0)).alias("node_id"), F.trim(F.get(parts, 1)).alias("name")
    )


def named_degrees(adjacency: DataFrame, names: DataFrame) -> DataFrame:
    """Degrees joined to names by exact id: unnamed nodes drop out, repeated names repeat rows."""
    return degrees(adjacency).join(names, "node_id").select("node_id", "name", "degree")


# ---------------------------------------------------------------- table jobs


def hero_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions summed over the lines each id heads; empty pieces and blank lines are dropped."""
    return degrees(_adjacency(spark, data_dir))


def hero_degree_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrees with every piece of the raw split kept: trailing or doubled spaces count, blank lines head ''."""
    return degrees(_adjacency(spark, data_dir, keep_empty=True))


def hero_names_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(node_id, name)`` of every name line holding a double quote."""
    return parse_names(read_table(spark, data_dir, NAMES))


def top_connected_heroes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best-connected named nodes, ranked after the join."""
    joined = named_degrees(_adjacency(spark, data_dir), hero_names_parse(spark, data_dir))
    order = [F.col("degree").desc(), F.col("node_id").asc(), F.col("name").asc()]
    return top_k(joined, order, k, rank_col=None)


def hero_least_connected(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k least-connected named nodes, ranked after the join by degree, id and name."""
    joined = named_degrees(_adjacency(spark, data_dir), hero_names_parse(spark, data_dir))
    order = [F.col("degree").asc(), F.col("node_id").asc(), F.col("name").asc()]
    return top_k(joined, order, k, rank_col=None)


def hero_distinct_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct other ids mentioned on the lines each head heads (self-loops and repeats ignored)."""
    adjacency = _adjacency(spark, data_dir)
    heads = adjacency.select(F.col("head").alias("node_id")).distinct()
    distinct_pairs = mention_pairs(adjacency).distinct()
    counts = distinct_pairs.groupBy(F.col("head").alias("node_id")).agg(F.count("*").alias("n_neighbors"))
    return heads.join(counts, "node_id", "left").select(
        "node_id", F.coalesce("n_neighbors", F.lit(0).cast("bigint")).alias("n_neighbors")
    )


def hero_pair_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each unordered pair is linked across all lines, self-loops excluded."""
    pairs = mention_pairs(_adjacency(spark, data_dir))
    return pairs.groupBy(
        F.least("head", "mention").alias("node_a"), F.greatest("head", "mention").alias("node_b")
    ).agg(F.count("*").alias("weight"))


def hero_degrees_of_separation(spark: SparkSession, data_dir: str, source: str = "1") -> DataFrame:
    """Breadth-first hop counts from ``source`` over the undirected co-appearance graph."""
    adjacency = _adjacency(spark, data_dir)
    return bfs_hops(graph_nodes(adjacency), undirected_edges(adjacency), source).select(
        "node_id", F.col("hops").cast("int").alias("hops")
    )


def hero_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node labelled with the smallest id of its connected component."""
    adjacency = _adjacency(spark, data_dir)
    return connected_components(graph_nodes(adjacency), undirected_edges(adjacency))


def hero_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank (damping 0.85, dangling mass spread evenly) of every node of the undirected graph."""
    adjacency = _adjacency(spark, data_dir)
    return pagerank(graph_nodes(adjacency), undirected_edges(adjacency))


def hero_k_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core number of every node: the largest k such that it belongs to a subgraph of minimum degree k."""
    adjacency = _adjacency(spark, data_dir)
    return core_numbers(graph_nodes(adjacency), undirected_edges(adjacency))


def hero_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through every node that has at least one edge."""
    return triangle_counts(undirected_edges(_adjacency(spark, data_dir)))


def hero_link_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per character, the ten others it never appeared with but shares the most telling neighbours with."""
    return link_suggestions(undirected_edges(_adjacency(spark, data_dir)), k)


def hero_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean steps from every character to all others it can reach, within ten percent; the smallest is the centre."""
    return mean_distances(undirected_edges(_adjacency(spark, data_dir)))


def hero_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups of characters that appear together more than chance would have it, named by their smallest id."""
    adjacency = _adjacency(spark, data_dir)
    return communities(graph_nodes(adjacency), undirected_edges(adjacency))


def hero_name_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id of the graph or the name list: ``(node_id, in_graph, n_names)``."""
    in_graph = graph_nodes(_adjacency(spark, data_dir)).withColumn("in_graph", F.lit(True))
    names = hero_names_parse(spark, data_dir).groupBy("node_id").agg(F.count_distinct("name").alias("n_names"))
    return in_graph.join(names, "node_id", "full").select(
        "node_id",
        F.coalesce("in_graph", F.lit(False)).alias("in_graph"),
        F.coalesce("n_names", F.lit(0).cast("bigint")).alias("n_names"),
    )


def hero_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids listed with two or more distinct names, with the names sorted."""
    names = hero_names_parse(spark, data_dir).distinct()
    grouped = names.groupBy("node_id").agg(F.count("*").alias("_n"), F.sort_array(F.collect_list("name")).alias("names"))
    return grouped.filter(F.col("_n") >= 2).select("node_id", "names")


# ---------------------------------------------------------------- DuckDB statements of the results

_PIECES = "list_filter(string_split(value, ' '), lambda p: p <> '')"

HERO_DEGREE_SQL = f"""
WITH p AS (SELECT {_PIECES} AS w FROM hero_graph)
SELECT w[1] AS node_id, CAST(sum(len(w) - 1) AS BIGINT) AS degree FROM p WHERE len(w) > 0 GROUP BY 1
"""

HERO_DEGREE_KEEP_EMPTY_SQL = """
WITH p AS (SELECT string_split(value, ' ') AS w FROM hero_graph)
SELECT w[1] AS node_id, CAST(sum(len(w) - 1) AS BIGINT) AS degree FROM p GROUP BY 1
"""

HERO_NAMES_PARSE_SQL = """
SELECT trim(string_split(value, '"')[1], ' ') AS node_id, trim(string_split(value, '"')[2], ' ') AS name
FROM hero_names WHERE contains(value, '"')
"""

_NAMED_SQL = f"""
WITH p AS (SELECT {_PIECES} AS w FROM hero_graph),
d AS (SELECT w[1] AS node_id, CAST(sum(len(w) - 1) AS BIGINT) AS degree FROM p WHERE len(w) > 0 GROUP BY 1),
n AS ({HERO_NAMES_PARSE_SQL})
SELECT d.node_id, n.name, d.degree FROM d JOIN n USING (node_id)
"""

TOP_CONNECTED_HEROES_SQL = f"SELECT * FROM ({_NAMED_SQL}) ORDER BY degree DESC, node_id, name LIMIT 10"

HERO_LEAST_CONNECTED_SQL = f"SELECT * FROM ({_NAMED_SQL}) ORDER BY degree, node_id, name LIMIT 10"

_MENTIONS_SQL = f"""
WITH p AS (SELECT {_PIECES} AS w FROM hero_graph),
m AS (SELECT w[1] AS head, unnest(w[2:]) AS mention FROM p WHERE len(w) > 1)
"""

HERO_DISTINCT_NEIGHBORS_SQL = f"""
WITH p AS (SELECT {_PIECES} AS w FROM hero_graph),
h AS (SELECT DISTINCT w[1] AS node_id FROM p WHERE len(w) > 0),
m AS (SELECT w[1] AS head, unnest(w[2:]) AS mention FROM p WHERE len(w) > 1)
SELECT h.node_id, count(DISTINCT m.mention) FILTER (WHERE m.mention <> h.node_id) AS n_neighbors
FROM h LEFT JOIN m ON m.head = h.node_id GROUP BY h.node_id
"""

HERO_PAIR_WEIGHTS_SQL = (
    _MENTIONS_SQL
    + """
SELECT least(head, mention) AS node_a, greatest(head, mention) AS node_b, count(*) AS weight
FROM m WHERE head <> mention GROUP BY 1, 2
"""
)

HERO_NAME_CONFLICTS_SQL = f"""
WITH n AS ({HERO_NAMES_PARSE_SQL})
SELECT node_id, list_sort(list(DISTINCT name)) AS names FROM n GROUP BY node_id HAVING count(DISTINCT name) >= 2
"""

HERO_NAME_COVERAGE_SQL = f"""
WITH p AS (SELECT {_PIECES} AS w FROM hero_graph),
g AS (SELECT DISTINCT unnest(w) AS node_id FROM p),
n AS ({HERO_NAMES_PARSE_SQL}),
c AS (SELECT node_id, count(DISTINCT name) AS n_names FROM n GROUP BY node_id)
SELECT coalesce(g.node_id, c.node_id) AS node_id, g.node_id IS NOT NULL AS in_graph, coalesce(c.n_names, 0) AS n_names
FROM g FULL JOIN c ON g.node_id = c.node_id
"""
