import re
from collections import defaultdict, deque

import pytest
from conftest import as_dict, lines_df

from tally.operators import graph as operators
from tally.operators.graph import (
    bfs_hops,
    connected_components,
    degrees,
    graph_nodes,
    pagerank,
    parse_adjacency,
    triangle_counts,
    undirected_edges,
)
from tally.plans import graph

ADJ = ["1 2 3 ", "1 3", "2 1", "3", "4 1 2 3 5", ""]
NAMES = ['1 "ALPHA"', '2 " BETA, JR. "', '3 "GAMMA"', '5 "EPSILON"', "6 no quotes"]


def test_degrees_drop_blank_lines(spark):
    got = as_dict(degrees(parse_adjacency(lines_df(spark, ADJ, "value"))), "node_id", "degree")
    assert got == {"1": 3, "2": 1, "3": 0, "4": 4}


def test_degrees_keep_empty(spark):
    got = as_dict(degrees(parse_adjacency(lines_df(spark, ADJ, "value"), keep_empty=True)), "node_id", "degree")
    assert got["1"] == 4 and got[""] == 0


def test_names_and_ranking_after_join(spark):
    names = graph.parse_names(lines_df(spark, NAMES, "value"))
    assert sorted((r.node_id, r.name) for r in names.collect()) == [
        ("1", "ALPHA"), ("2", "BETA, JR."), ("3", "GAMMA"), ("5", "EPSILON")
    ]
    joined = graph.named_degrees(parse_adjacency(lines_df(spark, ADJ, "value")), names)
    from pyspark.sql import functions as F

    from tally.operators.counting import top_k

    top = top_k(joined, [F.col("degree").desc(), F.col("node_id"), F.col("name")], 3, rank_col=None).collect()
    assert [(r.node_id, r.name, r.degree) for r in top] == [("1", "ALPHA", 3), ("2", "BETA, JR.", 1), ("3", "GAMMA", 0)]


def test_ids_are_text(spark):
    got = as_dict(degrees(parse_adjacency(lines_df(spark, ["042 1", "42 1 1"], "value"))), "node_id", "degree")
    assert got == {"042": 1, "42": 2}


def _brute(lines):
    adj = defaultdict(set)
    nodes = set()
    for line in lines:
        p = [x for x in line.split(" ") if x]
        if not p:
            continue
        nodes.update(p)
        for m in p[1:]:
            if m != p[0]:
                adj[p[0]].add(m)
                adj[m].add(p[0])
    return nodes, adj


GRAPH = ["a b c", "b c", "c d", "e f", "f g e", "h", "i i", "d a", "x y", "y z", "z x w", "w v u t"]


@pytest.fixture()
def small_graph(spark):
    adjacency = parse_adjacency(lines_df(spark, GRAPH, "value"))
    return graph_nodes(adjacency), undirected_edges(adjacency)


def test_bfs_matches_brute_force(spark, small_graph):
    nodes, adj = _brute(GRAPH)
    dist = {"a": 0}
    q = deque(["a"])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    assert as_dict(bfs_hops(*small_graph, "a"), "node_id", "hops") == dist
    assert bfs_hops(*small_graph, "missing").count() == 0


def test_components_match_brute_force(spark, small_graph):
    nodes, adj = _brute(GRAPH)
    want = {}
    for n in sorted(nodes):
        if n in want:
            continue
        seen, stack = {n}, [n]
        while stack:
            u = stack.pop()
            for v in adj[u]:
                if v not in seen:
                    seen.add(v)
                    stack.append(v)
        root = min(seen)
        for v in seen:
            want[v] = root
    assert as_dict(connected_components(*small_graph), "node_id", "component") == want


def test_pagerank_matches_power_iteration(spark, small_graph):
    nodes, adj = _brute(GRAPH)
    n = len(nodes)
    r = {v: 1 / n for v in nodes}
    for _ in range(500):
        dangling = sum(r[v] for v in nodes if not adj[v])
        r = {v: 0.15 / n + 0.85 * (sum(r[u] / len(adj[u]) for u in adj[v]) + dangling / n) for v in nodes}
    got = as_dict(pagerank(*small_graph), "node_id", "rank")
    assert set(got) == nodes
    for v in nodes:
        assert abs(got[v] - r[v]) <= 1e-4 * r[v]
    assert abs(sum(got.values()) - 1) < 1e-9


def test_triangles_match_brute_force(spark, small_graph):
    nodes, adj = _brute(GRAPH)
    want = {v: 0 for v in nodes if adj[v]}
    for a in nodes:
        for b in adj[a]:
            for c in adj[b]:
                if a < b < c and a in adj[c]:
                    for v in (a, b, c):
                        want[v] += 1
    assert as_dict(triangle_counts(small_graph[1]), "node_id", "triangles") == want


def test_graph_jobs_on_table(spark, small_dir):
    lines = [r.value for r in spark.read.parquet(f"{small_dir}/hero_graph.parquet").collect()]
    nodes, adj = _brute(lines)
    comps = as_dict(graph.hero_connected_components(spark, small_dir), "node_id", "component")
    assert set(comps) == nodes
    tri = as_dict(graph.hero_triangle_count(spark, small_dir), "node_id", "triangles")
    assert sum(tri.values()) % 3 == 0
    pr = as_dict(graph.hero_pagerank(spark, small_dir), "node_id", "rank")
    assert abs(sum(pr.values()) - 1) < 1e-6


def _brute_cores(nodes, adj):
    deg = {v: len(adj[v]) for v in nodes}
    core = {}
    alive = set(nodes)
    k = 0
    while alive:
        k = min(deg[v] for v in alive) if alive else k
        stack = [v for v in alive if deg[v] <= k]
        while stack:
            v = stack.pop()
            if v not in alive:
                continue
            alive.discard(v)
            core[v] = k
            for u in adj[v]:
                if u in alive:
                    deg[u] -= 1
                    if deg[u] <= k:
                        stack.append(u)
    return core


def test_core_numbers_match_peeling(spark, small_graph):
    from tally.operators.graph import core_numbers

    nodes, adj = _brute(GRAPH + ["a c", "a d", "b d", "p q"])
    adjacency = parse_adjacency(lines_df(spark, GRAPH + ["a c", "a d", "b d", "p q"], "value"))
    got = as_dict(core_numbers(graph_nodes(adjacency), undirected_edges(adjacency)), "node_id", "core")
    assert got == _brute_cores(nodes, adj)


def test_k_core_on_table(spark, small_dir):
    lines = [r.value for r in spark.read.parquet(f"{small_dir}/hero_graph.parquet").collect()]
    nodes, adj = _brute(lines)
    assert as_dict(graph.hero_k_core(spark, small_dir), "node_id", "core") == _brute_cores(nodes, adj)


@pytest.mark.parametrize("job, node, options", [("pagerank", "src", {"tol": 0.5}), ("core_numbers", "dst", {})])
def test_rounds_leave_the_edges_in_place(spark, small_graph, monkeypatch, job, node, options):
    plans, keep = [], operators._checkpoint
    monkeypatch.setattr(operators, "_checkpoint", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or keep(df))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        getattr(operators, job)(*small_graph, **options)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    rounds = plans[1:]
    assert rounds and not any(re.search(rf"hashpartitioning\({node}#\d+, \d+\), ENSURE_REQUIREMENTS", plan) for plan in rounds)
