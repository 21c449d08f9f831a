import random
from collections import deque

import pytest

from tally.operators import closeness
from tally.operators.closeness import mean_distances


def exact(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    means = {}
    for start in near:
        hops, waiting = {start: 0}, deque([start])
        while waiting:
            node = waiting.popleft()
            for other in near[node]:
                if other not in hops:
                    hops[other] = hops[node] + 1
                    waiting.append(other)
        means[start] = sum(hops.values()) / (len(hops) - 1)
    return means


def test_means_are_close_to_a_search_from_every_node(spark):
    draw = random.Random(8)
    edges = {("hub", f"n{n}") for n in range(100)} | {tuple(sorted(f"n{n}" for n in draw.sample(range(400), 2))) for _ in range(600)}
    # A long tail, a pair and a star beside the large component.
    edges |= {(f"t{n:02}", f"t{n + 1:02}") for n in range(12)} | {("n5", "t00"), ("p", "q")} | {("s", f"s{n}") for n in range(5)}
    found = {r.node_id: r.mean_hops for r in mean_distances(spark.createDataFrame(sorted(edges), "src string, dst string")).collect()}
    means = exact(edges)
    assert set(found) == set(means)
    for node, mean in means.items():
        assert found[node] == pytest.approx(mean, rel=0.1)
    assert (found["s"], found["p"]) == (1.0, 1.0)


def test_a_graph_without_edges(spark):
    assert mean_distances(spark.createDataFrame([], "src string, dst string")).collect() == []


def test_sketches_are_sent_once_to_each_part_not_along_every_edge(spark, monkeypatch):
    tables, keep = {}, closeness.staged
    monkeypatch.setattr(closeness, "staged", lambda df, name: tables.__setitem__(name, keep(df, name)) or tables[name])
    edges = [(f"{a:02d}", f"{b:02d}") for a in range(40) for b in range(a + 1, 40)]
    means = closeness.mean_distances(spark.createDataFrame(edges, "src string, dst string")).collect()
    assert [r.mean_hops for r in means] == [1.0] * 40
    assert tables["receivers"].count() <= 40 * spark.sparkContext.defaultParallelism < 2 * len(edges)
    assert not tables["reached"].filter("changed").count()
