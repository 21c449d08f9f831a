import random
from collections import Counter, defaultdict

from tally.operators.communities import communities
from tally.operators.graph import connected_components, graph_nodes, parse_adjacency, undirected_edges
from tally.sources.files import read_table


def modularity(edges, place):
    degree = Counter(place[n] for e in edges for n in e)
    inside = sum(place[a] == place[b] for a, b in edges)
    return inside / len(edges) - sum((d / 2 / len(edges)) ** 2 for d in degree.values())


def one_by_one(edges):
    """Nodes move in order, pass after pass, to the neighbouring community that raises modularity most."""
    near = defaultdict(list)
    for a, b in edges:
        near[a].append(b)
        near[b].append(a)
    place, total, moved = {n: n for n in near}, {n: len(near[n]) for n in near}, True
    while moved:
        moved = False
        for n in sorted(near):
            shared, own = Counter(place[o] for o in near[n]), place[n]
            total[own] -= len(near[n])
            score = lambda c: shared[c] - len(near[n]) * total[c] / 2 / len(edges)
            best = max(shared, key=score)
            if score(best) > score(own) + 1e-12:
                place[n], moved = best, True
            total[place[n]] += len(near[n])
    return place


def check(spark, nodes, edges):
    pairs = [(r.src, r.dst) for r in edges.collect()]
    found = {r.node_id: r.community for r in communities(nodes, edges).collect()}
    assert set(found) == {r.node_id for r in nodes.collect()}
    groups = defaultdict(list)
    for node, community in found.items():
        groups[community].append(node)
    assert all(min(members) == name for name, members in groups.items())
    component = {r.node_id: r.component for r in connected_components(nodes, edges).collect()}
    assert all(component[node] == component[name] for node, name in found.items())
    assert modularity(pairs, found) >= 0.95 * modularity(pairs, one_by_one(pairs))
    return found


def test_planted_groups_are_found(spark):
    draw = random.Random(3)
    same = [(f"{g}-{a}", f"{g}-{b}") for g in range(6) for a in range(15) for b in range(a) if draw.random() < 0.5]
    other = [(f"{draw.randrange(3)}-{draw.randrange(15)}", f"{draw.randrange(3, 5)}-{draw.randrange(15)}") for _ in range(30)]
    edges = {tuple(sorted(e)) for e in same + other}
    nodes = spark.createDataFrame([(n,) for n in sorted({n for e in edges for n in e} | {"alone"})], "node_id string")
    found = check(spark, nodes, spark.createDataFrame(sorted(edges), "src string, dst string"))
    assert found["alone"] == "alone" and len(set(found.values())) == 7
    assert all(node == "alone" or node[0] == name[0] for node, name in found.items())


def test_graph_of_the_tables(spark, small_dir):
    adjacency = parse_adjacency(read_table(spark, small_dir, "hero_graph"))
    check(spark, graph_nodes(adjacency), undirected_edges(adjacency))


def test_no_edges(spark):
    nodes, edges = spark.createDataFrame([("a",)], "node_id string"), spark.createDataFrame([], "src string, dst string")
    assert [tuple(r) for r in communities(nodes, edges).collect()] == [("a", "a")]
    assert communities(nodes.limit(0), edges).collect() == []
