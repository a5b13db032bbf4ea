"""Graph analyses against brute-force versions computed in Python on the
small tables (a few thousand edges), and on a few made-up graphs."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F
from followlens.operators.iterative import StoredLinks
from followlens.plans import graph
from followlens.schemas import FOLLOW_EDGES, nullable
from followlens.sources.tables import TableSet


@pytest.fixture(scope="module")
def edges(spark, tiny_dir):
    return TableSet(spark, tiny_dir).follow_edges


@pytest.fixture(scope="module")
def pairs(edges):
    return [(r.follower_id, r.followee_id) for r in edges.select("follower_id", "followee_id").collect()]


def _edges(spark, pairs):
    rows = [(i, a, b, i, None) for i, (a, b) in enumerate(pairs)]
    return spark.createDataFrame(rows, nullable(FOLLOW_EDGES))


def _components(vertices, links):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: min(members) for members in groups.values() for v in members}


def test_weak_components(spark, edges, pairs):
    vertices = {v for p in pairs for v in p}
    expected = _components(vertices, [(a, b) for a, b in pairs if a != b])
    got = {r.user_id: r.component_id for r in graph.weak_components(edges).collect()}
    assert got == expected


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)]
    got = {r.user_id: r.component_id for r in graph.weak_components(_edges(spark, chain)).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}


def test_mutual_components(spark, edges, pairs):
    arcs = {(a, b) for a, b in pairs if a != b}
    links = [(a, b) for a, b in arcs if (b, a) in arcs and a < b]
    vertices = {v for link in links for v in link}
    expected = _components(vertices, links)
    got = {r.user_id: r.component_id for r in graph.mutual_components(edges).collect()}
    assert got == expected


def test_pagerank_matches_linear_solve(spark, edges, pairs):
    vertices = sorted({v for p in pairs for v in p})
    index = {v: i for i, v in enumerate(vertices)}
    n = len(vertices)
    arcs = {(a, b) for a, b in pairs if a != b}
    out = defaultdict(int)
    for a, _ in arcs:
        out[a] += 1
    m = np.zeros((n, n))
    for a, b in arcs:
        m[index[b], index[a]] += 1.0 / out[a]
    for v in vertices:
        if out[v] == 0:
            m[:, index[v]] += 1.0 / n
    r = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {row.user_id: row.rank for row in graph.follow_pagerank(edges).collect()}
    assert set(got) == set(vertices)
    for v in vertices:
        assert abs(got[v] - r[index[v]]) <= 1e-3 * r[index[v]]
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)


def test_hop_distance(spark, edges, pairs):
    incoming = defaultdict(set)
    for a, b in pairs:
        incoming[b].add(a)
    target = max(incoming, key=lambda v: (len(incoming[v]), -v))
    dist = {target: 0}
    queue = deque([target])
    while queue:
        v = queue.popleft()
        for u in incoming[v]:
            if u not in dist:
                dist[u] = dist[v] + 1
                queue.append(u)
    got = {r.user_id: r.hops for r in graph.hop_distance_to_user(edges, target).collect()}
    assert got == dist


def test_hop_distance_absent_target(spark):
    got = graph.hop_distance_to_user(_edges(spark, [(1, 2)]), 42).collect()
    assert [(r.user_id, r.hops) for r in got] == [(42, 0)]


def test_triangles(spark, edges, pairs):
    nbrs = defaultdict(set)
    for a, b in pairs:
        if a != b:
            nbrs[a].add(b)
            nbrs[b].add(a)
    expected = {}
    for v, ns in nbrs.items():
        ns = sorted(ns)
        expected[v] = sum(1 for i, x in enumerate(ns) for y in ns[i + 1:] if y in nbrs[x])
    got = {r.user_id: r.triangles for r in graph.triangle_counts(edges).collect()}
    assert got == expected
    assert sum(got.values()) % 3 == 0


def test_two_hop_reach(spark, edges, pairs):
    out = defaultdict(set)
    for a, b in pairs:
        if a != b:
            out[a].add(b)
    expected = {}
    for a, ns in out.items():
        reach = set(ns)
        for b in ns:
            reach |= out.get(b, set())
        reach.discard(a)
        expected[a] = (len(ns), len(reach))
    got = {r.user_id: (r.n_one_hop, r.n_within_two) for r in graph.two_hop_reach(edges).collect()}
    assert got == expected


def test_two_hop_reach_same_without_broadcast(spark, edges):
    # A made-up hub with repeated rows, a self-follow and a two-cycle, added
    # to the small table, so both plans meet odd rows.
    extra = _edges(spark, [(5001, 5002), (5001, 5002), (5002, 5002), (5002, 5001)]
                   + [(5002, 6000 + i) for i in range(30)] + [(7000 + i, 5002) for i in range(30)])
    both = edges.unionByName(extra)
    broadcast_plan = sorted(map(tuple, graph.two_hop_reach(both).collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled_plan = sorted(map(tuple, graph.two_hop_reach(both).collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert broadcast_plan == shuffled_plan
    hub_fan = dict((u, (one, two)) for u, one, two in broadcast_plan)
    assert hub_fan[7000] == (1, 32)
    assert hub_fan[5002] == (31, 30 + 1)


def test_paths_are_counted_where_follows_meet(edges):
    # A join on the middle user would make a row of every two-step path.
    for found in (graph.two_hop_reach(edges), graph.follow_recommendations(edges)):
        assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_label_propagation_properties(spark, edges, pairs):
    got = {r.user_id: r.community_id for r in graph.label_propagation_communities(edges).collect()}
    vertices = {v for p in pairs for v in p}
    assert set(got) == vertices
    assert set(got.values()) <= vertices


def test_label_propagation_ends_when_labels_swing(spark):
    # On a star with a double centre all vertices swap labels for ever.
    got = graph.label_propagation_communities(_edges(spark, [(1, 2)])).collect()
    assert {r.community_id for r in got} == {1, 2}


def test_label_propagation_two_cliques(spark):
    clique = lambda base: [(base + i, base + j) for i in range(4) for j in range(4) if i != j]
    df = _edges(spark, clique(10) + clique(20) + [(13, 20)])
    got = {r.user_id: r.community_id for r in graph.label_propagation_communities(df).collect()}
    assert len({got[v] for v in (10, 11, 12)}) == 1
    assert len({got[v] for v in (21, 22, 23)}) == 1
    assert got[10] != got[21]


def test_links_of_a_hot_vertex_are_cut(spark):
    # Vertex 0 has a third of all links.
    links = spark.range(9000).selectExpr("if(id % 3 = 0, 0, id) as src", "id as dst")
    stored = StoredLinks(links, "src", 16)
    sizes = [r["count"] for r in stored.links.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= 15 and max(sizes) < 4 * sorted(sizes)[len(sizes) // 2]
    joined = stored.join(links.select("src").distinct().withColumn("twice", F.col("src") * 2))
    assert joined.columns == ["src", "dst", "twice"] and joined.where("twice = 2 * src").count() == 9000
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "dst" not in "".join(line for line in plan.split("\n") if "Exchange hashpartitioning" in line)


def test_stored_links_stay_in_place(spark):
    links = spark.range(2000).selectExpr("id % 500 as src", "id as dst")
    stored = StoredLinks(links, "src", 16)
    joined = stored.join(links.select("src").distinct().hint("merge").repartition(16, "src"))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and joined.count() == 2000
    # Only the state is dealt out, by its own distinct step and for the join.
    assert "Exchange" not in plan[plan.index("SortMergeJoin"):].split("Scan ExistingRDD")[0]


def test_hop_distance_on_a_long_chain(spark):
    chain = _edges(spark, [(n + 1, n) for n in range(1, 40)])
    assert {r.user_id: r.hops for r in graph.hop_distance_to_user(chain, 1).collect()} == {n: n - 1 for n in range(1, 41)}
