"""Graph analyses of the follow table: pair structure, neighbourhoods,
components, PageRank, reachability, triangles and communities.

Profiles are not consulted.  The single-pass operators live in
:mod:`followlens.operators.graph`, the iterative ones in
:mod:`followlens.operators.iterative`; this module names the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import graph as g
from ..operators import iterative as it
from ..operators import two_steps


def pair_multiplicity(edges: DataFrame) -> DataFrame:
    """Follow rows between each unordered pair, in either direction."""
    return g.pair_multiplicity(edges)


PAIR_MULTIPLICITY_SQL = """
SELECT least(follower_id, followee_id) AS lo, greatest(follower_id, followee_id) AS hi, count(*) AS n_edges
FROM follow_edges GROUP BY 1, 2
"""


def distinct_edges(edges: DataFrame) -> DataFrame:
    """One row per directed pair: the values of its smallest-id row and the
    pair's number of rows (one aggregate with ``min_by``)."""
    row = F.struct("follow_id", "follow_time", "description")
    return (
        edges.groupBy("follower_id", "followee_id")
        .agg(F.min_by(row, F.col("follow_id")).alias("r"), F.count(F.lit(1)).alias("n_edges"))
        .select(
            "follower_id",
            "followee_id",
            F.col("r.follow_id").alias("follow_id"),
            F.col("r.follow_time").alias("follow_time"),
            F.col("r.description").alias("description"),
            "n_edges",
        )
    )


DISTINCT_EDGES_SQL = """
SELECT follower_id, followee_id, follow_id, follow_time, description, n_edges FROM (
  SELECT *, row_number() OVER (PARTITION BY follower_id, followee_id ORDER BY follow_id) AS rk,
         count(*) OVER (PARTITION BY follower_id, followee_id) AS n_edges
  FROM follow_edges) t
WHERE rk = 1
"""


def edge_incidence(edges: DataFrame) -> DataFrame:
    """Every follow row from both ends, tagged ``out`` and ``in``."""
    return g.edge_incidence(edges)


EDGE_INCIDENCE_SQL = """
SELECT follow_id, follower_id AS user_id, followee_id AS other_id, 'out' AS direction FROM follow_edges
UNION ALL
SELECT follow_id, followee_id AS user_id, follower_id AS other_id, 'in' AS direction FROM follow_edges
"""


def mutual_follow_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs of different users who follow each other."""
    return g.mutual_pairs(edges)


MUTUAL_FOLLOW_PAIRS_SQL = """
SELECT DISTINCT f.follower_id AS lo, f.followee_id AS hi FROM follow_edges f
JOIN follow_edges r ON r.follower_id = f.followee_id AND r.followee_id = f.follower_id
WHERE f.follower_id < f.followee_id
"""


def one_way_edges(edges: DataFrame) -> DataFrame:
    """Distinct directed pairs with no reverse row; self-follows kept."""
    return g.one_way_edges(edges)


ONE_WAY_EDGES_SQL = """
SELECT DISTINCT follower_id, followee_id FROM follow_edges f
WHERE follower_id = followee_id OR NOT EXISTS (
  SELECT 1 FROM follow_edges r WHERE r.follower_id = f.followee_id AND r.followee_id = f.follower_id)
"""


def adjacency_pages(edges: DataFrame) -> DataFrame:
    """Followees and followers of every user in pages of bounded length:
    ``other_ids`` in order and, in the same order, the edge rows ``n_edges``."""
    pages = g.adjacency_pages(edges)
    return pages.select(
        "user_id", "direction", "page", F.col("neighbours.other_id").alias("other_ids"), F.col("neighbours.n_edges").alias("n_edges")
    )


ADJACENCY_PAGES_SQL = """
WITH inc AS (SELECT follower_id AS user_id, followee_id AS other, 'out' AS direction FROM follow_edges
             UNION ALL SELECT followee_id, follower_id, 'in' FROM follow_edges),
     c AS (SELECT user_id, direction, other, count(*) AS n FROM inc GROUP BY ALL)
SELECT user_id, direction, other // 65536 AS page, list(other ORDER BY other) AS other_ids, list(n ORDER BY other) AS n_edges
FROM c GROUP BY user_id, direction, page
"""


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Sorted followee and follower lists of every id in the graph."""
    return g.adjacency_lists(edges)


def two_hop_reach(edges: DataFrame) -> DataFrame:
    """Distinct users reached in one step and within two steps."""
    return two_steps.reach(edges)


TWO_HOP_REACH_SQL = """
WITH a AS (SELECT DISTINCT follower_id AS s, followee_id AS d FROM follow_edges WHERE follower_id <> followee_id),
     r AS (SELECT s, d FROM a UNION SELECT x.s, y.d FROM a x JOIN a y ON y.s = x.d)
SELECT o.s AS user_id, o.n_one_hop, t.n_within_two
FROM (SELECT s, count(*) AS n_one_hop FROM a GROUP BY s) o
JOIN (SELECT s, count(DISTINCT d) AS n_within_two FROM r WHERE s <> d GROUP BY s) t ON t.s = o.s
"""


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Triangles through each user of the undirected simple graph."""
    return g.triangle_counts(edges)


TRIANGLE_COUNTS_SQL = """
WITH u AS (SELECT DISTINCT least(follower_id, followee_id) AS a, greatest(follower_id, followee_id) AS b
           FROM follow_edges WHERE follower_id <> followee_id),
     t AS (SELECT x.a AS p, x.b AS q, y.b AS r FROM u x JOIN u y ON y.a = x.b
           JOIN u z ON z.a = x.a AND z.b = y.b),
     v AS (SELECT a AS user_id FROM u UNION SELECT b FROM u),
     c AS (SELECT user_id, count(*) AS n FROM (SELECT p AS user_id FROM t UNION ALL SELECT q FROM t
                                               UNION ALL SELECT r FROM t) GROUP BY user_id)
SELECT v.user_id, coalesce(c.n, 0) AS triangles FROM v LEFT JOIN c ON c.user_id = v.user_id
"""


def weak_components(edges: DataFrame) -> DataFrame:
    """Components ignoring direction, labelled by their smallest id."""
    return it.weak_components(edges)


def mutual_components(edges: DataFrame) -> DataFrame:
    """Components of the mutual-follow graph, over ids in a mutual pair."""
    pairs = g.mutual_pairs(edges)
    vertices = g.both_directions(pairs).select(F.col("src").alias("user_id")).distinct()
    return it.components_of(pairs.toDF("src", "dst"), vertices)


def follow_pagerank(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every id, dangling rank spread evenly."""
    return it.pagerank(edges, damping)


def hop_distance_to_user(edges: DataFrame, target: int) -> DataFrame:
    """Fewest follow steps to ``target`` from every id that reaches it."""
    return it.hop_distance_to(edges, target)


def label_propagation_communities(edges: DataFrame) -> DataFrame:
    """Communities by label propagation over follow neighbours."""
    return it.label_propagation(edges)


ADJACENCY_LISTS_SQL = """
WITH inc AS (SELECT follower_id AS user_id, followee_id AS other, 'out' AS d FROM follow_edges
             UNION ALL SELECT followee_id, follower_id, 'in' FROM follow_edges)
SELECT user_id,
       coalesce(list_sort(list(other) FILTER (WHERE d = 'out')), []::BIGINT[]) AS following,
       coalesce(list_sort(list(other) FILTER (WHERE d = 'in')), []::BIGINT[]) AS followers
FROM inc GROUP BY user_id
"""


WEAK_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT follower_id AS a, followee_id AS b FROM follow_edges WHERE follower_id <> followee_id
                     UNION SELECT followee_id, follower_id FROM follow_edges WHERE follower_id <> followee_id),
     v AS (SELECT follower_id AS id FROM follow_edges UNION SELECT followee_id FROM follow_edges),
     r(id, c) AS (SELECT id, id FROM v UNION SELECT e.b, r.c FROM r JOIN e ON e.a = r.id)
SELECT id AS user_id, min(c) AS component_id FROM r GROUP BY id
"""

MUTUAL_COMPONENTS_SQL = """
WITH RECURSIVE m AS (SELECT DISTINCT f.follower_id AS a, f.followee_id AS b FROM follow_edges f
                     JOIN follow_edges g ON g.follower_id = f.followee_id AND g.followee_id = f.follower_id
                     WHERE f.follower_id <> f.followee_id),
     r(id, c) AS (SELECT DISTINCT a, a FROM m UNION SELECT m.b, r.c FROM r JOIN m ON m.a = r.id)
SELECT id AS user_id, min(c) AS component_id FROM r GROUP BY id
"""


def follow_recommendations(edges: DataFrame, k: int = 10) -> DataFrame:
    """For every user, the ``k`` users to follow next: those whom most of the
    people they follow already follow, ties to the smaller id."""
    return two_steps.recommendations(edges, k)


FOLLOW_RECOMMENDATIONS_SQL = """
WITH e AS (SELECT DISTINCT follower_id AS a, followee_id AS b FROM follow_edges WHERE follower_id <> followee_id),
     v AS (SELECT x.a, y.b AS c, count(*) AS n FROM e x JOIN e y ON y.a = x.b WHERE x.a <> y.b GROUP BY 1, 2),
     r AS (SELECT v.*, row_number() OVER (PARTITION BY a ORDER BY n DESC, c) AS rk FROM v
           WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.a = v.a AND e.b = v.c))
SELECT a AS user_id, CAST(rk AS INTEGER) AS rank, c AS candidate_id, n AS n_common FROM r WHERE rk <= 10
"""
