"""Follow-graph operators built from joins and aggregates.

The follow table is a directed multigraph with self-follows, and one followee
can hold a tenth of all rows.  Questions about a pair and its reverse are
answered by grouping on the unordered pair ``(lo, hi)`` once, instead of
joining the edge table with itself, and joins that must meet a hot vertex go
through AQE's skew-join split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.pairs import canonical_pair
from ..session import materialize
from .skew import hot_key_join, hot_keys_for, right_side_is_small


def edge_incidence(edges: DataFrame) -> DataFrame:
    """Every edge row from both ends: ``(follow_id, user_id, other_id,
    direction)`` with direction ``out`` at the follower and ``in`` at the
    followee.  One scan; ``inline`` emits the two rows."""
    return edges.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("follow_id").alias("follow_id"),
                    F.col("follower_id").alias("user_id"),
                    F.col("followee_id").alias("other_id"),
                    F.lit("out").alias("direction"),
                ),
                F.struct(
                    F.col("follow_id").alias("follow_id"),
                    F.col("followee_id").alias("user_id"),
                    F.col("follower_id").alias("other_id"),
                    F.lit("in").alias("direction"),
                ),
            )
        )
    )


def attach_endpoints(
    edges: DataFrame, vertices: DataFrame, vertex_key: str, columns: list[str], how: str = "inner"
) -> DataFrame:
    """Vertex attributes at both ends of each edge, as ``follower_<c>`` and
    ``followee_<c>``.  ``vertices`` must be unique on ``vertex_key``; only the
    key and the named columns are read from it.  Both joins split hot
    endpoints (:func:`followlens.operators.skew.hot_key_join`), so a user
    with a large share of all edges is spread over many tasks."""
    src = vertices.select(
        F.col(vertex_key).alias("_src"), *[F.col(c).alias(f"follower_{c}") for c in columns]
    )
    dst = vertices.select(
        F.col(vertex_key).alias("_dst"), *[F.col(c).alias(f"followee_{c}") for c in columns]
    )
    hot = hot_keys_for(edges, {"follower_id": src, "followee_id": dst})
    joined = hot_key_join(edges, src, "follower_id", "_src", how, hot=hot["follower_id"]).drop("_src")
    return hot_key_join(joined, dst, "followee_id", "_dst", how, hot=hot["followee_id"]).drop("_dst")


def pair_directions(edges: DataFrame) -> DataFrame:
    """One row per unordered pair ``(lo, hi)`` with ``n_edges`` (rows in
    either direction), ``forward`` (some row lo to hi) and ``backward`` (some
    row hi to lo).  A self-follow has ``lo == hi`` and both flags set."""
    lo, hi = canonical_pair(F.col("follower_id"), F.col("followee_id"))
    return (
        edges.select(lo, hi, F.col("follower_id"))
        .groupBy("lo", "hi")
        .agg(
            F.count(F.lit(1)).alias("n_edges"),
            F.bool_or(F.col("follower_id") == F.col("lo")).alias("forward"),
            F.bool_or(F.col("follower_id") == F.col("hi")).alias("backward"),
        )
    )


def pair_multiplicity(edges: DataFrame) -> DataFrame:
    """Edge rows per unordered pair, in either direction."""
    return pair_directions(edges).select("lo", "hi", "n_edges")


def one_way_edges(edges: DataFrame) -> DataFrame:
    """Distinct directed pairs with no edge in the reverse direction.  A
    self-follow is kept although it is its own reverse."""
    lo, hi = F.col("lo"), F.col("hi")
    one_way = pair_directions(edges).where((lo == hi) | (F.col("forward") != F.col("backward")))
    return one_way.select(
        F.when(F.col("forward"), lo).otherwise(hi).alias("follower_id"),
        F.when(F.col("forward"), hi).otherwise(lo).alias("followee_id"),
    )


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``lo < hi`` that follow each other in at least one row
    each way."""
    return (
        pair_directions(edges.where(F.col("follower_id") != F.col("followee_id")))
        .where(F.col("forward") & F.col("backward"))
        .select("lo", "hi")
    )


def distinct_arcs(edges: DataFrame) -> DataFrame:
    """Distinct directed pairs ``(src, dst)`` of different users: repeats
    collapse and self-follows are dropped."""
    return (
        edges.where(F.col("follower_id") != F.col("followee_id"))
        .select(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"))
        .distinct()
    )


def undirected_edges(edges: DataFrame) -> DataFrame:
    """The simple undirected graph: distinct ``(lo, hi)`` with ``lo < hi``."""
    lo, hi = canonical_pair(F.col("follower_id"), F.col("followee_id"))
    return (
        edges.where(F.col("follower_id") != F.col("followee_id"))
        .select(lo, hi)
        .distinct()
    )


def both_directions(pairs: DataFrame, a: str = "lo", b: str = "hi") -> DataFrame:
    """``(src, dst)`` rows for both directions of every pair."""
    return pairs.select(
        F.inline(
            F.array(
                F.struct(F.col(a).alias("src"), F.col(b).alias("dst")),
                F.struct(F.col(b).alias("src"), F.col(a).alias("dst")),
            )
        )
    )


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Every id that occurs as follower or followee, once."""
    return (
        edges.select(F.explode(F.array("follower_id", "followee_id")).alias("user_id"))
        .distinct()
    )


def adjacency_pages(edges: DataFrame, page_ids: int = 1 << 16) -> DataFrame:
    """The neighbours of every user in pages: ``user_id``, ``direction``
    (``out`` or ``in``), ``page`` and ``neighbours``, an array of (``other_id``,
    ``n_edges``) in order of id.

    A page covers ``page_ids`` consecutive ids, so no row is longer than that,
    however many followers a user has, and repeated edges are one entry."""
    counts = edge_incidence(edges).groupBy("user_id", "direction", "other_id").agg(F.count(F.lit(1)).alias("n_edges"))
    return counts.groupBy("user_id", "direction", F.expr(f"other_id div {page_ids}").alias("page")).agg(
        F.sort_array(F.collect_list(F.struct("other_id", "n_edges"))).alias("neighbours")
    )


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Per user, the ascending lists of followees and of followers, one
    entry per edge row (repeats kept), ``[]`` when empty.

    The lists are the result, so one row holds a user's whole neighbourhood.
    They are put together from the sorted pages of :func:`adjacency_pages`."""
    pages = adjacency_pages(edges)

    def whole(direction: str):
        own = F.sort_array(F.collect_list(F.when(F.col("direction") == direction, F.struct("page", "neighbours"))))
        entries = F.flatten(F.transform(own, lambda page: page["neighbours"]))
        return F.flatten(F.transform(entries, lambda x: F.array_repeat(x["other_id"], x["n_edges"].cast("int"))))

    return pages.groupBy("user_id").agg(whole("out").alias("following"), whole("in").alias("followers"))


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Triangles through each user of the simple undirected graph.

    Edges are oriented from the endpoint of lower (degree, id) to the higher
    one; each triangle is then exactly one path ``a -> b -> c`` closed by the
    arc ``a -> c``.  The busiest vertex has almost no outgoing arcs after
    orientation, so paths through it stay few: the classic bound of
    O(m^1.5) paths instead of degree squared.
    """
    und = undirected_edges(edges)
    both = both_directions(und)
    degree = both.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    d_lo = degree.select(F.col("src").alias("_lo"), F.col("deg").alias("deg_lo"))
    d_hi = degree.select(F.col("src").alias("_hi"), F.col("deg").alias("deg_hi"))
    hot = hot_keys_for(und, {"lo": d_lo, "hi": d_hi})
    with_deg = hot_key_join(
        hot_key_join(und, d_lo, "lo", "_lo", hot=hot["lo"]), d_hi, "hi", "_hi", hot=hot["hi"]
    )
    lo_first = (F.col("deg_lo") < F.col("deg_hi")) | (
        (F.col("deg_lo") == F.col("deg_hi")) & (F.col("lo") < F.col("hi"))
    )
    oriented = with_deg.select(
        F.when(lo_first, F.col("lo")).otherwise(F.col("hi")).alias("a"),
        F.when(lo_first, F.col("hi")).otherwise(F.col("lo")).alias("b"),
    )
    oriented = materialize(oriented)  # used three times
    ab = oriented
    bc = oriented.select(F.col("a").alias("_b"), F.col("b").alias("c"))
    if right_side_is_small(bc):
        # The path join multiplies rows: spread its small input over every
        # task slot with an explicit width that AQE keeps.
        width = max(1, edges.sparkSession.sparkContext.defaultParallelism)
        paths = (
            ab.repartition(width, "a")
            .join(F.broadcast(bc), F.col("b") == F.col("_b"))
            .select("a", "b", "c")
        )
    else:
        paths = hot_key_join(ab, bc, "b", "_b").select("a", "b", "c")
    closing = oriented.select(F.col("a").alias("a"), F.col("b").alias("c"))
    triangles = paths.join(closing, ["a", "c"], "left_semi")
    per_vertex = (
        triangles.select(F.explode(F.array("a", "b", "c")).alias("user_id"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )
    vertices = degree.select(F.col("src").alias("user_id"))
    return vertices.join(per_vertex, "user_id", "left").select(
        "user_id", F.coalesce(F.col("triangles"), F.lit(0).cast("bigint")).alias("triangles")
    )
