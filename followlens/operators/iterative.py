"""Iterative graph algorithms: connected components, PageRank, reverse
breadth-first search and label propagation.

Each round is one DataFrame plan of joins and aggregates.  After every round
the new state is checkpointed to the session's shared checkpoint folder,
which cuts the lineage (so plans stay small and a lost executor recomputes
one round, not all of them).  The driver only reads one number per round to
decide whether to stop; no vertex or edge passes through it.

The edge table does not change between rounds, so it is hash partitioned
once on the key it is joined on and checkpointed; the per-vertex state is
checkpointed with the same partitioning (a round's new state comes out of a
join on the partitioned old state, so it keeps that partitioning).  A
checkpointed DataFrame keeps its partitioning, so each round's join reads
both sides in place: only the small per-vertex results move, never the
edges.

A vertex with more links than an average partition holds has them cut into
pieces (:class:`StoredLinks`), and its state meets each piece.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .graph import both_directions, distinct_arcs, graph_vertices, undirected_edges


FRONTIERS = 16
#: Follow rows per partition that PageRank keeps, at most.
BLOCK_ROWS = 8_000_000


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _cut_in_place(df: DataFrame) -> DataFrame:
    """As :func:`_cut`, for a result whose partitioning later joins rely on.

    Spark forgets how the result of an adaptive plan is partitioned, and would
    shuffle it again for every join, so this plan is not adaptive."""
    conf, name = df.sparkSession.conf, "spark.sql.adaptive.enabled"
    adaptive = conf.get(name)
    conf.set(name, "false")
    try:
        return _cut(df)
    finally:
        conf.set(name, adaptive)


def _cut_by(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash partition ``df`` on ``keys`` into ``n`` parts, then checkpoint."""
    return _cut_in_place(df.repartition(n, *keys))


class StoredLinks:
    """Links partitioned into ``n`` parts by the vertex in column ``key`` and
    stored, so that every round can join them with what it knows of vertices.

    Vertices with over an ``n``-th of all links, fewer than ``n``, have them
    cut into pieces of about that size; without such vertices there are no
    pieces, and joins are by the vertex alone.  ``sizes`` has each vertex's
    number of ``_links``."""

    def __init__(self, links: DataFrame, key: str, n: int):
        self.key, self.on = key, [key]
        self.sizes = sizes = _cut(links.groupBy(key).agg(F.count(F.lit(1)).alias("_links")))
        most = max(1, -(-(sizes.agg(F.sum("_links")).first()[0] or 0) // n))
        hot = sizes.where(F.col("_links") > most).select(key, F.ceil(F.col("_links") / most).cast("int").alias("_pieces"))
        rows = [tuple(r) for r in hot.collect()]
        if not rows:
            self.links = _cut_by(links, n, key)
            return
        self.on = [key, "_piece"]
        self.hot = F.broadcast(links.sparkSession.createDataFrame(rows, f"{key} bigint, _pieces int"))
        piece = F.pmod(F.xxhash64(*links.columns), F.coalesce("_pieces", F.lit(1))).cast("int")
        marked = links.join(self.hot, key, "left").withColumn("_piece", piece).drop("_pieces")
        self.links = _cut_by(marked, n, *self.on)

    def join(self, state: DataFrame) -> DataFrame:
        """All links with the row of ``state`` that has the same ``key``."""
        if len(self.on) > 1:
            pieces = F.explode(F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1))
            state = state.join(self.hot, self.key, "left").withColumn("_piece", pieces).drop("_pieces")
        return self.links.join(state, self.on).drop("_piece")


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph given by its links ``(src, dst)``,
    one row ``(vertex, component)`` for every vertex that a link joins to
    another one; ``component`` is the smallest vertex of the component.

    Two star operations alternate until nothing changes.  The large star links
    every larger neighbour of a vertex to the smallest vertex it knows; the
    small star does so with its smaller neighbours.  Each keeps the components
    as they are, and paths shrink to stars in a number of rounds that grows
    with the logarithm of their length, whatever the order of the ids.  There
    is no limit on rounds, so the result is always complete.

    Joins are plain shuffle joins on the vertex, whose hot keys adaptive
    execution splits; the minima are partially aggregated.
    """
    forward = links.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    edges, before = _cut(forward.where("u > v").distinct()), None
    mark = (F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    while (now := tuple(edges.agg(*mark).first())) != before and now[0]:
        before = now
        around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = around.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = around.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = _cut(large.distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = _cut(small.unionByName(least.withColumnRenamed("m", "v")).distinct())
    roots = edges.select(F.col("v").alias("vertex")).distinct()
    return edges.select(F.col("u").alias("vertex"), F.col("v").alias("component")).unionByName(
        roots.select("vertex", F.col("vertex").alias("component"))
    )


def components_of(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(user_id, component_id)`` for each of ``vertices``, with the smallest
    id of its component; vertices without links are their own component."""
    found = connected_components(links)
    return vertices.join(found, vertices["user_id"] == found["vertex"], "left").select(
        "user_id", F.coalesce("component", "user_id").alias("component_id")
    )


def weak_components(edges: DataFrame) -> DataFrame:
    """Components of the follow graph ignoring direction.  Every id is a
    vertex; a self-follow makes its id a vertex without linking anything."""
    links = undirected_edges(edges)
    return components_of(links.toDF("src", "dst"), graph_vertices(edges))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-5) -> DataFrame:
    """PageRank over distinct follow pairs of different users, with the rank
    of vertices without outgoing edges spread evenly over all vertices.

    Power iteration: each round joins arcs with their sources' ranks, divided
    by out-degree, and sums the contributions per target.  These are summed in
    each partition before they move, so arcs are kept in few, large partitions:
    at most one row per vertex and partition is shuffled.  It stops
    when no rank moves by more than ``tol`` relative to its value; the error
    left is then about ``tol * damping / (1 - damping)`` relative.
    """
    tasks = edges.sparkSession.sparkContext.defaultParallelism
    parts = max(tasks, math.ceil(edges.count() / BLOCK_ROWS))
    follows = StoredLinks(distinct_arcs(edges), "src", parts)
    vertices, out_deg = graph_vertices(edges), follows.sizes
    base = vertices.join(out_deg, vertices["user_id"] == out_deg["src"], "left").select(
        "user_id", F.coalesce("_links", F.lit(0)).alias("out")
    )
    base = _cut(base)
    n = base.count()
    if n == 0:
        return base.select("user_id", F.lit(0.0).alias("rank"))
    ranks = _cut_by(base.select("user_id", "out", F.lit(1.0 / n).alias("rank")), parts, "user_id")
    teleport = (1.0 - damping) / n
    dangling_rank = F.coalesce(F.sum(F.when(F.col("out") == 0, F.col("rank"))), F.lit(0.0))
    dangling = ranks.agg(dangling_rank).first()[0]
    delta = 1.0
    while delta >= tol:
        share = ranks.where("out > 0").select(F.col("user_id").alias("src"), (F.col("rank") / F.col("out")).alias("r"))
        contrib = follows.join(share).groupBy("dst").agg(F.sum("r").alias("c")).repartition(parts, "dst")
        new = ranks.join(contrib, ranks["user_id"] == contrib["dst"], "left").select(
            "user_id",
            "out",
            F.col("rank").alias("prev"),
            (
                F.lit(teleport)
                + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + dangling / F.lit(float(n)))
            ).alias("rank"),
        )
        new = _cut_in_place(new)
        # One pass over the new ranks gives both the stopping test and the
        # dangling rank of the next round.
        delta, dangling = new.agg(
            F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("rank")), dangling_rank
        ).first()
        ranks = new.select("user_id", "out", "rank")
    return ranks.select("user_id", "rank")


def hop_distance_to(edges: DataFrame, target: int) -> DataFrame:
    """Fewest follow steps from every user that can reach ``target``.

    Breadth-first search backwards from ``target``: each round joins the
    frontier with the reversed arcs and removes users already reached.  Every
    frontier is stored once.  The reached set is their union; on long chains
    the frontiers so far are put together now and then, so plans stay small.
    """
    spark = edges.sparkSession
    back = StoredLinks(
        distinct_arcs(edges).select(F.col("dst").alias("user_id"), F.col("src").alias("prev")),
        "user_id",
        _partitions(edges),
    )
    reached = frontier = spark.range(1).select(F.lit(target).cast("bigint").alias("user_id"), F.lit(0).alias("hops"))
    for depth in count(1):
        found = back.join(frontier.select("user_id")).select(F.col("prev").alias("user_id")).distinct()
        new = found.join(reached.select("user_id"), "user_id", "left_anti")
        frontier = _cut(new.select("user_id", F.lit(depth).alias("hops")))
        if frontier.isEmpty():
            break
        reached = reached.unionByName(frontier)
        if depth % FRONTIERS == 0:
            reached = _cut(reached)
    return reached.select("user_id", F.col("hops").cast("int").alias("hops"))


def label_propagation(edges: DataFrame) -> DataFrame:
    """Communities by synchronous label propagation on the undirected simple
    follow graph.

    Every vertex starts with its own id; in each round it adopts the label
    most common among its neighbours, ties to the smallest label.  Vertices
    without neighbours keep their own id.  It ends when the labels equal those
    of one round ago or of two: the synchronous rule can swing between two
    states.
    """
    n = _partitions(edges)
    links = StoredLinks(both_directions(undirected_edges(edges)), "dst", n)
    labels = _cut_by(graph_vertices(edges).select("user_id", F.col("user_id").alias("label")), n, "user_id")
    labels, moved = labels.withColumn("old", F.lit(None).cast("bigint")), True
    while moved:
        neighbour = labels.select(F.col("user_id").alias("dst"), F.col("label").alias("nl"))
        votes = links.join(neighbour).groupBy("src", "nl").agg(F.count(F.lit(1)).alias("v"))
        best = votes.groupBy("src").agg(
            F.max(F.struct(F.col("v"), (-F.col("nl")).alias("neg"))).alias("b")
        ).select("src", (-F.col("b.neg")).alias("m"))
        step = labels.join(best, labels["user_id"] == best["src"], "left").select(
            "user_id",
            F.coalesce("m", "label").alias("label"),
            F.col("label").alias("old"),
            F.col("old").alias("older"),
        )
        step = _cut_in_place(step)
        differs = lambda c: F.coalesce(F.max(~F.col("label").eqNullSafe(F.col(c))), F.lit(False))
        moved = all(step.agg(differs("old"), differs("older")).first())
        labels = step.select("user_id", "label", "old")
    return labels.select("user_id", F.col("label").alias("community_id"))
