"""Hot-key split joins: the same rows as a plain join, hot keys found, and
the split plan used when the right side is too large to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from followlens.operators import skew
from followlens.plans import follows, graph
from followlens.schemas import FOLLOW_EDGES, nullable
from followlens.sources.tables import TableSet


@pytest.fixture(scope="module")
def tables(spark):
    import os

    from .conftest import data_root

    return TableSet(spark, os.path.join(data_root(), "sf0.1"))


def test_hot_keys_found(spark, tables):
    e = tables.follow_edges
    hot = skew.hot_keys_of(e, ["followee_id", "follower_id"], share=0.01)
    counts = {r.followee_id: r.n for r in e.groupBy("followee_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = e.count()
    found = dict(hot["followee_id"])
    for key, c in counts.items():
        if c >= 0.02 * n:
            assert key in found and found[key] >= 2
    # The sketch has a counter for every user here, so its counts are exact.
    assert all(counts[k] >= 0.01 * n for k in found)
    assert len(found) <= 100


def test_made_up_hot_key_is_split(spark):
    # Made-up edges: one followee with a third of all rows.
    rows = [(i, i % 50, 7 if i % 3 == 0 else 100 + i % 40, i, None) for i in range(3000)]
    edges = spark.createDataFrame(rows, nullable(FOLLOW_EDGES))
    found = dict(skew.hot_keys_of(edges, ["followee_id"], share=0.01)["followee_id"])
    assert 7 in found


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_join_equals_plain_join(spark, tables, how):
    e = tables.follow_edges
    dim = tables.user_profiles.select(F.col("user_id").alias("uid"), "region_code")
    split = skew.hot_key_join(e, dim, "followee_id", "uid", how, share=0.01, split="always")
    plain = e.join(dim, e["followee_id"] == dim["uid"], how)
    cols = ["follow_id", "region_code"]
    assert sorted(map(tuple, split.select(*cols).collect())) == sorted(map(tuple, plain.select(*cols).collect()))
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan


def test_split_many_to_many(spark, tables):
    arcs = tables.follow_edges.select(F.col("follower_id").alias("a"), F.col("followee_id").alias("b")).distinct()
    right = arcs.select(F.col("a").alias("b2"), F.col("b").alias("c"))
    split = skew.hot_key_join(arcs, right, "b", "b2", share=0.01, split="always").select("a", "b", "c")
    plain = arcs.join(right, arcs["b"] == right["b2"]).select("a", "b", "c")
    assert split.count() == plain.count()
    assert split.exceptAll(plain).count() == 0


def test_queries_unchanged_with_a_small_broadcast_threshold(spark, small_dir):
    # With broadcasts ruled out every join takes the split path.
    t = TableSet(spark, small_dir)
    before = sorted(map(tuple, follows.unreciprocated_followers(t.follow_edges, t.user_profiles).collect()))
    tri_before = sorted(map(tuple, graph.triangle_counts(t.follow_edges).collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        after = sorted(map(tuple, follows.unreciprocated_followers(t.follow_edges, t.user_profiles).collect()))
        tri_after = sorted(map(tuple, graph.triangle_counts(t.follow_edges).collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert before == after
    assert tri_before == tri_after
