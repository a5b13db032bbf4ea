"""Approximate and sampled results checked against their stated bounds,
with the exact values computed alongside."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from followlens.operators.sessions import sessionize
from followlens.plans import follows, visits
from followlens.schemas import PAGE_VISITS, nullable
from followlens.sources.tables import TableSet

from .conftest import duck_for


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    import os

    from .conftest import data_root

    return TableSet(spark, os.path.join(data_root(), request.param))


def test_approx_distinct_pages_within_five_percent(tables):
    v = tables.page_visits
    approx = visits.approx_distinct_pages_per_actor(v)
    exact = visits.activity_summary(v)
    joined = approx.join(exact.withColumnRenamed("n_pages", "exact").withColumnRenamed("n_actions", "rows"), "user_id")
    rows = joined.collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        assert r.n_actions == r.rows
        assert r.n_pages >= 1 and abs(r.n_pages - r.exact) <= 0.05 * r.exact


def test_approx_distinct_visitors_within_five_percent(tables):
    v = tables.page_visits
    approx = visits.approx_distinct_visitors_per_page(v)
    exact = v.groupBy("page_id").agg(F.count_distinct("actor_id").alias("exact"), F.count(F.lit(1)).alias("rows"))
    for r in approx.join(exact, "page_id").collect():
        assert r.n_visits == r.rows
        assert r.n_visitors >= 1 and abs(r.n_visitors - r.exact) <= 0.05 * r.exact


def test_small_distinct_counts_are_exact(spark):
    pairs = spark.range(200_000).selectExpr("id % 20000 actor_id", "id page_id", "id action_id", "'v' action_type", "id action_time")
    got = visits.approx_distinct_pages_per_actor(pairs)
    assert got.where("n_pages != 10").count() == 0 and got.count() == 20_000


@pytest.mark.parametrize("k", [1, 10, 50])
def test_approx_top_pages_bounds(tables, k):
    v = tables.page_visits
    n = v.count()
    exact = {r.page_id: r.n for r in v.groupBy("page_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = sorted(exact.values(), reverse=True)
    c_k = counts[k - 1] if len(counts) >= k else 0
    got = {r.page_id: r.n_visits for r in visits.approx_top_pages(v, k).collect()}
    slack = 0.001 * n
    assert len(got) == min(k, len(exact))
    for page, est in got.items():
        assert exact[page] >= c_k - slack
        assert abs(est - exact[page]) <= slack
    for page, count in exact.items():
        if count > c_k + slack:
            assert page in got


def test_approx_top_pages_with_a_tight_budget(tables):
    v = tables.page_visits
    n, eps = v.count(), 0.02
    exact = {r.page_id: r.n for r in v.groupBy("page_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in visits.approx_top_pages(v, 5, eps).collect():
        assert abs(r.n_visits - exact[r.page_id]) <= eps * n


def test_follower_count_quantiles_rank_bound(tables):
    e = tables.follow_edges
    values = sorted(r.n for r in e.groupBy("followee_id").agg(F.count(F.lit(1)).alias("n")).collect())
    g = len(values)
    for r in follows.follower_count_quantiles(e).collect():
        assert r.n_followers in values
        # A repeated value holds a run of ranks; one of them must be close.
        first = sum(1 for x in values if x < r.n_followers) + 1
        last = sum(1 for x in values if x <= r.n_followers)
        target = r.q * g
        nearest = min(max(target, first), last)
        assert abs(nearest - target) <= 0.001 * g + 1


def test_sample_visits_is_a_bounded_sub_bag(spark, tables):
    v = tables.page_visits
    n = v.count()
    f = 0.2
    sample = visits.sample_visits(v, f, seed=7)
    rows = sample.collect()
    assert abs(len(rows) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    from collections import Counter

    base = Counter(map(tuple, v.collect()))
    drawn = Counter(map(tuple, rows))
    assert all(base[r] >= c for r, c in drawn.items())


def test_sample_visits_independent_of_files_and_partitions(spark, small_dir, tmp_path):
    t = TableSet(spark, small_dir)
    a = sorted(map(tuple, visits.sample_visits(t.page_visits, 0.1, seed=3).collect()), key=repr)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        b = sorted(map(tuple, visits.sample_visits(TableSet(spark, small_dir).page_visits, 0.1, seed=3).collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert a == b
    elsewhere = str(tmp_path / "visits")
    t.page_visits.repartition(3).write.parquet(elsewhere)
    assert a == sorted(map(tuple, visits.sample_visits(spark.read.parquet(elsewhere), 0.1, seed=3).collect()), key=repr)
    c = sorted(map(tuple, visits.sample_visits(t.page_visits, 0.1, seed=4).collect()), key=repr)
    assert a != c


def test_sample_visits_draws_copies_separately(spark):
    # Made-up log: one visit delivered 400 times and nothing else.
    rows = [(1, 2, 3, "view", 10)] * 400
    df = spark.createDataFrame(rows, nullable(PAGE_VISITS))
    kept = visits.sample_visits(df, 0.5, seed=1).count()
    assert 0 < kept < 400


def test_sessions_stitch_across_chunks(spark, small_dir):
    v = TableSet(spark, small_dir).page_visits
    sql = visits.VISIT_SESSIONS_SQL
    expected = sorted(duck_for(small_dir).execute(sql).fetchall())
    for chunk in (7, 50, 1024):
        got = sorted(map(tuple, sessionize(v, 24, chunk_hours=chunk).collect()))
        assert got == expected, chunk


def test_sessions_gap_is_inclusive(spark):
    rows = [(1, 1, 9, "v", 0), (2, 1, 9, "v", 24), (3, 1, 9, "v", 49), (4, 1, 9, "v", 49), (4, 1, 9, "v", 49)]
    df = spark.createDataFrame(rows, nullable(PAGE_VISITS))
    got = sorted(map(tuple, sessionize(df, 24, chunk_hours=10).collect()))
    assert got == [(1, 0, 24, 2), (1, 49, 49, 2)]
