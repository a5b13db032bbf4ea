"""Physical plans: filters and column lists reach the Parquet scan, no
Python runs per row, no Cartesian product or broadcast nested loop, and
the hobby filter needs no shuffle at all."""

from __future__ import annotations

import pytest

from followlens import runs
from followlens.plans import visits
from followlens.sources.tables import TableSet


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


JOIN_AND_AGG_QUERIES = [
    "hobby_frequency",
    "top_pages",
    "following_counts",
    "follower_counts",
    "activity_summary",
    "above_average_followers",
    "above_average_followers_all_users",
    "inactive_users",
    "unreciprocated_followers",
    "single_edge_followers",
    "reciprocity_by_region",
    "region_follow_matrix",
    "same_hobby_follow_share",
    "dangling_follows",
    "dangling_visits",
    "visits_from_followers",
    "visitors_not_following",
    "user_overview",
    "two_hop_reach",
    "triangle_counts",
    "one_way_edges",
    "mutual_follow_pairs",
    "visit_sessions",
    "word_count",
    "load_profile_lines",
    "merge_profile_updates",
    "merge_follow_lines",
]


@pytest.mark.parametrize("name", JOIN_AND_AGG_QUERIES)
def test_no_python_and_no_cartesian(spark, small_dir, name):
    plan = _plan(getattr(runs, f"run_{name}")(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_hobby_filter_is_pushed_and_needs_no_shuffle(spark, small_dir):
    df = runs.run_users_with_hobby(spark, small_dir)
    text = _formatted(df)
    assert "PushedFilters: [IsNotNull(hobby), EqualTo(hobby,Hockey)]" in text
    assert "Exchange" not in text
    assert "ReadSchema: struct<user_id:bigint,nickname:string,job_title:string,hobby:string>" in text


def test_time_filter_is_pushed(spark, small_dir):
    text = _formatted(runs.run_visits_since(spark, small_dir))
    assert "GreaterThanOrEqual(action_time,2160)" in text


def test_counts_read_only_their_columns(spark, small_dir):
    text = _formatted(runs.run_follower_counts(spark, small_dir))
    assert "ReadSchema: struct<followee_id:bigint>" in text
    assert "ReadSchema: struct<user_id:bigint,nickname:string>" in text


def test_aggregates_are_partial_before_the_shuffle(spark, small_dir):
    text = _formatted(runs.run_follower_counts(spark, small_dir))
    assert "partial_count" in text


def test_names_of_the_top_pages_do_not_shuffle_the_profiles(spark, small_dir):
    t = TableSet(spark, small_dir)
    best = t.page_visits.select("page_id").limit(10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the profiles were many
    try:
        text = _formatted(visits._attach_names(best, "page_id", t.user_profiles, ["nickname"]))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
