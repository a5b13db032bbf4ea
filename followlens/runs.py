"""Every analysis run over a folder of stored tables.

Each ``run_<name>(spark, folder)`` reads the tables it needs from
``folder`` (``<folder>/<table>.parquet``) with their declared schemas and
returns the lazy result DataFrame with the analysis' default parameters.
They are the entry points for notebooks, schedulers and the command line
(:mod:`followlens.cli`); the analyses themselves take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import follows, graph, loads, posts, profiles, robots, text, visits
from .session import new_work_dir
from .sources import reports
from .sources.tables import TableSet


def _t(spark: SparkSession, folder: str) -> TableSet:
    return TableSet(spark, folder)


# Profiles


def run_hobby_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.hobby_frequency(_t(spark, folder).user_profiles)


def run_users_with_hobby(spark: SparkSession, folder: str, hobby: str = profiles.DEFAULT_HOBBY) -> DataFrame:
    return profiles.users_with_hobby(_t(spark, folder).user_profiles, hobby)


def run_hobby_member_labels(spark: SparkSession, folder: str, hobby: str = profiles.DEFAULT_HOBBY) -> DataFrame:
    return profiles.hobby_member_labels(_t(spark, folder).user_profiles, hobby)


def run_hobby_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.hobby_by_region(_t(spark, folder).user_profiles)


def run_shared_nicknames(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.shared_nicknames(_t(spark, folder).user_profiles)


# Follow graph with profiles


def run_following_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return follows.following_counts(t.follow_edges, t.user_profiles)


def run_follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return follows.follower_counts(t.follow_edges, t.user_profiles)


def run_above_average_followers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return follows.above_average_followers(t.follow_edges, t.user_profiles)


def run_above_average_followers_all_users(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return follows.above_average_followers_all_users(t.follow_edges, t.user_profiles)


def run_follower_count_stats(spark: SparkSession, folder: str) -> DataFrame:
    return follows.follower_count_stats(_t(spark, folder).follow_edges)


def run_follower_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return follows.follower_count_quantiles(_t(spark, folder).follow_edges)


def run_most_followed_per_region(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return follows.most_followed_per_region(t.follow_edges, t.user_profiles)


def run_recent_follower_counts(
    spark: SparkSession, folder: str, since: int = follows.DEFAULT_RECENT_SINCE
) -> DataFrame:
    return follows.recent_follower_counts(_t(spark, folder).follow_edges, since)


def run_self_follows(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return follows.self_follows(t.follow_edges, t.user_profiles)


def run_dangling_follows(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return follows.dangling_follows(t.follow_edges, t.user_profiles)


def run_edges_with_regions(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return follows.edges_with_regions(t.follow_edges, t.user_profiles)


def run_region_follow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return follows.region_follow_matrix(t.follow_edges, t.user_profiles)


def run_same_hobby_follow_share(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return follows.same_hobby_follow_share(t.follow_edges, t.user_profiles)


def run_reciprocity_by_region(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return follows.reciprocity_by_region(t.follow_edges, t.user_profiles)


def run_unreciprocated_followers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return follows.unreciprocated_followers(t.follow_edges, t.user_profiles)


def run_single_edge_followers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return follows.single_edge_followers(t.follow_edges, t.user_profiles)


def run_description_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return follows.description_word_count(_t(spark, folder).follow_edges)


# Visit log


def run_top_pages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    t = _t(spark, folder)
    return visits.top_pages(t.page_visits, t.user_profiles, k)


def run_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return visits.activity_summary(_t(spark, folder).page_visits)


def run_last_action_time(spark: SparkSession, folder: str) -> DataFrame:
    return visits.last_action_time(_t(spark, folder).page_visits)


def run_inactive_users(
    spark: SparkSession, folder: str, now: int = visits.DEFAULT_NOW, window: int = visits.DEFAULT_WINDOW
) -> DataFrame:
    t = _t(spark, folder)
    return visits.inactive_users(t.page_visits, t.user_profiles, now, window)


def run_inactive_users_with_never_active(
    spark: SparkSession, folder: str, now: int = visits.DEFAULT_NOW, window: int = visits.DEFAULT_WINDOW
) -> DataFrame:
    t = _t(spark, folder)
    return visits.inactive_users_with_never_active(t.page_visits, t.user_profiles, now, window)


def run_page_visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return visits.page_visit_counts(t.page_visits, t.user_profiles)


def run_top_active_users(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    t = _t(spark, folder)
    return visits.top_active_users(t.page_visits, t.user_profiles, k)


def run_visits_since(spark: SparkSession, folder: str, since: int = visits.DEFAULT_SINCE) -> DataFrame:
    return visits.visits_since(_t(spark, folder).page_visits, since)


def run_daily_visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    return visits.daily_visit_counts(_t(spark, folder).page_visits)


def run_dangling_visits(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return visits.dangling_visits(t.page_visits, t.user_profiles)


def run_duplicate_visits(spark: SparkSession, folder: str) -> DataFrame:
    return visits.duplicate_visits(_t(spark, folder).page_visits)


def run_action_type_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return visits.action_type_frequency(_t(spark, folder).page_visits)


def run_approx_distinct_pages_per_actor(spark: SparkSession, folder: str) -> DataFrame:
    return visits.approx_distinct_pages_per_actor(_t(spark, folder).page_visits)


def run_approx_distinct_visitors_per_page(spark: SparkSession, folder: str) -> DataFrame:
    return visits.approx_distinct_visitors_per_page(_t(spark, folder).page_visits)


def run_approx_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    return visits.approx_top_pages(_t(spark, folder).page_visits)


def run_sample_visits(spark: SparkSession, folder: str) -> DataFrame:
    return visits.sample_visits(_t(spark, folder).page_visits)


def run_visit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return visits.visit_sessions(_t(spark, folder).page_visits)


def run_visits_from_followers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return visits.visits_from_followers(t.page_visits, t.follow_edges)


def run_visitors_not_following(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return visits.visitors_not_following(t.page_visits, t.follow_edges)


def run_user_overview(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return visits.user_overview(t.user_profiles, t.follow_edges, t.page_visits)


# Graph


def run_pair_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    return graph.pair_multiplicity(_t(spark, folder).follow_edges)


def run_distinct_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.distinct_edges(_t(spark, folder).follow_edges)


def run_edge_incidence(spark: SparkSession, folder: str) -> DataFrame:
    return graph.edge_incidence(_t(spark, folder).follow_edges)


def run_mutual_follow_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return graph.mutual_follow_pairs(_t(spark, folder).follow_edges)


def run_one_way_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.one_way_edges(_t(spark, folder).follow_edges)


def run_adjacency_pages(spark: SparkSession, folder: str) -> DataFrame:
    return graph.adjacency_pages(_t(spark, folder).follow_edges)


def run_adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    return graph.adjacency_lists(_t(spark, folder).follow_edges)


def run_two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    return graph.two_hop_reach(_t(spark, folder).follow_edges)


def run_triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    return graph.triangle_counts(_t(spark, folder).follow_edges)


def run_weak_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.weak_components(_t(spark, folder).follow_edges)


def run_mutual_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.mutual_components(_t(spark, folder).follow_edges)


def run_follow_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return graph.follow_pagerank(_t(spark, folder).follow_edges)


def most_followed_id(edges: DataFrame):
    """The followee with the most follow rows (ties to the smaller id), or
    None for an empty table.  One scalar reaches the driver."""
    row = (
        edges.groupBy("followee_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("followee_id").asc())
        .limit(1)
        .first()
    )
    return None if row is None else row["followee_id"]


def run_hop_distance_to_user(spark: SparkSession, folder: str, target: int | None = None) -> DataFrame:
    """Distances to ``target``, or to the most-followed user, the natural hub
    to ask about."""
    edges = _t(spark, folder).follow_edges
    if target is None:
        target = most_followed_id(edges) or 0
    return graph.hop_distance_to_user(edges, target)


def run_label_propagation_communities(spark: SparkSession, folder: str) -> DataFrame:
    return graph.label_propagation_communities(_t(spark, folder).follow_edges)


# Text


def run_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return text.word_count(_t(spark, folder).note_lines)


def run_line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return text.line_tokens(_t(spark, folder).note_lines)


# Drops


def run_load_profile_lines(spark: SparkSession, folder: str) -> DataFrame:
    return loads.load_profile_lines(_t(spark, folder).profile_lines)


def run_load_follow_lines(spark: SparkSession, folder: str) -> DataFrame:
    return loads.load_follow_lines(_t(spark, folder).follow_lines)


def run_load_visit_lines(spark: SparkSession, folder: str) -> DataFrame:
    return loads.load_visit_lines(_t(spark, folder).visit_lines)


def run_merge_profile_updates(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return loads.merge_profile_updates(t.user_profiles, loads.load_profile_lines(t.profile_lines))


def run_merge_follow_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return loads.merge_follow_lines(t.follow_edges, loads.load_follow_lines(t.follow_lines))


def run_tagged_sources(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return loads.tagged_sources(t.profile_lines, t.follow_lines)


def run_read_report_back(spark: SparkSession, folder: str) -> DataFrame:
    """Write the activity summary report of ``folder`` to a new folder under
    the shared checkpoint folder, then read that report back."""
    out = new_work_dir(spark, "activity-summary-report")
    summary = visits.activity_summary(_t(spark, folder).page_visits)
    reports.write_report(summary, out, activity_summary_line())
    return reports.read_report_back(spark, out)


def activity_summary_line():
    """``user_id TAB n_actions, n_pages``."""
    return F.concat(
        F.col("user_id").cast("string"), F.lit("\t"), F.col("n_actions").cast("string"),
        F.lit(", "), F.col("n_pages").cast("string"),
    )


# Learned scores


def run_follow_back_prediction(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.prediction import follow_back_prediction

    t = _t(spark, folder)
    return follow_back_prediction(t.follow_edges, t.user_profiles, t.page_visits).scores


def run_inactivity_prediction(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.prediction import inactivity_prediction

    t = _t(spark, folder)
    return inactivity_prediction(t.page_visits, t.follow_edges, t.user_profiles).scores


READ_REPORT_BACK_SQL = """
SELECT CAST(actor_id AS VARCHAR) AS key, CAST(count(*) AS VARCHAR) || ', ' || CAST(count(DISTINCT page_id) AS VARCHAR) AS value
FROM page_visits GROUP BY actor_id
"""

HOP_DISTANCE_TO_USER_SQL = """
WITH RECURSIVE target AS (
  SELECT followee_id AS id FROM follow_edges GROUP BY followee_id ORDER BY count(*) DESC, followee_id LIMIT 1),
r(user_id, hops) AS (
  SELECT id, 0 FROM target
  UNION
  SELECT f.follower_id, r.hops + 1 FROM r JOIN follow_edges f ON f.followee_id = r.user_id WHERE r.hops < 100)
SELECT user_id, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY user_id
"""


def run_follows_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return follows.follows_per_day(_t(spark, folder).follow_edges)


def run_region_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return visits.region_activity(t.page_visits, t.user_profiles)


def run_visit_to_follow_conversion(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return visits.visit_to_follow_conversion(t.page_visits, t.follow_edges)


# Changes of the follow graph, retention and posts


def run_current_follows(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return follows.current_follows(t.follow_edges, t.unfollow_events)


def run_campaign_accounts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    t = _t(spark, folder)
    return follows.campaign_accounts(t.follow_edges, t.unfollow_events, k)


def run_robot_accounts(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    t = _t(spark, folder)
    return robots.robot_accounts(t.page_visits, t.follow_edges, t.unfollow_events, t.user_posts, k)


def run_region_prediction(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return follows.region_prediction(t.user_profiles, t.follow_edges)


def run_home_feed(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    t = _t(spark, folder)
    return posts.home_feed(t.follow_edges, t.unfollow_events, t.user_posts, k)


def run_post_impact(spark: SparkSession, folder: str, window: int = 720) -> DataFrame:
    t = _t(spark, folder)
    return posts.post_impact(t.user_posts, t.page_visits, t.follow_edges, window)


def run_follower_churn(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return follows.follower_churn(t.follow_edges, t.unfollow_events)


def run_region_pair_reciprocity(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return follows.region_pair_reciprocity(t.follow_edges, t.user_profiles)


def run_follow_recommendations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return graph.follow_recommendations(_t(spark, folder).follow_edges, k)


def run_visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    return visits.visitor_retention(_t(spark, folder).page_visits)


def run_words_by_region(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return text.words_by_region(t.user_posts, t.user_profiles)


def run_page_recommendations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return visits.page_recommendations(_t(spark, folder).page_visits, k)
