"""Analyses of user posts together with the follow graph and the visit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.skew import hot_key_join
from .follows import CURRENT_FOLLOWS_SQL, current_follows


def home_feed(edges: DataFrame, unfollows: DataFrame, posts: DataFrame, k: int = 10) -> DataFrame:
    """For every user, the ``k`` newest posts by accounts they follow now:
    ``user_id``, ``rank``, and the post.  Posts without an hour come last, ties
    go to the larger post id.

    No feed can show more than the ``k`` newest posts of one author, so only
    those meet the followers, without their text.  Texts join the posts that
    made it into a feed."""
    newest = [F.col("post_time").desc_nulls_last(), F.col("post_id").desc()]
    place = F.row_number().over(Window.partitionBy("author_id").orderBy(*newest))
    recent = posts.select("post_id", "author_id", "post_time").withColumn("_place", place).where(F.col("_place") <= k).drop("_place")
    follows = current_follows(edges, unfollows).select(F.col("follower_id").alias("user_id"), "followee_id")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(*newest))
    feed = hot_key_join(follows, recent, "followee_id", "author_id").withColumn("rank", rank).where(F.col("rank") <= k)
    texts = posts.select(F.col("post_id").alias("_post"), "body")
    return hot_key_join(feed, texts, "post_id", "_post").select("user_id", "rank", "post_id", "author_id", "post_time", "body")


HOME_FEED_SQL = f"""
WITH now AS ({CURRENT_FOLLOWS_SQL}),
     feed AS (SELECT follower_id AS user_id, p.*,
                     row_number() OVER (PARTITION BY follower_id ORDER BY post_time DESC NULLS LAST, post_id DESC) AS rank
              FROM now JOIN user_posts p ON p.author_id = now.followee_id)
SELECT user_id, CAST(rank AS INTEGER) AS rank, post_id, author_id, post_time, body FROM feed WHERE rank <= 10
"""


def post_impact(posts: DataFrame, visits: DataFrame, edges: DataFrame, window: int = 720) -> DataFrame:
    """For every post with an hour, the visits and new followers of its
    author's page in the ``window`` hours from it on, and in those before it.

    Events are counted per page and hour first.  A running total over the hours
    of a page is read off at both ends and the middle of each post's span, so
    overlapping spans cost nothing more, and a page is at most its hours."""
    events = visits.select(F.col("page_id").alias("author_id"), F.col("action_time").alias("hour"), F.lit(1).alias("v"), F.lit(0).alias("f"))
    events = events.unionByName(
        edges.select(F.col("followee_id").alias("author_id"), F.col("follow_time").alias("hour"), F.lit(0).alias("v"), F.lit(1).alias("f"))
    )
    hours = events.where("hour is not null").groupBy("author_id", "hour").agg(F.sum("v").alias("v"), F.sum("f").alias("f"))
    timed = posts.where("post_time is not null").select("post_id", "author_id", "post_time")
    # A total up to a mark counts once, with a sign, for the span after the post and the span before it.
    marks = F.array(*[
        F.struct((F.col("post_time") + shift).alias("hour"), F.lit(after).alias("after"), F.lit(before).alias("before"))
        for shift, after, before in ((window, 1, 0), (0, -1, 1), (-window, 0, -1))
    ])
    spans = timed.select("author_id", "post_time").distinct().select("author_id", "post_time", F.inline(marks))
    earlier = Window.partitionBy("author_id").orderBy("hour", F.col("after").isNotNull().desc())
    earlier = earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = spans.unionByName(hours, allowMissingColumns=True).select(
        "author_id", "post_time", "after", "before", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("v", "f")]
    )
    counts = both.where("after is not null").groupBy("author_id", "post_time").agg(*[
        F.sum(F.col(sign) * F.col(c)).alias(name)
        for name, c, sign in (("n_visits", "v", "after"), ("n_visits_before", "v", "before"), ("n_follows", "f", "after"), ("n_follows_before", "f", "before"))
    ])
    return timed.join(counts, ["author_id", "post_time"]).select(
        "post_id", "author_id", "post_time", "n_visits", "n_visits_before", "n_follows", "n_follows_before"
    )


POST_IMPACT_SQL = """
SELECT post_id, author_id, post_time,
  (SELECT count(*) FROM page_visits WHERE page_id = author_id AND action_time >= post_time AND action_time < post_time + 720) AS n_visits,
  (SELECT count(*) FROM page_visits WHERE page_id = author_id AND action_time >= post_time - 720 AND action_time < post_time) AS n_visits_before,
  (SELECT count(*) FROM follow_edges WHERE followee_id = author_id AND follow_time >= post_time AND follow_time < post_time + 720) AS n_follows,
  (SELECT count(*) FROM follow_edges WHERE followee_id = author_id AND follow_time >= post_time - 720 AND follow_time < post_time) AS n_follows_before
FROM user_posts WHERE post_time IS NOT NULL
"""
