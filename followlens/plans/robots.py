"""Accounts that behave like robots.

People sleep, pause for uneven times, keep most accounts they follow and write
their own posts.  Each habit below is a share of an account's events that is
near zero for people and near one for a robot of some kind.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.skew import hot_key_join
from ..session import materialize

HABITS = {
    "even_pauses": "pauses between active hours that are as long as the pause before",
    "sleepless_days": "active days with actions in at least 18 different hours",
    "rushed_actions": "actions in hours that hold at least 60 of them",
    "brief_follows": "follows that the account ends within a week",
    "repeated_posts": "posts of five words or more whose text was posted more than once, by anybody",
}


def _share(hit: Column, of: Column, name: str) -> list[Column]:
    """How often ``hit`` holds among the rows where ``of`` holds, as two counts."""
    return [F.count_if(hit & of).alias(f"{name}_hits"), F.count_if(of).alias(f"{name}_of")]


def _rhythm(visits: DataFrame, edges: DataFrame, posts: DataFrame) -> DataFrame:
    """The habits that show in the hours of all actions.  Once these are counted
    per account and hour, an account has at most as many rows as the clock has
    hours, and all later steps share one partitioning by account."""
    once = visits.select("action_id", "actor_id", "action_time").distinct()  # the log repeats rows that were delivered twice
    sources = [(once, "actor_id", "action_time"), (edges, "follower_id", "follow_time"), (posts, "author_id", "post_time")]
    actions = reduce(DataFrame.unionAll, [df.select(F.col(user).alias("user_id"), F.col(hour).alias("hour")) for df, user, hour in sources])
    hours = actions.where("hour is not null").groupBy("user_id", "hour").agg(F.count(F.lit(1)).alias("n")).repartition("user_id")
    in_order = Window.partitionBy("user_id").orderBy("hour")
    hours = hours.withColumn("pause", F.col("hour") - F.lag("hour").over(in_order))
    hours = hours.withColumn("before", F.lag("pause").over(in_order))
    days = hours.groupBy("user_id", F.floor(F.col("hour") / 24).alias("day")).agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("awake"),
        F.sum(F.when(F.col("n") >= 60, F.col("n")).otherwise(0)).alias("rushed"),
        *_share(F.col("pause") == F.col("before"), F.col("before").isNotNull(), "even_pauses"),
    )
    return days.groupBy("user_id").agg(
        F.sum("even_pauses_hits").alias("even_pauses_hits"),
        F.sum("even_pauses_of").alias("even_pauses_of"),
        *_share(F.col("awake") >= 18, F.lit(True), "sleepless_days"),
        F.sum("rushed").alias("rushed_actions_hits"),
        F.sum("n").alias("rushed_actions_of"),
    )


def _brief_follows(edges: DataFrame, unfollows: DataFrame) -> DataFrame:
    """An unfollow ends the follows of its pair up to its own hour, so the next
    one in the history of a pair tells how long a follow lasted."""
    pair = ["follower_id", "followee_id"]
    events = edges.select(*pair, F.col("follow_time").alias("hour"), F.lit(None).cast("bigint").alias("end"))
    events = events.unionAll(unfollows.select(*pair, F.col("unfollow_time").alias("hour"), F.col("unfollow_time").alias("end")))
    onwards = Window.partitionBy(*pair).orderBy("hour", F.col("end").asc_nulls_first()).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    follows = events.where("hour is not null").withColumn("next_end", F.first("end", ignorenulls=True).over(onwards)).where("end is null")
    brief = F.coalesce(F.col("next_end") - F.col("hour") <= 168, F.lit(False))
    return follows.groupBy(F.col("follower_id").alias("user_id")).agg(*_share(brief, F.lit(True), "brief_follows"))


def _repeated_posts(posts: DataFrame) -> DataFrame:
    """Texts are compared by a 64-bit hash of their words in lower case.  A text
    that very many accounts post is split over tasks by the join."""
    words = F.filter(F.split(F.lower("body"), r"\s+"), lambda w: w != "")
    texts = posts.select("post_id", F.col("author_id").alias("user_id"), words.alias("words")).where(F.size("words") >= 5)
    texts = texts.select("post_id", "user_id", F.xxhash64("words").alias("text"))
    copied = texts.groupBy(F.col("text").alias("copied")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    found = hot_key_join(texts, copied, "text", "copied", "left")
    return found.groupBy("user_id").agg(*_share(F.col("copied").isNotNull(), F.lit(True), "repeated_posts"))


def _at_least(hits: Column, of: Column, z: float = 1.96) -> Column:
    """The lower end of Wilson's interval for a share: few events prove little."""
    share = hits / of
    spread = z * F.sqrt(share * (1 - share) / of + z * z / (4 * of * of))
    return (share + z * z / (2 * of) - spread) / (1 + z * z / of)


def robot_accounts(visits: DataFrame, edges: DataFrame, unfollows: DataFrame, posts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` accounts that behave most like robots, for review: ``rank``,
    ``user_id``, the share of each habit in ``HABITS`` (null without such events)
    and ``score``, from 0 to 1.

    A habit counts by how far its share, as far as the number of events proves
    it, exceeds that of the average account.  One strong habit is enough for a
    high score, and several weak ones add up.  Accounts without any excess are
    left out; ties go to the smaller id.  Events without an hour count for posts only."""
    parts = [_rhythm(visits, edges, posts), _brief_follows(edges, unfollows), _repeated_posts(posts)]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    counts = [f"{name}_{part}" for name in HABITS for part in ("hits", "of")]
    accounts = rows.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in counts])
    shares = [F.when(F.col(f"{h}_of") > 0, F.col(f"{h}_hits") / F.col(f"{h}_of")).alias(h) for h in HABITS]
    accounts = materialize(accounts.select("*", *shares))
    usual = accounts.agg(*[F.coalesce(F.avg(h), F.lit(0.0)).alias(h) for h in HABITS]).first()
    ordinary = [
        1 - F.when(F.col(f"{h}_of") > 0, F.greatest(F.lit(0.0), _at_least(F.col(f"{h}_hits"), F.col(f"{h}_of")) - usual[h])).otherwise(0.0)
        for h in HABITS
    ]
    scored = accounts.select("user_id", *HABITS, (1 - reduce(mul, ordinary)).alias("score")).where("score > 0")
    first = [F.desc("score"), F.col("user_id")]
    best = scored.orderBy(*first).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*first)).alias("rank"), "*")
