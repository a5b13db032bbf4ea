"""Analyses of the page-visit log: top pages, per-user activity, inactivity,
daily counts, sessions, data-quality checks, approximate counts and samples.

The log carries exact re-deliveries (rows equal in ``action_id``), a page
with a large share of all visits and an actor with a large share of all
actions.  Counts run as partially aggregated shuffles; joins with profiles
see one row per key, or only the (small) set of ids that lack a profile.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_control
from ..operators.relational import UNKNOWN, count_and_distinct_by, count_by, flag_missing, latest_by
from ..operators.sessions import sessionize
from ..operators.skew import hot_key_join
from ..session import materialize

DEFAULT_NOW = 1_000_000
DEFAULT_WINDOW = 2_160
DEFAULT_SINCE = 2_160


def _attach_names(best: DataFrame, key: str, profiles: DataFrame, columns: list[str]) -> DataFrame:
    """Look up ``columns`` for a result of at most k rows.  The k ids are
    broadcast to the profile scan by an inner join, which leaves at most k
    names for the outer join; misses and NULL values become ``UNKNOWN``."""
    names = profiles.select(F.col("user_id").alias(key), *columns)
    names = names.join(F.broadcast(best.select(key)), key)
    joined = best.join(F.broadcast(names), key, "left")
    return joined.select(
        *[c for c in best.columns], *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in columns]
    )


def _numbered(best: DataFrame, score: str, key: str) -> DataFrame:
    from pyspark.sql import Window

    order = Window.orderBy(F.col(score).desc(), F.col(key).asc())
    return best.withColumn("rank", F.row_number().over(order).cast("int"))


def top_pages(visits: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pages with the most visits, ties to the smaller id, with
    owner nickname and job title (or ``UNKNOWN``).  Every profile competes,
    an unvisited one with 0 visits.

    Plan: the k best visited pages come from a ``TakeOrderedAndProject``
    over the per-page counts, and the k smallest profile ids from another
    over the profile ids.  Unvisited profiles matter only when fewer than k
    pages were visited; then at most k - 1 of those k smallest ids are
    visited, so they hold every unvisited profile that can make the cut.
    The two k-row sets are merged (a visited page keeps its count) and cut to
    k.  No full outer join of two large tables is needed, and the visit log
    is aggregated once.
    """
    counts = count_by(visits, "page_id", "n_visits")
    by_score = [F.col("n_visits").desc(), F.col("page_id").asc()]
    best_visited = counts.orderBy(*by_score).limit(k)
    smallest_ids = (
        profiles.select(F.col("user_id").alias("page_id"))
        .orderBy("page_id")
        .limit(k)
        .select("page_id", F.lit(0).cast("bigint").alias("n_visits"))
    )
    merged = best_visited.unionByName(smallest_ids).groupBy("page_id").agg(F.max("n_visits").alias("n_visits"))
    best = merged.orderBy(*by_score).limit(k)
    named = _attach_names(best, "page_id", profiles, ["nickname", "job_title"])
    return _numbered(named, "n_visits", "page_id").select(
        "rank", "page_id", "n_visits", "nickname", "job_title"
    )


TOP_PAGES_SQL = """
WITH c AS (SELECT page_id, count(*) AS n FROM page_visits GROUP BY page_id),
     cand AS (SELECT coalesce(p.user_id, c.page_id) AS page_id, coalesce(c.n, 0) AS n_visits,
                     coalesce(p.nickname, 'UNKNOWN') AS nickname, coalesce(p.job_title, 'UNKNOWN') AS job_title
              FROM c FULL JOIN user_profiles p ON p.user_id = c.page_id)
SELECT CAST(row_number() OVER (ORDER BY n_visits DESC, page_id) AS INTEGER) AS rank,
       page_id, n_visits, nickname, job_title
FROM cand ORDER BY n_visits DESC, page_id LIMIT 10
"""


def activity_summary(visits: DataFrame) -> DataFrame:
    """Per actor: rows (re-deliveries included) and exact distinct pages."""
    return count_and_distinct_by(visits, "actor_id", "page_id", "n_actions", "n_pages").withColumnRenamed(
        "actor_id", "user_id"
    )


ACTIVITY_SUMMARY_SQL = """
SELECT actor_id AS user_id, count(*) AS n_actions, count(DISTINCT page_id) AS n_pages
FROM page_visits GROUP BY actor_id
"""


def last_action_time(visits: DataFrame) -> DataFrame:
    """Per actor, the largest non-null visit hour (NULL when all are null)."""
    return latest_by(visits, "actor_id", "action_time", "last_time")


LAST_ACTION_TIME_SQL = """
SELECT actor_id, max(action_time) AS last_time FROM page_visits GROUP BY actor_id
"""


def inactive_users(
    visits: DataFrame, profiles: DataFrame, now: int = DEFAULT_NOW, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Profiles whose last visit hour exists and is at or before
    ``now - window``.  The maximum is taken per actor before the join."""
    last = last_action_time(visits)
    idle = last.where(F.col("last_time") <= F.lit(now - window)).select(F.col("actor_id").alias("user_id"))
    return idle.join(profiles.select("user_id", "nickname"), "user_id")


INACTIVE_USERS_SQL = """
SELECT p.user_id, p.nickname FROM user_profiles p
JOIN (SELECT actor_id, max(action_time) AS t FROM page_visits GROUP BY actor_id) a
  ON a.actor_id = p.user_id
WHERE a.t <= 997840
"""


def inactive_users_with_never_active(
    visits: DataFrame, profiles: DataFrame, now: int = DEFAULT_NOW, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """:func:`inactive_users` with ``never_active`` false, plus profiles with
    no visit (or only visits without a time) with ``never_active`` true."""
    last = last_action_time(visits).withColumnRenamed("actor_id", "user_id")
    joined = profiles.select("user_id", "nickname").join(last, "user_id", "left")
    return joined.where(F.col("last_time").isNull() | (F.col("last_time") <= F.lit(now - window))).select(
        "user_id", "nickname", F.col("last_time").isNull().alias("never_active")
    )


INACTIVE_USERS_WITH_NEVER_ACTIVE_SQL = """
SELECT p.user_id, p.nickname, a.t IS NULL AS never_active FROM user_profiles p
LEFT JOIN (SELECT actor_id, max(action_time) AS t FROM page_visits GROUP BY actor_id) a
  ON a.actor_id = p.user_id
WHERE a.t IS NULL OR a.t <= 997840
"""


def page_visit_counts(visits: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per visited page: rows, distinct visitors, and whether it has a profile."""
    counts = count_and_distinct_by(visits, "page_id", "actor_id", "n_visits", "n_visitors")
    ids = profiles.select(F.col("user_id").alias("page_id"), F.lit(True).alias("has_profile"))
    return counts.join(ids, "page_id", "left").select(
        "page_id", "n_visits", "n_visitors", F.coalesce("has_profile", F.lit(False)).alias("has_profile")
    )


PAGE_VISIT_COUNTS_SQL = """
SELECT c.page_id, c.n_visits, c.n_visitors, p.user_id IS NOT NULL AS has_profile
FROM (SELECT page_id, count(*) AS n_visits, count(DISTINCT actor_id) AS n_visitors
      FROM page_visits GROUP BY page_id) c
LEFT JOIN user_profiles p ON p.user_id = c.page_id
"""


def top_active_users(visits: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` actors with the most visit rows, ties to the smaller id,
    with their nickname or ``UNKNOWN``."""
    counts = count_by(visits, "actor_id", "n_actions").withColumnRenamed("actor_id", "user_id")
    best = counts.orderBy(F.col("n_actions").desc(), F.col("user_id").asc()).limit(k)
    named = _attach_names(best, "user_id", profiles, ["nickname"])
    return _numbered(named, "n_actions", "user_id").select("rank", "user_id", "n_actions", "nickname")


TOP_ACTIVE_USERS_SQL = """
WITH c AS (SELECT actor_id AS user_id, count(*) AS n_actions FROM page_visits GROUP BY actor_id)
SELECT CAST(row_number() OVER (ORDER BY n_actions DESC, c.user_id) AS INTEGER) AS rank,
       c.user_id, n_actions, coalesce(p.nickname, 'UNKNOWN') AS nickname
FROM c LEFT JOIN user_profiles p ON p.user_id = c.user_id
ORDER BY n_actions DESC, c.user_id LIMIT 10
"""


def visits_since(visits: DataFrame, start: int = DEFAULT_SINCE) -> DataFrame:
    """Visit rows with a time at or after ``start``, unchanged (a filter
    pushed into the Parquet scan)."""
    return visits.where(F.col("action_time") >= F.lit(start))


VISITS_SINCE_SQL = """
SELECT action_id, actor_id, page_id, action_type, action_time FROM page_visits WHERE action_time >= 2160
"""


def _day(col: str) -> F.Column:
    return F.expr(f"({col} - pmod({col}, 24)) div 24")


def daily_visit_counts(visits: DataFrame) -> DataFrame:
    """Per day (hour div 24, rounded down): visit rows and distinct actors."""
    days = visits.where(F.col("action_time").isNotNull()).select(_day("action_time").alias("day"), "actor_id")
    return count_and_distinct_by(days, "day", "actor_id", "n_visits", "n_actors")


DAILY_VISIT_COUNTS_SQL = """
SELECT CAST(floor(action_time / 24) AS BIGINT) AS day, count(*) AS n_visits,
       count(DISTINCT actor_id) AS n_actors
FROM page_visits WHERE action_time IS NOT NULL GROUP BY 1
"""


def dangling_visits(visits: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct visits whose actor or page has no profile, naming the
    missing end(s).  Rows are flagged first and only flagged rows are
    de-duplicated by ``action_id``."""
    rows = visits.select("action_id", "actor_id", "page_id")
    rows = flag_missing(rows, {"actor_id": "_no_actor", "page_id": "_no_page"}, profiles)
    missing = (
        F.when(F.col("_no_actor") & F.col("_no_page"), "both")
        .when(F.col("_no_actor"), "actor")
        .when(F.col("_no_page"), "page")
    )
    return (
        rows.select("action_id", "actor_id", "page_id", missing.alias("missing"))
        .where(F.col("missing").isNotNull())
        .dropDuplicates(["action_id"])
    )


DANGLING_VISITS_SQL = """
SELECT DISTINCT action_id, actor_id, page_id,
       CASE WHEN a.user_id IS NULL AND b.user_id IS NULL THEN 'both'
            WHEN a.user_id IS NULL THEN 'actor' ELSE 'page' END AS missing
FROM page_visits v
LEFT JOIN user_profiles a ON a.user_id = v.actor_id
LEFT JOIN user_profiles b ON b.user_id = v.page_id
WHERE a.user_id IS NULL OR b.user_id IS NULL
"""


def duplicate_visits(visits: DataFrame) -> DataFrame:
    """Visit ids that occur in two or more rows, with their copy count."""
    return count_by(visits, "action_id", "n_copies").where(F.col("n_copies") >= 2)


DUPLICATE_VISITS_SQL = """
SELECT action_id, count(*) AS n_copies FROM page_visits GROUP BY action_id HAVING count(*) >= 2
"""


def action_type_frequency(visits: DataFrame) -> DataFrame:
    """Visit rows per action type trimmed of U+0000 to U+0020; nulls left out."""
    types = visits.where(F.col("action_type").isNotNull()).select(
        trim_control(F.col("action_type")).alias("action_type")
    )
    return count_by(types, "action_type", "n_rows")


ACTION_TYPE_FREQUENCY_SQL = r"""
SELECT regexp_replace(action_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS action_type,
       count(*) AS n_rows
FROM page_visits WHERE action_type IS NOT NULL GROUP BY 1
"""

# HyperLogLog sketches of 2 ** 14 registers, whose standard error is below 1%.
# A sketch starts as a list of few hashes, so small counts are exact and cheap.
APPROX_LG_K = 14


def approx_distinct_pages_per_actor(visits: DataFrame, lg_k: int = APPROX_LG_K) -> DataFrame:
    """Per actor: exact rows and a HyperLogLog estimate of distinct pages,
    in one partially aggregated shuffle."""
    return visits.groupBy(F.col("actor_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("n_actions"), F.hll_sketch_estimate(F.hll_sketch_agg("page_id", lg_k)).alias("n_pages")
    )


def approx_distinct_visitors_per_page(visits: DataFrame, lg_k: int = APPROX_LG_K) -> DataFrame:
    """Per page: exact rows and a HyperLogLog estimate of distinct actors."""
    return visits.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("n_visits"), F.hll_sketch_estimate(F.hll_sketch_agg("actor_id", lg_k)).alias("n_visitors")
    )


def approx_top_pages(visits: DataFrame, k: int = 10, epsilon: float = 0.001) -> DataFrame:
    """The ``k`` most visited pages with estimated counts, each within
    ``epsilon`` times the row count.  The sketch's error is 3.5 divided by its
    number of counters, so ``4 / epsilon`` of them are enough."""
    tracked = max(k, math.ceil(4 / epsilon))
    top = visits.agg(F.expr(f"approx_top_k(page_id, {int(k)}, {tracked})").alias("top"))
    return top.select(F.inline("top").alias("page_id", "n_visits"))


VISIT_COLUMNS = ["action_id", "actor_id", "page_id", "action_type", "action_time"]

_UNIT = float(1 << 53)


def _uniform(*cols) -> F.Column:
    """A deterministic uniform draw in [0, 1) from a 64-bit hash."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def sample_visits(visits: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``, the same
    rows for the same input and seed whatever its files and partitions.

    A draw hashes the seed with the row's values and its number among equal
    rows, so copies of a re-delivered row draw separately.
    """
    copies = visits.groupBy(*VISIT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    numbered = copies.select(*VISIT_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_i"))
    draw = _uniform(F.lit(seed), *[F.col(c) for c in VISIT_COLUMNS], F.col("_i"))
    return numbered.where(draw < F.lit(fraction)).select(*VISIT_COLUMNS)


def visit_sessions(visits: DataFrame, gap: int = 24) -> DataFrame:
    """Each actor's visits split into sessions at gaps longer than ``gap``
    hours (a gap of exactly ``gap`` stays in the session)."""
    return sessionize(visits, gap)


VISIT_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT action_id, actor_id, action_time FROM page_visits WHERE action_time IS NOT NULL),
     h AS (SELECT actor_id, action_time AS t, count(*) AS n FROM v GROUP BY 1, 2),
     f AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY actor_id ORDER BY t) IS NULL
                            OR t - lag(t) OVER (PARTITION BY actor_id ORDER BY t) > 24 THEN 1 ELSE 0 END AS s
           FROM h),
     g AS (SELECT *, sum(s) OVER (PARTITION BY actor_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT actor_id, min(t) AS session_start, max(t) AS session_end, CAST(sum(n) AS BIGINT) AS n_visits
FROM g GROUP BY actor_id, sid
"""


def _follow_pairs(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("follower_id").alias("actor_id"), F.col("followee_id").alias("page_id")).distinct()


def visits_from_followers(visits: DataFrame, edges: DataFrame) -> DataFrame:
    """Per visited page: rows, and rows whose actor follows the page owner.

    Visits are counted per (page, actor) first and joined with the distinct
    follow pairs on both columns, so neither repeats nor a hot page inflate
    the join."""
    pairs = visits.groupBy("page_id", "actor_id").agg(F.count(F.lit(1)).alias("n"))
    follows = _follow_pairs(edges).withColumn("_follows", F.lit(True))
    flagged = pairs.join(follows, ["actor_id", "page_id"], "left")
    return flagged.groupBy("page_id").agg(
        F.sum("n").cast("bigint").alias("n_visits"),
        F.coalesce(F.sum(F.when(F.col("_follows"), F.col("n"))), F.lit(0)).cast("bigint").alias(
            "n_from_followers"
        ),
    )


VISITS_FROM_FOLLOWERS_SQL = """
SELECT v.page_id, count(*) AS n_visits,
       CAST(count(*) FILTER (WHERE f.actor_id IS NOT NULL) AS BIGINT) AS n_from_followers
FROM page_visits v
LEFT JOIN (SELECT DISTINCT follower_id AS actor_id, followee_id AS page_id FROM follow_edges) f
  ON f.actor_id = v.actor_id AND f.page_id = v.page_id
GROUP BY v.page_id
"""


def visitors_not_following(visits: DataFrame, edges: DataFrame) -> DataFrame:
    """(visitor, page) pairs of different users where the visitor does not
    follow the page owner, with their visit rows."""
    pairs = (
        visits.where(F.col("actor_id") != F.col("page_id"))
        .groupBy("actor_id", "page_id")
        .agg(F.count(F.lit(1)).alias("n_visits"))
    )
    return pairs.join(_follow_pairs(edges), ["actor_id", "page_id"], "left_anti")


VISITORS_NOT_FOLLOWING_SQL = """
SELECT actor_id, page_id, count(*) AS n_visits FROM page_visits v
WHERE actor_id <> page_id AND NOT EXISTS (
  SELECT 1 FROM follow_edges f WHERE f.follower_id = v.actor_id AND f.followee_id = v.page_id)
GROUP BY actor_id, page_id
"""


def user_overview(profiles: DataFrame, edges: DataFrame, visits: DataFrame) -> DataFrame:
    """One row per profile with follow and visit totals and last visit hour.

    Every source is aggregated per user first; all aggregates come out hash
    partitioned on the user id, so the chain of joins re-shuffles only the
    profile side."""
    out_deg = count_by(edges, "follower_id", "n_following").withColumnRenamed("follower_id", "user_id")
    in_deg = count_by(edges, "followee_id", "n_followers").withColumnRenamed("followee_id", "user_id")
    acts = visits.groupBy(F.col("actor_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("n_actions"),
        F.count_distinct("page_id").alias("n_pages"),
        F.max("action_time").alias("last_time"),
    )
    received = count_by(visits, "page_id", "n_visits_received").withColumnRenamed("page_id", "user_id")
    joined = (
        profiles.select("user_id", "nickname")
        .join(out_deg, "user_id", "left")
        .join(in_deg, "user_id", "left")
        .join(acts, "user_id", "left")
        .join(received, "user_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "user_id",
        "nickname",
        *[
            F.coalesce(F.col(c), zero).alias(c)
            for c in ["n_following", "n_followers", "n_actions", "n_pages", "n_visits_received"]
        ],
        "last_time",
    )


USER_OVERVIEW_SQL = """
SELECT p.user_id, p.nickname,
  coalesce((SELECT count(*) FROM follow_edges f WHERE f.follower_id = p.user_id), 0) AS n_following,
  coalesce((SELECT count(*) FROM follow_edges f WHERE f.followee_id = p.user_id), 0) AS n_followers,
  coalesce((SELECT count(*) FROM page_visits v WHERE v.actor_id = p.user_id), 0) AS n_actions,
  coalesce((SELECT count(DISTINCT page_id) FROM page_visits v WHERE v.actor_id = p.user_id), 0) AS n_pages,
  coalesce((SELECT count(*) FROM page_visits v WHERE v.page_id = p.user_id), 0) AS n_visits_received,
  (SELECT max(action_time) FROM page_visits v WHERE v.actor_id = p.user_id) AS last_time
FROM user_profiles p
"""


def region_activity(visits: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per profile region: profiles, visits made by them and visits received
    by their pages (rows, re-deliveries included).  Visits whose actor or
    page has no profile count only on the side that has one; a null region
    is a group of its own.

    Visits are counted per actor and per page first, so each join with the
    regions sees one row per user, and the per-region results (one row per
    region) are joined at the end.
    """
    regions = profiles.select("user_id", "region_code")

    def per_region(key: str, name: str) -> DataFrame:
        counts = count_by(visits, key, "n").withColumnRenamed(key, "user_id")
        return (
            counts.join(regions, "user_id")
            .groupBy(F.col("region_code").alias(f"_r_{name}"))
            .agg(F.sum("n").cast("bigint").alias(name))
        )

    made = per_region("actor_id", "n_visits_made")
    received = per_region("page_id", "n_visits_received")
    users = count_by(regions, "region_code", "n_users")
    zero = F.lit(0).cast("bigint")
    joined = users.join(made, F.col("region_code").eqNullSafe(F.col("_r_n_visits_made")), "left").join(
        received, F.col("region_code").eqNullSafe(F.col("_r_n_visits_received")), "left"
    )
    return joined.select(
        "region_code",
        "n_users",
        F.coalesce("n_visits_made", zero).alias("n_visits_made"),
        F.coalesce("n_visits_received", zero).alias("n_visits_received"),
    )


REGION_ACTIVITY_SQL = """
WITH u AS (SELECT region_code, count(*) AS n_users FROM user_profiles GROUP BY region_code),
     m AS (SELECT p.region_code, count(*) AS n FROM page_visits v JOIN user_profiles p ON p.user_id = v.actor_id
           GROUP BY p.region_code),
     r AS (SELECT p.region_code, count(*) AS n FROM page_visits v JOIN user_profiles p ON p.user_id = v.page_id
           GROUP BY p.region_code)
SELECT u.region_code, u.n_users, coalesce(m.n, 0) AS n_visits_made, coalesce(r.n, 0) AS n_visits_received
FROM u LEFT JOIN m ON m.region_code IS NOT DISTINCT FROM u.region_code
LEFT JOIN r ON r.region_code IS NOT DISTINCT FROM u.region_code
"""

DEFAULT_CONVERSION_HOURS = 720


def visit_to_follow_conversion(
    visits: DataFrame, edges: DataFrame, within: int = DEFAULT_CONVERSION_HOURS
) -> DataFrame:
    """Per visited page: visitors other than the owner (with a visit time),
    how many of them follow the owner at some hour from their first visit to
    ``within`` hours after it, and that share.

    First visits are a per-(visitor, page) minimum, joined with the follow
    rows of the same pair on both columns, so neither a busy page nor a
    busy visitor concentrates in one task.
    """
    first = (
        visits.where(F.col("action_time").isNotNull() & (F.col("actor_id") != F.col("page_id")))
        .groupBy("actor_id", "page_id")
        .agg(F.min("action_time").alias("first_visit"))
    )
    follows = edges.where(F.col("follow_time").isNotNull()).select(
        F.col("follower_id").alias("actor_id"), F.col("followee_id").alias("page_id"), "follow_time"
    )
    converted = (
        first.join(follows, ["actor_id", "page_id"])
        .where(
            (F.col("follow_time") >= F.col("first_visit"))
            & (F.col("follow_time") <= F.col("first_visit") + F.lit(within))
        )
        .select("actor_id", "page_id")
        .distinct()
        .withColumn("_converted", F.lit(1))
    )
    flagged = first.join(converted, ["actor_id", "page_id"], "left")
    return flagged.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("n_visitors"),
        F.coalesce(F.sum("_converted"), F.lit(0)).cast("bigint").alias("n_converted"),
    ).withColumn("conversion", (F.col("n_converted") / F.col("n_visitors")).cast("double"))


VISIT_TO_FOLLOW_CONVERSION_SQL = """
WITH f AS (SELECT actor_id, page_id, min(action_time) AS t FROM page_visits
           WHERE action_time IS NOT NULL AND actor_id <> page_id GROUP BY 1, 2),
     c AS (SELECT DISTINCT f.actor_id, f.page_id FROM f JOIN follow_edges e
           ON e.follower_id = f.actor_id AND e.followee_id = f.page_id
           WHERE e.follow_time BETWEEN f.t AND f.t + 720)
SELECT f.page_id, count(*) AS n_visitors, count(c.actor_id) AS n_converted,
       CAST(count(c.actor_id) AS DOUBLE) / count(*) AS conversion
FROM f LEFT JOIN c ON c.actor_id = f.actor_id AND c.page_id = f.page_id GROUP BY f.page_id
"""

DEFAULT_PERIOD = 2_160


def visitor_retention(visits: DataFrame, period: int = DEFAULT_PERIOD) -> DataFrame:
    """Visitors grouped by the period of their first visit, and how many of
    them visit again in each later period.

    The log collapses to distinct (actor, period) pairs before anything is
    looked up per actor, so a busy actor brings at most one row per period.
    """
    from pyspark.sql import Window

    number = F.expr(f"(action_time - pmod(action_time, {int(period)})) div {int(period)}")
    active = visits.where(F.col("action_time").isNotNull()).select("actor_id", number.alias("_period")).distinct()
    first = F.min("_period").over(Window.partitionBy("actor_id"))
    counts = (
        active.select(first.alias("cohort"), "_period")
        .groupBy("cohort", (F.col("_period") - F.col("cohort")).alias("periods_later"))
        .agg(F.count(F.lit(1)).alias("n_active"))
    )
    # Every member of a cohort is active in its first period.
    size = F.max(F.when(F.col("periods_later") == 0, F.col("n_active"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("n_users", size).select(
        "cohort", "periods_later", "n_users", "n_active",
        (F.col("n_active") / F.col("n_users")).cast("double").alias("retention"),
    )


VISITOR_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT actor_id, CAST(floor(action_time / 2160) AS BIGINT) AS p
           FROM page_visits WHERE action_time IS NOT NULL),
     c AS (SELECT actor_id, min(p) AS cohort FROM a GROUP BY actor_id),
     s AS (SELECT cohort, count(*) AS n_users FROM c GROUP BY cohort)
SELECT c.cohort, a.p - c.cohort AS periods_later, s.n_users, count(*) AS n_active,
       CAST(count(*) AS DOUBLE) / s.n_users AS retention
FROM a JOIN c ON c.actor_id = a.actor_id JOIN s ON s.cohort = c.cohort
GROUP BY 1, 2, 3
"""

DEFAULT_SPLIT = 900_000


def page_recommendations(visits: DataFrame, k: int = 10, split: int = DEFAULT_SPLIT) -> DataFrame:
    """For every visitor, the ``k`` pages with the most visitors among those
    new to them, learned from the visits before hour ``split``.  ``score`` is
    the page's number of visitors.

    An actor with m known pages finds k new ones among the k + m most visited,
    so the work grows with the visits and not with actors times pages.  Pages
    are ranked by a distributed sort: a page's position is its place in its
    partition plus the sizes of the partitions before.
    """
    from pyspark.sql import Window

    known = materialize(
        visits.where(F.col("action_time") < F.lit(split)).select(F.col("actor_id").alias("user_id"), "page_id").distinct()
    )
    ranked = materialize(
        count_by(known, "page_id", "_visitors")
        .orderBy(F.col("_visitors").desc(), F.col("page_id").asc())
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_place"))
    )
    parts = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_place").alias("_first"))
    earlier = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("_part", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"))
    pages = ranked.join(parts, "_part").select("page_id", "_visitors", (F.col("_place") + F.col("_shift")).alias("_at"))
    wanted = count_by(known, "user_id", "_known").select(
        "user_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_known") + F.lit(k - 1))).alias("_position")
    )
    new = hot_key_join(wanted, pages, "_position", "_at").join(known, ["user_id", "page_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy("_position")
    return (
        new.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("user_id", "rank", "page_id", F.col("_visitors").cast("double").alias("score"))
    )
