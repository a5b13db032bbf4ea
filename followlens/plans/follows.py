"""Analyses of the follow graph joined with profiles: degrees, the
above-average followed, region structure and reciprocity.

The follow table is the largest and one followee can hold a tenth of its
rows.  Plans therefore count first and join one row per key afterwards, and
where a row-level join with profiles is unavoidable they join the narrow
``(user_id, region_code)`` projection and let AQE split a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import space_tokens, trim_control
from ..operators.graph import attach_endpoints, edge_incidence, pair_directions
from ..operators.relational import (
    UNKNOWN,
    above_mean,
    count_by,
    flag_missing,
    lookup_or_default,
    mean_group_size,
    zero_filled_counts,
)
from ..operators.skew import hot_key_join
from ..session import materialize

DEFAULT_RECENT_SINCE = 997_840


def _followee_counts(edges: DataFrame) -> DataFrame:
    return count_by(edges, "followee_id", "n_followers").withColumnRenamed("followee_id", "user_id")


def following_counts(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Out-degree of every profile, 0 for a profile that follows nobody."""
    dim = profiles.select("user_id", "nickname")
    return zero_filled_counts(dim, edges, "user_id", "follower_id", "n_following")


FOLLOWING_COUNTS_SQL = """
SELECT p.user_id, p.nickname, coalesce(c.n, 0) AS n_following FROM user_profiles p
LEFT JOIN (SELECT follower_id, count(*) AS n FROM follow_edges GROUP BY follower_id) c
  ON c.follower_id = p.user_id
"""


def follower_counts(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """In-degree of every profile, 0 for a profile nobody follows."""
    dim = profiles.select("user_id", "nickname")
    return zero_filled_counts(dim, edges, "user_id", "followee_id", "n_followers")


FOLLOWER_COUNTS_SQL = """
SELECT p.user_id, p.nickname, coalesce(c.n, 0) AS n_followers FROM user_profiles p
LEFT JOIN (SELECT followee_id, count(*) AS n FROM follow_edges GROUP BY followee_id) c
  ON c.followee_id = p.user_id
"""


def above_average_followers(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Followees whose follower count is strictly above the mean over all
    followees (edge rows / distinct followees), with nickname and job title
    or ``UNKNOWN``.  The counts are computed once into the checkpoint folder;
    the mean (a scalar subquery) and the filter both read that copy."""
    counts = materialize(_followee_counts(edges))
    above = above_mean(counts, "n_followers")
    return lookup_or_default(above, profiles, "user_id", "user_id", ["nickname", "job_title"]).select(
        "user_id", "nickname", "job_title", "n_followers"
    )


ABOVE_AVERAGE_FOLLOWERS_SQL = """
WITH c AS (SELECT followee_id AS user_id, count(*) AS n_followers FROM follow_edges GROUP BY followee_id)
SELECT c.user_id, coalesce(p.nickname, 'UNKNOWN') AS nickname,
       coalesce(p.job_title, 'UNKNOWN') AS job_title, c.n_followers
FROM c LEFT JOIN user_profiles p ON p.user_id = c.user_id
WHERE c.n_followers > (SELECT avg(n_followers) FROM c)
"""


def above_average_followers_all_users(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Followees (profile or not) whose follower count is strictly above the
    mean of :func:`follower_counts`, where unfollowed profiles count 0.

    The threshold is the edge rows whose followee has a profile over the
    number of profiles; both come from the per-followee counts, computed
    once into the checkpoint folder."""
    counts = materialize(_followee_counts(edges))
    with_profile = counts.join(profiles.select("user_id"), "user_id", "left_semi")
    followed = with_profile.agg(F.coalesce(F.sum("n_followers"), F.lit(0))).scalar()
    mean = F.try_divide(followed, profiles.agg(F.count(F.lit(1))).scalar())
    above = above_mean(counts, "n_followers", mean)
    return lookup_or_default(above, profiles, "user_id", "user_id", ["nickname", "job_title"]).select(
        "user_id", "nickname", "job_title", "n_followers"
    )


ABOVE_AVERAGE_FOLLOWERS_ALL_USERS_SQL = """
WITH c AS (SELECT followee_id AS user_id, count(*) AS n_followers FROM follow_edges GROUP BY followee_id),
     t AS (SELECT avg(coalesce(c.n_followers, 0)) AS m FROM user_profiles p LEFT JOIN c ON c.user_id = p.user_id)
SELECT c.user_id, coalesce(p.nickname, 'UNKNOWN') AS nickname,
       coalesce(p.job_title, 'UNKNOWN') AS job_title, c.n_followers
FROM c LEFT JOIN user_profiles p ON p.user_id = c.user_id
WHERE c.n_followers > (SELECT m FROM t)
"""


def follower_count_stats(edges: DataFrame) -> DataFrame:
    """One row: follow rows, distinct followees and their ratio."""
    return mean_group_size(edges, "followee_id")


FOLLOWER_COUNT_STATS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT followee_id) AS BIGINT) AS n_groups,
       CAST(count(*) AS DOUBLE) / nullif(count(DISTINCT followee_id), 0) AS mean
FROM follow_edges
"""

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def follower_count_quantiles(edges: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the per-followee follower counts.

    ``percentile_approx`` keeps a mergeable summary per task; the value it
    returns for q sits at a sorted position within G / ``accuracy`` of q G (G
    followees).  A value repeated many times occupies a run of positions, and
    the guarantee is about one position of that run.  Only the summaries meet
    in the final step.
    """
    counts = count_by(edges, "followee_id", "n")
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = counts.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    return values.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("n_followers"))))


def most_followed_per_region(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per region (not null, not 0), the profile with the most followers,
    ties to the smaller id; regions with no followed profile are absent."""
    counts = _followee_counts(edges)
    regional = profiles.where(F.col("region_code").isNotNull() & (F.col("region_code") != 0)).select(
        "user_id", "region_code"
    )
    ranked = counts.join(regional, "user_id")
    best = ranked.groupBy("region_code").agg(
        F.max(F.struct(F.col("n_followers"), (-F.col("user_id")).alias("neg"))).alias("b")
    )
    return best.select(
        "region_code", (-F.col("b.neg")).alias("user_id"), F.col("b.n_followers").alias("n_followers")
    )


MOST_FOLLOWED_PER_REGION_SQL = """
WITH c AS (SELECT followee_id AS user_id, count(*) AS n FROM follow_edges GROUP BY followee_id),
     r AS (SELECT p.region_code, c.user_id, c.n,
                  row_number() OVER (PARTITION BY p.region_code ORDER BY c.n DESC, c.user_id) AS rk
           FROM c JOIN user_profiles p ON p.user_id = c.user_id
           WHERE p.region_code IS NOT NULL AND p.region_code <> 0)
SELECT region_code, user_id, n AS n_followers FROM r WHERE rk = 1
"""


def recent_follower_counts(edges: DataFrame, since: int = DEFAULT_RECENT_SINCE) -> DataFrame:
    """Per followee, follow rows at or after hour ``since`` (null times never
    count).  The time filter is pushed into the Parquet scan."""
    recent = edges.where(F.col("follow_time") >= F.lit(since))
    return count_by(recent, "followee_id", "n_recent").withColumnRenamed("followee_id", "user_id")


RECENT_FOLLOWER_COUNTS_SQL = """
SELECT followee_id AS user_id, count(*) AS n_recent FROM follow_edges
WHERE follow_time >= 997840 GROUP BY followee_id
"""


def _has_profile(df: DataFrame, key: str, profiles: DataFrame, name: str) -> DataFrame:
    ids = profiles.select(F.col("user_id").alias(f"_p_{name}"), F.lit(True).alias(name))
    return (
        df.join(ids, df[key] == ids[f"_p_{name}"], "left")
        .drop(f"_p_{name}")
        .withColumn(name, F.coalesce(F.col(name), F.lit(False)))
    )


def self_follows(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Users who follow themselves, with the number of such rows and whether
    they have a profile."""
    loops = count_by(edges.where(F.col("follower_id") == F.col("followee_id")), "follower_id", "n_edges")
    loops = loops.withColumnRenamed("follower_id", "user_id")
    return _has_profile(loops, "user_id", profiles, "has_profile")


SELF_FOLLOWS_SQL = """
SELECT s.user_id, s.n_edges, p.user_id IS NOT NULL AS has_profile
FROM (SELECT follower_id AS user_id, count(*) AS n_edges FROM follow_edges
      WHERE follower_id = followee_id GROUP BY 1) s
LEFT JOIN user_profiles p ON p.user_id = s.user_id
"""


def dangling_follows(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Follow rows whose follower or followee has no profile, naming the
    missing end(s).  Only the set of ids without a profile meets the edge
    rows, so the most-followed user (who has a profile) adds no join work."""
    rows = edges.select("follow_id", "follower_id", "followee_id")
    rows = flag_missing(rows, {"follower_id": "_no_src", "followee_id": "_no_dst"}, profiles)
    missing = (
        F.when(F.col("_no_src") & F.col("_no_dst"), "both")
        .when(F.col("_no_src"), "follower")
        .when(F.col("_no_dst"), "followee")
    )
    return rows.select("follow_id", "follower_id", "followee_id", missing.alias("missing")).where(
        F.col("missing").isNotNull()
    )


DANGLING_FOLLOWS_SQL = """
SELECT follow_id, follower_id, followee_id,
       CASE WHEN a.user_id IS NULL AND b.user_id IS NULL THEN 'both'
            WHEN a.user_id IS NULL THEN 'follower' ELSE 'followee' END AS missing
FROM follow_edges f
LEFT JOIN user_profiles a ON a.user_id = f.follower_id
LEFT JOIN user_profiles b ON b.user_id = f.followee_id
WHERE a.user_id IS NULL OR b.user_id IS NULL
"""


def edges_with_regions(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Follow rows whose two ends have a profile, with both region codes as
    stored (0 and null included)."""
    joined = attach_endpoints(
        edges.select("follow_id", "follower_id", "followee_id"), profiles, "user_id", ["region_code"]
    )
    return joined.select(
        "follow_id",
        "follower_id",
        "followee_id",
        F.col("follower_region_code").alias("follower_region"),
        F.col("followee_region_code").alias("followee_region"),
    )


EDGES_WITH_REGIONS_SQL = """
SELECT f.follow_id, f.follower_id, f.followee_id, a.region_code AS follower_region,
       b.region_code AS followee_region
FROM follow_edges f JOIN user_profiles a ON a.user_id = f.follower_id
JOIN user_profiles b ON b.user_id = f.followee_id
"""


def region_follow_matrix(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Follow rows from each region to each region (both ends need a
    profile; null is its own region value).

    Counting by (follower region, followee) before attaching the followee's
    region turns the most-followed user's many rows into at most one row per
    region, so the second join carries no hot key.
    """
    src = profiles.select(F.col("user_id").alias("src"), F.col("region_code").alias("follower_region"))
    dst = profiles.select(F.col("user_id").alias("followee_id"), F.col("region_code").alias("followee_region"))
    partial = (
        hot_key_join(edges.select("follower_id", "followee_id"), src, "follower_id", "src")
        .groupBy("follower_region", "followee_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        partial.join(dst, "followee_id")
        .groupBy("follower_region", "followee_region")
        .agg(F.sum("n").cast("bigint").alias("n_edges"))
    )


REGION_FOLLOW_MATRIX_SQL = """
SELECT a.region_code AS follower_region, b.region_code AS followee_region, count(*) AS n_edges
FROM follow_edges f JOIN user_profiles a ON a.user_id = f.follower_id
JOIN user_profiles b ON b.user_id = f.followee_id GROUP BY 1, 2
"""


def same_hobby_follow_share(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Share of follow rows (both ends with a non-null hobby) whose trimmed
    hobbies are equal.  As in :func:`region_follow_matrix`, rows are counted
    per (follower hobby, followee) before the followee's hobby is joined."""
    hobbies = profiles.where(F.col("hobby").isNotNull()).select(
        "user_id", trim_control(F.col("hobby")).alias("hobby")
    )
    src = hobbies.select(F.col("user_id").alias("src"), F.col("hobby").alias("src_hobby"))
    dst = hobbies.select(F.col("user_id").alias("followee_id"), F.col("hobby").alias("dst_hobby"))
    partial = (
        hot_key_join(edges.select("follower_id", "followee_id"), src, "follower_id", "src")
        .groupBy("src_hobby", "followee_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    both = partial.join(dst, "followee_id")
    return both.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_edges"),
        F.coalesce(F.sum(F.when(F.col("src_hobby") == F.col("dst_hobby"), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("n_same"),
    ).select(
        "n_edges",
        "n_same",
        F.when(F.col("n_edges") > 0, F.col("n_same") / F.col("n_edges")).cast("double").alias("share"),
    )


SAME_HOBBY_FOLLOW_SHARE_SQL = r"""
WITH h AS (SELECT user_id, regexp_replace(hobby, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS hobby
           FROM user_profiles WHERE hobby IS NOT NULL),
     e AS (SELECT a.hobby = b.hobby AS same FROM follow_edges f
           JOIN h a ON a.user_id = f.follower_id JOIN h b ON b.user_id = f.followee_id)
SELECT CAST(count(*) AS BIGINT) AS n_edges, CAST(count(*) FILTER (WHERE same) AS BIGINT) AS n_same,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE same) / count(*) END AS share
FROM e
"""


def local_edges(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Follow rows whose two ends have profiles in the same region, not 0
    and not null, with that ``region_code``.

    Only the narrow ``(user_id, region_code)`` projection is joined, and the
    region test follows straight after, so later steps see about the share of
    edges that stay inside a region.
    """
    regions = profiles.where(F.col("region_code").isNotNull() & (F.col("region_code") != 0)).select(
        "user_id", "region_code"
    )
    joined = attach_endpoints(
        edges.select("follower_id", "followee_id"), regions, "user_id", ["region_code"]
    )
    return joined.where(F.col("follower_region_code") == F.col("followee_region_code")).select(
        "follower_id", "followee_id", F.col("follower_region_code").alias("region_code")
    )


def unreciprocated_followers(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Users who follow someone in their own region who does not follow
    them back (repeated rows count once; a self-follow always counts).

    One aggregate per unordered pair tells which directions exist, which
    replaces an anti self-join of the edge table.
    """
    pairs = pair_directions(local_edges(edges, profiles))
    reported = pairs.select(
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("lo") == F.col("hi"), F.col("lo")),
                    F.when((F.col("lo") != F.col("hi")) & F.col("forward") & ~F.col("backward"), F.col("lo")),
                    F.when((F.col("lo") != F.col("hi")) & F.col("backward") & ~F.col("forward"), F.col("hi")),
                )
            )
        ).alias("user_id")
    ).distinct()
    return reported.join(profiles.select("user_id", "nickname"), "user_id")


UNRECIPROCATED_FOLLOWERS_SQL = """
WITH e AS (SELECT DISTINCT f.follower_id, f.followee_id FROM follow_edges f
           JOIN user_profiles a ON a.user_id = f.follower_id
           JOIN user_profiles b ON b.user_id = f.followee_id
           WHERE a.region_code = b.region_code AND a.region_code <> 0)
SELECT p.user_id, p.nickname FROM user_profiles p WHERE p.user_id IN (
  SELECT follower_id FROM e
  WHERE follower_id = followee_id OR NOT EXISTS (
    SELECT 1 FROM e r WHERE r.follower_id = e.followee_id AND r.followee_id = e.follower_id))
"""


def single_edge_followers(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Followers of same-region unordered pairs linked by exactly one follow
    row (a self-follow forms the pair {a, a}); a pair with two or more rows,
    mutual or repeated, reports nobody."""
    pairs = pair_directions(local_edges(edges, profiles)).where(F.col("n_edges") == 1)
    reported = pairs.select(
        F.when(F.col("forward"), F.col("lo")).otherwise(F.col("hi")).alias("user_id")
    ).distinct()
    return reported.join(profiles.select("user_id", "nickname"), "user_id")


SINGLE_EDGE_FOLLOWERS_SQL = """
WITH e AS (SELECT f.follower_id, f.followee_id FROM follow_edges f
           JOIN user_profiles a ON a.user_id = f.follower_id
           JOIN user_profiles b ON b.user_id = f.followee_id
           WHERE a.region_code = b.region_code AND a.region_code <> 0)
SELECT user_id, nickname FROM user_profiles WHERE user_id IN (
  SELECT min(follower_id) FROM e
  GROUP BY least(follower_id, followee_id), greatest(follower_id, followee_id) HAVING count(*) = 1)
"""


def reciprocity_by_region(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per region: distinct same-region directed pairs of different users,
    how many are followed back, and the share."""
    local = local_edges(edges, profiles).where(F.col("follower_id") != F.col("followee_id"))
    pairs = _pairs_with_region(local)
    n_dirs = F.col("forward").cast("int") + F.col("backward").cast("int")
    return (
        pairs.groupBy("region_code")
        .agg(
            F.sum(n_dirs).cast("bigint").alias("n_pairs"),
            F.sum(F.when(n_dirs == 2, 2).otherwise(0)).cast("bigint").alias("n_reciprocated"),
        )
        .withColumn("reciprocity", (F.col("n_reciprocated") / F.col("n_pairs")).cast("double"))
    )


def _pairs_with_region(local: DataFrame) -> DataFrame:
    lo = F.least("follower_id", "followee_id").alias("lo")
    hi = F.greatest("follower_id", "followee_id").alias("hi")
    return (
        local.select(lo, hi, "follower_id", "region_code")
        .groupBy("lo", "hi", "region_code")
        .agg(
            F.bool_or(F.col("follower_id") == F.col("lo")).alias("forward"),
            F.bool_or(F.col("follower_id") == F.col("hi")).alias("backward"),
        )
    )


RECIPROCITY_BY_REGION_SQL = """
WITH e AS (SELECT DISTINCT f.follower_id, f.followee_id, a.region_code FROM follow_edges f
           JOIN user_profiles a ON a.user_id = f.follower_id
           JOIN user_profiles b ON b.user_id = f.followee_id
           WHERE a.region_code = b.region_code AND a.region_code <> 0
             AND f.follower_id <> f.followee_id)
SELECT region_code, count(*) AS n_pairs,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM e r WHERE r.follower_id = e.followee_id
                                             AND r.followee_id = e.follower_id)) AS BIGINT) AS n_reciprocated,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM e r WHERE r.follower_id = e.followee_id
                                             AND r.followee_id = e.follower_id)) AS DOUBLE) / count(*) AS reciprocity
FROM e GROUP BY region_code
"""


def description_word_count(edges: DataFrame) -> DataFrame:
    """Token frequencies over non-null follow descriptions, split at single
    spaces exactly as :func:`followlens.plans.text.word_count` splits lines."""
    tokens = edges.where(F.col("description").isNotNull()).select(
        F.explode(space_tokens(F.col("description"))).alias("word")
    )
    return count_by(tokens, "word", "n")


DESCRIPTION_WORD_COUNT_SQL = r"""
WITH t AS (SELECT unnest(CASE WHEN description = '' THEN ['']::VARCHAR[]
                              WHEN rtrim(description, ' ') = '' THEN []::VARCHAR[]
                              ELSE string_split(rtrim(description, ' '), ' ') END) AS word
           FROM follow_edges WHERE description IS NOT NULL)
SELECT word, count(*) AS n FROM t GROUP BY word
"""


__all__ = [
    "UNKNOWN",
    "above_average_followers",
    "above_average_followers_all_users",
    "dangling_follows",
    "description_word_count",
    "edges_with_regions",
    "follower_count_quantiles",
    "follower_count_stats",
    "follower_counts",
    "following_counts",
    "local_edges",
    "most_followed_per_region",
    "recent_follower_counts",
    "reciprocity_by_region",
    "region_follow_matrix",
    "same_hobby_follow_share",
    "self_follows",
    "single_edge_followers",
    "unreciprocated_followers",
]


def follows_per_day(edges: DataFrame) -> DataFrame:
    """Per followee and day (follow hour div 24, rounded down): follow rows
    that day, repeats and self-follows included; null hours left out.  The
    growth curve of every account, one partially aggregated shuffle."""
    timed = edges.where(F.col("follow_time").isNotNull()).select(
        F.col("followee_id").alias("user_id"), F.expr("(follow_time - pmod(follow_time, 24)) div 24").alias("day")
    )
    return count_by(timed, ["user_id", "day"], "n_follows")


FOLLOWS_PER_DAY_SQL = """
SELECT followee_id AS user_id, CAST(floor(follow_time / 24) AS BIGINT) AS day, count(*) AS n_follows
FROM follow_edges WHERE follow_time IS NOT NULL GROUP BY 1, 2
"""


def current_follows(edges: DataFrame, unfollows: DataFrame) -> DataFrame:
    """The follow graph as it stands: one row per directed pair with a follow
    that no unfollow of the pair has ended, and ``since``, the earliest hour
    of those follows.

    An unfollow ends every follow of its pair up to its own hour.  A null hour
    is earlier than any other and equal to another null, so a standing follow
    without an hour makes ``since`` null.  Only the last unfollow of a pair
    matters; both sides meet on the pair, and the last aggregate keeps that
    partitioning.
    """
    pair = ["follower_id", "followee_id"]
    ended = unfollows.groupBy(*pair).agg(F.max("unfollow_time").alias("_last"), F.lit(True).alias("_ended"))
    stands = F.col("_ended").isNull() | (
        F.col("follow_time").isNotNull() & (F.col("_last").isNull() | (F.col("follow_time") > F.col("_last")))
    )
    standing = edges.select(*pair, "follow_time").join(ended, pair, "left").where(stands)
    return standing.groupBy(*pair).agg(
        F.when(~F.bool_or(F.col("follow_time").isNull()), F.min("follow_time")).alias("since")
    )


CURRENT_FOLLOWS_SQL = """
SELECT follower_id, followee_id,
       CASE WHEN count(*) = count(follow_time) THEN min(follow_time) END AS since
FROM follow_edges f
WHERE NOT EXISTS (
  SELECT 1 FROM unfollow_events u
  WHERE u.follower_id = f.follower_id AND u.followee_id = f.followee_id
    AND coalesce(u.unfollow_time, -1) >= coalesce(f.follow_time, -1))
GROUP BY follower_id, followee_id
"""


def follower_churn(edges: DataFrame, unfollows: DataFrame) -> DataFrame:
    """Per followed user and day (hour div 24, rounded down): follow rows
    gained and unfollow rows lost.  Rows without an hour are left out.  Both
    tables go through one partially aggregated shuffle."""

    def events(rows: DataFrame, hour: str, gained: int) -> DataFrame:
        return rows.where(F.col(hour).isNotNull()).select(
            F.col("followee_id").alias("user_id"),
            F.expr(f"({hour} - pmod({hour}, 24)) div 24").alias("day"),
            F.lit(gained).alias("gained"),
        )

    both = events(edges, "follow_time", 1).unionByName(events(unfollows, "unfollow_time", 0))
    return both.groupBy("user_id", "day").agg(
        F.sum("gained").cast("bigint").alias("n_gained"),
        F.sum(1 - F.col("gained")).cast("bigint").alias("n_lost"),
    )


FOLLOWER_CHURN_SQL = """
WITH e AS (SELECT followee_id, follow_time AS t, 1 AS g, 0 AS l FROM follow_edges
           UNION ALL SELECT followee_id, unfollow_time, 0, 1 FROM unfollow_events)
SELECT followee_id AS user_id, CAST(floor(t / 24) AS BIGINT) AS day,
       CAST(sum(g) AS BIGINT) AS n_gained, CAST(sum(l) AS BIGINT) AS n_lost
FROM e WHERE t IS NOT NULL GROUP BY 1, 2
"""


def region_pair_reciprocity(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """For each ordered pair of different regions (0 and null are none): the
    distinct follow pairs from one to the other, how many are followed back,
    and that share.

    Edges collapse to one row per unordered pair of users first, which also
    tells whether a follow is returned; only then do regions join.
    """
    regions = profiles.where(F.col("region_code").isNotNull() & (F.col("region_code") != 0))
    pairs = pair_directions(edges.where(F.col("follower_id") != F.col("followee_id"))).select(
        F.col("lo").alias("follower_id"), F.col("hi").alias("followee_id"), "forward", "backward"
    )
    joined = attach_endpoints(pairs, regions, "user_id", ["region_code"])
    lo, hi = F.col("follower_region_code"), F.col("followee_region_code")
    mutual = (F.col("forward") & F.col("backward")).cast("int")

    def direction(source, target, exists):
        return F.struct(
            source.alias("follower_region"),
            target.alias("followee_region"),
            exists.cast("int").alias("_pair"),
            mutual.alias("_back"),
        )

    directed = joined.where(lo != hi).select(
        F.inline(F.array(direction(lo, hi, F.col("forward")), direction(hi, lo, F.col("backward"))))
    )
    return (
        directed.where(F.col("_pair") == 1)
        .groupBy("follower_region", "followee_region")
        .agg(F.count(F.lit(1)).alias("n_pairs"), F.sum("_back").cast("bigint").alias("n_reciprocated"))
        .withColumn("reciprocity", (F.col("n_reciprocated") / F.col("n_pairs")).cast("double"))
    )


REGION_PAIR_RECIPROCITY_SQL = """
WITH e AS (SELECT DISTINCT follower_id AS a, followee_id AS b FROM follow_edges)
SELECT p.region_code AS follower_region, q.region_code AS followee_region, count(*) AS n_pairs,
       count(r.a) AS n_reciprocated, CAST(count(r.a) AS DOUBLE) / count(*) AS reciprocity
FROM e JOIN user_profiles p ON p.user_id = e.a JOIN user_profiles q ON q.user_id = e.b
LEFT JOIN e r ON r.a = e.b AND r.b = e.a
WHERE p.region_code <> q.region_code AND p.region_code <> 0 AND q.region_code <> 0
GROUP BY 1, 2
"""


def campaign_accounts(edges: DataFrame, unfollows: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` accounts whose followers together are many different users.

    Each pick is the account that the most users follow now whom no earlier
    pick reaches, ties to the smaller id: ``rank``, ``user_id``, ``n_followers``,
    ``n_new`` and ``n_reached``.  It ends early when nobody new is left.

    A round counts the follows that are left per account and drops those of
    the users it reached, so the rows shrink from round to round; the driver sees
    one row a round."""
    follows = materialize(current_follows(edges, unfollows).select(F.col("followee_id").alias("user_id"), "follower_id"))
    picks, reached, left = [], 0, follows
    while len(picks) < k:
        best = count_by(left, "user_id", "n_new").orderBy(F.desc("n_new"), "user_id").first()
        if best is None:
            break
        reached += best.n_new
        picks.append((len(picks) + 1, best.user_id, best.n_new, reached))
        users = follows.where(F.col("user_id") == best.user_id).select("follower_id")
        left = materialize(left.join(users, "follower_id", "left_anti"))
    rows = edges.sparkSession.createDataFrame(picks, "rank int, user_id bigint, n_new bigint, n_reached bigint")
    sizes = count_by(follows.where(F.col("user_id").isin([p[1] for p in picks])), "user_id", "n_followers")
    return rows.join(sizes, "user_id").select("rank", "user_id", "n_followers", "n_new", "n_reached")


def region_prediction(profiles: DataFrame, edges: DataFrame, homophily: float = 0.3) -> DataFrame:
    """The region that each profile most likely belongs to, by the regions of
    those it follows and is followed by; its own region is not used.

    A share ``homophily`` of follows is taken to stay inside a region and the
    rest to fall on all users alike.  By Bayes' rule, a neighbour from a region
    then speaks for it the more, the smaller the region is, and the region's size
    is the prior; without neighbours the most common region wins.  Ties go to
    the smaller code.  Without any known region the prediction is null."""
    known = profiles.where("region_code != 0").select("user_id", "region_code")
    sizes = materialize(known.groupBy("region_code").agg(F.count(F.lit(1)).alias("_size")))
    total = sizes.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    ends = edge_incidence(edges).where("user_id != other_id").select("user_id", "other_id")
    region_of = known.select(F.col("user_id").alias("_other"), F.col("region_code").alias("region"))
    votes = hot_key_join(ends, region_of, "other_id", "_other").groupBy("user_id", "region").agg(F.count(F.lit(1)).alias("votes"))
    # Two regions, as leaving a profile out may change which is the most common.
    common = [F.lit(r.region_code) for r in sizes.orderBy(F.desc("_size"), "region_code").limit(2).collect()]
    common = F.array(*common).cast("array<int>")
    priors = profiles.select("user_id", F.explode(common).alias("region"), F.lit(0).cast("bigint").alias("votes"))
    scored = votes.unionByName(priors).join(sizes.withColumnRenamed("region_code", "region"), "region")
    scored = profiles.select("user_id", "region_code").join(scored, "user_id")
    own = F.coalesce(F.col("region_code") != 0, F.lit(False)).cast("int")
    others = F.col("_size") - F.coalesce(F.col("region_code") == F.col("region"), F.lit(False)).cast("int")
    share = (others + 0.5) / (F.lit(total) - own + 1)
    speaks = F.log((homophily + (1 - homophily) * share) / ((1 - homophily) * share))
    scored = scored.withColumn("_score", F.log(share) + F.col("votes") * speaks)
    best = scored.groupBy("user_id").agg(F.max_by("region", F.struct("_score", -F.col("region"))).alias("predicted_region"))
    return profiles.select("user_id", "region_code").join(best, "user_id", "left")
