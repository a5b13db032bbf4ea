"""Loading raw drops: typed rows, upserts into the stored tables and a
combined view of several drops.

Merges are set operations keyed by id: an aggregate picks the newest (or
first) version of every id, with a partial step that reduces an id repeated
many times before the shuffle, and an anti-join adds only ids that are new.
Both are deterministic, so merging the same drop again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.relational import newest_by_key, oldest_by_key
from ..schemas import FOLLOW_EDGES, PAGE_VISITS, USER_PROFILES
from ..sources.delimited import (
    FOLLOW_LAYOUT,
    LOAD_FOLLOW_LINES_SQL,
    LOAD_PROFILE_LINES_SQL,
    LOAD_VISIT_LINES_SQL,
    PROFILE_LAYOUT,
    load_follow_lines,
    load_profile_lines,
    load_visit_lines,
)

PROFILE_COLUMNS = [f.name for f in USER_PROFILES.fields]
FOLLOW_COLUMNS = [f.name for f in FOLLOW_EDGES.fields]
VISIT_COLUMNS = [f.name for f in PAGE_VISITS.fields]

__all__ = [
    "load_follow_lines",
    "load_profile_lines",
    "load_visit_lines",
    "merge_follow_lines",
    "merge_profile_updates",
    "merge_visit_lines",
    "tagged_sources",
]


def merge_profile_updates(profiles: DataFrame, kept_lines: DataFrame) -> DataFrame:
    """Upsert parsed profile lines into ``profiles``.

    Lines are newer than the table, and among lines a larger
    ``(file_name, byte_offset)`` is newer (names compare by code point, which
    is the byte order of UTF-8).  The newest version replaces all five
    fields, NULLs and empty strings included.  Only the drop is reduced to one
    row per user, so a small drop never makes the whole table shuffle.
    """
    newest = newest_by_key(kept_lines, "user_id", ["file_name", "byte_offset"], PROFILE_COLUMNS[1:])
    unchanged = profiles.select(*PROFILE_COLUMNS).join(newest.select("user_id"), "user_id", "left_anti")
    return unchanged.unionByName(newest)


def _append_new(table: DataFrame, kept_lines: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``table`` plus the rows of ``kept_lines`` whose ``key`` it lacks; among
    lines with one key, the smallest ``(file_name, byte_offset)`` gives the values.

    The stored ids are first cut to those of the drop, so a small drop never
    makes the whole table shuffle."""
    first = oldest_by_key(kept_lines, key, ["file_name", "byte_offset"], [c for c in columns if c != key])
    stored = table.select(key).join(first.select(key), key, "left_semi")
    new = first.join(stored, key, "left_anti")
    return table.select(*columns).unionByName(new.select(*columns))


def merge_follow_lines(edges: DataFrame, kept_lines: DataFrame) -> DataFrame:
    """Append follow rows whose id is not in ``edges`` yet, each id once."""
    return _append_new(edges, kept_lines, "follow_id", FOLLOW_COLUMNS)


def merge_visit_lines(visits: DataFrame, kept_lines: DataFrame) -> DataFrame:
    """Append visits whose id is not in ``visits`` yet, each id once; stored
    re-deliveries stay."""
    return _append_new(visits, kept_lines, "action_id", VISIT_COLUMNS)


def tagged_sources(profile_lines: DataFrame, follow_lines: DataFrame) -> DataFrame:
    """Kept lines of a profile drop and a follow drop as one table tagged
    with ``source``; the other layout's fields are NULL."""
    profiles = load_profile_lines(profile_lines).withColumn("source", F.lit("profiles"))
    follows = load_follow_lines(follow_lines).withColumn("source", F.lit("follows"))
    merged = profiles.unionByName(follows, allowMissingColumns=True)
    columns = ["source", "file_name", "byte_offset"]
    columns += [n for n, _ in PROFILE_LAYOUT] + [n for n, _ in FOLLOW_LAYOUT]
    return merged.select(*columns)


MERGE_PROFILE_UPDATES_SQL = f"""
WITH k AS ({LOAD_PROFILE_LINES_SQL}),
     u AS (SELECT user_id, nickname, job_title, region_code, hobby, 0 AS src,
                  NULL::VARCHAR AS fn, NULL::BIGINT AS bo FROM user_profiles
           UNION ALL
           SELECT user_id, nickname, job_title, region_code, hobby, 1, file_name, byte_offset FROM k),
     r AS (SELECT *, row_number() OVER (PARTITION BY user_id
                                        ORDER BY src DESC, fn DESC NULLS LAST, bo DESC NULLS LAST) AS rk
           FROM u)
SELECT user_id, nickname, job_title, region_code, hobby FROM r WHERE rk = 1
"""

MERGE_FOLLOW_LINES_SQL = f"""
WITH k AS ({LOAD_FOLLOW_LINES_SQL}),
     f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY follow_id
                                                       ORDER BY file_name, byte_offset) AS rk FROM k) t
           WHERE rk = 1)
SELECT follow_id, follower_id, followee_id, follow_time, description FROM follow_edges
UNION ALL
SELECT follow_id, follower_id, followee_id, follow_time, description FROM f
WHERE follow_id NOT IN (SELECT follow_id FROM follow_edges)
"""

MERGE_VISIT_LINES_SQL = f"""
WITH k AS ({LOAD_VISIT_LINES_SQL}),
     f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY action_id
                                                       ORDER BY file_name, byte_offset) AS rk FROM k) t
           WHERE rk = 1)
SELECT action_id, actor_id, page_id, action_type, action_time FROM page_visits
UNION ALL
SELECT action_id, actor_id, page_id, action_type, action_time FROM f
WHERE action_id NOT IN (SELECT action_id FROM page_visits)
"""

TAGGED_SOURCES_SQL = f"""
SELECT 'profiles' AS source, file_name, byte_offset, user_id, nickname, job_title, region_code, hobby,
       NULL::BIGINT AS follow_id, NULL::BIGINT AS follower_id, NULL::BIGINT AS followee_id,
       NULL::BIGINT AS follow_time, NULL::VARCHAR AS description
FROM ({LOAD_PROFILE_LINES_SQL}) p
UNION ALL
SELECT 'follows', file_name, byte_offset, NULL, NULL, NULL, NULL, NULL,
       follow_id, follower_id, followee_id, follow_time, description
FROM ({LOAD_FOLLOW_LINES_SQL}) f
"""
