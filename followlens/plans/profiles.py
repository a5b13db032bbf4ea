"""Analyses over user profiles alone: hobby counts, exact-hobby members and
their labels, hobbies per region and shared nicknames.

These are single-table plans: a pruned Parquet scan (the hobby equality is a
pushed filter) and at most one partially aggregated shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import first_two_tokens_label, trim_control
from ..operators.relational import count_by

DEFAULT_HOBBY = "Hockey"


def hobby_frequency(profiles: DataFrame) -> DataFrame:
    """Profiles per hobby, trimmed of characters U+0000 to U+0020 at both
    ends and otherwise compared exactly.  Null hobbies are left out."""
    trimmed = profiles.where(F.col("hobby").isNotNull()).select(trim_control(F.col("hobby")).alias("hobby"))
    return count_by(trimmed, "hobby", "n_users")


HOBBY_FREQUENCY_SQL = r"""
SELECT regexp_replace(hobby, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS hobby, count(*) AS n_users
FROM user_profiles WHERE hobby IS NOT NULL GROUP BY 1
"""


def users_with_hobby(profiles: DataFrame, hobby: str = DEFAULT_HOBBY) -> DataFrame:
    """Profiles whose hobby equals ``hobby`` exactly (no trimming or case
    folding); a null hobby never matches."""
    return profiles.where(F.col("hobby") == F.lit(hobby)).select(
        "user_id", "hobby", "nickname", "job_title"
    )


USERS_WITH_HOBBY_SQL = """
SELECT user_id, hobby, nickname, job_title FROM user_profiles WHERE hobby = 'Hockey'
"""


def hobby_member_labels(profiles: DataFrame, hobby: str = DEFAULT_HOBBY) -> DataFrame:
    """The members of :func:`users_with_hobby`, each labelled by the first two
    space-separated tokens of ``nickname job_title`` joined by a dash.  The
    label is NULL when the nickname or the title is."""
    members = users_with_hobby(profiles, hobby)
    text = F.concat(F.col("nickname"), F.lit(" "), F.col("job_title"))
    return members.select("user_id", "hobby", first_two_tokens_label(text).alias("label"))


HOBBY_MEMBER_LABELS_SQL = """
SELECT user_id, hobby, split_part(s, ' ', 1) || '-' || split_part(s, ' ', 2) AS label
FROM (SELECT user_id, hobby, nickname || ' ' || job_title AS s
      FROM user_profiles WHERE hobby = 'Hockey') t
"""


def hobby_by_region(profiles: DataFrame) -> DataFrame:
    """Profiles per (region_code, trimmed hobby); a null region is a group of
    its own, null hobbies are left out."""
    rows = profiles.where(F.col("hobby").isNotNull()).select(
        "region_code", trim_control(F.col("hobby")).alias("hobby")
    )
    return count_by(rows, ["region_code", "hobby"], "n_users")


HOBBY_BY_REGION_SQL = r"""
SELECT region_code, regexp_replace(hobby, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS hobby,
       count(*) AS n_users
FROM user_profiles WHERE hobby IS NOT NULL GROUP BY 1, 2
"""


def shared_nicknames(profiles: DataFrame) -> DataFrame:
    """Nicknames (compared exactly) held by two or more profiles, with the
    number of holders and the smallest holder id."""
    return (
        profiles.where(F.col("nickname").isNotNull())
        .groupBy("nickname")
        .agg(F.count(F.lit(1)).alias("n_users"), F.min("user_id").alias("min_user_id"))
        .where(F.col("n_users") >= 2)
    )


SHARED_NICKNAMES_SQL = """
SELECT nickname, count(*) AS n_users, min(user_id) AS min_user_id
FROM user_profiles WHERE nickname IS NOT NULL GROUP BY nickname HAVING count(*) >= 2
"""
