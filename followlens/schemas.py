"""Declared schemas of the stored tables and of the raw line drops."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

USER_PROFILES = StructType(
    [
        StructField("user_id", LongType(), False),
        StructField("nickname", StringType()),
        StructField("job_title", StringType()),
        StructField("region_code", IntegerType()),
        StructField("hobby", StringType()),
    ]
)

FOLLOW_EDGES = StructType(
    [
        StructField("follow_id", LongType(), False),
        StructField("follower_id", LongType(), False),
        StructField("followee_id", LongType(), False),
        StructField("follow_time", LongType()),
        StructField("description", StringType()),
    ]
)

PAGE_VISITS = StructType(
    [
        StructField("action_id", LongType(), False),
        StructField("actor_id", LongType(), False),
        StructField("page_id", LongType(), False),
        StructField("action_type", StringType()),
        StructField("action_time", LongType()),
    ]
)

UNFOLLOW_EVENTS = StructType(
    [
        StructField("unfollow_id", LongType(), False),
        StructField("follower_id", LongType(), False),
        StructField("followee_id", LongType(), False),
        StructField("unfollow_time", LongType()),
    ]
)

USER_POSTS = StructType(
    [
        StructField("post_id", LongType(), False),
        StructField("author_id", LongType(), False),
        StructField("post_time", LongType()),
        StructField("body", StringType()),
    ]
)

# Raw text drops: one row per line of a text file, with its origin.
RAW_LINES = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("byte_offset", LongType(), False),
        StructField("line", StringType(), False),
    ]
)

TABLE_SCHEMAS = {
    "user_profiles": USER_PROFILES,
    "follow_edges": FOLLOW_EDGES,
    "page_visits": PAGE_VISITS,
    "unfollow_events": UNFOLLOW_EVENTS,
    "user_posts": USER_POSTS,
    "profile_lines": RAW_LINES,
    "follow_lines": RAW_LINES,
    "visit_lines": RAW_LINES,
    "note_lines": RAW_LINES,
}


def nullable(schema: StructType) -> StructType:
    """The same schema with every field nullable, as Parquet readers report it."""
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])
