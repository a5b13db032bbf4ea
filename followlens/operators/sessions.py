"""Splitting each user's visits into sessions.

A session is a maximal run of visits in which each comes at most ``gap``
hours after the previous one.  A single actor can make a large share of all
visits, so no window ever spans a whole actor's raw rows:

1. visits collapse to one row per (actor, hour), which bounds an actor's
   rows by the length of the hour clock;
2. within each (actor, chunk of ``chunk_hours``) a window splits the hours
   into segments at gaps longer than ``gap``; a segment is summarised by its
   first and last hour and its visits;
3. per actor, a window over the segments joins a segment to the one before
   it when the gap between them is at most ``gap``.  Inside a chunk segments
   are already split, so only segments at chunk borders merge, and an actor
   has at most (sessions + chunks) segments, however many visits it makes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    visits: DataFrame,
    gap: int = 24,
    actor: str = "actor_id",
    time: str = "action_time",
    visit_id: str = "action_id",
    chunk_hours: int = 1024,
) -> DataFrame:
    """One row per session: ``actor_id, session_start, session_end,
    n_visits``.  Rows equal in ``visit_id`` are one visit; visits with a null
    time are left out; visits in the same hour share a session."""
    hours = (
        visits.where(F.col(time).isNotNull())
        .groupBy(F.col(actor).alias("actor_id"), F.col(time).alias("t"))
        .agg(F.count_distinct(visit_id).alias("n"))
        .withColumn("chunk", F.floor(F.col("t") / F.lit(chunk_hours)))
    )
    in_chunk = Window.partitionBy("actor_id", "chunk").orderBy("t")
    prev = F.lag("t").over(in_chunk)
    split = hours.withColumn("_start", F.when(prev.isNull() | (F.col("t") - prev > F.lit(gap)), F.col("t")))
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    split = split.withColumn("seg_first", F.max("_start").over(upto))
    segments = split.groupBy("actor_id", "chunk", "seg_first").agg(
        F.max("t").alias("seg_last"), F.sum("n").alias("n")
    )

    by_actor = Window.partitionBy("actor_id").orderBy("seg_first")
    prev_last = F.lag("seg_last").over(by_actor)
    segments = segments.withColumn(
        "_new", F.when(prev_last.isNull() | (F.col("seg_first") - prev_last > F.lit(gap)), F.col("seg_first"))
    )
    segments = segments.withColumn(
        "session_start", F.max("_new").over(by_actor.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return segments.groupBy("actor_id", "session_start").agg(
        F.max("seg_last").alias("session_end"), F.sum("n").cast("bigint").alias("n_visits")
    )
