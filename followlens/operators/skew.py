"""Joins that split hot keys.

One followee can hold a large share of all follow rows, and one page a large
share of all visits.  A shuffle join sends every row of a key to one task, so
such a key would make one task as large as a big slice of the table.  The
join here finds the hot keys first and spreads their rows:

1. One pass over the key columns (``approx_top_k``, whose sketches hold a
   bounded number of counters) finds every key with at least ``share`` of the
   rows.  There are about ``1 / share`` of them per column at most, so only a
   bounded list of (key, pieces) reaches the driver and is broadcast back.
2. Each fact row of a hot key gets a salt, a hash of its own values modulo
   the key's number of pieces (about one average partition each); other
   rows get salt 0.  Right-side rows of hot keys are repeated once per piece.
3. One join on (key, salt) then spreads a hot key over many tasks, while
   every other key joins as usual.  With no hot key the join is a plain one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

HotKeys = list[tuple[int, int]]

DEFAULT_SHARE = 0.001


def hot_keys_of(df: DataFrame, columns: Sequence[str], share: float = DEFAULT_SHARE) -> dict[str, HotKeys]:
    """For each 64-bit id column, the keys estimated to hold at least
    ``share`` of the rows of ``df``, each with its number of pieces: about
    one average shuffle partition per piece.  One pass over the columns."""
    columns = list(columns)
    k = math.ceil(2 / share)
    tops = [F.expr(f"approx_top_k(`{c}`, {k}, {5 * k})").alias(c) for c in columns]
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *tops).first()
    total = row["_rows"]
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return {
        c: [
            (top["item"], min(width, max(2, math.ceil(top["count"] * width / total))))
            for top in row[c]
            if top["item"] is not None and top["count"] >= share * total
        ]
        for c in columns
    }


_MARKS = StructType([StructField("_hot_key", LongType(), False), StructField("_pieces", LongType(), False)])


def _estimated_bytes(df: DataFrame) -> int | None:
    """Spark's size estimate of the optimised plan (no job runs)."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def broadcast_threshold(df: DataFrame) -> int:
    """The size in bytes up to which the session broadcasts a table."""
    return int(df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold())


def right_side_is_small(dim: DataFrame) -> bool:
    """Whether Spark's own estimate puts ``dim`` at or under the broadcast
    threshold.  Such a side is joined by broadcast (chosen by the planner, or
    by AQE from the materialised size), and a broadcast join has no skewed
    partition to split."""
    size = _estimated_bytes(dim)
    threshold = broadcast_threshold(dim)
    return size is not None and threshold > 0 and size <= threshold


def hot_keys_for(facts: DataFrame, sides: dict[str, DataFrame], share: float = DEFAULT_SHARE) -> dict:
    """Hot keys of the ``facts`` columns whose right side (``sides`` maps a
    column to the DataFrame it joins) is too large to broadcast, found in one
    pass; columns with a small right side map to ``None``."""
    need = [c for c, side in sides.items() if not right_side_is_small(side)]
    found = hot_keys_of(facts, need, share) if need else {}
    return {c: found.get(c) for c in sides}


def hot_key_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "inner",
    share: float = DEFAULT_SHARE,
    hot: HotKeys | None = None,
    split: str = "auto",
) -> DataFrame:
    """``facts`` joined with ``dim`` on ``facts[fact_key] == dim[dim_key]``,
    for ``how`` in ``inner`` or ``left``, with hot keys of ``facts`` split
    over many tasks.  ``dim`` need not be unique: each salted fact row meets
    exactly one copy of every matching ``dim`` row, but those rows are copied
    once per piece, so ``dim`` should hold few rows per hot key.  The result
    has the columns of both sides; ``hot`` may pass in keys found before.

    ``split='auto'`` splits only when ``dim`` is too large to broadcast
    (:func:`right_side_is_small`); ``'always'`` and ``'never'`` force it."""
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if split not in ("auto", "always", "never"):
        raise ValueError("split must be 'auto', 'always' or 'never'")
    if split == "never" or (split == "auto" and hot is None and right_side_is_small(dim)):
        return facts.join(dim, facts[fact_key] == dim[dim_key], how)
    if hot is None:
        hot = hot_keys_of(facts, [fact_key], share)[fact_key]
    if not hot:
        return facts.join(dim, facts[fact_key] == dim[dim_key], how)
    spark = facts.sparkSession
    marks = F.broadcast(spark.createDataFrame([(k, n) for k, n in hot], _MARKS))
    salt_of_row: Column = F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.col("_pieces"))
    tagged = (
        facts.join(marks, facts[fact_key] == marks["_hot_key"], "left")
        .withColumn("_salt", F.when(F.col("_pieces").isNull(), F.lit(0).cast("bigint")).otherwise(salt_of_row))
        .drop("_hot_key", "_pieces")
    )
    spread = (
        dim.join(marks, dim[dim_key] == marks["_hot_key"], "left")
        .withColumn(
            "_dim_salt",
            F.explode(
                F.when(F.col("_pieces").isNull(), F.array(F.lit(0).cast("bigint"))).otherwise(
                    F.sequence(F.lit(0).cast("bigint"), F.col("_pieces") - 1)
                )
            ),
        )
        .drop("_hot_key", "_pieces")
    )
    cond = (tagged[fact_key] == spread[dim_key]) & (tagged["_salt"] == spread["_dim_salt"])
    return tagged.join(spread, cond, how).drop("_salt", "_dim_salt")
