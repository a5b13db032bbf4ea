"""Relational building blocks: counts, lookups, zero fill, top-k, global
mean filters and newest-version selection.

Every function returns a lazy DataFrame.  Aggregations are written before
joins so that a join sees one row per key, and Catalyst adds the map-side
partial aggregate that keeps hot keys (a user with a tenth of all follows)
from landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .skew import broadcast_threshold, hot_key_join, hot_keys_for

UNKNOWN = "UNKNOWN"


def count_by(df: DataFrame, keys: Sequence[str] | str, name: str = "n") -> DataFrame:
    """Rows per key (``GROUP BY keys``, ``count(*)``)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_and_distinct_by(
    df: DataFrame, keys: Sequence[str] | str, col: str, n_name: str = "n", distinct_name: str = "n_distinct"
) -> DataFrame:
    """Row count and exact distinct count of ``col`` per key in one pass.

    Spark plans the distinct count as an aggregate on ``(keys, col)`` followed
    by one on ``keys``; both are partially aggregated, so a hot key is spread
    over the values it holds.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(n_name), F.count_distinct(col).alias(distinct_name)
    )


def latest_by(df: DataFrame, keys: Sequence[str] | str, col: str, name: str = "latest") -> DataFrame:
    """Largest non-null value of ``col`` per key (NULL when all are null)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.max(col).alias(name))


def zero_filled_counts(
    dim: DataFrame, facts: DataFrame, dim_key: str, fact_key: str, name: str = "n"
) -> DataFrame:
    """Every ``dim`` row with its number of matching ``facts`` rows, 0 when
    none match.  Facts are counted first, so the join sees one row per key."""
    counts = count_by(facts, fact_key, name).withColumnRenamed(fact_key, "_k")
    return (
        dim.join(counts, dim[dim_key] == counts["_k"], "left")
        .drop("_k")
        .withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("bigint")))
    )


def lookup_or_default(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    dim_key: str,
    columns: Sequence[str],
    default: str = UNKNOWN,
) -> DataFrame:
    """Left lookup of ``columns`` from ``dim``; misses and NULL values become
    ``default``.  ``dim`` must be unique on ``dim_key``.  AQE turns this into a
    broadcast join only when the materialised ``dim`` side is small."""
    right = dim.select(F.col(dim_key).alias("_lk"), *[F.col(c).alias(f"_lv_{c}") for c in columns])
    joined = df.join(right, df[key] == right["_lk"], "left").drop("_lk")
    for c in columns:
        joined = joined.withColumn(c, F.coalesce(F.col(f"_lv_{c}"), F.lit(default))).drop(f"_lv_{c}")
    return joined


def top_k(df: DataFrame, score: str, k: int, tie_break: str, rank_name: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``score``, ties to the smaller
    ``tie_break``, numbered 1..k.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: every task keeps
    its own k best rows and only those meet in the last step.  The rank is then
    numbered over those k rows alone.
    """
    best = df.orderBy(F.col(score).desc(), F.col(tie_break).asc()).limit(k)
    window = _rank_window(score, tie_break)
    return best.withColumn(rank_name, F.row_number().over(window).cast("int"))


def _rank_window(score: str, tie_break: str):
    from pyspark.sql import Window

    # Applied only to the k rows that survive the limit.
    return Window.orderBy(F.col(score).desc(), F.col(tie_break).asc())


def above_mean(df: DataFrame, col: str, mean: Column | None = None) -> DataFrame:
    """Rows whose ``col`` is strictly above a mean (by default the mean of
    ``col`` over ``df``).

    The mean is a scalar subquery: Spark computes it in its own job from the
    same exchange and compares each row with it, so no row moves to a single
    task and nothing is collected to the driver.
    """
    threshold = df.agg(F.avg(col)).scalar() if mean is None else mean
    return df.where(F.col(col) > threshold)


def mean_group_size(df: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """One row: ``n_rows``, ``n_groups`` (distinct keys) and their ratio
    ``mean`` (NULL on empty input)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    groups = count_by(df, keys, "_n")
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_groups"),
        (F.sum("_n") / F.count(F.lit(1))).cast("double").alias("mean"),
    )


def newest_by_key(
    df: DataFrame, keys: Sequence[str] | str, order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """One row per key holding ``values`` of its row with the largest
    ``order`` tuple.  ``max_by`` is an ordinary aggregate with a partial step,
    so an id repeated many times is reduced before the shuffle."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_col = F.struct(*[F.col(c) for c in order])
    value_col = F.struct(*[F.col(c) for c in values])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(value_col, order_col).alias("_v"))
        .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
    )


def oldest_by_key(
    df: DataFrame, keys: Sequence[str] | str, order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """As :func:`newest_by_key` with the smallest ``order`` tuple."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_col = F.struct(*[F.col(c) for c in order])
    value_col = F.struct(*[F.col(c) for c in values])
    return (
        df.groupBy(*keys)
        .agg(F.min_by(value_col, order_col).alias("_v"))
        .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
    )


def filter_same_attribute(df: DataFrame, left: str, right: str, missing=0) -> DataFrame:
    """Rows where two columns are equal, not NULL and not the sentinel that
    means "no value"."""
    return df.where((F.col(left) == F.col(right)) & (F.col(left) != F.lit(missing)))


def flag_missing(df: DataFrame, flags: dict[str, str], profiles: DataFrame) -> DataFrame:
    """``df`` with a boolean column for each key column that ``flags`` maps to
    its name: true when that key has no profile.

    The ids without a profile are found in one pass over all keys and stored
    once.  They are usually few: then they are broadcast, after their number
    was checked.  Otherwise hot keys of ``df`` are split."""
    ids = df.select(F.explode(F.array(*flags)).alias("_id")).distinct()
    missing = materialize(ids.join(profiles.select(F.col("user_id").alias("_id")), "_id", "left_anti"))
    few = missing.count() * 16 <= broadcast_threshold(df)
    sides = {key: missing.select(F.col("_id").alias(f"_m_{flag}"), F.lit(True).alias(flag)) for key, flag in flags.items()}
    hot = dict.fromkeys(flags, []) if few else hot_keys_for(df, sides)
    for key, flag in flags.items():
        side = F.broadcast(sides[key]) if few else sides[key]
        df = hot_key_join(df, side, key, f"_m_{flag}", "left", hot=hot[key]).drop(f"_m_{flag}")
        df = df.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return df


def full_join_defaults(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], defaults: dict[str, object]
) -> DataFrame:
    """Full outer join on ``on`` (the key columns are coalesced), with
    ``defaults`` for the columns of a side that has no row.  NULLs that a row
    holds stay.  A sort-merge join: both sides are shuffled once by the key."""
    keys = [on] if isinstance(on, str) else list(on)
    joined = left.withColumn("_in_left", F.lit(True)).join(right.withColumn("_in_right", F.lit(True)), keys, "full")
    for c, default in defaults.items():
        missing = F.col("_in_left" if c in left.columns else "_in_right").isNull()
        joined = joined.withColumn(c, F.when(missing, F.lit(default)).otherwise(F.col(c)))
    return joined.drop("_in_left", "_in_right")


def lookup_inner(df: DataFrame, dim: DataFrame, key: str, dim_key: str, columns: Sequence[str]) -> DataFrame:
    """Inner lookup of ``columns`` from ``dim`` (unique on ``dim_key``); rows
    without a match are dropped."""
    right = dim.select(F.col(dim_key).alias("_lk"), *columns)
    return df.join(right, df[key] == right["_lk"], "inner").drop("_lk")


def filter_groups(df: DataFrame, keys: Sequence[str] | str, aggs: Sequence[Column], predicate: Column) -> DataFrame:
    """``GROUP BY keys`` with ``aggs``, keeping the groups where ``predicate``
    (over the aggregate columns) holds: SQL's ``HAVING``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(*aggs).where(predicate)


def order_by_key(df: DataFrame, key: str, as_text: bool = False) -> DataFrame:
    """Rows ordered by ``key``: numerically, or as text by bytes (``10``
    before ``2``).  A range-partitioned sort: every task sorts one key range."""
    order = F.col(key).cast("string") if as_text else F.col(key)
    return df.orderBy(order.asc())
