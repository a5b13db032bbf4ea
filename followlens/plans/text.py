"""Token counts over free text: the posted notes, one row per line.

A line loses one trailing carriage return and is split at every single
space U+0020; nothing else splits (see
:func:`followlens.functions.text.space_tokens`).  The split, explode and
count are all JVM-side and the count is partially aggregated, so a very
common token does not concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import space_tokens, strip_one_cr
from ..operators.relational import count_by
from ..operators.skew import hot_key_join
from ..session import materialize


def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per token with its line's origin and its position (from 0)."""
    return lines.select(
        "file_name",
        "byte_offset",
        F.posexplode(space_tokens(strip_one_cr(F.col("line")))).alias("position", "token"),
    ).withColumn("position", F.col("position").cast("int"))


# Tokens of a line in DuckDB, with the same rules: CR removed, trailing
# spaces dropped, an empty line one empty token, a line of spaces none.
_TOKENS_SQL = r"""
CASE WHEN s = '' THEN ['']::VARCHAR[]
     WHEN rtrim(s, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(s, ' '), ' ') END
"""

LINE_TOKENS_SQL = f"""
WITH l AS (SELECT file_name, byte_offset, regexp_replace(line, '\\r$', '') AS s FROM note_lines),
     t AS (SELECT file_name, byte_offset, {_TOKENS_SQL} AS toks FROM l)
SELECT file_name, byte_offset, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position,
       unnest(toks) AS token
FROM t
"""


def word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """Occurrences of every token over all lines."""
    tokens = lines.select(F.explode(space_tokens(strip_one_cr(F.col(col)))).alias("word"))
    return count_by(tokens, "word", "n")


WORD_COUNT_SQL = f"""
WITH l AS (SELECT regexp_replace(line, '\\r$', '') AS s FROM note_lines),
     t AS (SELECT unnest({_TOKENS_SQL}) AS word FROM l)
SELECT word, count(*) AS n FROM t GROUP BY word
"""


def tokenize(df: DataFrame, col: str) -> DataFrame:
    """One row per space-separated token of ``col`` (column ``word``)."""
    return df.select(F.explode(space_tokens(F.col(col))).alias("word"))


def words_by_region(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per region and token of its users' posts: occurrences ``n`` and
    ``score``, the token's share of the region's tokens times ln(R / r), where
    R regions have tokens and r of them use this one.  Posts of users without
    a region are left out.

    The counts are stored once: totals per region and users per word both
    start from them.
    """
    from pyspark.sql import Window

    regions = profiles.where(F.col("region_code").isNotNull() & (F.col("region_code") != 0)).select(
        "user_id", "region_code"
    )
    bodies = posts.where(F.col("body").isNotNull()).select("author_id", "body")
    tokens = hot_key_join(bodies, regions, "author_id", "user_id").select(
        "region_code", F.explode(space_tokens(strip_one_cr(F.col("body")))).alias("word")
    )
    counts = materialize(count_by(tokens, ["region_code", "word"], "n"))
    totals = counts.groupBy("region_code").agg(F.sum("n").alias("_total"))
    n_regions = totals.agg(F.count(F.lit(1))).scalar()
    users = F.count(F.lit(1)).over(Window.partitionBy("word"))
    return (
        counts.withColumn("_users", users)
        .join(totals, "region_code")
        .select(
            "region_code", "word", "n",
            (F.col("n") / F.col("_total") * F.ln(n_regions / F.col("_users"))).cast("double").alias("score"),
        )
    )


WORDS_BY_REGION_SQL = f"""
WITH l AS (SELECT p.region_code, regexp_replace(body, '\\r$', '') AS s
           FROM user_posts JOIN user_profiles p ON p.user_id = author_id
           WHERE body IS NOT NULL AND p.region_code <> 0),
     t AS (SELECT region_code, unnest({_TOKENS_SQL}) AS word FROM l),
     c AS (SELECT region_code, word, count(*) AS n FROM t GROUP BY 1, 2)
SELECT region_code, word, n,
       n / sum(n) OVER (PARTITION BY region_code)
         * ln((SELECT count(DISTINCT region_code) FROM c) / count(*) OVER (PARTITION BY word)) AS score
FROM c
"""
