"""Secrets in texts, told apart by who holds them.

Patterns find candidates with their exact places: assignments of a password,
token or key, access key ids, long hexadecimal strings, and other long tokens
that mix letters and digits.  Then every candidate's hash is counted over the
whole corpus by distinct repositories and distinct owners.  A value that
several owners hold in many repositories is a copied example; others look live,
also if a few owners repost the text around them.
The loosely matched tokens are reported only if they look live.

Everything is built from Spark's own functions.  Places come from two regular
expression passes over the same text: one gives the matches, the other the
gaps between them, and a running sum of their lengths gives the offsets.
After the scan only short candidate rows are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .text_bytes import with_row_ids

# Kinds in the order that ties sort by, with the pattern of each.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": ASSIGN,
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
    "other": "[A-Za-z0-9_-]{20,}",
}
KINDS = list(PATTERNS)
MIN_VALUE = 8
EXAMPLE_OWNERS = 3
EXAMPLE_REPOS = 8


def _candidates(text: Column, found: dict[str, Column]) -> Column:
    """All matches of a text as (kind, order, length of the gap before, match)."""

    def of(kind: int, name: str) -> Column:
        gaps = F.transform(F.split(text, PATTERNS[name], -1), F.char_length)
        return F.when(
            F.size(found[name]) > 0,
            F.transform(
                F.arrays_zip(F.sequence(F.lit(1), F.size(found[name])), found[name].alias("value"), F.slice(gaps, 1, F.size(found[name]))),
                lambda x: F.struct(
                    F.lit(kind).cast("tinyint").alias("kind"), x["0"].alias("nth"), x["2"].alias("gap"), x["value"].alias("value")
                ),
            ),
        ).otherwise(F.array())

    return F.concat(*[of(i, name) for i, name in enumerate(KINDS)])


def secret_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", repo_col: str = "doc_id"
) -> DataFrame:
    """One row per row of ``docs``: ``id_col`` and ``spans``, an array of
    (``start``, ``kind``, ``end``, ``n_repos``, ``n_owners``) in order of
    ``start`` and then of kind (an index into ``KINDS``).  Places count code
    points; ``end`` is exclusive.

    Null and empty texts have no spans.  Rows without an owner together count
    as one owner, and repeated rows as one repository.
    """
    owner, repo = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (owner_col, repo_col))
    rows = with_row_ids(
        docs.select(F.col(id_col).alias("_id"), owner.alias("_owner"), repo.alias("_repo"), F.col(text_col).alias("_text")), "_at"
    )
    found = rows.select("*", *[F.regexp_extract_all("_text", F.lit(PATTERNS[k]), F.lit(0)).alias(f"_{k}") for k in KINDS])
    arrays = {k: F.coalesce(F.col(f"_{k}"), F.array().cast("array<string>")) for k in KINDS}
    scanned = materialize(found.select("_at", "_id", "_owner", "_repo", _candidates(F.col("_text"), arrays).alias("_all")))

    in_order = Window.partitionBy("_at", "kind").orderBy("nth")
    placed = scanned.select("_at", "_owner", "_repo", F.inline("_all")).select(
        "*", F.sum(F.col("gap") + F.char_length("value")).over(in_order).cast("int").alias("end")
    )
    value = F.when(F.col("kind") == 0, F.regexp_extract("value", ASSIGN, 1)).otherwise(F.col("value"))
    placed = placed.select(
        "_at", "_owner", "_repo", "kind", (F.col("end") - F.char_length("value")).alias("start"), "end", value.alias("value")
    )
    other = F.col("kind") == KINDS.index("other")
    mixed = F.col("value").rlike("[0-9].*[0-9]") & F.col("value").rlike("[A-Za-z].*[A-Za-z]")
    placed = placed.where((F.char_length("value") >= MIN_VALUE) & (~other | mixed))
    # Loose matches count only outside the spans of the other kinds.
    by_start = Window.partitionBy("_at").orderBy("start", "kind")
    last_end = F.max(F.when(~other, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.min(F.when(~other, F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(last_end, F.lit(0)) <= F.col("start")) & (F.coalesce(next_start, F.col("end")) >= F.col("end"))
    placed = placed.select("*", (~other | free).alias("_free")).where("_free").drop("_free")
    placed = materialize(placed.withColumn("hash", F.sha2("value", 256)).drop("value"))

    # Distinct first, so that a value copied into a third of all rows is counted in parts.
    holders = placed.groupBy("hash").agg(F.count_distinct("_owner").alias("n_owners"), F.count_distinct("_repo").alias("n_repos"))
    known = placed.join(holders, "hash").where(~other | (F.col("n_owners") == 1))
    spans = known.groupBy("_at").agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end", "n_repos", "n_owners"))).alias("spans")
    )
    none = F.array().cast(spans.schema["spans"].dataType)
    return scanned.join(spans, "_at", "left").select(F.col("_id").alias(id_col), F.coalesce("spans", none).alias("spans"))


def looks_live(span: Column) -> Column:
    """Whether fewer owners or repositories hold the value of ``span`` than
    would an example."""
    return (span["n_owners"] < EXAMPLE_OWNERS) | (span["n_repos"] < EXAMPLE_REPOS)


def written(spans: Column) -> Column:
    """``spans`` as text: kind:start:end, joined by commas."""
    kind = lambda x: F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1)
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", kind(x), x["start"], x["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each of ``spans`` replaced by ``mark``.  Spans that
    overlap give one mark."""
    # The i-th smallest end is the largest of the first i spans if all of them end
    # before the next one starts, and lies after that start otherwise.
    ends = F.sort_array(F.transform(spans, lambda x: x["end"]))
    pieces = F.zip_with(
        F.transform(spans, lambda x: x["start"]),
        F.concat(F.array(F.lit(0)), ends),
        lambda start, last: F.when(start.isNull(), F.substring(text, last + 1, F.char_length(text)))
        .when(last <= start, F.concat(F.substring(text, last + 1, start - last), F.lit(mark)))
        .otherwise(""),
    )
    return F.when(F.size(spans) > 0, F.array_join(pieces, "")).otherwise(text)
