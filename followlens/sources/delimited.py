"""Parsing raw comma-separated drops into typed tables with a quarantine.

Rules, the same for every layout:

* one trailing carriage return is removed;
* the line is split at every comma (quotes mean nothing) and trailing empty
  fields are dropped;
* a line needs at least as many fields as its layout; extra fields are
  ignored;
* integer fields must be strict integers after trimming U+0000 to U+0020
  (an optional sign and ASCII digits, in range of their type); text fields
  stay exactly as written.

``spark.read.csv`` is not used: its malformed-row handling depends on the
columns selected, and it treats quotes and padding differently.  The
parse is plain column expressions, so it runs in whole-stage code
generation right after the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import parse_int, parse_long
from ..functions.text import split_drop_trailing, strip_one_cr

# Layouts of the three drops: (field name, kind), kind one of long, int, text.
PROFILE_LAYOUT = (
    ("user_id", "long"),
    ("nickname", "text"),
    ("job_title", "text"),
    ("region_code", "int"),
    ("hobby", "text"),
)
FOLLOW_LAYOUT = (
    ("follow_id", "long"),
    ("follower_id", "long"),
    ("followee_id", "long"),
    ("follow_time", "long"),
    ("description", "text"),
)
VISIT_LAYOUT = (
    ("action_id", "long"),
    ("actor_id", "long"),
    ("page_id", "long"),
    ("action_type", "text"),
    ("action_time", "long"),
)

LAYOUTS = {"profiles": PROFILE_LAYOUT, "follows": FOLLOW_LAYOUT, "visits": VISIT_LAYOUT}

_PARSERS = {"long": parse_long, "int": parse_int}


def _field_value(fields: Column, index: int, kind: str) -> Column:
    raw = F.get(fields, index)
    return raw if kind == "text" else _PARSERS[kind](raw)


def parse_lines(lines: DataFrame, layout: Sequence[tuple[str, str]]) -> DataFrame:
    """Every input line with its typed fields and ``reason``: NULL for a kept
    line, otherwise why it was rejected.  Columns: the layout's fields, then
    ``file_name, byte_offset, line, reason``."""
    fields = split_drop_trailing(strip_one_cr(F.col("line")), ",")
    staged = lines.select("file_name", "byte_offset", "line", fields.alias("_f"))
    typed = [_field_value(F.col("_f"), i, kind).alias(name) for i, (name, kind) in enumerate(layout)]
    # The parse is wrapped in a one-row generator: a filter on its output
    # (kept or rejected) cannot be pushed below it, so every field is split,
    # checked and cast once per line instead of again inside the filter.
    row = F.struct(F.col("file_name"), F.col("byte_offset"), F.col("line"), F.col("_f"), *typed)
    staged = staged.select(F.inline(F.array(row)))
    checks = [
        F.when(F.size("_f") < F.lit(len(layout)), F.lit(f"fewer than {len(layout)} fields")),
        *[
            F.when(F.col(name).isNull(), F.lit(f"{name} is not a {kind} integer"))
            for name, kind in layout
            if kind != "text"
        ],
    ]
    reason = F.coalesce(*checks)
    return staged.select(*[name for name, _ in layout], "file_name", "byte_offset", "line", reason.alias("reason"))


def kept_rows(parsed: DataFrame, layout: Sequence[tuple[str, str]]) -> DataFrame:
    """The typed rows of kept lines, with ``file_name, byte_offset``."""
    return parsed.where(F.col("reason").isNull()).select(*[n for n, _ in layout], "file_name", "byte_offset")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The quarantine: ``file_name, byte_offset, line, reason`` of every
    rejected line."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "byte_offset", "line", "reason")


def fail_on_rejects(parsed: DataFrame) -> DataFrame:
    """``parsed`` with an expression that raises on the first rejected line
    an executor meets, naming its file, offset and reason."""
    message = F.concat(
        F.lit("rejected line "), F.col("file_name"), F.lit(":"), F.col("byte_offset").cast("string"),
        F.lit(": "), F.col("reason"),
    )
    return parsed.withColumn(
        "reason", F.when(F.col("reason").isNotNull(), F.raise_error(message)).otherwise(F.col("reason"))
    )


def load_lines(lines: DataFrame, layout: Sequence[tuple[str, str]], mode: str = "drop") -> DataFrame:
    """Kept typed rows of a drop.  ``mode='fail'`` raises on a bad line
    instead of dropping it."""
    if mode not in ("drop", "fail"):
        raise ValueError("mode must be 'drop' or 'fail'")
    parsed = parse_lines(lines, layout)
    if mode == "fail":
        parsed = fail_on_rejects(parsed)
    return kept_rows(parsed, layout)


def load_profile_lines(lines: DataFrame, mode: str = "drop") -> DataFrame:
    """Typed profile rows of a profile drop."""
    return load_lines(lines, PROFILE_LAYOUT, mode)


def load_follow_lines(lines: DataFrame, mode: str = "drop") -> DataFrame:
    """Typed follow rows of a follow drop."""
    return load_lines(lines, FOLLOW_LAYOUT, mode)


def load_visit_lines(lines: DataFrame, mode: str = "drop") -> DataFrame:
    """Typed visit rows of a visit drop."""
    return load_lines(lines, VISIT_LAYOUT, mode)


def _counter_of_bytes():
    """A function over batches of (line, file_name, _split) in the order read,
    which adds the bytes of the lines before each one in its split as
    ``_before``.  It is made here so that it travels to the workers whole: they
    need not have this package."""

    def bytes_before(batches):
        at, seen = None, 0
        for batch in batches:
            line, file, split = batch.columns
            if not batch.num_rows:
                continue
            size = pc.binary_length(line).to_numpy(zero_copy_only=False).astype(np.int64) + 1
            first = np.ones(batch.num_rows, bool)
            first[1:] = pc.or_(pc.not_equal(split[1:], split[:-1]), pc.not_equal(file[1:], file[:-1])).to_numpy(zero_copy_only=False)
            before = np.cumsum(size) - size
            starts = np.flatnonzero(first)
            before -= before[starts[np.cumsum(first) - 1]]
            if at == (file[0].as_py(), split[0].as_py()):
                before[: starts[1] if len(starts) > 1 else None] += seen
            at, seen = (file[-1].as_py(), split[-1].as_py()), int(before[-1] + size[-1])
            yield pa.RecordBatch.from_arrays([line, file, split, pa.array(before)], ["line", "file_name", "_split", "_before"])

    return bytes_before


def read_text_lines(spark, path: str) -> DataFrame:
    """Uncompressed UTF-8 text files as ``file_name, byte_offset, line``.

    ``file_name`` is the file's path and ``byte_offset`` the number of bytes
    before the line.  Only a line feed ends a line, so carriage returns stay.

    Files of any size are read in splits, twice.  The first pass keeps one sum
    of bytes for each split, from which the offset of every split's first line
    follows; the second counts on from there inside each task.  No text is stored
    or shuffled.  Both passes must cut files alike, so the number of tasks that
    Spark takes into account for it is set if the session leaves it open; a
    split that the first pass did not see raises an error.

    Spark's reader drops a byte-order mark: a file with two bytes or more beyond
    those of its lines had one, and its first line gets it back.
    """
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    lines = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.col("_metadata.file_size").alias("_file_size"),
        )
    )
    in_file = Window.partitionBy("file_name")
    splits = lines.groupBy("file_name", "_split", "_file_size").agg(F.sum(F.octet_length("line") + F.lit(1)).alias("_size"))
    earlier = F.sum("_size").over(in_file.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.select(
        "file_name",
        "_split",
        F.coalesce(earlier, F.lit(0)).alias("_start"),
        (F.col("_file_size") - F.sum("_size").over(in_file) >= 2).alias("_marked"),
    )
    placed = lines.select("line", "file_name", "_split").mapInArrow(
        _counter_of_bytes(), "line string, file_name string, _split bigint, _before bigint"
    )
    placed = placed.join(splits, ["file_name", "_split"], "left")
    unknown = F.raise_error(F.concat(F.lit("files were split anew while being read: "), "file_name"))
    offset = F.coalesce(F.col("_start"), unknown.cast("bigint")) + F.col("_before")
    return placed.select(
        "file_name",
        (offset + F.when(F.col("_marked") & (offset > 0), 3).otherwise(0)).cast("bigint").alias("byte_offset"),
        F.when(F.col("_marked") & (offset == 0), F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line")).alias("line"),
    )


def read_text_folder(spark, folder: str) -> DataFrame:
    """:func:`read_text_lines` of every file below ``folder``, with
    ``file_name`` relative to it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    root = status.getPath().toUri().getPath().rstrip("/")
    # Paths come back as encoded URIs, in which a plus sign stands for itself.
    decoded = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
    inside = F.regexp_replace(decoded, "^[^:/]+:(//[^/]*)?", "")
    return read_text_lines(spark, folder).withColumn("file_name", F.substr(inside, F.lit(len(root) + 2)))


def _duck_load_sql(table: str, layout: Sequence[tuple[str, str]]) -> str:
    """DuckDB SQL stating the kept rows of a drop, with the same rules."""
    trim = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    duck_types = {"long": "BIGINT", "int": "INTEGER"}
    fields, checks = [], []
    for i, (name, kind) in enumerate(layout, start=1):
        raw = f"f[{i}]"
        if kind == "text":
            fields.append(f"{raw} AS {name}")
            continue
        t = trim.format(x=raw)
        fields.append(
            f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {duck_types[kind]}) END AS {name}"
        )
        checks.append(f"{name} IS NOT NULL")
    names = ", ".join(n for n, _ in layout)
    where = " AND ".join([f"nf >= {len(layout)}", *checks])
    return f"""
WITH l AS (SELECT file_name, byte_offset, regexp_replace(line, '\\r$', '') AS s FROM {table}),
     f AS (SELECT file_name, byte_offset,
                  CASE WHEN s = '' THEN ['']::VARCHAR[] WHEN rtrim(s, ',') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(s, ','), ',') END AS f FROM l),
     p AS (SELECT file_name, byte_offset, len(f) AS nf, {", ".join(fields)} FROM f)
SELECT {names}, file_name, byte_offset FROM p WHERE {where}
"""


LOAD_PROFILE_LINES_SQL = _duck_load_sql("profile_lines", PROFILE_LAYOUT)
LOAD_FOLLOW_LINES_SQL = _duck_load_sql("follow_lines", FOLLOW_LAYOUT)
LOAD_VISIT_LINES_SQL = _duck_load_sql("visit_lines", VISIT_LAYOUT)


def read_delimited(spark, path: str, layout: Sequence[tuple[str, str]], mode: str = "drop") -> DataFrame:
    """Headerless comma-separated text files under ``path`` as typed rows of
    ``layout`` (with ``file_name, byte_offset``); bad lines are dropped, or
    raise with ``mode='fail'``.  See :func:`parse_lines` for the rules."""
    return load_lines(read_text_lines(spark, path), layout, mode)


def read_sources(spark, sources: dict[str, tuple[str, Sequence[tuple[str, str]]]], mode: str = "drop") -> DataFrame:
    """Several raw drops of different layouts as one table.

    ``sources`` maps a source name to ``(path of text files, layout)``.  Each
    drop is parsed by its own layout, tagged with ``source``, and the parts are
    unioned by column name; fields of other layouts are NULL.
    """
    parts = []
    for name, (path, layout) in sources.items():
        rows = read_delimited(spark, path, layout, mode).withColumn("source", F.lit(name))
        parts.append(rows)
    if not parts:
        raise ValueError("no sources given")
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part, allowMissingColumns=True)
    return merged
