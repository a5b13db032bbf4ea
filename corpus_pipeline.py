"""From raw documents to tokens for training, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps.  Its
result is written as Parquet and read again as the next stage's ``docs``, so a
lost executor or a restart costs one stage at most.  ``folder`` holds the
tables ``labels`` and ``benchmark``.

Null and empty texts are scored, grouped and encoded like others; columns that
a stage doesn't know pass through it, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followlens.llm import byte_bpe, neighbour_quality, secret_scan, simhash, winnowing
from followlens.llm.queries import default_rank_path, is_contaminated
from followlens.llm.text_bytes import new_name, with_row_ids
from followlens.session import new_work_dir
from followlens.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that their labelled neighbours vote down."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    score = neighbour_quality.quality_score(docs, neighbour_quality.fit(docs, labels))
    return docs.where(score("text") >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    row = new_name(docs, "row")
    rows = with_row_ids(docs, row)
    groups = simhash.near_duplicate_groups(rows, id_col=row)
    return rows.join(groups.where(F.col(row) != F.col("component_id")).select(row), row, "left_anti").drop(row)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    row = new_name(docs, "row")
    rows = with_row_ids(docs, row)
    found = winnowing.benchmark_overlap(rows, spark.read.parquet(table_path(folder, "benchmark")), id_col=row)
    return rows.join(found.where(is_contaminated()).select(row), row, "left_anti").drop(row)


def redact_live_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets that look live in the texts; examples that many
    sources hold stay.  ``n_chars`` follows the new text."""
    row, spans = new_name(docs, "row"), new_name(docs, "spans")
    rows = with_row_ids(docs, row)
    found = secret_scan.secret_spans(rows, id_col=row, repo_col=row)
    live = found.select(row, F.filter("spans", secret_scan.looks_live).alias(spans)).where(F.size(spans) > 0)
    joined = rows.join(live, row, "left")
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(secret_scan.redacted(F.col("text"), F.col(spans)))
    length = F.when(F.col(spans).isNull(), F.col("n_chars")).otherwise(F.char_length("text")).cast(docs.schema["n_chars"].dataType)
    # Two steps: a lambda inside the redaction would read a text replaced in the same one.
    changed = joined.withColumn("text", text).withColumn("n_chars", length)
    return changed.select(*[F.col(f"`{c}`") for c in docs.columns])


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as BPE token ids (packed, four bytes an id) with their count."""
    encode, _ = byte_bpe.codec(spark, default_rank_path())
    ids = docs.select("doc_id", "lang", "source", encode("text").alias("token_ids"))
    return ids.withColumn("n_tokens", (F.length("token_ids") / 4).cast("bigint"))


STAGES = [
    ("quality", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_copies),
    ("secrets", redact_live_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES[:-1]:
        kept = new_work_dir(spark, name)
        stage(spark, docs, folder).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return STAGES[-1][1](spark, docs, folder)
