"""Each operator of this package over a folder of tables.

Every function takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet``
whole.  Texts, spans and files stay with the operators; the results here are
per-row digests of them, small enough to store next to the table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import table_path
from . import (
    byte_bpe,
    global_shuffle,
    importance_sample,
    license_scan,
    neighbour_quality,
    repeated_text,
    secret_scan,
    simhash,
    source_divergence,
    vector_topk,
    weak_toxicity,
    web_archive,
    winnowing,
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def default_rank_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as BPE token ids and back: counts and digests of both."""
    encode, decode = byte_bpe.codec(spark, default_rank_path())
    ids = _read(spark, folder, "documents").select("doc_id", encode("text").alias("ids"))
    return ids.select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without their long repeated strings: sizes and a digest."""
    kept = repeated_text.remove_repeated(_read(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def is_contaminated() -> Column:
    """Whether at least a twentieth of a text's words lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the words and items they share with the benchmark."""
    found = winnowing.benchmark_overlap(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their quality by the votes of labelled neighbours."""
    docs, held_out = _read(spark, folder, "documents"), _held_out(3, 1)
    model = neighbour_quality.fit(docs, _read(spark, folder, "labels").where(~held_out))
    return _scored(docs, held_out, neighbour_quality.quality_score(docs, model)("text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their toxicity by a weakly supervised classifier."""
    docs, held_out = _read(spark, folder, "documents"), _held_out(5, 0)
    model = weak_toxicity.fit(docs, _read(spark, folder, "labels").where(~held_out))
    return _scored(docs, held_out, weak_toxicity.toxicity_score(docs, model)("text"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the places of their secrets, and how many of these look
    live or like copied examples.  A document counts as a repository of its source."""
    found = secret_scan.secret_spans(_read(spark, folder, "documents"))
    of_kind = lambda name: F.filter("spans", lambda x: x["kind"] == secret_scan.KINDS.index(name))
    base = F.filter("spans", lambda x: x["kind"] < secret_scan.KINDS.index("other"))
    live = F.size(F.filter("spans", secret_scan.looks_live))
    return found.select(
        "doc_id",
        *[F.size(of_kind(k)).cast("bigint").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(secret_scan.written(base), 256).alias("base_sha256"),
        secret_scan.written(F.col("spans")).alias("spans"),
        live.alias("n_live"),
        (F.size("spans") - live).alias("n_examples"),
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents shuffled as a whole and cut into 16 shards of equal counts."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    shards = global_shuffle.equal_shards(global_shuffle.shuffle_to(docs, new_work_dir(spark, "shuffled")), 16)
    text = F.coalesce("record.text", F.lit(""))
    return shards.select(
        "record.doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as WARC records, then looked up by URL and read back."""
    archive = new_work_dir(spark, "archive")
    captures = web_archive.write_archives(_read(spark, folder, "pages"), archive)
    found = web_archive.read_captures(captures, archive, web_archive.build_index(captures, archive))
    return found.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return vector_topk.nearest(_read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their weight as benchmark-like text; a tenth of those
    with 20 words is drawn and ranked."""
    return importance_sample.importance_sample(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), percent=10)


COMMON_NOTICES = ["mit license", "apache license", "general public license"]


def declared_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the licences they declare, and the places of the three
    most common notices."""
    found = license_scan.declared_licences(_read(spark, folder, "documents"))
    common = found.withColumn("common", F.filter("notices", lambda x: x["phrase"].isin(COMMON_NOTICES)))
    listed = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    own = F.filter("notices", lambda x: ~x["inner"])
    declared = F.concat("common.label", own["label"], F.flatten("expressions.labels"))
    return common.select(
        "doc_id",
        "n_words",
        F.size("common").cast("bigint").alias("n_base"),
        F.array_min("common.word").alias("first_word"),
        F.array_max("common.word").alias("last_word"),
        listed(F.col("common.label")).alias("base_labels"),
        listed(declared).alias("labels"),
        F.col("freedom").alias("score"),
    )


def divergence_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ, and by which terms."""
    return source_divergence.source_divergence(_read(spark, folder, "documents"))
