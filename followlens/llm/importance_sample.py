"""Documents drawn so that together they resemble a target collection.

Features are runs of consecutive words, hashed into a fixed number of buckets.
A bucket's gain tells how much more frequent its features are in the target
than in the documents; a document's weight is the mean gain of its features.
With Gumbel noise added to the weights, the highest scores are a draw without
replacement in which likelier documents come first.

The gains are one array of fixed size that every task looks features up in.
Exact ranks come from parallel sorting by regular sampling: each partition is
sorted where it lies, evenly spaced rows of these runs give the splitters, the
segments between splitters are exchanged and merged, and the numbers of rows in
the segments before its own turn a row's place into its rank.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .text_bytes import lists_of_words, plain_words, ready_workers, with_row_ids

BUCKETS = 10_000
SAMPLES = 1 << 16
SEGMENT_ROWS = 1 << 20

# Digits, a-z and all beyond ASCII.
_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True
_PLAIN = plain_words(_WORD)


def feature_buckets(data: bytes, longest: int = 1, buckets: int = BUCKETS) -> Iterator[np.ndarray]:
    """The buckets of all runs of 1 to ``longest`` words of a UTF-8 text,
    repeats included, in pieces that fit in memory."""
    before: list[bytes] = []
    for block in lists_of_words(data, _PLAIN):
        words = before + block
        for n in range(1, longest + 1):
            own = words[max(0, len(before) - n + 1) :]
            runs = own if n == 1 else map(b" ".join, zip(*(own[i:] for i in range(n)), strict=False))
            yield np.fromiter(map(crc32, runs), np.int64) % buckets
        before = words[len(words) - longest + 1 :] if longest > 1 else []


def bucket_counts(texts: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many features all texts have in each bucket.  Every task sends at
    most one row a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                for found in feature_buckets(text or b"", longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = texts.select(text_col).mapInArrow(count, "bucket bigint, n bigint")
    sums = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(buckets, np.int64)
    total[sums["bucket"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in
    the target, with one feature added to every bucket; rounded down."""
    own, aim = documents.astype(np.float64), target.astype(np.float64)
    ratio = (aim + 1) * (own.sum() + len(own)) / ((own + 1) * (aim.sum() + len(aim)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _noise(key: Column, seed: str) -> Column:
    """A thousand times standard Gumbel noise, drawn by a hash of ``key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    u = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(F.lit(-1000.0) * F.log(-F.log(u)))


def exact_ranks(rows: DataFrame, order: list[str], samples: int = SAMPLES, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``rows`` with their ``rank`` (from 1) in ascending ``order``, which must
    tell all rows apart and hold no nulls.  About ``samples`` rows reach the
    driver (and one for each partition), whatever the size of ``rows``."""
    runs = materialize(rows.sortWithinPartitions(*order))
    total = runs.count()
    parts = max(1, -(-total // segment_rows), min(total, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    step, keys = max(1, total // samples), ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in order)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            yield batch.take(pa.array(range(-seen % step, batch.num_rows, step), pa.int64()))
            seen += batch.num_rows

    regular = sorted(map(tuple, runs.select(*order).mapInArrow(sampled, keys).collect()))
    splitters = [regular[i * len(regular) // parts] for i in range(1, parts)] if regular else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(*(batch[c].to_pylist() for c in order), strict=True)
            segment = pa.array([bisect_right(splitters, key) for key in keys], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, segment], [*batch.schema.names, "_segment"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    segments = runs.mapInArrow(cut, f"{columns}, _segment int")
    sizes = dict(map(tuple, segments.groupBy("_segment").count().collect()))
    offsets = [0, *accumulate(sizes.get(i, 0) for i in range(parts))]

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch in batches:
            own = batch["_segment"].to_numpy()
            rank = np.empty(len(own), np.int64)
            for segment in np.unique(own).tolist():
                here, first = own == segment, seen.get(segment, offsets[segment])
                rank[here] = first + 1 + np.arange(here.sum())
                seen[segment] = first + int(here.sum())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rank)], [*batch.schema.names[:-1], "rank"])

    merged = segments.repartitionById(parts, "_segment").sortWithinPartitions("_segment", *order)
    return merged.mapInArrow(numbered, f"{columns}, rank bigint")


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text: str = "text",
    longest: int = 1,
    min_words: int = 20,
    buckets: int = BUCKETS,
    seed: str = "2024",
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_features``, ``weight``,
    ``score`` and ``rank``.  The ``percent`` of those with ``min_words`` words
    that score highest are drawn and ranked from 1; others have a null rank.

    Equal scores go to the smaller id, null ids last.  Null and empty texts
    have no features and weight 0.  An empty target makes all rare features
    likelier; empty ``docs`` give no rows.
    """
    ready_workers(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, target_text, longest, buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in batches:
            found = np.zeros((batch.num_rows, 3), np.int64)
            for row, text in zip(found, batch.column(2).cast(pa.binary()).to_pylist(), strict=True):
                for i, own in enumerate(feature_buckets(text or b"", longest, buckets)):
                    row += (len(own), len(own) if i % longest == 0 else 0, gains[own].sum())
            n, words, total = found.T
            weight = total // np.maximum(n, 1)
            columns = [batch.column(0), batch.column(1), pa.array(n), pa.array(words), pa.array(weight)]
            yield pa.record_batch(columns, names=["_at", "_id", "n_features", "_words", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = with_row_ids(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), "_at").select("_at", "_id", "_text")
    weighed = rows.mapInArrow(weigh, f"_at bigint, _id {kind}, n_features bigint, _words bigint, weight bigint")
    scored = materialize(weighed.withColumn("score", F.col("weight") + _noise(F.col("_id"), seed)))
    able = F.col("_words") >= min_words
    # Null ids need some value to compare, and a column that puts them last.
    keyed = scored.where(able).select(
        "_at", "_id", "n_features", "weight", "score",
        (-F.col("score")).alias("_first"), F.col("_id").isNull().alias("_none"), F.coalesce("_id", F.lit("0").cast(kind)).alias("_key"),
    )
    ranked = exact_ranks(keyed, ["_first", "_none", "_key", "_at"])
    drawn = scored.where(able).count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    return ranked.select(F.col("_id").alias(id_col), "n_features", "weight", "score", rank).unionByName(
        scored.where(~able).select(F.col("_id").alias(id_col), "n_features", "weight", "score", F.lit(None).cast("bigint").alias("rank"))
    )
