"""Benchmark passages inside training documents, found by winnowing.

Both sides keep few fingerprints: of the hashes of every ``GRAM`` consecutive
words, the smallest in each window that slides over a passage of ``SPAN``
words.  Two texts that share ``SPAN`` words choose the same fingerprint in
them, so a join on fingerprints finds every shared passage of that length.
Each hit is then extended word by word to both sides, which drops chance
matches and gives the exact words shared.

An item shorter than ``SPAN`` words counts as a whole.  Its one fingerprint
covers all its words, and documents look up their runs of the same length.

Documents write out only fingerprints that a small bitmap of the benchmark's
lets through.  The bitmap has a fixed size; with a huge benchmark it lets more
through, and the join still decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.skew import hot_key_join
from ..session import materialize
from .text_bytes import ascii_lower, gram_hashes, ready_workers, run_hashes, text_slices, with_row_ids, word_runs

GRAM, SPAN = 7, 13
_SIDE = SPAN - GRAM
_BITS = 22
_NONE = np.uint64(2**64 - 1)
_FOUND = "key bigint, place int, length int, around binary"

# Word characters after lower-casing A-Z: digits, a-z and all beyond ASCII.
_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True


def _winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """Whether each hash is the smallest of some window that holds it."""
    edge = np.full(window - 1, _NONE)
    padded = np.concatenate((edge, grams, edge))
    n = len(grams) + window - 1
    low = padded[:n].copy()
    for i in range(1, window):
        np.minimum(low, padded[i : i + n], out=low)
    high = low[: len(grams)].copy()
    for i in range(1, window):
        np.maximum(high, low[i : i + len(grams)], out=high)
    return (high == grams) & (grams != _NONE)


def _fingerprints(words: np.ndarray, text_of: np.ndarray, whole: list[int]) -> Iterator[tuple]:
    """Keys, word places and lengths of the fingerprints of passages, then of
    every run of each length in ``whole``."""
    for length in [0, *whole]:
        grams = gram_hashes(words, length or GRAM)
        inside = text_of[: len(grams)] == text_of[(length or GRAM) - 1 :][: len(grams)]
        if length == 0:
            grams[~inside] = _NONE
            places = np.flatnonzero(_winnow(grams, _SIDE + 1)) if len(grams) else np.zeros(0, np.int64)
            yield grams[places], places, 0
        else:
            places = np.flatnonzero(inside)
            yield grams[places] ^ np.uint64(length), places, length


def _around(words: np.ndarray, text_of: np.ndarray, places: np.ndarray, blank: int) -> np.ndarray:
    """The hashes of the words from ``_SIDE`` before each place to ``SPAN``
    after it; places outside the text hold ``blank``."""
    at = places[:, None] + np.arange(-_SIDE, SPAN)
    ok = (at >= 0) & (at < len(words))
    at = np.where(ok, at, 0)
    return np.where(ok & (text_of[at] == text_of[places][:, None]), words[at], np.uint64(blank))


def _words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = ascii_lower()[data]
    starts, ends = word_runs(data, offsets, _WORD)
    return run_hashes(data, starts, ends), np.searchsorted(offsets, starts, "right") - 1


def _packed(around: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in around], pa.binary())


def benchmark_keys(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The fingerprints of the benchmark: ``item``, ``key``, ``length`` (0 for
    passages, else the words of a short item) and the words ``item_around``."""

    def batches(source):
        for batch in source:
            for first, data, offsets in text_slices(batch.column(1)):
                words, text_of = _words_of(data, offsets)
                sizes = np.bincount(text_of, minlength=len(offsets) - 1)
                short = sorted(set(sizes[(sizes > 0) & (sizes < SPAN)].tolist()))
                # Short items have a key of their own length, others passages.
                for keys, places, length in _fingerprints(words, text_of, short):
                    own = sizes[text_of[places]]
                    right = own == length if length else own >= SPAN
                    keys, places = keys[right], places[right]
                    yield pa.record_batch(
                        [
                            batch.column(0).take(pa.array(first + text_of[places])),
                            pa.array(keys.view(np.int64)),
                            pa.array(np.full(len(keys), length, np.int32)),
                            _packed(_around(words, text_of, places, 1)),
                        ],
                        names=["item", "key", "length", "item_around"],
                    )

    kind = items.schema[id_col].dataType.simpleString()
    return items.select(id_col, text_col).mapInArrow(
        batches, f"item {kind}, key bigint, length int, item_around binary"
    )


def shared_side(around: np.ndarray, item_around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words agree directly before and after the shared fingerprint."""
    same = around == item_around
    before = np.cumprod(same[:, :_SIDE][:, ::-1], axis=1).sum(axis=1)
    after = np.cumprod(same[:, _SIDE + GRAM :], axis=1).sum(axis=1)
    return before, after


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last word (exclusive) of each hit that is long enough."""
    for batch in batches:
        place, length = batch["place"].to_numpy(), batch["length"].to_numpy()
        pair = [
            np.frombuffer(b"".join(x.as_py() for x in batch[side]), np.uint64).reshape(-1, _SIDE + SPAN)
            for side in ("around", "item_around")
        ]
        before, after = shared_side(*pair)
        whole = length > 0
        start = np.where(whole, place, place - before).astype(np.int32)
        end = np.where(whole, place + length, place + GRAM + after).astype(np.int32)
        long = pa.array(np.flatnonzero(whole | (end - start >= SPAN)))
        found = pa.record_batch([batch["_at"], batch["item"], pa.array(start), pa.array(end)], names=["_at", "item", "start", "end"])
        yield found.take(long)


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """For each row of ``docs``: ``id_col``, ``n_words``, ``n_hit`` (words
    inside a passage shared with an item) and ``items`` (the distinct ids of
    those items, sorted as strings).

    Null and empty texts have no words and no hits.  Repeated items count
    once, null item ids not at all in ``items``.  Without items, or without
    documents, nothing is hit.
    """
    spark = docs.sparkSession
    ready_workers(spark)
    keys = materialize(benchmark_keys(items, item_id, item_text).distinct())
    whole = sorted(r[0] for r in keys.select("length").distinct().collect() if r[0])
    used = keys.select(F.col("key").bitwiseAND(F.lit((1 << _BITS) - 1)).cast("int").alias("k")).distinct().toPandas()["k"]
    bitmap = np.zeros(1 << _BITS, bool)
    bitmap[used.to_numpy(np.int64)] = True
    bitmap = spark.sparkContext.broadcast(np.packbits(bitmap, bitorder="little"))
    whole = [*whole]

    def batches(source):
        known = np.unpackbits(bitmap.value, bitorder="little").view(bool)
        for batch in source:
            for first, data, offsets in text_slices(batch.column(2)):
                words, text_of = _words_of(data, offsets)
                n = len(offsets) - 1
                rows = [(np.arange(n), np.bincount(text_of, minlength=n), None, None, None, None)]
                for hashes, places, length in _fingerprints(words, text_of, whole):
                    seen = known[(hashes & np.uint64((1 << _BITS) - 1)).astype(np.int64)]
                    hashes, places = hashes[seen], places[seen]
                    if len(places):
                        start = np.searchsorted(text_of, text_of[places])
                        rows.append((text_of[places], None, hashes.view(np.int64), places - start, length, _packed(_around(words, text_of, places, 0))))
                for own, n_words, hashes, places, length, around in rows:
                    at = pa.array(first + own)
                    blank = lambda kind, k=len(own): pa.nulls(k, kind)
                    yield pa.record_batch(
                        [
                            batch.column(0).take(at),
                            batch.column(1).take(at),
                            blank(pa.int64()) if n_words is None else pa.array(n_words.astype(np.int64)),
                            blank(pa.int64()) if hashes is None else pa.array(hashes),
                            blank(pa.int32()) if places is None else pa.array(places.astype(np.int32)),
                            blank(pa.int32()) if length is None else pa.array(np.full(len(own), length, np.int32)),
                            blank(pa.binary()) if around is None else around,
                        ],
                        names=["_at", "_id", "n_words", "key", "place", "length", "around"],
                    )

    kind = docs.schema[id_col].dataType.simpleString()
    marked = with_row_ids(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), "_at")
    marked = marked.select("_at", "_id", "_text").mapInArrow(batches, f"_at bigint, _id {kind}, n_words bigint, {_FOUND}")
    marked = materialize(marked)
    # A passage that many documents quote makes a hot key.
    of_item = keys.select("item", F.col("key").alias("item_key"), F.col("length").alias("item_length"), "item_around")
    shared = hot_key_join(marked.where("key is not null"), of_item, "key", "item_key").where("length = item_length")
    hits = shared.select("_at", "item", "place", "length", "around", "item_around").mapInArrow(
        _extended, f"_at bigint, item {keys.schema['item'].dataType.simpleString()}, start int, end int"
    )
    hits = materialize(hits.distinct())
    before = Window.partitionBy("_at").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    covered = (
        hits.select("_at", "start", "end").distinct()
        .select("_at", F.greatest(F.col("end") - reached, F.lit(0)).alias("new"))
        .groupBy("_at").agg(F.sum("new").alias("n_hit"))
    )
    named = hits.select("_at", F.col("item").cast("string").alias("item")).groupBy("_at").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
    found = covered.join(named, "_at")
    return (
        marked.where("key is null")
        .join(found, "_at", "left")
        .select(
            F.col("_id").alias(id_col),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )
