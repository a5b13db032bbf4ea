"""Long byte strings that texts repeat, found with a sparse suffix array.

A byte is repeated if a string of ``length`` bytes that holds it also starts
anywhere else, in another text or the same one.

Sorting the suffixes at every byte would write each text hundreds of times.
Here every string of ``length`` bytes names one place inside it, its anchor:
where the smallest hash of ``GRAM`` bytes starts.  Equal strings name the same
anchor, so the suffixes at anchors, about one in 64 bytes, are enough.  Each
carries the bytes of the strings that name it.

Suffixes whose first ``GRAM`` bytes occur once go first, by a bitmap of fixed
size; equal ones are merged and counted before they move.  The rest is range
partitioned by leading bytes, with splitters that Spark samples.  A bucket
sorts its suffixes by multikey quicksort, eight bytes a key, and so the bytes
before the anchors; a string is repeated where both orders agree.  A range
holds all suffixes with the same leading bytes, so no match crosses it.

Leading bytes that occur more than ``HOT`` times, such as those of a passage
that a third of all texts quote, would fill a bucket.  The strings around them
are counted by their hashes instead, which partial sums spread evenly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from ..session import materialize
from .text_bytes import SLICE, mix, ready_workers, text_slices, utf8_of, with_row_ids

LENGTH, OFFSETS = 200, 128
GRAM = LENGTH - OFFSETS + 1
_ROOT = np.uint64(0x9E3779B97F4A7C15)
_BITS, _PAGE = 26, 1 << 15
_BLOCK = 1 << 15
HOT = _BLOCK
# Pieces find their matches by two hashes, 96 bits: by one of 64 some of 10 ** 12 pieces would get those of others.
_CHECK = "hash(piece, at) AS check"


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of the ``GRAM`` bytes from each place on, by doubling."""
    size, h = 1, mix(np.arange(1, 257, dtype=np.uint64))[data]
    out, done, left, power = np.zeros(max(0, len(data) - GRAM + 1), np.uint64), 0, GRAM, _ROOT
    while left:
        if left & 1:
            out = out * power + h[done : done + len(out)]
            done += size
        left >>= 1
        if left:
            h = h[:-size] * power + h[size:]
            size, power = 2 * size, power * power
    return mix(out)


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``LENGTH`` bytes: their places, the first and
    last start of a string that names each, and their hashes.  ``ends`` holds
    the end of the text of every byte."""
    h = gram_hashes(data)
    if len(h) < OFFSETS:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    low = h >> np.uint64(32) << np.uint64(32) | np.arange(len(h), dtype=np.uint64)
    size = 1
    while size < OFFSETS:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    starts = np.flatnonzero(ends[: len(low)] - np.arange(len(low)) >= LENGTH)
    place = (low[starts] & np.uint64(2**32 - 1)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    return place[first], starts[first], starts[last], h[place[first]]


def _anchor_slices(texts: pa.Array) -> Iterator[tuple]:
    """Anchors of a column by slices: each one's text row, where the slice
    starts in that text, the bytes, and what :func:`anchors` gives."""
    for row, data, offsets in text_slices(texts):
        if len(offsets) > 2 or len(data) <= 2 * SLICE:
            ends = np.repeat(offsets[1:], np.diff(offsets))
            found = anchors(data, ends)
            text_of = np.searchsorted(offsets, found[0], "right") - 1
            yield row + text_of, -offsets[text_of], data, found
            continue
        for at in range(0, len(data), SLICE):  # a long text in blocks, each string in one of them
            part = data[at : at + SLICE + LENGTH - 1]
            found = anchors(part, np.full(len(part), len(part)))
            yield np.full(len(found[0]), row), np.full(len(found[0]), at), part, found


def multikey_order(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of byte rows, and how many bytes each shares with the one
    before it there.  Rows are sorted by eight bytes at a time; each further
    key only sorts rows that are still equal."""
    n, width = rows.shape
    keys = np.zeros((n, -(-width // 8) * 8), np.uint8)
    keys[:, :width] = rows
    keys = keys.view(">u8").astype(np.uint64)
    order, rank, tied = np.arange(n), np.zeros(n, np.int64), np.arange(n)
    for column in keys.T:
        if not len(tied):
            break
        group, own = rank[tied], order[tied]
        by = np.lexsort((column[own], group))
        order[tied], value = own[by], column[own[by]]
        new = np.ones(len(tied), bool)
        new[1:] = (group[1:] != group[:-1]) | (value[1:] != value[:-1])
        rank[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        tied = tied[~(new & np.append(new[1:], True))]
    shared = np.zeros(n, np.int64)
    for i in range(1, n, _BLOCK):
        here = rows[order[i : i + _BLOCK]] != rows[order[i - 1 : min(i + _BLOCK, n) - 1]]
        shared[i : i + _BLOCK] = np.where(here.any(axis=1), here.argmax(axis=1), width)
    return order, shared


def repeated_offsets(pieces: list[bytes], at: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For pieces with anchors ``at``: the smallest and largest distance from
    the start of a repeated string to the anchor; -1 without any."""
    n = len(pieces)
    sizes = np.array([len(p) for p in pieces])
    low, high = at - (sizes - LENGTH), at
    after, before = np.zeros((n, LENGTH), np.uint8), np.zeros((n, OFFSETS), np.uint8)
    for i, (piece, a) in enumerate(zip(pieces, at, strict=True)):
        piece = np.frombuffer(piece, np.uint8)
        after[i, : len(piece) - a] = piece[a:]
        before[i, :a] = piece[:a][::-1]
    orders = [multikey_order(after), multikey_order(before)]
    best = []
    for order, shared in orders:
        most = np.empty(n, np.int64)
        most[order] = np.maximum(shared, np.append(shared[1:], 0))
        best.append(most)
    least, largest = np.where(counts > 1, low, -1), np.where(counts > 1, high, -1)
    for o in range(OFFSETS):
        own = np.flatnonzero((low <= o) & (o <= high) & (best[0] >= LENGTH - o) & (best[1] >= o))
        if len(own) < 2:
            continue
        both = np.zeros(n, np.int64)
        for (order, shared), size in zip(orders, (LENGTH - o, o), strict=True):
            both *= n + 1
            both[order] += np.cumsum(shared < size)
        by = own[np.argsort(both[own])]
        same = both[by[1:]] == both[by[:-1]]
        hit = by[np.append(same, False) | np.append(False, same)]
        least[hit] = np.where(least[hit] < 0, o, np.minimum(least[hit], o))
        largest[hit] = np.maximum(largest[hit], o)
    return least, largest


def _bucket(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of a bucket in blocks that hold whole groups of equal
    leading bytes."""

    def done(rows: pa.Table) -> pa.RecordBatch:
        mark, check, piece, at, n = (rows[c].combine_chunks() for c in ("mark", "check", "piece", "at", "n"))
        at = at.to_numpy().astype(np.int64)
        least, largest = repeated_offsets(piece.to_pylist(), at, n.to_numpy())
        some = np.flatnonzero(least >= 0)
        return pa.record_batch(
            [mark.take(pa.array(some)), check.take(pa.array(some)), pa.array((at - largest)[some]), pa.array((at - least + LENGTH)[some])],
            names=["mark", "check", "first", "last"],
        )

    held = None
    for batch in source:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        if len(held) >= _BLOCK:
            lead = held["lead"].combine_chunks()
            cut = pa.compute.index(pa.compute.equal(lead, lead[-1]), True).as_py()
            if cut:
                yield done(held[:cut])
                held = held[cut:]
    if held is not None and len(held):
        yield done(held)


def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the union of their spans: bytes removed, runs, the rest."""
    out = []
    data, offsets = utf8_of(texts)
    for i, own in enumerate(spans):
        text = data[offsets[i] : offsets[i + 1]]
        depth = np.zeros(len(text) + 1, np.int32)
        if own.is_valid:
            first, last = (own.values.field(k).to_numpy() for k in (0, 1))
            np.add.at(depth, first, 1)
            np.add.at(depth, last, -1)
        gone = np.cumsum(depth)[:-1] > 0
        runs = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
        out.append({"n_removed": int(gone.sum()), "n_spans": runs, "kept": text[~gone].tobytes()})
    return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


without.__annotations__ = {"texts": pa.Array, "spans": pa.Array, "return": pa.Array}


def hot_matches(merged: DataFrame) -> DataFrame:
    """What buckets find, for suffixes with very frequent leading bytes: the
    strings of every distinct piece are hashed and counted."""
    strings = merged.select("mark", F.expr(_CHECK), "piece", "n", F.explode(F.sequence(F.lit(0), F.length("piece") - LENGTH)).alias("i"))
    strings = strings.select("mark", "check", "n", "i", F.xxhash64(F.expr(f"substring(piece, i + 1, {LENGTH})")).alias("string"))
    repeated = strings.groupBy("string").agg(F.sum("n").alias("times")).where("times > 1").select("string")
    ends = F.min("i").cast("bigint").alias("first"), (F.max("i") + LENGTH).cast("bigint").alias("last")
    return strings.join(repeated, "string").groupBy("mark", "check").agg(*ends)


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept`` (the other bytes).

    Null texts are empty; texts shorter than ``LENGTH`` bytes stay whole.
    Every copy of a repeated string goes, the first too.
    """
    spark = docs.sparkSession
    ready_workers(spark)
    rows = with_row_ids(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), "_at")

    def keys(source):
        for batch in source:
            for _, _, _, found in _anchor_slices(batch.column(0)):
                yield pa.record_batch([pa.array(found[3].view(np.int64))], names=["key"])

    slot = F.col("key").bitwiseAND(F.lit((1 << _BITS) - 1))
    repeated = rows.select("_text").mapInArrow(keys, "key bigint").groupBy("key").count().where("count > 1")
    pages = (
        repeated.select(slot.alias("slot"), "count")
        .groupBy(F.floor(F.col("slot") / _PAGE).alias("page"))
        .agg(*[F.bitmap_construct_agg(F.when(F.col("count") > n, F.col("slot") % _PAGE)) for n in (1, HOT)])
    )
    bitmaps = np.zeros((2, (1 << _BITS) // 8), np.uint8)
    for page, *bits in pages.collect():  # at most 2 ** 11 pages of 8 KB, whatever the corpus
        for bitmap, own in zip(bitmaps, bits, strict=True):
            bitmap[page * _PAGE // 8 : (page + 1) * _PAGE // 8] = np.frombuffer(own, np.uint8)
    any_hot = bool(bitmaps[1].any())
    bitmaps = spark.sparkContext.broadcast(bitmaps)

    def suffixes(source):
        for batch in source:
            for row, shift, data, (place, first, last, hashes) in _anchor_slices(batch.column(1)):
                bit = (hashes & np.uint64((1 << _BITS) - 1)).astype(np.int64)
                twice, hot = (bitmap[bit >> 3] >> (bit & 7) & 1 > 0 for bitmap in bitmaps.value)
                for some in np.array_split(np.flatnonzero(twice), 8):
                    pieces = [data[a : b + LENGTH].tobytes() for a, b in zip(first[some], last[some], strict=True)]
                    yield pa.record_batch(
                        [
                            batch.column(0).take(pa.array(row[some])),
                            pa.array(first[some] + shift[some]),
                            pa.array((place - first)[some].astype(np.int32)),
                            pa.array(pieces, pa.binary()),
                            pa.array(hot[some]),
                        ],
                        names=["_at", "start", "at", "piece", "hot"],
                    )

    found = rows.select("_at", "_text").mapInArrow(suffixes, "_at bigint, start bigint, at int, piece binary, hot boolean")
    found = found.withColumn("mark", F.xxhash64("piece", "at"))
    merged = lambda own: own.groupBy("mark", "piece", "at").agg(F.count(F.lit(1)).alias("n"))
    lead = F.expr(f"substring(piece, at + 1, {GRAM})")
    buckets = merged(found.where("not hot")).withColumn("lead", lead).repartitionByRange("lead").sortWithinPartitions("lead").select("*", F.expr(_CHECK))
    matches = buckets.mapInArrow(_bucket, "mark bigint, check int, first bigint, last bigint")
    if any_hot:
        matches = matches.unionByName(hot_matches(materialize(merged(found.where("hot")))))
    matches = materialize(matches)
    spans = (
        found.select("_at", "start", "mark", F.expr(_CHECK))
        .join(matches, ["mark", "check"])
        .select("_at", F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last")).alias("span"))
        .groupBy("_at")
        .agg(F.collect_list("span").alias("spans"))
    )
    cut = arrow_udf(without, "n_removed bigint, n_spans bigint, kept binary")("_text", "spans")
    size = F.coalesce(F.octet_length("_text"), F.lit(0)).cast("bigint").alias("n_bytes")
    return rows.join(spans, "_at", "left").select("_id", size, cut.alias("cut")).select(F.col("_id").alias(id_col), "n_bytes", "cut.*")
