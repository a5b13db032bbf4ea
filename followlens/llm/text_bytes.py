"""Vectorised work on the UTF-8 bytes of Arrow text columns.

The functions here see a batch of texts as one byte array with offsets, so
that tokenising and hashing cost a few numpy passes and no Python loop over
words.  Memory stays near the size of one slice of about ``SLICE`` bytes,
however long a single text is, plus a few integers for each word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE = 1 << 20
_HOME = str(Path(__file__).resolve().parents[2])
_ROOT = np.uint64(0x9E3779B97F4A7C15)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def ready_workers(spark: SparkSession, size: int = 4 << 20) -> None:
    """Ready the session's Python workers for this package.

    Bounds the bytes of one Arrow batch where the session doesn't yet: Spark
    otherwise counts rows only, and long texts make such batches huge.  Also
    lets workers that share the caller's disk import the package from there;
    a cluster gets it with ``--py-files`` or an installed wheel."""
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if _HOME not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, _HOME]))
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, str(size))


def with_row_ids(df: DataFrame, name: str = "_row") -> DataFrame:
    """``df`` with a number for each row that stays the same whenever the
    plan is run again.  That holds for stored tables; store other inputs
    first.  It tells repeated rows apart, and rows whose key is null."""
    return df.withColumn(name, F.monotonically_increasing_id())


def new_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores after it, such that ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def utf8_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its texts; a null is an
    empty text."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    n = len(column)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + n + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(
    column: pa.Array, size: int = SLICE, rows: int = 4096
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of at most ``rows`` whole texts and about ``size`` bytes (at least
    one text each): the row of the first, their bytes and offsets."""
    data, offsets = utf8_of(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, first + rows)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_1
    h = (h ^ (h >> np.uint64(27))) * _MIX_2
    return h ^ (h >> np.uint64(31))


def word_runs(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs of bytes for which the 256-entry
    table ``is_word`` holds, which never cross texts."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each run; runs are in order, not empty,
    and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    lengths = ends - starts
    longest = int(lengths.max(initial=1))
    powers = np.cumprod(np.full(longest, _ROOT, np.uint64))
    total = np.concatenate(([0], np.cumsum(lengths)))
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(total, total[first] + SLICE, "right")) - 1)
        own = total[first:last] - total[first]
        place = np.arange(total[last] - total[first]) - np.repeat(own, lengths[first:last])
        value = data[place + np.repeat(starts[first:last], lengths[first:last])].astype(np.uint64) + np.uint64(1)
        out[first:last] = np.add.reduceat(value * powers[place], own)
        first = last
    return mix(out ^ lengths.astype(np.uint64))


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """The hash of every ``k`` consecutive word hashes."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = out * _ROOT + words[i : i + n]
    return mix(out)


def lists_of_words(data: bytes, plain: bytes, size: int = SLICE) -> Iterator[list[bytes]]:
    """The words of a text in lists of about ``size`` bytes.  ``plain`` is a
    table of :func:`plain_words`."""
    data, start = data.translate(plain), 0
    while start < len(data):
        end = data.find(b" ", start + size)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def plain_words(is_word: np.ndarray) -> bytes:
    """The 256-byte table that lower-cases A-Z, keeps the other bytes for
    which ``is_word`` holds and makes spaces of the rest."""
    low = ascii_lower()
    return np.where(is_word[low], low, 32).astype(np.uint8).tobytes()


def ascii_lower() -> np.ndarray:
    """The 256-entry table that lower-cases A-Z and keeps all other bytes."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table
