"""Near-duplicate documents by SimHash and multi-index hashing.

Each text becomes a 64-bit fingerprint: a bit is 1 where more than half of
its word shingles' hashes have it.  Texts whose fingerprints differ in at
most ``max_bits`` bits are linked, and linked documents form groups.

Multi-index hashing finds the links without comparing all pairs.  A
fingerprint is cut into segments.  With ``s`` segments, two fingerprints
within ``max_bits`` bits agree in some segment up to ``max_bits // s`` bits,
so every fingerprint is looked up in each segment's table under all values of
that small Hamming ball, and the complete distance is checked for what shares
an entry.  Two halves and a ball of radius one need 66 entries a fingerprint,
and half-length keys stay selective for billions of fingerprints.

Only distinct fingerprints take part, so a third of all rows with one text is
one entry.  Within an entry the links found are reduced to a spanning forest,
at most one link a member: groups stay whole, and no pairs are written out.

Entries that too many fingerprints share are cut into ``n`` parts, and every
two parts meet in a list of their own.  So each list stays short, and every two
fingerprints of the entry are still compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from ..operators.iterative import connected_components
from ..session import materialize
from .text_bytes import ready_workers

HASH_SEED = 42
MAX_SHARED = 1 << 16
_BLOCK = 1 << 20
_GAP = re.compile(rb"[ \t\n\r\x0b\x0c]")


def _word_blocks(data: bytes) -> Iterator[list[bytes]]:
    """The words of ``data`` in lists of about a megabyte of text."""
    start = 0
    while len(data) - start > _BLOCK and (cut := _GAP.search(data, start + _BLOCK)):
        yield data[start : cut.start()].split()
        start = cut.start()
    yield data[start:].split()


def fingerprint(data: bytes, shingle: int = 3) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit integer.

    Words are what ASCII white space separates, with A-Z in lower case.  A
    text of fewer words than a shingle is one shingle; one of no words has
    fingerprint 0."""
    ones, total, carry = np.zeros(64, np.int64), 0, []
    for block in _word_blocks(data.lower()):
        words = carry + block
        grams = zip(*(words[i:] for i in range(shingle)), strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), HASH_SEED) for g in grams], "<u8")
        for i in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
        carry = words[-(shingle - 1) :] if shingle > 1 else []
    if total == 0:
        h = xxhash.xxh64_intdigest(b" ".join(carry), HASH_SEED) if carry else 0
        return h - (h >> 63 << 64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint (bigint) of each text; a null is an empty text."""

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint((t.as_py() or "").encode(), shingle) for t in texts], pa.int64())

    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return arrow_udf(batch, "bigint")(text)


def spanning_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among ``members``: each member is
    compared with those not reached yet, never with a group it is in."""
    rest, links = np.unique(members).view(np.uint64), []  # signed numbers would be counted without their sign
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            at = front.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                reached, rest = rest[near], rest[~near]
                links += [(int(at.view(np.int64)), int(x)) for x in reached.view(np.int64)]
                front += list(reached)
    return links


def _signed(x: int) -> Column:
    return F.lit(x - (x >> 63 << 64))


def _ball(segment: int, width: int, radius: int) -> list[tuple[int, int]]:
    """The bits of a segment and each value to flip in it, none first."""
    bits = range(segment * width, min(64, (segment + 1) * width))
    mask = sum(1 << b for b in bits)
    return [(mask, flip) for flip in [0] + [1 << b for b in bits] * radius]


def _crowded(distinct: DataFrame, balls: list[list[tuple[int, int]]], most: int) -> DataFrame | None:
    """The entries around segment values that over ``most`` fingerprints have,
    with the number of parts to cut each into; None if there are none."""
    own = F.inline(F.array(*[
        F.struct(F.lit(s).cast("tinyint").alias("segment"), F.col("fp").bitwiseAND(_signed(ball[0][0])).alias("half"))
        for s, ball in enumerate(balls)
    ]))
    full = materialize(distinct.select(own).groupBy("segment", "half").count().where(F.col("count") > most))
    if full.isEmpty():
        return None
    near = [F.when(F.col("segment") == s, F.array(*[F.col("half").bitwiseXOR(_signed(flip)) for _, flip in ball])) for s, ball in enumerate(balls)]
    around = full.select("segment", "count", F.explode(F.coalesce(*near)).alias("value"))
    return around.groupBy("segment", "value").agg(F.ceil(F.sum("count") / most).cast("int").alias("parts"))


def fingerprint_links(distinct: DataFrame, max_bits: int = 3, segments: int = 2, most: int = MAX_SHARED) -> DataFrame:
    """Links ``(src, dst)`` that join the distinct values of column ``fp``
    into the groups that all links of at most ``max_bits`` bits would.  An
    entry around a segment value of over ``most`` fingerprints is cut."""
    radius, width = max_bits // segments, -(-64 // segments)
    if radius > 1:
        raise ValueError("take more segments: a ball of radius above 1 has too many values")
    balls = [_ball(s, width, radius) for s in range(segments)]
    entries = []
    for s, ball in enumerate(balls):
        for mask, flip in ball:
            value = F.col("fp").bitwiseAND(_signed(mask)).bitwiseXOR(_signed(flip)).alias("value")
            entries.append(F.struct(F.lit(s).cast("tinyint").alias("segment"), value, F.lit(flip == 0).alias("own")))
    # Each fingerprint becomes dozens of rows: deal the few that a small table's partitions hold to all tasks first.
    spread = distinct.repartition(int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fp")
    looked_up, keys = spread.select("fp", F.inline(F.array(*entries))), ["segment", "value"]
    crowded = _crowded(distinct, balls, most)
    if crowded is not None:
        # With n parts, a member of part i joins the lists (i, j) and (j, i) for every j.
        i = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
        lists = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.least(i, j) * F.col("parts") + F.greatest(i, j))
        cut = F.explode(F.coalesce(lists, F.array(F.lit(0)))).alias("list")
        looked_up, keys = looked_up.join(crowded, keys, "left").select("fp", "own", *keys, cut), [*keys, "list"]
    shared = (
        looked_up.groupBy(*keys)
        .agg(F.collect_list("fp").alias("members"), F.max("own").alias("used"))
        .where("used and size(members) > 1")
    )

    def forest(groups: pa.Array) -> pa.Array:
        found = [spanning_links(g.values.to_numpy(), max_bits) for g in groups]
        return pa.array(
            [[{"src": a, "dst": b} for a, b in links] for links in found],
            pa.list_(pa.struct([("src", pa.int64()), ("dst", pa.int64())])),
        )

    forest.__annotations__ = {"groups": pa.Array, "return": pa.Array}
    links = arrow_udf(forest, "array<struct<src:bigint,dst:bigint>>")("members")
    return shared.select(F.explode(links).alias("link")).select("link.src", "link.dst").distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``,
    ``fp`` (its fingerprint) and ``component_id``, the smallest id among the
    documents that links reach, itself included.

    Null and empty texts have fingerprint 0 and are linked like others.  Null
    ids never name a group unless it has no other; then ``component_id`` is
    null.  An empty table gives an empty result.
    """
    ready_workers(docs.sparkSession)
    marked = materialize(docs.select(F.col(id_col).alias("_id"), fingerprints(F.col(text_col), shingle).alias("fp")))
    smallest = materialize(marked.groupBy("fp").agg(F.min("_id").alias("least")))
    groups = connected_components(fingerprint_links(smallest.select("fp"), max_bits))
    named = smallest.join(groups.withColumnRenamed("vertex", "fp"), "fp", "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("group")
    )
    group_ids = named.groupBy("group").agg(F.min("least").alias("component_id"))
    return marked.join(named.join(group_ids, "group").select("fp", "component_id"), "fp").select(
        F.col("_id").alias(id_col), "fp", "component_id"
    )
