"""How much the sources of a language differ in the terms they use.

Every source has a share for each term its language keeps, in billionths and
with two added to every count, so absent terms have a small share as well.  Two
sources differ by the sum over all kept terms of the squared difference of
their shares over the sum of the shares.

Most terms are absent from most sources.  So the sums start from what two
sources differ by if both lack every term, and rows are accumulated as in a
sparse matrix product by Gustavson's method: a source scatters each of its
terms through the term-major index into one dense accumulator with a place for
every peer, which corrects the start for the terms that either or both have.  No
pair of postings is ever written out.

The index is dealt out in blocks of terms.  A source with a third of all
documents has its terms in all of them, and a term has one posting a source.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .text_bytes import lists_of_words, plain_words, ready_workers

MIN_DOCS = 10
TOP_TERMS = 10
UNIT = 1000  # shares are counted in UNIT ** 3
_HELD = 1 << 17
_POSTINGS = 1 << 16
_CELLS = 1 << 22

# a-z and all beyond ASCII.
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True
_PLAIN = plain_words(_LETTER)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, summed
    over what fits in memory."""
    counts: dict[tuple, Counter] = {}
    in_docs: dict[tuple, Counter] = {}

    def sums() -> Iterator[pa.RecordBatch]:
        for (lang, source), own in counts.items():
            terms, docs = list(own), in_docs[lang, source]
            yield pa.record_batch(
                [
                    pa.repeat(pa.scalar(lang, pa.string()), len(terms)),
                    pa.repeat(pa.scalar(source, pa.string()), len(terms)),
                    pa.array(terms, pa.binary()).cast(pa.string()),
                    pa.array(list(own.values()), pa.int64()),
                    pa.array([docs[t] for t in terms], pa.int64()),
                ],
                names=["lang", "source", "term", "n", "n_docs"],
            )
        counts.clear()
        in_docs.clear()

    for batch in batches:
        rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).cast(pa.binary()).to_pylist(), strict=True)
        for lang, source, text in rows:
            own, docs = counts.setdefault((lang, source), Counter()), in_docs.setdefault((lang, source), Counter())
            seen: set[bytes] = set()
            for words in lists_of_words(text, _PLAIN):
                own.update(words)
                seen.update(words)
            docs.update(seen)
            if sum(map(len, counts.values())) > _HELD:
                yield from sums()
    yield from sums()


def shares(n: np.ndarray, total: np.ndarray, kept: int) -> np.ndarray:
    """One plus the share of each count in billionths, rounded down, by long
    division: exact for totals up to 9 * 10**15."""
    rest, whole = n + 2, total + 2 * kept
    out = np.zeros(np.broadcast(rest, whole).shape, np.int64)
    for _ in range(3):
        out = out * UNIT + rest * UNIT // whole
        rest = rest * UNIT % whole
    return out + 1


def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What a term with shares ``p`` and ``q`` adds to a difference."""
    return (p - q) ** 2 // (p + q)


def row_of(g: int, starts: np.ndarray, slots: np.ndarray, p: np.ndarray, none: np.ndarray, common: tuple) -> np.ndarray:
    """The accumulator of source ``g``: by how much its differences to all
    sources change through the terms of a block, against terms that both lack.

    The postings ``slots`` and ``p`` (shares) of a term lie between two of
    ``starts``; ``none`` has each source's share of an absent term, and
    ``common`` the distinct (slot, share) of the postings and how many have each."""
    both = apart(none[g], none)
    slot, share, times = common
    row = np.zeros(len(none), np.int64)
    np.add.at(row, slot, times * (apart(none[g], share) - both[slot]))  # terms that a peer has
    mine = slot == g
    for own, n in zip(share[mine], times[mine], strict=True):  # terms that g has
        row += n * (apart(own, none) - both)
    at = np.flatnonzero(slots == g)  # and those of both, counted twice so far
    term = np.searchsorted(starts, at, "right") - 1
    sizes = starts[term + 1] - starts[term]
    index = np.repeat(starts[term] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    peer, own, other = slots[index], np.repeat(p[at], sizes), p[index]
    np.add.at(row, peer, apart(own, other) - apart(own, none[peer]) - apart(none[g], other) + both[peer])
    return row


def _block(key: tuple, index: pa.Table, sources: pa.Table) -> pa.Table:
    """Partial differences between the sources of one language over one block
    of terms, and the terms of the block that stand out most in each source."""
    _, block, tile = (k.as_py() for k in key)
    names, totals = sources["source"].combine_chunks(), sources["total"].to_numpy()
    kept, tiles = sources["kept"][0].as_py(), sources["tiles"][0].as_py()
    out: list[tuple[np.ndarray, str, pa.Array, np.ndarray]] = []
    everyone, mine = np.arange(len(names)), range(tile, len(names), tiles)
    if not kept:
        out = [(np.full(len(names), g), "pair", names, np.zeros(len(names), np.int64)) for g in mine]
    else:
        none = shares(np.zeros(len(names), np.int64), totals, kept)
        lists = index["postings"].combine_chunks()
        postings, sizes = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        starts = np.concatenate(([0], np.cumsum(sizes)))
        slots = pc.index_in(postings.field("source"), names).to_numpy(zero_copy_only=False).astype(np.int64)
        n = postings.field("n").to_numpy(zero_copy_only=False)
        p = shares(n, totals[slots], kept)
        pairs, times = np.unique(np.stack((slots, p)), axis=1, return_counts=True)
        for g in mine:
            row = row_of(g, starts, slots, p, none, (*pairs, times))
            if block == 0:
                row += kept * apart(none[g], none)
            out.append((np.full(len(names), g), "pair", names, row))
        if tile == 0 and len(n):
            term = np.repeat(np.arange(len(sizes)), sizes)
            q = shares(np.add.reduceat(n, starts[:-1]), totals.sum(), kept)[term]
            value, high = apart(p, q), p > q
            terms = index["term"].combine_chunks()
            place = np.empty(len(sizes), np.int64)
            place[pc.sort_indices(terms.cast(pa.binary())).to_numpy()] = np.arange(len(sizes))
            order = np.lexsort((place[term], -value, slots))
            order = order[high[order]]
            first = np.searchsorted(slots[order], slots[order])
            best = order[np.arange(len(order)) - first < TOP_TERMS]
            out.append((slots[best], "term", terms.take(pa.array(term[best])), value[best]))
    columns = [
        pa.concat_arrays([names.take(pa.array(g)) for g, *_ in out] or [names[:0]]),
        pa.concat_arrays([pa.repeat(part, len(g)) for g, part, *_ in out] or [names[:0]]),
        pa.concat_arrays([item for *_, item, _ in out] or [names[:0]]),
        pa.array(np.concatenate([v for *_, v in out] or [everyone[:0]]).astype(np.int64)),
    ]
    lang = pa.repeat(key[0], len(columns[0]))
    return pa.Table.from_arrays([lang, *columns], names=["lang", "source", "part", "item", "value"])


def source_divergence(
    docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text", min_docs: int = MIN_DOCS
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1
    within each source and part, largest value first, then by item).

    Rows of part ``pair`` tell how much the source differs from each other
    source of its language; rows of part ``term`` hold the ten terms with the
    largest value among those more frequent in the source than in the language.
    A language keeps the terms that ``min_docs`` of its documents hold.

    Null languages, sources and texts count as empty ones; sources without
    terms take part in pairs.  A language that keeps no term has pairs of value
    0.  Repeated rows count again.  An empty table gives no rows.

    The result has a row for every two sources of a language; a task holds one
    block of the index and the list of the language's sources.
    """
    ready_workers(docs.sparkSession)
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counted = rows.mapInArrow(_counted, "lang string, source string, term string, n bigint, n_docs bigint")
    by_source = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    index = materialize(
        by_source.groupBy("lang", "term")
        .agg(F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("postings"))
        .where(F.col("n_docs") >= min_docs)
        .select("lang", "term", "postings")
    )
    totals = index.select("lang", F.inline("postings")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    kept = index.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum(F.size("postings")).alias("n_postings"))
    sources = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    langs = sources.groupBy("lang").agg(F.count(F.lit(1)).alias("n_sources")).join(kept, "lang", "left")
    langs = materialize(
        langs.select(
            "lang",
            F.coalesce("kept", F.lit(0)).alias("kept"),
            F.greatest(F.lit(1), F.ceil(F.coalesce("n_postings", F.lit(0)) / _POSTINGS)).cast("int").alias("blocks"),
            F.ceil(F.col("n_sources") * F.col("n_sources") / _CELLS).cast("int").alias("tiles"),
        )
    )
    up_to = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    blocks = index.join(langs, "lang").select(
        "lang", "term", "postings", "tiles", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block")
    ).select("lang", "term", "postings", "block", up_to("tiles").alias("tile"))
    peers = sources.join(langs, "lang").select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), "kept", "tiles", up_to("blocks").alias("block"))
    peers = peers.select("*", up_to("tiles").alias("tile"))
    keys = ["lang", "block", "tile"]
    parts = blocks.groupBy(*keys).cogroup(peers.groupBy(*keys)).applyInArrow(_block, "lang string, source string, part string, item string, value bigint")
    found = parts.where("part = 'term' or item != source").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where(f"part = 'pair' or rank <= {TOP_TERMS}")
