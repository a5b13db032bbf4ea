"""Licences that texts declare.

One Aho-Corasick automaton looks for all notice phrases ("mit license") and for
the identifier tag (``SPDX-License-Identifier:``) at once, whatever stands
between their words.  The expression after a tag, such as ``(MIT OR
Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``, is evaluated by a
shunting-yard parser.

``freedom`` rates from 0 to 1 what a licence lets one do with a text.  Of
licences joined by "or" the freest counts, of those joined by "and" the
strictest; an exception ("with") lifts a copyleft licence to the middle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .text_bytes import SLICE, plain_words, ready_workers, text_slices

# Label: freedom, beginning of its identifiers, phrases of its notices.
LICENCES = {
    "agpl": (0.1, "agpl-", ["affero general public license"]),
    "apache": (1.0, "apache-", ["apache license"]),
    "bsd": (1.0, "bsd-", ["bsd license", "redistribution and use in source and binary forms"]),
    "cc-by": (1.0, "cc-by-", ["cc by", "creative commons attribution"]),
    "cc-by-nc": (0.0, "cc-by-nc", ["cc by nc", "creative commons attribution noncommercial"]),
    "cc-by-sa": (0.5, "cc-by-sa", ["cc by sa", "creative commons attribution sharealike"]),
    "cc0": (1.0, "cc0-", ["creative commons zero", "dedicated to the public domain"]),
    "gpl": (0.25, "gpl-", ["general public license"]),
    "isc": (1.0, "isc", ["isc license"]),
    "lgpl": (0.5, "lgpl-", ["lesser general public license"]),
    "mit": (1.0, "mit", ["mit license"]),
    "mpl": (0.5, "mpl-", ["mozilla public license"]),
    "proprietary": (0.0, "licenseref-proprietary", ["all rights reserved"]),
}
TAG = "spdx license identifier"
EXCEPTION = 0.5

_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True
_PLAIN = np.frombuffer(plain_words(_WORD), np.uint8)
_TOKEN = re.compile(rb"[ \t:]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
_BINDS = {"or": 1, "and": 2, "with": 3}
_COLUMNS = (
    "n_words bigint, notices array<struct<word:bigint,phrase:string,label:string,inner:boolean>>, "
    "expressions array<struct<word:bigint,labels:array<string>,freedom:double>>, freedom double"
)
_FOUND = pa.schema(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(pa.struct({"word": pa.int64(), "phrase": pa.string(), "label": pa.string(), "inner": pa.bool_()})),
        "expressions": pa.list_(pa.struct({"word": pa.int64(), "labels": pa.list_(pa.string()), "freedom": pa.float64()})),
        "freedom": pa.float64(),
    }
)


def licence_of(identifier: str) -> str | None:
    """The label whose beginning fits ``identifier`` best."""
    fits = [label for label, (_, start, _) in LICENCES.items() if identifier.startswith(start)]
    return max(fits, key=lambda label: len(LICENCES[label][1]), default=None)


def evaluated(data: bytes, start: int, end: int) -> tuple[set[str], float] | None:
    """The licences of the expression at ``start`` and its freedom; None if no
    known licence stands there.  It ends at the first thing that does not fit,
    and operators or parentheses left open there are dropped."""
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def reduce(least: int) -> None:
        while waiting and _BINDS.get(waiting[-1], 0) >= least:
            kind = waiting.pop()
            (names, b), (others, a) = values.pop(), values.pop()
            values.append((others | names, {"or": max, "and": min, "with": max}[kind](a, b)))

    complete = False
    while token := _TOKEN.match(data, start, end):
        word, start = token[1].decode().lower(), token.end()
        if complete and word in _BINDS:
            reduce(_BINDS[word])
            waiting.append(word)
            complete = False
        elif complete and word == ")" and "(" in waiting:
            reduce(1)
            waiting.pop()
        elif not complete and word == "(":
            waiting.append(word)
        elif not complete and waiting[-1:] == ["with"]:
            values.append((set(), EXCEPTION))
            complete = True
        elif not complete and (label := licence_of(word)):
            values.append(({label}, LICENCES[label][0]))
            complete = True
        else:
            break
    if not values:
        return None
    while not complete:  # up to the operator that misses its right side
        complete = waiting.pop() != "("
    while waiting:
        reduce(1)
        del waiting[-1:]  # a parenthesis left open
    return values[0]


@lru_cache(maxsize=1)
def _automaton() -> tuple[ahocorasick.Automaton, int]:
    phrases = {phrase: label for label, (_, _, own) in LICENCES.items() for phrase in own} | {TAG: None}
    machine = ahocorasick.Automaton()
    for phrase, label in phrases.items():
        machine.add_word(phrase, (phrase, label))
    machine.make_automaton()
    return machine, max(map(len, phrases))


def _phrases(flat: np.ndarray) -> Iterator[tuple[int, int, str, str | None]]:
    """Start, end (exclusive), phrase and label of all phrases in text whose
    words stand one space apart, in order of their ends."""
    machine, longest = _automaton()
    for first in range(0, len(flat), SLICE):
        at = max(0, first - longest)
        piece = flat[at : first + SLICE + 1].tobytes().decode("latin-1")  # one more, to see where words end
        for last, (phrase, label) in machine.iter(piece):
            start, end = at + last + 1 - len(phrase), at + last + 1
            whole = (end == len(flat) or flat[end] <= 32) and (start == 0 or flat[start - 1] <= 32)
            if first < end <= first + SLICE and whole:
                yield start, end, phrase, label


def _nth(mask: np.ndarray, n: int, step: int = 1 << 16) -> int:
    """The place of the ``n``-th (from 0) true value."""
    sums = np.cumsum(np.add.reduceat(mask, np.arange(0, len(mask), step), dtype=np.int64))
    block = int(np.searchsorted(sums, n, "right"))
    return block * step + int(np.flatnonzero(mask[block * step : (block + 1) * step])[n - (sums[block - 1] if block else 0)])


def _mark_inner(hits: list[tuple[int, int, dict]]) -> None:
    """Tell which notices lie inside a longer one, as "general public license"
    does in the notice of the lesser one."""
    reached = 0
    for _, end, notice in sorted(hits, key=lambda x: (x[0], -x[1])):
        notice["inner"] = end <= reached
        reached = max(reached, end)


def scan_slice(data: np.ndarray, offsets: np.ndarray) -> list[dict]:
    """What each text of a slice declares."""
    n = len(offsets) - 1
    lines = np.insert(_PLAIN[data], offsets[1:], 10)  # one line a text, so that no phrase crosses texts
    inside = lines > 32
    kept = inside | (lines == 10)
    kept[1:] |= inside[:-1]
    flat = lines[kept]
    begins = flat > 32
    begins[1:] &= flat[:-1] <= 32
    words, ends = np.flatnonzero(begins), np.flatnonzero(flat == 10)
    after = np.searchsorted(words, ends)
    before = np.concatenate(([0], after[:-1]))
    out = [{"n_words": int(b - a), "notices": [], "expressions": []} for a, b in zip(before, after, strict=True)]
    hits: list[list] = [[] for _ in range(n)]
    source = data.tobytes() if len(ends) else b""
    for start, end, phrase, label in _phrases(flat):
        text = int(np.searchsorted(ends, start))
        word = int(np.searchsorted(words, start) - before[text])
        if label:
            notice = {"word": word, "phrase": phrase, "label": label}
            out[text]["notices"].append(notice)
            hits[text].append((start, end, notice))
        elif value := evaluated(source, _nth(kept, end - 1) + 1 - text, int(offsets[text + 1])):
            out[text]["expressions"].append({"word": word, "labels": sorted(value[0]), "freedom": value[1]})
    for row, own in zip(out, hits, strict=True):
        _mark_inner(own)
        rated = [LICENCES[x["label"]][0] for x in row["notices"] if not x["inner"]]
        row["freedom"] = min(rated + [x["freedom"] for x in row["expressions"]], default=0.0)
    return out


def declared_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_words``, ``notices`` (the
    first word, from 0, phrase and label of each, and whether it lies inside a
    longer notice), ``expressions`` (the word their tag starts at, labels and
    freedom) and ``freedom``, that of the strictest declaration; notices inside
    others do not count for it.

    Null and empty texts, and texts without a declaration, have empty arrays
    and freedom 0.
    """
    ready_workers(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                found = pa.Table.from_pylist(scan_slice(data, offsets), _FOUND).combine_chunks()
                ids = batch.column(0).slice(first, len(offsets) - 1)
                yield from pa.Table.from_arrays([ids, *found.columns], names=["_id", *_FOUND.names]).to_batches()

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(id_col, text_col).mapInArrow(scan, f"_id {kind}, {_COLUMNS}")
    return found.withColumnRenamed("_id", id_col)
