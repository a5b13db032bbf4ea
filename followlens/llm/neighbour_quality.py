"""Text quality by the votes of the nearest labelled documents.

A text's terms describe its form, not its language: characters are folded to
classes (small and capital letters, digits, spaces, each punctuation mark),
runs of a class to one, and every three classes in a row make a term; words
that repeat the one before are counted as well.  Latent semantic analysis of a
labelled sample turns the weighted terms into short vectors.

The vectors of the labelled sample are broadcast (their number is a parameter,
so their size is bounded).  Every document is compared with all of them in
blocks of exact cosine products, and its nearest neighbours vote with their
labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.functions import arrow_udf

from .labelled_sample import labelled_features
from .text_bytes import ready_workers, run_hashes, text_slices, word_runs

TERMS = 1024
SAMPLE = 4096
DIMENSIONS = 48
NEIGHBOURS = 25

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _classes() -> np.ndarray:
    table = np.arange(256, dtype=np.int64) % 64 + 8
    table[:] = np.where(np.arange(256) < 128, table, 0)
    table[97:123], table[65:91], table[48:58], table[32] = 0, 1, 2, 3
    table[9:14] = 4
    return table


_CLASS = _classes()


def term_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row for each text of a slice: the counts of ``TERMS`` terms, then
    half the percentage of words that repeat the one before."""
    n = len(offsets) - 1
    counts = np.zeros((n, TERMS + 1), np.float32)
    if not len(data):
        return counts
    kinds = _CLASS[data]
    fresh = np.ones(len(kinds), bool)
    fresh[1:] = kinds[1:] != kinds[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(data)]] = True
    at = np.flatnonzero(fresh)
    kinds, text_of = kinds[at], np.searchsorted(offsets, at, "right") - 1
    if len(kinds) > 2:
        inside = text_of[2:] == text_of[:-2]
        term = (kinds[:-2] * 5041 + kinds[1:-1] * 71 + kinds[2:]) * 2654435761 % (1 << 32) >> 22
        counts[:, :TERMS] = np.bincount((text_of[2:] * TERMS + term)[inside], minlength=n * TERMS).reshape(n, TERMS)
    starts, ends = word_runs(data, offsets, ~_SPACE)
    words, text_of = run_hashes(data, starts, ends), np.searchsorted(offsets, starts, "right") - 1
    again = (words[1:] == words[:-1]) & (text_of[1:] == text_of[:-1])
    repeats, total = np.bincount(text_of[1:][again], minlength=n), np.bincount(text_of, minlength=n)
    counts[:, TERMS] = 50 * repeats / np.maximum(total, 1)
    return counts


@dataclass
class NeighbourModel:
    """What a scoring task needs: term weights, the projection, and the
    labelled vectors with their labels."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(np.log1p(counts) * self.weights) @ self.projection)

    def votes(self, counts: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """The similarity-weighted mean label of the nearest neighbours; the
        mean label of the sample for a text without terms."""
        if not len(self.labels):
            return np.full(len(counts), self.prior)
        near = self.embed(counts) @ self.vectors.T
        k = min(neighbours, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.clip(np.take_along_axis(near, best, axis=1), 0, None).astype(np.float64) ** 4
        # One more vote, by the sample as a whole, decides where no neighbour is near.
        score = ((weight * self.labels[best]).sum(axis=1) + self.prior) / (weight.sum(axis=1) + 1)
        return np.clip(score, 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(rows, axis=1, keepdims=True)
    return (rows / np.where(size > 0, size, 1)).astype(np.float32)


def _packed_counts(texts: pa.Array) -> list[bytes]:
    return [row.tobytes() for _, data, offsets in text_slices(texts) for row in term_counts(data, offsets)]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample: int = SAMPLE,
) -> NeighbourModel:
    """Learn from at most ``sample`` labelled documents.  Without any, every
    text scores one half."""
    ready_workers(docs.sparkSession)
    rows, y = labelled_features(docs, labels, id_col, text_col, label_col, sample, _packed_counts)
    width = TERMS + 1
    if not rows:
        none = np.zeros((0, DIMENSIONS), np.float32)
        return NeighbourModel(np.ones(width, np.float32), np.zeros((width, DIMENSIONS), np.float32), none, y, 0.5)
    counts = np.frombuffer(b"".join(rows), np.float32).reshape(-1, width)
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.1).astype(np.float32)
    weights[TERMS] = weights.max()
    x = _unit(np.log1p(counts) * weights)
    _, axes = np.linalg.eigh((x.T @ x).astype(np.float64))
    model = NeighbourModel(weights, axes[:, ::-1][:, :DIMENSIONS].astype(np.float32), x, y, float(y.mean()))
    model.vectors = model.embed(counts)
    return model


def quality_score(docs: DataFrame, model: NeighbourModel) -> Callable[[str], Column]:
    """A function of the text column: how likely label 1 is, from 0 to 1.
    Null and empty texts get the mean label of the sample."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batch(texts: pa.Array) -> pa.Array:
        parts = [shared.value.votes(term_counts(data, offsets)) for _, data, offsets in text_slices(texts, rows=256)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return arrow_udf(batch, "double")
