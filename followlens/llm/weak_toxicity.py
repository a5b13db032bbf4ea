"""Toxicity by weak supervision.

1. Voters.  Words and word beginnings that labelled toxic texts use far more
   often than clean ones are dealt to many small lexicons and stem patterns.
   Each is a voter that says "toxic" for a text holding one of its terms.
2. Label model.  Expectation maximisation over the votes alone estimates how
   often each voter fires on toxic and on clean texts.  Voters that agree more
   than their accuracies explain are correlated, and their votes are
   discounted accordingly.  This gives each text a posterior label.
3. Classifier.  A logistic regression over all terms learns the posterior
   labels.  It also weighs terms that no lexicon holds, and scores each
   document on the executors from its whole text.

Fitting takes at most ``sample`` labelled documents; scoring covers all.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.functions import arrow_udf

from .labelled_sample import labelled_features
from .text_bytes import ascii_lower, mix, ready_workers, run_hashes, text_slices, word_runs

BITS = 32
SAMPLE = 8192
VOTERS = 24
STEMS = (4, 5)

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The terms of a slice with the row of each one's text: even numbers are
    whole words, odd ones word beginnings.  32 bits keep them apart even in
    large vocabularies."""
    data = ascii_lower()[data]
    starts, ends = word_runs(data, offsets, _LETTER)
    text_of = np.searchsorted(offsets, starts, "right") - 1
    top = np.uint64(64 - BITS + 1)
    terms, rows = [(run_hashes(data, starts, ends) >> top) << np.uint64(1)], [text_of]
    for size in STEMS:
        long = ends - starts > size
        stem = np.full(int(long.sum()), size, np.uint64)
        for i in range(size):
            stem = stem << np.uint64(8) | data[starts[long] + i]
        terms.append((mix(stem) >> top) << np.uint64(1) | np.uint64(1))
        rows.append(text_of[long])
    return np.concatenate(rows), np.concatenate(terms).astype(np.uint32)


def _packed_terms(texts: pa.Array) -> list[bytes]:
    """The distinct terms of each text."""
    out = []
    for _, data, offsets in text_slices(texts):
        rows, terms = terms_of(data, offsets)
        both = np.unique(rows.astype(np.uint64) << np.uint64(BITS) | terms)
        cuts = np.searchsorted(both >> np.uint64(BITS), np.arange(len(offsets), dtype=np.uint64))
        out += [both[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return out


def _marked_terms(texts: pa.Array) -> list[bytes]:
    """The distinct terms of each text after 8 bytes that tell texts apart."""
    marks = [xxhash.xxh64_digest((t.as_py() or "").encode()) for t in texts]
    return [mark + terms for mark, terms in zip(marks, _packed_terms(texts), strict=True)]


def lexicons(rows: np.ndarray, terms: np.ndarray, odd: np.ndarray, y: np.ndarray, voters: int = VOTERS) -> np.ndarray:
    """The voter of each term, or -1.  ``terms`` numbers the terms from 0;
    ``odd`` tells which of them are word beginnings.  A term joins a lexicon if
    three toxic texts and one in a hundred hold it, and it is a hundred times
    as frequent there as in clean texts."""
    toxic = np.bincount(terms[y[rows] == 1], minlength=len(odd))
    clean = np.bincount(terms[y[rows] == 0], minlength=len(odd))
    odds = (toxic + 0.1) / max(1, (y == 1).sum()) / ((clean + 0.1) / max(1, (y == 0).sum()))
    chosen = np.flatnonzero((toxic >= max(3, 0.01 * (y == 1).sum())) & (odds >= 100))
    chosen = chosen[np.argsort(-toxic[chosen], kind="stable")]
    voter = np.full(len(odd), -1)
    for kind in (0, 1):  # lexicons hold words, patterns hold beginnings
        own = chosen[odd[chosen] == kind]
        voter[own] = 2 * (np.arange(len(own)) % max(1, voters // 2)) + kind
    return voter


def label_model(votes: np.ndarray, prior: float, rounds: int = 50) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Posterior of "toxic" for each row of 0/1 ``votes``, how often each
    voter fires on toxic and on clean rows (two rows), and the discount of
    each voter for votes that others repeat."""
    n, m = votes.shape
    posterior = np.where(votes.any(axis=1), 0.9, 0.01)
    discount, silent = np.ones(m), ~votes.any(axis=1)
    for _ in range(rounds):
        mass = np.array([posterior, 1 - posterior])
        fires = np.clip((mass @ votes + 0.5) / (mass.sum(axis=1, keepdims=True) + 1), 1e-4, 1 - 1e-4)
        spread = np.sqrt(fires * (1 - fires))
        together = np.zeros((m, m))
        for k in range(2):  # what accuracies leave unexplained within a class
            rest = (votes - fires[k]) / spread[k]
            together += (rest * mass[k][:, None]).T @ rest / max(n, 1)
        np.fill_diagonal(together, 1)
        discount = 1 / (np.clip(together, 0, 1) ** 2).sum(axis=1)
        # A voter that finds none of its terms abstains; only silence of all tells something.
        quiet = (mass @ silent + 0.5) / (mass.sum(axis=1) + 1)
        tells = discount * np.log(fires[0] / fires[1])
        logit = np.log(prior / (1 - prior)) + votes @ tells + silent * np.log(quiet[0] / quiet[1])
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior, fires, discount


def _solved(times: Callable[[np.ndarray], np.ndarray], right: np.ndarray) -> np.ndarray:
    """The ``x`` for which ``times(x)``, a symmetric positive product, gives ``right``."""
    x, rest = np.zeros_like(right), right.copy()
    way, size = rest.copy(), rest @ rest
    goal = 1e-16 * size
    for _ in range(4 * len(right)):
        if size <= goal:
            break
        turned = times(way)
        far = size / (way @ turned)
        x += far * way
        rest -= far * turned
        size, before = rest @ rest, size
        way = rest + size / before * way
    return x


def train(
    rows: np.ndarray, terms: np.ndarray, n: int, target: np.ndarray, penalty: float = 0.05
) -> tuple[np.ndarray, np.ndarray, float]:
    """A logistic regression of ``target`` on the terms of ``n`` texts, by
    Newton's method with a small penalty: the terms used, in order, their
    weights, and the bias.

    Most terms are rare names of single texts.  The regression takes the terms
    that at least one in a thousand texts hold (and three), and whose texts have
    a mean target 4.5 standard errors above that of all.  Newton's steps are
    solved by conjugate gradients over the terms that texts hold, so any number
    of terms fits in memory."""
    size, base = int(terms.max(initial=0)) + 1, float(np.clip(target.mean(), 1e-3, 1 - 1e-3))
    held = np.bincount(terms, minlength=size)
    excess = np.bincount(terms, target[rows], minlength=size) - held * base
    surprise = excess / np.sqrt(np.maximum(held, 1) * base * (1 - base))
    used = np.flatnonzero((held >= max(3, n / 1000)) & (surprise >= 4.5))
    column = np.full(size, -1)
    column[used] = np.arange(len(used))
    own = column[terms] >= 0
    text, place = np.append(rows[own], np.arange(n)), np.append(column[terms[own]], np.full(n, len(used)))
    w = np.zeros(len(used) + 1)
    by_text = lambda weights: np.bincount(text, weights[place], minlength=n)
    by_term = lambda values: np.bincount(place, values[text], minlength=len(w))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(by_text(w), -30, 30)))
        spread = p * (1 - p) + 1e-6
        step = _solved(lambda v: by_term(spread * by_text(v)) + penalty * v, by_term(p - target) + penalty * w)
        w -= step * min(1, 3 / max(np.abs(step).max(), 1e-9))
    return used, w[:-1], float(w[-1])


@dataclass
class ToxicityModel:
    """The terms that count, in order, with their weights, and the bias."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        rows, terms = terms_of(data, offsets)
        place = np.searchsorted(self.terms, terms)
        known = (place < len(self.terms)) & (np.append(self.terms, np.uint32(0))[place] == terms)
        once = np.unique(rows[known] * max(1, len(self.terms)) + place[known])  # each term counts once a text
        row, place = np.divmod(once, max(1, len(self.terms)))
        logit = np.bincount(row, self.weights[place], minlength=len(offsets) - 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample: int = SAMPLE,
) -> ToxicityModel:
    """Learn from at most ``sample`` labelled documents.  Without a toxic
    example every text scores near zero."""
    ready_workers(docs.sparkSession)
    marked, y = labelled_features(docs, labels, id_col, text_col, label_col, sample, _marked_terms)
    if not len(y) or not y.any():
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), -5.0)
    known = dict(zip(marked, y, strict=True))  # copies of a text would make its rare names look telling
    sets, y = [m[8:] for m in known], np.array(list(known.values()))
    vocabulary, terms = np.unique(np.frombuffer(b"".join(sets), np.uint32), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), [len(s) // 4 for s in sets])
    voter = lexicons(rows, terms, vocabulary % 2, y)
    votes = np.zeros((len(y), VOTERS))
    fired = voter[terms] >= 0
    votes[rows[fired], voter[terms[fired]]] = 1
    posterior, _, _ = label_model(votes, float(np.clip(y.mean(), 0.01, 0.99)))
    used, weights, bias = train(rows, terms, len(y), posterior)
    return ToxicityModel(vocabulary[used], weights, bias)


def toxicity_score(docs: DataFrame, model: ToxicityModel) -> Callable[[str], Column]:
    """A function of the text column: how likely the text is toxic, from 0 to
    1.  Null and empty texts have no terms and score low."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batch(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(data, offsets) for _, data, offsets in text_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return arrow_udf(batch, "double")
