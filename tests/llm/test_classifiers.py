from __future__ import annotations

from math import log

import numpy as np

from followlens.llm import neighbour_quality, weak_toxicity

from .rows import ODD_TEXTS, documents, prose

# The "toxic" words and the shouting below are made up for these tests.
TOXIC = ["snarkel", "grumbold", "vexling", "drubbish"]


def scored(spark, texts: list, labels: list, column: str, fit, score) -> list[float]:
    docs = documents(spark, [*texts, *ODD_TEXTS])
    known = spark.createDataFrame([(i, y) for i, y in enumerate(labels)] + [(None, 1), (3, None)], f"doc_id bigint, {column} int")
    model = fit(docs, known.where("doc_id is null or doc_id % 3 > 0"))
    rows = docs.select("doc_id", score(docs, model)("text").alias("score")).orderBy("doc_id").collect()
    assert len(rows) == len(texts) + len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows)
    return [r.score for r in rows]


def test_quality_of_held_out_texts(spark):
    good = [prose(s, 20 + s % 90) for s in range(160)]
    bad = [" ".join(f"{w.upper()}!!" for w in prose(s, 60).split()) if s % 2 else "spam " * (20 + s) for s in range(80)]
    texts, labels = good + bad, [1] * len(good) + [0] * len(bad)
    scores = scored(spark, texts, labels, "quality", neighbour_quality.fit, neighbour_quality.quality_score)
    right = [(s >= 0.5) == y for i, (s, y) in enumerate(zip(scores, labels, strict=False)) if i % 3 == 0]
    assert sum(right) >= 0.95 * len(right)


def test_toxicity_of_held_out_texts(spark):
    texts, labels = [], []
    for s in range(300):
        words = prose(s, 40 + s % 50).split()
        if s % 4 == 0:
            words[5], words[20] = TOXIC[s // 4 % 4], TOXIC[s // 8 % 4] + "en"
        texts.append(" ".join(words))
        labels.append(int(s % 4 == 0))
    scores = scored(spark, texts, labels, "toxic", weak_toxicity.fit, weak_toxicity.toxicity_score)
    right = [(s >= 0.5) == y for i, (s, y) in enumerate(zip(scores, labels, strict=False)) if i % 3 == 0]
    assert sum(right) >= 0.95 * len(right)


def test_without_examples_and_rows(spark):
    docs, none = documents(spark, ["a", None]), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for fit, score in ((neighbour_quality.fit, neighbour_quality.quality_score), (weak_toxicity.fit, weak_toxicity.toxicity_score)):
        model = fit(docs, none)
        assert docs.select(score(docs, model)("text").alias("s")).where("s between 0 and 1").count() == 2
        assert documents(spark, []).select(score(docs, model)("text")).count() == 0


def test_votes_equal_a_plain_neighbour_search():
    draw = np.random.default_rng(3)
    counts = draw.poisson(0.3, (70, neighbour_quality.TERMS + 1)).astype(np.float32)
    weights, projection = draw.random(counts.shape[1]).astype(np.float32), draw.normal(size=(counts.shape[1], 8)).astype(np.float32)
    labels = draw.integers(0, 2, 40).astype(float)
    model = neighbour_quality.NeighbourModel(weights, projection, np.zeros((0, 8)), labels, 0.4)
    model.vectors = model.embed(counts[:40])

    def vector(row: np.ndarray) -> np.ndarray:
        row = np.log1p(row) * weights
        row = row / np.linalg.norm(row) @ projection
        return row / np.linalg.norm(row)

    for row, score in zip(counts[40:], model.votes(counts[40:], 5), strict=True):
        near = sorted(((float(vector(row) @ vector(c)), y) for c, y in zip(counts[:40], labels, strict=True)), reverse=True)[:5]
        mass = [max(0.0, s) ** 4 for s, _ in near]
        assert abs(score - (sum(m * y for m, (_, y) in zip(mass, near, strict=True)) + 0.4) / (sum(mass) + 1)) < 1e-4


def test_posterior_labels_come_close_to_bayes_rule():
    draw = np.random.default_rng(4)
    toxic, rates = draw.random(6000) < 0.3, [(0.8, 0.02), (0.6, 0.05), (0.7, 0.01), (0.5, 0.03)]
    votes = np.stack([np.where(toxic, draw.random(6000) < a, draw.random(6000) < b) for a, b in rates], axis=1).astype(float)
    posterior, _, discount = weak_toxicity.label_model(np.column_stack((votes, votes[:, 3])), 0.3)
    # Bayes' rule with the true rates, for voters that abstain unless they fire.
    silent = ~votes.any(axis=1) * sum(log((1 - a) / (1 - b)) for a, b in rates)
    odds = log(0.3 / 0.7) + silent + votes @ [log(a / b) for a, b in rates]
    assert ((posterior >= 0.5) == toxic).mean() > ((odds >= 0) == toxic).mean() - 0.02
    assert discount[3] == discount[4] < discount[:3].min()  # voters that repeat each other count less
