"""The results over a folder of tables against plain Python over the same rows."""

from __future__ import annotations

import hashlib

import pytest

from followlens.llm import queries

from . import test_importance_sample, test_license_scan, test_source_divergence


@pytest.fixture(scope="module")
def docs(spark, tiny_dir):
    return spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()


def test_benchmark_like_sample(spark, tiny_dir, docs):
    target = [r.text for r in spark.read.parquet(f"{tiny_dir}/benchmark.parquet").collect()]
    rows = queries.benchmark_like_sample(spark, tiny_dir).collect()
    expected = test_importance_sample.plain([(r.doc_id, r.text) for r in docs], target, 1, 10)
    assert sorted(str(tuple(r)) for r in rows) == expected


def test_divergence_of_sources(spark, tiny_dir, docs):
    rows = queries.divergence_of_sources(spark, tiny_dir).collect()
    assert sorted(map(tuple, rows)) == test_source_divergence.plain([(r.text, r.lang, r.source) for r in docs], 10)


def test_declared_licences(spark, tiny_dir, docs):
    found = {r.doc_id: r for r in queries.declared_licences(spark, tiny_dir).collect()}
    labels = dict(zip(queries.COMMON_NOTICES, ("mit", "apache", "gpl"), strict=True))
    for doc in docs:
        row, places = found.pop(doc.doc_id), {p: test_license_scan.places(doc.text, p) for p in labels}
        every = sorted(i for own in places.values() for i in own)
        assert (row.n_base, row.first_word, row.last_word) == (len(every), every[0] if every else None, every[-1] if every else None)
        assert row.base_labels == ",".join(sorted(labels[p] for p, own in places.items() if own))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert not found


def test_near_duplicates_and_token_digests_tell_texts_apart(spark, tiny_dir, docs):
    texts = {r.doc_id: r.text or "" for r in docs}
    tokens = {r.doc_id: r for r in queries.token_digests(spark, tiny_dir).collect()}
    assert all(tokens[i].decoded_sha256 == hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items())
    groups = {r.doc_id: r for r in queries.near_duplicates(spark, tiny_dir).collect()}
    assert groups.keys() == tokens.keys() == texts.keys()
    first = {}
    for i in sorted(texts):
        assert groups[i].component_id <= first.setdefault(texts[i], i) and len(groups[i].fingerprint) == 16
