from __future__ import annotations

import pyarrow as pa

from followlens.llm.labelled_sample import labelled_features


def as_bytes(texts: pa.Array) -> list[bytes]:
    return [(t or "").encode() for t in texts.to_pylist()]


def test_repeated_ids_push_out_no_examples(spark):
    rows = [(0, f"copy {i % 7}") for i in range(50)] + [(i, f"text {i}") for i in range(1, 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    labels = spark.createDataFrame([(i, i % 2) for i in range(4)], "doc_id bigint, quality int")
    features, y = labelled_features(docs, labels, "doc_id", "text", "quality", 4, as_bytes)
    assert features[0].startswith(b"copy") and features[1:] == [b"text 1", b"text 2", b"text 3"]
    assert y.tolist() == [0, 1, 0, 1]


def test_long_texts_end_the_sample_early(spark):
    docs = spark.createDataFrame([(i, "x" * 100) for i in range(40)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id bigint, quality int")
    for most, n in ((1050, 10), (10, 1), (10**6, 30)):
        features, y = labelled_features(docs, labels, "doc_id", "text", "quality", 30, as_bytes, most)
        assert len(features) == len(y) == n
