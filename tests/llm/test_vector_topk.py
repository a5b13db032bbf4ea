from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from followlens.llm import vector_topk


def brute_force(rows: list, k: int) -> list[tuple]:
    good = [(n, i, [math.floor(1024 * float(np.float32(x))) for x in v]) for n, (i, v) in enumerate(rows)
            if i is not None and v is not None and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for n, i, v in good:
        if i % 10 == 0:
            near = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j) for m, j, w in good if m != n)[:k]
            out += [(i, r, j, -s) for r, (s, j) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 7])
def test_equal_to_brute_force(spark, block):
    draw = np.random.default_rng(2)
    rows = [(i, [float(x) for x in draw.normal(size=8)]) for i in range(300)]
    rows += [(i, [0.5] * 8) for i in range(300, 700)]  # copies of one vector
    rows += [(700, None), (701, [None] * 8), (710, [float("nan")] * 8), (720, [float("inf")] * 8), (730, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<float>, exact string").repartition(3)
    got = vector_topk.nearest(table, F.col("vec_id") % 10 == 0, k=5, query_block=block).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 5)


def test_many_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in draw.normal(size=8)]) for i in range(1000)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").coalesce(1)
    got = vector_topk.nearest(table, F.col("vec_id") % 10 == 0, k=100).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 100)


def test_few_and_no_vectors(spark):
    kinds = "vec_id bigint, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0, 0.0]), (0, [0.5, 0.0]), (1, [1.0, 1.0])], kinds)
    got = vector_topk.nearest(few, F.col("vec_id") == 0).select("query_id", "rank", "vec_id").collect()
    assert sorted(map(tuple, got)) == [(0, 1, 0), (0, 1, 1), (0, 2, 0), (0, 2, 1)]
    assert vector_topk.nearest(few.limit(0), F.col("vec_id") == 0).count() == 0
