"""Exact nearest vectors by inner product, with a vector-approximation file.

The file holds each vector twice: as one byte a component, the number of the
cell that the component lies in, and exactly.  For a query the cells alone
give an upper bound of every score, by one matrix product.  Exact vectors are
then read in the order of their bounds, best first, until the k-th best exact
score is above the next bound.  So results are exact, and few exact vectors
are touched.

Queries are taken in blocks of a fixed size that are broadcast, and each block
scans the file once with all executors.  A task passes on its k best per query
only, so merging is small.  Of equal vectors in a batch only the k + 1 with the
smallest ids can be in a result, so copies cost nothing.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, new_work_dir
from .text_bytes import ready_workers, with_row_ids

QUERY_BLOCK = 4096
_STEP = 64


def approximation_file(
    vectors: DataFrame, folder: str, is_query: Column, id_col: str, vector_col: str, scale: int
) -> tuple[DataFrame, int, int]:
    """Write the file for the integers floor(``scale`` * component) of
    ``vectors`` to the new ``folder``; returns it with the smallest component
    and the width of a cell.

    Vectors that are null, hold a null or a value that isn't finite, or have
    another length than most, take no part.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform("vector", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asked"))
    good = with_row_ids(rows).where(F.col("vector").isNotNull() & F.forall("vector", finite))
    good = good.select("_row", "id", "asked", whole.alias("exact"))
    low, high, length = good.agg(F.min(F.array_min("exact")), F.max(F.array_max("exact")), F.mode(F.size("exact"), True)).first()
    low, length = low or 0, length or 0
    width = max(1, math.ceil(((high or 0) - low + 1) / 256))

    names = ["_row", "id", "asked", "cells", "exact"]

    def cells(batches):
        for batch in batches:
            flat = batch.column("exact").flatten().to_numpy().reshape(batch.num_rows, length)
            cell = ((flat - low) // width).astype(np.uint8)
            columns = [pa.array([r.tobytes() for r in x], pa.binary()) for x in (cell, flat.astype("<i8"))]
            yield pa.record_batch([batch.column("_row"), batch.column("id"), batch.column("asked"), *columns], names=names)

    kind = f"_row bigint, id {good.schema['id'].dataType.simpleString()}, asked boolean, cells binary, exact binary"
    good.where(F.size("exact") == length).mapInArrow(cells, kind).write.parquet(folder)
    return vectors.sparkSession.read.schema(kind).parquet(folder), low, width


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


class _Best:
    """The k best (score, id) of one query so far, ties to the smaller id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> float:
        return self.scores[-1] if len(self.scores) == self.k else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


def _useful(ids: np.ndarray, exact: np.ndarray, k: int) -> np.ndarray:
    """The rows of a batch but for copies of a vector beyond its k + 1 smallest ids."""
    _, same = np.unique(exact.view(f"V{exact.shape[1] * 8}").ravel(), return_inverse=True)
    order = np.lexsort((ids, same))
    first = np.searchsorted(same[order], same[order])
    return np.sort(order[np.arange(len(order)) - first <= k])


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 1024,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """For each row of ``vectors`` for which ``is_query`` (a condition on
    ``id_col``) holds, the ``k`` rows with the highest inner product of the
    integers floor(``scale`` * component): ``query_id``, ``rank`` from 1,
    ``id_col`` and ``score``.

    A row is no neighbour of its own, but rows that repeat it are.  Ties go to
    the smaller id.  With fewer than ``k`` other rows all are returned.  Rows
    with a null id take no part.
    """
    spark = vectors.sparkSession
    ready_workers(spark)
    known = vectors.where(F.col(id_col).isNotNull())
    stored, low, width = approximation_file(known, new_work_dir(spark, "vectors"), is_query, id_col, vector_col, scale)
    queries = stored.where("asked")
    blocks = max(1, math.ceil(queries.count() / query_block))
    found = []
    for block in range(blocks):
        mine = queries.where(F.pmod(F.xxhash64("_row"), F.lit(blocks)) == block).select("_row", "id", "exact").toArrow()
        shared = spark.sparkContext.broadcast([mine[c].to_pylist() for c in ("_row", "id", "exact")])

        def search(batches, shared=shared):
            own_rows, own_ids, exact = shared.value
            if not own_rows:
                return
            asked = np.frombuffer(b"".join(exact), "<i8").reshape(len(own_rows), -1)
            # A component lies between low + width * cell and that plus width - 1.
            slack = low * asked.sum(axis=1) + (width - 1) * np.clip(asked, 0, None).sum(axis=1)
            best = [_Best(k) for _ in own_rows]
            first = max(_STEP, k)  # k scores at least, or their least is no bound
            for batch in batches:
                rows, ids = (batch.column(c).to_numpy() for c in ("_row", "id"))
                values = _matrix(batch.column("exact"), "<i8")
                used = _useful(ids, values, k)
                rows, ids, values, cells = rows[used], ids[used], values[used], _matrix(batch.column("cells"), np.uint8)[used]
                for start in range(0, len(asked), 256):
                    part = asked[start : start + 256]
                    bounds = width * (part.astype(np.float64) @ cells.T.astype(np.float64)) + slack[start : start + 256, None]
                    for i, bound in enumerate(bounds, start):
                        near = np.flatnonzero((bound >= best[i].least()) & (rows != own_rows[i]))
                        if len(near) > 4 * first:  # the first few decide most
                            top = near[np.argpartition(-bound[near], first)[:first]]
                            sure = np.partition(values[top] @ asked[i], -k)[-k]
                            near = near[bound[near] >= sure]
                        near = near[np.argsort(-bound[near], kind="stable")]
                        for at in range(0, len(near), _STEP):
                            if bound[near[at]] < best[i].least():
                                break
                            read = near[at : at + _STEP]
                            best[i].add(values[read] @ asked[i], ids[read])
            sizes = [len(b.ids) for b in best]
            asker = [pa.array(np.repeat(np.array(x, np.int64), sizes)) for x in (own_rows, own_ids)]
            result = [pa.array(np.concatenate([getattr(b, x) for b in best])) for x in ("ids", "scores")]
            yield pa.record_batch([*asker, *result], names=["query_row", "query_id", "id", "score"])

        near = stored.mapInArrow(search, "query_row bigint, query_id bigint, id bigint, score bigint")
        order = Window.partitionBy("query_row").orderBy(F.desc("score"), "id")
        top = near.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= k)
        top = top.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").cast("bigint").alias(id_col), "score")
        found.append(materialize(top) if blocks > 1 else top)
    return reduce(DataFrame.unionByName, found)
