"""A bounded sample of labelled texts, reduced to features on the executors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from ..session import materialize

MOST_BYTES = 256 << 20


def labelled_features(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    sample: int,
    features: Callable[[pa.Array], list[bytes]],
    most_bytes: int = MOST_BYTES,
) -> tuple[list[bytes], np.ndarray]:
    """The ``features`` and labels of at most ``sample`` labelled documents.

    The sample holds the ids with the smallest hashes, so it is the same for
    every layout of the tables.  Its ids are few and broadcast; one scan of
    ``docs`` finds their texts, and only features reach the driver.  Should very
    long texts make these larger than ``most_bytes``, the sample ends there: at
    least one example stays, and those left are still the smallest hashes.  Rows with
    a null id or label are no examples; of an id labelled more than once the
    mean label counts, and of an id with several texts the one with the
    smallest hash.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    chosen = (
        known.groupBy(F.col(id_col).alias("_id"))
        .agg(F.round(F.avg(label_col)).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(sample)
    )

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array(features(texts), pa.binary())

    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")
    rows = texts.select("_id", "_label", F.xxhash64("_text").alias("_hash"), arrow_udf(batch, "binary")("_text").alias("_features"))
    # One row an id, so repeated ids push out no others.
    rows = rows.groupBy("_id", "_label").agg(F.min_by("_features", "_hash").alias("_features"))
    rows, order = materialize(rows), [F.xxhash64("_id"), F.col("_id")]
    sizes = rows.select("_id", F.octet_length("_features").alias("size")).orderBy(*order).limit(sample).toPandas()["size"]
    fits = max(1, int((sizes.to_numpy(np.int64).cumsum() <= most_bytes).sum()))
    found = rows.orderBy(*order).limit(fits).orderBy("_id").toArrow()
    return found["_features"].to_pylist(), np.array(found["_label"].to_pylist(), np.float64)
