"""A uniform shuffle of a table that is larger than memory, in two passes.

The first pass scatters the records over buckets by a seeded hash of their
place in the table; the number of buckets follows from the table's size, so
that each fits in a task's memory.  Hashing places, not values, keeps buckets
even when a third of all records are the same.  The second pass puts each
bucket into the order of its records' places, shuffles it by Fisher-Yates with
the seed and the bucket's number, and writes it.  The buckets one after
another are the shuffled table.  The same stored table, seed and bucket size
give the same order again, also when a task is repeated elsewhere.

Shards are equal cuts of that order, so their counts differ by one at most.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_bytes import ready_workers, with_row_ids

BUCKET_BYTES = 48 << 20


def shuffle_to(
    docs: DataFrame, folder: str, text_col: str = "text", seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Write ``docs`` in shuffled order as Parquet to the new ``folder`` and
    return the written table: the ``record`` with all its columns, its
    ``bucket`` and its ``place`` in the bucket.

    ``text_col`` is the column that most of a record's bytes are in.  Nulls,
    repeated records and empty tables are shuffled like any other.
    """
    spark = docs.sparkSession
    ready_workers(spark)
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 64)).first()[0] or 0
    buckets = max(1, math.ceil(size / bucket_bytes))
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record")
    bucket = F.pmod(F.xxhash64("_row", F.lit(seed)), F.lit(buckets)).cast("int").alias("bucket")
    scattered = with_row_ids(docs.select(record)).select("record", "_row", bucket)

    def shuffle_bucket(batches):
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            order = np.argsort(table["_row"].to_numpy(), kind="stable")
            np.random.default_rng([seed, table["bucket"][0].as_py()]).shuffle(order)
            for start in range(0, len(order), 1000):
                part = table.take(pa.array(order[start : start + 1000])).drop_columns(["_row"])
                part = part.append_column("place", pa.array(np.arange(start, start + part.num_rows), pa.int64()))
                yield from part.combine_chunks().to_batches()

    schema = scattered.drop("_row").withColumn("place", F.lit(0).cast("bigint")).schema
    scattered.repartitionById(buckets, "bucket").mapInArrow(shuffle_bucket, schema).write.parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def equal_shards(shuffled: DataFrame, shards: int) -> DataFrame:
    """Each ``record`` of a shuffled table with its ``shard`` (0 up to
    ``shards`` - 1) and its ``slot`` there, without gaps from 0, both from its
    place in the whole order.  The driver sees one count a bucket."""
    counts = sorted(map(tuple, shuffled.groupBy("bucket").count().collect()))
    starts = np.cumsum([0] + [n for _, n in counts]).tolist()
    total = starts.pop()
    firsts = [(b, s) for (b, _), s in zip(counts, starts, strict=True)]
    firsts = shuffled.sparkSession.createDataFrame(firsts, "bucket int, start bigint")
    placed = shuffled.join(F.broadcast(firsts), "bucket").select("record", (F.col("start") + F.col("place")).alias("at"))
    placed = placed.withColumn("shard", F.expr(f"cast(at * {shards} div {max(total, 1)} as int)"))
    first_of_shard = F.expr(f"(cast(shard as bigint) * {total} + {shards - 1}) div {shards}")
    return placed.select("record", "shard", (F.col("at") - first_of_shard).alias("slot"))
