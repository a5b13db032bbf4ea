from __future__ import annotations

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F

from .rows import documents, prose


def test_each_stage_decides_and_clean_texts_stay(spark, tmp_path):
    clean = [prose(s, 150) for s in range(60)]
    passage = prose(900, 40)
    # Shouting, copies, a benchmark passage and a made-up credential.
    junk = [" ".join(f"{w.upper()}!!" for w in prose(s, 60).split()) for s in range(30)]
    secret = prose(800, 100) + " password=only-this-has-it77 end"
    texts = [*clean, *junk, clean[0], clean[1], passage, secret]
    folder = str(tmp_path)
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(90)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, columns = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")  # rows keep their ids in stored tables only
        docs = spark.read.parquet(f"{folder}/{name}")
        columns = columns or docs.columns
        assert docs.columns == columns
    kept = {r.doc_id: r for r in docs.collect()}
    assert len(kept) == 61 and not set(range(60, 90)) & set(kept) and 92 not in kept
    assert "[secret] end" in kept[93].text and kept[93].n_chars == len(kept[93].text)
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.count() == 61
    row = tokens.where(F.col("doc_id") == 93).first()
    assert len(np.frombuffer(row.token_ids, "<u4")) == row.n_tokens > 100
