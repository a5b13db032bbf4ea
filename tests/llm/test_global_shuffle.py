from __future__ import annotations

from collections import Counter

from followlens.llm import global_shuffle

from .rows import ODD_TEXTS, documents, prose, stored


def test_every_record_once_in_equal_shards(spark, tmp_path):
    texts = [*ODD_TEXTS, *["same text"] * 700, *[prose(s, 5) for s in range(500)]]
    docs = stored(documents(spark, texts, [None, None, *range(len(texts) - 2)]).repartition(5), tmp_path / "docs")
    runs = []
    for name in ("a", "b"):
        shuffled = global_shuffle.shuffle_to(docs, str(tmp_path / name), seed=3, bucket_bytes=100_000)
        assert shuffled.select("bucket").distinct().count() > 3
        runs.append([(r.shard, r.slot, tuple(r.record)) for r in global_shuffle.equal_shards(shuffled, 16).collect()])
    assert sorted(runs[0], key=str) == sorted(runs[1], key=str)
    assert Counter(r[2] for r in runs[0]) == Counter(map(tuple, docs.collect()))
    sizes = Counter(r[0] for r in runs[0])
    assert set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r[1] for r in runs[0] if r[0] == shard) == list(range(n))
    order = [r[2][5] for r in sorted(runs[0])]  # far from the order they came in
    assert sum(abs(a - b) < 10 for a, b in zip(order, order[1:], strict=False)) < 0.1 * len(order)


def test_few_and_no_records(spark, tmp_path):
    few = global_shuffle.shuffle_to(documents(spark, ["a", "b", None]), str(tmp_path / "few"))
    assert sorted((r.shard, r.slot) for r in global_shuffle.equal_shards(few, 16).collect()) == [(0, 0), (5, 0), (10, 0)]
    none = global_shuffle.shuffle_to(documents(spark, []), str(tmp_path / "none"))
    assert global_shuffle.equal_shards(none, 16).count() == 0
