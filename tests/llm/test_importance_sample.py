from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from followlens.llm import importance_sample

from .rows import ODD_TEXTS, documents, prose


def features(text: str | None, longest: int) -> list[int]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [crc32(r.encode()) % 10000 for r in runs]


def plain(rows: list[tuple], target: list, longest: int, percent: int) -> list[tuple]:
    own, aim = (Counter(x for t in texts for x in features(t, longest)) for texts in ([t for _, t in rows], target))
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * (own.total() + 10000) / ((own[b] + 1) * (aim.total() + 10000))))
    found = []
    for i, text in rows:
        mine = features(text, longest)
        weight = sum(map(gain, mine)) // len(mine) if mine else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        found.append([i, len(mine), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(features(text, 1))])
    able = sorted((r for r in found if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = {id(r): n + 1 for n, r in enumerate(able[: len(able) * percent // 100])}
    return sorted((str((*r[:4], drawn.get(id(r)))) for r in found))


def test_ranks_equal_brute_force(spark):
    texts = [*ODD_TEXTS, *[prose(s, 5 + s) for s in range(80)], prose(3, 50), prose(3, 50)]
    ids = [None, *range(40, 40 + len(texts) - 3), 60, 60]
    target = [prose(s, 30) for s in range(5)] + [None]
    docs, aim = documents(spark, texts, ids), documents(spark, target)
    for longest in (1, 3):
        rows = importance_sample.importance_sample(docs, aim, 30, longest=longest).collect()
        assert sorted(str(tuple(r)) for r in rows) == plain(list(zip(ids, texts, strict=True)), target, longest, 30)


def test_exact_ranks_over_many_segments(spark):
    rows = spark.range(5000).selectExpr("id % 7 as a", "id as b").repartition(6)
    ranked = importance_sample.exact_ranks(rows, ["a", "b"], samples=50, segment_rows=300).collect()
    assert [r["rank"] for r in sorted(ranked)] == list(range(1, 5001))


def test_blocks_do_not_change_features():
    text = prose(5, 400).encode()
    whole = [x for part in importance_sample.feature_buckets(text, 3) for x in part]
    table = importance_sample._PLAIN
    words = [w for block in importance_sample.lists_of_words(text, table, 9) for w in block]
    assert words == text.translate(table).split() and len(whole) == 3 * len(words) - 3


def test_empty_tables(spark):
    none = documents(spark, [])
    assert importance_sample.importance_sample(none, none, 10).count() == 0
    assert importance_sample.importance_sample(documents(spark, ["a b", None]), none, 10).count() == 2
