from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from followlens.llm import repeated_text

from .rows import ODD_TEXTS, documents, prose


def brute_force(texts: list) -> list[tuple]:
    data, n = [(t or "").encode() for t in texts], repeated_text.LENGTH
    seen = Counter(d[i : i + n] for d in data for i in range(len(d) - n + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - n + 1):
            if seen[d[i : i + n]] > 1:
                gone[i : i + n] = b"\1" * n
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize("hot", [repeated_text.HOT, 1, 20])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr(repeated_text, "HOT", hot)
    a, b, c = prose(1, 200), prose(2, 90), prose(3, 60)
    texts = [
        *ODD_TEXTS[:-1], prose(9, 3000), a, a, a[:700] + "X" + a[701:], b, "x" + b[:199], b[5:205], b[300:499], b[300:500], c + b[100:420] + c,
        a[50:260] + b[10:215] + a[40:255], a[55:270] + b[:212] + "!", "ab" * 400, "ab" * 99, "z" * 200, "z" * 201,
        *[prose(100 + i, 20) + b[40:260] + prose(200 + i, 20) for i in range(30)],
        *[a[i : i + 195 + i % 9] + prose(300 + i, 5) for i in range(0, 600, 7)],
    ]
    rows = repeated_text.remove_repeated(documents(spark, texts)).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows}
    expected = dict(enumerate(brute_force(texts)))
    assert {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in expected.items()}
    assert got == expected


def test_texts_keep_their_bytes_when_hashes_collide(spark, monkeypatch):
    real = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.pmod(real(*columns), F.lit(2)))
    # All texts repeat some bytes, and each also holds others that no text repeats.
    texts = [prose(s // 2, 60) + prose(50 + s, 60) + "ab" * (99 + s % 3) for s in range(12)]
    rows = repeated_text.remove_repeated(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == brute_force(texts)


def test_long_texts_are_cut_into_blocks(spark):
    long = prose(5, 400_000)
    texts = [long, "x" + long[1_500_000:1_501_000] + "y"]
    rows = repeated_text.remove_repeated(documents(spark, texts)).orderBy("doc_id").collect()
    size = len(long[1_500_000:1_501_000].encode())
    assert len(long.encode()) > 2 * repeated_text.SLICE
    assert [(r.n_removed, r.n_spans) for r in rows] == [(size, 1), (size, 1)]


def test_no_documents(spark):
    assert repeated_text.remove_repeated(documents(spark, [])).count() == 0
