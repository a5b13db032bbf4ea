from __future__ import annotations

import re

from followlens.llm import winnowing

from .rows import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts: list, items: list) -> list[tuple]:
    out = []
    for text in texts:
        own, hit, named = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            size = min(13, len(w))
            windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    named.add(str(item))
        out.append((len(own), len(hit), sorted(named)))
    return out


def test_hits_equal_brute_force(spark):
    a, b = prose(11, 60), prose(12, 13)
    w = prose(13, 40).split()
    items = [(1, a), (2, b), (10, "blue 42 sky"), (11, "solo"), (3, None), (4, ""), (5, " ".join(w)), (6, "one two three four five six SEVEN"), (2, b)]
    texts = [
        *ODD_TEXTS, a, a.upper(), prose(14, 30) + a[:200] + prose(15, 30), b + b, "x " + b, b[: len(b) // 2],
        " ".join(w[:12]), " ".join(w[3:16]), " ".join(w[:20] + ["gap"] + w[20:]), "blue 42, sky blue 42 sky", "Solo", "solos",
        "zero one two three four five six seven eight", "one two three four five six", a,
    ]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    rows = winnowing.benchmark_overlap(documents(spark, texts), table).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == dict(enumerate(brute_force(texts, items)))
    none = winnowing.benchmark_overlap(documents(spark, texts), table.limit(0)).collect()
    assert len(none) == len(texts) and not any(r.n_hit for r in none)
    assert winnowing.benchmark_overlap(documents(spark, []), table).count() == 0
