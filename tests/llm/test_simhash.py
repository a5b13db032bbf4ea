from __future__ import annotations

import re

import numpy as np
import xxhash

from followlens.llm import simhash

from .rows import ODD_TEXTS, documents, prose


def plain_fingerprint(text: str | None) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(ids: list, prints: list[int]) -> list:
    group = list(range(len(prints)))

    def top(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3:
                group[top(i)] = top(j)
    least = {}
    for i, x in enumerate(ids):
        if x is not None:
            least[top(i)] = min(x, least.get(top(i), x))
    return [least.get(top(i)) for i in range(len(ids))]


def test_groups_equal_brute_force(spark):
    base = prose(7, 400)
    near = [base.replace(f"{w}1", w, k) for k, w in enumerate(["corn", "blue", "wind", "tall", "the"] * 6)]
    texts = [*ODD_TEXTS, *near, base, base, *[prose(s, 3 + s) for s in range(60)], "A b", "a B"]
    ids = [None, *range(500, 500 + len(texts) - 2), 501]
    rows = simhash.near_duplicate_groups(documents(spark, texts, ids)).collect()
    prints = [plain_fingerprint(t) for t in texts]
    expected = zip(ids, prints, plain_groups(ids, prints), strict=True)
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.fp % 2**64, r.component_id)) for r in rows)
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


def groups_of(spark, links: list) -> list:
    found = simhash.connected_components(spark.createDataFrame(links, "src bigint, dst bigint")).collect()
    return sorted(map(tuple, found))


def test_links_find_every_group_of_close_fingerprints(spark):
    draw = np.random.default_rng(1)
    chain = [int(draw.integers(0, 2**63))]
    for _ in range(300):  # each differs from the last in three bits
        chain.append(chain[-1] ^ sum(1 << int(b) for b in draw.choice(64, 3, replace=False)))
    others = [int(x) for x in draw.integers(0, 2**63, 300)]
    prints = list(dict.fromkeys(x - (x >> 63 << 64) for x in chain + others))
    # Many fingerprints with one upper half make a crowded entry.
    prints += [p for i in range(200) if (p := 5 << 40 | i * 37) not in prints]
    distinct = spark.createDataFrame([(x,) for x in prints], "fp bigint")
    links = simhash.fingerprint_links(distinct).collect()
    assert groups_of(spark, links) == groups_of(spark, simhash.fingerprint_links(distinct, most=20).collect())
    assert all(((a ^ b) % 2**64).bit_count() <= 3 for a, b in links)
    groups = simhash.connected_components(spark.createDataFrame(links, "src bigint, dst bigint")).collect()
    assert len({c for v, c in groups if v in {x - (x >> 63 << 64) for x in chain}}) == 1


def test_blocks_of_a_long_text_do_not_change_its_fingerprint(monkeypatch):
    text = prose(9, 500).encode()
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "_BLOCK", 7)
    assert simhash.fingerprint(text) == whole
    assert simhash.fingerprint(b"one two") == simhash.fingerprint(b" one  two ")
