from __future__ import annotations

import re
from collections import Counter, defaultdict

from followlens.llm import source_divergence

from .rows import ODD_TEXTS, prose

KINDS = "text string, lang string, source string, part string, n bigint"


def plain(rows: list[tuple], min_docs: int) -> list[tuple]:
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    out = []
    for lang, docs in in_docs.items():
        kept = [t for t, n in docs.items() if n >= min_docs]
        groups = {s: c for (x, s), c in counts.items() if x == lang}
        everyone = sum(groups.values(), Counter())

        def share(own: Counter) -> dict:
            total = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 2) // (total + 2 * len(kept)) for t in kept}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        all_shares = {s: share(c) for s, c in groups.items()}
        q = share(everyone)
        for source, p in all_shares.items():
            pairs = [(sum(f(p[t], r[t]) for t in kept), s) for s, r in all_shares.items() if s != source]
            terms = [(f(p[t], q[t]), t) for t in kept if groups[source][t] and p[t] > q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                best = sorted(items, key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, source, part, item, v, i + 1) for i, (v, item) in enumerate(best) if part == "pair" or i < 10]
    return sorted(out)


def test_equals_brute_force_in_one_and_many_blocks(spark, monkeypatch):
    rows = [(t, [None, "en", "de"][n % 3], ["a", "b", None][n % 2]) for n, t in enumerate(ODD_TEXTS)]
    rows += [(prose(s, 60 + s) + f" only{'abcdefg'[s % 7]}x", "en" if s % 3 else "de", f"s{s % 7}") for s in range(90)]
    rows += [("", "en", "silent"), ("word", "xx", "one"), ("other", "xx", "two")] + [("same TEXT", "en", "s1")] * 12
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], KINDS)
    whole = sorted(map(tuple, source_divergence.source_divergence(docs).collect()))
    assert whole == plain(rows, 10)
    monkeypatch.setattr(source_divergence, "_POSTINGS", 40)
    monkeypatch.setattr(source_divergence, "_CELLS", 30)
    assert sorted(map(tuple, source_divergence.source_divergence(docs).collect())) == whole
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_of_large_counts():
    n, total = 7 * 10**14, 3 * 10**15
    found = source_divergence.shares(source_divergence.np.array([n]), source_divergence.np.array([total]), 5)
    assert found.tolist() == [1 + 10**9 * (n + 2) // (total + 10)]
