from __future__ import annotations

import re

import pytest

from followlens.llm import license_scan

from .rows import ODD_TEXTS, documents, prose


def places(text: str | None, phrase: str) -> list[int]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words, wanted = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text), phrase.split()
    return [i for i in range(len(words)) if words[i : i + len(wanted)] == wanted]


def test_notices_equal_brute_force(spark, monkeypatch):
    texts = [
        *ODD_TEXTS, "Released under the MIT License.", "mit\nlicense MIT--license mit licenses permit license", "the mit", "license mit license",
        "GNU Lesser General\n * Public License, and the (Apache) License", "élmit license mit licenseé mit license", "MIT License" * 3,
        prose(2, 300) + " All Rights Reserved. " + prose(3, 9000) + "mit license", "mit license", "mit license",
    ]
    phrases = [(p, label) for label, (_, _, own) in license_scan.LICENCES.items() for p in own]
    rows = license_scan.declared_licences(documents(spark, texts, [None, *range(1, len(texts))])).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id or 0]
        found = sorted((n.word, n.phrase, n.label) for n in row.notices)
        assert found == sorted((i, p, label) for p, label in phrases for i in places(text, p))
        assert row.n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()))
    assert license_scan.declared_licences(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("expression", "labels", "freedom"),
    [
        ("MIT", "mit", 1.0),
        ("MIT OR GPL-3.0-only", "gpl mit", 1.0),
        ("MIT AND GPL-3.0-only", "gpl mit", 0.25),
        ("GPL-2.0-only WITH Classpath-exception-2.0", "gpl", 0.5),
        ("AGPL-3.0 AND GPL-2.0 OR MIT", "agpl gpl mit", 1.0),  # "and" binds closer
        ("AGPL-3.0 AND (GPL-2.0 OR MIT) */ int x;", "agpl gpl mit", 0.1),
        ("(CC-BY-NC-4.0 OR (MPL-2.0 AND MIT)", "cc-by-nc mit mpl", 0.5),  # left open
        ("Apache-2.0 and the rest is prose", "apache", 1.0),
        ("MIT AND (", "mit", 1.0),
        ("MIT) OR ISC", "mit", 1.0),
        ("Something-1.0", None, 0.0),
        ("", None, 0.0),
    ],
)
def test_expressions(expression, labels, freedom):
    found = license_scan.evaluated(expression.encode(), 0, len(expression))
    assert found == (None if labels is None else (set(labels.split()), freedom))


def test_tags_and_strictest_declaration(spark):
    texts = ["é // SPDX-License-Identifier: MIT OR Apache-2.0\nGNU General Public License", "spdx-license-identifier:", "No licence",
             "Lesser General Public License", "x", "/* SPDX-License-Identifier: (LGPL-2.1) */", "all rights reserved; MIT license"]
    rows = {r.doc_id: r for r in license_scan.declared_licences(documents(spark, texts)).collect()}
    assert [(e.word, e.labels) for e in rows[0].expressions] == [(1, ["apache", "mit"])]
    assert rows[5].expressions[0].labels == ["lgpl"] and not rows[1].expressions
    assert [rows[i].freedom for i in range(7)] == [0.25, 0, 0, 0.5, 0, 0.5, 0]


def test_small_pieces_find_the_same(monkeypatch):
    text = ("x mit license " * 5 + "general public license").encode()
    cut = license_scan.np.frombuffer(text, license_scan.np.uint8)
    whole = license_scan.scan_slice(cut, license_scan.np.array([0, 30, len(text)]))
    monkeypatch.setattr(license_scan, "SLICE", 5)
    assert license_scan.scan_slice(cut, license_scan.np.array([0, 30, len(text)])) == whole
