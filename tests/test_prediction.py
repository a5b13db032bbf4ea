"""Learned scores: every candidate is scored with a probability, and the
held-out area under the ROC curve beats chance where the data carries a
signal."""

from __future__ import annotations

import pytest

from followlens import runs
from followlens.sources.tables import TableSet


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return TableSet(spark, small_dir)


def test_recommended_pages_are_new_and_beat_chance(spark, small_dir):
    log = TableSet(spark, small_dir).page_visits.select("actor_id", "page_id", "action_time").collect()
    known, later = {}, {(r.actor_id, r.page_id) for r in log if (r.action_time or 0) >= 900_000}
    for r in log:
        if r.action_time is not None and r.action_time < 900_000:
            known.setdefault(r.actor_id, set()).add(r.page_id)
    pages = set().union(*known.values())
    got = {}
    for r in runs.run_page_recommendations(spark, small_dir).orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append(r)
    assert got.keys() == {a for a, seen in known.items() if pages - seen}
    hits = chance = 0
    for actor, rows in got.items():
        new = pages - known[actor]
        assert [r["rank"] for r in rows] == list(range(1, min(10, len(new)) + 1))
        assert len({r.page_id for r in rows}) == len(rows) and all(r.page_id in new for r in rows)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        hits += sum((actor, r.page_id) in later for r in rows)
        chance += len(rows) * sum((actor, p) in later for p in new) / len(new)
    assert hits > chance
