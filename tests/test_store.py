"""Stores that take nightly drops: results by hand, repeated and failed loads,
and which files a load reads and writes."""

from __future__ import annotations

import os
import re

import pytest

from followlens.plans import visits
from followlens.schemas import FOLLOW_EDGES, PAGE_VISITS, RAW_LINES, USER_PROFILES
from followlens.store import Store


def lines(spark, *texts: str):
    return spark.createDataFrame([("f.txt", n * 100, text) for n, text in enumerate(texts)], RAW_LINES)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Three users in two parts of ten ids; 1 and 2 follow 11, 1 visited page 11 twice."""
    store = Store(spark, str(tmp_path / "store"), part_ids=10)
    store.start(
        spark.createDataFrame([(1, "ann", "a", 1, "x"), (2, None, "b", 2, "y"), (11, "cy", "c", 3, "z")], USER_PROFILES),
        spark.createDataFrame([(1, 1, 11, 5, "d"), (25, 2, 11, None, None)], FOLLOW_EDGES),
        spark.createDataFrame([(1, 1, 11, "t", 7), (2, 1, 11, "t", 9), (2, 1, 11, "t", 9)], PAGE_VISITS),
    )
    return store


def files(folder: str) -> dict[str, float]:
    found = [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names]
    return {f: os.path.getmtime(f) for f in found if f.endswith(".parquet")}


NIGHT = (
    ("1,ann,new job,1,x", "2,bo,b,2,y", "30,di,d,4,w", "x,bad,line,1,z", "30,dee,d,4,w"),
    ("1,1,11,5,d", "26,11,1,6,e", "27,77,11,6,e", "26,1,1,1,again"),
    ("2,1,11,t,9", "3,1,11,t,8", "4,1,2,t,"),
)


def test_changes_by_hand(spark, store):
    changed = store.load_drops(*[lines(spark, *drop) for drop in NIGHT])
    assert changed.columns == ["user_id", "is_new", "nickname", "n_following", "n_followers", "n_actions", "n_pages", "n_visits_received", "last_time"]
    # 1: followed by 11, third distinct visit; 2: renamed, the visit without a time is a bad line; 30: new; 77 has no profile.
    assert sorted(map(tuple, changed.collect())) == [
        (1, False, "ann", 1, 1, 4, 1, 0, 9),
        (2, False, "bo", 1, 0, 0, 0, 0, None),
        (11, False, "cy", 1, 3, 0, 0, 4, None),
        (30, True, "dee", 0, 0, 0, 0, 0, None),
    ]
    assert {r.job_title for r in store.user_profiles.where("user_id = 1").collect()} == {"new job"}
    rejected = spark.read.parquet(f"{store.folder}/quarantine").select("drop", "line", "reason").collect()
    assert {(r["drop"], r.line) for r in rejected} == {("profiles", "x,bad,line,1,z"), ("visits", "4,1,2,t,")}


def test_a_load_only_adds_files_and_equals_the_full_run(spark, store):
    old = files(store.folder)
    store.load_drops(*[lines(spark, *drop) for drop in NIGHT])
    store.load_drops(lines(spark, "11,cy2,c,3,z"), lines(spark, "41,1,2,3,f"), lines(spark, "9,1,2,t,12", "10,30,30,t,1"))
    new = files(store.folder)
    assert old.items() <= new.items()
    full = visits.user_overview(store.user_profiles, store.follow_edges, store.page_visits)
    assert sorted(map(tuple, store.user_overview().collect())) == sorted(map(tuple, full.collect()))
    added = [f for f in new if "/follow_edges/load=000002" in f]
    assert added and all("/part=4/" in f for f in added)


def test_the_same_drops_again_and_empty_drops_change_nothing(spark, store):
    drops = [lines(spark, *drop) for drop in NIGHT]
    store.load_drops(*drops)
    before = sorted(map(tuple, store.user_overview().collect()))
    assert store.load_drops(*drops).isEmpty()
    assert store.load_drops(*[lines(spark) for _ in range(3)]).isEmpty()
    assert sorted(map(tuple, store.user_overview().collect())) == before
    assert store.follow_edges.count() == 4 and store.page_visits.count() == 4


def test_a_load_that_failed_does_not_count(spark, store, monkeypatch):
    drops, add = [lines(spark, *drop) for drop in NIGHT], Store._add
    monkeypatch.setattr(Store, "_add", lambda self, load, tables: add(self, load, tables | {"no_table": None}))
    with pytest.raises((KeyError, AttributeError)):
        store.load_drops(*drops)
    monkeypatch.undo()
    assert store.follow_edges.count() == 2
    assert store.load_drops(*drops).count() == 4


def test_only_parts_of_the_ids_are_read(spark, store):
    ids = spark.createDataFrame([(1,), (3,)], "follow_id bigint")
    near = store._near("follow_edges", store.loads(), ids)
    assert re.search(r"PartitionFilters: \[[^]]*part#\d+L? = 0", near._jdf.queryExecution().executedPlan().toString())
    assert [r.follow_id for r in near.collect()] == [1]


def test_a_filled_store_is_not_filled_again(store):
    with pytest.raises(ValueError):
        store.start(store.user_profiles, store.follow_edges, store.page_visits)
