"""Accounts for a campaign against a plain greedy choice, predicted regions by
their quality and by hand, and the erasure of users by hand."""

from __future__ import annotations

from collections import Counter, defaultdict

from followlens import jobs, runs
from followlens.plans import follows
from followlens.schemas import FOLLOW_EDGES, TABLE_SCHEMAS, UNFOLLOW_EVENTS, USER_PROFILES


def test_accounts_equal_a_plain_greedy_choice(spark, small_dir):
    audience = defaultdict(set)
    for r in runs.run_current_follows(spark, small_dir).collect():
        audience[r.followee_id].add(r.follower_id)
    expected, reached = [], set()
    for rank in range(1, 11):
        best = min(audience, key=lambda u: (-len(audience[u] - reached), u))
        if not (new := audience[best] - reached):
            break
        reached |= new
        expected.append((rank, best, len(audience[best]), len(new), len(reached)))
    assert sorted(map(tuple, runs.run_campaign_accounts(spark, small_dir).collect())) == expected


def test_picking_ends_when_nobody_is_left(spark):
    edges = spark.createDataFrame([(1, 1, 7, 1, ""), (2, 2, 7, 1, ""), (3, 2, 8, 1, ""), (4, 3, 8, None, ""), (5, 7, 7, 1, "")], FOLLOW_EDGES)
    ended = spark.createDataFrame([(1, 1, 7, 5)], UNFOLLOW_EVENTS)
    assert sorted(map(tuple, follows.campaign_accounts(edges, ended).collect())) == [(1, 7, 2, 2, 2), (2, 8, 2, 1, 3)]
    assert follows.campaign_accounts(edges.limit(0), ended).count() == 0


def test_regions_are_predicted_from_others(spark, small_dir):
    rows = runs.run_region_prediction(spark, small_dir).collect()
    known = [r for r in rows if r.region_code]
    most = Counter(r.region_code for r in known).most_common(1)[0][1]
    right = sum(r.region_code == r.predicted_region for r in known)
    assert len(known) - right < (len(known) - most) / 2
    assert all(r.predicted_region for r in rows)


def test_a_region_does_not_predict_itself(spark):
    edges = spark.createDataFrame([(1, 1, 2, 1, ""), (2, 1, 3, 1, ""), (3, 4, 4, 1, "")], FOLLOW_EDGES)
    people = lambda own: spark.createDataFrame([(i, "", "", r, "") for i, r in ((1, own), (2, 6), (3, 6), (4, None), (5, 9), (6, 9), (7, 9), (8, 9))], USER_PROFILES)
    for own in (6, 9, 0, None):
        found = {r.user_id: r.predicted_region for r in follows.region_prediction(people(own), edges).collect()}
        assert found[1] == 6 and found[4] == 9 and len(found) == 8
    nobody = people(0).selectExpr("user_id", "nickname", "job_title", "0 as region_code", "hobby")
    assert {r.predicted_region for r in follows.region_prediction(nobody, edges).collect()} == {None}


def test_erasing_users_by_hand(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    rows = {
        "user_profiles": [(5, "ann", "a", 1, "x"), (55, "bo", "b", 1, "y")],
        "follow_edges": [(5, 1, 2, 1, "5"), (6, 5, 2, 1, ""), (7, 2, 5, None, "")],
        "unfollow_events": [(1, 5, 5, 1)],
        "page_visits": [(1, 1, 2, "t", 5), (2, 2, 5, "t", 1), (2, 2, 5, "t", 1)],
        "user_posts": [(5, 1, 5, "5"), (1, 5, 5, None)],
        "profile_lines": [("f", 0, "x5y"), ("f", 4, "55,5.1"), ("f", 9, "005"), ("f", 14, "55 15 50"), ("f", 20, "")],
        "follow_lines": [("f", 0, "5")],
        "visit_lines": [],
    }
    for name, table in rows.items():
        spark.createDataFrame(table, TABLE_SCHEMAS[name]).write.parquet(f"{source}/{name}.parquet")
    found = {r.table_name: (r.n_erased, r.n_kept) for r in jobs.erase_users(spark, source, [5, 9], out).collect()}
    assert found == {
        "user_profiles": (1, 1), "follow_edges": (2, 1), "unfollow_events": (1, 0), "page_visits": (2, 1),
        "user_posts": (1, 1), "profile_lines": (3, 2), "follow_lines": (1, 0), "visit_lines": (0, 0),
    }
    assert [r.line for r in spark.read.parquet(f"{out}/profile_lines.parquet").orderBy("byte_offset").collect()] == ["55 15 50", ""]
    again = jobs.erase_users(spark, out, [5, 9], str(tmp_path / "again")).collect()
    assert sum(r.n_erased for r in again) == 0
