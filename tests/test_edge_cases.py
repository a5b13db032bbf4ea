"""Hand-computed results on a small fixture that reaches every odd case:
a repeated nickname, region 0, an isolated user, ids without a profile,
a self-follow, a repeated one-way edge, mutual pairs and visits exactly on
and just after the inactivity cutoff."""

from __future__ import annotations

import pytest

from followlens.operators import graph as g
from followlens.plans import follows, graph, profiles, text, visits
from followlens.schemas import FOLLOW_EDGES, PAGE_VISITS, USER_PROFILES, nullable

PROFILES = [
    (1, "ann", "Field Engineer", 5, "Chess"),
    (2, "bob", "Analyst", 5, "Chess"),
    (3, "cyd", "Head of Sales", 5, "Rowing"),
    (4, "dee", "Analyst", 5, "Chess"),
    (5, "eli", "Analyst", 9, "Rowing"),
    (6, "fay", "Analyst", 0, "Chess"),
    (7, "gus", "Analyst", 0, "Rowing"),
    (8, "ann", "Analyst", 5, "Chess"),
    (9, "ivy", "Analyst", 5, "Rowing"),
]

# (follow_id, follower, followee, time, case)
FOLLOWS = [
    (1, 1, 2, 10, "mutual"),
    (2, 2, 1, 11, "mutual"),
    (3, 3, 1, 12, "repeated one-way"),
    (4, 3, 1, 13, "repeated one-way"),
    (5, 4, 4, 14, "self-loop"),
    (6, 5, 1, 15, "crosses regions"),
    (7, 6, 7, 16, "region zero"),
    (8, 5, 99, 17, "mutual with a missing profile"),
    (9, 99, 5, 18, "mutual with a missing profile"),
    (10, 9, 2, 19, "plain one-way"),
    (11, 2, 99, 20, "missing profile"),
    (12, 7, 99, 21, "missing profile"),
]

# (action_id, actor, page, case, time)
VISITS = [
    (1, 1, 2, "on the cutoff", 997840),
    (2, 2, 1, "just after the cutoff", 997841),
    (3, 2, 1, "repeat visit", 5),
    (4, 3, 1, "only early activity", 100),
    (5, 99, 2, "actor without a profile", 50),
    (6, 2, 99, "page without a profile", 7),
]


@pytest.fixture(scope="module")
def tables(spark):
    return (
        spark.createDataFrame(PROFILES, nullable(USER_PROFILES)),
        spark.createDataFrame(FOLLOWS, nullable(FOLLOW_EDGES)),
        spark.createDataFrame(VISITS, nullable(PAGE_VISITS)),
    )


def _by_id(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_hobby_frequency(tables):
    p, _, _ = tables
    assert _by_id(profiles.hobby_frequency(p), "hobby", "n_users") == {"Chess": 5, "Rowing": 4}


def test_top_pages_unvisited_compete_with_zero(tables):
    p, _, v = tables
    rows = visits.top_pages(v, p, k=5).orderBy("rank").collect()
    assert [r.page_id for r in rows] == [1, 2, 99, 3, 4]
    assert [r.n_visits for r in rows] == [3, 2, 1, 0, 0]
    assert rows[2].nickname == "UNKNOWN" and rows[2].job_title == "UNKNOWN"
    assert [r.rank for r in rows] == [1, 2, 3, 4, 5]


def test_top_pages_fewer_candidates_than_k(spark, tables):
    p, _, v = tables
    assert visits.top_pages(v, p, k=50).count() == 10


def test_users_with_hobby_and_labels(tables):
    p, _, _ = tables
    names = sorted(r.nickname for r in profiles.users_with_hobby(p, "Rowing").collect())
    assert names == ["cyd", "eli", "gus", "ivy"]
    labels = sorted(r.label for r in profiles.hobby_member_labels(p, "Rowing").collect())
    assert labels == ["cyd-Head", "eli-Analyst", "gus-Analyst", "ivy-Analyst"]


def test_labels_of_odd_spacing(spark):
    rows = [
        (1, "ann", "Field Engineer", 1, "X"),
        (2, "ann ", "Analyst", 1, "X"),
        (3, " ann", "Analyst", 1, "X"),
        (4, "a\tb", "c d", 1, "X"),
        (5, None, "Analyst", 1, "X"),
        (6, "solo", "", 1, "X"),
    ]
    df = spark.createDataFrame(rows, nullable(USER_PROFILES))
    got = _by_id(profiles.hobby_member_labels(df, "X"), "user_id", "label")
    assert got == {1: "ann-Field", 2: "ann-", 3: "-ann", 4: "a\tb-c", 5: None, 6: "solo-"}


def test_degrees(tables):
    p, e, _ = tables
    out = _by_id(follows.following_counts(e, p), "user_id", "n_following")
    assert [out[i] for i in range(1, 10)] == [1, 2, 2, 1, 2, 1, 1, 0, 1]
    inn = _by_id(follows.follower_counts(e, p), "user_id", "n_followers")
    assert [inn[i] for i in range(1, 10)] == [4, 2, 0, 1, 1, 0, 1, 0, 0]


def test_activity_summary(tables):
    _, _, v = tables
    got = {r.user_id: (r.n_actions, r.n_pages) for r in visits.activity_summary(v).collect()}
    assert got == {1: (1, 1), 2: (3, 2), 3: (1, 1), 99: (1, 1)}


def test_above_average_followers(tables):
    p, e, _ = tables
    got = {r.user_id: (r.n_followers, r.nickname) for r in follows.above_average_followers(e, p).collect()}
    assert got == {1: (4, "ann"), 99: (3, "UNKNOWN")}


def test_above_average_followers_all_users(tables):
    p, e, _ = tables
    # Mean over the nine profiles: (4 + 2 + 1 + 1 + 1) / 9 = 1.
    got = {r.user_id for r in follows.above_average_followers_all_users(e, p).collect()}
    assert got == {1, 2, 99}


def test_inactive_users(tables):
    p, _, v = tables
    assert {r.user_id for r in visits.inactive_users(v, p).collect()} == {1, 3}
    with_never = {r.user_id: r.never_active for r in visits.inactive_users_with_never_active(v, p).collect()}
    assert with_never == {1: False, 3: False, 4: True, 5: True, 6: True, 7: True, 8: True, 9: True}


def test_unreciprocated_and_single_edge(tables):
    p, e, _ = tables
    assert {r.user_id for r in follows.unreciprocated_followers(e, p).collect()} == {3, 4, 9}
    assert {r.user_id for r in follows.single_edge_followers(e, p).collect()} == {4, 9}


def test_reciprocity_by_region(tables):
    p, e, _ = tables
    rows = follows.reciprocity_by_region(e, p).collect()
    assert [(r.region_code, r.n_pairs, r.n_reciprocated) for r in rows] == [(5, 4, 2)]
    assert rows[0].reciprocity == pytest.approx(0.5)


def test_one_way_and_mutual(tables):
    _, e, _ = tables
    one_way = {(r.follower_id, r.followee_id) for r in graph.one_way_edges(e).collect()}
    assert one_way == {(3, 1), (4, 4), (5, 1), (6, 7), (9, 2), (2, 99), (7, 99)}
    mutual = {(r.lo, r.hi) for r in graph.mutual_follow_pairs(e).collect()}
    assert mutual == {(1, 2), (5, 99)}


def test_dangling(tables):
    p, e, v = tables
    got = {r.follow_id: r.missing for r in follows.dangling_follows(e, p).collect()}
    assert got == {8: "followee", 9: "follower", 11: "followee", 12: "followee"}
    got = {r.action_id: r.missing for r in visits.dangling_visits(v, p).collect()}
    assert got == {5: "actor", 6: "page"}


def test_pages_of_neighbours_are_bounded(spark):
    edges = spark.createDataFrame([(n, 1, other, 1, "") for n, other in enumerate([5, 9, 9, 12, 31, -3])], FOLLOW_EDGES)
    pages = g.adjacency_pages(edges, page_ids=10).where("direction = 'out'").orderBy("page").collect()
    assert [(p.page, [tuple(x) for x in p.neighbours]) for p in pages] == [(0, [(-3, 1), (5, 1), (9, 2)]), (1, [(12, 1)]), (3, [(31, 1)])]


def test_adjacency_lists(tables):
    _, e, _ = tables
    rows = {r.user_id: (r.following, r.followers) for r in graph.adjacency_lists(e).collect()}
    assert rows[1] == ([2], [2, 3, 3, 5])
    assert rows[4] == ([4], [4])
    assert 8 not in rows
    assert sum(len(a) + len(b) for a, b in rows.values()) == 2 * len(FOLLOWS)


def test_word_count_token_rules(spark):
    lines = spark.createDataFrame([("a b a",), ("a  B ",), ("",), ("   ",), (" c",)], "line string")
    got = _by_id(text.word_count(lines), "word", "n")
    assert got == {"a": 3, "b": 1, "B": 1, "c": 1, "": 3}


def test_word_count_keeps_other_whitespace(spark):
    # Made-up lines with a tab, a zero-width space and carriage returns.
    lines = spark.createDataFrame([("x\ty z\r",), ("x\u200by \r",), ("a\rb\r\r",)], "line string")
    got = _by_id(text.word_count(lines), "word", "n")
    assert got == {"x\ty": 1, "z": 1, "x\u200by": 1, "a\rb\r": 1}


def test_line_tokens_positions(spark):
    lines = spark.createDataFrame([("f", 0, " a  b ")], "file_name string, byte_offset bigint, line string")
    got = [(r.position, r.token) for r in text.line_tokens(lines).orderBy("position").collect()]
    assert got == [(0, ""), (1, "a"), (2, ""), (3, "b")]
