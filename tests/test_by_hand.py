"""Analyses of a small follow graph with its visits and posts, worked out by hand."""

from __future__ import annotations

from math import log

import pytest

from followlens.plans import follows, graph, text, visits
from followlens.schemas import FOLLOW_EDGES, PAGE_VISITS, UNFOLLOW_EVENTS, USER_POSTS, USER_PROFILES

REGIONS = {1: 5, 2: 5, 3: 6, 4: 0, 5: None, 6: 6}
# Follower, followee and hour; 9 has no profile.
FOLLOWS = [(1, 2, 10), (1, 2, 30), (2, 1, 12), (1, 3, 24), (3, 1, None), (2, 3, 50), (6, 1, 49), (4, 1, 5), (9, 2, 7), (1, 1, 3)]
UNFOLLOWS = [(1, 2, 10), (3, 1, None), (2, 3, 60), (2, 3, 40), (8, 1, 25)]
# Actor, page and hour; the third row is a copy of the second.
VISITS = [(2, 1, 5), (2, 1, 2000), (2, 1, 2000), (1, 2, 31), (6, 1, None), (9, 3, 4400), (1, 1, 1), (3, 1, 100), (3, 2, 2200)]
POSTS = [(1, "a b a"), (3, "b  c\r"), (4, "x"), (2, None), (6, " ")]


@pytest.fixture(scope="module")
def t(spark):
    rows = {
        "people": ([(u, f"u{u}", "", r, "") for u, r in REGIONS.items()], USER_PROFILES),
        "edges": ([(n, *f, "") for n, f in enumerate(FOLLOWS)], FOLLOW_EDGES),
        "unfollows": ([(n, *u) for n, u in enumerate(UNFOLLOWS)], UNFOLLOW_EVENTS),
        "visits": ([(n - (n == 2), a, p, "t", h) for n, (a, p, h) in enumerate(VISITS)], PAGE_VISITS),
        "posts": ([(n, a, 1, b) for n, (a, b) in enumerate(POSTS)], USER_POSTS),
    }
    return {name: spark.createDataFrame(*table) for name, table in rows.items()}


CASES = {
    "current_follows": (
        lambda t: follows.current_follows(t["edges"], t["unfollows"]),
        {(1, 2, 30), (2, 1, 12), (1, 3, 24), (6, 1, 49), (4, 1, 5), (9, 2, 7), (1, 1, 3)},
    ),
    "follower_churn": (
        lambda t: follows.follower_churn(t["edges"], t["unfollows"]),
        {(2, 0, 2, 1), (2, 1, 1, 0), (1, 0, 3, 0), (1, 2, 1, 0), (1, 1, 0, 1), (3, 1, 1, 1), (3, 2, 1, 1)},
    ),
    "follow_recommendations": (
        lambda t: graph.follow_recommendations(t["edges"], k=2),
        {(3, 1, 2, 1), (6, 1, 2, 1), (6, 2, 3, 1), (4, 1, 2, 1), (4, 2, 3, 1), (9, 1, 1, 1), (9, 2, 3, 1)},
    ),
    "region_pair_reciprocity": (
        lambda t: follows.region_pair_reciprocity(t["edges"], t["people"]),
        {(5, 6, 2, 1, 0.5), (6, 5, 2, 1, 0.5)},
    ),
    "region_follow_matrix": (
        lambda t: follows.region_follow_matrix(t["edges"], t["people"]),
        {(5, 5, 4), (5, 6, 2), (6, 5, 2), (0, 5, 1)},
    ),
    "most_followed_per_region": (
        lambda t: follows.most_followed_per_region(t["edges"], t["people"]),
        {(5, 1, 5), (6, 3, 2)},
    ),
    "visitor_retention": (
        lambda t: visits.visitor_retention(t["visits"]),
        {(0, 0, 3, 3, 1.0), (0, 1, 3, 1, 1 / 3), (2, 0, 1, 1, 1.0)},
    ),
    "region_activity": (
        lambda t: visits.region_activity(t["visits"], t["people"]),
        {(5, 2, 5, 8), (6, 2, 3, 1), (0, 1, 0, 0), (None, 1, 0, 0)},
    ),
    "visits_from_followers": (
        lambda t: visits.visits_from_followers(t["visits"], t["edges"]),
        {(1, 6, 6), (2, 2, 1), (3, 1, 0)},
    ),
    "visit_to_follow_conversion": (
        lambda t: visits.visit_to_follow_conversion(t["visits"], t["edges"]),
        {(1, 2, 1, 0.5), (2, 2, 0, 0.0), (3, 1, 0, 0.0)},
    ),
    "words_by_region": (
        lambda t: text.words_by_region(t["posts"], t["people"]),
        {(5, "a", 2, 2 / 3 * log(2)), (5, "b", 1, 0.0), (6, "b", 1, 0.0), (6, "", 1, log(2) / 3), (6, "c", 1, log(2) / 3)},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_by_hand(t, name):
    run, expected = CASES[name]
    rounded = lambda rows: sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)
    assert rounded(run(t).collect()) == rounded(expected)
