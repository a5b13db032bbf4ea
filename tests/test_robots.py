"""Robots among people.  All accounts here are made up for the test."""

from __future__ import annotations

import random

from followlens import runs
from followlens.plans import robots
from followlens.schemas import FOLLOW_EDGES, PAGE_VISITS, UNFOLLOW_EVENTS, USER_POSTS

PEOPLE, TIMER, SLEEPLESS, RUSHED, FICKLE, SPAMMERS = range(1, 61), 101, 102, 103, 104, (105, 106)


def events() -> tuple[list, list, list, list]:
    draw = random.Random(5)
    visits, follows, ended, posts = [], [], [], []
    words = [f"word{i}" for i in range(500)]
    for user in PEOPLE:
        awake = [24 * d + h for d in range(60) for h in range(8, 23) if draw.random() < 0.2]
        visits += [(user, hour) for hour in awake for _ in range(draw.randint(1, 4))]
        follows += [(user, 200 + i, draw.choice(awake)) for i in range(20)]
        ended += [(user, 200 + i, draw.choice(awake)) for i in range(5)]
        posts += [(user, draw.choice(awake), " ".join(draw.sample(words, 12))) for _ in range(6)]
        posts.append((user, draw.choice(awake), "good morning"))  # too short to tell anything
    visits += [(TIMER, 7 * i) for i in range(100)]
    visits += [(SLEEPLESS, hour) for hour in range(600) if draw.random() < 0.9]
    visits += [(RUSHED, hour) for hour in sorted(draw.sample(range(3000), 30)) for _ in range(80)]
    hours = draw.sample(range(3000), 40)
    follows += [(FICKLE, 200 + i, hour) for i, hour in enumerate(hours)]
    ended += [(FICKLE, 200 + i, hour + i % 100) for i, hour in enumerate(hours)]
    posts += [(user, draw.randrange(3000), f"Buy  {'CHEAP' if i % 2 else 'cheap'} likes from us now") for user in SPAMMERS for i in range(12)]
    return visits, follows, ended, posts


def tables(spark, visits, follows, ended, posts):
    visits = [(i, user, 1, "", hour) for i, (user, hour) in enumerate(visits)]
    return (
        spark.createDataFrame(visits + visits[::3], PAGE_VISITS),  # delivered twice
        spark.createDataFrame([(i, *row, None) for i, row in enumerate(follows)], FOLLOW_EDGES),
        spark.createDataFrame([(i, *row) for i, row in enumerate(ended)], UNFOLLOW_EVENTS),
        spark.createDataFrame([(i, *row) for i, row in enumerate(posts)], USER_POSTS),
    )


def test_robots_of_every_kind_come_before_people(spark):
    found = robots.robot_accounts(*tables(spark, *events())).orderBy("rank").collect()
    machines = {TIMER, SLEEPLESS, RUSHED, FICKLE, *SPAMMERS}
    assert {r.user_id for r in found[:6]} == machines
    assert all((r.score > 0.5) == (r.user_id in machines) for r in found)
    assert [r["rank"] for r in found] == list(range(1, len(found) + 1))
    by_user = {r.user_id: r for r in found}
    assert by_user[TIMER].even_pauses == by_user[RUSHED].rushed_actions == by_user[FICKLE].brief_follows == 1
    assert by_user[SPAMMERS[0]].repeated_posts == 1 and by_user[TIMER].repeated_posts is None


def test_shares_by_hand(spark):
    # With the follows and posts below, active hours are 0, 5, 10, 12 and 200: of three pauses with one before them, one is even.
    visits = [(1, hour) for hour in (0, 5, 10, 12, None)]
    # The follow at 0 ends after 100 hours, that at 200 never, that at 5 in its own hour, and that at 10 after 169 hours.
    follows = [(1, 2, 0), (1, 2, 200), (1, 3, 5), (1, 4, 10), (1, 5, None)]
    follows += [(user, 2, 50) for user in range(20, 50)]  # ordinary accounts to compare with
    ended = [(1, 2, 100), (1, 3, 5), (1, 3, 900), (1, 4, 179), (9, 9, None)]
    posts = [(1, 12, "a b c d e"), (2, None, " A b\tc d  E "), (1, 0, "a b c d"), (3, 1, "a b c d"), (1, 0, None), (1, 5, "f g h i j")]
    data = tables(spark, visits, follows, ended, posts)
    rows = {r.user_id: r for r in robots.robot_accounts(*data).collect()}
    one = rows[1]
    assert one.even_pauses == 1 / 3 and one.brief_follows == 0.5 and one.repeated_posts == 0.5
    assert one.sleepless_days == one.rushed_actions == 0


def test_empty_and_odd_tables(spark, odd_dir):
    assert robots.robot_accounts(*tables(spark, [], [], [], [])).count() == 0
    assert all(0 < r.score <= 1 for r in runs.run_robot_accounts(spark, odd_dir).collect())
