"""Active voters from daily sketches, and erasing closed accounts twice."""

from __future__ import annotations

import collections
import datetime

import pytest

from conftest import data_dir
from filmlens.operators import history, votes
from filmlens.plans import jobs


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_active_voters_are_close_to_exact_counts(spark, tables):
    folder = data_dir(tables)
    by_day = collections.defaultdict(set)
    for r in jobs.read_votes(spark, folder).selectExpr("user_id", "to_date(voted_at) AS day").distinct().collect():
        by_day[r.day].add(r.user_id)
    got = {r.day: r for r in jobs.active_voters(spark, folder).collect()}
    first, last = min(by_day), max(by_day)
    assert sorted(got) == [first + datetime.timedelta(n) for n in range((last - first).days + 1)]
    for day, row in got.items():
        for found, n in ((row.daily, 1), (row.weekly, 7), (row.monthly, 30)):
            exact = len(set().union(*(by_day.get(day - datetime.timedelta(i), set()) for i in range(n))))
            assert abs(found - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_erasing_keeps_ratings_and_can_be_repeated(spark):
    folder = data_dir("odd")
    users = jobs.read_users(spark, folder)
    before = jobs.read_votes(spark, folder)
    once = history.without_closed_accounts(before, users).cache()
    again = history.without_closed_accounts(once, users)
    assert sorted(once.collect(), key=str) == sorted(again.collect(), key=str)
    voters = once.selectExpr("coalesce(user_id, -vote_id - 1) AS user_id", "movie_id", "vote_id", "rating", "voted_at")
    one, two = (sorted(votes.vote_totals(v).collect()) for v in (before, voters))
    assert one == two
