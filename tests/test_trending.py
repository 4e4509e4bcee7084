"""Trailing-window rankings against a plain Python version."""

from __future__ import annotations

import collections
import datetime

from pyspark.sql import functions as F

from conftest import most_rows_shuffled
from filmlens.operators.trending import trending_for_days

COUNTS = "day date, movie_id long, events long"


def _day(n):
    return datetime.date(2024, 2, 20) + datetime.timedelta(n)


def _ranked(counts, days, window_days, top):
    sums = collections.Counter()
    for day, film, events in counts:
        for i in range(window_days if day else 0):
            sums[day + datetime.timedelta(i), film] += events
    found = set()
    for day in days:
        films = [(-events, film is not None, film or 0, film) for (d, film), events in sums.items() if d == day]
        found |= {(day, rank, film, -less) for rank, (less, _, _, film) in enumerate(sorted(films)[:top], 1)}
    return found


def test_rankings_with_gaps_ties_repeated_counts_and_nulls(spark):
    # Film 1 has a gap as long as the window and one longer; two counts of film 2 fall on one day.
    counts = [(_day(n), 1, 2) for n in (0, 7, 8, 20)] + [(_day(3), 2, 1), (_day(3), 2, 4), (_day(10), 2, 1)]
    counts += [(_day(n % 9), film, 1 + film % 3) for n, film in enumerate(range(10, 40))]
    counts += [(_day(4), None, 3), (_day(5), None, 3), (None, 1, 50), (None, None, 50)]
    days = [_day(n) for n in range(-1, 30) if n != 6]
    daily = spark.createDataFrame(counts, COUNTS)
    wanted = spark.createDataFrame([(d,) for d in days], "day date")
    for window_days, top in ((7, 10), (7, 2), (1, 3)):
        got = trending_for_days(daily, wanted, window_days, top).collect()
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == _ranked(counts, days, window_days, top)
    assert trending_for_days(daily.where("false"), wanted).isEmpty()


def test_counts_are_shuffled_once_and_not_once_for_each_day_of_the_window(spark):
    start = F.lit(_day(0))
    daily = spark.range(4000).select(F.date_add(start, (F.col("id") % 40).cast("int")).alias("day"), (F.col("id") % 997).alias("movie_id"), F.lit(1).cast("long").alias("events"))
    assert most_rows_shuffled(trending_for_days(daily, daily.select("day").distinct())) <= 4000
