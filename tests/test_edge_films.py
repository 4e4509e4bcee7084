"""Eight hand-built films whose results were worked out by hand.

The films are made up for the test.  They cover repeated and missing actors,
several directors, a lower-case 'director' job, a NULL year, era and band
boundaries, a budget at the chart cap and keywords whose stems merge.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from filmlens import schemas
from filmlens.functions.dates import date_epoch_ms
from filmlens.plans import jobs

FILMS = [
    # id, release_date, vote_average, runtime, budget, cast, crew, keywords
    (1, "1986-12-31", 8.0, 100.0, 10, ["Lead", "Ann", "Bob", "Cy", "Dee"],
     [("Writer", "Wes"), ("Director", "Dot"), ("Director", "Eli")], ["cats"]),
    (2, "1987-01-01", 7.0, 120.0, 0, ["Lead", "Ann", "Ann", "Bob"], [("Director", "Dot")], ["connected cats", "sci-fi"]),
    (3, "2006-12-31", 6.9, None, 50000000, ["Lead", "Ann"], [("Director", "Dot")], ["ponies", "Café"]),
    (4, "2007-01-01", 7.5, 90.0, 0, ["Lead"], [("Director", "Dot")], ["connecting", "connections"]),
    (5, "2007-06-01", 0.0, None, 40, ["Lead", "Bob", "Cy", "Zoë"], [("Director", "Dot")], ["o'clock"]),
    (6, None, 5.0, 0.0, 0, [], [], []),
    (7, "1916-09-04", 7.4, 197.0, 5, ["Lead", "Lee, Jr."], [("director", "Eli")], ["hopping"]),
    (8, "2017-02-03", 7.0, 95.0, 1, ["Lead", "Cy"], [("Director", "Eli")], []),
]


def _names(values):
    return json.dumps([{"id": i, "name": v} for i, v in enumerate(values, start=1)])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("edge"))
    movies, credits = [], []
    for fid, date, rating, runtime, budget, cast, crew, keywords in FILMS:
        movies.append(
            (fid, budget, _names(["Drama"]), None, _names(keywords), "en", f"Film {fid}", "plot", 1.0, "[]",
             _names(["Land"]), date, budget * 3, runtime, _names(["English"]), "Released", None, f"Film {fid}",
             rating, 100)
        )
        cast_json = json.dumps([{"id": 100 + i, "name": n, "order": i} for i, n in enumerate(cast)])
        crew_json = json.dumps([{"id": 200 + i, "job": j, "name": n} for i, (j, n) in enumerate(crew)])
        credits.append((fid, f"Film {fid}", cast_json, crew_json))
    spark.createDataFrame(movies, schemas.MOVIES).coalesce(1).write.parquet(os.path.join(root, "movies.parquet"))
    spark.createDataFrame(credits, schemas.CREDITS).coalesce(1).write.parquet(os.path.join(root, "credits.parquet"))
    return root


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_appearance_relations(spark, folder):
    appearances = jobs.actor_appearances(spark, folder)
    assert appearances.count() == 16
    assert appearances.where(F.col("actor_name").isNull()).count() == 5
    assert jobs.actor_director_pairs(spark, folder).count() == 16


def test_actor_rankings(spark, folder):
    top = jobs.top_actors(spark, folder).orderBy("rank")
    assert _rows(top, "actor_name", "counts") == [
        ("Ann", 3), ("Bob", 3), ("Cy", 3), ("Lee, Jr.", 1), ("Zoë", 1), (None, 0)
    ]
    high = jobs.top_actors_high(spark, folder).orderBy("rank")
    assert _rows(high, "actor_name", "counts") == [("Ann", 2), ("Bob", 2), ("Cy", 2), ("Lee, Jr.", 1), (None, 0)]
    low = jobs.top_actors_low(spark, folder).orderBy("rank")
    assert _rows(low, "actor_name", "counts") == [("Ann", 1), ("Bob", 1), ("Cy", 1), ("Zoë", 1), (None, 0)]
    report = jobs.actor_report(spark, folder, os.path.join(folder, "out")).orderBy("rank").collect()
    assert len(report) == 6
    assert report[5].high_counts is None and report[5].low_counts is None


def test_director_rankings_and_pairs(spark, folder):
    assert _rows(jobs.top_directors(spark, folder).orderBy("rank"), "director_name", "counts") == [
        ("Dot", 5), ("Eli", 1), (None, 0)
    ]
    rated = jobs.top_rated_directors(spark, folder).collect()
    assert [(r.director_name, round(r.rate, 12), r.counts) for r in rated] == [("Dot", 5.88, 5)]
    pairs = jobs.frequent_pairs(spark, folder).orderBy("pos")
    assert _rows(pairs, "director_name", "actor_name", "counts", "pos") == [
        ("Dot", "Ann", 3, 1), ("Dot", "Bob", 3, 2)
    ]


def test_yearly_trend_histogram_and_series(spark, folder):
    trend = {r.year: (r.ave_rate, r.ave_duration, r.ave_budget, r.counts) for r in jobs.yearly_trend(spark, folder).collect()}
    assert len(trend) == 7
    assert trend[None] == (5.0, 0.0, 0.0, 0)
    assert trend[2006] == (6.9, None, 50000000.0, 1)
    assert trend[2007] == (3.75, 90.0, 20.0, 2)
    histogram = {r.year: r.counts for r in jobs.year_histogram(spark, folder).collect()}
    assert len(histogram) == 102 and min(histogram) == 1916 and max(histogram) == 2017
    assert histogram[2007] == 2
    assert sorted(y for y, n in histogram.items() if n == 1) == [1916, 1986, 1987, 2006, 2017]
    assert sum(histogram.values()) == 7
    series = jobs.trend_series(spark, folder)
    assert series.where("metric = 'budget'").count() == 4


def test_keyword_cohorts(spark, folder):
    totals = {(r.era, r.band): r.tokens for r in jobs.token_totals(spark, folder).collect()}
    assert totals == {("early", "high"): 3, ("early", "low"): 2, ("recent", "high"): 2, ("recent", "low"): 1}
    words = {(r.era, r.band, r.word): r.counts for r in jobs.keyword_trends(spark, folder, os.path.join(folder, "kw")).collect()}
    assert words == {
        ("early", "high", "connect"): 1, ("early", "high", "cat"): 1, ("early", "high", "sci"): 1,
        ("early", "high", "fi"): 1, ("early", "low", "poni"): 1, ("early", "low", "café"): 1,
        ("recent", "high", "connect"): 2, ("recent", "low", "o'clock"): 1,
    }
    cohorts = {r.id: (r.era, r.band) for r in jobs.film_cohorts(spark, folder).collect()}
    assert cohorts[1] == (None, "high") and cohorts[6] == (None, "low")
    high = sum(1 for e, b in cohorts.values() if b == "high")
    low = sum(1 for e, b in cohorts.values() if b == "low")
    assert high + low == 8


def test_film_seven_date_in_epoch_ms(spark, folder):
    film = jobs.films(spark, folder).where("id = 7").select(date_epoch_ms("release_date").alias("ms")).first()
    assert film.ms == -1682812800000


@pytest.mark.parametrize("partitions", ["1", "3", "16"])
def test_results_do_not_depend_on_partitioning(spark, folder, partitions):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert _rows(jobs.top_actors(spark, folder).orderBy("rank"), "actor_name", "counts")[0] == ("Ann", 3)
        assert _rows(jobs.frequent_pairs(spark, folder).orderBy("pos"), "actor_name", "pos") == [("Ann", 1), ("Bob", 2)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
