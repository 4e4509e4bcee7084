"""Stemming, approximate and sampling queries against brute-force answers."""

from __future__ import annotations

import collections
import math
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from filmlens.functions.porter import porter_stem
from filmlens.operators.ordering import number_in_order
from filmlens.operators.votes import approx_distinct_voters, counting_votes
from filmlens.plans import jobs

WORD = re.compile(r"[\w']+")


def _words(stem: str) -> list[str]:
    return [w.lower() for w in WORD.findall(stem)]


@pytest.fixture(scope="module")
def films(spark):
    return jobs.films(spark, data_dir("odd")).toPandas()


def _cohort(row):
    year, rating = row.year, row.vote_average
    era = None
    if year == year and year is not None:
        if 1987 <= year <= 2006:
            era = "early"
        elif year >= 2007:
            era = "recent"
    band = None
    if rating == rating and rating is not None:
        band = "high" if rating >= 7 else "low"
    return era, band


def _tokens(keywords) -> list[str]:
    return re.findall(r"[^ \t\n\r\x0b\f]+", (keywords or "").replace("|", " "))


def test_porter_examples_from_the_paper():
    # Word pairs taken from the examples given in the 1980 paper.
    pairs = {
        "caresses": "caress", "ponies": "poni", "ties": "ti", "cats": "cat", "feed": "feed",
        "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor", "sing": "sing",
        "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop", "tanned": "tan",
        "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail", "filing": "file",
        "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit", "rational": "ration",
        "valenci": "valenc", "digitizer": "digit", "conformabli": "conform", "radicalli": "radic",
        "differentli": "differ", "vileli": "vile", "analogousli": "analog", "vietnamization": "vietnam",
        "predication": "predic", "operator": "oper", "feudalism": "feudal", "decisiveness": "decis",
        "hopefulness": "hope", "callousness": "callous", "formaliti": "formal", "sensitiviti": "sensit",
        "sensibiliti": "sensibl", "triplicate": "triplic", "formative": "form", "formalize": "formal",
        "electriciti": "electr", "electrical": "electr", "hopeful": "hope", "goodness": "good",
        "revival": "reviv", "allowance": "allow", "inference": "infer", "airliner": "airlin",
        "gyroscopic": "gyroscop", "adjustable": "adjust", "defensible": "defens", "irritant": "irrit",
        "replacement": "replac", "adjustment": "adjust", "dependent": "depend", "adoption": "adopt",
        "homologou": "homolog", "communism": "commun", "activate": "activ", "angulariti": "angular",
        "homologous": "homolog", "effective": "effect", "bowdlerize": "bowdler", "probate": "probat",
        "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
        "generalizations": "gener", "oscillators": "oscil", "connections": "connect",
    }
    assert {w: porter_stem(w) for w in pairs} == pairs
    assert porter_stem("Café") == "café"
    assert porter_stem("o'clock") == "o'clock"


def test_stem_words_cover_every_token(spark, films):
    got = {r.token: r.stem for r in jobs.stem_words(spark, data_dir("odd")).collect()}
    expected = {t: porter_stem(t) for k in films.plot_keywords for t in _tokens(k)}
    assert got == expected


def test_keyword_trends_match_brute_force(spark, films, tmp_path):
    expected = collections.Counter()
    stems = collections.defaultdict(list)
    for row in films.itertuples():
        era, band = _cohort(row)
        if era is None or band is None:
            continue
        for token in _tokens(row.plot_keywords):
            stem = porter_stem(token)
            stems[row.id].append(stem)
            for word in _words(stem):
                expected[(era, band, word)] += 1
    got = {(r.era, r.band, r.word): r.counts for r in jobs.keyword_trends(spark, data_dir("odd"), str(tmp_path)).collect()}
    assert got == dict(expected)
    corpus = {r.id: list(r.stems) for r in jobs.cohort_stem_corpus(spark, data_dir("odd"), str(tmp_path)).collect()}
    assert {k: v for k, v in corpus.items() if v} == dict(stems)


def test_band_compare_and_yearly_counts(spark, films):
    trends = jobs.keyword_band_compare(spark, data_dir("odd")).collect()
    for r in trends:
        assert r.high_counts + r.low_counts > 0
    yearly = collections.Counter()
    for row in films.itertuples():
        if row.year == row.year and row.year is not None:
            for token in _tokens(row.plot_keywords):
                for word in _words(porter_stem(token)):
                    yearly[(int(row.year), word)] += 1
    got = {(r.year, r.word): r.counts for r in jobs.yearly_keyword_counts(spark, data_dir("odd")).collect()}
    assert got == dict(yearly)


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_approx_distinct_voters_within_bounds(spark, tables):
    folder = data_dir(tables)
    votes = jobs.read_votes(spark, folder)
    exact = {r.movie_id: r.n for r in votes.groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    got = {r.movie_id: r.voters for r in jobs.approx_distinct_voters(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n)


def test_a_task_holds_few_voter_sketches(spark):
    """This kind of aggregate sorts the votes once a task has many films; a plain one keeps full-size sketches of all."""
    estimates = approx_distinct_voters(spark.range(60).selectExpr("id % 20 movie_id", "id user_id"))
    assert {row.voters for row in estimates.collect()} == {3}
    assert "ObjectHashAggregate" in estimates._jdf.queryExecution().executedPlan().toString()


def test_approx_keywords_by_year_within_bounds(spark, films):
    exact = collections.defaultdict(set)
    count = collections.Counter()
    for row in films.itertuples():
        if row.year == row.year and row.year is not None:
            count[int(row.year)] += 1
            for k in (row.plot_keywords or "").split("|"):
                if k.strip():
                    exact[int(row.year)].add(k.strip().lower())
    for r in jobs.approx_distinct_keywords_by_year(spark, data_dir("odd")).collect():
        n = len(exact[r.year])
        assert r.films == count[r.year]
        assert abs(r.keywords - n) <= (2 if n < 40 else 0.05 * n)


def _rank_ok(values, picked, q) -> bool:
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    slack = max(1, 0.01 * n)
    allowed = {values[i - 1] for i in range(max(1, int(target - slack)), min(n, int(target + slack)) + 1)}
    return picked in allowed


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_approx_rating_quantiles_within_rank_bounds(spark, tables):
    folder = data_dir(tables)
    ratings = collections.defaultdict(list)
    for r in counting_votes(jobs.read_votes(spark, folder)).collect():
        ratings[r.movie_id].append(r.rating)
    for r in jobs.approx_rating_quantiles(spark, folder).collect():
        values = ratings[r.movie_id]
        assert r.voters == len(values)
        for q, picked in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(values, picked, q)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_approx_median_rating_by_year(spark, tables):
    films = jobs.films(spark, data_dir(tables)).toPandas()
    by_year = collections.defaultdict(list)
    for row in films.itertuples():
        if row.year == row.year and row.year is not None and row.vote_average == row.vote_average:
            by_year[int(row.year)].append(row.vote_average)
    for r in jobs.approx_median_rating_by_year(spark, data_dir(tables)).collect():
        assert r.films == len(by_year[r.year])
        assert _rank_ok(by_year[r.year], r.median, 0.5)


def test_approx_top_keywords_bounds(spark, films):
    counts = collections.Counter()
    for k in films.plot_keywords:
        for token in _tokens(k):
            for word in _words(porter_stem(token)):
                counts[word] += 1
    total = sum(counts.values())
    got = {r.word: r.counts for r in jobs.approx_top_keywords(spark, data_dir("odd")).collect()}
    for word, n in counts.items():
        if n >= 0.002 * total:
            assert word in got
        if n < 0.0005 * total:
            assert word not in got
    for word, n in got.items():
        assert abs(n - counts[word]) <= 0.0002 * total


def test_sample_votes_per_movie_sizes_and_membership(spark):
    folder = data_dir("odd")
    current = counting_votes(jobs.read_votes(spark, folder))
    sizes = {r.movie_id: r.n for r in current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    sample = jobs.sample_votes_per_movie(spark, folder)
    got = {r.movie_id: r.n for r in sample.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {k: min(1000, n) for k, n in sizes.items()}
    assert sample.join(current, ["vote_id", "user_id", "movie_id", "rating", "voted_at"], "left_anti").count() == 0
    assert sample.select("vote_id").distinct().count() == sample.count()


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_number_in_order_matches_a_global_sort(spark, partitions):
    rows = [(i % 7, f"n{i % 13}" if i % 5 else None, i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(partitions)
    order = [F.desc("a"), F.asc_nulls_first("b"), F.asc("c")]
    got = [(r.a, r.b, r.c, r.pos) for r in number_in_order(df, order).orderBy("pos").collect()]
    expected = sorted(rows, key=lambda r: (-r[0], r[1] is not None, r[1] or "", r[2]))
    assert [g[:3] for g in got] == expected
    assert [g[3] for g in got] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("partitions", [2, 5, 9])
def test_number_within_keys_splits_a_hot_key(spark, partitions):
    from filmlens.operators.ordering import number_within_keys

    # One key holds most rows, so it must span several range partitions.
    rows = [(0 if i % 4 else (i % 11) + 1, (i * 7) % 101, i) for i in range(800)]
    df = spark.createDataFrame(rows, "k int, t int, i int").repartition(partitions)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = {(r.k, r.i): r.pos for r in number_within_keys(df, ["k"], [F.col("t"), F.col("i")]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = {}
    by_key = collections.defaultdict(list)
    for k, t, i in rows:
        by_key[k].append((t, i))
    for k, items in by_key.items():
        for pos, (t, i) in enumerate(sorted(items), start=1):
            expected[(k, i)] = pos
    assert got == expected


def test_current_vote_key_orders_by_time_then_id(spark):
    import datetime

    from filmlens.operators.votes import current_votes

    t0 = datetime.datetime(1969, 12, 31, 23, 59, 59, 999999)
    t1 = datetime.datetime(2026, 12, 31, 23, 59, 59, 999999)
    big = (1 << 63) - 1
    # Made-up events: ties on time go to the greater id, ids up to the long maximum.
    rows = [
        (1, 10, 100, 3.0, t0), (2, 10, 100, 4.0, t0), (3, 10, 100, None, t0),
        (big, 11, 100, 9.5, t1), (big - 1, 11, 100, 1.0, t1), (5, 11, 100, 2.0, t0),
        (7, 12, 200, 6.0, t1), (7, 12, 200, 6.0, t1),
    ]
    schema = "vote_id long, user_id long, movie_id long, rating double, voted_at timestamp"
    got = {(r.user_id, r.movie_id): (r.vote_id, r.rating, r.voted_at) for r in current_votes(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(10, 100): (3, None, t0), (11, 100): (big, 9.5, t1), (12, 200): (7, 6.0, t1)}
