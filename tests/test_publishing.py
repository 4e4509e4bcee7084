"""Recommendations and read-back exports, checked against plain versions."""

from __future__ import annotations

from collections import Counter

from conftest import data_dir
from filmlens.operators.accounts import film_recommendations
from filmlens.operators.publishing import FILM_DOCUMENTS_SQL
from filmlens.plans import jobs
from sql_compare import assert_matches_sql


def test_recommendations_are_the_most_voted_films_that_a_user_has_not_voted_on(spark):
    pairs = {(u, m) for u in range(12) for m in range(30) if (u * 7 + m * 5) % (m + 2) < 2 or (u == 3 and m < 25)}
    rows = [(u, m, "2024-05-01 00:00:00") for u, m in pairs] + [(1, 99, "2025-06-01 00:00:00")]
    votes = spark.createDataFrame(rows, "user_id long, movie_id long, at string").selectExpr("user_id", "movie_id", "timestamp(at) AS voted_at")
    voters = Counter(m for _, m in pairs)
    ranked = sorted(voters, key=lambda m: (-voters[m], m))
    expected = {(u, k + 1, m) for u in {u for u, _ in pairs} for k, m in enumerate([m for m in ranked if (u, m) not in pairs][:10])}
    assert {tuple(r) for r in film_recommendations(votes).collect()} == expected


def test_corpus_readback_counts_what_the_jobs_return(spark, out_dir):
    folder = data_dir("odd")
    got = {(r.era, r.band): tuple(r)[2:] for r in jobs.corpus_readback(spark, folder, out_dir).collect()}
    raw, stems = {}, {}
    for r in jobs.cohort_keyword_corpus(spark, folder, out_dir).collect():
        raw.setdefault((r.era, r.band), []).extend(r.text.split())
    for r in jobs.cohort_stem_corpus(spark, folder, out_dir).collect():
        stems.setdefault((r.era, r.band), []).extend(s for s in r.stems if s)
    assert got == {k: (len(raw[k]), len(stems[k]), len(set(raw[k])), len(set(stems[k]))) for k in raw}


def test_film_documents_match_sql(spark, out_dir):
    folder = data_dir("odd")
    assert_matches_sql(jobs.film_documents(spark, folder, out_dir), folder, FILM_DOCUMENTS_SQL)
    written = spark.read.json(f"{out_dir}/film_documents")
    assert written.count() == jobs.films_refresh(spark, folder, out_dir).count()


def test_export_schema_lists_every_column(spark, out_dir):
    folder = data_dir("odd")
    films = jobs.films(spark, folder).toPandas()
    names = {"string": "string", "double": "double", "bigint": "bigint", "int": "bigint", "date": "bigint"}
    types = {f.name: names[f.dataType.simpleString()] for f in jobs.films(spark, folder).schema.fields}
    got = jobs.export_schema(spark, folder, out_dir).collect()
    assert len(got) == len({(r.half, r.field) for r in got}) == len(types) + 1
    for r in got:
        column = "id" if r.field == "movie_id" else r.field
        filled = int(films[column].notna().sum())
        assert (r.type, r.films, r.filled) == (types[column] if filled else "string", len(films), filled), r
