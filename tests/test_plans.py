"""Physical plans: no cartesian products, Python only where stemming needs it, and pushdown."""

from __future__ import annotations

import contextlib
import io

import pytest

from conftest import data_dir
from filmlens.plans import jobs

STEMMING = {"stem_words", "keyword_band_compare", "yearly_keyword_counts", "approx_top_keywords"}

PLAIN = [
    "actor_appearances", "top_actors", "top_actors_high", "top_actors_low", "top_directors",
    "top_rated_directors", "actor_director_pairs", "pair_counts", "director_top_partner", "actor_career_span",
    "actor_counts_by_cohort", "multi_director_films", "yearly_trend", "trend_series", "year_histogram",
    "genre_yearly_trend", "country_language_counts", "company_film_counts", "duplicate_title_candidates",
    "approx_median_rating_by_year", "film_cohorts", "token_totals", "keyword_pairs",
    "approx_distinct_keywords_by_year", "vote_totals", "vote_reconciliation", "monthly_vote_activity",
    "vote_source_mix", "approx_distinct_voters", "approx_rating_quantiles", "sample_votes_per_movie",
    "director_pair_trend",
]


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", PLAIN + sorted(STEMMING))
def test_no_cartesian_products_and_python_only_for_stems(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    python_nodes = ("ArrowEvalPython", "BatchEvalPython")
    if name in STEMMING:
        assert any(node in plan for node in python_nodes)
    else:
        assert not any(node in plan for node in python_nodes)


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.vote_totals(spark, data_dir("sf0.01")))
    (schema_line,) = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert "ingested_at" not in schema_line and "source" not in schema_line


def test_filters_reach_the_scan(spark):
    df = jobs.read_votes(spark, data_dir("sf0.01")).where("movie_id = 1")
    assert "PushedFilters: [IsNotNull(movie_id), EqualTo(movie_id,1)]" in _plan(df)
