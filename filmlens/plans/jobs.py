"""Runnable jobs: each reads the raw tables from a folder and returns its result.

Every function here takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``movies.parquet``, ``credits.parquet``, ``movie_revisions.parquet`` and
``votes.parquet``.  Jobs whose purpose is a file (reports, exports, corpora)
also write it, replacing the output of an earlier run; see
:mod:`filmlens.plans.outputs` for where.  Such a job caches its (small,
aggregated) result before writing, so returning it does not compute the
plan a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlens import schemas
from filmlens.operators import (
    accounts,
    audits,
    catalog,
    changes,
    collaborations,
    graph,
    history,
    keywords,
    learning,
    publishing,
    rankings,
    similarity,
    trends,
    votes,
)
from filmlens.operators.cohorts import film_cohorts as _film_cohorts
from filmlens.operators.lineage import cut_lineage
from filmlens.plans.outputs import incremental_path, output_path
from filmlens.plans.quarantine import replace_failures
from filmlens.sources import commits, sinks
from filmlens.sources.tables import (
    read_credits,
    read_film_half,
    read_jsonl,
    read_movies,
    read_report_csv,
    read_revisions,
    read_text,
    read_users,
    read_votes,
    read_year_text,
)


def films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat films table computed from the raw tables."""
    return catalog.normalize_films(read_movies(spark, tables_dir), read_credits(spark, tables_dir))


# Ingest and exports


def normalize_films(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the films table, write it as Parquet and return what was written."""
    path = output_path(spark, "films", output_dir)
    sinks.write_parquet(films(spark, tables_dir), path, mode="overwrite")
    return spark.read.schema(schemas.FILMS).parquet(path)


def quarantine_rows(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """List malformed raw cells, write them to the quarantine table and return it."""
    bad = catalog.quarantine_rows(read_movies(spark, tables_dir), read_credits(spark, tables_dir))
    path = output_path(spark, "quarantine", output_dir)
    sinks.write_parquet(bad, path, mode="overwrite")
    return spark.read.parquet(path)


def people_half(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the people-and-text half as JSON Lines."""
    half = catalog.people_half(films(spark, tables_dir))
    sinks.write_jsonl(half, output_path(spark, "people_half", output_dir), mode="overwrite")
    return half


def movie_info_half(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the film-facts half and the full flat table as JSON Lines."""
    flat = films(spark, tables_dir)
    half = catalog.movie_info_half(flat)
    sinks.write_jsonl(half, output_path(spark, "movie_info_half", output_dir), mode="overwrite")
    sinks.write_jsonl(flat, output_path(spark, "all_films", output_dir), mode="overwrite")
    return half


def rejoin_film_halves(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export both halves, read them back with declared types and join them.

    The joined table is registered as the temporary view ``films_joined``.
    """
    flat = films(spark, tables_dir)
    people_dir = output_path(spark, "people_half", output_dir)
    info_dir = output_path(spark, "movie_info_half", output_dir)
    sinks.write_jsonl(catalog.people_half(flat), people_dir, mode="overwrite")
    sinks.write_jsonl(catalog.movie_info_half(flat), info_dir, mode="overwrite")
    people = read_film_half(spark, people_dir, schemas.PEOPLE_HALF)
    info = read_film_half(spark, info_dir, schemas.INFO_HALF)
    joined = catalog.rejoin_halves(people, info)
    joined.createOrReplaceTempView("films_joined")
    return joined


def release_year_text(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write one release-year line per film (the histogram's input)."""
    lines = films(spark, tables_dir).select("id", sinks.year_line(F.col("year")).alias("line"))
    sinks.write_lines(lines, output_path(spark, "release_year_text", output_dir), mode="overwrite")
    return lines


# Rankings and reports


def actor_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.actor_appearances(films(spark, tables_dir))


def top_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_actors(rankings.actor_appearances(films(spark, tables_dir)))


def top_actors_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_actors(rankings.actor_appearances(films(spark, tables_dir)), band="high")


def top_actors_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_actors(rankings.actor_appearances(films(spark, tables_dir)), band="low")


def top_directors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_directors(films(spark, tables_dir))


def top_rated_directors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_rated_directors(films(spark, tables_dir))


def actor_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The three actor rankings side by side, written as the productive-actors CSV."""
    report = rankings.actor_report(rankings.actor_appearances(films(spark, tables_dir))).cache()
    sinks.write_report_csv(
        report, output_path(spark, "actor_report", output_dir), rankings.ACTOR_REPORT_HEADERS, order_by=["rank"], mode="overwrite"
    )
    return report


def director_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Busiest and best-rated directors side by side, written as the directors CSV."""
    report = rankings.director_report(films(spark, tables_dir)).cache()
    sinks.write_report_csv(
        report, output_path(spark, "director_report", output_dir), rankings.DIRECTOR_REPORT_HEADERS, order_by=["rank"], mode="overwrite"
    )
    return report


def actor_director_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collaborations.actor_director_pairs(films(spark, tables_dir))


def pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collaborations.pair_counts(collaborations.actor_director_pairs(films(spark, tables_dir)))


def frequent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collaborations.frequent_pairs(pair_counts(spark, tables_dir))


def collaboration_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Recurring director-actor pairs, written as the cooperation CSV in report order."""
    pairs = frequent_pairs(spark, tables_dir).cache()
    sinks.write_report_csv(
        pairs.select("director_name", "actor_name", "counts"),
        output_path(spark, "collaboration_report", output_dir),
        collaborations.COLLABORATION_REPORT_HEADERS,
        order_by=[F.col("counts").desc(), F.asc_nulls_first("director_name"), F.asc_nulls_first("actor_name")],
        mode="overwrite",
        one_file=False,
    )
    return pairs


def appearance_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the film-actor, film-actor-director and frequent-pair relations."""
    flat = films(spark, tables_dir)
    pairs = collaborations.actor_director_pairs(flat)
    relations = {
        "actor_appearances": rankings.actor_appearances(flat),
        "actor_director_pairs": pairs,
        "frequent_pairs": collaborations.frequent_pairs(collaborations.pair_counts(pairs)),
    }
    counted = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("relation"), "rows")
        for name, df in relations.items()
    ]
    return counted[0].unionByName(counted[1]).unionByName(counted[2])


def director_pair_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collaborations.director_pair_trend(films(spark, tables_dir))


def director_top_partner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collaborations.director_top_partner(pair_counts(spark, tables_dir))


def actor_career_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collaborations.actor_career_span(films(spark, tables_dir))


def actor_counts_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collaborations.actor_counts_by_cohort(films(spark, tables_dir))


def multi_director_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collaborations.multi_director_films(films(spark, tables_dir), read_credits(spark, tables_dir))


# Trends


def yearly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.yearly_trend(films(spark, tables_dir))


def yearly_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Yearly means written as the report CSV that feeds the trend charts."""
    report = trends.yearly_report(trends.yearly_trend(films(spark, tables_dir))).cache()
    sinks.write_report_csv(
        report, output_path(spark, "yearly_report", output_dir), trends.YEARLY_REPORT_HEADERS, order_by=["year"], mode="overwrite"
    )
    return report


def trend_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.trend_series(trends.yearly_trend(films(spark, tables_dir)))


def year_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.year_histogram(films(spark, tables_dir))


def genre_yearly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.genre_yearly_trend(films(spark, tables_dir))


def country_language_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.country_language_counts(films(spark, tables_dir))


def company_film_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.company_film_counts(read_movies(spark, tables_dir))


def duplicate_title_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.duplicate_title_candidates(films(spark, tables_dir))


def approx_median_rating_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.approx_median_rating_by_year(films(spark, tables_dir))


YEARLY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("ave_rate", T.DoubleType()),
        T.StructField("ave_duration", T.DoubleType()),
        T.StructField("ave_budget", T.DoubleType()),
    ]
)


def report_readback(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the yearly report and year text, then read both back with declared types."""
    yearly_report(spark, tables_dir, output_dir)
    release_year_text(spark, tables_dir, output_dir)
    report = read_report_csv(spark, output_path(spark, "yearly_report", output_dir), YEARLY_REPORT_SCHEMA)
    years = read_year_text(spark, output_path(spark, "release_year_text", output_dir))
    per_year = years.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.count(F.lit(1)).alias("films_with_year")
    )
    return report.join(per_year, "year", "left").select(
        "year",
        "ave_rate",
        "ave_duration",
        "ave_budget",
        F.coalesce("films_with_year", F.lit(0)).cast("long").alias("films_with_year"),
    )


# Keyword analysis


def film_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _film_cohorts(films(spark, tables_dir))


def cohort_keyword_corpus(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write each cohort's raw keyword text, one line per film, by era and band."""
    corpus = keywords.cohort_keyword_corpus(films(spark, tables_dir))
    sinks.write_lines(
        corpus, output_path(spark, "cohort_keyword_corpus", output_dir), column="text", partition_by=("era", "band"), mode="overwrite"
    )
    return corpus


def cohort_stem_corpus(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write each cohort's stemmed keyword text, one space-separated line per film."""
    stems = keywords.cohort_stem_corpus(keywords.cohort_keyword_corpus(films(spark, tables_dir)))
    lines = stems.select("era", "band", F.array_join("stems", " ").alias("line"))
    sinks.write_lines(lines, output_path(spark, "cohort_stem_corpus", output_dir), partition_by=("era", "band"), mode="overwrite")
    return stems


def corpus_readback(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write both keyword corpora, read them back and compare their vocabularies per cohort."""
    cohort_keyword_corpus(spark, tables_dir, output_dir)
    cohort_stem_corpus(spark, tables_dir, output_dir)
    raw = read_text(spark, output_path(spark, "cohort_keyword_corpus", output_dir))
    stemmed = read_text(spark, output_path(spark, "cohort_stem_corpus", output_dir))
    tokens = keywords.vocabulary_size(raw, "tokens")
    return tokens.join(keywords.vocabulary_size(stemmed, "stems"), ["era", "band"]).select(
        "era", "band", "tokens", "stems", "distinct_tokens", "distinct_stems"
    )


def stem_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.stem_words(films(spark, tables_dir))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.token_totals(keywords.cohort_keyword_corpus(films(spark, tables_dir)))


def keyword_trends(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stemmed keyword word counts per cohort, written as word-tab-count lines."""
    counts = keywords.keyword_trends(keywords.cohort_keyword_corpus(films(spark, tables_dir))).cache()
    lines = counts.select("era", "band", F.format_string("%s\t%d", "word", "counts").alias("line"))
    sinks.write_lines(lines, output_path(spark, "keyword_trends", output_dir), partition_by=("era", "band"), mode="overwrite")
    return counts


def word_count(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Words of overviews and taglines, written as quoted-word-tab-count lines."""
    counts = keywords.word_count(films(spark, tables_dir)).cache()
    lines = counts.select(sinks.word_count_line(F.col("word"), F.col("counts")).alias("line"))
    sinks.write_lines(lines, output_path(spark, "word_count", output_dir), mode="overwrite")
    return counts


def keyword_band_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    trends_df = keywords.keyword_trends(keywords.cohort_keyword_corpus(films(spark, tables_dir)))
    return keywords.keyword_band_compare(trends_df)


def yearly_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.yearly_keyword_counts(films(spark, tables_dir))


def keyword_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.keyword_pairs(films(spark, tables_dir))


def approx_distinct_keywords_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.approx_distinct_keywords_by_year(films(spark, tables_dir))


def approx_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.approx_top_keywords(films(spark, tables_dir))


# Change feed


STATE_FIELDS = [T.StructField("revision_id", T.LongType()), T.StructField("op", T.StringType())]
CATALOGUE_STATE = T.StructType([*schemas.MOVIES.fields, *STATE_FIELDS])


def current_movies(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Upsert the change feed into the current catalogue table and return it.

    The table keeps, per film, the latest revision applied (deletes included)
    or its ``movies`` row.  Each run finds the films whose latest revision, or
    first ``movies`` row, it doesn't hold yet, and writes only those.
    """
    movies, revisions = read_movies(spark, tables_dir), read_revisions(spark, tables_dir)
    path = incremental_path(spark, "current_movies", tables_dir, output_dir)
    states = changes.film_states(movies, revisions)
    if not commits.table_exists(spark, path):
        commits.write_keyed(changes.images(movies, revisions, cut_lineage(states)), path)
    else:
        stored = commits.read_keyed(spark, path, CATALOGUE_STATE, ["id"]).select("id", "revision_id", "op")
        changed = cut_lineage(states.subtract(stored))
        if not changed.isEmpty():
            rows = changes.images(movies, revisions, changed)
            commits.upsert_keyed(spark, path, CATALOGUE_STATE, ["id"], rows, rows)
    table = commits.read_keyed(spark, path, CATALOGUE_STATE, ["id"])
    return table.where("op != 'delete'").select(*schemas.MOVIE_COLUMNS)


FILMS_STATE = T.StructType([*schemas.FILMS.fields, *STATE_FIELDS, T.StructField("credited", T.BooleanType()), T.StructField("listed", T.BooleanType())])


def films_refresh(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Upsert the flat films table after film changes, writing only changed films.

    A film changes when it gets a later revision, its first ``movies`` row or
    its first ``credits`` row.  Deleted films and images that fail validation
    leave the table; the failing images are kept in the quarantine table.
    """
    movies, revisions = read_movies(spark, tables_dir), read_revisions(spark, tables_dir)
    credits = read_credits(spark, tables_dir)
    path = incremental_path(spark, "films_refresh", tables_dir, output_dir)
    first = not commits.table_exists(spark, path)
    credited = credits.select(F.col("movie_id").alias("id")).distinct().withColumn("credited", F.lit(True))
    states = changes.film_states(movies, revisions).join(credited, "id", "left").fillna({"credited": False})
    if not first:
        stored = commits.read_keyed(spark, path, FILMS_STATE, ["id"])
        states = states.subtract(stored.select(*states.columns))
    changed = cut_lineage(states)
    if first or not changed.isEmpty():
        images = changes.images(movies, revisions, changed).where("op != 'delete'")
        people = credits.join(changed.select(F.col("id").alias("movie_id")), "movie_id", "left_semi")
        # Films that are deleted or fail validation keep a row that only says so (``listed``).
        films_now = catalog.normalize_films(images, people).withColumn("listed", F.lit(True))
        rows = changed.join(films_now, "id", "left").fillna({"listed": False}).select(*FILMS_STATE.fieldNames())
        # The quarantine goes first: once the films are committed, a restart no longer sees them as changed.
        quarantine = incremental_path(spark, "films_refresh_quarantine", tables_dir, output_dir)
        replace_failures(spark, quarantine, changed, catalog.quarantine_movie_rows(images))
        if first:
            commits.write_keyed(rows, path)
        else:
            commits.upsert_keyed(spark, path, FILMS_STATE, ["id"], rows, rows)
    return commits.read_keyed(spark, path, FILMS_STATE, ["id"]).where("listed").select(*schemas.FILM_COLUMNS)


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("revision_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
    ]
)


def movie_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Keep every version of every film; later runs write only new versions and those that they close.

    A revision that arrives late also renumbers the versions after it.
    """
    movies, revisions = read_movies(spark, tables_dir), read_revisions(spark, tables_dir)
    path, key = incremental_path(spark, "movie_history", tables_dir, output_dir), ["id", "version"]
    if not commits.table_exists(spark, path):
        commits.write_keyed(changes.movie_history(movies, revisions), path)
        return commits.read_keyed(spark, path, HISTORY_SCHEMA, key)
    stored = commits.read_keyed(spark, path, HISTORY_SCHEMA, key)
    revised = revisions.join(stored.select("revision_id"), "revision_id", "left_anti").select("id")
    added = movies.select("id").join(stored.where("version = 0").select("id"), "id", "left_anti")
    touched = cut_lineage(revised.union(added).distinct())
    if touched.isEmpty():
        return stored
    history = changes.movie_history(movies.join(touched, "id", "left_semi"), revisions.join(touched, "id", "left_semi"))
    rows = cut_lineage(history.subtract(stored.join(touched, "id", "left_semi").select(*history.columns)))
    commits.upsert_keyed(spark, path, HISTORY_SCHEMA, key, rows, rows)
    return commits.read_keyed(spark, path, HISTORY_SCHEMA, key)


# Votes


def vote_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return votes.vote_totals(read_votes(spark, tables_dir))


def vote_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return votes.vote_reconciliation(films(spark, tables_dir), votes.vote_totals(read_votes(spark, tables_dir)))


def monthly_vote_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return votes.monthly_vote_activity(read_votes(spark, tables_dir))


def vote_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return votes.vote_source_mix(read_votes(spark, tables_dir))


def approx_distinct_voters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return votes.approx_distinct_voters(read_votes(spark, tables_dir))


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return votes.approx_rating_quantiles(read_votes(spark, tables_dir))


def sample_votes_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return votes.sample_votes_per_movie(read_votes(spark, tables_dir))


# Accounts


def country_vote_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.country_vote_summary(read_votes(spark, tables_dir), read_users(spark, tables_dir))


def signup_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.signup_retention(read_users(spark, tables_dir), read_votes(spark, tables_dir))


def ratings_without_bots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.ratings_without_bots(read_votes(spark, tables_dir))


def film_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.film_recommendations(read_votes(spark, tables_dir))


# Audits


def catalogue_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.catalogue_change_log(read_movies(spark, tables_dir), read_revisions(spark, tables_dir))


def votes_as_of_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = changes.movie_history(read_movies(spark, tables_dir), read_revisions(spark, tables_dir))
    return audits.votes_as_of_catalogue(read_votes(spark, tables_dir), history)


def broken_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    readers = (read_movies, read_revisions, read_credits, read_votes, read_users)
    return audits.broken_references(*[read(spark, tables_dir) for read in readers])


def export_schema(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export both film halves, read them without a schema and list each column's type and filling.

    Both are registered as temporary views, ``people_half`` and ``movie_info_half``.
    """
    people_half(spark, tables_dir, output_dir)
    movie_info_half(spark, tables_dir, output_dir)
    listings = []
    for half, name in (("people", "people_half"), ("movie_info", "movie_info_half")):
        rows = read_jsonl(spark, output_path(spark, name, output_dir))
        rows.createOrReplaceTempView(name)
        fields = [
            F.struct(F.lit(f.name).alias("field"), F.lit(f.dataType.simpleString()).alias("type"), F.count(f.name).alias("filled"))
            for f in rows.schema.fields
        ]
        counted = rows.agg(F.count("*").alias("films"), F.array(*fields).alias("fields"))
        listings.append(counted.select(F.lit(half).alias("half"), "films", F.explode("fields").alias("f")))
    return listings[0].unionByName(listings[1]).select("half", "f.field", "f.type", "films", "f.filled")


# Publishing


def best_films_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publishing.best_films_by_genre(films(spark, tables_dir))


def people_directory(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the directory of people as Parquet and return what was written."""
    people = publishing.people_directory(films(spark, tables_dir), read_credits(spark, tables_dir))
    path = output_path(spark, "people_directory", output_dir)
    sinks.write_parquet(people, path, mode="overwrite")
    return spark.read.schema(people.schema).parquet(path)


def film_documents(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write one JSON document per film of the current catalogue, with dates as text, and return the documents."""
    documents = cut_lineage(
        publishing.film_documents(
            films_refresh(spark, tables_dir, output_dir),
            current_movies(spark, tables_dir, output_dir),
            read_credits(spark, tables_dir),
            vote_totals(spark, tables_dir),
        )
    )
    lines = documents.withColumn("release_date", F.col("release_date").cast("string"))
    sinks.write_jsonl(lines, output_path(spark, "film_documents", output_dir), mode="overwrite")
    return documents


def plot_search_index(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the search index as Parquet and return what was written."""
    index = publishing.plot_search_index(films(spark, tables_dir))
    path = output_path(spark, "plot_search_index", output_dir)
    sinks.write_parquet(index, path, mode="overwrite")
    return spark.read.schema(index.schema).parquet(path)


def similar_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.similar_films(films(spark, tables_dir))


def box_office_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.box_office_rollup(films(spark, tables_dir))


# Votes over time


def rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.rating_history(read_votes(spark, tables_dir))


def erase_closed_accounts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the votes without the users of closed accounts and return what was written."""
    cleaned = history.without_closed_accounts(read_votes(spark, tables_dir), read_users(spark, tables_dir))
    path = output_path(spark, "erase_closed_accounts", output_dir)
    sinks.write_parquet(cleaned, path, mode="overwrite")
    return spark.read.schema(cleaned.schema).parquet(path)


def active_voters(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store one sketch of voters per day, and answer the ranges of days from what is stored."""
    sketches = history.daily_voter_sketches(read_votes(spark, tables_dir))
    path = output_path(spark, "daily_voter_sketches", output_dir)
    sinks.write_parquet(sketches, path, mode="overwrite")
    return history.active_voters(spark.read.schema(sketches.schema).parquet(path))


# Graphs


def _membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.cast_membership(films(spark, tables_dir), read_credits(spark, tables_dir))


def costar_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.connected_components(_membership(spark, tables_dir))


# Person the distance job measures from when none is given.
DEFAULT_SOURCE_PERSON = 1


def costar_distance(spark: SparkSession, tables_dir: str, source: int = DEFAULT_SOURCE_PERSON) -> DataFrame:
    return graph.distances(_membership(spark, tables_dir), source)


def costar_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.pagerank(_membership(spark, tables_dir))


def costar_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.triangles(_membership(spark, tables_dir))


def director_actor_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of the director-actor collaboration graph (weighted label propagation)."""
    return graph.label_propagation(graph.weighted_edges(pair_counts(spark, tables_dir)))


# Models


def rating_band_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learning.rating_band_classifier(films(spark, tables_dir))


def revenue_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learning.revenue_regression(films(spark, tables_dir))


def vote_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learning.vote_recommender(read_votes(spark, tables_dir))


def keyword_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learning.keyword_topics(films(spark, tables_dir))
