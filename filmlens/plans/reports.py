"""Run the whole ingest and every report from the raw tables.

The flat films table is written first and read back, so every report starts
from the same Parquet scan instead of re-parsing the raw JSON, and a lost
executor only recomputes from that table.  The reports then run as
concurrent Spark jobs.  Each output replaces what an
earlier run left in its folder, so rerunning after a failure or stop gives
the same files and counts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens import schemas
from filmlens.operators import catalog, collaborations, keywords, rankings, trends
from filmlens.plans.outputs import output_path
from filmlens.sources import sinks
from filmlens.sources.tables import read_credits, read_movies

REPORT_ORDER = (
    "normalize_films",
    "quarantine_rows",
    "people_half",
    "movie_info_half",
    "release_year_text",
    "actor_report",
    "director_report",
    "collaboration_report",
    "yearly_report",
    "trend_series",
    "year_histogram",
    "cohort_keyword_corpus",
    "cohort_stem_corpus",
    "keyword_trends",
)


def run_all_reports(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, parallel_jobs: int = 4
) -> DataFrame:
    """Write every output to its own folder and return (output, rows) per output.

    After the films table is written, the outputs are independent of each
    other, so they are submitted as concurrent Spark jobs from
    ``parallel_jobs`` threads; outputs that share an intermediate result run
    in the same thread.
    """

    def path(name: str) -> str:
        return output_path(spark, name, output_dir)

    movies = read_movies(spark, tables_dir)
    credits = read_credits(spark, tables_dir)

    sinks.write_parquet(catalog.normalize_films(movies, credits), path("films"), mode="overwrite")
    films = spark.read.schema(schemas.FILMS).parquet(path("films"))

    def films_count():
        return {"normalize_films": films.count()}

    def quarantine():
        sinks.write_parquet(catalog.quarantine_rows(movies, credits), path("quarantine"), mode="overwrite")
        return {"quarantine_rows": spark.read.parquet(path("quarantine")).count()}

    def people():
        half = catalog.people_half(films)
        sinks.write_jsonl(half, path("people_half"), mode="overwrite")
        return {"people_half": half.count()}

    def info():
        half = catalog.movie_info_half(films)
        sinks.write_jsonl(half, path("movie_info_half"), mode="overwrite")
        sinks.write_jsonl(films, path("all_films"), mode="overwrite")
        return {"movie_info_half": half.count()}

    def year_text():
        years = films.select("id", sinks.year_line(F.col("year")).alias("line"))
        sinks.write_lines(years, path("release_year_text"), mode="overwrite")
        return {"release_year_text": years.count()}

    def actors():
        report = rankings.actor_report(rankings.actor_appearances(films)).cache()
        sinks.write_report_csv(report, path("actor_report"), rankings.ACTOR_REPORT_HEADERS, order_by=["rank"], mode="overwrite")
        n = report.count()
        report.unpersist()
        return {"actor_report": n}

    def directors():
        report = rankings.director_report(films).cache()
        sinks.write_report_csv(report, path("director_report"), rankings.DIRECTOR_REPORT_HEADERS, order_by=["rank"], mode="overwrite")
        n = report.count()
        report.unpersist()
        return {"director_report": n}

    def partners():
        frequent = collaborations.frequent_pairs(
            collaborations.pair_counts(collaborations.actor_director_pairs(films))
        ).cache()
        sinks.write_report_csv(
            frequent.select("director_name", "actor_name", "counts"),
            path("collaboration_report"),
            collaborations.COLLABORATION_REPORT_HEADERS,
            order_by=["pos"],
            mode="overwrite",
            one_file=False,
        )
        n = frequent.count()
        frequent.unpersist()
        return {"collaboration_report": n}

    def yearly():
        trend = trends.yearly_trend(films).cache()
        report = trends.yearly_report(trend)
        sinks.write_report_csv(report, path("yearly_report"), trends.YEARLY_REPORT_HEADERS, order_by=["year"], mode="overwrite")
        series = trends.trend_series(trend)
        sinks.write_parquet(series, path("trend_series"), mode="overwrite")
        counts = {"yearly_report": report.count(), "trend_series": series.count()}
        trend.unpersist()
        return counts

    def histogram():
        bins = trends.year_histogram(films)
        sinks.write_parquet(bins, path("year_histogram"), mode="overwrite")
        return {"year_histogram": spark.read.parquet(path("year_histogram")).count()}

    def keyword_outputs():
        corpus = keywords.cohort_keyword_corpus(films)
        sinks.write_lines(corpus, path("cohort_keyword_corpus"), column="text", partition_by=("era", "band"), mode="overwrite")
        stems = keywords.cohort_stem_corpus(corpus)
        stem_lines = stems.select("era", "band", F.array_join("stems", " ").alias("line"))
        sinks.write_lines(stem_lines, path("cohort_stem_corpus"), partition_by=("era", "band"), mode="overwrite")
        sinks.write_parquet(keywords.keyword_trends(corpus), path("keyword_trends_table"), mode="overwrite")
        words = spark.read.parquet(path("keyword_trends_table"))
        lines = words.select("era", "band", F.format_string("%s\t%d", "word", "counts").alias("line"))
        sinks.write_lines(lines, path("keyword_trends"), partition_by=("era", "band"), mode="overwrite")
        return {
            "cohort_keyword_corpus": corpus.count(),
            "cohort_stem_corpus": stems.count(),
            "keyword_trends": words.count(),
        }

    steps = [
        keyword_outputs, actors, partners, yearly, directors, quarantine, people, info, year_text, histogram,
        films_count,
    ]
    counts: dict[str, int] = {}
    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        for result in pool.map(lambda step: step(), steps):
            counts.update(result)
    listing = [(name, counts[name]) for name in REPORT_ORDER]
    return spark.createDataFrame(listing, "output string, rows bigint")
