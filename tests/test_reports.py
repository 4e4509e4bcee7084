"""The all-reports run, and the exact files the report writers produce."""

from __future__ import annotations

import glob
import inspect
import json
import os

from pyspark.sql import functions as F

from conftest import data_dir
from filmlens.plans import jobs
from filmlens.plans.reports import REPORT_ORDER, run_all_reports
from filmlens.sources import sinks


def _part_lines(folder: str, pattern: str = "part-*") -> list[str]:
    lines: list[str] = []
    for name in sorted(glob.glob(os.path.join(folder, "**", pattern), recursive=True)):
        with open(name, encoding="utf-8") as f:
            lines.extend(f.read().split("\n")[:-1])
    return lines


def test_run_all_reports_counts_match_each_query(spark, tmp_path):
    folder = data_dir("odd")
    out = str(tmp_path / "all")
    listing = {r.output: r.rows for r in run_all_reports(spark, folder, out).collect()}
    assert list(listing) == list(REPORT_ORDER)
    for name in REPORT_ORDER:
        job = getattr(jobs, name)
        extra = [str(tmp_path / name)] if "output_dir" in inspect.signature(job).parameters else []
        assert job(spark, folder, *extra).count() == listing[name], name
    # A rerun over the same folder replaces every output and lists the same counts.
    again = {r.output: r.rows for r in run_all_reports(spark, folder, out).collect()}
    assert again == listing


def test_report_csv_dialect(spark, tmp_path):
    # Made-up rows exercising quoting: a comma, the quote character and a NULL.
    rows = [("a, b", 1, None), ("pipe|name", 2, 2.5), ("plain", 3, 5.0e7)]
    df = spark.createDataFrame(rows, "name string, n long, x double")
    target = str(tmp_path / "report")
    sinks.write_report_csv(df, target, ("Name", "Count", "Name"), order_by=["n"])
    lines = _part_lines(target)
    assert lines == ["Name,Count,Name", "|a, b|,1,None", "|pipe||name|,2,2.5", "plain,3,5.0E7"]


def test_long_reports_are_sorted_part_files(spark, tmp_path):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("n"), F.lit("x").alias("name")).repartition(4)
    target = tmp_path / "report"
    merging = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sinks.write_report_csv(df, str(target), ("Number", "Name"), order_by=["n"], one_file=False)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merging)
    parts = [p.read_text().splitlines() for p in sorted(target.glob("part-*"))]
    assert len(parts) > 1 and all(lines[0] == "Number,Name" for lines in parts)
    assert [line for lines in parts for line in lines[1:]] == [f"{n},x" for n in range(5000)]


def test_year_text_lines(spark, tmp_path):
    df = spark.createDataFrame([(1, 1916), (2, None), (3, 2017)], "id long, year int")
    target = str(tmp_path / "years")
    sinks.write_lines(df.select(sinks.year_line(F.col("year")).alias("line")).coalesce(1), target)
    assert sorted(_part_lines(target)) == sorted(["1916", " nan", "2017"])


def test_jsonl_keeps_nulls_and_writes_dates_as_epoch_ms(spark, tmp_path):
    df = spark.createDataFrame([(7, "1916-09-04", None)], "id long, d string, t string").select(
        "id", F.to_date("d").alias("release_date"), "t"
    )
    target = str(tmp_path / "json")
    sinks.write_jsonl(df.coalesce(1), target)
    (line,) = _part_lines(target)
    assert json.loads(line) == {"id": 7, "release_date": -1682812800000, "t": None}


def test_rejoined_halves_equal_the_films_table(spark, tmp_path):
    folder = data_dir("odd")
    joined = jobs.rejoin_film_halves(spark, folder, str(tmp_path / "halves"))
    films = jobs.films(spark, folder)
    cols = [c for c in films.columns]
    assert sorted(map(tuple, joined.select(*cols).collect()), key=repr) == sorted(
        map(tuple, films.collect()), key=repr
    )
    assert joined.where(F.col("id") != F.col("movie_id")).count() == 0
    assert spark.sql("SELECT count(*) AS n FROM films_joined").first().n == films.count()
