"""Raw CSV exports and JSON cells: quoting, strict and lenient parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from filmlens.functions import nested
from filmlens.functions.dates import parse_iso_date
from filmlens.operators import catalog
from filmlens.sources.tables import read_credits_csv, read_movies_csv

# A made-up two-film export: an overview with doubled quotes, a comma and a
# line break, JSON list cells, a malformed cell and a non-ISO date.
MOVIES_CSV = (
    "budget,genres,homepage,id,keywords,original_language,original_title,overview,popularity,"
    "production_companies,production_countries,release_date,revenue,runtime,spoken_languages,status,"
    "tagline,title,vote_average,vote_count\n"
    '10,"[{""id"": 1, ""name"": ""Drama""}]",,7,"[{""id"": 2, ""name"": ""cats""}, {""id"": 3}]",en,Lee,'
    '"A ""quoted"" plot, with a comma\nand a new line",1.5,[],"[{""iso_3166_1"": ""US"", ""name"": ""USA""}]",'
    '1916-09-04,0,197,"[{""iso_639_1"": ""en"", ""name"": ""English""}]",Released,,"Lee, Jr.",7.4,12\n'
    '5,[{,,8,[],en,Bad,plain,0.1,[],[],03/14/2011,0,90,[],Released,,Bad,5.0,1\n'
)

CREDITS_CSV = (
    "movie_id,title,cast,crew\n"
    '7,Lee,"[{""id"": 1, ""name"": ""Lead""}, {""id"": 2, ""name"": ""Lee, Jr.""}]",'
    '"[{""job"": ""director"", ""name"": ""Eli""}, {""job"": ""Director"", ""name"": ""Dot""}]"\n'
)


@pytest.fixture()
def raw(spark, tmp_path):
    movies_path = tmp_path / "movies.csv"
    credits_path = tmp_path / "credits.csv"
    movies_path.write_text(MOVIES_CSV, encoding="utf-8")
    credits_path.write_text(CREDITS_CSV, encoding="utf-8")
    return read_movies_csv(spark, str(movies_path)), read_credits_csv(spark, str(credits_path))


def test_csv_keeps_quoted_multiline_values(raw):
    movies, _ = raw
    row = movies.where("id = 7").first()
    assert row.overview == 'A "quoted" plot, with a comma\nand a new line'
    assert row.title == "Lee, Jr."
    assert row.vote_count == 12 and row.budget == 10


def test_normalize_from_csv_and_quarantine(raw):
    movies, credits = raw
    films = {r.id: r for r in catalog.normalize_films(movies, credits).collect()}
    assert set(films) == {7}
    film = films[7]
    assert film.genres == "Drama" and film.plot_keywords == "cats"
    assert film.country == "USA" and film.language == "English"
    assert film.director_name == "Dot"
    assert (film.actor_1_name, film.actor_2_name, film.actor_3_name) == ("Lee, Jr.", None, None)
    assert film.year == 1916
    bad = {(r.source, r.id, r.field) for r in catalog.quarantine_rows(movies, credits).collect()}
    assert bad == {("movies", 8, "genres"), ("movies", 8, "release_date")}


def test_strict_parsing_raises_and_lenient_gives_null(spark):
    df = spark.createDataFrame([("[{",), ("x",)], "s string")
    lenient = df.select(nested.parse_json_list("s").alias("j"), parse_iso_date("s").alias("d")).collect()
    assert all(r.j is None and r.d is None for r in lenient)
    other = spark.createDataFrame([("[1, 2]",), ("",), ('[{"id": 1}]',)], "s string")
    parsed = [r.j for r in other.select(nested.join_names(nested.parse_json_list("s")).alias("j")).collect()]
    assert parsed == ["", None, ""]
    with pytest.raises(Exception):
        df.select(nested.parse_json_list("s", strict=True)).collect()
    with pytest.raises(Exception):
        df.select(parse_iso_date(F.col("s"), strict=True)).collect()
