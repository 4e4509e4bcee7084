"""Ingest: validate raw film and credit rows and flatten them into one row per film.

The raw catalogue keeps lists (genres, keywords, countries, languages,
companies, cast, crew) as JSON text.  :func:`normalize_films` parses them
with built-in expressions and attaches each film's director and billed
actors by film id.  Rows whose JSON or release date is malformed are
listed by :func:`quarantine_rows` and kept out of the films table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlens import schemas
from filmlens.functions import nested
from filmlens.functions.dates import date_text_is_valid, parse_iso_date

# Zero-based cast positions of the three billed actors.  Position 0 is
# skipped: the flat table names the three cast members after the first.
BILLED_POSITIONS = (1, 2, 3)


def distinct_movies(movies: DataFrame) -> DataFrame:
    """One row per film id.  Rows sharing an id are copies of one record."""
    return movies.dropDuplicates(["id"])


def _movie_checks() -> list[tuple[str, Column]]:
    checks = [(c, nested.json_cell_is_valid(c)) for c in schemas.MOVIE_JSON_COLUMNS]
    checks.append(("release_date", date_text_is_valid("release_date")))
    return checks


def _credit_checks() -> list[tuple[str, Column]]:
    return [(c, nested.json_cell_is_valid(c)) for c in schemas.CREDIT_JSON_COLUMNS]


def movie_row_is_valid() -> Column:
    """True when every JSON cell and the release date of a film row are valid."""
    ok = F.lit(True)
    for _, check in _movie_checks():
        ok = ok & check
    return ok


def credit_row_is_valid() -> Column:
    ok = F.lit(True)
    for _, check in _credit_checks():
        ok = ok & check
    return ok


def _failures(df: DataFrame, source: str, key: str, checks: list[tuple[str, Column]]) -> DataFrame:
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("field"), F.col(f"`{name}`").alias("value"), ok.alias("ok"))
            for name, ok in checks
        ]
    )
    return (
        df.select(F.col(key).alias("id"), F.explode(entries).alias("check"))
        .where(~F.col("check.ok"))
        .select(
            F.lit(source).alias("source"),
            "id",
            F.col("check.field").alias("field"),
            F.col("check.value").alias("value"),
        )
        .dropDuplicates(["id", "field"])
    )


def quarantine_movie_rows(movies: DataFrame) -> DataFrame:
    """Malformed JSON cells or release dates of film rows, one row per (source, id, field)."""
    return _failures(movies, "movies", "id", _movie_checks())


def quarantine_credit_rows(credits: DataFrame) -> DataFrame:
    """Malformed cast or crew cells of credits rows, one row per (source, id, field)."""
    return _failures(credits, "credits", "movie_id", _credit_checks())


def quarantine_rows(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Every malformed JSON cell or release date, one row per (source, id, field).

    ``value`` is the failing text as given.  Missing and empty text never fail.
    """
    return quarantine_movie_rows(movies).unionByName(quarantine_credit_rows(credits))


def film_columns(strict: bool = False) -> list[Column]:
    """Flat film columns computed from one raw movies row."""
    release = parse_iso_date("release_date", strict=strict)

    def names(c: str) -> Column:
        return nested.join_names(nested.parse_json_list(c, nested.NAMED, strict))

    def first(c: str) -> Column:
        return nested.first_name(nested.parse_json_list(c, nested.NAMED, strict))

    return [
        F.col("id"),
        F.col("title").alias("movie_title"),
        F.col("original_title"),
        F.col("overview"),
        F.col("tagline"),
        F.col("homepage"),
        F.col("status"),
        release.alias("release_date"),
        F.year(release).alias("year"),
        F.year(release).alias("title_year"),
        F.col("budget"),
        F.col("revenue").alias("gross"),
        F.col("runtime").alias("duration"),
        F.col("popularity"),
        F.col("vote_average"),
        F.col("vote_count").alias("num_voted_users"),
        names("genres").alias("genres"),
        names("keywords").alias("plot_keywords"),
        first("production_countries").alias("country"),
        first("spoken_languages").alias("language"),
    ]


def people_columns(positions: tuple[int, ...] = BILLED_POSITIONS, strict: bool = False) -> list[Column]:
    """Director and billed actors computed from one raw credits row."""
    cast = nested.parse_json_list("cast", nested.CAST, strict)
    crew = nested.parse_json_list("crew", nested.CREW, strict)
    cols = [F.col("movie_id"), nested.first_with_job(crew, "Director").alias("director_name")]
    for slot, pos in enumerate(positions, start=1):
        cols.append(nested.name_at(cast, pos).alias(f"actor_{slot}_name"))
    return cols


def film_people(credits: DataFrame, positions: tuple[int, ...] = BILLED_POSITIONS) -> DataFrame:
    """Director and billed actors per film id, from valid credits rows only."""
    return credits.where(credit_row_is_valid()).select(*people_columns(positions)).dropDuplicates(["movie_id"])


def normalize_films(
    movies: DataFrame,
    credits: DataFrame,
    positions: tuple[int, ...] = BILLED_POSITIONS,
) -> DataFrame:
    """One flat, typed row per valid film, with its director and billed actors.

    Copies of a film row count once and rows failing validation are left out.
    Rows are parsed where they are read, so only flat columns are shuffled.
    Credits attach on film id; a film without a valid credits row gets NULL
    people.  Both sides are reduced to one row per id before the join, so the
    join is on unique keys and the aggregations' hash partitioning on id can
    be reused by it.
    """
    films = movies.where(movie_row_is_valid()).select(*film_columns()).dropDuplicates(["id"])
    people = film_people(credits, positions)
    joined = films.join(people, films["id"] == people["movie_id"], "left")
    return joined.select(*schemas.FILM_COLUMNS)


def people_half(films: DataFrame) -> DataFrame:
    """People and text columns of each film, keyed by ``movie_id``."""
    return films.select(*[F.col("id").alias("movie_id") if c == "movie_id" else F.col(c) for c in schemas.PEOPLE_COLUMNS])


def movie_info_half(films: DataFrame) -> DataFrame:
    """Film facts (ratings, money, dates, director), keyed by ``id``."""
    return films.select(*schemas.INFO_COLUMNS)


def rejoin_halves(people: DataFrame, info: DataFrame) -> DataFrame:
    """Inner-join the two halves on movie_id = id, keeping both key columns."""
    joined = info.join(people, info["id"] == people["movie_id"], "inner")
    info_cols = [info[c] for c in schemas.INFO_COLUMNS]
    people_cols = [people[c] for c in schemas.PEOPLE_COLUMNS if c != "movie_id"] + [people["movie_id"]]
    return joined.select(*info_cols, *people_cols)


# Equivalent SQL (DuckDB) over the raw tables registered as views ``movies``
# and ``credits``.  FILMS_CTE defines the relation ``films`` and can open the
# WITH list of any query over the flat table.


def _sql_json_ok(c: str) -> str:
    return f"coalesce({c} IS NULL OR {c} = '' OR json_type(CASE WHEN json_valid({c}) THEN {c} END) = 'ARRAY', false)"


_SQL_DATE_SHAPE = "regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"

_SQL_DATE_OK = (
    f"coalesce(release_date IS NULL OR release_date = '' OR ({_SQL_DATE_SHAPE} "
    "AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL), false)"
)

def films_cte(source: str = "movies") -> str:
    """CTE list defining ``films`` from a relation of raw movies rows."""
    return f"""
f_movies AS (SELECT DISTINCT ON (id) * FROM {source}),
f_valid AS (
  SELECT *,
    CASE WHEN {_SQL_DATE_SHAPE} THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS rd
  FROM f_movies
  WHERE {' AND '.join(_sql_json_ok(c) for c in schemas.MOVIE_JSON_COLUMNS)} AND {_SQL_DATE_OK}
),
f_credits AS (SELECT DISTINCT ON (movie_id) * FROM credits),
f_people AS (
  SELECT movie_id,
    json_extract_string(
      list_filter(CAST(NULLIF(crew, '') AS JSON[]), lambda e: json_extract_string(e, '$.job') = 'Director')[1],
      '$.name') AS director_name,
    json_extract_string(NULLIF("cast", ''), '$[1].name') AS actor_1_name,
    json_extract_string(NULLIF("cast", ''), '$[2].name') AS actor_2_name,
    json_extract_string(NULLIF("cast", ''), '$[3].name') AS actor_3_name
  FROM f_credits
  WHERE {_sql_json_ok('"cast"')} AND {_sql_json_ok('crew')}
),
f_valid_credits AS (
  SELECT * FROM f_credits WHERE {_sql_json_ok('"cast"')} AND {_sql_json_ok('crew')}
),
films AS (
  SELECT m.id, m.title AS movie_title, m.original_title, m.overview, m.tagline, m.homepage, m.status,
    m.rd AS release_date, CAST(year(m.rd) AS INTEGER) AS year, CAST(year(m.rd) AS INTEGER) AS title_year,
    m.budget, m.revenue AS gross, m.runtime AS duration, m.popularity, m.vote_average,
    m.vote_count AS num_voted_users,
    array_to_string(json_extract_string(NULLIF(m.genres, ''), '$[*].name'), '|') AS genres,
    array_to_string(json_extract_string(NULLIF(m.keywords, ''), '$[*].name'), '|') AS plot_keywords,
    json_extract_string(NULLIF(m.production_countries, ''), '$[0].name') AS country,
    json_extract_string(NULLIF(m.spoken_languages, ''), '$[0].name') AS language,
    p.director_name, p.actor_1_name, p.actor_2_name, p.actor_3_name
  FROM f_valid m LEFT JOIN f_people p ON p.movie_id = m.id
)"""


FILMS_CTE = films_cte()

NORMALIZE_FILMS_SQL = f"WITH {FILMS_CTE}\nSELECT * FROM films"


def _sql_failures(source: str, key: str, table: str, checks: dict[str, str]) -> str:
    parts = [
        f"SELECT '{source}' AS source, {key} AS id, '{field}' AS field, {col} AS value FROM {table} WHERE NOT {ok}"
        for field, (col, ok) in checks.items()
    ]
    return "\nUNION ALL\n".join(parts)


QUARANTINE_ROWS_SQL = f"""
WITH f_movies AS (SELECT DISTINCT ON (id) * FROM movies),
f_credits AS (SELECT DISTINCT ON (movie_id) * FROM credits)
{_sql_failures("movies", "id", "f_movies", {**{c: (c, _sql_json_ok(c)) for c in schemas.MOVIE_JSON_COLUMNS}, "release_date": ("release_date", _SQL_DATE_OK)})}
UNION ALL
{_sql_failures("credits", "movie_id", "f_credits", {"cast": ('"cast"', _sql_json_ok('"cast"')), "crew": ("crew", _sql_json_ok("crew"))})}
"""

PEOPLE_HALF_SQL = f"""WITH {FILMS_CTE}
SELECT actor_1_name, actor_2_name, actor_3_name, overview, plot_keywords, movie_title, id AS movie_id, tagline
FROM films"""

MOVIE_INFO_HALF_SQL = f"WITH {FILMS_CTE}\nSELECT {', '.join(schemas.INFO_COLUMNS)} FROM films"

REJOIN_FILM_HALVES_SQL = f"""WITH {FILMS_CTE}
SELECT {', '.join(schemas.INFO_COLUMNS)}, actor_1_name, actor_2_name, actor_3_name, overview, plot_keywords,
  movie_title, tagline, id AS movie_id
FROM films"""

RELEASE_YEAR_TEXT_SQL = f"""WITH {FILMS_CTE}
SELECT id, CASE WHEN year IS NULL THEN ' nan' ELSE lpad(CAST(year AS VARCHAR), 4, ' ') END AS line FROM films"""
