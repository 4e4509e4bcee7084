"""Tables for a film site: a search index, a directory of people and the best films."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlens.functions import nested
from filmlens.functions.stats import exact_mean, exact_mean_sql
from filmlens.functions.text import extract_words
from filmlens.operators.catalog import FILMS_CTE, credit_row_is_valid, films_cte
from filmlens.operators.changes import CURRENT_CTE
from filmlens.operators.lineage import cut_lineage
from filmlens.operators.votes import VOTE_TOTALS_SQL

# Votes that the mean of all films counts for in a film's score.
PRIOR_VOTES = 500
BEST_FILMS = 10


def _entries(**fields: T.DataType) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(name, kind) for name, kind in fields.items()]))


CAST_ROLES = _entries(id=T.LongType(), name=T.StringType())
CAST_CHARACTERS = _entries(id=T.LongType(), name=T.StringType(), character=T.StringType())
CREW_JOBS = _entries(id=T.LongType(), name=T.StringType(), job=T.StringType())


def best_films_by_genre(films: DataFrame, prior_votes: int = PRIOR_VOTES) -> DataFrame:
    """The ten best films of every genre, by a mean that few votes can't move far from the average."""
    rated = cut_lineage(
        films.where("vote_average is not null and num_voted_users > 0").select(
            "id", F.col("movie_title").alias("title"), "genres", "vote_average", "num_voted_users"
        )
    )
    mean = rated.select(exact_mean("vote_average")).scalar()
    votes = F.col("num_voted_users")
    score = (votes * F.col("vote_average") + F.lit(float(prior_votes)) * mean) / (votes + prior_votes)
    genre = F.explode(F.array_distinct(F.filter(F.split("genres", r"\|"), lambda g: g != F.lit(""))))
    # Spark keeps the first ten of each genre in every task before it shuffles.
    best = Window.partitionBy("genre").orderBy(F.desc("score"), F.asc("id"))
    ranked = rated.select(genre.alias("genre"), "id", "title", score.alias("score")).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= BEST_FILMS).select("genre", "rank", "id", "title", "score")


def people_directory(films: DataFrame, credits: DataFrame) -> DataFrame:
    """One row per person id of all cast and crew lists, with name, film counts and active years."""
    cast, crew = nested.parse_json_list("cast", CAST_ROLES), nested.parse_json_list("crew", CREW_JOBS)

    def person(acted: bool):
        def fields(e):
            directed = F.lit(False) if acted else F.coalesce(e["job"] == "Director", F.lit(False))
            flags = [F.lit(acted).alias("acted"), F.lit(not acted).alias("crewed"), directed.alias("directed")]
            return F.struct(e["id"].alias("person_id"), e["name"].alias("name"), *flags)

        return fields

    none = F.array()
    people = F.concat(
        F.coalesce(F.transform(cast, person(True)), none), F.coalesce(F.transform(crew, person(False)), none)
    )
    lists = credits.where(credit_row_is_valid()).select(F.col("movie_id").alias("id"), people.alias("people"))
    lists = lists.dropDuplicates(["id"]).join(films.select("id", "year"), "id")
    entries = cut_lineage(lists.select("id", "year", F.explode("people").alias("p")).select("id", "year", "p.*"))
    entries = entries.where("person_id is not null")
    names = entries.where("name is not null").groupBy("person_id", "name").agg(F.count("*").alias("n"))
    names = names.groupBy("person_id").agg(F.min(F.struct(F.negative("n").alias("n"), "name"))["name"].alias("name"))
    roles = ("acted", "crewed", "directed")
    once = entries.groupBy("person_id", "id").agg(F.first("year").alias("year"), *[F.max(r).alias(r) for r in roles])
    totals = once.groupBy("person_id").agg(
        *[F.count_if(r).alias(r) for r in roles], F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    return totals.join(names, "person_id", "left").select("person_id", "name", *roles, "first_year", "last_year")


def plot_search_index(films: DataFrame) -> DataFrame:
    """Words of titles, taglines and overviews per film, with their tf-idf weight."""
    words = F.concat(*[extract_words(c) for c in ("movie_title", "tagline", "overview")])
    found = films.select("id", F.explode(words).alias("word"))
    postings = cut_lineage(found.groupBy("word", "id").agg(F.count("*").alias("occurrences")))
    total = postings.select(F.count_distinct("id")).scalar()
    holders = postings.groupBy("word").agg(F.count("*").alias("films"))
    weight = F.col("occurrences") * F.ln(total / F.col("films"))
    return postings.join(holders, "word").select("word", "id", "occurrences", "films", weight.alias("weight"))


def film_documents(films: DataFrame, movies: DataFrame, credits: DataFrame, totals: DataFrame) -> DataFrame:
    """One nested document per film: its genres, all directors, the full cast and its live rating.

    ``movies`` holds the raw rows behind ``films``, one per id.  Missing and
    empty lists give empty arrays; genres and directors without a name are
    left out.
    """

    def names(entries):
        return F.coalesce(F.filter(F.transform(entries, lambda e: e["name"]), lambda n: n.isNotNull()), F.array())

    crew = F.filter(nested.parse_json_list("crew", CREW_JOBS), lambda e: e["job"] == "Director")
    cast = F.transform(
        nested.parse_json_list("cast", CAST_CHARACTERS),
        lambda e: F.struct(e["id"].alias("person_id"), e["name"].alias("name"), e["character"].alias("character")),
    )
    people = credits.where(credit_row_is_valid()).select(
        F.col("movie_id").alias("id"), names(crew).alias("directors"), F.coalesce(cast, F.array()).alias("cast")
    )
    genres = movies.select("id", names(nested.parse_json_list("genres")).alias("genres"))
    rated = totals.select(F.col("movie_id").alias("id"), "voters", "mean_rating")
    joined = films.select("id", F.col("movie_title").alias("title"), "release_date").join(genres, "id")
    joined = joined.join(people.dropDuplicates(["id"]), "id", "left").join(rated, "id", "left")
    return joined.select(
        "id", "title", "release_date", "genres",
        *[F.coalesce(c, F.array()).alias(c) for c in ("directors", "cast")],
        F.coalesce("voters", F.lit(0)).alias("voters"), "mean_rating",
    )


# Equivalent SQL (DuckDB) over the raw tables.

FILM_DOCUMENTS_SQL = f"""WITH {CURRENT_CTE}, {films_cte('current_movies')}, t AS ({VOTE_TOTALS_SQL})
SELECT f.id, f.movie_title AS title, f.release_date,
  coalesce([x->>'$.name' FOR x IN CAST(NULLIF(m.genres, '') AS JSON[]) IF (x->>'$.name') IS NOT NULL], []) AS genres,
  coalesce([x->>'$.name' FOR x IN CAST(NULLIF(c.crew, '') AS JSON[])
    IF (x->>'$.job') = 'Director' AND (x->>'$.name') IS NOT NULL], []) AS directors,
  coalesce([{{'person_id': CAST(x->>'$.id' AS BIGINT), 'name': x->>'$.name', 'character': x->>'$.character'}}
    FOR x IN CAST(NULLIF(c."cast", '') AS JSON[])], []) AS "cast",
  coalesce(t.voters, 0) AS voters, t.mean_rating
FROM films f JOIN current_movies m USING (id) LEFT JOIN f_valid_credits c ON c.movie_id = f.id LEFT JOIN t ON t.movie_id = f.id"""

BEST_FILMS_BY_GENRE_SQL = f"""WITH {FILMS_CTE},
r AS (SELECT * FROM films WHERE vote_average IS NOT NULL AND num_voted_users > 0),
m AS (SELECT {exact_mean_sql("vote_average")} AS c FROM r),
g AS (
  SELECT DISTINCT unnest(string_split(genres, '|')) AS genre, id, movie_title AS title,
    (num_voted_users * vote_average + {PRIOR_VOTES} * c) / (num_voted_users + {PRIOR_VOTES}) AS score
  FROM r, m
)
SELECT genre, CAST(row_number() OVER b AS INTEGER) AS rank, id, title, score FROM g WHERE genre <> ''
WINDOW b AS (PARTITION BY genre ORDER BY score DESC, id) QUALIFY row_number() OVER b <= {BEST_FILMS}"""

PEOPLE_DIRECTORY_SQL = f"""WITH {FILMS_CTE},
e AS (
  SELECT movie_id, x, true AS acted FROM (SELECT movie_id, unnest(CAST(NULLIF("cast", '') AS JSON[])) AS x FROM f_valid_credits)
  UNION ALL
  SELECT movie_id, x, false FROM (SELECT movie_id, unnest(CAST(NULLIF(crew, '') AS JSON[])) AS x FROM f_valid_credits)
),
p AS (
  SELECT f.id, f.year, CAST(json_extract_string(x, '$.id') AS BIGINT) AS person_id, json_extract_string(x, '$.name') AS name,
    acted, NOT acted AND json_extract_string(x, '$.job') = 'Director' AS directed
  FROM e JOIN films f ON f.id = e.movie_id
),
n AS (
  SELECT person_id, name FROM (SELECT person_id, name, count(*) AS n FROM p WHERE name IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY n DESC, name) = 1
)
SELECT person_id, any_value(n.name) AS name, count(DISTINCT id) FILTER (WHERE acted) AS acted,
  count(DISTINCT id) FILTER (WHERE NOT acted) AS crewed, count(DISTINCT id) FILTER (WHERE directed) AS directed,
  min(year) AS first_year, max(year) AS last_year
FROM p LEFT JOIN n USING (person_id) WHERE person_id IS NOT NULL GROUP BY person_id"""

PLOT_SEARCH_INDEX_SQL = f"""WITH {FILMS_CTE},
w AS (
  SELECT id, lower(unnest(regexp_extract_all(concat_ws(' ', movie_title, tagline, overview), '[\\p{{L}}\\p{{N}}_'']+'))) AS word
  FROM films
),
p AS (SELECT word, id, count(*) AS occurrences FROM w GROUP BY word, id)
SELECT word, id, occurrences, count(*) OVER (PARTITION BY word) AS films,
  occurrences * ln((SELECT count(DISTINCT id) FROM p) / count(*) OVER (PARTITION BY word)) AS weight
FROM p"""
