"""Declared schemas of the raw catalogue tables and of the flat films table.

Every reader in the library binds to these schemas instead of inferring one,
so a file with a missing or reordered column fails loudly instead of
silently producing a different table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns that hold JSON text in the raw film rows, in table order.
MOVIE_JSON_COLUMNS = (
    "genres",
    "keywords",
    "production_companies",
    "production_countries",
    "spoken_languages",
)

# Columns that hold JSON text in the raw credits rows.
CREDIT_JSON_COLUMNS = ("cast", "crew")

MOVIE_IMAGE_FIELDS = [
    T.StructField("budget", T.LongType()),
    T.StructField("genres", T.StringType()),
    T.StructField("homepage", T.StringType()),
    T.StructField("keywords", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("production_companies", T.StringType()),
    T.StructField("production_countries", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("runtime", T.DoubleType()),
    T.StructField("spoken_languages", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("tagline", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
]

MOVIES = T.StructType([T.StructField("id", T.LongType())] + MOVIE_IMAGE_FIELDS)

MOVIE_COLUMNS = tuple(MOVIES.fieldNames())

CREDITS = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("cast", T.StringType()),
        T.StructField("crew", T.StringType()),
    ]
)

MOVIE_REVISIONS = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
    + MOVIE_IMAGE_FIELDS
)

VOTES = T.StructType(
    [
        T.StructField("vote_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("voted_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("signed_up_at", T.TimestampType()),
        T.StructField("country", T.StringType()),
    ]
)

RAW_TABLES = {
    "movies": MOVIES,
    "credits": CREDITS,
    "movie_revisions": MOVIE_REVISIONS,
    "votes": VOTES,
    "users": USERS,
}

# The flat one-row-per-film table that every analysis reads.
FILMS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("movie_title", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("tagline", T.StringType()),
        T.StructField("homepage", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("title_year", T.IntegerType()),
        T.StructField("budget", T.LongType()),
        T.StructField("gross", T.LongType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("num_voted_users", T.LongType()),
        T.StructField("genres", T.StringType()),
        T.StructField("plot_keywords", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("director_name", T.StringType()),
        T.StructField("actor_1_name", T.StringType()),
        T.StructField("actor_2_name", T.StringType()),
        T.StructField("actor_3_name", T.StringType()),
    ]
)

FILM_COLUMNS = tuple(FILMS.fieldNames())

# The people-and-text half of the films table, as exported for SQL analysis.
PEOPLE_COLUMNS = (
    "actor_1_name",
    "actor_2_name",
    "actor_3_name",
    "overview",
    "plot_keywords",
    "movie_title",
    "movie_id",
    "tagline",
)

PEOPLE_HALF = T.StructType(
    [T.StructField(c, T.LongType() if c == "movie_id" else T.StringType()) for c in PEOPLE_COLUMNS]
)

# The film-facts half: id plus every films column that is not in the people half.
INFO_COLUMNS = tuple(
    c for c in FILM_COLUMNS if c not in set(PEOPLE_COLUMNS) - {"movie_id"}
)

INFO_HALF = T.StructType([f for f in FILMS.fields if f.name in INFO_COLUMNS])
