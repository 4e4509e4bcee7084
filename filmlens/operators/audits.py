"""Audits of the catalogue: what revisions changed, what votes saw, and broken references."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlens import schemas
from filmlens.operators.changes import CURRENT_CTE, MOVIE_HISTORY_SQL, distinct_revisions, film_states
from filmlens.operators.lineage import cut_lineage
from filmlens.operators.ordering import number_within_keys


def catalogue_change_log(movies: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every field that a revision changed, with its old and new value.

    A revision is compared with the film's version before it, found by a join
    on the version number, so a film with a long history is split over tasks.
    """
    names = [f.name for f in schemas.MOVIE_IMAGE_FIELDS]
    image = F.struct(*names).alias("image")
    base = movies.dropDuplicates(["id"]).select("id", F.lit(1).alias("next"), image)
    new = distinct_revisions(revisions).select("id", "revision_id", "op", "changed_at", image)
    new = cut_lineage(number_within_keys(new, ["id"], [F.col("changed_at"), F.col("revision_id")], "version"))
    before = new.select("id", (F.col("version") + 1).alias("next"), "image").unionByName(base)
    before = before.select(F.col("id").alias("_id"), "next", F.col("image").alias("old"))
    pairs = new.join(before, (F.col("id") == F.col("_id")) & (F.col("version") == F.col("next")), "left")

    def change(field: T.StructField):
        old, now = F.col(f"old.{field.name}"), F.col(f"image.{field.name}")
        text = isinstance(field.dataType, T.StringType)
        values = [(old if text else F.lit(None)).cast("string"), (now if text else F.lit(None)).cast("string")]
        values += [(F.lit(None) if text else old).cast("double"), (F.lit(None) if text else now).cast("double")]
        titles = ["old_text", "new_text", "old_number", "new_number"]
        entry = F.struct(F.lit(field.name).alias("field"), *[v.alias(t) for v, t in zip(values, titles)])
        return F.when(~old.eqNullSafe(now), entry)

    changes = F.explode(F.array_compact(F.array(*map(change, schemas.MOVIE_IMAGE_FIELDS)))).alias("c")
    return pairs.select("revision_id", "id", "op", "changed_at", changes).select(
        "revision_id", "c.field", "id", "op", "changed_at", "c.old_text", "c.new_text", "c.old_number", "c.new_number"
    )


def votes_as_of_catalogue(votes: DataFrame, history: DataFrame) -> DataFrame:
    """Every vote event with the film version, rating and vote count shown when it was cast.

    Votes and versions are sorted into one timeline per film, cut into ranges
    so that a film with very many votes spreads over tasks.  A vote takes the
    latest version before it in its range, or else the last one of the ranges
    before.
    """
    shown = F.struct("version", F.col("vote_average").alias("shown_rating"), F.col("vote_count").alias("shown_votes"))
    versions = history.select(
        F.col("id").alias("movie_id"), F.col("valid_from").alias("at"), shown.alias("shown"),
        F.lit(None).cast("bigint").alias("vote_id"), F.lit(None).cast("double").alias("rating"),
    )
    events = votes.dropDuplicates(["vote_id"]).select(
        "movie_id", F.col("voted_at").alias("at"), F.lit(None).cast(versions.schema["shown"].dataType).alias("shown"),
        "vote_id", "rating",
    )
    # At equal times versions come first; NULL times (base rows) come before all others.
    order = [F.col("movie_id"), F.col("at"), F.col("vote_id")]
    timeline = cut_lineage(
        versions.unionByName(events).repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    so_far = Window.partitionBy("movie_id", "_range").orderBy("at", "vote_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = timeline.withColumn("shown", F.max("shown").over(so_far)).where("vote_id is not null")
    last = timeline.groupBy("movie_id", "_range").agg(F.max("shown").alias("last"))
    earlier = Window.partitionBy("movie_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    last = last.withColumn("last", F.max("last").over(earlier)).where("last is not null")
    found = F.coalesce("shown", "last")
    return placed.join(last, ["movie_id", "_range"], "left").select(
        "vote_id", "movie_id", "rating", F.col("at").alias("voted_at"),
        *[found[c].alias(c) for c in ("version", "shown_rating", "shown_votes")],
    )


def broken_references(
    movies: DataFrame, revisions: DataFrame, credits: DataFrame, votes: DataFrame, users: DataFrame
) -> DataFrame:
    """Film and user ids that credits and votes refer to but that don't exist."""
    states = cut_lineage(film_states(movies, revisions))
    live, gone = states.where("op != 'delete'").select("id"), states.where("op = 'delete'").select("id")

    def missing(rows: DataFrame, reference: str, column: str, row_id: str, known: DataFrame) -> DataFrame:
        absent = rows.select(F.col(column).alias("id")).distinct().join(known, "id", "left_anti")
        named = rows.select(F.col(column).alias("id"), F.col(row_id).alias("row")).join(absent, "id", "left_semi")
        counted = named.groupBy("id").agg(F.count_distinct("row").alias("affected"))
        return counted.select(F.lit(reference).alias("reference"), "id", "affected")

    films = missing(credits, "credits.movie_id", "movie_id", "movie_id", live).unionByName(
        missing(votes, "votes.movie_id", "movie_id", "vote_id", live)
    )
    films = films.join(gone.withColumn("state", F.lit("deleted")), "id", "left").fillna("unknown", ["state"])
    accounts = missing(votes, "votes.user_id", "user_id", "vote_id", users.select(F.col("user_id").alias("id")))
    rows = films.unionByName(accounts.withColumn("state", F.lit("unknown")))
    return rows.select("reference", F.col("id").alias("missing_id"), "affected", "state")


# Equivalent SQL (DuckDB) over the raw tables.


def _field_changes_sql(field: T.StructField) -> str:
    text = isinstance(field.dataType, T.StringType)
    old, new = f"old.{field.name}", f"new.{field.name}"
    texts = f"{old}, {new}" if text else "CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)"
    numbers = "CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)" if text else f"CAST({old} AS DOUBLE), CAST({new} AS DOUBLE)"
    return (
        f"SELECT revision_id, '{field.name}', id, op, changed_at, {texts}, {numbers} "
        f"FROM p WHERE revision_id IS NOT NULL AND {old} IS DISTINCT FROM {new}"
    )


_IMAGE_SQL = f"struct_pack({', '.join(f'{f.name} := {f.name}' for f in schemas.MOVIE_IMAGE_FIELDS)})"

CATALOGUE_CHANGE_LOG_SQL = f"""WITH v AS (
  SELECT id, NULL AS revision_id, 'base' AS op, NULL AS changed_at, {_IMAGE_SQL} AS new
  FROM (SELECT DISTINCT ON (id) * FROM movies)
  UNION ALL
  SELECT id, revision_id, op, changed_at, {_IMAGE_SQL} FROM (SELECT DISTINCT ON (revision_id) * FROM movie_revisions)
),
p AS (SELECT *, lag(new) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST, revision_id) AS old FROM v),
c(revision_id, field, id, op, changed_at, old_text, new_text, old_number, new_number) AS (
{" UNION ALL ".join(map(_field_changes_sql, schemas.MOVIE_IMAGE_FIELDS))}
)
SELECT * FROM c"""

VOTES_AS_OF_CATALOGUE_SQL = f"""WITH h AS ({MOVIE_HISTORY_SQL})
SELECT e.vote_id, e.movie_id, e.rating, e.voted_at, h.version, h.vote_average AS shown_rating, h.vote_count AS shown_votes
FROM (SELECT DISTINCT ON (vote_id) * FROM votes) e
LEFT JOIN h ON h.id = e.movie_id AND (h.valid_from IS NULL OR h.valid_from <= e.voted_at)
QUALIFY row_number() OVER (PARTITION BY e.vote_id ORDER BY h.version DESC NULLS LAST) = 1"""

BROKEN_REFERENCES_SQL = f"""WITH {CURRENT_CTE},
r AS (
  SELECT DISTINCT 'credits.movie_id' AS reference, movie_id AS missing_id, movie_id AS row FROM credits
  UNION ALL SELECT DISTINCT 'votes.movie_id', movie_id, vote_id FROM votes
)
SELECT reference, missing_id, count(*) AS affected,
  CASE WHEN missing_id IN (SELECT id FROM f_latest UNION SELECT id FROM movies) THEN 'deleted' ELSE 'unknown' END AS state
FROM r WHERE missing_id NOT IN (SELECT id FROM current_movies) GROUP BY reference, missing_id
UNION ALL
SELECT 'votes.user_id', user_id, count(DISTINCT vote_id), 'unknown' FROM votes
WHERE user_id NOT IN (SELECT user_id FROM users) GROUP BY user_id"""
