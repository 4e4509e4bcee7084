"""Actor and director rankings over the flat films table.

Names compare exactly (Spark's binary UTF-8 order, NULL first ascending);
different people who share a name count together.  Counting a name column
rather than rows gives the NULL group a count of 0, so a missing name never
ranks on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlens.functions.stats import exact_mean, exact_mean_sql
from filmlens.operators.catalog import FILMS_CTE
from filmlens.operators.ordering import top_k

ACTOR_SLOTS = ("actor_1_name", "actor_2_name", "actor_3_name")

# Rating that separates the high band (at or above) from the low band (below).
HIGH_RATING = 7.0


def billed_actors(films: DataFrame, *carry: str | Column) -> DataFrame:
    """Distinct (id, actor_name, *carry) rows of the three billed slots.

    The films table has one row per id, so de-duplicating the three slots
    inside each row gives the same rows as a distinct union of the slots,
    without a shuffle.  Empty slots collapse into one NULL actor per film.
    """
    slots = F.array_distinct(F.array(*ACTOR_SLOTS))
    return films.select("id", F.explode(slots).alias("actor_name"), *carry)


def actor_appearances(films: DataFrame) -> DataFrame:
    """Distinct (id, actor_name, vote_average) rows."""
    return billed_actors(films, "vote_average")


def rating_band(df: DataFrame, band: str | None, threshold: float = HIGH_RATING) -> DataFrame:
    """Rows of the 'high' (>= threshold) or 'low' (< threshold) band; NULL is neither."""
    if band is None:
        return df
    if band == "high":
        return df.where(F.col("vote_average") >= threshold)
    if band == "low":
        return df.where(F.col("vote_average") < threshold)
    raise ValueError(f"unknown rating band {band!r}")


def top_actors(appearances: DataFrame, k: int = 20, band: str | None = None) -> DataFrame:
    """The k actors with the most billed appearances, optionally within a band."""
    counts = (
        rating_band(appearances, band)
        .groupBy("actor_name")
        .agg(F.count("actor_name").alias("counts"))
    )
    ranked = top_k(counts, [F.desc("counts"), F.asc_nulls_first("actor_name")], k)
    return ranked.select(F.col("rank").cast("int"), "actor_name", "counts")


def top_directors(films: DataFrame, k: int = 10) -> DataFrame:
    """The k directors with the most films."""
    counts = films.groupBy("director_name").agg(F.count("director_name").alias("counts"))
    ranked = top_k(counts, [F.desc("counts"), F.asc_nulls_first("director_name")], k)
    return ranked.select(F.col("rank").cast("int"), "director_name", "counts")


def top_rated_directors(films: DataFrame, k: int = 10, min_films: int = 5) -> DataFrame:
    """The k directors with the highest mean rating among those with ``min_films`` films."""
    stats = (
        films.groupBy("director_name")
        .agg(
            exact_mean("vote_average").alias("rate"),
            F.count("director_name").alias("counts"),
        )
        .where(F.col("counts") >= min_films)
    )
    ranked = top_k(stats, [F.desc_nulls_last("rate"), F.asc_nulls_first("director_name")], k)
    return ranked.select(F.col("rank").cast("int"), "director_name", "rate", "counts")


def side_by_side(first: DataFrame, *others: tuple[DataFrame, dict[str, str]]) -> DataFrame:
    """Lay ranked lists next to each other by rank; the first sets the length.

    Each other list comes with a renaming of its columns.  The lists are top-k
    results of at most k rows, so they are broadcast.
    """
    out = first
    for df, names in others:
        renamed = df.select("rank", *[F.col(src).alias(dst) for src, dst in names.items()])
        out = out.join(F.broadcast(renamed), "rank", "left")
    return out


def actor_band_counts(appearances: DataFrame, threshold: float = HIGH_RATING) -> DataFrame:
    """Per actor, appearances overall and in the high and low bands, in one aggregate."""
    named = F.col("actor_name").isNotNull()
    rating = F.col("vote_average")
    return appearances.groupBy("actor_name").agg(
        F.count("actor_name").alias("counts"),
        F.count(F.when(named & (rating >= threshold), F.lit(1))).alias("high_counts"),
        F.count(F.when(named & (rating < threshold), F.lit(1))).alias("low_counts"),
        F.max(F.when(rating >= threshold, F.lit(1))).alias("_in_high"),
        F.max(F.when(rating < threshold, F.lit(1))).alias("_in_low"),
    )


def _ranked(counts: DataFrame, count_col: str, k: int) -> DataFrame:
    ranked = top_k(counts.withColumnRenamed(count_col, "_c"), [F.desc("_c"), F.asc_nulls_first("actor_name")], k)
    return ranked.select(F.col("rank").cast("int"), "actor_name", F.col("_c").alias("counts"))


def actor_report(appearances: DataFrame, k: int = 20) -> DataFrame:
    """Overall, high-rated and low-rated actor rankings side by side.

    The three rankings come from one aggregate over the appearances; an
    actor enters a band's ranking only when it has a film in that band.
    """
    counts = actor_band_counts(appearances)
    report = side_by_side(
        _ranked(counts, "counts", k),
        (
            _ranked(counts.where(F.col("_in_high") == 1), "high_counts", k),
            {"actor_name": "high_actor_name", "counts": "high_counts"},
        ),
        (
            _ranked(counts.where(F.col("_in_low") == 1), "low_counts", k),
            {"actor_name": "low_actor_name", "counts": "low_counts"},
        ),
    )
    return report.select(
        "rank", "actor_name", "counts", "high_actor_name", "high_counts", "low_actor_name", "low_counts"
    )


def director_report(films: DataFrame, k: int = 10, min_films: int = 5) -> DataFrame:
    """Busiest and best-rated directors side by side."""
    report = side_by_side(
        top_directors(films, k),
        (
            top_rated_directors(films, k, min_films),
            {"director_name": "rated_director_name", "rate": "rate", "counts": "rated_counts"},
        ),
    )
    return report.select("rank", "director_name", "counts", "rated_director_name", "rate", "rated_counts")


ACTOR_REPORT_HEADERS = (
    "Actor Name",
    "Production",
    "Actor Name",
    "High Rate Production",
    "Actor Name",
    "Low Rate Production",
)

DIRECTOR_REPORT_HEADERS = ("Director Name", "Production", "Director Name", "Average Rate", "Films")


# Equivalent SQL (DuckDB) over the raw tables.

APPEARANCES_CTE = """appearances AS (
  SELECT id, actor_1_name AS actor_name, vote_average FROM films
  UNION SELECT id, actor_2_name, vote_average FROM films
  UNION SELECT id, actor_3_name, vote_average FROM films
)"""

ACTOR_APPEARANCES_SQL = f"WITH {FILMS_CTE}, {APPEARANCES_CTE}\nSELECT id, actor_name, vote_average FROM appearances"


def _top_actors_cte(name: str, where: str, k: int = 20) -> str:
    return f"""{name} AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY counts DESC, actor_name ASC NULLS FIRST) AS INTEGER) AS rank,
      actor_name, counts
    FROM (SELECT actor_name, count(actor_name) AS counts FROM appearances WHERE {where} GROUP BY actor_name)
  ) WHERE rank <= {k}
)"""


_TOP_ALL = _top_actors_cte("top_all", "true")
_TOP_HIGH = _top_actors_cte("top_high", "vote_average >= 7")
_TOP_LOW = _top_actors_cte("top_low", "vote_average < 7")

TOP_ACTORS_SQL = f"WITH {FILMS_CTE}, {APPEARANCES_CTE}, {_TOP_ALL}\nSELECT * FROM top_all"
TOP_ACTORS_HIGH_SQL = f"WITH {FILMS_CTE}, {APPEARANCES_CTE}, {_TOP_HIGH}\nSELECT * FROM top_high"
TOP_ACTORS_LOW_SQL = f"WITH {FILMS_CTE}, {APPEARANCES_CTE}, {_TOP_LOW}\nSELECT * FROM top_low"

ACTOR_REPORT_SQL = f"""WITH {FILMS_CTE}, {APPEARANCES_CTE}, {_TOP_ALL}, {_TOP_HIGH}, {_TOP_LOW}
SELECT a.rank, a.actor_name, a.counts, h.actor_name AS high_actor_name, h.counts AS high_counts,
  l.actor_name AS low_actor_name, l.counts AS low_counts
FROM top_all a LEFT JOIN top_high h ON h.rank = a.rank LEFT JOIN top_low l ON l.rank = a.rank"""

_TOP_DIRECTORS = """top_directors AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY counts DESC, director_name ASC NULLS FIRST) AS INTEGER) AS rank,
      director_name, counts
    FROM (SELECT director_name, count(director_name) AS counts FROM films GROUP BY director_name)
  ) WHERE rank <= 10
)"""

_TOP_RATED = f"""top_rated AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY rate DESC NULLS LAST, director_name ASC NULLS FIRST) AS INTEGER)
      AS rank, director_name, rate, counts
    FROM (
      SELECT director_name, {exact_mean_sql("vote_average")} AS rate, count(director_name) AS counts
      FROM films GROUP BY director_name HAVING count(director_name) >= 5
    )
  ) WHERE rank <= 10
)"""

TOP_DIRECTORS_SQL = f"WITH {FILMS_CTE}, {_TOP_DIRECTORS}\nSELECT * FROM top_directors"
TOP_RATED_DIRECTORS_SQL = f"WITH {FILMS_CTE}, {_TOP_RATED}\nSELECT * FROM top_rated"

DIRECTOR_REPORT_SQL = f"""WITH {FILMS_CTE}, {_TOP_DIRECTORS}, {_TOP_RATED}
SELECT d.rank, d.director_name, d.counts, r.director_name AS rated_director_name, r.rate,
  r.counts AS rated_counts
FROM top_directors d LEFT JOIN top_rated r ON r.rank = d.rank"""
