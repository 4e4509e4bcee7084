"""Era and rating-band cohorts of films, used by the keyword analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlens.operators.catalog import FILMS_CTE

# Eras: 'early' is 1987 to 2006 inclusive, 'recent' is 2007 onward.
EARLY_FIRST_YEAR = 1987
RECENT_FIRST_YEAR = 2007

# Bands: 'high' is a rating of at least 7, 'low' is below 7.
HIGH_RATING = 7.0


def era(year: Column | str = "year") -> Column:
    y = F.col(year) if isinstance(year, str) else year
    return F.when((y >= EARLY_FIRST_YEAR) & (y < RECENT_FIRST_YEAR), F.lit("early")).when(
        y >= RECENT_FIRST_YEAR, F.lit("recent")
    )


def band(rating: Column | str = "vote_average") -> Column:
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.when(r >= HIGH_RATING, F.lit("high")).when(r < HIGH_RATING, F.lit("low"))


def with_cohort(films: DataFrame) -> DataFrame:
    """Films with ``era`` and ``band`` columns; either is NULL outside a cohort."""
    return films.withColumns({"era": era(), "band": band()})


def film_cohorts(films: DataFrame) -> DataFrame:
    """(id, era, band) for every film; a film is in a cohort when both are set."""
    return films.select("id", era().alias("era"), band().alias("band"))


def in_cohort(films: DataFrame) -> DataFrame:
    """Films of the four disjoint cohorts, with their labels."""
    return with_cohort(films).where(F.col("era").isNotNull() & F.col("band").isNotNull())


# Equivalent SQL (DuckDB) over the films relation.
COHORTS_CTE = f"""cohorts AS (
  SELECT id,
    CASE WHEN year >= {EARLY_FIRST_YEAR} AND year < {RECENT_FIRST_YEAR} THEN 'early'
         WHEN year >= {RECENT_FIRST_YEAR} THEN 'recent' END AS era,
    CASE WHEN vote_average >= {HIGH_RATING} THEN 'high' WHEN vote_average < {HIGH_RATING} THEN 'low' END AS band,
    plot_keywords
  FROM films
)"""

FILM_COHORTS_SQL = f"WITH {FILMS_CTE}, {COHORTS_CTE}\nSELECT id, era, band FROM cohorts"
