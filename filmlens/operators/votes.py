"""User vote events: current votes, per-film totals and activity summaries.

A vote event may be redelivered (an identical copy with the same vote_id).
A user may vote on a film again; the current vote of a (user, film) is the
event with the latest voted_at, ties going to the greater vote_id, and it
counts only when its rating is non-NULL (NULL withdraws the vote).
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlens.functions.dates import utc_month_start
from filmlens.functions.stats import exact_mean, exact_mean_sql
from filmlens.operators.catalog import FILMS_CTE

# Votes sampled per film by sample_votes_per_movie.
SAMPLE_SIZE = 1000
# Hash buckets each film's votes are split into before the per-film top-k.
SAMPLE_SPLITS = 64


def distinct_votes(votes: DataFrame) -> DataFrame:
    """One row per vote event; rows sharing a vote_id are copies."""
    return votes.dropDuplicates(["vote_id"])


# The (voted_at, vote_id) order packed into one decimal: event-time micros
# times 10^20 plus the vote id shifted to be non-negative.  Spark timestamps
# stay within +-2.6e17 micros, so the key fits decimal(38, 0).
_ID_SHIFT = Decimal(1 << 63)
_ID_SPAN = Decimal(10**20)


def _vote_order_key():
    micros = F.unix_micros("voted_at").cast("decimal(38,0)")
    shifted_id = F.col("vote_id").cast("decimal(38,0)") + F.lit(_ID_SHIFT).cast("decimal(38,0)")
    return (micros * F.lit(_ID_SPAN).cast("decimal(38,0)") + shifted_id).cast("decimal(38,0)")


def current_votes(votes: DataFrame) -> DataFrame:
    """The current vote of every (user_id, movie_id), withdrawn ones included.

    One aggregate: the latest (voted_at, vote_id) is the maximum of a single
    fixed-width decimal key, and the rating is taken with ``max_by`` on it, so
    Spark plans a hash aggregate with a map-side partial step.  Copies of an
    event compare equal, so no de-duplication is needed, and arrival order is
    irrelevant.
    """
    keyed = votes.select("user_id", "movie_id", "rating", _vote_order_key().alias("_key"))
    latest = keyed.groupBy("user_id", "movie_id").agg(
        F.max("_key").alias("_key"), F.max_by("rating", "_key").alias("rating")
    )
    span = F.lit(_ID_SPAN).cast("decimal(38,0)")
    low = F.pmod(F.col("_key"), span)
    vote_id = (low - F.lit(_ID_SHIFT).cast("decimal(38,0)")).cast("long")
    micros = F.floor((F.col("_key") - low) / span).cast("long")
    return latest.select(
        vote_id.alias("vote_id"), "user_id", "movie_id", "rating", F.timestamp_micros(micros).alias("voted_at")
    )


def counting_votes(votes: DataFrame) -> DataFrame:
    """Current votes that count: those with a rating."""
    return current_votes(votes).where(F.col("rating").isNotNull())


def vote_totals(votes: DataFrame) -> DataFrame:
    """Per film: voters, exact mean rating and last vote time of counting current votes."""
    return vote_totals_from_current(current_votes(votes))


def vote_totals_from_current(current: DataFrame) -> DataFrame:
    """Per-film totals from current votes (withdrawn ones are skipped here)."""
    return (
        current.where(F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("voters"),
            exact_mean("rating").alias("mean_rating"),
            F.max("voted_at").alias("last_voted_at"),
        )
    )


def vote_reconciliation(films: DataFrame, totals: DataFrame) -> DataFrame:
    """Catalogue rating and vote count beside the values recomputed from votes."""
    joined = films.join(totals, films["id"] == totals["movie_id"], "left")
    return joined.select("id", "vote_average", "num_voted_users", "voters", "mean_rating")


def monthly_vote_activity(votes: DataFrame) -> DataFrame:
    """Per UTC calendar month: events, distinct voters, withdrawals, mean rating."""
    events = distinct_votes(votes).withColumn("month", utc_month_start("voted_at"))
    return events.groupBy("month").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("voters"),
        F.count(F.when(F.col("rating").isNull(), F.lit(1))).alias("withdrawals"),
        exact_mean("rating").alias("mean_rating"),
    )


def vote_source_mix(votes: DataFrame) -> DataFrame:
    """Per UTC month and ingestion source: events, withdrawals and share of the month.

    A NULL source is its own group.  The month totals hold one row per
    calendar month, a bound independent of the data size, so they are
    broadcast back onto the per-source counts.
    """
    events = distinct_votes(votes).withColumn("month", utc_month_start("voted_at"))
    per_source = events.groupBy("month", "source").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("rating").isNull(), F.lit(1))).alias("withdrawals"),
    )
    totals = per_source.groupBy("month").agg(F.sum("events").alias("_month_events"))
    return per_source.join(F.broadcast(totals), "month").select(
        "month",
        "source",
        "events",
        "withdrawals",
        (F.col("events") / F.col("_month_events")).alias("share"),
    )


def approx_distinct_voters(votes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct voters per film, withdrawals included.

    ``rsd`` is the relative standard deviation of an estimate.  The sketch of
    a film with few voters is small, and a task holds few sketches at a time,
    so its memory doesn't grow with the number of films.
    """
    bits = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    return votes.groupBy("movie_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", bits)).alias("voters"))


def approx_rating_quantiles(votes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of counting current ratings per film."""
    q = F.percentile_approx("rating", [0.1, 0.5, 0.9], accuracy)
    stats = counting_votes(votes).groupBy("movie_id").agg(F.count(F.lit(1)).alias("voters"), q.alias("q"))
    return stats.select(
        "movie_id", "voters", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def sample_votes_per_movie(
    votes: DataFrame, size: int = SAMPLE_SIZE, seed: int = 17, splits: int = SAMPLE_SPLITS
) -> DataFrame:
    """A uniform sample without replacement of min(size, voters) counting votes per film.

    Each vote gets a pseudo-random key from a seeded hash of its id, so the
    sample is the same on every run and on task retries.  The ``size``
    smallest keys of a film are a uniform sample.  They are found in two
    steps so that the blockbuster's votes never meet in one task: first the
    ``size`` smallest keys within each of ``splits`` hash buckets of a film,
    then the ``size`` smallest among those (at most size x splits rows).
    """
    keyed = counting_votes(votes).withColumn("_key", F.xxhash64(F.lit(seed), "vote_id")).withColumn(
        "_split", F.pmod(F.xxhash64(F.lit(seed + 1), "vote_id"), F.lit(splits))
    )
    by_split = Window.partitionBy("movie_id", "_split").orderBy("_key", "vote_id")
    first_cut = keyed.withColumn("_r", F.row_number().over(by_split)).where(F.col("_r") <= size)
    by_movie = Window.partitionBy("movie_id").orderBy("_key", "vote_id")
    sample = first_cut.withColumn("_r", F.row_number().over(by_movie)).where(F.col("_r") <= size)
    return sample.select("vote_id", "user_id", "movie_id", "rating", "voted_at")


# Equivalent SQL (DuckDB) over the raw tables.

_TOTALS_CTE = f"""f_current AS (
  SELECT * FROM votes
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY voted_at DESC, vote_id DESC) = 1
),
vote_totals AS (
  SELECT movie_id, count(*) AS voters, {exact_mean_sql("rating")} AS mean_rating, max(voted_at) AS last_voted_at
  FROM f_current WHERE rating IS NOT NULL GROUP BY movie_id
)"""

VOTE_TOTALS_SQL = f"WITH {_TOTALS_CTE}\nSELECT * FROM vote_totals"

VOTE_RECONCILIATION_SQL = f"""WITH {FILMS_CTE}, {_TOTALS_CTE}
SELECT f.id, f.vote_average, f.num_voted_users, t.voters, t.mean_rating
FROM films f LEFT JOIN vote_totals t ON t.movie_id = f.id"""

MONTHLY_VOTE_ACTIVITY_SQL = f"""WITH v AS (SELECT DISTINCT ON (vote_id) * FROM votes)
SELECT CAST(date_trunc('month', CAST(voted_at AT TIME ZONE 'UTC' AS TIMESTAMP)) AS DATE) AS month,
  count(*) AS events, count(DISTINCT user_id) AS voters,
  count(*) FILTER (WHERE rating IS NULL) AS withdrawals, {exact_mean_sql("rating")} AS mean_rating
FROM v GROUP BY 1"""

VOTE_SOURCE_MIX_SQL = """WITH v AS (SELECT DISTINCT ON (vote_id) * FROM votes),
m AS (
  SELECT CAST(date_trunc('month', CAST(voted_at AT TIME ZONE 'UTC' AS TIMESTAMP)) AS DATE) AS month, source, rating
  FROM v
),
s AS (
  SELECT month, source, count(*) AS events, count(*) FILTER (WHERE rating IS NULL) AS withdrawals
  FROM m GROUP BY month, source
)
SELECT month, source, events, withdrawals,
  CAST(events AS DOUBLE) / CAST(sum(events) OVER (PARTITION BY month) AS DOUBLE) AS share
FROM s"""
