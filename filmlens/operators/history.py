"""How votes developed over time, and votes without the users of closed accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlens.functions.dates import utc_date, utc_month_start
from filmlens.functions.stats import exact_mean_sql
from filmlens.operators.votes import counting_votes, distinct_votes

# 2 to this power is the number of registers of a day's sketch: estimates are within 1 %, in 16 KB at most.
SKETCH_SIZE = 14
WINDOWS = {"daily": 1, "weekly": 7, "monthly": 30}


def rating_history(votes: DataFrame) -> DataFrame:
    """(movie_id, month, voters, mean_rating) at the end of each month in which a film has a vote event.

    A user's last event of a month replaces what their vote was before.  Only
    these changes are summed per film and month and then added up over the
    months, so no month reads the votes of earlier ones again.
    """
    order = F.struct("voted_at", "vote_id")
    monthly = votes.groupBy("user_id", "movie_id", utc_month_start("voted_at").alias("month")).agg(
        F.max_by("rating", order).cast("decimal(38,18)").alias("rating")
    )
    before = F.lag("rating").over(Window.partitionBy("user_id", "movie_id").orderBy("month"))
    none = F.lit(0).cast("decimal(38,18)")
    changes = monthly.withColumn("before", before).groupBy("movie_id", "month").agg(
        (F.count("rating") - F.count("before")).alias("n"),
        F.sum(F.coalesce("rating", none) - F.coalesce("before", none)).alias("total"),
    )
    so_far = Window.partitionBy("movie_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    voters, total = F.sum("n").over(so_far), F.sum("total").over(so_far)
    mean = (total / F.nullif(voters, F.lit(0)).cast("decimal(20,0)")).cast("double")
    return changes.select("movie_id", "month", voters.alias("voters"), mean.alias("mean_rating"))


def without_closed_accounts(votes: DataFrame, users: DataFrame) -> DataFrame:
    """The votes, where users without an account are erased and every film keeps its rating.

    Of such a user only the votes that count now stay, without the user's id.
    Rows that have no user already stay as they are, so a second run changes nothing.
    """
    rows = distinct_votes(votes)
    known = users.select("user_id").distinct()
    closed = rows.where("user_id is not null").join(known, "user_id", "left_anti")
    counting = closed.join(counting_votes(closed).select("vote_id"), "vote_id", "left_semi")
    kept = rows.join(known, "user_id", "left_semi").unionByName(rows.where("user_id is null"))
    erased = counting.withColumn("user_id", F.lit(None).cast("bigint"))
    return kept.unionByName(erased).select(votes.columns)


def daily_voter_sketches(votes: DataFrame) -> DataFrame:
    """(day, voters): a mergeable sketch of the users who voted on each UTC date."""
    return votes.groupBy(utc_date("voted_at").alias("day")).agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("voters"))


def active_voters(sketches: DataFrame) -> DataFrame:
    """(day, daily, weekly, monthly): estimated users active in the 1, 7 and 30 days that end with each date.

    It needs nothing but the sketches, one small row per day.
    """
    ends = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = ends.select(F.explode(F.sequence("first", "last")).alias("day"))
    later = F.explode(F.sequence(F.lit(0), F.lit(max(WINDOWS.values()) - 1))).alias("later")
    reached = sketches.select("day", "voters", later).select(F.date_add("day", F.col("later")).alias("day"), "later", "voters")
    counts = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("later") < n, F.col("voters")))).alias(name) for name, n in WINDOWS.items()
    ]
    return days.join(reached.groupBy("day").agg(*counts), "day", "left").fillna(0, list(WINDOWS))


RATING_HISTORY_SQL = f"""WITH e AS (
  SELECT *, CAST(date_trunc('month', CAST(voted_at AT TIME ZONE 'UTC' AS TIMESTAMP)) AS DATE) AS month FROM votes
),
m AS (SELECT DISTINCT movie_id, month FROM e),
c AS (
  SELECT m.movie_id, m.month, e.rating FROM m JOIN e ON e.movie_id = m.movie_id AND e.month <= m.month
  QUALIFY row_number() OVER (PARTITION BY m.movie_id, m.month, e.user_id ORDER BY e.voted_at DESC, e.vote_id DESC) = 1
)
SELECT movie_id, month, count(rating) AS voters, {exact_mean_sql("rating")} AS mean_rating FROM c GROUP BY movie_id, month"""

ERASE_CLOSED_ACCOUNTS_SQL = """WITH v AS (SELECT DISTINCT ON (vote_id) * FROM votes),
c AS (
  SELECT * FROM v WHERE user_id NOT IN (SELECT user_id FROM users)
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY voted_at DESC, vote_id DESC) = 1
)
SELECT * FROM v WHERE user_id IN (SELECT user_id FROM users)
UNION ALL SELECT vote_id, CAST(NULL AS BIGINT), movie_id, rating, voted_at, ingested_at, source FROM c WHERE rating IS NOT NULL"""
