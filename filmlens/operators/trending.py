"""Trailing-window rankings of the most voted films."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Days in the trailing window (the day itself and the six before it).
WINDOW_DAYS = 7
# Films ranked per day.
TOP_FILMS = 10

TRENDING_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("events", T.LongType()),
    ]
)


def trailing_events(daily: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """(day, movie_id, events): a film's events over the ``window_days`` ending with each day, where there are any.

    A count joins a film's sum on its day and leaves it ``window_days`` later.
    Between two such changes the sum stays, so only the changes are sorted.
    """
    enters = F.struct("day", "events")
    leaves = F.struct(F.date_add("day", window_days).alias("day"), F.negative("events").alias("events"))
    changes = daily.where(F.col("day").isNotNull()).repartition("movie_id").select("movie_id", F.inline(F.array(enters, leaves)))
    w = Window.partitionBy("movie_id").orderBy("day")
    sums = changes.select("movie_id", "day", F.sum("events").over(w).alias("events"), F.lead("day").over(w).alias("next"))
    # Of several changes on one day, the last one stands for the day.
    sums = sums.where((F.col("events") > 0) & (F.col("day") < F.col("next")))
    return sums.select(F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "movie_id", "events")


def trending_for_days(daily: DataFrame, days: DataFrame, window_days: int = WINDOW_DAYS, top: int = TOP_FILMS) -> DataFrame:
    """Top films by events over the ``window_days`` ending with each day of ``days``.

    Films are ranked by events descending, then movie_id.  ``daily`` may hold
    several counts of a film and day.  Counting the films of each sum shows how
    many events the last place takes, so only films with as many are sorted.
    Tables with a row per calendar day are broadcast.
    """
    sums = trailing_events(daily, window_days)
    films = sums.join(F.broadcast(days.select("day")), "day", "left_semi").groupBy("day", "events").agg(F.count(F.lit(1)).alias("films"))
    better = Window.partitionBy("day").orderBy(F.desc("events")).rowsBetween(Window.unboundedPreceding, -1)
    placed = films.withColumn("better", F.coalesce(F.sum("films").over(better), F.lit(0))).where(F.col("better") < top)
    least = placed.groupBy("day").agg(F.min("events").alias("least"))
    w = Window.partitionBy("day").orderBy(F.desc("events"), F.asc("movie_id"))
    leading = sums.join(F.broadcast(least), "day").where(F.col("events") >= F.col("least"))
    ranked = leading.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("day", "rank", "movie_id", "events")
