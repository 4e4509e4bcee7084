"""User accounts and their votes: countries, retention, automated accounts, recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlens.functions.dates import utc_date, utc_month_start
from filmlens.functions.stats import exact_mean, exact_mean_sql
from filmlens.operators.lineage import cut_lineage
from filmlens.operators.ordering import number_in_order, number_within_keys
from filmlens.operators.votes import _TOTALS_CTE, counting_votes

# An account is automated when it has this many counting votes ...
AUTOMATED_VOTES = 20
# ... and at least this many tenths of them are the lowest or the highest rating.
AUTOMATED_TENTHS = 9

RECOMMENDED = 10


def country_vote_summary(votes: DataFrame, users: DataFrame) -> DataFrame:
    """Accounts, voters, votes, mean rating and most voted film per country of the voters.

    NULL is a country of its own; votes of users without an account belong to it.
    """
    accounts = users.dropDuplicates(["user_id"]).select("user_id", "country")
    placed = counting_votes(votes).join(accounts, "user_id", "left")
    per_film = placed.groupBy("country", "movie_id").agg(F.count("*").alias("n"))
    parts = [
        accounts.groupBy("country").agg(F.count("*").alias("accounts")),
        placed.groupBy("country").agg(
            F.count_distinct("user_id").alias("voters"), F.count("*").alias("votes"), exact_mean("rating").alias("mean_rating")
        ),
        per_film.groupBy("country").agg(F.max_by("movie_id", F.struct("n", F.negative("movie_id"))).alias("top_movie_id")),
    ]
    # A union puts NULL countries together, which a join would not.
    rows = parts[0].unionByName(parts[1], True).unionByName(parts[2], True)
    return rows.groupBy("country").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("accounts", "voters", "votes")],
        F.max("mean_rating").alias("mean_rating"),
        F.max("top_movie_id").alias("top_movie_id"),
    )


def signup_retention(users: DataFrame, votes: DataFrame) -> DataFrame:
    """Members of each sign-up month who voted in that month and in the months after."""
    members = (
        users.where(F.col("signed_up_at").isNotNull())
        .dropDuplicates(["user_id"])
        .select("user_id", utc_month_start("signed_up_at").alias("cohort"))
    )
    sizes = members.groupBy("cohort").agg(F.count("*").alias("members"))
    voted = votes.select("user_id", utc_month_start("voted_at").alias("month")).distinct()
    months = F.months_between("month", "cohort").cast("int").alias("months_after")
    active = voted.join(members, "user_id").where("month >= cohort").groupBy("cohort", months).agg(F.count("*").alias("active"))
    return active.join(sizes, "cohort").select(
        "cohort", "months_after", "members", "active", (F.col("active") / F.col("members")).alias("share")
    )


def ratings_without_bots(votes: DataFrame) -> DataFrame:
    """Voters and mean rating per film, with and without automated accounts."""
    current = counting_votes(votes).select("user_id", "movie_id", "rating")
    extreme = F.count(F.when(F.col("rating").isin(0.5, 10.0), 1))
    automated = (
        current.groupBy("user_id")
        .agg(F.count("*").alias("n"), extreme.alias("extreme"))
        .where((F.col("n") >= AUTOMATED_VOTES) & (10 * F.col("extreme") >= AUTOMATED_TENTHS * F.col("n")))
        .select("user_id", F.lit(True).alias("automated"))
    )
    kept = F.when(F.col("automated").isNull(), F.col("rating"))
    return current.join(automated, "user_id", "left").groupBy("movie_id").agg(
        F.count("*").alias("voters"),
        exact_mean("rating").alias("mean_rating"),
        F.count(kept).alias("kept_voters"),
        exact_mean(kept).alias("kept_rating"),
    )


def film_recommendations(votes: DataFrame, before: str = "2025-01-01") -> DataFrame:
    """For every voter, the ten most voted films that they haven't voted on before a day.

    Films are ranked by distinct voters.  If a user's i-th best voted film has
    rank r, then r - i films above it are open to them; so their k-th open film
    has rank k plus the number of voted films with fewer than k open ones above
    them.  Ten counts per user thus replace a list of the films they know.
    """
    pairs = votes.where(utc_date("voted_at") < F.lit(before).cast("date")).select("user_id", "movie_id").distinct()
    popular = pairs.groupBy("movie_id").agg(F.count("*").alias("voters"))
    films = cut_lineage(
        number_in_order(popular, [F.desc("voters"), F.asc("movie_id")], "place", "bigint").select("movie_id", "place")
    )
    voted = number_within_keys(pairs.join(films, "movie_id").select("user_id", "place"), ["user_id"], [F.col("place")])
    above = F.col("place") - F.col("pos")
    taken = voted.groupBy("user_id").agg(
        F.array(*[F.count(F.when(above < k, 1)) + k for k in range(1, RECOMMENDED + 1)]).alias("places")
    )
    wanted = taken.select("user_id", F.posexplode("places").alias("rank", "place"))
    return wanted.join(films, "place").select("user_id", (F.col("rank") + 1).cast("int").alias("rank"), "movie_id")


# Equivalent SQL (DuckDB) over the raw tables.

_CURRENT = f"{_TOTALS_CTE}, c AS (SELECT * FROM f_current WHERE rating IS NOT NULL)"

COUNTRY_VOTE_SUMMARY_SQL = f"""WITH {_CURRENT},
u AS (SELECT DISTINCT ON (user_id) * FROM users),
p AS (SELECT u.country, c.* FROM c LEFT JOIN u USING (user_id)),
f AS (
  SELECT country, movie_id FROM (SELECT country, movie_id, count(*) AS n FROM p GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY country ORDER BY n DESC, movie_id) = 1
),
a AS (SELECT country, count(*) AS accounts FROM u GROUP BY country),
v AS (
  SELECT country, count(DISTINCT user_id) AS voters, count(*) AS votes, {exact_mean_sql("rating")} AS mean_rating
  FROM p GROUP BY country
),
k AS (SELECT country FROM a UNION SELECT country FROM v)
SELECT k.country, coalesce(accounts, 0) AS accounts, coalesce(voters, 0) AS voters, coalesce(votes, 0) AS votes,
  mean_rating, f.movie_id AS top_movie_id
FROM k LEFT JOIN a ON a.country IS NOT DISTINCT FROM k.country LEFT JOIN v ON v.country IS NOT DISTINCT FROM k.country
LEFT JOIN f ON f.country IS NOT DISTINCT FROM k.country"""

SIGNUP_RETENTION_SQL = """WITH u AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', signed_up_at AT TIME ZONE 'UTC') AS DATE) AS cohort
  FROM users WHERE signed_up_at IS NOT NULL
),
s AS (SELECT cohort, count(*) AS members FROM u GROUP BY cohort),
v AS (SELECT DISTINCT user_id, CAST(date_trunc('month', voted_at AT TIME ZONE 'UTC') AS DATE) AS month FROM votes)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after, any_value(members) AS members,
  count(*) AS active, count(*) / any_value(members) AS share
FROM u JOIN v USING (user_id) JOIN s USING (cohort) WHERE month >= cohort GROUP BY 1, 2"""

RATINGS_WITHOUT_BOTS_SQL = f"""WITH {_CURRENT},
b AS (
  SELECT user_id FROM c GROUP BY user_id
  HAVING count(*) >= 20 AND count(*) FILTER (WHERE rating IN (0.5, 10)) >= 0.9 * count(*)
),
k AS (SELECT movie_id, rating, CASE WHEN user_id NOT IN (SELECT user_id FROM b) THEN rating END AS kept FROM c)
SELECT movie_id, count(*) AS voters, {exact_mean_sql("rating")} AS mean_rating,
  count(kept) AS kept_voters, {exact_mean_sql("kept")} AS kept_rating
FROM k GROUP BY movie_id"""
