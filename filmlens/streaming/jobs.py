"""Structured Streaming jobs over the catalogue's change feeds and vote events.

Each job reads a raw table as a file stream (new Parquet files in the tables
folder are picked up as they land) and adds to its results in Parquet tables
from ``foreachBatch``.  State that grows with the catalogue is kept in Spark's
checkpointed state store; the votes read so far are kept in Parquet tables,
because they may not fit in memory.  A micro-batch replayed after a failure
leaves the same tables, and a restarted job resumes from its checkpoint without
reading or counting anything twice.

The functions take ``(spark, tables_dir)``, run the stream until every
available file is processed (``availableNow``) and return the result table.
In production the same query runs continuously by swapping the trigger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlens import schemas
from filmlens.functions import porter
from filmlens.functions.dates import utc_date
from filmlens.functions.text import extract_words, keywords_to_text, split_whitespace
from filmlens.llm.tables import written
from filmlens.operators import catalog, changes
from filmlens.operators.cohorts import in_cohort
from filmlens.operators.trending import TRENDING_SCHEMA, trending_for_days
from filmlens.operators.votes import VOTE_TOTALS_SQL, current_votes, vote_totals_from_current
from filmlens.plans.outputs import incremental_path, stream_checkpoint
from filmlens.plans.quarantine import replace_failures
from filmlens.sources import batches, commits

# Microseconds in an hour, and those that an event may trail the newest event
# time and still be counted in its hourly window.
HOUR = 3600 * 1_000_000
HOURLY_LATENESS = 48 * HOUR

# Votes arriving more than this long after they happened are late.
LATE_AFTER_SECONDS = 24 * 3600

# Bytes of input in one micro-batch.  A batch has a fixed cost (it commits state and updates
# tables), so a backlog of many small files is read in few batches.
BATCH_BYTES_CONF = "spark.filmlens.stream.batchBytes"
BATCH_BYTES = str(1 << 30)


def read_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw table, one Parquet file or a folder of them, as a stream with the declared schema.

    A stream lists its source by pattern, so that a single file is read like a
    folder; files that arrive later are picked up.
    """
    return (
        spark.readStream.schema(schemas.RAW_TABLES[name])
        .option("maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_CONF, BATCH_BYTES))
        .parquet(f"{tables_dir}/{name}.parque[t]")
    )


def _run(query_df: DataFrame, mode: str, checkpoint: str, batch_fn=None, sink_path: str | None = None) -> None:
    """Run a streaming query over everything available now.

    A stateful query keeps one state store per shuffle partition, fixed at
    its first start.  It is started with one partition per core of the
    cluster (``defaultParallelism``); the query runs on a copy of the session
    taken at start, so the caller's setting is restored right away.

    ``batch_fn`` gets each micro-batch as a stored table: it reads the batch
    more than once, and each time the stream's whole plan would run again.
    """
    spark = query_df.sparkSession
    writer = query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if batch_fn is not None:
        writer = writer.foreachBatch(lambda batch, epoch: batch_fn(written(batch), epoch))
    else:
        writer = writer.format("parquet").option("path", sink_path)
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(spark.sparkContext.defaultParallelism))
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(key, previous)
    query.awaitTermination()


def _ensure_table(spark: SparkSession, path: str, schema: T.StructType, rows: DataFrame | None = None) -> None:
    if not commits.table_exists(spark, path):
        commits.write_keyed(rows if rows is not None else spark.createDataFrame([], schema), path)


# Change feed


def stream_apply_revisions(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Upsert the film change feed, read as a stream, into the current catalogue.

    The state store keeps each film's latest revision (greatest changed_at,
    then revision_id), so a late, older change never overwrites a newer one
    and a redelivered revision changes nothing.  Every micro-batch carries the
    films whose latest revision changed; their rows are replaced or deleted.
    """
    table = incremental_path(spark, "stream_catalogue", tables_dir, output_dir)
    movies = spark.read.schema(schemas.MOVIES).parquet(f"{tables_dir}/movies.parquet")
    _ensure_table(spark, table, schemas.MOVIES, catalog.distinct_movies(movies))

    latest = changes.latest_revisions(read_stream(spark, tables_dir, "movie_revisions"))

    def apply(batch: DataFrame, epoch: int) -> None:
        images = batch.where(F.col("op") != "delete").select(*schemas.MOVIE_COLUMNS)
        commits.upsert_keyed(batch.sparkSession, table, schemas.MOVIES, ["id"], batch.select("id"), images)

    _run(latest, "update", stream_checkpoint(spark, "stream_apply_revisions", tables_dir, output_dir), apply)
    return commits.read_keyed(spark, table, schemas.MOVIES, ["id"])


# Votes

CURRENT_VOTE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("vote_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("voted_at", T.TimestampType()),
    ]
)

VOTE_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("voters", T.LongType()),
        T.StructField("mean_rating", T.DoubleType()),
        T.StructField("last_voted_at", T.TimestampType()),
    ]
)


def stream_vote_totals(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-film voters and mean rating, maintained from the vote stream.

    A stored table keeps the current vote of every (user, film); each
    micro-batch upserts the votes that are newer and then recomputes the
    totals of just the films they belong to.
    """
    current_path = incremental_path(spark, "stream_current_votes", tables_dir, output_dir)
    totals_path = incremental_path(spark, "stream_vote_totals", tables_dir, output_dir)
    _ensure_table(spark, current_path, CURRENT_VOTE_SCHEMA)
    _ensure_table(spark, totals_path, VOTE_TOTALS_SCHEMA)

    votes = read_stream(spark, tables_dir, "votes").select(*CURRENT_VOTE_SCHEMA.fieldNames())

    def apply(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        stored = commits.read_keyed(session, current_path, CURRENT_VOTE_SCHEMA, ["user_id", "movie_id"])
        stored = stored.join(batch.select("user_id", "movie_id").distinct(), ["user_id", "movie_id"], "left_semi")
        current = written(current_votes(batch.unionByName(stored)))
        commits.upsert_keyed(session, current_path, CURRENT_VOTE_SCHEMA, ["user_id", "movie_id"], current, current)
        touched = current.select("movie_id").distinct()
        votes_now = commits.read_keyed(session, current_path, CURRENT_VOTE_SCHEMA, ["user_id", "movie_id"]).join(touched, "movie_id", "left_semi")
        commits.upsert_keyed(
            session, totals_path, VOTE_TOTALS_SCHEMA, ["movie_id"], touched, written(vote_totals_from_current(votes_now))
        )

    _run(votes, "append", stream_checkpoint(spark, "stream_vote_totals", tables_dir, output_dir), apply)
    return commits.read_keyed(spark, totals_path, VOTE_TOTALS_SCHEMA, ["movie_id"])


def _new_votes(votes: DataFrame, path: str, batch: int, time: str) -> tuple[DataFrame, DataFrame]:
    """The votes that no earlier micro-batch had, once each, and the earlier votes of the same times.

    Votes are kept as they are read.  Copies of a vote have the same ``time``,
    so only the stored files that reach into the times of this batch are read.
    """
    span = votes.select(F.min(time), F.max(time)).first()
    earlier = batches.read_batches(votes.sparkSession, path, votes.schema, batch).where(F.col(time).between(*span))
    new = votes.dropDuplicates(["vote_id"]).join(earlier.select("vote_id"), "vote_id", "left_anti")
    return batches.add_batch(new.select(*votes.columns), path, batch), earlier


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("events", T.LongType()),
    ]
)


NEWEST_SCHEMA = T.StructType([T.StructField("newest", T.LongType())])


def _is_final(newest: int | None) -> Column:
    """True for hourly windows that votes in time no longer reach, once a vote of the time ``newest`` was read."""
    if newest is None:
        return F.lit(False)
    return F.col("window_start") <= F.timestamp_micros(F.lit(newest - HOURLY_LATENESS - HOUR))


def stream_hourly_votes(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Vote events per film per event-time hour, with a 48-hour lateness allowance.

    Each micro-batch stores the votes that are new and their number per film
    and hour.  A window is final when votes more than 48 hours newer than its
    end were read: it is then written, once, to ``stream_hourly_votes_final``.
    Votes for final windows that also took more than 48 hours to arrive are
    dropped as late.  The returned counts hold the open windows too.
    """
    seen = incremental_path(spark, "stream_hourly_votes_seen", tables_dir, output_dir)
    newest_path = incremental_path(spark, "stream_hourly_votes_newest", tables_dir, output_dir)
    counts = incremental_path(spark, "stream_hourly_votes", tables_dir, output_dir)
    final_path = incremental_path(spark, "stream_hourly_votes_final", tables_dir, output_dir)
    voted = F.unix_micros("voted_at")
    votes = read_stream(spark, tables_dir, "votes").select(
        "vote_id", "movie_id", voted.alias("voted"), (F.unix_micros("ingested_at") - voted > HOURLY_LATENESS).alias("slow")
    )
    window_start = F.timestamp_micros(F.col("voted") - F.pmod("voted", F.lit(HOUR))).alias("window_start")

    def total(hours: DataFrame) -> DataFrame:
        return hours.groupBy("movie_id", "window_start").agg(F.sum("events").alias("events"))

    def apply(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        before = batches.read_batches(session, newest_path, NEWEST_SCHEMA, epoch).agg(F.max("newest")).first()[0]
        read = batch.agg(F.greatest(F.max("voted"), F.lit(before)).alias("newest"))
        newest = batches.add_batch(read, newest_path, epoch).first()[0]

        in_time = batch.withColumn("window_start", window_start).where(~(_is_final(before) & F.col("slow")))
        new, _ = _new_votes(in_time.select("vote_id", "movie_id", "voted"), seen, epoch, "voted")
        hours = new.groupBy("movie_id", window_start).agg(F.count(F.lit(1)).alias("events"))
        batches.add_batch(hours, counts, epoch)
        so_far = batches.read_batches(session, counts, HOURLY_SCHEMA, epoch + 1)
        batches.add_batch(total(so_far.where(_is_final(newest) & ~_is_final(before))), final_path, epoch)

    _run(votes, "append", stream_checkpoint(spark, "stream_hourly_votes", tables_dir, output_dir), apply)
    return total(batches.read_batches(spark, counts, HOURLY_SCHEMA))


DAILY_VOTERS_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("voters", T.LongType()), T.StructField("events", T.LongType())]
)


def stream_daily_voters(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Distinct voters and distinct vote events per UTC day, however late events arrive.

    Each micro-batch stores the votes that are new and adds, per day, their
    number and that of the users without an earlier vote on that day.  What was
    read lies in files, not in memory, so it may outgrow the cluster's.
    """
    seen = incremental_path(spark, "stream_daily_votes", tables_dir, output_dir)
    counts = incremental_path(spark, "stream_daily_voters", tables_dir, output_dir)
    votes = read_stream(spark, tables_dir, "votes").select("vote_id", "user_id", utc_date("voted_at").alias("day"))

    def apply(batch: DataFrame, epoch: int) -> None:
        new, earlier = _new_votes(batch, seen, epoch, "day")
        users = new.groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("events"))
        known = earlier.select("day", "user_id", F.lit(True).alias("known")).distinct()
        daily = users.join(known, ["day", "user_id"], "left").groupBy("day").agg(
            F.count_if(F.col("known").isNull()).alias("voters"), F.sum("events").alias("events")
        )
        batches.add_batch(daily, counts, epoch)

    _run(votes, "append", stream_checkpoint(spark, "stream_daily_voters", tables_dir, output_dir), apply)
    daily = batches.read_batches(spark, counts, DAILY_VOTERS_SCHEMA)
    return daily.groupBy("day").agg(F.sum("voters").alias("voters"), F.sum("events").alias("events"))


LATE_SCHEMA = T.StructType(
    [
        T.StructField("vote_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("voted_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("lag_seconds", T.LongType()),
    ]
)


def stream_late_votes(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Divert votes that arrive more than a day after they happened into a late table.

    On-time events pass on unchanged to their own table.  Both get each
    micro-batch exactly once.  There is no watermark: files may arrive in any
    order, and no vote is dropped for being old.
    """
    seen = incremental_path(spark, "stream_late_votes_seen", tables_dir, output_dir)
    late_path = incremental_path(spark, "stream_late_votes", tables_dir, output_dir)
    on_time_path = incremental_path(spark, "stream_on_time_votes", tables_dir, output_dir)
    lag = F.floor((F.unix_micros("ingested_at") - F.unix_micros("voted_at")) / F.lit(1_000_000)).cast("long")
    is_late = F.unix_micros("ingested_at") - F.unix_micros("voted_at") > LATE_AFTER_SECONDS * 1_000_000

    def apply(batch: DataFrame, epoch: int) -> None:
        new, _ = _new_votes(batch, seen, epoch, "voted")
        batches.add_batch(new.where(is_late).withColumn("lag_seconds", lag).select(*LATE_SCHEMA.fieldNames()), late_path, epoch)
        batches.add_batch(new.where(~is_late).drop("voted"), on_time_path, epoch)

    votes = read_stream(spark, tables_dir, "votes").withColumn("voted", F.unix_micros("voted_at"))
    _run(votes, "append", stream_checkpoint(spark, "stream_late_votes", tables_dir, output_dir), apply)
    return batches.read_batches(spark, late_path, LATE_SCHEMA)


DAILY_FILM_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("events", T.LongType()),
    ]
)


def trending_films_daily(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The ten most voted films over the trailing seven days, for every day of the stream.

    Each micro-batch stores its new events and their number per day and film,
    and recomputes the ranking of every day whose seven-day window they touch.
    """
    seen = incremental_path(spark, "stream_daily_film_votes_seen", tables_dir, output_dir)
    daily_path = incremental_path(spark, "stream_daily_film_votes", tables_dir, output_dir)
    trending_path = incremental_path(spark, "trending_films_daily", tables_dir, output_dir)
    _ensure_table(spark, trending_path, TRENDING_SCHEMA)
    votes = read_stream(spark, tables_dir, "votes").select("vote_id", "movie_id", utc_date("voted_at").alias("day"))

    def apply(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        new, _ = _new_votes(batch, seen, epoch, "day")
        counted = batches.add_batch(new.groupBy("day", "movie_id").agg(F.count(F.lit(1)).alias("events")), daily_path, epoch)
        daily = batches.read_batches(session, daily_path, DAILY_FILM_SCHEMA, epoch + 1)
        affected = counted.select(F.explode(F.sequence("day", F.date_add("day", 6))).alias("day")).distinct()
        ranked = written(trending_for_days(daily, affected))
        changed = ranked.select("day", "rank").unionByName(
            commits.read_keyed(session, trending_path, TRENDING_SCHEMA, ["day", "rank"])
            .join(affected, "day", "left_semi")
            .select("day", "rank")
        )
        commits.upsert_keyed(session, trending_path, TRENDING_SCHEMA, ["day", "rank"], changed, ranked)

    _run(votes, "append", stream_checkpoint(spark, "trending_films_daily", tables_dir, output_dir), apply)
    last_day = batches.read_batches(spark, daily_path, DAILY_FILM_SCHEMA).select(F.max("day")).scalar()
    return commits.read_keyed(spark, trending_path, TRENDING_SCHEMA, ["day", "rank"]).where(F.col("day") <= last_day)


# Film rows


def stream_keyword_trends(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Cohort keyword word counts kept current while raw film rows stream in.

    Film rows are de-duplicated by id in the state store, so a repeated row
    never counts twice; valid rows are labelled with their cohort, their
    keyword tokens stemmed and split into words, and the word counts kept as
    a streaming aggregate that is upserted into the counts table.
    """
    schema = T.StructType(
        [
            T.StructField("era", T.StringType()),
            T.StructField("band", T.StringType()),
            T.StructField("word", T.StringType()),
            T.StructField("counts", T.LongType()),
        ]
    )
    table = incremental_path(spark, "stream_keyword_trends", tables_dir, output_dir)
    _ensure_table(spark, table, schema)
    films = (
        read_stream(spark, tables_dir, "movies")
        .dropDuplicates(["id"])
        .where(catalog.movie_row_is_valid())
        .select(*catalog.film_columns())
    )
    tokens = in_cohort(films).select(
        "era", "band", F.explode(split_whitespace(keywords_to_text("plot_keywords"))).alias("token")
    )
    words = tokens.select("era", "band", F.explode(extract_words(porter.stem("token"))).alias("word"))
    counts = words.groupBy("era", "band", "word").agg(F.count(F.lit(1)).alias("counts"))

    def apply(batch: DataFrame, epoch: int) -> None:
        commits.upsert_keyed(batch.sparkSession, table, schema, ["era", "band", "word"], batch, batch)

    _run(counts, "update", stream_checkpoint(spark, "stream_keyword_trends", tables_dir, output_dir), apply)
    return commits.read_keyed(spark, table, schema, ["era", "band", "word"])


def stream_normalize_films(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Keep the flat films table current while raw film and credit rows stream in.

    Both sources are one stream (a union tagged by source, the row carried as
    JSON), so a single ``foreachBatch`` owns the tables.  Each micro-batch
    upserts the raw rows by film id, then rebuilds the flat rows of exactly
    the films it touched, whichever side arrived; the raw tables make the
    result independent of arrival order, and copies replace themselves.
    """
    raw_movies = incremental_path(spark, "stream_raw_movies", tables_dir, output_dir)
    raw_credits = incremental_path(spark, "stream_raw_credits", tables_dir, output_dir)
    films_path = incremental_path(spark, "stream_films", tables_dir, output_dir)
    quarantine_path = incremental_path(spark, "stream_quarantine", tables_dir, output_dir)
    _ensure_table(spark, raw_movies, schemas.MOVIES)
    _ensure_table(spark, raw_credits, schemas.CREDITS)
    _ensure_table(spark, films_path, schemas.FILMS)

    movie_rows = read_stream(spark, tables_dir, "movies").select(
        F.lit("movies").alias("source"), F.col("id"), F.to_json(F.struct("*")).alias("row")
    )
    credit_rows = read_stream(spark, tables_dir, "credits").select(
        F.lit("credits").alias("source"), F.col("movie_id").alias("id"), F.to_json(F.struct("*")).alias("row")
    )
    rows = movie_rows.unionByName(credit_rows)

    def apply(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        new_movies = batch.where(F.col("source") == "movies").select(
            F.from_json("row", schemas.MOVIES).alias("r")
        ).select("r.*").dropDuplicates(["id"])
        new_credits = batch.where(F.col("source") == "credits").select(
            F.from_json("row", schemas.CREDITS).alias("r")
        ).select("r.*").dropDuplicates(["movie_id"])
        commits.upsert_keyed(session, raw_movies, schemas.MOVIES, ["id"], new_movies, new_movies)
        commits.upsert_keyed(
            session, raw_credits, schemas.CREDITS, ["movie_id"],
            new_credits.select("movie_id"), new_credits,
        )
        touched = batch.select("id").distinct()
        movies_now = commits.read_keyed(session, raw_movies, schemas.MOVIES, ["id"]).join(touched, "id", "left_semi")
        credits_now = commits.read_keyed(session, raw_credits, schemas.CREDITS, ["movie_id"]).join(
            touched.withColumnRenamed("id", "movie_id"), "movie_id", "left_semi"
        )
        commits.upsert_keyed(
            session, films_path, schemas.FILMS, ["id"], touched, written(catalog.normalize_films(movies_now, credits_now))
        )
        replace_failures(session, quarantine_path, touched, written(catalog.quarantine_rows(movies_now, credits_now)))

    _run(rows, "append", stream_checkpoint(spark, "stream_normalize_films", tables_dir, output_dir), apply)
    return commits.read_keyed(spark, films_path, schemas.FILMS, ["id"])


# Equivalent SQL (DuckDB) over the raw tables: the final state of each stream
# after every row is read equals these batch answers.

STREAM_APPLY_REVISIONS_SQL = changes.CURRENT_MOVIES_SQL

STREAM_NORMALIZE_FILMS_SQL = catalog.NORMALIZE_FILMS_SQL

STREAM_VOTE_TOTALS_SQL = VOTE_TOTALS_SQL

STREAM_DAILY_VOTERS_SQL = """SELECT CAST(voted_at AT TIME ZONE 'UTC' AS DATE) AS day,
  count(DISTINCT user_id) AS voters, count(DISTINCT vote_id) AS events
FROM votes GROUP BY 1"""

STREAM_LATE_VOTES_SQL = """WITH v AS (SELECT DISTINCT ON (vote_id) * FROM votes)
SELECT vote_id, movie_id, user_id, voted_at, ingested_at,
  CAST(floor((epoch_us(ingested_at) - epoch_us(voted_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM v WHERE epoch_us(ingested_at) - epoch_us(voted_at) > 86400000000"""

TRENDING_FILMS_DAILY_SQL = """WITH v AS (SELECT DISTINCT ON (vote_id) * FROM votes),
d AS (SELECT CAST(voted_at AT TIME ZONE 'UTC' AS DATE) AS day, movie_id, count(*) AS n FROM v GROUP BY 1, 2),
b AS (SELECT min(day) AS lo, max(day) AS hi FROM d),
days AS (SELECT CAST(unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
w AS (
  SELECT days.day, d.movie_id, sum(d.n) AS events
  FROM days JOIN d ON d.day BETWEEN days.day - INTERVAL 6 DAY AND days.day
  GROUP BY 1, 2
)
SELECT day, CAST(rank AS INTEGER) AS rank, movie_id, CAST(events AS BIGINT) AS events FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY events DESC, movie_id) AS rank FROM w
) WHERE rank <= 10"""
