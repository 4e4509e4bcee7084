"""Streaming jobs end with the same tables as the batch answers, also when rerun."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from filmlens.plans import jobs as batch_jobs
from filmlens.sources import batches
from filmlens.streaming import jobs
from sql_compare import assert_matches_sql, normalised

CASES = {
    "stream_apply_revisions": jobs.STREAM_APPLY_REVISIONS_SQL,
    "stream_normalize_films": jobs.STREAM_NORMALIZE_FILMS_SQL,
    "stream_vote_totals": jobs.STREAM_VOTE_TOTALS_SQL,
    "stream_daily_voters": jobs.STREAM_DAILY_VOTERS_SQL,
    "stream_late_votes": jobs.STREAM_LATE_VOTES_SQL,
    "trending_films_daily": jobs.TRENDING_FILMS_DAILY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_batch_answer(spark, name, tmp_path):
    folder = data_dir("odd")
    job = getattr(jobs, name)
    out = str(tmp_path / "out")
    assert_matches_sql(job(spark, folder, out), folder, CASES[name])
    # A rerun finds no new input and leaves the result unchanged.
    assert_matches_sql(job(spark, folder, out), folder, CASES[name])


def test_stream_keyword_trends_matches_batch(spark, tmp_path):
    folder = data_dir("odd")
    streamed = jobs.stream_keyword_trends(spark, folder, str(tmp_path / "out")).collect()
    batch = batch_jobs.keyword_trends(spark, folder, str(tmp_path / "batch")).collect()
    assert normalised(streamed) == normalised(batch)


def test_stream_hourly_votes_counts_within_bounds(spark, tmp_path):
    folder = data_dir("odd")
    counted = jobs.stream_hourly_votes(spark, folder, str(tmp_path / "out"))
    votes = spark.read.parquet(f"{folder}/votes.parquet").dropDuplicates(["vote_id"])
    every = votes.groupBy(
        "movie_id", F.window("voted_at", "1 hour").start.alias("window_start")
    ).agg(F.count(F.lit(1)).alias("all_events"))
    joined = counted.join(every, ["movie_id", "window_start"], "full_outer")
    assert joined.where(F.col("all_events").isNull()).count() == 0
    assert joined.where(F.col("events") > F.col("all_events")).count() == 0
    # One file is one micro-batch, so nothing is late yet and every event counts.
    assert joined.where(F.col("events").isNull() | (F.col("events") != F.col("all_events"))).count() == 0
    # Windows emitted as final carry their complete counts.
    final = spark.read.parquet(
        jobs.incremental_path(spark, "stream_hourly_votes_final", folder, str(tmp_path / "out"))
    )
    assert final.join(counted, ["movie_id", "window_start", "events"], "left_anti").count() == 0


@pytest.mark.parametrize("newest_first", [False, True])
@pytest.mark.parametrize("name", ["stream_vote_totals", "stream_late_votes", "stream_daily_voters"])
def test_folders_of_files_in_any_order(spark, name, newest_first, tmp_path, monkeypatch):
    """A table stored as part files, read one file a batch, gives the batch answer."""
    votes = spark.read.parquet(f"{data_dir('odd')}/votes.parquet")
    order = F.col("ingested_at").desc() if newest_first else F.col("ingested_at")
    votes.repartitionByRange(3, order).write.parquet(str(tmp_path / "in" / "votes.parquet"))
    monkeypatch.setattr(jobs, "BATCH_BYTES", "1")
    got = getattr(jobs, name)(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert normalised(got.collect()) == normalised(getattr(jobs, name)(spark, data_dir("odd"), str(tmp_path / "one")).collect())


def test_small_files_share_a_batch(spark, tmp_path):
    times = ["timestamp'2024-01-01' voted_at", "timestamp'2024-01-03' ingested_at"]
    votes = spark.range(60).selectExpr("id vote_id", "id user_id", "id movie_id", "5D rating", *times, "'web' source")
    votes.repartition(6).write.parquet(str(tmp_path / "in" / "votes.parquet"))
    assert jobs.stream_late_votes(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 60
    batches = list((tmp_path / "out" / "_checkpoints" / "stream_late_votes").glob("*/sources/0/[0-9]*"))
    assert len(batches) == 1


def test_a_batch_runs_its_plan_once(spark, tmp_path):
    """However often a job reads a micro-batch, the stream's own work is done once."""
    spark.createDataFrame([(1,), (2,)], "n int").coalesce(1).write.parquet(str(tmp_path / "in"))
    seen = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def count(n):
        seen.add(1)
        return n

    rows = spark.readStream.schema("n int").parquet(str(tmp_path / "in")).select(count("n").alias("n"))
    jobs._run(rows, "append", str(tmp_path / "state"), lambda batch, epoch: [batch.count(), batch.collect(), batch.collect()])
    assert seen.value == 2


@pytest.mark.parametrize("name", ["stream_late_votes", "stream_vote_totals", "trending_films_daily"])
def test_vote_streams_keep_no_votes_in_memory(spark, name, tmp_path):
    out = tmp_path / "out"
    getattr(jobs, name)(spark, data_dir("odd"), str(out))
    assert list((out / "_checkpoints").glob("*/*/commits/0"))
    assert not list((out / "_checkpoints").glob("*/*/state/*"))


def test_daily_voters_keep_no_votes_in_memory(spark, tmp_path):
    """What was read is kept in files: the stream has no state that grows on the executors."""
    out = tmp_path / "out"
    jobs.stream_daily_voters(spark, data_dir("odd"), str(out))
    assert list((out / "_checkpoints").glob("*/*/commits/0"))
    assert not list((out / "_checkpoints").glob("*/*/state/*"))


def test_stored_batches_are_merged_and_count_once(spark, tmp_path):
    path = str(tmp_path / "seen")
    for batch in range(23):
        for _ in range(2):  # a batch that runs again adds nothing
            assert batches.add_batch(spark.range(batch, batch + 1), path, batch).count() == 1
    assert batches._parts(spark, path) == [(0, 9), (10, 19), (20, 20), (21, 21), (22, 22)]
    schema = spark.range(1).schema
    assert sorted(r.id for r in batches.read_batches(spark, path, schema).collect()) == list(range(23))
    assert batches.read_batches(spark, path, schema, before=21).count() == 21
    assert batches.read_batches(spark, str(tmp_path / "none"), schema).isEmpty()


def _votes(spark, folder, name, rows):
    """Adds a file of invented votes (vote_id, hour voted, hour ingested) to a votes table."""
    start = "timestamp'2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, {})"
    columns = ["vote_id", "vote_id user_id", "7L movie_id", "5D rating", f"{start.format('voted')} voted_at"]
    frame = spark.createDataFrame(rows, "vote_id long, voted int, ingested int")
    frame.selectExpr(*columns, f"{start.format('ingested')} ingested_at", "'web' source").coalesce(1).write.mode("append").parquet(
        f"{folder}/{name}.parquet"
    )


def test_hourly_votes_over_several_batches(spark, tmp_path):
    """Copies count once, late votes are dropped, and every window is final once, with its complete count."""
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    counts = []
    for rows in (
        [(1, 0, 0), (2, 0, 1), (3, 100, 100)],
        [(2, 0, 1), (4, 0, 110), (5, 99, 101), (6, 52, 99), (7, 300, 300)],  # a copy, a late vote, and three in time
        [(7, 300, 301), (8, 300, 302), (9, 101, 310)],
    ):
        _votes(spark, folder, "votes", rows)
        got = jobs.stream_hourly_votes(spark, folder, out)
        hour = F.expr("int((unix_seconds(window_start) - unix_seconds(timestamp'2024-01-01')) / 3600)")
        counts.append({(r[0], r[1]) for r in got.select(hour, "events").collect()})
    assert counts[0] == {(0, 2), (100, 1)}
    assert counts[1] == {(0, 2), (52, 1), (99, 1), (100, 1), (300, 1)}
    assert counts[2] == {(0, 2), (52, 1), (99, 1), (100, 1), (300, 2)}
    final = spark.read.parquet(jobs.incremental_path(spark, "stream_hourly_votes_final", folder, out))
    assert sorted(tuple(r) for r in final.select(hour, "events").collect()) == [(0, 2), (52, 1), (99, 1), (100, 1)]
    assert not list((tmp_path / "out" / "_checkpoints").glob("*/*/state/*"))
