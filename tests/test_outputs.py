"""Where jobs write: explicit folders win, settings come next, tags separate inputs."""

from __future__ import annotations

from filmlens.plans import outputs


def test_explicit_folder_wins(spark):
    assert outputs.output_root(spark, "/data/out") == "/data/out"
    assert outputs.output_path(spark, "actor_report", "/data/out/") == "/data/out/actor_report"


def test_session_setting_is_used(spark):
    configured = spark.conf.get(outputs.OUTPUT_DIR_CONF)
    assert outputs.output_root(spark) == configured


def test_source_tags_are_stable_and_distinct():
    a = outputs.source_tag("/data/catalogue")
    assert a == outputs.source_tag("/data/catalogue/../catalogue")
    assert a != outputs.source_tag("/data/other")


def test_incremental_folders_live_under_the_output(spark):
    path = outputs.incremental_path(spark, "current_movies", "/data/catalogue", "/data/out")
    assert path == f"/data/out/current_movies/{outputs.source_tag('/data/catalogue')}"
    checkpoint = outputs.stream_checkpoint(spark, "stream_vote_totals", "/data/catalogue", "/data/out")
    assert checkpoint.startswith("/data/out/_checkpoints/stream_vote_totals/")
