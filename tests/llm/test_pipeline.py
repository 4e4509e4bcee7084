"""Pipeline stages on made-up rows with repeated and missing ids."""

from __future__ import annotations

import corpus_pipeline

CLEAN = " ".join(f"word{i}" for i in range(90))
OTHER = " ".join(f"other{i}" for i in range(90))


def _left(spark, stage, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return sorted(stage(spark, docs, "").collect(), key=str)


def test_rules_judge_each_row(spark):
    good = [(i, CLEAN, "s") for i in range(10, 30)] + [(1, CLEAN, "s"), (None, CLEAN, "s")]
    bad = [(1, "too short", "s"), (None, "too short", "s"), (2, None, None)]
    assert _left(spark, corpus_pipeline.apply_quality_rules, good + bad) == sorted(good, key=str)


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    rows = [(None, CLEAN, "s"), (7, CLEAN, "s"), (7, CLEAN, "s"), (5, CLEAN + " more", "s"), (7, OTHER, "s")]
    rows += [(None, "same few words", "s")] * 2 + [(9, "", "s")] * 2 + [(8, None, "s")]
    want = [(5, CLEAN + " more", "s"), (7, OTHER, "s"), (None, "same few words", "s"), (9, "", "s"), (8, None, "s")]
    assert _left(spark, corpus_pipeline.drop_near_duplicates, rows) == sorted(want, key=str)
