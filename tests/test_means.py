"""Exact means against Python's fractions."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from filmlens.functions.stats import exact_mean


def _mean(values):
    return float(sum(Fraction(repr(v)) for v in values) / len(values))


def test_means_are_exact_for_any_number_of_decimals(spark):
    random = np.random.default_rng(1)
    groups = {1: [6.66667, 7.1, 0.1, 0.2], 2: [1e-9, 3.0], 3: [0.1] * 10, 4: random.random(999).tolist(), 5: [12345678901.25, 0.0001]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [(1, None), (6, None)]
    means = spark.createDataFrame(rows, "g int, v double").groupBy("g").agg(exact_mean("v").alias("m"), exact_mean(F.col("v") * 0).alias("z"))
    got = {r.g: r.m for r in means.collect()}
    assert got.pop(6) is None
    assert got == {g: _mean(v) for g, v in groups.items()}
