"""Models meet their held-out quality bars; outputs cover exactly the held-out rows."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from filmlens.operators.votes import counting_votes
from filmlens.plans import jobs


def _auc(labels, scores) -> float:
    ranks = pd.Series(list(scores)).rank().to_numpy()
    positive = pd.Series(list(labels)).to_numpy() == 1
    n1 = positive.sum()
    n0 = len(positive) - n1
    return (ranks[positive].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rating_band_classifier(spark, tables):
    folder = data_dir(tables)
    got = jobs.rating_band_classifier(spark, folder).toPandas()
    expected = jobs.films(spark, folder).where(
        "vote_average IS NOT NULL AND num_voted_users >= 10 AND pmod(id, 5) = 0"
    )
    assert set(got.id) == {r.id for r in expected.select("id").collect()}
    assert got.probability.between(0, 1).all()
    assert _auc(got.label, got.probability) >= 0.60


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_revenue_regression(spark, tables):
    folder = data_dir(tables)
    got = jobs.revenue_regression(spark, folder).toPandas()
    train = (
        jobs.films(spark, folder)
        .where("budget > 0 AND gross > 0 AND pmod(id, 5) != 0")
        .select(F.log(F.col("gross").cast("double")).alias("y"))
        .toPandas()
    )
    baseline = math.sqrt(((got.actual - train.y.mean()) ** 2).mean())
    rmse = math.sqrt(((got.actual - got.prediction) ** 2).mean())
    assert rmse <= 0.9 * baseline


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_vote_recommender(spark, tables):
    folder = data_dir(tables)
    got = jobs.vote_recommender(spark, folder).toPandas()
    current = counting_votes(jobs.read_votes(spark, folder))
    held_out = current.where("pmod(vote_id, 10) = 0")
    assert len(got) == held_out.count()
    mean = current.where("pmod(vote_id, 10) != 0").agg(F.avg("rating")).first()[0]
    baseline = math.sqrt(((got.rating - mean) ** 2).mean())
    rmse = math.sqrt(((got.rating - got.prediction) ** 2).mean())
    assert rmse <= 0.95 * baseline


def test_keyword_topics_give_a_mix_per_film(spark):
    got = jobs.keyword_topics(spark, data_dir("odd")).toPandas()
    assert len(got) > 0
    assert got.id.is_unique
    for weights, topic in zip(got.topic_weights, got.topic):
        assert abs(sum(weights) - 1.0) < 1e-6
        assert weights[topic] == max(weights)
