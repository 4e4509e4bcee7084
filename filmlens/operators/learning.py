"""Models over the catalogue and the votes, trained with Spark ML.

Films are held out for evaluation when ``id % 5 == 0`` and votes when
``vote_id % 10 == 0``; the rest train.  Features are built with Spark ML
transformers (hashed multi-hot genres and keywords, one-hot language and
numeric columns), so fitting and scoring run on the executors.  Model
choices are made by cross-validation on the training rows only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, HashingTF, Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlens.functions.nested import split_names
from filmlens.operators.lineage import cut_lineage
from filmlens.operators.votes import counting_votes

FILM_HOLDOUT_MOD = 5
VOTE_HOLDOUT_MOD = 10

# Minimum catalogue vote count for a film's rating to be a usable label.
MIN_VOTES_FOR_LABEL = 10


def _is_held_out(col: str, mod: int):
    return F.pmod(F.col(col), F.lit(mod)) == 0


def _film_feature_columns(films: DataFrame) -> DataFrame:
    return films.select(
        "*",
        F.coalesce(F.array_distinct(split_names("genres")), F.array().cast("array<string>")).alias("_genres"),
        F.coalesce(F.array_distinct(split_names("plot_keywords")), F.array().cast("array<string>")).alias("_keywords"),
        F.when(F.col("language").isNull() | (F.col("language") == ""), F.lit("(none)"))
        .otherwise(F.col("language"))
        .alias("_language"),
        F.col("duration").cast("double").alias("_duration"),
        F.log1p(F.greatest(F.coalesce(F.col("budget"), F.lit(0)), F.lit(0)).cast("double")).alias("_log_budget"),
        (F.coalesce(F.col("budget"), F.lit(0)) <= 0).cast("double").alias("_no_budget"),
        F.col("year").cast("double").alias("_year"),
    )


def _film_feature_stages(numeric: list[str]):
    return [
        HashingTF(inputCol="_genres", outputCol="_genre_vec", numFeatures=64, binary=True),
        HashingTF(inputCol="_keywords", outputCol="_keyword_vec", numFeatures=4096, binary=True),
        StringIndexer(inputCol="_language", outputCol="_language_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_language_idx"], outputCols=["_language_vec"], handleInvalid="keep"),
        Imputer(inputCols=numeric, outputCols=[f"{c}_f" for c in numeric], strategy="mean"),
        VectorAssembler(
            inputCols=["_genre_vec", "_keyword_vec", "_language_vec"] + [f"{c}_f" for c in numeric],
            outputCol="features",
            handleInvalid="keep",
        ),
    ]


def rating_band_classifier(films: DataFrame, folds: int = 4, seed: int = 3) -> DataFrame:
    """(id, label, probability) for held-out films: is the rating at least 7?

    A Bernoulli naive Bayes model over hashed multi-hot genres, keywords and
    language; vote columns are never features.  Which of those feature sets
    to use is chosen by cross-validated area under the ROC curve on the
    training films: small catalogues favour the few genre indicators, large
    ones gain from keywords.
    """
    labelled = films.where(
        F.col("vote_average").isNotNull() & (F.col("num_voted_users") >= MIN_VOTES_FOR_LABEL)
    ).withColumn("label", (F.col("vote_average") >= 7).cast("int"))
    # Cross-validation fits many models over the same rows; materialise them once.
    data = cut_lineage(_film_feature_columns(labelled))
    stages = _film_feature_stages([])[:-2]
    assembler = VectorAssembler(outputCol="features", handleInvalid="keep")
    model = NaiveBayes(modelType="bernoulli", smoothing=1.0)
    grid = (
        ParamGridBuilder()
        .addGrid(
            assembler.inputCols,
            [["_genre_vec"], ["_genre_vec", "_keyword_vec"], ["_genre_vec", "_keyword_vec", "_language_vec"]],
        )
        .build()
    )
    search = CrossValidator(
        estimator=Pipeline(stages=stages + [assembler, model]),
        estimatorParamMaps=grid,
        evaluator=BinaryClassificationEvaluator(),
        numFolds=folds,
        seed=seed,
        parallelism=len(grid),
    )
    fitted = search.fit(data.where(~_is_held_out("id", FILM_HOLDOUT_MOD)))
    scored = fitted.transform(data.where(_is_held_out("id", FILM_HOLDOUT_MOD)))
    return scored.select(
        "id", F.col("label").cast("int"), vector_to_array("probability")[1].alias("probability")
    )


def revenue_regression(films: DataFrame) -> DataFrame:
    """(id, actual, prediction) of ln(gross) for held-out films with known budget and gross."""
    known = films.where((F.col("budget") > 0) & (F.col("gross") > 0)).withColumn(
        "label", F.log(F.col("gross").cast("double"))
    )
    data = cut_lineage(_film_feature_columns(known))
    numeric = ["_duration", "_log_budget", "_year"]
    stages = _film_feature_stages(numeric)
    # Keywords are not among the regression's inputs.
    stages[-1] = VectorAssembler(
        inputCols=["_genre_vec", "_language_vec"] + [f"{c}_f" for c in numeric],
        outputCol="features",
        handleInvalid="keep",
    )
    model = Pipeline(
        stages=stages + [LinearRegression(featuresCol="features", labelCol="label", regParam=0.01)]
    ).fit(data.where(~_is_held_out("id", FILM_HOLDOUT_MOD)))
    scored = model.transform(data.where(_is_held_out("id", FILM_HOLDOUT_MOD)))
    return scored.select("id", F.col("label").alias("actual"), "prediction")


def vote_recommender(votes: DataFrame, rounds: int = 4, damping: float = 10.0) -> DataFrame:
    """(vote_id, user_id, movie_id, rating, prediction) for held-out counting votes.

    A baseline predictor: global mean plus a user bias and a film bias, fitted
    by alternating regularised averages (each a grouped aggregate, so the
    blockbuster's votes are combined map-side).  Users or films unseen in
    training get no bias.  Predictions are clipped to the rating scale.
    """
    current = counting_votes(votes)
    train = current.where(~_is_held_out("vote_id", VOTE_HOLDOUT_MOD)).select("user_id", "movie_id", "rating")
    held_out = current.where(_is_held_out("vote_id", VOTE_HOLDOUT_MOD))
    mu = train.select(F.avg("rating")).first()[0]
    if mu is None:
        return held_out.select("vote_id", "user_id", "movie_id", "rating", F.lit(None).cast("double").alias("prediction"))
    train = cut_lineage(train)
    user_bias = train.select("user_id").distinct().withColumn("bu", F.lit(0.0))
    for _ in range(rounds):
        film_bias = cut_lineage(
            train.join(user_bias, "user_id")
            .groupBy("movie_id")
            .agg((F.sum(F.col("rating") - mu - F.col("bu")) / (F.count(F.lit(1)) + damping)).alias("bi"))
        )
        user_bias = cut_lineage(
            train.join(film_bias, "movie_id")
            .groupBy("user_id")
            .agg((F.sum(F.col("rating") - mu - F.col("bi")) / (F.count(F.lit(1)) + damping)).alias("bu"))
        )
    scored = held_out.join(user_bias, "user_id", "left").join(film_bias, "movie_id", "left")
    prediction = F.lit(mu) + F.coalesce("bu", F.lit(0.0)) + F.coalesce("bi", F.lit(0.0))
    return scored.select(
        "vote_id", "user_id", "movie_id", "rating", F.least(F.greatest(prediction, F.lit(0.5)), F.lit(10.0)).alias("prediction")
    )


def keyword_topics(films: DataFrame, topics: int = 10, seed: int = 7) -> DataFrame:
    """(id, topic, topic_weights): an LDA topic mix of each film's plot keywords.

    Keywords used by a single film carry no co-occurrence signal and are left
    out of the vocabulary; films with no remaining keyword get no row.
    """
    # LDA passes over the documents many times; materialise them once.
    docs = cut_lineage(
        films.select(
            "id", F.coalesce(split_names("plot_keywords"), F.array().cast("array<string>")).alias("_keywords")
        )
    )
    words = docs.select(F.explode("_keywords").alias("word")).agg(F.count_distinct("word")).first()[0]
    counts = CountVectorizer(inputCol="_keywords", outputCol="features", minDF=2.0, vocabSize=max(words, 1)).fit(docs)
    vectors = counts.transform(docs).where(F.size("_keywords") > 0)
    model = LDA(k=topics, maxIter=30, seed=seed, optimizer="online").fit(vectors)
    mixed = (
        model.transform(vectors)
        .select("id", vector_to_array("topicDistribution").alias("topic_weights"))
        .where(F.aggregate("topic_weights", F.lit(0.0), lambda acc, w: acc + w) > 0)
    )
    return mixed.select(
        "id",
        F.array_position("topic_weights", F.array_max("topic_weights")).cast("int").alias("topic"),
        "topic_weights",
    ).withColumn("topic", F.col("topic") - 1)
