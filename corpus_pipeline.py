"""Prepare a training corpus: filter, de-duplicate, mix and encode a table of documents.

Every stage is a function ``(spark, docs, tables_dir) -> DataFrame``.  Its
result is written as Parquet and read again as the next stage's documents.
All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.llm import byte_pairs, jaccard_join, mixing, quality_classifier, quality_rules
from filmlens.llm.tables import read, unused, written

# Languages' target shares of tokens are their present shares to this power (1: unchanged, 0: equal).
FLATTEN = 0.5


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules and their host's record reject."""
    # Ids may be missing or repeated.  Rows that agree in all of this get the same verdict.
    parts = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in (F.col("doc_id").cast("string"), F.col("source"))]
    key = F.sha2(F.concat(*parts, F.coalesce("text", F.lit(""))), 256)
    rejected = quality_rules.judge(docs.select(key.alias("doc_id"), "source", "text")).where(~F.col("kept"))
    name = unused(docs, "key")
    return docs.withColumn(name, key).join(rejected.select(F.col("doc_id").alias(name)), name, "left_anti").select(docs.columns)


def classify_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    It learns from the whole table: earlier stages have removed most examples of low quality from ``docs``.
    """
    model = quality_classifier.fit(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    scored = quality_classifier.score(docs, model)
    return scored.where(F.col("quality_score") >= quality_classifier.ACCEPTED).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id.

    Rows are compared one by one, so repeated rows and rows without an id count too.  Texts without words
    are alike only if they have the same id.
    """
    row = unused(docs, "row")
    rows = written(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = jaccard_join.join_by_shingles(rows.select(F.col(row).alias("doc_id"), "text")).withColumnRenamed("doc_id", row)
    by_id = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    group = F.when(by_id, F.col("doc_id")).otherwise(F.col("component_id"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    kept = groups.join(rows.select(row, "doc_id"), row).groupBy(by_id, group).agg(first.alias("first")).select(f"first.{row}")
    return rows.join(kept, row, "left_semi").select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Thin out the languages that have more than their target share of tokens."""
    return mixing.thin(docs, docs, "lang", FLATTEN).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents that are left."""
    return byte_pairs.digest(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", classify_quality),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_languages),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every stage on the ``documents`` table."""
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir))
    return docs
