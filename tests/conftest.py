"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the sf0.001, sf0.01 and sf0.1 tables (and the small
``odd`` copy with nulls and repeated rows) comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def _most_rows(df, kind: str, metric: str) -> int:
    """The largest number of rows that one operator of a kind had in a query."""
    df.collect()
    nodes, most = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            nodes.append(node.plan())
        if name == kind:
            most = max(most, node.metrics().apply(metric).value())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return most


def most_rows_shuffled(df) -> int:
    """The rows written by the largest exchange of a query."""
    return _most_rows(df, "ShuffleExchangeExec", "shuffleRecordsWritten")


def most_rows_exploded(df) -> int:
    """The rows that the largest explode of a query made."""
    return _most_rows(df, "GenerateExec", "numOutputRows")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="filmlens-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("filmlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.filmlens.output.dir", os.path.join(scratch, "out"))
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture()
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
