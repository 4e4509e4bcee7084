"""JSON list cells, words and communities on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from filmlens.functions import nested
from filmlens.functions.text import extract_words
from filmlens.operators import graph


def test_only_whole_arrays_are_valid(spark):
    good = ["[]", '[{"name": "a"}]', " [1, 2] ", '[{"name": "a, ] b"}]']
    bad = ['[{"name":"a"}] junk', "[] []", "[NaN]", "[1],[2]", '[1],"v":[2]', "{}", "[{", "['a']"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "cell string")
    valid = [r["cell"] for r in rows.where(nested.json_cell_is_valid("cell")).collect()]
    assert valid == good


def test_letters_are_lower_cased_one_by_one(spark):
    row = spark.createDataFrame([("\u039f\u0394\u039f\u03a3 \u0130stanbul",)], "t string").select(extract_words("t")).first()
    assert row[0] == ["\u03bf\u03b4\u03bf\u03c3", "istanbul"]


def test_partners_share_a_community(spark):
    rows = [("d1", "a1", 3), ("d2", "a2", 4), ("d2", "a3", 4)]
    edges = graph.weighted_edges(spark.createDataFrame(rows, "director_name string, actor_name string, counts long"))
    found = {r["name"]: r for r in graph.label_propagation(edges).select("*", F.lit(0)).collect()}
    community = next(c for c in found["d1"].asDict() if c not in ("name", "community_size", "0"))
    assert found["d1"][community] == found["a1"][community] != found["d2"][community]
