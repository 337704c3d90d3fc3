"""Numeric columns become features by their schema alone."""

import os
import tempfile

import pytest

from duesight.operators.numeric_features import NumericFeatures

SCHEMA = "id long, b double, `a.x` int, name string, c decimal(5,2), TARGET double"


def test_found_saved_and_applied(spark):
    train = spark.createDataFrame([(1, None, 3, "n", None, 0.5)], SCHEMA)
    test = train.drop("TARGET").selectExpr("c", "1 as fresh", "*").drop("c").withColumnRenamed("b", "b")
    assert [n for n, _ in NumericFeatures.of(train, test).columns] == ["a.x", "b"]
    path = os.path.join(tempfile.mkdtemp(prefix="features-test-"), "list")
    NumericFeatures.of(train).save(spark, path)
    saved = NumericFeatures.load(spark, path)
    assert saved == NumericFeatures.of(train) and [n for n, _ in saved.columns] == ["a.x", "b", "c"]
    assert saved.vectors(train, "id").first()["features"] == [3.0, None, None]
    assert saved.changes(test) == [("c", "decimal(5,2)", None), ("fresh", None, "int")]
    with pytest.raises(ValueError, match="no numeric column c"):
        saved.vectors(test, "id")
