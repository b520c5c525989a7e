"""The step-by-step table operators."""

import pytest
from pyspark.sql import functions as F

from custlens.operators import metrics, sampling
from custlens.operators.prepare import (
    discretize,
    drop_constant,
    impute_means_and_modes,
    make_label,
    remove_with_values,
    select_features,
)
from custlens.operators.profile import drop_low_entropy


def test_filters_unions_and_removals(spark):
    df = spark.createDataFrame([(1, 0, True), (2, 1, None), (3, None, False), (4, 1, True)], "id int, c int, flag boolean")
    assert [r["id"] for r in sampling.filter_class(df, "c", 1).collect()] == [2, 4]
    both = sampling.union_classes(sampling.filter_class(df, "c", 1), sampling.filter_class(df, "c", 1))
    assert both.count() == 4
    assert sorted(r["id"] for r in remove_with_values(df, "flag", [True]).collect()) == [2, 3]
    assert select_features(df, ["id"]) == ["c", "flag"]


def test_discretize_both_methods_and_label(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 5, 6, 7, 8, 9]] + [(None,)], "x double")
    width = [r["x_bin"] for r in discretize(df, "x", 3, "width").collect()]
    assert width == [0, 0, 0, 0, 1, 1, 1, 2, 2, 2, None]
    freq = [r["x_bin"] for r in discretize(df, "x", 3, "frequency").collect()]
    assert freq[:10] == [0, 0, 0, 0, 1, 1, 1, 2, 2, 2]
    labelled = make_label(df, "x", 3)
    assert labelled.columns == ["x"] and labelled.where(F.col("x") == 2).count() == 3


def test_constant_and_low_entropy_columns(spark):
    df = spark.createDataFrame([(1, 3, 0, 5), (2, 3, 0, 6), (3, 3, 1, 7)] + [(i, 3, 0, i) for i in range(4, 60)], "a int, z int, rare int, b int")
    assert drop_constant(df).columns == ["a", "rare", "b"]
    assert drop_low_entropy(df, ["a", "z", "rare", "b"], 0.2).columns == ["a", "b"]


def test_impute_means_and_modes(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y"), (None, "y"), (4, None)], "n int, s string")
    got = impute_means_and_modes(df, ["n"], ["s"]).collect()
    assert [r["n"] for r in got] == [1.0, 2.0, pytest.approx(7 / 3), 4.0]
    assert [r["s"] for r in got] == ["x", "y", "y", "y"]


def test_prediction_pairs(spark):
    df = spark.createDataFrame([(1, 2.0)], "income int, prediction double")
    assert metrics.prediction_pairs(df, "income").first().asDict() == {"prediction": 2.0, "label": 1.0}
