"""Exact order statistics and quantiles against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from custlens.operators import quantiles
from custlens.operators.prepare import iqr_bounds, iqr_flags, quartiles
from custlens.plans import monitoring_jobs


def _values(spark, values, groups=None):
    rows = [(v, g) for v, g in zip(values, groups or [0] * len(values))]
    return spark.createDataFrame(rows, "v double, g int")


@pytest.mark.parametrize("accuracy", [50, quantiles.DEFAULT_ACCURACY])
def test_order_statistics_exact_with_ties(spark, accuracy):
    rng = random.Random(11)
    values = [float(rng.randint(0, 300)) for _ in range(3000)] + [None, float("nan")]
    groups = [rng.randint(0, 2) for _ in values]
    df = _values(spark, values, groups).withColumn("v", quantiles.present(F.col("v")))
    targets = []
    for g in range(3):
        n = sum(1 for v, gg in zip(values, groups) if gg == g and v is not None and v == v)
        targets += [(g, 1), (g, n // 3), (g, n // 2 + 1), (g, n)]
    got = quantiles.order_statistics(df, "v", targets, by="g", accuracy=accuracy)
    for g, r in targets:
        ordered = sorted(v for v, gg in zip(values, groups) if gg == g and v is not None and v == v)
        assert got[(g, r)] == ordered[r - 1]


def test_order_statistics_of_large_neighbouring_integers(spark):
    first = 2**60
    df = spark.range(first, first + 3000).unionByName(spark.range(500).selectExpr(f"{first + 7}L AS id"))
    ordered = sorted([*range(first, first + 3000), *[first + 7] * 500])
    ranks = [1, 8, 400, 509, 2000, 3500]
    got = quantiles.order_statistics(df, "id", [(None, r) for r in ranks], accuracy=100)
    assert got == {(None, r): ordered[r - 1] for r in ranks}


def test_order_statistics_rank_no_rows(spark, monkeypatch):
    plans = []
    collect = DataFrame.collect
    monkeypatch.setattr(DataFrame, "collect", lambda df: plans.append(df._jdf.queryExecution().toString()) or collect(df))
    quantiles.order_statistics(_values(spark, [3.0, 1.0, 2.0]), "v", [(None, 2)])
    assert plans and not any("Window" in plan or "Sort [" in plan for plan in plans)


def test_continuous_quantiles_match_numpy_linear(spark):
    rng = random.Random(5)
    values = [rng.gauss(50, 20) for _ in range(999)]
    q = quantiles.continuous_quantiles(_values(spark, values), "v", [0.25, 1 / 3, 0.5, 0.75])
    for p in (0.25, 1 / 3, 0.5, 0.75):
        assert q[(None, p)] == pytest.approx(float(np.percentile(values, p * 100, method="linear")), rel=1e-12)


def test_iqr_golden(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5, 6, 7, 25, 100]], "x double")
    q1, q3 = quartiles(df, ["x"])["x"]
    assert (q1, q3) == (3.0, 7.0)
    assert iqr_bounds(q1, q3, 3.0) == (-9.0, 19.0)
    outlier, extreme = iqr_flags(df, ["x"], {"x": (q1, q3)})
    flags = {r["x"]: (r["o"], r["e"]) for r in df.select("x", outlier.alias("o"), extreme.alias("e")).collect()}
    assert flags[25.0] == (True, False)
    assert flags[100.0] == (False, True)
    assert flags[7.0] == (False, False)


def test_approximate_quantiles_within_rank_error(spark):
    rng = random.Random(9)
    values = [rng.random() for _ in range(20000)]
    q = quantiles.approximate_quantiles(_values(spark, values), "v", [0.25, 0.5, 0.75], 0.001)
    ordered = sorted(values)
    for p, v in zip((0.25, 0.5, 0.75), q):
        rank = ordered.index(v) + 1
        assert abs(rank - p * len(values)) <= 0.001 * len(values)


def test_order_statistics_gather_no_sketches(spark, monkeypatch):
    plans = []
    collect = DataFrame.collect
    monkeypatch.setattr(DataFrame, "collect", lambda df: plans.append(df._jdf.queryExecution().toString()) or collect(df))
    values = [1e300, -5.0, float("inf"), 0.25, 0.5, 0.5]
    got = quantiles.order_statistics(_values(spark, values), "v", [(None, r) for r in range(1, 7)], accuracy=2)
    assert got == {(None, r): v for r, v in enumerate(sorted(values), start=1)}
    assert plans and not any("percentile" in plan for plan in plans)


def test_correlations_make_no_row_per_pair(spark):
    rows = [(1.0, 2.0, 7.1), (2.0, 4.5, 7.1), (4.0, None, 7.1), (None, 1.0, 7.1), (5.0, 9.0, 7.1)]
    found = monitoring_jobs.correlations(spark.createDataFrame(rows, "b double, a double, c double"), ["a", "b", "c"])
    result = {(row["feature_a"], row["feature_b"]): (row["n"], row["correlation"]) for row in found.collect()}
    assert result[("a", "b")] == (3, pytest.approx(np.corrcoef([2.0, 4.5, 9.0], [1.0, 2.0, 5.0])[0, 1]))
    assert result[("a", "c")] == result[("b", "c")] == (4, None)
    assert "Generate" not in found._jdf.queryExecution().toString()


def test_order_statistics_of_counted_values(spark):
    counted = spark.createDataFrame([(0, 5.0, 3), (0, 1.5, 2), (0, None, 9), (1, 2.0, 4)], "g int, v double, n long")
    assert quantiles.group_sizes(counted, "v", [0, 1, 2], by="g", weight="n") == {0: 5, 1: 4, 2: 0}
    got = quantiles.order_statistics(counted, "v", [(0, 2), (0, 3), (1, 4)], by="g", weight="n")
    assert got == {(0, 2): 1.5, (0, 3): 5.0, (1, 4): 2.0}
