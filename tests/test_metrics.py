"""Classifier metrics on hand-checkable tables, and against MLlib."""

from fractions import Fraction as Fr

import pytest
from pyspark.sql import functions as F

from custlens.operators import metrics


def _pairs(spark, counts):
    rows = [(float(t), float(p)) for (t, p), n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "label double, prediction double")


TWELVE = {(0, 0): 4, (0, 1): 1, (1, 0): 1, (1, 1): 2, (1, 2): 1, (2, 2): 3}


def test_per_class_golden(spark):
    pc = {r["class"]: r for r in metrics.per_class_metrics(_pairs(spark, TWELVE)).collect()}
    expected = {
        0: (Fr(4, 5), Fr(4, 5), Fr(1, 7), Fr(4, 5)),
        1: (Fr(2, 3), Fr(1, 2), Fr(1, 8), Fr(4, 7)),
        2: (Fr(3, 4), Fr(1), Fr(1, 9), Fr(6, 7)),
    }
    for c, (p, r, fpr, f1) in expected.items():
        assert pc[c]["precision"] == pytest.approx(float(p))
        assert pc[c]["recall"] == pytest.approx(float(r))
        assert pc[c]["tpr"] == pytest.approx(float(r))
        assert pc[c]["fpr"] == pytest.approx(float(fpr))
        assert pc[c]["f1"] == pytest.approx(float(f1))


def test_weighted_golden(spark):
    w = metrics.weighted_metrics(_pairs(spark, TWELVE)).first()
    assert w["weighted_precision"] == pytest.approx(107 / 144)
    assert w["weighted_recall"] == pytest.approx(3 / 4)
    assert w["weighted_f1"] == pytest.approx(31 / 42)
    assert w["weighted_fpr"] == pytest.approx(65 / 504)
    assert w["accuracy"] == pytest.approx(w["weighted_recall"])


def test_unbalanced_and_never_predicted(spark):
    df = _pairs(spark, {(0, 0): 1, (0, 2): 1, (1, 0): 1})
    acc = metrics.accuracy_by(df).first()
    assert acc["accuracy"] == pytest.approx(1 / 3)
    pc = {r["class"]: r for r in metrics.per_class_metrics(df).collect()}
    assert pc[0]["precision"] == pytest.approx(0.5) and pc[0]["fpr"] == pytest.approx(1.0)
    assert (pc[1]["precision"], pc[1]["recall"], pc[1]["f1"]) == (0.0, 0.0, 0.0)
    # class 2 is only predicted: no true rows, so recall and F1 are null
    assert pc[2]["recall"] is None and pc[2]["f1"] is None and pc[2]["precision"] == 0.0


def test_confusion_includes_zero_cells(spark):
    cm = metrics.confusion_matrix(_pairs(spark, {(0, 0): 2, (1, 0): 1, (2, 2): 1}))
    cells = {(r["label"], r["predicted"]): r["n"] for r in cm.collect()}
    assert len(cells) == 9 and cells[(1, 1)] == 0 and sum(cells.values()) == 4


def test_matches_mllib_multiclass_metrics(spark):
    from pyspark.mllib.evaluation import MulticlassMetrics

    df = _pairs(spark, {(0, 0): 7, (0, 1): 2, (1, 1): 5, (1, 2): 3, (2, 0): 1, (2, 2): 6})
    ml = MulticlassMetrics(df.select("prediction", "label").rdd.map(tuple))
    w = metrics.weighted_metrics(df).first()
    assert w["weighted_precision"] == pytest.approx(ml.weightedPrecision)
    assert w["weighted_recall"] == pytest.approx(ml.weightedRecall)
    assert w["weighted_f1"] == pytest.approx(ml.weightedFMeasure())
    assert w["weighted_fpr"] == pytest.approx(ml.weightedFalsePositiveRate)
    pc = {r["class"]: r for r in metrics.per_class_metrics(df).collect()}
    for c in (0, 1, 2):
        assert pc[c]["precision"] == pytest.approx(ml.precision(float(c)))
        assert pc[c]["recall"] == pytest.approx(ml.recall(float(c)))
        assert pc[c]["fpr"] == pytest.approx(ml.falsePositiveRate(float(c)))


def _scores(spark, pairs):
    # one-against-rest for class 1: the score is element 1 of the probability array
    rows = [(1 if pos else 0, [1.0 - s, s]) for s, pos in pairs]
    return spark.createDataFrame(rows, "label int, probability array<double>")


def test_roc_auc_with_tie(spark):
    df = _scores(spark, [(0.9, True), (0.8, True), (0.8, False), (0.4, True), (0.2, False)])
    auc = {r["class"]: r["auc"] for r in metrics.roc_auc(df, classes=(1,)).collect()}
    assert auc[1] == pytest.approx(0.75)
    points = metrics.roc_curve(df, classes=(1,)).orderBy(F.col("threshold").desc()).collect()
    assert [p["threshold"] for p in points] == [0.9, 0.8, 0.4, 0.2]
    assert (points[-1]["fpr"], points[-1]["tpr"]) == (1.0, 1.0)
    fprs, tprs = [p["fpr"] for p in points], [p["tpr"] for p in points]
    assert fprs == sorted(fprs) and tprs == sorted(tprs)


def test_constant_score_gives_half_and_missing_class_gives_null(spark):
    df = _scores(spark, [(0.5, True), (0.5, False), (0.5, True)])
    auc = {r["class"]: r["auc"] for r in metrics.roc_auc(df, classes=(1, 2)).collect()}
    assert auc[1] == pytest.approx(0.5)
    assert auc[2] is None


def test_auc_matches_mllib_and_binning(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    import random

    rng = random.Random(7)
    pairs = [(round(rng.random(), 2), rng.random() < 0.4) for _ in range(400)]
    df = _scores(spark, pairs)
    exact = metrics.roc_auc(df, classes=(1,)).first()["auc"]
    approx = metrics.approx_roc_auc(df, classes=(1,)).first()["auc"]
    ml_input = df.select(F.col("label").cast("double").alias("label"), F.col("probability")[1].alias("raw"))
    ml = BinaryClassificationEvaluator(rawPredictionCol="raw", numBins=0).evaluate(ml_input)
    assert exact == pytest.approx(ml)
    # scores on a 0.01 grid never share a 1e-4 bin, so binning is exact here
    assert approx == pytest.approx(exact)


def test_roc_spreads_over_buckets(spark):
    """Running sums stay exact when scores fall in many value buckets."""
    import random

    rng = random.Random(3)
    pairs = [(rng.random(), rng.random() < 0.5) for _ in range(2000)]
    df = _scores(spark, pairs)
    got = metrics.roc_auc(df, classes=(1,), buckets=16).first()["auc"]
    pos = [s for s, p in pairs if p]
    neg = [s for s, p in pairs if not p]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert got == pytest.approx(wins / (len(pos) * len(neg)))


def test_roc_with_concentrated_scores(spark):
    """Scores packed in a narrow range still give the exact area."""
    import random

    rng = random.Random(12)
    pairs = [(0.5 + rng.random() * 1e-4, rng.random() < 0.3) for _ in range(1500)]
    df = _scores(spark, pairs)
    got = metrics.roc_auc(df, classes=(1,), buckets=8).first()["auc"]
    pos = [s for s, p in pairs if p]
    neg = [s for s, p in pairs if not p]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert got == pytest.approx(wins / (len(pos) * len(neg)))


def test_approximate_area_of_concentrated_scores(spark):
    # All scores lie below 0.0001, and every positive scores above every negative.
    rows = [(int(n >= 500), [1 - n * 1e-7, n * 1e-7]) for n in range(1000)]
    df = spark.createDataFrame(rows, "label int, probability array<double>")
    areas = {r["class"]: r["auc"] for r in metrics.approx_roc_auc(df, classes=(0, 1)).collect()}
    assert areas == {0: pytest.approx(1.0, abs=0.005), 1: pytest.approx(1.0, abs=0.005)}


def test_roc_area_is_null_where_a_class_is_missing_or_alone(spark):
    rows = spark.createDataFrame([("a", 0, [0.7, 0.3]), ("a", 0, [0.4, 0.6]), ("b", 1, [0.2, 0.8])], "m string, label int, probability array<double>")
    assert {tuple(row) for row in metrics.roc_auc(rows, by=["m"], classes=(0, 1)).collect()} == {
        (name, place, None) for name in "ab" for place in (0, 1)
    }
