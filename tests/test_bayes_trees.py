"""Naive Bayes as aggregations, decision-tree structure and forest votes."""

import math
import random

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from custlens.operators import trees
from custlens.operators.bayes import fit_naive_bayes, fold_models
from custlens.plans import classifier_jobs


def test_smoothing_golden(spark):
    df = spark.createDataFrame([(0, 2, 0), (0, 3, 1), (1, 0, 4)], "label int, a int, b int")
    m = fit_naive_bayes(df, "label", ["a", "b"], 1.0)
    assert [math.exp(p) for p in m.log_prior] == pytest.approx([3 / 5, 2 / 5])
    assert [[math.exp(t) for t in row] for row in m.log_likelihood] == [
        pytest.approx([3 / 4, 1 / 4]), pytest.approx([1 / 6, 5 / 6])
    ]


def test_label_gap_predicts_original_labels(spark):
    df = spark.createDataFrame([(0, 5, 0), (2, 0, 5)], "label int, a int, b int")
    m = fit_naive_bayes(df, "label", ["a", "b"], 1.0)
    preds = [r["p"] for r in df.select(m.predict().alias("p")).orderBy("p").collect()]
    assert preds == [0, 2]


def test_matches_mllib_naive_bayes(spark):
    rng = random.Random(1)
    rows = [(rng.choice([0, 1, 2]), rng.randint(0, 9), rng.randint(0, 4), rng.randint(0, 20)) for _ in range(300)]
    df = spark.createDataFrame(rows, "label int, a int, b int, c int")
    ours = fit_naive_bayes(df, "label", ["a", "b", "c"], 0.5)
    vec = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    ml = NaiveBayes(smoothing=0.5, labelCol="label").fit(vec.withColumn("label", F.col("label").cast("double")))
    assert ours.log_prior == pytest.approx(list(ml.pi), abs=1e-12)
    assert [x for row in ours.log_likelihood for x in row] == pytest.approx(list(ml.theta.toArray().ravel()), abs=1e-12)
    mine = df.select(ours.predict().alias("p")).collect()
    theirs = ml.transform(vec).select("prediction").collect()
    assert [r["p"] for r in mine] == [int(r["prediction"]) for r in theirs]


def test_fold_models_equal_separate_fits(spark):
    rng = random.Random(2)
    rows = [(rng.choice([0, 1]), rng.randint(0, 5), rng.randint(0, 5), i % 3) for i in range(120)]
    df = spark.createDataFrame(rows, "label int, a int, b int, fold int")
    models = fold_models(df, "label", ["a", "b"], "fold", [0.1])
    for f in range(3):
        alone = fit_naive_bayes(df.where(F.col("fold") != f), "label", ["a", "b"], 0.1)
        assert models[(f, 0.1)].log_prior == pytest.approx(alone.log_prior)
        assert models[(f, 0.1)].log_likelihood == [pytest.approx(r) for r in alone.log_likelihood]


def test_tree_golden_structure(spark):
    df = spark.createDataFrame([(float(x), y) for x, y in [(1, 0), (2, 0), (3, 1), (4, 1), (5, 2), (6, 2)]], "x double, label int")
    model = trees.fit_tree(trees.assemble(df, ["x"], "label"), max_depth=5)
    nodes = trees.tree_nodes(model, ["x"], spark).collect()
    assert len(nodes) == 5
    assert max(n["depth"] for n in nodes) == 2
    assert sorted(n["threshold"] for n in nodes if not n["is_leaf"]) == [2.5, 4.5]
    assert sum(n["n_rows"] for n in nodes if n["is_leaf"]) == 6
    for n in nodes:
        if not n["is_leaf"]:
            kids = [k for k in nodes if k["parent_id"] == n["node_id"]]
            assert len(kids) == 2 and sum(k["n_rows"] for k in kids) == n["n_rows"]


def test_forest_votes_match_each_tree(spark):
    rng = random.Random(4)
    rows = [(i, rng.randint(0, 2), rng.random() * 10, float(rng.randint(0, 5)), rng.random()) for i in range(600)]
    df = spark.createDataFrame(rows, "id int, label int, a double, b double, c double")
    data = trees.assemble(df, ["a", "b", "c"], "label")
    model = trees.fit_forest(data, num_trees=7, max_depth=6)
    voted = {r["id"]: (r["prediction"], r["vote_share"]) for r in trees.forest_votes(model, data, ["a", "b", "c"]).collect()}
    per_tree = data
    for i, t in enumerate(model.trees):
        per_tree = t.copy().setPredictionCol(f"t{i}").setRawPredictionCol("").setProbabilityCol("").transform(per_tree)
    for r in per_tree.collect():
        votes = [int(r[f"t{i}"]) for i in range(7)]
        best = max(votes.count(c) for c in set(votes))
        winner = min(c for c in set(votes) if votes.count(c) == best)
        assert voted[r["id"]] == (winner, best / 7)


def test_forest_is_reproducible(spark):
    rng = random.Random(8)
    df = spark.createDataFrame([(rng.randint(0, 1), rng.random()) for _ in range(200)], "label int, a double")
    data = trees.assemble(df, ["a"], "label")
    first = trees.fit_forest(data, num_trees=5, max_depth=3).toDebugString
    second = trees.fit_forest(data, num_trees=5, max_depth=3).toDebugString
    assert first.split("\n", 1)[1] == second.split("\n", 1)[1]


def test_ablation_predictions_equal_refitted_models(spark):
    from custlens.operators.bayes import ablation_predictions, class_feature_sums, model_from_sums

    rng = random.Random(9)
    rows = [(rng.choice([0, 1, 2]), rng.randint(0, 9), rng.randint(0, 3), rng.randint(0, 30), rng.randint(0, 1))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "label int, a int, b int, c int, d int")
    features = ["a", "b", "c", "d"]
    sums = {lab: (n, s) for _, lab, n, s in class_feature_sums(df, "label", features)}
    groups = [[], ["a"], ["c"], ["b", "d"]]
    helpers, preds = ablation_predictions(sums, features, groups, 1.0)
    got = df.select(*features, *helpers).select(*[p.alias(f"p{i}") for i, p in enumerate(preds)]).collect()
    for i, dropped in enumerate(groups):
        keep = [j for j, f in enumerate(features) if f not in dropped]
        model = model_from_sums(sums, features, 1.0, keep)
        expected = df.select(model.predict().alias("p")).collect()
        assert [r[f"p{i}"] for r in got] == [r["p"] for r in expected]


def test_cut_trees_equal_shallow_fits(spark):
    rng = random.Random(11)
    points = [(i, rng.gauss(0, 1), rng.gauss(0, 1), rng.random()) for i in range(600)]
    rows = [(i, a, b, c, int(a * b > 0) + int(c + rng.gauss(0, 0.3) > 0.7)) for i, a, b, c in points]
    data = trees.assemble(spark.createDataFrame(rows, "id int, a double, b double, c double, y int"), ["a", "b", "c"], "y")

    def predicted(df):
        return [row["prediction"] for row in df.orderBy("id").collect()]

    forests = {depth: trees.fit_forest(data, num_trees=7, max_depth=depth) for depth in (3, 8)}
    cut = predicted(trees.forest_votes(forests[8], data, ["a", "b", "c"], max_depth=3))
    assert cut == predicted(trees.forest_votes(forests[3], data, ["a", "b", "c"]))
    assert cut != predicted(trees.forest_votes(forests[8], data, ["a", "b", "c"]))
    single = {depth: trees.fit_tree(data, max_depth=depth, impurity="entropy") for depth in (3, 8)}
    assert predicted(trees.tree_predict(single[8], data, max_depth=3)) == predicted(trees.tree_predict(single[3], data))


def test_leaky_and_honest_comparison_share_their_rows(spark, small, monkeypatch):
    made = []
    prepare = classifier_jobs.tuning_rows
    monkeypatch.setattr(classifier_jobs, "tuning_rows", lambda *a, **k: made.append(a) or prepare(*a, **k))
    monkeypatch.setattr(classifier_jobs, "FAMILIES", {"naive_bayes": classifier_jobs.NAIVE_BAYES})
    rows = classifier_jobs.leaky_classifier_comparison(spark, small).collect()
    assert [row["family"] for row in rows] == ["naive_bayes"]
    assert len(made) == 1
