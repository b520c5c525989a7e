"""Silhouette in closed form against its pairwise definition."""

import random

import pytest

from custlens.operators import cluster as ops


def _brute_silhouette(points, labels):
    def d(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    clusters = sorted(set(labels))
    if len(clusters) < 2:
        return None
    total = 0.0
    for i, (p, c) in enumerate(zip(points, labels)):
        own = [d(p, q) for j, (q, cc) in enumerate(zip(points, labels)) if cc == c and j != i]
        if not own:
            continue
        a = sum(own) / len(own)
        b = min(
            sum(d(p, q) for q, cc in zip(points, labels) if cc == k) / labels.count(k) for k in clusters if k != c
        )
        total += 0.0 if a == b else (b - a) / max(a, b)
    return total / len(points)


def test_singleton_golden(spark):
    df = spark.createDataFrame([(0.0, 0), (1.0, 0), (10.0, 1), (12.0, 1), (30.0, 2)], "x double, cluster int")
    got = ops.silhouette_scores(df, ["x"]).first()
    assert got["n_clusters"] == 3
    assert got["silhouette"] == pytest.approx(0.7815029428633216, rel=1e-12)


def test_matches_pairwise_definition_and_relabelling(spark):
    rng = random.Random(3)
    points = [(rng.gauss(0, 1) + 4 * (i % 3), rng.gauss(0, 1), float(rng.randint(0, 3))) for i in range(90)]
    labels = [i % 3 if rng.random() < 0.8 else rng.randint(0, 2) for i in range(90)]
    df = spark.createDataFrame([(*p, c) for p, c in zip(points, labels)], "a double, b double, c double, cluster int")
    got = ops.silhouette_scores(df, ["a", "b", "c"]).first()["silhouette"]
    assert got == pytest.approx(_brute_silhouette(points, labels), rel=1e-9)
    renamed = df.selectExpr("a", "b", "c", "(cluster + 7) * 3 AS cluster")
    assert ops.silhouette_scores(renamed, ["a", "b", "c"]).first()["silhouette"] == pytest.approx(got, rel=1e-12)


def test_single_cluster_is_null_and_groups_are_separate(spark):
    rows = [("one", 1.0, 0), ("one", 2.0, 0), ("two", 0.0, 0), ("two", 5.0, 1), ("two", 6.0, 1)]
    df = spark.createDataFrame(rows, "algorithm string, x double, cluster int")
    got = {r["algorithm"]: r for r in ops.silhouette_scores(df, ["x"], by=["algorithm"]).collect()}
    assert got["one"]["silhouette"] is None and got["one"]["n_clusters"] == 1
    assert got["two"]["silhouette"] == pytest.approx(_brute_silhouette([(0.0,), (5.0,), (6.0,)], [0, 1, 1]))


def test_matches_clustering_evaluator(spark):
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import VectorAssembler

    rng = random.Random(6)
    rows = [(rng.random() * 5 + 10 * (i % 2), rng.random(), i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "a double, b double, cluster int")
    vec = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    ml = ClusteringEvaluator(predictionCol="cluster", distanceMeasure="squaredEuclidean").evaluate(vec)
    assert ops.silhouette_scores(df, ["a", "b"]).first()["silhouette"] == pytest.approx(ml, rel=1e-9)


def test_soft_component_summary(spark):
    rows = [("m", 0, [0.75, 0.25], 1.0), ("m", 1, [0.25, 0.75], 3.0)]
    df = spark.createDataFrame(rows, "algorithm string, cluster int, probability array<double>, x double")
    got = {r["component"]: r for r in ops.soft_component_summary(df, ["x"]).collect()}
    assert got[0]["weight"] == pytest.approx(0.5) and got[0]["mean_value"] == pytest.approx(1.5)
    assert got[0]["variance"] == pytest.approx((0.75 * 0.25 + 0.25 * 2.25) / 1.0)
    assert got[1]["hard_n"] == 1


def test_clustering_agreement_against_pair_counting(spark, tmp_path):
    import itertools
    import os

    from custlens.plans.cluster_jobs import clustering_agreement

    rng = random.Random(5)
    # made-up assignments of 60 rows under three runs
    rows = []
    for rid in range(60):
        base = rid % 3
        rows += [(rid, "a", base, None), (rid, "b", base if rng.random() < 0.8 else rng.randint(0, 2), None),
                 (rid, "c", rng.randint(0, 1), None)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "row_id bigint, algorithm string, cluster int, probability array<double>") \
        .write.parquet(os.path.join(folder, "segment_assignments.parquet"))
    got = {(r["algorithm_a"], r["algorithm_b"]): r["adjusted_rand"] for r in clustering_agreement(spark, folder).collect()}
    by_alg = {}
    for rid, alg, c, _ in rows:
        by_alg.setdefault(alg, {})[rid] = c

    def ari(u, v):
        ids = sorted(u)
        agree = sum(1 for i, j in itertools.combinations(ids, 2) if (u[i] == u[j]) and (v[i] == v[j]))
        same_u = sum(1 for i, j in itertools.combinations(ids, 2) if u[i] == u[j])
        same_v = sum(1 for i, j in itertools.combinations(ids, 2) if v[i] == v[j])
        total = len(ids) * (len(ids) - 1) / 2
        expected = same_u * same_v / total
        return (agree - expected) / ((same_u + same_v) / 2 - expected)

    for (x, y), value in got.items():
        assert value == pytest.approx(ari(by_alg[x], by_alg[y]), rel=1e-12)
    assert got[("a", "b")] > got[("a", "c")]
