"""Laws of the jobs whose results have no plain-SQL form: approximations within
their stated error, model structures, clusterings and live scoring."""

import os
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from custlens.plans import classifier_jobs, cluster_jobs, feed_jobs
from custlens.sources.schemas import CLUSTERING_FEATURES, SHOPPER_COLUMNS


def _current_incomes(folder):
    con = duckdb.connect()
    sql = feed_jobs.CURRENT_SHOPPERS_SQL.replace("FROM shoppers", f"FROM read_parquet('{folder}/shoppers.parquet')")
    rows = con.execute(f"SELECT income FROM ({sql}) WHERE income IS NOT NULL AND NOT isnan(income)").fetchall()
    return sorted(r[0] for r in rows)


def test_approx_quartiles_and_bins_within_rank_error(spark, medium):
    values = _current_incomes(medium)
    n = len(values)
    q = feed_jobs.approx_income_quartiles(spark, medium).first()
    for p, v in zip((0.25, 0.5, 0.75), (q["q1"], q["median"], q["q3"])):
        lo, hi = values.index(v) + 1, n - values[::-1].index(v)
        assert lo - 0.001 * n <= p * n <= hi + 0.001 * n
    bins = feed_jobs.approx_equal_frequency_bins(spark, medium).where(F.col("bin").isNotNull())
    shares = {r["bin"]: r["count"] / n for r in bins.groupBy("bin").count().collect()}
    assert all(abs(s - 1 / 3) <= 0.002 + 1 / n for s in shares.values())


def test_approx_flags_agree_away_from_bounds(spark, medium):
    exact = {r["id"]: (r["outlier"], r["extreme"]) for r in feed_jobs.shopper_iqr_flags(spark, medium).collect()}
    approx = {r["id"]: (r["outlier"], r["extreme"]) for r in feed_jobs.approx_iqr_flags(spark, medium).collect()}
    assert exact.keys() == approx.keys()
    differ = sum(exact[k] != approx[k] for k in exact)
    assert differ <= 0.002 * len(exact)


def test_approx_distinct_counts(spark, medium):
    got = {r["column_name"]: r["n_distinct_approx"] for r in feed_jobs.approx_shopper_distinct_counts(spark, medium).collect()}
    con = duckdb.connect()
    path = f"{medium}/shoppers.parquet"
    for c in SHOPPER_COLUMNS:
        cast = "::VARCHAR" if c == "income" else ""
        exact = con.execute(f"SELECT count(DISTINCT {c}{cast}) FROM read_parquet('{path}')").fetchone()[0]
        if exact <= 100:
            assert got[c] == exact, c
        else:
            assert abs(got[c] - exact) <= 0.05 * exact, c


def test_tree_and_forest_structure(spark, small):
    nodes = classifier_jobs.decision_tree_fit(spark, small).collect()
    total = spark.read.parquet(os.path.join(small, "income_classes.parquet")).count()
    assert max(n["depth"] for n in nodes) <= 5
    assert sum(n["n_rows"] for n in nodes if n["is_leaf"]) == total
    by_id = {n["node_id"]: n for n in nodes}
    for n in nodes:
        if not n["is_leaf"]:
            kids = [k for k in nodes if k["parent_id"] == n["node_id"]]
            assert len(kids) == 2 and sum(k["n_rows"] for k in kids) == n["n_rows"]
        elif n["parent_id"] is not None:
            assert by_id[n["parent_id"]]["depth"] == n["depth"] - 1
    trees = classifier_jobs.random_forest_fit(spark, small).collect()
    assert len(trees) == 10
    assert all(t["depth"] <= 5 and t["n_nodes"] % 2 == 1 and t["n_nodes"] <= 63 for t in trees)
    assert len({t["train_accuracy"] for t in trees}) == 1 and 0 <= trees[0]["train_accuracy"] <= 1


def test_classifier_report_laws(spark, small):
    report = classifier_jobs.naive_bayes_income_job(spark, small).collect()
    weighted = [r for r in report if r["class"] is None][0]
    assert weighted["recall"] == pytest.approx(weighted["accuracy"])
    assert sum(r["n"] for r in report if r["class"] is not None) == weighted["n"]
    for r in report:
        for k in ("precision", "recall", "f1", "fpr", "accuracy"):
            assert 0.0 <= r[k] <= 1.0


def test_clustering_laws(spark, small):
    rows = spark.read.parquet(os.path.join(small, "segment_features.parquet"))
    n = rows.count()
    k3 = cluster_jobs.kmeans_k3_job(spark, small).collect()
    sizes = {r["cluster"]: r["size"] for r in k3}
    assert sum(sizes.values()) == n and -1 <= k3[0]["silhouette"] <= 1
    centers = {}
    for r in k3:
        centers.setdefault(r["cluster"], {})[r["feature"]] = r["center"]
    assigned = spark.read.parquet(cluster_jobs.job_path(spark, small, "assignments", "kmeans_k3")).join(rows, "row_id").collect()
    for a in assigned:
        d = {c: sum((a[f] - centers[c][f]) ** 2 for f in CLUSTERING_FEATURES) for c in centers}
        assert d[a["cluster"]] <= min(d.values()) + 1e-6
    bis = cluster_jobs.bisecting_kmeans_k3_job(spark, small)
    means = {(r["cluster"], r["feature"]): r["center"] for r in bis.collect()}
    again = cluster_jobs.assign_clusters(spark, small)
    check = again.join(rows, "row_id").groupBy("cluster").agg(*[F.avg(f).alias(f) for f in CLUSTERING_FEATURES]).collect()
    for r in check:
        for f in CLUSTERING_FEATURES:
            assert r[f] == pytest.approx(means[(r["cluster"], f)])
    gmm = cluster_jobs.gaussian_mixture_k2_job(spark, small).collect()
    weights = {r["component"]: r["weight"] for r in gmm}
    assert sum(weights.values()) == pytest.approx(1.0)
    cov = {(r["component"], r["feature_i"], r["feature_j"]): r["covariance"] for r in gmm}
    for (c, i, j), v in cov.items():
        assert v == pytest.approx(cov[(c, j, i)])
        if i == j:
            assert v >= 0


def test_tree_beats_majority_on_held_out_rows(spark, medium):
    report = classifier_jobs.decision_tree_income_job(spark, medium).collect()
    weighted = [r for r in report if r["class"] is None][0]
    majority = max(r["n"] for r in report if r["class"] is not None) / weighted["n"]
    assert weighted["accuracy"] > majority + 0.2


def test_clusterers_recover_separated_blobs(spark):
    import random

    from custlens.operators import cluster as ops

    rng = random.Random(21)
    centres = [(0.0, 0.0), (50.0, 0.0), (0.0, 50.0)]
    rows = [(i, rng.gauss(cx, 1.0), rng.gauss(cy, 1.0), k) for i, (k, (cx, cy)) in enumerate(
        (k, centres[k]) for k in [rng.randrange(3) for _ in range(300)])]
    df = spark.createDataFrame(rows, "id int, x double, y double, truth int")
    for model in (ops.fit_kmeans(df, ["x", "y"], 3, 7), ops.fit_bisecting_kmeans(df, ["x", "y"], 3, 7),
                  ops.fit_gaussian_mixture(df, ["x", "y"], 3, 7)):
        vec = model.transform(VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(df))
        pairs = {(r["truth"], r["prediction"]) for r in vec.select("truth", "prediction").distinct().collect()}
        assert len(pairs) == 3 and len({p for _, p in pairs}) == 3
