"""Published segments: contents of a version, moves between segments, number of clusters."""

import math

import pytest
from pyspark.ml.clustering import BisectingKMeans
from pyspark.sql import functions as F

from custlens.operators.prepare import PreparationStats
from custlens.plans import cluster_jobs, segment_jobs
from custlens.plans.prepare_jobs import prepare_clustering_table
from custlens.session import latest_version, new_version, publish_version
from custlens.sources.schemas import SPEND_COLUMNS
from custlens.sources.tables import read_table


@pytest.fixture(scope="module")
def segments(spark, small):
    return segment_jobs.segment_shoppers_job(spark, small).collect()


def test_versions_appear_whole(spark, tmp_path):
    folder = str(tmp_path / "product")
    first, second = new_version(folder), new_version(folder)
    assert latest_version(spark, folder) is None
    publish_version(spark, second)
    publish_version(spark, first)
    assert latest_version(spark, folder) == second


def test_segments_describe_all_prepared_shoppers(spark, small, segments):
    prepared = prepare_clustering_table(spark, small)
    spend = sum((F.col(c) for c in SPEND_COLUMNS), F.lit(0))
    whole = prepared.agg(F.count(F.lit(1)), F.avg(spend), F.avg("num_store_purchases"), F.avg("response")).first()
    assert sum(row["n"] for row in segments) == whole[0]
    assert math.isclose(sum(row["share"] for row in segments), 1)
    for name, mean in zip(["mean_spend", "mean_store", "response_rate"], whole[1:], strict=True):
        assert math.isclose(sum(row["n"] * row[name] for row in segments) / whole[0], mean)
    assert [row["cluster"] for row in segments] == list(range(len(segments)))
    assert sorted(row["mean_spend"] for row in segments) == [row["mean_spend"] for row in segments]

    version = latest_version(spark, segment_jobs.segments_path(spark, small))
    silhouettes = {row["name"]: row["silhouette"] for row in spark.read.parquet(f"{version}/silhouettes").collect()}
    assert set(silhouettes) == set(cluster_jobs.CONFIGS)
    assert silhouettes[segments[0]["algorithm"]] == max(silhouettes.values())
    stored = spark.read.parquet(f"{version}/shoppers")
    assert {row["cluster"]: row["count"] for row in stored.groupBy("cluster").count().collect()} == {
        row["cluster"]: row["n"] for row in segments
    }
    # The published model gives the same segments as the run that made it.
    again = segment_jobs.Segmenter.load(spark, f"{version}/segmenter").assign(prepared)
    assert again.select("id", "cluster").exceptAll(stored).count() == 0


def test_moves_count_each_shopper_once(spark, small, segments, monkeypatch):
    for fitting in ("segment_shoppers_job", "fit_preparation", "fit_clustering"):
        monkeypatch.delattr(segment_jobs, fitting)
    moves = segment_jobs.segment_moves(spark, small).collect()
    feed = read_table(spark, small, "shoppers")
    several = feed.groupBy("id").agg(F.countDistinct("loaded_at").alias("n")).where("n > 1").count()
    assert sum(row["n"] for row in moves) == several
    shares = {}
    for row in moves:
        shares[row["from_cluster"]] = shares.get(row["from_cluster"], 0) + row["share"]
    assert all(math.isclose(share, 1) for share in shares.values())
    assert {row["from_cluster"] for row in moves} <= set(range(len(segments)))
    assert PreparationStats.load(spark, latest_version(spark, segment_jobs.segments_path(spark, small)) + "/preparation").means


def test_cluster_counts_agree_with_the_single_job(spark, small):
    rows = segment_jobs.choose_cluster_count(spark, small).collect()
    assert [row["k"] for row in rows] == list(range(2, 11)) and sum(row["chosen"] for row in rows) == 1
    three = cluster_jobs.bisecting_kmeans_k3_job(spark, small).collect()
    assert rows[1]["smallest_cluster"] == min(row["size"] for row in three)
    assert math.isclose(rows[1]["silhouette"], three[0]["silhouette"])
    best = max(row["silhouette"] for row in rows)
    assert next(row for row in rows if row["chosen"])["silhouette"] == best
    assert all(row["cost"] <= rows[0]["cost"] * 1.001 and row["n_clusters"] <= row["k"] for row in rows)


def test_fits_for_fewer_clusters_are_read_off_larger_ones(spark, small, monkeypatch):
    fitted = []
    fit = BisectingKMeans.fit
    monkeypatch.setattr(BisectingKMeans, "fit", lambda self, data: fitted.append(self.getK()) or fit(self, data))
    rows = segment_jobs.choose_cluster_count(spark, small).collect()
    assert len(fitted) < len(rows) / 2

    data = cluster_jobs.assembled(spark, small)
    for row in rows:
        alone = fit(BisectingKMeans(k=row["k"], seed=123), data).summary
        assert row["n_clusters"] == len([size for size in alone.clusterSizes if size])
        assert row["smallest_cluster"] == min(alone.clusterSizes)
        assert math.isclose(row["cost"], alone.trainingCost, rel_tol=0.01)
