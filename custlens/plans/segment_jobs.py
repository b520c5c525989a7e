"""Customer segments as a product: made from the raw feed, published, applied to other records.

Everything a segment needs (model, cluster numbers, preparation statistics,
the segment of every shopper) is written as one version and published in one
step. Later jobs load the latest version and never fit anything again.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.ml.clustering import BisectingKMeans, BisectingKMeansModel, GaussianMixtureModel, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators import cluster as ops
from custlens.operators import sampling
from custlens.operators.prepare import FILLED_INT_COLUMNS, PreparationStats, apply_preparation, fit_preparation
from custlens.operators.quantiles import present
from custlens.plans.cluster_jobs import CONFIGS, KEY, assembled, drop_constant, fit_clustering
from custlens.plans.feed_jobs import category_lookups, read_current
from custlens.session import fresh_path, job_path, latest_version, materialize, new_version, publish_version
from custlens.sources.schemas import CLUSTERING_FEATURES, SPEND_COLUMNS
from custlens.sources.tables import read_table

MODEL_KINDS = {"bisecting": BisectingKMeansModel, "kmeans": KMeansModel, "mixture": GaussianMixtureModel}
CLUSTER_COUNTS = range(2, 11)


@dataclass
class Segmenter:
    """A fitted clustering, its features in order and the segment number of each of its clusters."""

    algorithm: str
    model: object
    features: list[str]
    numbers: list[int]

    def assign(self, rows: DataFrame, output: str = "cluster") -> DataFrame:
        """`rows` with each row's segment."""
        vectors = VectorAssembler(inputCols=self.features, outputCol="_vector", handleInvalid="error").transform(rows)
        columns = {self.model.featuresCol: "_vector", self.model.predictionCol: "_found"}
        if self.model.hasParam("probabilityCol"):
            columns[self.model.getParam("probabilityCol")] = "_probability"
        found = self.model.copy(columns).transform(vectors)
        number = F.get(F.array(*map(F.lit, self.numbers)), F.col("_found"))
        return found.withColumn(output, number).drop("_vector", "_found", "_probability")

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/model")
        text = json.dumps({"algorithm": self.algorithm, "features": self.features, "numbers": self.numbers})
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/description")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Segmenter:
        found = json.loads(spark.read.text(f"{path}/description").first()["value"])
        model = MODEL_KINDS[CONFIGS[found["algorithm"]]["kind"]].load(f"{path}/model")
        return cls(found["algorithm"], model, found["features"], found["numbers"])


def compare(segmenters: dict, rows: DataFrame, features: list[str]) -> DataFrame:
    """Scores of several clusterings of the same rows, all from one assignment pass: `name`, then the scores.

    Segmenters that number the clusters of one model differently share its assignment.
    """
    columns: dict[int, str] = {}
    found = []
    for name, segmenter in segmenters.items():
        column = columns.get(id(segmenter.model))
        if column is None:
            column = columns[id(segmenter.model)] = f"_found_{len(columns)}"
            rows = replace(segmenter, numbers=list(range(len(segmenter.numbers)))).assign(rows, column)
        number = F.get(F.array(*map(F.lit, segmenter.numbers)), F.col(column))
        found.append(F.struct(F.lit(name).alias("name"), number.alias("cluster")))
    long = rows.select(*features, F.explode(F.array(*found)).alias("_of")).select("_of.*", *features)
    return ops.clustering_scores(long, features, "cluster", by=["name"])


# ------------------------------------------------------------ from the feed


def segments_path(spark: SparkSession, tables_dir: str) -> str:
    return job_path(spark, tables_dir, "segments")


def _profile() -> list[Column]:
    """What describes a segment: rows and means over its shoppers."""
    spend = sum((F.col(c) for c in SPEND_COLUMNS), F.lit(0))
    means = {
        "mean_income": F.col("own_income"),
        "mean_spend": spend,
        "mean_web": F.col("num_web_purchases"),
        "mean_catalog": F.col("num_catalog_purchases"),
        "mean_store": F.col("num_store_purchases"),
        "mean_visits": F.col("num_web_visits_month"),
        "response_rate": F.col("response"),
    }
    return [F.count(F.lit(1)).alias("n"), *[F.avg(value).alias(name) for name, value in means.items()]]


def segment_shoppers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment all current shoppers and describe each segment by income, spending, channels and response.

    Four clusterings of the prepared records are compared, and the one with the
    greatest silhouette (the first by name on ties) is published: its model,
    the preparation statistics, all silhouettes and the segment of every
    shopper. Segments are numbered from 0 by rising mean spending. Returns one
    row per segment.
    """
    current = read_current(spark, tables_dir, materialized=True)
    lookups = category_lookups(spark, tables_dir)
    stats = fit_preparation(current, lookups)
    records = current.withColumn("own_income", present(F.col("income")))
    prepared = materialize(apply_preparation(records, stats, lookups, task="clustering", carry=["own_income"]), "prepared")
    prepared = sampling.even_parts(prepared, "id")

    varying = drop_constant(prepared, CLUSTERING_FEATURES)
    fitted = {}
    for name, config in CONFIGS.items():
        features = varying if config["kind"] == "mixture" else CLUSTERING_FEATURES
        data = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error").transform(prepared)
        fitted[name] = Segmenter(name, fit_clustering(data, config), features, list(range(config["k"])))
    scores = materialize(compare(fitted, prepared, CLUSTERING_FEATURES), "silhouettes")
    best = scores.orderBy(F.desc_nulls_last("silhouette"), "name").first()["name"]

    chosen = fitted[best]
    profile = [row.asDict() for row in chosen.assign(prepared).groupBy("cluster").agg(*_profile()).collect()]
    profile.sort(key=lambda row: (row["mean_spend"], row["cluster"]))
    order = [row["cluster"] for row in profile]
    chosen.numbers = [order.index(c) if c in order else len(order) for c in chosen.numbers]

    version = new_version(segments_path(spark, tables_dir))
    chosen.save(spark, f"{version}/segmenter")
    stats.save(spark, f"{version}/preparation")
    scores.write.parquet(f"{version}/silhouettes")
    chosen.assign(prepared).select("id", "cluster").write.parquet(f"{version}/shoppers")
    publish_version(spark, version)

    total = sum(row["n"] for row in profile)
    columns = ["mean_income", "mean_spend", "mean_web", "mean_catalog", "mean_store", "mean_visits", "response_rate"]
    return spark.createDataFrame(
        [
            (number, best, row["n"], row["n"] / total, *[row[c] for c in columns])
            for number, row in enumerate(profile)
        ],
        "cluster int, algorithm string, n bigint, share double, " + ", ".join(f"{c} double" for c in columns),
    )


def segment_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many shoppers moved between segments from their first to their latest export.

    Both records get their segment from the latest published version, which is
    made first if there is none. Shoppers exported only once are left out.
    Returns one row per pair of segments that occurs: from_cluster,
    to_cluster, n and share of all shoppers counted with that from_cluster.
    """
    version = latest_version(spark, segments_path(spark, tables_dir))
    if version is None:
        segment_shoppers_job(spark, tables_dir)
        version = latest_version(spark, segments_path(spark, tables_dir))
    segmenter = Segmenter.load(spark, f"{version}/segmenter")
    stats = PreparationStats.load(spark, f"{version}/preparation")
    lookups = category_lookups(spark, tables_dir)

    used = {"income", "year_birth", *lookups, *(set(FILLED_INT_COLUMNS) & set(segmenter.features))}
    feed = read_table(spark, tables_dir, "shoppers").where("loaded_at is not null")
    # One aggregation finds both ends of each history and keeps only the columns that segments depend on.
    record = F.struct("loaded_at", *sorted(used))
    ends = feed.groupBy("id").agg(F.min(record).alias("first"), F.max(record).alias("last"))
    ends = ends.where("first.loaded_at < last.loaded_at")
    rows = ends.select("id", F.posexplode(F.array("first", "last")).alias("end", "record")).select("id", "end", "record.*")
    prepared = apply_preparation(rows, stats, lookups, task="clustering", keep_outliers=True, carry=["end"])
    segments = segmenter.assign(prepared)
    pairs = segments.groupBy("id").agg(
        F.max(F.when(F.col("end") == 0, F.col("cluster"))).alias("from_cluster"),
        F.max(F.when(F.col("end") == 1, F.col("cluster"))).alias("to_cluster"),
    )
    counts = pairs.groupBy("from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("n")).collect()
    totals: dict[int, int] = {}
    for row in counts:
        totals[row["from_cluster"]] = totals.get(row["from_cluster"], 0) + row["n"]
    return spark.createDataFrame(
        [(row["from_cluster"], row["to_cluster"], row["n"], row["n"] / totals[row["from_cluster"]]) for row in counts],
        "from_cluster int, to_cluster int, n bigint, share double",
    )


# ----------------------------------------------------------- how many segments


def choose_cluster_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare two to ten clusters by bisecting k-means: clusters found, cost, silhouette and smallest cluster.

    The count with the greatest silhouette is marked as chosen (the smallest on
    ties). A fit for many clusters holds those for fewer that make the same
    splits, so only the others are fitted. All nine assignments are scored together.
    """
    data = sampling.even_parts(assembled(spark, tables_dir), KEY)
    fitted: dict[int, Segmenter] = {}
    for most in reversed(CLUSTER_COUNTS):
        if most in fitted:
            continue
        model = BisectingKMeans(k=most, seed=123).fit(data)
        fitted[most] = Segmenter("bisecting", model, CLUSTERING_FEATURES, list(range(most)))
        nodes = ops.bisection_nodes(model, fresh_path(spark, "intermediate", "bisection"), spark)
        for k in CLUSTER_COUNTS:
            numbers = ops.cut_bisection(nodes, k) if k < most and k not in fitted else None
            if numbers is not None:
                fitted[k] = replace(fitted[most], numbers=numbers)
    rows = sorted(compare(fitted, data, CLUSTERING_FEATURES).collect(), key=lambda row: row["name"])
    best = max(rows, key=lambda row: (row["silhouette"] is not None, row["silhouette"] or 0, -row["name"]))
    return spark.createDataFrame(
        [
            (row["name"], row["n_clusters"], row["cost"], row["silhouette"], row["smallest_cluster"], row is best)
            for row in rows
        ],
        "k int, n_clusters bigint, cost double, silhouette double, smallest_cluster bigint, chosen boolean",
    )
