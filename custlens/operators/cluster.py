"""Clustering evaluation and segment profiles as DataFrames.

Silhouette under squared Euclidean distance has a closed form that is linear
in rows: the mean squared distance from x to the rows of cluster C is
|x|^2 + mean_C(|y|^2) - 2 x . mean_C(y). Per-cluster sums are one grouped
aggregation (k rows per clustering); each task gets them and scores its rows
by products of whole blocks, so every row is scored where it lives and no
pair of rows is ever formed.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import BisectingKMeans, BisectingKMeansModel, GaussianMixture, KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from custlens.operators.quantiles import continuous_quantiles
from custlens.operators.small import join_small

# Most clusters (over all clusterings scored together) whose sums are broadcast.
MAX_CLUSTERS = 10_000


def feature_array(features) -> Column:
    return F.array(*[F.col(f).cast("double") for f in features])


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def _unpivot(names, value=lambda c: F.col(c), name_col="feature", value_col="value") -> Column:
    return F.explode(F.array(*[F.struct(F.lit(n).alias(name_col), value(n).alias(value_col)) for n in names]))


def silhouette_scores(df: DataFrame, features, cluster: str = "cluster", by=()) -> DataFrame:
    """Per group of `by`: n_clusters and the mean silhouette (null with fewer than two clusters)."""
    return clustering_scores(df, features, cluster, by).select(*by, "n_clusters", "silhouette")


def clustering_scores(df: DataFrame, features, cluster: str = "cluster", by=()) -> DataFrame:
    """Per group of `by`: n_clusters, smallest_cluster (rows), cost and the mean silhouette.

    `cost` sums the squared distances of all rows to the mean of their own
    cluster. The silhouette is null with fewer than two clusters.

    For row x in cluster A: a = mean distance to A's other rows, b = smallest
    mean distance to another cluster's rows, s = (b - a) / max(a, b), with
    s = 0 for a singleton cluster or a = b.
    """
    by = list(by)
    keys = by or ["_all"]
    rows = df.select(*by, F.col(cluster).alias("_c"), feature_array(features).alias("_x"))
    if not by:
        rows = rows.withColumn("_all", F.lit(0))
    rows = rows.withColumn("_sq", sum((F.col("_x")[j] * F.col("_x")[j] for j in range(len(features))), F.lit(0.0)))
    d = len(features)
    stats = rows.groupBy(*keys, "_c").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_sq").alias("avg_sq"),
        F.array(*[F.avg(F.col("_x")[j]) for j in range(d)]).alias("mean"),
    )
    packed = stats.groupBy(*keys).agg(
        F.collect_list(F.struct(F.col("_c").alias("c"), "n", "avg_sq", "mean")).alias("_stats"),
        F.count(F.lit(1)).alias("n_clusters"),
        F.min("n").alias("smallest_cluster"),
        F.sum(F.col("n") * F.greatest(F.col("avg_sq") - _dot(F.col("mean"), F.col("mean")), F.lit(0.0))).alias("cost"),
    )
    # One row per clustering holding k clusters of d means: gathered under a
    # bound on the total number of clusters, then sent to the tasks.
    packed_rows = packed.limit(MAX_CLUSTERS + 1).collect()
    if sum(r["n_clusters"] for r in packed_rows) > MAX_CLUSTERS:
        raise ValueError(f"more than {MAX_CLUSTERS} clusters in all clusterings together")
    totals = ["n_clusters", "smallest_cluster", "cost"]
    numbered = [(place, [s["c"] for s in r["_stats"]], *[r[c] for c in [*keys, *totals]]) for place, r in enumerate(packed_rows)]
    schema = StructType([
        StructField("_clustering", IntegerType()), StructField("_clusters", ArrayType(rows.schema["_c"].dataType)),
        *[packed.schema[c] for c in [*keys, *totals]],
    ])
    small = F.broadcast(rows.sparkSession.createDataFrame(numbered, schema))
    known = [
        tuple(np.array([s[name] for s in r["_stats"]], dtype=float) for name in ("n", "avg_sq", "mean"))
        for r in packed_rows
    ]
    own = F.array_position("_clusters", F.col("_c")).cast("int") - 1
    placed = rows.join(small.select("_clustering", "_clusters", *keys), keys).select("_clustering", own.alias("_own"), "_x", "_sq")
    sums = placed.mapInArrow(_silhouette_sums(known), "_clustering int, _sum double, _n bigint")
    means = sums.groupBy("_clustering").agg((F.sum("_sum") / F.nullif(F.sum("_n"), F.lit(0))).alias("_mean"))
    out = means.join(small, "_clustering").select(
        *keys, *totals, F.when(F.col("n_clusters") >= 2, F.col("_mean")).cast("double").alias("silhouette")
    )
    return out.drop("_all") if not by else out


def _silhouette_sums(known: list[tuple]):
    """Function for `mapInArrow`: sum and number of the silhouettes of each clustering's rows, per batch.

    `known` holds rows, mean squared length and mean of every cluster, by
    clustering. Rows without a cluster or with a missing feature don't count.
    """

    def sums(batches):
        for batch in batches:
            clustering = batch.column("_clustering").to_numpy(zero_copy_only=False)
            own = batch.column("_own").fill_null(-1).to_numpy(zero_copy_only=False)
            counted = (own >= 0) & batch.column("_sq").is_valid().to_numpy(zero_copy_only=False)
            squares = batch.column("_sq").to_numpy(zero_copy_only=False)
            vectors = batch.column("_x").flatten().to_numpy(zero_copy_only=False).reshape(len(own), -1)
            found = []
            for number in np.unique(clustering):
                sizes, mean_squares, means = known[number]
                rows = np.flatnonzero((clustering == number) & counted)
                distances = squares[rows, None] + mean_squares - 2 * (vectors[rows] @ means.T)
                mine = own[rows]
                each = np.arange(len(rows))
                others = np.maximum(sizes[mine] - 1, 1)
                a = distances[each, mine] * sizes[mine] / others
                distances[each, mine] = np.nan
                b = np.fmin.reduce(distances, axis=1)
                top = np.maximum(a, b)
                alike = (a == b) | (np.isnan(a) & np.isnan(b)) | (sizes[mine] <= 1) | (top == 0)
                scores = np.where(alike, 0.0, (b - a) / np.where(alike, 1.0, top))
                found.append((int(number), float(scores.sum()), len(rows)))
            columns = zip(*found) if found else ([], [], [])
            types = (pa.int32(), pa.float64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["_clustering", "_sum", "_n"]
            )

    return sums


def given_assignments(features_df: DataFrame, assignments: DataFrame, key: str = "row_id") -> DataFrame:
    """Assignment rows matched to feature rows by key; unmatched assignments are ignored."""
    return assignments.join(features_df, key)


def cluster_sizes(assignments: DataFrame, by: str = "algorithm", cluster: str = "cluster") -> DataFrame:
    """Rows per (clustering, cluster) and their share of the clustering's rows."""
    counts = assignments.groupBy(by, cluster).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(by).agg(F.sum("n").alias("_total"))
    return counts.join(totals, by).select(
        by, F.col(cluster).cast("int").alias("cluster"), F.col("n").cast("bigint").alias("n"),
        (F.col("n") / F.col("_total")).cast("double").alias("share"),
    )


def cluster_centers(rows: DataFrame, features, cluster: str = "cluster", by=()) -> DataFrame:
    """Mean of every feature over each cluster's rows, long form: (by, cluster, feature, center, n)."""
    by = list(by)
    wide = rows.groupBy(*by, cluster).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(F.col(f).cast("double")).alias(f) for f in features]
    )
    return wide.select(*by, F.col(cluster).cast("int").alias("cluster"), "n", _unpivot(features).alias("u")).select(
        *by, "cluster", F.col("u.feature").alias("feature"), F.col("u.value").alias("center"),
        F.col("n").cast("bigint").alias("n"),
    )


def segment_profile(rows: DataFrame, measures, by=("algorithm", "cluster", "income")) -> DataFrame:
    """Rows per (by..., measure, observed value): the distribution behind segment plots."""
    by = list(by)
    long = rows.select(*by, _unpivot(measures, name_col="measure").alias("u")).select(
        *by, F.col("u.measure").alias("measure"), F.col("u.value").cast("int").alias("value")
    )
    return long.groupBy(*by, "measure", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def measure_profile(rows: DataFrame, measures, by: str = "income") -> DataFrame:
    """Per (by, measure): rows, mean, population stddev, share of zeros and exact median."""
    long = rows.select(F.col(by), _unpivot(measures, name_col="measure").alias("u")).select(
        by, F.col("u.measure").alias("measure"), F.col("u.value").cast("double").alias("value")
    )
    stats = long.groupBy(by, "measure").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("value").alias("mean_value"),
        F.stddev_pop("value").alias("stddev_value"),
        F.avg((F.col("value") == 0).cast("double")).alias("share_zero"),
    )
    groups = [(r[by], r["measure"]) for r in stats.select(by, "measure").collect()]
    keyed = long.withColumn("_g", F.concat_ws("|", F.col(by).cast("string"), F.col("measure")))
    names = [f"{g}|{m}" if g is not None else m for g, m in groups]
    medians = continuous_quantiles(keyed, "value", [0.5], by="_g", groups=names)
    spark = rows.sparkSession
    med = spark.createDataFrame(
        [(g, m, medians[(name, 0.5)]) for (g, m), name in zip(groups, names)],
        f"{by} {rows.schema[by].dataType.simpleString()}, measure string, median_value double",
    )
    return stats.join(med, [by, "measure"], "left")


def soft_component_summary(rows: DataFrame, features, by: str = "algorithm") -> DataFrame:
    """Per (clustering, component, feature): soft weight, mean and variance, and hard count.

    Component k's weight is the mean of probability[k]; its mean and variance
    are probability-weighted. Two passes: weighted sums, then weighted squared
    deviations from the means (a small table joined back by component).
    """
    exploded = rows.select(by, "cluster", F.posexplode("probability").alias("component", "p"), *features)
    firsts = exploded.groupBy(by, "component").agg(
        F.sum("p").alias("sum_p"), F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("cluster") == F.col("component"), 1)).alias("hard_n"),
        *[F.sum(F.col("p") * F.col(f)).alias(f"m_{f}") for f in features],
    )
    means = firsts.select(
        by, "component", "sum_p", "rows", "hard_n",
        *[F.when(F.col("sum_p") != 0, F.col(f"m_{f}") / F.col("sum_p")).alias(f"mu_{f}") for f in features],
    )
    seconds = join_small(exploded, means.select(by, "component", *[f"mu_{f}" for f in features]), [by, "component"]).groupBy(
        by, "component"
    ).agg(*[F.sum(F.col("p") * (F.col(f) - F.col(f"mu_{f}")) ** 2).alias(f"v_{f}") for f in features])
    both = means.join(seconds, [by, "component"])
    long = both.select(
        by, "component", "sum_p", "rows", "hard_n",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"mu_{f}").alias("mu"), F.col(f"v_{f}").alias("v")) for f in features])
        ).alias("u"),
    )
    return long.select(
        by, F.col("component").cast("int").alias("component"), F.col("u.feature").alias("feature"),
        (F.col("sum_p") / F.col("rows")).alias("weight"), F.col("u.mu").alias("mean_value"),
        F.when(F.col("sum_p") != 0, F.col("u.v") / F.col("sum_p")).alias("variance"),
        F.col("hard_n").cast("bigint").alias("hard_n"),
    )


def fit_kmeans(df: DataFrame, features, k: int = 3, seed: int = 123, max_iter: int = 20):
    """Flat k-means on unscaled `features` (Euclidean distance)."""
    data = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error").transform(df)
    return KMeans(k=k, seed=seed, maxIter=max_iter).fit(data)


def fit_bisecting_kmeans(df: DataFrame, features, k: int, seed: int):
    """Divisive bisecting k-means on unscaled `features`."""
    data = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error").transform(df)
    return BisectingKMeans(k=k, seed=seed).fit(data)


def bisection_nodes(model: BisectingKMeansModel, path: str, spark: SparkSession) -> dict:
    """Size, cost and children of every node of a fitted bisection, by index; the model is saved at `path` for it."""
    model.write().save(path)
    return {row["index"]: row.asDict() for row in spark.read.parquet(f"{path}/data/data").drop("center").collect()}


def cut_bisection(nodes: dict, k: int) -> list[int] | None:
    """Cluster of each leaf if bisecting k-means had been asked for `k` clusters instead of more.

    `nodes` are the rows of a saved model by index (-1 is the root of several
    nodes, others below 0 are inner ones). Clusters are split level by
    level, each on its own: all of a level while enough clusters are wanted,
    else its largest ones, by size. So a fit for fewer clusters often makes
    the first of the same splits. Where it makes others, or starts them at other
    random centres, the result is None.
    """
    root = -1 if -1 in nodes else 0
    level, wanted, split = [nodes[root]], k - 1, set()
    while wanted > 0 and level:
        divisible = [node for node in level if node["cost"] > sys.float_info.epsilon * node["size"]]
        done = sorted((node for node in divisible if node["children"]), key=lambda node: -node["size"])
        if (wanted >= len(divisible)) != (len(done) == len(divisible)):
            return None
        chosen = done[:wanted]
        if len(chosen) < len(done) and chosen[-1]["size"] == done[len(chosen)]["size"]:
            return None
        split |= {node["index"] for node in chosen}
        wanted -= len(chosen)
        level = [nodes[child] for node in chosen for child in node["children"]]
    leaves = {}

    def visit(index: int, cluster: int | None) -> None:
        if cluster is None and index not in split:
            cluster = len(set(leaves.values()))
        if nodes[index]["children"]:
            for child in nodes[index]["children"]:
                visit(child, cluster)
        else:
            leaves[index] = cluster

    visit(root, None)
    return [leaves[index] for index in sorted(leaves)]


def fit_gaussian_mixture(df: DataFrame, features, k: int = 2, seed: int = 20231, max_iter: int = 100, tol: float = 0.01):
    """Full-covariance Gaussian mixture fitted by expectation-maximization."""
    data = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error").transform(df)
    return GaussianMixture(k=k, seed=seed, maxIter=max_iter, tol=tol).fit(data)


def gmm_parameters(model, features) -> DataFrame:
    """Weight, mean and covariance of every mixture component as long-form rows."""
    spark = model.gaussiansDF.sparkSession
    rows = []
    for c, (w, g) in enumerate(zip(model.weights, model.gaussians)):
        cov = g.cov.toArray()
        for i, fi in enumerate(features):
            for j, fj in enumerate(features):
                rows.append((c, fi, fj, float(w), float(g.mean[i]), float(cov[i][j])))
    return spark.createDataFrame(
        rows, "component int, feature_i string, feature_j string, weight double, mean_i double, covariance double"
    )
