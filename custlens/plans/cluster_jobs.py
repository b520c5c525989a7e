"""Customer segmentation: fit k-means, bisecting k-means and Gaussian mixtures on
the prepared clustering table, score them by silhouette and profile segments.

Features are every segment_features column but row_id, unscaled. Cluster
numbers are made stable by sorting the model's centres (or component means)
and renumbering, so reruns with the same seed give the same labels.
"""

from pyspark.ml.clustering import (
    BisectingKMeans,
    BisectingKMeansModel,
    GaussianMixture,
    KMeans,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.operators import cluster as ops
from custlens.session import job_path, materialize, path_exists
from custlens.sources.schemas import CHANNEL_MEASURES, CLUSTERING_FEATURES
from custlens.sources.tables import read_table

FEATURES = CLUSTERING_FEATURES
KEY = "row_id"
# Fixed seed of the Gaussian mixture, so reruns give the same components.
MIXTURE_SEED = 20231
# The four clustering configurations compared in the report.
CONFIGS = {
    "bisecting_kmeans_k3": {"kind": "bisecting", "k": 3, "seed": 123},
    "bisecting_kmeans_k2": {"kind": "bisecting", "k": 2, "seed": 1},
    "gaussian_mixture_k2": {"kind": "mixture", "k": 2, "seed": MIXTURE_SEED},
    "kmeans_k3": {"kind": "kmeans", "k": 3, "seed": 123},
}


def segment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "segment_features")


def _assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "segment_assignments")


# ------------------------------------------------------- given assignments


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share of rows per algorithm and cluster of earlier runs."""
    return ops.cluster_sizes(_assignments(spark, tables_dir))


CLUSTER_SIZES_SQL = """
SELECT algorithm, cluster::INT AS cluster, count(*)::BIGINT AS n,
       (count(*) / sum(count(*)) OVER (PARTITION BY algorithm))::DOUBLE AS share
FROM segment_assignments GROUP BY algorithm, cluster
"""


def _matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.given_assignments(segment_features(spark, tables_dir), _assignments(spark, tables_dir), KEY)


def cluster_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of every feature per algorithm and cluster over matched rows."""
    return ops.cluster_centers(_matched(spark, tables_dir), FEATURES, by=["algorithm"])


CLUSTER_CENTERS_SQL = f"""
WITH m AS (SELECT * FROM segment_assignments a JOIN segment_features f USING (row_id)),
u AS (UNPIVOT m ON {', '.join(FEATURES)} INTO NAME feature VALUE v)
SELECT algorithm, cluster::INT AS cluster, feature, avg(v::DOUBLE) AS center, count(*)::BIGINT AS n
FROM u GROUP BY ALL
"""


def silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette (squared Euclidean) of each given clustering."""
    return ops.silhouette_scores(_matched(spark, tables_dir), FEATURES, "cluster", by=["algorithm"])


_SQ = " + ".join(f"{f}::DOUBLE * {f}::DOUBLE" for f in FEATURES)
_SILHOUETTE_SQL = f"""
m AS (SELECT a.algorithm, a.cluster, f.* FROM segment_assignments a JOIN segment_features f USING (row_id)),
st AS (SELECT algorithm, cluster, count(*) AS n, avg({_SQ}) AS avg_sq,
              {', '.join(f'avg({f}::DOUBLE) AS mu_{f}' for f in FEATURES)} FROM m GROUP BY ALL),
d AS (SELECT m.row_id, m.algorithm, m.cluster AS own, st.cluster, st.n,
             ({_SQ.replace('::DOUBLE', '::DOUBLE', 1)}) + st.avg_sq - 2 * ({' + '.join(f'm.{f}::DOUBLE * st.mu_{f}' for f in FEATURES)}) AS dist
      FROM m JOIN st USING (algorithm)),
ab AS (SELECT algorithm, row_id,
              max(CASE WHEN cluster = own THEN n END) AS n_own,
              max(CASE WHEN cluster = own THEN dist * n / nullif(n - 1, 0) END) AS a,
              min(CASE WHEN cluster <> own THEN dist END) AS b FROM d GROUP BY ALL),
s AS (SELECT algorithm, CASE WHEN n_own <= 1 OR a = b THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s FROM ab),
k AS (SELECT algorithm, count(DISTINCT cluster) AS n_clusters FROM m GROUP BY algorithm),
sil AS (SELECT algorithm, k.n_clusters::BIGINT AS n_clusters,
               (CASE WHEN k.n_clusters >= 2 THEN avg(s.s) END)::DOUBLE AS silhouette
        FROM s JOIN k USING (algorithm) GROUP BY algorithm, k.n_clusters)
"""
SILHOUETTE_SQL = f"WITH {_SILHOUETTE_SQL} SELECT * FROM sil"


def _rank_clusterings(scores: DataFrame, sizes: DataFrame) -> DataFrame:
    smallest = sizes.groupBy("algorithm").agg(F.min("n").cast("bigint").alias("smallest_cluster"))
    rank = F.row_number().over(Window.orderBy(F.col("silhouette").desc_nulls_last(), F.col("algorithm").asc()))
    return scores.join(smallest, "algorithm").select(
        "algorithm", "n_clusters", "silhouette", "smallest_cluster", rank.cast("int").alias("rank")
    )


def compare_clusterings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per clustering run: clusters, silhouette, smallest cluster and rank by silhouette."""
    matched = _matched(spark, tables_dir)
    scores = ops.silhouette_scores(matched, FEATURES, "cluster", by=["algorithm"])
    sizes = ops.cluster_sizes(matched)
    return _rank_clusterings(scores, sizes)


COMPARE_CLUSTERINGS_SQL = f"""WITH {_SILHOUETTE_SQL},
sm AS (SELECT algorithm, min(n)::BIGINT AS smallest_cluster FROM st GROUP BY algorithm)
SELECT algorithm, n_clusters, silhouette, smallest_cluster,
       (row_number() OVER (ORDER BY silhouette DESC NULLS LAST, algorithm ASC))::INT AS rank
FROM sil JOIN sm USING (algorithm)
"""


def segment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per algorithm, cluster, income class, channel measure and observed value."""
    return ops.segment_profile(_matched(spark, tables_dir), CHANNEL_MEASURES)


SEGMENT_PROFILE_SQL = f"""
WITH m AS (SELECT a.algorithm, a.cluster, f.* FROM segment_assignments a JOIN segment_features f USING (row_id)),
u AS (UNPIVOT (SELECT algorithm, cluster, income, {', '.join(CHANNEL_MEASURES)} FROM m)
      ON {', '.join(CHANNEL_MEASURES)} INTO NAME measure VALUE value)
SELECT algorithm, cluster::INT AS cluster, income::INT AS income, measure, value::INT AS value, count(*)::BIGINT AS n
FROM u GROUP BY ALL
"""


def income_channel_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, population stddev, share of zeros and median of each channel measure per income class."""
    return ops.measure_profile(segment_features(spark, tables_dir), CHANNEL_MEASURES, by="income").select(
        F.col("income").cast("int").alias("income"), "measure", "n", "mean_value", "stddev_value", "share_zero",
        "median_value",
    )


INCOME_CHANNEL_PROFILE_SQL = f"""
WITH u AS (UNPIVOT (SELECT income, {', '.join(CHANNEL_MEASURES)} FROM segment_features)
           ON {', '.join(CHANNEL_MEASURES)} INTO NAME measure VALUE value)
SELECT income::INT AS income, measure, count(*)::BIGINT AS n, avg(value::DOUBLE) AS mean_value,
       stddev_pop(value::DOUBLE) AS stddev_value, avg((value = 0)::INT::DOUBLE) AS share_zero,
       quantile_cont(value::DOUBLE, 0.5) AS median_value
FROM u GROUP BY ALL
"""


def mixture_component_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Soft weight, mean and variance of each feature per mixture component, and hard counts."""
    rows = _matched(spark, tables_dir).where(F.col("probability").isNotNull())
    return ops.soft_component_summary(rows, FEATURES)


MIXTURE_COMPONENT_SUMMARY_SQL = f"""
WITH m AS (SELECT a.algorithm, a.cluster, a.probability, f.* FROM segment_assignments a
           JOIN segment_features f USING (row_id) WHERE a.probability IS NOT NULL),
e AS (SELECT m.*, k.component, m.probability[k.component + 1] AS p FROM m,
      (SELECT unnest(range(0, (SELECT max(len(probability)) FROM m))) AS component) k
      WHERE k.component < len(m.probability)),
u AS (UNPIVOT e ON {', '.join(FEATURES)} INTO NAME feature VALUE x),
mu AS (SELECT algorithm, component, feature, sum(p) AS sp, count(*) AS rows,
              count(*) FILTER (WHERE cluster = component) AS hard_n,
              sum(p * x) / nullif(sum(p), 0) AS mean_value FROM u GROUP BY ALL)
SELECT u.algorithm, u.component::INT AS component, u.feature, (mu.sp / mu.rows)::DOUBLE AS weight,
       mu.mean_value::DOUBLE AS mean_value,
       (sum(u.p * (u.x - mu.mean_value) ^ 2) / nullif(mu.sp, 0))::DOUBLE AS variance, mu.hard_n::BIGINT AS hard_n
FROM u JOIN mu USING (algorithm, component, feature)
GROUP BY u.algorithm, u.component, u.feature, mu.sp, mu.rows, mu.mean_value, mu.hard_n
"""


# ---------------------------------------------------------------- fitting


def assembled(spark: SparkSession, tables_dir: str, features=FEATURES) -> DataFrame:
    """row_id, the feature columns and their vector, checkpointed for the iterative fits."""
    rows = segment_features(spark, tables_dir)
    vec = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error").transform(rows)
    return materialize(vec)


def _order_map(centers) -> list[int]:
    """new_label[old_label]: clusters renumbered by their centres in ascending order."""
    order = sorted(range(len(centers)), key=lambda i: [float(x) for x in centers[i]])
    new = [0] * len(centers)
    for rank, old in enumerate(order):
        new[old] = rank
    return new


def _relabel(col: F.Column, mapping: list[int]) -> F.Column:
    return F.element_at(F.array(*[F.lit(m) for m in mapping]), col + 1)


def fit_clustering(data: DataFrame, config: dict):
    """Fit one configuration: bisecting k-means, flat k-means (20 rounds) or a full-covariance mixture."""
    if config["kind"] == "bisecting":
        return BisectingKMeans(k=config["k"], seed=config["seed"], featuresCol="features").fit(data)
    if config["kind"] == "kmeans":
        return KMeans(k=config["k"], seed=config["seed"], maxIter=20, featuresCol="features").fit(data)
    return GaussianMixture(k=config["k"], seed=config["seed"], maxIter=100, tol=0.01, featuresCol="features").fit(data)


def model_centers(model, config: dict) -> list:
    if config["kind"] == "mixture":
        return [list(g.mean) for g in model.gaussians]
    return [list(c) for c in model.clusterCenters()]


def assign(model, config: dict, data: DataFrame) -> DataFrame:
    """row_id, features, stable cluster number and (mixture only) membership probabilities."""
    mapping = _order_map(model_centers(model, config))
    scored = model.transform(data)
    prob = F.lit(None).cast("array<double>")
    if config["kind"] == "mixture":
        # Probabilities reordered to the stable component numbers.
        inverse = [mapping.index(i) for i in range(len(mapping))]
        arr = vector_to_array(F.col("probability"))
        prob = F.array(*[arr[j] for j in inverse])
    return scored.select(
        KEY, *FEATURES, _relabel(F.col("prediction"), mapping).cast("int").alias("cluster"), prob.alias("probability")
    )


def drop_constant(data: DataFrame, features) -> list:
    """Features holding more than one value (one aggregation of min and max)."""
    row = data.agg(*[F.min(f).alias(f"lo_{i}") for i, f in enumerate(features)],
                   *[F.max(f).alias(f"hi_{i}") for i, f in enumerate(features)]).first()
    return [f for i, f in enumerate(features) if row[f"lo_{i}"] != row[f"hi_{i}"]]


def _centroid_job(spark: SparkSession, tables_dir: str, name: str, centers_from_model: bool) -> DataFrame:
    config = CONFIGS[name]
    data = assembled(spark, tables_dir)
    model = fit_clustering(data, config)
    model.write().overwrite().save(job_path(spark, tables_dir, "models", name))
    rows = assign(model, config, data)
    rows.select(KEY, F.lit(name).alias("algorithm"), "cluster", "probability").write.mode("overwrite").parquet(
        job_path(spark, tables_dir, "assignments", name)
    )
    sil = ops.silhouette_scores(rows, FEATURES, "cluster").first()["silhouette"]
    sizes = rows.groupBy("cluster").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    if centers_from_model:
        mapping = _order_map(model_centers(model, config))
        centers = model_centers(model, config)
        cells = [(mapping[i], f, float(c[j])) for i, c in enumerate(centers) for j, f in enumerate(FEATURES)]
        long = spark.createDataFrame(cells, "cluster int, feature string, center double")
    else:
        long = ops.cluster_centers(rows, FEATURES).select("cluster", "feature", "center")
    return long.join(sizes, "cluster").select(
        "cluster", "feature", "center", "size", F.lit(sil).cast("double").alias("silhouette")
    )


def bisecting_kmeans_k3_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bisecting k-means (k=3, seed 123): centre (mean of its rows), size and silhouette per cluster and feature."""
    return _centroid_job(spark, tables_dir, "bisecting_kmeans_k3", centers_from_model=False)


def bisecting_kmeans_k2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bisecting k-means (k=2, seed 1): centre, size and silhouette per cluster and feature."""
    return _centroid_job(spark, tables_dir, "bisecting_kmeans_k2", centers_from_model=False)


def kmeans_k3_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat k-means (k=3, seed 123, 20 rounds): final centre, size and silhouette per cluster and feature."""
    return _centroid_job(spark, tables_dir, "kmeans_k3", centers_from_model=True)


def gaussian_mixture_k2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-component full-covariance mixture on the non-constant features: weight, mean,
    covariance per (component, feature_i, feature_j) and the hard assignment's silhouette."""
    name = "gaussian_mixture_k2"
    config = CONFIGS[name]
    raw = segment_features(spark, tables_dir)
    features = drop_constant(raw, FEATURES)
    data = assembled(spark, tables_dir, features)
    model = fit_clustering(data, config)
    model.write().overwrite().save(job_path(spark, tables_dir, "models", name))
    mapping = _order_map(model_centers(model, config))
    rows = assign(model, config, data)
    rows.select(KEY, F.lit(name).alias("algorithm"), "cluster", "probability").write.mode("overwrite").parquet(
        job_path(spark, tables_dir, "assignments", name)
    )
    sil = ops.silhouette_scores(rows, FEATURES, "cluster").first()["silhouette"]
    params = ops.gmm_parameters(model, features)
    renumber = _relabel(F.col("component"), mapping)
    return params.select(
        renumber.cast("int").alias("component"), "feature_i", "feature_j", "weight", "mean_i", "covariance",
        F.lit(sil).cast("double").alias("silhouette"),
    )


def clustering_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four configurations on the same rows, compared by silhouette; assignments are written
    in the layout of segment_assignments."""
    data = assembled(spark, tables_dir)
    features = drop_constant(data, FEATURES)
    mixture_data = data if features == FEATURES else assembled(spark, tables_dir, features)
    frames = []
    for name, config in CONFIGS.items():
        source = mixture_data if config["kind"] == "mixture" else data
        model = fit_clustering(source, config)
        frames.append(assign(model, config, source).withColumn("algorithm", F.lit(name)))
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    path = job_path(spark, tables_dir, "assignments", "clustering_report")
    rows.select(KEY, "algorithm", "cluster", "probability").write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    matched = ops.given_assignments(segment_features(spark, tables_dir), written, KEY)
    scores = ops.silhouette_scores(matched, FEATURES, "cluster", by=["algorithm"])
    return _rank_clusterings(scores, ops.cluster_sizes(written))


def assign_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every prepared shopper under the saved bisecting k-means model (k=3, seed 123).

    The model is loaded, never refitted; if no model has been saved yet, the
    k=3 job runs once to fit and save it.
    """
    name = "bisecting_kmeans_k3"
    path = job_path(spark, tables_dir, "models", name)
    if not path_exists(spark, path + "/metadata"):
        bisecting_kmeans_k3_job(spark, tables_dir).count()
    model = BisectingKMeansModel.load(path)
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="error").transform(
        segment_features(spark, tables_dir)
    )
    return assign(model, CONFIGS[name], data).select(KEY, "cluster")


def cluster_income_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each income class inside every cluster of each earlier clustering run."""
    counts = _matched(spark, tables_dir).groupBy("algorithm", "cluster", "income").agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = counts.groupBy("algorithm", "cluster").agg(F.sum("n").alias("_total"))
    return counts.join(totals, ["algorithm", "cluster"]).select(
        "algorithm", F.col("cluster").cast("int").alias("cluster"), F.col("income").cast("int").alias("income"),
        F.col("n").cast("bigint").alias("n"), (F.col("n") / F.col("_total")).cast("double").alias("share"),
    )


CLUSTER_INCOME_MIX_SQL = """
SELECT a.algorithm, a.cluster::INT AS cluster, f.income::INT AS income, count(*)::BIGINT AS n,
       (count(*) / sum(count(*)) OVER (PARTITION BY a.algorithm, a.cluster))::DOUBLE AS share
FROM segment_assignments a JOIN segment_features f USING (row_id) GROUP BY a.algorithm, a.cluster, f.income
"""


def clustering_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjusted Rand index between every two earlier clustering runs over their common rows.

    Built from contingency counts: each row's clusters under two runs are
    paired by an equi-join on row_id, counted per cluster pair, and the index
    follows from sums of n*(n-1)/2 over those counts; no pair of rows is formed.
    """
    a = _assignments(spark, tables_dir).select("row_id", F.col("algorithm").alias("algorithm_a"), F.col("cluster").alias("ca"))
    b = _assignments(spark, tables_dir).select("row_id", F.col("algorithm").alias("algorithm_b"), F.col("cluster").alias("cb"))
    pairs = a.join(b, "row_id").where(F.col("algorithm_a") < F.col("algorithm_b"))
    cells = pairs.groupBy("algorithm_a", "algorithm_b", "ca", "cb").agg(F.count(F.lit(1)).alias("n"))

    def comb2(col):
        return col * (col - 1) / 2.0

    keys = ["algorithm_a", "algorithm_b"]
    index = cells.groupBy(*keys).agg(F.sum(comb2(F.col("n"))).alias("idx"), F.sum("n").alias("n"))
    rows_a = cells.groupBy(*keys, "ca").agg(F.sum("n").alias("m")).groupBy(*keys).agg(F.sum(comb2(F.col("m"))).alias("sa"))
    rows_b = cells.groupBy(*keys, "cb").agg(F.sum("n").alias("m")).groupBy(*keys).agg(F.sum(comb2(F.col("m"))).alias("sb"))
    t = index.join(rows_a, keys).join(rows_b, keys)
    expected = F.col("sa") * F.col("sb") / comb2(F.col("n"))
    top = (F.col("sa") + F.col("sb")) / 2.0
    ari = F.when((top - expected) != 0, (F.col("idx") - expected) / (top - expected))
    return t.select(*keys, F.col("n").cast("bigint").alias("n"), ari.cast("double").alias("adjusted_rand"))


CLUSTERING_AGREEMENT_SQL = """
WITH p AS (SELECT a.algorithm AS algorithm_a, b.algorithm AS algorithm_b, a.cluster AS ca, b.cluster AS cb
           FROM segment_assignments a JOIN segment_assignments b USING (row_id) WHERE a.algorithm < b.algorithm),
c AS (SELECT algorithm_a, algorithm_b, ca, cb, count(*) AS n FROM p GROUP BY ALL),
i AS (SELECT algorithm_a, algorithm_b, sum(n * (n - 1) / 2.0) AS idx, sum(n) AS n FROM c GROUP BY ALL),
ra AS (SELECT algorithm_a, algorithm_b, sum(m * (m - 1) / 2.0) AS sa
       FROM (SELECT algorithm_a, algorithm_b, ca, sum(n) AS m FROM c GROUP BY ALL) GROUP BY ALL),
rb AS (SELECT algorithm_a, algorithm_b, sum(m * (m - 1) / 2.0) AS sb
       FROM (SELECT algorithm_a, algorithm_b, cb, sum(n) AS m FROM c GROUP BY ALL) GROUP BY ALL),
t AS (SELECT *, sa * sb / (n * (n - 1) / 2.0) AS e, (sa + sb) / 2.0 AS top FROM i JOIN ra USING (algorithm_a, algorithm_b)
      JOIN rb USING (algorithm_a, algorithm_b))
SELECT algorithm_a, algorithm_b, n::BIGINT AS n,
       (CASE WHEN top - e <> 0 THEN (idx - e) / (top - e) END)::DOUBLE AS adjusted_rand FROM t
"""


def campaign_acceptance_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acceptance rate of each campaign per cluster and income class of every earlier clustering run.

    A shopper counts for the campaigns they were offered. Offers and answers
    are summed per group in one pass and unfolded to one row per campaign.
    """
    flags = {f"cmp{n}": f"accepted_cmp{n}" for n in range(1, 6)} | {"last": "response"}
    answers = read_table(spark, tables_dir, "segment_features").select(KEY, "income", "response").join(
        read_table(spark, tables_dir, "segment_campaigns"), KEY, "left"
    )
    sums = [
        F.struct(
            F.lit(campaign).alias("campaign"),
            F.count(flag).cast("bigint").alias("n_offered"),
            F.coalesce(F.sum(flag), F.lit(0)).cast("bigint").alias("n_accepted"),
        )
        for campaign, flag in flags.items()
    ]
    groups = ["algorithm", "cluster", "income"]
    counted = read_table(spark, tables_dir, "segment_assignments").select(KEY, "algorithm", "cluster").join(
        answers, KEY
    ).groupBy(*groups).agg(F.array(*sums).alias("campaigns"))
    return counted.select(*groups, F.inline("campaigns")).where("n_offered > 0").withColumn(
        "acceptance_rate", F.col("n_accepted") / F.col("n_offered")
    )


CAMPAIGN_ACCEPTANCE_BY_SEGMENT_SQL = """
WITH s AS (SELECT a.algorithm, a.cluster, f.income, c.accepted_cmp1 AS cmp1, c.accepted_cmp2 AS cmp2,
        c.accepted_cmp3 AS cmp3, c.accepted_cmp4 AS cmp4, c.accepted_cmp5 AS cmp5, f.response AS last
      FROM segment_assignments a JOIN segment_features f USING (row_id) LEFT JOIN segment_campaigns c USING (row_id)),
u AS (UNPIVOT s ON cmp1, cmp2, cmp3, cmp4, cmp5, last INTO NAME campaign VALUE accepted)
SELECT algorithm, cluster::INT AS cluster, income::INT AS income, campaign, count(*)::BIGINT AS n_offered,
       sum(accepted)::BIGINT AS n_accepted, (sum(accepted) / count(*))::DOUBLE AS acceptance_rate
FROM u GROUP BY ALL
"""
