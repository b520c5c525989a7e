"""Jobs over any table of the user's own, read from comma-separated text with a header.

Column types come from the file. Every column but the key (and the label) is a
feature and must be numeric; missing numbers count as the column's mean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from custlens.operators import cluster, sampling, trees
from custlens.operators.prepare import select_features
from custlens.operators.ranking import number_rows
from custlens.operators.scaling import Scale
from custlens.operators.tuning import best_candidate
from custlens.plans.classifier_jobs import RANDOM_FOREST, save_model, tune
from custlens.plans.sample_jobs import FOLDS, SEED, TRAIN_SHARE
from custlens.session import materialize
from custlens.sources.csv import read_csv


def read_features(spark: SparkSession, path: str, not_features: list[str]) -> tuple[DataFrame, list[str]]:
    """A table written once as Parquet, so that its text is parsed a single time, and its features."""
    table = read_csv(spark, path)
    missing = [c for c in not_features if c not in table.columns]
    if missing:
        raise ValueError(f"{path} has no column {missing}; it has {table.columns}")
    features = select_features(table, not_features)
    text = [f for f in features if not isinstance(table.schema[f].dataType, (NumericType, BooleanType))]
    if text or not features:
        raise ValueError(f"{path} needs numeric features; these are not: {text}")
    return materialize(table, "csv_input"), features


def segment_table(
    spark: SparkSession,
    path: str,
    key: str,
    number_by: str,
    assignments_path: str,
    k: int = 3,
    seed: int = 123,
    max_rounds: int = 20,
) -> DataFrame:
    """Cluster the rows of a table by all its columns but `key` and describe each cluster.

    Features are scaled to mean 0 and standard deviation 1, so that none
    outweighs the others by its unit, and clustered by k-means. Clusters are
    numbered from 0 by their rising mean of `number_by`. Writes the key and
    cluster of every row to `assignments_path`. Returns one row per cluster and
    feature: cluster, feature, center (mean in original units), size and the
    silhouette of the whole clustering.
    """
    table, features = read_features(spark, path, [key])
    scale = Scale.learn(table, features)
    names = [f"scaled_{place}" for place in range(len(features))]
    rows = table.select(
        F.col(f"`{key}`").alias("row_key"),
        *[scale.scaled(f).alias(name) for f, name in zip(features, names)],
        *[scale.filled(f).alias(f"own_{place}") for place, f in enumerate(features)],
    )
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    model = KMeans(k=k, seed=seed, maxIter=max_rounds).fit(vectors)
    found = model.transform(vectors).drop("features")

    # A few numbers per cluster: rows and means in original units.
    means = [F.avg(f"own_{place}") for place in range(len(features))]
    summary = [tuple(row) for row in found.groupBy("prediction").agg(F.count(F.lit(1)), *means).collect()]
    summary.sort(key=lambda row: (row[2 + features.index(number_by)], row[0]))
    numbers = {row[0]: number for number, row in enumerate(summary)}
    number = F.element_at(F.array(*[F.lit(numbers.get(c, -1)) for c in range(k)]), F.col("prediction") + 1)
    found.select(F.col("row_key").alias(key), number.alias("cluster")).write.mode("overwrite").parquet(assignments_path)
    score = cluster.silhouette_scores(found, names, "prediction").first()
    silhouette = score["silhouette"] if score else None
    cells = [
        (numbers[row[0]], feature, row[2 + place], row[1], silhouette)
        for row in summary
        for place, feature in enumerate(features)
    ]
    return spark.createDataFrame(cells, "cluster int, feature string, center double, size bigint, silhouette double")


@dataclass
class ResponsePaths:
    """Where `rank_responses` keeps what it made."""

    model: str
    means: str
    scores: str


def rank_responses(
    spark: SparkSession, path: str, key: str, label: str, keep: ResponsePaths, positive: int = 1, parts: int = 10
) -> DataFrame:
    """How many of the positive rows the best-scored parts of a table hold.

    Rows are split 70/30 by key. The training part is balanced, and a random
    forest is tuned and fitted on it; the test part keeps its real mix. Test
    rows, ranked by falling probability of label `positive`, then by key, are
    cut into equal parts (larger ones first where they can't be equal).
    Returns one row per part: tenth (from 1), n, n_accepted and captured, the
    share of all positive test rows in this part and those before it (null if
    there are none). Labels are whole numbers from 0. Keeps the model, the
    means that stand for missing numbers, and each test row's probability.
    """
    table, features = read_features(spark, path, [key, label])
    split = sampling.train_test_split(table, key, TRAIN_SHARE, SEED)
    train = sampling.balance_classes(split.where("part = 'train'"), label, key)
    scale = Scale.learn(train, features)
    scale.save(spark, keep.means)

    def vectors(rows: DataFrame) -> DataFrame:
        names = [f"feature_{place}" for place in range(len(features))]
        filled = rows.select(key, label, *[scale.filled(f).alias(name) for f, name in zip(features, names)])
        return trees.assemble(filled, names, label)

    data = materialize(sampling.kfold_assign(vectors(train), key, FOLDS, SEED), "response_training")
    model = RANDOM_FOREST.fit(data, RANDOM_FOREST.grid[best_candidate(tune(RANDOM_FOREST, data))])
    save_model(model, keep.model, spark)

    scored = model.transform(vectors(split.where("part = 'test'"))).select(
        key,
        F.coalesce(F.col(label) == positive, F.lit(False)).alias("accepted"),
        F.get(vector_to_array("probability"), F.lit(positive)).alias("probability"),
    )
    ranked = number_rows(scored, F.col("probability").desc(), F.col(key), name="place")
    ranked.drop("accepted", "place").write.mode("overwrite").parquet(keep.scores)

    total = ranked.count()
    size, larger = divmod(total, parts)
    in_larger = larger * (size + 1)
    place = F.col("place")
    part = F.when(place < in_larger, F.floor(place / (size + 1))).otherwise(
        larger + F.floor((place - in_larger) / max(size, 1))
    )
    counts = ranked.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.count_if("accepted").alias("accepted"))
    found = {row["part"]: (row["n"], row["accepted"]) for row in counts.collect()}
    all_accepted, so_far, rows = sum(accepted for _, accepted in found.values()), 0, []
    for number in range(parts):
        n, accepted = found.get(number, (0, 0))
        so_far += accepted
        rows.append((number + 1, n, accepted, so_far / all_accepted if all_accepted else None))
    return spark.createDataFrame(rows, "tenth int, n bigint, n_accepted bigint, captured double")
