"""Income-class classifiers: balance, split, tune by five-fold cross-validation,
refit the winner and evaluate it on held-out rows.

Three families share one procedure: MLlib decision trees, MLlib random
forests (scored by majority vote of their trees) and multinomial naive Bayes
(aggregations; all of its fold models come from one grouped sum). The
balanced, split and folded table is checkpointed once and read by every fit.
"""

import logging
from dataclasses import dataclass
from typing import Callable

from pyspark.ml.classification import DecisionTreeClassificationModel, RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators import metrics, sampling, trees
from custlens.operators.bayes import NaiveBayesModel, feature_vector, fit_naive_bayes, fold_models, predict_with
from custlens.operators.tuning import best_candidate, cross_validate, param_grid, summarize
from custlens.plans.prepare_jobs import negative_feature
from custlens.plans.sample_jobs import FOLDS, KEY, LABEL, SEED, TRAIN_SHARE, income_classes
from custlens.session import job_path, materialize, path_exists
from custlens.sources.schemas import CLASSIFICATION_FEATURES

FEATURES = CLASSIFICATION_FEATURES
TUNING_PARALLELISM = 4

log = logging.getLogger(__name__)


@dataclass
class Family:
    """A classifier family: its grid, how to fit one candidate and how to score rows."""

    name: str
    grid: list
    fit: Callable
    predict: Callable

    def params_text(self, params: dict) -> str:
        return ", ".join(f"{k}={v}" for k, v in params.items())


def _fit_tree(train: DataFrame, p: dict):
    return trees.fit_tree(train, max_depth=p["max_depth"], impurity=p["impurity"])


def _fit_forest(train: DataFrame, p: dict):
    return trees.fit_forest(train, num_trees=p["num_trees"], max_depth=p["max_depth"])


def _fit_bayes(train: DataFrame, p: dict):
    return fit_naive_bayes(train, LABEL, FEATURES, p["smoothing"])


def _predict_tree(model, df: DataFrame, max_depth: int | None = None) -> DataFrame:
    return trees.tree_predict(model, df, max_depth=max_depth)


def _predict_forest(model, df: DataFrame, max_depth: int | None = None) -> DataFrame:
    return trees.forest_votes(model, df, FEATURES, max_depth=max_depth)


def _predict_bayes(model: NaiveBayesModel, df: DataFrame) -> DataFrame:
    return df.withColumn("prediction", model.predict().cast("int"))


DECISION_TREE = Family(
    "decision_tree", param_grid(max_depth=[5, 10], impurity=["gini", "entropy"]), _fit_tree, _predict_tree
)
RANDOM_FOREST = Family(
    "random_forest", param_grid(num_trees=[10, 20], max_depth=[5, 10]), _fit_forest, _predict_forest
)
NAIVE_BAYES = Family("naive_bayes", param_grid(smoothing=[0.1, 0.01]), _fit_bayes, _predict_bayes)
FAMILIES = {f.name: f for f in (DECISION_TREE, RANDOM_FOREST, NAIVE_BAYES)}


# ------------------------------------------------------------------ inputs


def tuning_rows(table: DataFrame, drop_negative: str = "no", set_aside_to: str | None = None) -> DataFrame:
    """Balanced rows with their 70/30 part, fold and feature vector, written once and reread.

    drop_negative: "no", "before" (set aside negative-feature rows, then
    balance) or "after" (balance, then remove them). With "before", the rows
    set aside are counted and, when `set_aside_to` is given, written there
    with their count logged. Folds come from the key alone, so any subset of
    rows keeps its folds.
    """
    if drop_negative == "before":
        if set_aside_to is not None:
            aside = table.where(negative_feature(FEATURES))
            aside.write.mode("overwrite").parquet(set_aside_to)
            log.info("%d rows with a negative feature set aside", table.sparkSession.read.parquet(set_aside_to).count())
        table = table.where(~negative_feature(FEATURES))
    rows = sampling.balance_classes(table, LABEL, KEY)
    if drop_negative == "after":
        rows = rows.where(~negative_feature(FEATURES))
    rows = sampling.kfold_assign(sampling.train_test_split(rows, KEY, TRAIN_SHARE, SEED), KEY, FOLDS, SEED)
    # Balancing keeps the lowest keys of large classes, so most rows lie in the first files.
    rows = sampling.even_parts(rows, KEY)
    return materialize(trees.assemble(rows, FEATURES, LABEL), "tuning_rows")


# ------------------------------------------------------------------ tuning


def _bayes_fold_scores(data: DataFrame, grid: list) -> list:
    """[(candidate, fold, accuracy)] for naive Bayes: one aggregation of fold sums, one scoring pass.

    Each row is scored by the model of its own fold, picked from an array
    literal indexed by fold; a class missing from a fold's training rows gets
    a log prior of minus infinity.
    """
    models = fold_models(data, LABEL, FEATURES, "fold", [g["smoothing"] for g in grid])
    folds = sorted({f for f, _ in models})
    classes = sorted({c for m in models.values() for c in m.classes})
    x = feature_vector(FEATURES)
    accs = []
    for c, g in enumerate(grid):
        priors, weights = [], []
        for f in folds:
            m = models[(f, g["smoothing"])]
            prior = dict(zip(m.classes, m.log_prior))
            rows = dict(zip(m.classes, m.weights(FEATURES)))
            priors.append([prior.get(k, float("-inf")) for k in classes])
            weights.append([rows.get(k, [0.0] * len(FEATURES)) for k in classes])
        index = F.array_position(F.array(*[F.lit(f) for f in folds]), F.col("fold")).cast("int")
        pred = predict_with(x, F.element_at(F.lit(priors), index), F.element_at(F.lit(weights), index), classes)
        accs.append(F.avg((pred == F.col(LABEL)).cast("double")).alias(f"c{c}"))
    rows = data.groupBy("fold").agg(*accs).collect()
    return [(c, r["fold"], r[f"c{c}"]) for r in rows for c in range(len(grid))]


def tune(family: Family, data: DataFrame) -> list[dict]:
    """Mean, min and max validation accuracy of each grid candidate over the folds of `data`."""
    if family is NAIVE_BAYES:
        scores = _bayes_fold_scores(data, family.grid)
    else:
        cached = data.select(trees.FEATURES, trees.LABEL, "fold").persist()
        try:
            found = cross_validate(cached, trees.LABEL, "fold", family.grid, family.fit, family.predict, TUNING_PARALLELISM)
            scores = [(r["candidate"], r["fold"], r["accuracy"]) for r in found.collect()]
        finally:
            cached.unpersist()
    spark = data.sparkSession
    table = spark.createDataFrame(scores, "candidate int, fold int, accuracy double")
    return summarize(table)


def cv_frame(spark: SparkSession, family: Family, summary: list[dict], param_types: str) -> DataFrame:
    """One row per candidate: its parameters, then mean, min and max fold accuracy."""
    names = list(family.grid[0])
    rows = [tuple(family.grid[s["candidate"]][n] for n in names) + (s["mean"], s["min"], s["max"]) for s in summary]
    return spark.createDataFrame(rows, f"{param_types}, mean_accuracy double, min_accuracy double, max_accuracy double")


def cross_validate_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold accuracy of trees for depth {5, 10} by impurity {gini, entropy} on balanced training rows."""
    data = tuning_rows(income_classes(spark, tables_dir)).where(F.col("part") == "train")
    return cv_frame(spark, DECISION_TREE, tune(DECISION_TREE, data), "max_depth int, impurity string")


def cross_validate_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold accuracy of forests for {10, 20} trees by depth {5, 10} on balanced training rows."""
    data = tuning_rows(income_classes(spark, tables_dir)).where(F.col("part") == "train")
    return cv_frame(spark, RANDOM_FOREST, tune(RANDOM_FOREST, data), "num_trees int, max_depth int")


def cross_validate_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold accuracy of naive Bayes for smoothing {0.1, 0.01} on balanced, non-negative training rows."""
    data = tuning_rows(income_classes(spark, tables_dir), drop_negative="after").where(F.col("part") == "train")
    return cv_frame(spark, NAIVE_BAYES, tune(NAIVE_BAYES, data), "smoothing double")


# ------------------------------------------------------------ fit and save


def save_model(model, path: str, spark: SparkSession) -> None:
    """Persist a fitted model, replacing any earlier copy at `path`."""
    if isinstance(model, NaiveBayesModel):
        model.to_frame(spark).withColumn("smoothing", F.lit(model.smoothing)).coalesce(1).write.mode(
            "overwrite"
        ).parquet(path)
    else:
        model.write().overwrite().save(path)


def load_forest(path: str) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.load(path)


def load_tree(path: str) -> DecisionTreeClassificationModel:
    return DecisionTreeClassificationModel.load(path)


def load_bayes(spark: SparkSession, path: str) -> NaiveBayesModel:
    rows = spark.read.parquet(path).collect()
    classes = sorted({r["class"] for r in rows})
    prior = {r["class"]: r["log_prob"] for r in rows if r["feature"] is None}
    lik = {(r["class"], r["feature"]): r["log_prob"] for r in rows if r["feature"] is not None}
    return NaiveBayesModel(
        classes, list(FEATURES), [prior[c] for c in classes],
        [[lik[(c, f)] for f in FEATURES] for c in classes], rows[0]["smoothing"],
    )


@dataclass
class FamilyRun:
    family: Family
    summary: list
    best: int
    model: object
    predictions: DataFrame

    @property
    def params(self) -> dict:
        return self.family.grid[self.best]


def run_family(family: Family, data: DataFrame, fit_on: str = "train", save_to: str | None = None) -> FamilyRun:
    """Tune on the fit rows, refit the winner on them, score the test part.

    fit_on="train" fits on the 70% part only; fit_on="all" tunes and fits on
    every balanced row, test part included (a leaky procedure, kept to measure the leak).
    """
    fit_rows = data if fit_on == "all" else data.where(F.col("part") == "train")
    summary = tune(family, fit_rows)
    best = best_candidate(summary)
    model = family.fit(fit_rows, family.grid[best])
    spark = data.sparkSession
    if save_to:
        save_model(model, save_to, spark)
    predictions = family.predict(model, data.where(F.col("part") == "test")).select(
        KEY, F.col(LABEL).alias("label"), F.col("prediction").cast("int").alias("prediction")
    )
    # Written once, because every metric reads them and scoring a large forest takes long.
    return FamilyRun(family, summary, best, model, materialize(predictions, "predictions"))


def metrics_report(predictions: DataFrame) -> DataFrame:
    """Per class 0..2 and one weighted row (class null): n, precision, recall, f1, fpr, accuracy.

    Both parts are a few rows derived from the confusion matrix; they are
    gathered once and returned as one small table.
    """
    per_class = metrics.per_class_metrics(predictions).orderBy("class").collect()
    w = metrics.weighted_metrics(predictions).first()
    rows = [(r["class"], r["n"], r["precision"], r["recall"], r["f1"], r["fpr"], w["accuracy"]) for r in per_class]
    rows.append((None, w["n"], w["weighted_precision"], w["weighted_recall"], w["weighted_f1"], w["weighted_fpr"],
                 w["accuracy"]))
    return predictions.sparkSession.createDataFrame(
        rows, "class int, n bigint, precision double, recall double, f1 double, fpr double, accuracy double"
    )


def _income_job(spark: SparkSession, tables_dir: str, family: Family, drop_negative: str) -> FamilyRun:
    aside = job_path(spark, tables_dir, "tables", f"{family.name}_set_aside")
    data = tuning_rows(income_classes(spark, tables_dir), drop_negative, set_aside_to=aside)
    run = run_family(family, data, save_to=job_path(spark, tables_dir, "models", family.name))
    run.predictions.withColumn("model", F.lit(family.name)).write.mode("overwrite").parquet(
        job_path(spark, tables_dir, "predictions", family.name)
    )
    return run


def decision_tree_income_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced, split, tuned and refitted decision tree: per-class and weighted test metrics."""
    run = _income_job(spark, tables_dir, DECISION_TREE, "no")
    return metrics_report(run.predictions).withColumn("params", F.lit(DECISION_TREE.params_text(run.params)))


def random_forest_income_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As decision_tree_income_job with a random forest; reports the chosen size and depth."""
    run = _income_job(spark, tables_dir, RANDOM_FOREST, "no")
    return metrics_report(run.predictions).withColumn(
        "num_trees", F.lit(run.params["num_trees"]).cast("int")
    ).withColumn("max_depth", F.lit(run.params["max_depth"]).cast("int"))


def naive_bayes_income_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As decision_tree_income_job with naive Bayes on rows without negative features."""
    run = _income_job(spark, tables_dir, NAIVE_BAYES, "before")
    return metrics_report(run.predictions).withColumn("smoothing", F.lit(float(run.params["smoothing"])))


def _comparison_rows(runs: list[FamilyRun]) -> DataFrame:
    frames = []
    for run in runs:
        w = metrics.weighted_metrics(run.predictions).select(
            F.lit(run.family.name).alias("family"), "n", "accuracy", "weighted_precision",
            "weighted_recall", "weighted_f1", "weighted_fpr",
            F.lit(run.family.params_text(run.params)).alias("params"),
        )
        frames.append(w)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _comparison_runs(spark: SparkSession, tables_dir: str, data: DataFrame, fit_on: str) -> list[FamilyRun]:
    suffix = "" if fit_on == "train" else "_fit_on_all"
    runs = [
        run_family(f, data, fit_on=fit_on, save_to=job_path(spark, tables_dir, "models", f"comparison{suffix}", f.name))
        for f in FAMILIES.values()
    ]
    predictions = None
    for run in runs:
        p = run.predictions.withColumn("model", F.lit(run.family.name))
        predictions = p if predictions is None else predictions.unionByName(p)
    predictions.write.mode("overwrite").parquet(job_path(spark, tables_dir, "predictions", f"comparison{suffix}"))
    return runs


def classifier_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tree, forest and naive Bayes on the same balanced split and folds, one row per family."""
    data = tuning_rows(income_classes(spark, tables_dir), drop_negative="before")
    return _comparison_rows(_comparison_runs(spark, tables_dir, data, "train"))


def leaky_classifier_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three jobs tuned and fitted on every balanced row, test part included, so the
    scored rows were seen in training; leak_gain is the accuracy gained over the honest
    comparison. Both read the same balanced rows."""
    data = tuning_rows(income_classes(spark, tables_dir), drop_negative="before")
    honest = _comparison_rows(_comparison_runs(spark, tables_dir, data, "train")).select(
        "family", F.col("accuracy").alias("_honest")
    )
    leaky = _comparison_rows(_comparison_runs(spark, tables_dir, data, "all"))
    return leaky.join(honest, "family").select(
        "family", "n", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "weighted_fpr",
        (F.col("accuracy") - F.col("_honest")).alias("leak_gain"),
    )


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner of each family's cross-validation, refitted on the training part and saved."""
    table = income_classes(spark, tables_dir)
    inputs = {
        DECISION_TREE.name: tuning_rows(table),
        RANDOM_FOREST.name: None,
        NAIVE_BAYES.name: tuning_rows(table, drop_negative="after"),
    }
    inputs[RANDOM_FOREST.name] = inputs[DECISION_TREE.name]
    rows = []
    for name, family in FAMILIES.items():
        train = inputs[name].where(F.col("part") == "train")
        summary = tune(family, train)
        best = best_candidate(summary)
        model = family.fit(train, family.grid[best])
        save_model(model, job_path(spark, tables_dir, "models", "best", name), spark)
        p = family.grid[best]
        rows.append((name, best, p.get("max_depth"), p.get("impurity"), p.get("num_trees"), p.get("smoothing"),
                     summary[best]["mean"]))
    return spark.createDataFrame(
        rows,
        "family string, candidate int, max_depth int, impurity string, num_trees int, smoothing double, "
        "mean_accuracy double",
    )


# ------------------------------------------------------------- single fits


def decision_tree_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes of one gini tree of depth at most 5 fitted on every prepared row."""
    data = trees.assemble(income_classes(spark, tables_dir), FEATURES, LABEL)
    model = trees.fit_tree(data, max_depth=5, impurity="gini")
    return trees.tree_nodes(model, FEATURES, spark)


def random_forest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and depth of each of ten trees, and the forest's majority-vote training accuracy."""
    data = materialize(trees.assemble(income_classes(spark, tables_dir), FEATURES, LABEL))
    model = trees.fit_forest(data, num_trees=10, max_depth=5)
    voted = trees.forest_votes(model, data, FEATURES)
    accuracy = voted.agg(F.avg((F.col("prediction") == F.col(LABEL)).cast("double")).alias("a")).first()["a"]
    rows = [(i, t.numNodes, t.depth, accuracy) for i, t in enumerate(model.trees)]
    return spark.createDataFrame(rows, "tree_id int, n_nodes int, depth int, train_accuracy double")


def forest_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity-based importance of each feature in the tuned income forest, ranked.

    Uses the forest saved by random_forest_income_job; when none is saved yet,
    that job runs once to tune, fit and save it.
    """
    path = job_path(spark, tables_dir, "models", RANDOM_FOREST.name)
    if not path_exists(spark, path + "/metadata"):
        random_forest_income_job(spark, tables_dir).count()
    importances = load_forest(path).featureImportances.toArray()
    ranked = sorted(zip(FEATURES, importances), key=lambda p: (-p[1], p[0]))
    rows = [(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")
