"""Classifier evaluation as DataFrames.

Every per-class and weighted metric derives from the confusion matrix, a
table of at most (classes x classes) rows per model: one shuffle of the
prediction table, then arithmetic on a handful of rows.

ROC curves need running sums over scores in falling order. Instead of one
window over every distinct score of a (model, class) pair, scores are first
grouped into buckets cut at approximate quantiles of the curve's scores;
bucket totals give each bucket's starting offset and the running sum inside
a bucket is a window over that bucket only, so the work spreads over as many
tasks as there are buckets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlens.operators.small import join_small

ROC_BUCKETS = 256
APPROX_ROC_BINS = 200
EQUAL_WIDTH_BINS = 1000


def confusion_matrix(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by=()
) -> DataFrame:
    """Rows per (true class, predicted class), zero cells included.

    The class set of each group is every value seen as label or as prediction
    (predictions are taken as integers).
    """
    by = list(by)
    pairs = df.groupBy(
        *by,
        F.col(label).cast("int").alias("label"),
        F.col(prediction).cast("int").alias("predicted"),
    ).agg(F.count(F.lit(1)).alias("n"))
    classes = pairs.groupBy(*by).agg(
        F.array_sort(F.array_union(F.collect_set("label"), F.collect_set("predicted"))).alias("_cs")
    )
    grid = classes.select(*by, F.explode("_cs").alias("label"), "_cs").select(
        *by, "label", F.explode("_cs").alias("predicted")
    )
    return grid.join(pairs, by + ["label", "predicted"], "left").select(
        *by, "label", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def per_class_metrics(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by=()
) -> DataFrame:
    """Precision, recall (= tpr), false-positive rate and F1 of each class against the rest.

    precision is 0 for a class never predicted; recall is null for a class
    with no true rows; fpr is null when every row is of the class; F1 is 0
    when precision and recall are both 0.
    """
    by = list(by)
    cm = confusion_matrix(df, label, prediction, by)
    truth = cm.groupBy(*by, F.col("label").alias("class")).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("label") == F.col("predicted"), F.col("n"))).alias("tp")
    )
    predicted = cm.groupBy(*by, F.col("predicted").alias("class")).agg(F.sum("n").alias("n_pred"))
    # The truth table has one row per class, so the per-group total is a tiny window.
    truth = truth.withColumn("n_all", F.sum("n").over(Window.partitionBy(*by)))
    joined = truth.join(predicted, by + ["class"])
    precision = F.when(F.col("n_pred") == 0, F.lit(0.0)).otherwise(F.col("tp") / F.col("n_pred"))
    recall = F.when(F.col("n") == 0, F.lit(None)).otherwise(F.col("tp") / F.col("n"))
    fp = F.col("n_pred") - F.col("tp")
    fpr = F.when(F.col("n_all") == F.col("n"), F.lit(None)).otherwise(fp / (F.col("n_all") - F.col("n")))
    out = joined.select(
        *by,
        F.col("class").cast("int").alias("class"),
        F.col("n").cast("bigint").alias("n"),
        F.col("tp").cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        precision.cast("double").alias("precision"),
        recall.cast("double").alias("recall"),
        fpr.cast("double").alias("fpr"),
        F.col("n_all"),
    )
    p, r = F.col("precision"), F.col("recall")
    f1 = F.when(r.isNull(), F.lit(None)).when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))
    return out.select(
        *by, "class", "n", "tp", "fp", "precision", "recall",
        F.col("recall").alias("tpr"), "fpr", f1.cast("double").alias("f1"), "n_all",
    )


def weighted_metrics(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by=()
) -> DataFrame:
    """Class-weighted precision, recall, F1 and fpr (weights: true class share) plus accuracy.

    Weighted F1 is the weighted mean of per-class F1, not the F1 of weighted
    precision and recall. A null fpr counts as 0; classes without true rows
    weigh nothing.
    """
    by = list(by)
    pc = per_class_metrics(df, label, prediction, by)
    def weighted(metric: str) -> F.Column:
        return F.sum(F.coalesce(F.col(metric) * F.col("n") / F.col("n_all"), F.lit(0.0)))

    return pc.groupBy(*by).agg(
        F.max("n_all").cast("bigint").alias("n"),
        (F.sum("tp") / F.max("n_all")).cast("double").alias("accuracy"),
        weighted("precision").alias("weighted_precision"),
        weighted("recall").alias("weighted_recall"),
        weighted("f1").alias("weighted_f1"),
        weighted("fpr").alias("weighted_fpr"),
    )


def accuracy_by(df: DataFrame, label: str = "label", prediction: str = "prediction", by=()) -> DataFrame:
    """Rows, correct predictions and their share per group."""
    by = list(by)
    correct = F.col(prediction).cast("int") == F.col(label).cast("int")
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(correct, 1)).alias("correct")
    ).select(
        *by,
        F.col("n").cast("bigint").alias("n"),
        F.col("correct").cast("bigint").alias("correct"),
        (F.col("correct") / F.col("n")).cast("double").alias("accuracy"),
    )


def _one_vs_rest(df: DataFrame, label: str, scores: str, by, classes) -> DataFrame:
    """(by, class, score, pos, neg): rows per distinct score of each class's score."""
    exploded = df.select(*by, F.col(label).alias("_label"), F.posexplode(scores).alias("class", "score"))
    exploded = exploded.where(F.col("class").isin(list(classes)) & F.col("score").isNotNull())
    is_pos = F.col("_label") == F.col("class")
    return exploded.groupBy(*by, "class", "score").agg(
        F.count(F.when(is_pos, 1)).alias("pos"), F.count(F.when(~is_pos, 1)).alias("neg")
    )


def _with_running_sums(points: DataFrame, keys, buckets: int) -> DataFrame:
    """Adds cum_pos / cum_neg: totals over scores >= this score within `keys`.

    Bucket edges are approximate quantiles of each curve's distinct scores (a
    fixed-size sketch per curve), so buckets hold similar numbers of scores
    however the scores are distributed; a score's bucket is the number of
    edges below it, which keeps buckets in score order.
    """
    probs = [i / buckets for i in range(1, buckets)]
    edges = points.groupBy(*keys).agg(F.percentile_approx("score", probs, 10 * buckets).alias("_edges"))
    points = join_small(points, edges, list(keys)).withColumn(
        "_b", F.size(F.filter(F.col("_edges"), lambda e: e < F.col("score")))
    ).drop("_edges")
    bucket_totals = points.groupBy(*keys, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    before = Window.partitionBy(*keys).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_totals.select(
        *keys, "_b",
        F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
    )
    inside = Window.partitionBy(*keys, "_b").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return join_small(points, offsets, list(keys) + ["_b"]).select(
        *keys, "score", "pos", "neg",
        (F.col("_op") + F.sum("pos").over(inside)).alias("cum_pos"),
        (F.col("_on") + F.sum("neg").over(inside)).alias("cum_neg"),
    )


def _class_totals(points: DataFrame, keys) -> DataFrame:
    return points.groupBy(*keys).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))


def roc_curve(
    df: DataFrame, label: str = "label", scores: str = "probability", by=(), classes=(0, 1, 2),
    buckets: int = ROC_BUCKETS,
) -> DataFrame:
    """One-against-rest ROC points, one per distinct score, highest threshold first.

    For class c the score is element c of `scores` and positives are rows
    labelled c; tied scores form one point. Pairs without positives or
    negatives give no rows.
    """
    by = list(by)
    keys = by + ["class"]
    points = _one_vs_rest(df, label, scores, by, classes)
    totals = _class_totals(points, keys).where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
    cum = join_small(_with_running_sums(points, keys, buckets), totals, keys)
    return cum.select(
        *by,
        F.col("class").cast("int").alias("class"),
        F.col("score").cast("double").alias("threshold"),
        (F.col("cum_neg") / F.col("n_neg")).cast("double").alias("fpr"),
        (F.col("cum_pos") / F.col("n_pos")).cast("double").alias("tpr"),
    )


def _auc_from_points(points: DataFrame, keys, buckets: int) -> DataFrame:
    """Trapezoid area from (0, 0) through every point, per key.

    Between consecutive thresholds the curve moves right by neg/N_neg and its
    height goes from (cum_pos - pos)/N_pos to cum_pos/N_pos, so each point adds
    neg * (2 * cum_pos - pos) / (2 * N_pos * N_neg).
    """
    cum = _with_running_sums(points, keys, buckets)
    area = F.sum(F.col("neg") * (2 * F.col("cum_pos") - F.col("pos")))
    return cum.groupBy(*keys).agg(
        F.try_divide(area, 2.0 * F.sum("pos").cast("double") * F.sum("neg").cast("double")).alias("_area"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
    )


def roc_auc(
    df: DataFrame, label: str = "label", scores: str = "probability", by=(), classes=(0, 1, 2),
    buckets: int = ROC_BUCKETS,
) -> DataFrame:
    """Exact area under each one-against-rest ROC curve; null without positives or negatives."""
    by = list(by)
    keys = by + ["class"]
    points = _one_vs_rest(df, label, scores, by, classes)
    return _finish_auc(df, points, by, keys, classes, buckets)


def approx_roc_auc(
    df: DataFrame, label: str = "label", scores: str = "probability", by=(), classes=(0, 1, 2),
    bins: int = APPROX_ROC_BINS,
) -> DataFrame:
    """ROC area with scores grouped into bins of equal width, cut further at approximate quantiles.

    Each curve's bins are cut at `bins` quantiles of its positives' scores and
    as many of its negatives', so they follow the scores wherever these lie;
    scores rounded to less than a bin's width stay apart.
    Grouping merges neighbouring scores into ties and moves the area by at most
    sum over bins of pos_b * neg_b / (2 * N_pos * N_neg), about 1 / (2 * bins).
    """
    by = list(by)
    keys = by + ["class"]
    exploded = df.select(*by, F.col(label).alias("_label"), F.posexplode(scores).alias("class", "score"))
    exploded = exploded.where(F.col("class").isin(list(classes)) & F.col("score").isNotNull())
    is_pos = F.col("_label") == F.col("class")
    ranks = [i / bins for i in range(1, bins)]
    cuts = [F.percentile_approx(F.when(side, F.col("score")), ranks, 20 * bins) for side in (is_pos, ~is_pos)]
    none = F.array().cast("array<double>")
    edges = exploded.groupBy(*keys).agg(
        F.array_union(F.coalesce(cuts[0], none), F.coalesce(cuts[1], none)).alias("_edges")
    )
    counted = _one_vs_rest(df, label, scores, by, classes)
    # Both numbers grow with the score, so their sum tells apart whatever either does.
    width = F.floor(F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0)) * EQUAL_WIDTH_BINS)
    binned = (F.size(F.filter("_edges", lambda edge: edge < F.col("score"))) + width).cast("double")
    points = (
        join_small(counted, edges, keys)
        .groupBy(*keys, binned.alias("score"))
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    )
    return _finish_auc(df, points, by, keys, classes, ROC_BUCKETS)


def _finish_auc(df, points, by, keys, classes, buckets) -> DataFrame:
    area = _auc_from_points(points, keys, buckets)
    groups = points.select(*by).distinct() if by else df.sparkSession.range(1).select()
    grid = groups.select(*by, F.explode(F.array(*[F.lit(int(c)) for c in classes])).alias("class"))
    valid = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return grid.join(area, keys, "left").select(
        *by,
        F.col("class").cast("int").alias("class"),
        F.when(valid, F.col("_area")).cast("double").alias("auc"),
    )


def compare_models(df: DataFrame, label: str = "label", prediction: str = "prediction",
                   scores: str = "probability", by: str = "model") -> DataFrame:
    """One row of summary metrics per model, ranked by accuracy, then weighted F1, then name."""
    weighted = weighted_metrics(df, label, prediction, [by])
    macro = roc_auc(df, label, scores, [by]).groupBy(by).agg(F.avg("auc").alias("macro_auc"))
    rank = F.row_number().over(
        Window.orderBy(F.col("accuracy").desc(), F.col("weighted_f1").desc(), F.col(by).asc())
    )
    return weighted.join(macro, by, "left").select(
        by, "n", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1",
        "weighted_fpr", "macro_auc", rank.cast("int").alias("rank"),
    )


def prediction_pairs(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """The (prediction, label) pairs every metric reads, label cast to double."""
    return df.select(F.col(prediction).cast("double").alias("prediction"), F.col(label).cast("double").alias("label"))


def calibration(
    df: DataFrame, label: str = "label", prediction: str = "prediction", scores: str = "probability",
    by: str = "model", bands: int = 10,
) -> DataFrame:
    """Mean confidence and accuracy per band of confidence, and each group's mean absolute gap.

    Confidence is the probability of the predicted class, rounded to whole
    percents to find its band; the last band includes 100. Rows without a
    confidence (null or NaN) are left out.
    """
    confidence = F.get(scores, F.col(prediction).cast("int"))
    percent = F.round(100 * F.col("confidence")).cast("int")
    counted = (
        df.select(by, confidence.alias("confidence"), (F.col(prediction) == F.col(label)).cast("int").alias("ok"))
        .where(F.col("confidence").isNotNull() & ~F.isnan("confidence"))
        .groupBy(by, F.least(F.floor(percent * bands / 100), F.lit(bands - 1)).cast("int").alias("band"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.avg("confidence").alias("mean_confidence"),
            F.avg("ok").alias("accuracy"),
        )
        .withColumn("gap", F.col("accuracy") - F.col("mean_confidence"))
    )
    group = Window.partitionBy(by)
    error = F.sum(F.col("n") * F.abs("gap")).over(group) / F.sum("n").over(group)
    return counted.withColumn("calibration_error", error.cast("double"))
