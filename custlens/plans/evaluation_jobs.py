"""Evaluation of earlier classifier runs stored in model_scores.

All metrics derive from one grouped count per (model, label, prediction) and,
for ROC, one grouped count per (model, class, score); the prediction table
itself is scanned once per job.
"""

from pyspark.sql import DataFrame, SparkSession

from custlens.operators import metrics
from custlens.sources.tables import read_table


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_scores")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions per model, true class and predicted class, zero cells included."""
    return metrics.confusion_matrix(_scores(spark, tables_dir), by=["model"])


CONFUSION_MATRIX_SQL = """
WITH p AS (SELECT model, label, trunc(prediction)::INT AS predicted FROM model_scores),
c AS (SELECT model, label AS cls FROM p UNION SELECT model, predicted FROM p),
g AS (SELECT a.model, a.cls AS label, b.cls AS predicted FROM c a JOIN c b USING (model))
SELECT g.model, g.label, g.predicted, count(p.model)::BIGINT AS n
FROM g LEFT JOIN p USING (model, label, predicted) GROUP BY g.model, g.label, g.predicted
"""


def accuracy_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, correct predictions and accuracy per model."""
    return metrics.accuracy_by(_scores(spark, tables_dir), by=["model"])


ACCURACY_BY_MODEL_SQL = """
SELECT model, count(*)::BIGINT AS n, count(*) FILTER (WHERE trunc(prediction)::INT = label)::BIGINT AS correct,
       (count(*) FILTER (WHERE trunc(prediction)::INT = label) / count(*))::DOUBLE AS accuracy
FROM model_scores GROUP BY model
"""


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, tpr, fpr and F1 of each class against the rest, per model."""
    return metrics.per_class_metrics(_scores(spark, tables_dir), by=["model"]).drop("n_all")


PER_CLASS_METRICS_SQL = f"""
WITH cm AS ({CONFUSION_MATRIX_SQL}),
t AS (SELECT model, label AS class, sum(n) AS n, sum(n) FILTER (WHERE label = predicted) AS tp FROM cm GROUP BY ALL),
p AS (SELECT model, predicted AS class, sum(n) AS n_pred FROM cm GROUP BY ALL),
a AS (SELECT model, sum(n) AS n_all FROM cm GROUP BY ALL),
m AS (SELECT t.model, t.class, t.n, t.tp, p.n_pred - t.tp AS fp, a.n_all,
        CASE WHEN p.n_pred = 0 THEN 0.0 ELSE t.tp / p.n_pred END AS precision,
        CASE WHEN t.n = 0 THEN NULL ELSE t.tp / t.n END AS recall,
        CASE WHEN a.n_all = t.n THEN NULL ELSE (p.n_pred - t.tp) / (a.n_all - t.n) END AS fpr
      FROM t JOIN p USING (model, class) JOIN a USING (model))
SELECT model, class::INT AS class, n::BIGINT AS n, tp::BIGINT AS tp, fp::BIGINT AS fp,
       precision::DOUBLE AS precision, recall::DOUBLE AS recall, recall::DOUBLE AS tpr, fpr::DOUBLE AS fpr,
       (CASE WHEN recall IS NULL THEN NULL WHEN precision + recall = 0 THEN 0.0
             ELSE 2 * precision * recall / (precision + recall) END)::DOUBLE AS f1
FROM m
"""


def weighted_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-weighted precision, recall, F1 and fpr per model."""
    return metrics.weighted_metrics(_scores(spark, tables_dir), by=["model"]).select(
        "model", "weighted_precision", "weighted_recall", "weighted_f1", "weighted_fpr"
    )


WEIGHTED_METRICS_SQL = f"""
WITH pc AS ({PER_CLASS_METRICS_SQL}), a AS (SELECT model, sum(n) AS n_all FROM pc GROUP BY model)
SELECT model,
  sum(coalesce(precision * n / n_all, 0))::DOUBLE AS weighted_precision,
  sum(coalesce(recall * n / n_all, 0))::DOUBLE AS weighted_recall,
  sum(coalesce(f1 * n / n_all, 0))::DOUBLE AS weighted_f1,
  sum(coalesce(fpr * n / n_all, 0))::DOUBLE AS weighted_fpr
FROM pc JOIN a USING (model) GROUP BY model
"""

_ROC_POINTS_SQL = """
e AS (SELECT model, c.class, probability[c.class + 1] AS score, label = c.class AS positive
      FROM model_scores, (VALUES (0), (1), (2)) c(class)),
s AS (SELECT model, class, score, count(*) FILTER (WHERE positive) AS pos, count(*) FILTER (WHERE NOT positive) AS neg
      FROM e WHERE score IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
             sum(pos) OVER (PARTITION BY model, class) AS n_pos, sum(neg) OVER (PARTITION BY model, class) AS n_neg
      FROM s WINDOW w AS (PARTITION BY model, class ORDER BY score DESC ROWS UNBOUNDED PRECEDING))
"""


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-against-rest ROC points per model and class, one per distinct score."""
    return metrics.roc_curve(_scores(spark, tables_dir), by=["model"])


ROC_CURVE_SQL = f"""WITH {_ROC_POINTS_SQL}
SELECT model, class::INT AS class, score::DOUBLE AS threshold, (cum_neg / n_neg)::DOUBLE AS fpr,
       (cum_pos / n_pos)::DOUBLE AS tpr
FROM r WHERE n_pos > 0 AND n_neg > 0
"""


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under each one-against-rest ROC curve; null without positives or negatives."""
    return metrics.roc_auc(_scores(spark, tables_dir), by=["model"])


ROC_AUC_SQL = f"""WITH {_ROC_POINTS_SQL},
a AS (SELECT model, class, sum(neg * (2 * cum_pos - pos)) / (2.0 * sum(pos) * sum(neg)) AS area,
             sum(pos) AS p, sum(neg) AS n FROM r GROUP BY ALL),
g AS (SELECT DISTINCT model, c.class FROM model_scores, (VALUES (0), (1), (2)) c(class))
SELECT g.model, g.class::INT AS class, (CASE WHEN a.p > 0 AND a.n > 0 THEN a.area END)::DOUBLE AS auc
FROM g LEFT JOIN a USING (model, class)
"""


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC areas from scores grouped into 10,000 bins: bounded work for any size of score table."""
    return metrics.approx_roc_auc(_scores(spark, tables_dir), by=["model"])


def compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of summary metrics per model, ranked by accuracy, weighted F1, then name."""
    return metrics.compare_models(_scores(spark, tables_dir))


COMPARE_CLASSIFIERS_SQL = f"""
WITH acc AS ({ACCURACY_BY_MODEL_SQL}), w AS ({WEIGHTED_METRICS_SQL}), auc AS ({ROC_AUC_SQL}),
m AS (SELECT model, avg(auc) AS macro_auc FROM auc GROUP BY model)
SELECT model, n, accuracy, weighted_precision, weighted_recall, weighted_f1, weighted_fpr, macro_auc::DOUBLE AS macro_auc,
       (row_number() OVER (ORDER BY accuracy DESC, weighted_f1 DESC, model ASC))::INT AS rank
FROM acc JOIN w USING (model) LEFT JOIN m USING (model)
"""


def calibration_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted confidence against the share of correct predictions, per model and band of ten percent."""
    return metrics.calibration(_scores(spark, tables_dir), by="model")


CALIBRATION_BY_MODEL_SQL = """
WITH s AS (SELECT model, label, prediction, probability[prediction::INT + 1] AS confidence FROM model_scores),
b AS (SELECT model, least(round(100 * confidence)::INT // 10, 9)::INT AS band, count(*)::BIGINT AS n,
        avg(confidence) AS mean_confidence, avg((prediction = label)::INT) AS accuracy
      FROM s WHERE confidence IS NOT NULL AND NOT isnan(confidence) GROUP BY ALL)
SELECT *, accuracy - mean_confidence AS gap,
       (sum(n * abs(accuracy - mean_confidence)) OVER (PARTITION BY model) / sum(n) OVER (PARTITION BY model))::DOUBLE
         AS calibration_error
FROM b
"""
