"""Jobs over the prepared classification table: counts, previews, balancing,
splits, validation, feature vectors and naive Bayes fitting.
"""

import math

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.hashing import HASH_SPACE
from custlens.operators import sampling
from custlens.operators.bayes import ablation_predictions, class_feature_sums, fit_naive_bayes
from custlens.operators.trees import FEATURES, assemble
from custlens.plans.prepare_jobs import negative_feature
from custlens.session import job_path
from custlens.sources.schemas import CAMPAIGN_COLUMNS, CLASSIFICATION_FEATURES, INCOME_CLASSES_SCHEMA
from custlens.sources.tables import read_table

LABEL = "income"
KEY = "row_id"
SEED = 1234
TRAIN_SHARE = 0.7
FOLDS = 5
# Per-class row limit for the limit_per_class job (650 rows per income class).
CLASS_LIMIT = 650
PREVIEW_ROWS = 20

_ALL_COLUMNS = ", ".join(f.name for f in INCOME_CLASSES_SCHEMA.fields)


def income_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "income_classes")


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per income class."""
    return sampling.class_counts(income_classes(spark, tables_dir), LABEL)


CLASS_COUNTS_SQL = "SELECT income AS class, count(*)::BIGINT AS n FROM income_classes GROUP BY income"


def min_class_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest of classes 0, 1, 2 (an absent class counts as 0) and its size."""
    return sampling.min_class_size(income_classes(spark, tables_dir), LABEL, classes=(0, 1, 2))


MIN_CLASS_SIZE_SQL = """
WITH c AS (SELECT l.class, count(i.income) AS n FROM (VALUES (0), (1), (2)) l(class)
           LEFT JOIN income_classes i ON i.income = l.class GROUP BY l.class)
SELECT n::BIGINT AS min_size, class::INT AS smallest_class FROM c ORDER BY n, class LIMIT 1
"""


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty rows in row_id order."""
    return sampling.preview(income_classes(spark, tables_dir), KEY, PREVIEW_ROWS)


PREVIEW_ROWS_SQL = f"SELECT {_ALL_COLUMNS} FROM income_classes ORDER BY row_id LIMIT {PREVIEW_ROWS}"


def limit_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 650 rows with the smallest row_id of each income class."""
    return sampling.limit_per_class(income_classes(spark, tables_dir), LABEL, CLASS_LIMIT, KEY).select(KEY, LABEL)


LIMIT_PER_CLASS_SQL = f"""
SELECT row_id, income FROM income_classes
QUALIFY row_number() OVER (PARTITION BY income ORDER BY row_id) <= {CLASS_LIMIT}
"""


def balanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every income class undersampled to the smallest, lowest row_ids kept (all columns)."""
    return sampling.balance_classes(income_classes(spark, tables_dir), LABEL, KEY)


def balance_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """row_id and class of the balanced rows."""
    return balanced(spark, tables_dir).select(KEY, LABEL)


BALANCE_CLASSES_SQL = """
WITH m AS (SELECT min(n) AS m FROM (SELECT count(*) AS n FROM income_classes WHERE income IS NOT NULL GROUP BY income))
SELECT row_id, income FROM income_classes, m WHERE income IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY income ORDER BY row_id) <= m.m
"""


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'train' (about 70%) or 'test' per row, from a hash of row_id and seed 1234."""
    return sampling.train_test_split(income_classes(spark, tables_dir), KEY, TRAIN_SHARE, SEED).select(KEY, "part")


_TRAIN_BELOW = math.ceil(TRAIN_SHARE * HASH_SPACE)
_HASH_SQL = "('0x' || substr(md5('{salt}:' || row_id::VARCHAR), 1, 8))::BIGINT"
TRAIN_TEST_SPLIT_SQL = f"""
SELECT row_id, CASE WHEN {_HASH_SQL.format(salt=SEED)} < {_TRAIN_BELOW} THEN 'train' ELSE 'test' END AS part
FROM income_classes
"""


def kfold_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold 0..4 of each training row, from a separately salted hash of row_id."""
    split = sampling.train_test_split(income_classes(spark, tables_dir), KEY, TRAIN_SHARE, SEED)
    return sampling.kfold_assign(split.where(F.col("part") == "train"), KEY, FOLDS, SEED).select(KEY, "fold")


KFOLD_ASSIGN_SQL = f"""
SELECT row_id, ({_HASH_SQL.format(salt=f'fold:{SEED}')} % {FOLDS})::INT AS fold
FROM ({TRAIN_TEST_SPLIT_SQL}) s WHERE part = 'train'
"""


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """row_id, label and the 23 features as one list of doubles; a null feature fails the job."""
    assembled = assemble(income_classes(spark, tables_dir), CLASSIFICATION_FEATURES)
    return assembled.select(KEY, LABEL, vector_to_array(F.col(FEATURES)).alias("features"))


FEATURE_VECTORS_SQL = (
    "SELECT row_id, income, ["
    + ", ".join(f"{c}::DOUBLE" for c in CLASSIFICATION_FEATURES)
    + "] AS features FROM income_classes"
)


def validate_model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows no model can take, with the reason: 'label', 'null_feature' or 'negative_feature'.

    `feature` names the first failing feature in table order (null for 'label').
    The quarantined rows are written to their own table; fitting jobs apply
    the same rules (naive Bayes sets negative rows aside, feature assembly
    fails on nulls), so only good rows reach a model.
    """
    table = income_classes(spark, tables_dir)
    bad_label = ~F.coalesce(F.col(LABEL).isin(0, 1, 2), F.lit(False))
    first_null = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in CLASSIFICATION_FEATURES])
    first_negative = F.coalesce(*[F.when(F.col(c) < 0, F.lit(c)) for c in CLASSIFICATION_FEATURES])
    reason = (
        F.when(bad_label, "label").when(first_null.isNotNull(), "null_feature")
        .when(first_negative.isNotNull(), "negative_feature")
    )
    feature = F.when(bad_label, F.lit(None)).otherwise(F.coalesce(first_null, first_negative))
    quarantined = table.select(KEY, reason.alias("reason"), feature.cast("string").alias("feature")).where(
        F.col("reason").isNotNull()
    )
    path = job_path(spark, tables_dir, "tables", "quarantined_inputs")
    quarantined.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


VALIDATE_MODEL_INPUTS_SQL = f"""
WITH r AS (SELECT row_id, coalesce(income IN (0, 1, 2), false) AS ok_label,
  coalesce({', '.join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in CLASSIFICATION_FEATURES)}) AS first_null,
  coalesce({', '.join(f"CASE WHEN {c} < 0 THEN '{c}' END" for c in CLASSIFICATION_FEATURES)}) AS first_negative
  FROM income_classes)
SELECT row_id,
  CASE WHEN NOT ok_label THEN 'label' WHEN first_null IS NOT NULL THEN 'null_feature'
       WHEN first_negative IS NOT NULL THEN 'negative_feature' END AS reason,
  CASE WHEN NOT ok_label THEN NULL ELSE coalesce(first_null, first_negative) END AS feature
FROM r WHERE NOT ok_label OR first_null IS NOT NULL OR first_negative IS NOT NULL
"""


def bayes_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows a multinomial naive Bayes model can take: no negative feature."""
    return income_classes(spark, tables_dir).where(~negative_feature(CLASSIFICATION_FEATURES))


def naive_bayes_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log priors (feature null) and log likelihoods of naive Bayes with smoothing 1.0."""
    model = fit_naive_bayes(bayes_rows(spark, tables_dir), LABEL, CLASSIFICATION_FEATURES, 1.0)
    return model.to_frame(spark)


_NON_NEGATIVE_SQL = " AND ".join(f"{c} >= 0" for c in CLASSIFICATION_FEATURES)
_D = len(CLASSIFICATION_FEATURES)
NAIVE_BAYES_FIT_SQL = f"""
WITH r AS (SELECT * FROM income_classes WHERE {_NON_NEGATIVE_SQL}),
c AS (SELECT income, count(*) AS n, {', '.join(f'sum({f})::DOUBLE AS s_{f}' for f in CLASSIFICATION_FEATURES)},
             {' + '.join(f'sum({f})' for f in CLASSIFICATION_FEATURES)} AS total FROM r GROUP BY income),
k AS (SELECT count(*) AS k, sum(n) AS n_all FROM c)
SELECT income::INT AS class, NULL::VARCHAR AS feature, ln((n + 1.0) / (n_all + k * 1.0)) AS log_prob FROM c, k
""" + "".join(
    f"UNION ALL SELECT income::INT, '{f}', ln((s_{f} + 1.0) / (total + {_D} * 1.0)) FROM c\n"
    for f in CLASSIFICATION_FEATURES
)


def naive_bayes_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted income class of every valid row under the model of naive_bayes_fit."""
    rows = bayes_rows(spark, tables_dir)
    model = fit_naive_bayes(rows, LABEL, CLASSIFICATION_FEATURES, 1.0)
    return rows.select(KEY, model.predict().cast("int").alias("prediction"))


NAIVE_BAYES_PREDICT_SQL = f"""
WITH m AS ({NAIVE_BAYES_FIT_SQL}),
pri AS (SELECT class, log_prob FROM m WHERE feature IS NULL),
lik AS (SELECT class, feature, log_prob FROM m WHERE feature IS NOT NULL),
r AS (SELECT * FROM income_classes WHERE {_NON_NEGATIVE_SQL}),
x AS (UNPIVOT r ON {', '.join(CLASSIFICATION_FEATURES)} INTO NAME feature VALUE v),
s AS (SELECT x.row_id, lik.class, sum(x.v * lik.log_prob) AS s FROM x JOIN lik USING (feature) GROUP BY ALL),
t AS (SELECT s.row_id, s.class, s.s + pri.log_prob AS score FROM s JOIN pri USING (class))
SELECT row_id, arg_max(class, (score, -class))::INT AS prediction FROM t GROUP BY row_id
"""


def feature_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy of naive Bayes (smoothing 1.0) without each feature group, and its change.

    Groups: every single feature and the five campaign flags together, plus
    'none'. All 25 models come from one aggregation of training sums, and
    all of them score the test rows in one pass (see bayes.ablation_predictions).
    """
    rows = sampling.train_test_split(bayes_rows(spark, tables_dir), KEY, TRAIN_SHARE, SEED)
    features = CLASSIFICATION_FEATURES
    sums = {lab: (n, s) for _, lab, n, s in class_feature_sums(rows.where(F.col("part") == "train"), LABEL, features)}
    groups = [("none", [])] + [(f, [f]) for f in features] + [("accepted_cmp", CAMPAIGN_COLUMNS)]
    helpers, predictions = ablation_predictions(sums, features, [dropped for _, dropped in groups], 1.0)
    test = rows.where(F.col("part") == "test").select(LABEL, *features, *helpers)
    hits = [F.avg((pred == F.col(LABEL)).cast("double")).alias(f"a{i}") for i, pred in enumerate(predictions)]
    row = test.agg(*hits)
    return row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("group_name"),
                        F.col(f"a{i}").alias("accuracy"),
                        (F.col(f"a{i}") - F.col("a0")).alias("delta"),
                    )
                    for i, (name, _) in enumerate(groups)
                ]
            )
        ).alias("g")
    ).select("g.*")
