"""Raw shopper feed -> model-ready tables.

One pipeline serves classification, naive Bayes and clustering: current
record per id, enrolment dates normalized, means and modes filled, category
text matched to ranks, rows beyond 3 IQR on income or year of birth removed,
year of birth and income cut into three equal-width bins. Statistics are
fitted once on current records (or on an older slice of them) and applied as
literals, so new records are prepared exactly like the old ones.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.dates import parse_mixed_date
from custlens.operators.prepare import FILLED_INT_COLUMNS, PreparationStats, apply_preparation, fit_preparation
from custlens.plans.feed_jobs import CURRENT_SHOPPERS_SQL, category_lookups, read_current
from custlens.session import job_path, materialize
from custlens.sources.schemas import CLASSIFICATION_FEATURES

log = logging.getLogger(__name__)

# Exports loaded from this day on are "new" shoppers: preparation statistics
# are fitted on the records loaded before it and applied unchanged to the rest.
NEW_RECORDS_FROM = "2024-07-01"


def prepared_records(spark: SparkSession, tables_dir: str, task: str = "classification") -> DataFrame:
    """Current records prepared with statistics fitted on themselves (not yet written)."""
    current = read_current(spark, tables_dir, materialized=True)
    lookups = category_lookups(spark, tables_dir)
    stats = fit_preparation(current, lookups)
    records = current.withColumn("dt_customer", parse_mixed_date(F.col("dt_customer")))
    return apply_preparation(records, stats, lookups, task=task)


def _write_and_read(df: DataFrame, tables_dir: str, name: str) -> DataFrame:
    spark = df.sparkSession
    path = job_path(spark, tables_dir, "tables", name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def prepare_classification_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared classification table (id, 23 features, income label 0..2), written and read back."""
    return _write_and_read(prepared_records(spark, tables_dir), tables_dir, "prepared_classification")


def negative_feature(columns) -> F.Column:
    """True when any of `columns` is negative."""
    out = F.lit(False)
    for c in columns:
        out = out | F.coalesce(F.col(c) < 0, F.lit(False))
    return out


def prepare_bayes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared classification rows with no negative feature (multinomial naive Bayes input).

    The number of rows removed for negatives is logged and written beside the
    table.
    """
    prepared = materialize(prepared_records(spark, tables_dir))
    bad = negative_feature(CLASSIFICATION_FEATURES)
    removed = prepared.where(bad).count()
    log.info("prepare_bayes_table: %d rows removed for negative features", removed)
    spark.createDataFrame([(int(removed),)], "rows_removed bigint").write.mode("overwrite").parquet(
        job_path(spark, tables_dir, "tables", "prepared_bayes_removed")
    )
    return _write_and_read(prepared.where(~bad), tables_dir, "prepared_bayes")


def prepare_clustering_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared clustering table (id and 19 features, income class among them)."""
    return _write_and_read(prepared_records(spark, tables_dir, task="clustering"), tables_dir, "prepared_clustering")


def fit_new_record_stats(spark: SparkSession, tables_dir: str, stats_path: str) -> tuple[DataFrame, dict]:
    """Fit preparation statistics on current records loaded before NEW_RECORDS_FROM and save them.

    Returns the newer current records (the apply set) and the category lookups.
    """
    current = read_current(spark, tables_dir, materialized=True)
    lookups = category_lookups(spark, tables_dir)
    is_old = F.col("loaded_at") < F.lit(NEW_RECORDS_FROM).cast("timestamp_ntz")
    fit_set = materialize(current.where(is_old))
    fit_preparation(fit_set, lookups).save(spark, stats_path)
    return current.where(~is_old), lookups


def prepare_with_saved_stats(records: DataFrame, stats_path: str, lookups: dict) -> DataFrame:
    """Prepare records with statistics loaded from `stats_path`; nothing is refitted."""
    stats = PreparationStats.load(records.sparkSession, stats_path)
    records = records.withColumn("dt_customer", parse_mixed_date(F.col("dt_customer")))
    return apply_preparation(records, stats, lookups)


def prepare_new_records_with_fitted_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newer shoppers prepared with statistics fitted on older ones and saved as a table."""
    stats_path = job_path(spark, tables_dir, "models", "new_record_stats")
    new_records, lookups = fit_new_record_stats(spark, tables_dir, stats_path)
    prepared = prepare_with_saved_stats(new_records, stats_path, lookups)
    return prepared.select("id", "year_birth_bin", "education", "marital_status", "income")


def _prepare_sql(fit_filter: str = "TRUE", apply_filter: str = "TRUE") -> str:
    """Preparation as plain SQL: statistics from the `fit_filter` current records,
    applied to the `apply_filter` ones; the tests compare the jobs above with it."""
    fold = "lower(trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)))"
    int_means = ", ".join(f"round(avg({c}))::INT AS m_{c}" for c in FILLED_INT_COLUMNS)
    int_fills = ", ".join(f"coalesce(r.{c}, m.m_{c})::INT AS {c}" for c in FILLED_INT_COLUMNS)
    return f"""
WITH cur AS ({CURRENT_SHOPPERS_SQL}),
coded AS (SELECT cur.*, e.rank AS e_code, s.rank AS s_code FROM cur
  LEFT JOIN category_orders e ON e.attribute = 'education' AND lower(e.value) = {fold.format(c='cur.education')}
  LEFT JOIN category_orders s ON s.attribute = 'marital_status' AND lower(s.value) = {fold.format(c='cur.marital_status')}),
fit AS (SELECT * FROM coded WHERE {fit_filter}),
m AS (SELECT avg(CASE WHEN isnan(income) THEN NULL ELSE income END) AS m_income,
             round(avg(year_birth))::INT AS m_year_birth, {int_means} FROM fit),
me AS (SELECT e_code AS mode FROM fit WHERE e_code IS NOT NULL GROUP BY e_code ORDER BY count(*) DESC, e_code LIMIT 1),
ms AS (SELECT s_code AS mode FROM fit WHERE s_code IS NOT NULL GROUP BY s_code ORDER BY count(*) DESC, s_code LIMIT 1),
filled AS (SELECT r.id, r.loaded_at, r.__fit,
    CASE WHEN r.income IS NULL OR isnan(r.income) THEN m.m_income ELSE r.income END AS income,
    coalesce(r.year_birth, m.m_year_birth)::INT AS year_birth,
    coalesce(r.e_code, (SELECT mode FROM me))::INT AS education,
    coalesce(r.s_code, (SELECT mode FROM ms))::INT AS marital_status, {int_fills}
  FROM (SELECT *, {fit_filter} AS __fit, {apply_filter} AS __apply FROM coded) r, m WHERE r.__fit OR r.__apply),
q AS (SELECT quantile_cont(income, 0.25) AS i1, quantile_cont(income, 0.75) AS i3,
             quantile_cont(year_birth, 0.25) AS y1, quantile_cont(year_birth, 0.75) AS y3 FROM filled WHERE __fit),
kept AS (SELECT f.* FROM filled f, q
  WHERE f.income >= i1 - 3 * (i3 - i1) AND f.income <= i3 + 3 * (i3 - i1)
    AND f.year_birth >= y1 - 3 * (y3 - y1) AND f.year_birth <= y3 + 3 * (y3 - y1)),
rng AS (SELECT min(income) AS il, max(income) AS ih, min(year_birth) AS yl, max(year_birth) AS yh FROM kept WHERE __fit)
SELECT k.*,
  ((k.year_birth > yl + 1 * (yh - yl) / 3)::INT + (k.year_birth > yl + 2 * (yh - yl) / 3)::INT)::INT AS year_birth_bin,
  ((k.income > il + 1 * (ih - il) / 3)::INT + (k.income > il + 2 * (ih - il) / 3)::INT)::INT AS income_class
FROM kept k, rng WHERE {apply_filter.replace('loaded_at', 'k.loaded_at')}
"""


_PREPARED_COLUMNS = ["id"] + [c if c != "income" else "income_class AS income" for c in CLASSIFICATION_FEATURES + ["income"]]

PREPARE_CLASSIFICATION_TABLE_SQL = (
    "SELECT " + ", ".join(_PREPARED_COLUMNS) + f" FROM ({_prepare_sql()})"
)
PREPARE_BAYES_TABLE_SQL = (
    "SELECT " + ", ".join(_PREPARED_COLUMNS) + f" FROM ({_prepare_sql()}) WHERE "
    + " AND ".join(f"{c} >= 0" for c in CLASSIFICATION_FEATURES)
)
PREPARE_CLUSTERING_TABLE_SQL = (
    "SELECT id, year_birth_bin, education, marital_status, income_class AS income, "
    + ", ".join(c for c in CLASSIFICATION_FEATURES if c not in ("year_birth_bin", "education", "marital_status")
                and not c.startswith("accepted_cmp"))
    + f" FROM ({_prepare_sql()})"
)
PREPARE_NEW_RECORDS_WITH_FITTED_STATS_SQL = (
    "SELECT id, year_birth_bin, education, marital_status, income_class AS income FROM ("
    + _prepare_sql(f"loaded_at < TIMESTAMP '{NEW_RECORDS_FROM}'", f"loaded_at >= TIMESTAMP '{NEW_RECORDS_FROM}'")
    + ")"
)
