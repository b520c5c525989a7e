"""Jobs against their reference SQL (run by DuckDB) on the small and the odd tables."""

import pytest

from custlens.plans import cluster_jobs as cj
from custlens.plans import evaluation_jobs as ej
from custlens.plans import monitoring_jobs as mj
from custlens.plans import feed_jobs as fj
from custlens.plans import history_jobs, order_jobs, rule_jobs
from custlens.plans import prepare_jobs as pj
from custlens.plans import sample_jobs as sj
from tests.conftest import tables
from tests.frames import assert_same, duck

CASES = [
    (fj.current_shoppers, fj.CURRENT_SHOPPERS_SQL, "id"),
    (fj.duplicate_shopper_report, fj.DUPLICATE_SHOPPER_REPORT_SQL, "id"),
    (fj.profile_shopper_columns, fj.PROFILE_COLUMNS_SQL, "column_name"),
    (fj.shopper_missing_report, fj.MISSING_REPORT_SQL, "column_name"),
    (fj.income_histogram, fj.INCOME_HISTOGRAM_SQL, "bin"),
    (fj.shopper_column_entropy, fj.COLUMN_ENTROPY_SQL, "column_name"),
    (fj.shopper_iqr_flags, fj.IQR_FLAGS_SQL, "id"),
    (fj.remove_outliers, fj.REMOVE_OUTLIERS_SQL, "id"),
    (fj.normalize_dates, fj.NORMALIZE_DATES_SQL, "dt_customer"),
    (fj.drop_constant_columns, fj.DROP_CONSTANT_COLUMNS_SQL, "column_name"),
    (fj.discretize_equal_width, fj.DISCRETIZE_EQUAL_WIDTH_SQL, "id"),
    (fj.discretize_equal_frequency, fj.DISCRETIZE_EQUAL_FREQUENCY_SQL, "id"),
    (fj.ordinal_encode, fj.ORDINAL_ENCODE_SQL, "id"),
    (fj.make_income_label, fj.MAKE_INCOME_LABEL_SQL, "id"),
    (fj.impute_missing, fj.IMPUTE_MISSING_SQL, "id"),
    (fj.campaign_acceptance_by_income, fj.CAMPAIGN_ACCEPTANCE_BY_INCOME_SQL, ["income", "campaign"]),
    (fj.enrolment_cohorts, fj.ENROLMENT_COHORTS_SQL, "enrolment_year"),
    (pj.prepare_classification_table, pj.PREPARE_CLASSIFICATION_TABLE_SQL, "id"),
    (pj.prepare_bayes_table, pj.PREPARE_BAYES_TABLE_SQL, "id"),
    (pj.prepare_clustering_table, pj.PREPARE_CLUSTERING_TABLE_SQL, "id"),
    (pj.prepare_new_records_with_fitted_stats, pj.PREPARE_NEW_RECORDS_WITH_FITTED_STATS_SQL, "id"),
    (sj.class_counts, sj.CLASS_COUNTS_SQL, "class"),
    (sj.min_class_size, sj.MIN_CLASS_SIZE_SQL, "min_size"),
    (sj.preview_rows, sj.PREVIEW_ROWS_SQL, "row_id"),
    (sj.limit_per_class, sj.LIMIT_PER_CLASS_SQL, "row_id"),
    (sj.balance_classes, sj.BALANCE_CLASSES_SQL, "row_id"),
    (sj.train_test_split, sj.TRAIN_TEST_SPLIT_SQL, "row_id"),
    (sj.kfold_assign, sj.KFOLD_ASSIGN_SQL, "row_id"),
    (sj.feature_vectors, sj.FEATURE_VECTORS_SQL, "row_id"),
    (sj.validate_model_inputs, sj.VALIDATE_MODEL_INPUTS_SQL, "row_id"),
    (sj.naive_bayes_fit, sj.NAIVE_BAYES_FIT_SQL, ["class", "feature"]),
    (sj.naive_bayes_predict, sj.NAIVE_BAYES_PREDICT_SQL, "row_id"),
    (ej.confusion_matrix, ej.CONFUSION_MATRIX_SQL, ["model", "label", "predicted"]),
    (ej.accuracy_by_model, ej.ACCURACY_BY_MODEL_SQL, "model"),
    (ej.per_class_metrics, ej.PER_CLASS_METRICS_SQL, ["model", "class"]),
    (ej.weighted_metrics, ej.WEIGHTED_METRICS_SQL, "model"),
    (ej.roc_curve, ej.ROC_CURVE_SQL, ["model", "class", "threshold"]),
    (ej.roc_auc, ej.ROC_AUC_SQL, ["model", "class"]),
    (ej.approx_roc_auc, ej.ROC_AUC_SQL, ["model", "class"]),
    (ej.compare_classifiers, ej.COMPARE_CLASSIFIERS_SQL, "model"),
    (ej.calibration_by_model, ej.CALIBRATION_BY_MODEL_SQL, ["model", "band"]),
    (cj.campaign_acceptance_by_segment, cj.CAMPAIGN_ACCEPTANCE_BY_SEGMENT_SQL,
     ["algorithm", "cluster", "income", "campaign"]),
    (cj.cluster_sizes, cj.CLUSTER_SIZES_SQL, ["algorithm", "cluster"]),
    (cj.cluster_centers, cj.CLUSTER_CENTERS_SQL, ["algorithm", "cluster", "feature"]),
    (cj.silhouette, cj.SILHOUETTE_SQL, "algorithm"),
    (cj.compare_clusterings, cj.COMPARE_CLUSTERINGS_SQL, "algorithm"),
    (cj.segment_profile, cj.SEGMENT_PROFILE_SQL, ["algorithm", "cluster", "income", "measure", "value"]),
    (cj.income_channel_profile, cj.INCOME_CHANNEL_PROFILE_SQL, ["income", "measure"]),
    (cj.mixture_component_summary, cj.MIXTURE_COMPONENT_SUMMARY_SQL, ["algorithm", "component", "feature"]),
    (cj.cluster_income_mix, cj.CLUSTER_INCOME_MIX_SQL, ["algorithm", "cluster", "income"]),
    (mj.feature_correlations, mj.FEATURE_CORRELATIONS_SQL, ["feature_a", "feature_b"]),
    (mj.feature_drift_report, mj.FEATURE_DRIFT_REPORT_SQL, ["month", "feature"]),
    (cj.clustering_agreement, cj.CLUSTERING_AGREEMENT_SQL, ["algorithm_a", "algorithm_b"]),
    (history_jobs.shopper_history, history_jobs.SHOPPER_HISTORY_SQL, ["id", "valid_from"]),
    (order_jobs.customer_table_from_orders, order_jobs.CUSTOMER_TABLE_FROM_ORDERS_SQL, "customer_id"),
    (rule_jobs.income_rules, rule_jobs.INCOME_RULES_SQL, ["traits", "income"]),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql, key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql, key):
    folder = tables(scale)
    assert_same(job(spark, folder), duck(sql, folder), key)
