"""Physical plans: no row-at-a-time Python, map-side combining before shuffles, pruned scans."""

import re

from custlens.operators import trees
from custlens.operators.current import latest_per_key
from custlens.plans import evaluation_jobs, feed_jobs, sample_jobs
from custlens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_records_combine_before_the_shuffle(spark, small):
    plan = _plan(latest_per_key(read_table(spark, small, "shoppers")))
    assert "partial_max" in plan
    exchange = plan.index("Exchange")
    assert plan.index("partial_max") > exchange  # the partial aggregate sits below (after) the exchange line
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(sample_jobs.class_counts(spark, small))
    assert "ReadSchema: struct<income:int>" in plan
    plan = _plan(evaluation_jobs.accuracy_by_model(spark, small))
    assert "ReadSchema: struct<model:string,label:int,prediction:double>" in plan


def test_core_jobs_stay_in_the_jvm(spark, small):
    for df in (
        feed_jobs.duplicate_shopper_report(spark, small),
        sample_jobs.naive_bayes_predict(spark, small),
        evaluation_jobs.roc_auc(spark, small),
        sample_jobs.balance_classes(spark, small),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_balance_has_no_single_partition_window(spark, small):
    plan = _plan(sample_jobs.balance_classes(spark, small))
    assert "Window" not in plan and "SinglePartition" not in plan


def test_income_jobs_read_no_column_after_income(spark, small):
    plan = _plan(feed_jobs.read_current(spark, small, up_to="income"))
    scanned = next(line for line in plan.splitlines() if "FileScan" in line)
    columns = re.search(r"FileScan parquet \[(.*?)\]", scanned).group(1)
    assert re.sub(r"#\d+L?", "", columns) == "id,year_birth,education,marital_status,income,loaded_at"


def test_forest_votes_need_no_python(spark):
    rows = spark.range(60).selectExpr("cast(id % 3 as int) as label", "cast(id % 7 as double) as a", "cast(id as double) as b")
    data = trees.assemble(rows, ["a", "b"], "label")
    plan = _plan(trees.forest_votes(trees.fit_forest(data, num_trees=3), data, ["a", "b"]))
    assert "Python" not in plan and "from_json" not in plan
