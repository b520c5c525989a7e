"""Current records, duplicate reports, text folding, dates and imputation."""

import datetime
import math

from pyspark.sql import functions as F

from custlens.functions.bins import cuts_below
from custlens.functions.text import fold_text
from custlens.operators.current import duplicate_report, latest_per_key
from custlens.operators.prepare import PreparationStats, category_lookup, encode_category, fill_and_encode
from custlens.operators.profile import approx_distinct_counts

T = datetime.datetime


def _feed(spark):
    # made-up snapshots: a re-export, an exact copy, a tie on loaded_at, NaN and null values
    rows = [
        (1, 10.0, "a", T(2024, 1, 1)),
        (1, 11.0, "b", T(2024, 3, 1)),
        (1, 11.0, "b", T(2024, 3, 1)),
        (1, 9.0, "c", T(2024, 2, 1)),
        (2, float("nan"), None, T(2024, 1, 5)),
        (3, 1.0, "x", T(2024, 4, 1)),
        (3, 2.0, "y", T(2024, 4, 1)),
        (4, None, " Graduate ", T(2024, 5, 1)),
    ]
    return spark.createDataFrame(rows, "id bigint, income double, education string, loaded_at timestamp_ntz")


def test_latest_per_key(spark):
    got = {r["id"]: r for r in latest_per_key(_feed(spark)).collect()}
    assert len(got) == 4
    assert (got[1]["income"], got[1]["education"]) == (11.0, "b")
    assert math.isnan(got[2]["income"]) and got[2]["education"] is None
    assert got[3]["loaded_at"] == T(2024, 4, 1) and got[3]["income"] in (1.0, 2.0)
    shuffled = latest_per_key(_feed(spark).union(_feed(spark)).repartition(5)).collect()
    assert sorted(map(repr, shuffled)) == sorted(map(repr, got.values()))


def test_duplicate_report(spark):
    got = {r["id"]: r for r in duplicate_report(_feed(spark)).collect()}
    assert set(got) == {1, 3}
    assert (got[1]["n_rows"], got[1]["n_distinct"], got[1]["n_exact_copies"]) == (4, 3, 1)
    assert (got[1]["first_loaded"], got[1]["last_loaded"]) == (T(2024, 1, 1), T(2024, 3, 1))
    assert (got[3]["n_rows"], got[3]["n_distinct"]) == (2, 2)


def test_fold_text_and_category_codes(spark):
    cats = spark.createDataFrame([("education", "Basic", 0), ("education", "Graduate", 2)], "attribute string, value string, rank int")
    lookup = category_lookup(cats, "education")
    df = spark.createDataFrame([("  GRADUATE ",), ("basic",), ("Other",), (None,), ("",)], "e string")
    got = [r["c"] for r in df.select(encode_category(F.col("e"), lookup).alias("c")).collect()]
    assert got == [2, 0, None, None, None]
    assert df.select(fold_text(F.col("e")).alias("f")).first()["f"] == "graduate"


def test_integer_mean_fill_is_not_truncated(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "year_birth int")
    exact = PreparationStats(means={"year_birth": 1.5}, round_ints=False)
    rounded = PreparationStats(means={"year_birth": 1.5}, round_ints=True)
    assert [r[0] for r in fill_and_encode(df, exact, {}).collect()] == [1.0, 2.0, 1.5]
    assert [r[0] for r in fill_and_encode(df, rounded, {}).collect()] == [1, 2, 2]


def test_bins_closed_on_the_right(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (1.5,), (2.0,), (3.0,), (None,), (float("nan"),)], "v double")
    got = [r["b"] for r in df.select(cuts_below(F.col("v"), [1.0, 2.0]).alias("b")).collect()]
    assert got == [0, 0, 1, 1, 2, None, None]


def test_approximate_distinct_counts_empty_text(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,), ("a",)], "t string")
    assert approx_distinct_counts(df).first()["n_distinct_approx"] == 3
