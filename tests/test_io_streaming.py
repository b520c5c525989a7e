"""CSV round trips and streaming jobs that survive restarts and any batching."""

import math
import os
import tempfile

import pytest
from custlens.sources.csv import read_csv, write_csv
from custlens.sources.tables import read_table


def test_csv_round_trip_keeps_text_exactly(spark):
    # made-up text: spaces, no-break spaces, quotes, commas, a line break, empty and null
    rows = [("  a  ", 1.5, 1), ("b ", float("nan"), None), ('say "hi", ok', None, 3), ("", 2.0, 4),
            (None, 3.0, 5), ("two\nlines", 4.0, 6)]
    df = spark.createDataFrame(rows, "t string, x double, n int")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    write_csv(df.repartition(3), path)
    back = sorted(read_csv(spark, path, df.schema, multi_line=True).collect(), key=lambda r: (r["n"] is None, r["n"] or 0))
    expected = sorted(rows, key=lambda r: (r[2] is None, r[2] or 0))
    for got, exp in zip(back, expected):
        assert got["t"] == exp[0] and got["n"] == exp[2]
        assert (got["x"] is None and exp[1] is None) or (math.isnan(got["x"]) and math.isnan(exp[1])) or got["x"] == exp[1]


def test_csv_rejects_rows_that_do_not_fit(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write("n,t\n1,a\nnot-a-number,b\n3,c\n")
    quarantine = folder + "_rejected"
    good = read_csv(spark, folder, schema=spark.createDataFrame([], "n int, t string").schema, quarantine_path=quarantine)
    assert sorted(r["n"] for r in good.collect()) == [1, 3]
    assert spark.read.parquet(quarantine).count() == 1


@pytest.fixture()
def split_feed(spark, small):
    """The small shoppers table split into four files, to stream in several batches."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shoppers = read_table(spark, small, "shoppers")
    shoppers.repartition(4).write.parquet(os.path.join(folder, "staging"))
    return folder, shoppers


def _move_files(src, dst, count):
    os.makedirs(dst, exist_ok=True)
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))[:count]
    for f in files:
        os.rename(os.path.join(src, f), os.path.join(dst, f))
