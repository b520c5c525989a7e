"""Splits, folds and balancing: exact, reproducible and independent of partitioning."""

import random

import pytest
from pyspark.sql import functions as F

from custlens.operators import sampling


def _table(spark, n=3000, seed=1):
    rng = random.Random(seed)
    ids = rng.sample(range(10**9), n)
    return spark.createDataFrame([(i, rng.choice([0, 0, 0, 1, 1, 2])) for i in ids], "row_id bigint, income int")


def test_split_and_folds_ignore_partitioning(spark):
    df = _table(spark)
    a = {r["row_id"]: r["part"] for r in sampling.train_test_split(df).collect()}
    b = {r["row_id"]: r["part"] for r in sampling.train_test_split(df.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b and set(a.values()) == {"train", "test"}
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.66 < share < 0.74
    f1 = {r["row_id"]: r["fold"] for r in sampling.kfold_assign(df).collect()}
    f2 = {r["row_id"]: r["fold"] for r in sampling.kfold_assign(df.repartition(5)).collect()}
    assert f1 == f2 and set(f1.values()) == {0, 1, 2, 3, 4}


def test_balance_is_exact_and_stable(spark):
    df = _table(spark)
    rows = df.collect()
    sizes = {c: sum(r["income"] == c for r in rows) for c in (0, 1, 2)}
    m = min(sizes.values())
    got = sampling.balance_classes(df.repartition(6), "income", "row_id").collect()
    expected = set()
    for c in (0, 1, 2):
        expected |= {r["row_id"] for r in sorted((r for r in rows if r["income"] == c), key=lambda r: r["row_id"])[:m]}
    assert {r["row_id"] for r in got} == expected
    assert all(sum(r["income"] == c for r in got) == m for c in (0, 1, 2))


def test_limit_per_class_against_brute_force(spark):
    df = _table(spark, 500, seed=2)
    rows = df.collect()
    got = {r["row_id"] for r in sampling.limit_per_class(df, "income", 60, "row_id").collect()}
    expected = set()
    for c in (0, 1, 2):
        expected |= {r["row_id"] for r in sorted((r for r in rows if r["income"] == c), key=lambda r: r["row_id"])[:60]}
    assert got == expected


def test_single_row_class_and_empty_class(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "row_id bigint, income int")
    assert sorted(r["row_id"] for r in sampling.balance_classes(df, "income").collect()) == [1, 3]
    with pytest.raises(ValueError):
        sampling.balance_classes(df, "income", classes=[0, 1, 2])
    m = sampling.min_class_size(df, "income", (0, 1, 2)).first()
    assert (m["min_size"], m["smallest_class"]) == (0, 2)


def test_even_parts_are_bounded_by_rows(spark, monkeypatch):
    monkeypatch.setattr(sampling, "ROWS_PER_PART", 100)
    rows = spark.range(1000).coalesce(1)
    parts = sampling.even_parts(rows, "id").rdd.glom().map(lambda part: [row["id"] for row in part]).collect()
    assert len(parts) == 10 and max(map(len, parts)) < 200
    assert all(part == sorted(part) for part in parts) and sorted(sum(parts, [])) == list(range(1000))
    assert sampling.even_parts(rows.limit(150), "id").rdd.getNumPartitions() == 1
