"""Jobs over comma-separated tables with columns of the user's choice."""

import math
import random

import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from custlens.operators.ranking import number_rows
from custlens.operators.scaling import Scale
from custlens.plans.table_jobs import ResponsePaths, rank_responses, segment_table
from custlens.sources.csv import write_csv


def test_rows_are_numbered_in_order(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, 1, 1, 1, 2, 3]), n) for n in range(500)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(7)
    found = {row["b"]: row["position"] for row in number_rows(df, F.desc_nulls_last("a"), F.col("b")).collect()}
    order = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    assert [found[b] for _, b in order] == list(range(500))
    assert number_rows(df.limit(0), F.col("b")).count() == 0


def test_scaling_of_odd_columns(spark, tmp_path):
    df = spark.createDataFrame([(1.0, 5, None), (3.0, 5, None), (float("nan"), 5, None), (None, 5, None)], "a double, b int, c int")
    Scale.learn(df, ["a", "b", "c"]).save(spark, str(tmp_path / "scale"))
    scale = Scale.load(spark, str(tmp_path / "scale"))
    rows = df.select(*[scale.scaled(c).alias(c) for c in df.columns]).collect()
    assert [row["a"] for row in rows] == pytest.approx([-(0.5**0.5), 0.5**0.5, 0, 0])
    assert all(row["b"] == row["c"] == 0 for row in rows)


def test_segments_of_a_table(spark, tmp_path):
    # Three made-up kinds of machine; their output in watts would hide the other column without scaling.
    rng = random.Random(2)
    kinds = [(100, 1), (100, 9), (90_000, 5)]
    rows = [(f"m{n}", kinds[n % 3][0] + rng.random(), kinds[n % 3][1] + rng.random(), 7, n % 3) for n in range(90)]
    table = spark.createDataFrame(rows, "serial string, watts double, age double, `fixed.value` int, kind int")
    path, out = str(tmp_path / "machines"), str(tmp_path / "segments")
    write_csv(table.drop("kind"), path)
    found = segment_table(spark, path, "serial", "age", out).collect()
    ages = {row["cluster"]: row["center"] for row in found if row["feature"] == "age"}
    assert ages[0] < 2.1 < ages[1] < 6.1 < ages[2]
    assert len(found) == 9 and {row["size"] for row in found} == {30}
    assert 0.9 < found[0]["silhouette"] <= 1 and len({row["silhouette"] for row in found}) == 1
    kinds_found = spark.read.parquet(out).join(table, "serial").groupBy("cluster", "kind").count().collect()
    assert sorted(tuple(row) for row in kinds_found) == [(0, 0, 30), (1, 2, 30), (2, 1, 30)]
    with pytest.raises(ValueError, match="serial"):
        segment_table(spark, path, "age", "watts", out)


def test_best_scored_rows_hold_the_responses(spark, tmp_path):
    rng = random.Random(3)
    rows = []
    for n in range(1205):
        calls, noise = rng.randint(0, 9), rng.random()
        rows.append((n, int(calls > 7 or noise > 0.97), calls, None if n % 50 == 0 else rng.random()))
    path = str(tmp_path / "clients")
    write_csv(spark.createDataFrame(rows, "client int, bought int, `calls.made` int, score double"), path)
    keep = ResponsePaths(*(str(tmp_path / name) for name in ("model", "means", "scores")))
    found = rank_responses(spark, path, "client", "bought", keep, parts=7).collect()
    scores = {row["client"]: row["probability"] for row in spark.read.parquet(keep.scores).collect()}
    bought = {client: label for client, label, _, _ in rows}
    order = sorted(scores, key=lambda client: (-scores[client], client))
    sizes = [len(order) // 7 + (part < len(order) % 7) for part in range(7)]
    assert [row["n"] for row in found] == sizes
    total, start = sum(bought[client] for client in order), 0
    for row, size in zip(found, sizes, strict=True):
        start += size
        assert math.isclose(row["captured"], sum(bought[client] for client in order[:start]) / total)
    assert found[1]["captured"] > 0.7 and found[-1]["captured"] == 1
    assert RandomForestClassificationModel.load(keep.model).numFeatures == 2
