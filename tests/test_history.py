"""Histories of snapshots: portions in any order, late rows, a key that fills several ranges."""

from datetime import datetime, timedelta

from custlens.operators.history import add_snapshots, read_history
from custlens.plans.history_jobs import shopper_history, shoppers_on
from custlens.plans.feed_jobs import read_current
from custlens.session import latest_version

START = datetime(2024, 1, 1)
DDL = "id long, mood string, loaded_at timestamp_ntz"


def _rows(pairs):
    return [(key, f"m{day % 3}", START + timedelta(days=day)) for key, day in pairs]


def _expected(rows):
    """The history by its definition."""
    found = []
    for key in {row[0] for row in rows}:
        days = sorted({row[2] for row in rows if row[0] == key})
        for place, day in enumerate(days):
            mood = max(row[1] for row in rows if row[0] == key and row[2] == day)
            found.append((key, mood, day, place + 1, days[place + 1] if place + 1 < len(days) else None))
    return sorted(found, key=lambda row: row[:3])


def _stored(spark, folder):
    schema = spark.createDataFrame([], DDL).schema
    return sorted((tuple(row) for row in read_history(spark, folder, schema).collect()), key=lambda row: row[:3])


def test_portions_in_any_order_give_one_history(spark, tmp_path):
    # One key holds most rows, so it lies in several sorted ranges.
    rows = _rows([(7, day) for day in range(300)] + [(key, day) for key in range(20) for day in (5, 1, 9)])
    rows += rows[:40] + [(7, "m9", START)]
    for name, portions in {"whole": [rows], "parts": [rows[200:], rows[:90], [], rows[90:200]]}.items():
        folder = str(tmp_path / name)
        for portion in portions:
            add_snapshots(spark.createDataFrame(portion, DDL), folder, buckets=4)
        assert _stored(spark, folder) == _expected(rows)


def test_only_buckets_with_new_rows_are_written(spark, tmp_path):
    folder = str(tmp_path / "history")
    add_snapshots(spark.createDataFrame(_rows((key, 1) for key in range(100)), DDL), folder, buckets=8)
    before = dict(spark.read.parquet(f"{latest_version(spark, folder)}/buckets").collect())
    add_snapshots(spark.createDataFrame(_rows([(3, 0)]), DDL), folder, buckets=8)
    after = dict(spark.read.parquet(f"{latest_version(spark, folder)}/buckets").collect())
    assert before.keys() == after.keys()
    assert sum(before[bucket] != after[bucket] for bucket in after) == 1


def test_empty_history(spark, tmp_path):
    folder = str(tmp_path / "none")
    add_snapshots(spark.createDataFrame([(None, "m", START), (1, "m", None)], DDL), folder)
    assert _stored(spark, folder) == []


def test_state_on_a_day(spark, small):
    history = shopper_history(spark, small)
    now = shoppers_on(history, "2100-01-01")
    assert now.count() == now.select("id").distinct().count() == read_current(spark, small).count()
    assert shoppers_on(history, "1990-01-01").count() == 0
