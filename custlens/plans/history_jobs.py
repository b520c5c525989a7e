"""What was known about each shopper on any past day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators.history import add_snapshots, read_history
from custlens.session import job_path
from custlens.sources.schemas import SHOPPER_COLUMNS, SHOPPERS_SCHEMA
from custlens.sources.tables import read_table

_ATTRIBUTES = [c for c in SHOPPER_COLUMNS if c not in ("id", "loaded_at")]


def history_path(spark: SparkSession, tables_dir: str) -> str:
    return job_path(spark, tables_dir, "shopper_history")


def shopper_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the feed to the stored history of shoppers and return it: one row per shopper and export.

    A row holds from `valid_from` up to, but not including, `valid_to`, which
    is null for the current record. Rows stored before stay as they are, so a
    rerun or a feed delivered in portions gives the same history.
    """
    path = history_path(spark, tables_dir)
    add_snapshots(read_table(spark, tables_dir, "shoppers"), path)
    rows = read_history(spark, path, SHOPPERS_SCHEMA)
    return rows.select("id", "version", F.col("loaded_at").alias("valid_from"), "valid_to", *_ATTRIBUTES)


def shoppers_on(history: DataFrame, moment: str) -> DataFrame:
    """The records of a shopper history that were current at a moment."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


# Of records that tie, the greatest by the remaining columns in table order.
SHOPPER_HISTORY_SQL = f"""
WITH snapshots AS (
  SELECT * FROM shoppers QUALIFY row_number() OVER (
    PARTITION BY id, loaded_at ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in _ATTRIBUTES)}) = 1
)
SELECT id, row_number() OVER w AS version, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to,
       {", ".join(_ATTRIBUTES)}
FROM snapshots WINDOW w AS (PARTITION BY id ORDER BY loaded_at)
"""
