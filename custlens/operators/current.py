"""Current record per key from a feed of snapshots, and repeated-record reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str = "id", order: str = "loaded_at") -> DataFrame:
    """One row per `key`: the row with the greatest `order`.

    Implemented as ``max(struct(order, <other columns>))`` grouped by key. The
    maximum is an ordinary aggregate, so Spark combines map-side before the
    shuffle: a key holding a third of all rows leaves each map task as a single
    row instead of landing whole in one reducer (a ``row_number`` window would
    sort all of them in one task). The remaining struct fields break ties
    deterministically, so reruns, reordering or repeated rows give the same
    result; exact copies collapse to one row.
    """
    others = [c for c in df.columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_best")
    return df.groupBy(key).agg(best).select(
        key, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c != key]
    )


def duplicate_report(df: DataFrame, key: str = "id", order: str = "loaded_at") -> DataFrame:
    """Per key occurring in more than one row: rows, distinct rows, copies, first and last load.

    Two aggregations, both combined map-side: first per (key, whole row), then
    per key. Rows compare equal field by field with null equal to null and NaN
    equal to NaN (Spark normalizes NaN in grouping keys); text compares exactly.
    """
    row = F.struct(*[F.col(c) for c in df.columns]).alias("_row")
    per_row = df.groupBy(F.col(key), row).agg(
        F.count(F.lit(1)).alias("_copies"), F.min(order).alias("_loaded")
    )
    return (
        per_row.groupBy(key)
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.min("_loaded").alias("first_loaded"),
            F.max("_loaded").alias("last_loaded"),
        )
        .where(F.col("n_rows") > 1)
        .select(
            key,
            F.col("n_rows").cast("bigint").alias("n_rows"),
            F.col("n_distinct").cast("bigint").alias("n_distinct"),
            (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("n_exact_copies"),
            "first_loaded",
            "last_loaded",
        )
    )
