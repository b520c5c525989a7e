"""Dated history per key: every snapshot with the period in which it was the current one.

The stored history is dealt into buckets by key. New snapshots, late ones
included, may close or split any period of their keys, so only the buckets
that hold those keys are read and written again; the other buckets keep their
files. Each addition is published as one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from custlens.session import latest_version, materialize, new_version, publish_version

BUCKETS = 64


def snapshots(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key and `order`, the greatest of those that tie; rows without either are left out."""
    others = [c for c in df.columns if c not in (key, order)]
    kept = df.where(F.col(key).isNotNull() & F.col(order).isNotNull())
    best = F.max(F.struct(*others)).alias("_best")
    return kept.groupBy(key, order).agg(best).select(key, order, "_best.*").select(df.columns)


def with_periods(rows: DataFrame, key: str, order: str, bucket: str) -> DataFrame:
    """Add `version` (from 1) and `valid_to` (the key's next `order`, null for its last) to distinct snapshots.

    Rows are sorted into ranges by their key's bucket, key and `order`, so the
    many snapshots of one key spread over several tasks, and a range lies in few
    buckets. A key that goes on in the next range is one of its range's ends;
    what such keys carry over is at most two rows per range.
    """
    spark = rows.sparkSession
    ranged = rows.repartitionByRange(bucket, key, order).withColumn("_part", F.spark_partition_id())
    rows = materialize(ranged, "history_ranges")
    place = F.struct(bucket, key)
    ends = rows.groupBy("_part").agg(F.min(place).alias("first"), F.max(place).alias("last")).orderBy("_part").collect()
    split = {(before["last"][key],) for before, after in zip(ends, ends[1:]) if before["last"] == after["first"]}
    split_keys = spark.createDataFrame(sorted(split), StructType([rows.schema[key]]))
    along = Window.partitionBy(key).orderBy("_part")
    carried = (
        rows.join(F.broadcast(split_keys), key)
        .groupBy(key, "_part")
        .agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("first"))
        .select(
            key,
            "_part",
            F.sum("n").over(along.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
            F.lead("first").over(along).alias("_next"),
        )
    )
    inside = Window.partitionBy("_part", key).orderBy(order)
    numbered = rows.repartition("_part").select(
        "*", F.row_number().over(inside).alias("_place"), F.lead(order).over(inside).alias("_follower")
    )
    version = (F.col("_place") + F.coalesce("_before", F.lit(0))).cast("long")
    return (
        numbered.join(F.broadcast(carried), [key, "_part"], "left")
        .withColumns({"version": version, "valid_to": F.coalesce("_follower", "_next")})
        .drop("_part", "_place", "_follower", "_before", "_next")
    )


def _bucket_folders(spark: SparkSession, folder: str) -> dict[int, str]:
    """Where the latest version keeps each bucket."""
    version = latest_version(spark, folder)
    return {} if version is None else dict(spark.read.parquet(f"{version}/buckets").collect())


def add_snapshots(new: DataFrame, folder: str, key: str = "id", order: str = "loaded_at", buckets: int = BUCKETS) -> None:
    """Add snapshots to the history kept in `folder`; their order and repetition make no difference.

    `buckets` must stay the same for a folder, which takes one writer at a
    time. Snapshots have no columns named bucket, version or valid_to.
    """
    spark = new.sparkSession
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    rows = materialize(snapshots(new, key, order).withColumn("bucket", bucket), "snapshots")
    touched = {row["bucket"] for row in rows.select("bucket").distinct().collect()}
    stored = _bucket_folders(spark, folder)
    known = [stored[number] for number in sorted(touched & stored.keys())]
    if known:
        old = spark.read.schema(rows.drop("bucket").schema).parquet(*known).withColumn("bucket", bucket)
        rows = snapshots(rows.unionByName(old), key, order)
    version = new_version(folder)
    with_periods(rows, key, order, "bucket").write.partitionBy("bucket").parquet(f"{version}/rows")
    stored |= {number: f"{version}/rows/bucket={number}" for number in touched}
    spark.createDataFrame(sorted(stored.items()), "bucket int, folder string").coalesce(1).write.parquet(f"{version}/buckets")
    publish_version(spark, version)


def read_history(spark: SparkSession, folder: str, schema: StructType, order: str = "loaded_at") -> DataFrame:
    """The latest version of a history of snapshots with the given schema: its columns, `version` and `valid_to`."""
    schema = StructType([*schema.fields]).add("version", "long").add("valid_to", schema[order].dataType)
    folders = sorted(_bucket_folders(spark, folder).values())
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
