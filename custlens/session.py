"""Where jobs keep their durable outputs.

Jobs write prepared tables, saved models, streaming checkpoints and
checkpointed intermediates under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the SparkContext checkpoint folder). Nothing is
written to a machine-local temporary folder.
"""

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "custlens needs a shared folder for durable outputs: "
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable location for a named output; jobs overwrite it on rerun."""
    return "/".join([work_root(spark), "custlens", *parts])


def dataset_key(tables_dir: str) -> str:
    """Short stable name of an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]


def job_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A stable location for a named output of a job over `tables_dir`; jobs overwrite it on rerun."""
    return output_path(spark, dataset_key(tables_dir), *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused location for one run of a job."""
    return output_path(spark, *parts, uuid.uuid4().hex)


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write `df` as a Parquet table in the shared folder and return a DataFrame reading it.

    Used before a table is reused by many jobs (tuning folds, repeated
    statistics): the lineage is cut, so a lost executor costs a re-read of
    the written files instead of a recomputation of the upstream plan, the
    plan is computed exactly once, and later reads prune columns.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "intermediate", name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def new_version(folder: str) -> str:
    """Where to write the next version of outputs that belong together; readers don't see it yet."""
    return f"{folder}/versions/{time.time_ns():020d}-{uuid.uuid4().hex}"


def publish_version(spark: SparkSession, version: str) -> None:
    """Make a completely written version the latest one.

    Its name appears in the folder of published versions in one step, so a
    reader finds either all outputs of a version or those of the one before.
    """
    folder, name = version.split("/versions/")
    p, fs = _fs_path(spark, f"{folder}/published/{name}")
    fs.create(p, True).close()


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The last version published in a folder, or None."""
    p, fs = _fs_path(spark, f"{folder}/published")
    names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
    return f"{folder}/versions/{max(names)}" if names else None
