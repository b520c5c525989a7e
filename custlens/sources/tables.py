"""Read the shopper tables from a folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from custlens.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table `name` inside `tables_dir` (one Parquet file or folder per table)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table under its declared schema.

    The declared schema is applied at the scan, so Spark never samples files to
    guess types and column pruning reaches the Parquet reader.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
