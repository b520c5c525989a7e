"""Comma-separated files with a header, read under a declared schema.

Text is written and read exactly: no trimming of leading or trailing white
space, empty strings stay distinct from nulls (a quoted empty field versus an
empty unquoted one), and timestamps keep microseconds. Rows that do not fit
the declared schema are set aside with their raw text instead of being
silently turned into nulls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CORRUPT = "_corrupt_record"
# Null is written as an empty unquoted field and an empty string as "". When
# reading, the parser hands this marker back for empty unquoted fields; any
# other marker would make Spark turn a quoted empty string into null as well.
_READ_NULL_MARK = "\u0000"

_COMMON = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "nanValue": "NaN",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV files with a header, replacing whatever `path` held."""
    df.write.mode("overwrite").options(**_COMMON).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, quarantine_path: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header under `schema` (types inferred only when no schema is given).

    Rows whose fields do not parse under the schema are written, with their
    raw text, to `quarantine_path` when given and left out of the result.
    `multi_line` allows quoted fields holding line breaks, at the price of one task per file.
    """
    reader = spark.read.options(**_COMMON).option("multiLine", str(multi_line).lower()).option(
        "nullValue", _READ_NULL_MARK
    )
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    raw = (
        reader.schema(with_corrupt)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .csv(path)
    )
    if quarantine_path is not None:
        raw.where(F.col(CORRUPT).isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    return raw.where(F.col(CORRUPT).isNull()).select(*[f.name for f in schema.fields])
