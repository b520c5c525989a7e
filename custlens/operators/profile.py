"""Column profiles: basic facts, missing values, histograms, entropy, distinct counts.

Wide statistics are one aggregation over all columns (one row out, no
shuffle of data). Distinct counts and entropies need the value distribution
of every column: the table is unpivoted to (column, value) and counted per
value with a map-side combined aggregation, so a column with few values
costs almost nothing and a column with many values spreads over the cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlens.functions.bins import cuts_below, equal_width_cuts
from custlens.operators.quantiles import present

# Precision of the HyperLogLog sketches used for approximate distinct counts:
# 2**14 buckets, a relative standard error near 0.8%.
HLL_LG_CONFIG_K = 14


def _is_floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def _missing(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    return col.isNull() | F.isnan(col) if _is_floating(df, c) else col.isNull()


def _present(df: DataFrame, c: str) -> Column:
    return present(F.col(c)) if _is_floating(df, c) else F.col(c)


def _unpivot_rows(row_values: list[tuple[str, Column]]) -> Column:
    """An array of (column_name, value) structs to explode into long form."""
    return F.array(*[F.struct(F.lit(name).alias("column_name"), v.alias("value")) for name, v in row_values])


def profile_columns(df: DataFrame, columns) -> DataFrame:
    """Per column: rows, missing (null, and NaN for floating columns), distinct present
    values, min, max, mean and sample standard deviation of present values as doubles."""
    columns = list(columns)
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        v = _present(df, c).cast("double")
        exprs += [
            F.count_if(_missing(df, c)).alias(f"m{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
            F.avg(v).alias(f"mu{i}"),
            F.stddev_samp(v).alias(f"sd{i}"),
        ]
    wide = df.agg(*exprs)
    stats = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col("_rows").cast("bigint").alias("n_rows"),
                        F.col(f"m{i}").cast("bigint").alias("n_missing"),
                        F.col(f"lo{i}").alias("min_value"),
                        F.col(f"hi{i}").alias("max_value"),
                        F.col(f"mu{i}").alias("mean_value"),
                        F.col(f"sd{i}").alias("stddev_value"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("s")
    ).select("s.*")
    distinct = distinct_counts(df, columns, numeric=True)
    return stats.join(distinct, "column_name", "left").select(
        "column_name", "n_rows", "n_missing",
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
        "min_value", "max_value", "mean_value", "stddev_value",
    )


def distinct_counts(df: DataFrame, columns, numeric: bool = False) -> DataFrame:
    """Exact distinct non-null values per column (NaN is a value unless `numeric`).

    With `numeric`, floating NaN counts as missing and values compare as
    doubles; otherwise values compare by their text form, exactly.
    """
    columns = list(columns)
    if numeric:
        pairs = [(c, _present(df, c).cast("double")) for c in columns]
    else:
        pairs = [(c, F.col(c).cast("string")) for c in columns]
    long = df.select(F.explode(_unpivot_rows(pairs)).alias("p")).select("p.column_name", "p.value")
    return (
        long.where(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
    )


def constant_columns(df: DataFrame, columns) -> DataFrame:
    """Distinct present values per column (null ignored, NaN a value, text exact);
    `dropped` marks single-valued columns."""
    columns = list(columns)
    counts = distinct_counts(df, columns)
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    return (
        names.join(counts, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
            "_pos",
        )
        .withColumn("dropped", F.col("n_distinct") <= 1)
        .orderBy("_pos")
        .drop("_pos")
    )


def missing_report(df: DataFrame, columns=None) -> DataFrame:
    """Nulls per column (plus NaN for floating columns) and their share of rows.
    Empty or blank text is present."""
    columns = list(columns or df.columns)
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_missing(df, c)).alias(f"m{i}") for i, c in enumerate(columns)],
    )
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"m{i}").cast("bigint").alias("n_missing"),
                        F.when(F.col("_rows") > 0, F.col(f"m{i}") / F.col("_rows")).cast("double").alias("share"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("s")
    ).select("s.*")


def column_entropy(df: DataFrame, columns) -> DataFrame:
    """Shannon entropy in bits of each column's value distribution.

    Null is one value of its own and NaN another; p(v) is the share of rows
    holding v.
    """
    columns = list(columns)
    pairs = [(c, F.col(c).cast("double")) for c in columns]
    long = df.select(F.explode(_unpivot_rows(pairs)).alias("p")).select("p.column_name", "p.value")
    n = float(df.count())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("k"))
    p = F.col("k") / F.lit(n)
    per_column = counts.groupBy("column_name").agg(F.sum(-p * F.log2(p)).alias("_h"))
    entropy = F.greatest(F.col("_h"), F.lit(0.0))
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    return order.join(per_column, "column_name").select(
        "column_name", "_pos", entropy.cast("double").alias("entropy")
    ).orderBy("_pos").drop("_pos")


def low_entropy_columns(df: DataFrame, columns, min_bits: float = 0.1) -> DataFrame:
    """Entropy per column and whether it falls below `min_bits` (to drop)."""
    return column_entropy(df, columns).withColumn("dropped", F.col("entropy") < F.lit(min_bits))


def approx_distinct_counts(df: DataFrame, columns=None, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Estimated distinct non-null values per column from HyperLogLog sketches.

    Sketches have a fixed size, so this is one pass with no shuffle of values.
    Small cardinalities are held as exact coupon lists inside the sketch. Text
    compares exactly and gets a fixed first character, because sketches skip
    empty strings; floating values compare by their text form, so NaN is a
    value of its own.
    """
    columns = list(columns or df.columns)

    def keyed(c):
        dt = df.schema[c].dataType
        if isinstance(dt, T.StringType):
            return F.concat(F.lit("="), F.col(c))
        return F.col(c) if isinstance(dt, (T.IntegerType, T.LongType)) else F.col(c).cast("string")

    wide = df.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(keyed(c), lg_config_k)).alias(f"d{i}") for i, c in enumerate(columns)]
    )
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").cast("bigint").alias("n_distinct_approx"))
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("s")
    ).select("s.*")


def value_range(df: DataFrame, value: str) -> tuple:
    """(min, max) of present values, or (None, None)."""
    v = present(F.col(value))
    row = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    return row["lo"], row["hi"]


def histogram(df: DataFrame, value: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of present values: bins 0..bins-1, empty bins included.

    Cuts are lo + i*(hi - lo)/bins; a value's bin is the number of cuts
    strictly below it, so edges fall in the lower bin.
    """
    lo, hi = value_range(df, value)
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n bigint")
    lo, hi = float(lo), float(hi)
    cuts = equal_width_cuts(lo, hi, bins)
    edges = [lo] + cuts + [hi]
    counts = (
        df.select(cuts_below(present(F.col(value)), cuts).alias("bin"))
        .where(F.col("bin").isNotNull())
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    frame = spark.createDataFrame(
        [(i, edges[i], edges[i + 1]) for i in range(bins)], "bin int, lower double, upper double"
    )
    return frame.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )



def drop_low_entropy(df: DataFrame, cols, min_bits: float) -> DataFrame:
    """Remove columns whose value entropy falls below `min_bits` bits."""
    low = [r["column_name"] for r in low_entropy_columns(df, cols, min_bits).where("dropped").collect()]
    return df.drop(*low)
