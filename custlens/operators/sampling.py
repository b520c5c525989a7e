"""Class counts, previews, per-class limits, balancing, splits and folds.

Per-class limits never rank a whole class in one task: the cut-off key of each
class is an exact order statistic (see ``quantiles.order_statistics``), and
the rows are then kept with a plain filter, which runs in every partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.functions.hashing import HASH_SPACE, unit_hash
from custlens.operators.quantiles import order_statistics

# Upper bound on distinct labels a per-class operator accepts; labels are classes,
# not identifiers, and per-class statistics are gathered to the driver.
MAX_CLASSES = 10_000
# Rows in a part of a table that models are fitted on.
ROWS_PER_PART = 100_000


def class_counts(df: DataFrame, label: str = "income") -> DataFrame:
    """Rows per label value; a null label is a class of its own."""
    return df.groupBy(F.col(label).alias("class")).agg(F.count(F.lit(1)).alias("n"))


def class_sizes(df: DataFrame, label: str) -> dict:
    """{label value: rows} for non-null labels, gathered after a grouped count."""
    rows = (
        df.where(F.col(label).isNotNull())
        .groupBy(label)
        .count()
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} distinct values")
    return {r[label]: int(r["count"]) for r in rows}


def min_class_size(df: DataFrame, label: str = "income", classes=(0, 1, 2)) -> DataFrame:
    """Smallest listed class and its size; an absent listed class has size 0.

    Rows with labels outside `classes` are ignored; ties go to the smallest class.
    """
    spark = df.sparkSession
    listed = spark.createDataFrame([(int(c),) for c in classes], "class int")
    counts = df.where(F.col(label).isin(list(classes))).groupBy(F.col(label).alias("class")).count()
    sized = listed.join(counts, "class", "left").select(
        "class", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("n")
    )
    return sized.agg(F.min_by(F.struct("n", "class"), F.struct("n", "class")).alias("m")).select(
        F.col("m.n").alias("min_size"), F.col("m.class").cast("int").alias("smallest_class")
    )


def preview(df: DataFrame, order_by: str = "row_id", n: int = 20) -> DataFrame:
    """The first `n` rows in `order_by` order (a per-partition top-n, then a merge)."""
    return df.orderBy(F.col(order_by).asc()).limit(n)


def limit_per_class(
    df: DataFrame, label: str, n: int, order_by: str = "row_id", sizes: dict | None = None
) -> DataFrame:
    """The `n` rows with the smallest `order_by` of each class (all rows of smaller classes).

    `order_by` must be unique. For every class larger than `n`, the n-th
    smallest key is found exactly and rows up to it are kept with a filter, so
    no class is funnelled through one task.
    """
    sizes = class_sizes(df, label) if sizes is None else sizes
    big = [c for c, size in sizes.items() if size > n]
    cutoffs = order_statistics(df, order_by, [(c, n) for c in big], by=label, sizes=sizes)
    keep = F.lit(False)
    for c in sizes:
        cond = F.col(label) == F.lit(c)
        if c in big:
            cond = cond & (F.col(order_by) <= F.lit(cutoffs[(c, n)]))
        keep = keep | cond
    return df.where(keep)


def balance_classes(
    df: DataFrame, label: str = "income", order_by: str = "row_id", classes=None
) -> DataFrame:
    """Undersample every class to the smallest one, keeping the lowest `order_by` keys.

    Classes are the labels present, or `classes` when given; a listed class
    with no rows is an error rather than an empty result.
    """
    sizes = class_sizes(df, label)
    if classes is not None:
        missing = [c for c in classes if sizes.get(c, 0) == 0]
        if missing:
            raise ValueError(f"cannot balance: class {missing} has no rows")
        sizes = {c: sizes[c] for c in classes}
        df = df.where(F.col(label).isin(list(classes)))
    if not sizes:
        raise ValueError("cannot balance an empty table")
    m = min(sizes.values())
    return limit_per_class(df, label, m, order_by, sizes)


def even_parts(df: DataFrame, key: str) -> DataFrame:
    """Large tables dealt into parts of about `ROWS_PER_PART` rows, always in the same order; `key` should be unique.

    Files are split by their compressed size, but a fit keeps rows as vectors
    of ten times that size and more: a part has to be bounded by its rows.
    """
    parts = df.count() // ROWS_PER_PART
    return df.repartition(parts, key).sortWithinPartitions(key) if parts > 1 else df


def split_part(key: Column, train: float = 0.7, seed: int = 1234) -> Column:
    """'train' or 'test' from a hash of the key and seed; independent of partitioning."""
    return F.when(unit_hash(key, str(seed)) < F.lit(int(train * HASH_SPACE)), "train").otherwise(
        "test"
    )


def fold_of(key: Column, k: int = 5, seed: int = 1234) -> Column:
    """Fold 0..k-1 from a separately salted hash of the key and seed."""
    return F.pmod(unit_hash(key, f"fold:{seed}"), F.lit(k)).cast("int")


def train_test_split(df: DataFrame, key: str = "row_id", train: float = 0.7, seed: int = 1234) -> DataFrame:
    """Adds `part` ('train' / 'test'): an unstratified, reproducible split."""
    return df.withColumn("part", split_part(F.col(key), train, seed))


def kfold_assign(df: DataFrame, key: str = "row_id", k: int = 5, seed: int = 1234) -> DataFrame:
    """Adds `fold` (0..k-1) for cross-validation."""
    return df.withColumn("fold", fold_of(F.col(key), k, seed))


def filter_class(df: DataFrame, label: str, value) -> DataFrame:
    """Rows whose label equals `value`; null labels never match."""
    return df.where(F.col(label) == F.lit(value))


def union_classes(*dfs: DataFrame) -> DataFrame:
    """Concatenate per-class tables by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
