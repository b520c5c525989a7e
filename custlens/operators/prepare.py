"""Cleaning and feature preparation of shopper records.

Every operator that learns a statistic (means, modes, quartiles, bin cuts)
fits on one table and applies to another: the statistics are a handful of
numbers gathered to the driver and applied back as literals, so applying them
is a narrow projection with no join and no shuffle.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.bins import cuts_below, equal_width_cuts
from custlens.functions.text import fold_text
from custlens.operators.profile import value_range
from custlens.operators.quantiles import continuous_quantiles, present
from custlens.sources.schemas import (
    CAMPAIGN_COLUMNS,
    CLASSIFICATION_FEATURES,
    CLUSTERING_FEATURES,
    SHOPPER_COUNT_COLUMNS,
)

# A category table is a small lookup; refuse to inline anything larger.
MAX_CATEGORY_VALUES = 10_000
# Integer columns filled with their (rounded) mean during preparation.
FILLED_INT_COLUMNS = SHOPPER_COUNT_COLUMNS + CAMPAIGN_COLUMNS + ["response"]


# ---------------------------------------------------------------- categories


def category_lookup(categories: DataFrame, attribute: str) -> dict:
    """{folded value: (rank, canonical value)} for one attribute of a category table."""
    rows = (
        categories.where(F.col("attribute") == attribute)
        .select("value", "rank")
        .limit(MAX_CATEGORY_VALUES + 1)
        .collect()
    )
    if len(rows) > MAX_CATEGORY_VALUES:
        raise ValueError(f"category table for {attribute} exceeds {MAX_CATEGORY_VALUES} values")
    return {r["value"].strip().lower(): (int(r["rank"]), r["value"]) for r in rows}


def category_lookups_for(categories: DataFrame, attributes) -> dict:
    """{attribute: {folded value: (rank, canonical value)}} from one read of a category table."""
    attributes = list(attributes)
    rows = (
        categories.where(F.col("attribute").isin(attributes))
        .select("attribute", "value", "rank")
        .limit(MAX_CATEGORY_VALUES * len(attributes) + 1)
        .collect()
    )
    if len(rows) > MAX_CATEGORY_VALUES * len(attributes):
        raise ValueError(f"category table exceeds {MAX_CATEGORY_VALUES} values per attribute")
    out: dict = {a: {} for a in attributes}
    for r in rows:
        out[r["attribute"]][r["value"].strip().lower()] = (int(r["rank"]), r["value"])
    return out


def category_modes(df: DataFrame, lookups: dict) -> dict:
    """{attribute: most frequent matched rank (smaller rank on ties)} in one grouped count."""
    if not lookups:
        return {}
    coded = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("attribute"), encode_category(F.col(a), lk).alias("code"))
                      for a, lk in lookups.items()])
        ).alias("u")
    ).select("u.attribute", "u.code")
    counts = coded.where(F.col("code").isNotNull()).groupBy("attribute", "code").count().collect()
    modes: dict = {a: None for a in lookups}
    best: dict = {}
    for r in counts:
        key = (-r["count"], r["code"])
        if r["attribute"] not in best or key < best[r["attribute"]]:
            best[r["attribute"]] = key
            modes[r["attribute"]] = r["code"]
    return modes


def _lookup(col: Column, mapping: dict) -> Column:
    if not mapping:
        return F.lit(None)
    literal = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    key = fold_text(col)
    return F.when(key.isNotNull(), F.try_element_at(literal, key))


def encode_category(col: Column, lookup: dict) -> Column:
    """Rank of the matching category (trim, no-break space, case ignored); null if none."""
    return _lookup(col, {k: v[0] for k, v in lookup.items()}).cast("int")


def canonical_category(col: Column, lookup: dict) -> Column:
    """Canonical spelling of the matching category; null if none."""
    return _lookup(col, {k: v[1] for k, v in lookup.items()})


def category_mode(df: DataFrame, code: str) -> int | None:
    """Most frequent non-null code; the smaller code on ties."""
    row = (
        df.where(F.col(code).isNotNull())
        .groupBy(code)
        .count()
        .agg(F.min_by(F.col(code), F.struct(-F.col("count"), F.col(code))).alias("m"))
        .first()
    )
    return None if row is None else row["m"]


# ------------------------------------------------------------------ outliers


def iqr_bounds(q1: float, q3: float, factor: float) -> tuple[float, float]:
    """Values further than `factor` IQRs outside [Q1, Q3] lie outside these bounds."""
    iqr = q3 - q1
    return q1 - factor * iqr, q3 + factor * iqr


def beyond(col: Column, bounds) -> Column:
    """True when a present value lies outside `bounds`; false when missing."""
    lo, hi = bounds
    v = present(col)
    return F.coalesce((v < F.lit(lo)) | (v > F.lit(hi)), F.lit(False))


def quartiles(df: DataFrame, columns) -> dict:
    """{column: (Q1, Q3)} as continuous quantiles of present values.

    The columns are stacked into (column_name, value) so all of them share the
    same few passes over the data.
    """
    columns = list(columns)
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("p")
    ).select("p.column_name", "p.value")
    q = continuous_quantiles(long, "value", [0.25, 0.75], by="column_name", groups=columns)
    return {c: (q[(c, 0.25)], q[(c, 0.75)]) for c in columns}


def iqr_flags(df: DataFrame, columns, quarts: dict, outlier: float = 3.0, extreme: float = 6.0):
    """(outlier, extreme) flag columns over `columns`.

    Extreme: beyond `extreme` IQRs on any column. Outlier: beyond `outlier`
    IQRs but not extreme, on any column; a row can carry both flags when its
    columns disagree. Missing values are never flagged.
    """
    out_any, ext_any = F.lit(False), F.lit(False)
    for c in columns:
        q1, q3 = quarts[c]
        if q1 is None:
            continue
        is_ext = beyond(F.col(c), iqr_bounds(q1, q3, extreme))
        is_out = beyond(F.col(c), iqr_bounds(q1, q3, outlier)) & ~is_ext
        out_any, ext_any = out_any | is_out, ext_any | is_ext
    return out_any, ext_any


# ------------------------------------------------------------- preparation


@dataclass
class PreparationStats:
    """Statistics learned from one set of shopper records, applied to any other.

    means: column -> mean of present values; modes: attribute -> category rank;
    bounds: column -> (low, high) outside which a row is removed;
    cuts: column -> inner bin cuts; round_ints: whether integer fills round.
    """

    means: dict = field(default_factory=dict)
    modes: dict = field(default_factory=dict)
    bounds: dict = field(default_factory=dict)
    cuts: dict = field(default_factory=dict)
    round_ints: bool = True

    def to_rows(self) -> list[tuple]:
        rows = [("mean", k, 0, float(v)) for k, v in self.means.items() if v is not None]
        rows += [("mode", k, 0, float(v)) for k, v in self.modes.items() if v is not None]
        rows += [("bound", k, i, float(b)) for k, bs in self.bounds.items() for i, b in enumerate(bs)]
        rows += [("cut", k, i, float(c)) for k, cs in self.cuts.items() for i, c in enumerate(cs)]
        rows.append(("round_ints", "", 0, 1.0 if self.round_ints else 0.0))
        return rows

    @classmethod
    def from_rows(cls, rows) -> "PreparationStats":
        stats = cls()
        seq: dict = {}
        for kind, key, i, value in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
            if kind == "mean":
                stats.means[key] = value
            elif kind == "mode":
                stats.modes[key] = int(value)
            elif kind == "round_ints":
                stats.round_ints = value == 1.0
            else:
                seq.setdefault((kind, key), []).append(value)
        for (kind, key), values in seq.items():
            (stats.bounds if kind == "bound" else stats.cuts)[key] = values
        return stats

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics as a small table, replacing any earlier copy."""
        spark.createDataFrame(self.to_rows(), "stat string, name string, pos int, value double") \
            .coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PreparationStats":
        rows = spark.read.parquet(path).collect()
        return cls.from_rows([(r["stat"], r["name"], r["pos"], r["value"]) for r in rows])


def _fill(col_name: str, stats: PreparationStats, integer: bool) -> Column:
    mean = stats.means.get(col_name)
    col = present(F.col(col_name)) if not integer else F.col(col_name)
    if mean is None:
        return col
    fill = F.lit(mean)
    if integer and stats.round_ints:
        fill = F.round(fill, 0)
    filled = F.coalesce(col.cast("double"), fill)
    return filled.cast("int") if integer and stats.round_ints else filled


def fill_and_encode(df: DataFrame, stats: PreparationStats, lookups: dict) -> DataFrame:
    """Missing values take the fitted means (rounded half up for integers when
    `round_ints`), categories become ranks with the fitted mode for null or
    unmatched text. Other columns pass through."""
    cols = []
    for c in df.columns:
        if c == "income":
            cols.append(_fill("income", stats, integer=False).alias("income"))
        elif c == "year_birth":
            cols.append(_fill("year_birth", stats, integer=True).alias("year_birth"))
        elif c in FILLED_INT_COLUMNS:
            cols.append(_fill(c, stats, integer=True).alias(c))
        elif c in lookups:
            code = encode_category(F.col(c), lookups[c])
            mode = stats.modes.get(c)
            cols.append((F.coalesce(code, F.lit(mode)) if mode is not None else code).cast("int").alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def fit_preparation(
    current: DataFrame,
    lookups: dict,
    outlier: float = 3.0,
    bins: int = 3,
    round_ints: bool = True,
    fill_columns=FILLED_INT_COLUMNS,
) -> PreparationStats:
    """Learn means, modes, IQR bounds and equal-width cuts from current records.

    1. Means of present values (NaN income is missing) for income, year_birth
       and the integer behaviour columns.
    2. Modes of the category ranks (smaller rank on ties).
    3. Continuous Q1 and Q3 of the filled income and year_birth; rows further
       than `outlier` IQRs outside [Q1, Q3] on either are removed.
    4. Equal-width cuts of the kept rows' income and year_birth.
    `current` is read several times; pass a materialized table.
    """
    stats = PreparationStats(round_ints=round_ints)
    mean_cols = ["income", "year_birth"] + [c for c in fill_columns if c in current.columns]
    row = current.agg(*[F.avg(present(F.col(c)).cast("double")).alias(c) for c in mean_cols]).first()
    stats.means = {c: row[c] for c in mean_cols}
    stats.modes = category_modes(current, lookups)
    filled = fill_and_encode(current.select("income", "year_birth"), stats, {})
    quarts = quartiles(filled, ["income", "year_birth"])
    stats.bounds = {
        c: list(iqr_bounds(q1, q3, outlier)) for c, (q1, q3) in quarts.items() if q1 is not None
    }
    kept = filled.where(~_removed(stats))
    rng = kept.agg(
        *[F.min(c).alias(f"lo_{c}") for c in ("income", "year_birth")],
        *[F.max(c).alias(f"hi_{c}") for c in ("income", "year_birth")],
    ).first()
    for c in ("income", "year_birth"):
        lo, hi = rng[f"lo_{c}"], rng[f"hi_{c}"]
        if lo is not None:
            stats.cuts[c] = equal_width_cuts(float(lo), float(hi), bins)
    return stats


def _removed(stats: PreparationStats) -> Column:
    out = F.lit(False)
    for c, bounds in stats.bounds.items():
        out = out | beyond(F.col(c), bounds)
    return out


def apply_preparation(
    records: DataFrame,
    stats: PreparationStats,
    lookups: dict,
    key: str = "id",
    task: str = "classification",
    keep_outliers: bool = False,
    carry=(),
) -> DataFrame:
    """Fill, encode, remove rows outside the fitted bounds and bin, with fitted statistics only.

    Returns `key`, the columns named in `carry` unchanged, and the
    classification features and the income label, or the clustering features
    (income class among them) when task is "clustering". With `keep_outliers`
    every row stays; values beyond the fitted range land in the outer bins.
    """
    filled = fill_and_encode(records, stats, lookups)
    if not keep_outliers:
        filled = filled.where(~_removed(stats))
    binned = filled.withColumn(
        "year_birth_bin", cuts_below(F.col("year_birth"), stats.cuts.get("year_birth", []))
    ).withColumn("income", cuts_below(F.col("income"), stats.cuts.get("income", [])))
    columns = CLASSIFICATION_FEATURES + ["income"] if task == "classification" else CLUSTERING_FEATURES
    return binned.select(key, *carry, *[F.col(c).cast("int").alias(c) for c in columns])


# ------------------------------------------------------ generic table steps


def select_features(df: DataFrame, exclude) -> list[str]:
    """Every column except `exclude`, in table order: the feature list of a table."""
    exclude = set(exclude)
    return [c for c in df.columns if c not in exclude]


def drop_irrelevant(df: DataFrame, cols) -> DataFrame:
    """Remove named columns (keys, raw dates) from a table."""
    return df.drop(*cols)


def remove_with_values(df: DataFrame, col: str, values) -> DataFrame:
    """Drop rows whose `col` holds one of `values`; rows where it is null stay."""
    return df.where(~F.coalesce(F.col(col).isin(list(values)), F.lit(False)))


def drop_constant(df: DataFrame, cols=None) -> DataFrame:
    """Remove columns holding a single present value (one aggregation of min and max)."""
    cols = list(cols or df.columns)
    row = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    return df.drop(*[c for i, c in enumerate(cols) if row[f"lo{i}"] == row[f"hi{i}"]])


def impute_means_and_modes(df: DataFrame, numeric, nominal=()) -> DataFrame:
    """Fill numeric gaps (null, NaN) with the column mean and nominal gaps with the most
    frequent value (the smallest on ties). Integer columns keep the mean as a double."""
    means = df.agg(*[F.avg(present(F.col(c)).cast("double")).alias(c) for c in numeric]).first()
    out = df
    for c in numeric:
        out = out.withColumn(c, F.coalesce(present(F.col(c)).cast("double"), F.lit(means[c])))
    for c in nominal:
        mode = category_mode(df.select(F.col(c)), c)
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(mode)))
    return out


def discretize(df: DataFrame, col: str, bins: int = 3, method: str = "width", output: str | None = None) -> DataFrame:
    """Cut `col` into `bins` bins of equal width (between min and max) or equal frequency
    (exact continuous quantiles); bin = number of cuts strictly below the value."""
    if method == "width":
        lo, hi = value_range(df, col)
        cuts = [] if lo is None else equal_width_cuts(float(lo), float(hi), bins)
    elif method == "frequency":
        probs = [i / bins for i in range(1, bins)]
        q = continuous_quantiles(df, col, probs)
        cuts = [q[(None, p)] for p in probs if q[(None, p)] is not None]
    else:
        raise ValueError(f"unknown method {method!r}")
    return df.withColumn(output or f"{col}_bin", cuts_below(F.col(col), cuts))


def make_label(df: DataFrame, col: str, classes: int = 3, method: str = "frequency") -> DataFrame:
    """Replace a numeric column by its class label 0..classes-1 so the raw value cannot leak."""
    return discretize(df, col, classes, method, output="_label").drop(col).withColumnRenamed("_label", col)
