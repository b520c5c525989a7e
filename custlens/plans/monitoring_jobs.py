"""How shopper attributes relate to each other, and how they change over time."""

from collections.abc import Iterator
from datetime import datetime
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators.prepare import iqr_flags, quartiles
from custlens.operators.quantiles import group_sizes, order_statistics, present
from custlens.plans.feed_jobs import CURRENT_SHOPPERS_SQL, REMOVE_OUTLIERS_SQL, read_current
from custlens.session import materialize
from custlens.sources.schemas import SHOPPER_NUMERIC_COLUMNS

FEATURES = [c for c in SHOPPER_NUMERIC_COLUMNS if c != "id"]
# Records loaded before this time are those the scoring model was prepared on.
BASELINE_END = datetime(2024, 7, 1)
LEAST_SHARE = 0.0001
# Two columns by number, then over the rows that hold both: rows, sums of values and products, and ranges.
PAIR = ["first", "second"]
PAIR_SUMS = [*PAIR, "n", "a", "b", "aa", "bb", "ab", "low_a", "high_a", "low_b", "high_b"]


def _value(column: str) -> Column:
    return present(F.col(column)).cast("double")


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson's coefficient of every two columns over the rows that hold both.

    Each task reduces its rows to the sums of every pair by products of whole
    blocks, so only a few numbers per pair are shuffled. Values are taken
    relative to their column's mean, which keeps the sums precise. The
    coefficient is null where a column has a single value. An empty table has
    no pairs.
    """
    columns = sorted(columns)
    values = df.select(*[_value(c).alias(c) for c in columns])
    means = [mean or 0.0 for mean in values.agg(*[F.avg(c) for c in columns]).first()]
    first, second = np.triu_indices(len(columns), 1)

    def pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = (len(columns), len(columns))
        # Over the rows that hold both columns: their number, and of the first one the sums, least and greatest value.
        n, total, squares, products = (np.zeros(shape) for _ in range(4))
        least, most = np.full(shape, np.inf), np.full(shape, -np.inf)
        seen = 0
        for batch in batches:
            rows = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns]).astype(float)
            held = ~np.isnan(rows)
            centred = np.where(held, rows - means, 0.0)
            n += held.T.astype(float) @ held
            total += centred.T @ held
            squares += (centred * centred).T @ held
            products += centred.T @ centred
            low, high = np.where(held, rows, np.inf), np.where(held, rows, -np.inf)
            for other in range(len(columns)):
                some = held[:, other]
                least[:, other] = np.minimum(least[:, other], low[some].min(axis=0, initial=np.inf))
                most[:, other] = np.maximum(most[:, other], high[some].max(axis=0, initial=-np.inf))
            seen += batch.num_rows
        a, b = (first, second), (second, first)
        sums = [n[a], total[a], total[b], squares[a], squares[b], products[a], least[a], most[a], least[b], most[b]]
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(values) for values in (first, second, *sums)], PAIR_SUMS)

    pairs = values.mapInArrow(pair_sums, ", ".join(f"{name} {'long' if name in PAIR else 'double'}" for name in PAIR_SUMS))
    extremes = {"low_a": F.min, "high_a": F.max, "low_b": F.min, "high_b": F.max}
    moments = pairs.groupBy(*PAIR).agg(*[extremes.get(name, F.sum)(name).alias(name) for name in PAIR_SUMS[len(PAIR) :]])
    n = F.nullif("n", F.lit(0.0))
    common = F.col("ab") - F.col("a") * F.col("b") / n
    spread = F.sqrt(F.col("aa") - F.col("a") * F.col("a") / n) * F.sqrt(F.col("bb") - F.col("b") * F.col("b") / n)
    varies = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b")) & (spread > 0)
    ratio = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), common / F.nullif(spread, F.lit(0.0))))
    names = F.array(*map(F.lit, columns))
    return moments.select(
        F.get(names, "first").alias("feature_a"),
        F.get(names, "second").alias("feature_b"),
        F.col("n").cast("bigint").alias("n"),
        F.when(varies, ratio).alias("correlation"),
    )


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of every two numeric attributes of current shoppers without outliers.

    Shows what goes with income and which attributes repeat each other.
    """
    current = read_current(spark, tables_dir, materialized=True)
    outlier, extreme = iqr_flags(current, ["income", "year_birth"], quartiles(current, ["income", "year_birth"]))
    return correlations(current.where(~(outlier | extreme)), FEATURES)


def _value_sql(column: str) -> str:
    return f"CASE WHEN isnan({column}::DOUBLE) THEN NULL ELSE {column}::DOUBLE END"


FEATURE_CORRELATIONS_SQL = f"""
WITH kept AS (SELECT {", ".join(f"{_value_sql(c)} AS {c}" for c in FEATURES)}
              FROM ({CURRENT_SHOPPERS_SQL}) WHERE id IN (SELECT id FROM ({REMOVE_OUTLIERS_SQL})))
""" + " UNION ALL ".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*)::BIGINT AS n,
       CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
FROM kept WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(sorted(FEATURES), 2)
)


def _decile_cuts(counts: DataFrame, features: int) -> list[list[float]]:
    """Distinct deciles of the present values of each feature, given how often each value occurs."""
    sizes = group_sizes(counts, "value", range(features), by="feature", weight="n")
    # The smallest rank that covers j tenths of the values.
    ranks = [[(j * sizes[c] + 9) // 10 for j in range(1, 10)] if sizes[c] else [] for c in range(features)]
    targets = [(c, r) for c, some in enumerate(ranks) for r in some]
    found = order_statistics(counts, "value", targets, by="feature", sizes=sizes, weight="n")
    return [sorted({found[(c, r)] for r in some}) for c, some in enumerate(ranks)]


def drift(current: DataFrame, features: list[str], baseline_end: datetime) -> DataFrame:
    """Population stability index of each feature per month of `loaded_at`, against the records before `baseline_end`.

    Values are binned at the baseline's deciles; missing ones have a bin of
    their own. Records without a load time count nowhere. Without a baseline
    the index is null. The records are read once, to count equal values; bins
    and shares come from these counts.
    """
    current = current.where(F.col("loaded_at").isNotNull())
    is_baseline = F.col("loaded_at") < F.lit(baseline_end)
    month = F.when(~is_baseline, F.trunc(F.to_date("loaded_at"), "month")).alias("month")
    values = current.select(month, F.posexplode(F.array(*map(_value, features))).alias("feature", "value"))
    occurring = materialize(values.groupBy("month", "feature", "value").agg(F.count(F.lit(1)).alias("n")), "value_counts")
    cuts = _decile_cuts(occurring.where("month IS NULL"), len(features))

    own_cuts = F.get(F.array(*[F.array(*map(F.lit, some)).cast("array<double>") for some in cuts]), F.col("feature"))
    above = F.size(F.filter(own_cuts, lambda cut: F.col("value") > cut))
    binned = occurring.select(
        "month",
        F.get(F.array(*map(F.lit, features)), F.col("feature")).alias("feature"),
        F.when(F.col("value").isNull(), -1).otherwise(above).alias("bin"),
        "n",
    )
    total = F.sum("n")
    shares = [
        F.greatest(F.sum(F.when(F.col("bin") == k, F.col("n")).otherwise(0)) / total, F.lit(LEAST_SHARE)) for k in range(-1, 10)
    ]
    counted = materialize(
        binned.groupBy("month", "feature").agg(total.alias("n_rows"), F.array(*shares).alias("shares")), "feature_shares"
    )
    before = counted.where("month IS NULL").select("feature", F.col("shares").alias("before"))
    terms = F.zip_with("shares", "before", lambda m, b: (m - b) * F.ln(m / b))
    psi = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
    return counted.where("month IS NOT NULL").join(before, "feature", "left").select(
        "month", "feature", "n_rows", psi.alias("psi")
    )


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's newly exported shoppers differ from those the scoring model was prepared on.

    A high index (0.2 and more, by custom) says that the model should be fitted again.
    """
    return drift(read_current(spark, tables_dir, materialized=True), FEATURES, BASELINE_END)


FEATURE_DRIFT_REPORT_SQL = f"""
WITH current AS (SELECT CASE WHEN loaded_at >= TIMESTAMP '{BASELINE_END}' THEN date_trunc('month', loaded_at)::DATE END AS month,
                        {", ".join(f"{_value_sql(c)} AS {c}" for c in FEATURES)}
                 FROM ({CURRENT_SHOPPERS_SQL}) WHERE loaded_at IS NOT NULL),
v AS (SELECT month, feature, x FROM current UNPIVOT INCLUDE NULLS (x FOR feature IN ({", ".join(FEATURES)}))),
ranked AS (SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) AS r, count(*) OVER (PARTITION BY feature) AS n
           FROM v WHERE month IS NULL AND x IS NOT NULL),
cuts AS (SELECT feature, list(DISTINCT x) AS cuts FROM ranked, range(1, 10) AS t(j) WHERE r = (j * n + 9) // 10 GROUP BY feature),
binned AS (SELECT month, feature, CASE WHEN x IS NULL THEN -1 ELSE len(list_filter(coalesce(cuts, []), lambda c: c < x)) END AS bin
           FROM v LEFT JOIN cuts USING (feature)),
totals AS (SELECT month, feature, count(*) AS n FROM binned GROUP BY ALL),
counts AS (SELECT month, feature, bin, count(*) AS n FROM binned GROUP BY ALL),
shares AS (SELECT t.month, t.feature, t.n AS n_rows, k AS bin, greatest(coalesce(c.n, 0) / t.n, {LEAST_SHARE}) AS share
           FROM totals t CROSS JOIN range(-1, 10) AS b(k)
           LEFT JOIN counts c ON c.month IS NOT DISTINCT FROM t.month AND c.feature = t.feature AND c.bin = k)
SELECT m.month, m.feature, m.n_rows::BIGINT AS n_rows, sum((m.share - b.share) * ln(m.share / b.share))::DOUBLE AS psi
FROM shares m LEFT JOIN shares b ON b.month IS NULL AND b.feature = m.feature AND b.bin = m.bin
WHERE m.month IS NOT NULL GROUP BY ALL
"""
