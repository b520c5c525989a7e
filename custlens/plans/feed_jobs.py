"""Jobs over the raw shopper feed: current records, profiles and cleaning steps.

The feed holds repeated exports of the same shopper. Most jobs first reduce
it to one current record per id (the latest export wins) and then profile or
clean those records. SQL constants beside each job state the same result in
plain SQL over the tables registered as views; the test suite compares them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.bins import cuts_below, equal_width_cuts
from custlens.functions.dates import parse_mixed_date
from custlens.operators.current import duplicate_report, latest_per_key
from custlens.operators.prepare import (
    canonical_category,
    category_lookups_for,
    category_modes,
    encode_category,
    fill_and_encode,
    fit_preparation,
    iqr_flags,
    quartiles,
)
from custlens.operators.profile import (
    approx_distinct_counts,
    column_entropy,
    constant_columns,
    histogram,
    low_entropy_columns,
    missing_report,
    profile_columns,
    value_range,
)
from custlens.operators.quantiles import approximate_quantiles, continuous_quantiles, present
from custlens.session import job_path, materialize
from custlens.sources.schemas import CHANNEL_MEASURES, SHOPPER_COLUMNS, SHOPPER_NUMERIC_COLUMNS, SPEND_COLUMNS
from custlens.sources.tables import read_table

# Current record per id as plain SQL: the latest export, ties broken by the
# remaining columns in table order (the same order the DataFrame job uses).
CURRENT_SHOPPERS_SQL = (
    "SELECT * FROM shoppers QUALIFY row_number() OVER (PARTITION BY id ORDER BY "
    + ", ".join(f"{c} DESC NULLS LAST" for c in ["loaded_at"] + [c for c in SHOPPER_COLUMNS if c not in ("id", "loaded_at")])
    + ") = 1"
)

# Category text folded for matching: surrounding white space (no-break space
# included) trimmed, then lower case.
_FOLD_SQL = "lower(trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)))"


def read_current(
    spark: SparkSession, tables_dir: str, materialized: bool = False, up_to: str | None = None
) -> DataFrame:
    """Current shopper records; with `up_to`, only id, load time and the columns up to that one.

    Ties between records are broken by the columns in order, so leaving out the
    last ones changes no value of the others, and far less is read and shuffled.

    Reducing the feed to current records is a shuffle of the whole feed; jobs
    that read the result more than once pass `materialized` to write it once
    to the shared folder and reread it.
    """
    feed = read_table(spark, tables_dir, "shoppers")
    if up_to is not None:
        feed = feed.select(*SHOPPER_COLUMNS[: SHOPPER_COLUMNS.index(up_to) + 1], "loaded_at")
    current = latest_per_key(feed)
    return materialize(current) if materialized else current


def current_shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per shopper id, written as the current-shopper table.

    The table is rewritten whole on every run, so a rerun after a stop leaves
    the same rows and never duplicates one.
    """
    path = job_path(spark, tables_dir, "tables", "current_shoppers")
    read_current(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicate_shopper_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id with more than one row: rows, distinct rows, exact copies, first and last load."""
    return duplicate_report(read_table(spark, tables_dir, "shoppers"))


DUPLICATE_SHOPPER_REPORT_SQL = """
WITH per_row AS (
  SELECT id, count(*) AS copies, min(loaded_at) AS loaded FROM shoppers GROUP BY ALL
)
SELECT id, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct,
       (sum(copies) - count(*))::BIGINT AS n_exact_copies,
       min(loaded) AS first_loaded, max(loaded) AS last_loaded
FROM per_row GROUP BY id HAVING sum(copies) > 1
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(SHOPPER_COLUMNS))


def profile_shopper_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, missing, distinct, min, max, mean and sample stddev of the 25 numeric feed columns."""
    return profile_columns(read_table(spark, tables_dir, "shoppers"), SHOPPER_NUMERIC_COLUMNS)


def _present_sql(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c == "income" else c


PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE {c} IS NULL{' OR isnan(income)' if c == 'income' else ''})::BIGINT AS n_missing,
       count(DISTINCT {_present_sql(c)})::BIGINT AS n_distinct,
       min({_present_sql(c)})::DOUBLE AS min_value, max({_present_sql(c)})::DOUBLE AS max_value,
       avg({_present_sql(c)})::DOUBLE AS mean_value, stddev_samp({_present_sql(c)})::DOUBLE AS stddev_value
FROM shoppers"""
    for c in SHOPPER_NUMERIC_COLUMNS
)


def shopper_missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per feed column (null; for income also NaN) and their share of rows."""
    return missing_report(read_table(spark, tables_dir, "shoppers"))


MISSING_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
       count(*) FILTER (WHERE {c} IS NULL{' OR isnan(income)' if c == 'income' else ''})::BIGINT AS n_missing,
       (count(*) FILTER (WHERE {c} IS NULL{' OR isnan(income)' if c == 'income' else ''}) / count(*))::DOUBLE AS share
FROM shoppers"""
    for c in SHOPPER_COLUMNS
)


def income_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal-width bins of current present incomes, empty bins included."""
    return histogram(read_current(spark, tables_dir, materialized=True, up_to="income"), "income", bins=10)


INCOME_HISTOGRAM_SQL = f"""
WITH cur AS ({CURRENT_SHOPPERS_SQL}),
v AS (SELECT income FROM cur WHERE income IS NOT NULL AND NOT isnan(income)),
r AS (SELECT min(income) AS lo, max(income) AS hi FROM v),
b AS (SELECT ((SELECT count(*) FROM range(1, 10) t(i) WHERE v.income > r.lo + t.i * (r.hi - r.lo) / 10))::INT AS bin
      FROM v, r)
SELECT s.i::INT AS bin,
       CASE WHEN s.i = 0 THEN r.lo ELSE r.lo + s.i * (r.hi - r.lo) / 10 END AS lower,
       CASE WHEN s.i = 9 THEN r.hi ELSE r.lo + (s.i + 1) * (r.hi - r.lo) / 10 END AS upper,
       (SELECT count(*) FROM b WHERE b.bin = s.i)::BIGINT AS n
FROM range(0, 10) s(i), r
"""


def shopper_column_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entropy in bits of each numeric column over current records (null and NaN are values)."""
    return column_entropy(read_current(spark, tables_dir, materialized=True), SHOPPER_NUMERIC_COLUMNS)


COLUMN_ENTROPY_SQL = f"WITH cur AS ({CURRENT_SHOPPERS_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, greatest(-sum(k / n * log2(k / n)), 0.0)::DOUBLE AS entropy
FROM (SELECT count(*) AS k, (SELECT count(*) FROM cur) AS n FROM cur GROUP BY {c})"""
    for c in SHOPPER_NUMERIC_COLUMNS
)


def _flags(current: DataFrame, quarts: dict) -> DataFrame:
    outlier, extreme = iqr_flags(current, ["income", "year_birth"], quarts)
    return current.select("id", outlier.alias("outlier"), extreme.alias("extreme"))


def shopper_iqr_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier (beyond 3 IQR, not extreme) and extreme (beyond 6 IQR) flags on income or year of birth."""
    current = read_current(spark, tables_dir, materialized=True, up_to="income")
    return _flags(current, quartiles(current, ["income", "year_birth"]))


_QUARTILES_SQL = f"""
cur AS ({CURRENT_SHOPPERS_SQL}),
q AS (
  SELECT quantile_cont(CASE WHEN isnan(income) THEN NULL ELSE income END, 0.25) AS i1,
         quantile_cont(CASE WHEN isnan(income) THEN NULL ELSE income END, 0.75) AS i3,
         quantile_cont(year_birth, 0.25) AS y1, quantile_cont(year_birth, 0.75) AS y3 FROM cur),
f AS (
  SELECT cur.id, cur.income, cur.year_birth,
    coalesce(NOT isnan(income) AND (income < i1 - 6 * (i3 - i1) OR income > i3 + 6 * (i3 - i1)), false) AS ie,
    coalesce(NOT isnan(income) AND (income < i1 - 3 * (i3 - i1) OR income > i3 + 3 * (i3 - i1)), false) AS io,
    coalesce(year_birth < y1 - 6 * (y3 - y1) OR year_birth > y3 + 6 * (y3 - y1), false) AS ye,
    coalesce(year_birth < y1 - 3 * (y3 - y1) OR year_birth > y3 + 3 * (y3 - y1), false) AS yo
  FROM cur, q)
"""

IQR_FLAGS_SQL = f"""WITH {_QUARTILES_SQL}
SELECT id, (io AND NOT ie) OR (yo AND NOT ye) AS outlier, ie OR ye AS extreme FROM f"""


def remove_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records with neither flag: id, income and year of birth unchanged."""
    current = read_current(spark, tables_dir, materialized=True, up_to="income")
    outlier, extreme = iqr_flags(current, ["income", "year_birth"], quartiles(current, ["income", "year_birth"]))
    return current.where(~(outlier | extreme)).select("id", "income", "year_birth")


REMOVE_OUTLIERS_SQL = f"""WITH {_QUARTILES_SQL}
SELECT id, income, year_birth FROM f WHERE NOT (io OR ie OR yo OR ye)"""


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct enrolment-date text with the date it names (null if none)."""
    texts = read_table(spark, tables_dir, "shoppers").select("dt_customer").where(
        F.col("dt_customer").isNotNull()
    ).distinct()
    return texts.select("dt_customer", parse_mixed_date(F.col("dt_customer")).alias("enrolled"))


NORMALIZE_DATES_SQL = r"""
WITH t AS (SELECT DISTINCT dt_customer, trim(dt_customer, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)) AS s
           FROM shoppers WHERE dt_customer IS NOT NULL)
SELECT dt_customer, coalesce(
  CASE WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(s, '%Y-%m-%d')::DATE END,
  CASE WHEN regexp_matches(s, '^\d{2}-\d{2}-\d{4}$') THEN try_strptime(s, '%d-%m-%Y')::DATE END,
  CASE WHEN regexp_matches(s, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(s, '%d/%m/%Y')::DATE END) AS enrolled
FROM t
"""


def category_lookups(spark: SparkSession, tables_dir: str, attributes=("education", "marital_status")) -> dict:
    return category_lookups_for(read_table(spark, tables_dir, "category_orders"), attributes)


def impute_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean-filled income and year of birth, mode-filled canonical education and marital status."""
    current = read_current(spark, tables_dir, materialized=True, up_to="income")
    lookups = category_lookups(spark, tables_dir)
    means = current.agg(
        F.avg(present(F.col("income"))).alias("income"), F.avg(F.col("year_birth").cast("double")).alias("year_birth")
    ).first()
    cols = [
        F.col("id"),
        F.coalesce(present(F.col("income")), F.lit(means["income"])).alias("income"),
        F.coalesce(F.col("year_birth").cast("double"), F.lit(means["year_birth"])).alias("year_birth"),
    ]
    modes = category_modes(current, lookups)
    for attribute, lookup in lookups.items():
        mode_rank = modes[attribute]
        mode_value = next((v for r, v in lookup.values() if r == mode_rank), None)
        cols.append(F.coalesce(canonical_category(F.col(attribute), lookup), F.lit(mode_value)).alias(attribute))
    return current.select(*cols)


IMPUTE_MISSING_SQL = f"""
WITH cur AS ({CURRENT_SHOPPERS_SQL}),
m AS (SELECT avg(CASE WHEN isnan(income) THEN NULL ELSE income END) AS mi, avg(year_birth::DOUBLE) AS my FROM cur),
coded AS (SELECT cur.*, e.value AS e_value, e.rank AS e_rank, s.value AS s_value, s.rank AS s_rank FROM cur
  LEFT JOIN category_orders e ON e.attribute = 'education'
       AND lower(e.value) = {_FOLD_SQL.format(c='cur.education')}
  LEFT JOIN category_orders s ON s.attribute = 'marital_status'
       AND lower(s.value) = {_FOLD_SQL.format(c='cur.marital_status')}),
me AS (SELECT e_value AS v FROM coded WHERE e_rank IS NOT NULL GROUP BY e_value, e_rank ORDER BY count(*) DESC, e_rank LIMIT 1),
ms AS (SELECT s_value AS v FROM coded WHERE s_rank IS NOT NULL GROUP BY s_value, s_rank ORDER BY count(*) DESC, s_rank LIMIT 1)
SELECT id, CASE WHEN income IS NULL OR isnan(income) THEN m.mi ELSE income END AS income,
       coalesce(year_birth::DOUBLE, m.my) AS year_birth,
       coalesce(e_value, (SELECT v FROM me)) AS education, coalesce(s_value, (SELECT v FROM ms)) AS marital_status
FROM coded, m
"""


def drop_constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct present values of every feed column but id and loaded_at; single-valued ones are dropped."""
    shoppers = read_table(spark, tables_dir, "shoppers")
    return constant_columns(shoppers, [c for c in SHOPPER_COLUMNS if c not in ("id", "loaded_at")])


DROP_CONSTANT_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(DISTINCT {c}{'::VARCHAR' if c == 'income' else ''})::BIGINT AS n_distinct,
       count(DISTINCT {c}{'::VARCHAR' if c == 'income' else ''}) <= 1 AS dropped FROM shoppers"""
    for c in SHOPPER_COLUMNS
    if c not in ("id", "loaded_at")
)


def drop_low_entropy_columns(spark: SparkSession, tables_dir: str, min_bits: float = 0.1) -> DataFrame:
    """Entropy per numeric column over current records; below `min_bits` bits it is dropped."""
    return low_entropy_columns(read_current(spark, tables_dir, materialized=True), SHOPPER_NUMERIC_COLUMNS, min_bits)


DROP_LOW_ENTROPY_COLUMNS_SQL = f"SELECT column_name, entropy, entropy < 0.1 AS dropped FROM ({COLUMN_ENTROPY_SQL})"


def discretize_equal_width(spark: SparkSession, tables_dir: str, bins: int = 3) -> DataFrame:
    """Income bin of each current shopper: `bins` equal-width bins between min and max."""
    current = read_current(spark, tables_dir, materialized=True, up_to="income")
    lo, hi = value_range(current, "income")
    cuts = [] if lo is None else equal_width_cuts(float(lo), float(hi), bins)
    return current.select("id", "income", cuts_below(F.col("income"), cuts).alias("bin"))


DISCRETIZE_EQUAL_WIDTH_SQL = f"""
WITH cur AS ({CURRENT_SHOPPERS_SQL}),
r AS (SELECT min(income) FILTER (WHERE NOT isnan(income)) AS lo, max(income) FILTER (WHERE NOT isnan(income)) AS hi FROM cur)
SELECT id, income, CASE WHEN income IS NULL OR isnan(income) THEN NULL ELSE
  ((income > lo + 1 * (hi - lo) / 3)::INT + (income > lo + 2 * (hi - lo) / 3)::INT) END::INT AS bin
FROM cur, r
"""


def discretize_equal_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income bin of each current shopper, cut at the exact 1/3 and 2/3 continuous quantiles."""
    current = read_current(spark, tables_dir, materialized=True, up_to="income")
    q = continuous_quantiles(current, "income", [1 / 3, 2 / 3])
    cuts = [q[(None, 1 / 3)], q[(None, 2 / 3)]]
    cuts = [] if cuts[0] is None else cuts
    return current.select("id", "income", cuts_below(F.col("income"), cuts).alias("bin"))


DISCRETIZE_EQUAL_FREQUENCY_SQL = f"""
WITH cur AS ({CURRENT_SHOPPERS_SQL}),
r AS (SELECT quantile_cont(CASE WHEN isnan(income) THEN NULL ELSE income END, [1/3, 2/3]) AS q FROM cur)
SELECT id, income, CASE WHEN income IS NULL OR isnan(income) THEN NULL ELSE
  ((income > q[1])::INT + (income > q[2])::INT) END::INT AS bin
FROM cur, r
"""


def ordinal_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Education rank of each current shopper from the category order table; null if unmatched."""
    lookup = category_lookups(spark, tables_dir, ("education",))["education"]
    return read_current(spark, tables_dir, up_to="education").select("id", encode_category(F.col("education"), lookup).alias("education_code"))



ORDINAL_ENCODE_SQL = f"""
WITH cur AS ({CURRENT_SHOPPERS_SQL})
SELECT cur.id, c.rank::INT AS education_code FROM cur
LEFT JOIN category_orders c ON c.attribute = 'education' AND lower(c.value) = {_FOLD_SQL.format(c='cur.education')}
"""


def make_income_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-class income label of each kept current shopper; the raw income is not returned.

    Income and year of birth are mean-filled, rows beyond 3 IQR on either are
    removed, and the kept incomes are cut into three equal-width bins.
    """
    current = read_current(spark, tables_dir, materialized=True, up_to="income")
    return _income_labels(spark, tables_dir, current).select("id", F.col("income_class").alias("income"))


MAKE_INCOME_LABEL_SQL = f"""
WITH cur AS ({CURRENT_SHOPPERS_SQL}),
m AS (SELECT avg(income) FILTER (WHERE NOT isnan(income)) AS mi, avg(year_birth) AS my FROM cur),
f AS (SELECT id, CASE WHEN income IS NULL OR isnan(income) THEN mi ELSE income END AS income,
             coalesce(year_birth::DOUBLE, my) AS year_birth FROM cur, m),
q AS (SELECT quantile_cont(income, 0.25) AS i1, quantile_cont(income, 0.75) AS i3,
             quantile_cont(year_birth, 0.25) AS y1, quantile_cont(year_birth, 0.75) AS y3 FROM f),
k AS (SELECT f.* FROM f, q WHERE income >= i1 - 3 * (i3 - i1) AND income <= i3 + 3 * (i3 - i1)
        AND year_birth >= y1 - 3 * (y3 - y1) AND year_birth <= y3 + 3 * (y3 - y1)),
r AS (SELECT min(income) AS lo, max(income) AS hi FROM k)
SELECT id, ((income > lo + 1 * (hi - lo) / 3)::INT + (income > lo + 2 * (hi - lo) / 3)::INT)::INT AS income FROM k, r
"""


def approx_income_quartiles(spark: SparkSession, tables_dir: str, rank_error: float = 0.001) -> DataFrame:
    """Approximate Q1, median and Q3 of current present incomes, each an actual income."""
    q = approximate_quantiles(read_current(spark, tables_dir, up_to="income"), "income", [0.25, 0.5, 0.75], rank_error)
    return spark.createDataFrame([tuple(q)], "q1 double, median double, q3 double")


def approx_iqr_flags(spark: SparkSession, tables_dir: str, rank_error: float = 0.001) -> DataFrame:
    """iqr_flags with quartiles from a fixed-size sketch (one pass, no exact ranking)."""
    current = read_current(spark, tables_dir, materialized=True, up_to="income")
    quarts = {}
    for c in ("income", "year_birth"):
        q1, q3 = approximate_quantiles(current, c, [0.25, 0.75], rank_error)
        quarts[c] = (q1, q3)
    return _flags(current, quarts)


def approx_shopper_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-null values of every feed column (HyperLogLog sketches)."""
    return approx_distinct_counts(read_table(spark, tables_dir, "shoppers"))


def approx_equal_frequency_bins(spark: SparkSession, tables_dir: str, rank_error: float = 0.001) -> DataFrame:
    """Three income bins of about equal size, cut at approximate 1/3 and 2/3 quantiles."""
    current = read_current(spark, tables_dir, materialized=True, up_to="income")
    cut_1, cut_2 = approximate_quantiles(current, "income", [1 / 3, 2 / 3], rank_error)
    cuts = [] if cut_1 is None else [cut_1, cut_2]
    return current.select(
        "id", "income", cuts_below(F.col("income"), cuts).alias("bin"),
        F.lit(cut_1).cast("double").alias("cut_1"), F.lit(cut_2).cast("double").alias("cut_2"),
    )


def _income_labels(spark: SparkSession, tables_dir: str, current: DataFrame) -> DataFrame:
    """id and income class of each kept current shopper (the make_income_label rules)."""
    stats = fit_preparation(current, {}, round_ints=False, fill_columns=[])
    filled = fill_and_encode(current.select("id", "income", "year_birth"), stats, {})
    removed = F.lit(False)
    for c, (lo, hi) in stats.bounds.items():
        removed = removed | (F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi))
    return filled.where(~removed).select(
        "id", cuts_below(F.col("income"), stats.cuts.get("income", [])).alias("income_class")
    )


def campaign_acceptance_by_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acceptance of each campaign (and of the last one, `response`) per income class.

    Over kept current shoppers labelled as in make_income_label: rows, accepted
    offers (flag = 1) and their share; a missing flag counts as not accepted.
    """
    current = read_current(spark, tables_dir, materialized=True)
    labelled = current.join(_income_labels(spark, tables_dir, current), "id")
    flags = sorted(c for c in current.columns if c.startswith("accepted_cmp")) + ["response"]
    long = labelled.select(
        "income_class",
        F.explode(F.array(*[F.struct(F.lit(c).alias("campaign"), F.col(c).alias("flag")) for c in flags])).alias("u"),
    )
    return long.groupBy(F.col("income_class").cast("int").alias("income"), F.col("u.campaign").alias("campaign")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count(F.when(F.col("u.flag") == 1, 1)).cast("bigint").alias("accepted"),
    ).withColumn("rate", (F.col("accepted") / F.col("n")).cast("double"))


CAMPAIGN_ACCEPTANCE_BY_INCOME_SQL = f"""
WITH lab AS ({MAKE_INCOME_LABEL_SQL}),
cur AS ({CURRENT_SHOPPERS_SQL}),
j AS (SELECT lab.income AS income_class, cur.* FROM cur JOIN lab USING (id)),
u AS ({" UNION ALL ".join(f"SELECT income_class, '{c}' AS campaign, {c} AS flag FROM j"
                          for c in ["accepted_cmp1", "accepted_cmp2", "accepted_cmp3", "accepted_cmp4", "accepted_cmp5", "response"])})
SELECT income_class::INT AS income, campaign, count(*)::BIGINT AS n, count(*) FILTER (WHERE flag = 1)::BIGINT AS accepted,
       (count(*) FILTER (WHERE flag = 1) / count(*))::DOUBLE AS rate
FROM u GROUP BY ALL
"""


def enrolment_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current shoppers per enrolment year (dates normalized; unreadable dates form a null
    year): shoppers, mean present income, mean total spend and mean purchases per channel."""
    current = read_current(spark, tables_dir)
    spend = sum(F.coalesce(F.col(c), F.lit(0)) for c in SPEND_COLUMNS)
    return current.groupBy(F.year(parse_mixed_date(F.col("dt_customer"))).alias("enrolment_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(present(F.col("income"))).alias("mean_income"),
        F.avg(spend.cast("double")).alias("mean_spend"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in CHANNEL_MEASURES],
    )


ENROLMENT_COHORTS_SQL = f"""
WITH cur AS ({CURRENT_SHOPPERS_SQL}),
d AS (SELECT cur.*, n.enrolled FROM cur LEFT JOIN ({NORMALIZE_DATES_SQL}) n USING (dt_customer))
SELECT year(enrolled)::INT AS enrolment_year, count(*)::BIGINT AS n,
       avg(CASE WHEN isnan(income) THEN NULL ELSE income END) AS mean_income,
       avg(({' + '.join(f'coalesce({c}, 0)' for c in SPEND_COLUMNS)})::DOUBLE) AS mean_spend,
       {', '.join(f'avg({c}::DOUBLE) AS mean_{c}' for c in CHANNEL_MEASURES)}
FROM d GROUP BY ALL
"""
