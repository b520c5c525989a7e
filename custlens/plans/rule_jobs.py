"""Which shopper traits go with which income class, as rules that people can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlens.operators.rules import class_rules
from custlens.plans.sample_jobs import LABEL, income_classes
from custlens.sources.schemas import CLASSIFICATION_FEATURES


def income_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of up to three traits that make an income class clearly more likely."""
    return class_rules(income_classes(spark, tables_dir), CLASSIFICATION_FEATURES, LABEL)


_COLUMNS = sorted(CLASSIFICATION_FEATURES)
_BINS_SQL = ", ".join(
    f"""CASE WHEN (SELECT count(DISTINCT {c}) FROM income_classes) <= 5 THEN {c}
    ELSE ({c} > (SELECT min({c}) + (max({c}) - min({c})) / 3 FROM income_classes))::INT
       + ({c} > (SELECT min({c}) + 2 * (max({c}) - min({c})) / 3 FROM income_classes))::INT END AS {c}"""
    for c in _COLUMNS
)
INCOME_RULES_SQL = f"""
WITH binned AS (SELECT row_id, income, {_BINS_SQL} FROM income_classes),
trait AS (SELECT row_id, income, name, name || '=' || value AS t FROM binned UNPIVOT (value FOR name IN ({", ".join(_COLUMNS)}))),
sets AS (
  SELECT [t] AS traits, income, count(*) AS n_class FROM trait GROUP BY ALL
  UNION ALL
  SELECT [a.t, b.t], a.income, count(*) FROM trait a JOIN trait b ON a.row_id = b.row_id AND a.name < b.name GROUP BY ALL
  UNION ALL
  SELECT [a.t, b.t, c.t], a.income, count(*) FROM trait a JOIN trait b ON a.row_id = b.row_id AND a.name < b.name
  JOIN trait c ON b.row_id = c.row_id AND b.name < c.name GROUP BY ALL
),
counted AS (SELECT *, sum(n_class) OVER (PARTITION BY traits) AS n FROM sets),
share AS (SELECT income, count(*) AS class_rows, sum(count(*)) OVER () AS total FROM income_classes GROUP BY income),
rule AS (
  SELECT c.*, class_rows, total FROM counted c JOIN share USING (income)
  WHERE 100 * n_class >= total AND 2 * n_class >= n AND 20 * (n_class * total - class_rows * n) >= n * total
)
SELECT array_to_string(traits, ' & ') AS traits, income, n::BIGINT AS n, n_class::BIGINT AS n_class,
       n_class / n AS confidence, (n_class / n) / (class_rows / total) AS lift
FROM rule r WHERE NOT EXISTS (
  SELECT 1 FROM counted s WHERE s.income = r.income AND len(s.traits) < len(r.traits) AND list_has_all(r.traits, s.traits)
  AND 20 * (r.n_class * s.n - s.n_class * r.n) < r.n * s.n)
"""
