"""Means and deviations of numeric columns, learned once and applied to any rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators.quantiles import present


@dataclass
class Scale:
    """Mean and sample standard deviation of each column, over its present values."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def learn(cls, rows: DataFrame, columns: list[str]) -> Scale:
        """One aggregation; a column without values has mean 0, a constant one deviation 0."""
        values = [present(F.col(f"`{c}`")).cast("double") for c in columns]
        found = rows.agg(*map(F.avg, values), *map(F.stddev_samp, values)).first()
        numbers = [value or 0.0 for value in found]
        return cls(dict(zip(columns, numbers)), dict(zip(columns, numbers[len(columns) :])))

    def filled(self, column: str) -> Column:
        """The column with its mean in place of null and NaN."""
        return F.coalesce(present(F.col(f"`{column}`")).cast("double"), F.lit(self.means[column]))

    def scaled(self, column: str) -> Column:
        """The column at mean 0 and deviation 1; 0 where it is missing or constant."""
        deviation = self.deviations[column]
        return (self.filled(column) - self.means[column]) / deviation if deviation else F.lit(0.0)

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(column, mean, self.deviations[column]) for column, mean in self.means.items()]
        spark.createDataFrame(rows, "name string, mean double, deviation double").coalesce(1).write.mode(
            "overwrite"
        ).parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scale:
        rows = spark.read.parquet(path).collect()
        return cls({r["name"]: r["mean"] for r in rows}, {r["name"]: r["deviation"] for r in rows})
