"""Consecutive row numbers over a whole table without one task holding all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.session import materialize

# A generated row id holds the partition above these bits and the row's place in it below.
_PLACE_BITS = 33


def number_rows(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """`df` with each row's place, from 0, in the given order.

    The rows are sorted into ranges and written; a row's place is its place
    within its range plus the sizes of the ranges before it, one number per
    range. Rows that tie in every column of `order` are numbered in any order.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = materialize(ranged.withColumn(name, F.monotonically_increasing_id()), "ranges")
    part = F.shiftright(name, _PLACE_BITS)
    sizes = rows.groupBy(part.alias("part")).count().orderBy("part").collect()
    before, pairs = 0, []
    for part_number, size in sizes:
        pairs.append((part_number, before))
        before += size
    offsets = F.broadcast(df.sparkSession.createDataFrame(pairs, "_part long, _before long"))
    place = F.col(name).bitwiseAND((1 << _PLACE_BITS) - 1)
    return rows.join(offsets, part == F.col("_part")).withColumn(name, place + F.col("_before")).drop("_part", "_before")
