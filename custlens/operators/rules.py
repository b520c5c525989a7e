"""Rules that lead from a few traits of a row to its class.

A trait is a column with one of its values. Rows that agree in all traits are
combined first; their number depends on the traits and not on the rows, so the
combinations of traits are counted over far fewer rows than the table has.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.functions.bins import cuts_below, equal_width_cuts
from custlens.session import materialize

MAX_VALUES = 5
BINS = 3
MAX_TRAITS = 3
MIN_SUPPORT_PERCENT = 1
MIN_CONFIDENCE_PERCENT = 50
MIN_GAIN_PERCENT = 5

_PLACE_BITS = 10
_TRAIT_BITS = 20


def traits_of(df: DataFrame, columns: list[str]) -> tuple[DataFrame, dict[str, list[int]]]:
    """Integer `columns` with few values each, and these values.

    Columns with over `MAX_VALUES` distinct values are cut into `BINS` bins of
    equal width; nulls are no values.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns]))
    values = materialize(df.select(pairs.alias("pair")).select("pair.*").where("value is not null").distinct(), "values")
    found = values.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    wide = {row["name"]: equal_width_cuts(row["low"], row["high"], BINS) for row in found.where(F.col("n") > MAX_VALUES).collect()}
    domains = {name: list(range(BINS)) for name in wide}
    for row in values.where(~F.col("name").isin(list(wide))).orderBy("name", "value").collect():
        domains.setdefault(row["name"], []).append(row["value"])
    return df.withColumns({name: cuts_below(F.col(name), cuts) for name, cuts in wide.items()}), domains


def _exact(value: str | Column) -> Column:
    """A count whose products with other counts stay exact."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(17,0)")


def trait_counts(df: DataFrame, domains: dict[str, list[int]], label: str) -> DataFrame:
    """Rows by combination of up to `MAX_TRAITS` traits and class: traits (array), label, n_class, and n over all classes.

    Traits are numbered, and the numbers of a combination packed into one, so
    that counting handles plain numbers.
    """
    columns = sorted(domains)
    names, numbers = [""], []
    for column in columns:
        place = F.array_position(F.lit(domains[column]), F.col(column))
        numbers.append(F.when(F.col(column).isNotNull(), place + (len(names) - 1)))
        names += [f"{column}={value}" for value in domains[column]]
    # Place 0 stands for no further trait.
    numbers.insert(0, F.lit(0).cast("long"))
    places = [
        sum((place + 1) << (_PLACE_BITS * turn) for turn, place in enumerate(some))
        for size in range(1, MAX_TRAITS + 1)
        for some in combinations(range(len(columns)), size)
    ]
    alike = df.groupBy(*columns, label).agg(F.count(F.lit(1)).alias("n_class"))
    # These rows are small but each takes part in many combinations, so their tasks must not be merged by size.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = alike.select(F.array(*numbers).alias("numbers"), label, "n_class").repartition(tasks, "numbers")
    chosen = chosen.select("*", F.explode(F.lit(places)).alias("places"))

    def part(value: str, turn: int, bits: int) -> Column:
        return F.shiftright(value, bits * turn).bitwiseAND((1 << bits) - 1).cast("int")

    packed = [F.shiftleft(F.get("numbers", part("places", turn, _PLACE_BITS)), _TRAIT_BITS * turn) for turn in range(MAX_TRAITS)]
    counts = (
        chosen.select(sum(packed[1:], packed[0]).alias("packed"), label, "n_class")
        .where("packed is not null")
        .groupBy("packed", label)
        .agg(F.sum("n_class").alias("n_class"))
    )
    totals = counts.groupBy("packed").agg(F.sum("n_class").alias("n"))
    traits = F.array(*[F.get(F.lit(names), part("packed", turn, _TRAIT_BITS)) for turn in range(MAX_TRAITS)])
    return counts.join(totals, "packed").select(F.array_remove(traits, "").alias("traits"), label, "n_class", "n")


def class_rules(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """Rules from one to `MAX_TRAITS` traits to a class: traits, label, n, n_class, confidence and lift.

    A rule covers at least `MIN_SUPPORT_PERCENT` of all rows with its class,
    is right for `MIN_CONFIDENCE_PERCENT` of the rows it fits, and is
    `MIN_GAIN_PERCENT` points better than the class's share and than every rule
    with only some of its traits. Shares are compared as products of counts,
    without rounding. A null value is no trait; rows without a class are left out.
    """
    df = df.where(F.col(label).isNotNull())
    shares = df.groupBy(label).agg(F.count(F.lit(1)).alias("class_rows"))
    total = shares.agg(F.sum("class_rows")).first()[0] or 0
    counts = trait_counts(*traits_of(df, columns), label)
    # Fewer traits fit more rows, so the simpler rules of a frequent one are frequent too.
    frequent = materialize(counts.where(100 * F.col("n_class") >= MIN_SUPPORT_PERCENT * total), "trait_counts")

    def better(n_class: str, n: str, other_class: str, other_n: str | Column) -> Column:
        gain = _exact(n_class) * _exact(other_n) - _exact(other_class) * _exact(n)
        return 100 * gain >= MIN_GAIN_PERCENT * (_exact(n) * _exact(other_n))

    sure = (
        frequent.where(100 * F.col("n_class") >= MIN_CONFIDENCE_PERCENT * F.col("n"))
        .join(shares, label)
        .where(better("n_class", "n", "class_rows", F.lit(total)))
    )
    some = [F.array_remove(F.col("traits"), F.get("traits", F.lit(place))) for place in range(MAX_TRAITS)]
    single = [F.array(F.get("traits", F.lit(place))) for place in range(MAX_TRAITS)]
    parts = F.filter(F.array_distinct(F.array(*some, *single)), lambda p: F.size(p).between(1, F.size("traits") - 1) & ~F.exists(p, F.isnull))
    simpler = frequent.select(F.col("traits").alias("part"), label, F.col("n").alias("part_n"), F.col("n_class").alias("part_class"))
    beaten = (
        sure.select("traits", label, "n", "n_class", F.explode(parts).alias("part"))
        .join(simpler, ["part", label])
        .where(~better("n_class", "n", "part_class", "part_n"))
        .select("traits", label)
    )
    confidence = F.col("n_class") / F.col("n")
    return sure.join(beaten, ["traits", label], "left_anti").select(
        F.array_join("traits", " & ").alias("traits"),
        label,
        "n",
        "n_class",
        confidence.alias("confidence"),
        (confidence / (F.col("class_rows") / total)).alias("lift"),
    )
