"""Exact and approximate order statistics that scale.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a global quantile of a continuous column would land in
a single task. ``order_statistics`` instead cuts the range of values into
equal bins and counts each: the bin that holds a wanted rank either has a
single value, which is the answer, or is cut again. Every pass is an ordinary
aggregation that combines map-side, and no task gathers more than a few
numbers per bin, at any size.
"""

import math
import sys
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 4096
# Most bins whose counts are gathered in one pass, over all ranges together.
MAX_BINS = 200_000


def present(col: Column) -> Column:
    """The value, or null when it is null or NaN."""
    return F.when(col.isNotNull() & ~F.isnan(col.cast("double")), col)


def _group_cond(by, group) -> Column:
    if by is None:
        return F.lit(True)
    return F.col(by) == F.lit(group)


def group_sizes(df: DataFrame, value: str, groups, by=None, weight=None) -> dict:
    """Non-null values of `value` per listed group, in one pass; with `weight`, a row stands for that many."""
    rows = F.sum(F.when(F.col(value).isNotNull(), F.col(weight) if weight else F.lit(1)))
    if by is None:
        total = df.agg(rows).first()[0] or 0
        return {g: total for g in groups}
    listed = df.where(F.col(by).isin([g for g in groups if g is not None]))
    sizes = {row[0]: row[1] or 0 for row in listed.groupBy(by).agg(rows).collect()}
    return {g: sizes.get(g, 0) for g in groups}


def _stretch_of(group_by, stretches) -> Column:
    """Number of the stretch (group, least, most) that holds a row, or null; stretches never overlap."""
    tag = F.lit(None).cast("int")
    for number, (group, least, most) in reversed(list(enumerate(stretches))):
        inside = _group_cond(group_by, group)
        if least is not None:
            inside = inside & (F.col("_v") >= F.lit(least)) & (F.col("_v") <= F.lit(most))
        tag = F.when(inside, F.lit(number)).otherwise(tag)
    return tag


def _bin_of(stretches, kind, bins: int) -> Column:
    """Which of `bins` equal parts of its stretch a value lies in.

    The least and the greatest value have bins of their own, so that every
    pass narrows a stretch, however unevenly its values are spread.
    """

    def of_stretch(values, type_) -> Column:
        return F.element_at(F.array(*[F.lit(v).cast(type_) for v in values]), F.col("_t") + 1)

    least, most = [s[1] for s in stretches], [s[2] for s in stretches]
    if isinstance(least[0], int) and all(high - low < 2**62 for low, high in zip(least, most)):
        # Doubles cannot tell large neighbouring integers apart, but their distances are exact.
        above = (F.col("_v").cast("bigint") - of_stretch(least, "bigint")).cast("double")
        width = [float(high - low) for low, high in zip(least, most)]
    else:
        # Halves, because the distance between two doubles may exceed the greatest one.
        limit = sys.float_info.max
        low_half, high_half = ([max(-limit, min(limit, float(v))) / 2 for v in ends] for ends in (least, most))
        above = F.col("_v").cast("double") / 2 - of_stretch(low_half, "double")
        width = [high - low for low, high in zip(low_half, high_half)]
    place = (above / of_stretch([w or 1.0 for w in width], "double") * bins).cast("int")
    return F.when(F.col("_v") == of_stretch(least, kind), -1).when(F.col("_v") == of_stretch(most, kind), bins + 1).otherwise(place)


def order_statistics(
    df: DataFrame, value: str, targets, by=None, sizes=None, accuracy=DEFAULT_ACCURACY, weight=None
) -> dict:
    """Exact k-th smallest non-null `value` per (group, rank) target, ranks from 1.

    `targets` is a list of (group, rank); group is ignored when `by` is None.
    Returns {(group, rank): value}. Callers turn NaN into null first. A pass
    cuts each range that is still open into up to `accuracy` bins. With
    `weight`, a row stands for that many equal values.
    """
    targets = list(dict.fromkeys(targets))
    if not targets:
        return {}
    rows = (F.col(weight) if weight else F.lit(1)).alias("_n")
    base = df.select(*([by] if by else []), F.col(value).alias("_v"), rows).where(F.col("_v").isNotNull())
    if sizes is None:
        sizes = group_sizes(base, "_v", sorted({g for g, _ in targets}, key=repr), by, "_n")
    for g, r in targets:
        if not 1 <= r <= sizes.get(g, 0):
            raise ValueError(f"rank {r} outside 1..{sizes.get(g, 0)} for group {g!r}")

    wanted = {}
    for g, r in targets:
        wanted.setdefault((g, None, None), {})[r] = (g, r)
    groups = list(wanted)
    tagged = base.select(_stretch_of(by, groups).alias("_t"), "_v").where(F.col("_t").isNotNull())
    ends = tagged.groupBy("_t").agg(F.min("_v").alias("least"), F.max("_v").alias("most")).collect()
    # Each stretch (group, least, most) with the targets in it, as {rank in the stretch: target}.
    stretches = {(groups[row["_t"]][0], row["least"], row["most"]): wanted[groups[row["_t"]]] for row in ends}

    found = {}
    while stretches:
        keys = list(stretches)
        bins = max(2, min(accuracy, MAX_BINS // len(keys)))
        tagged = base.select(_stretch_of(by, keys).alias("_t"), "_v", "_n").where(F.col("_t").isNotNull())
        counted = tagged.groupBy("_t", _bin_of(keys, base.schema["_v"].dataType, bins).alias("_bin")).agg(
            F.sum("_n").alias("n"), F.min("_v").alias("least"), F.max("_v").alias("most")
        )
        filled = {}
        for row in sorted(counted.collect(), key=lambda row: (row["_t"], row["_bin"])):
            filled.setdefault(row["_t"], []).append(row)
        narrower = {}
        for number, rows in filled.items():
            upto = list(accumulate(row["n"] for row in rows))
            for rank, target in stretches[keys[number]].items():
                at = bisect_left(upto, rank)
                row = rows[at]
                if row["least"] == row["most"]:
                    found[target] = row["least"]
                else:
                    stretch = (keys[number][0], row["least"], row["most"])
                    narrower.setdefault(stretch, {})[rank - upto[at] + row["n"]] = target
        stretches = narrower
    return found


def continuous_quantiles(df: DataFrame, value: str, probs, by=None, groups=None) -> dict:
    """Exact continuous quantiles (linear interpolation between order statistics).

    For n values and probability p the position is h = (n - 1) * p; the result
    is v[floor(h)] + (h - floor(h)) * (v[floor(h) + 1] - v[floor(h)]) over the
    sorted values, the definition of SQL ``quantile_cont``. Returns
    {(group, p): q}; q is None for a group without values.
    """
    groups = [None] if by is None else list(groups)
    base = df.select(*([by] if by else []), present(F.col(value)).alias("_q")).where(
        F.col("_q").isNotNull()
    )
    sizes = group_sizes(base, "_q", groups, by)
    targets, plan = [], {}
    for g in groups:
        n = sizes[g]
        for p in probs:
            if n == 0:
                plan[(g, p)] = None
                continue
            h = (n - 1) * p
            j = math.floor(h)
            lo_rank, hi_rank = j + 1, min(j + 2, n)
            plan[(g, p)] = (lo_rank, hi_rank, h - j)
            targets += [(g, lo_rank), (g, hi_rank)]
    stats = order_statistics(base, "_q", targets, by=by, sizes=sizes)
    out = {}
    for (g, p), spec in plan.items():
        if spec is None:
            out[(g, p)] = None
            continue
        lo_rank, hi_rank, frac = spec
        lo, hi = float(stats[(g, lo_rank)]), float(stats[(g, hi_rank)])
        out[(g, p)] = lo + frac * (hi - lo) if frac else lo
    return out


def approximate_quantiles(df: DataFrame, value: str, probs, rank_error: float = 0.001) -> list:
    """Quantiles from ``percentile_approx``, each a present value of the column.

    The sketch's accuracy is set ten times finer than `rank_error`, so every
    returned value's rank lies within ``rank_error * n`` of ``p * n``. The
    sketch has a fixed size, so this is one cheap pass at any scale.
    """
    accuracy = max(100, math.ceil(10.0 / rank_error))
    row = df.agg(
        F.percentile_approx(present(F.col(value)), list(probs), accuracy).alias("q")
    ).first()
    return [None if row["q"] is None else float(v) for v in (row["q"] or [None] * len(probs))]
