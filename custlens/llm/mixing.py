"""Mix sources to target weights by repeating and leaving out documents.

Every source gets a share of the mix by weight, up to a number of copies of
itself. All its documents start with the same number of copies, whose
fractional part must become 0 or 1 document by document. Pivotal rounding
pairs two documents and moves words of the mix from one to the other, in a
random direction that keeps both expectations, until one of them is whole. The
words taken from the source never change on the way. Documents are settled in
groups, and what each group leaves over is settled in the next level of a tree,
until every source has one document left, which is taken in part.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.operators.ranking import number_rows
from custlens.session import materialize

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_COPIES = 2
# Documents settled by one task call, and groups whose remainders meet one level up.
GROUP_DOCS = 1 << 16

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, max_copies: int = MAX_COPIES
) -> DataFrame:
    """Words to take from each source, for (source, source_size): adds `target`.

    Sources in code-point order, null last, take the weights in turn and share
    `share` times all words. What a source could only take beyond `max_copies`
    of itself goes to the others by weight.
    """
    turn = F.col("place") % len(weights)
    ordered = number_rows(sizes, F.col("source").asc_nulls_last(), name="place")
    sources = materialize(
        ordered.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))), "sources"
    )
    limit = F.col("source_size") * float(max_copies)
    words, total_weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    goal, full = share * (words or 0), 0
    per_weight = goal / (total_weight or 1)
    while True:
        over = F.col("weight") * F.lit(per_weight) > limit
        row = sources.agg(
            F.count_if(over).alias("full"),
            F.sum(F.when(over, limit)).alias("taken"),
            F.sum(F.when(~over, F.col("weight"))).alias("open_weight"),
        ).first()
        if row["full"] == full or not row["open_weight"]:
            break
        full = row["full"]
        per_weight = (goal - row["taken"]) / row["open_weight"]
    return sources.select("source", "source_size", F.least(limit, F.col("weight") * F.lit(per_weight)).alias("target"))


def settle(sizes: np.ndarray, fractions: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Make all fractions but one at most 0 or 1, with the sum of sizes * fractions unchanged."""
    fractions = fractions.copy()
    while True:
        left = np.flatnonzero((fractions > 0) & (fractions < 1))
        if len(left) < 2:
            return fractions
        a, b = left[: len(left) // 2 * 2].reshape(-1, 2).T
        has_a, has_b = fractions[a] * sizes[a], fractions[b] * sizes[b]
        lacks_a, lacks_b = (1 - fractions[a]) * sizes[a], (1 - fractions[b]) * sizes[b]
        to_a, to_b = np.minimum(lacks_a, has_b), np.minimum(has_a, lacks_b)
        # Moving less is likelier, so that neither document gains on average.
        gains = random.random(len(a)) * (to_a + to_b) < to_b
        words = np.where(gains, to_a, -to_b)
        fractions[a] = np.clip(fractions[a] + words / sizes[a], 0, 1)
        fractions[b] = np.clip(fractions[b] - words / sizes[b], 0, 1)
        # One of the two is whole now; rounding errors must not keep it open.
        fractions[a[gains & (lacks_a <= has_b)]] = 1
        fractions[b[gains & (lacks_a > has_b)]] = 0
        fractions[a[~gains & (has_a <= lacks_b)]] = 0
        fractions[b[~gains & (has_a > lacks_b)]] = 1


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    group_docs: int = GROUP_DOCS,
) -> DataFrame:
    """How often the mix takes each document of (doc_id, source, text).

    Columns: doc_id, source, size (words), source_size, target (words wanted of
    the source), copies (whole ones), rest_words (words of one more copy, which
    one document of a source at most is cut to) and taken (words in all). The
    words taken from a source equal its target but for rounding. The result
    depends on the rows and the seed, not on how they are partitioned. Null
    texts and texts without words have size 0 and are never taken; documents
    without a source form a source, documents without an id count as any other,
    and repeated rows are drawn one by one. Further columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = materialize(docs.select("doc_id", "source", size.alias("size")), "sizes")
    targets = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_copies
    ).withColumnRenamed("source", "of_source")
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    numbered = number_rows(sized, F.col("source"), order, F.col("doc_id"), F.col("size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    level = (
        numbered.join(materialize(targets, "targets"), F.col("source").eqNullSafe(F.col("of_source")))
        .drop("of_source")
        .withColumn("whole", F.floor(rate))
        .withColumn("fraction", F.when(F.col("size") > 0, rate - F.col("whole")).otherwise(0.0))
        .withColumn("node", F.floor(F.col("position") / group_docs))
    )

    def settle_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        random = np.random.default_rng([seed, nodes, rows["position"][0].as_py()])
        settled = settle(rows["size"].to_numpy(), rows["fraction"].to_numpy(), random)
        return rows.set_column(rows.schema.get_field_index("fraction"), "fraction", pa.array(settled))

    done = []
    nodes = -(-sized.count() // group_docs)
    while True:
        settled = materialize(level.groupBy("source", "node").applyInArrow(settle_group, level.schema), "settled")
        if nodes <= 1:
            done.append(settled)
            break
        between = (F.col("fraction") > 0) & (F.col("fraction") < 1)
        done.append(settled.where(~between))
        level = settled.where(between).withColumn("node", F.floor(F.col("node") / group_docs))
        nodes = -(-nodes // group_docs)
    copies = F.floor(F.col("whole") + F.col("fraction"))
    return (
        reduce(DataFrame.unionByName, done)
        .withColumn("copies", copies)
        .withColumn("rest_words", F.round((F.col("whole") + F.col("fraction") - F.col("copies")) * F.col("size")).cast("long"))
        .withColumn("taken", F.col("copies") * F.col("size") + F.col("rest_words"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", "rest_words", "taken")
    )
