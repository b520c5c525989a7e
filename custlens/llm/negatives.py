"""Mine hard negatives: rows of other labels that score just below an anchor's positives.

Vectors are kept in blocks, one array per dimension. An anchor reads a block's
dimensions in the order of its own largest components. After every few of them
the least and greatest products that the unread ones can still add bound each
row's score, and rows that cannot reach the result leave the candidates. The
first scan finds each anchor's best rows of its own label, the second the rows
of other labels in the score windows that these positives set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.session import materialize

POSITIVES = 5
NEGATIVES = 3
# Shares of the positive's score, in percent, between which a negative is hard.
WINDOW = (50, 95)
SCALE = 256

# A task compares up to so many anchors with so many rows.
BLOCK_ROWS = 1 << 14
BLOCK_ANCHORS = 1 << 14
# Dimensions read between two looks at the bounds.
STRIDE = 16


def _vectors(rows: pa.Table, dimensions: int, dtype: type) -> np.ndarray:
    """One row per vector, with zeros after the end of short ones."""
    column = rows["vector"].combine_chunks()
    lengths = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy()
    owner = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    table = np.zeros((len(lengths), dimensions), dtype)
    table[owner, place] = values
    return table


def scan(
    columns: np.ndarray, anchor: np.ndarray, rows: np.ndarray, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Candidates among `rows` that `keep` never rules out, and their exact scores.

    `columns` holds one array per dimension. `keep` gets a lower and an upper
    bound of every candidate's score; in the end both are the score itself.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([columns.min(axis=1), columns.max(axis=1)])[:, order] * anchor[order]
    # What the dimensions from each place on can add at least and at most.
    least = np.append(np.cumsum(ends.min(axis=0)[::-1])[::-1], 0)
    most = np.append(np.cumsum(ends.max(axis=0)[::-1])[::-1], 0)
    scores = np.zeros(len(rows), columns.dtype)
    for start in range(0, len(order), STRIDE):
        stop = min(start + STRIDE, len(order))
        everything = len(rows) == columns.shape[1]
        for dimension in order[start:stop]:
            column = columns[dimension] if everything else columns[dimension][rows]
            scores += column * anchor[dimension]
        kept = keep(scores + least[stop], scores + most[stop])
        if not kept.all():
            rows, scores = rows[kept], scores[kept]
    return rows, scores


def _best(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores; of equal ones the first."""
    if len(scores) > count:
        among = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return among[np.argsort(-scores[among], kind="stable")[:count]]
    return np.argsort(-scores, kind="stable")


def _nearest(columns: np.ndarray, anchor: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The best rows as (place, score, 0)."""

    def keep(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        if len(lower) <= POSITIVES:
            return np.ones(len(lower), bool)
        return upper >= np.partition(lower, -POSITIVES)[-POSITIVES]

    rows, scores = scan(columns, anchor, rows, keep)
    for place in _best(scores, POSITIVES):
        yield rows[place], scores[place], 0


def _in_windows(
    columns: np.ndarray, anchor: np.ndarray, rows: np.ndarray, positives: list[int]
) -> Iterator[tuple[int, int, int]]:
    """The best rows in the window of each positive's score, as (place, score, number of the positive)."""
    windows = [(-(-WINDOW[0] * score // 100), WINDOW[1] * score // 100) for score in positives]
    bottom, top = min(low for low, _ in windows), max(high for _, high in windows)
    rows, scores = scan(columns, anchor, rows, lambda lower, upper: (upper >= bottom) & (lower <= top))
    for number, (low, high) in enumerate(windows):
        inside = np.flatnonzero((scores >= low) & (scores <= high))
        for place in inside[_best(scores[inside], NEGATIVES)]:
            yield rows[place], scores[place], number


_FOUND = pa.schema([("anchor_id", pa.int64()), ("number", pa.int32()), ("found_id", pa.int64()), ("score", pa.int64())])


def _compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """Scan a block of rows for each anchor of a block; with `positives` in their windows, else for positives."""
    found: list[tuple] = []
    if anchors.num_rows and rows.num_rows:
        rows = rows.sort_by("vec_id")
        dimensions = max(int(np.max(part["vector"].combine_chunks().value_lengths().to_numpy())) for part in (anchors, rows))
        queries, table = (_vectors(part, dimensions, np.int64) for part in (anchors, rows))
        # The narrowest type that holds every score.
        peak = float(np.abs(queries).max(initial=0)) * float(np.abs(table).max(initial=0)) * dimensions
        dtype = np.int32 if peak < 2**31 else np.int64
        queries, columns = queries.astype(dtype), np.ascontiguousarray(table.T, dtype)
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        positives = anchors["positives"].to_pylist() if "positives" in anchors.column_names else None
        for number, (anchor_id, label) in enumerate(
            zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), strict=True)
        ):
            if positives is None:
                candidates = np.flatnonzero((labels == label) & (ids != anchor_id))
                hits = _nearest(columns, queries[number], candidates)
            else:
                candidates = np.flatnonzero(labels != label)
                hits = _in_windows(columns, queries[number], candidates, positives[number])
            found += [(anchor_id, window, int(ids[row]), int(score)) for row, score, window in hits]
    columns = list(zip(*found, strict=True)) if found else [[]] * len(_FOUND)
    return pa.table([pa.array(values, field.type) for values, field in zip(columns, _FOUND, strict=True)], _FOUND)


def _scan_blocks(anchors: DataFrame, rows: DataFrame, anchor_blocks: int, row_blocks: int) -> DataFrame:
    """Every anchor against every row, one task call for a block of each."""

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    # A fixed number of tasks: blocks are small in bytes, which Spark would merge them by, but take long to compare.
    tasks = min(anchor_blocks * row_blocks, int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    left = anchors.withColumn("a", block(anchor_blocks)).withColumn("b", every(row_blocks)).repartition(tasks, "a", "b")
    right = rows.withColumn("b", block(row_blocks)).withColumn("a", every(anchor_blocks)).repartition(tasks, "a", "b")
    return (
        left.groupBy("a", "b")
        .cogroup(right.groupBy("a", "b"))
        .applyInArrow(
            lambda some, others: _compare(some.drop_columns(["a", "b"]), others.drop_columns(["a", "b"])),
            "anchor_id long, number int, found_id long, score long",
        )
    )


def _first(found: DataFrame, count: int) -> DataFrame:
    """The highest scores per anchor and number, equal ones by id, with their rank from 1."""
    order = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(vectors: DataFrame, is_anchor: Column, block_rows: int = BLOCK_ROWS, block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """Hard negatives for the rows of (vec_id, embedding, label) that `is_anchor` picks by vec_id.

    Components are scaled by `SCALE` and rounded down; a score is the integer
    inner product. Each anchor's positives are its `POSITIVES` best other rows
    of the same label, and each positive has the `NEGATIVES` best rows of other
    labels whose score lies within `WINDOW` percent of its own; equal scores
    are ordered by vec_id. Columns: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.

    Rows without an id, label or vector and rows with a null or non-finite
    component take no part. Rows that repeat an id count once, the least by
    label and vector. Short vectors count as continued with zeros. Scores must
    fit in 64 bits. Further columns are left out.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & whole)
    clean = clean.select(
        F.col("vec_id").cast("long"),
        F.struct(
            F.col("label").cast("long").alias("label"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"),
        ).alias("row"),
    )
    rows = materialize(clean.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")
    # Renamed columns keep the two sides of a scan apart, which read one table.
    anchors = rows.where(is_anchor).toDF(*rows.columns)
    row_blocks, anchor_blocks = -(-rows.count() // block_rows) or 1, -(-anchors.count() // block_anchors) or 1

    positives = _first(_scan_blocks(anchors, rows, anchor_blocks, row_blocks), POSITIVES)
    positives = materialize(positives.select("anchor_id", "rank", "found_id", "score"), "positives")
    scores = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found"))
    with_windows = anchors.join(scores, "vec_id").select(
        "vec_id", "label", "vector", F.col("found.score").alias("positives")
    )
    negatives = _first(_scan_blocks(with_windows, rows, anchor_blocks, row_blocks), NEGATIVES)
    named = positives.select(
        "anchor_id",
        (F.col("rank") - 1).alias("number"),
        F.col("found_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
    )
    return negatives.join(named, ["anchor_id", "number"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
