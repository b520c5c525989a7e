"""Rank documents for test items by weighted terms, exactly, with sparse ball trees.

A document is a sparse vector of term weights, an item a vector of term counts,
and a score their inner product in whole numbers. Documents are read in blocks,
and each block is split into balls: a centre and the greatest distance from it.
No document of a ball scores more than the item's product with the centre plus
its length times the radius, so balls are opened from the highest bound down,
until it falls below the item's tenth best score so far. Bounds are rounded up
by more than floating-point arithmetic can lose; documents are scored exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlens.llm.arrays import TextSlice, fold_ascii, ranges, text_slices, words_of
from custlens.session import materialize

RESULTS = 10
BLOCK_CHARS = 2_000_000
LEAF_DOCS = 64
TREE_DOCS = 4096
TREE_TERMS = 1 << 20

_SLACK = 1e-9


def _term_counts(part: TextSlice, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text, then the places in the sorted vocabulary of those it holds, their counts and row offsets."""
    words = words_of(part, fold_ascii)
    places = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    known = vocabulary[places] == words.hashes
    totals = np.diff(words.offsets)
    rows = np.repeat(np.arange(len(totals)), totals)[known]
    cells, counts = np.unique(rows * len(vocabulary) + places[known], return_counts=True)
    offsets = np.searchsorted(cells, np.arange(len(totals) + 1) * len(vocabulary))
    return totals, cells % len(vocabulary), counts, offsets


@dataclass
class Sparse:
    """Rows of (term, value) pairs; row i holds the range offsets[i]:offsets[i + 1] and is never empty."""

    terms: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> Sparse:
        counts = np.diff(self.offsets)[rows]
        places = ranges(self.offsets[rows], counts)
        return Sparse(self.terms[places], self.values[places], np.concatenate([[0], np.cumsum(counts)]))

    def products(self, vector: np.ndarray) -> np.ndarray:
        """Inner product of each row with a dense vector."""
        return np.add.reduceat(self.values * vector[self.terms], self.offsets[:-1])


@dataclass
class Ball:
    terms: np.ndarray
    centre: np.ndarray
    radius: float
    ids: np.ndarray
    vectors: Sparse | None
    halves: tuple[Ball, Ball] | None = None

    def bound(self, counts: np.ndarray, length: float) -> float:
        """At least the highest score that a document of the ball can have."""
        return (float(self.centre @ counts[self.terms]) + length * self.radius) * (1 + _SLACK) + 1


def grow(ids: np.ndarray, vectors: Sparse, dimensions: int) -> Ball:
    """Split documents in half along the line between two distant ones until `LEAF_DOCS` or fewer are left."""
    centre = np.bincount(vectors.terms, vectors.values, dimensions) / len(ids)
    squares = np.add.reduceat(vectors.values.astype(float) ** 2, vectors.offsets[:-1])
    distances = squares - 2 * vectors.products(centre) + centre @ centre
    radius = math.sqrt(max(float(distances.max()), 0) + _SLACK * float(squares.max()))
    terms = np.flatnonzero(centre)
    if len(ids) <= LEAF_DOCS:
        return Ball(terms, centre[terms], radius, ids, vectors)

    def dense(row: int) -> np.ndarray:
        own = slice(vectors.offsets[row], vectors.offsets[row + 1])
        return np.bincount(vectors.terms[own], vectors.values[own], dimensions)

    one = dense(int(distances.argmax()))
    to_one = vectors.products(one)
    other = dense(int((squares - 2 * to_one).argmax()))
    order = np.argsort(to_one - vectors.products(other), kind="stable")
    middle = len(ids) // 2
    halves = tuple(grow(ids[rows], vectors.take(rows), dimensions) for rows in (order[:middle], order[middle:]))
    return Ball(terms, centre[terms], radius, ids[:0], None, halves)


class Ranking:
    """The best documents of one item so far, as (-score, doc_id)."""

    def __init__(self, terms: np.ndarray, counts: np.ndarray) -> None:
        self.terms, self.counts = terms, counts
        self.length = math.sqrt(float((counts.astype(float) ** 2).sum()))
        self.best: list[tuple[int, int]] = []

    def search(self, tree: Ball, counts: np.ndarray) -> None:
        """Add what a tree holds; `counts` is a scratch vector of zeros, one per term."""
        counts[self.terms] = self.counts
        queue = [(-tree.bound(counts, self.length), 0, tree)]
        opened = 0
        while queue:
            bound, _, ball = heapq.heappop(queue)
            lowest = -self.best[-1][0] if len(self.best) == RESULTS else 1
            if -bound < lowest:
                break
            if ball.halves:
                for half in ball.halves:
                    opened += 1
                    heapq.heappush(queue, (-half.bound(counts, self.length), opened, half))
                continue
            scores = ball.vectors.products(counts)
            high = np.flatnonzero(scores >= lowest)
            if len(high):
                found = zip((-scores[high]).tolist(), ball.ids[high].tolist(), strict=True)
                self.best = sorted([*self.best, *found])[:RESULTS]
        counts[self.terms] = 0


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, Sparse]]:
    """Ids, term totals and term counts of up to `TREE_DOCS` documents with about `TREE_TERMS` pairs."""
    ids, totals = batch.column(0).to_numpy(), batch.column(1).to_numpy()
    offsets = batch.column(2).offsets.to_numpy().astype(np.int64)
    offsets, start = offsets - offsets[0], 0
    terms, counts = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()
    while start < len(ids):
        stop = int(np.searchsorted(offsets, offsets[start] + TREE_TERMS, side="right")) - 1
        stop = min(max(stop, start + 1), start + TREE_DOCS, len(ids))
        own = slice(offsets[start], offsets[stop])
        yield ids[start:stop], totals[start:stop], Sparse(terms[own], counts[own], offsets[start : stop + 1] - offsets[start])
        start = stop


def _search_items(docs: DataFrame, items: pa.Table) -> DataFrame | None:
    """The best documents for a block of items, or None where the items have no terms."""
    part = next(text_slices(items.combine_chunks().to_batches()[0], "text", max_bytes=1 << 40))
    vocabulary = np.unique(words_of(part, fold_ascii).hashes)
    if not len(vocabulary):
        return None
    _, item_terms, item_counts, item_offsets = _term_counts(part, vocabulary)
    item_ids = items["item_id"].to_pylist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                totals, terms, counts, offsets = _term_counts(part, vocabulary)
                lists = [
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))
                    for values in (terms, counts)
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.rows.column(0), pa.array(totals), *lists], ["doc_id", "total", "terms", "counts"]
                )

    counted = materialize(docs.mapInArrow(count, "doc_id long, total long, terms array<int>, counts array<int>"), "terms")
    n_docs, all_terms = counted.agg(F.count_if(F.col("total") > 0), F.coalesce(F.sum("total"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, number in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = number
    # Logarithms come from the C library one by one, so that they round alike everywhere.
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holders], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = [
            Ranking(item_terms[start:stop], item_counts[start:stop])
            for start, stop in zip(item_offsets[:-1], item_offsets[1:], strict=True)
        ]
        scratch = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for ids, totals, found in _blocks(batch):
                length = 100 - 75 + 75 * totals * n_docs // all_terms
                times = found.values.astype(np.int64)
                share = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, np.diff(found.offsets)))
                tree = grow(ids, Sparse(found.terms, weights[found.terms] * share, found.offsets), len(vocabulary))
                for ranking in rankings:
                    ranking.search(tree, scratch)
        rows = [(number, doc_id, -score) for number, each in enumerate(rankings) for score, doc_id in each.best]
        columns = list(zip(*rows, strict=True)) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array([item_ids[number] for number in columns[0]], pa.int64()), *(pa.array(c, pa.int64()) for c in columns[1:])],
            ["item_id", "doc_id", "score"],
        )

    return counted.where("doc_id is not null and size(terms) > 0").mapInArrow(rank, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The `RESULTS` best documents of (doc_id, text) for each item of (item_id, text): item_id, rank, doc_id, score.

    A term is a run of letters, digits and non-ASCII characters, with A to Z in
    lower case. Rare terms weigh more, repeats in a document count less and
    less, and long documents need more of them. Only scores above 0 are listed,
    equal ones by doc_id. Items are taken in blocks of about `block_chars`
    characters, each against all documents.

    Null and empty texts hold no terms; an item without terms has no results.
    Documents without an id count in the statistics but are not listed.
    Repeated document rows are listed one by one. Items that repeat an id count
    once, with the least text. Further columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    items = items.groupBy("item_id").agg(F.min("text").alias("text")).where("length(text) > 0")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    found = []
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        ranked = _search_items(docs, table) if table.num_rows else None
        if ranked is not None:
            found.append(ranked)
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= RESULTS).select("item_id", "rank", "doc_id", "score")
