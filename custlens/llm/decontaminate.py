"""Find training texts that contain test items, verbatim or edited.

Every three words of a test item that follow one another, or of which the
third comes one word late, are a seed. Where a text holds a seed that is rare
in the corpus, the item is aligned with the passage around it (Smith-Waterman
over words), which forgives replaced, missing and added words. A seed that is
much more frequent than the item's others, such as a common phrase, counts only
where a second seed of the item lies at the same distance. A copy that scores
`MIN_SCORE` and only replaces words keeps at least 60 % of them, too many to
avoid every seed in an item of 11 to `FULL_WORDS` words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm.arrays import TextSlice, Words, ngram_hashes, ngrams_within, ranges, text_slices, words_of

SEED_WORDS = 3
# Distance from the first to the third word of a seed.
REACHES = (2, 3)
MIN_SCORE = 0.4
FULL_WORDS = 50
BLOCK_CHARS = 8_000_000
BLOCK_SEEDS = 1 << 20
# A seed is frequent from so many times the median count of its item's seeds on.
FREQUENT = 8

_MATCH, _MISMATCH, _GAP = 1.0, 0.5, 0.5

MATCHES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("item_id", pa.int64()),
        ("score", pa.float64()),
        ("start", pa.int64()),
        ("end", pa.int64()),
    ]
)


def _seeds(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and row of every seed; equal words have equal hashes at either reach."""
    pairs = ngram_hashes(hashes, 2)
    grams, places, rows = [], [], []
    for reach in REACHES:
        first, row = ngrams_within(offsets, reach + 1)
        grams.append(pairs[first] + hashes[first + reach])
        places.append(first)
        rows.append(row)
    return np.concatenate(grams), np.concatenate(places), np.concatenate(rows)


class Items:
    """Words and seeds of a block of test items; `grams` is sorted, `places` are word positions."""

    def __init__(self, table: pa.Table) -> None:
        batches = table.combine_chunks().to_batches()
        self.ids = table["item_id"].to_numpy()
        part = next(text_slices(batches[0], "text", max_bytes=1 << 40))
        words = words_of(part)
        self.words, self.offsets = words.hashes, words.offsets
        grams, places, rows = _seeds(self.words, self.offsets)
        order = np.argsort(grams, kind="stable")
        self.grams, self.places, self.rows = grams[order], places[order], rows[order]
        self.frequent = np.zeros(len(grams), bool)

    def count(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Places in `grams` of the seeds that texts hold, each at its first place there, and how often they do."""
        found = _seeds(words.hashes, words.offsets)[0]
        places = np.searchsorted(self.grams, found)
        shared = self.grams[np.minimum(places, len(self.grams) - 1)] == found
        return np.unique(places[shared], return_counts=True)

    def weigh(self, places: np.ndarray, counts: np.ndarray) -> None:
        """Mark the frequent seeds by their counts in all texts."""
        by_gram = np.zeros(len(self.grams), np.int64)
        by_gram[places] = counts
        by_gram = by_gram[np.searchsorted(self.grams, self.grams)]
        order = np.lexsort((by_gram, self.rows))
        items, begins, sizes = np.unique(self.rows[order], return_index=True, return_counts=True)
        usual = np.zeros(len(self.offsets) - 1)
        usual[items] = by_gram[order][begins + (sizes - 1) // 2]
        self.frequent = by_gram > FREQUENT * np.maximum(usual[self.rows], 1)


def align(passages: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman of each row of `items` with the same row of `passages`.

    Rows are word hashes, padded with 0 in passages and 1 in items. Returns
    the best local score of each pair and the column where it ends.
    """
    columns = np.arange(1, passages.shape[1] + 1) * _GAP
    scores = np.zeros((len(passages), passages.shape[1] + 1))
    best, ends = np.zeros(len(passages)), np.zeros(len(passages), int)
    for number in range(items.shape[1]):
        same = passages == items[:, number, None]
        fresh = np.maximum(scores[:, :-1] + np.where(same, _MATCH, -_MISMATCH), scores[:, 1:] - _GAP)
        # Gaps along the passage: the best earlier score less its distance.
        fresh = np.maximum(np.maximum.accumulate(np.maximum(fresh, 0) + columns, axis=1) - columns, 0)
        scores[:, 1:] = fresh
        top = fresh.argmax(axis=1)
        value = fresh[np.arange(len(fresh)), top]
        ends = np.where(value > best, top, ends)
        best = np.maximum(best, value)
    return best, ends


def _padded(values: np.ndarray, starts: np.ndarray, counts: np.ndarray, fill: int) -> np.ndarray:
    table = np.full((len(starts), int(counts.max())), fill, np.uint64)
    rows = np.repeat(np.arange(len(starts)), counts)
    table[rows, ranges(np.zeros(len(starts), int), counts)] = values[ranges(starts, counts)]
    return table


def _passages(words: Words, items: Items) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, item, start and end of the passages around shared seeds, from about `BLOCK_SEEDS` seeds at a time."""
    found, all_places, all_rows = _seeds(words.hashes, words.offsets)
    all_first = np.searchsorted(items.grams, found)
    shared = np.flatnonzero(items.grams[np.minimum(all_first, len(items.grams) - 1)] == found)
    shared = shared[np.argsort(all_places[shared], kind="stable")]
    all_counts = np.searchsorted(items.grams, found[shared], side="right") - all_first[shared]
    longest = int(np.diff(items.offsets).max(initial=0))
    blocks = np.cumsum(all_counts) // BLOCK_SEEDS
    for block in np.unique(blocks):
        chosen = blocks == block
        counts, seeds = all_counts[chosen], shared[chosen]
        hits = ranges(all_first[seeds], counts)
        rows, places = np.repeat(all_rows[seeds], counts), np.repeat(all_places[seeds], counts)
        item = items.rows[hits]
        # Where the item would begin; seeds of one passage agree in it up to the slack.
        begin = places - (items.places[hits] - items.offsets[item])
        lengths = np.diff(items.offsets)[item]
        slack = lengths // 4 + 3
        cell = begin // slack
        # A partner of a seed near the block's ends may lie outside it.
        sure = ~items.frequent[hits] | (places < places[0] + longest) | (places > places[-1] - longest)
        order = np.lexsort((cell, item, rows))
        rows, item, cell, lengths, slack = (values[order] for values in (rows, item, cell, lengths, slack))
        fresh = np.ones(len(rows), bool)
        fresh[1:] = (rows[1:] != rows[:-1]) | (item[1:] != item[:-1]) | (cell[1:] != cell[:-1])
        begins = np.flatnonzero(fresh)
        seeded = np.logical_or.reduceat(sure[order], begins) | (np.diff(np.append(begins, len(rows))) > 1)
        fresh[begins[~seeded]] = False
        rows, item, cell, lengths, slack = (values[fresh] for values in (rows, item, cell, lengths, slack))
        if not len(rows):
            continue
        start = np.maximum(cell * slack - slack, words.offsets[rows])
        end = np.minimum((cell + 2) * slack + lengths, words.offsets[rows + 1])
        by_size = np.argsort(lengths, kind="stable")
        for number in range(0, len(by_size), 2048):
            batch = by_size[number : number + 2048]
            yield rows[batch], item[batch], start[batch], end[batch]


def _matches(part: TextSlice, items: Items) -> Iterator[tuple]:
    """Best alignment of every item seeded in a text of the slice, where it scores high enough."""
    words = words_of(part)
    best: dict[tuple[int, int], tuple] = {}
    for rows, item, start, end in _passages(words, items):
        lengths = np.diff(items.offsets)[item]
        full = np.minimum(lengths, FULL_WORDS)
        passages = _padded(words.hashes, start, end - start, 0)
        wanted = _padded(items.words, items.offsets[item], lengths, 1)
        # No alignment scores more than the item has words in the passage.
        shared = sum((passages == column[:, None]).any(axis=1).astype(int) for column in wanted.T)
        hopeful = np.flatnonzero(shared / full >= MIN_SCORE)
        raw, last = align(passages[hopeful], wanted[hopeful])
        scores = np.minimum(raw / full[hopeful], 1)
        for place in np.flatnonzero(scores >= MIN_SCORE):
            spot, score = hopeful[place], float(scores[place])
            key = (int(rows[spot]), int(items.ids[item[spot]]))
            if key in best and best[key][0] >= score:
                continue
            final = start[spot] + last[place]
            # The same alignment from behind finds where the passage begins.
            passage = words.hashes[start[spot] : final + 1][::-1][None]
            back = align(passage, wanted[spot : spot + 1, : lengths[spot]][:, ::-1])[1][0]
            best[key] = (score, words.starts[final - back], words.ends[final])
    for (row, item_id), (value, begin_byte, end_byte) in best.items():
        text = part.data[part.offsets[row] : part.offsets[row + 1]]
        counted = (text & 0xC0) != 0x80
        span = [int(counted[: place - part.offsets[row]].sum()) for place in (begin_byte, end_byte)]
        yield part.rows.column(0)[row].as_py(), item_id, value, *span


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of text and test item that share a passage: doc_id, item_id, score, start and end.

    `score` is the alignment's share of the item's words (of `FULL_WORDS` for
    longer items), from `MIN_SCORE` to 1; start and end are the passage's
    character offsets. Items are taken in blocks of about `BLOCK_CHARS`
    characters, each against all texts (read once to count the items' seeds and
    once to align), so any number of items works. Null,
    empty and shorter than `SEED_WORDS` items and texts match nothing. Repeated
    rows give repeated pairs; further columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("length(text) > 0")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // BLOCK_CHARS + 1
    found = []
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        if not table.num_rows:
            continue
        queries = Items(table.sort_by([("item_id", "ascending")]))
        if not len(queries.grams):
            continue

        def count(batches: Iterator[pa.RecordBatch], queries: Items = queries) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch, "text"):
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, queries.count(words_of(part)))), ["seed", "n"])

        counted = docs.mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).toArrow()
        queries.weigh(counted["seed"].to_numpy(), counted["n"].to_numpy())

        def search(batches: Iterator[pa.RecordBatch], queries: Items = queries) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch, "text"):
                    rows = list(_matches(part, queries))
                    columns = list(zip(*rows, strict=True)) if rows else [[]] * len(MATCHES)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, field.type) for values, field in zip(columns, MATCHES, strict=True)],
                        schema=MATCHES,
                    )

        found.append(docs.mapInArrow(search, "doc_id long, item_id long, score double, start long, end long"))
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, start long, end long")
    return reduce(DataFrame.unionAll, found)
