"""Near-duplicate texts by the Jaccard similarity of their word 5-grams.

Texts with the same set of 5-grams are one node from the start. Every set has
a MinHash signature cut into the trees of an LSH forest, where texts that
share a prefix of a tree meet. A tree's texts are joined into groups from the
longest shared prefixes on. Prefixes are shortened while there is more than one
group to join, down to the length at which two texts at the threshold meet in
some tree with the target recall. Texts are compared by signature with a few
leaders of other groups, never all with each other. Within a group, exact set
similarity decides every link, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm.arrays import TextSlice, mix, ngram_hashes, ngrams_within, ranges, read_rows, text_slices, words_of
from custlens.llm.graph import components
from custlens.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TARGET_RECALL = 0.995
TREES = 12
DEPTH = 8

BLOCK_TEXTS = 1000
BLOCK_CHARS = 8_000_000

_MULTIPLIERS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def shortest_prefix(threshold: float = THRESHOLD, recall: float = TARGET_RECALL) -> int:
    """The longest prefix at which two texts of similarity `threshold` still share a node with that recall."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - threshold**depth) ** TREES < recall:
        depth -= 1
    return depth


def shingle_sets(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 5-gram hashes of each text, sorted within it, and the offsets of the texts in them.

    A text of one to four words has one shingle, all its words; a text without words has none.
    """
    words = words_of(part)
    places, rows = ngrams_within(words.offsets, SHINGLE_WORDS)
    hashes = ngram_hashes(words.hashes, SHINGLE_WORDS)[places]
    counts = np.diff(words.offsets)
    for row in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        own = words.hashes[words.offsets[row] : words.offsets[row + 1]]
        hashes = np.append(hashes, ngram_hashes(own, len(own)))
        rows = np.append(rows, row)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[fresh], np.searchsorted(rows[fresh], np.arange(len(counts) + 1))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set key, signature (one byte per hash) and trie nodes of every text with words."""
    depth = shortest_prefix()
    for batch in batches:
        for part in text_slices(batch, "text"):
            hashes, offsets = shingle_sets(part)
            filled = np.flatnonzero(np.diff(offsets))
            begins = offsets[filled]
            least = np.empty((len(filled), len(_MULTIPLIERS)), np.uint64)
            keys = np.zeros(0, np.uint64)
            if len(filled):
                for number, multiplier in enumerate(_MULTIPLIERS):
                    least[:, number] = np.minimum.reduceat(hashes * multiplier, begins)
                keys = mix(np.add.reduceat(mix(hashes), begins)) ^ np.bitwise_xor.reduceat(hashes, begins)
            least = mix(least)
            trees = least.reshape(len(filled), TREES, DEPTH)[:, :, :depth]
            nodes = np.zeros((len(filled), TREES), np.uint64) + np.arange(TREES, dtype=np.uint64)
            for step in range(depth):
                nodes = mix(nodes * np.uint64(31) + trees[:, :, step])
            signature = (least & np.uint64(255)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    part.rows.column(0).take(pa.array(filled)),
                    pa.array(keys.view(np.int64)),
                    pa.array([row.tobytes() for row in signature], pa.binary()),
                    pa.array(list(nodes.view(np.int64)), pa.list_(pa.int64())),
                ],
                ["doc_id", "set_key", "signature", "nodes"],
            )


class Node:
    """Texts of one tree that share its shortest prefix, joined into groups of texts that may be similar.

    Two texts are joined at an estimated similarity of `FAR`. A text that is
    `NEAR` a leader never leads itself: whatever reaches the threshold with it
    is at least `FAR` from the leader, since distances add up.
    """

    NEAR = THRESHOLD - 0.1
    FAR = NEAR - (1 - THRESHOLD) - 0.1

    def __init__(self, names: np.ndarray, signatures: np.ndarray) -> None:
        self.names, self.signatures = names, signatures
        self.groups = np.arange(len(names))
        self.leads = np.zeros(len(names), bool)
        self.covered = np.zeros(len(names), bool)

    def extend(self, more: Node) -> None:
        """Take in further texts; texts that can't lead are not needed any more."""
        kept = ~self.covered
        for field in ("names", "signatures", "leads", "covered"):
            setattr(self, field, np.concatenate([getattr(self, field)[kept], getattr(more, field)]))
        self.groups = np.concatenate([self.groups[kept], more.groups + self.groups.max(initial=0) + 1])

    def join(self, tree: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Join texts from the longest shared prefixes on; yields links between groups, fewer than there are texts."""
        if len(self.names) == 2:
            yield from self._join(np.arange(2))
            return
        paths = self.signatures[:, tree * DEPTH : (tree + 1) * DEPTH]
        order = np.lexsort(paths.T[::-1])
        differ = paths[order[1:]] != paths[order[:-1]]
        shared = np.where(differ.any(axis=1), differ.argmax(axis=1), DEPTH)
        # The least length is shared by the whole node.
        for length in np.unique(shared)[::-1]:
            if (self.groups == self.groups[0]).all():
                return
            begins = np.flatnonzero(np.concatenate([[True], shared < length]))
            ends = np.append(begins[1:], len(order))
            for begin, end in zip(begins[ends - begins > 1], ends[ends - begins > 1], strict=True):
                yield from self._join(order[begin:end])

    def _join(self, texts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for leader in texts[np.argsort(~self.leads[texts], kind="stable")]:
            if self.covered[leader]:
                continue
            others = texts[self.groups[texts] != self.groups[leader]]
            if not len(others):
                # Most often all texts are one group by now.
                if (self.groups[texts] == self.groups[leader]).all():
                    return
                continue
            self.leads[leader] = True
            alike = (self.signatures[others] == self.signatures[leader]).mean(axis=1)
            self.covered[others[(alike >= self.NEAR) & ~self.leads[others]]] = True
            close = others[alike >= self.FAR]
            joined, first = np.unique(self.groups[close], return_index=True)
            if len(joined):
                yield self.names[close[first]], np.full(len(first), self.names[leader])
                self.groups[np.isin(self.groups, joined)] = self.groups[leader]


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the groups of each trie node; rows (node, text, signature, tree) come sorted by node."""
    last, last_key = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, texts, trees = (batch.column(place).to_numpy() for place in (0, 1, 3))
        signatures = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(len(keys), -1)
        begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        ends = np.append(begins[1:], len(keys))
        links = []
        # A lone text needs no comparison unless its node may go on in the next batch.
        busy = (ends - begins > 1) | (begins == 0) | (ends == len(keys))
        for begin, end in zip(begins[busy], ends[busy], strict=True):
            node = Node(texts[begin:end], signatures[begin:end])
            if last is not None and keys[begin] == last_key:
                last.extend(node)
                node = last
            if len(node.names) > 1:
                links += node.join(trees[begin])
            last, last_key = node, keys[begin]
        a, b = (np.concatenate([np.zeros(0, np.int64), *(link[side] for link in links)]) for side in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _fewer(links: DataFrame) -> DataFrame:
    """Links with the same components but about one per text: each text keeps its least leader, which its others join."""
    found = links.groupBy("a").agg(F.min("b").alias("least"), F.collect_set("b").alias("leaders"))
    return found.select(F.col("least").alias("b"), F.explode(F.array_append("leaders", F.col("a"))).alias("a")).where("a != b")


def _linked(left: np.ndarray, offsets: np.ndarray, threshold: float) -> Iterator[np.ndarray]:
    """For each set in turn, the sets (itself included) whose exact similarity reaches the threshold."""
    sizes = np.diff(offsets)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    _, shingle, holders = np.unique(left, return_inverse=True, return_counts=True)
    shared = np.argsort(shingle, kind="stable")
    posting = np.cumsum(holders) - holders
    owners_by_shingle = owners[shared]
    for row in range(len(sizes)):
        own = shingle[offsets[row] : offsets[row + 1]]
        common = np.bincount(owners_by_shingle[ranges(posting[own], holders[own])], minlength=len(sizes))
        yield np.flatnonzero(common >= threshold * (sizes + sizes[row] - common))


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links within units of one or two blocks of a group.

    Rows (part, first, second, block, doc_id, copies, text) come sorted by the
    first three; of rows with the same doc_id one counts. Returns each text's
    number of linked texts, copies counted, and a text that stands for its links.
    """
    for (_, first, second), run in groupby(read_rows(batches), key=lambda row: row[:3]):
        rows = list({row[4]: row for row in run}.values())
        batch = pa.RecordBatch.from_arrays([pa.array([row[6] for row in rows], pa.string())], ["text"])
        hashes, offsets = shingle_sets(next(text_slices(batch, "text", max_bytes=1 << 40)))
        blocks = np.array([row[3] for row in rows])
        names = np.array([row[4] for row in rows])
        copies = np.array([row[5] for row in rows])
        links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for row, found in enumerate(_linked(hashes, offsets, THRESHOLD)):
            # A unit of two blocks counts the links between them; those inside a block have their own unit.
            found = found[(found != row) & ((blocks[found] != blocks[row]) | (first == second))]
            links[row] = copies[found].sum()
            joined = np.unique(root[np.append(found, row)])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(names), pa.array(names[root]), pa.array(links)], ["doc_id", "root", "links"]
        )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Class and number of links of every (doc_id, text): doc_id, class_id, n_links.

    Two texts are linked from a Jaccard similarity of `THRESHOLD` on.
    `n_links` counts a text's linked texts, exact copies included; `class_id`
    is the least doc_id among the texts connected through links. Texts without
    words, null texts among them, are linked to nothing. Rows that repeat a doc_id
    are one document and have one row in the result. Texts without a doc_id are
    linked to nothing and share a row without a class. Further columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = materialize(
        docs.where("doc_id is not null")
        .mapInArrow(_sign, "doc_id long, set_key long, signature binary, nodes array<long>")
        .dropDuplicates(["doc_id"]),
        "signatures",
    )
    sets = signed.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    named = materialize(signed.select("doc_id", "set_key").join(sets, "set_key"), "sets")
    leading = named.where("doc_id = first").select("doc_id", "copies")

    nodes = signed.join(leading, "doc_id").select(F.posexplode("nodes").alias("tree", "node"), "doc_id", "signature")
    nodes = nodes.select("node", "doc_id", "signature", "tree")
    met = nodes.repartition("node").sortWithinPartitions("node", "doc_id").mapInArrow(_meet, "a long, b long")
    groups = components(_fewer(met)).withColumnRenamed("node", "doc_id")

    members = docs.join(groups.join(leading, "doc_id"), "doc_id")
    sizes = (
        members.groupBy("component")
        .agg(F.count(F.lit(1)).alias("texts"), F.sum(F.length("text")).alias("chars"))
        .select(
            "component",
            F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("chars") / BLOCK_CHARS)).cast("int").alias("blocks"),
        )
    )
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    units = (
        members.join(sizes, "component")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "component",
            F.least("block", "other").alias("first"),
            F.greatest("block", "other").alias("second"),
            "block",
            "doc_id",
            "copies",
            "text",
        )
    )
    keys = ["component", "first", "second"]
    checked = materialize(
        units.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_verify, "doc_id long, root long, links long"),
        "verified",
    )
    classes = components(checked.where("doc_id != root").select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    links = checked.groupBy("doc_id").agg(F.sum("links").alias("links"))
    sets = (
        leading.join(links, "doc_id", "left")
        .join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            F.col("doc_id").alias("first"),
            F.coalesce("component", "doc_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return (
        docs.select("doc_id")
        .distinct()
        .join(named.select("doc_id", "first").join(sets, "first"), "doc_id", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
