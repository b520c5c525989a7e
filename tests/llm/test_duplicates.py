"""Deduplication against brute-force definitions on made-up texts."""

import hashlib
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from custlens.llm import graph, ngram_join


def repeated_by_definition(docs):
    """Length, removed bytes, removed runs and digest of the rest, from every 50-byte string."""
    first = {}
    for doc_id, text in docs:
        data = (text or "").encode()
        for place in range(len(data) - 49):
            window = data[place : place + 50]
            first[window] = min(first.get(window, doc_id), doc_id)
    result = {}
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for place in range(len(data) - 49):
            if first[data[place : place + 50]] < doc_id:
                gone[place : place + 50] = b"\1" * 50
        runs = sum(1 for place, mark in enumerate(gone) if mark and not (place and gone[place - 1]))
        kept = bytes(byte for byte, mark in zip(data, gone, strict=True) if not mark)
        result[doc_id] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return result


@pytest.fixture(scope="module")
def passages(spark):
    rng = random.Random(5)
    pool = ["".join(rng.choices("abé ", k=rng.randint(5, 90))) for _ in range(50)]
    rows = [(n, "".join(rng.choices(pool, k=rng.randint(0, 9)))) for n in range(250)]
    rows += [(300, None), (301, ""), (302, "x" * 49), (303, "x" * 50), (304, "x" * 51), (305, "x" * 900)]
    return rows


def edited(rng, words, changes):
    copy = list(words)
    for place in rng.sample(range(len(copy)), changes):
        copy[place] = f"new{rng.random()}"
    return " ".join(copy)


def test_links_match_all_pairs(spark, monkeypatch):
    rng = random.Random(7)
    rows = [(0, None), (1, ""), (2, "one two"), (3, "One, two!"), (4, "...")]
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randint(100, 200))]
        copies = [edited(rng, words, rng.randint(0, 4)) for _ in range(rng.randint(1, 12))]
        rows += [(len(rows) + n, text) for n, text in enumerate(copies)]
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isalnum() else " " for c in text or "").split()
        sets.append({tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))} if words else set())
    links = {
        a: {b for b in range(len(rows)) if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
        for a in range(len(rows))
    }
    # Small blocks make groups span several units of work.
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 4)
    found = {
        row["doc_id"]: row
        for row in ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    }
    assert {a: row["n_links"] for a, row in found.items()} == {a: len(linked) for a, linked in links.items()}
    assert all(found[a]["class_id"] == found[b]["class_id"] for a, linked in links.items() for b in linked)
    assert found[3]["class_id"] == 2 and found[1]["class_id"] == 1


def test_repeated_and_missing_ids(spark):
    texts = {n: " ".join(f"w{n}x{k}" for k in range(60)) for n in range(4)}
    # Document 5 is a near copy of 1; 1 and 2 are repeated; two rows have no id.
    rows = [(0, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[2]), (2, texts[2]), (5, texts[1] + " more")]
    docs = spark.createDataFrame([*rows, (None, texts[3]), (None, texts[0])], "doc_id long, text string")
    found = sorted(tuple(row) for row in ngram_join.near_duplicates(docs).where("doc_id is not null").collect())
    assert found == [(0, 0, 0), (1, 1, 1), (2, 2, 0), (5, 1, 1)]
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.union(spark.createDataFrame([(2, texts[3])], docs.schema)), "")
    assert sorted(tuple(row) for row in kept.collect()) == [(n, texts[n]) for n in range(3)] + [(2, texts[3])]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.where("doc_id is null"), "").count() == 2


def test_links_between_groups_grow_with_the_texts():
    # Texts made from one page by changing every tenth word: about half as alike as copies must be.
    def groups_and_links(count):
        rng = random.Random(8)
        words = [f"w{rng.randrange(9000)}" for _ in range(300)]
        texts = pa.array([edited(rng, words, 10) for _ in range(count)])
        signed = next(ngram_join._sign([pa.RecordBatch.from_arrays([pa.array(range(count)), texts], ["doc_id", "text"])]))
        nodes = defaultdict(list)
        for name, signature, own in zip(*(signed.column(c).to_pylist() for c in (0, 2, 3)), strict=True):
            for tree, node in enumerate(own):
                nodes[node].append((node, name, signature, tree))
        rows = [row for node in sorted(nodes) for row in nodes[node]]
        table = pa.table(dict(zip("abcd", zip(*rows, strict=True), strict=True)))
        links = list(ngram_join._meet(table.to_batches(max_chunksize=257)))
        return sum(batch.num_rows for batch in links), len(rows)

    small, large = groups_and_links(400), groups_and_links(800)
    assert small[0] < small[1] and large[0] < large[1]
    assert large[0] < 2.5 * small[0]


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    labels = {row["node"]: row["component"] for row in graph.components(links).collect()}
    assert labels == {n: 0 for n in range(61)} | {100: 100, 101: 100}
    assert graph.components(links.limit(0)).count() == 0
