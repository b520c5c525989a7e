"""Toxic spans and document scores from a linear-chain conditional random field.

Every word is tagged toxic or not. A word's features are its hashed form, its
beginnings of several lengths and its ending, so inflected and compounded
forms share what was learned; the chain makes neighbouring tags depend on each
other within a sentence. Labels exist per document only, so training words
are first tagged by how far their features concentrate in toxic documents.
Forward-backward marginals give toxic words with their offsets, and a logistic
model turns the strongest and the summed marginal into a document score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm.arrays import (
    TextSlice,
    Words,
    fold_case,
    mix,
    ngram_hashes,
    ngrams_within,
    prefix_hashes,
    span_hashes,
    text_slices,
    words_of,
)

SAMPLE_DOCS = 4000
LONGEST_SAMPLE_CHARS = 20_000
SPAN_PROBABILITY = 0.5
MIN_EVIDENCE = 9.0

_BITS = 18
_BEGINNINGS = (4, 5, 6, 8)
_LONGEST_CHAIN = 128
_ENDS_SENTENCE = np.zeros(256, np.int64)
_ENDS_SENTENCE[[ord(mark) for mark in ".!?\n"]] = 1


def word_features(part: TextSlice, words: Words) -> np.ndarray:
    """Hashed feature numbers of each word: whole form, beginnings and ending (in bytes)."""
    prefixes = prefix_hashes(fold_case(part.data))
    spans = [(words.starts, words.ends), (np.maximum(words.starts, words.ends - 4), words.ends)]
    spans += [(words.starts, np.minimum(words.starts + size, words.ends)) for size in _BEGINNINGS]
    hashes = [mix(span_hashes(prefixes, *span) + np.uint64(kind << 40)) for kind, span in enumerate(spans)]
    return np.stack([one >> np.uint64(64 - _BITS) for one in hashes], axis=1).astype(np.int64)


def chain_starts(part: TextSlice, words: Words) -> np.ndarray:
    """First word of each chain. Chains end with a sentence or row, or after `_LONGEST_CHAIN` words."""
    if not len(words.starts):
        return np.zeros(0, int)
    sentence = np.cumsum(_ENDS_SENTENCE[part.data])[words.starts]
    first = np.ones(len(sentence), bool)
    first[1:] = sentence[1:] != sentence[:-1]
    first[words.offsets[:-1][words.offsets[:-1] < len(first)]] = True
    starts = np.flatnonzero(first)
    within = np.arange(len(first)) - np.repeat(starts, np.diff([*starts, len(first)]))
    return np.flatnonzero(within % _LONGEST_CHAIN == 0)


def marginals(scores: np.ndarray, starts: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once.

    `scores` is the log weight of the toxic tag of each word (the other tag
    has 0) and links[a, b] that of tag b after tag a. Returns the probability
    of the toxic tag per word, and of each pair of tags summed over all links.
    """
    pairs = np.zeros((2, 2))
    if not len(scores):
        return np.zeros(0), pairs
    lengths = np.diff([*starts, len(scores)])
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    weights = np.stack([np.ones(len(scores)), np.exp(np.clip(scores, -30, 30))], axis=1)
    steps = np.exp(links)
    forward, backward = np.empty_like(weights), np.ones_like(weights)
    # Chains are sorted by length, so those that reach a word number come first.
    reach = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
    for place, count in enumerate(reach):
        now = starts[:count] + place
        value = weights[now] if place == 0 else (forward[now - 1] @ steps) * weights[now]
        forward[now] = value / value.sum(axis=1, keepdims=True)
    for place in range(len(reach) - 2, -1, -1):
        now = starts[: reach[place + 1]] + place
        value = (backward[now + 1] * weights[now + 1]) @ steps.T
        backward[now] = value / value.sum(axis=1, keepdims=True)
        joint = forward[now][:, :, None] * steps * (weights[now + 1] * backward[now + 1])[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


def document_signs(chances: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text: log odds of its most toxic word, and the log of the expected number of toxic words."""
    padded = np.concatenate([chances, [0.0]])
    filled = np.diff(offsets) > 0
    top = np.where(filled, np.maximum.reduceat(padded, offsets[:-1]), 0)
    total = np.concatenate([[0.0], np.cumsum(chances)])
    top = np.clip(top, 1e-6, 1 - 1e-6)
    return np.stack([np.log(top / (1 - top)), np.log1p(total[offsets[1:]] - total[offsets[:-1]])], axis=1)


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_DOCS) -> tuple[pa.Table, float]:
    """Up to about `size` labelled texts, a quarter of them toxic where there are enough, and the toxic share.

    Labels are drawn by a hash of their id before any text is read. Texts
    over `LONGEST_SAMPLE_CHARS` characters are left out of the fit (all texts
    are scored).
    """
    usable = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    counts = {row["toxic"]: row["count"] for row in usable.groupBy("toxic").count().collect()}
    spread = 1 << 30
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(spread))
    limit = F.lit(0)
    for label, count in counts.items():
        wanted = size // 4 if label else size - size // 4
        limit = F.when(F.col("toxic") == label, min(spread, wanted * spread // count)).otherwise(limit)
    drawn = usable.where(draw < limit).limit(2 * size)
    texts = docs.select("doc_id", F.col("text").cast("string")).where(F.length("text") <= LONGEST_SAMPLE_CHARS)
    table = texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "toxic").limit(2 * size).toArrow()
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return table.sort_by([("doc_id", "ascending")]), share


def _tag_words(features: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Words of toxic texts that hold a feature found mostly there, and too often for chance.

    Chance is judged by the log-likelihood ratio of the texts that hold the
    feature against the overall share of toxic texts.
    """
    size = 1 << _BITS
    seen = np.unique((rows[:, None] * size + features).ravel())
    bad = toxic[seen // size].astype(bool)
    inside = np.bincount(seen[bad] % size, minlength=size).astype(float)
    outside = np.bincount(seen[~bad] % size, minlength=size).astype(float)
    both, share = np.maximum(inside + outside, 1), toxic.mean()
    evidence = inside * np.log(np.maximum(inside, 1) / (both * share))
    evidence += outside * np.log(np.maximum(outside, 1) / (both * (1 - share)))
    telling = (inside > 0.75 * both) & (evidence > MIN_EVIDENCE)
    return telling[features].any(axis=1) & (toxic[rows] == 1)


def _first_of_copies(words: Words) -> np.ndarray:
    """Marks one text of each group of near copies, whose words would else count as often as they were copied.

    Copies agree in the least hash of their word triples under one of four scramblings.
    """
    positions, rows = ngrams_within(words.offsets, 3)
    hashes = ngram_hashes(words.hashes, 3)[positions]
    counts = np.bincount(rows, minlength=len(words.offsets) - 1)
    filled = np.flatnonzero(counts)
    first = np.ones(len(counts), bool)
    for salt in range(4):
        if len(filled):
            least = np.minimum.reduceat(mix(hashes + np.uint64(salt)), (np.cumsum(counts) - counts)[filled])
            again = np.ones(len(filled), bool)
            again[np.unique(least, return_index=True)[1]] = False
            first[filled[again]] = False
    return first


def train(sample: pa.Table, share: float, epochs: int = 30) -> dict:
    """Fit the chain by its likelihood gradient (Adam), then the document model on the same texts.

    Without texts of both labels the model scores every text with `share`.
    """
    model = {
        "weights": np.zeros(1 << _BITS, np.float32),
        "bias": -4.0,
        "links": np.zeros((2, 2)),
        "document": np.array([0.0, 0.0, np.log((share + 1e-6) / (1 - share + 1e-6))]),
    }
    toxic = sample["toxic"].to_numpy().astype(np.int64)
    if not 0 < toxic.sum() < len(toxic):
        return model
    part = next(text_slices(sample.combine_chunks().to_batches()[0], "text", max_bytes=1 << 40))
    distinct = _first_of_copies(words_of(part))
    if 0 < toxic[distinct].sum() < distinct.sum():
        toxic = toxic[distinct]
        part = next(text_slices(sample.filter(pa.array(distinct)).combine_chunks().to_batches()[0], "text", 1 << 40))
    words = words_of(part)
    rows = np.repeat(np.arange(len(toxic)), np.diff(words.offsets))
    features = word_features(part, words)
    tags = _tag_words(features, rows, toxic)
    starts = chain_starts(part, words)

    # Learn from every sentence with a toxic word and from twice as many others.
    lengths = np.diff([*starts, len(tags)])
    marked = np.add.reduceat(tags.astype(int), starts) > 0
    others = np.flatnonzero(~marked)
    step = max(1, len(others) // max(1000, 2 * int(marked.sum())))
    marked[others[::step]] = True
    chosen = np.repeat(marked, lengths)
    used, gold = features[chosen], tags[chosen].astype(float)
    begin = np.cumsum(lengths[marked]) - lengths[marked]
    after = np.ones(len(gold), bool)
    after[begin] = False
    now = gold.astype(int)
    pairs = np.bincount(2 * now[:-1][after[1:]] + now[1:][after[1:]], minlength=4).reshape(2, 2)

    known, index = np.unique(used, return_inverse=True)
    index = index.reshape(used.shape)
    values = np.zeros(len(known) + 5)
    values[len(known)] = model["bias"]
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for epoch in range(1, epochs + 1):
        links = values[-4:].reshape(2, 2)
        chances, expected = marginals(values[index].sum(axis=1) + values[len(known)], begin, links)
        gap = chances - gold
        slope = np.bincount(index.ravel(), np.repeat(gap, index.shape[1]), minlength=len(values))
        slope[len(known)] = gap.sum()
        slope[-4:] = (expected - pairs).ravel()
        slope += 0.05 * values
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        values -= 0.15 * (mean / (1 - 0.9**epoch)) / (np.sqrt(square / (1 - 0.99**epoch)) + 1e-6)
    model["weights"][known] = values[: len(known)]
    model |= {"bias": float(values[len(known)]), "links": values[-4:].reshape(2, 2)}

    signs = document_signs(word_chances(model, part, words), words.offsets)
    inputs = np.column_stack([signs, np.ones(len(signs))])
    # Weigh the two labels as they occur, not as they were drawn.
    weight = np.where(toxic == 1, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    fit = np.zeros(3)
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        pull = inputs.T @ (weight * (toxic - guess)) - 0.5 * fit
        bend = (inputs * (weight * guess * (1 - guess))[:, None]).T @ inputs + 0.5 * np.eye(3)
        fit = fit + np.clip(np.linalg.solve(bend, pull), -2, 2)
    return model | {"document": fit}


def word_chances(model: dict, part: TextSlice, words: Words) -> np.ndarray:
    """Probability of the toxic tag of every word."""
    scores = model["weights"][word_features(part, words)].sum(axis=1) + model["bias"]
    return marginals(scores, chain_starts(part, words), model["links"])[0]


def text_scores(model: dict, words: Words, chances: np.ndarray) -> np.ndarray:
    """Score of each text from the chances of its words."""
    logit = document_signs(chances, words.offsets) @ model["document"][:2] + model["document"][2]
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _toxic_spans(part: TextSlice, words: Words, chances: np.ndarray) -> list[list[dict]]:
    """Character offsets and probability of the toxic words of each text."""
    spans: list[list[dict]] = [[] for _ in range(part.rows.num_rows)]
    toxic = np.flatnonzero(chances >= SPAN_PROBABILITY)
    if len(toxic):
        characters = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
        for word in toxic:
            row = int(np.searchsorted(words.offsets, word, side="right")) - 1
            base = characters[part.offsets[row]]
            start, end = characters[words.starts[word]] - base, characters[words.ends[word]] - base
            spans[row].append({"start": int(start), "end": int(end), "probability": float(chances[word])})
    return spans


SCORED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("score", pa.float64()),
        (
            "spans",
            pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])),
        ),
    ]
)


def score(docs: DataFrame, model: dict) -> DataFrame:
    """Toxicity of every (doc_id, text): doc_id, score from 0 to 1, and the toxic words' offsets.

    Null and empty texts have no spans and the score of a text without toxic
    words. Repeated rows stay repeated; further columns are left out.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = words_of(part)
                chances = word_chances(model, part, words)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.rows.column(0),
                        pa.array(text_scores(model, words, chances)),
                        pa.array(_toxic_spans(part, words, chances), SCORED.field("spans").type),
                    ],
                    schema=SCORED,
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        judge, "doc_id long, score double, spans array<struct<start: long, end: long, probability: double>>"
    )


def drop_toxic(docs: DataFrame, model: dict, limit: float) -> DataFrame:
    """The rows whose text scores below `limit`, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = words_of(part)
                scores = text_scores(model, words, word_chances(model, part, words))
                yield part.rows.filter(pa.array(scores < limit))

    return docs.mapInArrow(keep, docs.schema)
