"""Language identification by a small convolutional network over bytes.

Texts are cut into windows of `WINDOW` bytes. Every byte has a learned vector;
filters of several widths slide over a window, each keeps its strongest
response, and a softmax over these gives the window's language shares. A
text's shares are the mean over all of its windows. The network is trained in
numpy on the driver from a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm.arrays import ranges, text_slices

WINDOW = 256
VECTOR = 8
WIDTHS = (2, 3, 4)
FILTERS = 16
UNDETERMINED = "und"

SAMPLE_TEXTS = 6000
EXCERPT_CHARS = 1024
STEPS = 400
BATCH = 192

_WIDEST = max(WIDTHS)
_PLACES = WINDOW - _WIDEST + 1


def labelled_sample(texts: DataFrame, size: int = SAMPLE_TEXTS) -> list[tuple[str, str]]:
    """At most about `size` excerpts (text, lang), spread evenly over the languages.

    Texts are drawn by a hash of their content, and so is the place of each
    excerpt. Null and empty texts and null languages are left out.
    """
    usable = texts.where("lang is not null and length(text) > 0")
    counts = usable.groupBy("lang").count().orderBy("lang").limit(size).collect()
    if not counts:
        return []
    each = max(1, size // len(counts))
    spread = 1 << 30
    shares = F.create_map(
        *[F.lit(part) for row in counts for part in (row["lang"], min(spread, each * spread // row["count"]))]
    )
    draw = F.pmod(F.xxhash64("text"), F.lit(spread))
    room = F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1
    place = (F.pmod(F.xxhash64("text", F.lit(1)), room) + 1).cast("int")
    drawn = usable.where(draw <= shares[F.col("lang")]).select(
        F.substring("text", place, F.lit(EXCERPT_CHARS)).alias("text"), "lang"
    )
    return sorted((row["text"], row["lang"]) for row in drawn.limit(2 * size).collect())


def _patches(windows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Vectors of every `_WIDEST` neighbouring bytes, side by side: (windows * places, widest * VECTOR)."""
    spread = vectors[windows]
    patches = np.concatenate([spread[:, step : step + _PLACES] for step in range(_WIDEST)], axis=2)
    return patches.reshape(-1, _WIDEST * VECTOR)


def _forward(model: dict, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Softmax shares, pooled responses and, for training, all responses."""
    responses = (_patches(windows, model["vectors"]) @ model["filters"]).reshape(len(windows), _PLACES, -1)
    pooled = np.maximum(responses.max(axis=1) + model["bias"], 0)
    logits = pooled @ model["output"] + model["output_bias"]
    shares = np.exp(logits - logits.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True), pooled, responses


def train(sample: list[tuple[str, str]], seed: int = 7) -> dict:
    """Fit the network with Adam on random windows of the sample; the model names its `languages`."""
    rng = np.random.default_rng(seed)
    languages = sorted({lang for _, lang in sample})
    texts = [np.frombuffer(text.encode(), np.uint8) for text, _ in sample]
    target = np.array([languages.index(lang) for _, lang in sample], int)
    # A filter narrower than the widest sees zeros in the places it lacks.
    mask = np.zeros((_WIDEST * VECTOR, FILTERS * len(WIDTHS)), np.float32)
    for number, width in enumerate(WIDTHS):
        mask[: width * VECTOR, number * FILTERS : (number + 1) * FILTERS] = 1
    total = mask.shape[1]
    model = {
        "vectors": rng.normal(0, 0.5, (256, VECTOR)).astype(np.float32),
        "filters": (rng.normal(0, 0.3, mask.shape) * mask).astype(np.float32),
        "bias": np.zeros(total, np.float32),
        "output": rng.normal(0, 0.1, (total, len(languages))).astype(np.float32),
        "output_bias": np.zeros(len(languages), np.float32),
    }
    moments = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in model.items()}
    for step in range(1, STEPS + 1 if len(languages) > 1 else 1):
        chosen = rng.integers(0, len(texts), BATCH)
        windows = np.zeros((BATCH, WINDOW), np.uint8)
        for row, index in enumerate(chosen):
            # Short windows teach the network to judge short texts.
            length = WINDOW if rng.random() < 0.7 else int(rng.integers(12, WINDOW))
            start = int(rng.integers(0, max(1, len(texts[index]) - length + 1)))
            piece = texts[index][start : start + length]
            windows[row, : len(piece)] = piece
        shares, pooled, responses = _forward(model, windows)
        error = shares.copy()
        error[np.arange(BATCH), target[chosen]] -= 1
        error /= BATCH
        back = (error @ model["output"].T) * (pooled > 0)
        best = responses.argmax(axis=1)
        rows = np.repeat(np.arange(BATCH), total)
        places = best.ravel()
        bytes_seen = windows[rows[:, None], places[:, None] + np.arange(_WIDEST)]
        patches = model["vectors"][bytes_seen].reshape(BATCH, total, -1)
        spread = (back[:, :, None] * model["filters"].T[None]).reshape(-1, VECTOR)
        vectors = np.zeros_like(model["vectors"])
        np.add.at(vectors, bytes_seen.ravel(), spread)
        slopes = {
            "vectors": vectors,
            "filters": np.einsum("bf,bfk->kf", back, patches) * mask,
            "bias": back.sum(axis=0),
            "output": pooled.T @ error,
            "output_bias": error.sum(axis=0),
        }
        rate = 0.01 * (1 - step / (STEPS + 1)) + 0.0005
        for name, slope in slopes.items():
            mean, square = moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            model[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model | {"languages": languages}


def window_shares(model: dict, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean language shares of each text; its last window holds what is left, padded with zeros."""
    counts = -(-np.diff(offsets) // WINDOW)
    starts = np.repeat(offsets[:-1], counts) + WINDOW * ranges(np.zeros(len(counts), int), counts)
    ends = np.repeat(offsets[1:], counts)
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    shares = np.zeros((len(starts), len(model["languages"])))
    for first in range(0, len(starts), 64):
        places = starts[first : first + 64, None] + np.arange(WINDOW)
        windows = np.where(places < ends[first : first + 64, None], padded[places], 0).astype(np.uint8)
        shares[first : first + 64] = _forward(model, windows)[0]
    sums = np.zeros((len(counts), shares.shape[1]))
    np.add.at(sums, np.repeat(np.arange(len(counts)), counts), shares)
    return sums / np.maximum(counts, 1)[:, None]


def identify(docs: DataFrame, model: dict) -> DataFrame:
    """Predict the language of every (doc_id, text): doc_id, lang_pred and score.

    `score` is the winner's mean share. Null texts and texts without a letter
    are `und` with score 0, and so is everything under a model trained on no
    rows. Repeated rows stay repeated; further columns are left out.
    """
    names = pa.array([*model["languages"], UNDETERMINED])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                lettered = np.asarray(part.rows.column(2).to_pylist(), bool)
                if model["languages"]:
                    shares = window_shares(model, part.data, part.offsets)
                    best, score = shares.argmax(axis=1), np.clip(shares.max(axis=1), 0, 1)
                else:
                    lettered[:] = False
                    best = score = np.zeros(len(lettered), int)
                best = np.where(lettered, best, len(names) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.rows.column(0), names.take(pa.array(best)), pa.array(np.where(lettered, score, 0.0))],
                    ["doc_id", "lang_pred", "score"],
                )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), lettered).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )
