"""Vectorized reading of Arrow text columns: raw bytes, word hashes and word n-grams.

A text column reaches a Python task as one contiguous byte buffer with one
offset per row. The helpers here work on that buffer directly, so no text
becomes a Python string unless an operator asks for it. Null texts are empty.

A word is a maximal run of ASCII letters, digits and non-ASCII characters;
ASCII and Latin-1 letters are compared without case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_WORD = np.zeros(256, dtype=bool)
for _low, _high in ((ord("0"), ord("9")), (ord("A"), ord("Z")), (ord("a"), ord("z")), (128, 255)):
    _IS_WORD[_low : _high + 1] = True

_LOW_BITS = 16


def _power_steps(factor: int, count: int) -> np.ndarray:
    steps = np.full(count, factor % (1 << 64), np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


# Powers of the hash base and of its inverse modulo 2**64: exponents below 2**16, and multiples of 2**16.
_LOW = {base: _power_steps(base, 1 << _LOW_BITS) for base in (_BASE, _INVERSE)}
_HIGH = {base: _power_steps(pow(base, 1 << _LOW_BITS, 1 << 64), 1 << _LOW_BITS) for base in (_BASE, _INVERSE)}


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes; `span_hashes` derives that of any substring."""
    sums = np.zeros(len(data) + 1, np.uint64)
    step = 1 << _LOW_BITS
    for number, start in enumerate(range(0, len(data), step)):
        block = data[start : start + step].astype(np.uint64)
        block += np.uint64(1)
        block *= _LOW[_BASE][: len(block)]
        block *= _HIGH[_BASE][number]
        block[:1] += sums[start : start + 1]
        np.cumsum(block, out=sums[start + 1 : start + 1 + len(block)])
    return sums


def span_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Position-independent 64-bit hashes of the substrings [start, end)."""
    shift = _LOW[_INVERSE][starts & ((1 << _LOW_BITS) - 1)] * _HIGH[_INVERSE][starts >> _LOW_BITS]
    return (prefixes[ends] - prefixes[starts]) * shift


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that their order and their low bits are as good as random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class TextSlice:
    """Consecutive rows of a batch with their texts as bytes; row i holds data[offsets[i]:offsets[i + 1]]."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a batch into slices of about `max_bytes` of text; a longer text has a slice to itself."""
    if not batch.num_rows:
        return
    texts = batch.column(batch.schema.get_field_index(column))
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, content = texts.buffers()
    offsets = np.frombuffer(ends, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        yield TextSlice(
            batch.slice(row, stop - row),
            data[offsets[row] : offsets[stop]],
            offsets[row : stop + 1] - offsets[row],
        )
        row = stop


@dataclass
class Words:
    """Words of a slice: hashes, byte spans, and per row the range offsets[i]:offsets[i + 1] of its words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def fold_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case ASCII letters."""
    return _LOWER[data]


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lower-case ASCII and Latin-1 letters in UTF-8 bytes."""
    lower = _LOWER[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    second = data[after]
    lower[after[(second >= 0x80) & (second <= 0x9E) & (second != 0x97)]] += 0x20
    return lower


def word_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs marked in `inside`; no run crosses a row."""
    first = np.zeros(len(inside) + 1, bool)
    first[offsets] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | first[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | first[1:-1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def words_of(part: TextSlice, fold: Callable[[np.ndarray], np.ndarray] = fold_case) -> Words:
    """Find and hash the words of a slice, equal where `fold` makes them equal."""
    starts, ends = word_spans(_IS_WORD[part.data], part.offsets)
    hashes = mix(span_hashes(prefix_hashes(fold(part.data)), starts, ends))
    return Words(hashes, starts, ends, np.searchsorted(starts, part.offsets))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` words from each word on; the last size - 1 positions have none."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for step in range(size):
        total = total * np.uint64(_BASE) + hashes[step : step + count]
    return mix(total)


def ngrams_within(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the n-grams that lie inside one row, and the row of each."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    return ranges(offsets[:-1], counts), rows


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges start, start + 1, ... of the given lengths."""
    shifts = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    return np.arange(len(shifts)) + shifts


def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of Arrow batches as Python tuples, null as None."""
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def write_rows(rows: Iterator[tuple], schema: pa.Schema, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Collect tuples into Arrow batches of about `max_bytes` of text."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += 8 * len(row) + sum(len(value) for value in row if isinstance(value, str | bytes))
        if size > max_bytes:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, field.type) for values, field in zip(zip(*rows, strict=True), schema, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
