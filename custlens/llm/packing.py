"""Token sequences of power-of-two length, each holding a piece of one document.

A document's token count is written in binary: as many full sequences as fit,
then one piece for each set bit of the rest, longest first. Pieces of equal
length form a bucket that trains as one batch shape, so nothing is padded and
no sequence mixes documents.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema as to_spark

from custlens.llm.arrays import read_rows, write_rows

MAX_TOKENS = 1024
END_OF_TEXT = 0

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
    ]
)

# How a byte-level vocabulary splits text before it merges bytes.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# White space that the split pattern could only match by going back over all of it.
_LONG_SPACE = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{10000,}+(?!$)")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes follow
    in order from code point 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {chr(256 + n): byte for n, byte in enumerate(hidden)}


@lru_cache(maxsize=2)
def load_encoding(definition: str) -> tiktoken.Encoding:
    """Build a fast encoder from a byte-level BPE definition in the JSON form of `tokenizers`."""
    parsed = json.loads(definition)
    specials = {token["content"]: token["id"] for token in parsed["added_tokens"]}
    letters = _byte_letters()
    ranks = {
        bytes(letters[letter] for letter in token): rank
        for token, rank in parsed["model"]["vocab"].items()
        if token not in specials
    }
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=specials)


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a text.

    Its last character apart, long white space ahead of a word is a piece of
    its own, so the text can be encoded in parts that begin with that character.
    """
    cuts = [0, *(found.end() - 1 for found in _LONG_SPACE.finditer(text)), len(text)]
    parts = [encoding.encode_to_numpy(text[a:b], allowed_special="all") for a, b in zip(cuts, cuts[1:], strict=False)]
    return np.concatenate(parts)


def piece_lengths(count: int, longest: int = MAX_TOKENS) -> list[int]:
    """Full pieces of `longest` (a power of two), then the set bits of what is left."""
    full, rest = divmod(count, longest)
    return [longest] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(docs: DataFrame, tokenizer_path: str, longest: int = MAX_TOKENS) -> DataFrame:
    """Cut every document of (doc_id, text) into sequences; one row per sequence.

    Columns: doc_id, start (the document's tokens before it), length, ids
    (little-endian unsigned 32-bit token ids), doc_tokens, sequence_id and
    offset (always 0: a sequence holds one piece). Every document ends in
    `END_OF_TEXT`, so null and empty texts give one sequence of one token.
    Repeated rows are packed as often as they occur; further columns are left
    out. The tokenizer file is read once and sent along with the tasks. To
    write one folder per length, use `partitionBy("length")`.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(definition)
        end = np.asarray([END_OF_TEXT], "<u4").tobytes()

        def pieces() -> Iterator[tuple]:
            for doc_id, text in read_rows(batches):
                ids = encode(encoding, text or "").astype("<u4").tobytes() + end
                start = 0
                for length in piece_lengths(len(ids) // 4, longest):
                    yield doc_id, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4
                    start += length

        return write_rows(pieces(), PIECES)

    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, to_spark(PIECES))
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
