"""Quality rules whose limits follow the data of each language and source.

Every text gets counts of words, symbols, repeated lines and repeated phrases.
Their ratios are summarised per language and source in quantile sketches,
which merge, so a small group borrows the sketch of its language and a small
language that of all texts. A text is rejected where a ratio lies far outside
its group's usual range, judged by the distance between the lower quartile and
the median, so a source with many symbols by nature keeps its texts. Bad texts
lie above the median and hardly move either, up to nearly half of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.llm.arrays import (
    TextSlice,
    mix,
    ngram_hashes,
    ngrams_within,
    prefix_hashes,
    span_hashes,
    text_slices,
    word_spans,
)
from custlens.session import materialize

PHRASE_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_GROUP = 200
LOWER = 0.25
REACH = 10.0

# Ratios that mark bad texts when high, with the least distance from the median that counts as far.
HIGH = {"symbols_per_word": 0.1, "chars_per_word": 2.5, "duplicate_line_share": 0.3, "repeat_word_share": 0.15}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]

_VISIBLE = np.ones(256, bool)
_VISIBLE[[0x20, *range(0x09, 0x0E)]] = False
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(mark) for mark in "#*$%&|<>"]] = True


def _per_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of marks within each row."""
    total = np.concatenate([[0], np.cumsum(marks)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _again(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks values that occurred before in their row, and values that occur more than once there."""
    keys = mix(hashes + mix(rows.astype(np.uint64)))
    _, first, index, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return later, counts[index] > 1


def text_counts(part: TextSlice) -> list[np.ndarray]:
    """The `COUNTS` of each text of a slice."""
    data, offsets = part.data, part.offsets
    visible = _VISIBLE[data]
    starts, ends = word_spans(visible, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    prefixes = prefix_hashes(data)

    inside_line = np.ones(len(data), bool)
    inside_line[data == ord("\n")] = False
    line_starts, line_ends = word_spans(inside_line, offsets)
    words_before = np.searchsorted(starts, [line_starts, line_ends])
    worded = words_before[1] > words_before[0]
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_offsets = np.searchsorted(line_starts, offsets)
    line_rows = np.repeat(np.arange(len(offsets) - 1), np.diff(line_offsets))
    repeated_lines = _again(mix(span_hashes(prefixes, line_starts, line_ends)), line_rows)[0]

    positions, rows = ngrams_within(word_offsets, PHRASE_WORDS)
    hashes = mix(span_hashes(prefixes, starts, ends))
    found = positions[_again(ngram_hashes(hashes, PHRASE_WORDS)[positions], rows)[1]]
    covered = np.zeros(len(starts) + 1, int)
    np.add.at(covered, found, 1)
    np.add.at(covered, found + PHRASE_WORDS, -1)
    return [
        np.diff(word_offsets),
        _per_row(visible & ((data & 0xC0) != 0x80), offsets),
        _per_row(_SYMBOL[data], offsets),
        _per_row(repeated_lines, line_offsets),
        _per_row(np.cumsum(covered)[:-1] > 0, word_offsets),
        np.diff(line_offsets),
    ]


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the `COUNTS` of every whole text; null texts have zeros."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                columns = [pa.array(values.astype(np.int64)) for values in text_counts(part)]
                keys = [part.rows.column(number) for number in range(3)]
                yield pa.RecordBatch.from_arrays([*keys, *columns], ["doc_id", "lang", "source", *COUNTS])

    counts = ", ".join(f"{name} long" for name in COUNTS)
    return docs.select(
        F.col("doc_id").cast("long"), *[F.col(name).cast("string") for name in ("lang", "source", "text")]
    ).mapInArrow(count, f"doc_id long, lang string, source string, {counts}")


def _ratios() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "chars_per_word": F.col("word_chars") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_word_share": F.col("n_repeat_words") / words,
    }


def _limits(sketches: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Upper limit of each ratio for each group, from merged sketches; null for groups that are too small."""
    merged = sketches.groupBy(*keys).agg(
        F.sum("texts").alias("texts"), *[F.kll_merge_agg_double(name).alias(name) for name in HIGH]
    )
    limits = []
    for name, least in HIGH.items():
        lower, middle = (F.kll_sketch_get_quantile_double(name, F.lit(rank)) for rank in (LOWER, 0.5))
        limits.append(
            F.when(F.col("texts") >= MIN_GROUP, middle + F.greatest(REACH * (middle - lower), F.lit(least))).alias(
                f"{prefix}_{name}"
            )
        )
    return merged.select(*keys, *limits)


def filter_quality(docs: DataFrame) -> DataFrame:
    """Judge every (doc_id, text, lang, source): its counts, `base_failed` and `kept`.

    Texts under `MIN_WORDS` words or with over `MAX_REPEAT_PERCENT` percent of
    words in repeated phrases fail outright and do not shape the limits; null
    and empty texts are among them. Null languages and sources form groups of
    their own. Repeated rows stay repeated; further columns are left out.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = materialize(measure(docs).withColumn("base_failed", failed).withColumns(_ratios()), "quality")
    sketches = (
        rows.where("not base_failed")
        .groupBy("lang", "source")
        .agg(F.count(F.lit(1)).alias("texts"), *[F.kll_sketch_agg_double(name).alias(name) for name in HIGH])
    )
    groups = _limits(sketches, ["lang", "source"], "group").withColumnsRenamed({"lang": "g_lang", "source": "g_source"})
    languages = _limits(sketches, ["lang"], "lang").withColumnRenamed("lang", "l_lang")
    overall = _limits(sketches, [], "all").first()
    judged = rows.join(
        groups, rows["lang"].eqNullSafe(groups["g_lang"]) & rows["source"].eqNullSafe(groups["g_source"]), "left"
    ).join(languages, rows["lang"].eqNullSafe(languages["l_lang"]), "left")
    usual = F.lit(True)
    for name in HIGH:
        limit = F.coalesce(f"group_{name}", f"lang_{name}", F.lit(overall[f"all_{name}"]).cast("double"), F.lit(np.inf))
        usual = usual & (F.col(name) <= limit)
    return judged.select(
        "doc_id", *COUNTS[:5], "base_failed", (~F.col("base_failed") & usual).alias("kept"), "lang", "source", *HIGH
    )
