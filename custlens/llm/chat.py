"""Supervised chat examples: every assistant turn becomes one example with all turns before it as context.

An example's text is a run of marked turns:

    <|role|>\nuser\n<|text|>\nescaped text<|end|>\n ...

Only the last turn of an example is trainable; `loss_start` and `loss_end`
bound its escaped text in characters. Inside roles and texts every `<|` is
written `<||`, so no content can imitate a mark, and `parse` restores it.
Turns after the last assistant turn, or a conversation without one, end in an
example with nothing to train (`loss_start` = `loss_end`), so no turn is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema as to_spark

from custlens.llm.arrays import read_rows, write_rows

ROLE, TEXT, END = "<|role|>\n", "\n<|text|>\n", "<|end|>\n"
TRAINED_ROLE = "assistant"

EXAMPLES = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("example", pa.int64()),
        ("text", pa.string()),
        ("loss_start", pa.int64()),
        ("loss_end", pa.int64()),
    ]
)
SUMMARY = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
        ("n_examples", pa.int64()),
    ]
)


def escape(text: str) -> str:
    """Write `<|` as `<||`; a longer run of bars grows by one, so the change can be undone."""
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


def parse(text: str) -> list[tuple[str, str]]:
    """Turns (role, text) of an example."""
    turns = []
    for part in text.split(END)[:-1]:
        role, _, content = part.removeprefix(ROLE).partition(TEXT)
        turns.append((unescape(role), unescape(content)))
    return turns


def _examples(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Examples of one conversation, whose (conv_id, role, text) rows come in order."""
    context, number = "", 0
    pending = False
    for conv_id, role, text in rows:
        head = f"{ROLE}{escape(role)}{TEXT}"
        body = escape(text)
        start = len(context) + len(head)
        context += head + body + END
        pending = role != TRAINED_ROLE
        if not pending:
            yield conv_id, number, context, start, start + len(body)
            number += 1
    if pending:
        yield conv_id, number, context, len(context), len(context)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
    """Runs of rows with one conv_id, across batches."""
    return (run for _, run in groupby(read_rows(batches), key=lambda row: row[0]))


def expand(turns: DataFrame) -> DataFrame:
    """One example per assistant turn of (conv_id, turn, role, text); see the module for the format.

    Turns are ordered by `turn`, nulls first, and by role and text where that
    ties; repeated rows stay repeated. Null roles and texts are empty. Further
    columns are left out. Conversations are streamed in order through each
    task, which holds one conversation's text at a time.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return write_rows((row for run in _conversations(batches) for row in _examples(run)), EXAMPLES)

    ordered = (
        turns.select(
            F.col("conv_id").cast("long"),
            F.col("turn").cast("long"),
            *[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")],
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.select("conv_id", "role", "text").mapInArrow(build, to_spark(EXAMPLES))


def _summary(rows: Iterator[tuple]) -> tuple:
    """Read one conversation back from its examples."""
    loss = hashlib.sha256()
    loss_chars = formatted = examples = 0
    conv_id, text = None, ""
    for conv_id, _, text, start, end in rows:
        trained = unescape(text[start:end])
        loss.update(trained.encode())
        loss_chars += len(trained)
        formatted += len(text)
        examples += 1
    turns = parse(text)
    digest = hashlib.sha256("".join(f"{role}\n{content}\n" for role, content in turns).encode())
    return conv_id, len(turns), digest.hexdigest(), loss_chars, loss.hexdigest(), formatted, examples


def summarize(examples: DataFrame) -> DataFrame:
    """Digest per conversation of the output of `expand`, for comparison with the source.

    The turns are parsed from the conversation's last example, which holds
    them all; the trained text is gathered from all examples in order.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return write_rows((_summary(run) for run in _conversations(batches)), SUMMARY)

    return examples.mapInArrow(read, to_spark(SUMMARY))
