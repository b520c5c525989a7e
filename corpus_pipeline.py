"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes (spark, docs, tables_dir) with the documents its predecessor
kept, and its result is written and read again before the next. All stages but
the last return documents; the last returns packed token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm import decontaminate, jobs, ngram_join, packing, suffix_dedup, toxicity
from custlens.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, trained on the labelled ones, rejects."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, docs, tables_dir), jobs.TOXIC_SCORE)


def keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key of their id and text in place of the id, which rows may share or lack."""
    return docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text", F.col("doc_id").alias("own_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the least id.

    A document without an id stays only where its group has no other. Of rows
    equal in id and text one stays.
    """
    classes = ngram_join.near_duplicates(keyed(docs))
    order = F.struct(F.col("own_id").isNull(), "own_id", "doc_id")
    kept = keyed(docs).join(classes, "doc_id").groupBy("class_id").agg(F.min(order).alias("first"))
    kept = kept.select(F.col("first.doc_id").alias("kept_key"))
    key = F.xxhash64("doc_id", "text")
    return docs.join(kept, key == F.col("kept_key")).dropDuplicates(["kept_key"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; every document stays, some with less text."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return suffix_dedup.remove_repeats(docs).withColumn("n_chars", length)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited."""
    leaks = decontaminate.find_leaks(keyed(docs), jobs.read(spark, tables_dir, "benchmark"))
    leaked = leaks.select(F.col("doc_id").alias("leaked_key")).distinct()
    return docs.join(leaked, F.xxhash64("doc_id", "text") == F.col("leaked_key"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into token sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = jobs.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
