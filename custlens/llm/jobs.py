"""Ready jobs over a folder of corpus tables: documents, pages, labels, benchmark and conversations.

Each job takes (spark, tables_dir), applies one operator with production
parameters to whole tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm import (
    chat,
    decontaminate,
    language,
    mixing,
    negatives,
    ngram_join,
    packing,
    quality,
    ranked_search,
    sharding,
    suffix_dedup,
    toxicity,
    urls,
)

SHARDS = [f"shard-{number:03d}" for number in range(256)]
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
TOXIC_SCORE = 0.3


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """Stable fold of a row, from the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document on one of 256 shards."""
    return sharding.place(read(spark, tables_dir, "documents").select("doc_id"), ["doc_id"], SHARDS)


def token_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into token sequences; one row per piece, with a checksum of its ids."""
    pieces = packing.pack(
        read(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def chat_examples(turns: DataFrame) -> DataFrame:
    """Format all conversations for supervised training and digest the result per conversation."""
    return chat.summarize(chat.expand(turns))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL.

    A page counts as bad where the document of its id was labelled as low quality.
    """
    labels = read(spark, tables_dir, "labels").select(
        F.col("doc_id").alias("page_id"), (F.col("quality") == 0).cast("int").alias("bad")
    )
    return urls.judge(read(spark, tables_dir, "pages"), labels, URL_RULES)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; a third of them is held out from training."""
    docs = read(spark, tables_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    model = language.train(language.labelled_sample(docs.where(~held_out)))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> dict:
    """Fit the toxicity model on labelled documents outside the held-out quarter."""
    labels = read(spark, tables_dir, "labels").where(fold("doc_id", 4) != 2)
    return toxicity.train(*toxicity.labelled_sample(docs, labels))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the labels is held out from training."""
    docs = read(spark, tables_dir, "documents")
    scored = toxicity.score(docs, toxicity_model(spark, docs, tables_dir))
    return scored.select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "spans",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by quality rules with limits per language and source."""
    return quality.filter_quality(read(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, verbatim or edited, with the passage's place."""
    return decontaminate.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicate documents and number of links of every document."""
    return ngram_join.near_duplicates(read(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a digest of what is left."""
    return suffix_dedup.repeat_report(read(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    mixed = mixing.mix(read(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "rest_words")


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every 50th embedding; every seventh label is moved to the next class first."""
    vectors = read(spark, tables_dir, "embeddings").withColumn(
        "label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    )
    return negatives.mine(vectors, F.col("vec_id") % 50 == 0)


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by weighted terms."""
    return ranked_search.search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
