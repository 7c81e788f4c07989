"""The corpus operators applied to whole stored tables.

Each function takes ``(spark, data_dir)`` and returns one row per document,
page or query vector; ``data_dir`` holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm import (
    alignment,
    licenses,
    mixing,
    near_copies,
    neighbours,
    packing,
    personal_data,
    quality,
    repeated_passages,
    sharding,
    source_divergence,
)
from panelcraft.llm.tables import read_table


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix weighting the sources 1, 2, 3 in turn takes of each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    size = mixing.word_count(F.col("text"))
    return mixing.mix(docs).select(
        "doc_id",
        size.alias("size"),
        "mix.source_size",
        "mix.target",
        (size * F.col("mix.copies")).alias("taken"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document among 16 shards of equal row counts."""
    placed = sharding.shard(read_table(spark, data_dir, "documents"), shards=16)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048 tokens.

    The vocabulary file lies in the folder that TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read_table(spark, data_dir, "documents"), vocabulary, capacity=2048)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document under links of at least 80% shared five-word shingles."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_email",
        "n_ip",
        "n_card",
        "n_phone",
        F.sha2("base_spans", 256).alias("base_sha256"),
        "spans",
        "redacted",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it is kept."""
    return quality.score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 400-byte passages that occur elsewhere."""
    cut = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"))
    # A passage may begin or end within a character, which the text then shows as U+FFFD.
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return cut.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
        text.alias("kept_text"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors, by cosine, of every vector whose id is divisible by 50."""
    stored_vectors = read_table(spark, data_dir, "embeddings")
    vectors = neighbours.prepared(stored_vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")))
    graph = neighbours.neighbour_graph(vectors)
    found = neighbours.search(vectors, graph, vectors.where("id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in every document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-pair vocabulary and a piece model correspond in every document.

    The vocabulary files lie in the folder that TOKENIZER_DIR names.
    """
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align_tokenizers(
        read_table(spark, data_dir, "documents"),
        os.path.join(folder, "byte_bpe_50k.tiktoken"),
        os.path.join(folder, "piece_bpe_32k.model"),
    )


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and by which words."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents"))
