"""Prepare a corpus for training: stages applied one after the other.

Each stage takes the documents its predecessor kept, and its result is written
before the next one reads it.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.mixing import mix
from panelcraft.llm.near_copies import near_copies
from panelcraft.llm.packing import pack
from panelcraft.llm.personal_data import redact
from panelcraft.llm.quality import score_quality
from panelcraft.llm.tables import join_small, read_table, stored

SEQUENCE_TOKENS = 2048
# Size of the batches in which rows go to Python and back.
BATCH_BYTES = "4m"


def _in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A stage whose texts go to Python in batches of limited size, however long they are.

    By default a batch holds 10,000 rows; with long texts the copies of it on both sides
    take much of an executor's memory.  The limit is a setting of the session, and stays
    there since the stage's result is computed later.
    """

    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, data_dir)

    return limited


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents read from files, with a number of its own for each row in ``__row``.

    It tells rows apart whose id is repeated or NULL, and is the same in every read.
    """
    placed = docs.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    files = sorted(r[0] for r in placed.select("__file").distinct().collect())
    starts = docs.sparkSession.createDataFrame(
        [(file, i << 40) for i, file in enumerate(files)], "__file string, __start long"
    )
    numbered = placed.join(F.broadcast(starts), "__file")
    return numbered.select(*docs.columns, (F.col("__start") + F.col("__row")).alias("__row"))


def _without(numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose row number is not among the dropped ones."""
    return join_small(numbered, stored(dropped, "dropped"), "__row", "left_anti").drop("__row")


@_in_small_batches
def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    numbered = _numbered(docs)
    scores = score_quality(numbered, read_table(spark, data_dir, "labels"), carried=("__row",))
    return _without(numbered, scores.where("not keep").select("__row"))


@_in_small_batches
def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest id."""
    numbered = _numbered(docs)
    groups = near_copies(numbered.select(F.col("__row").alias("doc_id"), "text"))
    members = stored(
        groups.select(F.col("doc_id").alias("__row"), "component_id").join(numbered.select("__row", "doc_id"), "__row"),
        "members",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.__row")
    return _without(numbered, members.join(kept, "__row", "left_anti").select("__row"))


@_in_small_batches
def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    clean = redact(docs)
    length = F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its share of the mix demands."""
    taken = mix(docs, name="__mix").where("__mix.copies > 0")
    return taken.withColumn("__mix", F.explode(F.sequence(F.lit(1), F.col("__mix.copies")))).select(docs.columns)


@_in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of SEQUENCE_TOKENS tokens.

    The pieces of a sequence, joined in the order of their offsets, are its token ids.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs, path, SEQUENCE_TOKENS, with_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_copy),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
