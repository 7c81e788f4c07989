"""Deal documents into shards in a reproducible random order.

Rows are numbered in id order; a Feistel network permutes the numbers.  The
network works on a power of four, so a number that falls outside the table is
permuted again until it lies inside (cycle walking).  Position p of the shuffle
is slot ``p // shards`` of shard ``p % shards``: anyone who knows the row
number, the row count and the seed can compute where a row went, and back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.tables import with_row_numbers

ROUNDS = 6


def _mixed(half: np.ndarray, key: int) -> np.ndarray:
    """A well-spread 64-bit function of each number and the key."""
    x = half + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _round_keys(seed: int) -> list[int]:
    return [int(x) for x in np.random.default_rng(seed).integers(0, 2**63, ROUNDS)]


def permuted(numbers: np.ndarray, count: int, seed: int, back: bool = False) -> np.ndarray:
    """Where the permutation of 0 .. count-1 sends each number.

    ``back`` gives the inverse: which number is sent to each position.
    """
    bits = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    shift, mask = np.uint64(bits), np.uint64((1 << bits) - 1)
    keys = _round_keys(seed)
    out = np.asarray(numbers, dtype=np.uint64).copy()
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & mask
        for key in reversed(keys) if back else keys:
            if back:
                left, right = right ^ (_mixed(left, key) & mask), left
            else:
                left, right = right, left ^ (_mixed(right, key) & mask)
        out[todo] = (left << shift) | right
        todo = todo[out[todo] >= count]
    return out.astype(np.int64)


def shard(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Shard and slot of every document.

    ``docs``: ``doc_id`` and ``text``; further columns are ignored.  Returns
    ``doc_id, size, text_crc32, row, shard, slot``.  ``size`` is the text's
    UTF-8 bytes plus 1; NULL counts as no bytes.  Shards differ by at most one
    row, and slots run from 0 without gaps.  Equal rows get places of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    numbered, count = with_row_numbers(rows, ["doc_id", "text_crc32", "size"], "row")

    @F.pandas_udf("long")
    def place(row: pd.Series) -> pd.Series:
        return pd.Series(permuted(row.to_numpy(), count, seed))

    return numbered.withColumn("__at", place("row")).select(
        "doc_id",
        "size",
        "text_crc32",
        "row",
        (F.col("__at") % shards).cast("int").alias("shard"),
        F.floor(F.col("__at") / shards).alias("slot"),
    )
