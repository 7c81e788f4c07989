"""Shared steps of the corpus operators: stored intermediates, row numbers,
joins with small tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcraft.session import checkpoint_dir

# Largest serialized size of a table that is sent to every executor.
MAX_BROADCAST_BYTES = 8 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own under the cluster's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_bytes(df: DataFrame) -> Column:
    """Approximate serialized size of a row."""
    total = F.lit(8)
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            total = total + F.coalesce(F.octet_length(field.name), F.lit(0)) + 8
        elif isinstance(field.dataType, T.ArrayType):
            total = total + F.greatest(F.size(field.name), F.lit(0)) * 8 + 8
        else:
            total = total + 8
    return total


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join with a stored table that is usually small.

    It is broadcast only if its measured size is within MAX_BROADCAST_BYTES;
    a larger one is joined by shuffle, where adaptive execution splits skewed
    partitions.
    """
    size = small.agg(F.sum(row_bytes(small))).first()[0] or 0
    return big.join(F.broadcast(small) if size <= MAX_BROADCAST_BYTES else small, on, how)


def with_row_numbers(df: DataFrame, order: list[str | Column], name: str) -> tuple[DataFrame, int]:
    """Number all rows 0, 1, 2 ... in the given order; also returns their count.

    Rows are sorted in range partitions and stored; each partition's rows are
    then shifted by the number of rows before it.  Only one count per partition
    is ever brought together, so no task sees all rows.
    """
    spark = df.sparkSession
    place = F.monotonically_increasing_id()
    rows = stored(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__place", place),
        "numbered",
    )
    part = F.shiftright("__place", 33)
    counts = sorted(tuple(r) for r in rows.groupBy(part.alias("p")).count().collect())
    starts, total = [], 0
    for p, n in counts:
        starts.append((p, total))
        total += n
    offsets = spark.createDataFrame(starts, "__part long, __start long")
    numbered = (
        rows.withColumn("__part", part)
        .join(F.broadcast(offsets), "__part")
        .withColumn(name, F.col("__start") + F.col("__place").bitwiseAND((1 << 33) - 1))
        .drop("__part", "__start", "__place")
    )
    return numbered, total
