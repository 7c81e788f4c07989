"""Stored result tables: Parquet folders that a rerun replaces whole.

Writes go through Spark's file commit protocol, so a task retried after a
lost executor never leaves duplicate files, and a rerun of a job with mode
``overwrite`` replaces the table instead of appending to it.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from panelcraft.session import output_dir


def dataset_folder(spark: SparkSession, data_dir: str) -> str:
    """Output folder for results computed from one input folder.

    Results from different inputs never share a folder, so an upsert into a
    stored table only ever merges rows of the same input.
    """
    resolved = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    digest = hashlib.sha1(resolved.encode()).hexdigest()[:12]
    name = os.path.basename(resolved.rstrip("/")) or "data"
    return os.path.join(output_dir(spark), f"{name}-{digest}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df``.

    A partitioned write is rebalanced on its partition columns first, so
    adaptive execution gives each partition a few right-sized files instead
    of one file per task and partition.
    """
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(
            *partition_by
        ).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` holds any committed data file.

    A write that was stopped before its commit leaves a folder with staging
    files only; that is a table without rows, which the next write completes.
    Names that begin with ``_`` or ``.`` are not data, as for Spark's readers.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    root = len(fs.getFileStatus(hadoop_path).getPath().toString())
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        names = files.next().getPath().toString()[root:].strip("/").split("/")
        if not any(name.startswith(("_", ".")) for name in names):
            return True
    return False


def read_stored(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a stored table, with its columns in the given order."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


# A version's folder holds this empty file once all its tables are written.
PUBLISHED = "_published"


def _published_versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of the complete versions under ``folder``, oldest first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = sorted(status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory())
    return [n for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(os.path.join(folder, n, PUBLISHED)))]


def publish_together(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> None:
    """Store several tables so that readers see all of them change at once.

    Each run writes a new version beside the earlier ones.  Creating one empty file,
    after all tables are complete, makes it the current version; a run that stops
    before leaves the former tables in place.  Earlier versions are kept.
    """
    done = _published_versions(spark, folder)
    number = int(done[-1].split("-")[0]) + 1 if done else 1
    version = os.path.join(folder, f"{number:08d}-{uuid.uuid4().hex[:8]}")
    for name, df in tables.items():
        write_table(df, os.path.join(version, name))
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(version, PUBLISHED))
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the current version under ``folder``."""
    versions = _published_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"nothing is published in {folder}")
    return spark.read.parquet(os.path.join(folder, versions[-1], name))
