"""Schemas of the delivered tables and readers that apply them by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Person-level survey records, one row per sampled person and survey year.
PERSONS_SCHEMA = T.StructType(
    [
        T.StructField("rec_id", T.LongType()),
        T.StructField("release_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("serial", T.LongType()),
        T.StructField("pernum", T.IntegerType()),
        T.StructField("statefip", T.IntegerType()),
        T.StructField("perwt", T.DoubleType()),
        T.StructField("sex", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("marst", T.IntegerType()),
        T.StructField("race", T.IntegerType()),
        T.StructField("educ", T.IntegerType()),
        T.StructField("inctot", T.LongType()),
        T.StructField("hcovany", T.IntegerType()),
        T.StructField("hinscaid", T.IntegerType()),
        T.StructField("hinscare", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# One row per delivery of the extract.
RELEASES_SCHEMA = T.StructType(
    [
        T.StructField("release_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("batch", T.IntegerType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("checksum", T.StringType()),
    ]
)

# State lookup: code, abbreviation, name and census region.
STATE_CODES_SCHEMA = T.StructType(
    [
        T.StructField("statefip", T.IntegerType()),
        T.StructField("state_abbr", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("census_region", T.StringType()),
    ]
)

# Codebook: label text per (variable, code).
CODE_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("variable", T.StringType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("label", T.StringType()),
    ]
)

SCHEMAS = {
    "persons": PERSONS_SCHEMA,
    "extract_releases": RELEASES_SCHEMA,
    "state_codes": STATE_CODES_SCHEMA,
    "code_labels": CODE_LABELS_SCHEMA,
}

PERSON_COLUMNS = [f.name for f in PERSONS_SCHEMA.fields]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, cast to its types.

    Columns the schema does not name are dropped; a missing column raises.
    Casts to the type a column already has are removed by the optimizer.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, conformed to its schema when known."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "persons")


def read_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_releases")


def read_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "state_codes")


def read_code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "code_labels")
