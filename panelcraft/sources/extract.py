"""Ingest of the delivered person extract into a validated, typed table.

Rows are checked in a fixed order and each failing row is set aside in a
quarantine table together with the name of the first check it failed; no
value is trimmed, recoded or deduplicated.  Valid and quarantined rows are
written by one job into one table partitioned by validity and survey year,
and a rerun replaces it whole, so a rerun after a stop leaves every row
stored exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcraft.sources.microdata import read_microdata_files
from panelcraft.sources.store import read_stored, table_exists, write_table
from panelcraft.sources.tables import PERSON_COLUMNS, PERSONS_SCHEMA, conform

FIRST_YEAR = 2008
LAST_YEAR = 2018
CHECKED_SCHEMA = T.StructType([*PERSONS_SCHEMA.fields, T.StructField("failed_check", T.StringType())])
# Codes allowed in the coverage columns besides NULL.
COVERAGE_CODES = (1, 2)


def _code_ok(column: str) -> Column:
    c = F.col(column)
    return c.isNull() | c.isin(*COVERAGE_CODES)


# Names of the validation checks, in the order they are applied.
CHECK_NAMES = [
    "year_out_of_range",
    "negative_age",
    "hcovany_code",
    "hinscaid_code",
    "hinscare_code",
]


def checks() -> list[tuple[str, Column]]:
    """Validation checks in order: (name, predicate a valid row meets)."""
    return list(
        zip(
            CHECK_NAMES,
            [
                F.col("year").between(FIRST_YEAR, LAST_YEAR),
                F.col("age").isNull() | (F.col("age") >= 0),
                _code_ok("hcovany"),
                _code_ok("hinscaid"),
                _code_ok("hinscare"),
            ],
        )
    )


def first_failed_check() -> Column:
    """Name of the first failing check, NULL for a valid row.  An unknown
    test (a NULL year) fails its check."""
    result = F.lit(None).cast("string")
    for name, passes in reversed(checks()):
        result = F.when(F.coalesce(passes, F.lit(False)), result).otherwise(F.lit(name))
    return result


def validate(extract: DataFrame) -> DataFrame:
    """Typed person columns plus ``failed_check`` (NULL when valid).

    A row with an unreadable value fails with that value, whatever the other checks say.
    """
    failed = first_failed_check()
    if "unreadable" in extract.columns:
        failed = F.coalesce(F.concat(F.lit("unreadable: "), "unreadable"), failed)
        return conform(extract.withColumn("failed_check", failed), CHECKED_SCHEMA)
    return conform(extract, PERSONS_SCHEMA).withColumn("failed_check", failed)


def read_extract_files(spark: SparkSession, paths: list[str], sep: str = ",") -> DataFrame:
    """Headed extract files as typed rows, with what could not be read in ``unreadable``.

    Columns are found by name in every file.  Empty fields and ``NA`` are NULL; other
    text that does not parse as its column's type is NULL too, and the first such field
    of a row is kept as ``column=text``.
    """
    return read_microdata_files(spark, paths, PERSONS_SCHEMA, sep, unreadable="unreadable")


def ingest_person_extract(
    spark: SparkSession, extract: DataFrame, folder: str
) -> DataFrame:
    """Validate the extract and store it in one pass; return the valid rows.

    ``extract`` holds typed person rows, or those of ``read_extract_files``.

    Rows go to one table under ``<folder>/extract`` partitioned by
    ``(valid, year)``: ``valid=true`` is the person table, partitioned by
    year, and ``valid=false`` the quarantine with its ``failed_check``.  One
    write job reads the extract once; a rerun replaces the table whole.
    """
    checked = validate(extract).withColumn("valid", F.col("failed_check").isNull())
    write_table(checked, os.path.join(folder, "extract"), partition_by=["valid", "year"])
    return read_persons_table(spark, folder)


def read_persons_table(spark: SparkSession, folder: str) -> DataFrame:
    """The valid person rows stored by ``ingest_person_extract``."""
    path = os.path.join(folder, "extract", "valid=true")
    if not table_exists(spark, path):
        return spark.createDataFrame([], PERSONS_SCHEMA)
    return read_stored(spark, path, PERSON_COLUMNS)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The rows set aside by ``ingest_person_extract``, with the failed check;
    empty when every row passed."""
    path = os.path.join(folder, "extract", "valid=false")
    if not table_exists(spark, path):
        return spark.createDataFrame([], CHECKED_SCHEMA)
    return read_stored(spark, path, CHECKED_SCHEMA.names)
