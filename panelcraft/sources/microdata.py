"""Reading delimited extract files by column name.

Spark applies a user schema to CSV files by position, even with a header.
Delivered extracts may order their columns differently from file to file, so
these readers read every field as text under its header name and cast by name
afterwards.  The text ``NA`` and empty fields are missing values.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING_TEXT = "NA"
# Files whose header lines are read side by side.
FILES_AT_ONCE = 16
# Longer than any file, so that its length need not be asked for.
ANY_LENGTH = 2**62


def read_delimited_text(
    spark: SparkSession, path: str | list[str], sep: str = ","
) -> DataFrame:
    """Read headed delimited files that share one header, all columns as text.

    Gzip files are decompressed by the reader.  Files with different column
    orders must be read in separate calls; ``group_files_by_header`` finds the
    groups.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def missing_to_null(column: str) -> F.Column:
    """Empty or ``NA`` text becomes NULL; other text is kept as it is."""
    c = F.col(column)
    return F.when((c == "") | (c == MISSING_TEXT), F.lit(None)).otherwise(c)


def cast_by_name(df: DataFrame, schema: T.StructType, unreadable: str | None = None) -> DataFrame:
    """Cast text columns to the schema's types, matching columns by name.

    Values that do not parse as their type become NULL (``try_cast``), so a
    typed column never fails the read.  ``unreadable`` names a further column for
    the first such field of each row, as ``column=text``, so that validation can
    set the row aside.  Missing columns raise.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    typed = [missing_to_null(f.name).try_cast(f.dataType) for f in schema.fields]
    if not unreadable:
        return df.select(*[value.alias(f.name) for value, f in zip(typed, schema.fields)])
    # Texts and values side by side, so that no text is parsed again to see if it was lost.
    both = df.select(
        *[F.col(f.name) for f in schema.fields],
        *[value.alias(f"__{f.name}") for value, f in zip(typed, schema.fields)],
    )
    lost = [
        F.when(
            F.col(f"__{f.name}").isNull() & missing_to_null(f.name).isNotNull(),
            F.concat(F.lit(f"{f.name}="), F.col(f.name)),
        )
        for f in schema.fields
        if f.dataType != T.StringType()
    ]
    return both.select(
        *[F.col(f"__{f.name}").alias(f.name) for f in schema.fields], F.coalesce(*lost).alias(unreadable)
    )


def read_microdata(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    sep: str = ",",
    unreadable: str | None = None,
) -> DataFrame:
    """Read headed extract files into typed columns found by name."""
    return cast_by_name(read_delimited_text(spark, path, sep), schema, unreadable)


def header_line(spark: SparkSession, file: str) -> str:
    """The first line of a file that is not blank, without reading on.

    Hadoop's line reader is the one below Spark's text and CSV sources: it decompresses
    files and drops a byte order mark.
    """
    context = spark.sparkContext
    hadoop = context._jvm.org.apache.hadoop
    split = hadoop.mapred.FileSplit(hadoop.fs.Path(file), 0, ANY_LENGTH, context._gateway.new_array(context._jvm.String, 0))
    lines = hadoop.mapred.LineRecordReader(context._jsc.hadoopConfiguration(), split)
    try:
        at, line = lines.createKey(), lines.createValue()
        while lines.next(at, line):
            if (text := line.toString()).strip():
                return text
        return ""
    finally:
        lines.close()


def group_files_by_header(
    spark: SparkSession, paths: list[str], columns: list[str], sep: str = ","
) -> dict[tuple[str, ...], list[str]]:
    """Group extract files by their header line.

    Only the first line of each file is read.  It must name every expected column and
    may name further ones; a file without such a line raises, so none is left out unseen.
    """
    files = sorted(unquote(uri) for uri in spark.read.text(paths).inputFiles())
    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        headers = [tuple(line.split(sep)) for line in pool.map(lambda file: header_line(spark, file), files)]
    unread = [file for file, header in zip(files, headers) if not set(columns) <= set(header)]
    if unread:
        raise ValueError(f"files without a header that names {columns}: {unread}")
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers):
        groups.setdefault(header, []).append(file)
    return groups


def read_microdata_files(
    spark: SparkSession,
    paths: list[str],
    schema: T.StructType,
    sep: str = ",",
    unreadable: str | None = None,
) -> DataFrame:
    """Read extract files whose column order may differ from file to file."""
    groups = group_files_by_header(spark, paths, [f.name for f in schema.fields], sep)
    if not groups:
        raise ValueError("no file carries the expected header")
    parts = [read_microdata(spark, files, schema, sep, unreadable) for files in groups.values()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
