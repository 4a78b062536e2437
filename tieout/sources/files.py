"""Readers for delimited files and raw text lines. All values are read as strings to preserve leading zeros."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct
from pyspark.sql.types import StringType, StructField, StructType

from tieout.errors import DeliveryRefused, InputError
from tieout.functions.text import quoted
from tieout.operators.schema import uppercase_headers
from tieout.storage import list_empty_files, list_file_statuses, materialize

# Files are semicolon-delimited with a header row; quotes inside a quoted field are escaped by doubling.
CSV_DIALECT = {"sep": ";", "header": True, "quote": '"', "escape": '"'}


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    columns: Sequence[str] | None = None,
    **options,
) -> DataFrame:
    """Read CSV files as strings, taking column names from ``columns`` if given, otherwise from the header.

    Intended for trusted files; each is read in one task. Use ``tieout.sources.delivered`` for validation and splitting.
    """
    reader = spark.read.options(**(CSV_DIALECT | {"multiLine": True} | options))
    if columns:
        reader = reader.schema(
            StructType([StructField(name, StringType()) for name in columns])
        )
    return reader.csv(path)


def read_export(
    spark: SparkSession,
    path: str | list[str],
    columns: Sequence[str],
    folders: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Read files exported by this library verbatim. Null and empty values are both returned as empty strings.

    ``folders`` lists the partition columns the files were written with.
    """
    # Without an explicit lineSep, the parser would also normalise CR and LF inside quoted values.
    return read_delimited(
        spark, path, [*columns, *folders], lineSep="\n", **options
    ).fillna("")


def find_latest_file(spark: SparkSession, pattern: str, min_bytes: int = 0) -> str:
    """Return the most recently modified file that matches ``pattern`` and has at least ``min_bytes``. Reads no content.

    Empty files count by default, so a failed upload is rejected downstream, not replaced by the previous delivery.
    """
    candidates = (
        (file.modified, file.path)
        for file in list_file_statuses(spark, pattern)
        if file.size >= min_bytes
    )
    if not (latest := max(candidates, default=None)):
        raise InputError(f"no file of at least {min_bytes} bytes matches {pattern}")
    return latest[1]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text files as ``line_id``, ``file_name``, ``received_at`` and ``raw_line``.

    ``line_id`` is unique and increases within a file, even when a large file is read in multiple splits. Empty files
    are rejected because they produce no rows and would otherwise go unnoticed.
    """
    if empty_files := list_empty_files(spark, path):
        raise DeliveryRefused(f"{min(empty_files)} at {path} is empty")
    lines = spark.read.text(path).select(
        col("_metadata.file_name"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        col("value").alias("raw_line"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "position"
        ),
    )
    sorted_lines = materialize(lines).orderBy("file_name", "position").drop("position")
    return materialize(
        sorted_lines.select(monotonically_increasing_id().alias("line_id"), "*")
    )


def cast_columns_to_string(df: DataFrame) -> DataFrame:
    """Cast every column to string, and trim and upper-case the column names."""
    string_df = df.selectExpr(
        *(f"CAST({quoted(name)} AS STRING)" for name in df.columns)
    )
    return uppercase_headers(string_df.toDF(*df.columns))
