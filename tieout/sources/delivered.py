"""Read a creditor's ledger delivery: a CSV, ZIP or JSON file, or a folder of such part files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    lit,
    map_keys,
    map_values,
    transform,
    trim,
    upper,
)

from tieout.errors import DeliveryRefused, InputError
from tieout.sources.control import CONTROL_KIND
from tieout.sources.intake import IGNORED, Delivery, IngestionResult, ingest_files

_MAX_REPORTED_ERRORS = 3
_MAX_FIELDS = 10_000


def read_delivery(
    spark: SparkSession, config: Delivery, row_number_col: str = "row_id"
) -> DataFrame:
    """Read all records as string columns named by their headers, with a row number ordered by file name and position.

    Files are read eagerly. The whole delivery is rejected if there are no files, a file is empty or corrupt, headers
    differ between files, the control file does not match, or a minimum byte or record count is not met. For JSON
    files, the column names are the upper-cased field names.
    """
    result = ingest_files(spark, config)
    first_file = result.manifest.filter(
        (col("verdict") != IGNORED) & ~col("kind").eqNullSafe(CONTROL_KIND)
    ).first()
    if not first_file:
        raise DeliveryRefused(f"there is no delivered file at {config.path}")
    if not first_file.admitted:
        raise DeliveryRefused(
            f"the delivery at {config.path} is refused as {first_file.refusal}: {_format_ingestion_summary(result)}"
        )

    records = result.records
    if first_file.kind == "json":
        records = records.withColumn(
            "names", transform(map_keys("fields"), lambda name: upper(trim(name)))
        )
        values = {
            name: get(map_values("fields"), _place(name))
            for name in _collect_field_names(records, config)
        }
    else:
        values = {name: col(f"_{i}") for i, name in enumerate(first_file.headings)}
    columns = (
        value.alias(name)
        for name, value in values.items()
        if name.lower() != row_number_col.lower()
    )
    return records.select(col("number").alias(row_number_col), *columns)


def _place(name: str) -> Column:
    return array_position("names", name).cast("int") - 1


def _collect_field_names(records: DataFrame, config: Delivery) -> list[str]:
    names = records.select(explode("names")).distinct().take(_MAX_FIELDS + 1)
    if len(names) > _MAX_FIELDS:
        raise InputError(
            f"the records at {config.path} have over {_MAX_FIELDS} different fields, and are no table"
        )
    return sorted(name for (name,) in names)


def _format_ingestion_summary(result: IngestionResult) -> str:
    """Format the first few errors, or the delivery's file, byte and record counts if there are no errors."""
    location = concat_ws(", ", "file", "member", concat(lit("record "), "record_no"))
    errors = result.faults.orderBy("file", "record_no").select(
        concat_ws(": ", location, "fault", "detail")
    )
    if first_errors := errors.take(_MAX_REPORTED_ERRORS):
        return "; ".join(message for (message,) in first_errors)
    file_count, total_bytes, record_count = result.manifest.agg(
        count("*"), F.sum("bytes"), F.sum("records")
    ).first()
    return f"{file_count} files with {total_bytes} bytes and {record_count} records"
