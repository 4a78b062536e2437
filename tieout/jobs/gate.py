"""Job that validates a folder of deliveries before downstream processing."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    map_from_arrays,
    substring_index,
)

from tieout.sinks.output import Output
from tieout.sources.intake import Delivery, ingest_files
from tieout.storage import store


def gate_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Delivery = Delivery(),
    grouping: Column | None = None,
) -> DataFrame:
    """Validate every file in a folder of deliveries, and write the records of the fully valid deliveries.

    Each subfolder or top-level file is one delivery, unless ``grouping`` derives the delivery from the ``file`` column.
    ``rules`` sets the file format and minimum thresholds. Returns the manifest, which is also written to ``manifest``.
    Errors go to ``quarantine``; accepted records go to ``records`` with their file, record number and ``fields`` map.
    """
    output = Output(spark, output_dir, "gate")
    grouping = substring_index("file", "/", 1) if grouping is None else grouping
    ingest_result = ingest_files(spark, replace(rules, path=data_dir), grouping)

    values = array(
        *(name for name in ingest_result.records.columns if name.startswith("_"))
    ).cast("array<string>")
    fields = coalesce(
        "fields",
        map_from_arrays("headings", F.slice(values, 1, array_size("headings"))),
    )
    records = ingest_result.records.select(
        "delivery", "file", "member", "record_no", fields.alias("fields")
    )
    accepted_count = store(records, f"{output.folder}/records").counts["rows"]

    output.csv(ingest_result.faults, "quarantine")
    manifest = output.store(
        ingest_result.manifest.drop("headings"),
        count={"refused_files": "count_if(NOT admitted)"},
    )
    output.csv(manifest, "manifest")
    output.report(records=accepted_count)
    return manifest
