"""Helpers for reading tables as streams and running checkpointed streaming queries.

Each job stores its checkpoint next to its output tables. When rerun with the same ``output_dir``, it reads only
unprocessed files. No job sets a watermark, because late rows must never be dropped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tieout.errors import InputError
from tieout.sources.notary_files import FIELDS
from tieout.sources.tables import table_path
from tieout.storage import glob

SCHEMAS = {
    "mail_archives": "archive_id long, feed string, file_name string, sent_at timestamp_ntz, content binary",
    "receipt_pages": "page_id long, fetched_at timestamp_ntz, body string",
    "movements": "movement_id long, credor string, parcela string, criado_em timestamp_ntz",
    "notary_lines": "line_id long, file_name string, received_at timestamp_ntz, raw_line string",
    "notary_ledger": "row_id long, "
    + ", ".join(f"{name} string" for name in (*FIELDS, "data_extracao")),
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limits for a file stream.

    If ``every`` is set (e.g. '5 minutes'), the stream polls for new files at that interval. Otherwise, it processes
    the available files and stops. Each batch is limited to ``max_files`` files if set, or to ``max_bytes`` otherwise,
    which also bounds how much data a single key can add to a task.
    """

    every: str | None = None
    max_files: int | None = None
    max_bytes: int | None = 8 * 2**30


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Read a table as a stream using its declared schema, picking up new files added to its folder."""
    if not glob(spark, table_path(data_dir, name)):
        raise InputError(f"there is no table {name} in {data_dir}")
    limit = (
        {"maxFilesPerTrigger": trigger.max_files}
        if trigger.max_files
        else {"maxBytesPerTrigger": trigger.max_bytes}
    )
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **{option: size for option, size in limit.items() if size}
    )
    # Use a glob pattern so that the source can also be a single file. A plain path must be a directory.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def run_stream(
    writer: DataStreamWriter, folder: str, trigger: TriggerConfig = TriggerConfig()
) -> None:
    """Run a streaming query from the checkpoint in ``folder`` until it has caught up or is stopped."""
    configured_writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    query = configured_writer.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
