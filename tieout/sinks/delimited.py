"""Writers for semicolon-delimited files with a header row, the collection system's import format."""

from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    regexp_replace,
    struct,
    substring,
    to_csv,
    url_encode,
    when,
    xxhash64,
)

from tieout.errors import ConfigError
from tieout.functions.text import ColumnOrName, as_column, quoted
from tieout.sources.files import CSV_DIALECT
from tieout.storage import glob, to_qualified_uri, write_bytes

_VERBATIM_CSV_OPTIONS = {
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def write_delimited(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    order_by: Sequence[ColumnOrName] = (),
    byte_order_mark: bool = False,
    **options,
) -> str:
    """Write the rows verbatim to ``folder/name``, overwriting any existing dataset, and return its path.

    With ``order_by``, rows are globally sorted across part files in filename order. A row hash breaks ties so that
    a skewed value can be spread over many files. ``byte_order_mark`` adds a BOM so that spreadsheets detect UTF-8.
    """
    if order_by:
        rows = rows.orderBy(
            *partition_by, *order_by, xxhash64(*map(quoted, rows.columns))
        )
    if byte_order_mark:
        first_column = next(
            column for column in rows.columns if column not in partition_by
        )
        rows = rows.withColumnRenamed(
            first_column, f"\N{BYTE ORDER MARK}{first_column}"
        )
    path = f"{folder}/{name}"
    writer = rows.write.options(
        partitionOverwriteMode="static",
        **(CSV_DIALECT | _VERBATIM_CSV_OPTIONS | options),
    )
    writer.partitionBy(*partition_by).csv(path, mode="overwrite")
    return path


def write_delimited_small_partitions(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str],
    byte_order_mark: bool = False,
) -> str:
    """Like ``write_delimited``, but optimised for many small partitions whose values are numbers or simple words.

    For small files, Spark's writer spends more time opening and committing than writing, and it commits serially on
    the driver. Here each task commits its own files by renaming them, and ``_SUCCESS`` marks the dataset as complete.
    Falls back to Spark's writer if PyArrow cannot open the file system.
    """
    spark = rows.sparkSession
    data_columns = [column for column in rows.columns if column not in partition_by]
    try:
        filesystem, base_path = FileSystem.from_uri(
            to_qualified_uri(spark, f"{folder}/{name}")
        )
    except (pa.ArrowException, OSError):
        return write_delimited(
            rows, folder, name, partition_by, byte_order_mark=byte_order_mark
        )

    def to_csv_line(values: Iterable[ColumnOrName]) -> Column:
        return concat(
            to_csv(struct(*values), CSV_DIALECT | _VERBATIM_CSV_OPTIONS), lit("\n")
        ).cast("binary")

    header_names = [
        "\N{BYTE ORDER MARK}" * byte_order_mark + data_columns[0],
        *data_columns[1:],
    ]
    (header,) = (
        spark.range(1, numPartitions=1)
        .select(to_csv_line(map(lit, header_names)))
        .first()
    )

    def write_part_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        records = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for partition_dir, partition_records in groupby(records, itemgetter(0)):
            filesystem.create_dir(f"{base_path}/{partition_dir}")
            temp_path = f"{base_path}/{partition_dir}/.attempt-{task.taskAttemptId()}"
            with filesystem.open_output_stream(temp_path, buffer_size=2**16) as file:
                file.write(header)
                file.writelines(line for _, line in partition_records)
            filesystem.move(
                temp_path,
                f"{base_path}/{partition_dir}/part-{task.partitionId():05d}.csv",
            )
        yield pa.record_batch({"done": [True]})

    partition_values = {
        key: coalesce(url_encode(col(key).cast("string")), lit(_NULL_PARTITION_NAME))
        for key in partition_by
    }
    partition_path = concat_ws(
        "/", *(concat(lit(f"{key}="), value) for key, value in partition_values.items())
    )
    lines_df = rows.select(
        partition_path.alias("place"),
        to_csv_line(map(quoted, data_columns)).alias("line"),
    ).sortWithinPartitions("place")
    path = write_delimited(
        rows.limit(0), folder, name, partition_by, **_NO_SUCCESS_MARKER_OPTIONS
    )
    lines_df.mapInArrow(write_part_files, "done boolean").write.format("noop").mode(
        "overwrite"
    ).save()
    write_bytes(spark, f"{path}/_SUCCESS", b"")
    return path


def write_dated_export(
    routed_df: DataFrame, folder: str, run_date: date, keep_earlier_runs: bool = False
) -> str:
    """Write gzipped files partitioned by run date and route, and return the export path.

    A rerun overwrites its own date partition. Unless ``keep_earlier_runs`` is set, the whole export is overwritten,
    so a run date older than the existing export raises ``ConfigError``.
    """
    if keep_earlier_runs:
        write_delimited(
            routed_df,
            folder,
            f"export/run_date={run_date}",
            ["route"],
            compression="gzip",
        )
        return f"{folder}/export"
    existing_dates = [
        path.rsplit("=", 1)[1]
        for path in glob(routed_df.sparkSession, f"{folder}/export/run_date=*")
    ]
    if max(existing_dates, default="") > run_date.isoformat():
        raise ConfigError(
            f"the export of {max(existing_dates)} is newer than that of {run_date}"
        )
    dated_df = routed_df.withColumn("run_date", lit(run_date))
    return write_delimited(
        dated_df, folder, "export", ["run_date", "route"], compression="gzip"
    )


def folder_name(value: ColumnOrName) -> Column:
    """Sanitise a value into a short, portable directory name. Altered values get a hash suffix to avoid collisions."""
    sanitised = substring(regexp_replace(value, r"[^\w -]", "_"), 1, 100)
    return when(sanitised == as_column(value), sanitised).otherwise(
        concat_ws("-", sanitised, substring(md5(value), 1, 12))
    )
