"""Access to shared storage: working folders, intermediate tables and small JSON files.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. Unlike cached blocks, they survive
executor loss, and their accurate size statistics let Spark decide safely whether to broadcast them.
"""

import json
import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Any, NamedTuple

from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tieout.errors import ConfigError
from tieout.functions.text import quoted

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WORK_FOLDER_CONF = "spark.tieout.workFolder"


class StoredTable(NamedTuple):
    """A table read back from storage, with the metrics collected while writing it."""

    rows: DataFrame
    counts: dict[str, Any]


class FileStatus(NamedTuple):
    """A file's path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


def get_shared_root(spark: SparkSession) -> str:
    """Return the root folder shared by all executors. Only local mode may fall back to a temporary folder."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ConfigError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tieout-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in shared storage."""
    parent = spark.conf.get(_WORK_FOLDER_CONF, "") or f"{get_shared_root(spark)}/tieout"
    return f"{parent}/{label}-{uuid.uuid4().hex}"


def claim_folder(spark: SparkSession, folder: str) -> str:
    """Mark a folder as job-owned. Reject a non-empty folder with no marker, since reruns overwrite its contents."""
    filesystem, marker = _locate(spark, f"{folder}/_tieout")
    if not filesystem.exists(marker):
        if filesystem.exists(marker.getParent()) and len(
            filesystem.listStatus(marker.getParent())
        ):
            raise ConfigError(
                f"{folder} holds files that no job wrote; choose another output folder"
            )
        filesystem.create(marker).close()
    return folder


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder in shared storage and delete it recursively on exit."""
    folder = new_scratch_path(spark, "scratch")
    try:
        yield folder
    finally:
        filesystem, path = _locate(spark, folder)
        filesystem.delete(path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all intermediate tables and unnamed outputs that the session created within the block.

    DataFrames returned by jobs may depend on these tables, so write them out inside the block.
    """
    with scratch_folder(spark) as folder, _temporary_conf(
        spark, _WORK_FOLDER_CONF, folder
    ):
        yield


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files after each action in the block instead of waiting for garbage collection."""
    return _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def observe_metrics(
    rows: DataFrame, measures: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes the given SQL aggregates during the DataFrame's next action."""
    observation = Observation()
    aggregates = [expr(f"{sql} AS {quoted(name)}") for name, sql in measures.items()]
    return rows.observe(observation, *aggregates), observation


def store(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    measures: Mapping[str, str] | None = None,
    mode: str = "overwrite",
) -> StoredTable:
    """Write a DataFrame as Parquet and read it back. ``counts`` holds ``rows`` and the measures, observed on write."""
    observed_df, observation = observe_metrics(
        rows, {"rows": "count(*)", **(measures or {})}
    )
    observed_df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode, list(partition_by)
    )
    return StoredTable(
        read_stored(rows.sparkSession, path, rows.schema), observation.get
    )


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet folder with the given schema and column order, even if it contains no files."""
    return (
        spark.read.schema(schema).parquet(path).selectExpr(*map(quoted, schema.names))
    )


def materialize(
    rows: DataFrame, folder: str | None = None, **options: Any
) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing a new table to ``folder`` or shared storage."""
    spark = rows.sparkSession
    path = (
        f"{folder}/{uuid.uuid4().hex}" if folder else new_scratch_path(spark, "table")
    )
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern on any file system that Spark can read."""
    filesystem, path = _locate(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or ()]


def list_file_statuses(spark: SparkSession, pattern: str) -> list[FileStatus]:
    """Return the status of each non-hidden file matching a glob pattern."""
    filesystem, path = _locate(spark, pattern)
    statuses = (
        status for status in filesystem.globStatus(path) or () if status.isFile()
    )
    files = (
        FileStatus(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for status in statuses
    )
    return [
        file
        for file in files
        if not posixpath.basename(file.path).startswith(("_", "."))
    ]


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether a path is an existing folder."""
    filesystem, path = _locate(spark, location)
    return filesystem.exists(path) and filesystem.getFileStatus(path).isDirectory()


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a path's fully qualified URI as resolved by Spark, for code that opens files without Spark."""
    filesystem, path = _locate(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def to_absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path, including its file system scheme."""
    filesystem, path = _locate(spark, location)
    return filesystem.makeQualified(path).toString()


def list_files(
    spark: SparkSession, pattern: str
) -> tuple[FileSystem | None, dict[str, FileInfo]]:
    """Return a file system usable by tasks and all files matching a glob pattern, recursing into matching folders.

    Unlike Spark's own listing, this includes empty and hidden files. Names are relative to the common base folder.
    """
    filesystem, folders, files = None, [], []
    for match in glob(spark, pattern):
        filesystem, path = FileSystem.from_uri(
            to_qualified_uri(spark, match).replace("s3a://", "s3://", 1)
        )
        info = filesystem.get_file_info(path)
        folders.append(posixpath.dirname(path) if info.is_file else path)
        files += (
            [info]
            if info.is_file
            else filesystem.get_file_info(FileSelector(path, recursive=True))
        )
    base = posixpath.commonpath(folders or [""])
    return filesystem, dict(
        sorted(
            (posixpath.relpath(file.path, base), file) for file in files if file.is_file
        )
    )


def list_empty_files(spark: SparkSession, pattern: str) -> dict[str, FileInfo]:
    """Return the zero-byte, non-hidden files from ``list_files``."""
    files = list_files(spark, pattern)[1].items()
    return {
        name: file
        for name, file in files
        if not file.size and not re.search(r"(^|/)[_.]", name)
    }


def compute_split_bytes(spark: SparkSession, total_bytes: int) -> int:
    """Compute the split size in bytes per task, using the same settings as Spark's file readers."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    bytes_per_core = -(-total_bytes // spark.sparkContext.defaultParallelism)
    return min(
        sql_conf.filesMaxPartitionBytes(),
        max(sql_conf.filesOpenCostInBytes(), bytes_per_core, 1),
    )


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file."""
    filesystem, path = _locate(spark, location)
    stream = filesystem.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, location: str, value: Any) -> None:
    """Write a small JSON file."""
    write_bytes(spark, location, json.dumps(value, indent=2, default=str).encode())


def publish_json(spark: SparkSession, location: str, value: Any) -> None:
    """Create a JSON file atomically by writing a hidden temporary file and renaming it."""
    temp_path = f"{posixpath.dirname(location)}/_{uuid.uuid4().hex}"
    write_json(spark, temp_path, value)
    filesystem, path = _locate(spark, location)
    if filesystem.exists(path) or not filesystem.rename(
        _locate(spark, temp_path)[1], path
    ):
        raise FileExistsError(f"another run has written {location}")


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a small JSON file. Return None if it is missing or was only partially written."""
    filesystem, path = _locate(spark, location)
    if not filesystem.exists(path):
        return None
    stream = filesystem.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def _locate(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
