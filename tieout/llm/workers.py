"""Helpers for running Python on executors over Arrow batches of bounded byte size."""

import ctypes
import io
import re
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

import tieout
from tieout.storage import to_qualified_uri, get_shared_root, write_bytes

BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_WHITESPACE_PATTERN = re.compile(rb"\s")

Batches = Iterator[pa.RecordBatch]


def configure_workers(spark: SparkSession) -> None:
    """Distribute the package to executors and cap the Arrow batch size, unless the session already sets it."""
    if _BATCH_BYTES_CONF not in spark.conf.getAll:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))
    _distribute_package(spark.sparkContext)


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""

    def compute(batches: Batches) -> Batches:
        with _release_memory_on_exit():
            yield from func(batches)

    configure_workers(df.sparkSession)
    return df.mapInArrow(compute, schema)


def map_column_batches(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
) -> Column:
    """Apply ``func`` to batches of ``column`` as an Arrow UDF of ``return_type``. No other column leaves the JVM."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _release_memory_on_exit():
            for batch in batches:
                yield func(
                    batch.cast(pa.binary())
                    if pa.types.is_large_binary(batch.type)
                    else batch
                )

    configure_workers(spark)
    # Mark the UDF nondeterministic so the optimizer does not evaluate it for a filter and again for the projection.
    return arrow_udf(compute, return_type).asNondeterministic()(column)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def split_on_whitespace(text: bytes, chunk_size: int) -> Iterator[bytes]:
    """Split text at the first ASCII whitespace after every ``chunk_size`` bytes, keeping words intact."""
    start = 0
    while space_match := _WHITESPACE_PATTERN.search(text, start + chunk_size):
        yield text[start : space_match.start()]
        start = space_match.start()
    yield text[start:]


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Release memory to the OS when a task ends, since the Python worker is reused and the JVM heap may still grow."""
    original_pool = pa.default_memory_pool()
    # Share one allocator between Arrow and NumPy so that each can reuse memory freed by the other.
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        # malloc_trim is only available in glibc.
        with suppress(AttributeError, OSError):
            ctypes.CDLL("libc.so.6").malloc_trim(0)


@lru_cache(maxsize=1)
def _distribute_package(context: SparkContext) -> None:
    """Ship the package to executors once. Skip it if imported from an archive, which Spark has already shipped."""
    package_dir = Path(tieout.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    spark = SparkSession.active()
    archive_uri = to_qualified_uri(
        spark, f"{get_shared_root(spark)}/tieout/library-{uuid.uuid4().hex}.zip"
    )
    write_bytes(spark, archive_uri, buffer.getvalue())
    context.addPyFile(archive_uri)
