"""Read CSV snapshots from emailed ZIP archives.

Spark has no ZIP reader, so the archives are parsed in Python. Each task opens the archives in its
partition and streams their records as Arrow batches, so no member is ever fully decompressed in memory.
"""

import csv
import io
import lzma
import sys
import zipfile
import zlib
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import islice
from typing import IO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    regexp_extract,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.functions import headings
from tieout.functions.text import is_true, quoted
from tieout.storage import list_empty_files

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(headings)

_BATCH_ROWS = 10_000
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

Opener = Callable[[], IO[bytes]]


@dataclass(frozen=True)
class MemberFormat:
    """Read options for CSV members, including the columns to select, required columns and header aliases."""

    columns: tuple[str, ...]
    required: tuple[str, ...] = ()
    synonyms: Mapping[str, str] = field(default_factory=dict)
    separator: str = ";"
    encoding: str = "utf-8-sig"
    password: str | None = field(default=None, repr=False)


# Format of the month-end snapshots from the instalment creditor's branches.
SNAPSHOT_FORMAT = MemberFormat(
    columns=(
        "cpfcnpj_cliente",
        "nome_razao_social",
        "numero_contrato",
        "parcela",
        "vencimento",
        "valor",
        "status_titulo",
        "tipo_parcela",
        "empreendimento",
    ),
    required=(
        "cpfcnpj_cliente",
        "numero_contrato",
        "parcela",
        "vencimento",
        "valor",
        "status_titulo",
    ),
    synonyms={
        "cpf_cnpj": "cpfcnpj_cliente",
        "cpfcnpj": "cpfcnpj_cliente",
        "status": "status_titulo",
        "tipo": "tipo_parcela",
        "coligada": "empreendimento",
    },
)


def read_archive_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively load ZIP and CSV files as a DataFrame of archives. ``feed`` is the name of the parent folder.

    A file resent under the same name with a different modification time or size gets a new ``archive_id``. Empty files
    are added explicitly because Spark's reader skips them.
    """
    files = spark.read.load(
        path,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{[zZ][iI][pP],[cC][sS][vV]}",
    )
    empty_files = [
        file
        for name, file in list_empty_files(spark, path).items()
        if name.lower().endswith((".zip", ".csv"))
    ]
    if empty_files:
        files = files.union(
            spark.createDataFrame(
                [(file.path, file.mtime, 0, b"") for file in empty_files], files.schema
            )
        )
    return files.select(
        xxhash64("path", "modificationTime", "length").alias("archive_id"),
        regexp_extract("path", "([^/]*)/[^/]*$", 1).alias("feed"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("sent_at"),
        "content",
    )


def unpack_archives(
    archives: DataFrame, member_format: MemberFormat = SNAPSHOT_FORMAT
) -> DataFrame:
    """One row per data record of every CSV member, and one with a ``fault`` per unreadable archive or refused member.

    Values stay as they were written; empty and absent ones are null.
    """
    fields = ["member_name string", "fault string", "record_no int"]
    fields += [f"{quoted(name)} string" for name in member_format.columns]
    return _flat_map_archives(
        archives,
        partial(_iter_archive_rows, member_format=member_format),
        ", ".join(fields),
    )


def records(unpacked: DataFrame) -> DataFrame:
    """Return the data records from the output of ``unpack_archives``."""
    return unpacked.where("fault IS NULL").drop("fault", "file_name")


def faults(unpacked: DataFrame) -> DataFrame:
    """The unreadable archives and refused members among unpacked rows, with the reason."""
    return unpacked.where("fault IS NOT NULL").select(
        "fault", "archive_id", "feed", "file_name", "member_name"
    )


def get_latest_deliveries(
    archives: DataFrame, min_bytes: int, member_format: MemberFormat = SNAPSHOT_FORMAT
) -> DataFrame:
    """Return each feed's latest archive, its validity (``sound``), and the latest valid archive's ID as a fallback.

    An archive is valid if it has at least ``min_bytes`` and its first CSV member contains a record. Archives are
    ordered by ``sent_at``, so a late-arriving older file never supersedes a newer one.
    """
    count_records = partial(_first_member_size, member_format=member_format)
    archive_stats = _flat_map_archives(
        archives, count_records, "size_bytes long, records long"
    )
    validated = archive_stats.withColumn(
        "sound", is_true((col("size_bytes") >= min_bytes) & (col("records") > 0))
    )
    delivery = struct("sent_at", "archive_id", "size_bytes", "records", "sound")
    return (
        validated.groupBy("feed")
        .agg(
            F.max(delivery).alias("newest"),
            F.max(when(col("sound"), delivery)).alias("last_sound"),
        )
        .withColumn("last_sound_id", col("last_sound.archive_id"))
        .select("feed", "newest.*", "last_sound_id")
        .drop("sent_at")
    )


def _flat_map_archives(
    archives: DataFrame, func: Callable[[str, bytes], Iterable[tuple]], fields_ddl: str
) -> DataFrame:
    """Apply ``func`` to each archive's file name and content, emitting each result with the archive's metadata."""
    input_df = archives.select("archive_id", "feed", "sent_at", "file_name", "content")
    schema = StructType([*input_df.schema[:-1], *StructType.fromDDL(fields_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        rows = (
            (*metadata, name, *result)
            for *metadata, name, content in inputs
            for result in func(name, content)
        )
        while chunk := list(islice(rows, _BATCH_ROWS)):
            yield pa.record_batch(
                [pa.array(*column) for column in zip(zip(*chunk), arrow_schema.types)],
                arrow_schema,
            )

    return input_df.mapInArrow(map_batches, schema)


def _iter_archive_rows(
    file_name: str, content: bytes, member_format: MemberFormat
) -> Iterator[tuple]:
    null_fields = (None,) * (1 + len(member_format.columns))
    try:
        members = _validate_members(file_name, content, member_format)
    except _CORRUPT_ARCHIVE_ERRORS as exc:
        yield None, f"unreadable archive: {exc}", *null_fields
        return
    if not members:
        yield None, "no CSV member", *null_fields
    record_numbers: Counter[str] = Counter()
    for name, opener, error in members:
        if error:
            yield name, error, *null_fields
            continue
        reader = _csv_records(opener, member_format)
        positions = headings.resolve_column_positions(
            next(reader, ()), member_format.synonyms
        )
        if missing := [
            column for column in member_format.required if column not in positions
        ]:
            yield name, f"missing columns: {', '.join(missing)}", *null_fields
            continue
        indices = [
            positions.get(column, sys.maxsize) for column in member_format.columns
        ]
        for values in reader:
            record_numbers[name] += 1
            yield name, None, record_numbers[name], *(
                values[i] or None if i < len(values) else None for i in indices
            )


def _first_member_size(
    file_name: str, content: bytes, member_format: MemberFormat
) -> Iterator[tuple]:
    try:
        _, opener = _members(file_name, content, member_format)[0]
        record_count = sum(
            1 for _ in islice(_csv_records(opener, member_format), 1, None)
        )
    except (IndexError, *_CORRUPT_ARCHIVE_ERRORS):
        record_count = None
    yield len(content), record_count


def _members(
    file_name: str, content: bytes, member_format: MemberFormat
) -> list[tuple[str, Opener]]:
    """List an archive's CSV members in stored order. A plain CSV file is treated as a single-member archive."""
    if file_name.lower().endswith(".csv") and not zipfile.is_zipfile(
        io.BytesIO(content)
    ):
        return [(file_name, partial(io.BytesIO, content))]
    archive = zipfile.ZipFile(io.BytesIO(content))
    if member_format.password:
        archive.setpassword(member_format.password.encode())
    entries = [
        entry for entry in archive.infolist() if entry.filename.lower().endswith(".csv")
    ]
    return [(entry.filename, partial(archive.open, entry)) for entry in entries]


def _validate_members(
    file_name: str, content: bytes, member_format: MemberFormat
) -> list[tuple[str, Opener, str]]:
    """Read each member in full before any record is emitted, since corruption may only be detected at the end."""
    results = []
    for name, opener in _members(file_name, content, member_format):
        try:
            deque(_csv_records(opener, member_format, strict=True), maxlen=0)
            results.append((name, opener, ""))
        except UnicodeDecodeError:
            results.append((name, opener, f"not {member_format.encoding} text"))
        except csv.Error as exc:
            results.append((name, opener, f"malformed quoting: {exc}"))
    return results


def _csv_records(
    opener: Opener, member_format: MemberFormat, strict: bool = False
) -> Iterator[list[str]]:
    csv.field_size_limit(2**31 - 1)
    with io.TextIOWrapper(opener(), member_format.encoding, newline="") as stream:
        yield from filter(
            None, csv.reader(stream, delimiter=member_format.separator, strict=strict)
        )
