"""Executor-side file scanning: open input files, find record boundaries and parse records strictly.

Files are read by byte range and archive members are streamed, a few megabytes at a time, so neither is fully loaded
into memory. JSON files are the exception, as each is a single value. ``tieout.sources.intake`` distributes this work.
"""

import codecs
import csv
import gzip
import io
import json
import lzma
import re
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from fnmatch import fnmatchcase
from typing import IO, Any

import numpy as np
import pyarrow as pa
import pyarrow.csv
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

from tieout.sources import quoting
from tieout.sources.quoting import Quoting, find_last_record_boundary

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(quoting)

# File error types in priority order. A file is reported with the first one that applies.
ERROR_TYPES = (
    "unknown_kind",
    "unreadable",
    "no_csv_member",
    "empty",
    "bad_encoding",
    "malformed",
    "surplus_fields",
    "no_records",
)

_CHUNK_BYTES = 4 * 2**20
_HEADER_BYTES = 2**18
# Without this limit, an unclosed quote would turn the rest of the file into a single record.
_LONGEST_RECORD_BYTES = 64 * 2**20
_MAX_EXCERPT_CHARS = 200
_MAX_COMPRESSION_RATIO = 1000

_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
_UNDECODED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True, kw_only=True)
class FileFormat:
    """Read options for input files.

    For a ZIP, ``preferred_member`` is read if present, otherwise the first CSV member. If ``member`` is set, it must
    exist; it may be a glob matching several members. A JSON file holds a list of records or an object. For an object,
    ``records_at`` is the case-insensitive dotted path to a list or a single record; if unset, the object is the record.
    """

    member: str | None = None
    preferred_member: str | None = None
    separator: str = ";"
    encoding: str = "UTF-8"
    password: str | None = field(default=None, repr=False)
    records_at: str | None = None


class _FatalScanError(Exception):
    """Raised with an error type and detail when a file or archive member cannot be read any further."""


@dataclass(frozen=True)
class FileScanner:
    """Reads files from one file system. A file is described by its ``path``, ``kind`` and size in ``bytes``."""

    filesystem: FileSystem
    format: FileFormat

    @property
    def is_bytewise(self) -> bool:
        """Whether quotes and line breaks can be found without decoding, which makes the input splittable."""
        encoding = self.format.encoding
        is_single_byte = (
            len(bytes(range(256)).decode(encoding, "replace")) == 256
            and '"\n'.encode(encoding) == b'"\n'
        )
        return is_single_byte or codecs.lookup(encoding).name.startswith("utf-8")

    def texts(self, file: dict) -> list[dict]:
        """Return an entry for the file or each selected archive member, with its CSV ``headings`` or a ``fault``."""
        try:
            if not file["bytes"]:
                raise _FatalScanError("empty", "the file has no byte")
            entries = (
                self._members(file["path"])
                if file["kind"] == "zip"
                else [{"member_no": 0}]
            )
        except (_FatalScanError, *_READ_ERRORS) as error:
            return [{"member_no": 0} | _describe_error(error)]
        return (
            entries
            if file["kind"] == "json"
            else [entry | self._header(file | entry) for entry in entries]
        )

    def trace_quotes(self, block: dict) -> list[dict]:
        """Return the first record offset and final quote state for the lines that begin between ``start`` and ``end``.

        Both are computed for each possible initial state: outside a quoted value and inside one.
        """
        with self._open(block["path"]) as file:
            file.seek(max(block["start"] - 1, 0))
            if block["start"]:
                file.readline(block["end"] - block["start"] + 1)
            elif file.read(3) != codecs.BOM_UTF8:
                file.seek(0)
            starts, states = [
                file.tell() if file.tell() < block["end"] else None,
                None,
            ], [False, True]
            while (pos := file.tell()) < block["end"] and (
                lines := file.read(min(_CHUNK_BYTES, block["end"] - pos))
            ):
                lines += (
                    b""
                    if lines.endswith(b"\n")
                    else file.readline(_LONGEST_RECORD_BYTES)
                )
                if starts[1] is None and len(
                    ends := Quoting(
                        lines, self.format.separator, states[1]
                    ).record_ends()
                ):
                    starts[1] = pos + int(ends[0])
                transitions = {
                    state: find_last_record_boundary(
                        lines, self.format.separator, state
                    )[1]
                    for state in set(states)
                }
                states = [transitions[state] for state in states]
        return [{"record_starts": starts, "ends_inside": states}]

    def unpacked(self, text: dict) -> Iterator[dict]:
        """Decompress a file or member into record-aligned splits, each with its ``content`` and numbered by ``start``.

        A fatal error is yielded as a final split with a ``fault``.
        """
        split_index = 0
        try:
            for content in self._whole_records(text, _CHUNK_BYTES):
                if content.lstrip(b"\r\n"):
                    yield {
                        "start": split_index,
                        "has_header": not split_index,
                        "content": content,
                    }
                    split_index += 1
        except (_FatalScanError, *_READ_ERRORS) as error:
            yield {"start": split_index} | _describe_error(error)

    def records(self, split: dict) -> Iterator[pa.Table]:
        """Yield the records of a file, member, byte range or decompressed split, each with a 1-based ``position``.

        CSV values go in columns ``_0``, ``_1``, etc., and JSON values in the ``fields`` map. A corrupt record has a
        ``fault`` and ``detail`` instead. A fatal error is yielded as a final error row with no position.
        """
        count = 0
        try:
            if split.get("fault"):
                raise _FatalScanError(split["fault"], split["detail"])
            for table in (
                [self._json_records(split)]
                if split["kind"] == "json"
                else self._csv_records(split)
            ):
                yield table.append_column(
                    "position",
                    pa.array(range(count + 1, count + len(table) + 1), pa.int64()),
                )
                count += len(table)
        except (_FatalScanError, *_READ_ERRORS) as error:
            yield pa.Table.from_pylist([_describe_error(error)])

    def _open(self, path: str) -> IO[bytes]:
        return io.BufferedReader(self.filesystem.open_input_file(path), 2**16)

    def _members(self, path: str) -> list[dict]:
        def find_members(pattern: str | None) -> list[dict]:
            csv_entries = (
                entry
                for entry in enumerate(names)
                if pattern and entry[1].lower().endswith(".csv")
            )
            return [
                dict(member_no=i, member=name, size=sizes[i])
                for i, name in csv_entries
                if _matches_pattern(name, pattern)
            ]

        with self._open(path) as file, zipfile.ZipFile(file) as archive:
            names = archive.namelist()
            required = self.format.member
            # Cap member sizes, since a corrupt ZIP directory can report arbitrary values.
            max_size = file.seek(0, io.SEEK_END) * _MAX_COMPRESSION_RATIO
            sizes = [min(entry.file_size, max_size) for entry in archive.infolist()]
        if members := (
            find_members(required)
            if required
            else (find_members(self.format.preferred_member) or find_members("*"))[:1]
        ):
            return members
        raise _FatalScanError(
            "no_csv_member", f"the archive has no CSV member {required or ''}".strip()
        )

    def _header(self, text: dict) -> dict:
        try:
            no_header_error = _FatalScanError("empty", "the text has no byte")
            for records in self._whole_records(text, _HEADER_BYTES):
                no_header_error = _FatalScanError(
                    "no_records", "the text has no header"
                )
                for values, parse_error in self._parse_carefully(records, sys.maxsize):
                    return parse_error or {"headings": _make_unique_headers(values)}
            raise no_header_error
        except (_FatalScanError, *_READ_ERRORS) as error:
            return _describe_error(error)

    def _chunks(self, split: dict, size: int) -> Iterator[bytes]:
        """Yield a split's decompressed bytes in chunks, transcoded to UTF-8 if the encoding is not splittable."""
        with ExitStack() as stack:
            file = stack.enter_context(self._open(split["path"]))
            if split.get("end") is not None:
                file.seek(split["start"])
                yield from iter(
                    lambda: file.read(min(size, split["end"] - file.tell())), b""
                )
                if file.tell() < split["end"]:
                    raise _FatalScanError(
                        "unreadable", "the file has shrunk since it was listed"
                    )
                return
            if split["kind"] == "zip":
                archive = stack.enter_context(zipfile.ZipFile(file))
                password = (self.format.password or "").encode()
                file = stack.enter_context(
                    archive.open(archive.infolist()[split["member_no"]], pwd=password)
                )
            elif split["path"].lower().endswith(".gz"):
                file = stack.enter_context(gzip.open(file))
            if self.is_bytewise:
                yield from iter(lambda: file.read(size), b"")
            else:
                text = stack.enter_context(
                    io.TextIOWrapper(file, self.format.encoding, newline="")
                )
                yield from iter(lambda: text.read(size).encode(), b"")

    def _decoded(self, content: bytes, errors: str = "strict") -> str:
        return content.decode(
            self.format.encoding if self.is_bytewise else "utf-8", errors
        )

    def _whole_records(self, split: dict, size: int) -> Iterator[bytes]:
        """Yield a split's bytes in record-aligned chunks, with any byte-order mark removed."""
        buffer, scanned_bytes = b"", 0
        for index, chunk in enumerate(self._chunks(split, size)):
            buffer += (
                chunk
                if index or split.get("start")
                else chunk.removeprefix(codecs.BOM_UTF8)
            )
            if len(buffer) >= 2 * scanned_bytes:
                end, _ = find_last_record_boundary(buffer, self.format.separator)
                yield buffer[:end]
                buffer, scanned_bytes = buffer[end:], len(buffer) - end
            if len(buffer) > _LONGEST_RECORD_BYTES:
                raise _FatalScanError(
                    "malformed",
                    f"a record does not end: {self._decoded(buffer[:_MAX_EXCERPT_CHARS], 'replace')}",
                )
        if buffer:
            yield buffer

    def _csv_records(self, split: dict) -> Iterator[pa.Table]:
        schema = value_schema(len(split["headings"]))
        has_header = split["has_header"]
        chunks = (
            [split["content"]]
            if "content" in split
            else self._whole_records(split, _CHUNK_BYTES)
        )
        for records in filter(None, chunks):
            table = self._parse_quickly(records, schema)
            if table is None:
                parsed = self._parse_carefully(records, len(schema))
                rows = [
                    error
                    or dict(zip(schema.names, (value or None for value in values)))
                    for values, error in parsed
                ]
                if (
                    rows
                    and records[-1] not in b"\r\n"
                    and "fault" not in rows[-1]
                    and len(rows[-1]) < len(schema)
                ):
                    rows[-1] = {
                        "fault": "malformed",
                        "detail": "the text is cut off in its last record",
                    }
                table = pa.Table.from_pylist(
                    rows,
                    pa.schema([*schema, ("fault", pa.utf8()), ("detail", pa.utf8())]),
                )
            yield table.slice(has_header)
            has_header = has_header and not len(table)

    def _parse_quickly(self, records: bytes, schema: pa.Schema) -> pa.Table | None:
        """Parse records with PyArrow (fast path). Return None if any is malformed or has the wrong field count."""
        if not Quoting(records, self.format.separator).is_sound:
            return None
        try:
            # Prepend a line feed so the parser does not treat a leading U+FEFF in the first value as a byte-order mark.
            text = b"\n" + self._decoded(records).encode()
            return pyarrow.csv.read_csv(
                pa.py_buffer(text),
                pyarrow.csv.ReadOptions(
                    use_threads=False,
                    block_size=len(text) + 1,
                    column_names=schema.names,
                ),
                pyarrow.csv.ParseOptions(
                    delimiter=self.format.separator, newlines_in_values=True
                ),
                pyarrow.csv.ConvertOptions(
                    column_types=schema, null_values=[""], strings_can_be_null=True
                ),
            )
        except (pa.ArrowInvalid, UnicodeError):
            return None

    def _parse_carefully(
        self, records: bytes, width: int
    ) -> Iterator[tuple[list[str], dict | None]]:
        """Parse records one at a time (slow path), yielding each record's values and its error, if any."""
        csv.field_size_limit(2**31 - 1)
        lines = io.StringIO(self._decoded(records, "surrogateescape"), newline="")
        reader = csv.reader(lines, delimiter=self.format.separator, strict=True)
        start = 0
        while True:
            try:
                values, error_type = next(reader), None
            except StopIteration:
                return
            except csv.Error:
                values, error_type = [], "malformed"
            length = lines.tell() - lines.seek(start)
            raw_record = lines.read(length)
            start = start + length
            error_type = (
                "bad_encoding"
                if _UNDECODED_BYTE_PATTERN.search(raw_record)
                else error_type
            )
            if error_type or len(values) > width:
                detail = _UNDECODED_BYTE_PATTERN.sub(
                    "\N{REPLACEMENT CHARACTER}",
                    raw_record[:_MAX_EXCERPT_CHARS].rstrip("\r\n"),
                )
                yield values, {
                    "fault": error_type or "surplus_fields",
                    "detail": detail,
                }
            elif values:
                yield values, None

    def _json_records(self, split: dict) -> pa.Table:
        """Parse JSON records, keeping numbers as their original text and serialising nested values as JSON strings."""
        text = self._decoded(
            b"".join(self._chunks(split, _CHUNK_BYTES)).removeprefix(codecs.BOM_UTF8)
        )
        try:
            node = json.loads(text, parse_float=str, parse_int=str, parse_constant=int)
        except (ValueError, RecursionError) as error:
            raise _FatalScanError("malformed", f"not JSON: {error}") from None
        for name in (
            self.format.records_at.split(".")
            if self.format.records_at and isinstance(node, dict)
            else ()
        ):
            members = node.items() if isinstance(node, dict) else ()
            node = next(
                (value for key, value in members if key.lower() == name.lower()), None
            )
        records = node if isinstance(node, list) else [node] * isinstance(node, dict)
        fields = [
            (
                {name: _to_string(row[name]) for name in row}
                if isinstance(row, dict)
                else {}
            )
            for row in records
        ]
        return pa.table({"fields": pa.array(fields, pa.map_(pa.string(), pa.string()))})


def coalesce_tables(
    found: Iterable[tuple[dict, pa.Table]], metadata_keys: Sequence[str], rows: int
) -> Iterator[pa.Table]:
    """Merge small tables until they reach ``rows`` rows or the chunk size, and append split metadata as columns."""

    def merge_pending() -> pa.Table:
        splits, tables = zip(*pending)
        table = pa.concat_tables(tables, promote_options="default").combine_chunks()
        lengths = list(map(len, tables))
        for name in metadata_keys:
            table = table.append_column(
                name, pa.array(np.repeat([split[name] for split in splits], lengths))
            )
        return table

    pending, row_count, byte_count = [], 0, 0
    for split, table in found:
        pending.append((split, table))
        row_count = row_count + max(len(table), 1)
        byte_count = byte_count + table.get_total_buffer_size()
        if row_count >= rows or byte_count >= _CHUNK_BYTES:
            yield merge_pending()
            pending, row_count, byte_count = [], 0, 0
    if pending:
        yield merge_pending()


def value_schema(width: int) -> pa.Schema:
    """Return a schema of positional string columns for CSV records with ``width`` fields."""
    return pa.schema((f"_{i}", pa.string()) for i in range(width))


def _describe_error(error: Exception) -> dict:
    if isinstance(error, _FatalScanError):
        return dict(zip(("fault", "detail"), error.args))
    return {
        "fault": "bad_encoding" if isinstance(error, UnicodeError) else "unreadable",
        "detail": str(error),
    }


def _matches_pattern(name: str, pattern: str) -> bool:
    return name == pattern or fnmatchcase(name, pattern)


def _to_string(value: Any) -> str | None:
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, ensure_ascii=False)
    )


def _make_unique_headers(headings: list[str]) -> list[str]:
    """Trim header names and suffix blank or duplicate ones with their column index."""
    trimmed = [heading.strip() for heading in headings]
    lowercased = [name.lower() for name in trimmed]
    return [
        name if name and lowercased.index(name.lower()) == i else f"{name}_{i}"
        for i, name in enumerate(trimmed)
    ]
