"""Ingest delivered CSV, ZIP and JSON files, tracking every file and validating every record.

A title missing from a ledger is returned to the creditor or settled. Silently skipping a part file is therefore worse
than failing the run, so a delivery is accepted or rejected as a whole. Spark's built-in readers skip empty files and
repair malformed records, so ingestion starts from a file listing instead:

1. Open each file to discover its text streams (the file itself or its archive members) and their headers.
2. Split large CSV files into blocks. Track the quote state of each block and use a running parity across the file
   to find each block's first record, even if quoted values contain line breaks. Compressed streams are not
   splittable, so one task decompresses each large stream and distributes its records to other tasks as splits.
3. Scan every split (a block, a member or a small file) into a single DataFrame of records and errors.
4. Use the per-split counts to number the records, assign each file a status and accept or reject each delivery. If
   the sender provides a control file, reconcile the counts against it (``tieout.sources.control``).
"""

import re
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase
from itertools import accumulate, batched
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.errors import ConfigError
from tieout.operators.joins import lookup_join
from tieout.sources.control import (
    CONTROL_KIND,
    DISCREPANCIES,
    parse_control_totals,
    with_discrepancies,
)
from tieout.sources.scanning import (
    ERROR_TYPES,
    FileFormat,
    FileScanner,
    coalesce_tables,
    value_schema,
)
from tieout.storage import (
    list_files,
    materialize,
    new_scratch_path,
    compute_split_bytes,
    store,
)

SOUND, IGNORED = "sound", "ignored"

_FILE_TYPE_PATTERNS = {
    "csv": r"\.(csv|txt)(\.gz)?",
    "json": r"\.json(\.gz)?",
    "zip": r"\.zip",
}
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 2**14
# Estimated ratio of uncompressed to compressed size.
_COMPRESSION_RATIO = 5
_BATCH_ROWS = 10_000
_MANY_TEXTS, _LARGE_PIECE_RECORDS = 5000, 1000

_IS_VALID_DATA_FILE = f"verdict = '{SOUND}' AND kind != '{CONTROL_KIND}'"
_TEXT_KEYS = ["file_no", "member_no"]
_SPLIT_KEYS = [*_TEXT_KEYS, "start"]


@dataclass(frozen=True)
class Delivery(FileFormat):
    """Location, read options and minimum size thresholds for a delivery.

    ``path`` is a file, folder or glob pattern. If ``min_records`` is 0, header-only files are valid. Files and
    folders whose names match a pattern in ``ignored`` are listed, but are not read and never cause a rejection.
    If ``control_file`` is set, each delivery must contain a file with that name and match its entries exactly.
    """

    path: str | None = None
    min_bytes: int = 0
    min_records: int = 1
    control_file: str | None = None
    ignored: tuple[str, ...] = ("_*", ".*")

    def __post_init__(self):
        if len(self.separator.encode()) != 1 or self.separator in '"\r\n':
            raise ConfigError(
                f"the separator must be one ASCII character, not {self.separator!r}"
            )


class IngestionResult(NamedTuple):
    """The manifest, errors and records produced by ``ingest_files``.

    * ``manifest``: one row per file, with ``delivery``, name (``file``), ``kind``, ``bytes``, status (``verdict``),
      ``records`` (0 unless valid), ``headings``, whether its delivery was accepted (``admitted``) and any rejection
      reason (``refusal``). A file listed in the control file but not received also has a row, with a null ``kind``.
    * ``faults``: one row per error (``fault``), with ``file``, ``member``, ``detail`` and, if known, ``record_no``.
    * ``records``: records from accepted deliveries, with ``file``, ``member``, ``record_no`` in the file, ``number`` in
      the delivery, and either ``headings`` and the value columns ``_0``, ``_1``, etc., or the JSON ``fields``.
    """

    manifest: DataFrame
    faults: DataFrame
    records: DataFrame


def ingest_files(
    spark: SparkSession, config: Delivery, delivery_key: Column | None = None
) -> IngestionResult:
    """Read and validate all files at a path, as one delivery or grouped by a ``delivery_key`` derived from ``file``.

    Records are numbered by file name, then position. Blank lines are skipped. A CSV record with too few fields is
    padded with nulls, unless the file is truncated within that record.
    """
    filesystem, files, total_bytes = _list_input_files(spark, config)
    files = files.withColumn(
        "delivery", lit("") if delivery_key is None else delivery_key
    )
    scanner = FileScanner(
        filesystem,
        FileFormat(**{name: getattr(config, name) for name in vars(FileFormat())}),
    )

    block_bytes = compute_split_bytes(spark, total_bytes)
    metric_exprs = {
        "width": "coalesce(max(size(headings)), 0)",
        "spread_bytes": "sum(spread_bytes)",
    }
    streams, metrics = store(
        _discover_texts(files, scanner, block_bytes),
        new_scratch_path(spark, "table"),
        measures=metric_exprs,
    )
    num_partitions = max(
        -(-total_bytes // block_bytes),
        min(metrics["rows"], spark.sparkContext.defaultParallelism),
        1,
    )
    splits = _pieces(
        streams.where("fault IS NULL AND spread_bytes IS NULL"),
        scanner,
        block_bytes,
        num_partitions,
    )
    scanned = _scan_splits(
        _repartition_splits(splits, block_bytes, num_partitions),
        scanner,
        metrics["width"],
    )
    if metrics["spread_bytes"]:
        decompressed = _decompress_into_splits(
            streams.where("spread_bytes IS NOT NULL"), scanner, metrics["spread_bytes"]
        )
        scanned = scanned.union(_scan_splits(decompressed, scanner, metrics["width"]))
    # Small row groups let downstream tasks read one task's decompressed output in parallel.
    write_options = {"parquet.block.size": max(block_bytes // 2, 2**18)}
    scanned = materialize(scanned, **write_options)

    split_stats = materialize(_summarise_splits(streams, scanned, config))
    value_cols = value_schema(metrics["width"]).names
    file_statuses = _compute_file_statuses(files, split_stats)
    if config.control_file:
        file_statuses = _check_control_totals(
            file_statuses, streams, scanned, value_cols
        )
    manifest = materialize(_build_manifest(file_statuses, config))
    accepted_files = manifest.where(f"admitted AND kind != '{CONTROL_KIND}'").select(
        "file_no"
    )
    accepted_splits = lookup_join(split_stats, accepted_files, ["file_no"], "left_semi")
    metadata_cols = [
        "delivery",
        "file",
        "member",
        expr("position + before_in_file AS record_no"),
    ]
    records = _join_split_metadata(
        scanned.drop("fault", "detail"), accepted_splits, split_stats, metrics["rows"]
    ).select(
        *metadata_cols,
        expr("position + before AS number"),
        "headings",
        "fields",
        *value_cols,
    )

    record_errors = lookup_join(
        scanned.where("fault IS NOT NULL"),
        split_stats.drop("fault", "detail"),
        _SPLIT_KEYS,
    )
    stream_errors = split_stats.where("fault IS NOT NULL").withColumn(
        "position", lit(None)
    )
    errors = record_errors.select(*metadata_cols, "fault", "detail").union(
        stream_errors.select(*metadata_cols, "fault", "detail")
    )
    file_errors = manifest.where(col("verdict").isin("unknown_kind", *DISCREPANCIES))
    file_errors = file_errors.selectExpr(
        "delivery", "file", "verdict AS fault", "detail"
    )
    return IngestionResult(
        manifest.drop("file_no", "detail"),
        errors.unionByName(file_errors, allowMissingColumns=True),
        records,
    )


def _list_input_files(
    spark: SparkSession, config: Delivery
) -> tuple[FileSystem, DataFrame, int]:
    """Return the filesystem, the files in name order with cumulative read cost (``offset``), and the total cost."""

    def is_ignored(parts: list[str]) -> bool:
        return any(
            fnmatchcase(part, pattern) for part in parts for pattern in config.ignored
        )

    def classify_file(name: str) -> str:
        *folders, basename = name.split("/")
        if basename == config.control_file and not is_ignored(folders):
            return CONTROL_KIND
        if is_ignored([*folders, basename]):
            return IGNORED
        return next(
            (
                kind
                for kind, suffix in _FILE_TYPE_PATTERNS.items()
                if re.search(f"(?i){suffix}$", name)
            ),
            "other",
        )

    def estimate_read_cost(name: str, size: int) -> int:
        is_compressed = name.lower().endswith((".zip", ".gz"))
        # Cap the decompressed estimate at one block, since anything larger is redistributed after decompression.
        return _OPEN_COST_BYTES + max(
            size,
            min(size * _COMPRESSION_RATIO, max_block_bytes) if is_compressed else 0,
        )

    (filesystem, files), max_block_bytes = list_files(
        spark, config.path
    ), compute_split_bytes(spark, sys.maxsize)
    offsets = [
        0,
        *accumulate(
            estimate_read_cost(name, file.size) for name, file in files.items()
        ),
    ]
    schema = StructType.fromDDL(
        "file_no long, file string, kind string, path string, bytes long, offset long"
    )
    rows = (
        (i, name, classify_file(name), file.path, file.size, offsets[i])
        for i, (name, file) in enumerate(files.items())
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return filesystem, spark.createDataFrame(table, schema), offsets[-1]


def _discover_texts(
    files: DataFrame, scanner: FileScanner, block_bytes: int
) -> DataFrame:
    """List each file's text streams. ``spread_bytes`` holds the size of a compressed CSV too large for one task."""
    fields_ddl = "member_no int, member string, size long, headings array<string>, fault string, detail string"
    streams = _flat_map_rows(
        files.where(col("kind").isin(*_FILE_TYPE_PATTERNS, CONTROL_KIND)),
        scanner.texts,
        fields_ddl,
    )
    size = expr(
        f"if(kind = 'csv' AND path ILIKE '%.gz', bytes * {_COMPRESSION_RATIO}, size)"
    )
    return streams.withColumn(
        "spread_bytes", when(isnull("fault") & (size > block_bytes), size)
    ).drop("size")


def _decompress_into_splits(
    streams: DataFrame, scanner: FileScanner, total_bytes: int
) -> DataFrame:
    """Decompress each stream in a single task and distribute its splits round-robin across partitions."""
    num_partitions = -(
        -total_bytes // compute_split_bytes(streams.sparkSession, total_bytes)
    )
    repartitioned = streams.repartitionById(
        num_partitions, expr(f"int((file_no + member_no) % {num_partitions})")
    )
    splits = _flat_map_rows(
        repartitioned,
        scanner.unpacked,
        "start long, has_header boolean, content binary",
        batch_rows=1,
    )
    return splits.repartitionById(
        num_partitions,
        expr(f"int(pmod(hash(file_no, member_no) + start, {num_partitions}))"),
    )


def _pieces(
    streams: DataFrame, scanner: FileScanner, block_bytes: int, num_partitions: int
) -> DataFrame:
    """Split large uncompressed CSVs into record-aligned ``start``/``end`` byte ranges. Other streams stay unsplit."""
    is_splittable = expr(
        f"kind = 'csv' AND path NOT ILIKE '%.gz' AND bytes > {block_bytes} AND {scanner.is_bytewise}"
    )
    unsplit = streams.where(~is_splittable).withColumns(
        {"start": lit(0), "end": lit(None), "has_header": lit(True)}
    )

    blocks = streams.where(is_splittable).withColumn(
        "start", explode(expr(f"sequence(0, bytes - 1, {block_bytes})"))
    )
    blocks = _repartition_splits(
        blocks.withColumn("end", least(col("start") + block_bytes, "bytes")),
        block_bytes,
        num_partitions,
    )
    quote_states = _flat_map_rows(
        blocks,
        scanner.trace_quotes,
        "record_starts array<long>, ends_inside array<boolean>",
    )
    # A block whose final quote state is independent of its initial one resets the state. Later blocks flip or keep it.
    file_window = Window.partitionBy("file_no").orderBy("start")
    quote_states = quote_states.withColumn(
        "era", count_if(expr("ends_inside[0] = ends_inside[1]")).over(file_window)
    )
    parity = (
        count_if(col("ends_inside")[0]).over(
            Window.partitionBy("file_no", "era").orderBy("start")
        )
        % 2
    )
    initial_states = quote_states.withColumn("parity", parity).withColumn(
        "inside", lag("parity", 1, 0).over(file_window)
    )
    aligned = initial_states.withColumn(
        "start", expr("record_starts[int(inside)]")
    ).where("start < bytes")
    split_cols = {
        "end": coalesce(lead("start").over(file_window), "bytes"),
        "has_header": row_number().over(file_window) == 1,
    }
    return aligned.withColumns(split_cols).select(unsplit.columns).union(unsplit)


def _repartition_splits(
    splits: DataFrame, block_bytes: int, num_partitions: int
) -> DataFrame:
    """Repartition splits to roughly ``block_bytes`` per partition, spreading archive members across partitions."""
    return splits.repartitionById(
        num_partitions,
        expr(
            f"int(((offset + start) div {block_bytes} + member_no) % {num_partitions})"
        ),
    )


def _flat_map_rows(
    df: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    fields_ddl: str,
    batch_rows: int = _BATCH_ROWS,
) -> DataFrame:
    """Apply ``func`` to each row, emitting each result merged with its input row."""
    schema = StructType([*df.schema, *StructType.fromDDL(fields_ddl)]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = (
            row | result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(row)
        )
        for chunk in batched(output_rows, batch_rows):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _scan_splits(splits: DataFrame, scanner: FileScanner, width: int) -> DataFrame:
    """Parse each split into one row per record or error."""
    field_ddls = [
        "position long",
        "fault string",
        "detail string",
        "fields map<string, string>",
    ]
    field_ddls += [f"{name} string" for name in value_schema(width).names]
    schema = StructType(
        [*splits.select(_SPLIT_KEYS).schema, *StructType.fromDDL(", ".join(field_ddls))]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_rows = (split for batch in batches for split in batch.to_pylist())
        tables = (
            (split, table) for split in split_rows for table in scanner.records(split)
        )
        for table in coalesce_tables(tables, _SPLIT_KEYS, _BATCH_ROWS):
            for chunk in table.to_batches(_BATCH_ROWS):
                arrays_by_name = dict(zip(chunk.schema.names, chunk.columns))
                columns = [
                    arrays_by_name.get(field.name, pa.nulls(len(chunk))).cast(
                        field.type
                    )
                    for field in arrow_schema
                ]
                yield pa.record_batch(columns, arrow_schema)

    return splits.mapInArrow(scan_batches, schema)


def _summarise_splits(
    streams: DataFrame, scanned: DataFrame, config: Delivery
) -> DataFrame:
    """Compute each split's record count, most severe error and record offsets, with at least one row per stream."""
    counts = scanned.groupBy(*_SPLIT_KEYS).agg(
        count("position").alias("records"), F.min(_error_rank("fault")).alias("worst")
    )
    splits = streams.join(counts, _TEXT_KEYS, "left").fillna({"records": 0})

    def count_preceding(partition_col: str) -> Column:
        window = Window.partitionBy(partition_col, col("kind") == CONTROL_KIND).orderBy(
            *_SPLIT_KEYS
        )
        return F.sum("records").over(window) - col("records")

    error = coalesce(
        "fault", when(isnull("start") & lit(config.min_records > 0), "no_records")
    )
    with_offsets = splits.withColumns(
        {
            "fault": error,
            "before_in_file": count_preceding("file_no"),
            "before": count_preceding("delivery"),
        }
    )
    return with_offsets.withColumn("worst", least("worst", _error_rank("fault"))).drop(
        "kind", "path", "bytes", "offset"
    )


def _join_split_metadata(
    records: DataFrame,
    accepted_splits: DataFrame,
    all_splits: DataFrame,
    num_streams: int,
) -> DataFrame:
    """Join records to their split metadata, keeping only the records in ``accepted_splits``.

    With many small streams, the metadata is too large to broadcast. Large splits are then joined separately, so that
    only records from small splits are shuffled.
    """
    if num_streams < _MANY_TEXTS:
        return lookup_join(records, materialize(accepted_splits), _SPLIT_KEYS, "inner")
    is_large = col("records") >= _LARGE_PIECE_RECORDS
    large_split_records = lookup_join(
        records, materialize(accepted_splits.where(is_large)), _SPLIT_KEYS, "inner"
    )
    small_split_records = lookup_join(
        records,
        materialize(all_splits.where(is_large).select(_SPLIT_KEYS)),
        _SPLIT_KEYS,
        "left_anti",
    )
    return large_split_records.union(
        lookup_join(
            small_split_records, accepted_splits.where(~is_large), _SPLIT_KEYS, "inner"
        )
    )


def _error_rank(error_col: str) -> Column:
    return array_position(lit(list(ERROR_TYPES)), col(error_col)).cast("int")


def _compute_file_statuses(files: DataFrame, split_stats: DataFrame) -> DataFrame:
    """Add each file's status (``verdict``), record count and headers, based only on the scan results."""
    file_stats = split_stats.groupBy("file_no").agg(
        try_element_at(lit(list(ERROR_TYPES)), F.min("worst")).alias("fault"),
        F.sum("records").alias("records"),
        F.min("headings").alias("headings"),
        F.max("headings").alias("other_headings"),
    )
    status_sql = f"CASE kind WHEN 'other' THEN 'unknown_kind' WHEN '{IGNORED}' THEN kind ELSE nvl(fault, '{SOUND}') END"
    file_statuses = files.join(file_stats, "file_no", "left").withColumn(
        "verdict", expr(status_sql)
    )
    record_count = expr(f"if(verdict = '{SOUND}', records, 0)")
    return file_statuses.withColumns(
        {"records": record_count, "detail": lit(None).cast("string")}
    )


def _check_control_totals(
    file_statuses: DataFrame,
    streams: DataFrame,
    scanned: DataFrame,
    value_cols: list[str],
) -> DataFrame:
    """Set ``verdict`` to the discrepancy for files that do not match the control file. Scan errors take precedence."""
    entries = lookup_join(
        scanned.where("fault IS NULL"),
        streams.where(col("kind") == CONTROL_KIND),
        _TEXT_KEYS,
        "inner",
    )
    entries = entries.select(
        "delivery",
        "file",
        "headings",
        array(*value_cols).cast("array<string>").alias("values"),
    )
    reconciled = with_discrepancies(
        file_statuses,
        materialize(parse_control_totals(entries)),
        expr(_IS_VALID_DATA_FILE),
    )
    return reconciled.withColumn(
        "verdict",
        expr(f"if(verdict IN {ERROR_TYPES}, verdict, nvl(discrepancy, verdict))"),
    )


def _build_manifest(file_statuses: DataFrame, config: Delivery) -> DataFrame:
    data_file_filter = f"FILTER (WHERE {_IS_VALID_DATA_FILE})"
    rejection_sql = f"""CASE WHEN bool_or(verdict IN {ERROR_TYPES}) THEN 'damaged_file'
        WHEN bool_or(verdict IN {DISCREPANCIES}) THEN 'not_as_stated'
        WHEN count(*) {data_file_filter} = 0 THEN 'no_file'
        WHEN {bool(config.control_file)} AND NOT bool_or(kind = '{CONTROL_KIND}' AND records > 0) THEN 'no_control_file'
        WHEN min(headings) {data_file_filter} != max(other_headings) {data_file_filter}
            OR count(headings) {data_file_filter} > 0 AND bool_or(kind = 'json') THEN 'mixed_headings'
        WHEN sum(bytes) {data_file_filter} < {config.min_bytes} THEN 'too_few_bytes'
        WHEN sum(records) {data_file_filter} < {config.min_records} THEN 'too_few_records' END AS refusal"""
    manifest = lookup_join(
        file_statuses,
        file_statuses.groupBy("delivery").agg(expr(rejection_sql)),
        ["delivery"],
    )
    file_cols = (
        "file_no",
        "delivery",
        "file",
        "kind",
        "bytes",
        "verdict",
        "detail",
        "records",
        "headings",
    )
    return manifest.selectExpr(*file_cols, "refusal IS NULL AS admitted", "refusal")
