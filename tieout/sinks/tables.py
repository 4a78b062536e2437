"""Parquet tables with atomic appends and upserts, so readers never see partial writes.

Each write goes to its own numbered directory and becomes visible only once Spark adds the ``_SUCCESS`` marker.
Concurrent writers are not supported.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from tieout.functions.text import quoted
from tieout.operators.dedup import first_per_key
from tieout.storage import glob

_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}


class BatchLog:
    """An append-only table of numbered batches. Rewriting a batch overwrites it, so replays are idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(
        self, rows: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write one batch."""
        writer = rows.selectExpr(*map(quoted, self.schema.names)).write.options(
            **_SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(f"{self.path}/batch={batch_id}", "overwrite", list(partition_by))

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = glob(self.spark, f"{self.path}/batch=*/_SUCCESS")
        return sorted(
            int(re.search(r"batch=(\d+)/_SUCCESS$", marker).group(1))
            for marker in markers
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default, including the ``batch`` column."""
        paths = [
            f"{self.path}/batch={batch_id}"
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        read_schema = StructType(list(self.schema)).add("batch", "long")
        if not paths:
            return self.spark.createDataFrame([], read_schema).limit(0)
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.selectExpr(*map(quoted, read_schema.names))


class CompactingLog:
    """An append-only batch table with tiered compaction. Batch IDs must be consecutive, starting at 0.

    Every ``fan_in`` batches are compacted into one, recursively, so the number of directories read and the write
    amplification both grow logarithmically. Rows are partitioned by ``partition_by`` and sorted by ``sort_by`` to
    enable partition pruning and data skipping. Rewriting a batch is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str],
        sort_by: Sequence[str],
        fan_in: int = 8,
    ):
        self.partition_by = partition_by
        self.fan_in = fan_in
        self._order = [*partition_by, *sort_by]
        self._single = BatchLog(spark, f"{path}/single", schema)
        self._merged = BatchLog(spark, f"{path}/merged", schema)

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch, compact if due, and return the batch as read back from storage."""
        self._single.write(
            rows.sortWithinPartitions(*self._order), batch_id, self.partition_by
        )
        batch_df = self._single.read([batch_id]).drop("batch")
        start = batch_id + 1 - self._span(batch_id + 1)
        if start < batch_id:
            merged_df = (
                self.before(batch_id, start)
                .union(batch_df)
                .repartitionByRange(*self._order)
            )
            self._merged.write(
                merged_df.sortWithinPartitions(*self._order),
                batch_id,
                self.partition_by,
            )
        return batch_df

    def before(self, end: int, start: int = 0) -> DataFrame:
        """Read the batches from ``start`` (inclusive) to ``end`` (exclusive)."""
        single_ids, merged_ids = [], []
        while end > start:
            (merged_ids if self._span(end) > 1 else single_ids).append(end - 1)
            end -= self._span(end)
        return (
            self._single.read(single_ids)
            .union(self._merged.read(merged_ids))
            .drop("batch")
        )

    def _span(self, num_batches: int) -> int:
        """Return how many batches the last directory covers in a log of ``num_batches`` batches."""
        return (
            1
            if num_batches % self.fan_in
            else self.fan_in * self._span(num_batches // self.fan_in)
        )


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Changes are appended to a change log and compacted into a snapshot every ``compact_after`` upserts to keep reads
    cheap. Rows are deduplicated by key, keeping the first by ``precedence`` and breaking ties by latest batch, so
    upserts are idempotent. Superseded directories are retained for active readers; ``expired_folders`` lists those
    that storage cleanup can safely delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        precedence: Sequence[Column] = (),
        compact_after: int = 16,
    ):
        self.keys = keys
        self.precedence = precedence
        self.compact_after = compact_after
        self._changes = BatchLog(spark, f"{path}/changes", schema)
        self._snapshots = BatchLog(spark, f"{path}/snapshots", schema)

    def read(self) -> DataFrame:
        """Read the table as of its last committed write."""
        snapshot_ids, change_ids = self._current()
        if not change_ids:
            return self._snapshots.read(snapshot_ids).drop("batch")
        df = self._changes.read(change_ids)
        if snapshot_ids:
            df = df.union(self._snapshots.read(snapshot_ids))
        if len(snapshot_ids + change_ids) > 1:
            df = first_per_key(df, self.keys, [*self.precedence, desc("batch")])
        return df.drop("batch")

    def upsert(self, rows: DataFrame) -> None:
        """Atomically upsert ``rows``, which must be unique by key."""
        self._changes.write(rows, self.next_version())
        if len(self._current()[1]) >= self.compact_after:
            self.replace(self.read())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must be unique by key."""
        self._snapshots.write(rows, self.next_version())

    def next_version(self) -> int:
        """Return the version number of the next write. It only increases once a write has committed."""
        snapshot_ids, change_ids = self._current()
        return max(snapshot_ids + change_ids, default=-1) + 1

    def expired_folders(self, earlier_snapshots: int = 1) -> list[str]:
        """Return the snapshot and change directories that predate the last ``1 + earlier_snapshots`` snapshots."""
        retained_ids = self._snapshots.batches()[-1 - earlier_snapshots :]
        cutoff_id = retained_ids[0] if len(retained_ids) > earlier_snapshots else 0
        logs = (self._snapshots, self._changes)
        return [
            f"{log.path}/batch={batch_id}"
            for log in logs
            for batch_id in log.batches()
            if batch_id < cutoff_id
        ]

    def _current(self) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot (if any) and of the changes written after it."""
        snapshot_ids = self._snapshots.batches()[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batches()
            if batch_id > max(snapshot_ids, default=-1)
        ]
