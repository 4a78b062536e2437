"""Bucketed tables that can be joined on their bucket key without a shuffle.

Spark only reads bucketing metadata from the catalog, so each read and write registers the directory as a uniquely
named external table and drops it immediately afterwards. Only the data files persist.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tieout.functions.text import quoted
from tieout.storage import to_absolute_path, observe_metrics

_ROWS_PER_BUCKET = 4_000_000
_MAX_BUCKETS = 100_000


class Buckets(NamedTuple):
    """Bucketing spec with ``count`` buckets. Each bucket is read by one task, so ``key`` must not be heavily skewed."""

    key: str
    count: int

    @classmethod
    def for_rows(cls, spark: SparkSession, key: str, rows: int) -> "Buckets":
        """Use one bucket per shuffle partition, doubling until buckets are small. With fewer, Spark may still shuffle."""
        min_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(
            key,
            min(
                min_buckets << (rows // (min_buckets * _ROWS_PER_BUCKET)).bit_length(),
                _MAX_BUCKETS,
            ),
        )

    def write(self, rows: DataFrame, path: str, in_place: bool = False) -> int:
        """Write one file per bucket and return the row count. Set ``in_place`` if already partitioned by bucket."""
        partitioned_df = (
            rows if in_place else rows.repartition(self.count, quoted(self.key))
        )
        observed_df, observation = observe_metrics(partitioned_df, {"rows": "count(*)"})
        with _temp_table_name(rows.sparkSession) as table_name:
            writer = observed_df.write.bucketBy(self.count, self.key).sortBy(self.key)
            writer.saveAsTable(
                table_name,
                "parquet",
                "overwrite",
                path=to_absolute_path(rows.sparkSession, path),
            )
        return observation.get["rows"]

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a directory that was written with this bucketing spec."""
        bucket_clause = f"CLUSTERED BY ({quoted(self.key)}) SORTED BY ({quoted(self.key)}) INTO {self.count} BUCKETS"
        location = (
            to_absolute_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        schema_ddl = schema.toNullable().toDDL()
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            return spark.table(table_name).selectExpr(*map(quoted, schema.names))


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tieout_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
