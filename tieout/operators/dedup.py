"""Deduplicate, count and number rows by key without shuffling all rows of a key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    monotonically_increasing_id,
    spark_partition_id,
)

from tieout.functions.text import ColumnOrName
from tieout.operators.joins import lookup_join
from tieout.storage import materialize

_BLOCK_ROWS = 128


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1. ``order_by`` must break any ties that matter.

    For limits up to 1,000, Spark plans a window group limit on both sides of the shuffle, so each task emits at
    most ``limit`` rows per key regardless of its input size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key in the given order, such as file order, latest date or priority."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Return the keys that occur more than once, with ``dup_count`` and any additional aggregations."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("dup_count"), *aggregations)
        .filter("dup_count > 1")
    )


def all_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, including the first occurrence, with the group size in ``dup_count``."""
    return lookup_join(df, find_duplicate_keys(df, keys), keys, "inner")


def flag_repeats(
    df: DataFrame, keys: Sequence[str], flag_column: str = "repeated"
) -> DataFrame:
    """Add a boolean column indicating whether another row has the same key."""
    return (
        lookup_join(df, find_duplicate_keys(df, keys), keys)
        .withColumn(flag_column, isnotnull("dup_count"))
        .drop("dup_count")
    )


def number_within(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
    folder: str | None = None,
) -> DataFrame:
    """Number the rows of each key from 1, like ``row_number``, but distribute skewed keys across tasks.

    Rows are range-partitioned and sorted, then offset by the key's row count in earlier partitions. Range boundaries
    are sampled, so the partitions are materialized, in ``folder`` if given, to keep them consistent across reads.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    partitioned_df = materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
        ),
        folder,
    )
    partition_stats_df = partitioned_df.groupBy(*keys, "_slice").agg(
        count("*").alias("_size"), F.max("_position").alias("_last")
    )
    cumulative_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_slice"))
    # Whole partitions could hash to the same task, so join the offsets back on small blocks of positions.
    block_expr = f"explode(sequence((_last - _size + 1) DIV {_BLOCK_ROWS}, _last DIV {_BLOCK_ROWS})) AS _block"
    offsets_df = partition_stats_df.withColumn(
        "_offset", cumulative_count - col("_last")
    ).select(*keys, "_offset", expr(block_expr))
    joined_df = lookup_join(
        partitioned_df.selectExpr("*", f"_position DIV {_BLOCK_ROWS} AS _block"),
        offsets_df,
        [*keys, "_block"],
    )
    return joined_df.withColumn(output_column, expr("_position + _offset")).drop(
        "_slice", "_position", "_block", "_offset"
    )


def with_running_count(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    flag_column: str,
    output_column: str,
    folder: str | None = None,
) -> DataFrame:
    """Add a running count of flagged rows per key, using range partitioning as in ``number_within``."""
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        ),
        folder,
    )
    partition_stats_df = partitioned_df.groupBy(*keys, "_slice").agg(
        count_if(flag_column).alias("_size")
    )
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - col("_size")
    offsets_df = partition_stats_df.select(
        *keys, "_slice", preceding_count.alias("_offset")
    ).filter("_offset > 0")
    local_counts_df = partitioned_df.withColumn(
        output_column,
        count_if(flag_column).over(
            Window.partitionBy(*keys, "_slice").orderBy(*order_by)
        ),
    )
    joined_df = lookup_join(local_counts_df, offsets_df, [*keys, "_slice"]).fillna(
        {"_offset": 0}
    )
    return joined_df.withColumn(
        output_column, col(output_column) + col("_offset")
    ).drop("_slice", "_offset")
