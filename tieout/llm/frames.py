"""DataFrame helpers shared by the operators: adding result columns to any schema, and computing running totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    floor,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tieout.errors import ConfigError
from tieout.operators.joins import lookup_join


def require_range(
    name: str, value: float, min_value: float, max_value: float = float("inf")
) -> None:
    """Raise ``ConfigError`` if a parameter is outside its inclusive bounds."""
    if not min_value <= value <= max_value:
        raise ConfigError(
            f"{name} must lie between {min_value} and {max_value}, not at {value}"
        )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def document_key() -> dict[str, Column]:
    """Return the composite key (id and text hash) that identifies a document even if ids are null or duplicated."""
    return {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}


def hash_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a deterministic pseudorandom value in [0, 1), derived from a hash of the seed and columns."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / 2.0**53


def unused_prefix(df: DataFrame) -> str:
    """Return a prefix for temporary columns that no existing column name starts with."""
    prefix = "_work_"
    while any(name.lower().startswith(prefix) for name in df.columns):
        prefix += "_"
    return prefix


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    temp_col = unused_prefix(df)
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def null_safe_join(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    lookup_df: DataFrame,
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_df`` using null-safe equality between its key columns and the expressions in ``join_keys``.

    Non-key columns of ``lookup_df`` replace existing columns with the same names. Adaptive query execution can split a
    skewed key, as in ``tieout.operators.joins.lookup_join``.
    """
    prefix = unused_prefix(df)
    left_keys = {f"{prefix}own_{name}": expr for name, expr in join_keys.items()}
    right_df = lookup_df.toDF(*(prefix + name for name in lookup_df.columns))
    joined_df = df.withColumns(left_keys).join(
        right_df, [equal_null(a, prefix + b) for a, b in zip(left_keys, join_keys)], how
    )
    value_cols = {
        name: col(prefix + name) for name in lookup_df.columns if name not in join_keys
    }
    return joined_df.withColumns(value_cols).drop(*left_keys, *right_df.columns)


def with_token_offsets(
    df: DataFrame, group_cols: Sequence[str], tiebreakers: Sequence[str]
) -> DataFrame:
    """Add ``before``, the exclusive running total of ``n_tokens`` per group, by ``position`` then ``tiebreakers``.

    Positions are uniformly distributed from 0 to 1. Each group is split into one position range per shuffle partition.
    Ranges are summed independently and only their totals are combined, so a group of any size is spread over all tasks.
    """
    df = df.withColumn(
        "stretch", floor(col("position") * shuffle_partitions(df.sparkSession))
    )
    totals_df = df.groupBy(*group_cols, "stretch").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    totals_df = totals_df.select(
        *group_cols,
        "stretch",
        token_offset_in_group(group_cols, ["stretch"]).alias("before"),
    )
    df = df.withColumn(
        "within",
        token_offset_in_group([*group_cols, "stretch"], ["position", *tiebreakers]),
    )
    df = lookup_join(df, totals_df, [*group_cols, "stretch"])
    return df.withColumn("before", col("before") + col("within")).drop(
        "stretch", "within"
    )


def token_offset_in_group(
    group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Return the exclusive running total of ``n_tokens`` per group. Use only for groups known to be small."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("n_tokens").over(window) - col("n_tokens")
