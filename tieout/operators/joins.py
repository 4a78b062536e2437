"""Skew-tolerant lookup joins, anti joins and semi joins.

Adaptive query execution splits a skewed key across tasks, but only when the join has its own stage with a plain
shuffle on both sides. A join that inherits its partitioning, from an aggregation on its right side or from an
earlier join on the same key, is not split. These joins therefore compare a copy of the join key with null-safe
equality, which always makes Spark repartition.

No broadcast hints are used. Spark broadcasts the right side only when it is below the broadcast threshold.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, equal_null, isnotnull

from tieout.functions.text import ColumnOrName, as_column, is_true, quoted
from tieout.operators.schema import require_columns, union_with_source_tag

_JOIN_KEY = "_key"


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` on the ``on`` columns with null-safe equality, adding its non-key columns."""
    left_keys, right_keys = (
        [f"_{side}_{i}" for i in range(len(on))] for side in ("left", "right")
    )
    left_df = rows.selectExpr(
        "*", *(f"{quoted(name)} AS {alias}" for name, alias in zip(on, left_keys))
    )
    right_df = lookup_df.withColumnsRenamed(dict(zip(on, right_keys)))
    return left_df.join(
        right_df, list(map(equal_null, left_keys, right_keys)), how
    ).drop(*left_keys, *right_keys)


def select_distinct_keys(
    rows: DataFrame, key: ColumnOrName, *, keep_null: bool = False
) -> DataFrame:
    """Return the distinct key values. Unless ``keep_null`` is set, null is dropped so that it matches nothing."""
    keys_df = _with_join_key(rows, key).select(_JOIN_KEY)
    return (keys_df if keep_null else keys_df.filter(isnotnull(_JOIN_KEY))).distinct()


def without_keys(rows: DataFrame, key: ColumnOrName, keys_df: DataFrame) -> DataFrame:
    """Anti-join ``rows`` to ``keys_df``, a single column of distinct keys. Duplicate rows are preserved."""
    return lookup_join(
        _with_join_key(rows, key), keys_df.toDF(_JOIN_KEY), [_JOIN_KEY], "left_anti"
    ).drop(_JOIN_KEY)


def with_keys(rows: DataFrame, key: ColumnOrName, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys_df``, a single column of distinct keys. Duplicate rows are preserved."""
    return lookup_join(
        _with_join_key(rows, key), keys_df.toDF(_JOIN_KEY), [_JOIN_KEY], "left_semi"
    ).drop(_JOIN_KEY)


def flag_keys(rows: DataFrame, key: ColumnOrName, **lists: DataFrame) -> DataFrame:
    """Add one boolean column per lookup list, indicating whether the list contains the row's key.

    Each list is a single-column DataFrame that may contain duplicates; null never matches. The lists are unioned
    first, so only one join is needed.
    """
    tagged_keys_df = union_with_source_tag(
        {name: keys_df.toDF(_JOIN_KEY) for name, keys_df in lists.items()}, "_list"
    ).filter(isnotnull(_JOIN_KEY))
    flags_df = tagged_keys_df.groupBy(_JOIN_KEY).agg(
        *(bool_or(col("_list") == name).alias(name) for name in lists)
    )
    return (
        lookup_join(_with_join_key(rows, key), flags_df, [_JOIN_KEY])
        .drop(_JOIN_KEY)
        .withColumns({name: is_true(name) for name in lists})
    )


def flag_unique_keys(rows: DataFrame, key: str, **lists: DataFrame) -> DataFrame:
    """Add the same flags as ``flag_keys`` to rows whose key is unique.

    Unique keys cannot be skewed, so these joins use the key directly, which avoids shuffling a bucketed side.
    """
    for name, keys_df in lists.items():
        joined_df = rows.join(
            keys_df.toDF(_JOIN_KEY).distinct(),
            col(quoted(key)) == col(_JOIN_KEY),
            "left",
        )
        rows = joined_df.withColumn(name, isnotnull(_JOIN_KEY)).drop(_JOIN_KEY)
    return rows


def with_payments(rows: DataFrame, payments_df: DataFrame, key: str) -> DataFrame:
    """Left-join payments, fanning out to one row per matching payment, or one row with nulls if there is none.

    Spark can split a skewed key on either side of an inner join, but only on the left side of a left join, so
    matched and unmatched rows are computed separately.
    """
    unmatched_df = without_keys(rows, key, select_distinct_keys(payments_df, key))
    matched_df = lookup_join(rows, payments_df.dropna(subset=[key]), [key], "inner")
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def count_keys_by_side(
    sides: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return one row per key found on any side, with a row count column for each side.

    Each side must contain only its key columns, in the order of ``keys``. All set differences and intersections
    can be derived from this single aggregation, which is partially aggregated before the shuffle.
    """
    union_df = union_with_source_tag(
        {name: df.toDF(*keys) for name, df in sides.items()}, "_side"
    )
    return union_df.groupBy(*keys).agg(
        *(count_if(col("_side") == name).alias(name) for name in sides)
    )


def _with_join_key(rows: DataFrame, key: ColumnOrName) -> DataFrame:
    if isinstance(key, str):
        require_columns(rows, [key], "a side of the comparison")
    return rows.withColumn(_JOIN_KEY, as_column(key))
