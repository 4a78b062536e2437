"""Key-based data quality checks and dataset comparisons."""

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    format_string,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tieout.errors import ConsistencyCheckError
from tieout.functions.text import ColumnOrName, quoted
from tieout.operators.dedup import top_n_per_key
from tieout.operators.joins import flag_keys, count_keys_by_side
from tieout.operators.schema import union_with_source_tag


def enforce_key_constraints(
    sides: Mapping[str, DataFrame], violations: Mapping[str, str]
) -> None:
    """Raise ``ConsistencyCheckError`` if any key violates a constraint.

    Each side is a single key column. Each violation is a SQL condition on a key's row count per side, such as
    ``result > 0 AND system > 0``. All constraints are checked in one pass.
    """
    aggregations = []
    for condition in map(F.expr, violations.values()):
        aggregations.append(
            struct(count_if(condition), F.min(when(condition, col("key"))))
        )
    summary_df = (
        count_keys_by_side(sides, ["key"])
        .filter(" OR ".join(f"({rule})" for rule in violations.values()))
        .agg(*aggregations)
    )
    errors = [
        f"{message}: {count} keys, such as {example!r}"
        for message, (count, example) in zip(violations, summary_df.first())
        if count
    ]
    if errors:
        raise ConsistencyCheckError("; ".join(errors))


def labels(spark: SparkSession, name: str, values: Sequence[str]) -> DataFrame:
    """Create one row per report label to join metrics onto, so that empty datasets still appear in the report."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(name)
    )


def summarise_findings(
    findings_df: DataFrame, check_names: Sequence[str], sample_size: int = 5
) -> DataFrame:
    """Return one row per check with its totals and a sample of its smallest failing keys.

    ``findings_df`` has one row per ``check_name`` and ``key``, with the counts ``checked`` and ``violations``.
    """
    is_failing_key = F.expr("violations > 0 AND key IS NOT NULL")
    totals_df = findings_df.groupBy("check_name").agg(
        F.sum("checked").alias("checked"),
        F.sum("violations").alias("violations"),
        count_if(is_failing_key).alias("keys"),
    )
    smallest_keys_df = top_n_per_key(
        findings_df.filter(is_failing_key), ["check_name"], ["key"], sample_size
    )
    samples_df = smallest_keys_df.groupBy("check_name").agg(
        sort_array(collect_list("key")).alias("sample")
    )
    omitted_count = col("keys") - sample_size
    truncation_suffix = when(
        omitted_count > 0, format_string("e mais %d...", omitted_count)
    )
    return (
        labels(findings_df.sparkSession, "check_name", check_names)
        .join(totals_df, "check_name", "left")
        .join(samples_df, "check_name", "left")
        .fillna(0)
        .withColumn(
            "sample_keys", concat_ws(" ", array_join("sample", ", "), truncation_suffix)
        )
        .selectExpr(
            "check_name",
            "checked",
            "violations",
            "sample_keys",
            "violations = 0 AS passed",
        )
    )


def compare_datasets(
    current_df: DataFrame, previous_df: DataFrame, dataset_names: Sequence[str]
) -> DataFrame:
    """Compare row counts and distinct keys between two runs. Each input has a dataset name and key per result row."""
    key_counts_df = count_keys_by_side(
        {"now": current_df, "before": previous_df}, ["dataset", "key"]
    )
    metrics_df = key_counts_df.groupBy("dataset").agg(
        F.expr("sum(now) AS current_rows"),
        F.expr("sum(before) AS previous_rows"),
        F.expr("sum(now - before) AS row_difference"),
        F.expr("count(key) FILTER (WHERE now > 0 AND before > 0) AS keys_in_both"),
        F.expr("count(key) FILTER (WHERE before = 0) AS only_current"),
        F.expr("count(key) FILTER (WHERE now = 0) AS only_previous"),
    )
    return (
        labels(current_df.sparkSession, "dataset", dataset_names)
        .join(metrics_df, "dataset", "left")
        .fillna(0)
    )


def compute_match_rates(
    ledger_df: DataFrame,
    reference_df: DataFrame,
    group_column: str,
    groups: Sequence[str],
) -> DataFrame:
    """Compute, per group, the percentage of ``usable`` ledger rows and of their keys found in ``reference_df``."""
    key_counts_df = (
        ledger_df.unionByName(reference_df, allowMissingColumns=True)
        .groupBy(group_column, "key")
        .agg(
            F.expr("count(usable) AS listed"),
            F.expr("count_if(usable) AS good"),
            F.count("*").alias("seen"),
        )
    )
    group_counts_df = key_counts_df.groupBy(group_column).agg(
        F.expr("sum(listed) AS ledger_rows"),
        F.expr("sum(good) AS usable_rows"),
        F.expr("count(key) FILTER (WHERE good > 0) AS usable_keys"),
        F.expr("count(key) FILTER (WHERE good > 0 AND seen > listed) AS matched_keys"),
    )
    report_df = (
        labels(ledger_df.sparkSession, group_column, groups)
        .join(group_counts_df, group_column, "left")
        .fillna(0)
    )
    return report_df.selectExpr(
        "*",
        "try_divide(100D * usable_rows, ledger_rows) AS percent_usable",
        "try_divide(100D * matched_keys, usable_keys) AS percent_matched",
    )


def summarise_key_integrity(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with ``row_count``, ``duplicate_rows`` (excluding first occurrences) and ``null_key_rows``."""
    null_key_condition = " OR ".join(f"{key} IS NULL" for key in keys)
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("copies"))
        .selectExpr(
            "coalesce(sum(copies), 0) AS row_count",
            "coalesce(sum(copies - 1), 0) AS duplicate_rows",
            f"coalesce(sum(copies) FILTER (WHERE {null_key_condition}), 0) AS null_key_rows",
        )
    )


def count_presence_mismatches(
    checklist_df: DataFrame, keys_a_df: DataFrame, keys_b_df: DataFrame
) -> DataFrame:
    """Return one row counting all checklist entries and those missing from or unexpected in each dataset.

    Each entry has a ``key`` and the expected-presence flags ``in_a`` and ``in_b``, where null means absent.
    ``keys_a_df`` and ``keys_b_df`` each have a single key column.
    """
    entry_counts_df = (
        checklist_df.fillna(False)
        .groupBy("key", "in_a", "in_b")
        .agg(F.count("*").alias("copies"))
    )
    conditions = {
        "entries": "true",
        "missing_in_a": "in_a AND NOT found_a",
        "missing_in_b": "in_b AND NOT found_b",
        "unexpected_in_a": "found_a AND NOT in_a",
        "unexpected_in_b": "found_b AND NOT in_b",
    }
    return flag_keys(
        entry_counts_df, "key", found_a=keys_a_df, found_b=keys_b_df
    ).selectExpr(
        *(
            f"coalesce(sum(copies) FILTER (WHERE {condition}), 0) AS {name}"
            for name, condition in conditions.items()
        )
    )


def first_non_null(value: Column, order_by: ColumnOrName) -> Column:
    """Return an aggregate expression for a group's first non-null value in the given order."""
    return F.min(when(value.isNotNull(), struct(order_by, value.alias("value"))))[
        "value"
    ]


def random_sample(
    df: DataFrame, id_column: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample rows uniformly by hashing a unique ID, so the result does not depend on input order."""
    return df.orderBy(xxhash64(lit(seed), id_column), id_column).limit(sample_size)


def fingerprints(datasets: Mapping[str, DataFrame]) -> dict[str, str]:
    """Return each dataset's row count and a hash of its schema and rows, regardless of row order, files or location.

    All datasets are processed in one pass that shuffles only a few partial aggregates per task.
    """

    def hash_rows(df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null indicator per column. Nested types are cast to strings.
        column_exprs = [
            f"string({quoted(name)})" if "<" in dtype else quoted(name)
            for name, dtype in df.dtypes
        ]
        return df.selectExpr(
            f"xxhash64({', '.join(f'{expr}, isnull({expr})' for expr in column_exprs)}) AS hash"
        )

    if not datasets:
        return {}
    grouped_hashes = union_with_source_tag(
        {name: hash_rows(df) for name, df in datasets.items()}, "dataset"
    ).groupBy("dataset")
    # Duplicate rows cancel out in the XOR, but not in the sum.
    totals = dict(
        grouped_hashes.agg(
            F.expr("array(count(*), bit_xor(hash), sum(shiftright(hash, 40)))")
        ).collect()
    )
    summaries = {
        name: (*totals.get(name, [0]), df.dtypes) for name, df in datasets.items()
    }
    return {
        name: f"{summary[0]}:{hashlib.sha256(repr(summary).encode()).hexdigest()[:24]}"
        for name, summary in summaries.items()
    }
