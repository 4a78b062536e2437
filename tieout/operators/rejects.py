"""Record rejection reasons. A row with a null reason is accepted, so splitting on the reason never loses rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    posexplode,
    split,
    when,
)

from tieout.functions.text import blank_to_null, quoted
from tieout.operators.schema import union_with_source_tag


def concat_reject_reasons(
    reject_conditions: Mapping[str, Column], separator: str = "; "
) -> Column:
    """Concatenate, in order, the reasons whose condition is true, or return null if there are none."""
    return blank_to_null(
        concat_ws(
            separator,
            *(
                when(condition, reason)
                for reason, condition in reject_conditions.items()
            )
        )
    )


def first_reject_reason(reject_conditions: Mapping[str, Column]) -> Column:
    """Return the first reason whose condition is true, or null if there is none."""
    return coalesce(
        *(when(condition, reason) for reason, condition in reject_conditions.items())
    )


def move_reason_to_front(df: DataFrame, reason_column: str) -> DataFrame:
    """Move the reason column to the front so that it is easy to find in the output file."""
    return df.selectExpr(
        reason_column, *(quoted(name) for name in df.columns if name != reason_column)
    )


def count_reject_reasons(reasons_by_dataset: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per dataset and reason, along with each dataset's total number of rejected rows.

    Each dataset is a single column of ';'-separated reasons, null for accepted rows.
    """
    union_df = union_with_source_tag(
        {name: df.toDF("reasons") for name, df in reasons_by_dataset.items()}, "dataset"
    )
    exploded_df = union_df.select(
        "dataset", posexplode(split("reasons", r"\s*;\s*")).alias("position", "reason")
    )
    counts_df = exploded_df.groupBy("dataset", "reason").agg(
        count("*").alias("row_count"), count_if(col("position") == 0).alias("led")
    )
    # Each rejected row has exactly one reason at position 0, and the window processes only one row per reason.
    rejected_count = F.sum("led").over(Window.partitionBy("dataset"))
    return counts_df.withColumn("rejected_rows", rejected_count).drop("led")
