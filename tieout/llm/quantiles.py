"""Mergeable quantile sketches of non-negative values, stored as DataFrame rows.

A sketch counts values in logarithmic buckets, so each quantile has a relative error of at most 1% and a sketch has at
most a few thousand rows. Merging sums the bucket counts, so it gives the same result in any order, within a run or
across runs. See Masson et al., "DDSketch" (2019).
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, log, when

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per group, as rows of ``bucket`` and ``count``. Zeros get a null bucket; nulls are dropped."""
    bucket = ceil(log(value_col) / math.log(_BUCKET_GROWTH)).alias("bucket")
    return df.dropna(subset=[value_col]).groupBy(*group_cols, bucket).count()


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge all sketches that have the same values in ``group_cols``."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, group_cols: Sequence[str], levels: Mapping[str, float | Column]
) -> DataFrame:
    """Return one row per group, with its value ``count`` and one column per named quantile level in [0, 1]."""
    window = Window.partitionBy(*group_cols)
    ranked = sketches.withColumn(
        "rank",
        F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window),
    )
    value = coalesce(
        F.pow(_BUCKET_GROWTH, "bucket") * 2 / (_BUCKET_GROWTH + 1), lit(0.0)
    )
    quantile_cols = [
        F.min(when(col("rank") >= level, value)).alias(name)
        for name, level in levels.items()
    ]
    return ranked.groupBy(*group_cols).agg(
        F.sum("count").alias("count"), *quantile_cols
    )
