"""Greedy one-to-one bipartite matching over candidate pairs."""

from collections.abc import Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tieout.operators.dedup import first_per_key
from tieout.operators.graph import find_connected_components
from tieout.operators.joins import lookup_join, without_keys
from tieout.storage import materialize, read_stored, store


def match_one_to_one(
    pairs_df: DataFrame,
    left_col: str,
    right_col: str,
    order_by: Sequence[str],
    folder: str,
    task_pairs: int = 1_000_000,
) -> DataFrame:
    """Return a maximal one-to-one matching, preferring pairs that sort first by ascending ``order_by``.

    In each iteration, every unmatched left key proposes to its best unmatched right key, which accepts its best
    proposal. Most keys match immediately, but keys competing for the same candidates match one per iteration. So after
    3, 6, 12, ... iterations, the remaining pairs are split into connected components, and each component with at most
    ``task_pairs`` pairs is matched greedily in a single task. Final and intermediate results are stored in ``folder``.
    """
    remaining_df = pairs_df
    for step in count(1):
        proposals_df = first_per_key(remaining_df, [left_col], order_by)
        accepted_df = store(
            first_per_key(proposals_df, [right_col], order_by),
            f"{folder}/chosen/step={step}",
        ).rows
        for key_col in (left_col, right_col):
            remaining_df = without_keys(
                remaining_df, key_col, accepted_df.select(key_col)
            )
        remaining_df, counts = store(remaining_df, f"{folder}/free-{step}")
        if counts["rows"] and step % 3 == 0 and (step // 3).bit_count() == 1:
            grouped_df = _with_group_sizes(remaining_df, left_col, right_col, folder)
            is_small = col("_pairs") <= task_pairs
            matched_df = _match_within_groups(
                grouped_df.filter(is_small), left_col, right_col, order_by
            )
            store(matched_df, f"{folder}/chosen/step={step}-onward")
            remaining_df, counts = store(
                grouped_df.filter(~is_small).select(pairs_df.columns),
                f"{folder}/large-{step}",
            )
        if not counts["rows"]:
            return read_stored(
                pairs_df.sparkSession, f"{folder}/chosen", pairs_df.schema
            )


def _with_group_sizes(
    pairs_df: DataFrame, left_col: str, right_col: str, folder: str
) -> DataFrame:
    components_df = find_connected_components(
        pairs_df.select(left_col, right_col).distinct().toDF("member", "tie")
    )
    grouped_df = lookup_join(
        pairs_df,
        components_df.select("member", "group_id").toDF(left_col, "_group"),
        [left_col],
    )
    return materialize(
        lookup_join(
            grouped_df,
            grouped_df.groupBy("_group").agg(F.count("*").alias("_pairs")),
            ["_group"],
        ),
        folder,
    )


def _match_within_groups(
    grouped_df: DataFrame, left_col: str, right_col: str, order_by: Sequence[str]
) -> DataFrame:
    def match_greedily(group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in order_by])
        row_index_by_left = {}
        matched_right = set()
        for row_index, (left_key, right_key) in enumerate(
            zip(group[left_col].to_pylist(), group[right_col].to_pylist())
        ):
            if left_key not in row_index_by_left and right_key not in matched_right:
                row_index_by_left[left_key] = row_index
                matched_right.add(right_key)
        return group.take(list(row_index_by_left.values()))

    return grouped_df.groupBy("_group").applyInArrow(match_greedily, grouped_df.schema)
