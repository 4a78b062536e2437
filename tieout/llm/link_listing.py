"""Find all similar pairs of sets that share a bucket, with exact overlaps, without a row per candidate pair.

Near-duplicates share most of their signatures, so a self-join within each bucket would emit every pair hundreds of
times. Instead, sets are partitioned into slices of bounded size. Each set is replicated once per slice it shares a
bucket with, and a task computes the intersection sizes between two slices. Slices are assigned by a set's minimum
shingle (its ``family``), which similar sets usually share. A small family therefore stays in one slice, while a large
one is split across as many as it needs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, xxhash64

from tieout.llm.arrays import factorize, lengths_to_offsets, segment_ids, concat_ranges
from tieout.llm.frames import shuffle_partitions
from tieout.operators.joins import lookup_join
from tieout.storage import materialize, store

_SLICE_SHINGLES = 2**18
# Fixed per-set overhead, in shingles, which bounds the number of small sets in a slice.
_SET_WEIGHT = 256
# Shingles shared by at most this many pairs are counted pairwise; the rest use matrix multiplication.
_FEW_PAIRS = 64
_PRODUCT_SHINGLES = 2048

_LINK_SCHEMA = "set_id long, other_set_id long, n_common long, n_union long"


def find_similar_pairs(sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Return unique pairs at least ``percent`` similar, as ``set_id``, ``other_set_id``, ``n_common`` and ``n_union``.

    ``sets`` is a materialized table as described in ``tieout.llm.bucket_linking``. Intermediate results are written
    to ``folder``.
    """
    assignments = materialize(_assign_slices(sets, folder), folder)
    members = sets.join(assignments, "set_id").select(
        "set_id", "slice", explode("buckets.signature").alias("signature")
    )
    bucket_slices = members.select("signature", col("slice").alias("other")).distinct()
    replicas = (
        lookup_join(members, materialize(bucket_slices, folder), ["signature"], "inner")
        .drop("signature")
        .distinct()
    )
    cells = replicas.selectExpr(
        "set_id",
        "slice",
        "least(slice, other) AS low",
        "greatest(slice, other) AS high",
    )
    cell_sets = cells.join(sets.select("set_id", "shingles"), "set_id")
    # There are few rows but they are expensive to process, so prevent AQE from coalescing the partitions.
    partitioned = cell_sets.repartition(
        shuffle_partitions(sets.sparkSession), "low", "high"
    )
    return partitioned.groupBy("low", "high").applyInArrow(
        lambda cell: _find_pairs_in_cell(cell, percent), _LINK_SCHEMA
    )


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size of each left list with each right list. Lists must not contain duplicates."""
    codes, n_distinct = factorize(pa.concat_arrays([left.flatten(), right.flatten()]))
    rows, columns = (
        segment_ids(side.value_lengths().to_numpy()) for side in (left, right)
    )
    left_codes, right_codes = np.split(codes, [len(rows)])
    right_counts = np.bincount(right_codes, minlength=n_distinct)
    is_frequent = (
        np.bincount(left_codes, minlength=n_distinct) * right_counts > _FEW_PAIRS
    )

    n_matches = np.where(is_frequent, 0, right_counts)[left_codes]
    matches = columns[np.argsort(right_codes)][
        concat_ranges(lengths_to_offsets(right_counts)[left_codes], n_matches)
    ]
    pairs = np.repeat(rows, n_matches) * len(right) + matches
    counts = np.bincount(pairs, minlength=len(left) * len(right)).reshape(
        len(left), len(right)
    )

    chunk_ids, chunk_offsets = np.divmod(
        np.where(is_frequent, np.cumsum(is_frequent), 0) - 1, _PRODUCT_SHINGLES
    )

    def build_incidence_matrix(
        list_ids: np.ndarray, value_codes: np.ndarray, n_rows: int, chunk_id: int
    ) -> np.ndarray:
        matrix = np.zeros((n_rows, _PRODUCT_SHINGLES), np.float32)
        in_chunk = chunk_ids[value_codes] == chunk_id
        matrix[list_ids[in_chunk], chunk_offsets[value_codes[in_chunk]]] = 1
        return matrix

    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        product = (
            build_incidence_matrix(rows, left_codes, len(left), chunk_id)
            @ build_incidence_matrix(columns, right_codes, len(right), chunk_id).T
        )
        counts += product.astype(np.int64)
    return counts


def _assign_slices(sets: DataFrame, folder: str) -> DataFrame:
    """Assign each ``set_id`` to a ``slice``. Families are salted into quarter-slice shards to balance slice sizes."""
    weighted = sets.selectExpr(
        "set_id", "shingles[0] AS family", f"size + {_SET_WEIGHT} AS weight"
    )
    weighted, metrics = store(
        weighted, f"{folder}/weights", measures={"weight": "coalesce(sum(weight), 0)"}
    )
    shard_counts = weighted.groupBy("family").agg(
        ceil(4 * F.sum("weight") / _SLICE_SHINGLES).alias("shares")
    )
    shard_hash = xxhash64("family", pmod(xxhash64("set_id"), "shares"))
    n_slices = metrics["weight"] // _SLICE_SHINGLES + 1
    return lookup_join(weighted, shard_counts, ["family"]).select(
        "set_id", pmod(shard_hash, lit(n_slices)).alias("slice")
    )


def _find_pairs_in_cell(cell: pa.Table, percent: int) -> pa.Table:
    low = cell["low"][0].as_py()
    high = cell["high"][0].as_py()
    sides = [
        cell.filter(cell["slice"].to_numpy() == slice_id) for slice_id in (low, high)
    ]
    left_ids, right_ids = (side["set_id"].to_numpy() for side in sides)
    left, right = (side["shingles"].combine_chunks() for side in sides)
    n_common = intersection_sizes(left, right)
    n_union = (
        left.value_lengths().to_numpy()[:, None]
        - n_common
        + right.value_lengths().to_numpy()
    )
    is_similar = 100 * n_common >= percent * n_union
    matches = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
    pairs = {"set_id": left_ids[matches[0]], "other_set_id": right_ids[matches[1]]}
    return pa.table(
        pairs | {"n_common": n_common[matches], "n_union": n_union[matches]}
    )
