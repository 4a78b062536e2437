"""Blocked cross join of a given set of query vectors with all candidates.

Each tile pairs a query block with a candidate block and is scored by matrix multiplication. The shuffle replicates
every candidate once per query block, so queries run in batches of a few blocks, and each batch's shuffle files are
cleaned up before the next starts. Disk usage therefore scales with the number of candidates, not the number of pairs.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    forall,
    lit,
    pmod,
    raise_error,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tieout.llm.frames import require_range, shuffle_partitions, hash_uniform
from tieout.llm.residues import OVERFLOW_SENTINEL
from tieout.llm.workers import Batches
from tieout.storage import (
    StoredTable,
    materialize,
    new_scratch_path,
    read_stored,
    scratch_folder,
    eager_shuffle_cleanup,
    store,
)

# Sentinel lower than any valid score, used to exclude a candidate from the results.
NO_SCORE = -(2**63)

# Maps a DataFrame of queries to one row per tile, with ``queries`` and ``candidates`` arrays sorted by ascending id.
Tiling = Callable[[DataFrame], DataFrame]


def quantize(embeddings: DataFrame, scale: float = 64.0, *extra_cols: str) -> DataFrame:
    """Quantize each ``embedding`` component x to floor(scale * x). Returns ``vec_id``, ``extra_cols`` and ``vector``.

    The vector is null unless all components are finite. Components stay doubles so large values do not overflow.
    """
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    is_finite = forall(scaled, lambda component: F.abs(component) < float("inf"))
    quantized = transform(
        scaled, lambda x: when(F.abs(x) < 2.0**52, floor(x).cast("double")).otherwise(x)
    )
    return embeddings.select(
        "vec_id", *extra_cols, when(is_finite, quantized).alias("vector")
    )


def store_valid_vectors(rows: DataFrame, path: str, *extra_cols: str) -> StoredTable:
    """Store rows with no null or non-finite values, deduplicated by id. The counts include the maximum ``norm``."""
    is_integral = isinstance(rows.schema["vector"].dataType.elementType, IntegralType)
    vector = col("vector").cast("array<long>" if is_integral else "array<double>")
    norm_sql = (
        "sqrt(aggregate(vector, 0D, (total, component) -> total + pow(component, 2)))"
    )
    vectors = rows.select(col("vec_id").cast("long"), vector, *extra_cols).dropna()
    vectors = vectors.filter(
        forall(
            "vector", lambda component: F.abs(component.cast("double")) < float("inf")
        )
    )
    deduplicated = vectors.groupBy("vec_id").agg(
        F.min(struct("vector", *extra_cols)).alias("least")
    )
    return store(
        deduplicated.select("vec_id", "least.*"),
        path,
        measures={"norm": f"coalesce(max({norm_sql}), 0)"},
    )


def search_in_batches(
    queries: StoredTable,
    candidates: StoredTable,
    search_fn: Callable[[DataFrame, Tiling, str], DataFrame],
    block_rows: int,
    wave_queries: int,
) -> DataFrame:
    """Call ``search_fn`` with each query batch, a tiling function and a scratch folder. Return the combined results."""
    require_range("block_rows", block_rows, 1)
    require_range("wave_queries", wave_queries, 1)
    spark = queries.rows.sparkSession
    num_batches = _parts(queries.counts["rows"], wave_queries)
    grid = _parts(queries.counts["rows"] / num_batches, block_rows), _parts(
        candidates.counts["rows"], block_rows
    )
    output_path = new_scratch_path(spark, "table")
    with scratch_folder(spark) as folder, eager_shuffle_cleanup(spark):
        tiling = partial(
            _tiles,
            candidate_blocks=materialize(
                _group_into_blocks(candidates.rows, grid[1]), folder
            ),
            grid=grid,
        )
        for batch_id in range(num_batches):
            with scratch_folder(spark) as batch_folder:
                results = search_fn(
                    queries.rows.filter(
                        floor(hash_uniform(0, "vec_id") * num_batches) == batch_id
                    ),
                    tiling,
                    batch_folder,
                )
                results.write.parquet(output_path, "append")
    return read_stored(spark, output_path, results.schema)


def iter_tiles(batches: Batches) -> Iterator[tuple[pa.StructArray, pa.StructArray]]:
    """Yield the queries and candidates of each tile in the input batches."""
    for batch in batches:
        for queries, candidates in zip(batch["queries"], batch["candidates"]):
            yield queries.values, candidates.values


def to_padded_matrices(
    queries: pa.StructArray, candidates: pa.StructArray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert queries and candidates to equal-width matrices, one vector per row. Missing components count as 0."""
    left = _to_matrix(queries.field("vector"))
    right = _to_matrix(candidates.field("vector"))
    common_dim = min(left.shape[1], right.shape[1])
    return left[:, :common_dim], right[:, :common_dim]


def checked_score(name: str) -> Column:
    """Return the score column ``name`` with a check that fails the job if a score overflowed int64."""
    overflow_error = raise_error(
        "an inner product that belongs in the result does not fit in 64 bits"
    )
    return (
        when(F.abs(name) < OVERFLOW_SENTINEL, col(name))
        .otherwise(overflow_error)
        .alias(name)
    )


def _parts(count: float, size: int) -> int:
    return max(math.ceil(count / size), 1)


def _group_into_blocks(rows: DataFrame, count: int) -> DataFrame:
    block_id = pmod(xxhash64("vec_id"), lit(count)).cast("int").alias("block")
    return rows.groupBy(block_id).agg(
        sort_array(collect_list(struct(*rows.columns))).alias("rows")
    )


def _tiles(
    queries: DataFrame, candidate_blocks: DataFrame, grid: tuple[int, int]
) -> DataFrame:
    num_query_blocks, num_candidate_blocks = grid

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    query_tiles = (
        _group_into_blocks(queries, num_query_blocks)
        .select("block", explode_range(num_candidate_blocks), "rows")
        .toDF("row", "column", "queries")
    )
    candidate_tiles = candidate_blocks.select(
        explode_range(num_query_blocks), "block", "rows"
    ).toDF("row", "column", "candidates")
    # There are few rows but each is expensive, so repartition explicitly to stop AQE from coalescing partitions.
    num_partitions = shuffle_partitions(queries.sparkSession)
    query_tiles, candidate_tiles = (
        df.repartition(num_partitions, "row", "column")
        for df in (query_tiles, candidate_tiles)
    )
    return (
        query_tiles.hint("merge")
        .join(candidate_tiles, ["row", "column"])
        .select("queries", "candidates")
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), components.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix
