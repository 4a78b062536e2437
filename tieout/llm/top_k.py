"""Exact top-k inner product search using histogram-based selection.

Queries are paired with all candidates in tiles (``tieout.llm.tiles``), each scored with one matrix multiplication.
The full set of scores is never stored or sorted. Instead, each pass builds a 256-bin histogram per query and sums it
across tiles, and the next pass refines only the bin containing the k-th score. Once the bin width is 1, that score is
known exactly, and a final pass keeps only the rows at or above it.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from tieout.llm.frames import require_range
from tieout.llm.residues import OVERFLOW_SENTINEL, ResidueProducts
from tieout.llm.tiles import (
    NO_SCORE,
    Tiling,
    checked_score,
    iter_tiles,
    to_padded_matrices,
    search_in_batches,
    store_valid_vectors,
)
from tieout.llm.workers import Batches, map_batches
from tieout.operators.dedup import top_n_per_key
from tieout.storage import materialize, scratch_folder, eager_shuffle_cleanup

_BIN_BITS = 8
_MAX_SCORES_PER_BATCH = 2**18


class _ScoreBlock(NamedTuple):
    """Scores of a query batch against candidates sorted by ID. ``floors`` holds lower bounds on the k-th scores."""

    query_ids: np.ndarray
    floors: np.ndarray
    vec_ids: np.ndarray
    values: np.ndarray


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_rows: int = 4096,
    wave_queries: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, or all candidates if there are fewer.

    Both inputs need an integer ``vec_id`` and an integer-valued ``vector``; other columns are ignored. Returns
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties are broken by ascending ID, and self-matches
    (candidates with the query's own ID) are excluded.

    Rows with a null ID, vector or component are dropped. Vectors may be of any size, but a result score that
    overflows 64 bits raises an error. Duplicate IDs keep the vector that sorts first. Shorter vectors are zero-padded.
    If either input is empty, the result is empty.

    ``block_rows`` is the approximate number of vectors per block, and ``wave_queries`` the approximate number of
    queries per batch. Neither affects the result.
    """
    require_range("k", k, 1)
    spark = queries.sparkSession
    with scratch_folder(spark) as folder, eager_shuffle_cleanup(spark):
        stored_queries = store_valid_vectors(queries, f"{folder}/queries")
        stored_candidates = store_valid_vectors(candidates, f"{folder}/all")
        # By Cauchy-Schwarz, no absolute score exceeds the product of the largest norms.
        bound = int(
            min(
                OVERFLOW_SENTINEL,
                stored_queries.counts["norm"] * stored_candidates.counts["norm"] * 1.001
                + 2,
            )
        )
        return search_in_batches(
            stored_queries,
            stored_candidates,
            partial(_search_top_k, k=k, bound=bound),
            block_rows,
            wave_queries,
        )


def _search_top_k(
    queries: DataFrame, tiles: Tiling, folder: str, k: int, bound: int
) -> DataFrame:
    """Find each query's k-th score within ``[-bound, bound]`` and rank the candidates at or above it."""
    bounded_df = queries.withColumn("floor", lit(-bound).cast("long"))
    for shift in reversed(range(0, (2 * bound).bit_length(), _BIN_BITS)):
        bins_df = map_batches(
            tiles(bounded_df),
            partial(_build_score_histograms, k=k, shift=shift),
            "vec_id long, floor long, n long",
        )
        bounded_df = materialize(
            queries.join(_find_kth_score_bins(bins_df, k), "vec_id"), folder
        )

    candidates_df = map_batches(
        tiles(bounded_df),
        partial(_select_top_candidates, k=k),
        "query_id long, vec_id long, score long",
    )
    ranked_df = top_n_per_key(
        candidates_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", checked_score("score"))


def _find_kth_score_bins(bins_df: DataFrame, k: int) -> DataFrame:
    """Return the ``floor`` of the bin containing each query's k-th score, or its lowest score if it has fewer."""
    histogram_df = bins_df.groupBy("vec_id", "floor").agg(F.sum("n").alias("n"))
    histogram_df = histogram_df.withColumn(
        "reached", F.sum("n").over(Window.partitionBy("vec_id").orderBy(desc("floor")))
    )
    kth_lower_bound = F.max(when(col("reached") >= k, col("floor")))
    return histogram_df.groupBy("vec_id").agg(
        coalesce(kth_lower_bound, F.min("floor")).alias("floor")
    )


def _build_score_histograms(batches: Batches, k: int, shift: int) -> Batches:
    """Count scores in bins of width ``2 ** shift`` from each query's lower bound. The last bin is open-ended."""
    num_bins = 2**_BIN_BITS + 2
    for block in _score_tiles(batches):
        # A score's offset from the lower bound may need all 64 bits, so view it as unsigned.
        raw_bins = (block.values - block.floors[:, None]).view(np.uint64) >> np.uint64(
            shift
        )
        bins = np.where(
            block.values < block.floors[:, None],
            -1,
            np.minimum(raw_bins, num_bins - 2).view(np.int64),
        )
        bins += 1 + num_bins * np.arange(len(bins))[:, None]
        counts = np.bincount(bins.ravel(), minlength=num_bins * len(bins)).reshape(
            -1, num_bins
        )[:, 1:]
        # Prune bins with at least k higher scores in this tile alone: they cannot contain the global k-th score.
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, candidate_bins = np.nonzero((counts > 0) & (counts_above < k))
        lower_bounds = block.floors[rows] + (candidate_bins << shift)
        yield pa.record_batch(
            {
                "vec_id": block.query_ids[rows],
                "floor": lower_bounds,
                "n": counts[rows, candidate_bins],
            }
        )


def _select_top_candidates(batches: Batches, k: int) -> Batches:
    """Yield candidates above each query's k-th score, plus the ``k`` tied candidates with the lowest IDs per tile."""
    for block in _score_tiles(batches):
        rows, columns = np.nonzero(block.values >= block.floors[:, None])
        scores = block.values[rows, columns]
        ties = np.flatnonzero(scores == block.floors[rows])
        excess_ties = ties[
            np.arange(len(ties)) - np.searchsorted(rows[ties], rows[ties]) >= k
        ]
        matches = {
            "query_id": block.query_ids[rows],
            "vec_id": block.vec_ids[columns],
            "score": scores,
        }
        yield pa.record_batch(
            {name: np.delete(column, excess_ties) for name, column in matches.items()}
        )


def _score_tiles(batches: Batches) -> Iterator[_ScoreBlock]:
    for queries, candidates in iter_tiles(batches):
        query_ids = queries.field("vec_id").to_numpy()
        lower_bounds = queries.field("floor").to_numpy()
        vec_ids = candidates.field("vec_id").to_numpy()
        score_fn = _make_scorer(*to_padded_matrices(queries, candidates))
        batch_size = max(_MAX_SCORES_PER_BATCH // len(vec_ids), 1)
        for start in range(0, len(query_ids), batch_size):
            row_slice = slice(start, start + batch_size)
            scores = score_fn(row_slice)
            scores[query_ids[row_slice, None] == vec_ids] = NO_SCORE
            yield _ScoreBlock(
                query_ids[row_slice], lower_bounds[row_slice], vec_ids, scores
            )


def _make_scorer(left: np.ndarray, right: np.ndarray) -> Callable[[slice], np.ndarray]:
    """Return a scorer for row slices of ``left``. A float64 matmul is exact if no partial sum exceeds 2**53."""
    if (
        float(np.linalg.norm(left, axis=1).max())
        * float(np.linalg.norm(right, axis=1).max())
        >= 2**52
    ):
        return ResidueProducts(left, right).between
    left, right = left.astype(np.float64), right.astype(np.float64)
    return lambda row_slice: (left[row_slice] @ right.T).astype(np.int64)
