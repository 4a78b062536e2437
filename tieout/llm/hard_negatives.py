"""Hard negative mining: find candidates with a different label that score almost as high as an anchor's positives.

Anchors are compared with all candidates in tiles (``tieout.llm.tiles``), which are scored exactly using float32
products of residues (``tieout.llm.residues``). The first pass finds each anchor's positives, scoring only same-label
candidates. Each positive then defines a score range, and the second pass selects the top negatives in each range. A
tile emits only its local top k per anchor and range, so the score matrix is never materialized and skewed labels or
vectors do not increase shuffle size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, struct

from tieout.llm.arrays import factorize, segment_ids, concat_ranges
from tieout.llm.frames import require_range
from tieout.llm.residues import ResidueProducts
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

_SCORES_PER_CHUNK = 2**16

_POSITIVE_SCHEMA = "vec_id long, positive_id long, score long"
_NEGATIVE_SCHEMA = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class MiningRules:
    """Mining settings: the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``low_percent`` and ``high_percent`` of its positive's score, inclusive. An upper
    bound below 100 excludes likely false negatives: candidates so similar that they are probably mislabelled.
    """

    positives: int = 5
    negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100

    def __post_init__(self):
        require_range("positives", self.positives, 1)
        require_range("negatives", self.negatives, 1)
        require_range("high_percent", self.high_percent, 0, 100)
        require_range("low_percent", self.low_percent, 0, self.high_percent)


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    rules: MiningRules = MiningRules(),
    block_rows: int = 4096,
    wave_anchors: int = 16_384,
) -> DataFrame:
    """Build training triplets of an anchor, a top-scoring same-label positive and a hard negative with another label.

    Both inputs need an integer ``vec_id``, a ``label`` and an integer-valued ``vector``; no other column is read. The
    score is the inner product with the anchor. Candidates are ranked by descending score, then ascending id, and the
    candidate with the anchor's own id is excluded. Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label, vector or component are dropped. Rows are deduplicated by id, keeping the smallest
    vector and label. Shorter vectors are zero-padded. Anchors without positives, positives with no negative in range
    and empty inputs produce no rows. Vectors may be of any size; a positive's score overflowing 64 bits is an error.

    Each block has about ``block_rows`` vectors and each batch about ``wave_anchors`` anchors. Neither setting affects
    the result.
    """
    spark = anchors.sparkSession
    with scratch_folder(spark) as folder, eager_shuffle_cleanup(spark):
        valid_anchors, valid_candidates = (
            store_valid_vectors(
                df.withColumn("label", col("label").cast("string")),
                f"{folder}/{side}",
                "label",
            )
            for side, df in (("anchors", anchors), ("candidates", candidates))
        )
        return search_in_batches(
            valid_anchors,
            valid_candidates,
            partial(_mine_triplets, rules=rules),
            block_rows,
            wave_anchors,
        )


def _mine_triplets(
    anchors: DataFrame, tiling: Tiling, folder: str, rules: MiningRules
) -> DataFrame:
    positives_df = map_batches(
        tiling(anchors), partial(_find_positives, rules=rules), _POSITIVE_SCHEMA
    )
    positives_df = top_n_per_key(
        positives_df, ["vec_id"], [desc("score"), "positive_id"], rules.positives
    )
    positives_agg = collect_list(struct("positive_id", checked_score("score"))).alias(
        "positives"
    )
    anchors = materialize(
        anchors.join(positives_df.groupBy("vec_id").agg(positives_agg), "vec_id"),
        folder,
    )

    negatives_df = map_batches(
        tiling(anchors), partial(_find_negatives, rules=rules), _NEGATIVE_SCHEMA
    )
    key_cols = ["anchor_id", "positive_id"]
    order_by = [desc("negative_score"), "negative_id"]
    ranked_df = top_n_per_key(negatives_df, key_cols, order_by, rules.negatives, "rank")
    return ranked_df.select(
        *key_cols, "rank", "negative_id", "positive_score", "negative_score"
    )


class _Tile:
    """A block of anchors paired with a block of candidates in ascending id order, with integer-encoded labels."""

    def __init__(self, anchors: pa.StructArray, candidates: pa.StructArray):
        self.anchor_ids = anchors.field("vec_id").to_numpy()
        self.vec_ids = candidates.field("vec_id").to_numpy()
        label_codes, _ = factorize(
            pa.concat_arrays([anchors.field("label"), candidates.field("label")])
        )
        self.anchor_labels, self.labels = np.split(label_codes, [len(anchors)])
        self._products = ResidueProducts(*to_padded_matrices(anchors, candidates))

    def portions(self) -> Iterator[np.ndarray]:
        """Yield chunks of anchor indices, sorted by label."""
        order = np.argsort(self.anchor_labels, kind="stable")
        chunk_size = max(_SCORES_PER_CHUNK // len(self.vec_ids), 1)
        return (
            order[start : start + chunk_size]
            for start in range(0, len(order), chunk_size)
        )

    def scores(
        self, rows: np.ndarray, columns: np.ndarray | slice, same_label: bool
    ) -> np.ndarray:
        """Score anchors against candidates, masking self-matches and pairs failing the label filter as ``NO_SCORE``."""
        is_eligible = (
            self.anchor_labels[rows, None] == self.labels[columns]
        ) == same_label
        is_eligible &= self.anchor_ids[rows, None] != self.vec_ids[columns]
        return np.where(is_eligible, self._products.between(rows, columns), NO_SCORE)


def _find_positives(batches: Batches, rules: MiningRules) -> Batches:
    for anchors, candidates in iter_tiles(batches):
        tile = _Tile(anchors, candidates)
        for rows in tile.portions():
            columns = np.flatnonzero(np.isin(tile.labels, tile.anchor_labels[rows]))
            if len(columns):
                row_idx, col_idx, scores = _pop_top_k(
                    tile.scores(rows, columns, same_label=True), rules.positives
                )
                yield pa.record_batch(
                    {
                        "vec_id": tile.anchor_ids[rows[row_idx]],
                        "positive_id": tile.vec_ids[columns[col_idx]],
                        "score": scores,
                    }
                )


def _find_negatives(batches: Batches, rules: MiningRules) -> Batches:
    for anchors, candidates in iter_tiles(batches):
        tile, positive_lists = _Tile(anchors, candidates), anchors.field("positives")
        positive_ids, positive_scores = (
            column.to_numpy() for column in positive_lists.flatten().flatten()
        )
        counts = positive_lists.value_lengths().to_numpy()
        starts = np.cumsum(counts) - counts
        anchor_ids = np.repeat(tile.anchor_ids, counts)
        min_scores = -_percent_of(-positive_scores, rules.low_percent)
        max_scores = _percent_of(positive_scores, rules.high_percent)
        for rows in tile.portions():
            positive_idx = concat_ranges(starts[rows], counts[rows])
            scores = tile.scores(rows, slice(None), same_label=False)[
                segment_ids(counts[rows])
            ]
            scores[
                (scores < min_scores[positive_idx, None])
                | (scores > max_scores[positive_idx, None])
            ] = NO_SCORE
            row_idx, col_idx, negative_scores = _pop_top_k(scores, rules.negatives)
            yield pa.record_batch(
                {
                    "anchor_id": anchor_ids[positive_idx[row_idx]],
                    "positive_id": positive_ids[positive_idx[row_idx]],
                    "negative_id": tile.vec_ids[col_idx],
                    "positive_score": positive_scores[positive_idx[row_idx]],
                    "negative_score": negative_scores,
                }
            )


def _percent_of(scores: np.ndarray, percent: int) -> np.ndarray:
    """Return the given percentage of each score, rounded down, without overflowing 64 bits."""
    return scores // 100 * percent + scores % 100 * percent // 100


def _pop_top_k(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices, column indices and values of each row's top ``k`` scores.

    Ties go to the leftmost column. Selected entries are overwritten in place with ``NO_SCORE``.
    """
    rows, selected = np.arange(len(scores)), []
    for _ in range(min(k, scores.shape[1])):
        columns = scores.argmax(axis=1)
        selected.append(np.array([rows, columns, scores[rows, columns]]))
        scores[rows, columns] = NO_SCORE
    top_k = np.hstack(selected)
    return top_k.compress(top_k[2] != NO_SCORE, axis=1)
