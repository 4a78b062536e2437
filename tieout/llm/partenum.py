"""PartEnum signature generation: any two sufficiently similar sets share at least one signature.

Sets are assigned to bands by size. Two similar sets fall in the same or adjacent bands and have a bounded Hamming
distance. For each band, the element domain is partitioned into groups, and each group into a few parts. There are
enough groups that, by the pigeonhole principle, at least one differs in no more than ``tolerance`` parts. A set
therefore gets one signature for each way of omitting that many parts from a group: a hash of its elements in the
remaining parts. See Arasu et al., "Efficient Exact Set-Similarity Joins" (2006).

Unmatched signatures give a lower bound on the distance between two sets, which allows prefix filtering. With a few
extra groups, a set's rarest signatures are enough to push that bound past the maximum distance, so its most frequent
signatures, which would produce the largest buckets, can be dropped.
"""

import math
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

from tieout.llm.arrays import (
    mixed,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from tieout.llm.frames import require_range

_FIRST_BAND = 16
_BAND_GROWTH = 1.7
_SLACK_RATIO = 0.35
_SLACK_GROUPS = 8


class BandAssignments(NamedTuple):
    """Set-to-band assignments. Each set is in its own band, and also the next if a similar set can be that large."""

    sets: np.ndarray
    bands: np.ndarray
    is_own: np.ndarray
    groups: np.ndarray
    most_differences: np.ndarray


class Signatures(NamedTuple):
    """Signatures for a batch of band assignments. Group ids are consecutive across all assignments."""

    placements: BandAssignments
    values: np.ndarray
    groups: np.ndarray
    is_empty: np.ndarray

    def placed(self) -> np.ndarray:
        """Return the band assignment index of each signature."""
        return segment_ids(self.placements.groups)[self.groups]


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard similarity of at least ``percent``, with ``parts`` parts per group."""

    percent: int = 80
    parts: int = 3
    tolerance: int = 1

    def __post_init__(self):
        require_range("percent", self.percent, 1, 100)
        require_range("tolerance", self.tolerance, 0, self.parts - 1)

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> Signatures:
        """Compute signatures for sets given as sorted element hashes.

        Empty signatures would match sets that have nothing in common. A set keeps them only if its non-empty
        signatures cannot push the lower bound past the maximum distance, so they match only other such sets.
        """
        sizes = np.diff(offsets)
        assignments = self._place(sizes)
        counts, digests = self._parts(
            hashes,
            offsets[assignments.sets],
            sizes[assignments.sets],
            assignments.groups,
        )
        subsets = [
            list(subset)
            for subset in combinations(range(self.parts), self.parts - self.tolerance)
        ]
        is_nonempty = np.array([counts[subset].any(axis=0) for subset in subsets])
        subset_digests = np.array([digests[subset].sum(axis=0) for subset in subsets])

        max_bounds = segment_sums(
            self._proofs()[is_nonempty.sum(axis=0)],
            lengths_to_offsets(assignments.groups),
        )
        keep_empty = np.repeat(
            max_bounds <= assignments.most_differences, assignments.groups
        )
        groups, subset_ids = np.nonzero((is_nonempty | keep_empty).T)
        slots = (
            concat_ranges(assignments.bands << 40, assignments.groups)[groups]
            * len(subsets)
            + subset_ids
        )
        values = subset_digests[subset_ids, groups] + mixed(slots.view(np.uint64))
        return Signatures(
            assignments, values.view(np.int64), groups, ~is_nonempty[subset_ids, groups]
        )

    def rarest(
        self, signatures: Signatures, frequencies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the prefix filter, keeping each signature that could be the rarest one shared with a similar set.

        Returns their indices and, for each, a lower bound on the distance to any set that lacks all rarer signatures.
        """
        assignments = signatures.placements
        assignment_ids = signatures.placed()
        bound_table = self._proofs()
        is_unique = (frequencies == 1) & ~signatures.is_empty
        unique_counts = np.bincount(
            signatures.groups[is_unique], minlength=assignments.groups.sum()
        )
        base_bounds = segment_sums(
            bound_table[unique_counts], lengths_to_offsets(assignments.groups)
        )

        shared = np.flatnonzero(
            (frequencies > 1)
            & (base_bounds <= assignments.most_differences)[assignment_ids]
        )
        sort_keys = (
            signatures.values,
            frequencies,
            signatures.is_empty,
            assignment_ids,
        )
        shared = shared[np.lexsort([key[shared] for key in sort_keys])]
        groups = signatures.groups[shared]
        assignment_ids = assignment_ids[shared]
        group_order = np.argsort(groups, kind="stable")
        misses = unique_counts[groups]
        misses[group_order] += _segmented_exclusive_cumsum(
            np.ones_like(groups), groups[group_order]
        )
        bounds = base_bounds[assignment_ids] + _segmented_exclusive_cumsum(
            np.diff(bound_table)[misses], assignment_ids
        )
        in_prefix = bounds <= assignments.most_differences[assignment_ids]
        return shared[in_prefix], bounds[in_prefix]

    def _place(self, sizes: np.ndarray) -> BandAssignments:
        band_limits = [_FIRST_BAND]
        while band_limits[-1] < 2**40:
            band_limits.append(
                max(
                    math.ceil(band_limits[-1] * _BAND_GROWTH),
                    band_limits[-1] * 100 // self.percent,
                )
            )
        max_match_sizes = sizes * 100 // self.percent
        own_bands = np.searchsorted(band_limits, sizes)
        counts = np.where(
            sizes > 0, np.searchsorted(band_limits, max_match_sizes) - own_bands + 1, 0
        )
        sets = segment_ids(counts)
        bands = concat_ranges(own_bands, counts)
        band_limits = np.array(band_limits)[bands]
        min_groups = self._most_differences(2 * band_limits) / (self.tolerance + 1)
        n_groups = (min_groups * (1 + _SLACK_RATIO)).astype(np.int64) + _SLACK_GROUPS
        max_distances = self._most_differences(
            sizes[sets] + np.minimum(band_limits, max_match_sizes[sets])
        )
        return BandAssignments(
            sets, bands, bands == own_bands[sets], n_groups, max_distances
        )

    def _most_differences(self, combined_sizes: np.ndarray) -> np.ndarray:
        return combined_sizes * (100 - self.percent) // (100 + self.percent)

    def _parts(
        self,
        hashes: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        n_groups: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Range-partition the hashes into parts and return each part's count and sum, with one column per group."""
        elements = hashes[concat_ranges(starts, sizes)]
        part_offsets = lengths_to_offsets(n_groups * self.parts)
        part_ids = (elements >> np.uint64(34)).view(np.int64) * np.repeat(
            n_groups * self.parts, sizes
        ) >> 30
        counts = np.bincount(
            np.repeat(part_offsets[:-1], sizes) + part_ids, minlength=part_offsets[-1]
        )
        digests = segment_sums(
            elements.view(np.int64), lengths_to_offsets(counts)
        ).view(np.uint64)
        return counts.reshape(-1, self.parts).T, digests.reshape(-1, self.parts).T

    def _proofs(self) -> np.ndarray:
        """Build a lookup table from a group's unmatched signature count to the minimum number of differing parts."""
        k = self.parts - self.tolerance
        misses = [
            math.comb(self.parts, k) - math.comb(self.parts - n, k)
            for n in range(self.tolerance + 2)
        ]
        return np.searchsorted(misses, np.arange(misses[-1] + 1))


def _segmented_exclusive_cumsum(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Compute the exclusive cumulative sum within each run of equal keys. Values must be non-negative."""
    prefix_sums = lengths_to_offsets(values)[:-1]
    return prefix_sums - np.maximum.accumulate(
        np.where(run_start_mask(keys), prefix_sums, 0)
    )
