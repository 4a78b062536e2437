"""Suffix array construction over ranges of a single byte buffer."""

from typing import NamedTuple

import numpy as np

# Mask n selects the first n bytes of a big-endian word.
_LEADING_BYTE_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * num_bytes) for num_bytes in range(9)], np.uint64
)
_BYTE_THRESHOLDS = np.array([256**num_bytes for num_bytes in range(8)], np.uint64)


class SuffixArray(NamedTuple):
    """Suffix indices in lexicographic ``order``, and the dense ``ranks`` of the suffixes (equal ones share a rank)."""

    order: np.ndarray
    ranks: np.ndarray


class TextBuffer:
    """A byte buffer that supports unaligned 64-bit reads at any offset."""

    def __init__(self, data: np.ndarray):
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self._words = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))

    def suffix_array(self, starts: np.ndarray, ends: np.ndarray) -> SuffixArray:
        """Sort the suffixes given by ``starts`` and ``ends``. Each pass compares the next bytes of those still tied."""
        order = np.arange(len(starts))
        is_group_start = np.arange(len(starts)) == 0
        tied, depth = order.copy(), 0
        while len(tied):
            # Each sort key packs the tie group id, as many of the next bytes as fit, and the number of valid bytes.
            group_ids = (np.cumsum(is_group_start[tied]) - 1).view(np.uint64)
            suffix_ids = order[tied]
            step = (61 - int(group_ids[-1]).bit_length()) // 8
            positions = starts[suffix_ids] + depth
            valid_lengths = np.minimum(ends[suffix_ids] - positions, step)
            next_bytes = (
                self._words[positions] & _LEADING_BYTE_MASKS[valid_lengths]
            ) >> (64 - 8 * step)
            keys = (group_ids << 8 * step | next_bytes) << 3 | valid_lengths.view(
                np.uint64
            )
            sort_idx = np.argsort(keys)
            keys, order[tied] = keys[sort_idx], suffix_ids[sort_idx]
            key_changed = keys[1:] != keys[:-1]
            is_group_start[tied[1:]] = key_changed
            is_unique = np.r_[True, key_changed] & np.r_[key_changed, True]
            tied = tied[~is_unique & (keys & 7 == step)]
            depth = depth + step
        ranks = np.empty_like(order)
        ranks[order] = np.cumsum(is_group_start) - 1
        return SuffixArray(order, ranks)

    def common_prefixes(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of offsets, capped at that pair's limit."""
        lengths = np.zeros_like(limits)
        active = np.flatnonzero(limits > 0)
        depth = 0
        while len(active):
            diff_bits = (
                self._words[left[active] + depth] ^ self._words[right[active] + depth]
            )
            depth += 8
            lengths[active] = depth - np.searchsorted(
                _BYTE_THRESHOLDS, diff_bits, side="right"
            )
            active = active[(diff_bits == 0) & (limits[active] > depth)]
        return np.minimum(lengths, limits)

    def longest_matches(
        self, starts: np.ndarray, ends: np.ndarray, order: np.ndarray
    ) -> np.ndarray:
        """Return each suffix's maximum LCP length with any other. Only its neighbors in ``order`` need checking."""
        starts, lengths = starts[order], (ends - starts)[order]
        lcp = np.r_[
            0,
            self.common_prefixes(
                starts[:-1], starts[1:], np.minimum(lengths[:-1], lengths[1:])
            ),
            0,
        ]
        max_lcp = np.empty_like(order)
        max_lcp[order] = np.maximum(lcp[:-1], lcp[1:])
        return max_lcp
