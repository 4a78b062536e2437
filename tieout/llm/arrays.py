"""Ragged NumPy arrays and their Arrow counterparts, for the work that is done inside a task.

A ragged array is one flat array of values, and ``offsets`` that tell where each item starts and the last one ends.
"""

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

# An odd number with well-spread bits. Multiplying by it mixes every bit of a value into the product's top bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths) -> np.ndarray:
    """The offsets of items with the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, all in one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each value of a ragged array, the number of its item."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each item of a ragged array of integers; 0 for an empty item."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """True for the first position, and wherever any key differs from its predecessor."""
    heads = np.zeros(len(keys[0]), bool)
    heads[:1] = True
    for key in keys:
        heads[1:] |= key[1:] != key[:-1]
    return heads


def merge_spans(
    heads: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Join spans that overlap or touch, within the groups that begin at ``heads``; each group is sorted by start.

    Returns the position of each joined span's first part, and the joined span's end.
    """
    if not len(starts):
        return np.zeros(0, np.int64), ends
    lift = np.cumsum(heads) * (int(ends.max()) + 1)
    reach = np.maximum.accumulate(ends + lift)
    firsts = np.flatnonzero(np.r_[True, (starts + lift)[1:] > reach[:-1]])
    return firsts, np.maximum.reduceat(ends, firsts)


def balanced_slices(sizes: np.ndarray, target: int) -> list[slice]:
    """Cut a row of items into slices of about equal size. None exceeds ``target`` by more than its last item."""
    offsets = lengths_to_offsets(sizes)
    goals = np.linspace(0, offsets[-1], -(-offsets[-1] // target), endpoint=False)
    cuts = np.unique([0, *np.searchsorted(offsets, goals), len(sizes)]).tolist()
    return [slice(start, stop) for start, stop in pairwise(cuts)]


def from_binary(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a binary array without nulls. The bytes are not copied."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """One binary value per item of a ragged array: the bytes of its values as they lie in memory."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, int]:
    """Number the distinct values from 0. Returns each value's number, and how many there are."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values scrambled one to one, so that every bit depends on all others."""
    for _ in range(2):
        values = values * HASH_MULTIPLIER
        values ^= values >> np.uint64(32)
    return values


class RollingHash:
    """Karp-Rabin hashes, modulo 2**64, of any stretch of an array of small unsigned integers."""

    def __init__(self, values: np.ndarray):
        powers, self._inverses = _power_tables(max(len(values).bit_length(), 17))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each stretch."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` values from every position on."""
        totals = self._sums[width:] - self._sums[:-width]
        return totals * self._inverses[: len(totals)]


@lru_cache(maxsize=2)
def _power_tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))
    return (
        np.cumprod(np.full(2**bits, HASH_MULTIPLIER)),
        np.cumprod(np.full(2**bits, inverse)) * HASH_MULTIPLIER,
    )
