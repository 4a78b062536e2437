"""Minimal perfect hashing by hash-and-displace, for keys given as pairs of 64-bit hashes.

Keys are hashed into buckets with an average size of two. Each bucket stores one integer, its pilot, chosen so that its
keys map to slots without collisions. As a result, n keys fill exactly n slots, and computing a key's slot takes a
single pilot lookup. See Belazzougui et al., "Hash, Displace, and Compress" (2009).
"""

import numpy as np

from tieout.errors import ConsistencyCheckError
from tieout.llm.arrays import HASH_MULTIPLIER, lengths_to_offsets

PILOT_DTYPE = np.dtype("<i4")

_MAX_ATTEMPTS = 100_000


def bucket_count(key_count: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``key_count`` keys."""
    return key_count // 2 + 1


def compute_buckets(hashes: np.ndarray, key_count: int) -> np.ndarray:
    """Return the bucket index of each key. ``hashes`` has one row of two unsigned hashes per key."""
    return (_mix_bits(hashes[..., 0]) % np.uint64(bucket_count(key_count))).astype(
        np.int64
    )


def compute_slots(hashes: np.ndarray, pilots: np.ndarray, key_count: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. A negative pilot encodes the slot directly as ``~slot``."""
    displaced = _mix_bits(
        hashes[..., 0] ^ _mix_bits(hashes[..., 1] + pilots.astype(np.uint64))
    )
    return np.where(
        pilots < 0, ~pilots, (displaced % np.uint64(key_count)).astype(np.int64)
    )


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Search for pilots that map each key to a unique slot. The keys must be distinct."""
    key_count = len(hashes)
    buckets = compute_buckets(hashes, key_count)
    sizes = np.bincount(buckets, minlength=bucket_count(key_count))
    key_order = np.argsort(buckets)
    offsets = lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    is_free = np.ones(key_count, bool)
    # Place large buckets first, while most slots are free. Each attempt is vectorized over buckets of the same size.
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        keys = hashes[key_order[offsets[pending, None] + np.arange(size)]]
        for pilot in range(_MAX_ATTEMPTS):
            if not len(pending):
                break
            slots = compute_slots(keys, np.array(pilot), key_count)
            is_first_occurrence = np.zeros(slots.shape, bool)
            is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
            is_placed = (is_first_occurrence & is_free[slots]).all(axis=1)
            pilots[pending[is_placed]], is_free[slots[is_placed]] = pilot, False
            pending = pending[~is_placed]
            keys = keys[~is_placed]
        else:
            raise ConsistencyCheckError("two keys have the same hashes")
    pilots[sizes == 1] = ~np.flatnonzero(is_free)
    return pilots


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))
