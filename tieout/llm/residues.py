"""Exact inner products of integer vectors using float32 matrix multiplication in a residue number system.

Both matrices are reduced modulo several small primes. The products of the residues, and their sums, are exactly
representable in float32 regardless of the magnitude of the components. Each signed score is then reconstructed from
its residues with the Chinese remainder theorem, using Garner's mixed-radix algorithm.
"""

import math

import numpy as np

from tieout.errors import InputError

# Scores that overflow int64 saturate to this value, keeping their sign.
OVERFLOW_SENTINEL = 2**63 - 1

_PRIMES = tuple(
    n for n in range(255, 2, -2) if all(n % factor for factor in range(3, n))
)

# Keeps each sum of residue products below 2**23, where rounding-based modular reduction is exact in float32.
_COMPONENTS_PER_CHUNK = 512


def select_primes(bound: float) -> tuple[int, ...]:
    """Return the fewest primes that uniquely represent all integers in [-bound, bound]. Covers all float32 vectors."""
    for num_primes in range(1, len(_PRIMES) + 1):
        if math.prod(_PRIMES[:num_primes]) > 2.001 * bound:
            return _PRIMES[:num_primes]
    raise InputError(f"inner products of up to {bound:.3g} are too large to compute")


class ResidueProducts:
    """Computes inner products between the rows of two integer-valued matrices of integer or float dtype."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        max_norms = (
            float(np.linalg.norm(matrix, axis=1).max(initial=0))
            for matrix in (left, right)
        )
        self.primes = select_primes(math.prod(max_norms))
        self._left, self._right = (
            [
                _centered_residues(np.mod(matrix, prime).astype(np.float32), prime)
                for prime in self.primes
            ]
            for matrix in (left, right)
        )

    def between(
        self, rows: slice | np.ndarray, columns: slice | np.ndarray = slice(None)
    ) -> np.ndarray:
        """Return the int64 inner products between ``left[rows]`` and ``right[columns]``."""
        digits = []
        for prime, left, right in zip(self.primes, self._left, self._right):
            digit = _matmul_mod(left[rows], right[columns], prime)
            for prev_prime, prev_digit in zip(self.primes, digits):
                digit = _centered_residues(
                    (digit - prev_digit) * pow(prev_prime, -1, prime), prime
                )
            digits.append(digit)
        # The digits are centered on 0, so combining them gives the signed score directly.
        scores = self._from_digits(digits, np.int64)
        if math.prod(self.primes) // 2 < OVERFLOW_SENTINEL:
            return scores
        approx_scores = self._from_digits(digits, np.float64)
        overflowed = abs(scores - approx_scores) > 2.0**62
        return np.where(
            overflowed,
            np.where(approx_scores > 0, OVERFLOW_SENTINEL, -OVERFLOW_SENTINEL),
            np.maximum(scores, -OVERFLOW_SENTINEL),
        )

    def _from_digits(self, digits: list[np.ndarray], dtype: type) -> np.ndarray:
        total = digits[-1].astype(dtype)
        for prime, digit in zip(self.primes[-2::-1], digits[-2::-1]):
            total = total * prime + digit.astype(dtype)
        return total


def _matmul_mod(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, left.shape[1], _COMPONENTS_PER_CHUNK):
        chunk = slice(start, start + _COMPONENTS_PER_CHUNK)
        total = _centered_residues(total + left[:, chunk] @ right[:, chunk].T, prime)
    return total


def _centered_residues(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce ``values`` modulo ``prime`` to the residues closest to 0."""
    return values - np.rint(values / prime) * prime
