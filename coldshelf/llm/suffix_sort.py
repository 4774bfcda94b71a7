"""Merge sort of the suffixes within a single task, using polynomial hashes for comparisons.

With every prefix hash precomputed, a binary search finds the longest common prefix (LCP) of two suffixes in a
logarithmic number of steps, and the next symbol determines their order. All comparisons in a merge level are
vectorized. Hashes can collide, so the result is verified against the symbols and retried with a new base if wrong.
"""

import random

import numpy as np

MODULUS = 2**31 - 1

_ATTEMPTS = 64


def sort_suffixes(
    symbols: np.ndarray, groups: np.ndarray, modulus: int = MODULUS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of each group and the LCP length of each entry with the previous one.

    Each row of ``symbols`` is a suffix, truncated to the comparison depth and padded with at least one zero.
    Rows with the same value in ``groups`` must be adjacent. The first entry of each group has an LCP of -1.
    """
    opens = np.append(True, groups[1:] != groups[:-1])
    rng = random.Random(0)
    for _ in range(_ATTEMPTS):
        suffixes = HashedSuffixes(symbols, rng.randrange(2, modulus), modulus)
        order = _merge_sort(suffixes, opens)
        lcp = suffixes.common_extension(order[:-1], order[1:])
        if np.all(opens[1:] | _verify_lcp(symbols[order], lcp)):
            return order, np.where(opens, -1, np.append(0, lcp))
    raise ArithmeticError(f"hashes modulo {modulus} keep colliding")


class HashedSuffixes:
    """Suffixes with precomputed polynomial prefix hashes. Methods take arrays of row indices."""

    def __init__(self, symbols: np.ndarray, base: int, modulus: int):
        self._stride = symbols.shape[1]
        self._depth = self._stride - 1
        terms = symbols[:, :-1] * np.array(
            [pow(base, exponent, modulus) for exponent in range(self._depth)], np.uint64
        )
        hashes = np.zeros(symbols.shape, np.uint32)
        hashes[:, 1:] = np.remainder(
            np.cumsum(terms, axis=1, out=terms), modulus, out=terms
        )
        self._symbols = symbols.ravel()
        self._hashes = hashes.ravel()

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest prefix with matching hashes for each pair of suffixes."""
        left = left * self._stride
        right = right * self._stride
        length = np.zeros(len(left), np.intp)
        for power in reversed(range(self._depth.bit_length())):
            probe = np.minimum(length + 2**power, self._depth)
            length = np.where(
                self._hashes[left + probe] == self._hashes[right + probe], probe, length
            )
        return length

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``left`` suffix sorts strictly before the corresponding ``right`` suffix."""
        length = self.common_extension(left, right)
        return (
            self._symbols[left * self._stride + length]
            < self._symbols[right * self._stride + length]
        )


def _merge_sort(suffixes: HashedSuffixes, opens: np.ndarray) -> np.ndarray:
    """Sort each group with a bottom-up merge sort. ``opens`` marks the first row of each group.

    Each entry of a left run is shifted by the number of entries in the right run that sort before it.
    """
    indices = np.arange(len(opens))
    starts = np.flatnonzero(opens)
    sizes = np.diff(starts, append=len(opens))
    index_in_group = indices - np.repeat(starts, sizes)
    group_end = np.repeat(starts + sizes, sizes)
    order, run_length = indices, 1
    while run_length < sizes.max():
        right_start = indices - index_in_group % run_length + run_length
        left = np.flatnonzero(
            (index_in_group & run_length == 0) & (right_start < group_end)
        )
        low = right_start[left]
        high = np.minimum(right_start[left] + run_length, group_end[left])
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            is_smaller = suffixes.precedes(order[middle], order[left[active]])
            low[active[is_smaller]] = middle[is_smaller] + 1
            high[active[~is_smaller]] = middle[~is_smaller]
        merged = np.full(len(order), -1)
        # A hash collision can make the insertion points non-monotonic, which would map two entries to one index.
        merged[left + np.maximum.accumulate(low) - right_start[left]] = order[left]
        merged[merged < 0] = np.delete(order, left)
        order, run_length = merged, 2 * run_length
    return order


def _verify_lcp(sorted_symbols: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return whether each row shares exactly ``lcp`` leading symbols with the next and does not sort after it."""
    mismatches = sorted_symbols[:-1] != sorted_symbols[1:]
    mismatches[:, -1] = True
    rows = np.arange(len(lcp))
    return (mismatches.argmax(axis=1) == lcp) & (
        sorted_symbols[rows, lcp] <= sorted_symbols[rows + 1, lcp]
    )
