"""Sort suffixes with mergesort, comparing them by polynomial prefix hashes.

Binary search over two suffixes' prefix hashes finds their longest common prefix (LCP), and the next
byte orders them, so a comparison takes logarithmic time. A hash collision could give a wrong order,
so the result is verified against the raw bytes and the sort is retried with a new base on failure.
"""

from itertools import count

import numpy as np

_PRIME = 2**31 - 1


def _powers(attempt: int, depth: int) -> np.ndarray:
    base = pow(48_271, attempt + 2, _PRIME)
    return np.array(
        [pow(base, exponent + 1, _PRIME) for exponent in range(depth)], np.uint32
    )


class _HashedSuffixes:
    """Suffix bytes with prefix hashes for vectorised pairwise comparison."""

    def __init__(self, suffixes: np.ndarray, attempt: int):
        self._depth = suffixes.shape[1]
        self._bytes = suffixes.ravel()
        hashes = np.cumsum(
            suffixes * _powers(attempt, self._depth), axis=1, dtype=np.uint32
        )
        self._prefixes = hashes.ravel()
        self._wholes = hashes[:, -1].copy()

    def compare(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's three-way comparison (negative if a sorts first) and LCP length."""
        signs = np.zeros(len(a), np.int16)
        lcp = np.full(len(a), self._depth)
        unequal = np.flatnonzero(self._wholes[a] != self._wholes[b])
        a = a[unequal] * self._depth
        b = b[unequal] * self._depth
        n_matched = np.zeros(len(unequal), np.int64)
        for bit in reversed(
            range((self._depth - 1).bit_length() if len(unequal) else 0)
        ):
            probe = np.minimum(n_matched + (1 << bit), self._depth) - 1
            is_match = self._prefixes[a + probe] == self._prefixes[b + probe]
            n_matched = np.where(is_match, probe + 1, n_matched)
        signs[unequal] = (
            self._bytes[a + n_matched].astype(np.int16) - self._bytes[b + n_matched]
        )
        lcp[unequal] = n_matched
        return signs, lcp


def _mergesort(suffixes: _HashedSuffixes, group_sizes: np.ndarray) -> np.ndarray:
    """Run bottom-up mergesort on all groups at once, placing each suffix by binary search."""
    size = np.repeat(group_sizes, group_sizes)
    group_start = np.repeat(np.cumsum(group_sizes) - group_sizes, group_sizes)
    order = np.arange(len(size))
    indices = np.arange(len(size))
    width = 1
    while len(indices := indices[size[indices] > width]):
        start = group_start[indices]
        suffix_ids = order[indices]
        offset = indices - start
        is_right = (offset & width) > 0
        other_start = start + ((offset & -width) ^ width)
        low = other_start.copy()
        high = np.minimum(other_start + width, start + size[indices])
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            signs, _ = suffixes.compare(order[middle], suffix_ids[active])
            # Keep the sort stable: on ties, suffixes from the left run come first.
            sorts_before = signs < is_right[active]
            low[active[sorts_before]] = middle[sorts_before] + 1
            high[active[~sorts_before]] = middle[~sorts_before]
            active = active[low[active] < high[active]]
        order[start + (offset & ~width) + (low - other_start)] = suffix_ids
        width *= 2
    return order


def _verify_suffix_order(
    suffixes: np.ndarray, a: np.ndarray, b: np.ndarray, lcp: np.ndarray
) -> bool:
    """Check against the raw bytes that each pair has suffix a <= b and the given LCP length."""
    lower, upper = suffixes[a], suffixes[b]
    pairs = np.arange(len(a))
    first_mismatch = (lower != upper).argmax(axis=1)
    lower_byte = lower[pairs, first_mismatch]
    upper_byte = upper[pairs, first_mismatch]
    actual_lcp = np.where(lower_byte == upper_byte, suffixes.shape[1], first_mismatch)
    return bool(np.all(lower_byte <= upper_byte)) and np.array_equal(lcp, actual_lcp)


def sort_suffixes(
    suffixes: np.ndarray, group_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array for each group of consecutive rows.

    Each row holds a suffix's bytes, truncated to the comparison depth. The LCP array counts the
    leading bytes each sorted suffix shares with its predecessor, and is -1 at the start of a group.
    """
    suffixes = np.ascontiguousarray(suffixes)
    successors = np.delete(
        np.arange(len(suffixes)), np.cumsum(group_sizes) - group_sizes
    )
    for attempt in count():
        hashed = _HashedSuffixes(suffixes, attempt)
        order = _mergesort(hashed, group_sizes)
        adjacent_pairs = order[successors - 1], order[successors]
        _, pair_lcp = hashed.compare(*adjacent_pairs)
        is_permutation = np.bincount(order, minlength=len(order)).all()
        if is_permutation and _verify_suffix_order(suffixes, *adjacent_pairs, pair_lcp):
            lcp = np.full(len(order), -1)
            lcp[successors] = pair_lcp
            return order, lcp
