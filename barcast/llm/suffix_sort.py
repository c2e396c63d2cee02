"""Sparse suffix sorting of a byte string using polynomial hashes.

Prefix hashes test substring equality in constant time, so a binary search finds the longest common
prefix (LCP) of two suffixes, and the next byte determines their order. A mergesort built on this
comparison vectorises all merges at each level with NumPy.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from barcast.llm.text import odd_constants

_HASH_BASES = odd_constants(8).tolist()


class SuffixArray(NamedTuple):
    """Sorted suffix indices (`order`) and each one's LCP length with its predecessor (`common`)."""

    order: np.ndarray
    common: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Assign the same class id to suffixes in a group that share their first `length` bytes."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.common < length)
        return class_ids


def powers(base: int, count: int) -> np.ndarray:
    """Return `base` raised to the powers 1 through `count`, modulo 2**64."""
    return np.cumprod(np.full(count, base, np.uint64))


def prefix_hashes(data: np.ndarray, base_powers: np.ndarray) -> np.ndarray:
    """Return the polynomial hash of `data[:i]` for each `i`, given the `powers` of the base."""
    hashes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * base_powers[: len(data)], out=hashes[1:])
    return hashes


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    groups: np.ndarray,
    bases: Iterable[int] = _HASH_BASES,
) -> SuffixArray:
    """Sort the suffixes of `data` at `starts`, truncated to `sizes` bytes, within each group.

    `groups` holds the offsets of consecutive groups of suffixes; `common` is -1 at the start of
    each group. The result is verified byte by byte. If a hash collision caused an incorrect order,
    the sort is retried with the next base in `bases`.
    """
    data = np.concatenate([data, np.zeros(sizes.max() + 1, np.uint8)])
    for base in bases:
        order = _mergesort(_HashedSuffixes(data, starts, sizes, base), groups)
        if (
            lcp := _compute_verified_lcp(data, starts, sizes, order, groups)
        ) is not None:
            return SuffixArray(order, lcp)
    raise ArithmeticError("the suffixes collide under every hash base")


class _HashedSuffixes:
    def __init__(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, base: int
    ):
        base_powers = powers(base, len(data))
        self.data = data
        self.starts = starts
        self.sizes = sizes
        self.sums = prefix_hashes(data, base_powers)
        self.scales = base_powers[starts]

    def agree(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Check whether the `length`-byte prefix hashes match after scaling to the same power."""
        start_a, start_b = self.starts[a], self.starts[b]
        hash_a = (self.sums[start_a + length] - self.sums[start_a]) * self.scales[b]
        return (
            hash_a
            == (self.sums[start_b + length] - self.sums[start_b]) * self.scales[a]
        )

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compare suffixes pairwise: negative if `a` sorts first, zero if equal, else positive."""
        signs = self.sizes[a] - self.sizes[b]
        min_sizes = np.minimum(self.sizes[a], self.sizes[b])
        mismatches = np.flatnonzero(~self.agree(a, b, min_sizes))
        a = a[mismatches]
        b = b[mismatches]
        high = min_sizes[mismatches]
        low = np.zeros_like(high)
        while (high - low > 1).any():
            middle = (low + high) // 2
            is_match = self.agree(a, b, middle)
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle)
        next_a = self.data[self.starts[a] + low]
        next_b = self.data[self.starts[b] + low]
        signs[mismatches] = next_a.astype(np.int64) - next_b
        return signs


def _mergesort(suffixes: _HashedSuffixes, groups: np.ndarray) -> np.ndarray:
    """Run a stable bottom-up mergesort, binary searching each suffix's rank in the other run."""
    group_sizes = np.diff(groups)
    start = np.repeat(groups[:-1], group_sizes)
    size = np.repeat(group_sizes, group_sizes)
    order = np.arange(groups[-1])
    position = order - start
    for width in (2**level for level in range(int(group_sizes.max() - 1).bit_length())):
        other_run = (position ^ width) & -width
        to_merge = np.flatnonzero(other_run < size)
        run_start = (start + other_run)[to_merge]
        low = run_start.copy()
        high = np.minimum(run_start + width, (start + size)[to_merge])
        in_right_run = (position[to_merge] & width) > 0
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            signs = suffixes.compare(order[middle], order[to_merge[active]])
            search_right = signs < in_right_run[active]
            low[active[search_right]] = middle[search_right] + 1
            high[active[~search_right]] = middle[~search_right]
        order[(start + (position & ~width))[to_merge] + low - run_start] = order[
            to_merge
        ]
    return order


def _compute_verified_lcp(
    data: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    order: np.ndarray,
    groups: np.ndarray,
) -> np.ndarray | None:
    """Return the exact LCP array, or `None` if `order` does not sort the suffixes correctly."""
    if not np.bincount(order, minlength=len(order)).all():
        return None
    starts, sizes = starts[order], sizes[order]
    windows = sliding_window_view(data, sizes.max() + 1)[starts]
    is_mismatch = windows[:-1] != windows[1:]
    is_mismatch[:, -1] = True
    min_sizes = np.minimum(sizes[:-1], sizes[1:])
    lcp = np.minimum(is_mismatch.argmax(axis=1), min_sizes)
    is_ascending = data[starts[:-1] + lcp] < data[starts[1:] + lcp]
    in_order = np.where(lcp < min_sizes, is_ascending, sizes[:-1] <= sizes[1:])
    in_order[groups[1:-1] - 1], lcp[groups[1:-1] - 1] = True, -1
    return np.r_[-1, lcp] if in_order.all() else None
