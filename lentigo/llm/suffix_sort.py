"""Suffix sorting with merge sort and polynomial prefix hashes.

Two suffixes are compared by binary searching for their longest common extension, with one hash comparison
per step, and then comparing the next byte. A hash collision can make different strings compare equal, so
the sorted order is verified against the bytes, and the sort is retried with another base if it is wrong.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lentigo.llm.batches import runs

# Odd bases for the polynomial hash modulo 2**64, tried in order.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)


def equal_suffix_classes(
    rows: np.ndarray,
    row: np.ndarray,
    column: np.ndarray,
    depth: int,
    groups: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes ``rows[row, column:]`` of a byte matrix by their first ``depth`` bytes, within groups.

    Equal values in ``groups`` must be contiguous. Returns the suffix array and an equivalence class id for each
    entry. A class is a run of suffixes in one group whose first ``depth`` bytes are verified to be equal.
    """
    prefixes = sliding_window_view(rows, depth, axis=1)
    same_group = groups[1:] == groups[:-1]
    for base in BASES:
        order = _merge_sort(_HashedSuffixes(rows, row, column, depth, base), groups)
        sorted_prefixes = prefixes[row[order], column[order]]
        first_mismatch = (sorted_prefixes[:-1] != sorted_prefixes[1:]).argmax(axis=1)[
            :, None
        ]
        prev_bytes, next_bytes = (
            np.take_along_axis(side, first_mismatch, 1)[:, 0]
            for side in (sorted_prefixes[:-1], sorted_prefixes[1:])
        )
        if not (same_group & (prev_bytes > next_bytes)).any():
            return order, np.concatenate(
                [[0], np.cumsum(~same_group | (prev_bytes != next_bytes))]
            )
    raise RuntimeError(
        "the prefix hashes of two different suffixes collide under every base"
    )


class _HashedSuffixes:
    """Suffixes of the rows of a byte matrix, truncated to ``depth`` bytes, with precomputed prefix hashes per row."""

    def __init__(
        self,
        rows: np.ndarray,
        row: np.ndarray,
        column: np.ndarray,
        depth: int,
        base: int,
    ):
        n_rows, width = rows.shape
        hashes = np.zeros((width + 1, n_rows), np.uint64)
        for length, next_bytes in enumerate(np.ascontiguousarray(rows.T)):
            hashes[length + 1] = hashes[length] * np.uint64(base) + next_bytes
        self.hashes = hashes.T.ravel()
        self.bytes = np.pad(rows, ((0, 0), (0, 1))).ravel()
        self.powers = np.array(
            [pow(base, length, 1 << 64) for length in range(depth + 1)], np.uint64
        )
        self.starts = row * (width + 1) + column
        self.depth = depth

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each suffix in ``left`` sorts strictly before the corresponding suffix in ``right``."""
        a, b = self.starts[left], self.starts[right]
        result = ~self._agree(a, b, self.depth)
        unequal_idx = np.flatnonzero(result)
        a, b = a[unequal_idx], b[unequal_idx]
        # Invariant: the first mismatch is within the next `span` bytes. a and b advance over the common extension.
        span = self.depth
        while span > 1:
            half = span // 2
            advance = self._agree(a, b, half) * half
            a, b, span = a + advance, b + advance, span - half
        result[unequal_idx] = self.bytes[a] < self.bytes[b]
        return result

    def _agree(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        end_hashes = self.hashes[length:]
        return (
            end_hashes[a] - end_hashes[b]
            == (self.hashes[a] - self.hashes[b]) * self.powers[length]
        )


def _merge_sort(suffixes: _HashedSuffixes, groups: np.ndarray) -> np.ndarray:
    """Sort all groups at once with a stable bottom-up merge sort, and return the sorted indices.

    Each item in a right run is ranked against the left run by binary search, and the left run fills
    the remaining slots.
    """
    order = np.arange(len(groups))
    starts, sizes = runs(groups)
    slots = order.copy()
    rank = order - np.repeat(starts, sizes)
    group_size = np.repeat(sizes, sizes)
    width = 1
    while (unsorted := group_size > width).any():
        slots = slots[unsorted]
        rank = rank[unsorted]
        group_size = group_size[unsorted]
        items, is_left = order[slots], rank & width == 0
        right_idx = np.flatnonzero(~is_left)
        right_items = items[right_idx]
        left_start = right_idx - rank[right_idx] % (2 * width)
        insertion_points = np.zeros(len(right_idx), np.int64)
        for step in [*(width >> shift for shift in range(1, width.bit_length())), 1]:
            insertion_points += step * ~suffixes.precedes(
                right_items, items[left_start + insertion_points + step - 1]
            )
        is_free = np.ones(len(slots), bool)
        is_free[right_idx - width + insertion_points] = False
        if np.count_nonzero(is_free) != np.count_nonzero(is_left):
            # Only a hash collision can assign two items to the same slot. Verification will reject this order.
            return order
        order[slots[~is_free]], order[slots[is_free]] = right_items, items[is_left]
        width *= 2
    return order
