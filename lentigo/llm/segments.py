"""Split texts into minimizer-keyed segments so that identical byte windows can be shuffled to the same task.

A window's *anchor* is its minimizer: the fixed-length substring with the smallest hash. Identical windows
have the same anchor at the same offset. Consecutive windows usually share an anchor, and each such run
forms a *segment*, which is shuffled as one record instead of one record per window.
"""

import math
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lentigo.llm.batches import (
    eight_byte_windows,
    lengths_to_offsets,
    concat_ranges,
    runs,
    mix64,
)

# Segment fields: key, offset of the first window, window count, and anchor offset within the segment.
SEGMENT_DTYPE = np.dtype(
    [("key", "<i8"), ("start", "<i4"), ("n_windows", "<i2"), ("lead", "<i2")]
)

_POSITION_BITS = 17
_WINDOWS_PER_CHUNK = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Segmenter:
    """Builds segments for windows of ``window`` bytes. Keys hold a bucket id in the upper 32 bits and a hash in the lower."""

    window: int
    n_buckets: int

    @property
    def anchor(self) -> int:
        """The anchor length: long enough to make chance matches rare, short enough for many windows to share one."""
        return max(8, math.ceil(0.55 * self.window))

    @property
    def reach(self) -> int:
        """The maximum number of windows in a segment."""
        return self.window - self.anchor + 1

    @property
    def record(self) -> np.dtype:
        """The dtype of a shuffle record: the segment fields, the document id and the zero-padded bytes."""
        return np.dtype(
            [
                *SEGMENT_DTYPE.descr,
                ("document", "<i8"),
                ("bytes", "u1", self.window + self.reach - 1),
            ]
        )

    def places(
        self, data: bytes, lengths: np.ndarray, text_mask: np.ndarray
    ) -> np.ndarray:
        """Return the segments of the concatenated texts selected by ``text_mask``. Each window is in exactly one."""
        text_offsets = lengths_to_offsets(lengths)
        byte_windows = eight_byte_windows(data)
        n_windows = len(data) - self.window + 1
        segment_chunks = [np.empty(0, SEGMENT_DTYPE)]
        for chunk_start in range(0, n_windows, _WINDOWS_PER_CHUNK):
            n_anchors = (
                min(_WINDOWS_PER_CHUNK, n_windows - chunk_start) + self.reach - 1
            )
            hashes = _hash_substrings(
                byte_windows, slice(chunk_start, chunk_start + n_anchors), self.anchor
            )
            minimizer_positions = _sliding_argmin(hashes, self.reach)
            run_starts, run_lengths = runs(minimizer_positions)
            anchors = minimizer_positions[run_starts].astype(np.int64)
            text_indices = (
                np.searchsorted(text_offsets, chunk_start + anchors, "right") - 1
            )
            start = np.maximum(chunk_start + run_starts, text_offsets[text_indices])
            stop = np.minimum(
                chunk_start + run_starts + run_lengths,
                text_offsets[text_indices + 1] - self.window + 1,
            )
            segments = _build_segment_records(
                self._keys(hashes[anchors]),
                start,
                stop - start,
                chunk_start + anchors - start,
            )
            segment_chunks.append(segments[(stop > start) & text_mask[text_indices]])
        return np.concatenate(segment_chunks)

    def single_windows(self, data: bytes, segments: np.ndarray) -> np.ndarray:
        """Explode ``segments`` into one segment per window, keyed by the whole window's hash instead of its anchor."""
        starts = concat_ranges(segments["start"], segments["n_windows"])
        return _build_segment_records(
            self._keys(_hash_substrings(eight_byte_windows(data), starts, self.window)),
            starts,
            1,
            0,
        )

    def records(
        self, data: bytes, segments: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Build shuffle records by adding document ids and bytes to ``segments``."""
        records = np.empty(len(segments), self.record)
        records[list(SEGMENT_DTYPE.names)], records["document"] = segments, doc_ids
        width = self.window + self.reach - 1
        padded = np.frombuffer(data + bytes(width), np.uint8)
        in_segment = np.arange(width) < segments["n_windows"][:, None] + (
            self.window - 1
        )
        records["bytes"] = (
            sliding_window_view(padded, width)[segments["start"]] * in_segment
        )
        return records

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        mixed = mix64(hashes)
        return ((mixed >> 32) % self.n_buckets << 32 | mixed & 0xFFFFFFFF).view(
            np.int64
        )


def _build_segment_records(
    key: np.ndarray,
    start: np.ndarray,
    n_windows: np.ndarray | int,
    anchor_offset: np.ndarray | int,
) -> np.ndarray:
    segments = np.empty(len(key), SEGMENT_DTYPE)
    segments["key"], segments["start"], segments["n_windows"], segments["lead"] = (
        key,
        start,
        n_windows,
        anchor_offset,
    )
    return segments


def _hash_substrings(
    byte_windows: np.ndarray, starts: slice | np.ndarray, length: int
) -> np.ndarray:
    """Hash the ``length`` bytes at each start offset, eight bytes at a time."""
    hashes = byte_windows[length - 8 :][starts] * _HASH_MULTIPLIER
    for offset in range(0, length - 8, 8):
        hashes ^= hashes >> 32
        hashes += byte_windows[offset:][starts]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``width`` hashes, comparing upper bits only. Ties go to the leftmost."""
    minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima & ((1 << _POSITION_BITS) - 1)
