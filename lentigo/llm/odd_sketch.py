"""Shingling, MinHash signatures and odd sketches for fast Jaccard similarity estimation.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) is a bitmap in which every MinHash sample flips one
bit. Samples shared by two sets cancel in the XOR of their bitmaps, so its population count depends
only on their difference. The estimate is therefore most precise for similar sets.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from lentigo.llm.batches import list_array, lengths_to_offsets, mix64, word_hashes

SIGNATURE_SCHEMA = (
    "n_shingles long, fingerprint binary, bands array<long>, sketch binary"
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_CHUNK = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at
    least ``min_percent`` percent. With the defaults, a pair exactly at the threshold shares no LSH band with
    probability 2e-6, and is even less likely to fail the sketch filter, which allows ``sigmas`` standard
    deviations. At a similarity of 0.8, the false negative probability is 5e-9.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_samples: int = 512
    n_bands: int = 48
    band_rows: int = 5
    sketch_bits: int = 1024
    sigmas: float = 5.0

    def __post_init__(self):
        if self.n_bands * self.band_rows > self.n_samples or self.sketch_bits % 64:
            raise ValueError(
                "the bands must fit into the samples, and sketch_bits be a multiple of 64"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A text with too few words (but at least one) yields one shingle."""
        words, word_counts = word_hashes(texts)
        padding = self.shingle_words - 1
        padded = np.insert(words, np.repeat(np.cumsum(word_counts), padding), 0)
        shingles = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(self.shingle_words):
            shingles = (
                shingles * _HASH_MULTIPLIER + padded[shift : shift + len(shingles)]
            )
        shingles = mix64(shingles)
        sizes = np.maximum(word_counts - padding, word_counts > 0)
        return [
            _sorted_unique(shingles[start : start + size])
            for start, size in zip(lengths_to_offsets(word_counts + padding), sizes)
        ]

    def shingle_lists(self, texts: pa.Array) -> pa.ListArray:
        """Return ``shingle_sets`` as an Arrow list array."""
        shingle_sets = self.shingle_sets(texts)
        return list_array(
            np.concatenate(shingle_sets).view(np.int64),
            [len(shingles) for shingles in shingle_sets],
        )

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, 128-bit shingle set fingerprint, LSH bucket per band, and odd sketch."""
        shingle_sets = self.shingle_sets(texts)
        minhashes = self._samples(shingle_sets)
        bands = minhashes[:, : self.n_bands * self.band_rows].reshape(
            len(shingle_sets), self.n_bands, self.band_rows
        )
        columns = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "fingerprint": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            "bands": list_array(
                bands.sum(axis=2).view(np.int64).ravel(),
                np.full(len(shingle_sets), self.n_bands),
            ),
            "sketch": pa.array(map(bytes, self._fold(minhashes)), pa.binary()),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def estimate(self, hamming_distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(1 - 2 * hamming_distance / self.sketch_bits, 1e-9)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.n_samples) * np.log(parity_bias), 0
        )

    @property
    def least_estimate(self) -> float:
        """Minimum estimate for a candidate pair, allowing ``sigmas`` standard deviations for a pair at the threshold."""
        threshold = self.min_percent / 100
        load_factor = 4 * self.n_samples * (1 - threshold) / self.sketch_bits
        sampling_variance = (
            4
            * self.n_samples
            * threshold
            * (1 - threshold)
            * math.exp(-2 * load_factor)
        )
        collision_variance = (
            self.sketch_bits
            / 4
            * (1 - (1 + 2 * load_factor) * math.exp(-2 * load_factor))
        )
        expected_distance = self.sketch_bits / 2 * (1 - math.exp(-load_factor))
        return float(
            self.estimate(
                expected_distance
                + self.sigmas * math.sqrt(sampling_variance + collision_variance)
            )
        )

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        merged = np.sort(np.concatenate([left, right]))
        overlap = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * overlap >= self.min_percent * (len(merged) - overlap)

    def _samples(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash samples: the minimum under each permutation, hashed with the permutation id."""
        permutation_ids = np.arange(1, self.n_samples + 1, dtype=np.uint64)
        multipliers = mix64(permutation_ids).astype(np.uint32) | 1
        minima = np.full((len(shingle_sets), self.n_samples), 0xFFFFFFFF, np.uint32)
        for set_minima, shingles in zip(minima, shingle_sets):
            odd_hashes = shingles.astype(np.uint32)[:, None] | 1
            for start in range(0, len(odd_hashes), _SHINGLES_PER_CHUNK):
                np.minimum(
                    set_minima,
                    (odd_hashes[start : start + _SHINGLES_PER_CHUNK] * multipliers).min(
                        axis=0
                    ),
                    out=set_minima,
                )
        return mix64(permutation_ids << 32 | minima)

    def _fold(self, minhashes: np.ndarray) -> np.ndarray:
        n_bits = len(minhashes) * self.sketch_bits
        bit_positions = (minhashes % self.sketch_bits).astype(np.int64) + np.arange(
            0, n_bits, self.sketch_bits
        )[:, None]
        parity = (
            np.bincount(bit_positions.ravel(), minlength=n_bits).astype(np.uint8) & 1
        )
        return np.packbits(parity.reshape(len(minhashes), self.sketch_bits), axis=1)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
