"""Binary quantization of unit vectors with unbiased inner-product estimates, and LSH cells for candidate search.

The codes follow Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound", and
the LSH scheme follows Andoni et al., "Practical and Optimal LSH for Angular Distance".
"""

import math
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np

# Standard errors from an estimate to its upper bound. The false negative rate at the threshold is 3 in 100,000.
CONFIDENCE_Z_SCORE = 4.0
ROWS_PER_CELL = 512

_SEED = 20_240_613
_QUANTIZATION_MIDPOINT = 7.5
_MIN_CELLS = 128
_MAX_DIRECTIONS = 128
_SIMULATED_PAIRS = 10_000


@dataclass(frozen=True)
class Codes:
    """RaBitQ codes for vectors of the same dimension, stored as a structured array.

    Each vector is randomly rotated. ``signs`` identifies the nearest hypercube vertex, and the correction ``factor``
    is the cosine similarity to that vertex. For use as the query side of a pair, the vector is also stochastically
    rounded to 16 ``levels`` spaced ``step`` apart. This takes five bits per dimension in total, and the estimate is
    unbiased over the rotation and the rounding.
    """

    records: np.ndarray

    @classmethod
    def of_units(cls, unit_vectors: np.ndarray, seed: int = _SEED) -> "Codes":
        """Encode the rows of a matrix, which must have unit norm."""
        rotation, dither = _random_rotation(unit_vectors.shape[1], seed)
        rotated = unit_vectors @ rotation
        records = np.zeros(len(unit_vectors), _code_dtype(len(dither)))
        records["signs"] = np.packbits(rotated > 0, axis=1)
        records["factor"] = abs(rotated).sum(axis=1) / math.sqrt(len(dither))
        records["step"] = abs(rotated).max(axis=1) / _QUANTIZATION_MIDPOINT
        levels = (
            (rotated / records["step"][:, None] + _QUANTIZATION_MIDPOINT + dither)
            .clip(0, 15)
            .astype(np.uint8)
        )
        records["levels"] = (
            levels[:, : len(dither) // 2] << 4 | levels[:, len(dither) // 2 :]
        )
        return cls(records)

    @classmethod
    def of_bytes(cls, packed: np.ndarray) -> "Codes":
        """Deserialize codes from the output of ``as_bytes``."""
        n_bits = (packed.shape[1] - _code_dtype(0).itemsize) * 8 // 5
        return cls(packed.view(_code_dtype(n_bits))[:, 0])

    def as_bytes(self) -> np.ndarray:
        """Serialize each code as one row of bytes."""
        return self.records[:, None].view(np.uint8)

    def estimates(self, queries: "Codes") -> np.ndarray:
        """Estimate the pairwise cosine similarities between these vectors and ``queries``."""
        signs = np.unpackbits(self.records["signs"], axis=1).astype(np.float32) * 2 - 1
        levels = np.hstack(
            [queries.records["levels"] >> 4, queries.records["levels"] & 15]
        ).astype(np.float32)
        inner_products = (
            signs @ (levels - _QUANTIZATION_MIDPOINT).T * queries.records["step"]
        )
        return inner_products / (
            math.sqrt(signs.shape[1]) * self.records["factor"][:, None]
        )

    def may_reach(self, queries: "Codes", threshold: float) -> np.ndarray:
        """Flag pairs whose cosine upper confidence bound reaches ``threshold``, given both quantization errors."""
        factor = self.records["factor"][:, None]
        n_bits = 8 * self.records["signs"].shape[1]
        variance = (1 - factor**2) * (
            (1 - threshold**2) / (n_bits - 1)
        ) + queries.records["step"] ** 2 / 4
        shortfall = np.maximum(threshold - self.estimates(queries), 0)
        return (shortfall * (factor / CONFIDENCE_Z_SCORE)) ** 2 <= variance


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Independent hash tables that each partition ``n_rows`` unit vectors into cells of about ``ROWS_PER_CELL``.

    Each hash selects the nearest of a set of random directions and their negations, and a cell id concatenates
    ``depth`` hashes. The number of tables is chosen so that two vectors with similarity ``cosine`` collide in no
    table with probability at most ``miss_chance``.
    """

    n_rows: int
    cosine: float
    miss_chance: float

    @cached_property
    def shape(self) -> tuple[int, int, int]:
        """The number of tables, hashes per table (depth) and directions per hash."""
        n_cells = max(self.n_rows / ROWS_PER_CELL, _MIN_CELLS)
        depth = math.ceil(math.log(n_cells, 2 * _MAX_DIRECTIONS))
        n_directions = math.ceil(n_cells ** (1 / depth) / 2)
        # In any dimension, two vectors' projections onto a Gaussian direction are normal with correlation ``cosine``.
        first, noise = np.random.default_rng(_SEED).standard_normal(
            (2, _SIMULATED_PAIRS, n_directions)
        )
        second = self.cosine * first + math.sqrt(1 - self.cosine**2) * noise
        collision_prob = (
            np.count_nonzero(_nearest_direction(first) == _nearest_direction(second))
            / (_SIMULATED_PAIRS + 1)
        ) ** depth
        return (
            math.ceil(math.log(self.miss_chance) / math.log1p(-collision_prob)),
            depth,
            n_directions,
        )

    def of_units(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id in each hash table."""
        _, depth, n_directions = self.shape
        projections = unit_vectors.astype(np.float32) @ _random_directions(
            unit_vectors.shape[1], math.prod(self.shape)
        )
        hashes = _nearest_direction(projections.reshape(len(unit_vectors), *self.shape))
        return (hashes @ (2 * n_directions) ** np.arange(depth)).astype(np.int32)


def _code_dtype(n_bits: int) -> np.dtype:
    packed_fields = [("signs", "u1", (n_bits // 8,)), ("levels", "u1", (n_bits // 2,))]
    return np.dtype([("factor", "<f4"), ("step", "<f4"), *packed_fields])


@lru_cache(maxsize=4)
def _random_rotation(length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a uniformly random isometry into the next multiple of 64 dimensions, and a dither per dimension."""
    rng = np.random.default_rng([seed, length])
    n_bits = 64 * math.ceil(length / 64)
    q, r = np.linalg.qr(rng.standard_normal((n_bits, length)))
    return (q * np.sign(r.diagonal())).T, rng.random(n_bits)


@lru_cache(maxsize=4)
def _random_directions(length: int, n: int) -> np.ndarray:
    return np.random.default_rng([_SEED, length, n]).standard_normal(
        (length, n), np.float32
    )


def _nearest_direction(projections: np.ndarray) -> np.ndarray:
    return np.concatenate([projections, -projections], axis=-1).argmax(axis=-1)
