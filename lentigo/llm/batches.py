"""Helpers for operators that process Arrow batches of text on executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from lentigo.workspace import ship_package

MAX_CHUNK_BYTES = 1 << 20
MAX_CHUNK_ROWS = 2048


def text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to size-limited chunks of texts, which must be non-null."""
    ship_package(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    return arrow_udf(apply, return_type)


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of at most ``MAX_CHUNK_ROWS`` texts and ``max_bytes``. An oversized text gets its own chunk."""
    costs = np.maximum(pc.binary_length(texts).to_numpy(), max_bytes // MAX_CHUNK_ROWS)
    return (texts[chunk_slice] for chunk_slice in slice_by_budget(costs, max_bytes))


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices that each cost at most ``budget`` or contain a single item."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts, counts = runs(sorted_values)
    return sorted_values[starts], counts


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def binary_array(data: bytes, lengths: np.ndarray) -> pa.BinaryArray:
    """Split ``data`` into byte strings of the given lengths, without copying."""
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the raw UTF-8 bytes of each text, without decoding."""
    return texts.cast(pa.large_binary()).to_pylist()


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Return all 64-bit word hashes and each text's word count."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, utf8_bytes(encoded.dictionary)), np.uint64
    )
    return hashes[encoded.indices.to_numpy()[is_word]], np.diff(
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    )


def eight_byte_windows(data: bytes) -> np.ndarray:
    """Return the 8-byte sliding window at each offset as a little-endian integer, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
