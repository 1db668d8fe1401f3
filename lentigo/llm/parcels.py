"""Batching of many small fixed-width records into messages for shuffling, with one row per sender and address.

Large messages are compressed in columnar layout. Small ones are uncompressed slices of a single buffer and are
never processed individually in Python, so the per-record cost stays bounded regardless of the number of addresses.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from lentigo.llm.batches import binary_array, lengths_to_offsets, runs

MESSAGE_SCHEMA = "address long, sender long, n_compressed long, records binary"
MIN_RECORDS_TO_COMPRESS = 64


def pack(records: np.ndarray, addresses: np.ndarray, sender: int) -> pa.Table:
    """Serialize records into one ``MESSAGE_SCHEMA`` row per address. ``n_compressed`` is the record count if compressed, else 0."""
    order = np.argsort(addresses, kind="stable")
    records, (starts, sizes) = records.take(order), runs(addresses[order])
    should_compress = sizes >= MIN_RECORDS_TO_COMPRESS
    compressed = [
        _compress(records[start : start + size])
        for start, size in zip(starts[should_compress], sizes[should_compress])
    ]
    uncompressed = binary_array(records.tobytes(), sizes * records.itemsize)
    return pa.table(
        {
            "address": addresses[order[starts]],
            "sender": np.full(len(starts), sender),
            "n_compressed": sizes * should_compress,
            "records": pc.replace_with_mask(
                uncompressed, should_compress, pa.array(compressed, pa.binary())
            ),
        }
    )


def unpack(messages: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages and return their records along with each record's sender."""
    uncompressed, compressed = (
        messages.filter(predicate)
        for predicate in (pc.field("n_compressed") == 0, pc.field("n_compressed") > 0)
    )
    uncompressed_sizes = (
        pc.binary_length(uncompressed["records"]).to_numpy() // dtype.itemsize
    )
    sizes = np.concatenate([compressed["n_compressed"].to_numpy(), uncompressed_sizes])
    starts = lengths_to_offsets(sizes)
    records = np.empty(starts[-1], dtype)
    for payload, start, size in zip(compressed["records"], starts, sizes):
        data = zstandard.decompress(payload.as_py())
        for name, (field_dtype, offset) in dtype.fields.items():
            records[name][start : start + size] = np.frombuffer(
                data, field_dtype, size, offset * size
            )
    records[starts[len(compressed)] :] = np.frombuffer(
        b"".join(uncompressed["records"].to_numpy()), dtype
    )
    return records, np.repeat(
        np.concatenate(
            [compressed["sender"].to_numpy(), uncompressed["sender"].to_numpy()]
        ),
        sizes,
    )


def _compress(records: np.ndarray) -> bytes:
    return zstandard.compress(
        b"".join(records[name].tobytes() for name in records.dtype.names), 1
    )
