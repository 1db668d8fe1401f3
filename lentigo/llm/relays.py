"""Route messages through a multi-hop shuffle, avoiding one shuffle row per (sender, destination address) pair.

Each sender groups its messages into at most about ``FAN_OUT`` batches, one per hash bucket of addresses, and sends
each batch to a relay for that bucket. Relays regroup by progressively smaller buckets, and the last hop groups by
address. Each hop has about as many relays as there are addresses, so a relay holds about as much data as an average
address, and the hop's row count grows only with the number of senders. Every hop shuffles all messages once, and the
number of hops is logarithmic in the number of addresses, with the fan-out as the base.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from lentigo.llm.batches import runs, mix64

FAN_OUT = 1024


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes messages to ``n_addresses`` destinations. Senders call ``send``, the job ``deliver``, and receivers ``open``.

    With at most ``fan_out`` addresses no relay is needed, and all three methods return their input unchanged.
    """

    n_addresses: int
    fan_out: int = FAN_OUT

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    @property
    def n_relays(self) -> int:
        """The number of relays each message passes through."""
        return next(n for n in range(64) if self.fan_out ** (n + 1) >= self.n_addresses)

    def send(self, messages: pa.Table) -> pa.Table:
        """Batch one sender's messages into shuffle rows with the same columns."""
        return (
            self._sacks(messages, messages["sender"][0].as_py(), 0)
            if self.n_relays and len(messages)
            else messages
        )

    def deliver(self, df: DataFrame, n_tasks: int) -> DataFrame:
        """Shuffle the rows from ``send`` through every relay hop, after which ``address`` is the final destination."""
        for hop in range(1, self.n_relays + 1):
            by_relay = df.repartition(n_tasks, "address").groupBy("address")
            df = by_relay.applyInArrow(self._relay(hop), df.schema)
        return df

    def open(self, batches: pa.Table) -> pa.Table:
        """Deserialize delivered rows back into the original messages."""
        if not self.n_relays or not len(batches):
            return batches
        payloads = (
            zstandard.decompress(payload.as_py()) for payload in batches["records"]
        )
        return pa.concat_tables(
            pa.ipc.open_stream(payload).read_all() for payload in payloads
        ).combine_chunks()

    def _relay(self, hop: int) -> Callable[[pa.Table], pa.Table]:
        return lambda batches: self._sacks(
            self.open(batches), batches["address"][0].as_py(), hop
        )

    def _next_stops(
        self, addresses: np.ndarray, source_id: int, hop: int
    ) -> np.ndarray:
        if hop == self.n_relays:
            return addresses
        n_buckets = self.fan_out ** (hop + 1)
        buckets = mix64(addresses.astype(np.uint64)) % n_buckets
        relay_indices = mix64(
            buckets + mix64(np.array([source_id], np.uint64))
        ) % math.ceil(self.n_addresses / n_buckets)
        return (buckets + relay_indices * n_buckets).astype(np.int64)

    def _sacks(self, messages: pa.Table, source_id: int, hop: int) -> pa.Table:
        next_hops = self._next_stops(messages["address"].to_numpy(), source_id, hop)
        order = np.argsort(next_hops, kind="stable")
        messages, (starts, sizes) = messages.take(order), runs(next_hops[order])
        payloads = [
            _serialize_messages(messages.slice(start, size))
            for start, size in zip(starts, sizes, strict=True)
        ]
        header_cols = dict(
            zip(messages.column_names, messages.take(starts).columns, strict=True)
        )
        return pa.table(
            header_cols | {"address": next_hops[order[starts]], "records": payloads}
        )


def _serialize_messages(messages: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, messages.schema) as stream:
        stream.write_table(messages)
    return zstandard.compress(sink.getvalue().to_pybytes(), 1)
