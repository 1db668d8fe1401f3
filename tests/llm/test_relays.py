from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from lentigo.llm.parcels import pack, unpack
from lentigo.llm.relays import ShuffleRouter
from lentigo.workspace import ship_package

MESSAGE_DTYPE = np.dtype([("to", "<i8")])
FAN_OUT = 6


def pack_messages_to_all(sender: int, addresses: np.ndarray) -> pa.Table:
    return pack(addresses.view(MESSAGE_DTYPE), addresses, sender)


@pytest.mark.parametrize(("n", "n_relays"), [(30, 1), (200, 2)])
def test_delivers_messages_exactly_once_with_row_count_linear_in_senders(
    spark, n, n_relays
):
    ship_package(spark)
    router = ShuffleRouter(n, FAN_OUT)
    addresses = np.arange(n) << 33
    sent = pa.concat_tables(
        router.send(pack_messages_to_all(sender, addresses)) for sender in range(n)
    )
    delivered = router.deliver(
        spark.createDataFrame(sent.combine_chunks()), 4
    ).toArrow()
    assert router.n_relays == n_relays
    assert max(len(sent), len(delivered)) <= FAN_OUT * n
    assert max(Counter(sent["address"].to_pylist()).values()) <= 3 * FAN_OUT
    for address in addresses.tolist():
        messages, senders = unpack(
            router.open(delivered.filter(pc.field("address") == address)), MESSAGE_DTYPE
        )
        assert (set(messages["to"].tolist()), sorted(senders)) == (
            {address},
            list(range(n)),
        )


def test_routes_directly_when_address_count_is_within_fan_out():
    router = ShuffleRouter(FAN_OUT, FAN_OUT)
    packed_messages = pack_messages_to_all(0, np.arange(FAN_OUT))
    assert router.open(router.send(packed_messages)) is packed_messages


def test_empty_input_sends_no_messages():
    router = ShuffleRouter(100, FAN_OUT)
    assert len(router.open(router.send(pack_messages_to_all(0, np.arange(0))))) == 0
