from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from syncline.llm.counters import (
    Butterfly,
    Counters,
    encode_context,
    is_count_at_least_two,
    decode_context,
)


@pytest.mark.parametrize(
    ("n_parts", "fan_out", "n_words"), [(1, 2, 2), (7, 8, 1), (7, 3, 2), (19, 3, 1)]
)
def test_each_partition_receives_global_duplicate_flags(
    spark, n_parts, fan_out, n_words
):
    rng = np.random.default_rng(n_parts)
    network = Butterfly.joining(n_parts, fan_out)
    address_pool = rng.integers(0, 2**64, (n_words, 150 * n_parts), np.uint64)
    address_pool[0, :20], address_pool[0, 20:40] = 0, 2**64 - 1
    # Every fourth partition is empty.
    partitions = [
        rng.choice(address_pool, 200 * (partition_id % 4 != 1), axis=1)
        for partition_id in range(n_parts)
    ]
    global_counts = Counter(
        tuple(address) for addresses in partitions for address in addresses.T
    )

    messages = []
    for partition_id, addresses in enumerate(partitions):
        counters, counter_indices = Counters.add_up(addresses)
        messages += [
            network.send(partition_id, counters),
            encode_context(partition_id, counter_indices[None]),
        ]
    assert max(map(len, messages)) <= fan_out
    responses = network.add_up(
        spark.createDataFrame(pa.concat_tables(messages).combine_chunks())
    ).toArrow()

    for partition_id, addresses in enumerate(partitions):
        received = responses.filter(pc.field("receiver") == partition_id)
        assert is_count_at_least_two(received)[
            decode_context(received)[0]
        ].tolist() == [global_counts[tuple(address)] > 1 for address in addresses.T]


def test_rejects_fan_out_below_two():
    with pytest.raises(ValueError, match="at least 2"):
        Butterfly.joining(5, 1)
