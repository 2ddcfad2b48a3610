"""Counter arrays too large for one machine: each partition fills a local array, and Spark sums them.

Counters saturate at two. Arrays are sparse, and their addresses are delta-encoded and compressed for the
shuffle. They are summed with a butterfly all-reduce: at each level a node splits its array into ``fan_out``
ranges, and each receiver sums the slices from ``fan_out`` nodes. After the last level a node holds one
range of the total. One bit per counter, set if the total is at least two, is then sent back along the same route.

A node therefore never holds much more than one partition's counters, and message size is the same for millions
of partitions as for ``fan_out``. Only the number of levels grows, logarithmically in the partition count.
"""

from dataclasses import dataclass
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from syncline.llm.batches import lengths_to_offsets, run_offsets

# ``size`` is the number of counters in a message. Null marks a context message, which is echoed to its sender.
MESSAGE_SCHEMA = "receiver int, sender int, size int, payload binary"
_ARROW_MESSAGE_SCHEMA = pa.schema(
    {
        "receiver": pa.int32(),
        "sender": pa.int32(),
        "size": pa.int32(),
        "payload": pa.binary(),
    }
)
_MAX_UINT64 = 2**64 - 1


class Counters(NamedTuple):
    """Sparse counter array: sorted ``addresses``, each a column of one or more 64-bit words, and their ``counts``."""

    addresses: np.ndarray
    counts: np.ndarray

    @classmethod
    def add_up(
        cls, addresses: np.ndarray, counts: np.ndarray | None = None
    ) -> tuple["Counters", np.ndarray]:
        """Sum ``counts`` (default 1) by address, capped at two. Return the array and each input's index in it."""
        order = (
            np.argsort(addresses[0])
            if len(addresses) == 1
            else np.lexsort(addresses[::-1])
        )
        bounds = run_offsets(*addresses.take(order, axis=1))
        inverse_indices = np.empty(len(order), np.int32)
        inverse_indices[order] = np.repeat(
            np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds)
        )
        totals = np.minimum(np.bincount(inverse_indices, counts), 2).astype(np.uint8)
        return cls(addresses.take(order[bounds[:-1]], axis=1), totals), inverse_indices


@dataclass(frozen=True)
class Butterfly:
    """All-reduce topology for arrays whose addresses have a first word of at most ``last_word``."""

    fan_out: int
    levels: int
    last_word: int

    @classmethod
    def joining(
        cls, n_partitions: int, max_fan_out: int, last_word: int = _MAX_UINT64
    ) -> "Butterfly":
        """Build a topology connecting ``n_partitions``, minimizing the number of levels and then the fan-out."""
        if max_fan_out < 2:
            raise ValueError("the fan-out must be at least 2")
        levels = next(
            levels for levels in count(1) if max_fan_out**levels >= n_partitions
        )
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**levels >= n_partitions),
            levels,
            last_word,
        )

    def send(self, sender: int, counters: Counters, level: int = 0) -> pa.Table:
        """Build one message per range. The receiver id is ``sender`` with this level's digit set to the range index."""
        span = min(self.last_word // self.fan_out**self.levels + 1, _MAX_UINT64)
        stride = self.fan_out ** (self.levels - 1 - level)
        range_ids = (
            (counters.addresses[0] // span).astype(np.int32) // stride % self.fan_out
        )
        bounds = run_offsets(range_ids)
        receivers = (
            sender + (range_ids[bounds[:-1]] - sender // stride % self.fan_out) * stride
        )
        slices = (
            np.vstack([rows[..., start:end] for rows in counters])
            for start, end in pairwise(bounds)
        )
        return _messages(
            sender, receivers, np.diff(bounds), [_pack(matrix) for matrix in slices]
        )

    def add_up(self, messages: DataFrame, level: int = 0) -> DataFrame:
        """Run the all-reduce and return the responses read by ``is_count_at_least_two`` and ``decode_context``."""

        def reduce_and_forward(inbox: pa.Table) -> pa.Table:
            return self.send(
                inbox["receiver"][0].as_py(), _sum(inbox.drop_null())[0], level + 1
            )

        def reduce_and_respond(inbox: pa.Table) -> pa.Table:
            total, inverse_indices = _sum(inbox.drop_null())
            return _build_responses(inbox, (total.counts > 1)[inverse_indices])

        def relay_responses(inbox: pa.Table, responses: pa.Table) -> pa.Table:
            return _build_responses(
                inbox, is_count_at_least_two(responses)[_sum(inbox.drop_null())[1]]
            )

        inboxes = messages.groupBy("receiver")
        if level == self.levels - 1:
            return inboxes.applyInArrow(reduce_and_respond, MESSAGE_SCHEMA)
        responses = self.add_up(
            inboxes.applyInArrow(reduce_and_forward, MESSAGE_SCHEMA), level + 1
        )
        return inboxes.cogroup(responses.groupBy("receiver")).applyInArrow(
            relay_responses, MESSAGE_SCHEMA
        )


def is_count_at_least_two(responses: pa.Table) -> np.ndarray:
    """Return a mask over the counters this node sent, in array order, that is true where the total is at least two."""
    messages = responses.drop_null().sort_by("sender").to_pylist()
    bits = (
        np.unpackbits(
            np.frombuffer(message["payload"], np.uint8), count=message["size"]
        )
        for message in messages
    )
    return np.concatenate([np.zeros(0, np.uint8), *bits]).view(bool)


def encode_context(sender: int, matrix: np.ndarray) -> pa.Table:
    """Encode an integer matrix as a context message, which is returned to ``sender`` with its responses."""
    return _messages(sender, [sender], [None], [_pack(matrix)])


def decode_context(responses: pa.Table) -> np.ndarray:
    return _unpack(responses.filter(responses["size"].is_null())["payload"][0].as_py())


def _sum(messages: pa.Table) -> tuple[Counters, np.ndarray]:
    matrix = np.hstack(
        [_unpack(payload.as_py()) for payload in messages["payload"]]
        or [np.zeros((2, 0), np.uint64)]
    )
    return Counters.add_up(matrix[:-1], matrix[-1].astype(np.uint8))


def _build_responses(inbox: pa.Table, bits: np.ndarray) -> pa.Table:
    """Build a response to each sender with the ``bits`` for its counters, passing through any context message."""
    requests = inbox.drop_null()
    senders = requests["sender"].to_numpy()
    sizes = requests["size"].to_numpy()
    payloads = [
        np.packbits(bits[start:end]).tobytes()
        for start, end in pairwise(lengths_to_offsets(sizes))
    ]
    responses = _messages(inbox["receiver"][0].as_py(), senders, sizes, payloads)
    return pa.concat_tables(
        [responses, inbox.filter(inbox["size"].is_null()).cast(_ARROW_MESSAGE_SCHEMA)]
    )


def _messages(
    sender: int,
    receivers: np.ndarray | list,
    sizes: np.ndarray | list,
    payloads: list[bytes],
) -> pa.Table:
    return pa.table(
        [receivers, [sender] * len(payloads), sizes, payloads],
        schema=_ARROW_MESSAGE_SCHEMA,
    )


def _pack(matrix: np.ndarray) -> bytes:
    """Delta-encode the first row and compress each row's byte planes separately, so zero high bytes compress well."""
    words = matrix.astype("<u8", order="C")
    words[0, 1:] = np.diff(words[0])
    stream = zstandard.ZstdCompressor(level=1).compressobj(words.nbytes)
    chunks = [bytes([len(words)])]
    for plane in (
        row[byte_index::8] for row in words.view(np.uint8) for byte_index in range(8)
    ):
        chunks += stream.compress(plane.tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, stream.flush()])


def _unpack(payload: bytes) -> np.ndarray:
    n_rows = payload[0]
    planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8)
    word_bytes = planes.reshape(n_rows, 8, len(planes) // (8 * n_rows)).transpose(
        0, 2, 1
    )
    matrix = word_bytes.copy().view("<u8")[..., 0]
    np.cumsum(matrix[0], out=matrix[0])
    return matrix
