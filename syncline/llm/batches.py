"""Arrow and numpy helpers for the code that runs inside tasks."""

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

# Intermediate arrays are several times the size of the input text, so tasks process it in small slices.
SLICE_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to ``SLICE_BYTES``. The JVM and Python both hold several copies of a batch."""
    previous = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, str(SLICE_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, previous)


def release_memory() -> None:
    """Return freed memory to the OS. Spark reuses its workers, and allocators retain memory between tasks."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(ctypes.c_size_t(0))


def with_memory_release(task: BatchTask) -> BatchTask:
    """Wrap ``task`` to release unused memory before and after it runs."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from task(batches)
        release_memory()

    return wrapper


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of rows with equal ``keys``, in the same format as ``lengths_to_offsets``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Group non-null texts into slices of about ``target_bytes`` bytes. A longer text is never split."""
    bounds = run_offsets(
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // target_bytes
    ).tolist()
    return map(slice, bounds, bounds[1:])


def split_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into binary values at ``offsets``, which are measured in elements rather than bytes."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and their offsets."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    binary = values.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value, hashing each distinct value only once."""
    encoded = values.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """Whitespace-delimited words of a batch of texts, stored as spans of the concatenated bytes."""

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # The words of text i are in the range [word_offsets[i], word_offsets[i + 1]).
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, byte_offsets = flatten_bytes(texts.fill_null(""))
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    def __len__(self) -> int:
        return len(self.starts)

    def values(self) -> pa.Array:
        gaps_and_words = split_binary(
            self.data, np.append(0, np.column_stack([self.starts, self.ends]))
        )
        return gaps_and_words.take(np.arange(1, 2 * len(self), 2))

    def per_word(self, per_text: np.ndarray) -> np.ndarray:
        return np.repeat(per_text, np.diff(self.word_offsets))
