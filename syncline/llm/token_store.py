"""On-disk token id storage, with one zstandard frame per document and a shared compression dictionary.

Separate frames let a reader fetch one document with one small read, and the dictionary makes up for the
poor compression of short frames. A store is a directory with this layout:

- ``manifest.json``: the id type, the tokenizer's and the dictionary's SHA-256, and the data directory. It is
  written last, so a store without it is incomplete.
- ``<data>/dictionary``: the zstandard dictionary.
- ``<data>/shards/*.bin``: eight magic bytes and the dictionary's SHA-256, then the frames in ``doc_id`` order.
- ``<data>/index``: a Parquet table with each document's file, byte range and token count.
- ``<data>/starts``: a Parquet table with each shard's global token offset.

Each task attempt writes its own file, and only files referenced by the committed index are read, so
failed or retried tasks are safe.
"""

import hashlib
import json
import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from syncline.llm.batches import (
    SLICE_BYTES,
    split_binary,
    lengths_to_offsets,
    with_memory_release,
    run_offsets,
    slice_by_bytes,
    small_batches,
)
from syncline.llm.columns import hash_sample, sanitized_text
from syncline.llm.joins import hint_lookup_join
from syncline.llm.tokenization import IdEncoder, Vocabulary
from syncline.sources import folders

_MAGIC = b"SYNTOK01"
_INDEX_SCHEMA = "doc_id bigint, shard int, file string, byte_offset bigint, n_bytes bigint, token_offset bigint, n_tokens bigint"
_SHARD_STARTS_SCHEMA = "shard int, first_token bigint"
_MAX_SHARDS = 500_000


@dataclass(frozen=True)
class Manifest:
    data: str
    id_type: str
    end_id: int
    tokenizer: str
    tokenizer_sha256: str
    dictionary_sha256: str

    def shard_header(self) -> bytes:
        return _MAGIC + bytes.fromhex(self.dictionary_sha256)


class TokenStore:
    """Reader for a committed token store."""

    def __init__(self, spark: SparkSession, path: str):
        root = folders.qualify_path(spark, path)
        self.manifest = Manifest(**json.loads(_read_bytes(f"{root}/manifest.json")))
        self._spark, self._path, self._uri = (
            spark,
            f"{path}/{self.manifest.data}",
            f"{root}/{self.manifest.data}",
        )
        self._dictionary = _read_bytes(f"{self._uri}/dictionary")
        if (
            hashlib.sha256(self._dictionary).hexdigest()
            != self.manifest.dictionary_sha256
        ):
            raise ValueError(
                f"the dictionary of {path} is not the one that its manifest names"
            )

    def index(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens``, file and byte range."""
        index = self._spark.read.schema(_INDEX_SCHEMA).parquet(f"{self._path}/index")
        shard_starts = self._spark.read.schema(_SHARD_STARTS_SCHEMA).parquet(
            f"{self._path}/starts"
        )
        start = (col("first_token") + col("token_offset")).alias("start")
        joined = index.join(hint_lookup_join(shard_starts), "shard")
        return joined.select(
            "doc_id", start, "n_tokens", "file", "byte_offset", "n_bytes"
        )

    def read(self, where: Column | None = None) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids``, with the ids packed as little-endian 32-bit integers.

        ``where`` is a predicate on the ``index``; only matching frames are fetched.
        """
        index = self.index() if where is None else self.index().filter(where)
        read_frames = partial(_read_frames, self._uri, self.manifest, self._dictionary)
        sorted_index = index.sortWithinPartitions("start")
        return sorted_index.mapInArrow(
            with_memory_release(read_frames), "doc_id bigint, start bigint, ids binary"
        )


def write_tokens(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    *,
    shard_bytes: int = 256 << 20,
    dictionary_bytes: int = 112 << 10,
    sample_docs: int = 2_000,
    max_sample_doc_bytes: int = 8 << 10,
    level: int = 3,
) -> TokenStore:
    """Tokenize every text, append ``end_id``, and write a new store at ``path`` in ascending ``doc_id`` order.

    The dictionary is trained on the token ids of up to ``sample_docs`` texts, hash-sampled from those of at most
    ``max_sample_doc_bytes``. A shard holds about ``shard_bytes`` of text. An existing store is never overwritten.

    A null or empty text encodes to just ``end_id``. Texts are never truncated. Null document ids sort
    last, and ties are broken by text hash. Every row is written, including duplicates. Empty input
    gives an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    if folders.exists(spark, f"{path}/manifest.json"):
        raise FileExistsError(f"{path} already holds a token store")

    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    is_short = octet_length("text") <= max_sample_doc_bytes
    total_bytes, n_short = texts.agg(
        F.sum(octet_length("text")), count_if(is_short)
    ).first()
    sample = (
        hash_sample(texts.filter(is_short), sample_docs, n_short)
        .orderBy(xxhash64("text"))
        .limit(sample_docs)
    )
    train = with_memory_release(
        partial(_train_dictionary, vocabulary, end_id, dictionary_bytes)
    )
    ((id_type, dictionary),) = (
        sample.repartition(1)
        .mapInArrow(train, "id_type string, dictionary binary")
        .collect()
    )

    digests = (
        hashlib.sha256(content).hexdigest()
        for content in (vocabulary.content, dictionary)
    )
    manifest = Manifest(
        f"data-{uuid.uuid4().hex}", id_type, end_id, vocabulary.name, *digests
    )
    root = folders.qualify_path(spark, path)
    data_path = f"{path}/{manifest.data}"
    _write(f"{root}/{manifest.data}/dictionary", dictionary)

    n_shards = max(
        math.ceil((total_bytes or 0) / shard_bytes),
        spark.sparkContext.defaultParallelism,
    )
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    # Salt with the source partition id so that duplicate rows can span shards; it is stable across retries.
    salted = texts.withColumn("origin", spark_partition_id())
    sorted_texts = salted.repartitionByRange(
        min(n_shards, _MAX_SHARDS), *sort_keys, "origin"
    ).sortWithinPartitions(*sort_keys)
    write_shard = partial(
        _write_shard, f"{root}/{manifest.data}", manifest, dictionary, vocabulary, level
    )
    with small_batches(spark):
        sorted_texts.mapInArrow(
            with_memory_release(write_shard), _INDEX_SCHEMA
        ).write.parquet(f"{data_path}/index")

    shard_totals = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{data_path}/index")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("own"))
    )
    first_token = F.sum("own").over(Window.orderBy("shard")) - col("own")
    shard_totals.select("shard", first_token.alias("first_token")).write.parquet(
        f"{data_path}/starts"
    )
    _write(f"{root}/manifest.json", json.dumps(asdict(manifest), indent=2).encode())
    return TokenStore(spark, path)


def _serialize(encoder: IdEncoder, texts: pa.Array, end_id: int) -> list[bytes]:
    ids, offsets = encoder.encode(texts)
    return split_binary(
        np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
    ).to_pylist()


def _train_dictionary(
    vocabulary: Vocabulary, end_id: int, size: int, sample: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = IdEncoder(vocabulary)
    if not 0 <= end_id <= np.iinfo(encoder.dtype).max:
        raise ValueError(f"the end id {end_id} does not fit the vocabulary's ids")
    examples = sorted(
        (ids for batch in sample for ids in _serialize(encoder, batch["text"], end_id)),
        key=zlib.crc32,
    )
    try:
        dictionary = zstandard.train_dictionary(size, examples, k=200, d=6).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data; fall back to a raw content dictionary.
        dictionary = (_MAGIC + b"".join(examples))[:size]
    yield pa.record_batch({"id_type": [encoder.dtype.str], "dictionary": [dictionary]})


def _write_shard(
    data_uri: str,
    manifest: Manifest,
    dictionary: bytes,
    vocabulary: Vocabulary,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    encoder = IdEncoder(vocabulary)
    shard_id = TaskContext.get().partitionId()
    tokens_written = 0
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    file_name = f"{shard_id:06d}-{uuid.uuid4().hex}.bin"
    with _open_output_stream(f"{data_uri}/shards/{file_name}") as file:
        file.write(manifest.shard_header())
        for chunk in chain([first_chunk], chunks):
            documents = _serialize(encoder, chunk["text"], manifest.end_id)
            frames = [compressor.compress(document) for document in documents]
            byte_offsets = file.tell() + lengths_to_offsets([*map(len, frames)])
            token_offsets = (
                tokens_written
                + lengths_to_offsets([*map(len, documents)]) // encoder.dtype.itemsize
            )
            file.write(b"".join(frames))
            tokens_written = token_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": np.full(len(chunk), shard_id, np.int32),
                    "file": pa.repeat(file_name, len(chunk)),
                    "byte_offset": byte_offsets[:-1],
                    "n_bytes": np.diff(byte_offsets),
                    "token_offset": token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                }
            )


def _read_frames(
    data_uri: str,
    manifest: Manifest,
    dictionary: bytes,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    header = manifest.shard_header()
    fs, shards_dir = FileSystem.from_uri(f"{data_uri}/shards")
    for rows in (run for batch in batches for run in _group_adjacent_frames(batch)):
        bounds = lengths_to_offsets(rows["n_bytes"].to_numpy()).tolist()
        with fs.open_input_file(f"{shards_dir}/{rows['file'][0]}") as file:
            if file.read_at(len(header), 0) != header:
                raise ValueError(
                    f"the shard {rows['file'][0]} was not written with this store's dictionary"
                )
            frames = file.read_at(bounds[-1], rows["byte_offset"][0].as_py())
        documents = [
            decompressor.decompress(frames[start:end])
            for start, end in zip(bounds, bounds[1:])
        ]
        ids = np.frombuffer(b"".join(documents), manifest.id_type)
        packed = split_binary(
            ids.astype("<u4"),
            lengths_to_offsets([*map(len, documents)]) // ids.itemsize,
        )
        yield pa.record_batch(
            {"doc_id": rows["doc_id"], "start": rows["start"], "ids": packed}
        )


def _group_adjacent_frames(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index rows into contiguous byte ranges that can each be fetched with one bounded read."""
    cumulative_bytes = lengths_to_offsets(index["n_bytes"].to_numpy())[:-1]
    file_idx = index["file"].dictionary_encode().indices.to_numpy()
    bounds = run_offsets(
        file_idx,
        index["byte_offset"].to_numpy() - cumulative_bytes,
        cumulative_bytes // SLICE_BYTES,
    ).tolist()
    return (index[start:end] for start, end in zip(bounds, bounds[1:]))


def _open_output_stream(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None)


def _write(uri: str, content: bytes) -> None:
    with _open_output_stream(uri) as file:
        file.write(content)


def _read_bytes(uri: str) -> bytes:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as file:
        return file.read()
