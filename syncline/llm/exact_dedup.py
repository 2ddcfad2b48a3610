"""Incremental exact deduplication of a corpus, with each batch stored as an immutable snapshot.

A snapshot holds the texts first seen in its batch, partitioned into hash buckets, and a binary fuse filter
over each bucket's 64-bit digests. Each later batch is processed in three steps:

1. Probe those filters with the batch's digests, without reading any stored text.
2. Deduplicate the texts within the batch by exact byte comparison.
3. Compare them, again byte for byte, with the stored texts whose digests passed the filters.

Digests are only an optimisation: a hash collision never causes distinct texts to be treated as duplicates.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    regexp_replace,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    unhex,
    when,
    xxhash64,
)

from syncline.llm.binary_fuse import BinaryFuseFilter
from syncline.llm.joins import hint_lookup_join, salt
from syncline.operators.joins import skew_join, union_all
from syncline.sources import folders
from syncline.sources.tables import create_overwrite_writer, read_folders, write_table
from syncline.workspace import new_scratch_path, scratch, stage, stage_with_counts

# A text is keyed by the snapshot where it first appeared and its id within that snapshot.
_TEXT_KEY = ("origin", "text_no")
_IDENTITY_COLUMNS = (*_TEXT_KEY, "sha256")
_TEXT_SCHEMA = (
    "digest bigint, text string, origin int, text_no bigint, sha256 binary, bucket int"
)
_FILTER_SCHEMA = "bucket bigint, seed bigint, segment_length bigint, cells binary"
_MEMBER_SCHEMA = "doc_id bigint, snapshot int, row_no bigint, origin int, text_no bigint, sha256 binary"


class _Snapshot(NamedTuple):
    number: int
    buckets: int
    digest_bits: int


@dataclass(frozen=True)
class DedupStore:
    """A store of deduplication snapshots under ``path``.

    Each bucket holds up to about ``bucket_texts`` texts, and digests are ``digest_bits`` bits long.

    Texts are duplicates if they match after collapsing each run of whitespace to one space. Null text is
    treated as empty, and texts are never truncated. One row is kept per duplicate group: the one with the
    lowest id (nulls last) in the earliest batch. Identical rows are all counted, but at most one is kept.
    An empty batch produces an empty snapshot. Columns other than ``doc_id`` and ``text`` are ignored.
    """

    spark: SparkSession
    path: str
    bucket_texts: int = 65_536
    digest_bits: int = 64

    @scratch()
    def add(self, docs: DataFrame, batch_id: int) -> None:
        """Write a batch as snapshot ``batch_id``, unless it already exists. New batch ids must be increasing."""
        existing = self._snapshots()
        if any(s.number == batch_id for s in existing):
            return
        if any(
            s.number > batch_id or s.digest_bits != self.digest_bits for s in existing
        ):
            raise ValueError(
                f"{self.path} has a later snapshot than {batch_id}, or digests of another length"
            )

        texts = docs.select(
            col("doc_id").cast("bigint"),
            _collapse_whitespace(col("text")).alias("text"),
        )
        row_digests, n_rows = stage_with_counts(
            texts.select("doc_id", self._digest(), _row_no())
        )
        snapshot = _Snapshot(batch_id, self._bucket_count(n_rows), self.digest_bits)
        candidates = [
            self._stored(s, self._screen(row_digests, n_rows, s)) for s in existing
        ]
        text_index = self._write_texts(
            snapshot, texts.select("text").distinct(), candidates
        )

        digests = (
            text_index.filter(col("origin") == batch_id)
            .groupBy("bucket")
            .agg(collect_list("digest").alias("keys"))
        )
        write_table(
            digests.mapInArrow(_build_filters, _FILTER_SCHEMA),
            self._folder(snapshot, "filters"),
        )
        members = self._members(row_digests, texts, text_index, [*existing, snapshot])
        write_table(
            members.withColumn("snapshot", lit(batch_id)),
            self._folder(snapshot, "members"),
        )
        folders.write_text(
            self.spark,
            self._folder(snapshot, "snapshot.json"),
            json.dumps(snapshot._asdict()),
        )

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``sha256`` and ``snapshot`` per ingested row."""
        paths = [self._folder(s, "members") for s in self._snapshots()]
        members = _with_salt(read_folders(self.spark, paths, _MEMBER_SCHEMA))
        sort_key = struct(
            "snapshot", isnull("doc_id").alias("lacks_id"), "doc_id", "row_no"
        )
        aggs = (
            F.min(sort_key).alias("first"),
            F.count("*").alias("group_size"),
            collect_set("salt").alias("salt"),
        )
        groups = (
            members.groupBy(*_TEXT_KEY).agg(*aggs).withColumn("salt", explode("salt"))
        )
        result_cols = (
            col("first.doc_id").alias("keep_id"),
            "group_size",
            (sort_key == col("first")).alias("kept"),
        )
        return members.join(groups, [*_TEXT_KEY, "salt"]).select(
            "doc_id", *result_cols, "sha256", "snapshot"
        )

    def texts(self) -> DataFrame:
        """Return each distinct normalised ``text`` with its ``sha256`` and ``origin`` snapshot."""
        return self._all_texts(self._snapshots()).select("text", "sha256", "origin")

    def _screen(
        self, row_digests: DataFrame, n_rows: int, snapshot: _Snapshot
    ) -> DataFrame:
        """Probe a snapshot's filters in bounded chunks and return the ``bucket`` and ``digest`` of possible matches."""
        n_chunks = math.ceil(max(n_rows, 1) / (snapshot.buckets * self.bucket_texts))
        probes = row_digests.groupBy(
            _bucket(snapshot), pmod(xxhash64("digest"), lit(n_chunks)).alias("lot")
        )
        filters = read_folders(
            self.spark, [self._folder(snapshot, "filters")], _FILTER_SCHEMA
        )
        joined = probes.agg(collect_set("digest").alias("keys")).join(filters, "bucket")
        return stage(joined.mapInArrow(_probe_filters, "bucket bigint, digest bigint"))

    def _stored(self, snapshot: _Snapshot, filter_hits: DataFrame) -> DataFrame:
        """Read the snapshot's texts whose digests are in ``filter_hits``, pruning all other bucket partitions."""
        buckets = ", ".join(
            str(row.bucket) for row in filter_hits.select("bucket").distinct().collect()
        )
        texts = self._all_texts([snapshot]).filter(f"bucket IN ({buckets or 'NULL'})")
        return texts.join(
            hint_lookup_join(filter_hits.select("digest")), "digest", "left_semi"
        ).select("text", *_TEXT_KEY)

    def _write_texts(
        self,
        snapshot: _Snapshot,
        distinct_texts: DataFrame,
        candidates: list[DataFrame],
    ) -> DataFrame:
        """Write one row per distinct text in the batch, leaving ``text`` null if an earlier snapshot stores it."""
        stored_texts = union_all(
            self._all_texts([]).select("text", *_TEXT_KEY), *candidates
        )
        text_index = distinct_texts.join(
            stored_texts.hint("merge"), "text", "left"
        ).select(
            self._digest(),
            when(isnull("origin"), col("text")).alias("text"),
            coalesce("origin", lit(snapshot.number)).alias("origin"),
            coalesce("text_no", monotonically_increasing_id()).alias("text_no"),
            unhex(sha2("text", 256)).alias("sha256"),
        )
        writer = create_overwrite_writer(
            text_index.select("*", _bucket(snapshot))
        ).option("compression", "zstd")
        writer.partitionBy("bucket").parquet(self._folder(snapshot, "texts"))
        return self._classes(snapshot)

    def _members(
        self,
        row_digests: DataFrame,
        texts: DataFrame,
        text_index: DataFrame,
        snapshots: list[_Snapshot],
    ) -> DataFrame:
        """Map each row to its text key by digest, falling back to the full text if digests collide in the batch."""
        digest_stats = text_index.groupBy("digest").agg(
            F.count("*").alias("n_texts"),
            F.max(struct(*_IDENTITY_COLUMNS)).alias("own"),
        )
        digest_stats, _, n_collisions = stage_with_counts(
            digest_stats, count_if(col("n_texts") > 1)
        )
        salts = _with_salt(row_digests).select("digest", "salt").distinct()
        unique_digests = digest_stats.filter(col("n_texts") == 1).join(salts, "digest")
        members = (
            _with_salt(row_digests)
            .join(unique_digests, ["digest", "salt"])
            .select("doc_id", "row_no", "own.*")
        )
        if not n_collisions:
            return members
        collisions = hint_lookup_join(
            digest_stats.filter(col("n_texts") > 1).select("digest")
        )
        colliding_docs = texts.select("*", self._digest()).join(
            collisions, "digest", "left_semi"
        )
        stored_texts = self._all_texts(snapshots).join(
            collisions, "digest", "left_semi"
        )
        return members.union(
            skew_join(colliding_docs, stored_texts, ["text"], "inner").select(
                "doc_id", _row_no(), *_IDENTITY_COLUMNS
            )
        )

    def _digest(self) -> Column:
        """Compute the text digest. Its low 32 bits determine the bucket and match Spark's shuffle hash of the text."""
        digest = shiftleft(xxhash64("text"), 32).bitwiseOR(
            F.hash("text").bitwiseAND(0xFFFFFFFF)
        )
        return digest.bitwiseAND(
            shiftrightunsigned(lit(-1).cast("bigint"), 64 - self.digest_bits)
        ).alias("digest")

    def _bucket_count(self, n_rows: int) -> int:
        """Choose a divisor or multiple of the shuffle partition count, so grouping by text also clusters by bucket."""
        min_buckets = math.ceil(max(n_rows, 1) / self.bucket_texts)
        partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        divisors = (
            count for count in range(min_buckets, partitions) if partitions % count == 0
        )
        return next(divisors, partitions * math.ceil(min_buckets / partitions))

    def _classes(self, snapshot: _Snapshot) -> DataFrame:
        return read_folders(self.spark, [self._folder(snapshot, "texts")], _TEXT_SCHEMA)

    def _all_texts(self, snapshots: list[_Snapshot]) -> DataFrame:
        snapshot_texts = (
            self._classes(s).filter(col("origin") == s.number) for s in snapshots
        )
        return union_all(read_folders(self.spark, [], _TEXT_SCHEMA), *snapshot_texts)

    def _snapshots(self) -> list[_Snapshot]:
        """List the committed snapshots. The metadata file is written last and acts as the commit marker."""
        paths = folders.glob_paths(self.spark, f"{self.path}/*/snapshot.json")
        return sorted(
            _Snapshot(**json.loads(folders.read_text(self.spark, path)))
            for path in paths
        )

    def _folder(self, snapshot: _Snapshot, name: str) -> str:
        return f"{self.path}/snapshot-{snapshot.number}/{name}"


def find_exact_duplicates(
    docs: DataFrame, *, batches: int = 2, **store_options: int
) -> DataFrame:
    """Load ``docs`` into a new store as ``batches`` ascending id ranges and return ``DedupStore.verdicts``.

    This order keeps the row with the lowest id regardless of the batch boundaries. ``store_options`` are
    passed to ``DedupStore``, which also documents the edge cases.
    """
    store = DedupStore(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "dedup"), **store_options
    )
    quantiles = [batch / batches for batch in range(1, batches + 1)]
    bounds = (docs.select(percentile_approx("doc_id", quantiles)).first()[0] or [])[:-1]
    predicates = [
        lit(False),
        *((col("doc_id") <= bound) & col("doc_id").isNotNull() for bound in bounds),
        lit(True),
    ]
    for batch_id, (in_earlier_batch, within_bound) in enumerate(pairwise(predicates)):
        store.add(docs.filter(~in_earlier_batch & within_bound), batch_id)
    return store.verdicts()


def _collapse_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to one space. The pattern skips runs that are already a single space."""
    return regexp_replace(
        coalesce(text, lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


def _bucket(snapshot: _Snapshot) -> Column:
    low_bits = shiftright(shiftleft("digest", 32), 32)
    return pmod(low_bits, lit(snapshot.buckets)).cast("int").alias("bucket")


def _row_no() -> Column:
    return monotonically_increasing_id().alias("row_no")


def _with_salt(df: DataFrame) -> DataFrame:
    return df.withColumn("salt", salt(df, "row_no"))


def _build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bucket, keys in zip(batch["bucket"].to_pylist(), batch["keys"]):
            fuse_filter = BinaryFuseFilter.build(keys.values.to_numpy())
            yield pa.RecordBatch.from_pylist(
                [
                    {"bucket": bucket}
                    | vars(fuse_filter)
                    | {"cells": fuse_filter.cells.tobytes()}
                ]
            )


def _probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, keys in zip(batch.drop_columns("keys").to_pylist(), batch["keys"]):
            fuse_filter = BinaryFuseFilter(
                row["seed"], row["segment_length"], np.frombuffer(row["cells"], "<u2")
            )
            hits = keys.values.filter(fuse_filter.may_contain(keys.values.to_numpy()))
            yield pa.record_batch(
                {"bucket": np.full(len(hits), row["bucket"]), "digest": hits}
            )
