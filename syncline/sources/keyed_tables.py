"""Keyed Parquet tables that streaming jobs upsert into.

Parquet has no ``MERGE``, and rewriting a large table for every micro-batch is too expensive, so these
tables are merge-on-read. Each batch writes only its changed rows to a folder named after its batch id,
and readers take the latest row per key. A batch reads only earlier folders and overwrites its own,
which makes retries idempotent.

Rows are sorted by ``_place``, a hash of the lookup columns, and written in small pages. A lookup reads
only the buckets that contain its hashes and pushes the hashes down to the Parquet reader, which then
decodes one page per hash. Lookup cost scales with the number of keys rather than the table size.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    greatest,
    isnull,
    lit,
    shiftright,
    shiftrightunsigned,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from syncline.operators.joins import get_last_per_key, skew_join
from syncline.sources import folders
from syncline.sources.tables import create_overwrite_writer, read_folders
from syncline.workspace import cache, scratch

# A snapshot holds all rows, a merge holds all changes since the snapshot, and a delta holds one batch's changes.
# For the same batch id, each kind supersedes those that sort before it alphabetically.
_DELTA = "delta"
_MERGE = "merge"
_SNAPSHOT = "snapshot"
_SEED_BATCH = -1

# Written last as the commit marker: a folder without it is incomplete.
_SUMMARY_FILE = "_summary.json"
_MAX_BUCKETS = 1 << 16

_PAGE_ROWS = 128
_PARQUET_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": _PAGE_ROWS,
    "parquet.page.size.row.check.min": _PAGE_ROWS,
    "parquet.block.size": 16 << 20,
}

# Above this threshold, Spark pushes an IN list down in a form that cannot skip pages between its min and max.
IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_MAX_IN_LIST_LENGTH = 256
_MAX_IN_LISTS = 128


class _Part(NamedTuple):
    batch_id: int
    kind: str
    rows: int = 0
    buckets: int = 1
    mark: int | None = None
    empty_buckets: Sequence[int] = ()


class _LookupScope(NamedTuple):
    """The locator hashes of a lookup: all of them if ``exact``, otherwise one per bucket to read."""

    places: list[int]
    exact: bool


@dataclass(frozen=True)
class KeyedTable:
    """A table whose primary key is the non-null ``keys`` columns.

    ``locators`` are the lookup columns. They default to the keys and must never change for a given key.
    Each commit records the high-water mark of the ``mark`` expression.

    Every ``merge_every`` batches, the changes are compacted into one folder. The snapshot is rewritten
    only once they reach a quarter of its size. Folders written by this instance are deleted one
    compaction after being superseded; for folders from earlier runs, see ``superseded_folders``.

    Each write chooses its bucket count up front. This requires counting the rows, unless the caller passes
    an estimate as ``about``. An inaccurate estimate affects only performance.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    locators: Sequence[str] = ()
    mark: Column | None = None
    merge_every: int = 16
    _own_folders: dict[str, folders.ScratchFolder] = field(
        default_factory=dict, init=False, repr=False
    )

    def is_seeded(self) -> bool:
        return bool(self._finished())

    def seed(self, rows: DataFrame, about: int | None = None) -> None:
        """Write the initial snapshot, unless the table is already seeded."""
        if not self.is_seeded():
            num_buckets = _choose_bucket_count(rows.count() if about is None else about)
            self._write(
                _Part(_SEED_BATCH, _SNAPSHOT, buckets=num_buckets),
                rows.select(*self._columns),
            )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the rows as of the start of batch ``before``.

        If ``matching`` is given, return only the rows that match it on the locator columns.
        """
        snapshot, changes = self._parts(before)
        scope = None
        if matching is not None:
            matching = matching.select(
                *(
                    col(name).cast(self._fields[name].dataType)
                    for name in self._locators
                )
            )
            scope = self._reach(matching, snapshot + changes)

        def scan(parts: list[_Part]) -> DataFrame:
            df = self._scan(parts, scope)
            return (
                df
                if matching is None
                else skew_join(df, matching, self._locators, "left_semi")
            )

        snapshot_df = scan(snapshot).select(*self._columns)
        if not changes:
            return snapshot_df
        changes_df = scan(changes)
        upserts_df = (
            self._newest(changes_df, changes)
            .filter(~col("_removed"))
            .select(*self._columns)
        )
        return upserts_df.unionByName(
            snapshot_df.join(changes_df, list(self.keys), "left_anti")
        )

    def is_empty(self, before: int) -> bool:
        """Return whether no rows were written prior to batch ``before``."""
        return not any(part.rows for parts in self._parts(before) for part in parts)

    def highest_mark(self, before: int) -> int | None:
        """Return the maximum ``mark`` prior to batch ``before``, including deleted rows. Reads only metadata."""
        marks = (part.mark for parts in self._parts(before) for part in parts)
        return max((mark for mark in marks if mark is not None), default=None)

    @scratch()
    def commit(
        self,
        batch_id: int,
        rows: DataFrame,
        removed: Column | bool = False,
        about: int | None = None,
    ) -> None:
        """Upsert ``rows`` by key, deleting those for which ``removed`` is true."""
        metadata_columns = lit(removed).alias("_removed"), lit(batch_id).cast(
            "bigint"
        ).alias("_batch")
        delta_df = rows.select(*self._columns, *metadata_columns)
        num_buckets = _choose_bucket_count(
            cache(delta_df).count() if about is None else about
        )
        is_known_small = about is None and num_buckets == 1
        self._write(
            _Part(batch_id, _DELTA, buckets=num_buckets),
            delta_df.coalesce(1) if is_known_small else delta_df,
        )
        self._compact(batch_id)

    def accumulate(self, batch_id: int, rows: DataFrame, **aggs: Column) -> None:
        """Aggregate ``rows`` into the stored rows by key. Each aggregate must accept its own output as input."""
        if not self.is_empty(batch_id):
            rows = rows.unionByName(
                self.read(batch_id, matching=rows.select(*self.keys).distinct())
            )
        self.commit(
            batch_id,
            rows.groupBy(*self.keys).agg(
                *(agg.alias(name) for name, agg in aggs.items())
            ),
        )

    def superseded_folders(self) -> list[str]:
        """List the folders that no later batch or reader needs, so that a retention job can delete them."""
        active_part_ids = {part[:2] for parts in self._parts(None) for part in parts}
        return [
            self._folder(part)
            for part in self._finished()
            if part[:2] not in active_part_ids
        ]

    def _compact(self, batch_id: int) -> None:
        """Compact the batches before ``batch_id``, which can no longer be retried."""
        snapshot, changes = self._parts(batch_id)
        if len(changes) < max(self.merge_every, 2):
            return
        for path in self._own_folders.keys() & self.superseded_folders():
            self._own_folders.pop(path).remove()

        snapshot_count, change_count = (
            sum(part.rows for part in parts) for parts in (snapshot, changes)
        )
        if 4 * change_count >= snapshot_count:
            kind = _SNAPSHOT
            df = self.read(batch_id)
            max_rows = snapshot_count + change_count
        else:
            kind = _MERGE
            df = self._newest(self._scan(changes), changes)
            max_rows = change_count
        self._write(
            _Part(
                changes[-1].batch_id,
                kind,
                0,
                _choose_bucket_count(max_rows),
                self.highest_mark(batch_id),
            ),
            df,
        )

    def _write(self, part: _Part, rows: DataFrame) -> None:
        """Write a part and collect its statistics in a single pass."""
        folder = self._folder(part)
        if not folders.exists(self.spark, folder):
            self._own_folders[folder] = folders.ScratchFolder(self.spark, folder)

        # Rows with a null locator never match a lookup, so they can go in any bucket.
        has_null_locator = greatest(lit(False), *map(isnull, self._locators))
        hashed_df = rows.withColumn(
            "_place",
            when(has_null_locator, _locator_hash(self.keys)).otherwise(
                _locator_hash(self._locators)
            ),
        )
        bucket_id = shiftright("_place", _bucket_shift(part.buckets))
        partition_by = ["_bucket"] if part.buckets > 1 else []
        if partition_by:
            hashed_df = hashed_df.withColumn("_bucket", bucket_id).hint(
                "rebalance", "_bucket"
            )

        observation = Observation()
        max_mark = greatest(F.max(lit(self.mark)), lit(part.mark)).cast("bigint")
        aggs = (
            count("*").alias("rows"),
            max_mark.alias("mark"),
            to_json(collect_set(bucket_id)).alias("filled"),
        )
        sorted_df = hashed_df.observe(observation, *aggs).sortWithinPartitions(
            *partition_by, "_place"
        )
        create_overwrite_writer(sorted_df).options(
            **_PARQUET_WRITE_OPTIONS
        ).partitionBy(*partition_by).parquet(self._layout(part))

        metrics = observation.get
        empty_buckets = sorted(
            set(range(part.buckets)).difference(json.loads(metrics["filled"]))
        )
        summary = part._replace(
            rows=metrics["rows"], mark=metrics["mark"], empty_buckets=empty_buckets
        )
        folders.write_text(
            self.spark, f"{folder}/{_SUMMARY_FILE}", json.dumps(summary._asdict())
        )

    def _reach(self, matching: DataFrame, parts: list[_Part]) -> _LookupScope | None:
        """Collect a bounded list of locator hashes for ``matching``. Return None if the table is too small to prune."""
        max_buckets = max((part.buckets for part in parts), default=1)
        if max_buckets == 1:
            return None
        hash_column = _locator_hash(self._locators)
        limit = _MAX_IN_LISTS * self._list_length()
        hash_rows = matching.select(hash_column).distinct().take(limit + 1)
        if not (is_exact := len(hash_rows) <= limit):
            hash_rows = (
                matching.groupBy(shiftright(hash_column, _bucket_shift(max_buckets)))
                .agg(F.min(hash_column))
                .collect()
            )
        return _LookupScope(sorted(row[-1] for row in hash_rows), is_exact)

    def _scan(self, parts: list[_Part], scope: _LookupScope | None = None) -> DataFrame:
        paths = [
            path
            for part in parts
            if part.rows
            for path in self._bucket_paths(part, scope)
        ]
        df = read_folders(
            self.spark,
            paths,
            f"{self.schema}, _removed boolean, _batch bigint, _place bigint",
        )
        if (
            paths
            and scope
            and scope.exact
            and len(scope.places) * _PAGE_ROWS < sum(part.rows for part in parts)
        ):
            df = df.filter(_build_in_predicate(scope.places, self._list_length()))
        return df.drop("_place")

    def _bucket_paths(self, part: _Part, scope: _LookupScope | None) -> list[str]:
        shift = _bucket_shift(part.buckets)
        data_path = self._layout(part)
        candidate_buckets = (
            set(range(part.buckets))
            if scope is None
            else {hash_value >> shift for hash_value in scope.places}
        )
        non_empty_buckets = sorted(candidate_buckets.difference(part.empty_buckets))
        return [
            data_path if part.buckets == 1 else f"{data_path}/_bucket={bucket}"
            for bucket in non_empty_buckets
        ]

    def _list_length(self) -> int:
        return min(
            max(int(self.spark.conf.get(IN_FILTER_THRESHOLD_SETTING)), 1),
            _MAX_IN_LIST_LENGTH,
        )

    def _finished(self) -> list[_Part]:
        parsed_names = (
            path.split("/")[-2].split("=")
            for path in folders.glob_paths(self.spark, f"{self.path}/*/{_SUMMARY_FILE}")
        )
        return sorted(_Part(int(batch_id), kind) for kind, batch_id in parsed_names)

    def _parts(self, before: int | None) -> tuple[list[_Part], list[_Part]]:
        """Return the latest snapshot, if any, and the merge and delta parts to apply on top of it."""
        snapshot, changes = [], []
        for part in self._finished():
            if before is not None and part.batch_id >= before:
                break
            if part.kind == _SNAPSHOT:
                snapshot, changes = [part], []
            else:
                changes = [part] if part.kind == _MERGE else [*changes, part]
        return [*map(self._summary, snapshot)], [*map(self._summary, changes)]

    def _summary(self, part: _Part) -> _Part:
        summary = json.loads(
            folders.read_text(self.spark, f"{self._folder(part)}/{_SUMMARY_FILE}")
        )
        if summary.keys() != set(_Part._fields):
            raise ValueError(
                f"{self.path} has the layout of an earlier version; start in a new folder"
            )
        return _Part(**summary)

    def _newest(self, rows: DataFrame, parts: list[_Part]) -> DataFrame:
        value_columns = [name for name in self._columns if name not in self.keys]
        return (
            rows
            if len(parts) == 1
            else get_last_per_key(
                rows, self.keys, ["_batch"], [*value_columns, "_removed"]
            )
        )

    def _folder(self, part: _Part) -> str:
        return f"{self.path}/{part.kind}={part.batch_id}"

    def _layout(self, part: _Part) -> str:
        return f"{self._folder(part)}/in-{part.buckets}"

    @property
    def _locators(self) -> Sequence[str]:
        return self.locators or self.keys

    @property
    def _columns(self) -> list[str]:
        return self._fields.names

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)


def _locator_hash(columns: Sequence[str]) -> Column:
    """Return a 63-bit hash of ``columns`` whose leading bits are the bucket id."""
    return shiftrightunsigned(xxhash64(*columns), 1)


def _bucket_shift(num_buckets: int) -> int:
    return 64 - num_buckets.bit_length()


def _choose_bucket_count(rows: int) -> int:
    """Return a power of two that scales with the square root of the row count, capped to avoid tiny buckets."""
    target_count = min(math.isqrt(rows // 64), rows // 16_384, _MAX_BUCKETS)
    return 1 << max(target_count, 1).bit_length() - 1


def _build_in_predicate(hashes: list[int], max_list_length: int) -> str:
    """Build a SQL predicate matching ``hashes`` as a balanced OR tree of short IN lists."""
    if len(hashes) <= max_list_length:
        return f"_place IN ({', '.join(f'{hash_value}L' for hash_value in hashes)})"
    middle = len(hashes) // 2
    return f"({_build_in_predicate(hashes[:middle], max_list_length)} OR {_build_in_predicate(hashes[middle:], max_list_length)})"
