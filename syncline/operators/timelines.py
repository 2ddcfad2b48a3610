"""Skew-aware running aggregates that spread a hot key across multiple tasks.

A standard window sorts all rows of a key in one task. A ``Timeline`` first range-partitions each hot key
into slices of consecutive rows, using sampled boundaries. Each slice is a separate window partition.
State needed from other slices, such as the running count or the previous row, comes from one summary
row per slice. The result matches the standard window regardless of the slice boundaries.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    greatest,
    inline,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from syncline.functions.arrays import count_at_most
from syncline.functions.json_values import ColumnOrName, as_column
from syncline.functions.times import MICROSECOND_TIMESTAMP_OPTIONS
from syncline.operators.joins import union_all
from syncline.workspace import stage, stage_with_counts

# Minimum target number of rows per slice when splitting a hot key.
MIN_SLICE_ROWS_SETTING = "spark.syncline.minSliceRows"
_MIN_SLICE_ROWS = 50_000
_MAX_SLICE_ROWS = 2_000_000
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 25
_RANKS_PER_BLOCK = 4_096


@dataclass(frozen=True)
class RunningAggregate:
    """Defines how a running aggregate is computed and summarized per slice, carried across slices and combined."""

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Sum a non-null ``value`` up to and including the current row."""
    return RunningAggregate(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda _: F.sum(value),
        carried=lambda summary, window: F.sum(summary).over(_preceding_rows(window)),
        combine=lambda slice_sum, offset: slice_sum + coalesce(offset, lit(0)),
    )


def running_count(condition: Column | bool = True) -> RunningAggregate:
    """Count the rows matching ``condition``, up to and including the current row."""
    return running_sum(when(lit(condition), 1).otherwise(0))


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Get the maximum ``value`` over the preceding rows."""
    return RunningAggregate(
        within=lambda window: F.max(value).over(_preceding_rows(window)),
        summary=lambda _: F.max(value),
        carried=lambda summary, window: F.max(summary).over(_preceding_rows(window)),
        combine=greatest,
    )


def last_before(value: ColumnOrName) -> RunningAggregate:
    """Get the last non-null ``value`` from the preceding rows."""
    return RunningAggregate(
        within=lambda window: last(value, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summary=lambda sort_key: max_by(
            value, when(as_column(value).isNotNull(), sort_key)
        ),
        carried=lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        combine=coalesce,
    )


def next_value(value: ColumnOrName) -> RunningAggregate:
    """Get ``value`` from the next row, like ``lead``. ``value`` must be non-null."""
    return RunningAggregate(
        within=lambda window: lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        carried=lambda summary, window: lead(summary).over(window),
        combine=coalesce,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by non-null ``keys`` and sorted by ``order`` within each key."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    _is_hot: Column | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        sample_from: DataFrame | None = None,
    ) -> "Timeline":
        """Build a timeline from ``df``, detecting hot keys and splitting them into slices.

        ``df`` is scanned several times, so it should be materialized. If it is expensive to compute but
        derives from a table with the same keys and ordering, pass that table as ``sample_from``.
        """
        source = df if sample_from is None else sample_from
        return cls(df, keys, order_by)._sliced(source, source.count())

    @classmethod
    def staged(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        at_most: int | None = None,
    ) -> "Timeline":
        """Build a timeline like ``of``, but stage ``df`` first to avoid expensive recomputation.

        ``at_most`` is an upper bound on the row count. If it fits in one slice, no key can be hot,
        so staging and slicing are skipped.
        """
        if at_most is not None and at_most <= _min_slice_rows(df):
            return cls(df, keys, order_by)
        staged_df, row_count = stage_with_counts(df)
        return cls(staged_df, keys, order_by)._sliced(staged_df, row_count)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_slice")

    def with_running(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add running aggregates as new columns. Chained calls can reference them."""
        # Sorting is fastest with the most selective key first.
        partition_cols = [
            *reversed(self.keys),
            *([] if self._is_hot is None else ["_slice"]),
        ]
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        df = self._rows.withColumns(
            {name: agg.within(window) for name, agg in aggregates.items()}
        )
        if self._is_hot is not None:
            combined_cols = {
                name: agg.combine(col(name), col("_carried")[name])
                for name, agg in aggregates.items()
            }
            df = (
                df.join(self._carried(aggregates), partition_cols, "left")
                .withColumns(combined_cols)
                .drop("_carried")
            )
        return replace(self, _rows=df)

    def _sliced(self, source: DataFrame, row_count: int) -> "Timeline":
        key_hash = xxhash64(*self.keys) if self.keys else lit(0)
        sort_key = struct(key_hash.alias("key_hash"), *self.order)
        boundaries = _sample_slice_boundaries(
            source, row_count, sort_key, has_keys=bool(self.keys)
        )
        if boundaries is None:
            return self
        is_hot = key_hash.isin(boundaries.hot_hashes)
        slice_no = coalesce(
            when(is_hot, count_at_most(boundaries.places, sort_key)), lit(0)
        )
        return replace(
            self, _rows=self._rows.withColumn("_slice", slice_no), _is_hot=is_hot
        )

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the state carried into each slice of a hot key from that key's other slices."""
        sort_key = struct(*self.order)
        summaries = (
            self._rows.filter(self._is_hot)
            .groupBy(*self.keys, "_slice")
            .agg(
                *(agg.summary(sort_key).alias(name) for name, agg in aggregates.items())
            )
        )
        slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        carried_cols = (
            agg.carried(col(name), slice_window).alias(name)
            for name, agg in aggregates.items()
        )
        return summaries.select(
            *self.keys, "_slice", struct(*carried_cols).alias("_carried")
        )


def match_spans(points: DataFrame, spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each point to the same-key spans that contain it, at a cost proportional to the number of matches.

    ``points`` has the keys and ``at``, which is unique within a key. ``spans`` has the keys, a
    ``span`` identifier and the exclusive bounds ``opens`` and ``closes``, where null means unbounded.
    The result has the keys, ``at`` and ``span``.

    A range join would compare every point of a hot key with every span. Instead, points are ranked
    within each key, each span is exploded into the ranks it covers, and the two are equi-joined on rank.
    """
    endpoints = array(
        *(
            struct(lit(endpoint).alias("mark"), col(endpoint).alias("at"))
            for endpoint in ("opens", "closes")
        )
    )
    sweep_events = union_all(
        points.select(*keys, "at", lit("point").alias("mark")),
        spans.select(*keys, "span", inline(endpoints)),
    ).withColumn("is_endless", (col("mark") == "closes") & col("at").isNull())
    is_point = col("mark") == "point"
    timeline = Timeline.staged(sweep_events, keys, ["is_endless", "at", "span"])
    ranked = stage(timeline.with_running(rank=running_count(is_point)).rows)

    rank_ranges = (
        ranked.filter(~is_point)
        .groupBy(*keys, "span")
        .agg((F.min("rank") + 1).alias("first"), F.max("rank").alias("last"))
        .filter(col("first") <= col("last"))
    )
    # Split spans that cover many points into blocks so the explode is distributed across tasks.
    blocks = rank_ranges.withColumn(
        "first", explode(sequence("first", "last", lit(_RANKS_PER_BLOCK)))
    )
    ranks = sequence("first", least("last", col("first") + (_RANKS_PER_BLOCK - 1)))
    span_ranks = blocks.repartition(*keys, "span", "first").select(
        *keys, "span", explode(ranks).alias("rank")
    )
    return span_ranks.join(
        ranked.filter(is_point).select(*keys, "rank", "at"), [*keys, "rank"]
    ).drop("rank")


class _SliceBoundaries(NamedTuple):
    """Split points for hot keys. ``places`` is a sorted array literal of up to roughly ``_MAX_SLICES`` entries."""

    places: Column
    hot_hashes: list[int]


def _min_slice_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))


def _sample_slice_boundaries(
    df: DataFrame, row_count: int, sort_key: Column, has_keys: bool
) -> _SliceBoundaries | None:
    """Sample boundaries for slices of about half an average shuffle partition. Return None if no key is that large."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_rows = min(math.ceil(row_count / (2 * num_partitions)), _MAX_SLICE_ROWS)
    rows_per_slice = max(
        _min_slice_rows(df) if has_keys else 1,
        target_rows,
        math.ceil(row_count / _MAX_SLICES),
    )
    if row_count <= rows_per_slice:
        return None

    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample = df.select(sort_key.alias("place")).sample(
        fraction=stride / rows_per_slice, seed=0
    )
    rank = row_number().over(Window.partitionBy("place.key_hash").orderBy("place"))
    boundary_rows = sample.withColumn("rank", rank).filter(col("rank") % stride == 0)
    boundaries = boundary_rows.agg(sort_array(collect_list("place")).alias("places"))
    boundaries_json, hot_hashes = boundaries.select(
        to_json("places", MICROSECOND_TIMESTAMP_OPTIONS),
        array_distinct("places.key_hash"),
    ).first()
    if not hot_hashes:
        return None
    return _SliceBoundaries(
        from_json(
            lit(boundaries_json),
            boundaries.schema["places"].dataType,
            MICROSECOND_TIMESTAMP_OPTIONS,
        ),
        hot_hashes,
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
