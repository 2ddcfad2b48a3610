"""Gap-based sessionization: a burst is a run of events with no gap longer than a threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from syncline.functions.times import to_epoch, units_between


def merge_bursts(
    intervals: DataFrame, keys: Sequence[str], max_gap_us: int, **aggregates: Column
) -> DataFrame:
    """Merge each key's ``(started_at, ended_at)`` intervals that are at most ``max_gap_us`` microseconds apart.

    An interval is a single event or a previously computed burst, so late events can join stored bursts.
    ``aggregates`` must support re-aggregation of their own output, as sums do.

    Intervals starting in the same time bucket of width ``max_gap_us`` always merge, and are pre-aggregated
    before the shuffle. The window then sees at most one row per bucket, so its size is bounded by the
    time range even for hot keys.
    """
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    ]
    buckets = intervals.groupBy(
        *keys, to_epoch("started_at", max_gap_us).alias("slot")
    ).agg(*agg_exprs)

    window = Window.partitionBy(*keys).orderBy("slot")
    previous_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = units_between("reached", "started_at") > max_gap_us
    burst_no = count_if(is_new_burst).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = buckets.withColumn("reached", previous_max_end).withColumn(
        "burst_no", burst_no
    )
    return numbered.groupBy(*keys, "burst_no").agg(*agg_exprs).drop("burst_no")
