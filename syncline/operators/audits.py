"""Source-to-target audits for missing, late, out-of-order and failed deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from syncline.functions.json_values import text_of
from syncline.functions.messages import TOPIC_ORDER, operation_name
from syncline.functions.times import MILLISECOND, format_time, parse_time, units_between
from syncline.operators.changes import RECORD_KEY, is_delete
from syncline.operators.joins import skew_join
from syncline.operators.responses import OK, with_outcome, with_requested_module
from syncline.operators.timelines import Timeline, next_value, max_before, last_before
from syncline.sources.topics import deduplicate_messages
from syncline.workspace import stage

MODIFIED_FIELD = "modifiedtime"

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def find_missing_changes(journal: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the journal rows with no matching valid change. The journal must include ``module_name``.

    An update matches an update with the same modification time; a delete matches a delete sent at or after
    its modification time. A missing change ``is_superseded`` if a later row for the record was delivered.
    """
    join_keys = ["module_name", "record_id", "op_name", "stamp"]
    deliveries = (
        changes.withColumnRenamed("source_id", "record_id")
        .withColumn("stamp", _blank_if_delete(text_of("record", MODIFIED_FIELD)))
        .groupBy(*join_keys)
        .agg(F.max("sent_at").alias("sent_at"))
    )
    expected = journal.withColumn("op_name", operation_name("is_deleted")).withColumn(
        "stamp", _blank_if_delete(format_time("modified_at"))
    )
    is_delivered = col("sent_at").isNotNull() & (
        ~is_delete() | (col("sent_at") >= col("modified_at"))
    )
    columns = ["seq", "module_name", "record_id", "op_name", "modified_at"]
    reconciled = stage(
        skew_join(expected, deliveries, join_keys).select(
            *columns, is_delivered.alias("is_delivered")
        )
    )
    latest_delivered = (
        reconciled.filter("is_delivered")
        .groupBy("record_id")
        .agg(F.max("seq").alias("delivered_seq"))
    )
    is_superseded = coalesce(col("delivered_seq") > col("seq"), lit(False))
    missing = skew_join(
        reconciled.filter(~col("is_delivered")), latest_delivered, ["record_id"]
    )
    return missing.select(*columns, is_superseded.alias("is_superseded"))


def find_out_of_order_updates(changes: DataFrame) -> DataFrame:
    """Return the updates that appear in the topic after a newer version of the same record."""
    change_times = changes.select(
        *RECORD_KEY, *TOPIC_ORDER, _modified_at().alias("modified_at")
    )
    timeline = Timeline.staged(
        deduplicate_messages(change_times), RECORD_KEY, TOPIC_ORDER
    ).with_running(
        newest_before=max_before("modified_at"), next_offset=next_value("offset_no")
    )
    return timeline.rows.filter(col("modified_at") < col("newest_before")).select(
        "partition_no",
        "offset_no",
        *RECORD_KEY,
        "modified_at",
        "newest_before",
        col("next_offset").isNull().alias("is_last"),
    )


def compute_lag_quantiles(changes: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate percentiles of source-to-topic update lag, in milliseconds, per module and day."""
    change_times = changes.select(
        "module_name", *TOPIC_ORDER, _modified_at().alias("modified_at")
    )
    lag_ms = units_between("modified_at", "sent_at", MILLISECOND)
    lags = (
        deduplicate_messages(change_times)
        .filter(col("modified_at").isNotNull())
        .withColumn("lag", lag_ms)
    )
    daily_stats = lags.groupBy(
        "module_name", col("sent_at").cast("date").alias("sent_day")
    ).agg(
        count("*").alias("updates"),
        F.max("lag").alias("max_ms"),
        percentile_approx(
            "lag", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    percentile_cols = {
        f"p{percentile}_ms": col("quantiles")[index]
        for index, percentile in enumerate(percentiles)
    }
    return daily_stats.withColumns(percentile_cols).drop("quantiles")


def summarize_partition_health(messages: DataFrame) -> DataFrame:
    """Summarize redeliveries, offset gaps, clock reversals and traffic share per ``log_name``, topic and partition."""
    partition_cols = ["log_name", "topic", "partition_no"]
    timeline = Timeline.of(
        messages.select(*partition_cols, "offset_no", "sent_at"),
        partition_cols,
        ["offset_no"],
    )
    with_previous = timeline.with_running(
        previous=last_before(struct("offset_no", "sent_at"))
    ).rows
    offset_delta = coalesce(col("offset_no") - col("previous.offset_no"), lit(1))
    gap_size = greatest(offset_delta - 1, lit(0))
    partition_stats = with_previous.groupBy(*partition_cols).agg(
        count_if(offset_delta > 0).alias("messages"),
        count_if(offset_delta == 0).alias("redelivered"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        F.sum(gap_size).alias("missing_offsets"),
        F.max(gap_size).alias("largest_gap"),
        count_if(col("sent_at") < col("previous.sent_at")).alias("clock_reversals"),
    )
    topic_message_count = F.sum("messages").over(
        Window.partitionBy("log_name", "topic")
    )
    return partition_stats.withColumn(
        "topic_share", col("messages") / topic_message_count
    )


def summarize_service_errors(calls: DataFrame) -> DataFrame:
    """Summarize the failure rate, most frequent error code and response times per day, topic and module."""
    group_cols = ["call_day", "topic", "module_name"]
    is_failure = col("outcome") != OK
    labelled_calls = with_outcome(with_requested_module(calls)).withColumns(
        {
            "call_day": col("called_at").cast("date"),
            "module_name": coalesce("module_name", lit("")),
            "code": when(is_failure, text_of("body", "error", "code")),
        }
    )
    code_stats = labelled_calls.groupBy(*group_cols, "code").agg(
        count("*").alias("calls"),
        count_if(is_failure).alias("failures"),
        count("elapsed_ms").alias("timed"),
        F.sum("elapsed_ms").alias("total_ms"),
        F.max("elapsed_ms").alias("max_ms"),
    )
    error_sort_key = when(col("code").isNotNull(), struct(-col("calls"), "code"))
    return code_stats.groupBy(*group_cols).agg(
        F.sum("calls").alias("calls"),
        F.sum("failures").alias("failures"),
        (F.sum("failures") / F.sum("calls")).alias("failure_rate"),
        F.min(error_sort_key)["code"].alias("top_error"),
        try_divide(F.sum("total_ms"), F.sum("timed")).alias("mean_ms"),
        F.max("max_ms").alias("max_ms"),
    )


def _modified_at() -> Column:
    return parse_time(text_of("record", MODIFIED_FIELD))


def _blank_if_delete(timestamp: Column) -> Column:
    return when(is_delete(), "").otherwise(timestamp)
