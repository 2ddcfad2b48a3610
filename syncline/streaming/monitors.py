"""Topic monitoring: a human-readable trace log and hourly message rates for the change topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count_if, lit, split
from pyspark.sql.streaming import StreamingQuery

from syncline.catalog import Catalog
from syncline.defaults import CHANGE_TOPIC, CONSUMER_GROUP, PERIOD, TRACED_TOPICS
from syncline.functions.messages import (
    DELETE,
    POSITION_COLUMNS,
    split_topics,
    format_trace_line,
)
from syncline.functions.times import HOUR, floor_time
from syncline.operators.changes import (
    QUARANTINE_REASONS,
    SKIPPED,
    UPSERT,
    decode_changes,
)
from syncline.operators.joins import union_all
from syncline.sources import folders
from syncline.sources.keyed_tables import KeyedTable
from syncline.sources.tables import MESSAGE_LOGS, create_overwrite_writer, stream_table
from syncline.sources.topics import subscribe
from syncline.streaming.batches import (
    DeliveredOffsets,
    pin_settings,
    start_foreach_batch,
)
from syncline.workspace import cache, new_scratch_path

# Column names and types of the tab-separated trace log.
_TRACE_COLUMNS = {
    "log_name": "string",
    "topic": "string",
    "partition_no": "int",
    "offset_no": "bigint",
    "trace_line": "string",
}

# Maps each rates table column to the statuses it counts.
_RATE_STATUSES = {
    "upserts": [UPSERT],
    "deletes": [DELETE],
    "skipped": [SKIPPED],
    "quarantined": QUARANTINE_REASONS,
}


def start_trace(
    messages: DataFrame,
    out_dir: str,
    *,
    topics: str = TRACED_TOPICS,
    group: str = CONSUMER_GROUP,
    period: str | None = PERIOD,
) -> StreamingQuery:
    """Log one line per message in the comma-separated ``topics``. ``messages`` must have a ``log_name`` column.

    Each consumer ``group`` has its own checkpoint and text log under ``out_dir``.
    """
    delivered = DeliveredOffsets(
        messages.sparkSession, f"{out_dir}/{group}/delivered", ["log_name", "topic"]
    )

    def write_trace(lines: DataFrame, batch_id: int) -> None:
        tsv_lines = delivered.first_deliveries(cache(lines), batch_id).select(
            concat_ws("\t", *_TRACE_COLUMNS)
        )
        create_overwrite_writer(tsv_lines).text(
            f"{out_dir}/{group}/log/batch={batch_id}"
        )

    traced = (
        subscribe(messages, split_topics(topics))
        .withColumn("trace_line", format_trace_line())
        .select(*_TRACE_COLUMNS)
    )
    return start_foreach_batch(
        traced, write_trace, f"{out_dir}/{group}/checkpoint", period
    )


def read_trace(
    spark: SparkSession, out_dir: str, group: str = CONSUMER_GROUP
) -> DataFrame:
    lines = spark.read.text(
        folders.list_committed_subfolders(spark, f"{out_dir}/{group}/log")
    )
    fields = split("value", "\t", len(_TRACE_COLUMNS))
    return lines.select(
        *(
            fields[i].cast(dtype).alias(name)
            for i, (name, dtype) in enumerate(_TRACE_COLUMNS.items())
        )
    )


def topic_trace_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topics: str = TRACED_TOPICS,
    group: str = CONSUMER_GROUP,
    logs: Sequence[str] = MESSAGE_LOGS,
    period: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Log one human-readable line per message in the subscribed topics, with session ids masked."""
    out_dir = out_dir or new_scratch_path(spark)
    streams = (
        stream_table(spark, data_dir, log, files_per_batch).withColumn(
            "log_name", lit(log)
        )
        for log in logs
    )
    start_trace(
        union_all(*streams), out_dir, topics=topics, group=group, period=period
    ).awaitTermination()
    return read_trace(spark, out_dir, group)


def start_change_rates(
    messages: DataFrame,
    catalog: Catalog,
    out_dir: str,
    *,
    topic: str = CHANGE_TOPIC,
    period: str | None = PERIOD,
) -> StreamingQuery:
    """Maintain the hourly rates table. Redelivered messages count once; late ones count in their event-time hour."""
    spark = messages.sparkSession
    pin_settings(spark, out_dir, topic=topic)
    table = open_rates_table(spark, out_dir)
    delivered = DeliveredOffsets(spark, f"{out_dir}/delivered")

    def update_rates(batch: DataFrame, batch_id: int) -> None:
        counts = (
            count_if(col("status").isin(*statuses)).alias(name)
            for name, statuses in _RATE_STATUSES.items()
        )
        rates = (
            delivered.first_deliveries(cache(batch), batch_id)
            .groupBy(*table.keys)
            .agg(*counts)
        )
        table.accumulate(
            batch_id, rates, **{name: F.sum(name) for name in _RATE_STATUSES}
        )

    decoded = decode_changes(subscribe(messages, [topic]), catalog).select(
        *POSITION_COLUMNS,
        floor_time("sent_at", HOUR).alias("hour_start"),
        coalesce("module_name", lit("")).alias("module_name"),
        "status",
    )
    return start_foreach_batch(decoded, update_rates, f"{out_dir}/checkpoint", period)


def open_rates_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    schema = "hour_start timestamp_ntz, module_name string, " + ", ".join(
        f"{name} bigint" for name in _RATE_STATUSES
    )
    return KeyedTable(
        spark, f"{out_dir}/hourly_rates", schema, ["hour_start", "module_name"]
    )


def change_rate_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: str = CHANGE_TOPIC,
    period: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count the change topic's upserts, deletes, skipped and quarantined messages per hour and module."""
    out_dir = out_dir or new_scratch_path(spark)
    messages = stream_table(spark, data_dir, "change_messages", files_per_batch)
    start_change_rates(
        messages, Catalog.load(spark, data_dir), out_dir, topic=topic, period=period
    ).awaitTermination()
    return open_rates_table(spark, out_dir).read()
