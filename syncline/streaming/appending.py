"""Append messages to a topic log that has active consumers."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from syncline.defaults import (
    DEFAULT_KEY,
    DEFAULT_TOPIC,
    DEFAULT_VALUE,
    PERIOD,
    TOPIC_PARTITIONS,
)
from syncline.functions.messages import broker_partition
from syncline.operators.outbox import fill_defaults
from syncline.sources import folders
from syncline.sources.tables import read_table, stream_table, write_table
from syncline.sources.topic_logs import TopicLog
from syncline.streaming.batches import start_foreach_batch, write_batch
from syncline.workspace import new_scratch_path, write_concurrently


def open_log(spark: SparkSession, log_dir: str, out_dir: str) -> TopicLog:
    """Open the topic log for the stream checkpointed in ``out_dir``.

    Batch ids reset with a new checkpoint, so a publisher id is generated and stored alongside each checkpoint.
    """
    path = f"{out_dir}/publisher"
    if not folders.exists(spark, path):
        folders.write_text(spark, path, uuid.uuid4().hex)
    return TopicLog(spark, log_dir, folders.read_text(spark, path))


def start_log_append(
    messages: DataFrame,
    log: TopicLog,
    order_by: Sequence[str],
    out_dir: str,
    *,
    period: str | None = PERIOD,
) -> StreamingQuery:
    """Append each batch sorted by ``order_by``. Rows with a ``reason`` go to ``unsendable`` and get no offset."""
    is_sendable = isnull("reason") if "reason" in messages.columns else lit(True)

    def append(batch: DataFrame, batch_id: int) -> None:
        write_concurrently(
            lambda: log.publish(
                batch.filter(is_sendable).drop("reason"), order_by, batch_id
            ),
            lambda: write_batch(
                batch.filter(~is_sendable), f"{out_dir}/unsendable", batch_id
            ),
        )

    return start_foreach_batch(messages, append, f"{out_dir}/checkpoint", period)


def topic_append_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    log_dir: str | None = None,
    partitions: int = TOPIC_PARTITIONS,
    topic: str = DEFAULT_TOPIC,
    key: str = DEFAULT_KEY,
    value: str = DEFAULT_VALUE,
    period: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the outbox to a log, assigning partitions and the next offsets; return all messages appended so far.

    ``log_dir`` is the message folder to append to. It defaults to ``log`` under ``out_dir``, initialized from
    ``change_messages``. Each key is assigned the partition that a Kafka producer would choose.
    ``topic``, ``key`` and ``value`` replace nulls.
    """
    out_dir = out_dir or new_scratch_path(spark)
    if log_dir is None and not folders.is_committed(spark, log_dir := f"{out_dir}/log"):
        write_table(read_table(spark, data_dir, "change_messages"), log_dir)
    log = open_log(spark, log_dir, out_dir)
    outbox = fill_defaults(
        stream_table(spark, data_dir, "outbox_messages", files_per_batch),
        topic,
        key,
        value,
    )
    messages = outbox.withColumn(
        "partition_no", broker_partition("msg_key", partitions)
    )
    start_log_append(
        messages, log, ["message_no"], out_dir, period=period
    ).awaitTermination()
    appended = log.read("message_no bigint").filter(col("publisher") == log.publisher)
    return appended.select(
        "message_no",
        "topic",
        "partition_no",
        "offset_no",
        "sent_at",
        "msg_key",
        "msg_value",
    )
