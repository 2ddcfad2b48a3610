"""Prepare outgoing messages for publishing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from syncline.defaults import (
    DEFAULT_KEY,
    DEFAULT_TOPIC,
    DEFAULT_VALUE,
    TOPIC_PARTITIONS,
)
from syncline.functions.messages import partition_for


def fill_defaults(
    messages: DataFrame,
    topic: str = DEFAULT_TOPIC,
    key: str = DEFAULT_KEY,
    value: str = DEFAULT_VALUE,
) -> DataFrame:
    """Fill a null topic, key or value with its default, each independently. Empty strings are preserved.

    A message that still cannot be sent gets a rejection ``reason``.
    """
    filled = messages.fillna({"topic": topic, "msg_key": key, "msg_value": value})
    return filled.withColumn("reason", when(col("topic") == "", "empty_topic"))


def with_partition(
    messages: DataFrame, num_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Add ``partition_no``, assigning messages with the same key to the same partition."""
    return messages.withColumn("partition_no", partition_for("msg_key", num_partitions))
