"""Topics backed by Parquet folders or a Kafka cluster.

A message row has ``topic``, ``partition_no``, ``msg_key`` and ``msg_value``. Extra columns, such
as a journal position, are stored as columns in Parquet and as headers in Kafka.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    lit,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
)
from pyspark.sql.types import StructField, StructType

from syncline.functions.messages import POSITION_COLUMNS
from syncline.functions.times import from_epoch, to_epoch
from syncline.sources import folders
from syncline.sources.tables import safe_folder_name, create_stream_reader

_KAFKA_FORMAT = "kafka"
_WIRE_COLUMNS = ("topic", "partition_no", "msg_key", "msg_value")
_RECORD_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, key string, value string,"
    " headers array<struct<key:string,value:binary>>"
)


def subscribe(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    return messages.filter(F.col("topic").isin(*topics))


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate redelivered messages by log position."""
    return messages.dropDuplicates(
        [name for name in reversed(POSITION_COLUMNS) if name in messages.columns]
    )


class Publisher(Protocol):
    def publish(
        self, messages: DataFrame, id_columns: Sequence[str], batch_id: int = 0
    ) -> None:
        """Send each message to its topic. ``id_columns`` must be non-null and uniquely identify a message."""


@dataclass(frozen=True)
class TopicFolder:
    """One Parquet folder per topic under ``path``. The folders are append-only, so they can be streamed."""

    spark: SparkSession
    path: str

    def publish(
        self, messages: DataFrame, id_columns: Sequence[str], batch_id: int = 0
    ) -> None:
        """Append the messages, skipping any published by an earlier attempt at this batch."""
        if existing_paths := folders.glob_paths(
            self.spark, f"{self.path}/folder=*/batch={batch_id}"
        ):
            published_df = self.spark.read.schema(
                messages.select(*id_columns).schema
            ).parquet(*existing_paths)
            messages = messages.join(published_df, list(id_columns), "left_anti")
        output_df = messages.withColumns(
            {"folder": safe_folder_name(F.col("topic")), "batch": lit(batch_id)}
        )
        output_df.write.mode("append").partitionBy("folder", "batch").parquet(self.path)

    def read(
        self, schema: StructType | str, topics: Sequence[str] | None = None
    ) -> DataFrame:
        """Read messages from ``topics`` (all by default). Partition pruning skips the other topics."""
        return self._load(self.spark.read, schema, topics)

    def stream(
        self,
        schema: StructType | str,
        topics: Sequence[str] | None = None,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        return self._load(
            create_stream_reader(self.spark, files_per_batch), schema, topics
        )

    def _load(
        self, reader, schema: StructType | str, topics: Sequence[str] | None
    ) -> DataFrame:
        schema_ddl = schema if isinstance(schema, str) else schema.toDDL()
        messages = reader.schema(f"{schema_ddl}, folder string, batch bigint").parquet(
            self.path
        )
        if topics is not None:
            messages = messages.filter(
                F.col("folder").isin(
                    *(safe_folder_name(lit(topic)) for topic in topics)
                )
            )
        return messages.drop("folder", "batch")


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster, with at-least-once delivery. Requires Spark's Kafka connector."""

    spark: SparkSession
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(
        self, messages: DataFrame, id_columns: Sequence[str], batch_id: int = 0
    ) -> None:
        """Send each partition's messages in ``id_columns`` order. Each Kafka partition is written by a single task."""
        sorted_df = messages.repartition("topic", "partition_no").sortWithinPartitions(
            *id_columns
        )
        to_kafka(sorted_df).write.format(_KAFKA_FORMAT).options(
            **self._options()
        ).save()

    def read(self, schema: str, topics: Sequence[str]) -> DataFrame:
        """Read messages with the given ``schema``. Columns that are not Kafka record fields come from headers."""
        return self._load(self.spark.read, schema, topics)

    def stream(self, schema: str, topics: Sequence[str]) -> DataFrame:
        return self._load(self.spark.readStream, schema, topics)

    def _load(self, reader, schema: str, topics: Sequence[str]) -> DataFrame:
        options = {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return from_kafka(
            reader.format(_KAFKA_FORMAT).options(**options | self._options()).load(),
            schema,
        )

    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}


@dataclass(frozen=True)
class RecordFolder:
    """Topics stored in a folder in Kafka's record schema, including headers.

    Messages need a ``sent_at`` and a single increasing numeric id column, which is used as the offset.
    """

    folder: TopicFolder

    def publish(
        self, messages: DataFrame, id_columns: Sequence[str], batch_id: int = 0
    ) -> None:
        (offset_column,), timestamp = id_columns, timestamp_micros(
            to_epoch("sent_at", unit=1)
        )
        records = to_kafka(
            messages, F.col(offset_column).alias("offset"), timestamp.alias("timestamp")
        )
        self.folder.publish(records, ["offset"], batch_id)

    def read(self, schema: str, topics: Sequence[str]) -> DataFrame:
        return from_kafka(self.folder.read(_RECORD_SCHEMA, topics), schema)

    def stream(
        self, schema: str, topics: Sequence[str], files_per_batch: int | None = None
    ) -> DataFrame:
        return from_kafka(
            self.folder.stream(_RECORD_SCHEMA, topics, files_per_batch), schema
        )


def open_topics(
    spark: SparkSession, path: str, brokers: str | None
) -> TopicFolder | KafkaTopics:
    """Return Kafka-backed topics if ``brokers`` is set, otherwise folder-backed topics at ``path``."""
    return KafkaTopics(spark, brokers) if brokers else TopicFolder(spark, path)


def to_kafka(messages: DataFrame, *extra_columns: Column) -> DataFrame:
    """Convert message rows to the schema of Spark's Kafka sink."""
    headers = [
        struct(
            lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in messages.columns
        if name not in _WIRE_COLUMNS
    ]
    return messages.select(
        "topic",
        F.col("partition_no").alias("partition"),
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        array(*headers).cast("array<struct<key:string,value:binary>>").alias("headers"),
        *extra_columns,
    )


def from_kafka(records: DataFrame, schema: str) -> DataFrame:
    """Convert records from Spark's Kafka source to message rows. Missing or unparseable headers become null."""
    builtin_columns = {
        "topic": F.col("topic"),
        "partition_no": F.col("partition"),
        "offset_no": F.col("offset"),
        "sent_at": from_epoch(unix_micros("timestamp"), unit=1),
        "msg_key": F.col("key").cast("string"),
        "msg_value": F.col("value").cast("string"),
    }

    def parse_header(column: StructField) -> Column:
        last_header = try_element_at(
            F.filter("headers", lambda header: header["key"] == column.name), lit(-1)
        )
        return last_header["value"].cast("string").try_cast(column.dataType)

    return records.select(
        *(
            builtin_columns.get(col.name, parse_header(col)).alias(col.name)
            for col in StructType.fromDDL(schema)
        )
    )
