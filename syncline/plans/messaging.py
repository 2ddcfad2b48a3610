"""Jobs that read and write topics and files, and convert service responses into messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from syncline.defaults import (
    DEFAULT_KEY,
    DEFAULT_TOPIC,
    DEFAULT_VALUE,
    TICKET_KEY_FIELD,
    TOPIC_PARTITIONS,
    TRACED_TOPICS,
)
from syncline.functions.messages import (
    POSITION_COLUMNS,
    split_topics,
    format_trace_line,
)
from syncline.operators import activity, outbox, redrive, responses
from syncline.operators.joins import union_all
from syncline.routing import DEFAULT_ROUTING, Routing
from syncline.sources.file_trees import list_tree
from syncline.sources.json_files import ARRIVAL_SCHEMA, fetch_files, read_files
from syncline.sources.tables import MESSAGE_LOGS, read_table, write_table
from syncline.sources.topics import TopicFolder, deduplicate_messages, subscribe
from syncline.streaming.appending import open_log, start_log_append
from syncline.workspace import new_scratch_path, scratch


def topic_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: str = TRACED_TOPICS,
    logs: Sequence[str] = MESSAGE_LOGS,
) -> DataFrame:
    """Read and deduplicate messages from the broker logs for a comma-separated list of topics."""
    scans = (
        deduplicate_messages(
            subscribe(read_table(spark, data_dir, name), split_topics(topics))
        ).select(lit(name).alias("log_name"), "*")
        for name in logs
    )
    return union_all(*scans)


def message_trace(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: str = TRACED_TOPICS,
    logs: Sequence[str] = MESSAGE_LOGS,
) -> DataFrame:
    """Format each stored message as a trace line with session ids masked, without advancing any offsets."""
    messages = topic_scan(spark, data_dir, topics=topics, logs=logs)
    return messages.select(
        "log_name", *POSITION_COLUMNS, format_trace_line().alias("trace_line")
    )


def message_defaults(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = DEFAULT_TOPIC,
    key: str = DEFAULT_KEY,
    value: str = DEFAULT_VALUE,
) -> DataFrame:
    """Preview the outbox messages with defaults applied and a reason for each unsendable row."""
    return outbox.fill_defaults(
        read_table(spark, data_dir, "outbox_messages"), topic, key, value
    )


def topic_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: str = DEFAULT_TOPIC,
    key: str = DEFAULT_KEY,
    value: str = DEFAULT_VALUE,
    partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Idempotently publish each outbox message to its topic; ``topic``, ``key`` and ``value`` replace nulls."""
    out_dir = out_dir or new_scratch_path(spark)
    outbox_df = message_defaults(spark, data_dir, topic=topic, key=key, value=value)
    is_sendable = col("reason").isNull()
    messages = outbox.with_partition(
        outbox_df.filter(is_sendable).drop("reason"), partitions
    )
    published = _publish(messages, ["message_no"], out_dir)
    write_table(outbox_df.filter(~is_sendable), f"{out_dir}/unsendable")
    return published


def response_classify(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the service's raw responses into a results table and an errors table."""
    classified = responses.classify_responses(
        read_table(spark, data_dir, "service_calls")
    )
    table_name = when(col("outcome") == responses.OK, "results").otherwise("errors")
    written = write_table(
        classified.withColumn("table", table_name),
        f"{out_dir or new_scratch_path(spark)}/responses",
        "table",
    )
    return written.select(
        "call_no", "outcome", "result_rows", "error_code", "error_message"
    )


def reply_routing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
) -> DataFrame:
    """Publish service responses as notification and error messages, keyed by the request key."""
    messages = responses.build_reply_messages(
        read_table(spark, data_dir, "service_calls"), routing
    )
    is_error = col("topic") == routing.error_topic
    return _publish(
        messages, ["call_no", "reply_no"], out_dir or new_scratch_path(spark)
    ).select(
        "call_no",
        "reply_no",
        col("topic").alias("out_topic"),
        col("msg_key").alias("out_key"),
        "record_id",
        when(is_error, col("msg_value")).alias("error_value"),
        when(~is_error, col("msg_value")).alias("reply_json"),
    )


def ticket_fanout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
    key_field: str = TICKET_KEY_FIELD,
) -> DataFrame:
    """Publish every created ticket to the access topic, keyed by the barcode that the service returned."""
    tickets = responses.extract_created_tickets(
        read_table(spark, data_dir, "service_calls"), routing
    )
    messages = responses.build_ticket_messages(tickets, routing, key_field)
    published = _publish(messages, ["call_no"], out_dir or new_scratch_path(spark))
    return published.select(
        "call_no", "topic", "msg_key", "record_id", "msg_value"
    ).toDF("call_no", "out_topic", "out_key", "record_id", "out_value")


@scratch()
def failed_write_redrive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
    partitions: int = TOPIC_PARTITIONS,
    log_dir: str | None = None,
) -> DataFrame:
    """Republish failed writes to their topics without creating duplicate records or overwriting newer values.

    Every failed call is written to ``failed`` with its command, partitioned by verdict; ``unreadable``
    and ``in_doubt`` calls need manual review. Publishing is idempotent across reruns. If ``log_dir``, the
    request service's input directory, is set, the retry requests are also appended there with offsets.
    """
    out_dir = out_dir or new_scratch_path(spark)
    classified = redrive.classify_failed_writes(
        read_table(spark, data_dir, "service_calls"), routing
    )
    failed_writes = write_table(classified, f"{out_dir}/failed", "verdict")
    published = _publish(
        redrive.build_retry_requests(failed_writes, partitions), ["call_no"], out_dir
    )
    if log_dir is not None:
        retry_stream = (
            TopicFolder(spark, f"{out_dir}/topics")
            .stream(published.schema)
            .drop("field_count")
        )
        start_log_append(
            retry_stream,
            open_log(spark, log_dir, out_dir),
            ["call_no"],
            out_dir,
            period=None,
        ).awaitTermination()
    messages = published.select(
        "call_no", lit(redrive.RESEND), "topic", "msg_key", "field_count", "msg_value"
    )
    renamed = messages.toDF(
        "call_no", "verdict", "out_topic", "out_key", "field_count", "out_value"
    )
    return failed_writes.select("call_no", "verdict").join(
        renamed, ["call_no", "verdict"], "left"
    )


def scan_folder(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    *,
    arrivals_dir: str | None = None,
    nested: bool = False,
) -> DataFrame:
    """Load a directory of activity files into the fixed nested schema, one row per file.

    Under ``files``, the ``verdict=readable`` partition holds the parsed rows and ``verdict=quarantine`` holds
    the raw text of all other files. If ``arrivals_dir``, a Parquet manifest with one ``file_name`` per file,
    is set, directory listing is skipped and manifest entries with no file count as unreadable. Otherwise,
    ``nested`` includes all subdirectories, using a distributed recursive listing.
    """
    if arrivals_dir is None:
        files = (
            fetch_files(list_tree(spark, folder), folder)
            if nested
            else read_files(spark, folder)
        )
    else:
        files = fetch_files(
            spark.read.schema(ARRIVAL_SCHEMA).parquet(arrivals_dir), folder
        )
    parsed = activity.parse_activity(files)
    is_readable = col("reason").isNull()
    classified = parsed.withColumns(
        {
            "file_text": when(~is_readable, col("file_text")),
            "verdict": when(is_readable, "readable").otherwise("quarantine"),
        }
    )
    written = write_table(
        classified, f"{out_dir or new_scratch_path(spark)}/files", "verdict"
    )
    return written.select(
        "file_name", is_readable.alias("is_readable"), *activity.activity_columns()
    )


def _publish(messages: DataFrame, id_columns: Sequence[str], out_dir: str) -> DataFrame:
    topics = TopicFolder(messages.sparkSession, f"{out_dir}/topics")
    topics.publish(messages, id_columns)
    return topics.read(messages.schema)
