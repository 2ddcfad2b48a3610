"""Serve the request topics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from syncline.catalog import Catalog
from syncline.defaults import PERIOD
from syncline.functions.json_values import text_of, with_objects
from syncline.functions.messages import POSITION_COLUMNS
from syncline.operators.joins import skew_join
from syncline.operators.records import (
    RECORD_ID_COLUMNS,
    IdIssuer,
    select_record_columns,
)
from syncline.operators.requests import route_requests, validate_requests
from syncline.operators.serving import REPLY_KEY_COLUMNS, serve_requests
from syncline.operators.ticketing import DEFAULT_RULES, Rule
from syncline.routing import DEFAULT_ROUTING, Routing
from syncline.sources.indexed_records import INDEX_SCHEMA, IndexedRecords
from syncline.sources.keyed_tables import KeyedTable
from syncline.sources.tables import MESSAGE_SCHEMA, read_table, stream_table
from syncline.sources.topics import Publisher, open_topics, subscribe
from syncline.streaming.batches import (
    DeliveredOffsets,
    pin_settings,
    start_foreach_batch,
)
from syncline.workspace import new_scratch_path, stage, write_concurrently

_REPLY_SCHEMA = (
    "request_topic string, request_partition int, request_offset bigint, topic string, record_ref string,"
    " msg_key string, reason string, msg_value string"
)


def start_request_service(
    messages: DataFrame,
    target: DataFrame,
    catalog: Catalog,
    publisher: Publisher,
    out_dir: str,
    *,
    routing: Routing = DEFAULT_ROUTING,
    rules: Mapping[str, Rule] | None = None,
    hide_twins: bool = False,
    period: str | None = PERIOD,
) -> StreamingQuery:
    """Serve creates, revises and gets against a table seeded from ``target``, and publish the replies.

    Each batch is processed as if its requests ran sequentially in log order, so batch boundaries do not
    affect the result. A redelivered request is served once. Use ``open_records_table`` to access the table.
    Gets use an index over all fields, so a batch reads little more than the requested records.

    ``rules`` validate the creates they apply to against the table state at each request's log position.
    If several records in a module share an id, writes target the one with the lowest record number; with
    ``hide_twins``, the other duplicates are also hidden from gets.
    """
    spark, rules = target.sparkSession, rules or {}
    table_settings = {"hide_twins": hide_twins, "index": INDEX_SCHEMA}
    pin_settings(
        spark,
        out_dir,
        topics=routing.request_topics,
        rules=sorted(rules),
        **table_settings,
    )
    records = IndexedRecords(spark, out_dir)
    delivered_offsets = DeliveredOffsets(spark, f"{out_dir}/delivered")
    records.seed(
        _mark_duplicates_hidden(select_record_columns(target))
        if hide_twins
        else _mark_visible(select_record_columns(target))
    )

    def serve_batch(batch: DataFrame, batch_id: int) -> None:
        def read_records(lookup_keys: DataFrame | None) -> DataFrame:
            return (
                records.read(batch_id)
                if lookup_keys is None
                else stage(records.find(batch_id, lookup_keys))
            )

        new_messages, commit_offsets = delivered_offsets.sort_out(batch, batch_id)
        requests = validate_requests(route_requests(new_messages, routing), catalog)
        issuer = IdIssuer.after_mark(records.table.highest_mark(batch_id), catalog)
        served = serve_requests(requests, read_records, issuer, routing, rules)
        writes = [
            lambda: publisher.publish(served.replies(), REPLY_KEY_COLUMNS, batch_id),
            commit_offsets,
        ]
        if served.n_writes:
            writes += records.writes(
                batch_id, served.changed_records, served.former_records, served.n_writes
            )
        write_concurrently(*writes)

    return start_foreach_batch(
        subscribe(messages, routing.request_topics),
        serve_batch,
        f"{out_dir}/checkpoint",
        period,
    )


def open_records_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return IndexedRecords(spark, out_dir).table


def request_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
    rules: Mapping[str, Rule] | None = None,
    hide_twins: bool = False,
    brokers: str | None = None,
    period: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Serve the four request topics, and return the notify, error and ticket messages by request.

    With ``brokers``, requests are read from Kafka and replies are published to it.
    """
    out_dir = out_dir or new_scratch_path(spark)
    topics = open_topics(spark, f"{out_dir}/topics", brokers)
    if brokers:
        messages = topics.stream(MESSAGE_SCHEMA, routing.request_topics)
    else:
        messages = stream_table(spark, data_dir, "request_messages", files_per_batch)
    target = read_table(spark, data_dir, "target_records")
    catalog = Catalog.load(spark, data_dir)
    settings = {
        "routing": routing,
        "rules": rules,
        "hide_twins": hide_twins,
        "period": period,
    }
    start_request_service(
        messages, target, catalog, topics, out_dir, **settings
    ).awaitTermination()
    replies = topics.read(
        _REPLY_SCHEMA, [routing.notify_topic, routing.error_topic, routing.ticket_topic]
    )
    return replies.toDF(
        *POSITION_COLUMNS, "out_topic", "record_ref", "out_key", "reason", "out_value"
    )


def ticket_sales_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
    rules: Mapping[str, Rule] = DEFAULT_RULES,
    brokers: str | None = None,
    period: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Serve ticket sales requests under the business rules, and publish tickets keyed by issued barcode.

    A rejected create produces only an error message. ``seats_left`` is extracted from each reply's record.
    """
    settings = {
        "routing": routing,
        "brokers": brokers,
        "period": period,
        "files_per_batch": files_per_batch,
    }
    replies = request_stream(
        spark, data_dir, out_dir, rules=rules, hide_twins=True, **settings
    )
    parsed = with_objects(
        replies, record=when(col("reason").isNull(), col("out_value"))
    )
    seats_left = text_of("record", "seats_left").alias("seats_left")
    return parsed.select(
        *POSITION_COLUMNS,
        "out_topic",
        "record_ref",
        "reason",
        seats_left,
        "out_key",
        "out_value",
    )


def _mark_visible(records: DataFrame) -> DataFrame:
    return records.withColumn("is_hidden", lit(False))


def _mark_duplicates_hidden(records: DataFrame) -> DataFrame:
    record_no_bounds = records.groupBy(*RECORD_ID_COLUMNS).agg(
        F.min("record_no").alias("first"), F.max("record_no").alias("last")
    )
    joined = skew_join(
        records, record_no_bounds.filter(col("first") < col("last")), RECORD_ID_COLUMNS
    )
    return joined.withColumn(
        "is_hidden", (col("record_no") > col("first")).eqNullSafe(True)
    )
