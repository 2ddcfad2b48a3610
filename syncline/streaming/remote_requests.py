"""Serve the request topics against a remote record service, using the caller's client."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from syncline.catalog import Catalog
from syncline.defaults import PERIOD, TICKET_KEY_FIELD
from syncline.functions.fields import OWNER_FIELD
from syncline.functions.json_values import text_of, with_objects
from syncline.functions.messages import LOG_ORDER, POSITION_COLUMNS
from syncline.operators.clients import Connect, ServiceClient
from syncline.operators.conversations import send_each
from syncline.operators.joins import skew_join, union_all
from syncline.operators.outbox import with_partition
from syncline.operators.requests import (
    GET,
    build_lookup_query,
    is_kind,
    route_requests,
    fields_with_metadata,
    validate_requests,
)
from syncline.operators.responses import (
    extract_created_tickets,
    build_reply_messages,
    build_ticket_messages,
)
from syncline.routing import DEFAULT_ROUTING, Routing
from syncline.sources.call_logs import CallLog
from syncline.sources.tables import (
    MESSAGE_SCHEMA,
    read_committed,
    stream_table,
    write_table,
)
from syncline.sources.topics import (
    KafkaTopics,
    Publisher,
    TopicFolder,
    open_topics,
    subscribe,
)
from syncline.streaming.batches import (
    DeliveredOffsets,
    pin_settings,
    start_foreach_batch,
    write_batch,
)
from syncline.workspace import new_scratch_path, stage, write_concurrently

_REQUEST_KEY = ("request_topic", "request_partition", "request_offset")
_REPLY_IDENTITY = (*_REQUEST_KEY, "topic", "reply_no")
_REPLY_SCHEMA = (
    "request_topic string, request_partition int, request_offset bigint, topic string, reply_no int, msg_key string,"
    " record_id string, msg_value string"
)
_SERVED_SCHEMA = (
    "topic string, partition_no int, offset_no bigint, reason string, op_name string, session_id string,"
    " parameters map<string,string>"
)


def start_remote_requests(
    messages: DataFrame,
    catalog: Catalog,
    client: ServiceClient,
    publisher: Publisher,
    out_dir: str,
    *,
    routing: Routing = DEFAULT_ROUTING,
    order: Sequence[str] = LOG_ORDER,
    period: str | None = PERIOD,
) -> StreamingQuery:
    """Send each valid request to the service using the request's session, and publish the replies.

    Calls that reference a record written in the same batch share one connection and are sent in ``order``;
    all others are distributed across connections. An invalid request or a failed call produces an error
    message without stopping the stream.

    Every request is written to ``served`` with its call and response. A create that was neither
    acknowledged nor rejected is never retried, and is also written to ``in_doubt``. After a crash, only
    calls missing from the call log are sent.
    """
    spark = messages.sparkSession
    pin_settings(spark, out_dir, topics=routing.request_topics)
    delivered_offsets = DeliveredOffsets(spark, f"{out_dir}/delivered")

    def serve_batch(batch: DataFrame, batch_id: int) -> None:
        new_messages, commit_offsets = delivered_offsets.sort_out(batch, batch_id)
        requests = stage(
            _build_calls(
                validate_requests(route_requests(new_messages, routing), catalog), order
            )
        )
        call_log = CallLog(spark, f"{out_dir}/calls/batch={batch_id}")
        call_log.recover()
        unsent = _assign_lanes(requests.filter(isnull("reason")), order).join(
            call_log.rows(), "command_id", "left_anti"
        )
        call_log.send(unsent, client, send_each, ["lane"], order)

        responses = call_log.rows().drop("lane", "wave")
        served = write_table(
            requests.join(responses, "command_id", "left"),
            f"{out_dir}/served/batch={batch_id}",
        )
        write_concurrently(
            lambda: publisher.publish(
                _build_replies(served, routing), _REPLY_IDENTITY, batch_id
            ),
            lambda: write_batch(
                served.filter("is_in_doubt"), f"{out_dir}/in_doubt", batch_id
            ),
            commit_offsets,
        )

    return start_foreach_batch(
        subscribe(messages, routing.request_topics),
        serve_batch,
        f"{out_dir}/checkpoint",
        period,
    )


def read_remote_replies(
    topics: TopicFolder | KafkaTopics, out_dir: str, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Join each published message to the call passed to the client. An unmatched get has one row with an empty topic."""
    served = read_committed(topics.spark, f"{out_dir}/served", _SERVED_SCHEMA)
    published = topics.read(
        _REPLY_SCHEMA, [routing.notify_topic, routing.error_topic, routing.ticket_topic]
    )
    replies = published.toDF(
        *POSITION_COLUMNS, "out_topic", "reply_no", "out_key", "record_id", "out_value"
    )
    sent = with_objects(served, element=col("parameters")["element"]).select(
        *POSITION_COLUMNS,
        "reason",
        "op_name",
        col("session_id").alias("sent_session"),
        col("parameters")["elementType"].alias("element_type"),
        text_of("element", OWNER_FIELD).alias("owner_id"),
        col("parameters")["query"].alias("sent_query"),
    )
    joined = replies.join(sent, list(POSITION_COLUMNS), "right").fillna(
        {"out_topic": "", "reply_no": 0}
    )
    return joined.select(*joined.drop("out_value").columns, "out_value")


def remote_request_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    connect: Connect,
    routing: Routing = DEFAULT_ROUTING,
    connections: int | None = None,
    attempts: int = ServiceClient.attempts,
    pause_seconds: float = ServiceClient.pause_seconds,
    trip_after: int | None = None,
    brokers: str | None = None,
    period: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Serve the four request topics through the caller's client, and return the messages by request.

    Every valid request is attempted unless ``trip_after`` enables the circuit breaker, in which case the
    remaining requests fail fast with an error message during an outage. With ``brokers``, requests are
    read from Kafka and replies are published to it.
    """
    out_dir = out_dir or new_scratch_path(spark)
    topics = open_topics(spark, f"{out_dir}/topics", brokers)
    if brokers:
        messages = topics.stream(MESSAGE_SCHEMA, routing.request_topics)
    else:
        messages = stream_table(spark, data_dir, "request_messages", files_per_batch)
    client = ServiceClient(connect, connections, attempts, pause_seconds, trip_after)
    catalog = Catalog.load(spark, data_dir)
    query = start_remote_requests(
        messages, catalog, client, topics, out_dir, routing=routing, period=period
    )
    query.awaitTermination()
    return read_remote_replies(topics, out_dir, routing)


def _build_calls(requests: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return each request's position, key and ``reason``, plus the call columns and ``named_id`` if it is valid."""
    write_parameters = create_map(
        lit("elementType"),
        "write_name",
        lit("element"),
        to_json(fields_with_metadata()),
    )
    call_columns = {
        "op_name": col("op_name"),
        "parameters": when(
            is_kind(GET), create_map(lit("query"), build_lookup_query())
        ).otherwise(write_parameters),
        "user_id": col("user_id"),
        "session_id": text_of("key", "sessionID"),
        "named_id": when(is_kind(GET), col("name_or_id")).otherwise(
            text_of("element", "id")
        ),
    }
    return with_objects(requests, key="msg_key").select(
        concat_ws("/", *POSITION_COLUMNS).alias("command_id"),
        *dict.fromkeys([*POSITION_COLUMNS, *order]),
        col("msg_key").alias("request_key"),
        "request_kind",
        "reason",
        *(
            when(isnull("reason"), value).alias(name)
            for name, value in call_columns.items()
        ),
    )


def _assign_lanes(calls: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add the ``lane`` partition key, keeping only the columns needed for sending to limit Python serialization."""
    written_ids = (
        calls.filter(~is_kind(GET))
        .select("named_id", col("named_id").alias("written_id"))
        .distinct()
    )
    partition_key = xxhash64(coalesce("written_id", "command_id"))
    required_columns = dict.fromkeys(
        ["command_id", "op_name", "parameters", "user_id", "session_id", *order]
    )
    return skew_join(calls, written_ids, ["named_id"]).select(
        *required_columns, partition_key.alias("lane")
    )


def _build_replies(served: DataFrame, routing: Routing) -> DataFrame:
    request_position = struct(
        *(col(name).alias(alias) for name, alias in zip(POSITION_COLUMNS, _REQUEST_KEY))
    )
    calls = served.filter(isnull("reason")).withColumns(
        {"call_no": request_position, "command_json": to_json("parameters")}
    )
    rejections = served.filter(col("reason").isNotNull()).select(
        request_position.alias("call_no"),
        lit(routing.error_topic).alias("topic"),
        col("request_key").alias("msg_key"),
        col("reason").alias("msg_value"),
    )
    replies = union_all(
        build_reply_messages(calls, routing),
        build_ticket_messages(
            extract_created_tickets(calls, routing), routing, TICKET_KEY_FIELD
        ),
        with_partition(rejections, routing.reply_partitions),
    )
    return replies.select("call_no.*", "*").drop("call_no").fillna({"reply_no": 1})
