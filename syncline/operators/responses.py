"""Classify the record service's raw responses and convert them to reply and ticket messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    lit,
    posexplode,
    struct,
    to_json,
    transform,
    when,
)

from syncline.functions.json_values import (
    boolean_of,
    as_variant_array,
    is_object,
    json_type,
    get_member,
    string_of,
    text_of,
    with_documents,
    with_objects,
)
from syncline.operators.outbox import with_partition
from syncline.routing import DEFAULT_ROUTING, Routing

OK = "ok"
REFUSED = "refused"


def with_outcome(responses: DataFrame) -> DataFrame:
    """Parse ``response_body`` into ``body`` and add the ``result`` and ``outcome`` columns.

    Only ``success: true`` is ``ok`` and only ``success: false`` is ``refused``. The other outcomes
    are ``no_response``, ``unreadable`` and ``no_flag``.
    """
    success = boolean_of(get_member("body", "success"))
    outcome = (
        when(col("response_body").isNull(), "no_response")
        .when(col("body").isNull(), "unreadable")
        .when(success, OK)
        .when(~success, REFUSED)
        .otherwise("no_flag")
    )
    parsed = with_documents(responses, body="response_body")
    return parsed.withColumns(
        {"outcome": outcome, "result": get_member("body", "result")}
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome``, the ``result_rows`` count, and the error code and message of refused calls."""
    is_refused = col("outcome") == REFUSED
    error = get_member("body", "error")
    row_count = coalesce(
        array_size(as_variant_array("result")),
        when(json_type("result") != "null", 1).otherwise(0),
    )
    details = {
        "result_rows": when(col("outcome") == OK, row_count),
        "error_code": when(is_refused, text_of(error, "code")),
        "error_message": when(
            is_refused, coalesce(string_of(error), text_of(error, "message"))
        ),
    }
    return with_outcome(responses).withColumns(details).drop("body", "result")


def with_requested_module(calls: DataFrame) -> DataFrame:
    return with_objects(calls, key="request_key").withColumn(
        "module_name", text_of("key", "module")
    )


def build_reply_messages(
    calls: DataFrame, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Build the reply messages for each call, keyed by its request key.

    Each returned record produces a notify message, so a get with no match produces none. A failed call
    produces one error message, containing the command for a write or the module name for a get.
    """

    def build_reply(topic: str, value: Column, record_id: Column) -> Column:
        return struct(
            lit(topic).alias("topic"),
            value.alias("msg_value"),
            record_id.alias("record_id"),
        )

    is_get = col("topic") == routing.get_topic
    records = when(is_get, as_variant_array("result")).when(
        is_object("result"), array("result")
    )
    notifications = transform(
        records,
        lambda record: build_reply(
            routing.notify_topic, to_json(record), text_of(record, "id")
        ),
    )
    error_payload = when(
        is_get, concat_ws("", lit("Error on: "), "module_name")
    ).otherwise(col("command_json"))
    error = array(
        build_reply(routing.error_topic, error_payload, lit(None).cast("string"))
    )
    replies = coalesce(when(col("outcome") == OK, notifications), error)

    exploded = with_outcome(with_requested_module(calls)).select(
        "call_no", "request_key", posexplode(replies)
    )
    messages = exploded.select(
        "call_no",
        (col("pos") + 1).alias("reply_no"),
        col("request_key").alias("msg_key"),
        "col.*",
    )
    return with_partition(messages, routing.reply_partitions)


def extract_created_tickets(
    calls: DataFrame, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Return ``(call_no, ticket)`` for each successful create in a ticket module."""
    creates = with_requested_module(
        calls.filter(col("topic").isin(*routing.create_topics))
    )
    ticket_creates = creates.filter(col("module_name").isin(routing.ticket_modules))
    created = with_outcome(ticket_creates).filter(
        (col("outcome") == OK) & is_object("result")
    )
    return created.select("call_no", col("result").alias("ticket"))


def build_ticket_messages(
    tickets: DataFrame, routing: Routing, key_field: str
) -> DataFrame:
    """Build one message per ticket returned by the service, keyed by its ``key_field``. The key may be null."""
    messages = tickets.select(
        "call_no",
        text_of("ticket", "id").alias("record_id"),
        lit(routing.ticket_topic).alias("topic"),
        text_of("ticket", key_field).alias("msg_key"),
        to_json("ticket").alias("msg_value"),
    )
    return with_partition(messages, routing.reply_partitions)
