"""Batch jobs on the request topics: request routing, validation and backlog processing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    map_zip_with,
    size,
    struct,
    when,
)

from syncline.catalog import Catalog
from syncline.functions.fields import OWNER_FIELD
from syncline.functions.json_values import field_count, text_of
from syncline.functions.messages import LOG_ORDER, POSITION_COLUMNS
from syncline.operators import lookups, serving, ticketing
from syncline.operators.records import IdIssuer, explode_non_null_fields
from syncline.operators.requests import (
    CREATE,
    GET,
    KEY_FIELDS,
    REVISE,
    decode_elements,
    decode_keys,
    dispatch_requests,
    is_kind,
    request_command,
    route_requests,
    fields_with_metadata,
    filter_valid_requests,
    validate_requests,
)
from syncline.routing import DEFAULT_ROUTING, Routing
from syncline.sources.tables import read_table, write_table
from syncline.sources.topics import deduplicate_messages, subscribe
from syncline.workspace import cache, new_scratch_path, scratch, stage

_MESSAGE_ID_COLUMNS = ("partition_no", "offset_no")
_RAW_MESSAGE_COLUMNS = (*LOG_ORDER, "msg_key", "msg_value")


def topic_dispatch(
    spark: SparkSession, data_dir: str, *, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Return the request kind of each message on the request topics, including malformed messages."""
    messages = read_table(spark, data_dir, "request_messages")
    return deduplicate_messages(dispatch_requests(messages, routing)).select(
        *POSITION_COLUMNS, "request_kind"
    )


def message_decode(
    spark: SparkSession, data_dir: str, *, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Decode each request key into columns, excluding the session ID, and count the fields of each write."""
    messages = _messages(spark, data_dir, routing.request_topics)
    requests = decode_elements(decode_keys(dispatch_requests(messages, routing)))
    return requests.select(
        *POSITION_COLUMNS,
        "has_key",
        *KEY_FIELDS,
        field_count("element").alias("field_count"),
    )


def request_routing(
    spark: SparkSession, data_dir: str, *, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Resolve each request's kind, table, write name and service operation from its topic and module."""
    return _read_routed_requests(spark, data_dir, routing).select(
        *POSITION_COLUMNS,
        "request_kind",
        "table_name",
        "write_name",
        "op_name",
        "is_ticket",
        "user_id",
    )


def module_alias(
    spark: SparkSession, data_dir: str, *, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """List each requested module with its resolved table and write names and its read and write counts."""
    by_module = _read_routed_requests(spark, data_dir, routing).groupBy(
        "requested_module", "table_name", "write_name"
    )
    return by_module.agg(
        count_if(is_kind(GET)).alias("gets"), count_if(~is_kind(GET)).alias("writes")
    )


def create_routing(
    spark: SparkSession, data_dir: str, *, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Count create requests by requested module and service operation."""
    creates = _read_routed_requests(spark, data_dir, routing).filter(is_kind(CREATE))
    return creates.groupBy("requested_module", "op_name", "is_ticket").agg(
        count("*").alias("creates")
    )


def request_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
) -> DataFrame:
    """Validate every request and write the raw messages to separate valid and rejected partitions."""
    requests = _read_validated_requests(
        spark, data_dir, Catalog.load(spark, data_dir), routing, routing.request_topics
    )
    status = (
        when(col("reason").isNull(), "valid").otherwise("rejected").alias("verdict")
    )
    path = f"{out_dir or new_scratch_path(spark)}/requests"
    return write_table(
        requests.select(*_RAW_MESSAGE_COLUMNS, "reason", status), path, "verdict"
    ).select(*POSITION_COLUMNS, "reason")


def owner_stamp(
    spark: SparkSession, data_dir: str, *, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Return the client-supplied owner and the assigned owner for each valid write."""
    return _read_valid_writes(spark, data_dir, routing).select(
        *POSITION_COLUMNS,
        text_of("element", OWNER_FIELD).alias("sent_owner"),
        text_of(fields_with_metadata()[OWNER_FIELD]).alias("stamped_owner"),
    )


def request_commands(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
) -> DataFrame:
    """Convert valid create and revise requests into record service ``commands``, adding metadata fields."""
    commands = _read_valid_writes(spark, data_dir, routing).select(
        *POSITION_COLUMNS,
        "op_name",
        col("write_name").alias("element_type"),
        col("user_id").alias("owner_id"),
        size(fields_with_metadata()).alias("field_count"),
        request_command().alias("command_json"),
    )
    return write_table(commands, f"{out_dir or new_scratch_path(spark)}/commands")


@scratch()
def request_writes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
) -> DataFrame:
    """Apply a backlog of create and revise requests to the target and return one row per non-null field."""
    out_dir = out_dir or new_scratch_path(spark)
    catalog = Catalog.load(spark, data_dir)
    records = read_table(spark, data_dir, "target_records")
    requests = cache(
        _read_validated_requests(
            spark, data_dir, catalog, routing, routing.write_topics
        )
    )
    result = serving.apply_requests(requests, records, IdIssuer.above(records, catalog))
    write_table(result.failed_revises, f"{out_dir}/failed_revises")
    return explode_non_null_fields(
        write_table(result.records, f"{out_dir}/target_records")
    )


def revise_replies(
    spark: SparkSession, data_dir: str, *, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Return the full record state after each revise request, flagging the fields that changed."""
    catalog = Catalog.load(spark, data_dir)
    revises = serving.get_valid_revises(
        _read_validated_requests(
            spark, data_dir, catalog, routing, [routing.update_topic]
        ),
        catalog,
    )
    revised = serving.revise_in_order(
        revises, read_table(spark, data_dir, "target_records"), catalog
    )

    def compare_field(_: Column, before: Column, after: Column) -> Column:
        new_value = text_of(after)
        return struct(
            new_value.alias("field_value"),
            (~new_value.eqNullSafe(text_of(before))).alias("is_changed"),
        )

    fields = explode(map_zip_with("before", "after", compare_field)).alias(
        "field_name", "field"
    )
    exploded = revised.select("at", "record_id", fields).filter(
        col("field.field_value").isNotNull()
    )
    return exploded.select(
        "at.partition_no", "at.offset_no", "field_name", "record_id", "field.*"
    )


def lookup_id_or_name(
    spark: SparkSession, data_dir: str, *, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Return all records that match each undated get request by ID or by the requested field."""
    requests = _read_validated_requests(
        spark, data_dir, Catalog.load(spark, data_dir), routing, [routing.get_topic]
    )
    undated = filter_valid_requests(requests, GET).filter(col("asked_at").isNull())
    gets = stage(
        undated.select(*_MESSAGE_ID_COLUMNS, "table_name", "field_name", "name_or_id")
    )
    matches = lookups.find_records(
        gets, read_table(spark, data_dir, "target_records"), _MESSAGE_ID_COLUMNS
    )
    return matches.select(
        *_MESSAGE_ID_COLUMNS,
        "record_id",
        col("module_name").alias("table_name"),
        "by_id",
        "record_json",
    )


def lookup_id_or_name_at(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
) -> DataFrame:
    """Return the records that match each dated get request by ID or requested field, and by exact creation time.

    The dated requests are first written to ``gets``. Those with an unparseable date or another
    validation error go to its ``verdict=error`` partition.
    """
    requests = _read_validated_requests(
        spark, data_dir, Catalog.load(spark, data_dir), routing, [routing.get_topic]
    )
    status = when(col("reason").isNull(), "valid").otherwise("error").alias("verdict")
    dated = requests.filter(col("date_text") != "").select(
        *_RAW_MESSAGE_COLUMNS,
        "table_name",
        "field_name",
        "name_or_id",
        "asked_at",
        "reason",
        status,
    )
    gets = write_table(
        dated, f"{out_dir or new_scratch_path(spark)}/gets", "verdict"
    ).filter(col("verdict") == "valid")
    matches = lookups.find_records(
        gets,
        read_table(spark, data_dir, "target_records"),
        _MESSAGE_ID_COLUMNS,
        dated=True,
    )
    return matches.select(
        *_MESSAGE_ID_COLUMNS,
        "record_id",
        col("module_name").alias("table_name"),
        "created_at",
        "record_json",
    )


@scratch()
def custom_creates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    routing: Routing = DEFAULT_ROUTING,
    rules: Mapping[str, ticketing.Rule] = ticketing.DEFAULT_RULES,
) -> DataFrame:
    """Create events, season passes and tickets using their business rules, and return each request's outcome.

    Each sold ticket gets a new barcode and takes one of its event's seats.
    """
    out_dir = out_dir or new_scratch_path(spark)
    catalog = Catalog.load(spark, data_dir)
    records = read_table(spark, data_dir, "target_records")
    requests = cache(
        _read_validated_requests(
            spark, data_dir, catalog, routing, routing.create_topics
        )
    )
    result = serving.run_creates(
        requests, records, IdIssuer.above(records, catalog), rules
    )
    write_table(result.records, f"{out_dir}/target_records")
    return write_table(result.outcomes, f"{out_dir}/outcomes")


def _messages(spark: SparkSession, data_dir: str, topics: Sequence[str]) -> DataFrame:
    return deduplicate_messages(
        subscribe(read_table(spark, data_dir, "request_messages"), topics)
    )


def _read_routed_requests(
    spark: SparkSession, data_dir: str, routing: Routing
) -> DataFrame:
    routed = route_requests(_messages(spark, data_dir, routing.request_topics), routing)
    return routed.filter(col("requested_module") != "")


def _read_validated_requests(
    spark: SparkSession,
    data_dir: str,
    catalog: Catalog,
    routing: Routing,
    topics: Sequence[str],
) -> DataFrame:
    return validate_requests(
        route_requests(_messages(spark, data_dir, topics), routing), catalog
    )


def _read_valid_writes(
    spark: SparkSession, data_dir: str, routing: Routing
) -> DataFrame:
    requests = _read_validated_requests(
        spark, data_dir, Catalog.load(spark, data_dir), routing, routing.write_topics
    )
    return filter_valid_requests(requests, CREATE, REVISE)
