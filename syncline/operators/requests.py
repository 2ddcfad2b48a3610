"""Route, validate and add metadata to messages from the request topics."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    replace,
    to_json,
    when,
)

from syncline.catalog import Catalog
from syncline.functions.fields import OWNER_FIELD, set_string_fields
from syncline.functions.json_values import (
    typed_literal,
    as_variant_map,
    null_if_empty,
    text_of,
    with_columns_evaluated_once,
    with_objects,
)
from syncline.functions.messages import command_json
from syncline.functions.times import parse_time
from syncline.routing import DEFAULT_ROUTING, Routing
from syncline.sources.topics import subscribe

GET, CREATE, REVISE = "get", "create", "revise"

# Maps each decoded column to its JSON field in the request key. The session id is a credential:
# it stays in the key, which replies echo, and is never extracted into a column.
KEY_FIELDS = {
    "username": "username",
    "requested_module": "module",
    "user_id": "userID",
    "name_or_id": "nameOrId",
    "field_name": "nameOrIdFieldName",
    "date_text": "date",
}

_ROUTE_TYPE = (
    "struct<table_name:string,write_name:string,create_op:string,is_ticket:boolean>"
)


def is_kind(*kinds: str) -> Column:
    return col("request_kind").isin(*kinds)


def dispatch_requests(
    messages: DataFrame, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Filter messages to the request topics and derive ``request_kind`` from the topic."""
    topic = col("topic")
    kind = (
        when(topic == routing.get_topic, GET)
        .when(topic == routing.update_topic, REVISE)
        .otherwise(CREATE)
    )
    return subscribe(messages, routing.request_topics).withColumn("request_kind", kind)


def decode_keys(requests: DataFrame) -> DataFrame:
    """Add the ``KEY_FIELDS`` columns and ``has_key``, which is false if the key is not a JSON object."""
    key_columns = {column: text_of("key", name) for column, name in KEY_FIELDS.items()}
    return with_columns_evaluated_once(
        with_objects(requests, key="msg_key"),
        has_key=col("key").isNotNull(),
        **key_columns,
    ).drop("key")


def decode_elements(requests: DataFrame) -> DataFrame:
    """Parse each write's value into ``element`` (null if not a JSON object). Values of get requests are ignored."""
    return with_objects(requests, element=when(~is_kind(GET), col("msg_value")))


def route_requests(
    messages: DataFrame, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Decode the keys and add ``table_name``, ``write_name``, the service's ``op_name`` and ``is_ticket``."""
    routes_by_module = {route.module: asdict(route) for route in routing.routes}
    route = typed_literal(routes_by_module, f"map<string,{_ROUTE_TYPE}>")[
        col("requested_module")
    ]
    create_op = coalesce(route["create_op"], lit(CREATE))
    return decode_keys(dispatch_requests(messages, routing)).withColumns(
        {
            "table_name": coalesce(route["table_name"], "requested_module"),
            "write_name": coalesce(route["write_name"], "requested_module"),
            "op_name": when(is_kind(GET), "query")
            .when(is_kind(REVISE), REVISE)
            .otherwise(create_op),
            "is_ticket": is_kind(CREATE) & route["is_ticket"].eqNullSafe(True),
        }
    )


def validate_requests(routed: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``element`` for writes, the parsed date ``asked_at`` for gets, and the rejection ``reason``, if any."""
    is_get = is_kind(GET)
    requested_time = parse_time("date_text", allow_bare_date=True)
    is_known_field = array_contains(
        catalog.field_names("table_name"), col("field_name")
    )
    is_unknown = ~catalog.describes("table_name") | (is_get & ~is_known_field)
    # Clients receive these messages on the error topic. The first failing check takes precedence.
    reason = (
        when(~col("has_key"), "Bad key")
        .when(
            _is_missing("requested_module") | (is_get & _is_missing("field_name")),
            "Miss module field",
        )
        .when(is_get & _is_missing("name_or_id"), "Miss nameOrId field")
        .when(~is_get & col("element").isNull(), "Bad value")
        .when(is_get & ~_is_missing("date_text") & requested_time.isNull(), "Bad date")
        .when(is_unknown, concat(lit("Error on: "), "requested_module"))
    )
    return with_columns_evaluated_once(
        decode_elements(routed), asked_at=requested_time, reason=reason
    )


def filter_valid_requests(requests: DataFrame, *kinds: str) -> DataFrame:
    return requests.filter(col("reason").isNull() & is_kind(*kinds))


def fields_with_metadata() -> Column:
    """Return a write's fields with the requesting user as owner and the write name as ``element_type``."""
    return set_string_fields(
        as_variant_map("element"),
        **{OWNER_FIELD: "user_id", "element_type": "write_name"},
    )


def request_command() -> Column:
    """Build the service command for a write, or null if its module or element is missing."""
    is_complete = col("element").isNotNull() & ~_is_missing("write_name")
    return when(
        is_complete,
        command_json(elementType="write_name", element=to_json(fields_with_metadata())),
    )


def build_lookup_query() -> Column:
    """Build the service query for a valid get. Quotes are escaped in the search value, the only free-form input."""
    escaped_value = replace("name_or_id", lit("'"), lit("''"))
    base_query = format_string(
        "select * from %s where (id = '%s' or %s = '%s')",
        "table_name",
        escaped_value,
        "field_name",
        escaped_value,
    )
    date_filter = when(
        ~_is_missing("date_text"), format_string(" and createdtime = '%s'", "date_text")
    )
    return concat_ws("", base_query, date_filter, lit(";"))


def _is_missing(name: str) -> Column:
    return null_if_empty(name).isNull()
