"""Determine which failed writes can safely be republished to their request topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    map_keys,
    size,
    struct,
    to_json,
    when,
)

from syncline.functions.fields import OWNER_FIELD, filter_fields
from syncline.functions.json_values import (
    as_variant_map,
    is_object,
    get_member,
    null_if_empty,
    string_of,
    text_of,
    with_objects,
)
from syncline.functions.messages import partition_for
from syncline.operators.joins import skew_join
from syncline.operators.responses import OK, REFUSED, with_outcome
from syncline.routing import DEFAULT_ROUTING, Routing
from syncline.sources.topics import subscribe
from syncline.workspace import stage

UNREADABLE = "unreadable"
IN_DOUBT = "in_doubt"
SUPERSEDED = "superseded"
RESEND = "resend"

# Command fields that the service adds to the client's payload.
_SYSTEM_FIELDS = ("id", OWNER_FIELD, "element_type")


def classify_failed_writes(
    calls: DataFrame, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Assign each failed create and revise a ``verdict`` and, for ``resend``, the ``fields`` to send.

    A call is ``unreadable`` if its key, its element or a revise's id is missing. A create is ``in_doubt``
    unless the service refused it, since its record may exist. Fields overwritten by a later successful
    revise of the same record are dropped from a failed revise, which is ``superseded`` if none remain.
    """
    is_revise = col("topic") == routing.update_topic
    commands = with_objects(
        with_outcome(subscribe(calls, routing.write_topics)), command="command_json"
    )
    parsed = with_objects(commands, element=string_of(get_member("command", "element")))
    has_failed = ~((col("outcome") == OK) & is_object("result"))
    writes = stage(
        parsed.filter(has_failed | is_revise).select(
            "call_no",
            when(is_revise, null_if_empty(text_of("element", "id"))).alias("record_id"),
            array_except(
                map_keys(as_variant_map("element")), lit(list(_SYSTEM_FIELDS))
            ).alias("names"),
            when(
                has_failed,
                struct("topic", "request_key", "command_json", "outcome", "element"),
            ).alias("failed"),
        )
    )

    is_failed = col("failed").isNotNull()
    field_writes = writes.filter(col("record_id").isNotNull()).withColumn(
        "name", explode("names")
    )
    latest_successful = (
        field_writes.filter(~is_failed)
        .groupBy("record_id", "name")
        .agg(F.max("call_no").alias("set_by"))
    )
    joined = skew_join(
        field_writes.filter(is_failed),
        latest_successful,
        ["record_id", "name"],
        "inner",
    )
    superseded = joined.filter(col("set_by") > col("call_no"))
    stale_fields = superseded.groupBy("call_no").agg(collect_set("name").alias("stale"))

    failed = (
        writes.filter(is_failed)
        .select("call_no", "record_id", "names", "failed.*")
        .join(stale_fields, "call_no", "left")
    )
    payload_names = coalesce(array_except("names", "stale"), "names")
    verdict = (
        when(
            isnull("key") | isnull("element") | (is_revise & isnull("record_id")),
            UNREADABLE,
        )
        .when(~is_revise & (col("outcome") != REFUSED), IN_DOUBT)
        .when(is_revise & (size(payload_names) == 0), SUPERSEDED)
        .otherwise(RESEND)
    )
    field_names = when(is_revise, array_append(payload_names, "id")).otherwise(
        payload_names
    )
    fields = when(
        verdict == RESEND, filter_fields(as_variant_map("element"), field_names)
    )
    return with_objects(failed, key="request_key").select(
        "call_no",
        "topic",
        "request_key",
        "command_json",
        "record_id",
        verdict.alias("verdict"),
        fields.alias("fields"),
    )


def build_retry_requests(
    classified_writes: DataFrame, num_partitions: int
) -> DataFrame:
    """Build the messages to resend. Revises of the same record share a partition, and ``call_no`` defines their order."""
    return classified_writes.filter(col("verdict") == RESEND).select(
        "call_no",
        "topic",
        partition_for(
            coalesce("record_id", col("call_no").cast("string")), num_partitions
        ).alias("partition_no"),
        col("request_key").alias("msg_key"),
        size("fields").alias("field_count"),
        to_json("fields").alias("msg_value"),
    )
