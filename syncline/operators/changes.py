"""Decode the change topic and reduce it to the changes a replica needs to apply."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from syncline.catalog import Catalog
from syncline.functions.json_values import (
    as_variant_map,
    null_unless_starts_with,
    get_member,
    null_if_empty,
    starts_with_token,
    string_of,
    text_of,
    with_columns_evaluated_once,
    with_json,
)
from syncline.functions.messages import DELETE, TOPIC_ORDER, UPDATE
from syncline.operators.joins import get_last_per_key
from syncline.operators.timelines import Timeline, last_before
from syncline.sources.topics import deduplicate_messages
from syncline.workspace import stage

RECORD_KEY = ("module_name", "source_id")

UPSERT = "upsert"
SKIPPED = "skipped"
QUARANTINE_REASONS = ("bad_key", "unconfigured", "bad_value")


class ReducedChanges(NamedTuple):
    net: DataFrame
    quarantined: DataFrame


def decode_changes(messages: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``op_name``, ``module_name``, ``source_id``, the parsed ``record`` and a ``status``.

    A *valid change* has status ``upsert`` or ``delete``; only valid changes have a ``source_id``. Other
    operations are ``skipped``. The remaining statuses are listed in ``QUARANTINE_REASONS``.
    """
    parsed = with_json(
        messages, key=null_unless_starts_with("msg_key", "{"), record="msg_value"
    )
    op_name = text_of("key", "operation")
    payload_id = when(op_name == UPDATE, get_member("record", "id")).when(
        op_name == DELETE, col("record")
    )
    decoded = with_columns_evaluated_once(
        parsed,
        op_name=op_name,
        module_name=text_of("key", "module"),
        named_id=string_of(payload_id),
    )
    is_replicated = col("module_name").isin(catalog.replicated().names).eqNullSafe(True)
    status = (
        when(col("key").isNull(), "bad_key")
        .when(~col("op_name").isin(UPDATE, DELETE).eqNullSafe(True), SKIPPED)
        .when(~is_replicated, "unconfigured")
        .when(null_if_empty("named_id").isNull(), "bad_value")
        .when(is_delete(), DELETE)
        .otherwise(UPSERT)
    )
    source_id = when(is_replicated, null_if_empty("named_id"))
    return decoded.withColumns({"status": status, "source_id": source_id}).drop(
        "key", "named_id"
    )


def is_delete() -> Column:
    return col("op_name") == DELETE


def filter_valid_changes(decoded: DataFrame) -> DataFrame:
    return decoded.filter(col("source_id").isNotNull())


def filter_deletes(changes: DataFrame) -> DataFrame:
    """Return only deletes. The predicate on the raw value runs before decoding, so updates are never parsed."""
    return changes.filter(is_delete() & starts_with_token("msg_value", '"'))


def get_quarantined_messages(decoded: DataFrame) -> DataFrame:
    """Return the messages that cannot be applied, with their original columns and a ``reason``."""
    return decoded.filter(col("status").isin(*QUARANTINE_REASONS)).select(
        *_quarantine_columns(decoded)
    )


def compute_net_changes(
    changes: DataFrame, value_cols: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Return each record's latest change and an ``any_delete`` flag. Duplicate messages affect neither."""
    aggregates["any_delete"] = bool_or(is_delete())
    return get_last_per_key(
        changes, RECORD_KEY, TOPIC_ORDER, ["op_name", *value_cols], **aggregates
    )


def reduce_changes(decoded: DataFrame, order_cols: Sequence[str]) -> ReducedChanges:
    """Compute the net changes and deduplicated quarantined messages in a single pass.

    A net change has the latest ``record`` and the position of the ``last_delete``. Each quarantined message
    forms its own group, so only the much smaller aggregated result needs to be staged.
    """
    quarantine_struct = when(
        col("source_id").isNull(), struct(*_quarantine_columns(decoded))
    )
    messages = decoded.filter(col("status") != SKIPPED).withColumn(
        "refused", quarantine_struct
    )
    value_cols = ["op_name", "record"]
    last_delete = F.max(when(is_delete(), struct(*order_cols)))
    aggregated = stage(
        get_last_per_key(
            messages,
            ["refused", *RECORD_KEY],
            order_cols,
            value_cols,
            last_delete=last_delete,
        )
    )
    return ReducedChanges(
        net=filter_valid_changes(aggregated).drop("refused"),
        quarantined=aggregated.filter(col("source_id").isNull()).select("refused.*"),
    )


def compact_changes(changes: DataFrame) -> DataFrame:
    """Keep each record's latest delete, and its latest update unless that delete follows it.

    The delete is retained even when an update follows, because it clears the fields that are not replicated.
    """
    message = struct(*TOPIC_ORDER, "topic", "msg_key", "msg_value")
    latest_messages = changes.groupBy(*RECORD_KEY).agg(
        F.max(when(is_delete(), message)).alias("tombstone"),
        F.max(message).alias("last"),
    )
    return latest_messages.select(
        *RECORD_KEY, inline(array_distinct(array_compact(array("tombstone", "last"))))
    )


def drop_redundant_updates(changes: DataFrame, catalog: Catalog) -> DataFrame:
    """Drop updates whose replicated fields are unchanged from the immediately preceding update.

    ``absorbed`` counts the updates dropped after each retained change. Only a digest of the fields is shuffled.
    """
    field_values = transform(
        catalog.copied_fields(), lambda name: text_of(col("fields")[name])
    )
    digest = when(is_delete(), lit(b"")).otherwise(
        unhex(sha2(to_json(field_values), 256))
    )
    digests = with_columns_evaluated_once(
        changes, fields=as_variant_map("record")
    ).select(*RECORD_KEY, *TOPIC_ORDER, "op_name", digest.alias("digest"))
    is_retained = is_delete() | ~col("digest").eqNullSafe(col("previous"))
    retained_change = when(is_retained, struct("partition_no", "offset_no", "op_name"))
    timeline = (
        Timeline.staged(deduplicate_messages(digests), RECORD_KEY, TOPIC_ORDER)
        .with_running(previous=last_before("digest"))
        .with_running(kept_before=last_before(retained_change))
    )
    runs = timeline.rows.groupBy(
        *RECORD_KEY, coalesce(retained_change, "kept_before").alias("kept")
    )
    return runs.agg((count("*") - 1).alias("absorbed")).select(
        "kept.partition_no", "kept.offset_no", *RECORD_KEY, "kept.op_name", "absorbed"
    )


def _quarantine_columns(decoded: DataFrame) -> list[Column | str]:
    derived_cols = "op_name", *RECORD_KEY, "record", "status"
    return [
        *(name for name in decoded.columns if name not in derived_cols),
        col("status").alias("reason"),
    ]
