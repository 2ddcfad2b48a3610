"""Reconstruct record history from the source's change journal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, struct, when

from syncline.functions.fields import diff_fields
from syncline.functions.json_values import as_string_map, with_objects
from syncline.functions.messages import operation_name
from syncline.operators.joins import get_last_per_key
from syncline.operators.timelines import (
    Timeline,
    next_value,
    last_before,
    running_count,
)


def build_record_versions(journal: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one numbered row per record version, with the journal entry that closed it."""
    is_version = ~col("is_deleted")
    next_entry = col("closing")
    timeline = Timeline.of(journal, ["record_id"], ["seq"]).with_running(
        version_no=running_count(is_version),
        closing=next_value(struct("seq", "modified_at", "is_deleted")),
    )
    return timeline.rows.filter(is_version).select(
        "seq",
        "record_id",
        "version_no",
        col("modified_at").alias("valid_from"),
        next_entry["modified_at"].alias("valid_to"),
        next_entry["seq"].alias("next_seq"),
        when(next_entry.isNotNull(), operation_name(next_entry["is_deleted"])).alias(
            "closed_by"
        ),
        next_entry.isNull().alias("is_current"),
        "record_json",
    )


def records_as_of(journal: DataFrame, timestamp: Column) -> DataFrame:
    """Return a snapshot of the records at ``timestamp``, based on ``modified_at`` regardless of late arrival."""
    valid_entries = _parse_valid_entries(
        journal.filter(col("modified_at") <= timestamp)
    )
    latest_entries = get_last_per_key(
        valid_entries,
        ["record_id"],
        ["modified_at", "seq"],
        ["is_deleted", "record_json"],
    )
    return latest_entries.filter(~col("is_deleted")).select(
        "record_id", "seq", "modified_at", "record_json"
    )


def diff_record_versions(
    journal: DataFrame, ignored_fields: Sequence[str] = ()
) -> DataFrame:
    """Return one row per field whose string value changed between consecutive versions of a record."""
    field_values = when(~col("is_deleted"), as_string_map("record"))
    versions = _parse_valid_entries(journal).select(
        "seq", "record_id", "modified_at", field_values.alias("texts")
    )
    timeline = Timeline.of(versions, ["record_id"], ["seq"], sample_from=journal)
    version_pairs = timeline.with_running(previous=last_before(struct("texts"))).rows
    changes = version_pairs.filter(
        col("texts").isNotNull() & col("previous.texts").isNotNull()
    ).select(
        "seq",
        "record_id",
        "modified_at",
        explode(diff_fields("previous.texts", "texts")).alias("field_name", "pair"),
    )
    filtered_changes = changes.filter(~col("field_name").isin(*ignored_fields))
    return filtered_changes.select(
        "seq", "field_name", "record_id", "modified_at", "pair.*"
    )


def _parse_valid_entries(journal: DataFrame) -> DataFrame:
    """Add the parsed ``record`` column, keeping only deletes and updates that parse successfully."""
    return with_objects(journal, record="record_json").filter(
        col("is_deleted") | col("record").isNotNull()
    )
