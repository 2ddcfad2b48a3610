"""Apply any number of ordered writes to the record table in one set-based merge.

A *write* identifies a stored record by ``record_no`` or a new one by ``origin``. It has a ``module_name``,
a position ``at``, the ``fields`` to set, and the flags ``is_replace`` (omitted fields are dropped)
and ``is_delete`` (later writes cannot undo it). A *net write* combines all writes to one record. Instead
of ``at`` it has ``set_by``, which maps each field to the position that last set it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode_outer,
    map_from_arrays,
    max_by,
    struct,
    to_json,
    when,
)

from syncline.functions.fields import merge_fields
from syncline.functions.json_values import as_variant_map, with_objects
from syncline.operators.joins import union_all
from syncline.operators.records import RECORD_COLUMNS, IdIssuer, select_record_columns

_RECORD_KEY_COLUMNS = ("record_no", "origin", "module_name")


def compute_net_writes(writes: DataFrame) -> DataFrame:
    """Compact each record's writes into a single equivalent write.

    The latest value per field is computed with an aggregate, so a hot record is reduced to one row per
    field and task before the shuffle, and ``collect_list`` holds at most one entry per field.
    """
    field_writes = writes.select("*", explode_outer("fields").alias("name", "value"))
    per_field = field_writes.groupBy(*_RECORD_KEY_COLUMNS, "name").agg(
        max_by("value", "at").alias("value"),
        F.max("at").alias("at"),
        F.max(when(col("is_replace"), col("at"))).alias("replaced_at"),
        bool_or("is_delete").alias("is_delete"),
    )
    per_record = per_field.groupBy(*_RECORD_KEY_COLUMNS).agg(
        collect_list(
            when(col("name").isNotNull(), struct("name", "value", "at"))
        ).alias("entries"),
        F.max("replaced_at").alias("replaced_at"),
        bool_or("is_delete").alias("is_delete"),
    )
    is_replace = col("replaced_at").isNotNull()
    current_entries = F.filter(
        "entries", lambda entry: ~is_replace | (entry["at"] >= col("replaced_at"))
    )
    sorted_entries = array_sort(
        current_entries,
        lambda left, right: when(left["name"] < right["name"], -1).otherwise(1),
    )
    return per_record.withColumn("entries", sorted_entries).select(
        *_RECORD_KEY_COLUMNS,
        map_from_arrays("entries.name", "entries.value").alias("fields"),
        map_from_arrays("entries.name", "entries.at").alias("set_by"),
        is_replace.alias("is_replace"),
        "is_delete",
    )


def update_stored_records(records: DataFrame, net_writes: DataFrame) -> DataFrame:
    """Apply net writes to stored records. Unmatched records keep their JSON and get a null ``set_by``."""
    changes = net_writes.filter(col("record_no").isNotNull()).drop(
        "module_name", "origin"
    )
    active_records = (
        select_record_columns(records)
        .join(changes, "record_no", "left")
        .filter(~col("is_delete").eqNullSafe(True))
    )
    parsed = with_objects(
        active_records, stored=when(~col("is_replace"), col("record_json"))
    )
    merged_json = when(
        col("fields").isNotNull(),
        to_json(merge_fields(as_variant_map("stored"), "fields")),
    )
    updated = parsed.withColumn("record_json", coalesce(merged_json, "record_json"))
    return updated.drop("stored", "fields", "is_replace", "is_delete")


def build_new_records(rows: DataFrame, issuer: IdIssuer) -> DataFrame:
    """Build records with generated ids from rows with ``module_name``, ``origin`` and ``fields``."""
    return issuer.issue(
        rows.withColumn("record_json", to_json("fields")).drop("fields")
    )


def merge_writes(
    records: DataFrame, net_writes: DataFrame, issuer: IdIssuer
) -> DataFrame:
    """Merge net writes, including inserts, into the record table and return it with ``set_by``."""
    inserts = build_new_records(net_writes.filter(col("record_no").isNull()), issuer)
    return union_all(
        update_stored_records(records, net_writes),
        inserts.select(*RECORD_COLUMNS, "set_by"),
    )
