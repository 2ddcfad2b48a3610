"""Replicate source changes to the target, where each replica stores its source id in a key field."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    greatest,
    is_variant_null,
    lit,
    map_filter,
    size,
    struct,
    to_json,
    when,
)

from syncline.catalog import Catalog, Module
from syncline.functions.fields import (
    OWNER_FIELD,
    merge_fields,
    project_fields,
    stamp_owner,
)
from syncline.functions.json_values import (
    ColumnOrName,
    as_column,
    as_json_string,
    as_variant_map,
    text_of,
    with_columns_evaluated_once,
    with_objects,
)
from syncline.functions.messages import TOPIC_ORDER
from syncline.operators.changes import (
    RECORD_KEY,
    UPSERT,
    is_delete,
    compute_net_changes,
    filter_deletes,
)
from syncline.operators.joins import get_first_per_key, skew_join, union_all
from syncline.operators.records import (
    IdIssuer,
    select_record_columns,
    new_origin,
    filter_replicas,
    with_source_id,
)
from syncline.operators.timelines import Timeline, running_count
from syncline.sources.topics import deduplicate_messages
from syncline.workspace import cache, stage

# Log positions of a replica row's last change, last delete and creating update (null for a seeded record).
REPLICA_POSITIONS = ("applied", "deleted", "born")


def with_copied_fields(
    changes: DataFrame, catalog: Catalog, record: ColumnOrName = "record"
) -> DataFrame:
    """Add ``fields`` with the module's copied fields. Fields missing from the record are sent as null."""
    parsed = with_columns_evaluated_once(changes, fields=as_variant_map(record))
    return parsed.withColumn(
        "fields", project_fields("fields", catalog.copied_fields())
    )


def with_replica_fields(
    changes: DataFrame, catalog: Catalog, user: str, record: ColumnOrName = "record"
) -> DataFrame:
    """Add ``fields`` with the copied fields, the owner and the key field (the source id), in that order."""
    external_key = create_map(catalog.key_field(), as_json_string("source_id"))
    copied = with_copied_fields(changes, catalog, record)
    return copied.withColumn(
        "fields", merge_fields(stamp_owner("fields", lit(user)), external_key)
    )


def get_live_records(changes: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest ``record`` for each source id whose latest change is an update."""
    return compute_net_changes(changes, ["record"], **aggregates).filter(~is_delete())


def build_typed_replica(
    live_records: DataFrame, module: Module, user: str, *extra_columns: str
) -> DataFrame:
    """Return one module's live records as a table with a column per replicated field."""
    columns = {name: text_of("record", name) for name in module.copied_fields}
    columns |= {OWNER_FIELD: lit(user), module.key_field: col("source_id")}
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return live_records.filter(col("module_name") == module.name).select(
        *aliased_columns, *extra_columns
    )


def find_replicas(
    changes: DataFrame, records: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return ``module_name, source_id, record_no, target_id`` for every replica of a changed source record."""
    replicas = filter_replicas(records, catalog).select(
        *RECORD_KEY, "record_no", col("record_id").alias("target_id")
    )
    return skew_join(
        replicas, changes.select(*RECORD_KEY).distinct(), RECORD_KEY, "left_semi"
    )


def get_first_matches(matches: DataFrame) -> DataFrame:
    """Return the match with the lowest record number for each source id, along with the ``match_count``."""
    return get_first_per_key(
        matches, RECORD_KEY, ["record_no"], ["target_id"], match_count=count("*")
    )


def mark_first_matches(matches: DataFrame) -> DataFrame:
    """Add ``match_count`` and ``is_first`` to every match."""
    match_stats = matches.groupBy(*RECORD_KEY).agg(
        count("*").alias("match_count"), F.min("record_no").alias("first_no")
    )
    joined = skew_join(matches, match_stats, RECORD_KEY, "inner")
    return joined.withColumn("is_first", col("record_no") == col("first_no")).drop(
        "first_no"
    )


def pair_deletes(changes: DataFrame, records: DataFrame, catalog: Catalog) -> DataFrame:
    """Join the n-th delete of each source id to its n-th replica by record number, if one exists."""
    deletes = stage(
        deduplicate_messages(filter_deletes(changes).select(*RECORD_KEY, *TOPIC_ORDER))
    )
    matches = stage(find_replicas(deletes, records, catalog))

    def with_row_number(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        return (
            Timeline.of(df, RECORD_KEY, order_by)
            .with_running(turn=running_count())
            .rows
        )

    return skew_join(
        with_row_number(deletes, TOPIC_ORDER),
        with_row_number(matches, ["record_no"]),
        [*RECORD_KEY, "turn"],
    )


def build_replication_commands(
    changes: DataFrame, records: DataFrame, catalog: Catalog, user: str
) -> DataFrame:
    """Build the service command for each change. A delete targets its first replica, or is dropped if it has none."""
    source_columns = [
        "partition_no",
        "offset_no",
        "sent_at",
        col("module_name").alias("element_type"),
        "source_id",
    ]
    upserts = with_replica_fields(changes.filter(~is_delete()), catalog, user).select(
        *source_columns,
        lit(UPSERT).alias("op_name"),
        catalog.key_field().alias("search_on"),
        size(map_filter("fields", lambda _, value: is_variant_null(value))).alias(
            "null_fields"
        ),
        to_json("fields").alias("element_json"),
    )
    first_replicas = get_first_matches(
        filter_replicas(records, catalog).withColumnRenamed("record_id", "target_id")
    )
    deletes = skew_join(
        filter_deletes(changes), first_replicas, RECORD_KEY, "inner"
    ).select(*source_columns, "op_name", "target_id")
    return union_all(upserts, deletes).withColumn("user_id", lit(user))


def as_write_commands(commands: DataFrame) -> DataFrame:
    """Convert the persisted output of ``build_replication_commands`` to the input schema of ``delivery.deliver``."""
    numbered = (
        Timeline.of(commands, [], TOPIC_ORDER)
        .with_running(command_no=running_count())
        .rows
    )
    return numbered.withColumnsRenamed(
        {"target_id": "record_id", "source_id": "record_key"}
    )


def seed_replica(records: DataFrame, catalog: Catalog, position_type: str) -> DataFrame:
    """Build the initial replica table from the target's records, before any change is applied.

    Each row also has ``source_id``, ``is_live`` (false for a tombstone) and the ``REPLICA_POSITIONS`` columns.
    """
    state_columns = dict.fromkeys(REPLICA_POSITIONS, lit(None).cast(position_type)) | {
        "is_live": lit(True)
    }
    return (
        with_source_id(select_record_columns(records), catalog)
        .drop("stored")
        .withColumns(state_columns)
    )


def match_replica(net_changes: DataFrame, replica: DataFrame) -> DataFrame:
    """Join each net change to its first matching replica row and add the match count as ``copies``."""
    value_columns = [
        name for name in replica.columns if name not in (*RECORD_KEY, "record_no")
    ]
    first_replicas = get_first_per_key(
        replica, RECORD_KEY, ["record_no"], value_columns, copies=count("*")
    )
    return net_changes.join(first_replicas, list(RECORD_KEY), "left").fillna(
        {"copies": 0, "is_live": False}
    )


def get_update_times(decoded: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the record key, log position (``at``) and timestamp (``updated_at``) of each valid update."""
    updates = decoded.filter(col("status") == UPSERT)
    return updates.select(
        *RECORD_KEY, struct(*order_by).alias("at"), col("sent_at").alias("updated_at")
    )


def find_late_deletes(matched: DataFrame) -> DataFrame:
    """Return the keys of records whose delete arrived after a later change had been applied."""
    return matched.filter(col("last_delete") < col("applied")).select(*RECORD_KEY)


def merge_replica(
    matched: DataFrame,
    updates: DataFrame,
    order_by: Sequence[str],
    user: str,
    issuer: IdIssuer,
) -> DataFrame:
    """Return the replica rows to write for the matched changes; ``is_removed`` flags the rows to delete.

    A change at or before a row's position is a duplicate or stale, and tombstones keep their position,
    so the result is independent of arrival order. Every delete, even a late-arriving one, removes the
    record that existed before it. The first update after the last delete creates a new record with a
    new id and only the copied fields. Source ids with multiple replicas are left untouched.

    ``updates`` is the output of ``get_update_times`` for these changes, and for all earlier changes to the
    records returned by ``find_late_deletes``.
    """
    mergeable = matched.filter(col("copies") <= 1).withColumn(
        "deleted", greatest("deleted", "last_delete")
    )
    candidate_updates = skew_join(
        updates, mergeable.select(*RECORD_KEY, "deleted"), RECORD_KEY, "inner"
    )
    first_updates = get_first_per_key(
        candidate_updates.filter(_is_after("at", "deleted")),
        RECORD_KEY,
        ["at"],
        ["updated_at"],
    )

    position = struct(*order_by)
    is_newer = _is_after(position, "applied")
    is_retained = col("is_live") & ~_is_after("last_delete", "born")
    resets_creation = ~is_retained | (col("at") < col("born"))
    is_live = when(is_newer, ~is_delete()).otherwise(col("is_live"))
    needs_new_record = is_live & ~is_retained

    parsed = with_objects(
        mergeable.join(first_updates, list(RECORD_KEY), "left"), stored="record_json"
    )
    latest_record = when(is_newer, col("record")).otherwise(col("stored"))
    projected = with_replica_fields(parsed, issuer.catalog, user, latest_record)
    merged = cache(
        projected.select(
            *RECORD_KEY,
            "record_no",
            "record_id",
            "origin",
            when(resets_creation, col("updated_at"))
            .otherwise(col("created_at"))
            .alias("created_at"),
            when(
                is_live,
                to_json(
                    merge_fields(when(is_retained, as_variant_map("stored")), "fields")
                ),
            ).alias("record_json"),
            greatest(position, "applied").alias("applied"),
            "deleted",
            when(resets_creation, col("at")).otherwise(col("born")).alias("born"),
            is_live.alias("is_live"),
            needs_new_record.alias("is_removed"),
        )
    )
    inserts = merged.filter(col("is_removed") | col("record_no").isNull())
    inserts = inserts.withColumns(
        {"origin": new_origin("source_id"), "is_removed": lit(False)}
    )
    return union_all(merged.filter(col("record_no").isNotNull()), issuer.issue(inserts))


def _is_after(position: ColumnOrName, other: str) -> Column:
    """Return whether ``position`` is non-null and ``other`` is either earlier or null."""
    return coalesce(as_column(position) > col(other), as_column(position).isNotNull())
