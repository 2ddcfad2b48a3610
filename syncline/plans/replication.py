"""Batch jobs that decode, compact and replay the change topic and map it onto the target."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, when

from syncline.catalog import Catalog
from syncline.defaults import CHANGE_TOPIC, JOB_USER, SUBSCRIBED_MODULES
from syncline.functions.fields import OWNER_FIELD
from syncline.functions.json_values import text_of
from syncline.functions.messages import command_json
from syncline.operators import changes, remote_lookups, replica
from syncline.operators.changes import (
    RECORD_KEY,
    decode_changes,
    get_quarantined_messages,
    filter_valid_changes,
)
from syncline.operators.clients import Connect, ServiceClient
from syncline.operators.joins import union_all
from syncline.plans.records import open_target_table
from syncline.sources.standing_tables import TableUpdate
from syncline.sources.tables import MESSAGE_SCHEMA, read_table, write_table
from syncline.sources.topics import deduplicate_messages, subscribe
from syncline.workspace import cache, new_scratch_path, scratch, stage

_MESSAGE_ID_COLUMNS = ("partition_no", "offset_no")


def read_changes(
    spark: SparkSession, data_dir: str, catalog: Catalog, topic: str
) -> DataFrame:
    """Read the topic's valid changes, including redelivered duplicates."""
    return filter_valid_changes(
        decode_changes(_messages(spark, data_dir, topic), catalog)
    )


@scratch()
def change_decode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: str = CHANGE_TOPIC,
) -> DataFrame:
    """Classify change topic messages as upserts, deletes, skipped or quarantined.

    Output is written in a single pass, partitioned by verdict, with keys and values unchanged: ``verdict=valid``
    holds the changes and ``verdict=quarantine`` holds invalid messages with their rejection reason.
    """
    decoded = decode_changes(
        deduplicate_messages(_messages(spark, data_dir, topic)),
        Catalog.load(spark, data_dir),
    )
    verdict = (
        when(col("source_id").isNotNull(), "valid")
        .when(col("status") == changes.SKIPPED, changes.SKIPPED)
        .otherwise("quarantine")
    )
    path = f"{out_dir or new_scratch_path(spark)}/messages"
    written = write_table(
        decoded.drop("record").withColumn("verdict", verdict), path, "verdict"
    )
    return written.select(*_MESSAGE_ID_COLUMNS, "status", "op_name", *RECORD_KEY)


def operation_split(
    spark: SparkSession, data_dir: str, *, topic: str = CHANGE_TOPIC
) -> DataFrame:
    """Return the replication action, upsert or delete, for each valid message."""
    valid = read_changes(spark, data_dir, Catalog.load(spark, data_dir), topic)
    return deduplicate_messages(
        valid.select(*_MESSAGE_ID_COLUMNS, col("status").alias("action"), *RECORD_KEY)
    )


def latest_change(
    spark: SparkSession, data_dir: str, *, topic: str = CHANGE_TOPIC
) -> DataFrame:
    """Return each record's latest change, its change count and whether it was ever deleted."""
    valid = _read_deduplicated_changes(
        spark, data_dir, Catalog.load(spark, data_dir), topic
    )
    latest = changes.compute_net_changes(valid, ["msg_value"], changes=count("*"))
    return latest.select(
        *RECORD_KEY,
        "op_name",
        "sent_at",
        *_MESSAGE_ID_COLUMNS,
        "msg_value",
        "changes",
        "any_delete",
    )


def change_log_compaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: str = CHANGE_TOPIC,
) -> DataFrame:
    """Compact the change topic to the one or two messages per record that produce the same replica."""
    compacted = changes.compact_changes(
        read_changes(spark, data_dir, Catalog.load(spark, data_dir), topic)
    )
    written = write_table(
        compacted, f"{out_dir or new_scratch_path(spark)}/compacted_messages"
    )
    return written.select(
        *_MESSAGE_ID_COLUMNS, *RECORD_KEY, "sent_at", "msg_key", "msg_value"
    )


def redundant_update_filter(
    spark: SparkSession, data_dir: str, *, topic: str = CHANGE_TOPIC
) -> DataFrame:
    """Drop updates that change no replicated fields, to avoid unnecessary writes to the target."""
    catalog = Catalog.load(spark, data_dir)
    return changes.drop_redundant_updates(
        read_changes(spark, data_dir, catalog, topic), catalog
    )


def field_projection(
    spark: SparkSession, data_dir: str, *, topic: str = CHANGE_TOPIC
) -> DataFrame:
    """Return the replicated fields of each update, with explicit nulls for missing fields."""
    catalog = Catalog.load(spark, data_dir)
    updates = _read_deduplicated_changes(spark, data_dir, catalog, topic).filter(
        ~changes.is_delete()
    )
    return _explode_field_values(
        replica.with_copied_fields(updates, catalog),
        *_MESSAGE_ID_COLUMNS,
        "module_name",
    )


def external_key_mapping(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = CHANGE_TOPIC,
    user: str = JOB_USER,
) -> DataFrame:
    """Map each live source record to its target fields: the replicated fields, owner and external key."""
    catalog = Catalog.load(spark, data_dir)
    live_records = replica.get_live_records(
        read_changes(spark, data_dir, catalog, topic)
    )
    fields = _explode_field_values(
        replica.with_replica_fields(live_records, catalog, user), *RECORD_KEY
    )
    return fields.withColumn("is_key", col("field_name") == catalog.key_field())


def external_key_lookup(
    spark: SparkSession, data_dir: str, *, topic: str = CHANGE_TOPIC
) -> DataFrame:
    """Find all target replicas of each changed source record and flag the first match."""
    matches = replica.mark_first_matches(
        stage(_read_replica_matches(spark, data_dir, topic))
    )
    return matches.select(*RECORD_KEY, "target_id", "match_count", "is_first")


def first_match(
    spark: SparkSession, data_dir: str, *, topic: str = CHANGE_TOPIC
) -> DataFrame:
    """Map each changed source id to its first matching target record, which its commands would apply to."""
    return replica.get_first_matches(
        _read_replica_matches(spark, data_dir, topic)
    ).select(*RECORD_KEY, "target_id")


@scratch()
def replica_commands(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: str = CHANGE_TOPIC,
    user: str = JOB_USER,
) -> DataFrame:
    """Write the upsert and delete ``commands`` that would replicate the topic into a remote target."""
    written = write_table(
        _commands(spark, data_dir, topic, user),
        f"{out_dir or new_scratch_path(spark)}/commands",
    )
    return written.select(
        *_MESSAGE_ID_COLUMNS,
        "op_name",
        "element_type",
        "source_id",
        "search_on",
        "target_id",
        "null_fields",
        "element_json",
    )


def command_build(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = CHANGE_TOPIC,
    user: str = JOB_USER,
) -> DataFrame:
    """Serialize the replication commands in the record service's request format."""
    payload = command_json(
        elementType="element_type",
        element="element_json",
        searchOn="search_on",
        id="target_id",
    )
    return _commands(spark, data_dir, topic, user).select(
        *_MESSAGE_ID_COLUMNS, "op_name", payload.alias("command_json")
    )


@scratch()
def record_delete(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: str = CHANGE_TOPIC,
    target_dir: str | None = None,
) -> DataFrame:
    """Apply the topic's deletes, one record per delete, to a target that may contain duplicate source ids.

    If ``target_dir`` is set, the persistent table there is updated in place.
    """
    out_dir = out_dir or new_scratch_path(spark)
    catalog = Catalog.load(spark, data_dir)
    records = read_table(spark, data_dir, "target_records")
    table = open_target_table(spark, target_dir)
    table_update = TableUpdate(
        records, f"{out_dir}/target_records", table, _messages(spark, data_dir, topic)
    )
    paired = replica.pair_deletes(
        read_changes(spark, data_dir, catalog, topic), table_update.stored, catalog
    )
    deletes = table_update.report(paired, f"{out_dir}/deletes")
    table_update.apply(
        deletes.select("record_no"),
        lambda existing: existing.join(deletes, "record_no", "left_anti"),
    )
    return deletes.select(
        *_MESSAGE_ID_COLUMNS, *RECORD_KEY, col("target_id").alias("deleted_id")
    )


def remote_lookup_delete(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    connect: Connect,
    topic: str = CHANGE_TOPIC,
    user: str = JOB_USER,
    replication: Mapping | None = None,
    connections: int | None = None,
    attempts: int = ServiceClient.attempts,
    pause_seconds: float = ServiceClient.pause_seconds,
    trip_after: int | None = ServiceClient.trip_after,
) -> DataFrame:
    """Apply the topic's deletes to a remote target, looking up each replica in the service first.

    No local copy of the target is read. A failed lookup is never treated as "no match": its deletes are deferred to
    the next run with the same ``out_dir``. Returns all deletes so far; ``run_no`` is null for those still pending.
    """
    out_dir = out_dir or new_scratch_path(spark)
    catalog = Catalog.load(spark, data_dir)
    if replication is not None:
        catalog = catalog.with_replication(replication)
    deletes = changes.filter_deletes(read_changes(spark, data_dir, catalog, topic))
    client = ServiceClient(connect, connections, attempts, pause_seconds, trip_after)
    remote_lookups.delete_remotely(deletes, catalog, client, out_dir, user)
    return remote_lookups.read_remote_deletes(spark, out_dir)


@scratch()
def replica_rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    modules: Sequence[str] = SUBSCRIBED_MODULES,
    topic: str = CHANGE_TOPIC,
    user: str = JOB_USER,
) -> DataFrame:
    """Replay the entire change topic into one new table per module and return their union."""
    out_dir = out_dir or new_scratch_path(spark)
    catalog = Catalog.load(spark, data_dir).only(modules).replicated()
    live_records = cache(
        replica.get_live_records(read_changes(spark, data_dir, catalog, topic))
    )
    tables = []
    for name in modules:
        module = catalog[name]
        table = write_table(
            replica.build_typed_replica(live_records, module, user),
            f"{out_dir}/tables/{name}",
        )
        tables.append(
            table.withColumnRenamed(module.key_field, "source_id").withColumn(
                "module_name", lit(name)
            )
        )
    return _reorder_columns(union_all(*tables), first=RECORD_KEY, last=[OWNER_FIELD])


@scratch()
def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    module: str = "Cases",
    copied_fields: Sequence[str] = ("title", "status", "priority"),
    key_field: str = "case_ref",
    quarantine_dir: str | None = None,
    topic: str = CHANGE_TOPIC,
    user: str = JOB_USER,
) -> DataFrame:
    """Enable replication for an additional module and build its table from the quarantined messages.

    ``quarantine_dir`` is the quarantine of a running replica stream; if omitted, one is first built
    from the topic. Messages that are still invalid are written to ``still_quarantined`` with their current reason.
    """
    out_dir = out_dir or new_scratch_path(spark)
    catalog = Catalog.load(spark, data_dir)
    if quarantine_dir is None:
        quarantine_dir = f"{out_dir}/quarantine"
        rejected = get_quarantined_messages(
            decode_changes(_messages(spark, data_dir, topic), catalog)
        )
        write_table(deduplicate_messages(rejected), quarantine_dir)

    catalog = catalog.replicating(module, copied_fields, key_field)
    quarantined = deduplicate_messages(
        spark.read.schema(MESSAGE_SCHEMA).parquet(quarantine_dir)
    )
    decoded = cache(decode_changes(quarantined, catalog))
    write_table(get_quarantined_messages(decoded), f"{out_dir}/still_quarantined")
    live_records = replica.get_live_records(
        filter_valid_changes(decoded), replayed=count("*")
    )
    table = write_table(
        replica.build_typed_replica(live_records, catalog[module], user, "replayed"),
        f"{out_dir}/tables/{module}",
    )
    return _reorder_columns(table, first=[key_field])


def _messages(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return subscribe(read_table(spark, data_dir, "change_messages"), [topic])


def _read_deduplicated_changes(
    spark: SparkSession, data_dir: str, catalog: Catalog, topic: str
) -> DataFrame:
    return filter_valid_changes(
        decode_changes(deduplicate_messages(_messages(spark, data_dir, topic)), catalog)
    )


def _read_replica_matches(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    catalog = Catalog.load(spark, data_dir)
    records = read_table(spark, data_dir, "target_records")
    return replica.find_replicas(
        read_changes(spark, data_dir, catalog, topic), records, catalog
    )


def _commands(spark: SparkSession, data_dir: str, topic: str, user: str) -> DataFrame:
    catalog = Catalog.load(spark, data_dir)
    records = read_table(spark, data_dir, "target_records")
    catalog.warn_about_key_clashes()
    return replica.build_replication_commands(
        _read_deduplicated_changes(spark, data_dir, catalog, topic),
        records,
        catalog,
        user,
    )


def _explode_field_values(df: DataFrame, *columns: str) -> DataFrame:
    exploded = df.select(*columns, explode("fields").alias("field_name", "field_value"))
    return exploded.withColumn("field_value", text_of("field_value"))


def _reorder_columns(
    df: DataFrame, first: Sequence[str], last: Sequence[str] = ()
) -> DataFrame:
    """Move columns to the start or end. Names are quoted because field names may contain any character."""
    names = [
        *first,
        *(name for name in df.columns if name not in (*first, *last)),
        *last,
    ]
    return df.select(*(f"`{name.replace('`', '``')}`" for name in names))
