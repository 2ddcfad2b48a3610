"""Replicate the change topic to a target that is only accessible through the record service."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    map_from_entries,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from syncline.catalog import Catalog
from syncline.defaults import CHANGE_TOPIC, JOB_USER, PERIOD
from syncline.functions.messages import TOPIC_ORDER
from syncline.operators.changes import (
    RECORD_KEY,
    UPSERT,
    decode_changes,
    is_delete,
    get_quarantined_messages,
    filter_valid_changes,
)
from syncline.operators.clients import Connect, ServiceClient
from syncline.operators.conversations import LOOKUP, send_changes
from syncline.operators.joins import get_last_per_key, skew_join, union_all
from syncline.operators.records import filter_replicas
from syncline.operators.remote_lookups import LOOKUP_SCHEMA, lookup_remote_replicas
from syncline.operators.replica import with_replica_fields
from syncline.operators.timelines import Timeline, running_count
from syncline.sources.call_logs import CallLog
from syncline.sources.keyed_tables import KeyedTable
from syncline.sources.tables import read_table, stream_table
from syncline.sources.topics import subscribe
from syncline.streaming.batches import (
    DeliveredOffsets,
    pin_settings,
    start_foreach_batch,
    write_batch,
)
from syncline.workspace import cache, new_scratch_path, stage

_REPLICA_KEY = (*RECORD_KEY, "place")
_REPLICA_SCHEMA = "module_name string, source_id string, place bigint, target_id string"
_CALL_SCHEMA = (
    "partition_no int, offset_no bigint, sent_at timestamp_ntz, batch_id bigint, module_name string, source_id string,"
    " op_name string, search_on string, target_id string, sent_user string, element_json string, place bigint,"
    " made_id string"
)


class ServiceUnavailable(RuntimeError):
    """Some command got no usable response. Starting the stream again goes on from that command."""


def start_remote_replication(
    messages: DataFrame,
    target: DataFrame | None,
    catalog: Catalog,
    client: ServiceClient,
    out_dir: str,
    *,
    topic: str = CHANGE_TOPIC,
    user: str = JOB_USER,
    period: str | None = PERIOD,
) -> StreamingQuery:
    """Send the topic's changes to a service, preserving log order per record.

    An update is an upsert on the key field. A delete targets the record's oldest replica and is skipped
    if there is none. Without ``target``, each batch queries the service for the replicas it may need to
    delete, which also finds replicas created by other writers. Otherwise, ``target`` is the service's
    initial state, and the service is only queried for ids missing from an acknowledgement. Every call is
    logged under ``calls`` or ``lookups``, and invalid messages are written to ``quarantine``.

    An incomplete call blocks later calls for the same record. The other records in the batch are still
    processed before the stream fails. After a restart, only incomplete calls are sent.
    """
    spark = messages.sparkSession
    catalog.warn_about_key_clashes()
    key_fields = {module.name: module.key_field for module in catalog.replicated()}
    pin_settings(spark, out_dir, key_fields=key_fields, asks_service=target is None)
    replica_table = KeyedTable(
        spark, f"{out_dir}/replicas", _REPLICA_SCHEMA, _REPLICA_KEY, locators=RECORD_KEY
    )
    if target is not None and not replica_table.is_seeded():
        initial_replicas = filter_replicas(target, catalog).withColumnsRenamed(
            {"record_no": "place", "record_id": "target_id"}
        )
        replica_table.seed(initial_replicas, about=target.count())
    delivered_offsets = DeliveredOffsets(spark, f"{out_dir}/delivered")

    def replicate_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = stage(
            decode_changes(
                delivered_offsets.first_deliveries(cache(batch), batch_id), catalog
            )
        )
        write_batch(
            get_quarantined_messages(decoded), f"{out_dir}/quarantine", batch_id
        )

        changes = filter_valid_changes(decoded)
        n_failed_lookups = 0
        if target is None:
            lookup_log = CallLog(
                spark, f"{out_dir}/lookups/batch={batch_id}", LOOKUP_SCHEMA
            )
            replicas, failed_keys = _fetch_replicas(
                changes, catalog, client, lookup_log, user
            )
            changes = skew_join(changes, failed_keys, RECORD_KEY, "left_anti")
            n_failed_lookups = failed_keys.count()
        else:
            replicas = _select_candidate_replicas(replica_table, changes, batch_id)

        call_log = CallLog(spark, f"{out_dir}/calls/batch={batch_id}", _CALL_SCHEMA)
        call_log.recover()
        commands = _commands(changes, catalog, user).join(
            _get_completed_calls(call_log), "command_id", "left"
        )
        rows = union_all(commands.withColumn("batch_id", lit(batch_id)), replicas)
        calls = call_log.send(
            rows, client, send_changes, RECORD_KEY, [*RECORD_KEY, *TOPIC_ORDER, "place"]
        )
        if (
            n_failed := n_failed_lookups
            + calls.filter(col("failure").isNotNull()).count()
        ):
            raise ServiceUnavailable(
                f"{n_failed} commands got no usable response; see batch {batch_id} in {out_dir}"
            )
        if target is not None:
            latest_calls = get_last_per_key(
                calls.filter(col("place").isNotNull()),
                _REPLICA_KEY,
                TOPIC_ORDER,
                ["made_id", "op_name"],
            )
            replica_table.commit(
                batch_id,
                latest_calls.withColumnRenamed("made_id", "target_id"),
                removed=col("op_name") != UPSERT,
            )

    return start_foreach_batch(
        subscribe(messages, [topic]), replicate_batch, f"{out_dir}/checkpoint", period
    )


def remote_replication(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    connect: Connect,
    topic: str = CHANGE_TOPIC,
    user: str = JOB_USER,
    replication: Mapping | None = None,
    asks_service: bool = False,
    connections: int | None = None,
    attempts: int = ServiceClient.attempts,
    pause_seconds: float = ServiceClient.pause_seconds,
    trip_after: int | None = ServiceClient.trip_after,
    busy_codes: Sequence[str] = (),
    period: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Replicate the change topic through the caller's client and return all commands completed so far.

    ``send_no`` numbers each record's commands in send order. With ``asks_service``, replicas are
    looked up in the service and ``target_records`` is not read.
    """
    out_dir = out_dir or new_scratch_path(spark)
    catalog = Catalog.load(spark, data_dir)
    if replication is not None:
        catalog = catalog.with_replication(replication)
    messages = stream_table(spark, data_dir, "change_messages", files_per_batch)
    target = None if asks_service else read_table(spark, data_dir, "target_records")
    client = ServiceClient(
        connect, connections, attempts, pause_seconds, trip_after, busy_codes
    )
    query = start_remote_replication(
        messages,
        target,
        catalog,
        client,
        out_dir,
        topic=topic,
        user=user,
        period=period,
    )
    query.awaitTermination()

    calls = CallLog(spark, f"{out_dir}/calls/*", _CALL_SCHEMA).rows()
    completed = calls.filter(isnull("failure") & (col("op_name") != LOOKUP))
    order = ["batch_id", *TOPIC_ORDER]
    timeline = Timeline.of(
        completed.dropDuplicates(["command_id"]),
        RECORD_KEY,
        order,
        sample_from=completed,
    )
    command_columns = "op_name", "search_on", "target_id", "sent_user", "element_json"
    numbered = timeline.with_running(send_no=running_count()).rows
    return numbered.select(
        "partition_no", "offset_no", *RECORD_KEY, "send_no", *command_columns
    )


def _commands(changes: DataFrame, catalog: Catalog, user: str) -> DataFrame:
    return with_replica_fields(changes, catalog, user).select(
        concat_ws("/", "partition_no", "offset_no").alias("command_id"),
        *RECORD_KEY,
        *TOPIC_ORDER,
        col("status").alias("op_name"),
        catalog.key_field().alias("search_on"),
        when(~is_delete(), to_json("fields")).alias("element_json"),
        lit(user).alias("sent_user"),
    )


def _get_completed_calls(call_log: CallLog) -> DataFrame:
    """Return a ``settled`` map per change, from call id to response body, for its completed command and lookup."""
    response_bodies = map_from_entries(
        collect_list(struct("command_id", "response_body"))
    ).alias("settled")
    change_id = substring_index("command_id", "/", 2).alias("command_id")
    return (
        call_log.fates()
        .filter(isnull("failure"))
        .groupBy(change_id)
        .agg(response_bodies)
    )


def _fetch_replicas(
    changes: DataFrame,
    catalog: Catalog,
    client: ServiceClient,
    lookup_log: CallLog,
    user: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the pre-batch replicas of records with deletes, and the record keys whose lookup failed.

    Results from earlier attempts are reused, because some of the record's changes may have been sent since.
    """
    deletes = (
        changes.filter(is_delete())
        .groupBy(*RECORD_KEY)
        .agg((count("*") + 1).alias("wanted"))
    )
    pending = deletes.join(
        lookup_log.rows().filter(isnull("lookup_failure")),
        list(RECORD_KEY),
        "left_anti",
    )
    failed = lookup_remote_replicas(pending, catalog, client, lookup_log, user).filter(
        col("lookup_failure").isNotNull()
    )
    return lookup_log.rows().filter(col("target_id").isNotNull()).select(
        *_REPLICA_KEY, "target_id"
    ), failed.select(*RECORD_KEY)


def _select_candidate_replicas(
    replica_table: KeyedTable, changes: DataFrame, batch_id: int
) -> DataFrame:
    """Return each changed record's oldest replicas: one per delete, plus one for its upserts to match."""
    delete_counts = changes.groupBy(*RECORD_KEY).agg(
        count_if(is_delete()).alias("deletes")
    )
    replicas = skew_join(
        replica_table.read(batch_id, matching=delete_counts.select(*RECORD_KEY)),
        delete_counts,
        RECORD_KEY,
        "inner",
    )
    ranked = (
        Timeline.staged(replicas, RECORD_KEY, ["place"])
        .with_running(rank=running_count())
        .rows
    )
    return ranked.filter(col("rank") <= col("deletes") + 1).select(
        *_REPLICA_KEY, "target_id"
    )
