"""Look up replicas through the record service when no snapshot of the target is available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    create_map,
    isnull,
    lit,
    max_by,
    split,
    when,
)

from syncline.catalog import Catalog
from syncline.functions.messages import DELETE, TOPIC_ORDER
from syncline.operators.changes import RECORD_KEY
from syncline.operators.clients import ServiceClient
from syncline.operators.conversations import HELD_BACK, send_each, send_lookups
from syncline.operators.joins import get_last_per_key, skew_join, union_all
from syncline.operators.timelines import Timeline, running_count
from syncline.sources import folders
from syncline.sources.call_logs import CallLog
from syncline.sources.tables import read_committed, write_table
from syncline.workspace import scratch, stage

LOOKUP_SCHEMA = "module_name string, source_id string, place bigint, target_id string, lookup_failure string"

_MESSAGE_ID_COLUMNS = ["partition_no", "offset_no"]
_DELETE_COLUMNS = [*TOPIC_ORDER, *RECORD_KEY]
_PLAN_SCHEMA = (
    "sent_at timestamp_ntz, partition_no int, offset_no bigint, module_name string, source_id string,"
    " target_id string, reason string, run_no int"
)


def lookup_remote_replicas(
    keys: DataFrame,
    catalog: Catalog,
    courier: ServiceClient,
    call_log: CallLog,
    user: str,
) -> DataFrame:
    """Look up the replicas of distinct keys, making one service call per key from the executors.

    ``keys`` has ``module_name``, ``source_id`` and ``wanted``, the number of replicas to fetch. Returns one row
    per replica with its ``target_id`` and ``place``, its 1-based position in the response. A key with no results
    gets one row, whose ``lookup_failure`` is null only if the service confirmed that no replica exists.
    ``call_log`` must use ``LOOKUP_SCHEMA``.
    """
    calls = keys.withColumns({"search_on": catalog.key_field(), "sent_user": lit(user)})
    lookup_results = call_log.send(calls, courier, send_lookups, RECORD_KEY, RECORD_KEY)
    return lookup_results.select(*RECORD_KEY, "place", "target_id", "lookup_failure")


@scratch()
def delete_remotely(
    deletes: DataFrame,
    catalog: Catalog,
    courier: ServiceClient,
    out_dir: str,
    user: str,
) -> None:
    """Execute one run: look up each pending key once and apply its n-th delete to the n-th matching record.

    Before sending any deletes, the run persists a plan with each delete's ``target_id`` or the ``reason`` it
    was deferred. The next run processes new deletes and those left incomplete by that plan. Once resolved, a
    delete keeps its target, so a retry cannot remove a second record. Later deletes for the same key are
    deferred until it completes.
    """
    spark = deletes.sparkSession
    run_no = len(folders.list_committed_subfolders(spark, f"{out_dir}/plans")) + 1
    _open_call_log(spark, out_dir, run_no - 1).recover()
    plans = read_committed(spark, f"{out_dir}/plans", _PLAN_SCHEMA)
    last_plan = plans.filter(col("run_no") == run_no - 1)
    incomplete = last_plan.join(
        _read_completed_offsets(spark, out_dir, run_no - 1),
        _MESSAGE_ID_COLUMNS,
        "left_anti",
    )
    unacknowledged, deferred = (
        incomplete.filter(col(name).isNotNull()) for name in ("target_id", "reason")
    )

    new_deletes = (
        deletes.select(*_DELETE_COLUMNS)
        .dropDuplicates(_MESSAGE_ID_COLUMNS)
        .join(plans, _MESSAGE_ID_COLUMNS, "left_anti")
    )
    pending = stage(new_deletes.unionByName(deferred.select(*_DELETE_COLUMNS)))
    blocked_keys = unacknowledged.select(*RECORD_KEY).distinct()
    keys = (
        pending.groupBy(*RECORD_KEY)
        .agg(count("*").alias("wanted"))
        .join(blocked_keys, list(RECORD_KEY), "left_anti")
    )
    lookup_results = lookup_remote_replicas(
        keys,
        catalog,
        courier,
        CallLog(spark, f"{out_dir}/lookups/run={run_no}", LOOKUP_SCHEMA),
        user,
    )

    failed_lookups = lookup_results.select(
        *RECORD_KEY, col("lookup_failure").alias("reason")
    ).dropna(subset="reason")
    deferral_reasons = failed_lookups.unionByName(
        blocked_keys.withColumn("reason", lit(HELD_BACK))
    )
    ranked = (
        Timeline.of(pending, RECORD_KEY, TOPIC_ORDER)
        .with_running(place=running_count())
        .rows
    )
    joined = skew_join(
        ranked.join(lookup_results, [*RECORD_KEY, "place"], "left"),
        deferral_reasons,
        RECORD_KEY,
    )
    planned = union_all(joined, unacknowledged).select(
        *_DELETE_COLUMNS, "target_id", "reason", lit(run_no).alias("run_no")
    )
    plan = write_table(planned, f"{out_dir}/plans/run={run_no}")

    # Each delete targets a different record, so they can be sent independently.
    commands = plan.filter(col("target_id").isNotNull()).select(
        concat_ws("/", *_MESSAGE_ID_COLUMNS).alias("command_id"),
        lit(DELETE).alias("op_name"),
        create_map(lit("elementType"), "module_name", lit("id"), "target_id").alias(
            "parameters"
        ),
        lit(user).alias("user_id"),
    )
    _open_call_log(spark, out_dir, run_no).send(
        commands, courier, send_each, ["command_id"], ["command_id"]
    )


def read_remote_deletes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return every delete with the run that completed it (if any), its latest ``lookup_failure`` and ``deleted_id``."""
    plans = read_committed(spark, f"{out_dir}/plans", _PLAN_SCHEMA)
    last_failure = max_by("reason", when(col("reason") != HELD_BACK, col("run_no")))
    latest = get_last_per_key(
        plans,
        _MESSAGE_ID_COLUMNS,
        ["run_no"],
        [*RECORD_KEY, "target_id", "reason"],
        lookup_failure=last_failure,
    )
    completed = _read_completed_offsets(spark, out_dir, "*").withColumn(
        "is_settled", lit(True)
    )
    is_finished = col("is_settled") | (isnull("target_id") & isnull("reason"))
    return latest.join(completed, _MESSAGE_ID_COLUMNS, "left").select(
        *_MESSAGE_ID_COLUMNS,
        *RECORD_KEY,
        when(is_finished, col("run_no")).alias("run_no"),
        "lookup_failure",
        when(is_finished, col("target_id")).alias("deleted_id"),
    )


def _open_call_log(spark: SparkSession, out_dir: str, run_no: int | str) -> CallLog:
    return CallLog(spark, f"{out_dir}/calls/run={run_no}")


def _read_completed_offsets(
    spark: SparkSession, out_dir: str, run_no: int | str
) -> DataFrame:
    id_parts = split("command_id", "/")
    completed = _open_call_log(spark, out_dir, run_no).rows().filter(isnull("failure"))
    return completed.select(id_parts[0].cast("int"), id_parts[1].cast("bigint")).toDF(
        *_MESSAGE_ID_COLUMNS
    )
