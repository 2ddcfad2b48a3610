"""Jobs that query target records and apply write commands to them.

Write jobs do not modify their input. They write the updated table to ``target_records``, where
``set_by`` identifies the command that last set each field, and every command's outcome to
``outcomes``, with rejected commands in a separate partition.

If ``target_dir`` is set, they instead update the persistent table there, which the first such job initializes
from the input. Only partitions containing changed records are rewritten. Each run needs its own ``out_dir``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from syncline.catalog import Catalog
from syncline.operators import commands
from syncline.operators.clients import Connect, ServiceClient
from syncline.operators.commands import (
    BY_ID_OPERATIONS,
    CREATE,
    OPERATIONS,
    REVISE,
    UPDATE,
    UPSERT,
    filter_valid_commands,
)
from syncline.operators.conditions import (
    Condition,
    all_of,
    any_of,
    equals,
    like,
    select_records,
)
from syncline.operators.delivery import (
    WAVE_SIZE,
    get_delivery_status,
    deliver,
    with_record_keys,
)
from syncline.operators.invoke import Operations
from syncline.operators.joins import union_all
from syncline.operators.records import (
    IdIssuer,
    select_record_columns,
    explode_fields,
    explode_non_null_fields,
)
from syncline.operators.replay import replay_upserts
from syncline.operators.replica import as_write_commands
from syncline.sources.call_logs import CallLog
from syncline.sources.json_files import export_records
from syncline.sources.standing_tables import (
    Transform,
    TableUpdate,
    RangePartitionedTable,
)
from syncline.sources.tables import SCHEMAS, read_table, write_table
from syncline.workspace import cache, new_scratch_path, scratch

# Default query filter; it uses every condition type.
DEFAULT_CONDITION = all_of(
    any_of(
        like("lastname", "O'%"),
        like("email", "%@mail_.example"),
        equals("phone", "+999 400 1000000"),
    ),
    equals("assigned_user_id", "19x1"),
)


class BulkRun:
    """Inputs and outputs of a job that applies commands to a copy of ``target`` or to a persistent ``table``."""

    def __init__(
        self,
        pending: DataFrame,
        target: DataFrame,
        catalog: Catalog,
        out_dir: str,
        table: RangePartitionedTable | None,
    ):
        self._commands = pending
        self._catalog = catalog
        self._out_dir = out_dir
        self.revision = TableUpdate(target, f"{out_dir}/target_records", table, pending)
        self.checked = cache(commands.validate_commands(pending, catalog))
        self.records = self.revision.stored

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        target_dir: str | None,
        *op_names: str,
    ) -> "BulkRun":
        """Create a run for the input commands with the given operations."""
        pending = commands.filter_by_operation(
            read_table(spark, data_dir, "write_commands"), *op_names
        )
        target = read_table(spark, data_dir, "target_records")
        catalog = Catalog.load(spark, data_dir)
        return cls(
            pending,
            target,
            catalog,
            out_dir or new_scratch_path(spark),
            open_target_table(spark, target_dir),
        )

    def issuer(self) -> IdIssuer:
        return IdIssuer.above(self.records, self._catalog)

    def report(self, *resolved_dfs: DataFrame) -> DataFrame:
        """Write every command's outcome and return the accepted commands from the written table."""
        outcomes = commands.union_invalid_commands(
            union_all(*resolved_dfs), self.checked
        )
        verdict = (
            when(commands.is_success(), "accepted")
            .otherwise("rejected")
            .alias("verdict")
        )
        columns = [
            *self._commands.columns,
            "outcome",
            "module_name",
            "record_no",
            "origin",
            "fields",
            verdict,
        ]
        written = self.revision.report(
            outcomes.select(*columns), f"{self._out_dir}/outcomes", "verdict"
        )
        return written.filter(col("verdict") == "accepted")

    def store(self, accepted: DataFrame, transform: Transform) -> DataFrame:
        """Apply ``transform`` to the target for the ``accepted`` commands and return the written records."""
        return self.revision.apply(accepted.select("record_no"), transform)


def open_target_table(
    spark: SparkSession, path: str | None
) -> RangePartitionedTable | None:
    return path and RangePartitionedTable(
        spark, path, SCHEMAS["target_records"], ["module_name", "record_no"]
    )


def merge_commands(run: BulkRun) -> DataFrame:
    """Apply the run's create, update, revise and delete commands and return the full target table."""
    accepted = run.report(_resolve_non_upserts(run))
    id_issuer = run.issuer()
    created = commands.build_created_records(accepted, id_issuer)
    written = run.store(
        accepted,
        lambda existing: commands.apply_by_id(existing, accepted).unionByName(created),
    )
    return run.revision.whole(written)


def record_query(
    spark: SparkSession,
    data_dir: str,
    *,
    module: str = "Contacts",
    condition: Condition = DEFAULT_CONDITION,
) -> DataFrame:
    """Return a module's full records that match a condition built from equality, LIKE, AND and OR."""
    records = read_table(spark, data_dir, "target_records")
    catalog = Catalog.load(spark, data_dir)
    return select_records(records, catalog[module], condition).select(
        "record_id", "created_at", "record_json"
    )


def json_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all target records and columns as JSON Lines, with one directory per module."""
    return export_records(
        read_table(spark, data_dir, "target_records"),
        f"{out_dir or new_scratch_path(spark)}/export",
    )


@scratch()
def record_create(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    target_dir: str | None = None,
) -> DataFrame:
    """Insert records with new ids, defaulting the owner if missing, and return their fields."""
    run = BulkRun.of(spark, data_dir, out_dir, target_dir, CREATE)
    accepted = run.report(
        commands.resolve_creates(
            filter_valid_commands(run.checked, CREATE), run.records
        )
    )
    created = commands.build_created_records(accepted, run.issuer())
    written = run.store(
        accepted, lambda existing: union_all(select_record_columns(existing), created)
    )
    return _explode_written_fields(written).select(
        "command_no", "field_name", "module_name", "field_value", "record_id"
    )


@scratch()
def record_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    target_dir: str | None = None,
) -> DataFrame:
    """Replace entire records by id, dropping fields outside the schema, and return their non-null fields."""
    return _run_by_id_commands(
        BulkRun.of(spark, data_dir, out_dir, target_dir, UPDATE)
    ).dropna(subset="field_value")


@scratch()
def record_revise(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    target_dir: str | None = None,
) -> DataFrame:
    """Partially update records by id and return each field with the command that last set it."""
    return _run_by_id_commands(BulkRun.of(spark, data_dir, out_dir, target_dir, REVISE))


@scratch()
def record_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    target_dir: str | None = None,
) -> DataFrame:
    """Upsert records, matching each command's search field against the pre-run target; return those written."""
    run = BulkRun.of(spark, data_dir, out_dir, target_dir, UPSERT)
    accepted = run.report(
        commands.decide_upserts(filter_valid_commands(run.checked, UPSERT), run.records)
    )
    return explode_non_null_fields(
        _apply_all(run, accepted).filter(col("set_by").isNotNull())
    )


@scratch()
def command_log_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    target_dir: str | None = None,
) -> DataFrame:
    """Merge a log of create, update, revise and delete commands as if applied sequentially."""
    return explode_non_null_fields(
        merge_commands(
            BulkRun.of(spark, data_dir, out_dir, target_dir, CREATE, *BY_ID_OPERATIONS)
        )
    )


@scratch()
def command_log_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    target_dir: str | None = None,
) -> DataFrame:
    """Replay the full command log as if applied sequentially, so upserts match against earlier writes."""
    run = BulkRun.of(spark, data_dir, out_dir, target_dir, *OPERATIONS)
    non_upserts = cache(_resolve_non_upserts(run))
    accepted = run.report(
        non_upserts,
        replay_upserts(
            filter_valid_commands(run.checked, UPSERT), non_upserts, run.records
        ),
    )
    return explode_non_null_fields(run.revision.whole(_apply_all(run, accepted)))


@scratch()
def invoke_operation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    operations: Operations | None = None,
) -> DataFrame:
    """Dispatch each command to the handler registered for its operation and write one outcome per command."""
    outcomes = (operations or Operations()).invoke(
        read_table(spark, data_dir, "write_commands"),
        read_table(spark, data_dir, "target_records"),
        Catalog.load(spark, data_dir),
    )
    return write_table(outcomes, f"{out_dir or new_scratch_path(spark)}/outcomes")


def remote_command_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    connect: Connect | None = None,
    is_mirrored: bool = False,
    whole_modules: bool = False,
    replica_commands_dir: str | None = None,
    were_applied: Sequence[int] = (),
    were_lost: Sequence[int] = (),
    connections: int | None = None,
    wave_size: int = WAVE_SIZE,
    attempts: int = ServiceClient.attempts,
    pause_seconds: float = ServiceClient.pause_seconds,
    trip_after: int | None = ServiceClient.trip_after,
    busy_codes: Sequence[str] = (),
) -> DataFrame:
    """Send the commands through the caller's client and return each one with its classified response.

    Without ``connect``, this is a dry run that sends and writes nothing. A rerun with the same
    ``out_dir`` sends only the commands that the service has neither acknowledged nor rejected. If
    ``replica_commands_dir`` is set, that job's output is sent instead of the ``write_commands`` table.

    A create with an unknown outcome is written to ``in_doubt`` and not retried. Look it up in the
    service and pass its command number in the next run's ``were_applied`` or ``were_lost``.

    Upserts require one of two options. With ``is_mirrored``, ``target_records`` must reflect the service's
    current state, and only potentially conflicting commands are sent sequentially. With ``whole_modules``,
    all commands for a module with upserts are sent over a single connection.
    """
    if replica_commands_dir is None:
        pending = read_table(spark, data_dir, "write_commands")
        if is_mirrored:
            mirror = read_table(spark, data_dir, "target_records")
            pending = with_record_keys(pending, mirror, Catalog.load(spark, data_dir))
    else:
        pending = as_write_commands(
            spark.read.parquet(f"{replica_commands_dir}/commands")
        )
    out_dir = out_dir or new_scratch_path(spark)
    call_log = CallLog(spark, f"{out_dir}/responses")
    if connect is None:
        return get_delivery_status(pending, call_log, is_preview=True)

    for command_numbers, was_applied in (were_applied, True), (were_lost, False):
        if command_numbers:
            call_log.decide(
                spark.createDataFrame(
                    [[str(n)] for n in command_numbers], "command_id string"
                ),
                was_applied,
            )
    client = ServiceClient(
        connect, connections, attempts, pause_seconds, trip_after, busy_codes
    )
    deliver(pending, client, call_log, wave_size, whole_modules=whole_modules)
    statuses = get_delivery_status(pending, call_log)
    write_table(statuses.filter("is_in_doubt"), f"{out_dir}/in_doubt")
    return statuses


def _resolve_non_upserts(run: BulkRun) -> DataFrame:
    return union_all(
        commands.resolve_creates(
            filter_valid_commands(run.checked, CREATE), run.records
        ),
        commands.decide_by_id(
            filter_valid_commands(run.checked, *BY_ID_OPERATIONS),
            run.records,
            deletes_count=True,
        ),
    )


def _apply_all(run: BulkRun, accepted: DataFrame) -> DataFrame:
    return run.store(
        accepted,
        lambda existing: commands.apply_commands(existing, accepted, run.issuer()),
    )


def _run_by_id_commands(run: BulkRun) -> DataFrame:
    accepted = run.report(
        commands.decide_by_id(
            filter_valid_commands(run.checked, *BY_ID_OPERATIONS), run.records
        )
    )
    fields = _explode_written_fields(
        run.store(accepted, lambda existing: commands.apply_by_id(existing, accepted))
    )
    return fields.select(
        "record_id", "field_name", "module_name", "field_value", "command_no"
    )


def _explode_written_fields(target: DataFrame) -> DataFrame:
    fields = explode_fields(
        target.filter(col("set_by").isNotNull()), "record_id", "module_name", "set_by"
    )
    return fields.withColumn("command_no", col("set_by")[col("field_name")])
