"""Source-side change capture jobs: scan the journal, and flatten, publish and export sync responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, to_json, when

from syncline.catalog import Catalog
from syncline.defaults import (
    CAPTURE_START,
    CHANGE_TOPIC,
    FALLBACK_START,
    SCAN_STOPS,
    SUBSCRIBED_MODULES,
)
from syncline.functions.json_values import field_count
from syncline.functions.messages import operation_name
from syncline.functions.times import SECOND, to_epoch
from syncline.operators import capture, describe, sync
from syncline.operators.responses import with_outcome
from syncline.sources.cursors import EPOCH_MICROSECONDS, Cursor
from syncline.sources.json_files import export_json
from syncline.sources.tables import read_table, write_table
from syncline.workspace import cache, new_scratch_path, scratch


def change_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: int | None = CAPTURE_START,
    stops: Sequence[int] = SCAN_STOPS,
) -> DataFrame:
    """Incrementally extract changes since the saved cursor, in contiguous, non-overlapping runs.

    Without a cursor, the scan begins after ``start`` (epoch seconds). A backlog is processed in batches:
    one run up to each of the ``stops`` after the cursor, then one up to the latest change. The cursor
    is saved only after a run's changes are written, so a failed run can be safely retried.
    """
    out_dir = out_dir or new_scratch_path(spark)
    journal = read_table(spark, data_dir, "source_changes")
    cursor = Cursor(spark, f"{out_dir}/cursor", EPOCH_MICROSECONDS)
    since, completed_runs = cursor.load()
    if since is None:
        since = (FALLBACK_START if start is None else start) * SECOND

    upper_bounds = sorted(stop * SECOND for stop in stops if stop * SECOND > since)
    high_water_mark = journal.agg(
        greatest(
            to_epoch(F.max("modified_at"), unit=1), lit(max([since, *upper_bounds]))
        )
    ).first()[0]
    for run_no, until in enumerate(
        [*upper_bounds, high_water_mark], start=completed_runs + 1
    ):
        changes = write_table(
            capture.scan_changes(journal, since, until),
            f"{out_dir}/changes/run_no={run_no}",
        )
        cursor.save(until)
        since = until
    all_changes = spark.read.schema(changes.schema.add("run_no", "integer")).parquet(
        f"{out_dir}/changes"
    )
    return all_changes.select(
        "seq", "run_no", "record_id", "op_name", "modified_at", "record_json"
    )


def module_catalog(
    spark: SparkSession, data_dir: str, *, modules: Sequence[str] = SUBSCRIBED_MODULES
) -> DataFrame:
    """List the modules by id prefix, with their subscription status and the change count per prefix."""
    journal = read_table(spark, data_dir, "source_changes")
    return capture.summarize_prefix_traffic(
        journal, Catalog.load(spark, data_dir), modules
    )


def record_id_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each record id in the journal into prefix and number, and resolve its module."""
    record_ids = (
        read_table(spark, data_dir, "source_changes").select("record_id").distinct()
    )
    return capture.parse_record_ids(record_ids, Catalog.load(spark, data_dir))


def module_resolve(
    spark: SparkSession, data_dir: str, *, modules: Sequence[str] = SUBSCRIBED_MODULES
) -> DataFrame:
    """Return the journal rows for the subscribed modules, with their resolved module names."""
    changes = _read_subscribed_changes(spark, data_dir, modules)
    return changes.select("seq", "record_id", "module_name", "op_name")


def message_encode(
    spark: SparkSession,
    data_dir: str,
    *,
    modules: Sequence[str] = SUBSCRIBED_MODULES,
    topic: str = CHANGE_TOPIC,
) -> DataFrame:
    """Encode all well-formed changes for the subscribed modules as messages, to backfill a new topic."""
    changes = capture.flag_malformed_updates(
        _read_subscribed_changes(spark, data_dir, modules)
    )
    messages = capture.encode_changes(changes.filter(col("reason").isNull()), topic)
    return messages.select("seq", "topic", "msg_key", "msg_value")


def change_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sync response's updates followed by its deletes, for all modules, in send order."""
    return sync.extract_sync_changes(_read_polls(spark, data_dir)).select(
        "sync_no", "send_no", "op_name", "record_id"
    )


@scratch()
def change_unnest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the sync responses into one ordered ``changes`` table, flagging each record's latest change."""
    changes = sync.number_changes(_read_polls(spark, data_dir))
    output = changes.select(
        "sync_no", "op_name", "entry_no", "record_id", "is_final", "change_no"
    )
    return write_table(output, f"{out_dir or new_scratch_path(spark)}/changes")


def retrieve_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the source's current record for every id that a sync reported as updated or deleted."""
    records = capture.fetch_current_records(
        sync.count_id_mentions(_read_polls(spark, data_dir)),
        read_table(spark, data_dir, "source_changes"),
    )
    return records.select(
        "record_id",
        "mentions",
        col("seq").isNotNull().alias("is_found"),
        "seq",
        "record_json",
    )


@scratch()
def sync_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export sync results, their updates and deletes, and the referenced records as JSON partitioned by kind."""
    polls = cache(_read_polls(spark, data_dir).select("sync_no", "outcome", "result"))
    entries = sync.build_export_entries(
        polls, read_table(spark, data_dir, "source_changes")
    )
    exported = export_json(
        entries, f"{out_dir or new_scratch_path(spark)}/export", "kind"
    )
    return exported.select(
        "kind",
        "sync_no",
        "entry_no",
        "record_id",
        field_count("payload").alias("field_count"),
        coalesce(to_json("payload"), lit("null")).alias("payload"),
    )


def sync_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive failed polls and the backlog returned by the next successful poll."""
    return sync.find_outages(_read_polls(spark, data_dir))


def sync_cursor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each poll's cursor with earlier polls from the same poller to detect gaps and overlaps."""
    return sync.audit_cursors(with_outcome(read_table(spark, data_dir, "sync_polls")))


@scratch()
def describe_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each source's prefix catalog from its describe responses, and return each prefix's version history.

    The latest catalogs are written to ``catalogs``, which capture and polling read via ``catalog_dir``.
    Failed responses and those with a duplicate prefix go to the ``verdict=rejected`` partition of ``answers``.
    """
    out_dir = out_dir or new_scratch_path(spark)
    configured_catalog = Catalog.load(spark, data_dir)
    responses = describe.parse_descriptors(
        read_table(spark, data_dir, "describe_responses")
    )
    is_valid = isnull("reason")
    classified = responses.withColumns(
        {
            "response_body": when(~is_valid, col("response_body")),
            "verdict": when(is_valid, "usable").otherwise("rejected"),
        }
    )
    catalogs = write_table(classified, f"{out_dir}/answers", "verdict").filter(
        col("verdict") == "usable"
    )
    write_table(
        describe.get_latest_catalogs(catalogs, configured_catalog),
        f"{out_dir}/catalogs",
    )
    return write_table(
        describe.build_catalog_versions(catalogs, configured_catalog),
        f"{out_dir}/versions",
    )


def _read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_outcome(read_table(spark, data_dir, "sync_responses"))


def _read_subscribed_changes(
    spark: SparkSession, data_dir: str, modules: Sequence[str]
) -> DataFrame:
    journal = read_table(spark, data_dir, "source_changes")
    changes = journal.withColumn("op_name", operation_name("is_deleted"))
    return capture.resolve_modules(changes, Catalog.load(spark, data_dir).only(modules))
