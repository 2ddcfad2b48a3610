"""Jobs that reconcile the target with its source, backfill it and detect duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from syncline.catalog import Catalog
from syncline.defaults import JOB_USER
from syncline.operators import repair
from syncline.operators.changes import RECORD_KEY
from syncline.operators.records import (
    IdIssuer,
    explode_non_null_fields,
    filter_by_module,
)
from syncline.sources.cursors import JOURNAL_POSITION, Cursor
from syncline.sources.tables import SCHEMAS, read_table, write_table
from syncline.workspace import cache, new_scratch_path, scratch

_VERDICT_COLUMNS = (*RECORD_KEY, "verdict", "copies", "target_id", "stale_fields")
_MIN_SEQ = -(2**63)


def replica_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source's current records with the stored replicas and classify every difference."""
    journal = read_table(spark, data_dir, "source_changes")
    records = read_table(spark, data_dir, "target_records")
    return repair.reconcile(journal, records, Catalog.load(spark, data_dir)).select(
        *_VERDICT_COLUMNS
    )


def replica_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    user: str = JOB_USER,
) -> DataFrame:
    """Backfill the target from the source's current state, bypassing the topic; return one row per non-null field.

    Duplicate and unreadable records are skipped and listed in ``unrepaired``. The ``cursor`` stores
    the last processed journal position, from which ``capture_stream`` can resume.
    """
    out_dir = out_dir or new_scratch_path(spark)
    catalog = Catalog.load(spark, data_dir)
    journal = read_table(spark, data_dir, "source_changes")
    records = read_table(spark, data_dir, "target_records")
    run_backfill(journal, records, catalog, out_dir, user)
    return explode_non_null_fields(
        filter_by_module(read_backfilled(spark, out_dir), catalog.replicated().names)
    )


@scratch()
def run_backfill(
    journal: DataFrame, records: DataFrame, catalog: Catalog, out_dir: str, user: str
) -> None:
    """Write the repaired target and checkpoint the journal position only after the write succeeds."""
    reconciled = cache(repair.reconcile(journal, records, catalog))
    unrepaired = reconciled.filter(
        col("verdict").isin(repair.DUPLICATE, repair.UNREADABLE)
    )
    write_table(unrepaired.select(*_VERDICT_COLUMNS), f"{out_dir}/unrepaired")
    write_table(
        repair.backfill(records, reconciled, user, IdIssuer.above(records, catalog)),
        f"{out_dir}/target_records",
    )
    position = journal.agg(coalesce(F.max("seq"), lit(_MIN_SEQ))).first()[0]
    Cursor(journal.sparkSession, f"{out_dir}/cursor", JOURNAL_POSITION).save(position)


def read_backfilled(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["target_records"]).parquet(
        f"{out_dir}/target_records"
    )


def load_position(spark: SparkSession, out_dir: str) -> int | None:
    """Return the last journal position processed by a backfill, or None if no backfill has completed."""
    return Cursor(spark, f"{out_dir}/cursor", JOURNAL_POSITION).load().position


@scratch()
def replica_dedupe(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate target records by source id and write the dropped records to ``removed``."""
    out_dir = out_dir or new_scratch_path(spark)
    records = read_table(spark, data_dir, "target_records")
    duplicates = write_table(
        repair.find_duplicate_replicas(records, Catalog.load(spark, data_dir)),
        f"{out_dir}/duplicates",
    )
    to_remove = duplicates.filter(~col("is_kept"))
    write_table(
        records.join(to_remove, "record_no", "left_anti"), f"{out_dir}/target_records"
    )
    write_table(to_remove.select(*records.columns, "survivor_id"), f"{out_dir}/removed")
    return duplicates.select(
        "record_id", *RECORD_KEY, "survivor_id", "is_kept", "copies", "differing_fields"
    )


def echo_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the lineage of replicas of replicas, which arise when a target is replicated into itself."""
    return repair.trace_replica_lineage(
        read_table(spark, data_dir, "target_records"), Catalog.load(spark, data_dir)
    )


def contact_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    module: str = "Contacts",
    address_fields: Sequence[str] = ("email",),
    number_fields: Sequence[str] = ("phone", "mobile"),
) -> DataFrame:
    """Cluster contacts linked directly or transitively by a shared email address or phone number."""
    contacts = filter_by_module(read_table(spark, data_dir, "target_records"), [module])
    return repair.cluster_contacts(contacts, address_fields, number_fields)
