"""Jobs that build version history, point-in-time snapshots and audit trails for source records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from syncline.catalog import Catalog
from syncline.defaults import CAPTURE_START, SUBSCRIBED_MODULES
from syncline.functions.times import from_epoch
from syncline.operators import history
from syncline.operators.audits import MODIFIED_FIELD
from syncline.operators.capture import resolve_modules
from syncline.sources.tables import read_table, write_table
from syncline.workspace import new_scratch_path


def record_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each source record to ``history`` with its validity interval (SCD Type 2)."""
    versions = history.build_record_versions(
        read_table(spark, data_dir, "source_changes")
    )
    return write_table(versions, f"{out_dir or new_scratch_path(spark)}/history").drop(
        "record_json"
    )


def snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    moment: int = CAPTURE_START,
    modules: Sequence[str] = SUBSCRIBED_MODULES,
) -> DataFrame:
    """Write the modules' records as of ``moment`` (epoch seconds) to ``snapshot``, partitioned by module."""
    catalog = Catalog.load(spark, data_dir).only(modules)
    journal = resolve_modules(read_table(spark, data_dir, "source_changes"), catalog)
    records = resolve_modules(
        history.records_as_of(journal, from_epoch(moment)), catalog
    )
    snapshot = records.select(
        "record_id", "module_name", "seq", "modified_at", "record_json"
    )
    return write_table(
        snapshot, f"{out_dir or new_scratch_path(spark)}/snapshot", "module_name"
    )


def field_change_log(
    spark: SparkSession, data_dir: str, *, ignored: Sequence[str] = (MODIFIED_FIELD,)
) -> DataFrame:
    """Diff record versions to build a field-level audit trail with old and new values."""
    return history.diff_record_versions(
        read_table(spark, data_dir, "source_changes"), ignored
    )
