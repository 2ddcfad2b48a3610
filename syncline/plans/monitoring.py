"""Read-only pipeline health and data profiling reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from syncline.catalog import Catalog
from syncline.defaults import CAPTURE_START, CHANGE_TOPIC, SUBSCRIBED_MODULES
from syncline.functions.times import from_epoch
from syncline.operators import audits, profiles
from syncline.operators.capture import resolve_modules
from syncline.operators.joins import union_all
from syncline.plans.replication import read_changes
from syncline.sources.tables import MESSAGE_LOGS, read_table


def capture_loss_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    until: int = CAPTURE_START,
    modules: Sequence[str] = SUBSCRIBED_MODULES,
    topic: str = CHANGE_TOPIC,
) -> DataFrame:
    """Find source changes up to ``until`` (epoch seconds) that are missing from the change topic."""
    catalog = Catalog.load(spark, data_dir).only(modules)
    journal = read_table(spark, data_dir, "source_changes")
    expected_changes = resolve_modules(
        journal.filter(col("modified_at") <= from_epoch(until)), catalog
    )
    return audits.find_missing_changes(
        expected_changes, read_changes(spark, data_dir, catalog, topic)
    )


def change_order_audit(
    spark: SparkSession, data_dir: str, *, topic: str = CHANGE_TOPIC
) -> DataFrame:
    """Find out-of-order updates in the topic that would overwrite a newer version in the replica."""
    return audits.find_out_of_order_updates(
        read_changes(spark, data_dir, Catalog.load(spark, data_dir), topic)
    )


def capture_lag_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (50, 95, 99),
    topic: str = CHANGE_TOPIC,
) -> DataFrame:
    """Estimate source-to-topic latency percentiles per module and day."""
    return audits.compute_lag_quantiles(
        read_changes(spark, data_dir, Catalog.load(spark, data_dir), topic), percents
    )


def partition_audit(
    spark: SparkSession, data_dir: str, *, logs: Sequence[str] = MESSAGE_LOGS
) -> DataFrame:
    """Check each topic partition for redeliveries, offset gaps, out-of-order timestamps and skew."""
    log_dfs = (
        read_table(spark, data_dir, name).withColumn("log_name", lit(name))
        for name in logs
    )
    return audits.summarize_partition_health(union_all(*log_dfs))


def service_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record service's daily failure rates, most frequent errors and response times."""
    return audits.summarize_service_errors(read_table(spark, data_dir, "service_calls"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source fields and JSON types with first-seen times, flagging uncataloged or unreplicated fields."""
    return profiles.profile_field_types(
        read_table(spark, data_dir, "source_changes"), Catalog.load(spark, data_dir)
    )


def changed_records_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of changed records per module, to size merges and state."""
    journal = read_table(spark, data_dir, "source_changes")
    return profiles.changed_records(journal, Catalog.load(spark, data_dir))


def hot_records(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find hot keys in each module's change feed, such as records stuck in an update loop."""
    journal = read_table(spark, data_dir, "source_changes")
    return profiles.find_hot_records(journal, Catalog.load(spark, data_dir), share)


def field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields in each module's stored records and how often they are populated."""
    return profiles.count_fields(read_table(spark, data_dir, "target_records"))


def search_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the selectivity of each stored field, to choose safe keys for upserts and lookups."""
    return profiles.estimate_field_selectivity(
        read_table(spark, data_dir, "target_records")
    )
