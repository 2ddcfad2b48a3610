"""Change data capture: convert the source's change journal into keyed messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from syncline.catalog import Catalog, Prefixes
from syncline.defaults import TOPIC_PARTITIONS
from syncline.functions.ids import parse_id_number, id_prefix
from syncline.functions.json_values import with_objects
from syncline.functions.messages import (
    UPDATE,
    change_key,
    change_value,
    operation_name,
    partition_for,
)
from syncline.functions.times import from_epoch
from syncline.workspace import stage


def journal_as_of(journal: DataFrame, epoch_seconds: int) -> DataFrame:
    """Return the rows that precede, in ``seq`` order, the first row modified after ``epoch_seconds``."""
    cutoff_seq = (
        journal.filter(col("modified_at") > from_epoch(epoch_seconds))
        .agg(F.min("seq"))
        .first()[0]
    )
    return journal if cutoff_seq is None else journal.filter(col("seq") < cutoff_seq)


def scan_changes(
    journal: DataFrame, since: int | None, until: int | None = None
) -> DataFrame:
    """Return the journal rows with ``since < modified_at <= until`` as changes. Bounds are in epoch microseconds."""
    changes = (
        journal
        if since is None
        else journal.filter(col("modified_at") > from_epoch(since, unit=1))
    )
    if until is not None:
        changes = changes.filter(col("modified_at") <= from_epoch(until, unit=1))
    op_name = operation_name("is_deleted").alias("op_name")
    return changes.select("seq", "record_id", op_name, "modified_at", "record_json")


def resolve_modules(changes: DataFrame, catalog: Catalog | Prefixes) -> DataFrame:
    """Add ``module_name`` based on the id prefix, and drop changes for modules not in the catalog."""
    return changes.withColumn("module_name", catalog.module_of("record_id")).filter(
        col("module_name").isNotNull()
    )


def encode_changes(
    changes: DataFrame, topic: str, num_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Encode changes with ``op_name``, ``module_name``, ``record_id`` and ``record_json`` as messages.

    The message key contains only the operation and module, so messages are partitioned by record id.
    This keeps a record's updates and deletes ordered within a single partition.
    """
    return changes.withColumns(
        {
            "topic": lit(topic),
            "partition_no": partition_for("record_id", num_partitions),
            "msg_key": change_key("op_name", "module_name"),
            "msg_value": change_value("op_name", "record_id", "record_json"),
        }
    ).drop("op_name", "module_name", "record_json")


def flag_malformed_updates(changes: DataFrame) -> DataFrame:
    """Add a ``reason`` to updates whose record is not a valid JSON object."""
    is_malformed = (col("op_name") == UPDATE) & col("record").isNull()
    parsed = with_objects(changes, record="record_json")
    return parsed.withColumn("reason", when(is_malformed, "unreadable_record")).drop(
        "record"
    )


def fetch_current_records(record_ids: DataFrame, journal: DataFrame) -> DataFrame:
    """Add the latest ``seq``, ``record_json`` and parsed ``record`` to rows with a unique ``record_id``.

    All three are null for an unknown, deleted or malformed record; there is no fallback to an older
    version. The latest versions are identified without reading payloads, so looking up a small set
    of ids never shuffles the journal's payloads.
    """
    latest_seqs = stage(
        record_ids.join(
            journal.groupBy("record_id").agg(F.max("seq").alias("seq")),
            "record_id",
            "left",
        )
    )
    updates = journal.filter(~col("is_deleted")).select("seq", "record_json")
    payloads = updates.join(latest_seqs.select("seq", "record_id"), "seq").drop("seq")
    parsed = with_objects(
        latest_seqs.join(payloads, "record_id", "left"), record="record_json"
    )
    is_valid = col("record").isNotNull()
    return parsed.withColumns(
        {name: when(is_valid, col(name)) for name in ("seq", "record_json")}
    )


def parse_record_ids(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add the ``id_prefix``, ``record_no`` and ``module_name`` of each ``record_id``."""
    return df.withColumns(
        {
            "id_prefix": id_prefix("record_id"),
            "record_no": parse_id_number("record_id"),
            "module_name": catalog.module_of("record_id"),
        }
    )


def summarize_prefix_traffic(
    journal: DataFrame, catalog: Catalog, subscribed_modules: Sequence[str]
) -> DataFrame:
    """Return the module and journal row counts for each id prefix in the catalog or the journal."""
    record_stats = journal.groupBy("record_id").agg(
        count("*").alias("changes"), count_if("is_deleted").alias("deletes")
    )
    prefix_stats = record_stats.groupBy(id_prefix("record_id").alias("id_prefix")).agg(
        F.sum("changes").alias("changes"),
        F.sum("deletes").alias("deletes"),
        count("*").alias("record_ids"),
    )
    return prefix_stats.join(
        catalog.to_frame(journal.sparkSession), "id_prefix", "full"
    ).select(
        "id_prefix",
        "module_name",
        coalesce(col("module_name").isin(*subscribed_modules), lit(False)).alias(
            "is_subscribed"
        ),
        *(
            coalesce(name, lit(0)).alias(name)
            for name in ("changes", "deletes", "record_ids")
        ),
    )
