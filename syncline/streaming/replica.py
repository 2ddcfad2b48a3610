"""Keep the target's tables in sync with the change topic."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count
from pyspark.sql.streaming import StreamingQuery

from syncline.catalog import Catalog
from syncline.defaults import (
    CAPTURE_START,
    CHANGE_TOPIC,
    JOB_USER,
    PERIOD,
    SUBSCRIBED_MODULES,
)
from syncline.functions.messages import TOPIC_ORDER
from syncline.operators import replica
from syncline.operators.capture import journal_as_of
from syncline.operators.changes import (
    RECORD_KEY,
    reduce_changes,
    decode_changes,
    filter_valid_changes,
)
from syncline.operators.joins import skew_join
from syncline.operators.records import (
    RECORD_COLUMNS,
    IdIssuer,
    explode_fields,
    explode_non_null_fields,
    filter_by_module,
    record_number_watermark,
)
from syncline.operators.replica import REPLICA_POSITIONS
from syncline.plans.repair import load_position, read_backfilled, run_backfill
from syncline.sources.keyed_tables import KeyedTable
from syncline.sources.tables import MESSAGE_SCHEMA, SCHEMAS, read_table, stream_table
from syncline.sources.topics import KafkaTopics, RecordFolder, TopicFolder, subscribe
from syncline.streaming.batches import pin_settings, start_foreach_batch, write_batch
from syncline.streaming.capture import (
    SYNC_MESSAGE_SCHEMA,
    SYNC_ORDER,
    start_capture,
    sync_publish,
)
from syncline.workspace import (
    cache,
    new_scratch_path,
    stage_with_counts,
    write_concurrently,
)

_CAPTURED_SCHEMA = f"{MESSAGE_SCHEMA}, seq bigint"


def start_replica(
    messages: DataFrame,
    target: DataFrame,
    catalog: Catalog,
    out_dir: str,
    *,
    topic: str = CHANGE_TOPIC,
    user: str = JOB_USER,
    order: Sequence[str] = TOPIC_ORDER,
    period: str | None = PERIOD,
) -> StreamingQuery:
    """Merge the topic's upserts and deletes into a table seeded from ``target``.

    The result is equivalent to applying them in ``order``, even with out-of-order or duplicate delivery.
    Invalid messages are written to ``quarantine``, and source ids duplicated in the target to
    ``conflicts``. Use ``read_replica`` to read the records. To change a key field or add a module, start
    in a new directory with those records as the target.
    """
    spark = target.sparkSession
    catalog.warn_about_key_clashes()
    key_fields = {module.name: module.key_field for module in catalog.replicated()}
    pin_settings(spark, out_dir, key_fields=key_fields, order=order)

    position_type = messages.select(*order).schema.simpleString()
    table = _open_replica_table(
        spark, out_dir, *(f"{name} {position_type}" for name in REPLICA_POSITIONS)
    )
    if not table.is_seeded():
        table.seed(
            replica.seed_replica(target, catalog, position_type), about=target.count()
        )
    # The update history is only read to find the update that follows a late-arriving delete.
    history_schema = f"module_name string, source_id string, at {position_type}, updated_at timestamp_ntz"
    history = KeyedTable(
        spark,
        f"{out_dir}/update_times",
        history_schema,
        [*RECORD_KEY, "at"],
        locators=RECORD_KEY,
    )

    def merge_batch(decoded: DataFrame, batch_id: int) -> None:
        net_changes, quarantined = reduce_changes(cache(decoded), order)
        existing_records = table.read(
            batch_id, matching=net_changes.select(*RECORD_KEY)
        )
        matched, n_changed = stage_with_counts(
            replica.match_replica(net_changes, existing_records)
        )
        conflicts = matched.filter(col("copies") > 1).select(*RECORD_KEY, "copies")

        updates = new_updates = replica.get_update_times(decoded, order)
        if not (
            history.is_empty(batch_id) or replica.find_late_deletes(matched).isEmpty()
        ):
            updates = updates.unionByName(
                history.read(batch_id, matching=replica.find_late_deletes(matched))
            )
        issuer = IdIssuer.after_mark(table.highest_mark(batch_id), catalog)
        merged = replica.merge_replica(matched, updates, order, user, issuer)
        write_concurrently(
            lambda: table.commit(batch_id, merged, col("is_removed"), about=n_changed),
            lambda: history.commit(batch_id, new_updates),
            lambda: write_batch(quarantined, f"{out_dir}/quarantine", batch_id),
            lambda: write_batch(conflicts, f"{out_dir}/conflicts", batch_id),
        )

    return start_foreach_batch(
        decode_changes(subscribe(messages, [topic]), catalog),
        merge_batch,
        f"{out_dir}/checkpoint",
        period,
    )


def read_replica(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the target's records as of the last completed batch."""
    return (
        _open_replica_table(spark, out_dir)
        .read()
        .filter("is_live")
        .select(*RECORD_COLUMNS)
    )


def replica_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: str = CHANGE_TOPIC,
    user: str = JOB_USER,
    replication: Mapping | None = None,
    brokers: str | None = None,
    period: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Replicate the change topic into the target and return the replicated modules, one row per field.

    ``replication`` overrides the stored settings, in the format accepted by ``Catalog.with_replication``.
    With ``brokers``, the topic is read from Kafka and changes are ordered by the ``seq`` header, then by time.
    """
    out_dir = out_dir or new_scratch_path(spark)
    catalog = Catalog.load(spark, data_dir)
    if replication is not None:
        catalog = catalog.with_replication(replication)
    if brokers:
        messages = KafkaTopics(spark, brokers).stream(_CAPTURED_SCHEMA, [topic])
        order = ("seq", *TOPIC_ORDER)
    else:
        messages = stream_table(spark, data_dir, "change_messages", files_per_batch)
        order = TOPIC_ORDER
    target = read_table(spark, data_dir, "target_records")
    query = start_replica(
        messages,
        target,
        catalog,
        out_dir,
        topic=topic,
        user=user,
        order=order,
        period=period,
    )
    query.awaitTermination()
    return explode_non_null_fields(
        filter_by_module(read_replica(spark, out_dir), catalog.replicated().names)
    )


def sync_to_replica(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    modules: Sequence[str] = SUBSCRIBED_MODULES,
    topic: str = CHANGE_TOPIC,
    user: str = JOB_USER,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Publish the sync responses, replicate from that topic and return the modules, one row per field.

    The ``producer`` and ``consumer`` share only the topic directory. Each tracks its own position.
    """
    out_dir = out_dir or new_scratch_path(spark)
    producer_dir = f"{out_dir}/producer"
    consumer_dir = f"{out_dir}/consumer"
    sync_publish(spark, data_dir, producer_dir, modules=modules, topic=topic)

    messages = TopicFolder(spark, f"{producer_dir}/topics").stream(
        SYNC_MESSAGE_SCHEMA, [topic], files_per_batch
    )
    target = read_table(spark, data_dir, "target_records")
    catalog = Catalog.load(spark, data_dir)
    query = start_replica(
        messages,
        target,
        catalog,
        consumer_dir,
        topic=topic,
        user=user,
        order=SYNC_ORDER,
        period=None,
    )
    query.awaitTermination()
    return explode_non_null_fields(
        filter_by_module(read_replica(spark, consumer_dir), modules)
    )


def replica_bootstrap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    load_at: int | None = CAPTURE_START,
    topic: str = CHANGE_TOPIC,
    user: str = JOB_USER,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Bootstrap a replica with a full load, then capture and replicate all later changes in journal order.

    The ``load`` runs once and covers the journal up to the first change after ``load_at`` (epoch seconds),
    or the whole journal if ``load_at`` is None. The ``producer`` resumes from the position saved by the
    load, regardless of later rows' timestamps, and the ``consumer`` orders them by the ``seq`` header.
    Rerunning the job catches up on new changes. Returns the replicated modules, one row per field, with
    each record's ``captured`` change count and ``last_seq``.
    """
    out_dir, catalog = out_dir or new_scratch_path(spark), Catalog.load(spark, data_dir)
    load_dir, producer_dir, consumer_dir = (
        f"{out_dir}/{name}" for name in ("load", "producer", "consumer")
    )
    pin_settings(spark, out_dir, load_at=load_at)
    if load_position(spark, load_dir) is None:
        journal = read_table(spark, data_dir, "source_changes")
        initial_changes = (
            journal if load_at is None else journal_as_of(journal, load_at)
        )
        run_backfill(
            initial_changes,
            read_table(spark, data_dir, "target_records"),
            catalog,
            load_dir,
            user,
        )

    modules = catalog.replicated().names
    topics = RecordFolder(TopicFolder(spark, f"{out_dir}/topics"))
    journal = stream_table(spark, data_dir, "source_changes", files_per_batch)
    start_options = {"start": None, "after_seq": load_position(spark, load_dir)}
    query = start_capture(
        journal,
        catalog,
        topics,
        producer_dir,
        modules=modules,
        topic=topic,
        period=None,
        **start_options,
    )
    query.awaitTermination()

    messages = topics.stream(_CAPTURED_SCHEMA, [topic], files_per_batch)
    target = read_backfilled(spark, load_dir)
    query = start_replica(
        messages,
        target,
        catalog,
        consumer_dir,
        topic=topic,
        user=user,
        order=["seq"],
        period=None,
    )
    query.awaitTermination()

    changes = filter_valid_changes(
        decode_changes(topics.read(_CAPTURED_SCHEMA, [topic]), catalog)
    )
    change_stats = changes.groupBy(*RECORD_KEY).agg(
        count("*").alias("captured"), F.max("seq").alias("last_seq")
    )
    records = filter_by_module(
        _open_replica_table(spark, consumer_dir).read().filter("is_live"), modules
    )
    record_ref = coalesce("origin", col("record_no").cast("string")).alias("record_ref")
    records_with_stats = skew_join(records, change_stats, RECORD_KEY).fillna(
        {"captured": 0}
    )
    fields = explode_fields(
        records_with_stats, "module_name", record_ref, "captured", "last_seq"
    ).dropna(subset="field_value")
    return fields.select(
        "module_name", "record_ref", "field_name", "field_value", "captured", "last_seq"
    )


def _open_replica_table(
    spark: SparkSession, out_dir: str, *metadata_columns: str
) -> KeyedTable:
    schema = ", ".join(
        [
            SCHEMAS["target_records"],
            "source_id string, is_live boolean",
            *metadata_columns,
        ]
    )
    return KeyedTable(
        spark,
        f"{out_dir}/target_records",
        schema,
        ["record_no"],
        RECORD_KEY,
        record_number_watermark(),
    )
