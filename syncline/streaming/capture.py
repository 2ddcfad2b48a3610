"""Change data capture (CDC): publish source changes as they occur."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from syncline.catalog import Catalog, Prefixes
from syncline.defaults import (
    CAPTURE_START,
    CHANGE_TOPIC,
    PERIOD,
    SUBSCRIBED_MODULES,
    TOPIC_PARTITIONS,
)
from syncline.functions.times import SECOND, to_epoch
from syncline.operators.capture import (
    encode_changes,
    flag_malformed_updates,
    resolve_modules,
    scan_changes,
)
from syncline.operators.responses import OK, with_outcome
from syncline.operators.sync import build_sync_messages
from syncline.plans.repair import load_position
from syncline.sources.cursors import EPOCH_SECONDS, Cursor
from syncline.sources.tables import stream_table
from syncline.sources.topics import Publisher, open_topics
from syncline.streaming.batches import start_foreach_batch, write_batch
from syncline.workspace import cache, new_scratch_path

SYNC_ORDER = ("sync_no", "send_no")
SYNC_MESSAGE_SCHEMA = (
    "sync_no bigint, send_no int, sent_at timestamp_ntz, topic string, partition_no int, msg_key string,"
    " msg_value string"
)
_PUBLISHED_SCHEMA = "sync_no bigint, send_no int, topic string, msg_key string, record_id string, field_count int, msg_value string"


def start_capture(
    journal: DataFrame,
    catalog: Catalog | Prefixes,
    publisher: Publisher,
    out_dir: str,
    *,
    modules: Sequence[str] = SUBSCRIBED_MODULES,
    topic: str = CHANGE_TOPIC,
    start: int | None = CAPTURE_START,
    after_seq: int | None = None,
    partitions: int = TOPIC_PARTITIONS,
    period: str | None = PERIOD,
) -> StreamingQuery:
    """Publish every change to ``modules`` after ``start`` (epoch seconds) and sequence number ``after_seq``.

    Progress is tracked by files read rather than by timestamp, so late-arriving journal changes are
    still published. Each message includes its ``seq``, which orders the changes to a record. Updates
    that are not JSON objects go to ``quarantine``. No shuffle is needed. If ``catalog`` is a
    ``Prefixes``, it must already be filtered to the subscribed modules.
    """
    if after_seq is not None:
        journal = journal.filter(col("seq") > after_seq)
    subscribed = catalog.only(modules) if isinstance(catalog, Catalog) else catalog
    changes = resolve_modules(
        scan_changes(journal, None if start is None else start * SECOND), subscribed
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = cache(batch)
        is_valid = col("reason").isNull()
        valid_changes = (
            batch.filter(is_valid)
            .drop("reason")
            .withColumnRenamed("modified_at", "sent_at")
        )
        publisher.publish(
            encode_changes(valid_changes, topic, partitions), ["seq"], batch_id
        )
        write_batch(batch.filter(~is_valid), f"{out_dir}/quarantine", batch_id)

    return start_foreach_batch(
        flag_malformed_updates(changes), publish, f"{out_dir}/checkpoint", period
    )


def capture_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    modules: Sequence[str] = SUBSCRIBED_MODULES,
    topic: str = CHANGE_TOPIC,
    start: int = CAPTURE_START,
    backfill_dir: str | None = None,
    catalog_dir: str | None = None,
    poller: str | None = None,
    brokers: str | None = None,
    partitions: int = TOPIC_PARTITIONS,
    period: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Publish changes to the subscribed modules as keyed JSON messages, and return all messages published so far.

    With ``backfill_dir`` (the output of ``replica_backfill``), capture exactly the journal rows after that backfill,
    regardless of timestamp. With ``brokers``, publish to Kafka instead of a folder. With ``catalog_dir`` (the
    output of ``describe_catalog``), resolve ids using the catalog of the source named by ``poller``.
    """
    out_dir = out_dir or new_scratch_path(spark)
    settings = {
        "modules": modules,
        "topic": topic,
        "start": start,
        "partitions": partitions,
        "period": period,
    }
    if backfill_dir is not None:
        settings |= {"start": None, "after_seq": load_position(spark, backfill_dir)}
        if settings["after_seq"] is None:
            raise ValueError(f"{backfill_dir} holds no finished backfill")
    topics = open_topics(spark, f"{out_dir}/topics", brokers)
    journal = stream_table(spark, data_dir, "source_changes", files_per_batch)
    if catalog_dir is None:
        catalog = Catalog.load(spark, data_dir)
    else:
        catalog = Prefixes.described(
            spark.read.parquet(f"{catalog_dir}/catalogs"), poller, modules
        )
    start_capture(journal, catalog, topics, out_dir, **settings).awaitTermination()
    return topics.read(
        "seq bigint, record_id string, topic string, msg_key string, msg_value string",
        [topic],
    )


def sync_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    modules: Sequence[str] = SUBSCRIBED_MODULES,
    topic: str = CHANGE_TOPIC,
    brokers: str | None = None,
    partitions: int = TOPIC_PARTITIONS,
    period: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Publish changes to the subscribed modules from the sync responses, then save the cursor.

    The cursor is the time of the latest successful poll in epoch seconds, where the next poll should start.
    Failed responses go to ``failed`` and do not advance it. A rerun reads only new files, so late responses
    are published and nothing is duplicated.
    """
    out_dir = out_dir or new_scratch_path(spark)
    catalog = Catalog.load(spark, data_dir).only(modules)
    topics = open_topics(spark, f"{out_dir}/topics", brokers)
    cursor = Cursor(spark, f"{out_dir}/cursor", EPOCH_SECONDS)

    def publish(polls: DataFrame, batch_id: int) -> None:
        polls = cache(polls)
        is_success = col("outcome") == OK
        saved_epoch = cursor.load().position
        topics.publish(
            build_sync_messages(polls, catalog, topic, partitions), SYNC_ORDER, batch_id
        )
        failed = (
            polls.filter(~is_success)
            .drop("result")
            .withColumnRenamed("outcome", "reason")
        )
        write_batch(failed, f"{out_dir}/failed", batch_id)
        latest_epoch = (
            polls.filter(is_success)
            .agg(greatest(to_epoch(F.max("polled_at")), lit(saved_epoch)))
            .first()[0]
        )
        if latest_epoch != saved_epoch:
            cursor.save(latest_epoch)

    responses = with_outcome(
        stream_table(spark, data_dir, "sync_responses", files_per_batch)
    ).drop("body")
    start_foreach_batch(
        responses, publish, f"{out_dir}/checkpoint", period
    ).awaitTermination()
    return topics.read(_PUBLISHED_SCHEMA, [topic])
