"""Poll live sources using per-source cursors, and publish their changes."""

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    max_by,
    raise_error,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from syncline.catalog import Catalog, Prefixes, prefixes_by_source
from syncline.defaults import (
    CAPTURE_START,
    CHANGE_TOPIC,
    FALLBACK_START,
    PERIOD,
    SUBSCRIBED_MODULES,
    TOPIC_PARTITIONS,
)
from syncline.operators.joins import skew_join, union_all
from syncline.operators.responses import with_outcome
from syncline.operators.sync import build_sync_messages
from syncline.sources import folders
from syncline.sources.polls import (
    CURSOR_SCHEMA,
    POLL_SCHEMA,
    ConnectSources,
    stream_polls,
)
from syncline.sources.tables import (
    read_committed,
    read_folders,
    read_table,
    write_table,
)
from syncline.sources.topics import Publisher, open_topics
from syncline.streaming.batches import start_foreach_batch, write_batch
from syncline.workspace import new_scratch_path, write_concurrently

# Sort key that orders each source's messages.
POLL_ORDER = ("poller", "poll_no", "send_no")
_PUBLISHED_SCHEMA = "poller string, poll_no bigint, send_no int, msg_key string, record_id string, msg_value string"


class SourceCursors:
    """Stores the poll count and cursor per source. Each save writes a new snapshot, so a crash loses no state."""

    def __init__(self, spark: SparkSession, path: str, n_files: int | None = None):
        self._spark = spark
        self.path = path
        self._files = n_files or spark.sparkContext.defaultParallelism
        self._own_saves = deque()

    def read(self) -> DataFrame:
        version = self._latest()
        return read_folders(
            self._spark,
            [f"{self.path}/save-{version}"] if version else [],
            CURSOR_SCHEMA,
        )

    def list_sources(self, sources: DataFrame) -> None:
        """Mark only ``sources`` as active for polling. Inactive sources keep their cursors."""
        active_sources = sources.select(
            "poller", lit(0).alias("polls"), lit(True).alias("is_listed")
        )
        self._save(self.read().withColumn("is_listed", lit(False)), active_sources)

    def advance(self, polls: DataFrame) -> None:
        """Advance each source to the cursor from its last successful poll. This operation is idempotent."""
        cursor = when(isnull("reason"), col("next_cursor")).alias("cursor")
        self._save(
            self.read(), polls.select("poller", col("poll_no").alias("polls"), cursor)
        )

    def _save(self, existing: DataFrame, updates: DataFrame) -> None:
        cursor = max_by("cursor", when(col("cursor").isNotNull(), col("polls"))).alias(
            "cursor"
        )
        aggregates = (
            F.max("polls").alias("polls"),
            cursor,
            bool_or("is_listed").alias("is_listed"),
        )
        merged = (
            union_all(existing, updates)
            .groupBy("poller")
            .agg(*aggregates)
            .repartition(self._files, "poller")
        )
        path = f"{self.path}/save-{self._latest() + 1}"
        if not folders.exists(self._spark, path):
            self._own_saves.append(folders.ScratchFolder(self._spark, path))
        write_table(merged.sortWithinPartitions("poller"), path)
        # Retain the previous snapshot, because the in-flight batch may be replayed from it.
        while len(self._own_saves) > 2:
            self._own_saves.popleft().remove()

    def _latest(self) -> int:
        snapshot_dirs = folders.list_committed_subfolders(self._spark, self.path)
        return max((int(path.rpartition("-")[2]) for path in snapshot_dirs), default=0)


def start_polling(
    sources: DataFrame,
    connect: ConnectSources,
    catalog: Catalog | DataFrame,
    publisher: Publisher,
    out_dir: str,
    *,
    modules: Sequence[str] = SUBSCRIBED_MODULES,
    topic: str = CHANGE_TOPIC,
    start: int | None = CAPTURE_START,
    polls_per_round: int = 1,
    connections: int | None = None,
    partitions: int = TOPIC_PARTITIONS,
    period: str | None = PERIOD,
) -> StreamingQuery:
    """Poll each ``poller`` in ``sources`` every ``period``, publish its changes, and only then save its cursor.

    A source starts from its saved cursor, falling back to ``start`` (epoch seconds) and then ``FALLBACK_START``.
    A successful poll advances the cursor to the poll time. A failed poll goes to ``failed`` with a reason, leaves
    the cursor unchanged and does not block other sources. Without a period, the query runs or resumes one round
    and stops.

    Each round's responses are persisted to ``polls`` first, so a restart publishes the same messages without
    polling again. ``catalog`` is either shared by all sources or the per-source table written by
    ``describe_catalog``. Sources missing from that table go to ``undescribed`` and are not polled, so none of
    their changes are lost.
    """
    spark = sources.sparkSession
    sources = sources.select("poller").distinct()
    if not isinstance(catalog, Catalog):
        write_table(
            sources.join(catalog, "poller", "left_anti"), f"{out_dir}/undescribed"
        )
        sources = sources.join(catalog, "poller", "left_semi")
    cursors = SourceCursors(spark, f"{out_dir}/cursors", connections)
    cursors.list_sources(sources)

    def publish(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/polls/batch={batch_id}"
        if not folders.is_committed(spark, path):
            write_table(batch, path)
        polls = read_folders(spark, [path], POLL_SCHEMA)
        is_success = isnull("reason")
        # Each source must be polled by a single task, so repartition to parse its responses in parallel.
        responses = polls.filter(is_success).repartition("poller", "poll_no")
        messages = _messages(
            with_outcome(responses), catalog, modules, topic, partitions
        )
        write_concurrently(
            lambda: publisher.publish(messages, POLL_ORDER, batch_id),
            lambda: write_batch(
                polls.filter(~is_success), f"{out_dir}/failed", batch_id
            ),
        )
        cursors.advance(polls)

    initial_cursor = FALLBACK_START if start is None else start
    stream = stream_polls(
        spark,
        connect,
        folders.qualify_path(spark, cursors.path),
        initial_cursor,
        polls_per_round,
    )
    return start_foreach_batch(stream, publish, f"{out_dir}/checkpoint", period)


def source_poll_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    connect: ConnectSources,
    sources: Sequence[str] | None = None,
    modules: Sequence[str] = SUBSCRIBED_MODULES,
    topic: str = CHANGE_TOPIC,
    start: int | None = CAPTURE_START,
    polls_per_round: int = 1,
    catalog_dir: str | None = None,
    connections: int | None = None,
    brokers: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Poll live sources using the caller's client, and return all polls so far joined with their messages.

    ``sources`` defaults to the sources in ``sync_polls``. With ``catalog_dir`` (the output of
    ``describe_catalog``), each source's ids are resolved using its own prefixes. A poll with no messages
    produces a single row with ``send_no`` 0.
    """
    out_dir = out_dir or new_scratch_path(spark)
    topics = open_topics(spark, f"{out_dir}/topics", brokers)
    if sources is None:
        pollers = read_table(spark, data_dir, "sync_polls")
    else:
        pollers = spark.createDataFrame([[name] for name in sources], "poller string")
    catalog = (
        spark.read.parquet(f"{catalog_dir}/catalogs")
        if catalog_dir
        else Catalog.load(spark, data_dir)
    )
    settings = {
        "modules": modules,
        "topic": topic,
        "start": start,
        "polls_per_round": polls_per_round,
    }
    settings |= {"connections": connections, "period": period}
    query = start_polling(pollers, connect, catalog, topics, out_dir, **settings)
    query.awaitTermination()

    polls = read_committed(spark, f"{out_dir}/polls", POLL_SCHEMA).withColumn(
        "is_good", isnull("reason")
    )
    joined = polls.join(
        topics.read(_PUBLISHED_SCHEMA, [topic]), ["poller", "poll_no"], "left"
    ).fillna({"send_no": 0})
    cursor_cols = "is_good", "sent_cursor", "next_cursor"
    return joined.select(
        "sync_no",
        "send_no",
        "poller",
        *cursor_cols,
        "msg_key",
        "record_id",
        "msg_value",
    )


def _messages(
    polls: DataFrame,
    catalog: Catalog | DataFrame,
    modules: Sequence[str],
    topic: str,
    partitions: int,
) -> DataFrame:
    if isinstance(catalog, Catalog):
        return build_sync_messages(
            polls, catalog.only(modules), topic, partitions, "poller", "poll_no"
        )
    # An interrupted round may contain responses from a source whose catalog has since been removed.
    missing_catalog_error = raise_error(
        concat(lit("no catalog describes the source "), "poller")
    )
    joined = skew_join(polls, prefixes_by_source(catalog, modules), ["poller"])
    prefixes = Prefixes(coalesce("prefixes", missing_catalog_error))
    return build_sync_messages(
        joined, prefixes, topic, partitions, "poller", "poll_no", "prefixes"
    ).drop("prefixes")
