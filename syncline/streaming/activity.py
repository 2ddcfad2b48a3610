"""Activity feed streams: publish incoming files as messages and aggregate daily totals."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from syncline.defaults import DEFAULT_TOPIC, FEED_KEY, PERIOD, TOPIC_PARTITIONS
from syncline.operators.activity import (
    build_activity_messages,
    aggregate_daily_totals,
    parse_activity,
    filter_malformed_files,
)
from syncline.sources import folders
from syncline.sources.file_trees import FileTreeWatcher
from syncline.sources.json_files import (
    ARRIVAL_SCHEMA,
    fetch_files,
    list_skipped_files,
    stream_files,
)
from syncline.sources.keyed_tables import KeyedTable
from syncline.sources.tables import read_committed, create_stream_reader, stream_table
from syncline.sources.topics import Publisher, TopicFolder
from syncline.streaming.batches import pin_settings, start_foreach_batch, write_batch
from syncline.workspace import (
    cache,
    new_scratch_path,
    scratch,
    stage,
    stage_with_counts,
    write_concurrently,
)


@dataclass(frozen=True)
class FileFeed:
    """Publishes each valid file that arrives in ``folder`` once. Malformed files go to ``quarantine``."""

    spark: SparkSession
    folder: str
    publisher: Publisher
    out_dir: str
    topic: str = DEFAULT_TOPIC
    key: str = FEED_KEY
    partitions: int = TOPIC_PARTITIONS

    def start(
        self, period: str | None = PERIOD, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the file stream. It skips empty and hidden files, which ``sweep`` processes."""
        files = stream_files(self.spark, self.folder, files_per_batch)
        return start_foreach_batch(
            files, self._publish, f"{self.out_dir}/checkpoint", period
        )

    def follow(
        self, arrivals: DataFrame, period: str | None = PERIOD
    ) -> StreamingQuery:
        """Ingest the files in a stream of arrival notifications, regardless of name. An alternative to ``start``.

        The folder is never listed and processed files are looked up by key, so batch cost scales with new files.
        A missing file goes to ``quarantine`` and is retried if another notification arrives for it.
        """
        processed_files = KeyedTable(
            self.spark, f"{self.out_dir}/handled", ARRIVAL_SCHEMA, ["file_name"]
        )

        def ingest_batch(batch: DataFrame, batch_id: int) -> None:
            names = batch.select("file_name")
            new_names = names.join(
                processed_files.read(batch_id, matching=names), "file_name", "left_anti"
            )
            files, n_files = stage_with_counts(fetch_files(new_names, self.folder))
            write_concurrently(
                lambda: self._publish(files, batch_id),
                lambda: processed_files.commit(
                    batch_id, files.dropna(subset="file_text"), about=n_files
                ),
            )

        return start_foreach_batch(
            arrivals, ingest_batch, f"{self.out_dir}/checkpoint", period
        )

    @scratch()
    def sweep(self) -> None:
        """Process new files that the file stream skips, using a negative batch id."""
        swept_dir = f"{self.out_dir}/swept"
        processed = read_committed(self.spark, swept_dir, "file_name string")
        new_names = stage(
            list_skipped_files(self.spark, self.folder).join(
                processed, "file_name", "left_anti"
            )
        )
        if not new_names.isEmpty():
            batch_id = -1 - len(
                folders.list_committed_subfolders(self.spark, swept_dir)
            )
            self._publish(fetch_files(new_names, self.folder), batch_id)
            write_batch(new_names, swept_dir, batch_id)

    def _publish(self, files: DataFrame, batch_id: int) -> None:
        parsed = cache(parse_activity(files))
        messages = build_activity_messages(
            parsed, self.topic, self.key, self.partitions
        )
        self.publisher.publish(messages, ["file_name"], batch_id)
        write_batch(
            filter_malformed_files(parsed), f"{self.out_dir}/quarantine", batch_id
        )


def feed_folder(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    *,
    topic: str = DEFAULT_TOPIC,
    key: str = FEED_KEY,
    partitions: int = TOPIC_PARTITIONS,
    period: str | None = None,
    files_per_batch: int | None = None,
    arrivals_dir: str | None = None,
    nested: bool = False,
    open_folders: int | None = None,
    sweep_seconds: int = 600,
) -> DataFrame:
    """Publish each new activity file in a folder using the fixed schema, and return all messages published so far.

    ``arrivals_dir`` is an append-only Parquet table with a ``file_name`` for each delivered file. Without it,
    every batch lists the folder, and empty and hidden files are processed every ``sweep_seconds`` and when the
    job ends. A ``nested`` folder is instead scanned recursively, at startup and then at the same interval;
    see ``FileTreeWatcher`` for ``open_folders``.
    """
    out_dir = out_dir or new_scratch_path(spark)
    topics = TopicFolder(spark, f"{out_dir}/topics")
    feed = FileFeed(spark, folder, topics, out_dir, topic, key, partitions)
    pin_settings(
        spark,
        out_dir,
        follows_arrivals=arrivals_dir is not None or (nested and "of its own sweeps"),
    )
    arrivals_reader = create_stream_reader(spark, files_per_batch).schema(
        ARRIVAL_SCHEMA
    )
    if arrivals_dir is not None:
        feed.follow(arrivals_reader.parquet(arrivals_dir), period).awaitTermination()
    elif nested:
        watcher = FileTreeWatcher(spark, folder, f"{out_dir}/tree", open_folders)
        watcher.sweep()
        query = feed.follow(arrivals_reader.parquet(watcher.arrivals_dir), period)
        while not query.awaitTermination(sweep_seconds):
            watcher.sweep()
    else:
        query = feed.start(period, files_per_batch)
        is_terminated = False
        while not is_terminated:
            is_terminated = query.awaitTermination(sweep_seconds)
            feed.sweep()
    return topics.read(
        "file_name string, topic string, msg_key string, msg_value string"
    )


def start_activity_rollup(
    feed: DataFrame,
    out_dir: str,
    *,
    text_col: str = "file_text",
    period: str | None = PERIOD,
) -> StreamingQuery:
    """Maintain the daily totals table. ``text_col`` names the JSON column; use ``msg_value`` for a topic.

    The state store holds one row per square and day, and each batch upserts only the rows it changed.
    """
    table = open_totals_table(feed.sparkSession, out_dir)

    def upsert(totals: DataFrame, batch_id: int) -> None:
        table.commit(batch_id, totals)

    return start_foreach_batch(
        aggregate_daily_totals(parse_activity(feed, text_col)),
        upsert,
        f"{out_dir}/checkpoint",
        period,
        "update",
    )


def open_totals_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    metrics_ddl = (
        "samples bigint, sms_total double, call_total double, internet_total double"
    )
    schema = f"square_id string, activity_day date, {metrics_ddl}"
    return KeyedTable(
        spark, f"{out_dir}/daily_totals", schema, ["square_id", "activity_day"]
    )


def activity_rollup_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate the activity feed into daily SMS, call and internet totals per map square."""
    out_dir = out_dir or new_scratch_path(spark)
    feed = stream_table(spark, data_dir, "activity_files", files_per_batch)
    start_activity_rollup(feed, out_dir, period=period).awaitTermination()
    return open_totals_table(spark, out_dir).read()
