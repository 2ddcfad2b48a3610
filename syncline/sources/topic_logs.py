"""A Parquet-backed message log that assigns offsets on append, as a broker would."""

import json
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from syncline.functions.times import from_epoch
from syncline.operators.joins import skew_join
from syncline.operators.timelines import Timeline, running_count
from syncline.sources import folders
from syncline.sources.keyed_tables import KeyedTable
from syncline.sources.tables import MESSAGE_SCHEMA, read_folders, write_table
from syncline.workspace import scratch, stage

_PARTITION_KEY = ("topic", "partition_no")
_END_OFFSETS_SCHEMA = (
    "topic string, partition_no int, last_offset bigint, last_sent_at timestamp_ntz"
)


class TopicLog:
    """One ``publisher``'s handle to the log at ``path``. Any job can read or stream the log as a message table.

    Publishers must not append concurrently, and nothing else may write to the folder after the first append.

    An append is staged in the hidden ``_appends`` folder: first the messages with their offsets, then the new
    end offsets, and finally a commit entry that records each publisher's latest batch id. Once that entry is
    written, the files are moved into the log, by the next publisher if this one crashes first. Offsets
    therefore have no gaps or duplicates, and only the first append scans the existing messages.
    """

    def __init__(self, spark: SparkSession, path: str, publisher: str):
        self.spark = spark
        self.path = path
        self.publisher = publisher
        self._ends = KeyedTable(
            spark, f"{path}/_appends/ends", _END_OFFSETS_SCHEMA, _PARTITION_KEY
        )
        entries = folders.glob_paths(spark, self._entry("*"))
        self._last = max((int(entry.split("/")[-2]) for entry in entries), default=-1)

    @scratch()
    def publish(
        self, messages: DataFrame, id_columns: Sequence[str], batch_id: int = 0
    ) -> None:
        """Append each partition's messages in ``id_columns`` order, unless this or a later batch is already committed.

        ``sent_at`` is set to the current time or the partition's latest timestamp, whichever is later.
        """
        if batch_id < 0:
            raise ValueError("a publisher's batch ids must rise from 0")
        last_batch_ids = self._catch_up()
        if last_batch_ids.get(self.publisher, -1) >= batch_id:
            return
        append_id = self._last + 1
        self._ends.seed(_get_end_offsets(self.read()))

        messages = stage(messages)
        end_offsets_df = self._ends.read(
            append_id, matching=messages.select(*_PARTITION_KEY).distinct()
        )
        ranked_df = (
            Timeline.of(messages, _PARTITION_KEY, id_columns)
            .with_running(_rank=running_count())
            .rows
        )
        metadata_columns = {
            "offset_no": coalesce("last_offset", lit(-1)) + col("_rank"),
            "sent_at": greatest(
                "last_sent_at", from_epoch(time.time_ns() // 1_000, unit=1)
            ),
            "publisher": lit(self.publisher),
        }
        output_df = (
            skew_join(ranked_df, end_offsets_df, _PARTITION_KEY)
            .withColumns(metadata_columns)
            .drop("_rank", "last_offset", "last_sent_at")
        )
        self._ends.commit(
            append_id,
            _get_end_offsets(write_table(output_df, self._messages(append_id))),
        )
        folders.write_text(
            self.spark,
            self._entry(append_id),
            json.dumps(last_batch_ids | {self.publisher: batch_id}),
        )
        self._catch_up()

    def read(self, *extra_columns: str) -> DataFrame:
        """Read all messages with their ``publisher`` and any ``extra_columns``, given as ``name type`` DDL strings."""
        schema = ", ".join([MESSAGE_SCHEMA, "publisher string", *extra_columns])
        return read_folders(
            self.spark,
            [self.path] if folders.exists(self.spark, self.path) else [],
            schema,
        )

    def _catch_up(self) -> dict[str, int]:
        """Complete the latest committed append from any publisher, and return each publisher's latest batch id."""
        while folders.exists(self.spark, self._entry(self._last + 1)):
            self._last += 1
        if self._last < 0:
            return {}
        for file in folders.glob_paths(
            self.spark, f"{self._messages(self._last)}/part-*"
        ):
            folders.move_into(self.spark, file, self.path)
        return json.loads(folders.read_text(self.spark, self._entry(self._last)))

    def _entry(self, append_id: int | str) -> str:
        return f"{self.path}/_appends/{append_id}/entry.json"

    def _messages(self, append_id: int) -> str:
        return f"{self.path}/_appends/{append_id}/messages"


def _get_end_offsets(messages: DataFrame) -> DataFrame:
    aggs = F.max("offset_no").alias("last_offset"), F.max("sent_at").alias(
        "last_sent_at"
    )
    return messages.groupBy(*_PARTITION_KEY).agg(*aggs)
