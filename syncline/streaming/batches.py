"""Shared streaming utilities: micro-batch execution, side outputs and offset-based deduplication."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, shiftright
from pyspark.sql.streaming import StreamingQuery

from syncline.sources import folders
from syncline.sources.keyed_tables import KeyedTable
from syncline.sources.tables import create_overwrite_writer
from syncline.workspace import scratch, stage

BatchHandler = Callable[[DataFrame, int], None]


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    period: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` on a micro-batch every ``period``. Without a period, process the available data and stop.

    Spark commits progress to ``checkpoint_dir`` only after ``handler`` returns, and after a crash
    replays the same rows with the same batch id. None of these streams uses a watermark, because
    dropping late rows would corrupt the results.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch():
            handler(batch, batch_id)

    trigger = {"availableNow": True} if period is None else {"processingTime": period}
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's partition of a side output, overwriting any data from a failed attempt."""
    create_overwrite_writer(df).parquet(f"{path}/batch={batch_id}")


def pin_settings(spark: SparkSession, out_dir: str, **settings: object) -> None:
    """Persist the settings that a stream's state depends on, and raise ``ValueError`` if they differ on restart."""
    path = f"{out_dir}/settings.json"
    settings_json = json.dumps(settings, sort_keys=True)
    if not folders.exists(spark, path):
        folders.write_text(spark, path, settings_json)
    elif (pinned := folders.read_text(spark, path)) != settings_json:
        raise ValueError(
            f"{out_dir} was started with {pinned} and cannot resume with {settings_json}; use a new folder"
        )


@dataclass(frozen=True)
class DeliveredOffsets:
    """Tracks delivered offsets in a bitmap to drop redelivered messages, however late they arrive.

    ``log_keys`` are the string columns that, together with ``partition_no``, identify an offset sequence.
    """

    spark: SparkSession
    path: str
    log_keys: Sequence[str] = ("topic",)

    @cached_property
    def _table(self) -> KeyedTable:
        columns = [
            *(f"{name} string" for name in self.log_keys),
            "partition_no int, word bigint, bits bigint",
        ]
        return KeyedTable(
            self.spark,
            self.path,
            ", ".join(columns),
            [*self.log_keys, "partition_no", "word"],
        )

    def first_deliveries(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Commit the batch's offsets and return its messages, deduplicated within and across batches."""
        new_messages, commit = self.sort_out(messages, batch_id)
        commit()
        return new_messages

    def sort_out(
        self, messages: DataFrame, batch_id: int
    ) -> tuple[DataFrame, Callable[[], None]]:
        """Return the deduplicated messages and an offset commit callback, which must be called within the batch."""
        table, keys = self._table, self._table.keys
        indexed = messages.withColumns(
            {
                "word": shiftright("offset_no", 6),
                "bit": expr("shiftleft(1L, cast(offset_no & 63 as int))"),
            }
        )
        bitmaps = indexed.select(*keys, col("bit").alias("bits"))
        new_messages = indexed
        if not table.is_empty(batch_id):
            stored = stage(
                table.read(batch_id, matching=indexed.select(*keys).distinct())
            )
            is_seen = coalesce("bits", lit(0)).bitwiseAND(col("bit")) != 0
            bitmaps = bitmaps.unionByName(stored)
            new_messages = new_messages.join(stored, keys, "left").filter(~is_seen)
        commit = partial(
            table.commit,
            batch_id,
            bitmaps.groupBy(*keys).agg(bit_or("bits").alias("bits")),
        )
        return (
            new_messages.dropDuplicates([*keys, "offset_no"]).select(*messages.columns),
            commit,
        )
