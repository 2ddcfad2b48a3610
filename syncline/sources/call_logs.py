"""Persistent log of remote service calls, used to determine which commands a job can still send."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from syncline.functions.json_values import UNLIMITED_LENGTH_OPTIONS
from syncline.operators.clients import (
    INTERRUPTED,
    CallResult,
    CallWorkflow,
    ServiceClient,
)
from syncline.operators.joins import get_last_per_key
from syncline.sources import folders
from syncline.sources.tables import read_committed, write_table

RELEASED = "released"

_CALL_RESULT_SCHEMA = "command_id string, attempts int, response_body string, failure string, is_in_doubt boolean"


@dataclass(frozen=True)
class CallLog:
    """Stores call results under ``path``, with one Parquet folder per batch of calls (a *wave*).

    ``further`` is the schema of the extra result columns. Tasks write a journal while a wave is running.
    After a crash, ``recover`` rebuilds the wave from the journal, leaving the extra columns null.
    """

    spark: SparkSession
    path: str
    further: str = "lane bigint"

    def send(
        self,
        df: DataFrame,
        client: ServiceClient,
        workflow: CallWorkflow,
        partition_by: Sequence[str],
        order_by: Sequence[str],
    ) -> DataFrame:
        """Execute the calls for ``df`` as one wave and return the persisted results."""
        wave = self.next_wave()
        journal = folders.ScratchFolder(
            self.spark, f"{self.path}/_journal/{wave}-{uuid.uuid4().hex}"
        )
        uri = folders.qualify_path(self.spark, journal.path)
        results = self._write(
            wave,
            client.run(df, [*partition_by], [*order_by], workflow, self._schema, uri),
        )
        journal.remove()
        return results

    def recover(self) -> None:
        """Recover an interrupted wave from its journal. Call this before deciding what to send."""
        wave = self.next_wave()
        if journal_files := folders.glob_paths(
            self.spark, f"{self.path}/_journal/{wave}-*/task-*"
        ):
            # The crash may have truncated a task's last journal entry.
            entries = (
                self.spark.read.schema(_CALL_RESULT_SCHEMA)
                .options(mode="DROPMALFORMED", **UNLIMITED_LENGTH_OPTIONS)
                .json(journal_files)
            )
            flagged = entries.withColumn(
                "is_answer", ~col("failure").eqNullSafe(INTERRUPTED)
            )
            self._write(
                wave,
                get_last_per_key(
                    flagged, ["command_id"], ["is_answer"], CallResult._fields
                ).drop("is_answer"),
            )

    def decide(self, command_ids: DataFrame, was_applied: bool) -> None:
        """Mark the given in-doubt commands as applied, or release them for retry. Other commands are unchanged."""
        self.recover()
        in_doubt = (
            self.fates()
            .filter("is_in_doubt")
            .join(command_ids, "command_id", "left_semi")
            .select("command_id")
        )
        failure = lit(None if was_applied else RELEASED).cast("string")
        resolution = {"attempts": lit(0), "failure": failure, "is_in_doubt": lit(False)}
        self._write(self.next_wave(), in_doubt.withColumns(resolution))

    def rows(self) -> DataFrame:
        """Return the rows of all committed waves, with their ``wave`` number."""
        return read_committed(self.spark, self.path, f"{self._schema}, wave int")

    def fates(self) -> DataFrame:
        """Return each command's total ``attempts``, last ``response_body``, and current ``failure`` and ``is_in_doubt``."""
        attempt_wave = when(col("attempts") > 0, col("wave"))
        latest_status = (
            max_by(name, "wave").alias(name) for name in ("failure", "is_in_doubt")
        )
        attempt_aggs = F.sum("attempts").alias("attempts"), max_by(
            "response_body", attempt_wave
        ).alias("response_body")
        return self.rows().groupBy("command_id").agg(*attempt_aggs, *latest_status)

    def next_wave(self) -> int:
        return len(folders.list_committed_subfolders(self.spark, self.path)) + 1

    @property
    def _schema(self) -> str:
        return f"{_CALL_RESULT_SCHEMA}, {self.further}"

    def _write(self, wave: int, results: DataFrame) -> DataFrame:
        return write_table(
            results.withColumn("wave", lit(wave)), f"{self.path}/wave-{wave}"
        )
