"""Persistent cursors that checkpoint a batch job's position."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit

from syncline.sources import folders

EPOCH_SECONDS = "epoch seconds"
EPOCH_MICROSECONDS = "epoch microseconds"
JOURNAL_POSITION = "journal position"


class CursorState(NamedTuple):
    position: int | None
    saves: int


@dataclass(frozen=True)
class Cursor:
    """A persisted high-water mark. Each save appends a file, so a crash cannot lose the previous position.

    The position is stored with its ``unit``; a unit mismatch raises ``ValueError``.
    """

    spark: SparkSession
    path: str
    unit: str

    def load(self) -> CursorState:
        if not folders.exists(self.spark, self.path):
            return CursorState(None, 0)
        checkpoints = self.spark.read.schema("position bigint, unit string").json(
            self.path
        )
        position, count, units = checkpoints.agg(
            F.max("position"), F.count("position"), collect_set("unit")
        ).first()
        if unexpected_units := sorted(set(units) - {self.unit}):
            raise ValueError(
                f"the cursor {self.path} counts in {unexpected_units[0]}, not in {self.unit}"
            )
        return CursorState(position, count)

    def save(self, position: int) -> None:
        self.load()
        checkpoint = self.spark.range(0, 1, 1, 1).select(
            lit(position).alias("position"), lit(self.unit).alias("unit")
        )
        checkpoint.write.mode("append").json(self.path)
