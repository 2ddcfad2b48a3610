"""Table updates for batch jobs, written either as a full copy or in place.

A table updated in place (a *standing table*) is plain Parquet with numbered partitions. A run stages the
new contents of the affected partitions in its own folder, records a manifest in the table, and then
replaces only those partitions with a dynamic partition overwrite. The overwrite is idempotent, so a run
that crashes during it is completed the next time the table is opened.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    collect_set,
    count,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from syncline.functions.json_values import typed_literal
from syncline.operators.joins import skew_join
from syncline.sources import folders
from syncline.sources.tables import create_overwrite_writer, read_folders, write_table

ROWS_PER_PARTITION_SETTING = "spark.syncline.partRows"
_DEFAULT_ROWS_PER_PARTITION = 1_000_000
_MAX_PARTITIONS_PER_RUN = 200_000

# Maps existing rows to their replacements, including any inserted rows.
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RangePartitionedTable:
    """A Parquet table at ``path``, range-partitioned by ``keys``, which uniquely identify a row.

    Runs must not overlap. A read during a partition overwrite may see a mix of old and new data.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]

    def open(self, initial_df: DataFrame) -> None:
        """Complete the last run if it was interrupted, or initialize a new table from ``initial_df``."""
        if not folders.exists(self.spark, self._note(0)):
            if folders.glob_paths(self.spark, f"{self.path}/[!_]*"):
                raise ValueError(
                    f"{self.path} holds something other than a standing table; name a new folder"
                )
            folders.write_text(
                self.spark,
                self._note(0),
                json.dumps({"source": None, "parts": [], "fresh_part": 0}),
            )
        self._finish(self._last_run(), initial_df)

    def read(self) -> DataFrame:
        return self._with_parts().drop("part")

    def has_run(self, folder: str, cause: str) -> bool:
        """Return whether a run is recorded for ``folder``. Raise if its input fingerprint differs from ``cause``."""
        if not folders.exists(self.spark, f"{folder}.run"):
            return False
        manifest_path = self._note(int(folders.read_text(self.spark, f"{folder}.run")))
        manifest = (
            json.loads(folders.read_text(self.spark, manifest_path))
            if folders.exists(self.spark, manifest_path)
            else {}
        )
        if manifest.get("source") != folders.qualify_path(self.spark, folder):
            return False
        if manifest["cause"] != cause:
            raise ValueError(
                f"{folder} belongs to a run with other input; use a new output folder"
            )
        return True

    def rewrite(
        self, affected_keys: DataFrame, transform: Transform, folder: str, cause: str
    ) -> None:
        """Rewrite the partitions containing ``affected_keys`` with ``transform``, staging the result in ``folder``."""
        matched_df = skew_join(
            self._with_parts(),
            affected_keys.distinct(),
            affected_keys.columns,
            "left_semi",
        )
        partition_ids = sorted(
            row.part for row in matched_df.select("part").distinct().collect()
        )
        write_table(
            transform(
                read_folders(
                    self.spark, list(map(self._part, partition_ids)), self.schema
                )
            ),
            folder,
        )

        last_run = self._last_run()
        next_partition_id = int(folders.read_text(self.spark, self._receipt(last_run)))
        staging_uri = folders.qualify_path(self.spark, folder)
        manifest = {
            "source": staging_uri,
            "cause": cause,
            "parts": partition_ids,
            "fresh_part": next_partition_id,
        }
        folders.write_text(self.spark, f"{folder}.run", str(last_run + 1))
        folders.write_text(self.spark, self._note(last_run + 1), json.dumps(manifest))
        self._finish(last_run + 1)

    def _finish(self, run_no: int, initial_df: DataFrame | None = None) -> None:
        """Write the run's rows to as many partitions as needed, and truncate affected partitions that get no rows."""
        if folders.exists(self.spark, self._receipt(run_no)):
            return
        manifest = json.loads(folders.read_text(self.spark, self._note(run_no)))
        staging_path = manifest["source"] and folders.from_uri(
            self.spark, manifest["source"]
        )
        df = (self.spark.read.parquet(staging_path) if staging_path else initial_df).to(
            StructType.fromDDL(self.schema)
        )
        rows_per_partition = int(
            self.spark.conf.get(
                ROWS_PER_PARTITION_SETTING, str(_DEFAULT_ROWS_PER_PARTITION)
            )
        )
        num_partitions = min(
            max(math.ceil(df.count() / rows_per_partition), 1), _MAX_PARTITIONS_PER_RUN
        )
        new_ids = range(
            manifest["fresh_part"],
            manifest["fresh_part"] + max(num_partitions - len(manifest["parts"]), 0),
        )

        partition_id = typed_literal([*manifest["parts"], *new_ids], "array<int>")[
            spark_partition_id()
        ]
        observation = Observation()
        partitioned_df = df.repartitionByRange(num_partitions, *self.keys).withColumn(
            "part", partition_id
        )
        observed_df = partitioned_df.observe(
            observation, to_json(collect_set("part")).alias("filled")
        )
        create_overwrite_writer(observed_df).option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("part").parquet(self.path)
        for stale_id in set(manifest["parts"]).difference(
            json.loads(observation.get["filled"])
        ):
            write_table(df.limit(0), self._part(stale_id))
        folders.write_text(self.spark, self._receipt(run_no), str(new_ids.stop))

    def _with_parts(self) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, part int").parquet(self.path)

    def _last_run(self) -> int:
        return len(folders.glob_paths(self.spark, self._note("*"))) - 1

    def _part(self, part: int) -> str:
        return f"{self.path}/part={part}"

    def _note(self, run_no: int | str) -> str:
        return f"{self.path}/_runs/{run_no}.json"

    def _receipt(self, run_no: int) -> str:
        """Return the path of a run's completion marker, which stores the next unused partition id."""
        return f"{self.path}/_runs/{run_no}.done"


class TableUpdate:
    """One job's update to a table, driven by the input rows in ``cause``.

    Without a ``table``, a full updated copy of ``rows`` is written to ``folder``. With one, ``rows`` only seed
    the table, and ``folder`` receives the rewritten partitions. A rerun then sets ``is_made`` and is a no-op.
    """

    def __init__(
        self,
        rows: DataFrame,
        folder: str,
        table: RangePartitionedTable | None,
        cause: DataFrame,
    ):
        self.stored = rows
        self.is_made = False
        self._folder = folder
        self._table = table
        if table:
            self._cause = "{}/{}".format(
                *cause.agg(count("*"), bit_xor(xxhash64(*cause.columns))).first()
            )
            table.open(rows)
            self.stored, self.is_made = table.read(), table.has_run(folder, self._cause)

    def report(self, rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
        """Write a side output that depends on the stored rows. A rerun returns the first run's output."""
        if self.is_made:
            return (
                rows.sparkSession.read.schema(rows.schema)
                .parquet(path)
                .select(*rows.columns)
            )
        return write_table(rows, path, *partition_by)

    def apply(self, affected_keys: DataFrame, transform: Transform) -> DataFrame:
        """Apply ``transform``, which must change only rows matching ``affected_keys``, and return the rows written."""
        if self._table is None:
            return write_table(transform(self.stored), self._folder)
        if not self.is_made:
            self._table.rewrite(affected_keys, transform, self._folder, self._cause)
        return affected_keys.sparkSession.read.parquet(self._folder)

    def whole(self, written_df: DataFrame) -> DataFrame:
        """Return the full table after the update that produced ``written_df``."""
        return written_df if self._table is None else self._table.read()
