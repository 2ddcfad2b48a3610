"""Distributed file listing for directory trees, such as date-partitioned folders.

File names are relative to the root. Each task holds at most one folder's listing in memory at a time.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, lit, regexp_extract

from syncline.operators.joins import union_all
from syncline.sources import folders
from syncline.sources.json_files import ARRIVAL_SCHEMA, get_file_parallelism
from syncline.sources.keyed_tables import KeyedTable
from syncline.workspace import scratch, stage_with_counts


def list_tree(spark: SparkSession, root: str, since: str = "") -> DataFrame:
    """Recursively list the ``file_name`` and ``folder`` of every file under ``root``, including hidden and empty files.

    The folders at each level are distributed across tasks. Folders that sort before ``since``, such as
    ``2020/01/`` before ``2020/02/03/``, are pruned unless they are its ancestors. Hadoop checksum files are excluded.
    """
    uri = folders.qualify_path(spark, root)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for folder in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            # A folder may be deleted after its parent is listed; only the root must exist.
            entries = fs.get_file_info(
                FileSelector(f"{path}/{folder}", allow_not_found=bool(folder))
            )
            names = {entry.base_name for entry in entries if entry.is_file}
            names -= {f".{name}.crc" for name in names}
            names |= {
                f"{entry.base_name}/"
                for entry in entries
                if entry.type == FileType.Directory
            }
            yield pa.record_batch(
                {"file_name": pa.array((folder + name for name in names), pa.string())}
            )

    name = col("file_name")
    should_traverse = name.endswith("/") & (
        (name >= since) | lit(since).startswith(name)
    )
    levels = []
    pending = spark.range(0, 1, 1, 1).select(lit("").alias("file_name"))
    n_pending = 1
    while n_pending:
        listing = pending.repartition(
            min(n_pending, get_file_parallelism(spark))
        ).mapInArrow(list_folders, ARRIVAL_SCHEMA)
        level, _, n_pending = stage_with_counts(listing, count_if(should_traverse))
        levels.append(level.filter(~name.endswith("/")))
        pending = level.filter(should_traverse)
    return union_all(*levels).withColumn(
        "folder", regexp_extract(name, r"(?s)\A.*/", 0)
    )


class FileTreeWatcher:
    """Maintains the arrival table ``arrivals_dir``, under ``path``, for a tree whose producers do not register files.

    Each scan lists the whole tree by default. Setting ``open_folders`` to N assumes that new files arrive only
    in the last N folders by name, or in later ones. Scan cost is then independent of the number of older folders.
    """

    def __init__(
        self, spark: SparkSession, root: str, path: str, open_folders: int | None = None
    ):
        if open_folders is not None and open_folders < 1:
            raise ValueError("at least the last folder must stay open")
        self._spark = spark
        self._root = root
        self._open_folders = open_folders
        self.arrivals_dir = f"{path}/arrivals"
        self._position = f"{path}/position.json"
        self._announced = KeyedTable(
            spark, f"{path}/announced", ARRIVAL_SCHEMA, ["file_name"]
        )

    @scratch()
    def sweep(self) -> int:
        """Register new files and return their count. A crash may cause duplicate arrivals, which readers tolerate."""
        scan_id, since = 0, ""
        if folders.exists(self._spark, self._position):
            scan_id, since = json.loads(folders.read_text(self._spark, self._position))
        listing = list_tree(
            self._spark, self._root, since if self._open_folders else ""
        )
        known_files = self._announced.read(scan_id, matching=listing)
        new_files, n_new = stage_with_counts(
            listing.select("file_name").join(known_files, "file_name", "left_anti")
        )
        if scan_id and not n_new:
            return 0

        new_files.write.mode("append").parquet(self.arrivals_dir)
        self._announced.commit(scan_id, new_files, about=n_new)
        if self._open_folders:
            latest_folders = (
                listing.select("folder")
                .distinct()
                .orderBy(desc("folder"))
                .take(self._open_folders)
            )
            since = max(since, latest_folders[-1].folder) if latest_folders else since
        folders.write_text(
            self._spark, self._position, json.dumps([scan_id + 1, since])
        )
        return n_new
