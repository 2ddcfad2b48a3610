"""Read folders of JSON documents and export JSON Lines.

Documents are read as whole text files and parsed afterwards. Spark's JSON reader would accept
arrays, duplicate keys and trailing text, and could not return a malformed file unchanged.

Listing a flat folder cannot be parallelized. For very large folders, producers also register file
names in an *arrival table*; Spark then distributes those names across tasks, avoiding the listing.
Producers that write to a directory tree do not need to do this; see ``file_trees``.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    replace,
    struct,
    substr,
    to_json,
    translate,
    url_decode,
    when,
)

from syncline.functions.json_values import UNLIMITED_LENGTH_OPTIONS, with_objects
from syncline.functions.messages import KEEP_NULLS_OPTIONS
from syncline.functions.times import MICROSECOND_TIMESTAMP_OPTIONS
from syncline.sources import folders
from syncline.sources.tables import (
    safe_folder_name,
    create_overwrite_writer,
    create_stream_reader,
)

ARRIVAL_SCHEMA = "file_name string"

_BATCH_BYTES = 8 << 20
# File names that Spark excludes from its listings.
_HIDDEN_FILE_PATTERN = r"(?s)\..*|_[^=]*|.*\._COPYING_"


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file_name, file_text)`` for every file in a folder, including hidden and empty files."""
    scanned = _select_name_and_text(spark.read.text(folder, wholetext=True))
    return scanned.unionByName(fetch_files(list_skipped_files(spark, folder), folder))


def list_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of each empty or hidden file, which Spark's readers skip.

    A single task lists the folder and returns only these names. Checksum files written by Hadoop's
    local file system are excluded.
    """
    uri = folders.qualify_path(spark, folder)

    def list_skipped(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        sizes = {
            entry.base_name: entry.size
            for entry in fs.get_file_info(FileSelector(path))
            if entry.is_file
        }
        skipped = (
            name
            for name, size in sizes.items()
            if re.fullmatch(_HIDDEN_FILE_PATTERN, name) or not size
        )
        names = [
            name
            for name in skipped
            if name != f".{name[1:-4]}.crc" or name[1:-4] not in sizes
        ]
        yield pa.record_batch({"file_name": pa.array(names, pa.string())})

    return spark.range(0, 1, 1, 1).mapInArrow(list_skipped, ARRIVAL_SCHEMA)


def fetch_files(file_names: DataFrame, folder: str) -> DataFrame:
    """Return each distinct ``file_name`` with its ``file_text``, which is null if the folder has no such file."""
    uri = folders.qualify_path(file_names.sparkSession, folder)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, path), rows, buffered_bytes = FileSystem.from_uri(uri), [], 0
        schema = pa.schema({"file_name": pa.string(), "content": pa.binary()})
        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            rows.append({"file_name": name})
            if (
                ".." not in name.split("/")
                and "\0" not in name
                and fs.get_file_info(f"{path}/{name}").is_file
            ):
                with fs.open_input_file(f"{path}/{name}") as file:
                    rows[-1]["content"], buffered_bytes = (
                        file.read(),
                        buffered_bytes + file.size(),
                    )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    repartitioned = (
        file_names.select("file_name")
        .dropna()
        .repartition(get_file_parallelism(file_names.sparkSession), "file_name")
        .distinct()
    )
    fetched = repartitioned.mapInArrow(
        fetch_partition, "file_name string, content binary"
    )
    return fetched.select("file_name", col("content").cast("string").alias("file_text"))


def stream_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``(file_name, file_text)`` once per new file in a folder, except those reported by ``list_skipped_files``."""
    return _select_name_and_text(
        create_stream_reader(spark, files_per_batch).text(folder, wholetext=True)
    )


def export_json(df: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Overwrite ``path`` with JSON Lines partitioned by a column, preserving nulls, and read the result back."""
    create_overwrite_writer(df).options(**KEEP_NULLS_OPTIONS).partitionBy(
        partition_column
    ).json(path)
    return df.sparkSession.read.schema(df.schema).json(path).select(*df.columns)


def export_records(records: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with JSON Lines partitioned by module, and read the result back.

    Each line contains all columns of a record. A valid JSON object is embedded as ``record`` without
    reserialization to preserve numeric precision; any other text is stored in the string field ``unreadable``.
    """
    columns = [name for name in records.columns if name != "record_json"]
    is_json_object = col("parsed").isNotNull()
    raw_json = col("record_json")
    metadata_json = to_json(
        struct(*columns, when(~is_json_object, raw_json).alias("unreadable")),
        KEEP_NULLS_OPTIONS | MICROSECOND_TIMESTAMP_OPTIONS,
    )
    record = when(is_json_object, translate(raw_json, "\r\n", "  ")).otherwise("null")
    line = concat(lit('{"record":'), record, lit(","), substr(metadata_json, lit(2)))
    lines = with_objects(records, parsed=raw_json).select(
        line, safe_folder_name(col("module_name")).alias("module")
    )
    create_overwrite_writer(lines).partitionBy("module").text(path)

    schema = (
        records.select(*columns)
        .schema.add("record", "string")
        .add("unreadable", "string")
    )
    reader = records.sparkSession.read.schema(schema).options(
        **MICROSECOND_TIMESTAMP_OPTIONS, **UNLIMITED_LENGTH_OPTIONS
    )
    return reader.json(path).drop("module")


def get_file_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for file operations."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _select_name_and_text(files: DataFrame) -> DataFrame:
    """Select file name and text, coalescing to avoid small output files: Spark assigns each task only a few dozen tiny inputs."""
    return files.select(_file_name(), col("value").alias("file_text")).coalesce(
        get_file_parallelism(files.sparkSession)
    )


def _file_name() -> Column:
    return _decode_file_name(col("_metadata.file_name")).alias("file_name")


def _decode_file_name(name: Column) -> Column:
    """Decode a percent-encoded file name, preserving literal plus signs."""
    return url_decode(replace(name, lit("+"), lit("%2B")))
