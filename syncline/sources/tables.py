"""Schemas and readers for the input tables, and writers for plain Parquet outputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, sha2, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from syncline.sources import folders

MESSAGE_SCHEMA = "topic string, partition_no int, offset_no bigint, sent_at timestamp_ntz, msg_key string, msg_value string"

MESSAGE_LOGS = ("change_messages", "request_messages")

SCHEMAS = {
    "module_settings": (
        "module_name string, id_prefix string, field_names array<string>, copied_fields array<string>,"
        " key_fields array<string>"
    ),
    "source_changes": (
        "seq bigint, record_id string, modified_at timestamp_ntz, is_deleted boolean, record_json string"
    ),
    "sync_responses": "sync_no bigint, polled_at timestamp_ntz, since_text string, response_body string",
    "sync_polls": "sync_no bigint, poller string, polled_at timestamp_ntz, since_text string, response_body string",
    "describe_responses": (
        "describe_no bigint, poller string, asked_at timestamp_ntz, asked_modules string, response_body string"
    ),
    "change_messages": MESSAGE_SCHEMA,
    "request_messages": MESSAGE_SCHEMA,
    "target_records": (
        "record_no bigint, record_id string, module_name string, created_at timestamp_ntz, record_json string,"
        " origin string"
    ),
    "write_commands": (
        "command_no bigint, user_id string, op_name string, element_type string, element_json string,"
        " search_on string, record_id string"
    ),
    "service_calls": (
        "call_no bigint, called_at timestamp_ntz, topic string, request_key string, command_json string,"
        " response_body string, elapsed_ms int"
    ),
    "index_documents": "doc_id string, index_name string, doc_json string",
    "index_operations": "op_no bigint, op_name string, index_name string, doc_id string, doc_json string",
    "activity_files": "file_name string, arrived_at timestamp_ntz, file_text string",
    "outbox_messages": "message_no bigint, topic string, msg_key string, msg_value string",
}

# Set this for inputs that arrive as a few unsplittable files, to repartition them across this many
# tasks before any JSON is parsed. It costs a shuffle and is off by default.
INPUT_TASKS_SETTING = "spark.syncline.inputTasks"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return _repartition_input(
        spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet"), name
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream that processes each new file once."""
    reader = create_stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    # The file source rejects a path to a single file but accepts a glob that matches it.
    return _repartition_input(reader.parquet(f"{data_dir}/{{{name}.parquet}}"), name)


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader, optionally limited to ``files_per_batch`` new files per micro-batch.

    By default, Spark ignores files more than a week older than the newest one. This reader lifts that limit.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def create_overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer that overwrites the whole folder and writes ``_SUCCESS``, regardless of session defaults."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return rows.write.mode("overwrite").options(**options)


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` and return a DataFrame that reads them back."""
    create_overwrite_writer(rows).partitionBy(*partition_by).parquet(path)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*rows.columns) if partition_by else written_df


def safe_folder_name(name: Column) -> Column:
    """Return ``name`` if it is safe on every file system, otherwise its SHA-256 digest."""
    return when(name.rlike(r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,199}\z"), name).otherwise(
        sha2(name, 256)
    )


def read_folders(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read several Parquet folders. With no paths, return a DataFrame that the optimizer knows is empty."""
    if not paths:
        return (
            spark.range(0)
            .select(lit(None).cast(StructType.fromDDL(schema)).alias("row"))
            .select("row.*")
            .limit(0)
        )
    return spark.read.schema(schema).parquet(*paths)


def read_committed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the subfolders of ``path`` whose writes were committed."""
    return read_folders(spark, folders.list_committed_subfolders(spark, path), schema)


def _repartition_input(rows: DataFrame, name: str) -> DataFrame:
    num_partitions = int(rows.sparkSession.conf.get(INPUT_TASKS_SETTING, "0"))
    if not num_partitions or name == "module_settings":
        return rows
    # Partitioning by offset co-locates duplicate messages, so deduplication needs no extra shuffle.
    return rows.repartition(
        num_partitions, "offset_no" if "offset_no" in rows.columns else rows.columns[0]
    )
