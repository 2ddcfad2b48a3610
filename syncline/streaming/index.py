"""Incrementally maintain the document index and the ticket access table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, to_json
from pyspark.sql.streaming import StreamingQuery

from syncline.defaults import DEFAULT_INDEX, PERIOD, TICKET_KEY_FIELD
from syncline.functions.json_values import null_if_empty, text_of
from syncline.operators.index import (
    DOCUMENT_KEY,
    TRACKED_SCHEMA,
    check_operations,
    document_leaves,
    merge_operations,
    set_aside,
    track_documents,
)
from syncline.operators.responses import extract_created_tickets
from syncline.routing import DEFAULT_ROUTING, Routing
from syncline.sources.keyed_tables import KeyedTable
from syncline.sources.tables import read_table, stream_table
from syncline.streaming.batches import pin_settings, start_foreach_batch, write_batch
from syncline.workspace import cache, new_scratch_path, stage_with_counts

# Maps each access table column to its source ticket field.
_ACCESS_FIELDS = {
    "record_id": "id",
    "event_id": "event_id",
    "holder": "holder",
    "status": "status",
}


def start_index(
    operations: DataFrame,
    documents: DataFrame,
    out_dir: str,
    *,
    default_index: str = DEFAULT_INDEX,
    period: str | None = PERIOD,
) -> StreamingQuery:
    """Merge put, patch and delete operations into an index seeded from ``documents``.

    The result matches applying them in ``op_no`` order, regardless of arrival order. Malformed and
    unknown operations go to ``quarantine``. Use ``read_index`` to read the documents.
    """
    pin_settings(documents.sparkSession, out_dir, default_index=default_index)
    table = _open_index_table(documents.sparkSession, out_dir)
    table.seed(track_documents(documents))

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch, n_operations = stage_with_counts(batch)
        write_batch(set_aside(batch), f"{out_dir}/quarantine", batch_id)
        affected_docs = cache(
            table.read(batch_id, matching=batch.select(*DOCUMENT_KEY).distinct())
        )
        table.commit(
            batch_id, merge_operations(affected_docs, batch), about=n_operations
        )

    return start_foreach_batch(
        check_operations(operations, default_index),
        merge,
        f"{out_dir}/checkpoint",
        period,
    )


def read_index(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the documents as of the last committed batch."""
    index_state = _open_index_table(spark, out_dir).read()
    return index_state.filter(col("doc_json").isNotNull()).select(
        *DOCUMENT_KEY, "doc_json", "origin"
    )


def index_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    default_index: str = DEFAULT_INDEX,
    period: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply the stream of index operations, and return the final documents flattened to one row per leaf."""
    out_dir = out_dir or new_scratch_path(spark)
    operations = stream_table(spark, data_dir, "index_operations", files_per_batch)
    documents = read_table(spark, data_dir, "index_documents")
    start_index(
        operations, documents, out_dir, default_index=default_index, period=period
    ).awaitTermination()
    return document_leaves(read_index(spark, out_dir))


def start_ticket_access(
    calls: DataFrame,
    out_dir: str,
    *,
    key_field: str = TICKET_KEY_FIELD,
    routing: Routing = DEFAULT_ROUTING,
    period: str | None = PERIOD,
) -> StreamingQuery:
    """Upsert the latest ticket for each ``key_field`` value, and count how many times that value was issued.

    Tickets without a key go to ``unkeyed``. Use ``open_access_table`` to open the resulting table.
    """
    pin_settings(calls.sparkSession, out_dir, key_field=key_field)
    table = open_access_table(calls.sparkSession, out_dir)
    key = null_if_empty(text_of("ticket", key_field))

    def upsert(tickets: DataFrame, batch_id: int) -> None:
        tickets = cache(tickets)
        unkeyed = tickets.filter(key.isNull()).select(
            "call_no", to_json("ticket").alias("ticket_json")
        )
        write_batch(unkeyed, f"{out_dir}/unkeyed", batch_id)

        field_cols = (
            text_of("ticket", field).alias(column)
            for column, field in _ACCESS_FIELDS.items()
        )
        keyed = tickets.filter(key.isNotNull()).select(
            key.alias("barcode"), "call_no", *field_cols
        )
        table.accumulate(
            batch_id,
            keyed.withColumn("times_issued", lit(1)),
            call_no=F.max("call_no"),
            times_issued=F.sum("times_issued"),
            **{column: max_by(column, "call_no") for column in _ACCESS_FIELDS},
        )

    return start_foreach_batch(
        extract_created_tickets(calls, routing), upsert, f"{out_dir}/checkpoint", period
    )


def open_access_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    fields_ddl = ", ".join(f"{column} string" for column in _ACCESS_FIELDS)
    schema = f"barcode string, call_no bigint, {fields_ddl}, times_issued bigint"
    return KeyedTable(spark, f"{out_dir}/access", schema, ["barcode"])


def ticket_access_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    key_field: str = TICKET_KEY_FIELD,
    period: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Build the access table from created tickets, with issue counts that identify duplicate barcodes."""
    out_dir = out_dir or new_scratch_path(spark)
    calls = stream_table(spark, data_dir, "service_calls", files_per_batch)
    start_ticket_access(
        calls, out_dir, key_field=key_field, period=period
    ).awaitTermination()
    return open_access_table(spark, out_dir).read()


def _open_index_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/index_documents", TRACKED_SCHEMA, DOCUMENT_KEY)
