"""Detect patterns in the request topics: user sessions, resent writes, and creates sent on two topics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, sha2, struct, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from syncline.defaults import PERIOD
from syncline.functions.messages import POSITION_COLUMNS, TOPIC_ORDER
from syncline.functions.times import MILLISECOND, SECOND, to_epoch, units_between
from syncline.operators.bursts import merge_bursts
from syncline.operators.joins import skew_join, union_all
from syncline.operators.requests import (
    CREATE,
    GET,
    REVISE,
    decode_elements,
    decode_keys,
    dispatch_requests,
    is_kind,
)
from syncline.routing import DEFAULT_ROUTING, Routing
from syncline.sources.keyed_tables import KeyedTable
from syncline.sources.tables import read_committed, stream_table
from syncline.sources.topics import subscribe
from syncline.streaming.batches import (
    DeliveredOffsets,
    pin_settings,
    start_foreach_batch,
    write_batch,
)
from syncline.workspace import cache, new_scratch_path

SESSION_GAP_SECONDS = 30 * 60
RESEND_GAP_SECONDS = 60
SIGNING_WINDOW_SECONDS = 60 * 60

_KIND_COUNTS = {"gets": GET, "creates": CREATE, "revises": REVISE}
_DEDUPLICATED_SCHEMA = (
    "content binary, started_at timestamp_ntz, ended_at timestamp_ntz, copies bigint, first"
    " struct<sent_at:timestamp_ntz,partition_no:int,offset_no:bigint,topic:string,msg_key:string,msg_value:string>"
)
_PENDING_SCHEMA = "topic string, partition_no int, offset_no bigint, sent_at timestamp_ntz, content binary, module_name string"
_PAIR_SCHEMA = (
    "save_partition int, save_offset bigint, signed_partition int, signed_offset bigint, module_name string,"
    " wait_ms bigint"
)


def start_sessions(
    messages: DataFrame,
    out_dir: str,
    *,
    gap_seconds: int = SESSION_GAP_SECONDS,
    routing: Routing = DEFAULT_ROUTING,
    period: str | None = PERIOD,
) -> StreamingQuery:
    """Maintain the table from ``open_sessions_table``, including active sessions. A late request may merge two sessions."""
    requests = decode_keys(dispatch_requests(messages, routing)).filter(
        col("user_id") != ""
    )
    counts = (
        is_kind(kind).cast("bigint").alias(name) for name, kind in _KIND_COUNTS.items()
    )
    events = requests.select(*POSITION_COLUMNS, "sent_at", "user_id", *counts)
    aggregations = {name: F.sum(name) for name in _KIND_COUNTS}
    return _start_sessionization(
        events,
        open_sessions_table(messages.sparkSession, out_dir),
        gap_seconds,
        aggregations,
        out_dir,
        period,
    )


def open_sessions_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    counts_ddl = ", ".join(f"{name} bigint" for name in _KIND_COUNTS)
    schema = f"user_id string, started_at timestamp_ntz, ended_at timestamp_ntz, {counts_ddl}"
    return KeyedTable(
        spark,
        f"{out_dir}/sessions",
        schema,
        ["user_id", "started_at"],
        locators=["user_id"],
    )


def request_session_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    gap_seconds: int = SESSION_GAP_SECONDS,
    period: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Group each user's requests into sessions that end after more than ``gap_seconds`` of inactivity."""
    out_dir = out_dir or new_scratch_path(spark)
    messages = stream_table(spark, data_dir, "request_messages", files_per_batch)
    start_sessions(
        messages, out_dir, gap_seconds=gap_seconds, period=period
    ).awaitTermination()
    return open_sessions_table(spark, out_dir).read()


def start_resend_filter(
    messages: DataFrame,
    out_dir: str,
    *,
    gap_seconds: int = RESEND_GAP_SECONDS,
    routing: Routing = DEFAULT_ROUTING,
    period: str | None = PERIOD,
) -> StreamingQuery:
    """Deduplicate identical writes that follow each other within ``gap_seconds``, keeping the first of each run.

    A late-arriving write may replace one retained earlier. Read the result with ``read_deduplicated_requests``.
    """
    events = subscribe(messages, routing.write_topics).select(
        *POSITION_COLUMNS,
        "sent_at",
        _digest("topic", "msg_key", "msg_value").alias("content"),
        struct(*TOPIC_ORDER, "topic", "msg_key", "msg_value").alias("first"),
        lit(1).alias("copies"),
    )
    aggregations = {"first": F.min("first"), "copies": F.sum("copies")}
    return _start_sessionization(
        events,
        _open_deduplicated_table(messages.sparkSession, out_dir),
        gap_seconds,
        aggregations,
        out_dir,
        period,
    )


def read_deduplicated_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    deduplicated = (
        _open_deduplicated_table(spark, out_dir)
        .read()
        .select("first.*", (col("copies") - 1).alias("resends"))
    )
    return deduplicated.select(
        *POSITION_COLUMNS, "sent_at", "msg_key", "msg_value", "resends"
    )


def resend_dedup_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    gap_seconds: int = RESEND_GAP_SECONDS,
    period: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Drop redelivered and resent write requests, and count the resends of each retained request."""
    out_dir = out_dir or new_scratch_path(spark)
    messages = stream_table(spark, data_dir, "request_messages", files_per_batch)
    start_resend_filter(
        messages, out_dir, gap_seconds=gap_seconds, period=period
    ).awaitTermination()
    return read_deduplicated_requests(spark, out_dir)


def start_signed_matches(
    messages: DataFrame,
    out_dir: str,
    *,
    window_seconds: int = SIGNING_WINDOW_SECONDS,
    routing: Routing = DEFAULT_ROUTING,
    period: str | None = PERIOD,
) -> StreamingQuery:
    """Match each save to identical signed requests that follow within the window, and write them to ``pairs``.

    A pair is written in the batch where its second message arrives. State holds a digest of each
    message rather than the full payload.
    """
    spark = messages.sparkSession
    pin_settings(
        spark, out_dir, window_seconds=window_seconds, topics=routing.create_topics
    )
    delivered_offsets = DeliveredOffsets(spark, f"{out_dir}/delivered")
    pending_table = KeyedTable(
        spark,
        f"{out_dir}/waiting",
        _PENDING_SCHEMA,
        POSITION_COLUMNS,
        locators=["content"],
    )

    def find_pairs(saves: DataFrame, signed: DataFrame) -> DataFrame:
        saves = subscribe(saves, [routing.save_topic])
        signed = subscribe(signed, [routing.signed_topic])
        return _join_signed_requests(saves, signed, window_seconds * SECOND)

    def match_batch(creates: DataFrame, batch_id: int) -> None:
        new_creates = cache(
            delivered_offsets.first_deliveries(cache(creates), batch_id)
        )
        pending_table.commit(batch_id, new_creates)
        prior_creates = pending_table.read(
            batch_id, matching=new_creates.select("content").distinct()
        )
        pairs = find_pairs(
            new_creates, new_creates.unionByName(prior_creates)
        ).unionByName(find_pairs(prior_creates, new_creates))
        write_batch(pairs, f"{out_dir}/pairs", batch_id)

    requests = decode_elements(
        decode_keys(
            dispatch_requests(subscribe(messages, routing.create_topics), routing)
        )
    )
    parsed_requests = requests.filter(
        col("has_key") & col("element").isNotNull()
    ).select(
        *POSITION_COLUMNS,
        "sent_at",
        _digest("msg_key", "msg_value").alias("content"),
        col("requested_module").alias("module_name"),
    )
    return start_foreach_batch(
        parsed_requests, match_batch, f"{out_dir}/checkpoint", period
    )


def save_signed_match_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    window_seconds: int = SIGNING_WINDOW_SECONDS,
    period: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Find creates that arrive on both the save and signed topics, as they would produce duplicate records."""
    out_dir = out_dir or new_scratch_path(spark)
    messages = stream_table(spark, data_dir, "request_messages", files_per_batch)
    start_signed_matches(
        messages, out_dir, window_seconds=window_seconds, period=period
    ).awaitTermination()
    return read_committed(spark, f"{out_dir}/pairs", _PAIR_SCHEMA)


def _open_deduplicated_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{out_dir}/kept_requests",
        _DEDUPLICATED_SCHEMA,
        ["content", "started_at"],
        locators=["content"],
    )


def _start_sessionization(
    events: DataFrame,
    table: KeyedTable,
    gap_seconds: int,
    aggregations: dict[str, Column],
    out_dir: str,
    period: str | None,
) -> StreamingQuery:
    """Merge events into the session windows in ``table``, which is keyed by one column and ``started_at``."""
    key, gap = table.keys[0], gap_seconds * SECOND
    pin_settings(table.spark, out_dir, key=key, gap_seconds=gap_seconds)
    delivered_offsets = DeliveredOffsets(table.spark, f"{out_dir}/delivered")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = delivered_offsets.first_deliveries(cache(batch), batch_id)
        intervals = new_events.withColumns(
            {"started_at": col("sent_at"), "ended_at": col("sent_at")}
        )
        if table.is_empty(batch_id):
            table.commit(batch_id, merge_bursts(intervals, [key], gap, **aggregations))
            return
        earliest_times = batch.groupBy(key).agg(F.min("sent_at").alias("earliest"))
        existing_sessions = table.read(
            batch_id, matching=earliest_times.select(key)
        ).join(earliest_times, key)
        candidate_sessions = cache(
            existing_sessions.filter(units_between("ended_at", "earliest") <= gap)
        )
        merged = cache(
            merge_bursts(
                union_all(intervals, candidate_sessions), [key], gap, **aggregations
            )
        )
        superseded_keys = candidate_sessions.select(*table.keys).join(
            merged, list(table.keys), "left_anti"
        )
        table.commit(
            batch_id,
            union_all(merged, superseded_keys),
            removed=col("ended_at").isNull(),
        )

    return start_foreach_batch(events, merge_batch, f"{out_dir}/checkpoint", period)


def _join_signed_requests(
    saves: DataFrame, signed: DataFrame, window: int
) -> DataFrame:
    """Join on the content digest and a window-sized time bucket to avoid comparing duplicates far apart in time."""
    time_bucket = to_epoch("sent_at", window)
    bucketed_saves = saves.select(
        "content",
        explode(array(time_bucket, time_bucket + 1)).alias("slot"),
        struct("*").alias("save"),
    )
    bucketed_signed = signed.select(
        "content", time_bucket.alias("slot"), struct("*").alias("signed")
    )
    candidate_pairs = skew_join(
        bucketed_saves, bucketed_signed, ["content", "slot"], "inner"
    )
    return candidate_pairs.filter(
        units_between("save.sent_at", "signed.sent_at").between(0, window)
    ).select(
        col("save.partition_no").alias("save_partition"),
        col("save.offset_no").alias("save_offset"),
        col("signed.partition_no").alias("signed_partition"),
        col("signed.offset_no").alias("signed_offset"),
        "save.module_name",
        units_between("save.sent_at", "signed.sent_at", MILLISECOND).alias("wait_ms"),
    )


def _digest(*columns: str) -> Column:
    """Return a null-safe, 32-byte SHA-256 digest of the given string columns."""
    return unhex(sha2(to_json(array(*columns)), 256))
