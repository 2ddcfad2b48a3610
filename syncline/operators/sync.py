"""Operators for the source's incremental sync responses: arrays of updated records and deleted ids.

The functions take polls as returned by ``responses.with_outcome``. Array elements are indexed
within each poll's row, so exploding them requires no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    size,
    stack,
    struct,
    to_json,
    transform,
    when,
)

from syncline.catalog import Catalog, Prefixes
from syncline.defaults import TOPIC_PARTITIONS
from syncline.functions.json_values import (
    as_variant_array,
    field_count,
    json_null,
    json_type,
    get_member,
    string_of,
)
from syncline.functions.messages import DELETE, UPDATE
from syncline.functions.times import to_epoch
from syncline.operators.capture import encode_changes, fetch_current_records
from syncline.operators.joins import skew_join, union_all
from syncline.operators.responses import OK
from syncline.operators.timelines import (
    Timeline,
    max_before,
    last_before,
    running_count,
    running_sum,
)
from syncline.workspace import stage


def explode_sync_entries(polls: DataFrame) -> DataFrame:
    """Explode successful polls into one row per entry: ``sync_no, op_name, entry_no, record_id, element``.

    ``record_id`` is null for malformed entries: an update without a string id, or a non-string delete.
    """
    return _filter_successful_polls(polls).select("sync_no", inline(_entries_array()))


def extract_sync_changes(
    polls: DataFrame, catalog: Catalog | Prefixes | None = None, *extra_cols: str
) -> DataFrame:
    """Return each successful poll's updates followed by its deletes, numbered from 1 in ``send_no``.

    Duplicates are preserved. If a catalog is given, only changes to its modules are kept and numbered.
    ``extra_cols`` are passed through.
    """

    def should_include(entry: Column) -> Column:
        return (
            entry["record_id"]
            if catalog is None
            else catalog.module_of(entry["record_id"])
        ).isNotNull()

    exploded = _filter_successful_polls(polls).select(
        "sync_no",
        "polled_at",
        *extra_cols,
        posexplode(F.filter(_entries_array(), should_include)),
    )
    return exploded.select(
        "sync_no", "polled_at", *extra_cols, (col("pos") + 1).alias("send_no"), "col.*"
    )


def build_sync_messages(
    polls: DataFrame,
    catalog: Catalog | Prefixes,
    topic: str,
    num_partitions: int = TOPIC_PARTITIONS,
    *extra_cols: str,
) -> DataFrame:
    """Build change messages for the modules in ``catalog``, sequenced by ``sync_no`` and ``send_no``."""
    changes = extract_sync_changes(polls, catalog, *extra_cols).select(
        *extra_cols,
        "sync_no",
        "send_no",
        col("polled_at").alias("sent_at"),
        "op_name",
        "record_id",
        catalog.module_of("record_id").alias("module_name"),
        field_count("element").alias("field_count"),
        to_json("element").alias("record_json"),
    )
    return encode_changes(changes, topic, num_partitions)


def number_changes(polls: DataFrame) -> DataFrame:
    """Assign a consecutive ``change_no`` across all polls and flag the latest change for each record."""
    changes = F.filter(_entries_array(), lambda entry: entry["record_id"].isNotNull())
    changes = transform(changes, lambda entry: entry.dropFields("element"))
    poll_changes = _filter_successful_polls(polls).select(
        "sync_no", changes.alias("changes")
    )
    running_totals = (
        Timeline.staged(poll_changes, [], ["sync_no"])
        .with_running(so_far=running_sum(size("changes")))
        .rows
    )
    exploded = running_totals.withColumn(
        "before", col("so_far") - size("changes")
    ).select("sync_no", "before", posexplode("changes"))
    numbered = exploded.select(
        "sync_no", "col.*", (col("before") + col("pos") + 1).alias("change_no")
    )
    latest_changes = numbered.groupBy("record_id").agg(
        F.max("change_no").alias("change_no"), lit(True).alias("is_final")
    )
    return numbered.join(latest_changes.drop("record_id"), "change_no", "left").fillna(
        {"is_final": False}
    )


def count_id_mentions(polls: DataFrame) -> DataFrame:
    """Count the occurrences of each id in successful polls, returning ``(record_id, mentions)``."""
    return (
        extract_sync_changes(polls)
        .groupBy("record_id")
        .agg(count("*").alias("mentions"))
    )


def build_export_entries(polls: DataFrame, journal: DataFrame) -> DataFrame:
    """Union successful poll results, their entries and the current records they reference, tagged by ``kind``."""
    results = _filter_successful_polls(polls).select(
        lit("sync").alias("kind"),
        "sync_no",
        lit(0).alias("entry_no"),
        col("result").alias("payload"),
    )
    kind = when(col("op_name") == UPDATE, "updated").otherwise("deleted")
    sync_entries = explode_sync_entries(polls).select(
        kind.alias("kind"),
        "sync_no",
        "entry_no",
        "record_id",
        col("element").alias("payload"),
    )
    valid_entries = sync_entries.filter(col("record_id").isNotNull()).drop("payload")
    records = fetch_current_records(
        valid_entries.select("record_id").distinct(), journal
    )
    retrieved = skew_join(
        valid_entries,
        records.select("record_id", col("record").alias("payload")),
        ["record_id"],
    )
    entries = union_all(
        sync_entries,
        results,
        retrieved.withColumn("kind", concat("kind", lit("_retrieved"))),
    )
    return entries.withColumn("payload", coalesce("payload", json_null()))


def find_outages(polls: DataFrame) -> DataFrame:
    """Return one row per run of consecutive failed polls, with the time and backlog of the next successful poll."""
    is_successful = col("is_good")
    backlog = size(_result_array("updated")).cast("bigint") + size(
        _result_array("deleted")
    )
    poll_statuses = polls.select(
        "sync_no",
        "polled_at",
        (col("outcome") == OK).alias("is_good"),
        backlog.alias("backlog"),
    )
    success_counts = (
        Timeline.staged(poll_statuses, [], ["sync_no"])
        .with_running(good_so_far=running_count(is_successful))
        .rows
    )
    failed_sync_no = when(~is_successful, col("sync_no"))
    # Gaps and islands: consecutive failures and the next successful poll share the same count of prior successes.
    islands = success_counts.groupBy(
        (col("good_so_far") - is_successful.cast("int")).alias("good_before")
    ).agg(
        F.min(failed_sync_no).alias("first_sync_no"),
        F.max(failed_sync_no).alias("last_sync_no"),
        count(failed_sync_no).alias("failed_polls"),
        min_by("polled_at", "sync_no").alias("started_at"),
        F.max(when(is_successful, col("polled_at"))).alias("recovered_at"),
        F.max(when(is_successful, col("backlog"))).alias("backlog"),
    )
    return islands.filter(col("failed_polls") > 0).drop("good_before")


def audit_cursors(polls: DataFrame) -> DataFrame:
    """Check each poll's cursor for gaps and overlaps within its ``poller``. Times are in epoch seconds.

    A poll is ``failed`` if it has no result, or ``bad_cursor`` if its cursor is non-numeric or after the poll
    time. Any other poll covers the interval from its cursor to its poll time. It is classified as ``first``,
    ``continuous`` (starts at the high-water mark of earlier polls), ``skipped`` (gap) or ``reread`` (overlap).
    ``unread_seconds`` is the part of a skipped window that no poll from the same poller ever covers.
    """
    since = col("since")
    until = col("until")
    high_water_mark = col("mark")
    has_result = (col("outcome") == OK) & (json_type("result") != "null").eqNullSafe(
        True
    )
    failure_reason = when(~has_result, "failed").when(
        ~(since <= until).eqNullSafe(True), "bad_cursor"
    )
    cursor = regexp_extract("since_text", r"\A[0-9]{1,18}\z", 0).try_cast("bigint")
    parsed_polls = polls.withColumns({"since": cursor, "until": to_epoch("polled_at")})
    intervals = stage(
        parsed_polls.select(
            "sync_no", "poller", since, until, failure_reason.alias("verdict")
        )
    )

    is_valid = col("verdict").isNull()
    valid_polls = (
        Timeline.of(intervals.filter(is_valid), ["poller"], ["sync_no"])
        .with_running(mark=max_before(until))
        .rows
    )
    cursor_status = (
        when(high_water_mark.isNull(), "first")
        .when(since > high_water_mark, "skipped")
        .when(since < high_water_mark, "reread")
    )
    cumulative_gaps = _compute_cumulative_gaps(intervals.filter(is_valid))
    for endpoint in ("since", "mark"):
        valid_polls = skew_join(
            valid_polls,
            cumulative_gaps.toDF("poller", endpoint, f"unread_to_{endpoint}"),
            ["poller", endpoint],
        )
    classified = valid_polls.select(
        "sync_no",
        "poller",
        cursor_status.otherwise("continuous").alias("verdict"),
        when(since != high_water_mark, least(since, high_water_mark)).alias(
            "window_from"
        ),
        when(since > high_water_mark, since)
        .when(since < high_water_mark, least(high_water_mark, until))
        .alias("window_to"),
        when(
            since > high_water_mark, col("unread_to_since") - col("unread_to_mark")
        ).alias("unread_seconds"),
    )
    return union_all(
        classified, intervals.filter(~is_valid).select("sync_no", "poller", "verdict")
    )


def _compute_cumulative_gaps(intervals: DataFrame) -> DataFrame:
    """For each interval endpoint, return the cumulative seconds not covered by any of the poller's intervals."""
    endpoints = intervals.select(
        "poller",
        stack(lit(2), "since", lit(1), "until", lit(-1)).alias("second", "step"),
    )
    deltas = endpoints.groupBy("poller", "second").agg(F.sum("step").alias("step"))
    gap = coalesce(
        when(col("open") == col("step"), col("second") - col("previous")), lit(0)
    )
    timeline = Timeline.staged(deltas, ["poller"], ["second"])
    coverage = timeline.with_running(
        open=running_sum(col("step")), previous=last_before("second")
    )
    return stage(
        coverage.with_running(unread=running_sum(gap)).rows.select(
            "poller", "second", "unread"
        )
    )


def _filter_successful_polls(polls: DataFrame) -> DataFrame:
    return polls.filter(col("outcome") == OK)


def _result_array(name: str) -> Column:
    return coalesce(as_variant_array("result", name), array())


def _entries_array() -> Column:
    def build_entry(
        op_name: str, element: Column, index: Column, record_id: Column
    ) -> Column:
        return struct(
            lit(op_name).alias("op_name"),
            (index + 1).alias("entry_no"),
            string_of(record_id).alias("record_id"),
            element.alias("element"),
        )

    return concat(
        transform(
            _result_array("updated"),
            lambda record, index: build_entry(
                UPDATE, record, index, get_member(record, "id")
            ),
        ),
        transform(
            _result_array("deleted"),
            lambda record_id, index: build_entry(DELETE, record_id, index, record_id),
        ),
    )
