"""Resolve upserts that match on values written by earlier commands, without replaying the log sequentially.

The targets of creates, updates, revises and deletes do not depend on the upserts. Upsert targets are
found by fixed-point iteration: estimate every target, derive the intervals during which each record
holds each value, and match every upsert again. An estimate that is correct up to some command also
resolves the next one correctly, so the iteration converges to the sequential result.

The number of passes depends on the longest chain of dependent upserts, not the length of the log, and a
few are usually enough. Modules that have converged are excluded from later passes. If the first passes
do not converge, two optimizations shorten long chains, regardless of the size of the log:

* Chains of upserts that all target the same record are resolved in a logarithmic number of joins.
* The log is split into bounded segments, and a task simulates each one sequentially from the state
  implied by the current estimate. This only improves the next estimate, which a pass must still confirm.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    equal_null,
    explode,
    floor,
    inline,
    lit,
    named_struct,
    struct,
    when,
)

from syncline.functions.json_values import ColumnOrName, typed_literal, text_of
from syncline.operators.commands import (
    AMBIGUOUS,
    CREATE,
    CREATED,
    DELETE,
    SEARCH_COLUMNS,
    UPDATE,
    UPDATED,
    is_success,
)
from syncline.operators.graphs import follow_parents
from syncline.operators.joins import skew_join, union_all
from syncline.operators.records import (
    build_field_entries,
    new_origin,
    collect_search_fields,
)
from syncline.operators.timelines import (
    Timeline,
    next_value,
    match_spans,
    running_count,
    running_sum,
)
from syncline.workspace import stage

# A record reference is a (kind, number) pair. Stored records use their record number, and new records
# the number of the creating command. _OF_UPSERT is a placeholder for an upsert's unresolved target.
_STORED, _MADE, _OF_UPSERT = 0, 1, 2
_RECORD_TYPE = "struct<kind:int,no:bigint>"

_PASSES_BEFORE_CHAIN_RESOLUTION = 4
_PASSES_BEFORE_REHEARSALS = 6
_COMMANDS_PER_STRETCH = 100_000
# For a value held by more records than this, the simulation reuses the result of the last pass.
_MAX_REHEARSED_HOLDERS = 16


def replay_upserts(
    upserts: DataFrame, others: DataFrame, records: DataFrame
) -> DataFrame:
    """Resolve ``upserts`` against the state of the records as of each upsert's log position.

    ``others`` holds the resolved creates, updates, revises and deletes from the same log.
    """
    accepted = others.filter(is_success())
    matched = _resolve_upsert_targets(
        stage(_get_search_field_writes(upserts, accepted, records))
    )
    creates = accepted.filter(col("op_name") == CREATE).select(
        _record_ref(_MADE, "command_no").alias("goes_to"), "origin"
    )

    kind = col("goes_to.kind")
    number = col("goes_to.no")
    is_insert = (kind == _MADE) & (number == col("command_no"))
    result_columns = {
        "outcome": when(kind.isNull(), AMBIGUOUS)
        .when(is_insert, CREATED)
        .otherwise(UPDATED),
        "record_no": when(kind == _STORED, number),
        "origin": when(kind == _MADE, coalesce("origin", new_origin(number))),
    }
    resolved = upserts.join(
        skew_join(matched, creates, ["goes_to"]).withColumnRenamed("at", "command_no"),
        "command_no",
    )
    return resolved.withColumns(result_columns).drop("goes_to")


def _record_ref(kind: int | Column, number: ColumnOrName) -> Column:
    return named_struct(lit("kind"), lit(kind).cast("int"), lit("no"), number)


def _get_search_field_writes(
    upserts: DataFrame, accepted: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the stored values and writes for every field that an upsert searches on.

    ``at`` is the command number, or null for a stored value. ``is_search`` flags an upsert's search value.
    """
    search_fields = collect_search_fields(upserts)
    stored = build_field_entries(
        records, search_fields, _record_ref(_STORED, "record_no").alias("record")
    )
    stored = skew_join(
        stored, upserts.select(*SEARCH_COLUMNS).distinct(), SEARCH_COLUMNS, "left_semi"
    )

    target = when(col("op_name") == CREATE, _record_ref(_MADE, "command_no")).otherwise(
        _record_ref(_STORED, "record_no")
    )
    commands = union_all(
        accepted.withColumn("record", target).drop("search_on"),
        upserts.withColumn("record", _record_ref(_OF_UPSERT, "command_no")),
    )
    field_names = typed_literal(search_fields, "map<string,array<string>>")[
        col("module_name")
    ]
    value = col("fields")[col("field_name")]
    writes = (
        commands.withColumn("field_name", explode(field_names))
        .filter(value.isNotNull() | col("op_name").isin(UPDATE, DELETE))
        .select(
            "module_name",
            "field_name",
            text_of(value).alias("text"),
            "record",
            col("command_no").alias("at"),
            col("search_on").eqNullSafe(col("field_name")).alias("is_search"),
        )
    )
    return union_all(writes, stored)


def _resolve_upsert_targets(writes: DataFrame) -> DataFrame:
    """Return ``(at, goes_to)`` for each upsert, iterating until every module has converged."""
    most_events, converged = 3 * writes.count(), []
    estimate = writes.filter("is_search").select(
        "at", lit(None).cast(_RECORD_TYPE).alias("goes_to")
    )
    for pass_no in count():
        searches = writes.filter("is_search").select(*SEARCH_COLUMNS, "at")
        follow_chains = pass_no >= _PASSES_BEFORE_CHAIN_RESOLUTION
        raw_matches = stage(
            _match(
                searches,
                _build_value_intervals(writes, estimate, follow_chains, most_events),
                most_events,
            )
        )
        matched = stage(_resolve_chains(raw_matches)) if follow_chains else raw_matches
        changed = matched.join(estimate.toDF("at", "guessed"), "at").filter(
            ~equal_null("goes_to", "guessed")
        )
        # A module's targets are correct up to its first change. Collects at most one row per catalog module.
        first_changes = dict(changed.groupBy("module_name").agg(F.min("at")).collect())

        is_pending = col("module_name").isin(*first_changes)
        converged.append(matched.filter(~is_pending).select("at", "goes_to"))
        if not first_changes:
            return union_all(*converged)
        writes = writes.filter(is_pending)
        matched = matched.filter(is_pending)
        if pass_no + 1 >= _PASSES_BEFORE_REHEARSALS:
            is_confirmed = (
                col("at")
                <= typed_literal(first_changes, "map<string,bigint>")[
                    col("module_name")
                ]
            )
            simulated = matched.join(
                _simulate_segments(writes, matched, most_events), "at"
            )
            refined_target = when(is_confirmed, col("goes_to")).otherwise(
                col("rehearsed")
            )
            matched = stage(simulated.withColumn("goes_to", refined_target))
        estimate = matched.select("at", "goes_to")


def _build_value_intervals(
    writes: DataFrame, estimate: DataFrame, follow_chains: bool, most_events: int
) -> DataFrame:
    """Return the intervals (``at`` to ``until``) in which each ``holder`` has each value, given the estimated targets."""
    is_upsert = col("record.kind") == _OF_UPSERT
    is_insert = col("goes_to") == _record_ref(_MADE, "at")
    # An upsert that matches an existing record leaves its search field unchanged.
    upsert_writes = writes.filter(is_upsert).join(
        estimate.filter(col("goes_to").isNotNull()), "at"
    )
    resolved_writes = union_all(
        writes.filter(~is_upsert).withColumn("goes_to", col("record")),
        upsert_writes.filter(is_insert | ~col("is_search")),
    )
    holder = col("record" if follow_chains else "goes_to").alias("holder")
    field_values = resolved_writes.select(*SEARCH_COLUMNS, "at", "goes_to.*", holder)
    timeline = Timeline.staged(
        field_values, ["field_name", "kind", "no"], ["at"], at_most=most_events
    )
    return timeline.with_running(until=next_value("at")).rows.filter(col("text") != "")


def _match(searches: DataFrame, holdings: DataFrame, most_events: int) -> DataFrame:
    """Find each upsert's target (``goes_to``): its unique match, a new record if none, or null if ambiguous.

    A record's reference is added to running sums when it takes a value and subtracted when it loses it,
    so whenever the count is one, the sums equal the reference of the only matching record.
    """
    step = col("step")
    boundaries = array(
        struct(col("at"), lit(1).alias("step")),
        struct(col("until").alias("at"), lit(-1).alias("step")),
    )
    deltas = holdings.select(*SEARCH_COLUMNS, "holder", inline(boundaries)).filter(
        (step == 1) | col("at").isNotNull()
    )
    events = union_all(
        deltas, searches.withColumns({"step": lit(0), "holder": _record_ref(0, lit(0))})
    )
    # An upsert searches before its own writes take effect.
    events = events.withColumn("is_move", step != 0)
    running_totals = Timeline.staged(
        events, SEARCH_COLUMNS, ["at", "is_move", "holder"], at_most=most_events
    ).with_running(
        holders=running_sum(step),
        kind=running_sum(step * col("holder.kind")),
        no=running_sum(step * col("holder.no").cast("decimal(19,0)")),
    )
    unique_match = _record_ref(col("kind"), col("no").try_cast("bigint"))
    target = when(col("holders") == 0, _record_ref(_MADE, "at")).when(
        col("holders") == 1, unique_match
    )
    return running_totals.rows.filter(step == 0).select(
        *SEARCH_COLUMNS, "at", "holders", target.alias("goes_to")
    )


def _resolve_chains(matched: DataFrame) -> DataFrame:
    """Replace each ``_OF_UPSERT`` placeholder with the record at the root of its chain."""
    is_placeholder = col("goes_to.kind").eqNullSafe(_OF_UPSERT)
    edges = matched.filter(is_placeholder).select(
        col("at").alias("node"), col("goes_to.no").alias("parent")
    )
    roots = matched.filter(~is_placeholder).select(
        col("at").alias("root"), col("goes_to").alias("start")
    )
    root_targets = (
        follow_parents(edges)
        .join(roots, "root")
        .select(col("node").alias("at"), "start")
    )
    # A chain rooted at a rejected upsert has no target to propagate.
    target = when(
        is_placeholder, coalesce("start", _record_ref(_MADE, "at"))
    ).otherwise(col("goes_to"))
    return (
        matched.join(root_targets, "at", "left")
        .withColumn("goes_to", target)
        .drop("start")
    )


def _simulate_segments(
    writes: DataFrame, matched: DataFrame, most_events: int
) -> DataFrame:
    """Return each upsert's target as ``(at, rehearsed)``, assuming ``matched`` is correct for all earlier segments."""
    commands = Timeline.staged(
        writes.select("at").dropna().distinct(), [], ["at"]
    ).with_running(rank=running_count())
    segments = stage(
        commands.rows.select(
            "at", floor(col("rank") / _COMMANDS_PER_STRETCH).alias("stretch")
        )
    )
    starts = segments.groupBy("stretch").agg(F.min("at").alias("at"))
    is_hot_key = (F.max("holders") > _MAX_REHEARSED_HOLDERS).alias("is_crowded")
    search_keys = stage(
        matched.join(segments, "at")
        .groupBy("stretch", *SEARCH_COLUMNS)
        .agg(is_hot_key)
        .join(starts, "stretch")
    )

    # Double the positions so that a segment's start can sort just before its first command.
    def double_position(name: str) -> Column:
        return col(name).cast("decimal(20,0)") * 2

    intervals = _build_value_intervals(
        writes, matched.select("at", "goes_to"), False, most_events
    )
    spans = intervals.select(
        *SEARCH_COLUMNS,
        struct("holder", "at").alias("span"),
        double_position("at").alias("opens"),
        double_position("until").alias("closes"),
    )
    points = search_keys.filter(~col("is_crowded")).withColumn(
        "at", double_position("at") - 1
    )
    initial_state = match_spans(points, spans, SEARCH_COLUMNS).join(
        points, [*SEARCH_COLUMNS, "at"]
    )

    prior_matches = matched.join(segments, "at").join(
        search_keys.drop("at"), ["stretch", *SEARCH_COLUMNS]
    )
    segment_writes = writes.join(segments, "at").join(
        prior_matches.select("at", "is_crowded", "goes_to"), "at", "left"
    )
    return _match_sequentially(
        union_all(
            segment_writes,
            initial_state.select(
                "stretch", *SEARCH_COLUMNS, col("span.holder").alias("record")
            ),
        )
    )


def _match_sequentially(writes: DataFrame) -> DataFrame:
    """Replay each segment in order from its initial state. A task keeps state for one segment at a time."""
    record_type = pa.struct([("kind", pa.int32()), ("no", pa.int64())])
    schema = pa.schema([("at", pa.int64()), ("rehearsed", record_type)])

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = target = None
        for batch in batches:
            matched = []
            for write in batch.to_pylist():
                if write["stretch"] != segment:
                    segment = write["stretch"]
                    current_values = {}
                    records_by_value = defaultdict(set)
                value = tuple(write[name] for name in SEARCH_COLUMNS)
                if write["is_search"]:
                    target = (
                        None
                        if len(records_by_value[value]) > 1
                        else next(iter(records_by_value[value]), (_MADE, write["at"]))
                    )
                    if write["is_crowded"]:
                        target = write["goes_to"] and tuple(write["goes_to"].values())
                    matched.append({"at": write["at"], "rehearsed": target})
                if record := (
                    target
                    if write["kind"] == _OF_UPSERT
                    else (write["kind"], write["no"])
                ):
                    records_by_value[
                        current_values.get((record, write["field_name"]))
                    ].discard(record)
                    records_by_value[value].add(record)
                    current_values[record, write["field_name"]] = value
            yield pa.RecordBatch.from_pylist(matched, schema)

    rows = writes.select(
        "stretch",
        "at",
        "is_search",
        "is_crowded",
        "goes_to",
        "record.*",
        *SEARCH_COLUMNS,
    )
    sorted_rows = rows.repartition("stretch").sortWithinPartitions(
        "stretch", "at", desc("is_search")
    )
    return sorted_rows.mapInArrow(
        match_partition, f"at bigint, rehearsed {_RECORD_TYPE}"
    )
