"""Serve creates, revises and gets as a batch, with the same result as serving them sequentially in log order.

The functions expect deduplicated requests in the format returned by ``requests.validate_requests``.
"""

import json
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    get,
    inline,
    lit,
    map_filter,
    map_from_arrays,
    size,
    struct,
    to_json,
    transform,
    when,
)

from syncline.catalog import Catalog
from syncline.defaults import TICKET_KEY_FIELD
from syncline.functions.fields import json_with_id, filter_fields, merge_fields
from syncline.functions.json_values import as_variant_map, text_of, with_objects
from syncline.functions.messages import LOG_ORDER, POSITION_COLUMNS
from syncline.operators.joins import get_first_per_key, skew_join, union_all
from syncline.operators.lookups import (
    BY_ID,
    RecordReader,
    find_stored_records,
    find_versions,
    build_request_probes,
    build_field_probes,
)
from syncline.operators.merge import update_stored_records, compute_net_writes
from syncline.operators.outbox import with_partition
from syncline.operators.records import (
    RECORD_COLUMNS,
    RECORD_ID_COLUMNS,
    IdIssuer,
    select_record_columns,
    record_ref,
)
from syncline.operators.requests import (
    CREATE,
    GET,
    REVISE,
    is_kind,
    request_command,
    fields_with_metadata,
    filter_valid_requests,
)
from syncline.operators.ticketing import Rule, apply_create_rules, with_barcodes
from syncline.operators.timelines import Timeline, next_value, last_before
from syncline.routing import Routing
from syncline.workspace import stage, stage_with_counts

UNKNOWN_ID = "Unknown id"

# The columns that uniquely identify a reply.
REPLY_KEY_COLUMNS = (
    "request_topic",
    "request_partition",
    "request_offset",
    "topic",
    "record_ref",
)


class WriteResult(NamedTuple):
    records: DataFrame
    failed_revises: DataFrame


class CreateResult(NamedTuple):
    records: DataFrame
    outcomes: DataFrame


class ServeResult(NamedTuple):
    """The final state of any changed records, an upper bound on their count, and their previously stored state."""

    changed_records: DataFrame | None
    n_writes: int
    former_records: DataFrame
    replies: Callable[[], DataFrame]


def apply_requests(
    requests: DataFrame, records: DataFrame, issuer: IdIssuer
) -> WriteResult:
    """Apply the creates and revises, returning the full record table and the unmatched revises."""
    revises = stage(
        _with_record_no(get_valid_revises(requests, issuer.catalog), records)
    )
    created = _build_created_records(
        _select_creates(requests, issuer.catalog), issuer
    ).select(*RECORD_COLUMNS)
    failed = _with_log_position(requests).join(
        revises.filter(col("record_no").isNull()), "at", "left_semi"
    )
    return WriteResult(
        records=_apply_revises(records, revises).unionByName(created),
        failed_revises=failed.select(
            *LOG_ORDER,
            "msg_key",
            request_command().alias("command_json"),
            lit(UNKNOWN_ID).alias("reason"),
        ),
    )


def run_creates(
    requests: DataFrame, records: DataFrame, issuer: IdIssuer, rules: Mapping[str, Rule]
) -> CreateResult:
    """Apply the creates that have a rule, returning the full record table and each create's outcome."""
    creates = _select_creates(requests, issuer.catalog).filter(
        col("op_name").isin(*rules)
    )
    empty_revises = get_valid_revises(requests.limit(0), issuer.catalog)
    evaluated = stage(
        apply_create_rules(creates, lambda _: records, empty_revises, rules)
    )
    created = stage(
        _build_created_records(evaluated.filter(col("reason").isNull()), issuer, rules)
    )
    revised = _apply_revises(
        records, _with_record_no(_extract_side_effects(evaluated), records)
    )
    outcome = coalesce("reason", lit("created")).alias("outcome")
    outcomes = union_all(created, evaluated.filter(col("reason").isNotNull())).select(
        "*", "at.*"
    )
    return CreateResult(
        records=revised.unionByName(created.select(*RECORD_COLUMNS)),
        outcomes=outcomes.select(
            *POSITION_COLUMNS, "op_name", outcome, "record_id", "barcode"
        ),
    )


def get_valid_revises(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Return ``at``, ``module_name``, ``record_id`` and the storable ``fields`` of each valid revise."""
    return _select_writes(
        requests, REVISE, catalog, text_of("element", "id").alias("record_id")
    )


def revise_in_order(
    revises: DataFrame,
    records: DataFrame,
    catalog: Catalog,
    max_revises: int | None = None,
) -> DataFrame:
    """Return each revise that matches a record, with the record's fields just ``before`` and ``after`` it.

    ``at`` is the revise's log position and ``closes`` that of the record's next revise. The n-th storable
    field of every module shares one running column, so all fields are tracked in a single pass. The stored
    record sorts before its revises and is forward-filled like a field, which avoids a join on hot keys.
    A small ``max_revises`` bound skips hot key detection.
    """
    field_names = catalog.storable_fields()
    slots = range(max((len(module.storable_fields) for module in catalog), default=0))
    matches = select_record_columns(records).join(
        revises.select(*RECORD_ID_COLUMNS).distinct(),
        list(RECORD_ID_COLUMNS),
        "left_semi",
    )
    first_matches = get_first_per_key(
        matches,
        RECORD_ID_COLUMNS,
        ["record_no"],
        ["created_at", "origin", "record_json"],
    )
    initial_state = struct("record_no", "created_at", "origin", "stored").alias("start")
    initial_rows = with_objects(first_matches, stored="record_json").select(
        *RECORD_ID_COLUMNS, initial_state
    )
    revise_rows = revises.withColumn(
        "sent", transform(field_names, lambda name: col("fields")[name])
    )

    slot_columns = {f"slot_{slot}": last_before(get("sent", slot)) for slot in slots}
    timeline = Timeline.staged(
        union_all(revise_rows, initial_rows),
        RECORD_ID_COLUMNS,
        ["at"],
        at_most=max_revises and 2 * max_revises,
    )
    filled = timeline.with_running(
        closes=next_value("at"), base=last_before("start"), **slot_columns
    ).rows
    prior_values = F.slice(
        array(*slot_columns).cast("array<variant>"), 1, size(field_names)
    )
    prior_changes = map_filter(
        map_from_arrays(field_names, prior_values), lambda _, value: value.isNotNull()
    )
    before = merge_fields(as_variant_map("base.stored"), prior_changes).alias("before")
    matched_revises = filled.filter(col("base").isNotNull()).select(
        *revises.columns, "closes", "base.*", before
    )
    return matched_revises.withColumn("after", merge_fields("before", "fields")).drop(
        "stored", "fields"
    )


def serve_requests(
    requests: DataFrame,
    read_records: RecordReader,
    issuer: IdIssuer,
    routing: Routing,
    rules: Mapping[str, Rule],
) -> ServeResult:
    """Return the changes made by the requests and a function that builds all reply messages.

    Each write creates a record version that is valid until the next write, and each get is matched
    against the versions current at its log position. Only the stored records that the requests may
    touch are read, and steps for request kinds absent from the batch are left out of the plan.
    """
    (requests, summary), catalog = _stage_and_summarize(requests), issuer.catalog
    request_log = _with_log_position(requests)
    creates = _select_creates(requests, catalog)
    revises = get_valid_revises(requests, catalog)
    failures = [request_log.filter(col("reason").isNotNull())]
    revises = revises.withColumn("is_effect", lit(False))
    if rules := {
        name: rule for name, rule in rules.items() if name in summary.create_ops
    }:
        # Stage the writes: the rules scan them repeatedly and their fields are expensive to compute.
        creates, revises = stage(creates), stage(revises)
        evaluated = stage(apply_create_rules(creates, read_records, revises, rules))
        rejected = evaluated.filter(col("reason").isNotNull()).select("at", "reason")
        failures.append(request_log.drop("reason").join(rejected, "at"))
        creates = evaluated.filter(col("reason").isNull())
        revises = revises.unionByName(
            _extract_side_effects(evaluated).withColumn("is_effect", lit(True))
        )

    has_revises = summary.has_revises or bool(rules)
    gets = filter_valid_requests(request_log, GET)
    probes = [build_request_probes(gets, "asked_at")] if summary.searched else []
    if has_revises:
        probes.append(build_field_probes(revises, "module_name", BY_ID, "record_id"))
    records = (
        read_records(union_all(*probes)) if probes else read_records(None).limit(0)
    )

    writes = (
        [
            _build_created_records(creates, issuer, rules).withColumn(
                "is_effect", lit(False)
            )
        ]
        if summary.create_ops
        else []
    )
    if has_revises:
        revised = revise_in_order(revises, records, catalog, summary.n_requests)
        writes.append(revised.withColumn("record_json", to_json("after")))
    if not writes:
        matches = find_stored_records(gets, records, summary.searched)
        return ServeResult(
            None,
            0,
            records,
            lambda: _build_replies(request_log, matches, union_all(*failures), routing),
        )

    valid_to = (
        col("closes") if has_revises else when(lit(False), col("at")).alias("closes")
    )
    new_versions, n_writes = stage_with_counts(
        union_all(*writes).select(*RECORD_COLUMNS, "at", valid_to, "is_effect")
    )
    if summary.has_revises:
        unmatched = filter_valid_requests(request_log, REVISE).join(
            new_versions, "at", "left_anti"
        )
        failures.append(unmatched.withColumn("reason", lit(UNKNOWN_ID)))

    def build_replies() -> DataFrame:
        results = [new_versions.filter(~col("is_effect"))]
        if summary.searched:
            stored = records.join(
                new_versions.groupBy("record_no").agg(F.min("at").alias("closes")),
                "record_no",
                "left",
            )
            versions = union_all(new_versions.withColumnRenamed("at", "opens"), stored)
            results.append(find_versions(gets, versions, summary.searched))
        return _build_replies(
            request_log, union_all(*results), union_all(*failures), routing
        )

    return ServeResult(
        new_versions.filter(col("closes").isNull()).select(*RECORD_COLUMNS),
        n_writes,
        records,
        build_replies,
    )


class _RequestSummary(NamedTuple):
    """The operations and search fields used by valid requests. Validation limits these to the catalog and routes."""

    n_requests: int
    searched: dict[str, list[str]]
    create_ops: set[str]
    has_revises: bool


def _stage_and_summarize(requests: DataFrame) -> tuple[DataFrame, _RequestSummary]:
    field_or_op = when(is_kind(GET), col("field_name")).otherwise(col("op_name"))
    signature = when(
        col("reason").isNull(),
        to_json(array("request_kind", "table_name", field_or_op)),
    )
    staged, n_requests, serialized = stage_with_counts(
        requests, concat_ws(",", collect_set(signature))
    )
    signatures = json.loads(f"[{serialized}]")
    search_fields = {}
    for _, module, field_name in sorted(sig for sig in signatures if sig[0] == GET):
        search_fields.setdefault(module, []).append(field_name)
    create_ops = {op_name for kind, _, op_name in signatures if kind == CREATE}
    return staged, _RequestSummary(
        n_requests,
        search_fields,
        create_ops,
        any(sig[0] == REVISE for sig in signatures),
    )


def _with_record_no(revises: DataFrame, records: DataFrame) -> DataFrame:
    """Add the ``record_no`` that each revise targets, or null for an unknown id."""
    return skew_join(
        revises,
        records.groupBy(*RECORD_ID_COLUMNS).agg(F.min("record_no").alias("record_no")),
        RECORD_ID_COLUMNS,
    )


def _apply_revises(records: DataFrame, revises: DataFrame) -> DataFrame:
    flags = {
        "origin": lit(None).cast("string"),
        "is_replace": lit(False),
        "is_delete": lit(False),
    }
    writes = revises.filter(col("record_no").isNotNull()).withColumns(flags)
    return update_stored_records(records, compute_net_writes(writes).drop("set_by"))


def _extract_side_effects(evaluated: DataFrame) -> DataFrame:
    return evaluated.filter(col("reason").isNull() & col("effect").isNotNull()).select(
        "at", "effect.*"
    )


def _with_log_position(requests: DataFrame) -> DataFrame:
    return requests.withColumn("at", struct(*LOG_ORDER))


def _select_writes(
    requests: DataFrame, kind: str, catalog: Catalog, *columns: Column
) -> DataFrame:
    fields = filter_fields(
        fields_with_metadata(), catalog.storable_fields("table_name")
    )
    writes = filter_valid_requests(_with_log_position(requests), kind)
    return writes.select(
        "at", col("table_name").alias("module_name"), fields.alias("fields"), *columns
    )


def _select_creates(requests: DataFrame, catalog: Catalog) -> DataFrame:
    return _select_writes(requests, CREATE, catalog, col("op_name"), col("is_ticket"))


def _build_created_records(
    creates: DataFrame, issuer: IdIssuer, rules: Mapping[str, Rule] | None = None
) -> DataFrame:
    origin = concat_ws("/", *(col("at")[name] for name in POSITION_COLUMNS))
    issued = issuer.issue(
        creates.withColumns({"origin": origin, "created_at": col("at.sent_at")})
    )
    return (with_barcodes(issued, rules) if rules else issued).withColumn(
        "record_json", to_json("fields")
    )


def _build_replies(
    request_log: DataFrame, results: DataFrame, failures: DataFrame, routing: Routing
) -> DataFrame:
    request_results = skew_join(
        request_log,
        results.select("at", record_ref(), "record_id", "record_json"),
        ["at"],
        "inner",
    )
    request_columns = [
        col(name).alias(alias)
        for name, alias in zip(POSITION_COLUMNS, REPLY_KEY_COLUMNS)
    ]

    def build_destination(topic: str, key: Column) -> Column:
        return struct(lit(topic).alias("topic"), key.alias("msg_key"))

    notify_dest = build_destination(routing.notify_topic, col("msg_key"))
    ticket_dest = build_destination(
        routing.ticket_topic, text_of("stored", TICKET_KEY_FIELD)
    )
    notifications = with_objects(request_results, stored="record_json").select(
        *request_columns,
        "record_ref",
        json_with_id("record_json", "stored", "record_id").alias("msg_value"),
        when(col("is_ticket"), array(notify_dest, ticket_dest))
        .otherwise(array(notify_dest))
        .alias("addresses"),
    )
    errors = failures.select(
        *request_columns,
        lit("").alias("record_ref"),
        coalesce(request_command(), "reason").alias("msg_value"),
        lit(routing.error_topic).alias("topic"),
        "msg_key",
        "reason",
    )
    replies = union_all(
        notifications.select("*", inline("addresses")).drop("addresses"), errors
    )
    return with_partition(replies, routing.reply_partitions)
