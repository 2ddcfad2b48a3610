"""Business rules for the named create operations for events, season passes and tickets.

A *rule* takes one operation's valid create requests, the stored records, and the revise requests
interleaved with those creates. Both request types have a position ``at``, a ``module_name`` and
``fields``; revises also have a ``record_id``. The rule returns the same creates with a ``reason`` for
each rejected one. It may add an ``effect``: a struct of module, id and fields describing an update that
the create applies to a stored record.

A rule that needs only a subset of records declares a ``consults`` attribute: a function that builds
lookup probes from its creates and the revises. The request service then reads only the matching records.
"""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    create_map,
    lit,
    pmod,
    reverse,
    split,
    stack,
    struct,
    transform,
    when,
)

from syncline.functions.fields import merge_fields, set_string_fields
from syncline.functions.json_values import (
    as_json_string,
    as_variant_map,
    null_if_empty,
    text_of,
    with_objects,
)
from syncline.functions.times import parse_time
from syncline.operators.joins import get_first_per_key, skew_join, union_all
from syncline.operators.lookups import BY_ID, RecordReader, build_field_probes
from syncline.operators.records import filter_by_module
from syncline.operators.timelines import (
    Timeline,
    next_value,
    last_before,
    running_count,
    running_sum,
)
from syncline.workspace import stage

Rule = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]

EVENT_MODULE = "cbManifestazioni"
TICKET_MODULE = "cbElencoTitoli"
CLOSED_STATUSES = ("cancelled", "closed", "sold out")

_CANCELLED = "cancelled"
_SEAT_KEY = ("event_id", "sector", "seat_no")
_EFFECT_TYPE = "struct<module_name:string,record_id:string,fields:map<string,variant>>"


def check_events(
    creates: DataFrame, _records: DataFrame, _revises: DataFrame
) -> DataFrame:
    """Validate that each event has a title, a valid start time and a non-negative integer seat count."""
    reason = (
        when(_request_field("title").isNull(), "no_title")
        .when(parse_time(_request_field("starts_at")).isNull(), "bad_start_time")
        .when(_count(_request_field("seats_left")).isNull(), "bad_seat_count")
    )
    return creates.withColumns(
        {"reason": reason, "fields": _fields_with_default_status("on sale")}
    )


def check_passes(
    creates: DataFrame, _records: DataFrame, _revises: DataFrame
) -> DataFrame:
    """Validate that each season pass has a title, at least one entry and a price in whole cents."""
    reason = (
        when(_request_field("title").isNull(), "no_title")
        .when(
            coalesce(_count(_request_field("entries")), lit(0)) < 1, "bad_entry_count"
        )
        .when(_count(_request_field("price_cents")).isNull(), "bad_price")
    )
    return creates.withColumns(
        {"reason": reason, "fields": _fields_with_default_status("on sale")}
    )


def check_tickets(
    creates: DataFrame, records: DataFrame, revises: DataFrame
) -> DataFrame:
    """Validate ticket orders in sequence: the event must be open and not sold out, and the seat must be free.

    An order without a sector or seat number is for standing room, and an event without a seat count
    has unlimited capacity. Each sale decrements the count. A revise that sets ``seats_left`` resets the
    count; one that cancels or moves a ticket releases its seat without changing the count. A ticket created
    with a cancelled status never reserves its seat.
    """
    orders = stage(
        creates.withColumns({name: _request_field(name) for name in _SEAT_KEY})
    )
    event_history = _build_state_history(
        records, revises, EVENT_MODULE, "status", "seats_left"
    )
    is_cancelled = _request_field("status").eqNullSafe(_CANCELLED).alias("is_cancelled")
    availability = _with_event_availability(
        orders.select("at", *_SEAT_KEY, is_cancelled).dropna(subset="event_id"),
        event_history,
    )
    seat_conflicts = _find_seat_conflicts(
        orders,
        _build_state_history(records, revises, TICKET_MODULE, *_SEAT_KEY, "status"),
    )
    pending_orders = stage(
        availability.join(seat_conflicts, "at", "left").fillna({"is_held": False})
    )
    allocations = union_all(
        _allocate_seats(pending_orders.filter("is_open")),
        pending_orders.filter(~col("is_open")),
    ).drop(*_SEAT_KEY)

    reason = (
        when(col("is_open").isNull(), "unknown_event")
        .when(~col("is_open"), "event_closed")
        .when(col("is_sold_out"), "sold_out")
        .when(~col("is_free"), "seat_taken")
    )
    seats_left_update = create_map(
        lit("seats_left"), (col("seats") - col("sold")).cast("variant")
    )
    effect = when(
        reason.isNull() & col("seats").isNotNull(),
        struct(lit(EVENT_MODULE), "event_id", seats_left_update),
    )
    result_cols = {
        "reason": reason,
        "fields": _fields_with_default_status("issued"),
        "effect": effect.cast(_EFFECT_TYPE),
    }
    return orders.join(allocations, "at", "left").withColumns(result_cols)


def _build_event_and_ticket_probes(orders: DataFrame, revises: DataFrame) -> DataFrame:
    """Build lookup probes for the requested events and for tickets that may hold or be moved to a requested seat."""
    seated_orders = orders.filter(
        _request_field("sector").isNotNull() & _request_field("seat_no").isNotNull()
    )
    return union_all(
        build_field_probes(
            orders, lit(EVENT_MODULE), BY_ID, _request_field("event_id")
        ),
        build_field_probes(
            seated_orders, lit(TICKET_MODULE), "event_id", _request_field("event_id")
        ),
        build_field_probes(
            filter_by_module(revises, [TICKET_MODULE]),
            "module_name",
            BY_ID,
            "record_id",
        ),
    )


check_tickets.consults = _build_event_and_ticket_probes

DEFAULT_RULES: Mapping[str, Rule] = {
    "createManifestation": check_events,
    "createAbbonamento": check_passes,
    "createTitoli": check_tickets,
}


def barcode(record_no: Column) -> Column:
    """Build a barcode from ``T``, the record number and its Luhn check digit. It is unique per record number."""
    digits = reverse(
        transform(split(record_no.cast("string"), ""), lambda digit: digit.cast("int"))
    )
    weighted_digits = transform(
        digits,
        lambda digit, index: when(index % 2 == 1, digit)
        .when(digit < 5, 2 * digit)
        .otherwise(2 * digit - 9),
    )
    check_digit = pmod(
        -aggregate(weighted_digits, lit(0), lambda acc, digit: acc + digit), lit(10)
    )
    return concat(lit("T"), record_no.cast("string"), check_digit.cast("string"))


def apply_create_rules(
    creates: DataFrame,
    read_records: RecordReader,
    revises: DataFrame,
    rules: Mapping[str, Rule],
) -> DataFrame:
    """Apply the rule for each create's ``op_name``. Creates without a rule are accepted unchanged."""
    results = []
    for op_name, rule in rules.items():
        op_creates = creates.filter(col("op_name") == op_name)
        build_probes = getattr(rule, "consults", None)
        results.append(
            rule(
                op_creates,
                read_records(build_probes and build_probes(op_creates, revises)),
                revises,
            )
        )
    default_cols = {
        "reason": lit(None).cast("string"),
        "effect": lit(None).cast(_EFFECT_TYPE),
    }
    passthrough = creates.filter(~col("op_name").isin(*rules)).withColumns(default_cols)
    return union_all(
        passthrough,
        *(
            result.select(*set(passthrough.columns) & set(result.columns))
            for result in results
        ),
    )


def with_barcodes(created_records: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Add a ``barcode`` to each numbered ticket accepted by a rule, both as a column and in ``fields``."""
    is_sold = col("is_ticket") & col("op_name").isin(*rules)
    barcoded = created_records.withColumn(
        "barcode", when(is_sold, barcode(col("record_no")))
    )
    fields = when(is_sold, set_string_fields("fields", barcode="barcode")).otherwise(
        col("fields")
    )
    return barcoded.withColumn("fields", fields)


def _build_state_history(
    records: DataFrame, revises: DataFrame, module: str, *field_names: str
) -> DataFrame:
    """Build the version history of the given fields for a module's records.

    Each version is valid from ``at`` (null for the stored state) to ``until``, the record's next revise.
    Each field is a struct of its ``text`` and the position at which it was set.
    """
    stored = with_objects(
        filter_by_module(records, [module]), stored="record_json"
    ).withColumn("fields", as_variant_map("stored"))
    field_values = stored.select(
        "record_id",
        "record_no",
        *(_request_field(name).alias(name) for name in field_names),
    )
    initial_states = stage(
        get_first_per_key(field_values, ["record_id"], ["record_no"], field_names)
    )
    matched_revises = skew_join(
        filter_by_module(revises, [module]),
        initial_states.select("record_id"),
        ["record_id"],
        "left_semi",
    )

    def build_field_update(name: str) -> Column:
        is_set = col("at").isNull() | col("fields")[name].isNotNull()
        return when(
            is_set, struct(coalesce(name, _request_field(name)).alias("text"), "at")
        ).alias(name)

    updates = union_all(initial_states, matched_revises).select(
        "record_id", "at", *map(build_field_update, field_names)
    )
    previous_values = {f"earlier_{name}": last_before(name) for name in field_names}
    versions = (
        Timeline.staged(updates, ["record_id"], ["at"])
        .with_running(until=next_value("at"), **previous_values)
        .rows
    )
    forward_filled_cols = (
        coalesce(name, f"earlier_{name}").alias(name) for name in field_names
    )
    return versions.select("record_id", "at", "until", *forward_filled_cols)


def _with_event_availability(orders: DataFrame, event_history: DataFrame) -> DataFrame:
    """Add the event's state as of each order: ``is_open``, the latest ``seats`` count and when that count was set."""
    availability = struct(
        (~col("status.text").isin(*CLOSED_STATUSES).eqNullSafe(True)).alias("is_open"),
        _count(col("seats_left.text")).alias("seats"),
        struct("seats_left.at").alias("counted"),
    )
    combined = union_all(
        orders,
        event_history.select(
            col("record_id").alias("event_id"), "at", availability.alias("offer")
        ),
    )
    forward_filled = (
        Timeline.staged(combined, ["event_id"], ["at"])
        .with_running(current=last_before("offer"))
        .rows
    )
    return forward_filled.filter(col("offer").isNull()).select(
        *orders.columns, "current.*"
    )


def _find_seat_conflicts(orders: DataFrame, ticket_history: DataFrame) -> DataFrame:
    """Find orders whose seat is held by a stored ticket at the time of the order."""
    active_tickets = ticket_history.filter(~col("status.text").eqNullSafe(_CANCELLED))
    seat_cols = (col(name)["text"].alias(name) for name in _SEAT_KEY)
    deltas = active_tickets.select(
        *seat_cols, stack(lit(2), "at", lit(1), "until", lit(-1)).alias("at", "step")
    )
    deltas = deltas.filter((col("step") == 1) | col("at").isNotNull())
    combined = union_all(
        deltas, orders.select(*_SEAT_KEY, "at", lit(0).alias("step"))
    ).dropna(subset=list(_SEAT_KEY))
    occupancy = (
        Timeline.staged(combined, _SEAT_KEY, ["at"])
        .with_running(holders=running_sum(col("step")))
        .rows
    )
    return occupancy.filter((col("step") == 0) & (col("holders") > 0)).select(
        "at", lit(True).alias("is_held")
    )


def _allocate_seats(orders: DataFrame) -> DataFrame:
    """Add ``is_free`` (seat), ``is_sold_out`` (event) and the running ``sold`` count to each order.

    The two flags are interdependent: an order rejected as sold out leaves its seat free for an order placed
    after the seat count is raised. Each seat is therefore optimistically assigned to its earliest order. Only
    events where that assignment is wrong are processed sequentially to find the buyers, then re-evaluated.
    """
    initial_claims = stage(_get_first_seat_claims(orders))
    allocations = stage(_with_sold_counts(orders, initial_claims))
    # A rejected claim only matters if a later order could have taken the seat.
    valid_claims = _get_first_seat_claims(allocations.filter(~col("is_sold_out")))
    misallocated_events = stage(
        valid_claims.exceptAll(initial_claims).select("event_id").distinct()
    )
    if misallocated_events.isEmpty():
        return allocations
    affected_orders = stage(
        skew_join(orders, misallocated_events, ["event_id"], "left_semi")
    )
    corrected_claims = _get_first_seat_claims(
        _allocate_seats_sequentially(affected_orders.filter(~col("is_held")))
    )
    return union_all(
        skew_join(allocations, misallocated_events, ["event_id"], "left_anti"),
        _with_sold_counts(affected_orders, corrected_claims),
    )


def _with_sold_counts(orders: DataFrame, seat_claims: DataFrame) -> DataFrame:
    has_no_prior_claim = coalesce(col("at") <= col("claimed"), lit(True))
    is_free = col("is_free")
    flagged_orders = skew_join(orders, seat_claims, _SEAT_KEY).withColumn(
        "is_free", ~col("is_held") & has_no_prior_claim
    )
    timeline = Timeline.staged(
        flagged_orders, ["event_id", "counted"], ["at"]
    ).with_running(sold=running_count(is_free))
    is_sold_out = (col("sold") - is_free.cast("int") >= col("seats")).eqNullSafe(True)
    return timeline.rows.withColumn("is_sold_out", is_sold_out)


def _allocate_seats_sequentially(orders: DataFrame) -> DataFrame:
    """Return the orders that get a ticket. Tasks stream each event's orders, keeping only its sold seats in memory."""

    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        event_id = None
        capacity_version = None
        sold_count = 0
        taken_seats = set()
        for batch in batches:
            sold_mask = []
            for order in batch.drop_columns("at").to_pylist():
                if order["event_id"] != event_id:
                    event_id = order["event_id"]
                    capacity_version = None
                    taken_seats = set()
                if order["counted"] != capacity_version:
                    capacity_version, sold_count = order["counted"], 0
                seat = order["sector"], order["seat_no"]
                sold_mask.append(
                    seat not in taken_seats
                    and (order["seats"] is None or sold_count < order["seats"])
                )
                sold_count += sold_mask[-1]
                if sold_mask[-1] and not order["is_cancelled"] and None not in seat:
                    taken_seats.add(seat)
            yield batch.filter(pa.array(sold_mask, pa.bool_()))

    return (
        orders.repartition("event_id")
        .sortWithinPartitions("event_id", "at")
        .mapInArrow(allocate_partition, orders.schema)
    )


def _get_first_seat_claims(orders: DataFrame) -> DataFrame:
    claims = orders.filter(~col("is_held") & ~col("is_cancelled")).dropna(
        subset=list(_SEAT_KEY)
    )
    return claims.groupBy(*_SEAT_KEY).agg(F.min("at").alias("claimed"))


def _request_field(name: str) -> Column:
    return null_if_empty(text_of(col("fields")[name]))


def _count(text: Column) -> Column:
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def _fields_with_default_status(status: str) -> Column:
    return merge_fields(
        create_map(lit("status"), as_json_string(lit(status))), "fields"
    )
