"""Send a table of commands to a remote record service, preserving order where it can affect the result.

Commands that may target the same record form a *lane*, which is sent over one connection in ``command_no``
order. A command without a definitive response blocks the rest of its lane; other lanes are unaffected.
"""

import math
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    percentile_approx,
    to_json,
    when,
    xxhash64,
)

from syncline.catalog import Catalog
from syncline.functions.json_values import text_of, with_objects
from syncline.operators.clients import ServiceClient
from syncline.operators.commands import (
    BY_ID_OPERATIONS,
    CREATE,
    DELETE,
    SEARCH_COLUMNS,
    UPSERT,
    validate_commands,
    filter_valid_commands,
)
from syncline.operators.conversations import HELD_BACK, send_commands
from syncline.operators.graphs import connected_components
from syncline.operators.invoke import call_parameters
from syncline.operators.joins import skew_join
from syncline.operators.records import build_field_entries, collect_search_fields
from syncline.operators.responses import OK, REFUSED, classify_responses
from syncline.sources.call_logs import CallLog
from syncline.workspace import scratch, stage, stage_with_counts, staged_result

NOT_SENT = "not_sent"
CONFIRMED = "confirmed"
WAVE_SIZE = 1_000_000


@scratch()
def deliver(
    commands: DataFrame,
    courier: ServiceClient,
    log: CallLog,
    wave_size: int = WAVE_SIZE,
    *,
    whole_modules: bool = False,
) -> None:
    """Send the commands that are neither completed nor in doubt according to ``log``.

    The optional ``record_key`` column identifies each command's record within its module. Without it the
    referenced id is used, but an upsert may match any record, so a module with unkeyed upserts would become a
    single lane. That raises ``ValueError`` unless ``whole_modules`` is set. A lane with an in-doubt command
    stays blocked until it is resolved with ``log.decide``.

    Commands are sent in batches (waves) to limit per-task load from skewed lanes. This does not affect results.
    """
    log.recover()
    statuses = stage(log.fates().drop("response_body"))
    pending = _with_command_id(commands).join(
        statuses.filter(isnull("failure")), "command_id", "left_anti"
    )
    calls, num_calls = stage_with_counts(
        _build_calls(pending, whole_modules).orderBy("command_no")
    )
    in_doubt_lanes = calls.join(
        statuses.filter("is_in_doubt"), "command_id", "left_semi"
    ).select("lane")
    failed_this_run = (col("wave") >= log.next_wave()) & (col("failure") != HELD_BACK)
    for wave in _split_into_waves(calls, math.ceil(num_calls / wave_size)):
        blocked_lanes = in_doubt_lanes.union(
            log.rows().filter(failed_this_run).select("lane")
        )
        log.send(
            skew_join(wave, blocked_lanes, ["lane"], "left_anti"),
            courier,
            send_commands,
            ["lane"],
            ["command_no"],
        )


def get_delivery_status(
    commands: DataFrame, log: CallLog, *, is_preview: bool = False
) -> DataFrame:
    """Return every command with its parameters, attempt count and classified latest response.

    The outcome is ``not_sent`` if it was never attempted, and ``confirmed`` if it was in doubt and manually confirmed.
    """
    parameters = to_json(call_parameters(commands)).alias("parameters")
    requests = commands.select("command_no", "op_name", "user_id", parameters)
    statuses = classify_responses(
        _with_command_id(requests).join(log.fates(), "command_id", "left")
    )
    attempts = coalesce("attempts", lit(0))
    outcome = col("outcome")
    is_confirmed = isnull("failure") & ~outcome.isin(OK, REFUSED)
    return statuses.select(
        *requests.columns,
        attempts.alias("attempts"),
        when(attempts == 0, NOT_SENT)
        .when(is_confirmed, CONFIRMED)
        .otherwise(outcome)
        .alias("outcome"),
        when(isnull("attempts"), None if is_preview else HELD_BACK)
        .otherwise(col("failure"))
        .alias("failure"),
        col("is_in_doubt").eqNullSafe(True).alias("is_in_doubt"),
        "error_code",
        "response_body",
    )


@staged_result
def with_record_keys(
    commands: DataFrame, mirror: DataFrame, catalog: Catalog
) -> DataFrame:
    """Add a ``record_key`` shared by commands that may affect each other, given the service's current records.

    An upsert is linked to every record that has its search value or is assigned that value by any command.
    Each connected component gets one key. A hash collision only merges two components.
    """
    is_by_id = col("op_name").isin(*BY_ID_OPERATIONS).eqNullSafe(True)
    node = xxhash64(
        "module_name",
        when(is_by_id, col("named_id")),
        when(~is_by_id, col("command_no")),
    )
    columns = "command_no", "op_name", "reason", "fields", *SEARCH_COLUMNS
    validated = stage(
        validate_commands(commands, catalog).select(*columns, node.alias("node"))
    )
    upserts = filter_valid_commands(validated, UPSERT)

    stored_values = build_field_entries(
        mirror,
        collect_search_fields(upserts),
        xxhash64("module_name", "record_id").alias("node"),
    )
    command_values = validated.select(
        "node", "module_name", explode("fields").alias("field_name", "text")
    )
    all_values = stored_values.unionByName(
        command_values.withColumn("text", text_of("text"))
    )
    matches = skew_join(
        all_values,
        upserts.select(*SEARCH_COLUMNS).distinct(),
        SEARCH_COLUMNS,
        "left_semi",
    )
    components = connected_components(
        matches.select(col("node").alias("a"), xxhash64(*SEARCH_COLUMNS).alias("b"))
    )
    keyed = skew_join(validated, components, ["node"]).withColumn(
        "record_key", coalesce("component", "node")
    )
    return commands.join(keyed.select("command_no", "record_key"), "command_no")


def _with_command_id(commands: DataFrame) -> DataFrame:
    return commands.withColumn("command_id", col("command_no").cast("string"))


def _build_calls(commands: DataFrame, whole_modules: bool) -> DataFrame:
    op_name = col("op_name")
    record_key = (
        col("record_key").cast("string")
        if "record_key" in commands.columns
        else lit(None)
    )
    named_id = when(op_name == DELETE, col("record_id")).when(
        op_name.isin(*BY_ID_OPERATIONS), text_of("element", "id")
    )
    # Record keys and ids are not comparable, so mixing them also forces a module into a single lane.
    has_unkeyed_upsert = bool_or(record_key.isNull() & (op_name == UPSERT))
    has_mixed_keys = bool_or(record_key.isNotNull()) & bool_or(
        record_key.isNull() & op_name.isin(CREATE, *BY_ID_OPERATIONS)
    )
    modules = stage(
        commands.groupBy("element_type").agg(
            (has_unkeyed_upsert | has_mixed_keys).alias("is_one_lane")
        )
    )
    if not whole_modules and (module := modules.filter("is_one_lane").first()):
        raise ValueError(
            f"all commands for {module.element_type!r} would have to share one connection; give each a record_key,"
            " set is_mirrored, or allow that with whole_modules"
        )

    routing_key = coalesce(record_key, named_id, col("command_no").cast("string"))
    lane = xxhash64(
        "element_type", when(~col("is_one_lane").eqNullSafe(True), routing_key)
    )
    parsed = with_objects(
        skew_join(commands, modules, ["element_type"]), element="element_json"
    )
    parameters = call_parameters(commands).alias("parameters")
    return parsed.select(
        "command_id", "command_no", "op_name", "user_id", parameters, lane.alias("lane")
    )


def _split_into_waves(sorted_calls: DataFrame, num_waves: int) -> list[DataFrame]:
    """Split sorted calls into ``command_no`` ranges of roughly equal size. Each wave reads only its own files."""
    if num_waves <= 1:
        return [sorted_calls] * num_waves
    command_no = col("command_no")
    quantiles = [wave / num_waves for wave in range(1, num_waves + 1)]
    split_points = sorted_calls.select(
        percentile_approx(command_no, quantiles, accuracy=100 * num_waves)
    ).first()[0][:-1]
    bounds = pairwise(
        [
            lit(False),
            *(command_no <= split_point for split_point in split_points),
            lit(True),
        ]
    )
    return [
        sorted_calls.filter(~in_earlier_wave & within_upper_bound)
        for in_earlier_wave, within_upper_bound in bounds
    ]
