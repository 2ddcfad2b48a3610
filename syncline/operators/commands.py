"""Validate bulk write commands, match them to records and merge them into the target.

``validate_commands`` checks each command in isolation. *Resolving* a command then adds its ``outcome`` and
identifies its record: ``record_no`` and ``target_id`` for an existing record, ``origin`` for a new one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    transform_values,
    when,
)

from syncline.catalog import Catalog
from syncline.functions.fields import default_owner, filter_fields
from syncline.functions.json_values import (
    as_variant_map,
    null_if_empty,
    text_of,
    with_columns_evaluated_once,
    with_objects,
)
from syncline.operators.joins import get_first_per_key, skew_join, union_all
from syncline.operators.merge import (
    update_stored_records,
    merge_writes,
    compute_net_writes,
    build_new_records,
)
from syncline.operators.records import (
    IdIssuer,
    select_record_columns,
    build_field_entries,
    new_origin,
    collect_search_fields,
    origin_with_digest,
)
from syncline.workspace import cache

CREATE, UPSERT, UPDATE, REVISE, DELETE = OPERATIONS = (
    "create",
    "upsert",
    "update",
    "revise",
    "delete",
)
BY_ID_OPERATIONS = (UPDATE, REVISE, DELETE)

CREATED, UPDATED, DELETED = SUCCESSES = ("created", "updated", "deleted")
AMBIGUOUS = "ambiguous"

# Per-command checks in evaluation order, each named after its rejection reason.
VALIDATION_CHECKS = ("unknown_module", "bad_element", "bad_search")

SEARCH_COLUMNS = ("module_name", "field_name", "text")


def filter_by_operation(commands: DataFrame, *operations: str) -> DataFrame:
    return commands.filter(col("op_name").isin(*operations))


def is_success() -> Column:
    return col("outcome").isin(*SUCCESSES)


def validate_commands(
    commands: DataFrame,
    catalog: Catalog,
    exemptions: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Parse each command and add a rejection ``reason`` if it is invalid regardless of the target's state.

    Also adds ``module_name``, the storable ``fields``, the ``named_id`` of a command that references a
    record by id, and an upsert's search key (``field_name`` and ``text``). ``exemptions`` maps any of the
    ``VALIDATION_CHECKS`` to the operations that skip it.
    """
    op_name = col("op_name")
    aliased = commands.withColumns(
        {"module_name": col("element_type"), "field_name": col("search_on")}
    )
    parsed = with_objects(aliased, element=when(op_name != DELETE, col("element_json")))
    input_fields = when(
        op_name == CREATE, default_owner(as_variant_map("element"), "user_id")
    ).otherwise(as_variant_map("element"))
    with_fields = with_columns_evaluated_once(
        parsed, fields=filter_fields(input_fields, catalog.storable_fields())
    )
    search_value = null_if_empty(text_of(col("fields")[col("search_on")]))
    violations = (
        ~catalog.describes(),
        (op_name != DELETE) & isnull("element"),
        (op_name == UPSERT) & search_value.isNull(),
    )
    enforced = (
        ~op_name.isin(*(exemptions or {}).get(check, ())).eqNullSafe(True)
        for check in VALIDATION_CHECKS
    )
    reason = coalesce(
        *(
            when(is_violated & is_enforced, check)
            for is_violated, is_enforced, check in zip(
                violations, enforced, VALIDATION_CHECKS
            )
        )
    )
    named_id = when(op_name == DELETE, col("record_id")).otherwise(
        text_of("element", "id")
    )
    return with_fields.withColumns(
        {"named_id": named_id, "text": search_value, "reason": reason}
    ).drop("element")


def filter_valid_commands(validated: DataFrame, *operations: str) -> DataFrame:
    """Return the commands for the given operations that passed validation."""
    return filter_by_operation(validated, *operations).filter(col("reason").isNull())


def union_invalid_commands(resolved: DataFrame, validated: DataFrame) -> DataFrame:
    """Union ``resolved`` with the invalid commands, using their rejection reason as the outcome."""
    invalid = validated.filter(col("reason").isNotNull()).withColumn(
        "outcome", col("reason")
    )
    null_column_types = {
        "record_no": "bigint",
        "target_id": "string",
        "origin": "string",
    }
    return union_all(
        resolved,
        invalid.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in null_column_types.items()}
        ),
    )


def resolve_creates(creates: DataFrame, records: DataFrame) -> DataFrame:
    """Resolve each create to a new record, unless ``records`` has one from the same command number and content."""
    existing = (
        select_record_columns(records)
        .filter(col("origin").isNotNull())
        .select("module_name", "origin", "record_no")
    )
    outcome = when(col("record_no").isNull(), CREATED).otherwise("already_created")
    with_origin = creates.withColumn(
        "origin", origin_with_digest("command_no", "user_id", "element_json")
    )
    return with_origin.join(existing, ["module_name", "origin"], "left").withColumn(
        "outcome", outcome
    )


def decide_by_id(
    commands: DataFrame, records: DataFrame, *, deletes_count: bool = False
) -> DataFrame:
    """Match each update, revise or delete to a record by id; an ``unknown_id`` never inserts.

    With ``deletes_count``, commands after a record's first delete treat it as missing.
    """
    join_keys = ["module_name", "named_id"]
    existing = records.groupBy("module_name", col("record_id").alias("named_id")).agg(
        F.min("record_no").alias("record_no")
    )
    exists = col("record_no").isNotNull()
    if deletes_count:
        first_deletes = (
            filter_by_operation(commands, DELETE)
            .groupBy(*join_keys)
            .agg(F.min("command_no").alias("deleted_by"))
        )
        existing = existing.join(first_deletes, join_keys, "left")
        exists &= coalesce(col("command_no") <= col("deleted_by"), lit(True))
    outcome = (
        when(~exists, "unknown_id")
        .when(col("op_name") == DELETE, DELETED)
        .otherwise(UPDATED)
    )
    match_columns = {
        "record_no": when(exists, col("record_no")),
        "target_id": when(exists, col("named_id")),
    }
    return (
        skew_join(commands, existing, join_keys)
        .withColumns({"outcome": outcome, **match_columns})
        .drop("deleted_by")
    )


def decide_upserts(upserts: DataFrame, records: DataFrame) -> DataFrame:
    """Match each upsert against the stored records: no match is ``created``, multiple matches are ``ambiguous``.

    Unmatched upserts with the same search key share one new record, whose origin comes from the first of them.
    """
    entries = build_field_entries(
        records,
        collect_search_fields(upserts),
        "record_no",
        col("record_id").alias("target_id"),
    )
    matches = get_first_per_key(
        entries, SEARCH_COLUMNS, ["record_no"], ["target_id"], holders=count("*")
    )
    searches = (
        upserts.groupBy(*SEARCH_COLUMNS)
        .agg(F.min("command_no").alias("first_no"))
        .join(matches, list(SEARCH_COLUMNS), "left")
    )
    is_new = col("holders").isNull()
    is_unique = col("holders") == 1
    result_columns = {
        "outcome": when(is_new, CREATED).when(is_unique, UPDATED).otherwise(AMBIGUOUS),
        "origin": when(is_new, new_origin("first_no")),
        "record_no": when(is_unique, col("record_no")),
        "target_id": when(is_unique, col("target_id")),
    }
    return (
        skew_join(upserts, searches, SEARCH_COLUMNS)
        .withColumns(result_columns)
        .drop("holders", "first_no")
    )


def build_created_records(resolved: DataFrame, id_issuer: IdIssuer) -> DataFrame:
    """Build records for accepted creates. Only upserts can modify them, so no merge is needed without upserts."""
    set_by = transform_values("fields", lambda _name, _value: col("command_no"))
    accepted = filter_by_operation(resolved, CREATE).filter(is_success())
    return build_new_records(
        accepted.select("module_name", "origin", "fields", set_by.alias("set_by")),
        id_issuer,
    )


def apply_by_id(records: DataFrame, resolved: DataFrame) -> DataFrame:
    """Apply the accepted update, revise and delete commands to the stored records."""
    return update_stored_records(
        records,
        compute_net_writes(
            _get_accepted_writes(filter_by_operation(resolved, *BY_ID_OPERATIONS))
        ),
    )


def apply_commands(
    records: DataFrame, resolved: DataFrame, id_issuer: IdIssuer
) -> DataFrame:
    """Merge all accepted commands into the record table. Several commands may contribute to one new record."""
    return merge_writes(
        records, cache(compute_net_writes(_get_accepted_writes(resolved))), id_issuer
    )


def _get_accepted_writes(resolved: DataFrame) -> DataFrame:
    return resolved.filter(is_success()).select(
        "module_name",
        "record_no",
        "origin",
        col("command_no").alias("at"),
        "fields",
        (col("op_name") == UPDATE).alias("is_replace"),
        (col("op_name") == DELETE).alias("is_delete"),
    )
