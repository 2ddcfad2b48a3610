"""Dispatch commands to the handlers registered under their operation names."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    map_filter,
    map_zip_with,
    when,
)

from syncline.catalog import Catalog
from syncline.operators.commands import (
    BY_ID_OPERATIONS,
    VALIDATION_CHECKS,
    CREATE,
    CREATED,
    UPSERT,
    validate_commands,
    decide_by_id,
    decide_upserts,
    is_success,
    filter_valid_commands,
)
from syncline.operators.joins import union_all
from syncline.workspace import cache

# A handler receives its validated commands and the stored records. It returns one row per command with
# command_no and outcome, and may add target_id and its own is_success.
Handler = Callable[[DataFrame, DataFrame], DataFrame]

# Service parameter names mapped to command columns, and the reserved parameters that commands cannot set.
PARAMETER_COLUMNS = {
    "elementType": "element_type",
    "element": "element_json",
    "searchOn": "search_on",
    "id": "record_id",
}
RESERVED_PARAMETERS = ("operation", "sessionName")


def call_parameters(commands: DataFrame) -> Column:
    """Build a map of each command's non-null parameters, merged with the optional ``parameters`` column.

    The operation always comes from ``op_name`` and the session from the client, so the reserved
    names are dropped.
    """
    parameters = create_map(
        *(
            item
            for name, column in PARAMETER_COLUMNS.items()
            for item in (lit(name), column)
        )
    )
    if "parameters" in commands.columns:
        extra_parameters = coalesce(
            "parameters", create_map().cast("map<string,string>")
        )
        parameters = map_zip_with(
            parameters,
            extra_parameters,
            lambda _, value, fallback: coalesce(value, fallback),
        )
    return map_filter(
        parameters,
        lambda name, value: value.isNotNull() & ~name.isin(*RESERVED_PARAMETERS),
    )


class Operations:
    """Registry of operation handlers, with create, upsert, update, revise and delete built in."""

    def __init__(self) -> None:
        self._handlers: dict[str, Handler] = {
            CREATE: _accept_creates,
            UPSERT: decide_upserts,
        }
        self._handlers |= dict.fromkeys(BY_ID_OPERATIONS, decide_by_id)
        self._checks: dict[str, Sequence[str]] = {}

    def register(
        self, name: str, handler: Handler, checks: Sequence[str] = ("unknown_module",)
    ) -> "Operations":
        """Add or replace a handler. It only receives commands that pass ``checks``, a subset of ``VALIDATION_CHECKS``."""
        if unknown := set(checks).difference(VALIDATION_CHECKS):
            raise ValueError(
                f"unknown checks {sorted(unknown)}; there are {VALIDATION_CHECKS}"
            )
        self._handlers[name], self._checks[name] = handler, checks
        return self

    def invoke(
        self, commands: DataFrame, records: DataFrame, catalog: Catalog
    ) -> DataFrame:
        """Evaluate each command independently against ``records``.

        Returns the columns ``command_no, outcome, is_success, target_id``.
        """
        ops_by_handler = defaultdict(list)
        for name, handler in self._handlers.items():
            ops_by_handler[handler].append(name)

        reason = when(col("op_name").isin(*self._handlers), col("reason")).otherwise(
            "unknown_operation"
        )
        exemptions = {
            check: [
                name for name, checks in self._checks.items() if check not in checks
            ]
            for check in VALIDATION_CHECKS
        }
        validated = cache(
            validate_commands(commands, catalog, exemptions).withColumn(
                "reason", reason
            )
        )
        rejected = validated.where(col("reason").isNotNull()).select(
            "command_no",
            col("reason").alias("outcome"),
            lit(False).alias("is_success"),
            lit(None).cast("string").alias("target_id"),
        )
        handled = (
            handler(filter_valid_commands(validated, *names), records)
            for handler, names in ops_by_handler.items()
        )
        results = union_all(rejected, *handled)
        return results.withColumn(
            "is_success", coalesce("is_success", is_success())
        ).select(*rejected.columns)


def make_row_handler(func: Callable[[str, dict[str, str]], str]) -> Handler:
    """Create a handler from a Python function that takes an operation and its parameters and returns the outcome.

    If the function raises, that command gets the outcome ``failed: <exception type>`` and the
    remaining commands are still processed.
    """

    def process_batches(batches: Iterator) -> Iterator:
        def try_invoke(operation: str, parameters: dict[str, str]) -> tuple[str, bool]:
            try:
                return func(operation, parameters), True
            except Exception as error:
                return f"failed: {type(error).__name__}", False

        for batch in batches:
            outcomes, successes = zip(
                *map(try_invoke, batch["op_name"], batch["parameters"])
            )
            yield batch[["command_no"]].assign(outcome=outcomes, is_success=successes)

    def handler(commands: DataFrame, _records: DataFrame) -> DataFrame:
        calls = commands.select(
            "command_no", "op_name", call_parameters(commands).alias("parameters")
        )
        return calls.mapInPandas(
            process_batches, "command_no bigint, outcome string, is_success boolean"
        )

    return handler


def _accept_creates(commands: DataFrame, _records: DataFrame) -> DataFrame:
    return commands.select("command_no", lit(CREATED).alias("outcome"))
