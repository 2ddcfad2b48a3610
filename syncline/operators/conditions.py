"""Filter records by a condition.

Conditions are plain data, so they can be loaded from JSON: ``["=", field, value]``,
``["like", field, pattern]``, ``["and", condition, ...]`` or ``["or", condition, ...]``. Values become string
literals and field names are validated against the module; nothing is interpolated into SQL.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from syncline.catalog import Module
from syncline.functions.json_values import text_of, with_objects
from syncline.operators.records import filter_by_module

Condition = Sequence


def equals(field: str, value: str) -> Condition:
    return "=", field, value


def like(field: str, pattern: str) -> Condition:
    """Build a LIKE condition: ``%`` matches zero or more characters, ``_`` exactly one, and the rest is literal."""
    return "like", field, pattern


def all_of(*conditions: Condition) -> Condition:
    return "and", *conditions


def any_of(*conditions: Condition) -> Condition:
    return "or", *conditions


def select_records(
    records: DataFrame, module: Module, condition: Condition
) -> DataFrame:
    """Return the module's records that satisfy the condition. Null or missing fields never match a comparison."""
    predicate = _build_predicate(condition, module)
    return (
        with_objects(filter_by_module(records, [module.name]), stored="record_json")
        .filter(predicate)
        .drop("stored")
    )


def _build_predicate(condition: Condition, module: Module) -> Column:
    match condition:
        case ("and" | "or") as logical_op, first, *rest:
            predicates = (
                _build_predicate(operand, module) for operand in (first, *rest)
            )
            return reduce(
                operator.and_ if logical_op == "and" else operator.or_, predicates
            )
        case "=", str(field), str(value):
            return _field_text(field, module) == lit(value)
        case "like", str(field), str(pattern):
            return _field_text(field, module).like(pattern.replace("\\", "\\\\"))
    raise ValueError(f"not a condition: {condition!r}")


def _field_text(field: str, module: Module) -> Column:
    if field not in module.field_names:
        raise ValueError(f"module {module.name} has no field {field!r}")
    return col("record_id") if field == "id" else text_of("stored", field)
