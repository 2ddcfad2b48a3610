"""Column expressions for record fields, stored as a map from field name to variant.

A field explicitly set to JSON null is cleared. A field omitted from the map is left unchanged.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    create_map,
    expr,
    lit,
    map_filter,
    map_from_arrays,
    map_zip_with,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
)

from syncline.functions.json_values import (
    ColumnOrName,
    as_column,
    as_json_string,
    as_variant_map,
    json_null,
    get_member,
    quote_json_string,
)

OWNER_FIELD = "assigned_user_id"


def empty_fields() -> Column:
    return expr("cast(map() as map<string,variant>)")


def merge_fields(existing: ColumnOrName, updates: ColumnOrName) -> Column:
    """Merge ``updates`` into ``existing``, overwriting matching fields. A null map is treated as empty."""
    existing = coalesce(existing, empty_fields())
    updates = coalesce(updates, empty_fields())
    return map_zip_with(existing, updates, lambda _, old, new: coalesce(new, old))


def set_string_fields(fields: ColumnOrName, **values: ColumnOrName) -> Column:
    """Set the named fields to string values. A null value becomes JSON null."""
    entries = [
        part
        for name, value in values.items()
        for part in (lit(name), as_json_string(value))
    ]
    return merge_fields(fields, create_map(*entries))


def json_with_id(json_col: str, parsed_col: str, record_id: ColumnOrName) -> Column:
    """Set the ``id`` member of the JSON in ``json_col``. ``parsed_col`` holds the parsed object, which may be null.

    In the common case of a non-empty object with no id, the id is prepended without reserializing the object.
    """
    members = regexp_replace(json_col, r"\A\s*\{", "")
    can_prepend_id = (
        col(parsed_col).isNotNull()
        & get_member(parsed_col, "id").isNull()
        & col(json_col).contains(":")
    )
    with_id = concat(lit('{"id":'), quote_json_string(record_id), lit(","), members)
    return when(can_prepend_id, with_id).otherwise(
        to_json(set_string_fields(as_variant_map(parsed_col), id=record_id))
    )


def filter_fields(fields: ColumnOrName, names: ColumnOrName) -> Column:
    """Keep only the fields listed in ``names``."""
    return map_filter(fields, lambda name, _: array_contains(names, name))


def project_fields(fields: ColumnOrName, names: ColumnOrName) -> Column:
    """Select exactly the fields in ``names``, filling missing fields with JSON null."""
    return map_from_arrays(
        names,
        transform(names, lambda name: coalesce(as_column(fields)[name], json_null())),
    )


def stamp_owner(fields: ColumnOrName, owner: ColumnOrName) -> Column:
    """Set the owner field, overwriting any existing value."""
    return set_string_fields(fields, **{OWNER_FIELD: owner})


def default_owner(fields: ColumnOrName, owner: ColumnOrName) -> Column:
    """Set the owner field only if it is missing. An explicit JSON null is preserved."""
    return merge_fields(create_map(lit(OWNER_FIELD), as_json_string(owner)), fields)


def diff_fields(old_values: ColumnOrName, new_values: ColumnOrName) -> Column:
    """Map each field whose string value changed to ``(old_value, new_value)``. Missing fields are treated as null."""
    empty_map = expr("cast(map() as map<string,string>)")
    pairs = map_zip_with(
        coalesce(old_values, empty_map),
        coalesce(new_values, empty_map),
        lambda _, old, new: struct(old.alias("old_value"), new.alias("new_value")),
    )
    return map_filter(
        pairs, lambda _, pair: ~pair["old_value"].eqNullSafe(pair["new_value"])
    )
