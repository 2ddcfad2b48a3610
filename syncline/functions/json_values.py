"""Strict JSON parsing and accessors built on Spark variants.

Input is valid if it is exactly one JSON value with no duplicate keys. A *field* is a top-level
member of an object. Its *text* is the unquoted content for a string, null for JSON null, and compact
JSON for any other type.
"""

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    expr,
    from_json,
    inline,
    lit,
    ltrim,
    map_keys,
    parse_json,
    schema_of_variant,
    struct,
    substring,
    to_json,
    try_variant_get,
    when,
)

ColumnOrName = Column | str

_PLAIN_NAME = re.compile(r"\w+", re.ASCII)
_WHITE_SPACE = " \t\r\n"

# Spark JSON reader options: allow strings and numbers of any length, and accept only standard JSON.
UNLIMITED_LENGTH_OPTIONS = {"maxStringLen": str(2**31 - 1), "maxNumLen": str(2**31 - 1)}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_LENGTH_OPTIONS,
}
# The fast parser's tightest limit is the maximum number of digits in a number.
_MAX_SAFE_JSON_LENGTH = 1_000
# A variant is limited to 128 MiB and is at most four times the size of its JSON text.
_SURE_TO_FIT = 32 << 20
_TOO_LARGE_MESSAGE = "a JSON text is too large for a Spark variant"

_TOKEN_PATTERN = r"""r'"(?:[^"\\]++|\\.)*+"|[\[\]{},:]|[^\s"\[\]{},:]++'"""
_NEXT_STRING_PATTERN = (
    r"""r'\G([^"]*+)"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'"""
)


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of the given type."""
    return from_json(lit(json.dumps(value)), data_type)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it.
    Generators are opaque to the optimizer, so expensive columns are added through a generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def with_json(rows: DataFrame, **texts: ColumnOrName) -> DataFrame:
    """Parse each JSON input into a new variant column. Invalid JSON yields null.

    Spark's parser stops after the first value and ignores trailing content. An object whose only closing
    brace is its last character cannot have trailing content. Any other input is parsed as ``[text, hash(text)]``,
    where the hash is a sentinel: it is the second element only if the input was exactly one value.

    The parser also rejects very long strings and numbers, so long inputs that fail are retried with a slower
    parser without those limits. An object that still fails, due to nesting depth or a very long key, is parsed
    field by field. A field that cannot be represented as a variant is kept as a string, which preserves its
    text. Well-formed JSON that is too large for a variant fails the job.
    """
    return _with_parsed_json(rows, texts, "cast(field AS variant)")


def with_objects(rows: DataFrame, **texts: ColumnOrName) -> DataFrame:
    """Like ``with_json``, but anything other than a JSON object yields null."""
    return with_json(
        rows,
        **{name: null_unless_starts_with(text, "{") for name, text in texts.items()},
    )


def with_documents(rows: DataFrame, **texts: ColumnOrName) -> DataFrame:
    """Like ``with_objects``, but fail the job if a field exceeds variant limits. Use when reading nested values."""
    raise_error_sql = "raise_error('a JSON field is nested too deeply, or has too long a name inside, for a Spark variant')"
    return _with_parsed_json(
        rows,
        {name: null_unless_starts_with(text, "{") for name, text in texts.items()},
        raise_error_sql,
    )


def starts_with_token(text: ColumnOrName, token: str) -> Column:
    """Check whether JSON text starts with ``token``, to detect its type without parsing."""
    return ltrim(text, lit(_WHITE_SPACE)).startswith(token)


def null_unless_starts_with(text: ColumnOrName, token: str) -> Column:
    return when(starts_with_token(text, token), as_column(text))


def get_member(value: ColumnOrName, *names: str, as_type: str = "variant") -> Column:
    """Return the member at the path ``names``, or null if it is missing or cannot be cast to ``as_type``."""
    if all(_PLAIN_NAME.fullmatch(name) for name in names):
        return try_variant_get(value, ".".join(("$", *names)), as_type)
    # Fall back to map lookups because a JSON path cannot express every key.
    for name in names:
        value = as_variant_map(value)[name]
    return value.try_cast(as_type)


def text_of(value: ColumnOrName, *names: str) -> Column:
    """Return a value, or its member at the path ``names``, as a string."""
    return get_member(value, *names, as_type="string")


def string_of(value: ColumnOrName) -> Column:
    """Return the content of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", text_of(value))


def boolean_of(value: ColumnOrName) -> Column:
    """Return the value of a JSON boolean, or null for any other type, including ``"true"`` and ``1``."""
    return when(
        schema_of_variant(value) == "BOOLEAN", get_member(value, as_type="boolean")
    )


def as_variant_array(value: ColumnOrName, *names: str) -> Column:
    """Cast a JSON array to ``array<variant>``. Other types yield null."""
    return get_member(value, *names, as_type="array<variant>")


def as_variant_map(value: ColumnOrName) -> Column:
    """Cast a JSON object to ``map<string,variant>``, preserving JSON nulls. Other types yield null."""
    return as_column(value).try_cast("map<string,variant>")


def as_string_map(value: ColumnOrName) -> Column:
    """Cast a JSON object to ``map<string,string>``. Other types yield null."""
    return as_column(value).try_cast("map<string,string>")


def is_object(value: ColumnOrName) -> Column:
    return as_column(value).try_cast("struct<>").isNotNull()


def field_count(value: ColumnOrName) -> Column:
    """Return the number of fields in a JSON object, or null for any other type."""
    return array_size(map_keys(as_variant_map(value)))


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``; null if missing."""
    # Keyed by the first three letters of the Spark type name of a parsed variant.
    types_by_prefix = {
        "STR": "string",
        "BIG": "number",
        "DEC": "number",
        "DOU": "number",
        "BOO": "boolean",
        "VOI": "null",
        "ARR": "array",
        "OBJ": "object",
    }
    return typed_literal(types_by_prefix, "map<string,string>")[
        substring(schema_of_variant(value), 1, 3)
    ]


def as_json_string(text: ColumnOrName) -> Column:
    """Cast a string to a variant, converting SQL null to JSON null."""
    return coalesce(as_column(text).cast("variant"), json_null())


def json_null() -> Column:
    return parse_json(lit("null"))


def quote_json_string(text: ColumnOrName) -> Column:
    """Serialize text as a quoted JSON string."""
    return to_json(as_column(text).cast("variant"))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    text = as_column(text)
    return when(text != "", text)


def _with_parsed_json(
    rows: DataFrame, texts: dict[str, ColumnOrName], fallback_sql: str
) -> DataFrame:
    """Add parsed JSON columns using SQL expressions, which are much cheaper to build than many Column API calls."""
    input_cols, temp_cols, output_cols = {}, {}, {}
    for name, source in texts.items():
        text = f"_{name}_text"
        is_flat = f"_{name}_is_flat"
        parsed = f"_{name}_parsed"
        sentinel = f"xxhash64({text})"
        wrapped = f"concat('[', {text}, ',', string({sentinel}), ']')"
        first_brace_pos = f"octet_length(substring_index({text}, '}}', 1)) + 1"
        ends_at_first_brace = (
            f"startswith({text}, '{{') AND {first_brace_pos} = octet_length({text})"
        )
        reparsed = _from_json_sql(wrapped, "array<variant>")
        without_strings = f"""regexp_replace({text}, {_NEXT_STRING_PATTERN}, '$1""')"""

        input_cols[text] = as_column(source)
        temp_cols[is_flat] = expr(ends_at_first_brace)
        temp_cols[parsed] = expr(
            f"try_parse_json(if({ends_at_first_brace}, {text}, {wrapped}))"
        )
        output_cols[name] = expr(f"""
            CASE
                WHEN {is_flat} AND {parsed} IS NOT NULL THEN {parsed}
                WHEN try_variant_get({parsed}, '$[1]', 'bigint') = {sentinel} THEN try_variant_get({parsed}, '$[0]')
                WHEN {text} IS NULL OR octet_length({text}) <= {_MAX_SAFE_JSON_LENGTH} THEN NULL
                WHEN try_cast(get({reparsed}, 1) AS bigint) = {sentinel} THEN get({reparsed}, 0)
                WHEN {_is_single_object_sql(text, sentinel)}
                    THEN if(octet_length({text}) > {_SURE_TO_FIT}, raise_error('{_TOO_LARGE_MESSAGE}'), NULL)
                WHEN {_is_single_object_sql(without_strings, sentinel, maxNestingDepth=2**31 - 1)}
                    THEN {_parse_by_field_sql(text, fallback_sql)}
            END""")
    return with_columns_evaluated_once(
        rows.withColumns(input_cols).withColumns(temp_cols), **output_cols
    ).drop(*input_cols, *temp_cols)


def _from_json_sql(text: str, data_type: str, **extra_options: object) -> str:
    options = ", ".join(
        f"'{name}', '{value}'"
        for name, value in (_STRICT_JSON_OPTIONS | extra_options).items()
    )
    return f"from_json({text}, '{data_type}', map({options}))"


def _is_single_object_sql(text: str, sentinel: str, **options: object) -> str:
    """Build SQL that validates syntax only. It does not materialize the value, so duplicate keys go undetected."""
    wrapped = f"""concat('[', {text}, ',{{"_seal":', string({sentinel}), '}}]')"""
    return f"get({_from_json_sql(wrapped, 'array<struct<_seal:string>>', **options)}, 1)._seal = string({sentinel})"


def _parse_by_field_sql(text: str, fallback_sql: str) -> str:
    """Build SQL that splits a well-formed object at top-level commas in one token pass and parses each field."""
    field_bounds = """aggregate(
        tokens,
        named_struct('depth', 0, 'place', 1, 'cuts', cast(array() AS array<int>)),
        (seen, token) -> named_struct(
            'depth', seen.depth + int(token IN ('{', '[')) - int(token IN ('}', ']')),
            'place', seen.place + 1,
            'cuts', if(seen.depth = 1 AND token IN (',', '}'), concat(seen.cuts, array(seen.place)), seen.cuts)
        ),
        seen -> arrays_zip(slice(concat(array(1), seen.cuts), 1, size(seen.cuts)), seen.cuts)
    )"""
    name = _from_json_sql("concat('[', tokens[cut.after], ']')", "array<string>")
    field = "array_join(slice(tokens, cut.after + 3, cut.before - cut.after - 3), '')"
    value = _from_json_sql("concat('[', field, ']')", "array<variant>")
    entry = f"struct({name}[0] AS name, transform(array({field}), field -> coalesce({value}[0], {fallback_sql}))[0])"
    entries = f"transform(cast({field_bounds} AS array<struct<after:int,before:int>>), cut -> {entry})"
    variant_object = "if(size(array_distinct(entries.name)) = size(entries), to_variant_object(map_from_entries(entries)), NULL)"
    tokens = f"array(regexp_extract_all({text}, {_TOKEN_PATTERN}, 0))"
    return f"transform(transform({tokens}, tokens -> {entries}), entries -> {variant_object})[0]"
