"""Column expressions for text processing, and helpers for passing through input columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    regexp_count,
    regexp_replace,
    sequence,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda Spark would evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def inclusive_range(first: Column | int, last: Column) -> Column:
    """Return the integers from ``first`` to ``last``. Unlike ``sequence``, the array is empty if ``last < first``."""
    return when(last >= first, sequence(lit(first), last)).otherwise(
        array().cast("array<int>")
    )


def sanitized_text() -> Column:
    """Make ``text`` safe for Python workers: convert null to an empty string and replace invalid UTF-8."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return trim(
        regexp_replace(coalesce(text, lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )


def pack_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, packing non-text columns into the ``others`` struct to avoid name collisions."""
    passthrough_cols = (
        _quoted_column(name) for name in docs.columns if name.lower() != "text"
    )
    return docs.select("doc_id", "text", struct(*passthrough_cols).alias("others"))


def unpack_columns(
    packed_df: DataFrame, original_df: DataFrame, *result_cols: str
) -> DataFrame:
    """Restore the columns of ``original_df`` from ``packed_df`` in their original order, then add ``result_cols``."""
    names = [name for name in original_df.columns if name.lower() not in result_cols]
    original_cols = (
        col("text") if name.lower() == "text" else col("others")[name].alias(name)
        for name in names
    )
    return packed_df.select(*original_cols, *result_cols)


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, evaluating the struct once."""
    temp_name = unique_column_name(docs, "result")
    df = docs.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return (
        df.drop(*fields)
        .withColumns({field: col(temp_name)[field] for field in fields})
        .drop(temp_name)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def hash_sample(
    docs: DataFrame, sample_size: int, total: int | None = None
) -> DataFrame:
    """Deterministically sample about ``sample_size`` of the ``total`` documents, regardless of partitioning."""
    total = docs.count() if total is None else total
    return docs.filter(
        pmod(xxhash64("doc_id", "text"), lit(max(total, 1))) < sample_size
    )


def _quoted_column(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")
