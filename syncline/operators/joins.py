"""Joins and per-key deduplication for data with skewed keys."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by, min_by, pmod, struct, xxhash64

_SALTS_PER_PARTITION = 4


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join in a way that lets adaptive query execution (AQE) split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing downstream
    relies on its partitioning. That does not hold in the common case where ``lookup`` was just aggregated
    by ``keys``. Adding a hash of the keys to the join keys gives the join its own partitioning.
    """
    key_hash = xxhash64(*keys)
    joined = rows.withColumn("_hash", key_hash).join(
        lookup.withColumn("_hash", key_hash), ["_hash", *keys], how
    )
    return joined.drop("_hash")


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join with ``rows`` salted by the ``spread_by`` column, distributing hot keys regardless of AQE settings.

    ``lookup`` should have few rows per key. They are replicated once for each salt that occurs for their
    key in ``rows``, which avoids unnecessary copies for rare keys.
    """
    num_salts = _SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_rows = rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))
    salted_lookup = lookup.join(
        salted_rows.select(*keys, "_salt").distinct(), list(keys)
    )
    return salted_rows.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")


def get_last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str] = (),
    **aggs: Column
) -> DataFrame:
    """Return the ``order`` and ``value_cols`` columns of the last row per key, plus any extra aggregates.

    Uses an aggregate instead of a window, so partial aggregation reduces a hot key to one row per task
    before the shuffle.
    """
    return _select_row_per_key(max_by, rows, keys, order, value_cols, aggs)


def get_first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str] = (),
    **aggs: Column
) -> DataFrame:
    """Like ``get_last_per_key``, but return the first row per key."""
    return _select_row_per_key(min_by, rows, keys, order, value_cols, aggs)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    aggs: dict[str, Column],
) -> DataFrame:
    selected_row = agg_func(
        struct(*dict.fromkeys([*order, *value_cols])), struct(*order)
    ).alias("_picked")
    # This is a sort-based aggregate, which is fastest with the most selective key first.
    grouped = rows.groupBy(*reversed(keys)).agg(
        selected_row, *(expr.alias(name) for name, expr in aggs.items())
    )
    return grouped.select(*keys, "_picked.*", *aggs)
