"""Size- and skew-aware helpers for joining per-document and per-key results back to the input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from syncline.llm.columns import unique_column_name
from syncline.workspace import stage

# Tables with more values than this are shuffled instead of broadcast.
MAX_BROADCAST_SETTING = "spark.syncline.llm.maxBroadcastValues"
_MAX_BROADCAST_VALUES = 500_000
# A task's hash table cannot spill, so fall back to a sort-merge join above this many values per task.
_MAX_HASHED_VALUES = 2_000_000
_MAX_SALTS = 1_024

# Ids may be null or duplicated, so the document key combines the id with a hash of the text.
DOC_KEY = ("doc_id", "text_hash")


def text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def hint_lookup_join(
    table: DataFrame, values_per_row: Column | None = None
) -> DataFrame:
    """Hint a materialised table as the build side of a hash join, to avoid sorting the texts on the other side.

    The table is measured first to choose the strategy: broadcast if it is small, shuffle hash if each task's
    share is small, and sort-merge otherwise. ``values_per_row`` gives the size of variable-width rows.
    """
    broadcast_threshold = int(
        table.sparkSession.conf.get(MAX_BROADCAST_SETTING, str(_MAX_BROADCAST_VALUES))
    )
    n_values = (
        table.count()
        if values_per_row is None
        else table.agg(F.sum(values_per_row)).first()[0] or 0
    )
    if n_values <= broadcast_threshold:
        return table.hint("broadcast")
    partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return table.hint(
        "shuffle_hash" if n_values <= partitions * _MAX_HASHED_VALUES else "merge"
    )


def join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join documents to ``findings`` on ``DOC_KEY``, adding the non-key columns of ``findings``."""
    id_col = unique_column_name(docs, "found_id")
    hash_col = unique_column_name(docs, "found_hash")
    renamed = findings.withColumnsRenamed({"doc_id": id_col, "text_hash": hash_col})
    join_condition = col("doc_id").eqNullSafe(col(id_col)) & (
        xxhash64("text") == col(hash_col)
    )
    return docs.join(renamed, join_condition, how).drop(id_col, hash_col)


def salt(df: DataFrame, *hash_cols: Column | str) -> Column:
    """Return a salt column that distributes rows with the same key across shuffle partitions.

    Collect each key's salts along with its aggregates, explode them, and join on key and salt. This
    spreads a hot key over many tasks without replicating the aggregates of rare keys.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(*hash_cols), lit(min(4 * partitions, _MAX_SALTS))).cast(
        "smallint"
    )


def stage_salted(df: DataFrame) -> DataFrame:
    """Add a ``salt`` that distributes even identical rows, and stage the result so all readers see the same salts."""
    return stage(df.withColumn("salt", salt(df, monotonically_increasing_id())))


def doc_sort_key(*tiebreakers: str) -> Column:
    """Return a struct that sorts documents by id (nulls last), then by text hash and ``tiebreakers``."""
    return struct(col("doc_id").isNull().alias("lacks_id"), *DOC_KEY, *tiebreakers)
