"""Profile the records and the change feed: fields, types, cardinalities and hot keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    xxhash64,
)

from syncline.catalog import Catalog
from syncline.functions.json_values import as_variant_map, json_type, with_objects
from syncline.operators.capture import resolve_modules
from syncline.operators.records import explode_fields

# 2^14 registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def count_fields(records: DataFrame) -> DataFrame:
    """Count the records in which each field is present, null, empty or absent, per module."""
    value = col("field_value")
    grouped = explode_fields(records, "module_name").groupBy(
        "module_name", "field_name"
    )
    counts = grouped.agg(
        count("*").alias("present"),
        count_if(value.isNull()).alias("null_values"),
        count_if(value == "").alias("empty_values"),
    )
    with_totals = counts.join(records.groupBy("module_name").count(), "module_name")
    return with_totals.withColumn("absent", col("count") - col("present")).drop("count")


def estimate_field_selectivity(records: DataFrame) -> DataFrame:
    """Return the non-empty count, approximate distinct count and selectivity per module and field."""
    non_empty = explode_fields(records, "module_name").filter(col("field_value") != "")
    approx_distinct = least(
        hll_sketch_estimate(_distinct_count_sketch("field_value")), count("*")
    )
    counts = non_empty.groupBy("module_name", "field_name").agg(
        count("*").alias("filled"), approx_distinct.alias("distinct_values")
    )
    return counts.withColumn("selectivity", col("distinct_values") / col("filled"))


def profile_field_types(journal: DataFrame, catalog: Catalog) -> DataFrame:
    """Return change counts, first and last seen times and catalog coverage per module, field and JSON type."""
    updates = with_objects(
        resolve_modules(journal.filter(~col("is_deleted")), catalog),
        record="record_json",
    )
    fields = updates.select(
        "module_name",
        "modified_at",
        explode(as_variant_map("record")).alias("field_name", "value"),
    )
    type_stats = fields.groupBy(
        "module_name", "field_name", json_type("value").alias("json_type")
    ).agg(
        count("*").alias("changes"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
    )
    return type_stats.withColumns(
        {
            "is_described": array_contains(catalog.field_names(), col("field_name")),
            "is_copied": array_contains(catalog.copied_fields(), col("field_name")),
        }
    )


def changed_records(journal: DataFrame, catalog: Catalog) -> DataFrame:
    """Estimate the daily and cumulative number of distinct changed records per module.

    The cumulative count comes from the union of the daily sketches, so the journal is read once and no
    record ids are shuffled.
    """
    day = col("modified_at").cast("date").alias("change_day")
    grouped = resolve_modules(journal, catalog).groupBy("module_name", day)
    sketches = grouped.agg(
        count("*").alias("changes"), _distinct_count_sketch("record_id").alias("sketch")
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("module_name").orderBy("change_day")
    )
    estimates = {
        "day_records": hll_sketch_estimate("sketch"),
        "records_so_far": hll_sketch_estimate(cumulative_sketch),
    }
    return sketches.withColumns(estimates).drop("sketch")


def find_hot_records(
    journal: DataFrame, catalog: Catalog, min_share: float
) -> DataFrame:
    """Return records that account for at least ``min_share`` of their module's changes. The counts are exact."""
    changes = resolve_modules(journal.select("record_id"), catalog)
    # Safe to broadcast: there is one row per module, and the catalog's size is validated.
    totals = broadcast(
        changes.groupBy("module_name").agg(count("*").alias("module_changes"))
    )
    counts = changes.groupBy("module_name", "record_id").agg(
        count("*").alias("estimated_changes")
    )
    hot_records = counts.join(totals, "module_name").filter(
        col("estimated_changes") / col("module_changes") >= min_share
    )
    return hot_records.select(
        "record_id", "module_name", "module_changes", "estimated_changes"
    )


def _distinct_count_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch. Values are hashed first because the sketch ignores empty strings."""
    return hll_sketch_agg(xxhash64(column), _SKETCH_BITS)
