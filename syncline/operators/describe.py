"""Parse each source's describe responses and build module catalogs from them.

A *descriptor* is an entry in a response's result with non-empty string values for ``name`` and ``idPrefix``.
Each valid response fully replaces its source's catalog, even if it contains no descriptors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_sort,
    coalesce,
    col,
    count,
    inline,
    isnull,
    map_values,
    max_by,
    min_by,
    size,
    struct,
    transform,
    when,
)

from syncline.catalog import Catalog
from syncline.functions.json_values import (
    as_variant_array,
    as_variant_map,
    get_member,
    null_if_empty,
    string_of,
    with_columns_evaluated_once,
)
from syncline.operators.joins import get_last_per_key
from syncline.operators.responses import OK, with_outcome
from syncline.operators.timelines import Timeline, next_value, running_count

_VERSION_COLUMNS = ("poller", "id_prefix", "module_name", "field_list")


def parse_descriptors(responses: DataFrame) -> DataFrame:
    """Add each response's ``descriptors``, and a rejection ``reason`` if it failed or has a duplicate prefix."""

    def get_nonempty_string(value: Column, key: str = "name") -> Column:
        return null_if_empty(string_of(get_member(value, key)))

    def build_descriptor(value: Column) -> Column:
        names = array_compact(
            transform(
                as_variant_array(value, "fields"),
                lambda field: get_nonempty_string(field),
            )
        )
        field_names = coalesce(array_sort(array_distinct(names)), array()).alias(
            "field_names"
        )
        return struct(
            get_nonempty_string(value).alias("module_name"),
            get_nonempty_string(value, "idPrefix").alias("id_prefix"),
            field_names,
        )

    candidates = transform(map_values(as_variant_map("result")), build_descriptor)
    descriptors = F.filter(
        candidates,
        lambda candidate: candidate["module_name"].isNotNull()
        & candidate["id_prefix"].isNotNull(),
    )
    reason = (
        when(col("outcome") != OK, col("outcome"))
        .when(isnull("descriptors"), "no_result")
        .when(
            size(array_distinct("descriptors.id_prefix")) < size("descriptors"),
            "repeated_prefix",
        )
    )
    parsed = with_columns_evaluated_once(
        with_outcome(responses), descriptors=descriptors
    )
    return parsed.select(*responses.columns, "descriptors", reason.alias("reason"))


def build_catalog_versions(catalogs: DataFrame, settings: Catalog) -> DataFrame:
    """Return one row per source, prefix and run of consecutive catalogs with the same module and fields.

    ``catalogs`` holds the valid responses. Runs are found with gaps-and-islands: a catalog's rank within its
    source minus its rank within the same version is constant for exactly one run. ``until_no`` is the response
    that ended the run, and ``missing_fields`` lists the copied fields that the version lacks.
    """
    timeline = Timeline.of(
        catalogs.select("poller", "describe_no", "descriptors"),
        ["poller"],
        ["describe_no"],
    )
    ranked = timeline.with_running(
        catalog_no=running_count(), next_no=next_value("describe_no")
    ).rows
    copied_fields = array_remove(coalesce(settings.copied_fields(), array()), "")
    field_list_columns = {
        "field_list": array_join("field_names", ","),
        "missing_fields": array_join(
            array_sort(array_except(copied_fields, "field_names")), ","
        ),
    }
    entries = (
        ranked.select("*", inline("descriptors"))
        .withColumns(field_list_columns)
        .drop("descriptors", "field_names")
    )
    ranked_by_version = (
        Timeline.staged(entries, _VERSION_COLUMNS, ["describe_no"])
        .with_running(seen=running_count())
        .rows
    )
    versions = ranked_by_version.groupBy(
        *_VERSION_COLUMNS, col("catalog_no") - col("seen")
    ).agg(
        F.min("describe_no").alias("from_no"),
        max_by("next_no", "describe_no").alias("until_no"),
        count("*").alias("answers"),
        min_by("missing_fields", "describe_no").alias("missing_fields"),
    )
    return versions.select(
        "poller",
        "id_prefix",
        "from_no",
        "until_no",
        "answers",
        "module_name",
        *field_list_columns
    )


def get_latest_catalogs(catalogs: DataFrame, settings: Catalog) -> DataFrame:
    """Return each ``poller``'s latest catalog as module settings, with copied and key fields from ``settings``."""
    latest_responses = get_last_per_key(
        catalogs, ["poller"], ["describe_no"], ["descriptors"]
    )
    latest_modules = latest_responses.select("poller", inline("descriptors"))
    key_fields = array_compact(array(settings.key_field()))
    return latest_modules.withColumns(
        {"copied_fields": settings.copied_fields(), "key_fields": key_fields}
    )
