"""Detect and repair inconsistencies between a target and its source."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    count,
    inline,
    lit,
    map_keys,
    regexp_replace,
    size,
    sort_array,
    struct,
    translate,
    trim,
    when,
)

from syncline.catalog import Catalog
from syncline.functions.fields import OWNER_FIELD, diff_fields
from syncline.functions.json_values import (
    text_of,
    as_string_map,
    with_columns_evaluated_once,
    with_objects,
)
from syncline.operators.capture import resolve_modules
from syncline.operators.changes import RECORD_KEY
from syncline.operators.graphs import connected_components, follow_parents
from syncline.operators.joins import (
    get_first_per_key,
    get_last_per_key,
    skew_join,
    union_all,
)
from syncline.operators.merge import update_stored_records, build_new_records
from syncline.operators.records import (
    IdIssuer,
    filter_by_module,
    new_origin,
    filter_replicas,
    with_source_id,
)
from syncline.operators.replica import with_replica_fields
from syncline.workspace import cache, stage

MISSING = "missing"
STALE = "stale"
UNDELETED = "undeleted"
DUPLICATE, UNREADABLE = "duplicate", "unreadable"


def reconcile(journal: DataFrame, records: DataFrame, catalog: Catalog) -> DataFrame:
    """Assign a ``verdict`` to every source id of the replicated modules found in the source or the target.

    ``unknown`` has no source row. ``gone`` and ``undeleted`` are deleted at the source, without and
    with a replica respectively. The rest, in order of precedence, are ``unreadable``, ``missing``,
    ``duplicate``, ``stale`` and ``equal``. The result includes the source's current ``record`` and the
    first replica's ``record_no``.
    """
    changes = resolve_modules(
        journal.filter(col("record_id") != ""), catalog.replicated()
    )
    changes = changes.withColumnRenamed("record_id", "source_id")
    source = get_last_per_key(
        changes, RECORD_KEY, ["seq"], ["modified_at", "is_deleted", "record_json"]
    )
    replicas = filter_replicas(records, catalog).withColumnRenamed(
        "record_id", "target_id"
    )
    target = get_first_per_key(
        replicas, RECORD_KEY, ["record_no"], ["target_id", "stored"], copies=count("*")
    )
    joined = source.join(target, list(RECORD_KEY), "full").fillna({"copies": 0})

    compared_fields = array_except(
        catalog.copied_fields(), array(catalog.key_field(), lit(OWNER_FIELD))
    )
    differing_fields = array_intersect(
        map_keys(diff_fields(as_string_map("stored"), as_string_map("record"))),
        compared_fields,
    )
    has_replica = col("copies") > 0
    verdict = (
        when(col("seq").isNull(), "unknown")
        .when(col("is_deleted"), when(has_replica, UNDELETED).otherwise("gone"))
        .when(col("record").isNull(), UNREADABLE)
        .when(~has_replica, MISSING)
        .when(col("copies") > 1, DUPLICATE)
        .when(size("differing") > 0, STALE)
        .otherwise("equal")
    )
    parsed = with_objects(joined, record="record_json")
    with_diffs = with_columns_evaluated_once(
        parsed, differing=when(col("copies") == 1, sort_array(differing_fields))
    )
    return with_diffs.select(
        *RECORD_KEY,
        verdict.alias("verdict"),
        "copies",
        "target_id",
        when(verdict == STALE, array_join("differing", ",")).alias("stale_fields"),
        "record_no",
        "modified_at",
        "record",
    )


def backfill(
    records: DataFrame, verdicts: DataFrame, user: str, issuer: IdIssuer
) -> DataFrame:
    """Return the record table with missing replicas inserted, stale ones updated and undeleted ones removed."""
    verdict = col("verdict")
    catalog = issuer.catalog
    updates = with_replica_fields(
        verdicts.filter(verdict == STALE), catalog, user
    ).select("record_no", "fields")
    deletes = skew_join(
        filter_replicas(records, catalog),
        verdicts.filter(verdict == UNDELETED).select(*RECORD_KEY),
        RECORD_KEY,
        "left_semi",
    )
    changes = union_all(updates, deletes.select("record_no")).withColumns(
        {"is_replace": lit(False), "is_delete": col("fields").isNull()}
    )
    inserts = with_replica_fields(
        verdicts.filter(verdict == MISSING), catalog, user
    ).select(
        "module_name",
        new_origin("source_id").alias("origin"),
        col("modified_at").alias("created_at"),
        "fields",
    )
    return update_stored_records(records, changes).unionByName(
        build_new_records(inserts, issuer)
    )


def find_duplicate_replicas(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Find records that share a source id and compare each with the oldest, which is flagged ``is_kept``.

    Duplicate groups are identified from ids alone, and fields are fetched only for records in those groups.
    """
    replica_keys = stage(
        filter_replicas(records, catalog).select(*RECORD_KEY, "record_no")
    )
    groups = replica_keys.groupBy(*RECORD_KEY).agg(
        count("*").alias("copies"), F.min("record_no").alias("survivor_no")
    )
    duplicate_keys = stage(
        skew_join(
            replica_keys, groups.filter(col("copies") > 1), RECORD_KEY, "inner"
        ).drop("module_name")
    )
    duplicates = with_objects(
        cache(records.join(duplicate_keys, "record_no")), stored="record_json"
    )

    is_survivor = col("record_no") == col("survivor_no")
    survivors = duplicates.filter(is_survivor).select(
        "survivor_no",
        col("record_id").alias("survivor_id"),
        as_string_map("stored").alias("survivor_texts"),
    )
    diff_count = size(diff_fields(as_string_map("stored"), "survivor_texts")).alias(
        "differing_fields"
    )
    return skew_join(duplicates, survivors, ["survivor_no"], "inner").select(
        *records.columns,
        "source_id",
        "survivor_id",
        is_survivor.alias("is_kept"),
        "copies",
        diff_count,
    )


def trace_replica_lineage(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Trace replicas to their root record by following key fields that reference other target records."""
    keyed = with_source_id(
        filter_by_module(records, catalog.replicated().names), catalog
    )
    nodes = stage(keyed.select("record_no", "record_id", *RECORD_KEY))
    parents = nodes.groupBy("module_name", col("record_id").alias("source_id")).agg(
        F.min("record_no").alias("parent")
    )
    edges = skew_join(nodes, parents, RECORD_KEY, "inner").select(
        col("record_no").alias("node"), "parent"
    )
    roots = nodes.select(
        col("record_no").alias("root"),
        col("record_id").alias("root_id"),
        col("source_id").alias("origin_id"),
    )
    lineage = nodes.join(
        follow_parents(edges).withColumnRenamed("node", "record_no"), "record_no"
    )
    return skew_join(lineage, roots, ["root"]).select(
        "record_id",
        "module_name",
        "root_id",
        "depth",
        "origin_id",
        col("root").isNull().alias("in_loop"),
    )


def cluster_contacts(
    contacts: DataFrame, email_fields: Sequence[str], phone_fields: Sequence[str]
) -> DataFrame:
    """Cluster contacts that are connected through shared email addresses or phone numbers.

    Each contact is linked only to the first contact with the same value, so the edge count stays linear
    rather than quadratic, even for a switchboard number shared by millions.
    """

    def normalize_email(field_name: str) -> Column:
        lowercased = translate(
            trim(text_of("stored", field_name)),
            string.ascii_uppercase,
            string.ascii_lowercase,
        )
        return struct(lit("address").alias("kind"), lowercased.alias("value"))

    def normalize_phone(field_name: str) -> Column:
        digits = regexp_replace(text_of("stored", field_name), "[^0-9]", "")
        return struct(lit("number").alias("kind"), digits.alias("value"))

    entries = array(
        *map(normalize_email, email_fields), *map(normalize_phone, phone_fields)
    )
    parsed = with_objects(contacts, stored="record_json")
    match_keys = stage(
        parsed.select(col("record_no").alias("a"), inline(entries)).filter(
            col("value") != ""
        )
    )
    key_groups = match_keys.groupBy("kind", "value").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    edges = skew_join(
        match_keys,
        key_groups.filter(col("b") < col("last")),
        ["kind", "value"],
        "inner",
    )

    members = connected_components(edges).toDF("record_no", "cluster_no")
    cluster_sizes = members.groupBy("cluster_no").agg(
        (count("*") + 1).alias("cluster_size")
    )
    clustered = contacts.join(members, "record_no", "left").withColumn(
        "cluster_no", coalesce("cluster_no", "record_no")
    )
    with_sizes = skew_join(clustered, cluster_sizes, ["cluster_no"]).fillna(
        {"cluster_size": 1}
    )
    return with_sizes.select("record_id", "cluster_no", "cluster_size")
