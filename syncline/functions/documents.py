"""Flatten and patch nested JSON documents of any depth.

A *node* is a member of the document or of a nested object, identified by its ``path``. Arrays are
treated as leaves. An *edit* is the net effect of all patches on one path: ``json`` is the latest value
(null for an object), ``op_no`` is the operation that wrote it, and ``cut_no`` is the latest operation
that wrote a non-object value to the path, removing all of its descendants.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    flatten,
    get,
    greatest,
    inline,
    lit,
    map_entries,
    regexp_replace,
    repeat,
    replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)

from syncline.functions.arrays import count_at_most
from syncline.functions.json_values import (
    ColumnOrName,
    as_column,
    field_count,
    as_variant_map,
    is_object,
    quote_json_string,
    text_of,
    with_columns_evaluated_once,
    with_documents,
)

EDITS_TYPE = "array<struct<path:array<string>,op_no:bigint,cut_no:bigint,json:string>>"

_NODES_TYPE = "array<struct<path:array<string>,value:variant>>"


def flatten_document(document: ColumnOrName, raw_json: ColumnOrName) -> Column:
    """Flatten a parsed document into ``(path, value)`` nodes. ``raw_json`` determines the traversal depth."""

    def get_children(node: Column) -> Column:
        def make_child(entry: Column) -> Column:
            return struct(
                array_append(node["path"], entry["key"]).alias("path"),
                entry["value"].alias("value"),
            )

        return coalesce(
            transform(map_entries(as_variant_map(node["value"])), make_child), array()
        )

    def append_next_level(levels: Column, _: Column) -> Column:
        current_level = element_at(levels, -1)
        expanded_levels = array_append(
            levels, flatten(transform(current_level, get_children))
        )
        return when(size(current_level) > 0, expanded_levels).otherwise(levels)

    root = array(
        struct(array().alias("path"), as_column(document).alias("value"))
    ).cast(_NODES_TYPE)
    return aggregate(
        array_repeat(lit(0), _nesting_depth(raw_json)),
        array(root),
        append_next_level,
        lambda levels: flatten(F.slice(levels, 2, size(levels))),
    )


def explode_leaves(documents: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per leaf node with ``columns``, ``leaf_path`` (a JSON Pointer) and ``leaf_value`` (a string)."""
    parsed = with_documents(documents, document="doc_json")
    nodes = parsed.select("*", inline(flatten_document("document", "doc_json")))
    escaped_segments = transform(
        "path",
        lambda name: replace(replace(name, lit("~"), lit("~0")), lit("/"), lit("~1")),
    )
    pointer = concat(lit("/"), array_join(escaped_segments, "/"))
    leaves = nodes.filter(coalesce(field_count("value"), lit(0)) == 0)
    return leaves.select(
        *columns, pointer.alias("leaf_path"), text_of("value").alias("leaf_value")
    )


def document_to_edits(
    document: ColumnOrName, raw_json: ColumnOrName, op_no: Column
) -> Column:
    """Convert a parsed document into the edits equivalent to writing it in full at ``op_no``."""

    def node_to_edit(node: Column) -> Column:
        non_object = ~is_object(node["value"])
        return struct(
            node["path"],
            op_no,
            when(non_object, op_no),
            when(non_object, to_json(node["value"])),
        )

    return transform(flatten_document(document, raw_json), node_to_edit).cast(
        EDITS_TYPE
    )


def apply_edits(documents: DataFrame, base_op_no: Column | None = None) -> DataFrame:
    """Merge each row's ``edits`` into its ``doc_json``. Rows where either is null are unchanged.

    ``base_op_no`` is the operation that wrote ``doc_json``; by default, the document predates all edits.
    A ``doc_json`` that is not a JSON object is treated as an empty object.
    """
    is_edited = col("edits").isNotNull() & col("doc_json").isNotNull()
    parsed = with_documents(documents, _stored=when(is_edited, col("doc_json")))
    # Sorting by path puts each node directly before its descendants, and a stored node before its edit.
    all_edits = sort_array(
        concat(
            document_to_edits("_stored", "doc_json", lit(base_op_no).cast("bigint")),
            "edits",
        )
    )
    rows = with_columns_evaluated_once(parsed, _both=when(is_edited, all_edits))

    latest_edits = F.filter(
        "_both",
        lambda node, i: ~_next_node("_both", i)["path"].eqNullSafe(node["path"]),
    )
    overwrites = F.filter(
        "_both",
        lambda node, i: node["cut_no"].isNotNull()
        & _is_descendant(_next_node("_both", i), node),
    )
    rows = with_columns_evaluated_once(
        rows,
        _last=latest_edits,
        _cut_paths=overwrites["path"],
        _cut_numbers=overwrites["cut_no"],
    )
    rows = with_columns_evaluated_once(
        rows,
        _nodes=F.filter(
            "_last",
            lambda node: ~_is_overwritten_by_ancestor(
                node, "_cut_paths", "_cut_numbers"
            ),
        ),
    )
    return rows.withColumn(
        "doc_json", coalesce(_nodes_to_json("_nodes"), "doc_json")
    ).select(*documents.columns)


def _nesting_depth(raw_json: ColumnOrName) -> Column:
    """Return the nesting depth of braces outside strings, computed as the maximum prefix sum with a right fold."""
    braces = regexp_replace(raw_json, r'"(?:[^"\\]++|\\.)*+"|[^"{}]++', "")
    return aggregate(
        split(reverse(braces), ""),
        lit(0),
        lambda max_depth, brace: greatest(
            max_depth + when(brace == "{", 1).otherwise(-1), lit(0)
        ),
    )


def _next_node(nodes: str, index: Column) -> Column:
    return get(nodes, index + 1)


def _is_descendant(node: Column, ancestor: Column) -> Column:
    depth = size(ancestor["path"])
    return (size(node["path"]) > depth) & (
        F.slice(node["path"], 1, depth) == ancestor["path"]
    )


def _is_overwritten_by_ancestor(
    node: Column, overwrite_paths: str, overwrite_op_nos: str
) -> Column:
    """Check whether any ancestor was overwritten with a non-object value after the node was written."""

    def is_overwritten_at_depth(depth: Column) -> Column:
        ancestor_path = F.slice(node["path"], 1, depth)

        def overwrites_node(index: Column) -> Column:
            is_later = node["op_no"].isNull() | (
                node["op_no"] < get(overwrite_op_nos, index)
            )
            return get(overwrite_paths, index).eqNullSafe(ancestor_path) & is_later

        return exists(
            array(count_at_most(col(overwrite_paths), ancestor_path) - 1),
            overwrites_node,
        )

    depth = size(node["path"])
    return (
        (size(overwrite_paths) > 0)
        & (depth > 1)
        & exists(sequence(lit(1), depth - 1), is_overwritten_at_depth)
    )


def _nodes_to_json(nodes: str) -> Column:
    """Serialize sorted nodes as a JSON object. The next node's depth determines how many objects to close."""

    def serialize_node(node: Column, index: Column) -> Column:
        depth = size(node["path"])
        next_depth = array_size(_next_node(nodes, index)["path"])
        open_objects = depth + node["json"].isNull().cast("int")
        return concat(
            quote_json_string(element_at(node["path"], -1)),
            lit(":"),
            coalesce(node["json"], lit("{")),
            repeat(lit("}"), open_objects - coalesce(next_depth, lit(1))),
            when(next_depth <= depth, ",").otherwise(""),
        )

    return concat(lit("{"), array_join(transform(nodes, serialize_node), ""), lit("}"))
