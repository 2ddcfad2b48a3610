"""Resolve get requests: a record matches if its id or the requested field equals the lookup value.

Joining on that ``OR`` condition would compare every request with every record. Instead, each request
produces two probes, each record produces an index entry per searchable value, and a single equi-join
matches them.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    bool_or,
    col,
    explode,
    lit,
    struct,
    when,
)

from syncline.functions.json_values import ColumnOrName, as_column
from syncline.operators.joins import skew_join
from syncline.operators.records import (
    build_field_entries,
    filter_by_module,
    collect_search_fields,
)
from syncline.operators.timelines import match_spans

# A valid request never has an empty field name, so it serves as the sentinel for lookups by record id.
BY_ID = ""
_PROBE_COLUMNS = ("module_name", "field_name", "text")

# Returns a DataFrame containing every stored record that matches a probe, or all records when passed None.
RecordReader = Callable[[DataFrame | None], DataFrame]


def find_records(
    requests: DataFrame,
    records: DataFrame,
    id_cols: Sequence[str],
    *,
    dated: bool = False
) -> DataFrame:
    """Return one row per valid request and matching record, with the request's ``id_cols``, ``by_id`` and the record.

    With ``dated``, the record's ``created_at`` must also equal the request's ``asked_at``.
    """
    time_cols = ["created_at"] if dated else []
    probes = build_request_probes(
        requests.withColumnRenamed("asked_at", "created_at"), *id_cols, *time_cols
    )
    search_fields = _collect_request_search_fields(requests)
    matches = skew_join(
        probes,
        _build_index_entries(records, search_fields, "record_no", *time_cols),
        [*_PROBE_COLUMNS, *time_cols],
        "inner",
    )
    matched_keys = matches.select(
        *id_cols, "record_no", (col("field_name") == BY_ID).alias("by_id")
    )
    return skew_join(
        matched_keys,
        filter_by_module(records, list(search_fields)),
        ["record_no"],
        "inner",
    )


def find_stored_records(
    requests: DataFrame, records: DataFrame, search_fields: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Like ``find_versions``, but for records that do not change while the requests are served."""
    probes = build_request_probes(requests, "at", struct("asked_at").alias("when"))
    time_keys = array_distinct(array(lit(None), "created_at"))
    entries = _build_index_entries(
        records, search_fields, "record_no", "created_at"
    ).withColumn("asked_at", explode(time_keys))
    matches = skew_join(
        probes,
        entries.withColumn("when", struct("asked_at")),
        [*_PROBE_COLUMNS, "when"],
        "inner",
    )
    return skew_join(matches.select("at", "record_no"), records, ["record_no"], "inner")


def find_versions(
    requests: DataFrame, versions: DataFrame, search_fields: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per valid request and matching record version, as of the request's position ``at``.

    ``versions`` are records that were current between the positions ``opens`` and ``closes``. The
    result has ``at`` and their columns. ``search_fields`` maps each module to the requested fields.
    """
    versions = filter_by_module(versions, list(search_fields)).withColumn(
        "span", struct("record_no", "opens")
    )
    # The requested timestamp is part of the join key. Wrapping it in a struct makes the comparison null-safe.
    probes = build_request_probes(requests, "at", struct("asked_at").alias("when"))
    is_dated = col("when.asked_at").isNotNull()
    probe_keys = probes.groupBy(*_PROBE_COLUMNS).agg(
        bool_and(is_dated).alias("all_dated"), bool_or(is_dated).alias("any_dated")
    )

    entries = _build_index_entries(
        versions, search_fields, "span", "opens", "closes", "created_at"
    )
    spans = (
        skew_join(entries, probe_keys, _PROBE_COLUMNS, "inner")
        .withColumn(
            "is_dated", explode(array_distinct(array("all_dated", "any_dated")))
        )
        .withColumn(
            "when", struct(when(col("is_dated"), col("created_at")).alias("asked_at"))
        )
    )
    matches = match_spans(probes, spans, [*_PROBE_COLUMNS, "when"]).select("at", "span")
    return skew_join(matches, versions, ["span"], "inner").drop("span")


def build_request_probes(requests: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Build an id probe and a field probe per request, with ``columns``, ``module_name``, ``field_name`` and ``text``."""
    return requests.select(
        *columns,
        col("table_name").alias("module_name"),
        explode(array(lit(BY_ID), "field_name")).alias("field_name"),
        col("name_or_id").alias("text"),
    )


def build_field_probes(
    rows: DataFrame, module: ColumnOrName, field_name: str, value: ColumnOrName
) -> DataFrame:
    """Build one probe per row for the module's records whose field (or id, for ``BY_ID``) equals ``value``."""
    null_timestamp = lit(None).cast("timestamp_ntz")
    return rows.select(
        as_column(module), lit(field_name), as_column(value), null_timestamp
    ).toDF(*_PROBE_COLUMNS, "asked_at")


def _collect_request_search_fields(requests: DataFrame) -> dict[str, list[str]]:
    return collect_search_fields(
        requests.select(col("table_name").alias("module_name"), "field_name")
    )


def _build_index_entries(
    records: DataFrame, search_fields: Mapping[str, Sequence[str]], *columns: str
) -> DataFrame:
    """Index records by id and search field. Field values equal to the id are skipped to avoid duplicate matches."""
    by_id = filter_by_module(records, list(search_fields)).select(
        *columns,
        "module_name",
        lit(BY_ID).alias("field_name"),
        col("record_id").alias("text"),
    )
    by_field = build_field_entries(
        records, search_fields, *columns, "record_id"
    ).filter(col("text") != col("record_id"))
    return by_id.unionByName(by_field.drop("record_id"))
