"""Helpers for the target's record table.

A record has a unique ``record_no``, a ``record_id``, a ``module_name``, ``created_at`` and its fields
in ``record_json``. A record created by one of these jobs also has an ``origin``, which identifies the
change, command or request that created it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    lit,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from syncline.catalog import Catalog
from syncline.functions.fields import filter_fields
from syncline.functions.ids import make_id
from syncline.functions.json_values import (
    ColumnOrName,
    as_column,
    typed_literal,
    as_variant_map,
    text_of,
    as_string_map,
    with_objects,
)
from syncline.functions.times import from_epoch, to_epoch

RECORD_COLUMNS = (
    "record_no",
    "record_id",
    "module_name",
    "created_at",
    "record_json",
    "origin",
)
RECORD_ID_COLUMNS = ("module_name", "record_id")

# Generated numbers start far above manually assigned ones, so a mistyped id never matches a new record.
FIRST_GENERATED_NUMBER = 10**15
_NUMBER_CEILING = 2**62
_LANES = 2**16
_DIGEST_SEPARATOR = "#content="


def select_record_columns(target: DataFrame) -> DataFrame:
    """Select the record columns, adding a null ``origin`` if that column is missing."""
    if "origin" not in target.columns:
        target = target.withColumn("origin", lit(None).cast("string"))
    return target.select(*RECORD_COLUMNS)


def filter_by_module(records: DataFrame, modules: Sequence[str]) -> DataFrame:
    return records.filter(col("module_name").isin(*modules))


def new_origin(event_id: ColumnOrName) -> Column:
    return concat(lit("new:"), as_column(event_id).cast("string"))


def origin_with_digest(event_id: ColumnOrName, *columns: str) -> Column:
    """Build an origin ending in a digest of ``columns``, to distinguish events from different logs with the same id."""
    return concat(
        new_origin(event_id),
        lit(_DIGEST_SEPARATOR),
        sha2(to_json(array(*columns)), 256).substr(1, 32),
    )


def record_ref() -> Column:
    """Return a stable record reference that does not depend on the generated record number."""
    base_origin = regexp_replace("origin", rf"{_DIGEST_SEPARATOR}[0-9a-f]{{32}}\z", "")
    return coalesce(base_origin, "record_id").alias("record_ref")


def with_source_id(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``source_id`` (the key field as a string) and the parsed ``stored`` record.

    Records of modules that are not replicated are not parsed; both columns are null for them.
    """
    parsed = with_objects(
        records, stored=when(catalog.key_field().isNotNull(), col("record_json"))
    )
    return parsed.withColumn(
        "source_id", text_of(as_variant_map("stored")[catalog.key_field()])
    )


def filter_replicas(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the records that replicate a source record, with their non-empty ``source_id``."""
    return with_source_id(
        filter_by_module(records, catalog.replicated().names), catalog
    ).filter(col("source_id") != "")


def explode_fields(records: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Explode records into one row per field, with ``columns``, ``field_name`` and a string ``field_value``."""
    parsed = with_objects(records, stored="record_json")
    return parsed.select(
        *columns, explode(as_string_map("stored")).alias("field_name", "field_value")
    )


def explode_non_null_fields(records: DataFrame) -> DataFrame:
    """Return ``module_name, record_ref, field_name, field_value`` for every non-null field."""
    return explode_fields(records, "module_name", record_ref()).filter(
        col("field_value").isNotNull()
    )


def collect_search_fields(searches: DataFrame) -> dict[str, list[str]]:
    """Collect the distinct ``field_name`` values per ``module_name`` from validated searches.

    Validation only allows fields in the catalog, which bounds the size of the result.
    """
    rows = searches.groupBy("module_name").agg(collect_set("field_name")).collect()
    return {module: sorted(field_names) for module, field_names in rows}


def build_field_entries(
    records: DataFrame,
    search_fields: Mapping[str, Sequence[str]],
    *columns: ColumnOrName,
) -> DataFrame:
    """Return ``columns``, ``module_name``, ``field_name`` and ``text`` for each non-empty search field."""
    field_names = typed_literal(search_fields, "map<string,array<string>>")[
        col("module_name")
    ]
    parsed = with_objects(
        filter_by_module(records, list(search_fields)), stored="record_json"
    )
    exploded_fields = explode(
        filter_fields(as_variant_map("stored"), field_names)
    ).alias("field_name", "text")
    entries = parsed.select(*columns, "module_name", exploded_fields)
    return entries.withColumn("text", text_of("text")).filter(col("text") != "")


def record_number_watermark() -> Column:
    """Return a high-water mark above which generated numbers cannot collide with this record's number or id."""
    numbers = col("record_no"), substring_index("record_id", "x", -1).try_cast("bigint")
    return greatest(
        lit(FIRST_GENERATED_NUMBER),
        *(when(number < _NUMBER_CEILING, number) for number in numbers),
    )


@dataclass(frozen=True)
class IdIssuer:
    """Generates record numbers above ``after``. The same records get the same numbers on a retry."""

    catalog: Catalog
    after: int = FIRST_GENERATED_NUMBER
    latest_creation: int = 0

    @classmethod
    def above(cls, records: DataFrame, catalog: Catalog) -> "IdIssuer":
        """Create an issuer whose numbers and ids do not collide with any in ``records``."""
        latest = coalesce(to_epoch(F.max("created_at"), unit=1), lit(0))
        return cls(
            catalog,
            *records.agg(
                coalesce(F.max(record_number_watermark()), lit(FIRST_GENERATED_NUMBER)),
                latest,
            ).first(),
        )

    @classmethod
    def after_mark(cls, watermark: int | None, catalog: Catalog) -> "IdIssuer":
        """Create an issuer from a table's maximum ``record_number_watermark``. Pass None if it never had any rows."""
        return cls(catalog, watermark or FIRST_GENERATED_NUMBER)

    def issue(self, new_records: DataFrame) -> DataFrame:
        """Add ``record_no`` and ``record_id`` to rows that are unique by ``module_name`` and ``origin``.

        Rows are hashed into buckets and ranked within each. Bucket ``i`` uses the offsets equal to ``i``
        modulo the bucket count, which avoids a global sort. Rows without ``created_at`` default to the
        table's latest creation time, which, unlike the current time, is deterministic across retries.
        """
        bucket = pmod(xxhash64("origin"), lit(_LANES))
        rank = row_number().over(
            Window.partitionBy(bucket).orderBy("module_name", "origin")
        )
        created_at = from_epoch(self.latest_creation, unit=1)
        if "created_at" in new_records.columns:
            created_at = coalesce("created_at", created_at)
        numbered = new_records.withColumn(
            "record_no", self.after + rank.cast("bigint") * _LANES + bucket
        )
        return numbered.withColumns(
            {
                "record_id": make_id(self.catalog.id_prefix(), "record_no"),
                "created_at": created_at,
            }
        )
