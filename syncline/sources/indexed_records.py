"""Target records with an inverted index for efficient lookups by any field.

The index has one row per non-empty field of each record. Its *term* is a hash of the module, field
name and field value. A hash collision only costs an extra read, since callers compare the actual
values of the returned records. Each row also stores the record's creation time, so a dated lookup
on a common value fetches only the records created at that time.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    explode,
    lit,
    map_entries,
    transform,
    xxhash64,
)

from syncline.functions.json_values import (
    ColumnOrName,
    as_string_map,
    with_columns_evaluated_once,
    with_objects,
)
from syncline.operators.joins import skew_join
from syncline.operators.lookups import BY_ID
from syncline.operators.records import (
    RECORD_ID_COLUMNS,
    select_record_columns,
    record_number_watermark,
)
from syncline.sources.keyed_tables import KeyedTable
from syncline.sources.tables import SCHEMAS
from syncline.workspace import cache, stage, write_concurrently

INDEX_SCHEMA = "term bigint, record_no bigint, module_name string, record_id string, created_at timestamp_ntz"
_POINTER_COLUMNS = ("record_no", *RECORD_ID_COLUMNS, "created_at")
_TYPICAL_FIELD_COUNT = 8


class IndexedRecords:
    """A record table and its index under ``path``. Records marked ``is_hidden`` are stored but never returned.

    Both tables are versioned by batch ID and read as of the start of a batch, so a crash between
    the two writes requires no repair.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SCHEMAS['target_records']}, is_hidden boolean"
        self.table = KeyedTable(
            spark,
            f"{path}/target_records",
            schema,
            ["record_no"],
            RECORD_ID_COLUMNS,
            record_number_watermark(),
        )
        self.index = KeyedTable(
            spark, f"{path}/field_index", INDEX_SCHEMA, ["term", "record_no"], ["term"]
        )

    def seed(self, records: DataFrame) -> None:
        """Write and index the initial records, unless both tables are already seeded."""
        if self.table.is_seeded() and self.index.is_seeded():
            return
        n_records = records.count()
        parsed = with_objects(records, stored="record_json")
        fields = parsed.select(
            explode(as_string_map("stored")).alias("field_name", "text"),
            *_POINTER_COLUMNS,
        )
        entries = fields.filter(col("text") != "").select(
            _hash_term("field_name", "text").alias("term"), *_POINTER_COLUMNS
        )
        write_concurrently(
            partial(self.table.seed, records, n_records),
            partial(self.index.seed, entries, _TYPICAL_FIELD_COUNT * n_records),
        )

    def read(self, batch_id: int) -> DataFrame:
        """Return all visible records as of the start of the batch."""
        return _filter_visible_records(self.table.read(batch_id))

    def find(self, batch_id: int, probes: DataFrame) -> DataFrame:
        """Return the records matching any probe as of the start of the batch. May include false positives.

        Each probe has a ``module_name``, a ``text`` value, and the ``field_name`` to match it against (``BY_ID``
        for an ID lookup). A non-null ``asked_at`` specifies the required creation time.
        """
        is_by_id = col("field_name") == BY_ID
        # xxhash64 ignores nulls, so an undated probe has the same hash as its term alone.
        lookup_keys = probes.filter(~is_by_id).withColumn(
            "term", _hash_term("field_name", "text")
        )
        lookup_keys = stage(
            lookup_keys.select(
                "term", xxhash64("term", "asked_at").alias("timed")
            ).distinct()
        )
        join_keys = explode(array(xxhash64("term"), xxhash64("term", "created_at")))
        entries = self.index.read(batch_id, matching=lookup_keys).withColumn(
            "timed", join_keys
        )
        index_matches = skew_join(
            entries, lookup_keys.select("timed"), ["timed"], "left_semi"
        ).select(*RECORD_ID_COLUMNS)
        record_keys = cache(
            index_matches.union(
                probes.filter(is_by_id).select("module_name", "text")
            ).distinct()
        )
        return _filter_visible_records(self.table.read(batch_id, matching=record_keys))

    def writes(
        self, batch_id: int, changed: DataFrame, previous: DataFrame, about: int
    ) -> list[Callable[[], None]]:
        """Return two independent callables that upsert the ``changed`` records and update the index.

        ``about`` is the estimated number of changed records. ``previous`` must include the stored state of
        those that already exist. Index entries are written only for fields whose value changed.
        """

        def update_index() -> None:
            joined = changed.join(
                previous.select("record_no", col("record_json").alias("was")),
                "record_no",
                "left",
            )
            parsed = with_objects(joined, now="record_json", before="was")
            with_terms = with_columns_evaluated_once(
                parsed, new=_index_terms("now"), old=_index_terms("before")
            )
            changed_terms = concat(
                array_except("new", "old"), array_except("old", "new")
            )
            entries = with_terms.select(
                explode(changed_terms).alias("term"), *_POINTER_COLUMNS, "old"
            )
            self.index.commit(
                batch_id,
                entries,
                array_contains("old", col("term")),
                _TYPICAL_FIELD_COUNT * about,
            )

        visible_records = changed.withColumn("is_hidden", lit(False))
        return [
            partial(self.table.commit, batch_id, visible_records, about=about),
            update_index,
        ]


def _filter_visible_records(df: DataFrame) -> DataFrame:
    return select_record_columns(df.filter(~col("is_hidden")))


def _hash_term(field_name: ColumnOrName, field_value: ColumnOrName) -> Column:
    return xxhash64("module_name", field_name, field_value)


def _index_terms(record_column: str) -> Column:
    """Return the distinct index terms of a parsed record, or an empty array if it is null."""
    non_empty_fields = F.filter(
        map_entries(as_string_map(record_column)), lambda entry: entry["value"] != ""
    )
    terms = array_distinct(
        transform(
            non_empty_fields, lambda entry: _hash_term(entry["key"], entry["value"])
        )
    )
    return coalesce(terms, array().cast("array<bigint>"))
