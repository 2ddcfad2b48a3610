"""Module metadata and replication settings for the source and target applications.

The catalog is treated as configuration: it is loaded once, checked against a size limit and embedded
in query plans as literals, so module lookups do not require a join.
"""

import warnings
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    map_from_entries,
    struct,
    when,
)

from syncline.functions.ids import id_prefix
from syncline.functions.json_values import ColumnOrName, as_column, typed_literal
from syncline.sources.tables import read_table

MAX_MODULES = 2_000


class KeyFieldConflict(UserWarning):
    """A copied field is also the key field, so the source id overwrites the copied value."""


@dataclass(frozen=True)
class Module:
    """A named table of records. A module is replicated if it has a ``key_field``, which stores the source id."""

    name: str
    id_prefix: str
    field_names: tuple[str, ...] = ()
    copied_fields: tuple[str, ...] = ()
    key_field: str | None = None

    @property
    def storable_fields(self) -> tuple[str, ...]:
        return tuple(name for name in self.field_names if name != "id")


class Catalog:
    """A collection of uniquely named modules. Resolving ids raises an error if two modules share a prefix."""

    def __init__(self, modules: Iterable[Module]):
        self._modules = sorted(modules, key=lambda module: module.name)
        _validate_unique("module", self.names)

    @classmethod
    def from_settings(cls, settings: DataFrame) -> "Catalog":
        rows = settings.limit(MAX_MODULES + 1).collect()
        if len(rows) > MAX_MODULES:
            raise ValueError(
                f"module settings are configuration and may have at most {MAX_MODULES} rows"
            )
        return cls(
            Module(
                name=row.module_name,
                id_prefix=row.id_prefix,
                field_names=_distinct_names(row.field_names),
                copied_fields=_distinct_names(row.copied_fields),
                key_field=row.key_fields[0] if row.key_fields else None,
            )
            for row in rows
        )

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Catalog":
        return cls.from_settings(read_table(spark, data_dir, "module_settings"))

    def __iter__(self) -> Iterator[Module]:
        return iter(self._modules)

    def __getitem__(self, name: str) -> Module:
        for module in self:
            if module.name == name:
                return module
        raise ValueError(f"unknown module {name!r}; the catalog has {self.names}")

    @property
    def names(self) -> list[str]:
        return [module.name for module in self]

    def only(self, names: Iterable[str]) -> "Catalog":
        """Filter the catalog to ``names``. Subscriptions may list unknown modules, which are skipped with a warning."""
        requested_names = set(names)
        if unknown_names := sorted(requested_names.difference(self.names)):
            warnings.warn(
                f"the catalog does not describe {unknown_names}", stacklevel=2
            )
        return Catalog(module for module in self if module.name in requested_names)

    def replicated(self) -> "Catalog":
        return Catalog(module for module in self if module.key_field is not None)

    def replicating(
        self, name: str, copied_fields: Sequence[str], key_field: str
    ) -> "Catalog":
        """Return a copy of the catalog with replication enabled or updated for one module."""
        updated_module = replace(
            self[name],
            copied_fields=_distinct_names(copied_fields),
            key_field=key_field,
        )
        return Catalog(
            updated_module if module.name == name else module for module in self
        )

    def with_replication(self, settings: Mapping) -> "Catalog":
        """Return a copy of the catalog with its entire replication config replaced by parsed JSON settings.

        The format is ``{"modules": {name: {"fieldsConsiderate": [copied, ...], "fieldsDoQuery": [key, ...]}}}``.
        Only the first key field is used.
        """
        catalog = Catalog(
            replace(module, copied_fields=(), key_field=None) for module in self
        )
        for name, module_config in settings["modules"].items():
            catalog = catalog.replicating(
                name,
                module_config["fieldsConsiderate"],
                module_config["fieldsDoQuery"][0],
            )
        return catalog

    def warn_about_key_clashes(self) -> None:
        for module in self:
            if module.key_field in module.copied_fields:
                message = f"{module.name}.{module.key_field} is copied, but the source id will overwrite it"
                warnings.warn(message, KeyFieldConflict, stacklevel=2)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one ``(id_prefix, module_name)`` row per module."""
        return spark.range(0, 1, 1, 1).select(
            explode(self._names_by_prefix()).alias("id_prefix", "module_name")
        )

    def module_of(self, record_id: ColumnOrName) -> Column:
        """Return the module name for a record id, or null if its prefix is unknown."""
        return self._names_by_prefix()[id_prefix(record_id)]

    def describes(self, module: ColumnOrName = "module_name") -> Column:
        return self.id_prefix(module).isNotNull()

    def id_prefix(self, module: ColumnOrName = "module_name") -> Column:
        return self._lookup("id_prefix", "string", module)

    def key_field(self, module: ColumnOrName = "module_name") -> Column:
        return self._lookup("key_field", "string", module)

    def field_names(self, module: ColumnOrName = "module_name") -> Column:
        return self._lookup("field_names", "array<string>", module)

    def storable_fields(self, module: ColumnOrName = "module_name") -> Column:
        return self._lookup("storable_fields", "array<string>", module)

    def copied_fields(self, module: ColumnOrName = "module_name") -> Column:
        return self._lookup("copied_fields", "array<string>", module)

    def _names_by_prefix(self) -> Column:
        _validate_unique("id prefix", (module.id_prefix for module in self))
        return typed_literal(
            {module.id_prefix: module.name for module in self}, "map<string,string>"
        )

    def _lookup(self, attribute: str, data_type: str, module: ColumnOrName) -> Column:
        values_by_module = {entry.name: getattr(entry, attribute) for entry in self}
        return typed_literal(values_by_module, f"map<string,{data_type}>")[
            as_column(module)
        ]


@dataclass(frozen=True)
class Prefixes:
    """Lookup from id prefix to module name, used for change capture. A module may have multiple prefixes."""

    names: Column

    @classmethod
    def described(
        cls, catalogs: DataFrame, poller: str, modules: Sequence[str]
    ) -> "Prefixes":
        """Load the prefixes of one source's ``modules`` from the table written by ``describe_catalog``."""
        source_row = prefixes_by_source(
            catalogs.filter(col("poller") == poller), modules
        ).first()
        if source_row is None:
            raise ValueError(f"no catalog describes the source {poller!r}")
        return cls(typed_literal(source_row.prefixes, "map<string,string>"))

    def module_of(self, record_id: ColumnOrName) -> Column:
        return self.names[id_prefix(record_id)]


def prefixes_by_source(catalogs: DataFrame, modules: Sequence[str]) -> DataFrame:
    """Build a ``prefixes`` map of ``modules`` for each ``poller``. Its size is bounded by one source response."""
    entry = when(col("module_name").isin(*modules), struct("id_prefix", "module_name"))
    return catalogs.groupBy("poller").agg(
        map_from_entries(collect_list(entry)).alias("prefixes")
    )


def _distinct_names(names: Iterable[str | None] | None) -> tuple[str, ...]:
    return tuple(dict.fromkeys(name for name in names or () if name is not None))


def _validate_unique(label: str, values: Iterable[str]) -> None:
    if duplicates := sorted(
        value for value, count in Counter(values).items() if count > 1
    ):
        raise ValueError(f"the catalog describes the same {label} twice: {duplicates}")
