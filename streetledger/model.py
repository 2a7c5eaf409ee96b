"""The data model of the address registry: table names, columns, types and keys."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetledger.plans.relational import bloom_filter, skew_join, union_all

DICTIONARY_REGION = 0

# The source data is untyped, so types are inferred from column names. The first matching rule
# applies, and the default is text.
TYPE_RULES = (
    ("date", "date"),
    ("guid|adrobjectid", "uuid"),
    ("^isa", "boolean"),
    ("name", "text"),
    ("id|level|type", "bigint"),
)

RELEASES_DDL = (
    "version_id bigint, export_date date, gar_xml_delta_url string, "
    "gar_xml_delta_local_file string, gar_xml_full_url string, gar_xml_full_local_file string"
)
SYNC_STATE_DDL = "region bigint, version_sync bigint"
CATALOG_DDL = "objectid bigint, name string, is_active boolean"
LANDED_FILES_DDL = (
    "file_name string, member string, landed_at timestamp_ntz, body string"
)
LOOKUPS_DDL = (
    "lookup_id bigint, asked_at timestamp_ntz, kind string, objectid bigint, address_format int, "
    "abbr boolean, ancestor_id bigint, query_text string, picked_objectid bigint"
)


def data_type(column: str) -> str:
    """Infer a column's logical type from its name: date, uuid, boolean, bigint or text."""
    return next(
        (type_name for pattern, type_name in TYPE_RULES if re.search(pattern, column)),
        "text",
    )


def get_spark_type(column: str) -> str:
    """Return the Spark type used to store a column."""
    logical_type = data_type(column)
    return "string" if logical_type in ("uuid", "text") else logical_type


@dataclass(frozen=True)
class Table:
    """The schema of a source table. Regional tables have a `region` column after `columns`."""

    name: str
    columns: tuple[str, ...]
    is_regional: bool = True

    @property
    def key(self) -> str:
        """The key column used to upsert rows from a delta."""
        return "objectid" if self.name == "reestr_objects" else "id"

    @property
    def takes_deltas(self) -> bool:
        """Whether a delta can be applied. A regional table without its key needs a full load."""
        return not self.is_regional or self.key in self.columns

    @property
    def stored_columns(self) -> tuple[str, ...]:
        """The stored column names, including `region` for regional tables."""
        return (*self.columns, "region") if self.is_regional else self.columns

    @property
    def ddl(self) -> str:
        """The stored schema as a Spark DDL string."""
        fields = [f"`{column}` {get_spark_type(column)}" for column in self.columns]
        return ", ".join([*fields, "region bigint"] if self.is_regional else fields)


Layout = Mapping[str, Table]

UNIT_TABLES = ("steads", "apartments", "rooms", "carplaces")
DICTIONARIES = (
    "addr_obj_types",
    "house_types",
    "apartment_types",
    "room_types",
    "param_types",
    "object_levels",
)

# Source tables with the same schema are unioned, with a `source_table` discriminator column.
TABLE_GROUPS = {"units": UNIT_TABLES, "type_words": DICTIONARIES}

_HISTORY_COLUMNS = "startdate enddate isactual isactive"
_STANDARD_COLUMNS = {
    "reestr_objects": "objectid objectguid levelid createdate updatedate isactive",
    "adm_hierarchy": "id objectid parentobjid path startdate enddate isactive",
    "addr_obj": (
        "id objectid objectguid changeid name typename level opertypeid previd nextid "
        f"updatedate {_HISTORY_COLUMNS}"
    ),
    "houses": f"id objectid housetype housenum addtype1 addnum1 addtype2 addnum2 {_HISTORY_COLUMNS}",
    "houses_params": "id objectid typeid value startdate enddate",
    **dict.fromkeys(
        UNIT_TABLES, f"id objectid aparttype roomtype number {_HISTORY_COLUMNS}"
    ),
    **dict.fromkeys(DICTIONARIES, "id level shortname name description isactive"),
}

STANDARD_LAYOUT: Layout = {
    name: Table(name, tuple(columns.split()), is_regional=name not in DICTIONARIES)
    for name, columns in _STANDARD_COLUMNS.items()
}
REGIONAL_TABLES = tuple(name for name in STANDARD_LAYOUT if name not in DICTIONARIES)


def get_standard_table(name: str) -> Table | None:
    """Return a table's standard schema. Parameter tables share one, as do hierarchy tables."""
    template_name = {"params": "houses_params", "hierarchy": "adm_hierarchy"}.get(
        name.rpartition("_")[2]
    )
    template = STANDARD_LAYOUT.get(template_name or name)
    return template and replace(template, name=name)


def fill_layout_defaults(layout: Layout) -> Layout:
    """Fill in the standard schema for tables that are missing or had no columns in the sample."""
    tables = {
        name: table if table.columns else get_standard_table(name) or table
        for name, table in layout.items()
    }
    return {**STANDARD_LAYOUT, **tables}


class Registry:
    """A snapshot of the registry, exposed as the seven DataFrames that the operators use.

    Tables are loaded lazily: `load` is called with a table's name on first access, so a job only
    opens the tables it reads.
    """

    def __init__(self, load: Callable[[str], DataFrame]):
        self.table = cache(load)

    @classmethod
    def from_source_tables(cls, read: Callable[[str], DataFrame]) -> Registry:
        """Build a registry from the fifteen source tables, filling missing columns with null."""

        def read_conformed(name: str) -> DataFrame:
            df = read(name)
            expected_columns = STANDARD_LAYOUT[name].stored_columns
            missing = [
                column for column in expected_columns if column not in df.columns
            ]
            nulls = {
                column: F.lit(None).cast(get_spark_type(column)) for column in missing
            }
            return df.withColumns(nulls).select(*expected_columns)

        def load(name: str) -> DataFrame:
            if name not in TABLE_GROUPS:
                return read_conformed(name)
            return union_all(
                read_conformed(source).withColumn("source_table", F.lit(source))
                for source in TABLE_GROUPS[name]
            )

        return cls(load)

    @property
    def objects(self) -> DataFrame:
        """One entry per object, with its level and GUID."""
        return self.table("reestr_objects")

    @property
    def edges(self) -> DataFrame:
        """Child-to-parent edges, with their history."""
        return self.table("adm_hierarchy")

    @property
    def places(self) -> DataFrame:
        """Records of regions, districts, towns and streets."""
        return self.table("addr_obj")

    @property
    def houses(self) -> DataFrame:
        """Records of buildings."""
        return self.table("houses")

    @property
    def units(self) -> DataFrame:
        """Records of land plots, apartments, rooms and parking spaces."""
        return self.table("units")

    @property
    def params(self) -> DataFrame:
        """Building parameters, with their validity periods."""
        return self.table("houses_params")

    @property
    def type_words(self) -> DataFrame:
        """The union of all dictionary (lookup) tables."""
        return self.table("type_words")

    def source_table(self, name: str) -> DataFrame:
        """Return the rows of a single source table."""
        columns = STANDARD_LAYOUT[name].stored_columns
        for group, sources in TABLE_GROUPS.items():
            if name in sources:
                return (
                    self.table(group)
                    .filter(F.col("source_table") == name)
                    .select(*columns)
                )
        return self.table(name).select(*columns)

    def only(self, objectids: DataFrame, sieved: bool = False) -> Registry:
        """Return the registry filtered to the given objects, leaving dictionaries unfiltered.

        If `sieved`, a Bloom filter is applied first to avoid shuffling the other rows, even when
        there are too many ids to broadcast.
        """

        def load(name: str) -> DataFrame:
            df = self.table(name)
            if "objectid" not in df.columns:
                return df
            df = bloom_filter(df, objectids, "objectid") if sieved else df
            return skew_join(df, objectids, "objectid", "left_semi")

        return Registry(load)

    def sieved(self, objectids: DataFrame) -> Registry:
        """Like `only`, but with just a Bloom filter: no shuffle, but a few false positives remain.

        This is sufficient when the rows are later joined to those objects anyway.
        """

        def load(name: str) -> DataFrame:
            df = self.table(name)
            return (
                bloom_filter(df, objectids, "objectid")
                if "objectid" in df.columns
                else df
            )

        return Registry(load)

    def as_of(self, as_of_date: date) -> Registry:
        """Return a point-in-time view in which records valid on `as_of_date` are active.

        Entries in `objects` have no validity period, so all of them are treated as active.
        """
        is_effective = (F.col("startdate") <= as_of_date) & (
            F.col("enddate") > as_of_date
        )
        active_flags = dict.fromkeys(
            ("adm_hierarchy", "addr_obj", "houses", "units"), is_effective
        )
        active_flags["reestr_objects"] = F.lit(True)

        def load(name: str) -> DataFrame:
            df = self.table(name)
            return (
                df.withColumn("isactive", active_flags[name])
                if name in active_flags
                else df
            )

        return Registry(load)
