"""The store: a directory holding the local copy of the registry and its control tables.

    tables/<name>/region=<code>/   a data table; dictionary tables only have region 0
    control/<name>/<revision>/     a control table, such as releases or sync_state

Control tables are never overwritten. Each save adds a single-file revision and readers use the
latest complete one, so a crash cannot lose the watermarks. A store supports one writer at a time.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streetledger import files
from streetledger.model import (
    DICTIONARY_REGION,
    RELEASES_DDL,
    STANDARD_LAYOUT,
    SYNC_STATE_DDL,
    Layout,
    Registry,
    Table,
    fill_layout_defaults,
    data_type,
)
from streetledger.operators.members import DEFAULT_SKIP
from streetledger.operators.schema import SCHEMA_DDL
from streetledger.plans.scratch import materialize_small
from streetledger.sources.parquet import RegionalTable, create_empty_df

CONTROL_TABLES = {
    "schema": SCHEMA_DDL,
    "releases": RELEASES_DDL,
    "sync_state": SYNC_STATE_DDL,
    "skip": "name_part string",
    "served": f"{SYNC_STATE_DDL}, folder string",
}

# Table and column names come from downloaded files and are interpolated into paths and SQL.
SAFE_NAME = re.compile(r"[a-z][a-z0-9_]*")


def schema_to_layout(schema_df: DataFrame) -> Layout:
    """Build a layout from schema rows, dropping tables and columns with unsafe names."""
    columns, is_regional = {}, {}
    for row in sorted(
        schema_df.collect(), key=lambda row: (row.table_name, row.position)
    ):
        is_regional[row.table_name] = row.is_regional
        column_names = columns.setdefault(row.table_name, {})
        if row.column_name != "region" and SAFE_NAME.fullmatch(row.column_name):
            column_names[row.column_name] = None
    tables = [Table(name, tuple(columns[name]), is_regional[name]) for name in columns]
    return {table.name: table for table in tables if SAFE_NAME.fullmatch(table.name)}


def layout_to_schema(spark: SparkSession, layout: Layout) -> DataFrame:
    """Convert a layout to a schema DataFrame with one row per column."""
    rows = [
        {
            "table_name": table.name,
            "column_name": column,
            "position": position,
            "data_type": "int" if column == "region" else data_type(column),
            "is_regional": table.is_regional,
        }
        for table in layout.values()
        for position, column in enumerate(table.stored_columns, start=1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows), SCHEMA_DDL)


class Store:
    """A store located in the directory `root`, which does not have to exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        layout: Layout = STANDARD_LAYOUT,
        skip: Sequence[str] = DEFAULT_SKIP,
    ) -> "Store":
        """Initialize a store from an explicit layout instead of inferring one from an archive."""
        store = cls(spark, root)
        store.save_skip(skip)
        store.save_schema(layout_to_schema(spark, layout))
        return store

    def _revisions(self, name: str) -> list[files.FileEntry]:
        return files.list_folder(self.spark, f"{self.root}/control/{name}")

    def control(self, name: str) -> DataFrame:
        """Read the latest revision of one of the `CONTROL_TABLES` (empty if never saved)."""
        for revision in reversed(self._revisions(name)):
            if files.list_folder(self.spark, revision.path):
                return self.spark.read.schema(CONTROL_TABLES[name]).parquet(
                    revision.path
                )
        return create_empty_df(self.spark, CONTROL_TABLES[name])

    def holds(self, name: str, df: DataFrame) -> bool:
        """Return whether a control table has been saved and contains exactly the rows of `df`."""
        return bool(self._revisions(name)) and (
            Counter(df.collect()) == Counter(self.control(name).collect())
        )

    def save_control(self, name: str, df: DataFrame) -> None:
        """Write a new revision of a control table, unless its contents are unchanged."""
        df = materialize_small(df.to(StructType.fromDDL(CONTROL_TABLES[name])))
        if not self.holds(name, df):
            files.mark_folder_as_managed(self.spark, self.root)
            next_revision = (
                max(
                    (int(revision.name) for revision in self._revisions(name)),
                    default=0,
                )
                + 1
            )
            df.coalesce(1).write.parquet(
                f"{self.root}/control/{name}/{next_revision:08d}"
            )

    def releases(self) -> DataFrame:
        """Return the recorded releases and the archives that were available for them."""
        return self.control("releases")

    def sync_state(self) -> DataFrame:
        """Return the subscribed regions and their watermarks."""
        return self.control("sync_state")

    def require(self) -> None:
        """Raise `FileNotFoundError` if `root` has not been initialized as a store."""
        if not self._revisions("schema"):
            raise FileNotFoundError(
                f"{self.root} is not a store: it has no saved schema"
            )

    @cached_property
    def layout(self) -> Layout:
        """The tables of the saved schema, plus any standard tables missing from it."""
        self.require()
        return fill_layout_defaults(schema_to_layout(self.control("schema")))

    @property
    def skip(self) -> Sequence[str]:
        """The skip list: all jobs ignore archive members whose name contains one of its entries."""
        if not self._revisions("skip"):
            return DEFAULT_SKIP
        return [row.name_part for row in self.control("skip").collect()]

    def save_skip(self, skip: Sequence[str]) -> None:
        """Save the member skip list. Regions that are already loaded are not backfilled."""
        if set(skip) != set(self.skip):
            skip_table = pa.table(
                {"name_part": pa.array(sorted(set(skip)), pa.string())}
            )
            self.save_control("skip", self.spark.createDataFrame(skip_table))

    def save_schema(self, schema_df: DataFrame) -> None:
        """Create a directory for each table in the schema, then save the schema."""
        files.mark_folder_as_managed(self.spark, self.root)
        self.layout = fill_layout_defaults(schema_to_layout(schema_df))
        for name in self.layout:
            files.make_folder(self.spark, self._path(name))
        self.save_control("schema", schema_df)

    def _path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def create_table(self, name: str) -> None:
        """Create an empty table if it has no files yet."""
        self.table(name).create()

    def recover(self) -> None:
        """Complete any table writes left by a job that failed during commit."""
        for name in self.layout:
            self.table(name).recover()

    def table(self, name: str) -> RegionalTable:
        """Return the underlying region-partitioned table, for overwriting partitions."""
        table = replace(self.layout[name], is_regional=True)
        return RegionalTable(
            self.spark, self._path(name), StructType.fromDDL(table.ddl)
        )

    def read(self, name: str) -> DataFrame:
        """Read a table with all its stored columns."""
        return self.table(name).read().select(*self.layout[name].stored_columns)

    def write(self, name: str, df: DataFrame) -> None:
        """Overwrite a table. Existing rows are retained until the new ones are written."""
        df = df.select(*self.layout[name].stored_columns)
        if not self.layout[name].is_regional:
            df = df.withColumn("region", F.lit(DICTIONARY_REGION))
        self.table(name).replace(df)

    def registry(self) -> Registry:
        """Return a `Registry` for querying the store's tables. Call again after an update."""
        return Registry.from_source_tables(self.read)
