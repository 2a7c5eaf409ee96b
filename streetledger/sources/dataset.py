"""A dataset: a portable, read-only snapshot of a deployment, stored as named Parquet tables.

It holds the registry's seven tables, `releases`, `sync_state`, the user's `scope_catalog`, the
landing folder as `landed_files` and application requests as `lookups` and `phrase_lookups`.
Jobs that write are run against a store or landing folder restored from it into scratch space.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetledger import model
from streetledger.model import STANDARD_LAYOUT, TABLE_GROUPS, Layout, Registry
from streetledger.plans.concurrency import run_concurrently
from streetledger.plans.scratch import new_scratch_path
from streetledger.sources.landing import TableLanding, ZipLanding
from streetledger.sources.store import Store

SCHEMAS = {
    **{name: table.ddl for name, table in STANDARD_LAYOUT.items()},
    **{
        group: f"{STANDARD_LAYOUT[source_tables[0]].ddl}, source_table string"
        for group, source_tables in TABLE_GROUPS.items()
    },
    "releases": model.RELEASES_DDL,
    "sync_state": model.SYNC_STATE_DDL,
    "scope_catalog": model.CATALOG_DDL,
    "landed_files": model.LANDED_FILES_DDL,
    "lookups": model.LOOKUPS_DDL,
    "phrase_lookups": "lookup_id bigint, query_text string, picked_objectid bigint",
}


class Dataset:
    """Reader for the dataset stored in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.registry = Registry(self.table)

    def table(self, name: str) -> DataFrame:
        """Read one of the tables in `SCHEMAS`."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def calls(self, kind: str, *columns: str) -> DataFrame:
        """Return `lookup_id` and `columns` for lookups of one kind, deduplicating redeliveries."""
        lookups = self.table("lookups").filter(F.col("kind") == kind)
        return lookups.select("lookup_id", *columns).distinct()

    def landing(self) -> TableLanding:
        """Return a landing area backed directly by the `landed_files` table."""
        return TableLanding(self.table("landed_files"))

    def restore_landing(self, condition: Column | str = "true") -> ZipLanding:
        """Restore landed files matching `condition` to a folder with the manifest and zip files."""
        landed_files = self.table("landed_files").filter(condition)
        return TableLanding(landed_files).pack(new_scratch_path(self.spark, "landing"))

    def restore_store(
        self,
        tables: Collection[str] = tuple(STANDARD_LAYOUT),
        layout: Layout = STANDARD_LAYOUT,
    ) -> Store:
        """Restore a store with the dataset's releases, watermarks and the given `tables`."""
        store = Store.create(self.spark, new_scratch_path(self.spark, "store"), layout)
        jobs = [
            partial(store.write, name, self.registry.source_table(name))
            for name in tables
        ]
        jobs += [
            partial(store.save_control, name, self.table(name))
            for name in ("releases", "sync_state")
        ]
        run_concurrently(self.spark, jobs)
        return store

    def restore(
        self,
        tables: Collection[str] = tuple(STANDARD_LAYOUT),
        landed: Column | str = "true",
        layout: Layout = STANDARD_LAYOUT,
    ) -> tuple[Store, ZipLanding]:
        """Restore a store with `tables` and a landing folder with the files matching `landed`."""
        jobs = [
            partial(self.restore_store, tables, layout),
            partial(self.restore_landing, landed),
        ]
        store, landing = run_concurrently(self.spark, jobs)
        return store, landing
