"""Keep a local copy of the address registry current, and publish tables from it."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from streetledger import sql
from streetledger.jobs import admin, archives, serving, update
from streetledger.model import CATALOG_DDL
from streetledger.operators.members import DEFAULT_SKIP
from streetledger.operators.releases import with_archive_availability, get_sync_status
from streetledger.plans.scratch import MAX_LOCAL_ROWS
from streetledger.session import get_session
from streetledger.sources.landing import ZipLanding
from streetledger.sources.parquet import write_table
from streetledger.sources.store import Store
from streetledger.streaming.sync import sync_stream

OPTIONS = {
    "store": {"required": True, "help": "the folder of the store"},
    "landing": {
        "required": True,
        "help": "the folder with manifest.json and the zip archives",
    },
    "region": {"required": True, "type": int, "help": "a region code"},
    "regions": {
        "type": int,
        "nargs": "+",
        "help": "only these regions; 0 is the dictionaries",
    },
    "archive": {
        "required": True,
        "help": "the name of a full archive in the landing folder",
    },
    "catalog": {
        "required": True,
        "help": "a Parquet table of objectid, name and is_active",
    },
    "serving": {"required": True, "help": "the folder of the serving tables"},
    "out": {"required": True, "help": "a new folder for the result"},
    "reports": {
        "help": "a folder for the reports on loaded, skipped and faulty members"
    },
    "as-of": {
        "type": date.fromisoformat,
        "help": "the day for parameters; today by default",
    },
    "skip": {
        "nargs": "*",
        "help": f"skip members with these in the name, not {DEFAULT_SKIP}",
    },
    "functions": {
        "required": True,
        "help": "the folder of the published SQL functions",
    },
    "with-functions": {
        "help": "the folder of published SQL functions that the statement calls"
    },
    "statement": {"required": True, "help": "a SELECT over the store's tables"},
    "hierarchy": {
        "default": "adm_hierarchy",
        "help": "the table that supplies the edges",
    },
    "every": {"help": "keep running at this interval, such as '10 minutes'"},
}


class Commands:
    """CLI handlers, one method per command. Each returns a small DataFrame to print, or None."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args

    @property
    def store(self) -> Store:
        return Store(self.spark, self.args.store)

    @property
    def landing(self) -> ZipLanding:
        return ZipLanding(self.spark, self.args.landing)

    @property
    def publication(self) -> tuple[DataFrame, str, date]:
        """The catalog, serving directory and as-of date used for a refresh."""
        catalog = self.spark.read.schema(CATALOG_DDL).parquet(self.args.catalog)
        return catalog, self.args.serving, self.args.as_of or date.today()

    def init(self) -> DataFrame:
        """Initialize a store with the schema of a sample region of the latest full archive."""
        return admin.init_store(
            self.store, self.landing, self.args.region, self.args.skip
        )

    def releases(self) -> DataFrame:
        """Register new releases and list the archives that still have to be fetched."""
        releases_df = update.register_releases(self.store, self.landing)
        return (
            with_archive_availability(releases_df)
            .filter("needed IS NOT NULL")
            .orderBy("version_id")
        )

    def add_region(self) -> None:
        """Subscribe to a region. The next update loads it."""
        admin.add_region(self.store, self.args.region)

    def add_all_regions(self) -> None:
        """Subscribe to every region in the latest full archive."""
        admin.add_all_regions(self.store, self.landing)

    def drop_region(self) -> None:
        """Unsubscribe from a region and delete its rows."""
        admin.drop_region(self.store, self.args.region)

    def update(self) -> DataFrame:
        """Apply the landed archives to the subscribed regions."""
        update.update_store(
            self.store, self.landing, self.args.regions, self.args.reports
        )
        return self.status()

    def status(self) -> DataFrame:
        """Show the sync lag of each region."""
        self.store.require()
        return get_sync_status(self.store.sync_state(), self.store.releases()).orderBy(
            "region"
        )

    def refresh(self) -> None:
        """Recompute the serving tables, for example after editing the catalog."""
        serving.refresh_serving(self.store.registry(), *self.publication)

    def nightly(self) -> DataFrame:
        """Update the store and refresh the serving tables if they are stale."""
        serving.update_and_refresh(
            self.store, self.landing, *self.publication, self.args.reports
        )
        return self.status()

    def follow(self) -> None:
        """Run a streaming query that applies deltas as they land."""
        writer = sync_stream(self.store, self.args.landing, f"{self.args.store}/stream")
        trigger = (
            {"processingTime": self.args.every}
            if self.args.every
            else {"availableNow": True}
        )
        writer.trigger(**trigger).start().awaitTermination()

    def compact(self) -> None:
        """Compact the store and remove duplicate rows."""
        admin.compact_store(self.store)

    def export(self) -> None:
        """Write one region of an archive as text, one XML record per line."""
        archives.export_region(
            self.landing, [self.args.archive], self.args.region, self.args.out
        )

    def addresses(self) -> None:
        """Write the addresses of a full archive, without a store."""
        args = self.args
        archive_names = [self.args.archive]
        default_skip = [
            pattern for pattern in DEFAULT_SKIP if pattern != args.hierarchy.upper()
        ]
        skip = default_skip if args.skip is None else args.skip
        layout = archives.infer_archive_layout(self.landing, archive_names, skip)
        archives.archive_to_addresses(
            self.landing, archive_names, args.out, args.hierarchy, skip, layout
        )

    def publish_functions(self) -> None:
        """Publish the address, hierarchy and search functions for SQL sessions."""
        sql.publish_functions(self.store.registry(), self.args.functions)

    def profile(self) -> DataFrame:
        """Show counts and min/max values for every column in the store."""
        return sql.profile_store(self.store).orderBy("table_name", "column_name")

    def query(self) -> None:
        """Run a SQL statement against the store's tables and write the result."""
        sql.register_store(self.store)
        if self.args.with_functions:
            sql.register_published_functions(self.spark, self.args.with_functions)
        write_table(self.spark.sql(self.args.statement), self.args.out)


COMMAND_OPTIONS: dict[Callable, str] = {
    Commands.init: "store landing region skip",
    Commands.releases: "store landing",
    Commands.add_region: "store region",
    Commands.add_all_regions: "store landing",
    Commands.drop_region: "store region",
    Commands.update: "store landing regions reports",
    Commands.status: "store",
    Commands.refresh: "store catalog serving as-of",
    Commands.nightly: "store landing catalog serving as-of reports",
    Commands.follow: "store landing every",
    Commands.compact: "store",
    Commands.export: "landing archive region out",
    Commands.addresses: "landing archive out hierarchy skip",
    Commands.publish_functions: "store functions",
    Commands.profile: "store",
    Commands.query: "store statement out with-functions",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using the `Commands` method docstrings as help text."""
    parser = argparse.ArgumentParser(prog="streetledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for method, options in COMMAND_OPTIONS.items():
        name = method.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        subparser.set_defaults(run=method)
        for option in options.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result, if any."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("streetledger").setLevel(logging.INFO)
    result_df = args.run(Commands(get_session(), args))
    if result_df is not None:
        result_df.show(MAX_LOCAL_ROWS, truncate=False)
