"""Jobs that process a single archive without a store."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetledger.functions.text import xml_element
from streetledger.model import (
    DICTIONARY_REGION,
    STANDARD_LAYOUT,
    Layout,
    Registry,
    fill_layout_defaults,
)
from streetledger.operators.addresses import format_addresses
from streetledger.operators.deltas import reconcile
from streetledger.operators.members import DEFAULT_SKIP, route_members, select_members
from streetledger.operators.records import (
    summarize_archive_faults,
    validate_records,
    conform_records,
)
from streetledger.operators.releases import latest_full
from streetledger.operators.schema import infer_schema
from streetledger.plans.concurrency import run_concurrently
from streetledger.plans.scratch import materialize, scratch_block
from streetledger.sources.landing import Landing
from streetledger.sources.parquet import RegionalTable, write_table
from streetledger.sources.store import schema_to_layout


def get_latest_full_archive(releases: DataFrame) -> list[str]:
    """Return a list with the name of the latest available full archive, or an empty list."""
    return [row.file_name for row in latest_full(releases).collect()]


def infer_archive_layout(
    landing: Landing, archives: Collection[str], skip: Sequence[str] = DEFAULT_SKIP
) -> Layout:
    """Infer a layout that covers every attribute in the archive, so none is flagged as unknown."""
    members_df = select_members(landing.members(archives), skip=skip)
    return fill_layout_defaults(
        schema_to_layout(infer_schema(landing.scan(members_df)))
    )


@dataclass(frozen=True)
class Snapshot:
    """The validated records of a full archive. Invalid records are excluded individually."""

    staged: DataFrame
    tables: Layout

    @classmethod
    def read(
        cls,
        landing: Landing,
        archives: Collection[str],
        hierarchy: str = "adm_hierarchy",
        skip: Sequence[str] = DEFAULT_SKIP,
        regions: Collection[int] | None = None,
        layout: Layout = STANDARD_LAYOUT,
    ) -> "Snapshot":
        """Stage the standard tables for `regions` (default: all), using the columns in `layout`.

        Edges are read from the table named by `hierarchy`, which `skip` must not exclude.
        """
        tables = {name: layout[name] for name in STANDARD_LAYOUT}
        default_edge_table = replace(tables["adm_hierarchy"], name=hierarchy)
        tables["adm_hierarchy"] = layout.get(hierarchy, default_edge_table)
        layout = {table.name: table for table in tables.values()}
        members_df = select_members(landing.members(archives), layout, skip).filter(
            "is_kept"
        )
        if regions is not None:
            members_df = members_df.filter(F.col("region").isin([*regions]))
        validated_df = validate_records(landing.scan(members_df), layout)
        return cls(materialize(validated_df, partition_by=["table_name"]), tables)

    def source_table(self, name: str) -> DataFrame:
        """Return the valid records of a standard table."""
        return conform_records(self.staged, self.tables[name])

    def registry(self) -> Registry:
        """Return a queryable registry built from the archive's own tables and dictionaries."""
        return Registry.from_source_tables(self.source_table)


def archive_to_addresses(
    landing: Landing,
    archives: Collection[str],
    output_dir: str,
    hierarchy: str = "adm_hierarchy",
    skip: Sequence[str] = DEFAULT_SKIP,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Write a full archive's region-partitioned `addresses` and its `faults` to a new directory."""
    with scratch_block(landing.spark):
        snapshot = Snapshot.read(landing, archives, hierarchy, skip, layout=layout)
        addresses_df, _ = run_concurrently(
            landing.spark,
            [
                lambda: format_addresses(snapshot.registry()),
                lambda: write_table(
                    summarize_archive_faults(snapshot.staged), f"{output_dir}/faults"
                ),
            ],
        )
        table = RegionalTable(
            landing.spark, f"{output_dir}/addresses", addresses_df.schema
        )
        table.replace(addresses_df)
    return table.read()


def reconcile_snapshot(
    landing: Landing,
    archives: Collection[str],
    registry: Registry,
    sync_state: DataFrame,
) -> DataFrame:
    """Return keys that differ between the registry and a full archive in their common regions."""
    loaded_regions_df = sync_state.filter(
        F.col("version_sync").isNotNull() & (F.col("region") > DICTIONARY_REGION)
    )
    snapshot = Snapshot.read(
        landing, archives, regions=[row.region for row in loaded_regions_df.collect()]
    )
    common_regions = [
        row.region for row in snapshot.staged.select("region").distinct().collect()
    ]
    is_common_region = F.col("region").isin(common_regions)
    return reconcile(
        lambda name: registry.source_table(name).filter(is_common_region),
        snapshot.source_table,
    )


def export_region(
    landing: Landing, archives: Collection[str], region: int, output_dir: str
) -> DataFrame:
    """Export one region of an archive to a new directory as text, one XML record per line.

    The output is suitable for line-based tools. It is partitioned by table, and no table is
    skipped. Read in name order, a partition's files contain its archive members consecutively, with
    records in document order. Region 0 exports the dictionaries. Returns the lines with their
    `member` and `record_no`.
    """
    members_df = route_members(landing.members(archives)).filter(
        F.col("region") == region
    )
    records_df = landing.scan(members_df).filter(F.col("record_no").isNotNull())
    sort_cols = "table_name", "member", "record_no"
    line = xml_element(F.col("element"), F.col("attributes")).alias("line")
    lines_df = materialize(records_df.select(*sort_cols, line))
    lines_df.orderBy(*sort_cols).select("table_name", "line").write.partitionBy(
        "table_name"
    ).text(output_dir)
    return lines_df.drop("table_name")
