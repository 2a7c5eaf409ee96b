"""Incremental update job: sync subscribed regions from the archives in the landing zone.

The pending members of all regions are parsed once, validated and staged before deciding which
release each region can advance to. Each table is merged in a single job, regardless of the number
of pending releases, and the watermarks are saved last. Applying an archive is idempotent, so an
interrupted update can safely be rerun.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from streetledger.model import (
    DICTIONARY_REGION,
    REGIONAL_TABLES,
    STANDARD_LAYOUT,
    Layout,
    Registry,
)
from streetledger.operators import sync
from streetledger.operators.deltas import change_feed, replay_deltas
from streetledger.operators.members import DEFAULT_SKIP, select_members
from streetledger.operators.records import (
    summarize_archive_faults,
    validate_records,
    conform_records,
)
from streetledger.operators.releases import append_new_releases, update_local_files
from streetledger.plans.concurrency import run_concurrently
from streetledger.plans.relational import (
    is_broadcastable,
    bloom_filter,
    split_by_bloom_filter,
    skew_join,
    union_all,
)
from streetledger.plans.scratch import materialize, materialize_small
from streetledger.sources.landing import Landing
from streetledger.sources.parquet import rebalance_by_region, write_table
from streetledger.sources.store import Store

log = logging.getLogger(__name__)

REGION_ARCHIVE_KEY = ["region", "file_name"]


def get_current_releases(
    landing: Landing, known_releases: DataFrame, manifest: DataFrame | None = None
) -> DataFrame:
    """Return the known releases plus newer ones from the manifest, with their available archives.

    `manifest` defaults to the landing zone's manifest.
    """
    manifest_releases = landing.manifest() if manifest is None else manifest
    return materialize_small(
        update_local_files(
            append_new_releases(manifest_releases, known_releases), landing.file_names()
        )
    )


def register_releases(
    store: Store, landing: Landing, manifest: DataFrame | None = None
) -> DataFrame:
    """Save the result of `get_current_releases` to the store and return it."""
    releases = get_current_releases(landing, store.releases(), manifest)
    store.save_control("releases", releases)
    return releases


def _list_pending_members(
    landing: Landing, pending_archives: DataFrame, layout: Layout, skip: Sequence[str]
) -> DataFrame:
    """List the selected archive members that precede each region's first missing archive.

    An unreadable archive yields a member with a null name for each of its regions. That member is
    scanned as malformed, so it blocks the region like any other validation failure.
    """
    unblocked_archives = materialize_small(
        sync.build_sync_plan(sync.flag_blocked_steps(pending_archives)).drop("step")
    )
    all_members = landing.members(
        {row.file_name for row in unblocked_archives.collect()}, tolerant=True
    )
    members = select_members(all_members, layout, skip).join(
        unblocked_archives, REGION_ARCHIVE_KEY, "left_semi"
    )
    unreadable = all_members.filter(F.col("member").isNull()).join(
        unblocked_archives, "file_name"
    )
    return union_all([members, unreadable.withColumn("is_kept", F.lit(True))])


def plan_update(
    landing: Landing,
    pending_archives: DataFrame,
    layout: Layout = STANDARD_LAYOUT,
    skip: Sequence[str] = DEFAULT_SKIP,
) -> DataFrame:
    """Dry-run an update: validate `pending_archives` and flag the steps that would be applied."""
    pending_archives = materialize_small(pending_archives)
    selected_members = _list_pending_members(
        landing, pending_archives, layout, skip
    ).filter("is_kept")
    validated = validate_records(landing.scan(selected_members), layout)
    return sync.flag_blocked_steps(
        pending_archives, validated.filter(F.size("faults") > 0)
    )


@dataclass
class PendingUpdate:
    """Validated archives, ready to be merged into tables.

    `steps` lists the pending archives and any reason they are blocked. `shipments` has one row per
    region, archive and table in the applied steps, and `staged` holds the validated records.
    """

    layout: Layout
    steps: DataFrame
    shipments: DataFrame
    staged: DataFrame
    skipped_members: DataFrame

    @classmethod
    def stage(
        cls,
        landing: Landing,
        pending_archives: DataFrame,
        layout: Layout = STANDARD_LAYOUT,
        skip: Sequence[str] = DEFAULT_SKIP,
        require_keys: bool = True,
    ) -> "PendingUpdate":
        """Read and validate the archives returned by `sync.get_pending_archives`."""
        pending_archives = materialize_small(pending_archives)
        members = _list_pending_members(landing, pending_archives, layout, skip)
        validated = validate_records(
            landing.scan(members.filter("is_kept")), layout, require_keys
        )
        staged = materialize(validated, partition_by=["table_name"])
        load_stats = materialize_small(
            staged.groupBy(*REGION_ARCHIVE_KEY, "version_id", "kind", "table_name").agg(
                F.count_if("is_record").alias("n_records"),
                F.max(F.size("faults") > 0).alias("is_faulty"),
            )
        )
        steps = materialize_small(
            sync.flag_blocked_steps(pending_archives, load_stats.filter("is_faulty"))
        )
        applied_stats = load_stats.join(
            sync.build_sync_plan(steps), REGION_ARCHIVE_KEY, "left_semi"
        )
        skipped = members.filter("NOT is_kept").select(
            "file_name", "member", "region", "table_name"
        )
        return cls(layout, steps, applied_stats.drop("is_faulty"), staged, skipped)

    @cached_property
    def plan(self) -> list[Row]:
        """The steps to apply, in order: at most one per region and release."""
        return sorted(sync.build_sync_plan(self.steps).collect())

    @cached_property
    def _shipments(self) -> list[Row]:
        return self.shipments.collect()

    def _shipments_of(self, table_name: str) -> list[Row]:
        return [row for row in self._shipments if row.table_name == table_name]

    @property
    def _reloaded_regions(self) -> list[int]:
        return [step.region for step in self.plan if step.kind == "full"]

    @cached_property
    def _applied(self) -> DataFrame:
        """The staged records up to and including each region's target release."""
        target_versions = {step.region: step.version_id for step in self.plan}
        map_args = ", ".join(
            f"{region}L, {version}L" for region, version in target_versions.items()
        )
        return self.staged.filter(
            f"version_id <= map({map_args})[region]" if target_versions else "false"
        )

    def _records(self, table_name: str, kind: str, *lineage_columns: str) -> DataFrame:
        applied = self._applied.filter(F.col("kind") == kind)
        return conform_records(applied, self.layout[table_name], *lineage_columns)

    def _n_delta_records(self, table_name: str) -> int:
        return sum(
            row.n_records
            for row in self._shipments_of(table_name)
            if row.kind == "delta"
        )

    def _after_full_loads(self, table_name: str, current: DataFrame) -> DataFrame:
        if not self._reloaded_regions:
            return current
        retained = current.filter(~F.col("region").isin(self._reloaded_regions))
        return union_all([retained, self._records(table_name, "full")])

    def _replay(
        self, table_name: str, current: DataFrame, deltas: DataFrame
    ) -> DataFrame:
        base = self._after_full_loads(table_name, current)
        if not self._n_delta_records(table_name):
            return base.withColumn("from_version", F.lit(None).cast("bigint"))
        key = self.layout[table_name].key
        n_records = self._n_delta_records(table_name)
        if is_broadcastable(n_records):
            return replay_deltas(base, deltas, key, n_records)
        # Too many keys to broadcast, so use a Bloom filter to join only the rows that may match.
        candidates, unaffected = split_by_bloom_filter(
            base, self._records(table_name, "delta"), key, "region"
        )
        return union_all(
            [unaffected, replay_deltas(candidates, deltas, key, n_records)]
        )

    def new_rows(self, table_name: str) -> DataFrame:
        """Return all of a table's records in the applied archives, including superseded ones."""
        return conform_records(self._applied, self.layout[table_name])

    def touched_objects(self, registry: Registry) -> DataFrame:
        """Return the distinct `objectid` of all rows the update inserts, replaces or deletes."""
        affected_rows = [registry.objects.limit(0)]
        for table_name in filter(self.touched_regions, REGIONAL_TABLES):
            existing = registry.source_table(table_name)
            incoming = self.new_rows(table_name)
            join_keys = [self.layout[table_name].key, "region"]
            affected_rows += [
                incoming,
                skew_join(
                    bloom_filter(existing, incoming, *join_keys),
                    incoming.select(join_keys).distinct(),
                    join_keys,
                    "semi",
                ),
                existing.filter(F.col("region").isin(self._reloaded_regions)),
            ]
        return union_all(df.select("objectid") for df in affected_rows).distinct()

    def touched_regions(self, table_name: str) -> list[int]:
        """Return a table's regions to rewrite. Even an empty dictionary overwrites the old one."""
        if table_name not in self.layout:
            return []
        load_stats = self._shipments_of(table_name)
        if not self.layout[table_name].is_regional:
            return [DICTIONARY_REGION] if load_stats else []
        changed_regions = {row.region for row in load_stats if row.n_records}
        return sorted(changed_regions.union(self._reloaded_regions))

    def apply(self, table_name: str, current: DataFrame) -> DataFrame:
        """Return the updated table. `from_version` is a new row's delta or dictionary version."""
        if not self.touched_regions(table_name):
            return current.withColumn("from_version", F.lit(None).cast("bigint"))
        table = self.layout[table_name]
        if table.is_regional:
            return self._replay(
                table_name, current, self._records(table_name, "delta", "version_id")
            )
        latest_version = max(row.version_id for row in self._shipments_of(table_name))
        entries = conform_records(
            self.staged.filter(F.col("version_id") == latest_version), table
        )
        return entries.withColumn("from_version", F.lit(latest_version).cast("bigint"))

    def preview(self, registry: Registry) -> Registry:
        """Return the registry with the update applied, without writing anything."""
        return Registry.from_source_tables(
            lambda table_name: self.apply(table_name, registry.source_table(table_name))
        )

    def change_feed(self, objects: DataFrame) -> DataFrame:
        """Return the `objects` that each delta creates, deactivates, reactivates or modifies."""
        base = self._after_full_loads("reestr_objects", objects)
        return change_feed(base, self._records("reestr_objects", "delta", "version_id"))

    def write_table(self, store: Store, table_name: str) -> None:
        """Merge the update into one table of a store, reading only the affected regions."""
        regions = self.touched_regions(table_name)
        if not regions:
            return
        if not self.layout[table_name].is_regional:
            store.write(table_name, self.apply(table_name, store.read(table_name)))
            log.info("%s: replaced", table_name)
            return
        table = store.table(table_name)
        current = table.read().filter(F.col("region").isin(regions))
        deltas = self._records(table_name, "delta", "version_id")
        is_incremental = not self._reloaded_regions
        keep_layout = is_incremental and table.can_keep_layout(
            self._n_delta_records(table_name)
        )
        merged = self._replay(
            table_name, current, rebalance_by_region(deltas) if keep_layout else deltas
        )
        n_rows = table.replace(merged.drop("from_version"), regions, keep_layout)
        log.info("%s: wrote %s rows for regions %s", table_name, n_rows, regions)

    def write_and_list(self, store: Store, table_name: str) -> DataFrame:
        """Like `write_table`, but also return the result of `apply`. The merge is computed once."""
        merged = materialize(self.apply(table_name, store.read(table_name)))
        rows = merged.drop("from_version")
        regions = self.touched_regions(table_name)
        if regions and self.layout[table_name].is_regional:
            store.table(table_name).replace(
                rows.filter(F.col("region").isin(regions)), regions
            )
        elif regions:
            store.write(table_name, rows)
        return merged

    def reports(self) -> dict[str, DataFrame]:
        """Return the reports on loaded, skipped, invalid and blocked data, keyed by name."""
        return {
            "loaded_records": self.shipments,
            "skipped_members": self.skipped_members,
            "faults": summarize_archive_faults(self.staged),
            "obstacles": self.steps.filter(F.col("obstacle").isNotNull()).drop(
                "is_applied"
            ),
        }


def stage_update(
    store: Store,
    landing: Landing,
    regions: Collection[int] | None = None,
    full_only: bool = False,
) -> PendingUpdate:
    """Register new releases, then read and validate the pending archives of the store's regions."""
    store.recover()
    pending_archives = sync.get_pending_archives(
        store.sync_state(), register_releases(store, landing)
    )
    if regions is not None:
        pending_archives = pending_archives.filter(F.col("region").isin([*regions]))
    if full_only:
        pending_archives = pending_archives.filter(F.col("kind") == "full")
    return PendingUpdate.stage(landing, pending_archives, store.layout, store.skip)


def commit_update(
    store: Store, update: PendingUpdate, report_folder: str | None = None
) -> None:
    """Write all tables and reports, and only then advance the watermarks.

    Each report is a table in `report_folder`, to which every run adds a partition `run=<time>`.
    """
    jobs = [
        partial(update.write_table, store, table_name)
        for table_name in update.layout
        if update.touched_regions(table_name)
    ]
    if report_folder:
        run_partition = f"run={datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}"
        for report_name, report in update.reports().items():
            jobs.append(
                partial(
                    write_table,
                    report,
                    f"{report_folder}/{report_name}/{run_partition}",
                )
            )
    run_concurrently(store.spark, jobs)
    watermarks = materialize_small(
        sync.advance_watermarks(store.sync_state(), update.steps)
    )
    store.save_control(
        "sync_state", watermarks.withColumnRenamed("version_after", "version_sync")
    )
    for row in watermarks.filter(F.col("reason").isNotNull()).collect():
        log.warning(
            "region %s waits at release %s: archive %s",
            row.region,
            row.blocked_at,
            row.reason,
        )


def update_store(
    store: Store,
    landing: Landing,
    regions: Collection[int] | None = None,
    report_folder: str | None = None,
) -> PendingUpdate:
    """Update the given regions (all by default) and return the committed update."""
    update = stage_update(store, landing, regions)
    commit_update(store, update, report_folder)
    return update


def load_snapshot(
    store: Store, landing: Landing, report_folder: str | None = None
) -> PendingUpdate:
    """Load only the regions that have never been loaded, from the latest full archive."""
    update = stage_update(store, landing, full_only=True)
    commit_update(store, update, report_folder)
    return update
