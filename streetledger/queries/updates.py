"""Queries for each stage of the pending update: planning, merging and downstream changes."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetledger.jobs import changes, serving
from streetledger.jobs.update import PendingUpdate, get_current_releases, plan_update
from streetledger.model import DICTIONARIES
from streetledger.operators import scope, sync, vectors
from streetledger.plans.concurrency import run_concurrently
from streetledger.plans.relational import union_all
from streetledger.plans.scratch import materialize_small, new_scratch_path
from streetledger.queries import AS_OF
from streetledger.sources.dataset import Dataset
from streetledger.sources.parquet import RegionalTable
from streetledger.sources.store import Store


def _get_pending_archives(dataset: Dataset) -> DataFrame:
    releases = get_current_releases(dataset.landing(), dataset.table("releases"))
    return sync.get_pending_archives(dataset.table("sync_state"), releases)


def _stage_pending_update(dataset: Dataset, steps: str = "true") -> PendingUpdate:
    return PendingUpdate.stage(
        dataset.landing(), _get_pending_archives(dataset).filter(steps)
    )


def _merge_into_copy(
    dataset: Dataset, *table_names: str, steps: str = "true"
) -> list[DataFrame]:
    """Update the named tables of a restored store and return their rows with `from_version`."""
    store, pending_update = run_concurrently(
        dataset.spark,
        [
            partial(dataset.restore_store, table_names),
            partial(_stage_pending_update, dataset, steps),
        ],
    )
    jobs = [partial(pending_update.write_and_list, store, name) for name in table_names]
    return run_concurrently(dataset.spark, jobs)


def sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archives that an update would apply to each region, in order."""
    dataset = Dataset(spark, data_dir)
    return sync.build_sync_plan(
        plan_update(dataset.landing(), _get_pending_archives(dataset))
    )


def advance_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the post-update watermarks and report what blocks each region from advancing."""
    dataset = Dataset(spark, data_dir)
    steps = plan_update(dataset.landing(), _get_pending_archives(dataset))
    watermarks = materialize_small(
        sync.advance_watermarks(dataset.table("sync_state"), steps)
    )
    store = Store(spark, new_scratch_path(spark, "store"))
    store.save_control(
        "sync_state", watermarks.withColumnRenamed("version_after", "version_sync")
    )
    return watermarks


def apply_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the next delta to each loaded region and return the registry entries."""
    next_delta_filter = "step = 1 AND kind = 'delta'"
    return _merge_into_copy(
        Dataset(spark, data_dir), "reestr_objects", steps=next_delta_filter
    )[0]


def replay_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending deltas to each loaded region at once and return the house records."""
    return _merge_into_copy(
        Dataset(spark, data_dir), "houses", steps="version_sync IS NOT NULL"
    )[0]


def replace_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each dictionary with its latest snapshot and return the combined rows."""
    tables = _merge_into_copy(
        Dataset(spark, data_dir), *DICTIONARIES, steps="region = 0"
    )
    return union_all(
        df.select(F.lit(name).alias("source_table"), "*")
        for name, df in zip(DICTIONARIES, tables)
    )


def delta_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of the objects each delta creates, retires, reactivates or updates."""
    dataset = Dataset(spark, data_dir)
    return _stage_pending_update(dataset).change_feed(dataset.registry.objects)


def address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects whose full address the update changes, directly or via an ancestor."""
    dataset = Dataset(spark, data_dir)
    return changes.get_address_changes(
        changes.Impact.of(_stage_pending_update(dataset), dataset.registry)
    )


def incremental_refresh(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish the in-scope houses, merge in the update's changes, and return those changes."""
    dataset = Dataset(spark, data_dir)
    registry = dataset.registry
    catalog = dataset.table("scope_catalog")

    def publish_houses() -> RegionalTable:
        houses = scope.build_scoped_houses(
            scope.build_scoped_objects(catalog, registry), registry, as_of
        )
        return serving.publish_table(
            houses, f"{new_scratch_path(spark, 'serving')}/gar_houses"
        )

    houses_table, impact = run_concurrently(
        spark,
        [
            publish_houses,
            lambda: changes.Impact.of(
                _stage_pending_update(dataset), registry, catalog
            ),
        ],
    )
    return changes.refresh_houses(houses_table, impact, catalog, as_of).drop("region")


def search_index_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the search index, merge in the update's changes, and return those changes."""
    dataset = Dataset(spark, data_dir)

    def publish_index() -> RegionalTable:
        entries = vectors.build_index_entries(vectors.search_vectors(dataset.registry))
        return serving.publish_table(
            entries, new_scratch_path(spark, "search_index"), unique=None
        )

    def compute_impact() -> changes.Impact:
        return changes.Impact.of(
            _stage_pending_update(dataset), dataset.registry, with_type_words=False
        )

    return changes.refresh_index(
        *run_concurrently(spark, [publish_index, compute_impact])
    ).drop("region")
