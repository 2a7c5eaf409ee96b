"""Store administration: initialization, region subscriptions and compaction."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetledger.jobs.archives import get_latest_full_archive
from streetledger.jobs.update import PendingUpdate, commit_update, register_releases
from streetledger.model import DICTIONARY_REGION
from streetledger.operators.members import DEFAULT_SKIP, route_members, select_members
from streetledger.operators.schema import infer_schema
from streetledger.operators.sync import get_pending_archives, subscribe_regions
from streetledger.plans.concurrency import run_concurrently
from streetledger.plans.scratch import materialize_small, scratch_block
from streetledger.sources.landing import Landing
from streetledger.sources.store import Store, schema_to_layout


def _single_region_df(store: Store, region: int) -> DataFrame:
    return store.spark.range(region, region + 1, numPartitions=1).toDF("region")


def infer_sample_schema(
    landing: Landing,
    releases: DataFrame,
    sample_region: int,
    skip: Sequence[str] = DEFAULT_SKIP,
) -> DataFrame:
    """Infer the schema from the dictionaries and one region of the latest full archive."""
    members_df = select_members(
        landing.members(get_latest_full_archive(releases)), skip=skip
    )
    sample_df = members_df.filter(
        F.col("region").isin(DICTIONARY_REGION, sample_region)
    )
    return materialize_small(infer_schema(landing.scan(sample_df)))


def init_store(
    store: Store,
    landing: Landing,
    sample_region: int,
    skip: Sequence[str] | None = None,
) -> DataFrame:
    """Initialize a store with the schema from `infer_sample_schema` and return that schema.

    The dictionaries are subscribed immediately. Choose a large sample region, because an attribute
    missing from the sample fails validation in other regions. `skip` is persisted for all later
    jobs; if omitted, the store keeps its current skip list. Rerunning is a no-op unless the skip
    list or the schema has changed, e.g. after an upstream format change. In that case all region
    watermarks are reset, and the next update reloads every region.
    """
    skip = store.skip if skip is None else skip
    schema_df = infer_sample_schema(
        landing, register_releases(store, landing), sample_region, skip
    )
    state_df = subscribe_regions(
        store.sync_state(), _single_region_df(store, DICTIONARY_REGION)
    )
    schema_changed = not schema_df.isEmpty() and not store.holds("schema", schema_df)
    if schema_changed or set(skip) != set(store.skip):
        state_df = state_df.withColumn("version_sync", F.lit(None).cast("bigint"))
    store.save_control("sync_state", state_df)
    store.save_skip(skip)
    if schema_changed:
        store.save_schema(schema_df)
        run_concurrently(
            store.spark, [partial(store.create_table, name) for name in store.layout]
        )
    return store.control("schema")


def _validate_region(store: Store, region: int) -> None:
    if not isinstance(region, int) or region <= DICTIONARY_REGION:
        raise ValueError(f"a region code is a positive integer, not {region!r}")
    store.require()


def add_region(store: Store, region: int) -> None:
    """Subscribe to a region. The next update loads it."""
    _validate_region(store, region)
    store.save_control(
        "sync_state",
        subscribe_regions(store.sync_state(), _single_region_df(store, region)),
    )


def add_all_regions(store: Store, landing: Landing) -> None:
    """Subscribe to every region in the latest full archive."""
    store.require()
    members_df = route_members(
        landing.members(get_latest_full_archive(store.releases()))
    )
    store.save_control("sync_state", subscribe_regions(store.sync_state(), members_df))


def import_archive(
    store: Store, landing: Landing, sample_region: int, report_folder: str | None = None
) -> DataFrame:
    """Load all regions of the latest full archive into a new store and return its schema.

    Intended for exploring an archive, so records aren't required to have keys. They must still
    conform to the sampled schema; a region with a nonconforming record is skipped and reported.
    """
    schema_df = init_store(store, landing, sample_region)
    if not schema_df.isEmpty():
        add_all_regions(store, landing)
        archives_df = get_pending_archives(store.sync_state(), store.releases()).filter(
            F.col("kind") == "full"
        )
        with scratch_block(store.spark):
            layout = schema_to_layout(schema_df)
            pending_update = PendingUpdate.stage(
                landing, archives_df, layout, store.skip, require_keys=False
            )
            commit_update(store, pending_update, report_folder)
    return schema_df


def drop_region(store: Store, region: int) -> None:
    """Unsubscribe from a region and clear its partition in every regional table.

    The subscription is removed first, so a watermark never refers to deleted rows.
    """
    _validate_region(store, region)
    store.save_control(
        "sync_state", store.sync_state().filter(F.col("region") != region)
    )
    store.recover()
    regional_tables = [
        store.table(name) for name, table in store.layout.items() if table.is_regional
    ]
    run_concurrently(
        store.spark, [partial(table.clear, [region]) for table in regional_tables]
    )


def compact_store(store: Store, read: Callable[[str], DataFrame] | None = None) -> None:
    """Compact every table into well-sized, sorted files and drop exact duplicate rows.

    Rows are read from the store itself, unless `read` is given to load each table by name from
    another copy.
    """
    store.recover()
    read = read or store.read
    run_concurrently(
        store.spark,
        [partial(store.write, name, read(name).distinct()) for name in store.layout],
    )
