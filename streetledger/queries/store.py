"""Jobs that initialize and modify a store, each run on a restored copy of the dataset."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetledger import sql
from streetledger.jobs import admin, serving, update
from streetledger.model import (
    DICTIONARY_REGION,
    REGIONAL_TABLES,
    STANDARD_LAYOUT,
    get_standard_table,
)
from streetledger.operators import params, releases, scope
from streetledger.operators.addresses import node_addresses
from streetledger.operators.members import ARCHIVE_PATTERN, select_members
from streetledger.operators.profiles import count_table_rows
from streetledger.operators.records import format_record_text
from streetledger.operators.sync import subscribe_regions
from streetledger.plans.concurrency import run_concurrently
from streetledger.plans.relational import union_all
from streetledger.plans.scratch import new_scratch_path
from streetledger.queries import AS_OF
from streetledger.queries.archives import SAMPLE_REGION, read_manifest
from streetledger.sources.dataset import Dataset
from streetledger.sources.landing import TableLanding
from streetledger.sources.parquet import write_table
from streetledger.sources.store import Store
from streetledger.streaming.replay import run_available_now
from streetledger.streaming.sync import sync_stream

NO_DELTAS = "NOT endswith(file_name, '_delta.zip')"
SKIP_WITH_MUNICIPAL_HIERARCHY = ("NORMATIVE_DOCS", "CHANGE_HISTORY", "CARPLACES")


def with_watermarks(df: DataFrame, store: Store) -> DataFrame:
    """Add `version_sync`, the store's watermark for each row's region."""
    return df.join(store.sync_state(), "region", "left").select(
        *df.columns, "version_sync"
    )


def _create_store_with_releases(dataset: Dataset) -> Store:
    store = Store(dataset.spark, new_scratch_path(dataset.spark, "store"))
    store.save_control("releases", dataset.table("releases"))
    return store


def _records(store: Store, table_names: Iterable[str]) -> DataFrame:
    """Union the rows of the given tables, each with its key and its region's watermark."""
    records_df = union_all(
        store.read(table.name).select(
            (
                F.col("region")
                if table.is_regional
                else F.lit(DICTIONARY_REGION).alias("region")
            ),
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("record_key"),
            format_record_text(table).alias("fields"),
        )
        for table in map(store.layout.get, table_names)
    )
    return with_watermarks(records_df, store)


def init_store(
    spark: SparkSession, data_dir: str, sample_region: int = SAMPLE_REGION
) -> DataFrame:
    """Initialize an empty store from the latest full archive and return the inferred schema."""
    dataset = Dataset(spark, data_dir)
    store = _create_store_with_releases(dataset)
    landing = dataset.restore_landing(NO_DELTAS)
    return admin.init_store(store, landing, sample_region)


def sql_tables(
    spark: SparkSession, data_dir: str, sample_region: int = SAMPLE_REGION
) -> DataFrame:
    """Import the latest full archive, expose all its tables to SQL and profile every column."""
    dataset = Dataset(spark, data_dir)
    store = _create_store_with_releases(dataset)
    landing = dataset.restore_landing(NO_DELTAS)
    admin.import_archive(
        store, landing, sample_region, new_scratch_path(spark, "reports")
    )
    return sql.profile_store(Store(spark.newSession(), store.root))


def configure_store(
    spark: SparkSession,
    data_dir: str,
    skip: Sequence[str] = SKIP_WITH_MUNICIPAL_HIERARCHY,
    nightly_release: int = 20250321,
) -> DataFrame:
    """Return the regional records of a store with the municipal hierarchy and a custom skip list.

    The skip list is passed only at store creation. An update then loads the full archive, the
    nightly job applies the deltas up to `nightly_release`, and the stream applies the rest. Each
    step reopens the store from its folder, so it relies on the persisted configuration.
    """
    dataset = Dataset(spark, data_dir)
    root = new_scratch_path(spark, "store")
    folder = new_scratch_path(spark, "landing")
    layout = {
        name: get_standard_table(name) for name in (*STANDARD_LAYOUT, "mun_hierarchy")
    }
    store = Store.create(spark, root, layout, skip)
    store.save_control("releases", dataset.table("releases"))
    store.save_control(
        "sync_state", subscribe_regions(store.sync_state(), dataset.table("sync_state"))
    )

    release = F.regexp_extract("file_name", ARCHIVE_PATTERN, 1).try_cast("bigint")
    batch_id = (
        F.when(F.expr(NO_DELTAS), 0).when(release <= nightly_release, 1).otherwise(2)
    )
    full_landing, nightly_landing, stream_landing = (
        TableLanding(dataset.table("landed_files").filter(batch_id == index))
        for index in range(3)
    )
    serving_args = (
        dataset.table("scope_catalog"),
        new_scratch_path(spark, "serving"),
        AS_OF,
    )
    update.update_store(Store(spark, root), full_landing.pack(folder))
    serving.update_and_refresh(
        Store(spark, root), nightly_landing.pack(folder), *serving_args
    )
    stream_landing.pack(folder)
    run_available_now(
        sync_stream(Store(spark, root), folder, new_scratch_path(spark, "checkpoint"))
    )
    return _records(store, (*REGIONAL_TABLES, "mun_hierarchy"))


def bootstrap_store(
    spark: SparkSession, data_dir: str, sample_region: int = SAMPLE_REGION
) -> DataFrame:
    """Build a store from the landed archives and count its rows per region and table.

    This is the initial load: infer the schema, subscribe to all regions in the latest full
    archive and run an update. The inferred schema also includes non-standard tables.
    """
    dataset = Dataset(spark, data_dir)
    store = _create_store_with_releases(dataset)
    landing = dataset.restore_landing()
    if admin.init_store(store, landing, sample_region).isEmpty():
        # No full archive has landed to infer a schema from, so fall back to the standard tables.
        store = Store.create(spark, store.root)
    admin.add_all_regions(store, landing)
    update.update_store(
        store, landing, report_folder=new_scratch_path(spark, "reports")
    )
    return with_watermarks(count_table_rows(store.read, store.layout.values()), store)


def register_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the manifest's new releases and report which archives have landed or are needed."""
    dataset = Dataset(spark, data_dir)
    manifest_df = read_manifest(spark, data_dir)
    releases_df = update.register_releases(
        _create_store_with_releases(dataset), dataset.landing(), manifest_df
    )
    return releases.with_archive_availability(releases_df).selectExpr(
        "version_id",
        "export_date",
        "gar_xml_delta_url AS delta_url",
        "gar_xml_full_url AS full_url",
        "is_new",
        "has_delta",
        "has_full",
        "needed",
    )


def sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how far each subscribed region lags behind the latest registered release."""
    dataset = Dataset(spark, data_dir)
    return releases.get_sync_status(
        dataset.table("sync_state"), dataset.table("releases")
    )


def load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the regions that have never been loaded and return the resulting records."""
    store, landing = Dataset(spark, data_dir).restore(tables=(), landed=NO_DELTAS)
    update.load_snapshot(store, landing, new_scratch_path(spark, "reports"))
    loaded_df = _records(store, store.layout).withColumnRenamed(
        "version_sync", "version_id"
    )
    return loaded_df.select(
        "region", "table_name", "version_id", "record_key", "fields"
    )


def update_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the regular update and return the resulting row counts per region and table."""
    store, landing = Dataset(spark, data_dir).restore()
    update.update_store(
        store, landing, report_folder=new_scratch_path(spark, "reports")
    )
    return with_watermarks(count_table_rows(store.read, store.layout.values()), store)


def object_params(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Update a store with all parameter tables, then write each object's values and address."""
    dataset = Dataset(spark, data_dir)
    members_df = select_members(dataset.landing().members())
    param_names_df = members_df.filter(
        "region > 0 AND endswith(table_name, '_params')"
    ).select("table_name")
    table_names = [
        *STANDARD_LAYOUT,
        *(row.table_name for row in param_names_df.distinct().collect()),
    ]
    store, landing = dataset.restore(
        layout={name: get_standard_table(name) for name in table_names}
    )
    update.update_store(
        store, landing, report_folder=new_scratch_path(spark, "reports")
    )
    registry = store.registry()
    param_tables = {
        name: store.read(name) for name in store.layout if name.endswith("_params")
    }
    params_df = params.get_object_params(
        node_addresses(registry), param_tables, registry.type_words, as_of
    )
    columns = (
        "objectid",
        "typeid",
        "levelid",
        "param_table",
        "param_name",
        "value",
        "address",
    )
    return write_table(
        params_df.select(*columns), new_scratch_path(spark, "object_params")
    )


def update_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test failure recovery by abandoning an update after its first table and rerunning it twice.

    Each rerun uses only the store's persisted state. Returns that first table, `adm_hierarchy`.
    """
    store, landing = Dataset(spark, data_dir).restore()
    update.stage_update(store, landing).write_table(store, "adm_hierarchy")
    update.update_store(Store(spark, store.root), landing)
    if update.update_store(Store(spark, store.root), landing).plan:
        raise RuntimeError("the resumed update left archives unapplied")
    return with_watermarks(store.read("adm_hierarchy"), store)


def update_and_refresh(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the nightly job on a store with published serving tables and return the main one."""
    dataset = Dataset(spark, data_dir)
    folder = new_scratch_path(spark, "serving")
    catalog_df = dataset.table("scope_catalog")
    publish = partial(
        serving.refresh_serving, dataset.registry, catalog_df, folder, as_of
    )
    (store, landing), _ = run_concurrently(spark, [dataset.restore, publish])
    serving.record_serving_watermarks(store, folder)
    serving.update_and_refresh(store, landing, catalog_df, folder, as_of)
    return spark.read.parquet(f"{folder}/{scope.MAIN_TABLE}").drop("region")


def add_region(spark: SparkSession, data_dir: str, region: int = 25) -> DataFrame:
    """Subscribe to a region, update only that region and return its registry entries."""
    store, landing = Dataset(spark, data_dir).restore(REGIONAL_TABLES)
    admin.add_region(store, region)
    update.update_store(store, landing, regions=[region])
    return with_watermarks(
        store.read("reestr_objects").filter(F.col("region") == region), store
    )


def drop_region(spark: SparkSession, data_dir: str, region: int = 1) -> DataFrame:
    """Drop a region and count the remaining rows per region and regional table."""
    store = Dataset(spark, data_dir).restore_store(REGIONAL_TABLES)
    admin.drop_region(store, region)
    counts_df = count_table_rows(
        store.read, [store.layout[name] for name in REGIONAL_TABLES]
    )
    subscribed_df = store.sync_state().withColumn("is_subscribed", F.lit(True))
    remaining_df = counts_df.join(subscribed_df, "region", "left").fillna(
        {"is_subscribed": False}
    )
    return remaining_df.select(
        "region", "table_name", "n_rows", "is_subscribed", "version_sync"
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tables into a new store and return the row counts before and after."""
    dataset = Dataset(spark, data_dir)
    store = Store.create(spark, new_scratch_path(spark, "store"))
    admin.compact_store(store, read=dataset.registry.source_table)
    join_keys = ["region", "table_name"]
    before_df = count_table_rows(
        dataset.registry.source_table, STANDARD_LAYOUT.values()
    )
    after_df = count_table_rows(store.read, STANDARD_LAYOUT.values())
    return before_df.selectExpr(*join_keys, "n_rows AS n_before").join(
        after_df.selectExpr(*join_keys, "n_rows AS n_after"), join_keys, "left"
    )
