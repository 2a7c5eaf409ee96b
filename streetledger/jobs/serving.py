"""Full refresh of the serving tables."""

from datetime import date
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetledger.functions.levels import SERVING_TABLES
from streetledger.jobs.update import update_store
from streetledger.model import Registry
from streetledger.operators import scope
from streetledger.plans.concurrency import run_concurrently
from streetledger.plans.scratch import scratch_block
from streetledger.sources.landing import Landing
from streetledger.sources.parquet import RegionalTable
from streetledger.sources.store import Store


def publish_table(
    df: DataFrame, path: str, unique: str | None = "objectid"
) -> RegionalTable:
    """Overwrite a published table, raising ValueError if the `unique` column has duplicates.

    Uniqueness is checked by the tasks that write the new files, so a violation leaves the existing
    rows intact.
    """
    table = RegionalTable(df.sparkSession, path, df.schema)
    if unique:
        counted_df = df.withColumn(
            "_n", F.count(unique).over(Window.partitionBy(unique))
        )
        error_message = F.concat_ws(
            " ", F.lit(f"{path} would hold {unique}"), unique, F.lit("twice")
        )
        df = counted_df.filter(
            F.assert_true(F.col("_n") <= 1, error_message).isNull()
        ).drop("_n")
    try:
        table.replace(df)
    except PySparkException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise ValueError(error.getMessageParameters()["errorMessage"]) from error
    return table


def refresh_serving(
    registry: Registry, catalog: DataFrame, folder: str, as_of: date
) -> dict[str, DataFrame]:
    """Recompute the seven serving tables in `folder` and return them keyed by name.

    The main table is written first, then read back to derive the other six.
    """
    with scratch_block(catalog.sparkSession):
        objects_df = scope.build_scoped_objects(catalog, registry)
        main_df = publish_table(objects_df, f"{folder}/{scope.MAIN_TABLE}").read()

    def publish_dependent_table(source: str, name: str) -> tuple[str, DataFrame]:
        df = scope.build_dependent_table(main_df, registry, source, as_of)
        return name, publish_table(df, f"{folder}/{name}").read()

    jobs = [
        partial(publish_dependent_table, source, name)
        for source, name in SERVING_TABLES.items()
    ]
    return {
        scope.MAIN_TABLE: main_df,
        **dict(run_concurrently(catalog.sparkSession, jobs)),
    }


def _get_watermarks(store: Store, folder: str) -> DataFrame:
    return store.sync_state().withColumn("folder", F.lit(folder))


def record_serving_watermarks(store: Store, folder: str) -> None:
    """Record that the serving tables in `folder` reflect the store's current watermarks."""
    store.save_control("served", _get_watermarks(store, folder))


def update_and_refresh(
    store: Store,
    landing: Landing,
    catalog: DataFrame,
    folder: str,
    as_of: date,
    report_folder: str | None = None,
) -> bool:
    """Run the nightly job: update the store, then refresh the serving tables if they are stale.

    Staleness is based on the watermarks of the last successful refresh, so a failed refresh is
    retried on the next run even if no new archive is applied. Returns whether a refresh ran.
    """
    with scratch_block(store.spark):
        update_store(store, landing, report_folder=report_folder)
    if store.holds("served", _get_watermarks(store, folder)):
        return False
    refresh_serving(store.registry(), catalog, folder, as_of)
    record_serving_watermarks(store, folder)
    return True
