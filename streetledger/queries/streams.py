"""Streaming jobs that replay the dataset's history in several batches, with restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetledger.plans.scratch import new_scratch_path
from streetledger.queries.store import with_watermarks
from streetledger.sources.dataset import Dataset
from streetledger.sources.landing import TableLanding
from streetledger.sources.parquet import RegionalTable
from streetledger.streaming import lookups, monitors, sync
from streetledger.streaming.replay import run_available_now, replay, split_by_time


def sync_stream(spark: SparkSession, data_dir: str, n_batches: int = 3) -> DataFrame:
    """Sync a store as the deltas land and return its final `addr_obj` records."""
    dataset = Dataset(spark, data_dir)
    store = dataset.restore_store()
    landed_files = dataset.table("landed_files")
    landing_dir = new_scratch_path(spark, "landing")
    checkpoint = new_scratch_path(spark, "checkpoint")
    # The manifest and the full archives get a null `due_at`, which puts them in the first batch.
    landed_files = landed_files.withColumn(
        "due_at", F.when(F.col("file_name").endswith("_delta.zip"), F.col("landed_at"))
    )
    for batch_filter in split_by_time(landed_files, "due_at", n_batches):
        TableLanding(landed_files.filter(batch_filter)).pack(landing_dir)
        run_available_now(sync.sync_stream(store, landing_dir, checkpoint))
    return with_watermarks(store.read("addr_obj"), store)


def _build_summary_table(
    dataset: Dataset, summarize: Callable[[DataFrame], DataFrame], key: str
) -> DataFrame:
    landed_files = dataset.table("landed_files")
    table = RegionalTable(
        dataset.spark,
        new_scratch_path(dataset.spark, summarize.__name__),
        summarize(landed_files).schema,
    )
    replay(
        landed_files,
        "landed_at",
        lambda stream, checkpoint: monitors.upsert_to_table(
            summarize(stream), table, [key], checkpoint
        ),
    )
    return table.read()


def stream_latest_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published state of every object in the delta stream."""
    return _build_summary_table(
        Dataset(spark, data_dir), monitors.latest_registry, "objectid"
    )


def stream_landing_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members and records per archive and region as they land."""
    return _build_summary_table(
        Dataset(spark, data_dir), monitors.landing_progress, "file_name"
    )


def stream_address_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed lookup that references an object, with its GUID and address."""
    dataset = Dataset(spark, data_dir)
    object_lookup = lookups.build_object_lookup(
        dataset.registry, dataset.table("scope_catalog")
    )
    output_path = new_scratch_path(spark, "answers")
    replay(
        dataset.table("lookups"),
        "asked_at",
        lambda stream, checkpoint: lookups.answer_lookups(
            stream, object_lookup, output_path, checkpoint
        ),
    )
    return spark.read.schema(lookups.ANSWERS_DDL).parquet(output_path).drop("batch")
