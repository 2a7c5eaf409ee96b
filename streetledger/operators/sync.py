"""Plan which archives an update applies to each region, and advance the region watermarks.

A region's *watermark* is the last release applied to it, or null if it was never loaded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetledger.operators.releases import get_releases_after, with_release_calendar


def get_pending_archives(sync_state_df: DataFrame, releases_df: DataFrame) -> DataFrame:
    """Return each region's pending archives by `step`. `file_name` is null until the file lands.

    A region that was never loaded starts from the latest full archive, followed by the deltas.
    """
    is_initial_load = F.col("version_sync").isNull()
    snapshot = F.struct(
        F.col("full_version").alias("version_id"), F.col("full_file").alias("file_name")
    )
    deltas = get_releases_after(F.coalesce("version_sync", "full_version"))
    archives = F.when(is_initial_load, F.array_prepend(deltas, snapshot)).otherwise(
        deltas
    )
    kind = F.when(is_initial_load & (F.col("index") == 0), "full").otherwise("delta")
    return (
        with_release_calendar(sync_state_df, releases_df)
        .select(
            "region", "version_sync", F.posexplode(archives).alias("index", "archive")
        )
        .withColumns({"step": F.col("index") + 1, "kind": kind})
        .select("region", "version_sync", "step", "kind", "archive.*")
    )


def flag_blocked_steps(
    pending_df: DataFrame, faults_df: DataFrame | None = None
) -> DataFrame:
    """Add each step's `obstacle` (`missing` or `faulty`), if any, and its `is_applied` flag.

    A region stops at its first blocked step, because skipping a delta would permanently lose its
    changes. `faults_df` has a `region` and a `file_name`; a fault blocks only that region.
    """
    block_reason = F.when(F.col("file_name").isNull(), "missing")
    steps_df = pending_df
    if faults_df is not None:
        faulty_files_df = faults_df.select(
            "region", "file_name", F.lit("faulty").alias("_fault")
        ).distinct()
        steps_df = pending_df.join(faulty_files_df, ["region", "file_name"], "left")
        block_reason = block_reason.otherwise(F.col("_fault"))
    cumulative_window = Window.partitionBy("region").orderBy("step")
    steps_df = steps_df.select(*pending_df.columns, block_reason.alias("obstacle"))
    return steps_df.withColumn(
        "is_applied", F.count("obstacle").over(cumulative_window) == 0
    )


def build_sync_plan(steps_df: DataFrame) -> DataFrame:
    """Return the steps that an update will apply."""
    return steps_df.filter("is_applied").select(
        "region", "step", "kind", "version_id", "file_name"
    )


def advance_watermarks(sync_state_df: DataFrame, steps_df: DataFrame) -> DataFrame:
    """Return each region's watermark before and after the plan, and where and why it is blocked."""
    blocked_step = F.when(F.col("obstacle").isNotNull(), F.col("step"))
    progress_df = steps_df.groupBy("region").agg(
        F.max(F.when(F.col("is_applied"), F.col("version_id"))).alias("reached"),
        F.count_if("is_applied").alias("n_applied"),
        F.min_by("version_id", blocked_step).alias("blocked_at"),
        F.min_by("obstacle", blocked_step).alias("reason"),
    )
    return sync_state_df.join(progress_df, "region", "left").select(
        "region",
        F.col("version_sync").alias("version_before"),
        F.coalesce("reached", "version_sync").alias("version_after"),
        F.coalesce("n_applied", F.lit(0)).alias("n_applied"),
        "blocked_at",
        "reason",
    )


def subscribe_regions(sync_state_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Add each `region` not yet in the sync state, with a null watermark."""
    new_regions_df = (
        regions_df.select("region")
        .distinct()
        .join(sync_state_df, "region", "left_anti")
    )
    return sync_state_df.unionByName(new_regions_df, allowMissingColumns=True)
