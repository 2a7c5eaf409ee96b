"""Track published releases, the availability of their archives, and each region's sync lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetledger.operators.members import build_archive_name

LOCAL_FILES = {"delta": "gar_xml_delta_local_file", "full": "gar_xml_full_local_file"}


def _get_max_version(releases_df: DataFrame) -> Column:
    return releases_df.select(F.max("version_id")).scalar()


def latest_full(releases_df: DataFrame) -> DataFrame:
    """Return the `version_id` and `file_name` of the latest local full archive, if there is one."""
    available_df = releases_df.select(
        "version_id", F.col(LOCAL_FILES["full"]).alias("file_name")
    ).dropna()
    return available_df.orderBy(F.desc("version_id")).limit(1)


def append_new_releases(manifest_df: DataFrame, releases_df: DataFrame) -> DataFrame:
    """Append the manifest releases newer than the latest known version, flagged with `is_new`.

    Late-arriving older releases are ignored, as region watermarks may already be past them.
    """
    new_releases_df = manifest_df.filter(
        F.col("version_id") > F.coalesce(_get_max_version(releases_df), F.lit(0))
    )
    new_releases_df = new_releases_df.withColumnsRenamed(
        {"delta_url": "gar_xml_delta_url", "full_url": "gar_xml_full_url"}
    )
    return releases_df.withColumn("is_new", F.lit(False)).unionByName(
        new_releases_df.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )


def update_local_files(releases_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Set each release's local file columns to the matching `file_name` values in `landed_df`."""
    for kind, column in LOCAL_FILES.items():
        files_df = landed_df.select(F.col("file_name").alias("_found"))
        join_condition = build_archive_name(F.col("version_id"), F.lit(kind)) == F.col(
            "_found"
        )
        releases_df = releases_df.join(files_df, join_condition, "left").withColumn(
            column, F.col("_found")
        )
        releases_df = releases_df.drop("_found")
    return releases_df


def with_archive_availability(releases_df: DataFrame) -> DataFrame:
    """Add `has_delta`, `has_full`, and the kind of archive that is still `needed`, if any.

    Missing deltas after the latest local full archive are needed. If there is no local full
    archive, the full archive of the latest release is needed instead.
    """
    version = F.col("version_id")
    full_version = latest_full(releases_df).select("version_id").scalar()
    availability = {
        f"has_{kind}": F.col(column).isNotNull() for kind, column in LOCAL_FILES.items()
    }
    needed_kind = F.when((version > full_version) & ~availability["has_delta"], "delta")
    needed_kind = needed_kind.when(
        full_version.isNull() & (version == _get_max_version(releases_df)), "full"
    )
    return releases_df.withColumns({**availability, "needed": needed_kind})


def with_release_calendar(
    sync_state_df: DataFrame, releases_df: DataFrame
) -> DataFrame:
    """Add `calendar` (all releases, sorted), `full_version` and `full_file` to each region.

    Releases are published a few times a week regardless of registry size, so the array stays small.
    """
    release = F.struct("version_id", F.col(LOCAL_FILES["delta"]).alias("file_name"))
    full_version = F.when(F.col(LOCAL_FILES["full"]).isNotNull(), F.col("version_id"))
    summary = F.struct(
        F.sort_array(F.collect_list(release)).alias("calendar"),
        F.max(full_version).alias("full_version"),
        F.max_by(LOCAL_FILES["full"], full_version).alias("full_file"),
    )
    with_summary_df = sync_state_df.withColumn(
        "_summary", releases_df.select(summary).scalar()
    )
    return with_summary_df.select(*sync_state_df.columns, "_summary.*")


def get_releases_after(version: Column) -> Column:
    """Return a row's `calendar` entries newer than `version`, or an empty array if it is null."""
    return F.filter("calendar", lambda release: release["version_id"] > version)


def get_sync_status(sync_state_df: DataFrame, releases_df: DataFrame) -> DataFrame:
    """Return each region with the latest release, latest full archive and its lag in releases."""
    watermark = F.col("version_sync")
    releases_behind = F.size(
        F.when(watermark.isNull(), F.col("calendar")).otherwise(
            get_releases_after(watermark)
        )
    )
    return with_release_calendar(sync_state_df, releases_df).select(
        "region",
        "version_sync",
        F.array_max("calendar.version_id").alias("newest_version"),
        "full_version",
        "full_file",
        releases_behind.cast("bigint").alias("releases_behind"),
        (watermark.isNull() | (releases_behind > 0)).alias("is_stale"),
    )


def find_stale_regions(sync_state_df: DataFrame, releases_df: DataFrame) -> DataFrame:
    """Return the regions that were never loaded or lag behind the latest release."""
    return (
        get_sync_status(sync_state_df, releases_df)
        .filter("is_stale")
        .select("region", "version_sync")
    )
