"""Queries that inspect and validate the landed manifest and archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetledger.jobs import archives
from streetledger.jobs.admin import infer_sample_schema
from streetledger.jobs.update import get_current_releases
from streetledger.model import STANDARD_LAYOUT
from streetledger.operators import members, records, schema
from streetledger.operators.addresses import node_addresses
from streetledger.plans.scratch import new_scratch_path
from streetledger.sources.dataset import Dataset
from streetledger.sources.landing import ZipLanding
from streetledger.sources.manifest import MANIFEST_NAME
from streetledger.sources.parquet import write_table

SAMPLE_REGION = 2


def _get_latest_full_names(dataset: Dataset) -> list[str]:
    return archives.get_latest_full_archive(
        get_current_releases(dataset.landing(), dataset.table("releases"))
    )


def _restore_latest_full_zip(dataset: Dataset) -> tuple[ZipLanding, list[str]]:
    file_names = _get_latest_full_names(dataset)
    return dataset.restore_landing(F.col("file_name").isin(file_names)), file_names


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the releases listed in the publisher's manifest file."""
    return (
        Dataset(spark, data_dir)
        .restore_landing(F.col("file_name") == MANIFEST_NAME)
        .manifest()
    )


def select_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive members to read, each with its target table and region."""
    landing = Dataset(spark, data_dir).landing()
    return members.select_members(landing.members()).drop("size", "source")


def scan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one untyped row per attribute of every record in the zip files."""
    landing = Dataset(spark, data_dir).restore_landing()
    members_df = members.select_members(landing.members()).select(
        "file_name", "member", "source"
    )
    attributes_df = records.explode_attributes(landing.scan(members_df))
    return attributes_df.select(
        "file_name", "member", "record_no", "attribute", "value"
    )


def discover_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each table's attributes across all landed releases."""
    landing = Dataset(spark, data_dir).landing()
    return schema.discover_columns(
        landing.scan(members.select_members(landing.members()))
    )


def schema_drift(
    spark: SparkSession, data_dir: str, sample_region: int = SAMPLE_REGION
) -> DataFrame:
    """Find tables and columns in deltas that are missing from the sample region's schema."""
    dataset = Dataset(spark, data_dir)
    landing = dataset.landing()
    baseline_schema = infer_sample_schema(
        landing, get_current_releases(landing, dataset.table("releases")), sample_region
    )
    delta_members_df = members.select_members(landing.members()).filter(
        F.col("kind") == "delta"
    )
    return schema.detect_schema_drift(landing.scan(delta_members_df), baseline_schema)


def archive_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of archive data that can't be loaded into the standard tables."""
    landing = Dataset(spark, data_dir).landing()
    members_df = members.select_members(landing.members()).filter("is_kept")
    faults_df = records.summarize_archive_faults(
        records.validate_records(landing.scan(members_df))
    )
    return write_table(faults_df, new_scratch_path(spark, "faults"))


def conform_records(
    spark: SparkSession, data_dir: str, table_name: str = "addr_obj"
) -> DataFrame:
    """Return one table's valid records from all archives, cast to the table's schema."""
    landing = Dataset(spark, data_dir).landing()
    table = STANDARD_LAYOUT[table_name]
    layout = {table_name: table}
    members_df = members.select_members(landing.members(), layout).filter("is_kept")
    return records.conform_records(
        records.validate_records(landing.scan(members_df), layout), table, "file_name"
    )


def export_region(
    spark: SparkSession, data_dir: str, region: int = SAMPLE_REGION
) -> DataFrame:
    """Export a region of the latest full archive as text and return the lines."""
    landing, file_names = _restore_latest_full_zip(Dataset(spark, data_dir))
    return archives.export_region(
        landing, file_names, region, new_scratch_path(spark, "export")
    )


def archive_to_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all object addresses directly from the latest full archive, without a store."""
    landing, file_names = _restore_latest_full_zip(Dataset(spark, data_dir))
    return archives.archive_to_addresses(
        landing, file_names, new_scratch_path(spark, "addresses")
    )


def municipal_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build addresses from the latest full archive's municipal hierarchy, which loads skip."""
    landing, file_names = _restore_latest_full_zip(Dataset(spark, data_dir))
    skip = [pattern for pattern in members.DEFAULT_SKIP if pattern != "MUN_HIERARCHY"]
    snapshot = archives.Snapshot.read(landing, file_names, "mun_hierarchy", skip)
    addresses_df = node_addresses(snapshot.registry())
    return addresses_df.select("objectid", "region", "parentobjid", "address")


def snapshot_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys whose rows differ between the loaded regions and the latest full archive."""
    dataset = Dataset(spark, data_dir)
    return archives.reconcile_snapshot(
        dataset.landing(),
        _get_latest_full_names(dataset),
        dataset.registry,
        dataset.table("sync_state"),
    )
