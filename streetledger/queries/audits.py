"""Data quality and profiling reports for the registry."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from streetledger.learning import apartment_buildings
from streetledger.operators import audits, buildings, history, labels, params, profiles
from streetledger.operators.objects import active_nodes, get_detailed_nodes
from streetledger.plans.scratch import new_scratch_path
from streetledger.queries import AS_OF
from streetledger.sources.dataset import Dataset
from streetledger.sources.parquet import write_table


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rows that would violate serving and control table key constraints."""
    dataset = Dataset(spark, data_dir)
    tables = map(dataset.table, ("scope_catalog", "releases", "sync_state"))
    return write_table(
        audits.check_constraints(dataset.registry, *tables),
        new_scratch_path(spark, "violations"),
    )


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies between the registry, the hierarchy and the detail tables."""
    return audits.audit_integrity(Dataset(spark, data_dir).registry)


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find broken links, gaps and overlaps in the version history of places."""
    return history.audit_history(Dataset(spark, data_dir).registry.places)


def param_conflicts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find buildings with multiple valid values for one parameter, and report the served value."""
    return params.find_param_conflicts(Dataset(spark, data_dir).registry.params, as_of)


def shared_cadastral_numbers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find buildings that share a cadastral number and may therefore be duplicates."""
    return buildings.find_shared_cadastral_numbers(
        Dataset(spark, data_dir).registry, as_of
    )


def unmatched_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find type codes that objects reference but that are missing from the lookup tables."""
    registry = Dataset(spark, data_dir).registry
    return labels.find_unmatched_types(
        get_detailed_nodes(registry), registry.type_words
    )


def similar_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find neighbouring places whose names differ by one character."""
    return audits.find_similar_place_names(Dataset(spark, data_dir).registry)


def approx_region_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hierarchy's object, parent and path counts, per region and overall."""
    return profiles.approx_region_profile(Dataset(spark, data_dir).registry.edges)


def fanout_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the number of children per parent, such as buildings per street."""
    return profiles.compute_fanout_quantiles(
        active_nodes(Dataset(spark, data_dir).registry)
    )


def predict_apartment_buildings(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each building's predicted apartment-building probability and its actual flag."""
    registry = Dataset(spark, data_dir).registry
    folder = new_scratch_path(spark, "building_models")
    return apartment_buildings.predict_apartment_buildings(registry, as_of, folder)
