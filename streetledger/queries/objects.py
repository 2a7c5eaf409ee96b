"""Object-level queries for current state, labels, parameters and history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from streetledger.operators import history, labels, objects, params
from streetledger.queries import AS_OF
from streetledger.sources.dataset import Dataset


def active_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active objects, each with its kind and current parent."""
    return objects.active_nodes(Dataset(spark, data_dir).registry).drop(
        "path", "is_parent"
    )


def object_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's name or number and its type from the detail table for its level."""
    details_df = objects.get_detailed_nodes(Dataset(spark, data_dir).registry)
    return details_df.select(
        "objectid", "levelid", "detail_id", "title", "typename", "type_id"
    )


def type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's type label, abbreviated (`ул.`) and in full (`улица`)."""
    registry = Dataset(spark, data_dir).registry
    return labels.get_type_labels(
        objects.get_detailed_nodes(registry), registry.type_words
    )


def object_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's display label with its type abbreviated, in full and omitted."""
    registry = Dataset(spark, data_dir).registry
    labels_df = labels.object_labels(
        objects.get_detailed_nodes(registry), registry.type_words
    )
    return labels_df.select("objectid", "levelid", *labels.LABEL_COLUMNS.values())


def registry_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and usable objects by region and kind."""
    return objects.summarize_registry(Dataset(spark, data_dir).registry)


def valid_params(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return unexpired building parameters with their type names."""
    registry = Dataset(spark, data_dir).registry
    return params.get_named_params(registry.params, registry.type_words, as_of)


def pivot_params(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Pivot each building's apartment-building flag, cadastral number and postcode into columns."""
    registry = Dataset(spark, data_dir).registry
    return params.pivot_house_params(registry.houses, registry.params, as_of)


def object_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered version history of the places referenced by a lookup or the catalog."""
    dataset = Dataset(spark, data_dir)
    lookup_ids_df, catalog_ids_df = (
        dataset.table(name).select("objectid") for name in ("lookups", "scope_catalog")
    )
    return history.get_object_history(
        dataset.registry.places, lookup_ids_df.union(catalog_ids_df)
    )


def successor_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each retired place to its active successor, for updating stale references."""
    return history.find_successor_objects(Dataset(spark, data_dir).registry.places)
