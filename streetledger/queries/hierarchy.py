"""Queries for the ancestors and descendants of objects."""

from pyspark.sql import DataFrame, SparkSession

from streetledger.operators import buildings, hierarchy
from streetledger.operators.addresses import resolve_addresses
from streetledger.operators.objects import active_nodes
from streetledger.plans.scratch import new_scratch_path
from streetledger.sources.dataset import Dataset
from streetledger.sources.parquet import write_table

TOWN = "Велтармск"


def descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all descendants of each object in the catalog."""
    dataset = Dataset(spark, data_dir)
    return hierarchy.find_descendants(dataset.table("scope_catalog"), dataset.registry)


def ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ancestors of each object referenced by a lookup."""
    dataset = Dataset(spark, data_dir)
    return hierarchy.find_ancestors(dataset.table("lookups"), dataset.registry)


def has_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every `ancestry` lookup using the stored paths."""
    dataset = Dataset(spark, data_dir)
    return hierarchy.has_ancestor(
        dataset.calls("ancestry", "objectid", "ancestor_id"), dataset.registry.edges
    )


def objects_under_name(
    spark: SparkSession, data_dir: str, name: str = TOWN
) -> DataFrame:
    """Return all objects in the named town with their addresses."""
    registry = Dataset(spark, data_dir).registry
    return resolve_addresses(
        hierarchy.find_objects_under_name(registry, name), registry
    )


def apartment_buildings_under_name(
    spark: SparkSession, data_dir: str, name: str = TOWN
) -> DataFrame:
    """Return the apartment buildings in the named town, one row per house record and flag."""
    objects_df = objects_under_name(spark, data_dir, name)
    return buildings.filter_apartment_buildings(
        objects_df, Dataset(spark, data_dir).registry
    )


def hierarchy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the closure table of all object-ancestor pairs, for subtree reports."""
    closure_df = hierarchy.hierarchy_closure(
        active_nodes(Dataset(spark, data_dir).registry)
    )
    return write_table(closure_df, new_scratch_path(spark, "hierarchy_closure"))


def subtree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each place's descendants by object kind."""
    return hierarchy.compute_subtree_counts(
        active_nodes(Dataset(spark, data_dir).registry)
    )


def hierarchy_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each object's root node, which exposes orphaned subtrees and cycles."""
    return hierarchy.find_hierarchy_roots(
        active_nodes(Dataset(spark, data_dir).registry)
    )


def path_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects whose stored path contradicts their parent links, with the expected path."""
    return hierarchy.audit_paths(active_nodes(Dataset(spark, data_dir).registry))
