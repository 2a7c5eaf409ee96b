"""Resolve the user-selected subset of the registry and build its serving tables.

The *catalog* lists objects of any level. Its enabled entries that are hierarchy nodes are the
*seeds*. The scope consists of the seeds, their descendants, and any of their ancestors that are not
in the catalog, so disabling the entry for a seed's ancestor excludes that ancestor.
"""

from datetime import date
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetledger.functions import levels
from streetledger.model import Registry
from streetledger.operators import walks
from streetledger.operators.addresses import build_chain_addresses
from streetledger.operators.objects import (
    active_nodes,
    filter_active_records,
    get_current_edges,
    get_current_records,
    deduplicate_objects,
    materialize_nodes,
)
from streetledger.operators.params import HOUSE_PARAMS, pivot_params
from streetledger.plans.relational import skew_join
from streetledger.plans.scratch import materialize, materialize_with_metrics

MAIN_TABLE = "gar_reestr_objects"


def classify_catalog_entries(catalog: DataFrame, registry: Registry) -> DataFrame:
    """Return each catalog entry with a `status`: `seed`, or the reason it can't be served."""
    registry = registry.only(catalog.select("objectid"))
    edges_df = get_current_edges(registry.edges).select(
        "objectid", "parentobjid", F.lit(1).alias("_edge")
    )
    status = (
        F.when(~F.col("is_active"), "disabled")
        .when(F.col("region").isNull(), "unknown")
        .when(~F.col("isactive").eqNullSafe(True), "retired")
        .when(F.col("_edge").isNull(), "unlinked")
        .otherwise("seed")
    )
    seed_columns = [
        F.when(F.col("status") == "seed", F.col(name)).alias(name)
        for name in ("objectguid", "levelid", "parentobjid")
    ]
    return (
        catalog.join(deduplicate_objects(registry.objects), "objectid", "left")
        .join(edges_df, "objectid", "left")
        .withColumn("status", status)
        .select("objectid", "name", "status", *seed_columns)
    )


def flag_catalog_nodes(
    nodes: DataFrame, catalog: DataFrame, *columns: str
) -> DataFrame:
    """Materialize the nodes with `is_listed` and `is_seed`. A null `is_active` counts as true."""
    is_enabled = F.max(F.coalesce("is_active", F.lit(True))).alias("_enabled")
    return materialize_nodes(
        nodes.join(catalog.groupBy("objectid").agg(is_enabled), "objectid", "left"),
        *columns,
        F.col("_enabled").isNotNull().alias("is_listed"),
        F.col("_enabled").eqNullSafe(True).alias("is_seed"),
    )


def expand_scope_down(marked: DataFrame) -> DataFrame:
    """Return the seeds and their descendants, with `nearest_seed` and the `distance` to it."""
    # Truncating every chain at its first seed makes that seed the root, even on a cycle.
    truncated_df = marked.withColumns(
        {
            "_up": F.when(~F.col("is_seed"), F.col("parentobjid")),
            "nearest_seed": F.when(F.col("is_seed"), F.col("objectid")),
        }
    )
    return (
        walks.fold_chains(truncated_df, {"nearest_seed": walks.nearest}, parent="_up")
        .filter(F.col("nearest_seed").isNotNull())
        .selectExpr(
            "objectid", "levelid", "parentobjid", "nearest_seed", "depth AS distance"
        )
    )


def expand_scope_up(marked: DataFrame) -> DataFrame:
    """Return the ancestors of the seeds that are not listed in the catalog."""
    ancestors_df = walks.walk_up(
        marked.filter("is_seed").selectExpr("0 AS seed", "objectid"), marked
    )
    unlisted_df = marked.filter("is_parent AND NOT is_listed").join(
        ancestors_df, "objectid", "left_semi"
    )
    return unlisted_df.select("objectid", "levelid", "parentobjid")


def filter_nodes_in_scope(marked: DataFrame) -> DataFrame:
    """Return the rows of `marked` selected by `expand_scope_down` or `expand_scope_up`."""
    return scope_with_chains(marked).filter("in_scope").drop("in_scope")


def scope_with_chains(marked: DataFrame) -> DataFrame:
    """Return the rows of `marked` that are `in_scope`, plus the disabled entries on their chains.

    A single traversal resolves both ancestors and descendants, and fully covers short cyclic
    chains. Cyclic chains are traversed again, separately, only if some were too long to cover.
    """
    folds = {"_has_seed": or_, "_members": walks.listed}
    nodes_df = marked.withColumns(
        {"_has_seed": F.col("is_seed"), "_members": F.array("objectid")}
    )
    chains_df = walks.fold_chains(nodes_df, folds, keep_partial=folds)
    has_duplicates = F.size(F.array_distinct("_members")) < F.size("_members")
    # A null member is a sentinel for a cyclic chain whose traversal has not yet revisited a node.
    member_ids = F.when(F.col("is_endless") & ~has_duplicates, F.array(F.lit(None)))
    member_ids = member_ids.when(F.col("is_seed"), F.col("_members"))
    members_df = chains_df.filter("is_seed OR is_parent").select(
        F.explode(member_ids).alias("objectid")
    )
    members_df, metrics = materialize_with_metrics(
        members_df.distinct(), has_long_chains=F.max(F.col("objectid").isNull())
    )
    related_df = members_df.withColumn("_is_beneath", F.lit(False))
    if metrics["has_long_chains"]:
        cyclic_df = materialize_nodes(
            chains_df.filter("is_endless"), "is_listed", "is_seed"
        )
        related_df = related_df.union(
            expand_scope_down(cyclic_df).select("objectid", F.lit(True))
        )
        related_df = related_df.union(
            expand_scope_up(cyclic_df).select("objectid", F.lit(False))
        )
        related_df = materialize(
            related_df.groupBy("objectid").agg(F.expr("max(_is_beneath) _is_beneath"))
        )
    return (
        chains_df.join(related_df, "objectid", "left")
        .filter("_has_seed OR _is_beneath IS NOT NULL")
        .selectExpr(
            *marked.columns, "_has_seed OR _is_beneath OR NOT is_listed AS in_scope"
        )
    )


def build_scoped_objects(catalog: DataFrame, registry: Registry) -> DataFrame:
    """Build the main serving table. Addresses also include out-of-scope ancestors.

    The scope is resolved from the parent links alone. Only in-scope nodes and their ancestor chains
    are then enriched with GUIDs, details and labels.
    """
    nodes_df = materialize(
        scope_with_chains(flag_catalog_nodes(active_nodes(registry), catalog, "region"))
    )
    objects_df = deduplicate_objects(
        filter_active_records(registry.sieved(nodes_df).objects)
    )
    nodes_df = nodes_df.join(
        objects_df.select("objectid", "objectguid"), "objectid", "left"
    )
    scoped_df = build_chain_addresses(
        nodes_df, registry, "objectguid", "region", "in_scope"
    ).filter("in_scope")
    return scoped_df.withColumn(
        "object_table", levels.classify_level(F.col("levelid"))
    ).selectExpr(
        "objectid",
        "objectguid",
        "levelid",
        "object_table",
        "parentobjid AS parentobjectid_adm",
        "address AS full_address",
        "region",
    )


def _join_current_record(
    scope: DataFrame, registry: Registry, source: str, *columns: str
) -> DataFrame:
    objects_df = scope.filter(F.col("object_table") == levels.SERVING_TABLES[source])
    records_df = registry.sieved(objects_df).source_table(source)
    return objects_df.join(get_current_records(records_df, *columns), "objectid")


def build_scoped_addresses(scope: DataFrame, registry: Registry) -> DataFrame:
    """Return the in-scope places that have an active record, with their `name`."""
    return _join_current_record(scope, registry, "addr_obj", "name")


def build_scoped_units(scope: DataFrame, registry: Registry, source: str) -> DataFrame:
    """Return in-scope plots, apartments, rooms or parking spaces with their active `number`."""
    return _join_current_record(scope, registry, source, "number")


def build_scoped_houses(scope: DataFrame, registry: Registry, as_of: date) -> DataFrame:
    """Return in-scope buildings with their active numbers and type, and parameters on `as_of`."""
    number_columns = ("housenum", "addnum1", "addnum2")
    houses_df = _join_current_record(
        scope, registry, "houses", *number_columns, "housetype"
    )
    house_types_df = registry.source_table("house_types").groupBy(
        F.col("id").alias("housetype")
    )
    house_types_df = house_types_df.agg(F.lower(F.max("name")).alias("type_name"))
    params_df = registry.sieved(scope.filter(F.col("levelid") == levels.HOUSE)).params
    enriched_df = skew_join(
        pivot_params(houses_df, params_df, as_of), house_types_df, "housetype", "left"
    )
    return enriched_df.select(
        *scope.columns,
        *number_columns,
        *HOUSE_PARAMS,
        F.col("type_name").alias("housetype"),
    )


def build_dependent_table(
    scope: DataFrame, registry: Registry, source: str, as_of: date
) -> DataFrame:
    """Build the serving table derived from the main table and the detail table `source`."""
    if source == "addr_obj":
        return build_scoped_addresses(scope, registry)
    if source == "houses":
        return build_scoped_houses(scope, registry, as_of)
    return build_scoped_units(scope, registry, source)
