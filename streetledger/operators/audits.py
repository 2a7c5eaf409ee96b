"""Data quality checks for the registry. Each reports all violations instead of failing fast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetledger.functions import levels
from streetledger.model import REGIONAL_TABLES, Registry
from streetledger.operators import spelling
from streetledger.operators.objects import (
    get_active_details,
    active_nodes,
    filter_active_records,
    get_current_records,
    join_object_details,
    deduplicate_objects,
)
from streetledger.operators.scope import flag_catalog_nodes, filter_nodes_in_scope
from streetledger.plans.relational import collect_true_conditions, skew_join, union_all
from streetledger.plans.scratch import materialize


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values that violate a unique constraint on `key`, with their row count `n`."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") > 1)


def check_constraints(
    registry: Registry, catalog: DataFrame, releases: DataFrame, sync_state: DataFrame
) -> DataFrame:
    """Return unique, not-null and foreign key violations as rows of `rule`, `value`, `n`.

    An object in scope must have `one_parent`, `one_detail` and a `unique_guid`. A catalog entry
    must be a `unique_entry` and a `complete_entry`, a release must have a `unique_version`, and a
    watermark must be a `known_version`.
    """
    scope = materialize(
        filter_nodes_in_scope(
            flag_catalog_nodes(active_nodes(registry), catalog, "objectguid")
        )
    )
    scope = scope.withColumn("source_table", levels.detail_table(F.col("levelid")))
    parents = (
        filter_active_records(registry.edges)
        .select("objectid", "parentobjid")
        .distinct()
    )
    details = get_active_details(registry).groupBy("objectid", "source_table").count()
    details = details.filter("count > 1").join(
        scope, ["objectid", "source_table"], "left_semi"
    )
    incomplete_entries = catalog.filter(
        "objectid IS NULL OR name IS NULL OR is_active IS NULL"
    )
    watermarks = sync_state.selectExpr("version_sync AS version_id").dropna()
    unknown_versions = watermarks.join(releases, "version_id", "left_anti")
    violations = {
        "one_parent": find_duplicate_keys(parents, "objectid").join(
            scope, "objectid", "left_semi"
        ),
        "one_detail": details.drop("source_table"),
        "unique_guid": find_duplicate_keys(scope, "objectguid"),
        "unique_entry": find_duplicate_keys(catalog, "objectid"),
        "complete_entry": incomplete_entries.groupBy("objectid").count(),
        "unique_version": find_duplicate_keys(releases, "version_id"),
        "known_version": unknown_versions.groupBy("version_id").count(),
    }
    return union_all(
        df.toDF("value", "n").selectExpr(f"'{rule}' AS rule", "string(value)", "n")
        for rule, df in violations.items()
    )


def audit_integrity(registry: Registry) -> DataFrame:
    """Return objects that are inconsistent across the registry, hierarchy and detail tables."""
    latest_edges = (
        filter_active_records(registry.edges)
        .groupBy("objectid")
        .agg(
            F.max_by("parentobjid", "id").alias("parentobjid"),
            (F.min("id") != F.max("id")).alias("has_several"),
        )
    )
    all_ids = union_all(registry.source_table(name) for name in REGIONAL_TABLES)
    all_ids = all_ids.select("objectid").distinct()
    entries = deduplicate_objects(registry.objects)
    joined = all_ids.join(entries, "objectid", "left").join(
        latest_edges, "objectid", "left"
    )
    known_parents = entries.selectExpr(
        "objectid AS parentobjid", "region AS parent_region"
    )
    joined = skew_join(
        join_object_details(joined, registry), known_parents, "parentobjid", "left"
    )

    def not_null(column: str) -> Column:
        return F.col(column).isNotNull()

    level = F.col("levelid")
    is_active = F.col("isactive").eqNullSafe(True)
    is_registered = not_null("region")
    has_edge = not_null("has_several")
    is_node = is_active & has_edge
    is_detailed_place = levels.is_place(level) & not_null("detail_id")
    problems = {
        "unregistered": ~is_registered,
        "no_edge": is_active & ~has_edge,
        "retired_but_linked": is_registered & ~is_active & has_edge,
        "several_edges": F.col("has_several"),
        "unknown_parent": is_node
        & (F.col("parentobjid") > 0)
        & ~not_null("parent_region"),
        "no_detail": is_node & levels.is_known_level(level) & ~not_null("detail_id"),
        "level_mismatch": is_node
        & is_detailed_place
        & ~F.col("level").eqNullSafe(level),
    }
    return joined.select(
        "objectid", F.explode(collect_true_conditions(problems)).alias("problem")
    )


def find_similar_place_names(registry: Registry) -> DataFrame:
    """Return pairs of sibling place names at edit distance one, which may be duplicates."""
    sibling_keys = ["parentobjid", "levelid"]
    names = materialize(
        active_nodes(registry)
        .filter(levels.is_place(F.col("levelid")) & (F.col("parentobjid") > 0))
        .join(get_current_records(registry.places, "name"), "objectid")
        .groupBy(*sibling_keys, F.trim(F.lower("name")).alias("name"))
        .agg(F.min("objectid").alias("objectid"))
        .filter(F.length("name") >= spelling.MIN_LENGTH)
    )
    left, right = (
        names.toDF(*sibling_keys, f"name_{side}", f"objectid_{side}") for side in "ab"
    )
    return (
        spelling.one_edit_pairs(left, "name_a", right, "name_b", within=sibling_keys)
        .filter(F.col("name_a") < F.col("name_b"))
        .select(*sibling_keys, "name_a", "name_b", "objectid_a", "objectid_b")
    )
