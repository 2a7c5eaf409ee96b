"""Incremental refresh of published tables from a pending update.

Run these jobs between `stage_update` and `commit_update`, while the store still has its old rows. A
typical release changes a tiny fraction of the registry, so only the subtrees it can affect are
recomputed. Merges are idempotent, so an interrupted run can safely be retried.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetledger.jobs.update import PendingUpdate
from streetledger.model import Registry
from streetledger.operators import addresses, scope, vectors, walks
from streetledger.operators.labels import find_objects_using_types
from streetledger.operators.objects import get_active_details, filter_active_records
from streetledger.plans.concurrency import run_concurrently
from streetledger.plans.relational import diff_rows
from streetledger.plans.scratch import materialize, materialize_small
from streetledger.sources.parquet import RegionalTable


def _diff_dictionary_entries(old: Registry, new: Registry) -> DataFrame:
    """Return old and new dictionary entries that differ in the columns used to format addresses."""
    columns = "source_table", "id", "level", "shortname", "name"
    old_df = old.type_words.select(*columns)
    new_df = new.type_words.select(*columns)
    return materialize_small(old_df.subtract(new_df).union(new_df.subtract(old_df)))


@dataclass(frozen=True)
class Impact:
    """The registry before and after an update, filtered to `objectids`."""

    old: Registry
    new: Registry
    objectids: DataFrame

    @classmethod
    def of(
        cls,
        update: PendingUpdate,
        registry: Registry,
        catalog: DataFrame | None = None,
        with_type_words: bool = True,
    ) -> "Impact":
        """Filter the registry to changed objects, their descendants, and the ancestors of both.

        Objects that reference a modified dictionary entry count as changed, unless
        `with_type_words` is False, as for the search index. An object's scope also depends on the
        seeds among its descendants, so the `catalog` objects and their ancestors are included too.
        """
        updated_registry = update.preview(registry)
        changed_ids_df = update.touched_objects(registry)
        if with_type_words:
            changed_entries_df = _diff_dictionary_entries(registry, updated_registry)
            changed_ids_df = changed_ids_df.union(
                find_objects_using_types(
                    get_active_details(registry), changed_entries_df
                )
            )
        edges_df = registry.edges.unionByName(
            update.new_rows("adm_hierarchy"), allowMissingColumns=True
        )
        start_nodes_df = materialize(changed_ids_df.selectExpr("0 AS seed", "objectid"))
        required_nodes_df = walks.walk_down(
            start_nodes_df, filter_active_records(edges_df)
        )
        if catalog is not None:
            required_nodes_df = required_nodes_df.unionByName(
                catalog.selectExpr("0 AS seed", "objectid")
            )
        required_nodes_df = walks.walk_up(
            materialize(required_nodes_df), filter_active_records(edges_df)
        )
        objectids = materialize(required_nodes_df.select("objectid"))
        old, new = (
            version.only(objectids, sieved=True)
            for version in (registry, updated_registry)
        )
        return cls(old, new, objectids)

    def among(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the objects in `objectids`."""
        return df.join(self.objectids, "objectid", "left_semi")

    def both(self, compute: Callable[[Registry], DataFrame]) -> list[DataFrame]:
        """Run `compute` concurrently on the old and new registries, returning `[old, new]`."""
        jobs = [partial(compute, self.old), partial(compute, self.new)]
        return run_concurrently(self.old.objects.sparkSession, jobs)


def get_address_changes(impact: Impact) -> DataFrame:
    """Return the objects whose full address is changed by the update."""
    return addresses.diff_addresses(*impact.both(addresses.node_addresses))


def diff_serving_tables(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the `insert`, `update` and `delete` rows that turn `old_df` into `new_df`."""
    change_type = F.when(F.col("old").isNull(), "insert").when(
        F.col("new").isNull(), "delete"
    )
    diff_df = diff_rows(old_df, new_df, "objectid").withColumn(
        "row", F.coalesce("new", "old")
    )
    return diff_df.select(
        change_type.otherwise("update").alias("change"), "objectid", "row.*"
    )


def refresh_houses(
    target_table: RegionalTable, impact: Impact, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Merge an update into the published houses table and return the `diff_serving_tables` rows.

    `catalog` and `as_of` must match the values used to publish the table and to build `impact`.
    """
    new_df = scope.build_scoped_houses(
        scope.build_scoped_objects(catalog, impact.new), impact.new, as_of
    )
    changes_df = materialize(
        diff_serving_tables(impact.among(target_table.read()), new_df)
    )
    source_df = changes_df.withColumn("is_deleted", F.col("change") == "delete").drop(
        "change"
    )
    target_table.merge(source_df, ["objectid"])
    return changes_df


def refresh_index(target_table: RegionalTable, impact: Impact) -> DataFrame:
    """Merge an update into a published `vectors.build_index_entries` table and return the diff."""
    changes_df = materialize(
        vectors.diff_index_entries(*impact.both(vectors.search_vectors))
    )
    source_df = changes_df.selectExpr(
        "token",
        "objectid",
        "new_weight AS weight",
        "region",
        "new_weight IS NULL AS is_deleted",
    )
    target_table.merge(source_df, ["objectid", "token"])
    return changes_df
