"""Queries for the user-defined scope and its serving tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetledger.functions.levels import SERVING_TABLES
from streetledger.jobs import serving
from streetledger.model import UNIT_TABLES
from streetledger.operators import scope
from streetledger.operators.objects import active_nodes
from streetledger.plans.concurrency import run_concurrently
from streetledger.plans.relational import union_all
from streetledger.plans.scratch import materialize, new_scratch_path
from streetledger.queries import AS_OF
from streetledger.sources.dataset import Dataset


def _get_flagged_nodes(dataset: Dataset) -> DataFrame:
    return scope.flag_catalog_nodes(
        active_nodes(dataset.registry), dataset.table("scope_catalog")
    )


def _build_main_table(dataset: Dataset) -> DataFrame:
    return scope.build_scoped_objects(dataset.table("scope_catalog"), dataset.registry)


def _publish_and_read(rows: DataFrame, name: str) -> DataFrame:
    path = f"{new_scratch_path(rows.sparkSession, 'serving')}/{name}"
    return serving.publish_table(rows, path).read().drop("region")


def catalog_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each catalog entry as a seed node of the scope, or give its rejection reason."""
    dataset = Dataset(spark, data_dir)
    return scope.classify_catalog_entries(
        dataset.table("scope_catalog"), dataset.registry
    )


def scope_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seed nodes and all their descendants."""
    return scope.expand_scope_down(_get_flagged_nodes(Dataset(spark, data_dir)))


def scope_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes that are in scope as ancestors of a seed node."""
    return scope.expand_scope_up(_get_flagged_nodes(Dataset(spark, data_dir)))


def scoped_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return all objects in scope with their kind, parent and full address."""
    return _publish_and_read(
        _build_main_table(Dataset(spark, data_dir)), scope.MAIN_TABLE
    )


def scoped_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the regions, towns and streets in scope."""
    dataset = Dataset(spark, data_dir)
    return _publish_and_read(
        scope.build_scoped_addresses(_build_main_table(dataset), dataset.registry),
        SERVING_TABLES["addr_obj"],
    )


def scoped_houses(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Publish and return the buildings in scope."""
    dataset = Dataset(spark, data_dir)
    houses_df = scope.build_scoped_houses(
        _build_main_table(dataset), dataset.registry, as_of
    )
    return _publish_and_read(houses_df, SERVING_TABLES["houses"])


def scoped_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the in-scope plot, apartment, room and parking tables and return their union."""
    dataset = Dataset(spark, data_dir)
    main_df = materialize(_build_main_table(dataset))
    jobs = [
        partial(
            _publish_and_read,
            scope.build_scoped_units(main_df, dataset.registry, source),
            SERVING_TABLES[source],
        )
        for source in UNIT_TABLES
    ]
    return union_all(run_concurrently(spark, jobs))


def refresh_serving(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish all seven serving tables and return their rows, each with its name or number."""
    dataset = Dataset(spark, data_dir)
    folder = new_scratch_path(spark, "serving")
    tables = serving.refresh_serving(
        dataset.registry, dataset.table("scope_catalog"), folder, as_of
    )
    combined_df = union_all(
        table.withColumn("serving_table", F.lit(name)) for name, table in tables.items()
    )
    title = F.coalesce("name", "housenum", "number").alias("title")
    return combined_df.select(
        "serving_table", "objectid", "parentobjectid_adm", "full_address", title
    )
