"""Reduce the registry's history tables to one current row per object.

A *node* is an object that is active in the registry and has an active edge. Its *detail* is its
active record in the detail table for its level. If the source has multiple active edges or
records for an object, the one with the highest `id` is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetledger.functions import levels
from streetledger.model import Registry
from streetledger.operators.walks import flag_parents
from streetledger.plans.relational import get_latest_by_key, union_all
from streetledger.plans.scratch import materialize

WALK_COLUMNS = ("objectid", "levelid", "parentobjid", "is_parent")
DETAIL_COLUMNS = (
    "detail_id",
    "title",
    "typename",
    "level",
    "type_id",
    "addtype1",
    "addnum1",
    "addtype2",
    "addnum2",
)


def filter_active_records(df: DataFrame) -> DataFrame:
    """Return the active rows. A null `isactive` is treated as inactive."""
    return df.filter(F.col("isactive"))


def deduplicate_objects(objects: DataFrame) -> DataFrame:
    """Deduplicate by `objectid`, since repeated loads leave duplicate rows."""
    columns = ("objectguid", "levelid", "isactive", "region")
    return objects.groupBy("objectid").agg(
        *[F.max(name).alias(name) for name in columns]
    )


def get_current_edges(edges: DataFrame) -> DataFrame:
    """Return the latest active edge of each object that has one."""
    return (
        filter_active_records(edges)
        .groupBy("objectid")
        .agg(
            F.max_by("parentobjid", "id").alias("parentobjid"),
            F.max_by("path", "id").alias("path"),
        )
    )


def get_current_records(records: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of each object's latest active record in a detail table."""
    return get_latest_by_key(filter_active_records(records), ["objectid"], columns)


def active_nodes(registry: Registry) -> DataFrame:
    """Return one row per node, with its object type, parent and stored path.

    The `is_parent` flag used by traversals is added here to reuse the existing partitioning.
    """
    objects = deduplicate_objects(filter_active_records(registry.objects))
    nodes = objects.join(get_current_edges(registry.edges), "objectid")
    return flag_parents(nodes, filter_active_records(registry.edges)).select(
        "objectid",
        "objectguid",
        "levelid",
        levels.classify_level(F.col("levelid")).alias("object_table"),
        "parentobjid",
        "region",
        "path",
        "is_parent",
    )


def materialize_nodes(nodes: DataFrame, *columns: str | Column) -> DataFrame:
    """Materialize nodes for a traversal, keeping `WALK_COLUMNS` and the given extra columns."""
    return materialize(nodes.select(*WALK_COLUMNS, *columns))


def get_non_node_objects(registry: Registry) -> DataFrame:
    """Return the `objectid` and `region` of registered objects that are not nodes."""
    return (
        _with_node_flag(registry).filter(~F.col("is_node")).select("objectid", "region")
    )


def _with_node_flag(registry: Registry) -> DataFrame:
    linked_ids = get_current_edges(registry.edges).select(
        "objectid", F.lit(True).alias("is_linked")
    )
    is_node = F.coalesce(F.col("isactive") & F.col("is_linked"), F.lit(False))
    objects = deduplicate_objects(registry.objects).join(linked_ids, "objectid", "left")
    return objects.withColumn("is_node", is_node)


def union_detail_records(registry: Registry) -> DataFrame:
    """Union all six detail tables into a common schema, without deduplicating."""
    common_columns = ("objectid", "id AS detail_id", "startdate", "enddate", "isactive")
    places = registry.places.selectExpr(
        *common_columns,
        "'addr_obj' AS source_table",
        "name AS title",
        "typename",
        "level",
    )
    houses = registry.houses.selectExpr(
        *common_columns,
        "'houses' AS source_table",
        "housenum AS title",
        "housetype AS type_id",
        "addtype1",
        "addnum1",
        "addtype2",
        "addnum2",
    )
    units = registry.units.selectExpr(
        *common_columns,
        "source_table",
        "number AS title",
        "CASE source_table WHEN 'apartments' THEN aparttype WHEN 'rooms' THEN roomtype END type_id",
    )
    return union_all([places, houses, units])


def get_active_details(registry: Registry) -> DataFrame:
    """Return the active rows of `union_detail_records`."""
    return filter_active_records(union_detail_records(registry))


def join_object_details(nodes: DataFrame, registry: Registry) -> DataFrame:
    """Add `DETAIL_COLUMNS` to each node; they are null if it has no detail record.

    Records are aggregated by `objectid` alone, with one column per detail table. The nodes are
    already partitioned by that key, so the join needs no extra shuffle.
    """
    detail_struct = F.struct(*DETAIL_COLUMNS)

    def get_latest_detail(table_name: str) -> Column:
        ordering_key = F.when(F.col("source_table") == table_name, F.col("detail_id"))
        return F.max_by(detail_struct, ordering_key).alias(table_name)

    def get_detail_if_level_matches(table_name: str) -> Column:
        return F.when(
            F.col("levelid").isin(*levels.DETAIL_TABLES[table_name]), F.col(table_name)
        )

    records = get_active_details(registry).groupBy("objectid")
    records = records.agg(*map(get_latest_detail, levels.DETAIL_TABLES))
    return (
        nodes.join(records, "objectid", "left")
        .withColumn(
            "_detail",
            F.coalesce(*map(get_detail_if_level_matches, levels.DETAIL_TABLES)),
        )
        .select(*nodes.columns, "_detail.*")
    )


def get_detailed_nodes(registry: Registry) -> DataFrame:
    """Return every node joined with its detail record."""
    return join_object_details(active_nodes(registry), registry)


def summarize_registry(registry: Registry) -> DataFrame:
    """Count objects, active objects, nodes and nodes with details per region and object type."""
    object_type = F.coalesce(levels.classify_level(F.col("levelid")), F.lit("other"))
    is_node = F.col("is_node")
    return (
        join_object_details(_with_node_flag(registry), registry)
        .groupBy("region", object_type.alias("object_table"))
        .agg(
            F.count("*").alias("n_objects"),
            F.count_if("isactive").alias("n_active"),
            F.count_if(is_node).alias("n_nodes"),
            F.count_if(is_node & F.col("detail_id").isNotNull()).alias("n_detailed"),
        )
    )
