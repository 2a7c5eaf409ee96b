"""Queries for formatted addresses and the reports built on them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from streetledger import sql
from streetledger.operators import addresses, buildings, periods
from streetledger.operators.objects import active_nodes
from streetledger.plans.scratch import new_scratch_path
from streetledger.queries import AS_OF
from streetledger.sources.dataset import Dataset
from streetledger.sources.parquet import write_table

PAST_DAY = date(2020, 1, 1)

CATALOG_OVERVIEW_SQL = """
    SELECT
        entry.objectid,
        adm_address(entry.objectid) AS address,
        adm_address(entry.objectid, 3, false) AS street_address,
        adm_address_tsvector(entry.objectid) AS vector,
        (SELECT count(*) FROM adm_getallchildobjectid(entry.objectid)) AS n_below,
        (SELECT count(*) FROM adm_getallparentobjectid(entry.objectid)) AS n_above,
        adm_isparent(entry.objectid, node.parentobjid) AS parent_in_path
    FROM {catalog} AS entry
    LEFT JOIN {nodes} AS node ON node.objectid = entry.objectid
"""
LOOKUP_RESULTS_SQL = """
    WITH call AS (
        SELECT DISTINCT lookup_id, kind, objectid, ancestor_id,
            IF(kind = 'address', address_format, 1) AS address_format,
            IF(kind = 'address', abbr, true) AS abbr
        FROM {lookups}
        WHERE kind IN ('address', 'ancestry')
    )
    SELECT
        lookup_id,
        kind,
        call.objectid,
        adm_address(
            IF(call.address_format BETWEEN 1 AND 9, call.objectid, NULL),
            IF(call.address_format BETWEEN 1 AND 9, call.address_format, 1),
            call.abbr) AS address,
        IF(kind = 'ancestry', adm_isparent(call.objectid, call.ancestor_id), NULL) AS is_ancestor,
        adm_address_tsvector(call.objectid) AS vector,
        (SELECT count(*) FROM adm_getallchildobjectid(call.objectid)) AS n_below,
        (SELECT count(*) FROM adm_getallparentobjectid(call.objectid)) AS n_above
    FROM call
"""


def full_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every registered object's full address with abbreviated type labels."""
    addresses_df = addresses.format_addresses(Dataset(spark, data_dir).registry).drop(
        "region"
    )
    return write_table(addresses_df, new_scratch_path(spark, "addresses"))


def address_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every node's address in all nine formats."""
    return addresses.build_address_formats(Dataset(spark, data_dir).registry)


def address_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every `address` lookup using its requested format and abbreviation setting."""
    dataset = Dataset(spark, data_dir)
    lookups_df = dataset.calls("address", "objectid", "address_format", "abbr")
    return addresses.resolve_address_lookups(lookups_df, dataset.registry)


def address_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each object's region, district, locality, street and building."""
    dimension_df = addresses.address_dimension(Dataset(spark, data_dir).registry)
    return write_table(dimension_df, new_scratch_path(spark, "address_dimension"))


def addresses_as_of(
    spark: SparkSession, data_dir: str, day: date = PAST_DAY
) -> DataFrame:
    """Return parents and addresses as of a past date, based on record validity periods."""
    addresses_df = addresses.node_addresses(
        Dataset(spark, data_dir).registry.as_of(day)
    )
    return addresses_df.select("objectid", "parentobjid", "address")


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each object's address history with validity periods."""
    history_df = periods.build_address_history(Dataset(spark, data_dir).registry)
    return write_table(history_df, new_scratch_path(spark, "address_history"))


def city_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buildings of every city with their addresses and apartment counts."""
    return buildings.get_city_buildings(Dataset(spark, data_dir).registry)


def duplicate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses shared by multiple buildings, plots or units."""
    return buildings.find_duplicate_addresses(Dataset(spark, data_dir).registry)


def postcode_directory(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the postcodes in use for each street or other place."""
    return buildings.build_postcode_directory(Dataset(spark, data_dir).registry, as_of)


def sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL functions and evaluate them for every catalog entry."""
    dataset = Dataset(spark, data_dir)
    sql.register_functions(dataset.registry)
    return spark.sql(
        CATALOG_OVERVIEW_SQL,
        catalog=dataset.table("scope_catalog"),
        nodes=active_nodes(dataset.registry),
    )


def publish_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SQL functions and resolve address and ancestry lookups in a new session."""
    folder = new_scratch_path(spark, "functions")
    sql.publish_functions(Dataset(spark, data_dir).registry, folder)
    session = spark.newSession()
    sql.register_published_functions(session, folder)
    return session.sql(
        LOOKUP_RESULTS_SQL, lookups=Dataset(session, data_dir).table("lookups")
    )
