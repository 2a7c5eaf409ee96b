"""Building reports that combine hierarchy, address and parameter data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetledger.functions import levels
from streetledger.model import Registry
from streetledger.operators import walks
from streetledger.operators.addresses import (
    ADDRESS_FOLD,
    get_labelled_nodes,
    with_addresses,
)
from streetledger.operators.objects import materialize_nodes
from streetledger.operators.params import APARTMENT_BUILDING, pivot_house_params
from streetledger.plans.relational import skew_join
from streetledger.plans.scratch import materialize

POSTCODE_PATTERN = r"\A[0-9]{6}\z"


def _materialize_labelled_nodes(registry: Registry, *columns: str) -> DataFrame:
    return materialize_nodes(
        get_labelled_nodes(registry), F.col("label").alias("address"), *columns
    )


def _get_buildings_with_param(
    param_name: str, nodes: DataFrame, registry: Registry, as_of: date
) -> DataFrame:
    buildings = nodes.filter(F.col("levelid") == levels.HOUSE).select(
        "objectid", "parentobjid"
    )
    return buildings.join(
        pivot_house_params(registry.houses, registry.params, as_of, param_name),
        "objectid",
    )


def get_city_buildings(registry: Registry) -> DataFrame:
    """Return every building located in a city, with its city, address and apartment count."""
    level = F.col("levelid")
    city = F.struct(
        F.col("objectid").alias("city_id"), F.col("title").alias("city_name")
    )
    nodes = _materialize_labelled_nodes(registry, "title").withColumn(
        "city", F.when(level == levels.CITY, city)
    )
    apartments = nodes.filter(level == levels.APARTMENT)
    apartments = apartments.groupBy(F.col("parentobjid").alias("objectid")).count()
    return (
        walks.fold_chains(nodes, {"address": ADDRESS_FOLD, "city": walks.nearest})
        .filter((level == levels.HOUSE) & F.col("city").isNotNull())
        .join(apartments, "objectid", "left")
        .selectExpr(
            "objectid", "city.*", "address", "coalesce(count, 0) AS n_apartments"
        )
    )


def filter_apartment_buildings(objects: DataFrame, registry: Registry) -> DataFrame:
    """Filter `objects` to those flagged as apartment buildings.

    Each object appears once per combination of house record and flag, including historical
    records and expired flags. Call `distinct()` on the result to deduplicate it.
    """
    flags = registry.params.filter(F.col("typeid") == APARTMENT_BUILDING).select(
        "objectid"
    )
    flagged_objects = skew_join(flags, objects, "objectid")
    return skew_join(flagged_objects, registry.houses.select("objectid"), "objectid")


def find_duplicate_addresses(registry: Registry) -> DataFrame:
    """Find addresses shared by multiple plots, buildings or units of the same level, ignoring case.

    Addresses that are not rooted at a region are incomplete and are excluded.
    """
    nodes = _materialize_labelled_nodes(registry, "detail_id").withColumn(
        "top_level", F.col("levelid")
    )
    return (
        walks.fold_chains(nodes, {"address": ADDRESS_FOLD, "top_level": walks.topmost})
        .filter(
            F.col("levelid").isin(*levels.PREMISES_LEVELS)
            & (F.col("top_level") == levels.SUBJECT)
        )
        .filter(F.col("detail_id").isNotNull() & F.col("address").isNotNull())
        .groupBy("levelid", F.lower("address").alias("address_key"))
        .agg(
            F.count("*").alias("n_objects"),
            F.count_distinct("parentobjid").alias("n_parents"),
            F.min("objectid").alias("first_objectid"),
            F.max("objectid").alias("last_objectid"),
        )
        .filter(F.col("n_objects") > 1)
    )


def build_postcode_directory(registry: Registry, as_of: date) -> DataFrame:
    """Count buildings per place and well-formed postcode, with shares and the most common flagged."""
    nodes = _materialize_labelled_nodes(registry)
    postcode_counts = materialize(
        _get_buildings_with_param("postindex", nodes, registry, as_of)
        .filter(F.col("postindex").rlike(POSTCODE_PATTERN))
        .groupBy(F.col("parentobjid").alias("place_id"), "postindex")
        .agg(F.count("*").alias("n_houses"))
    )
    place_totals = postcode_counts.groupBy(F.col("place_id").alias("objectid")).agg(
        F.sum("n_houses").alias("total"),
        F.min_by("postindex", F.struct(-F.col("n_houses"), "postindex")).alias("main"),
    )
    parent_addresses = walks.fold_chains(
        nodes.filter("is_parent"), {"address": ADDRESS_FOLD}
    )
    places = place_totals.join(parent_addresses, "objectid")
    places = places.selectExpr(
        "objectid AS place_id", "address AS place_address", "total", "main"
    )
    return skew_join(postcode_counts, places, "place_id").select(
        "place_id",
        "postindex",
        "place_address",
        "n_houses",
        (F.col("n_houses") / F.col("total")).alias("share"),
        (F.col("postindex") == F.col("main")).alias("is_main"),
    )


def find_shared_cadastral_numbers(registry: Registry, as_of: date) -> DataFrame:
    """Find buildings that share a cadastral number with another building."""
    nodes = _materialize_labelled_nodes(registry)
    cadastral_numbers = materialize(
        _get_buildings_with_param("cadastrnum", nodes, registry, as_of)
        .select("objectid", F.trim("cadastrnum").alias("cadastrnum"))
        .filter(F.col("cadastrnum") != "")
    )
    building_counts = cadastral_numbers.groupBy("cadastrnum").agg(
        F.count("*").alias("n_buildings"), F.min("objectid").alias("first_objectid")
    )
    duplicates = skew_join(
        cadastral_numbers,
        building_counts.filter(F.col("n_buildings") > 1),
        "cadastrnum",
    )
    return with_addresses(
        duplicates, walks.fold_chains(nodes, {"address": ADDRESS_FOLD})
    )
