"""Effective-dated object parameters, such as the postcode of a building."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetledger.functions import levels
from streetledger.operators.objects import filter_active_records
from streetledger.plans.relational import get_latest_by_key, skew_join, union_all

# Registry type codes of the building parameters that are pivoted into columns.
APARTMENT_BUILDING = 19
HOUSE_PARAMS = {
    "apartmentbuilding": APARTMENT_BUILDING,
    "cadastrnum": 8,
    "postindex": 5,
}


def _build_precedence_key() -> Column:
    """Build the ordering key that prefers the latest `enddate`, breaking ties by highest `id`."""
    return F.struct("enddate", "id")


def filter_valid_params(params: DataFrame, as_of: date) -> DataFrame:
    """Return the records that end after `as_of`. The start date is not checked."""
    unexpired = params.filter(F.col("enddate") > as_of)
    return unexpired.select("id", "objectid", "typeid", "value", "enddate")


def _with_param_names(params: DataFrame, type_words: DataFrame) -> DataFrame:
    param_names = type_words.filter(F.col("source_table") == "param_types")
    param_names = param_names.selectExpr(
        "id AS typeid", "name AS param_name"
    ).distinct()
    return skew_join(params, param_names, "typeid", "left")


def get_named_params(
    params: DataFrame, type_words: DataFrame, as_of: date
) -> DataFrame:
    """Return the distinct valid records, each with the name of its parameter type."""
    named_params = _with_param_names(
        filter_valid_params(params, as_of).distinct(), type_words
    )
    return named_params.select(
        "id", "objectid", "typeid", "param_name", "value", "enddate"
    )


def get_object_params(
    nodes: DataFrame,
    param_tables: Mapping[str, DataFrame],
    type_words: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row per node and valid parameter `typeid`, with `param_name` and resolved `value`.

    `param_tables` maps table names to parameter tables. A node's level determines its
    `param_table`, such as `steads_params` for a land plot.
    """
    records = union_all(
        filter_valid_params(df, as_of).withColumn("param_table", F.lit(name))
        for name, df in param_tables.items()
    ).filter(F.col("typeid").isNotNull())
    join_keys = ["objectid", "param_table"]
    latest_params = get_latest_by_key(
        records, [*join_keys, "typeid"], ["value"], _build_precedence_key()
    )
    table_name = F.concat(levels.detail_table(F.col("levelid")), F.lit("_params"))
    return _with_param_names(
        latest_params.join(nodes.withColumn("param_table", table_name), join_keys),
        type_words,
    )


def pivot_params(
    objects: DataFrame,
    params: DataFrame,
    as_of: date,
    columns: Mapping[str, int] = HOUSE_PARAMS,
) -> DataFrame:
    """Add one column per parameter type to a table with one row per object."""
    pivot_columns = [
        F.max_by(
            "value", F.when(F.col("typeid") == typeid, _build_precedence_key())
        ).alias(name)
        for name, typeid in columns.items()
    ]
    requested_params = filter_valid_params(params, as_of).filter(
        F.col("typeid").isin(*columns.values())
    )
    return objects.join(
        requested_params.groupBy("objectid").agg(*pivot_columns), "objectid", "left"
    )


def pivot_house_params(
    houses: DataFrame, params: DataFrame, as_of: date, *param_names: str
) -> DataFrame:
    """Pivot the given `HOUSE_PARAMS` (all by default) for every building with an active record."""
    buildings = filter_active_records(houses).select("objectid").distinct()
    columns = {name: HOUSE_PARAMS[name] for name in param_names or HOUSE_PARAMS}
    return pivot_params(buildings, params, as_of, columns)


def find_param_conflicts(params: DataFrame, as_of: date) -> DataFrame:
    """Find parameters with conflicting valid values, and report the record that takes precedence."""
    records = (
        filter_valid_params(params, as_of)
        .filter(F.col("typeid").isNotNull())
        .distinct()
    )
    return (
        records.groupBy("objectid", "typeid")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("value").alias("n_values"),
            F.max_by("id", _build_precedence_key()).alias("chosen_id"),
            F.max_by("value", _build_precedence_key()).alias("chosen_value"),
        )
        .filter(F.col("n_values") > 1)
    )
