"""Infer table schemas from archives and detect schema drift in later releases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetledger.functions.values import column_name
from streetledger.model import DICTIONARY_REGION, TYPE_RULES
from streetledger.operators.records import explode_attributes

SCHEMA_DDL = "table_name string, column_name string, position int, data_type string, is_regional boolean"


def discover_columns(scanned_df: DataFrame) -> DataFrame:
    """Profile each table's attributes: record counts, maximum length, first and last release."""
    return (
        explode_attributes(scanned_df)
        .groupBy("table_name", "attribute")
        .agg(
            F.count("*").alias("n_records"),
            F.count("value").alias("n_filled"),
            F.coalesce(F.max(F.length("value")), F.lit(0)).alias("max_length"),
            F.min("version_id").alias("first_version"),
            F.max("version_id").alias("last_version"),
        )
    )


def infer_schema(scanned_df: DataFrame) -> DataFrame:
    """Infer the columns of each scanned table, with positions ordered by attribute name.

    Types are inferred from names, never from values, so `007` stays text. Regional tables have
    `region` as their last column, even if they have no records.
    """
    is_regional = F.col("region") != DICTIONARY_REGION
    # In a regional archive member, a null attribute is a placeholder for the region column.
    attributes = F.coalesce(F.map_keys("attributes"), F.array())
    attributes = F.array_append(attributes, F.lit(None).cast("string"))
    attributes_df = (
        scanned_df.select(
            "table_name", "region", F.explode(attributes).alias("attribute")
        )
        .filter(is_regional | F.col("attribute").isNotNull())
        .select("table_name", "attribute")
        .distinct()
    )
    table_window = Window.partitionBy("table_name")
    is_region_column = F.col("attribute").isNull()
    name = column_name(F.col("attribute"))
    type_cases = [
        F.when(name.rlike(pattern), type_name) for pattern, type_name in TYPE_RULES
    ]
    return attributes_df.select(
        "table_name",
        F.coalesce(name, F.lit("region")).alias("column_name"),
        F.row_number()
        .over(table_window.orderBy(F.asc_nulls_last("attribute")))
        .alias("position"),
        F.coalesce(F.when(is_region_column, "int"), *type_cases, F.lit("text")).alias(
            "data_type"
        ),
        F.max(is_region_column).over(table_window).alias("is_regional"),
    )


def detect_schema_drift(scanned_df: DataFrame, schema_df: DataFrame) -> DataFrame:
    """Report each release's columns missing from `schema_df`, as `new_column` or `new_table`."""
    column_names = F.array_distinct(F.transform(F.map_keys("attributes"), column_name))
    known_tables_df = schema_df.select(
        "table_name", F.lit("new_column").alias("drift")
    ).distinct()
    return (
        scanned_df.select(
            "version_id",
            "table_name",
            "region",
            F.explode(column_names).alias("column_name"),
        )
        .groupBy("version_id", "table_name", "column_name")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("region").alias("n_regions"),
        )
        .join(schema_df, ["table_name", "column_name"], "left_anti")
        .join(known_tables_df, "table_name", "left")
        .fillna({"drift": "new_table"})
        .select(
            "version_id", "table_name", "column_name", "drift", "n_records", "n_regions"
        )
    )
