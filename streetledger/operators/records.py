"""Validate scanned XML records and convert them to typed rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetledger.functions.text import null_if_empty
from streetledger.functions.values import VALUE_PATTERNS, column_name, parse_value
from streetledger.model import STANDARD_LAYOUT, Layout, Table, data_type, get_spark_type
from streetledger.plans.relational import prevent_pushdown, collect_true_conditions

ORIGIN_COLUMNS = ("file_name", "member", "version_id", "kind", "region", "table_name")


def explode_attributes(scanned_df: DataFrame) -> DataFrame:
    """Return one row per `attribute` of each scanned record. An empty `value` becomes null."""
    exploded_df = scanned_df.select(
        "*", F.explode("attributes").alias("attribute", "value")
    )
    return exploded_df.withColumn("value", null_if_empty(F.col("value"))).drop(
        "attributes"
    )


def _lookup_by_table(values_by_table: Mapping[str, Iterable[str]]) -> Column:
    """Look up the array of strings mapped to a row's `table_name`."""
    map_entries = [
        f"{name!r}, array({', '.join(map(repr, values))})"
        for name, values in values_by_table.items()
    ]
    return F.expr(f"CAST(map({', '.join(map_entries)})[table_name] AS array<string>)")


def _is_invalid_value(text: Column, kind: Column) -> Column:
    checks = [
        F.when(kind == name, parse_value(text, name).isNull())
        for name in VALUE_PATTERNS
    ]
    return text.isNotNull() & F.coalesce(*checks)


def validate_records(
    scanned_df: DataFrame, layout: Layout = STANDARD_LAYOUT, require_keys: bool = True
) -> DataFrame:
    """Align the rows of selected archive members with their table schemas and list their `faults`.

    `texts` holds a record's values in its table's column order, so a single pass validates all
    tables. The faults are `bad_xml` for the row of a malformed member, and `unknown_attribute`,
    `missing_key` and `bad_value` for records. A member without records keeps a single row with
    `is_record` false. In a delta, every record of a table without a key column gets `missing_key`.
    """

    def get_raw_value(column: Column) -> Column:
        text = F.get("values", F.array_position("names", column).cast("int") - 1)
        return F.when(text != "", text)

    def is_value_missing(column: str) -> Column:
        position = F.array_position("columns", column).cast("int")
        return (position > 0) & F.get("texts", position - 1).isNull()

    column_types = _lookup_by_table(
        {name: map(data_type, table.columns) for name, table in layout.items()}
    )
    keyless_tables = [name for name, table in layout.items() if not table.takes_deltas]
    is_keyless_delta = (F.col("kind") == "delta") & F.col("table_name").isin(
        keyless_tables
    )
    is_key_missing = (is_value_missing("id") | is_value_missing("objectid")) & F.lit(
        require_keys
    ) | is_keyless_delta
    fault_conditions = {
        "bad_xml": F.col("is_malformed"),
        "unknown_attribute": F.exists(
            "names", lambda name: ~F.array_contains("columns", name)
        ),
        "missing_key": F.col("is_record") & is_key_missing,
        "bad_value": F.array_contains(
            F.zip_with("texts", column_types, _is_invalid_value), True
        ),
    }
    return (
        scanned_df.select(
            *ORIGIN_COLUMNS,
            "is_malformed",
            F.col("record_no").isNotNull().alias("is_record"),
            F.transform(F.map_keys("attributes"), column_name).alias("names"),
            F.map_values("attributes").alias("values"),
            _lookup_by_table(
                {name: table.columns for name, table in layout.items()}
            ).alias("columns"),
        )
        .withColumn("texts", F.transform("columns", get_raw_value))
        .withColumn(
            "faults", prevent_pushdown(collect_true_conditions(fault_conditions))
        )
        .select(*ORIGIN_COLUMNS, "is_record", "faults", "texts")
    )


def summarize_archive_faults(validated_df: DataFrame) -> DataFrame:
    """Return one row per archive member and fault, with the affected record count `n`."""
    return (
        validated_df.withColumn("fault", F.explode("faults"))
        .groupBy("file_name", "member", "fault", "region", "table_name")
        .agg(F.count("*").alias("n"))
    )


def conform_records(
    validated_df: DataFrame, table: Table, *origin_columns: str
) -> DataFrame:
    """Cast a table's valid records to its schema, preceded by the requested `ORIGIN_COLUMNS`."""
    is_valid = F.col("is_record") & (F.size("faults") == 0)
    cast_exprs = []
    for index, column in enumerate(table.columns):
        text = (
            f"lower(texts[{index}])"
            if data_type(column) == "uuid"
            else f"texts[{index}]"
        )
        cast_exprs.append(f"try_cast({text} AS {get_spark_type(column)}) AS `{column}`")
    valid_df = validated_df.filter((F.col("table_name") == table.name) & is_valid)
    return valid_df.selectExpr(
        *origin_columns, *cast_exprs, *(["region"] if table.is_regional else [])
    )


def format_record_text(table: Table) -> Column:
    """Format a row's non-null columns as `name=value|name=value`, for multi-table reports."""
    fields = [f"concat('{column}=', `{column}`)" for column in sorted(table.columns)]
    return F.expr(f"concat_ws('|', {', '.join(fields)})")
