"""Helpers for building small inputs and comparing results."""

import json
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from functools import cache
from pathlib import Path
from threading import Timer
from xml.sax.saxutils import quoteattr

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streetledger.model import DICTIONARIES, UNIT_TABLES, Registry
from streetledger.queries.sql import statement
from streetledger.sources.dataset import SCHEMAS

SQL_TIMEOUT_SECONDS = 120
DATASET_TABLES = [name for name in SCHEMAS if name not in (*UNIT_TABLES, *DICTIONARIES)]

Tables = Mapping[str, list[dict]]


def _to_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named dataset table's schema. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(name, rows), SCHEMAS[name])


def make_registry(spark: SparkSession, tables: Tables) -> Registry:
    return Registry(lambda name: table(spark, name, tables.get(name, [])))


def write_dataset(folder: Path, tables: Tables) -> str:
    for name in DATASET_TABLES:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def to_xml(*records: dict) -> str:
    """Build the XML content of an archive member, with one flat element per record."""
    elements = (
        " ".join(
            f"{name.upper()}={quoteattr(str(value))}" for name, value in record.items()
        )
        for record in records
    )
    return (
        f"<ITEMS>{''.join(f'<ITEM {attributes} />' for attributes in elements)}</ITEMS>"
    )


def write_zip(path: Path, members: Mapping[str, str]) -> None:
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)


def manifest(*versions: int) -> str:
    return json.dumps([{"VersionId": version} for version in versions])


def collect_object_ids(df: DataFrame) -> list[int]:
    """Return the sorted `objectid` values, including duplicates."""
    return sorted(row.objectid for row in df.select("objectid").collect())


def collect_by_object_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("objectid", column).collect())


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to nine decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on a dataset's tables and return the column names and rows."""
    with duckdb.connect(config={"threads": 4}) as connection:
        for name in DATASET_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        watchdog = Timer(SQL_TIMEOUT_SECONDS, connection.interrupt)
        watchdog.start()
        try:
            cursor = connection.execute(sql)
            return [column[0] for column in cursor.description], cursor.fetchall()
        finally:
            watchdog.cancel()


@cache
def run_query(
    spark: SparkSession, query: Callable, data_dir: str
) -> tuple[list[tuple], list[Row]]:
    """Run a query and return its dtypes and rows, caching the result across tests."""
    result_df = query(spark, data_dir)
    return result_df.dtypes, result_df.collect()


def assert_matches_duckdb(spark: SparkSession, query: Callable, data_dir: str) -> None:
    """Assert that a query returns the same columns and rows as its DuckDB statement."""
    name, (dtypes, spark_rows) = query.__name__, run_query(spark, query, data_dir)
    duckdb_columns, duckdb_rows = run_sql(statement(name), data_dir)
    assert [column for column, _ in dtypes] == duckdb_columns
    actual = to_multiset(spark_rows)
    expected = to_multiset(duckdb_rows)
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert (
        not unexpected and not missing
    ), f"{name}: surplus {unexpected}, missing {missing}"
