"""Spark SQL access to the registry's tables and its address, hierarchy and search functions.

    abbr_dot_add(text)                          an abbreviated type name with its trailing dot
    adm_address(objectid, format=1, abbr=true)  the address in one of nine formats
    adm_address_tsvector(objectid)              the weighted search vector, as text
    adm_isparent(objectid, ancestor_id)         whether a stored path contains that ancestor
    adm_getallchildobjectid(objectid)           rows: the object and all its descendants
    adm_getallparentobjectid(objectid)          rows: the object and all its ancestors

The hierarchy is traversed once, when the lookup tables are published. Later sessions can register
the functions without running a job. They are SQL UDFs over those tables, so Spark plans a call on
every row of a large table as a regular join, and a single call as a pruned scan.
"""

from pyspark.sql import DataFrame, SparkSession

from streetledger import files
from streetledger.functions import levels
from streetledger.functions.text import NO_DOT_PATTERN
from streetledger.model import STANDARD_LAYOUT, Registry, data_type
from streetledger.operators import hierarchy
from streetledger.operators.addresses import (
    PART_DDL,
    PARTS_DDL,
    render_sql,
    build_normalized_address_parts,
)
from streetledger.operators.vectors import search_vectors, format_vector
from streetledger.plans.concurrency import run_concurrently
from streetledger.plans.scratch import scratch_block, new_scratch_path
from streetledger.sources.store import Store

# Published lookup tables. Each file is sorted by its first column, which is the lookup key.
LOOKUP_SCHEMAS = {
    "adm_own_parts": f"objectid bigint, parentobjid bigint, own {PART_DDL}",
    "adm_parent_chains": f"objectid bigint, chain array<{PART_DDL}>",
    "adm_vectors": "objectid bigint, vector string",
    "adm_path_ancestors": "objectid bigint, ancestor string",
    "adm_descendants": "seed bigint, objectid bigint",
    "adm_ancestors": "seed bigint, objectid bigint",
}
EDITION, COMPLETE_MARK = "edition-", "_complete"

COLUMN_PROFILE_SQL = """
    WITH profile AS (
        SELECT table_name, column_name, count(*) AS n_rows, count(text) AS n_filled,
            count(DISTINCT text) AS n_distinct,
            coalesce(string(min(number)), min(text)) AS min_value,
            coalesce(string(max(number)), max(text)) AS max_value
        FROM (%s) AS cell(table_name, column_name, text, number)
        GROUP BY table_name, column_name
    )
    SELECT table_name, column_name, coalesce(n_rows, 0) AS n_rows,
        coalesce(n_filled, 0) AS n_filled, coalesce(n_distinct, 0) AS n_distinct,
        min_value, max_value
    FROM (SELECT DISTINCT table_name, column_name FROM {schema})
    LEFT JOIN profile USING (table_name, column_name)
"""


def register_tables(registry: Registry) -> None:
    """Register each of the fifteen source tables as a temporary view of the same name."""
    for name in STANDARD_LAYOUT:
        registry.source_table(name).createOrReplaceTempView(name)


def register_store(store: Store) -> None:
    """Register each store table, with all its columns, as a temporary view of the same name."""
    for name in store.layout:
        store.read(name).createOrReplaceTempView(name)


def profile_store(store: Store) -> DataFrame:
    """Register a store and return row, non-null and distinct counts and min/max per column."""
    schema_df = store.control("schema")
    unpivot_queries = ["SELECT '', '', '', 0L WHERE false"]
    if not schema_df.isEmpty():
        register_store(store)
        for table in store.layout.values():
            stack_args = [
                f"'{table.name}', '{column}', string(`{column}`), "
                + (
                    f"`{column}`"
                    if column == "region" or data_type(column) == "bigint"
                    else "NULL"
                )
                for column in table.stored_columns
            ]
            unpivot_queries.append(
                f"SELECT stack({len(stack_args)}, {', '.join(stack_args)}) FROM `{table.name}`"
            )
    return store.spark.sql(
        COLUMN_PROFILE_SQL % " UNION ALL ".join(unpivot_queries), schema=schema_df
    )


def register_serving_tables(spark: SparkSession, folder: str) -> None:
    """Register each table published in `folder` as a temporary view of the same name."""
    for table in files.list_folder(spark, folder):
        spark.read.parquet(table.path).createOrReplaceTempView(table.name)


def publish_functions(registry: Registry, folder: str) -> None:
    """Write the functions' lookup tables as a new edition that supersedes those in `folder`.

    An edition becomes visible only once complete and is immutable afterwards, so a failed run does
    not affect readers and a session's results stay consistent. Delete old editions once no session
    uses them.
    """
    spark = registry.objects.sparkSession
    files.mark_folder_as_managed(spark, folder)
    edition_names = [
        edition.name for edition in files.list_folder(spark, folder, EDITION)
    ]
    next_edition = (
        max((int(name.removeprefix(EDITION)) for name in edition_names), default=0) + 1
    )
    edition_path = f"{folder}/{EDITION}{next_edition:08d}"

    def write_lookup(name: str, df: DataFrame) -> None:
        df.sortWithinPartitions(df.columns[0]).write.parquet(f"{edition_path}/{name}")

    def write_address_parts() -> None:
        own_parts_df, parent_chains_df = build_normalized_address_parts(registry)
        write_lookup("adm_own_parts", own_parts_df)
        write_lookup("adm_parent_chains", parent_chains_df)

    def write_transitive_closure() -> None:
        descendants_df, ancestors_df = hierarchy.build_transitive_closure(registry)
        write_lookup("adm_descendants", descendants_df)
        write_lookup("adm_ancestors", ancestors_df)

    vector_col = format_vector().alias("vector")
    jobs = [
        write_transitive_closure,
        write_address_parts,
        lambda: write_lookup(
            "adm_vectors", search_vectors(registry).select("objectid", vector_col)
        ),
        lambda: write_lookup(
            "adm_path_ancestors", hierarchy.extract_path_ancestors(registry.edges)
        ),
    ]
    with scratch_block(spark):
        run_concurrently(spark, jobs)
    files.touch(spark, f"{edition_path}/{COMPLETE_MARK}")


def register_published_functions(spark: SparkSession, folder: str) -> None:
    """Register the six temporary functions over the latest complete edition in `folder`."""
    edition_paths = [
        edition.path for edition in files.list_folder(spark, folder, EDITION)
    ]
    complete_paths = [
        path for path in edition_paths if files.exists(spark, f"{path}/{COMPLETE_MARK}")
    ]
    if not complete_paths:
        raise FileNotFoundError(f"no functions have been published in {folder}")
    for name, ddl in LOOKUP_SCHEMAS.items():
        lookup_df = spark.read.schema(ddl).parquet(f"{complete_paths[-1]}/{name}")
        lookup_df.createOrReplaceTempView(name)
    for definition in _build_function_definitions():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def register_functions(registry: Registry) -> None:
    """Publish the functions to scratch space and register them for this application only."""
    spark = registry.objects.sparkSession
    folder = new_scratch_path(spark, "functions")
    publish_functions(registry, folder)
    register_published_functions(spark, folder)


def _build_function_definitions() -> list[str]:
    return [
        f"""abbr_dot_add(short_name STRING) RETURNS STRING
            RETURN IF(short_name RLIKE '{NO_DOT_PATTERN}', short_name, short_name || '.')""",
        f"""adm_render(parts {PARTS_DDL}, address_format INT, abbr BOOLEAN) RETURNS STRING
            RETURN IF(
                address_format IN {tuple(levels.LEVELS_BY_FORMAT)},
                {render_sql("parts", "address_format", "abbr")},
                raise_error(concat_ws(' ', 'unknown address format', address_format)))""",
        # A cyclic parent chain is null, whereas a parent that is not a node gives an empty chain.
        f"""adm_parts(node struct<parentobjid: bigint, own: {PART_DDL}>) RETURNS {PARTS_DDL}
            RETURN struct(node.own, concat(
                coalesce(
                    (SELECT first(struct(chain)) FROM adm_parent_chains
                        WHERE objectid = node.parentobjid),
                    struct(array() AS chain)).chain,
                array(node.own)))""",
        f"""adm_address(
                wanted BIGINT,
                address_format INT DEFAULT {levels.FULL_FORMAT},
                abbr BOOLEAN DEFAULT true
            ) RETURNS STRING
            RETURN adm_render(
                adm_parts((
                    SELECT first(struct(parentobjid, own)) FROM adm_own_parts
                    WHERE objectid = wanted)),
                address_format,
                abbr)""",
        """adm_address_tsvector(wanted BIGINT) RETURNS STRING
            RETURN (SELECT first(vector) FROM adm_vectors WHERE objectid = wanted)""",
        """adm_isparent(wanted BIGINT, ancestor_id BIGINT) RETURNS BOOLEAN
            RETURN (
                SELECT count(*) FROM adm_path_ancestors
                WHERE objectid = wanted AND ancestor = CAST(ancestor_id AS STRING)) > 0""",
        """adm_getallchildobjectid(wanted BIGINT) RETURNS TABLE (objectid BIGINT)
            RETURN SELECT objectid FROM adm_descendants WHERE seed = wanted""",
        """adm_getallparentobjectid(wanted BIGINT) RETURNS TABLE (objectid BIGINT)
            RETURN SELECT objectid FROM adm_ancestors WHERE seed = wanted""",
    ]
