"""Delta upserts, change feeds and table reconciliation.

A delta replaces all rows for each key it contains, within a region. Keys are never removed: the
source soft-deletes (retires) an object by resending it as inactive.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetledger.model import REGIONAL_TABLES, STANDARD_LAYOUT
from streetledger.plans.relational import is_broadcastable, skew_join, union_all


def apply_delta(base: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Upsert a single delta into `base`. Both must have the same columns."""
    return replay_deltas(base, delta.withColumn("version_id", F.lit(1)), key).drop(
        "from_version"
    )


def replay_deltas(
    base: DataFrame, deltas: DataFrame, key: str, n_records: int | None = None
) -> DataFrame:
    """Upsert multiple deltas, identified by `version_id`, in a single pass over `base`.

    Each key keeps the rows of the latest release that contains it, recorded in `from_version`.
    If `n_records`, the delta row count, is given and small enough for a broadcast join, `base` is
    not shuffled.
    """
    latest_versions = deltas.groupBy(key, "region").agg(
        F.max("version_id").alias("from_version")
    )
    latest_versions = (
        F.broadcast(latest_versions) if is_broadcastable(n_records) else latest_versions
    )
    all_rows = skew_join(
        union_all([base, deltas]), latest_versions, [key, "region"], "left"
    )
    current_rows = all_rows.filter(
        F.col("version_id").eqNullSafe(F.col("from_version"))
    )
    return current_rows.select(*base.columns, "from_version")


def change_feed(base: DataFrame, deltas: DataFrame) -> DataFrame:
    """Classify the change each delta makes to its objects when applied to `base` in version order.

    `change` is `created`, `retired`, `revived`, `changed` or `unchanged`.
    """
    keys = ["region", "objectid"]
    affected_rows = skew_join(base, deltas.select(keys).distinct(), keys, "left_semi")
    states = (
        union_all([affected_rows, deltas])
        .groupBy(*keys, "version_id")
        .agg(
            (F.count_if("isactive") > 0).alias("is_active"),
            F.sort_array(F.collect_set(F.struct(*base.columns))).alias("rows"),
        )
    )
    version_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("version_id"))
    previous_rows = F.lag("rows").over(version_window)
    was_active = F.lag("is_active").over(version_window)
    change_type = (
        F.when(previous_rows.isNull(), "created")
        .when(was_active & ~F.col("is_active"), "retired")
        .when(~was_active & F.col("is_active"), "revived")
        .when(previous_rows != F.col("rows"), "changed")
        .otherwise("unchanged")
    )
    changes = states.select(
        "region", "version_id", "objectid", change_type.alias("change")
    )
    return changes.filter(F.col("version_id").isNotNull())


def reconcile(
    read_store: Callable[[str], DataFrame], read_archive: Callable[[str], DataFrame]
) -> DataFrame:
    """Return the keys whose rows differ between the store and the archive, for all regional tables.

    Both readers take a table name. `difference` is `only_store`, `only_archive` or `differs`.
    Duplicate rows are ignored. Row hashes are shuffled instead of full rows.
    """

    def hash_rows(source: str, df: DataFrame, table_name: str) -> DataFrame:
        table = STANDARD_LAYOUT[table_name]
        return df.selectExpr(
            "region",
            f"'{table_name}' AS table_name",
            f"{table.key} AS record_key",
            f"xxhash64(to_json(struct({', '.join(table.columns)}))) AS {source}",
        )

    readers = {"store": read_store, "archive": read_archive}
    row_hashes = union_all(
        hash_rows(source, read_table(table_name), table_name)
        for source, read_table in readers.items()
        for table_name in REGIONAL_TABLES
    )
    difference = (
        F.when(F.size("archive") == 0, "only_store")
        .when(F.size("store") == 0, "only_archive")
        .otherwise("differs")
    )
    return (
        row_hashes.groupBy("region", "table_name", "record_key")
        .agg(*[F.sort_array(F.collect_set(source)).alias(source) for source in readers])
        .filter(F.col("store") != F.col("archive"))
        .select("region", "table_name", "record_key", difference.alias("difference"))
    )
