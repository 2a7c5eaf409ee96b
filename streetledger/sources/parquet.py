"""Plain Parquet tables whose partitions can be overwritten individually."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streetledger import files
from streetledger.plans.relational import (
    is_broadcastable,
    split_by_bloom_filter,
    skew_join,
)
from streetledger.plans.scratch import materialize

# Prefix of the directory where Spark stages a dynamic partition overwrite until it commits.
STAGING_PREFIX = ".spark-staging-"
LARGE_REGION_BYTES = 64 << 20


def _list_region_partitions(spark: SparkSession, folder: str) -> set[int]:
    return {
        int(entry.name.partition("=")[2])
        for entry in files.list_folder(spark, folder, "region=")
    }


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    return spark.createDataFrame([], schema).limit(0)


def rebalance_by_region(rows: DataFrame) -> DataFrame:
    """Rebalance rows for writing, splitting large regions and coalescing small ones."""
    return rows.hint("rebalance", "region")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. Fails if the path already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class RegionalTable:
    """A Parquet table partitioned by `region`.

    Rows are replaced using Spark's dynamic partition overwrite, which stages the new files and
    commits them only after all tasks succeed. A failed job therefore leaves the old rows in place,
    and new rows may be computed from the old ones. A non-empty folder that this package does not
    manage is never written to.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def regions(self) -> set[int]:
        """Return the regions that have a partition directory."""
        return _list_region_partitions(self.spark, self.path)

    def create(self) -> None:
        """Write an empty partition if the table has none, so readers can infer the schema."""
        if not self.regions():
            self._write_no_rows(0)

    def recover(self) -> None:
        """Restore missing partitions from staging after a job crashed mid-commit."""
        for staging_dir in files.list_folder(
            self.spark, self.path, prefix=STAGING_PREFIX
        ):
            for region in (
                _list_region_partitions(self.spark, staging_dir.path) - self.regions()
            ):
                files.rename(
                    self.spark,
                    f"{staging_dir.path}/region={region}",
                    f"{self.path}/region={region}",
                )

    def read(self) -> DataFrame:
        """Read the current table, or return an empty DataFrame if it has never been written."""
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )

    def can_keep_layout(self, n_changed_keys: int) -> bool:
        """Return whether to apply a change file by file, without shuffling the stored rows.

        The changed keys must be broadcastable, and regions large enough to justify an extra file.
        """
        return is_broadcastable(n_changed_keys) and self._has_large_regions()

    def _has_large_regions(self) -> bool:
        return files.get_total_bytes(self.spark, self.path) > LARGE_REGION_BYTES * len(
            self.regions()
        )

    def replace(
        self,
        rows: DataFrame,
        regions: Collection[int] | None = None,
        keep_layout: bool = False,
    ) -> int:
        """Overwrite `regions` (default: all) with `rows` and return the number of rows written.

        Unless `keep_layout` is set, rows first go through `rebalance_by_region`. Sorting lets
        readers skip row groups when filtering by object. A table without data columns stays empty.
        """
        if self.schema.names == ["region"]:
            self.create()
            return 0
        files.mark_folder_as_managed(self.spark, self.path)
        stale_regions = (
            self.regions() if regions is None else self.regions() & set(regions)
        )
        write_metrics = Observation()
        sort_columns = [
            column for column in ("region", "objectid") if column in rows.columns
        ]
        rows = rows if keep_layout else rebalance_by_region(rows)
        (
            rows.observe(
                write_metrics,
                F.count("*").alias("n"),
                F.collect_set("region").alias("regions"),
            )
            .sortWithinPartitions(*sort_columns)
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite", partitionBy="region")
        )
        self.clear(stale_regions - set(write_metrics.get["regions"]))
        if not write_metrics.get["n"]:
            self.create()
        return write_metrics.get["n"]

    def clear(self, regions: Collection[int]) -> None:
        """Truncate `regions`, since a dynamic overwrite skips partitions that receive no rows."""
        for region in regions:
            if files.exists(self.spark, f"{self.path}/region={region}"):
                self._write_no_rows(region)

    def _write_no_rows(self, region: int) -> None:
        files.mark_folder_as_managed(self.spark, self.path)
        # Parquet requires at least one column, so store `region` in the file if there is no other.
        columns = [name for name in self.schema.names if name != "region"] or ["region"]
        empty_df = create_empty_df(self.spark, self.schema).select(columns)
        empty_df.write.parquet(f"{self.path}/region={region:d}", mode="overwrite")

    def merge(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `changes` by region and `keys`, deleting the rows flagged with `is_deleted`.

        Only regions with changes are read and rewritten. The merge is idempotent. If the changes
        are too large to broadcast, a Bloom filter limits the join to rows that may match.
        """
        changes = materialize(changes, session=self.spark)
        counts_by_region = dict(changes.groupBy("region").count().collect())
        if not counts_by_region:
            return
        self.recover()
        n_changes = sum(counts_by_region.values())
        changed_keys = changes.select(*keys, "region")
        current = self.read().filter(F.col("region").isin(*counts_by_region))
        if "is_deleted" in changes.columns:
            changes = changes.filter(~F.col("is_deleted")).drop("is_deleted")
        if is_broadcastable(n_changes):
            unchanged = skew_join(
                current, F.broadcast(changed_keys), changed_keys.columns, "left_anti"
            )
        else:
            candidates, unchanged = split_by_bloom_filter(
                current, changed_keys, *changed_keys.columns
            )
            false_positives = skew_join(
                candidates, changed_keys, changed_keys.columns, "left_anti"
            )
            changes = changes.unionByName(false_positives)
        keep_layout = self._has_large_regions()
        merged = unchanged.unionByName(
            rebalance_by_region(changes) if keep_layout else changes
        )
        self.replace(merged.select(current.columns), counts_by_region, keep_layout)
