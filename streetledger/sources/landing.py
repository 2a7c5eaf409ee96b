"""The landing area, where the publisher's manifest and archives arrive."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streetledger import files
from streetledger.operators.members import ARCHIVE_PATTERN
from streetledger.plans.scratch import materialize, materialize_with_metrics
from streetledger.sources import archive_io
from streetledger.sources.manifest import MANIFEST_NAME, parse_manifest, read_manifest

cloudpickle.register_pickle_by_value(archive_io)

SCAN_DDL = "record_no bigint, element string, attributes map<string, string>, is_malformed boolean"

# Minimum and maximum bytes of XML parsed per task, unless a single member is larger.
MIN_TASK_BYTES = 1 << 20
MAX_TASK_BYTES = 128 << 20
# Runs of adjacent members are hash-partitioned, which is balanced only if each task gets several.
RUNS_PER_TASK = 8


class Landing(ABC):
    """Interface to a manifest and the archives `<release>_full.zip` and `<release>_delta.zip`."""

    spark: SparkSession

    @abstractmethod
    def manifest(self) -> DataFrame:
        """Return the releases listed in the manifest."""

    @abstractmethod
    def file_names(self) -> DataFrame:
        """Return the distinct `file_name` values of all landed files."""

    @abstractmethod
    def members(
        self, archives: Collection[str] | None = None, tolerant: bool = False
    ) -> DataFrame:
        """List the members of `archives` (default: all): `file_name`, `member`, `size`, `source`.

        Callers may filter rows and add columns before calling `scan`, which only requires `source`.
        Filtered-out members are never parsed. An unreadable archive raises an error or, if
        `tolerant`, yields one member with a null name, which scans as malformed.
        """

    @abstractmethod
    def scan(self, members: DataFrame) -> DataFrame:
        """Return one row per XML element with attributes, prefixed with its member's columns.

        `record_no` is 1-based, `element` is the tag and `attributes` is a map in document order.
        A member without records yields one row with a null `record_no`. So does a malformed
        member, whose row also has `is_malformed` set.
        """


def _scan(members: DataFrame, scan_fn: Callable) -> DataFrame:
    schema = StructType([*members.drop("source").schema, *StructType.fromDDL(SCAN_DDL)])
    return members.mapInArrow(scan_fn, schema)


def _scan_in_blocks(members: DataFrame, n_tasks: int) -> tuple[DataFrame, DataFrame]:
    """Return the records and the `source` values of the zipped members whose blocks all parse.

    A compressed member is not splittable, so a single task decompresses it. That task only splits
    it into blocks, which are then parsed in parallel.
    """
    members = members.withColumn("origin", F.col("source"))
    blocks = [
        *members.drop("source").schema,
        *StructType.fromDDL("source binary, block_no bigint"),
    ]
    blocks = members.mapInArrow(archive_io.split_zipped, StructType(blocks))
    block_keys = ["origin", "block_no"]
    parsed = materialize(
        _scan(blocks.repartition(n_tasks, *block_keys), archive_io.scan_bodies)
    )
    member_window = Window.partitionBy("origin")
    is_fully_parsed = ~F.max("has_failed").over(member_window) & (
        F.sum("n").over(member_window) > 0
    )
    offsets = materialize(
        parsed.groupBy(block_keys)
        .agg(F.count("record_no").alias("n"), F.max("is_malformed").alias("has_failed"))
        .withColumn(
            "n_before", F.sum("n").over(member_window.orderBy("block_no")) - F.col("n")
        )
        .withColumn("is_done", is_fully_parsed)
        .filter("is_done")
        .select(*block_keys, "n_before")
    )
    records = parsed.filter(F.col("record_no").isNotNull()).join(offsets, block_keys)
    records = records.withColumn("record_no", F.col("record_no") + F.col("n_before"))
    return records.drop(*block_keys, "n_before"), offsets.selectExpr("origin AS source")


class ZipLanding(Landing):
    """A landing folder on shared storage holding the published zip files, read without extracting.

    An archive may also be a folder of the same name containing several zip files, its *volumes*.
    In both cases it must appear under its final name only once it is complete.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _entries(self) -> list[files.FileEntry]:
        return files.list_folder(self.spark, self.folder)

    def manifest(self) -> DataFrame:
        return read_manifest(self.spark, f"{self.folder}/{MANIFEST_NAME}")

    def file_names(self) -> DataFrame:
        names = pa.array([entry.name for entry in self._entries()], pa.string())
        return self.spark.createDataFrame(pa.table({"file_name": names}))

    def _volumes(self, archives: Collection[str] | None) -> DataFrame:
        volumes = []
        for entry in self._entries():
            if entry.name.endswith(".zip") and (
                archives is None or entry.name in archives
            ):
                parts = files.list_folder(self.spark, entry.path)
                volumes += [
                    {"file_name": entry.name, "volume": part.path} for part in parts
                ]
        schema = pa.schema({"file_name": pa.string(), "volume": pa.string()})
        volumes_df = self.spark.createDataFrame(pa.Table.from_pylist(volumes, schema))
        return volumes_df.filter(F.col("file_name").rlike(ARCHIVE_PATTERN))

    def members(
        self, archives: Collection[str] | None = None, tolerant: bool = False
    ) -> DataFrame:
        ddl = (
            "file_name string, volume string, member string, size bigint, offset bigint"
        )
        members_df = self._volumes(archives).mapInArrow(
            partial(archive_io.list_members, tolerant), ddl
        )
        source = F.struct("volume", "member", "size", "offset")
        return members_df.select("file_name", "member", "size", source.alias("source"))

    def scan(self, members: DataFrame) -> DataFrame:
        """Scan small members in contiguous runs and split large ones across multiple tasks."""
        size = F.col("source.size")
        members, metrics = materialize_with_metrics(
            members, total=F.sum(size), largest=F.max(size)
        )
        total_bytes = metrics["total"] or 0
        parallelism = self.spark.sparkContext.defaultParallelism
        task_bytes = min(
            max(total_bytes // parallelism, MIN_TASK_BYTES), MAX_TASK_BYTES
        )
        n_tasks = max(total_bytes // task_bytes, 1)
        run_id = F.floor(F.col("source.offset") * RUNS_PER_TASK / task_bytes)

        def repartition_by_run(df: DataFrame) -> DataFrame:
            partitioned = df.repartition(n_tasks, F.col("source.volume"), run_id)
            return partitioned.sortWithinPartitions("source.volume", "source.offset")

        if (metrics["largest"] or 0) <= archive_io.MAX_HELD_BYTES:
            return _scan(repartition_by_run(members), archive_io.scan_zipped)
        large_members = repartition_by_run(
            members.filter(size > archive_io.MAX_HELD_BYTES)
        )
        records, parsed_sources = _scan_in_blocks(large_members, n_tasks)
        remaining_members = repartition_by_run(
            members.join(parsed_sources, "source", "left_anti")
        )
        return _scan(remaining_members, archive_io.scan_zipped).unionByName(records)


class TableLanding(Landing):
    """A table or stream with one row per landed member: `file_name`, `member` and its `body`.

    The manifest is the row with an empty member name.
    """

    def __init__(self, landed_files: DataFrame):
        self.spark = landed_files.sparkSession
        self.rows = landed_files

    def _is_manifest(self) -> Column:
        return (F.col("file_name") == MANIFEST_NAME) & (F.col("member") == "")

    def manifest(self) -> DataFrame:
        return parse_manifest(
            self.rows.filter(self._is_manifest()).selectExpr("body AS value")
        )

    def file_names(self) -> DataFrame:
        return self.rows.select("file_name").distinct()

    def members(
        self, archives: Collection[str] | None = None, tolerant: bool = False
    ) -> DataFrame:
        rows = self.rows
        if archives is not None:
            rows = rows.filter(F.col("file_name").isin([*archives]))
        size = F.octet_length("body").cast("bigint")
        return rows.select(
            "file_name", "member", size.alias("size"), F.col("body").alias("source")
        )

    def scan(self, members: DataFrame) -> DataFrame:
        """Parse members without a shuffle, unless the table has too few partitions."""
        parallelism = self.spark.sparkContext.defaultParallelism
        if not self.rows.isStreaming and self.rows.rdd.getNumPartitions() < parallelism:
            members = members.repartition(parallelism, "file_name", "member")
        return _scan(members, archive_io.scan_bodies)

    def pack(self, folder: str) -> ZipLanding:
        """Write the rows back as a landing folder. Each task zips its own rows into volumes."""
        is_member = F.col("file_name").rlike(ARCHIVE_PATTERN) & (F.col("member") != "")
        rows = self.rows.select("file_name", "member", "body")
        rows = rows.filter(is_member | self._is_manifest())
        pack_fn = partial(
            archive_io.pack_volumes, files.make_folder(self.spark, folder)
        )
        rows.mapInArrow(pack_fn, "path string").write.format("noop").mode(
            "append"
        ).save()
        return ZipLanding(self.spark, folder)
