"""Streaming aggregations over landed archive members (`file_name`, `member`, `body`).

Both aggregations are independent of arrival order, so they need no event-time watermark and never
drop late rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from streetledger.model import STANDARD_LAYOUT
from streetledger.operators.members import select_members
from streetledger.operators.records import validate_records, conform_records
from streetledger.plans.scratch import scratch_block
from streetledger.sources.landing import TableLanding
from streetledger.sources.parquet import RegionalTable

ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def landing_progress(landed: DataFrame) -> DataFrame:
    """Count members, records and bytes per archive and region to detect corrupt or small loads."""
    landing = TableLanding(landed)
    has_no_record = F.col("record_no").isNull()
    is_first_member_row = has_no_record | (F.col("record_no") == 1)
    return (
        landing.scan(select_members(landing.members()))
        .groupBy("file_name", "region")
        .agg(
            F.count_if(is_first_member_row).alias("n_members"),
            F.count_if(is_first_member_row & ~F.col("is_kept")).alias("n_skipped"),
            F.count_if("is_malformed").alias("n_malformed"),
            F.count_if(has_no_record & ~F.col("is_malformed")).alias("n_empty"),
            F.count("record_no").alias("n_records"),
            F.sum(F.when(is_first_member_row, F.col("size"))).alias("n_bytes"),
        )
    )


def latest_registry(landed: DataFrame) -> DataFrame:
    """Return the release range, release count and latest state of each object in the deltas."""
    landing = TableLanding(landed)
    table = STANDARD_LAYOUT["reestr_objects"]
    layout = {table.name: table}
    members_df = select_members(landing.members(), layout).filter(
        "is_kept AND kind = 'delta'"
    )
    records_df = conform_records(
        validate_records(landing.scan(members_df), layout), table, "version_id"
    )
    is_active = F.col("isactive").eqNullSafe(True).alias("is_active")
    return records_df.groupBy("region", "objectid").agg(
        F.min("version_id").alias("first_version"),
        F.max("version_id").alias("last_version"),
        F.size(F.collect_set("version_id")).cast("bigint").alias("n_releases"),
        F.max(F.struct("version_id", is_active))["is_active"].alias("is_active"),
        F.max(F.struct("version_id", "updatedate"))["updatedate"].alias("updatedate"),
    )


def upsert_to_table(
    summary_df: DataFrame, table: RegionalTable, keys: Sequence[str], checkpoint: str
) -> DataStreamWriter:
    """Upsert the groups updated by each batch into `table`. Batch retries are idempotent.

    State is never evicted, so this configures the session to use RocksDB for new streams' state.
    """
    for key, value in ROCKSDB_STATE_CONFIG.items():
        summary_df.sparkSession.conf.set(key, value)

    @scratch_block(table.spark)
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, keys)

    writer = summary_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return writer.option("checkpointLocation", checkpoint)
