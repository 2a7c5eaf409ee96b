"""Enrich a stream of lookup requests with the address of each requested object."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from streetledger import files
from streetledger.model import Registry
from streetledger.operators.addresses import node_addresses
from streetledger.operators.objects import active_nodes, deduplicate_objects
from streetledger.operators.scope import flag_catalog_nodes, filter_nodes_in_scope
from streetledger.plans.concurrency import run_concurrently
from streetledger.plans.relational import lookup_join
from streetledger.plans.scratch import materialize, scratch_block

ANSWERS_DDL = "lookup_id bigint, objectid bigint, objectguid string, address string, in_scope boolean"


def build_object_lookup(registry: Registry, catalog_df: DataFrame) -> DataFrame:
    """Materialize a lookup table of each registered object's GUID, address and in-scope flag."""
    addresses_df, in_scope_df = run_concurrently(
        catalog_df.sparkSession,
        [
            lambda: node_addresses(registry),
            lambda: filter_nodes_in_scope(
                flag_catalog_nodes(active_nodes(registry), catalog_df)
            ),
        ],
    )
    return materialize(
        deduplicate_objects(registry.objects)
        .select("objectid", "objectguid")
        .join(addresses_df.select("objectid", "address"), "objectid", "left")
        .join(
            in_scope_df.select("objectid", F.lit(True).alias("in_scope")),
            "objectid",
            "left",
        )
    )


def answer_lookups(
    lookups_df: DataFrame, object_lookup_df: DataFrame, path: str, checkpoint: str
) -> DataStreamWriter:
    """Append one answer per `lookup_id` to the table at `path`.

    Duplicate requests can arrive arbitrarily far apart. They are deduplicated against the output
    table, so the stream is stateless. Each batch writes its own partition, which a retry overwrites.
    """
    spark = object_lookup_df.sparkSession
    files.mark_folder_as_managed(spark, path)
    requests_df = lookups_df.select(
        "lookup_id", F.coalesce("objectid", "picked_objectid").alias("objectid")
    )

    @scratch_block(spark)
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        answered_df = spark.read.schema(f"{ANSWERS_DDL}, batch bigint").parquet(path)
        answered_df = answered_df.filter(F.col("batch") < batch_id)
        batch_df = materialize(batch_df.distinct(), session=spark)
        duplicate_ids_df = answered_df.select("lookup_id").join(
            batch_df, "lookup_id", "left_semi"
        )
        batch_df = batch_df.join(duplicate_ids_df, "lookup_id", "left_anti")
        answers_df = lookup_join(batch_df, object_lookup_df, "objectid").fillna(
            {"in_scope": False}
        )
        (
            answers_df.withColumn("batch", F.lit(batch_id))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(path, mode="overwrite", partitionBy="batch")
        )

    writer = requests_df.dropna().writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", checkpoint)
