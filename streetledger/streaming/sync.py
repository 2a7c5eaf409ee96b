"""Keep a store in sync as archives arrive in the landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from streetledger import files
from streetledger.jobs.update import update_store
from streetledger.plans.scratch import scratch_block
from streetledger.sources.landing import ZipLanding
from streetledger.sources.store import Store
from streetledger.streaming.replay import create_file_stream_reader

FILE_DDL = "path string, modificationTime timestamp, length bigint, content binary"


def sync_stream(store: Store, landing_folder: str, checkpoint: str) -> DataStreamWriter:
    """Update the store whenever a batch of new files appears in the landing folder.

    The stream contains only file paths and serves only as a trigger. Each batch runs a regular
    update over the whole folder, so a delta is deferred until its predecessors arrive, however
    late, and batch retries are idempotent.
    """
    store.require()
    landing_root = files.make_folder(store.spark, landing_folder)

    @scratch_block(store.spark)
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        update_store(store, ZipLanding(store.spark, landing_root))

    reader = create_file_stream_reader(store.spark, FILE_DDL).format("binaryFile")
    paths_df = reader.load(landing_root, recursiveFileLookup=True).select("path")
    return paths_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
