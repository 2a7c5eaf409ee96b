"""Materialization of intermediate results on shared storage.

Writing a table truncates lineage, survives executor loss, allows column pruning, and gives Spark
accurate size statistics for choosing between a broadcast join and a shuffle join.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from streetledger import files
from streetledger.plans.concurrency import run_concurrently

MAX_LOCAL_ROWS = 50_000

_run_folder = cache(files.folder_until_exit)
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="streetledger-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the application's scratch folder, which is deleted on exit."""
    folder = _block_folder.get() or _run_folder(spark, shared_folder(spark))
    return f"{folder}/{purpose}-{uuid4().hex[:12]}"


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[None]:
    """Use a temporary scratch folder for the duration of a block, such as one micro-batch."""
    with files.temporary_folder(spark, shared_folder(spark)) as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


def materialize(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    session: SparkSession | None = None,
) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so that it is computed only once.

    The table is read in `session` if given. A micro-batch of a stateful stream needs this to be
    joined safely, because the stream's own session runs without adaptive query execution.
    """
    spark = session or rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        tables[0].sparkSession, [partial(materialize, df) for df in tables]
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def materialize_small(rows: DataFrame, max_rows: int = MAX_LOCAL_ROWS) -> DataFrame:
    """Materialize a DataFrame that is expected to be small, such as a lookup table or a plan.

    Up to `max_rows` rows are collected into a local relation, which Spark can broadcast. A larger
    result is written to a scratch table instead and joined like any other table.
    """
    arrow_table = rows.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return materialize(rows)
    return rows.sparkSession.createDataFrame(arrow_table, rows.schema)
