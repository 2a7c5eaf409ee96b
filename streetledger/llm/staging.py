"""Running a computation of several steps without piling up their intermediate files."""

from collections.abc import Callable, Iterator
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from streetledger.plans.scratch import scratch_block, new_scratch_path
from streetledger.session import session_settings

STAGING_SPARK_CONF = {
    # Each step ends in a table on shared storage, so nothing ever reads its shuffle files again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The tasks work on small chunks of text. Larger batches would only sit in memory, twice.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def staged(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of a DataFrame run at once and keep only its result, as a scratch table."""

    @wraps(compute)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = new_scratch_path(spark, compute.__name__.strip("_"))
        with scratch_block(spark), session_settings(spark, STAGING_SPARK_CONF):
            result = compute(rows, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run


def materialize_parts(
    spark: SparkSession, parts: Iterator[DataFrame], **options: str
) -> list[DataFrame]:
    """Run a generator of tables and keep only those, written one after the other with `options`."""
    path = new_scratch_path(spark, "parts")
    tables = []
    with scratch_block(spark), session_settings(spark, STAGING_SPARK_CONF):
        for number, part in enumerate(parts):
            part.write.options(**options).parquet(f"{path}/{number}")
            tables.append(spark.read.schema(part.schema).parquet(f"{path}/{number}"))
    return tables
