"""Replay historical data through a streaming job, for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from streetledger.plans.scratch import new_scratch_path


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Create a reader for new files of any age. By default Spark ignores files over a week old."""
    return spark.readStream.schema(schema).option("maxFileAge", "100000d")


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint and block until it has processed all available data."""
    writer.trigger(availableNow=True).start().awaitTermination()


def split_by_time(df: DataFrame, time_column: str, n_periods: int) -> list[Column]:
    """Return filter conditions that split all rows into consecutive periods of equal length."""
    epoch_seconds = F.unix_seconds(F.col(time_column).cast("timestamp"))
    min_time, max_time = (
        bound or 0
        for bound in df.select(F.min(epoch_seconds), F.max(epoch_seconds)).first()
    )
    period = F.floor((epoch_seconds - min_time) * n_periods / (max_time - min_time + 1))
    return [F.coalesce(period, F.lit(0)) == index for index in range(n_periods)]


def replay(
    df: DataFrame,
    time_column: str,
    job: Callable[[DataFrame, str], DataStreamWriter],
    n_periods: int = 3,
) -> None:
    """Stream `df` to `job(stream, checkpoint)` one period at a time, restarting it for each."""
    spark = df.sparkSession
    source_path = new_scratch_path(spark, "inbox")
    checkpoint = new_scratch_path(spark, "checkpoint")
    for is_in_period in split_by_time(df, time_column, n_periods):
        df.filter(is_in_period).write.parquet(source_path, mode="append")
        run_available_now(
            job(
                create_file_stream_reader(spark, df.schema).parquet(source_path),
                checkpoint,
            )
        )
