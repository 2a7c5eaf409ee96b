"""Spark session setup, with the configuration that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Hierarchy traversal iterations and update merges generate the same code repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # AQE regenerates the whole plan description after every stage; the simple format is enough.
    "spark.sql.ui.explainMode": "simple",
}


def get_session(app_name: str = "streetledger") -> SparkSession:
    """Start or reuse a session. Master, memory and `spark.checkpoint.dir` are the cluster's."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
