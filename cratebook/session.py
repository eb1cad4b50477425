"""Spark session builders and config. The library accepts any session and restores its config."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_LISTING_PARALLELISM_CONF_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_SPARK_CONF = {
    # AQE coalesces small partitions and splits any that are still skewed after salting.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # If every partition on one side is this small, a shuffled hash join avoids sorting both sides.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_submit_session(app_name: str = "cratebook") -> SparkSession:
    """Create a session that takes its master and resource settings from `spark-submit`."""
    return SparkSession.builder.appName(app_name).config(map=_SPARK_CONF).getOrCreate()


def create_local_session(
    cores: int, memory: str = "8g", app_name: str = "cratebook"
) -> SparkSession:
    """Create a local session with one shuffle partition per core."""
    local_conf = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        _LISTING_PARALLELISM_CONF_KEY: str(cores),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    return builder.config(map=_SPARK_CONF | local_conf).getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily list and read small files with fewer tasks, which also write fewer files."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return unless_set(
        spark,
        {
            "spark.sql.files.openCostInBytes": "256k",
            _LISTING_PARALLELISM_CONF_KEY: parallelism,
        },
    )


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent writers, so tasks that write few partitions skip the sort."""
    return unless_set(spark, {"spark.sql.maxConcurrentOutputFileWriters": "4"})
