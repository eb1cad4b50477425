"""Shared reader configuration for file streams."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

_BATCH_BYTES_PER_CORE = 2**30


def create_file_stream_reader(
    spark: SparkSession, schema: str, **options: str
) -> DataStreamReader:
    """Create a stream reader with the given schema and Spark file source `options`.

    Unless `options` sets a limit, micro-batches are capped at 1 GiB per core, so a large backlog is
    processed incrementally and a restart only reprocesses the last batch.
    """
    if not options.keys() & {"maxBytesPerTrigger", "maxFilesPerTrigger"}:
        cores = spark.sparkContext.defaultParallelism
        options["maxBytesPerTrigger"] = str(cores * _BATCH_BYTES_PER_CORE)
    return spark.readStream.schema(schema).options(**options)
