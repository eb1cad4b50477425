"""Intermediate results written to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            f"Set {_CHECKPOINT_DIR_CONF_KEY} to a folder that all executors can reach"
        )
    # In local mode, all tasks run on this machine and share its temp directory.
    return f"file:{tempfile.gettempdir()}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below `spark.checkpoint.dir`, in one parent folder per application."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_shared_dir(spark).rstrip('/')}/cratebook-{app_id}/{prefix}-{uuid.uuid4().hex}"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which is the file size for a stored table."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the shared directory and read it back, so it is computed once.

    Unlike a checkpoint, Parquet supports column pruning and reports its actual size, so Spark picks
    join strategies from accurate statistics instead of estimates that compound across iterations.
    """
    path = new_temp_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
