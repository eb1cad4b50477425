"""Whole-file reader for formats that must be validated as a unit, such as JSON documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from cratebook.sources.listing import list_empty_files


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory or glob as one row per file: `file_name`, `file_text` and `received_at`.

    Files are read in parallel. `received_at` is the modification time; a lower-bound filter on it
    skips older files without opening them. Raises if the path does not exist. Files and directories
    whose names start with `_` or `.` are skipped as markers or incomplete uploads.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .drop("length")
    )
    # Spark skips zero-byte files, but empty deliveries must still appear in the result.
    all_files = files.unionByName(
        list_empty_files(spark, path).withColumn("content", lit(b""))
    )
    return all_files.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("content").cast("string").alias("file_text"),
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
    )
