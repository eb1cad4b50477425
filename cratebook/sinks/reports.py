"""Reports that are fully overwritten on each run."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cratebook.files import HadoopDirectory

FORMATS = ("csv", "json", "parquet")

# Nulls are written as empty fields and empty strings as "". Whitespace and newlines are preserved.
_CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def publish(
    rows: DataFrame,
    output_dir: str,
    name: str,
    *,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> DataFrame:
    """Write `rows` to the directory `name` in `output_dir`, overwriting any previous report.

    Returns the report as read back from storage. Sort order is preserved across part files in file
    name order. Raises `FileExistsError` if the directory exists but is not a published report.
    """
    if file_format not in FORMATS:
        raise ValueError(f"Unknown format {file_format!r}; choose one of {FORMATS}")
    _write_ownership_marker(rows.sparkSession, output_dir, name)
    path = f"{output_dir}/{name}"
    options = _CSV_OPTIONS if file_format == "csv" else {}
    rows.write.save(
        path,
        file_format,
        "overwrite",
        partition_by,
        partitionOverwriteMode="static",
        **options,
    )
    return read_report(rows.sparkSession, path, rows.schema, file_format)


def publish_partitioned(
    rows: DataFrame, partition_col: str, output_dir: str, name: str
) -> DataFrame:
    """Publish `rows` as evenly sized Parquet files partitioned by `partition_col`.

    Rebalancing coalesces a small partition into one file and splits a large one across many.
    """
    return publish(
        rows.hint("rebalance", partition_col),
        output_dir,
        name,
        partition_by=partition_col,
    )


def read_report(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a published report with the given schema."""
    reader = spark.read.format(file_format).schema(schema)
    if file_format == "csv":
        # Spark also reads "" as null unless `nullValue` is a string that never occurs in the data.
        reader = reader.options(**_CSV_OPTIONS, nullValue=uuid.uuid4().hex)
    return reader.load(path).select(*schema.names)


def _write_ownership_marker(spark: SparkSession, output_dir: str, name: str) -> None:
    """Mark `name` as a report. The marker is outside its directory to survive a failed write."""
    if not re.fullmatch(r"[\w-]+", name):
        raise ValueError(f"A report's name must be a plain folder name, not {name!r}")
    parent_dir = HadoopDirectory(spark, output_dir)
    marker_path = f"_published/{name}"
    if not parent_dir.holds(marker_path):
        if parent_dir.holds(name):
            raise FileExistsError(
                f"{output_dir}/{name} exists and is not a published report"
            )
        parent_dir.touch(marker_path)
