"""Readers for order files: a header line, then seven semicolon-delimited fields per line.

Spark's CSV reader treats the first non-blank line as the header, ends a line at a bare CR and fails
on rows with too many fields, so the files are read as text and each line is parsed separately.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    url_decode,
    when,
    xxhash64,
)

from cratebook import schemas
from cratebook.sources.streams import create_file_stream_reader

# Recursive lookup also disables partition discovery for directories such as date=2025-06-30.
_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^;]*+);'


def read_order_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw order records from a file, directory or glob, adding a `file_name` column.

    Every line after the header is a record unless it is empty or all spaces; lines end in LF or
    CRLF. Fields are mapped by position and unquoted. Empty or missing fields become null and extra
    fields are ignored. Large files are split across tasks. Raises if the path does not exist. Files
    and directories whose names start with `_` or `.` are skipped as markers or incomplete uploads.
    """
    return _parse_order_lines(spark.read.options(**_READ_OPTIONS).text(path))


def stream_order_files(
    spark: SparkSession, input_dir: str, **options: str
) -> DataFrame:
    """Stream `input_dir` with `create_file_stream_reader`, parsing files like `read_order_files`."""
    return _parse_order_lines(
        create_file_stream_reader(
            spark, "value string", **_READ_OPTIONS, **options
        ).text(input_dir)
    )


def _parse_order_lines(lines: DataFrame) -> DataFrame:
    line = regexp_replace("value", r"\r\z", "")
    raw_fields = regexp_extract_all(concat(line, lit(";")), lit(_CSV_FIELD_PATTERN))
    records = _drop_header_lines(lines).where(~col("value").rlike(r"\A *\r?\z"))
    fields = [_unquote_field(get("cells", i)) for i in range(len(schemas.ORDER_FIELDS))]
    # Spark percent-encodes the file name except for plus signs, which would decode to spaces.
    file_name = url_decode(replace(col("file_name"), lit("+"), lit("%2B")))
    parsed_records = records.withColumn("cells", raw_fields)
    return parsed_records.select(file_name, *fields).toDF(
        "file_name", *schemas.ORDER_FIELDS
    )


def _drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's first line. Spark provides no line numbers, and a window would shuffle."""

    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_block_id = None
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            is_block_start = np.append(
                block_ids[0] != prev_block_id, block_ids[1:] != block_ids[:-1]
            )
            is_header = is_block_start & (batch["file_block_start"].to_numpy() == 0)
            yield batch.select(["file_name", "value"]).filter(~is_header)
            prev_block_id = block_ids[-1]

    block_id = xxhash64("_metadata.file_path", "_metadata.file_block_start").alias(
        "block"
    )
    lines_with_metadata = lines.select(
        "_metadata.file_name", "value", "_metadata.file_block_start", block_id
    )
    return lines_with_metadata.mapInArrow(
        drop_headers, "file_name string, value string"
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )
