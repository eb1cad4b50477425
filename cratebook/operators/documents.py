"""Parse and audit source files, given as rows of `file_name`, `file_text` and `received_at`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    exists,
    get,
    isnull,
    length,
    min_by,
    nullif,
    posexplode_outer,
    regexp_replace,
    sha2,
    split,
    struct,
    transform,
    trim,
    when,
)

from cratebook import schemas
from cratebook.functions.strict_json import (
    is_json_object,
    nullify_if_contains_null,
    parse_json,
)
from cratebook.scaling.groups import filter_not_null
from cratebook.scaling.joins import salted_join
from cratebook.scaling.workspace import materialize

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def parse_invoice_documents(documents: DataFrame) -> DataFrame:
    """Parse each JSON document and add its `invoices` array and parse `status`.

    The status is `ok`, `empty` for an empty array, `no_list` for a JSON object without an array of
    objects at `data.invoices`, or `unreadable`. For the last two, `invoices` is null: truncated
    documents never yield partial results.
    """
    text = col("file_text")
    invoices = col("invoices")
    envelope = parse_json(text, schemas.INVOICE_DOCUMENT_SCHEMA)
    status = (
        when(array_size(invoices) > 0, "ok")
        .when(invoices.isNotNull(), "empty")
        .when(is_json_object(text), "no_list")
        .otherwise("unreadable")
    )
    parsed_documents = documents.withColumn(
        "invoices", nullify_if_contains_null(envelope["data"]["invoices"])
    )
    return parsed_documents.withColumn("status", status)


def is_broken() -> Column:
    """Return a predicate matching parsed documents that are malformed and need redelivery."""
    return col("status").isin("unreadable", "no_list")


def unnest_invoices(parsed_documents: DataFrame) -> DataFrame:
    """Explode parsed documents into raw invoice records, each with a 0-based `entry_no`."""
    # With a non-outer explode, Spark infers a non-empty filter that parses the JSON again.
    exploded = parsed_documents.select(
        "*", posexplode_outer("invoices").alias("entry_no", "entry")
    )
    invoice_cols = {
        field: col("entry")[key]
        for field, key in zip(schemas.INVOICE_FIELDS, schemas.INVOICE_DOCUMENT_KEYS)
    }
    return (
        filter_not_null(exploded, "entry_no")
        .withColumns(invoice_cols)
        .drop("file_text", "invoices", "status", "entry")
    )


def audit_invoice_documents(documents: DataFrame) -> DataFrame:
    """Add each document's `status`, `invoice_count` and `incomplete_count`.

    An entry is incomplete if any of its five fields is missing or null.
    """

    def is_incomplete(entry: Column) -> Column:
        return exists(
            F.array(*[entry[key] for key in schemas.INVOICE_DOCUMENT_KEYS]), isnull
        )

    entries = coalesce("invoices", F.array())
    count_cols = {
        "invoice_count": _array_length(entries),
        "incomplete_count": _array_length(F.filter(entries, is_incomplete)),
    }
    return parse_invoice_documents(documents).withColumns(count_cols).drop("invoices")


def audit_order_files(files: DataFrame) -> DataFrame:
    """Validate each order file's header and field counts, and flag duplicate files.

    File contents are read once and never shuffled. Duplicates are detected by SHA-256 digest.
    """
    lines = col("lines")
    field_counts = col("widths")
    records = F.filter(lines, lambda line, index: (index > 0) & (trim(line) != ""))
    valid_headers = [
        schemas.ORDER_FILE_HEADER,
        _BYTE_ORDER_MARK + schemas.ORDER_FILE_HEADER,
    ]
    expected_count = len(schemas.ORDER_FIELDS)
    audit_cols = {
        "header_ok": get(lines, 0).isin(valid_headers),
        "record_count": _array_length(field_counts),
        "short_records": _array_length(
            F.filter(field_counts, lambda count: count < expected_count)
        ),
        "long_records": _array_length(
            F.filter(field_counts, lambda count: count > expected_count)
        ),
    }
    audits = materialize(
        files.withColumn("lines", split("file_text", r"\r?\n"))
        .withColumn("widths", transform(records, _count_fields))
        .withColumns(audit_cols)
        .select(
            "file_name",
            *audit_cols,
            "received_at",
            sha2("file_text", 256).alias("digest")
        )
    )
    original_files = audits.groupBy("digest").agg(
        min_by("file_name", struct("received_at", "file_name")).alias("original")
    )
    return salted_join(audits, original_files, "digest").select(
        "file_name", *audit_cols, nullif("original", "file_name").alias("copy_of")
    )


def _count_fields(line: Column) -> Column:
    """Count the fields in a CSV line by removing everything except unquoted delimiters."""
    return length(regexp_replace(line, '"[^"]*"?|[^";]+', "")) + 1


def _array_length(array: Column) -> Column:
    return array_size(array).cast("bigint")
