"""A content-addressed web archive.

An archive is a folder with two tables. `payloads` stores deduplicated payloads keyed by SHA-256.
`heads` stores the exact head of every WARC record with the address of its payload, and is
written last. Joining the two reconstructs the records byte for byte.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)

from cratebook.llm.tasks import compact_writes, materialize_to_storage
from cratebook.llm.warc import RECORD_END, build_record_head, sha1_base32
from cratebook.scaling.groups import top_n_per_group, filter_not_null
from cratebook.scaling.joins import salted_join

# `embedded` is false for a revisit record, which references its payload without containing it.
_HEADS_SCHEMA = "head binary, address binary, embedded boolean"
_PAYLOADS_SCHEMA = "address binary, payload binary"


def archive_pages(
    pages: DataFrame,
    archive_dir: str,
    *,
    fetched_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
) -> None:
    """Write a new archive with a record for each row of `page_id`, `url` and `html`.

    The payload is the UTF-8 HTML, or empty if null. Among pages with identical payloads of at least
    `min_revisit_bytes`, the largest id becomes the response record and the rest become revisits.
    Null ids sort first, and duplicate rows produce duplicate records. Other columns are ignored,
    and an empty input produces an empty archive. Raises on a hash collision, i.e. if payloads with
    the same address differ in SHA-1 or length.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(
        struct("page_id", "url").alias("page"), payload.alias("payload")
    )
    fingerprint = struct(
        sha1_base32(col("payload")).alias("sha1"),
        octet_length("payload").alias("bytes"),
    )
    digests = materialize_to_storage(
        pages.select(
            "page", _payload_hash().alias("address"), fingerprint.alias("proof")
        )
    )
    originals = digests.groupBy("address").agg(
        F.max(struct("page", "proof")).alias("original")
    )

    page = col("page")
    fingerprint = col("proof")
    original = col("original")
    is_embedded = page["page_id"].eqNullSafe(original["page"]["page_id"])
    is_embedded |= fingerprint["bytes"] < min_revisit_bytes
    refers_to = when(~is_embedded, original["page"])
    heads = salted_join(digests, originals, "address").select(
        build_record_head(
            page, refers_to, fingerprint["sha1"], fingerprint["bytes"], fetched_at
        ).alias("head"),
        _validate_column(
            "address", fingerprint == original["proof"], "Different payloads share"
        ),
        is_embedded.alias("embedded"),
    )
    _write_archive(heads, pages, archive_dir)


def archive_records(records: DataFrame, archive_dir: str) -> None:
    """Write a new archive of existing records, each a `head` and a `payload` as read from a file.

    Null payloads are treated as empty, and rows with a null head are dropped.
    """
    payload = coalesce("payload", lit(b"")).alias("payload")
    records = filter_not_null(records, "head").select("head", payload)
    heads = records.select(
        "head", _payload_hash().alias("address"), lit(True).alias("embedded")
    )
    _write_archive(heads, records, archive_dir)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reconstruct every archived `record` and return it with its `head` and `payload`.

    Revisit records written by `archive_pages` are returned with the payload they reference. Each
    payload is rehashed, and the read fails if one is missing or does not match its address.
    """
    heads = spark.read.schema(_HEADS_SCHEMA).parquet(f"{archive_dir}/heads")
    payloads = spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{archive_dir}/payloads")
    hash_matches = _payload_hash() == col("address")
    payloads = payloads.select(
        "address", _validate_column("payload", hash_matches, "Damaged payload at")
    )
    joined = salted_join(heads, payloads, "address", how="left").select(
        "head",
        "embedded",
        _validate_column("payload", col("payload").isNotNull(), "No payload at"),
    )
    embedded_payload = when(col("embedded"), col("payload")).otherwise(lit(b""))
    record = concat("head", embedded_payload, lit(RECORD_END))
    return joined.select(record.alias("record"), "head", "payload")


def _write_archive(heads: DataFrame, payloads: DataFrame, archive_dir: str) -> None:
    hashed = payloads.select(_payload_hash().alias("address"), "payload")
    deduplicated = top_n_per_group(
        hashed, ["address"], [octet_length("payload")], 1
    ).drop("place")
    with compact_writes(heads.sparkSession):
        deduplicated.write.parquet(f"{archive_dir}/payloads")
        heads.write.parquet(f"{archive_dir}/heads")


def _payload_hash() -> Column:
    return unhex(sha2("payload", 256))


def _validate_column(column: str, condition: Column, error_prefix: str) -> Column:
    error = raise_error(concat(lit(f"{error_prefix} address "), F.hex("address")))
    return when(condition, col(column)).otherwise(error).alias(column)
