"""Queries that run each operator on a data directory, with one row per document, chunk or match.

The directory contains `documents`, `labels`, `pages` and `embeddings` as `<name>.parquet`. Output
files are written under `spark.checkpoint.dir`. Vocabularies are read from `tokenizer_dir`, which
defaults to the directory set in TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from cratebook.llm import archive, language, packing, quality, token_files, warc
from cratebook.llm.mixing import SourceMixture, round_robin_weights
from cratebook.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from cratebook.llm.secret_scan import SecretScan
from cratebook.llm.tasks import ensure_parallelism
from cratebook.llm.tokenizing import Encoding, as_uint32, vocabulary_path
from cratebook.llm.vector_search import VectorIndex, quantize
from cratebook.scaling.workspace import new_temp_path

END_ID = 2
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
FILE_TOKENIZER = "byte_bpe_50k.json"
TRAINING_MIX = SourceMixture(round_robin_weights(3, 1, 2), volume=1.5, max_copies=2)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with enough partitions for text processing to use every core."""
    return ensure_parallelism(read_corpus_table(spark, data_dir))


def identify_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Train on a two-thirds split of the documents and predict the language of every document."""
    documents = read_documents(spark, data_dir)
    vocabulary = language.read_tiktoken_vocabulary(
        vocabulary_path(LANGUAGE_VOCABULARY, tokenizer_dir)
    )
    model = language.train_language_model(documents.where(~_is_held_out()), vocabulary)
    prediction = language.predict_language("text", model).alias("found")
    return documents.select("doc_id", _is_held_out(), prediction).select(
        "doc_id", "held_out", "found.*"
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 4,096-token sequences and return each chunk's placement."""
    encoding = Encoding.load(
        spark, vocabulary_path(PACKING_TOKENIZER, tokenizer_dir), END_ID
    )
    checksum = crc32(as_uint32("ids", encoding.id_bytes)).alias("ids_crc32")
    return packing.pack(read_documents(spark, data_dir), encoding, content=[checksum])


def archive_and_restore_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, restore their WARC records, and return each record's metadata."""
    archive_dir = new_temp_path(spark, "archive")
    record = col("record")
    archive.archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return archive.read_archive(spark, archive_dir).select(
        warc.extract_page_id(warc.extract_header_field(record, "WARC-Record-ID")).alias(
            "page_id"
        ),
        octet_length("payload").cast("long").alias("payload_bytes"),
        warc.sha1_base32(col("payload")).alias("payload_digest"),
        warc.extract_header_field(record, "WARC-Type").alias("record_type"),
        warc.extract_page_id(warc.extract_header_field(record, "WARC-Refers-To")).alias(
            "refers_to"
        ),
    )


ARCHIVE_AND_RESTORE_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           [('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')[1 + ('0b' || bits[i + 1 : i + 5])::INTEGER]
            FOR i IN range(0, 160, 5)], '') AS payload_digest,
       CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM payloads
"""


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 matches by inner product for each vector whose id is divisible by 100."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return VectorIndex.build(vectors).top_k(vectors.where(col("vec_id") % 100 == 0), 10)


SEARCH_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score::BIGINT AS score
FROM scores
QUALIFY rank <= 10
"""


def write_and_read_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, read them back, and summarize each document."""
    encoding = Encoding.load(
        spark, vocabulary_path(FILE_TOKENIZER, tokenizer_dir), END_ID
    )
    output_dir = new_temp_path(spark, "tokens")
    token_files.write_token_files(
        read_corpus_table(spark, data_dir), encoding, output_dir
    )
    tokenized_docs = token_files.read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels outside the holdout set and score the quality of every document."""
    documents = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())
    prediction = quality.predict_quality(
        "text", quality.train_quality_model(documents, labels)
    )
    return documents.select("doc_id", _is_held_out(), prediction.alias("found")).select(
        "doc_id",
        "held_out",
        "found.score",
        (col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.passages",
        "found.key_passage",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 80%."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(words=2, percent=80)
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of the base-rule spans.

    A base-rule span covers the full match, so an assignment span starts at the keyword.
    """

    def adjust_span_start(span: Column) -> Column:
        start = when(span["is_base"], span["match_start"]).otherwise(span["start"])
        return span.withField("start", start)

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    scan_results = SecretScan.of(read_documents(spark, data_dir)).spans()
    spans = scan_results.withColumn(
        "spans", sort_array(transform("spans", adjust_span_start))
    )
    return spans.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        sha2(format_spans(F.filter("spans", lambda span: span["is_base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    allocated = TRAINING_MIX.allocate(read_corpus_table(spark, data_dir))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return allocated.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3 == 1).alias("held_out")
