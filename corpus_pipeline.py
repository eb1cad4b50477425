"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
preserve the input columns. `run` checkpoints every result as Parquet in `spark.checkpoint.dir`, so
losing an executor recomputes at most part of one stage.

Every stage processes texts of any length without truncation, is unaffected by extra columns
regardless of their names, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from cratebook.llm import language, packing, queries
from cratebook.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from cratebook.llm.secret_scan import SecretScan
from cratebook.llm.tasks import materialize_to_storage
from cratebook.llm.tokenizing import Encoding, as_uint32, vocabulary_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or whose top language probability is below 0.5.

    The model is trained on rows with a `lang` label; if there are none, all texts with a letter are
    kept. Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    vocabulary = language.read_tiktoken_vocabulary(
        vocabulary_path(queries.LANGUAGE_VOCABULARY)
    )
    return language.filter_by_language_score(
        docs, language.train_language_model(docs, vocabulary)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Duplicate rows are reduced to one. Texts without words and rows without an id are never treated
    as duplicates.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a marker and recompute `n_chars` for texts that contain it.

    All rows are kept and null texts stay null. A null `source` is treated as a separate source.
    """
    marker, text = "[SECRET]", col("text")
    masked = SecretScan.of(docs).mask(docs, marker)
    if "n_chars" not in docs.columns:
        return masked
    n_chars = when(text.contains(marker), length(text)).otherwise(col("n_chars"))
    return masked.withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight; copies keep their document id.

    A null text counts as zero words, a null `source` sorts last, and duplicate rows get the same
    sampling decision.
    """
    return queries.TRAINING_MIX.apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token `ids` and its position in a 4,096-token sequence.

    Each copy of a document is packed independently. A null or empty text yields only the end token.
    """
    encoding = Encoding.load(
        spark, vocabulary_path(queries.PACKING_TOKENIZER), queries.END_ID
    )
    checksum = crc32(as_uint32("ids", encoding.id_bytes))
    return packing.pack(docs, encoding).withColumn("ids_crc32", checksum)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a data directory."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_storage(stage(spark, docs, sf_dir))
    return docs
