"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cratebook.llm.tokenizing import vocabulary_path
from tests.records import frame

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "1234 !?",
    "  Leading and trailing  ",
    "no\u00a0break \u00a0 and\u2003 wide\u3000 \x85 spaces\x1c end",
    "Grüße, ΟΔΟΣ, İstanbul, e\u0301, 漢字 and 😀😀",
    "nul\x00byte \ufeffmark <|endoftext|> it's 'd",
    "y" * 3000,
]
# Names of the operators' intermediate and output columns.
_CONFLICTING_COLUMN_NAMES = (
    "row row_key key piece draw size start length ids rank place component component_id kept score "
    "lang_pred spans source_key copies target whole fraction preference offset sequence_id owner "
    "label address payload page vector shard tie origin _slice _origin _salt"
).split()


def documents(spark: SparkSession, records: list) -> DataFrame:
    """Build a DataFrame from texts (assigned IDs from 0) or tuples of leading `SCHEMA` columns."""
    rows = [
        record if isinstance(record, tuple) else (i, record)
        for i, record in enumerate(records)
    ]
    return frame(spark, rows, SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in _CONFLICTING_COLUMN_NAMES}
    )


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi nu pe ra si to"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def read_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def sql_rows(data_dir: str | Path, table_name: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
        )
        return connection.sql(sql).fetchall()


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]
