"""Helpers for building small synthetic test corpora."""

import random
import struct
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.queries import default_tokenizer
from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id size digest check shingles copies tile lane place ids piece start length offset license "
    "dice n host path rule verdict score lang_pred prediction parts part n_tokens tokenizer vector "
    "tie_break component_id sequence_id finding value gram suffix _salt _range _bucket"
).split()

# Synthetic texts that cover edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "123 456",
    "?!...",
    "a\x00b \x00",
    "İstanbul ΟΔΟΣ straße e\u0301 \u0301x",
    "no\u00a0break\u2003wide\u0085next\x1funit",
    "日本語のテキスト 😀😀",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "it's we'll 'd",
    "z" * 5_000,
    "again " * 3_000,
]


def words(
    num_words: int, seed: int, syllables: str = "ka lo mi nu pe ra si to vu we"
) -> list[str]:
    rng = random.Random(seed)
    choices = syllables.split()
    return [
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int, **options) -> str:
    return " ".join(words(num_words, seed, **options))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark, rows) -> DataFrame:
    """Create a multi-partition `DOCUMENTS_SCHEMA` DataFrame with conflicting extra columns."""
    return add_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, list(rows)).repartition(3)
    )


def run_sql_on(sql: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(sql).arrow())


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str | None, path: str | None = None) -> list[int]:
    return (
        _tokenizer(path or default_tokenizer())
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
