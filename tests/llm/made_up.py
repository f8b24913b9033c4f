"""Synthetic test documents and pure-Python reference implementations of word splitting."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pageworth.llm.tokens import tokenizer_path
from pageworth.sources.literals import literal_rows
from tests.compare import collect_sorted_rows

# Edge cases: null and blank texts, unusual whitespace, and non-ASCII characters.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "  two\vwords\f",
    "no break and wide\x1fspace \x00 stay\x85inside",
    "Ünï ÜNÏ é ́ 漢字 \U0001f381 İ ß ΑΣ",
    "it's <|endoftext|> 3.14 ... !?",
)


def make_words(seed: int, length: int) -> list[str]:
    """Generate random words with almost no overlap between seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(length)
    ]


def make_sentence(seed: int, length: int) -> str:
    """Join `make_words` output, making every fifth word a stop word to pass the quality rules."""
    return " ".join(
        word if i % 5 else "the" for i, word in enumerate(make_words(seed, length))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def make_documents(
    spark: SparkSession,
    texts: Mapping[int, str | None] | Iterable[str | None],
    partitions: int = 3,
) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return documents_from_rows(spark, list(rows)).repartition(partitions)


def documents_from_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return literal_rows(spark, rows, "doc_id long, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add placeholder user columns with the given names, plus one with a dot in its name."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "a.b")})


@cache
def tokenizer(path: str | None = None) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(path))


def encode_text(text: str | None, path: str | None = None) -> list[int]:
    return tokenizer(path).encode(text or "", add_special_tokens=False).ids


def unpack_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(result: DataFrame, location: Path, query: str) -> None:
    connection = duckdb.connect()
    for table in ("documents", "labels"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{location}/{table}.parquet'")
    expected = connection.sql(query).to_arrow_table()
    actual = result.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
