"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from adtally.llm.packing.sequences import WORD_TOKENIZER

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "anchor bucket component count digest features first host kept kinds label length listed_id n_words offset path "
    "piece place position rank secrets shingle size start words wrapper"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünï cödé 日本語 \U0001f600 a b",
    "nul \x00 byte",
    "a" * 700,
]


def prose(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    """Generate a string of short random words from the given seed."""
    rng = random.Random(seed)
    numbers = (str(rng.randrange(vocabulary)) for _ in range(num_words))
    return " ".join(
        number.translate(str.maketrans("0123456789", "etaoinshrl"))
        for number in numbers
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text with new ones."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Iterable[str | None] | Mapping[int, str | None]
) -> DataFrame:
    """Build a multi-partition DataFrame of documents in reverse order, with IDs from 0 unless given a mapping."""
    indexed_texts = list(
        texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    )
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in reversed(indexed_texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)


def pages(
    spark: SparkSession, rows: Iterable[tuple[str | None, str | None]]
) -> DataFrame:
    indexed_rows = [(page_id, *row) for page_id, row in enumerate(rows)]
    return spark.createDataFrame(
        indexed_rows[::-1], "page_id long, url string, html string"
    ).coalesce(3)


def add_dirty_data(df: DataFrame) -> DataFrame:
    """Duplicate every row, append an all-null row and add columns with conflicting names."""
    null_row_df = df.sparkSession.createDataFrame([[None] * len(df.columns)], df.schema)
    return (
        df.union(df)
        .union(null_row_df.coalesce(1))
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clash")))
    )


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def get_tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
