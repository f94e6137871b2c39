"""Test join-based contamination detection against a brute-force sliding-window scan of every document."""

import re
import string
from itertools import groupby

import pytest

from adtally.llm.decontamination import contamination_report, find_contamination
from adtally.operators import joins
from adtally.sql import get_sql_definition
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    prose,
    add_dirty_data,
)
from tests.support import assert_same_table, run_sql

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

QUESTION, OTHER = prose(1, 40), prose(2, 12)
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, f"{OTHER} {QUESTION[:90]}"),
    (2, "Rare É!"),
    (3, "solo"),
    (4, None),
    (5, "?!"),
]
BENCHMARK_ITEMS += [
    (6, "x y z " * 4),
    (6, "a b c d e"),
    (None, "no id here"),
    (7, prose(3, 30, vocabulary=2)),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    QUESTION,
    QUESTION.upper().replace(" ", ",\n"),
    replace_random_words(QUESTION, 1, 2),
]
TEXTS += ["RARE_É", "rare é", "solos"]
TEXTS += [
    " ".join(QUESTION.split()[span])
    for span in (slice(9), slice(9, 18), slice(30, 40), slice(2, 39))
]
TEXTS += [
    "solo solo x solo",
    "x y z " * 30,
    "c d e a b c d",
    "a b c d e no id here",
    f"{prose(4, 6000)} {OTHER}",
]
TEXTS += [prose(seed, 60, vocabulary=2) for seed in range(20)]


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def contains(window, passage, min_percent):
    if min_percent is None or set(window).isdisjoint(passage):
        return window == passage
    ngram_size = min(3, len(passage))
    window_ngrams, passage_ngrams = (
        set(zip(*(words[shift:] for shift in range(ngram_size))))
        for words in (window, passage)
    )
    return 100 * len(window_ngrams & passage_ngrams) >= min_percent * len(
        passage_ngrams
    )


def compute_expected_contamination(text, passage_words, min_percent):
    words = split_words(text)
    matched_ids = set()
    matched_positions = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        size = min(passage_words or len(item_words), len(item_words))
        for passage in (
            item_words[offset : offset + size]
            for offset in range(len(item_words) - size + 1)
            if item_words
        ):
            window_size = min(size, len(words))
            for start in range(len(words) - window_size + 1):
                if contains(words[start : start + window_size], passage, min_percent):
                    matched_ids.add(item_id)
                    matched_positions.update(range(start, start + window_size))
    spans = [
        list(span)
        for is_match, span in groupby(range(len(words)), matched_positions.__contains__)
        if is_match
    ]
    return (
        len(words),
        sorted(map(str, matched_ids - {None})),
        [(span[0], span[-1] + 1) for span in spans],
    )


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(2)


@pytest.mark.parametrize(
    "passage_words, min_percent, broadcast_bytes", [(10, None, 1 << 20), (None, 70, 0)]
)
def test_contamination_matches_brute_force_scan(
    spark, monkeypatch, passage_words, min_percent, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs_df = add_dirty_data(documents(spark, TEXTS))
    benchmark_df = add_dirty_data(benchmark(spark, BENCHMARK_ITEMS))
    actual = collect_by_id(
        find_contamination(docs_df, benchmark_df, passage_words, min_percent)
    )
    expected = {
        doc_id: (
            doc_id,
            *compute_expected_contamination(text, passage_words, min_percent),
        )
        for doc_id, text in enumerate(TEXTS)
    }
    assert actual == expected


@pytest.mark.parametrize("texts, items", [([], BENCHMARK_ITEMS), ([QUESTION], [])])
def test_empty_tables(spark, texts, items):
    result_df = find_contamination(documents(spark, texts), benchmark(spark, items))
    assert result_df.collect() == [(0, 40, [], [])] * len(texts)


def test_report_matches_sql_definition(spark, sample_dir):
    expected = run_sql(sample_dir, get_sql_definition(contamination_report))
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(contamination_report(spark, sample_dir), expected)
