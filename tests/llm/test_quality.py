"""Tests text statistics against a Python reference, sketches against exact quantiles, and filtering against labels."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from adtally.llm.corpus import read_table
from adtally.llm.quality.rules import judge_quality, quality_report
from adtally.llm.quality.sketches import (
    RELATIVE_ERROR,
    merge,
    estimate_quantiles,
    sketch,
)
from adtally.llm.quality.statistics import text_statistics
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, add_dirty_data


def compute_expected_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_without_python_udfs_or_shuffles(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c\x0bx a b\nc",
        "ab c d a bc d",
        "x\n \nx\n \nx\r\n\u00a0\n\u00a0",
    ]
    texts += ["#*$%&|<> \\[]^-", prose(1, 50_000, vocabulary=60)]
    texts += [prose(seed, 40, vocabulary=4) for seed in range(20)]
    stats = text_statistics(documents(spark, texts), "doc_id")
    assert [row[1:6] for row in sorted(stats.collect())] == [
        compute_expected_statistics(text or "") for text in texts
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        stats._jdf.queryExecution().executedPlan().toString(),
    )


def test_sketches_merge_losslessly_and_stay_within_error_bound(spark):
    rng = random.Random(0)
    values = [0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(2700)]
    df = spark.createDataFrame(
        [(n % 7, "x", v) for n, v in enumerate([*values, None])], ["part", "key", "v"]
    )
    merged = merge(sketch(df, ["part", "key"], "v"), ["key"])
    assert set(merged.collect()) == set(sketch(df, ["key"], "v").collect())
    _, count, *estimates = estimate_quantiles(
        merged, ["key"], {"a": 0.05, "b": 0.5, "c": 0.99}
    ).first()
    exact = np.quantile(values, [0.05, 0.5, 0.99])
    assert count == 3000 and estimates == pytest.approx(
        exact, rel=RELATIVE_ERROR * 1.001
    )


def test_thresholds_are_computed_per_language_and_source(spark):
    def make_code_like_text(seed):
        return prose(seed, 80).replace(" ", " <", 40)

    def make_long_word_text(seed):
        return " ".join(word * 3 for word in prose(seed, 80).split())

    text_factories = {
        ("en", "news"): lambda seed: prose(seed, 80),
        ("en", "code"): make_code_like_text,
        ("de", None): make_long_word_text,
    }
    rows = [
        (0, make_text(seed), *group)
        for group, make_text in text_factories.items()
        for seed in range(40)
    ]
    rows += [
        (1, make_code_like_text(0), "en", "news"),
        (2, make_long_word_text(0), "en", "news"),
        (3, prose(0, 80), "de", None),
    ]
    rows += [
        (4, prose(0, 80).upper(), "en", "news"),
        (5, prose(0, 80), "de", "tiny"),
        (0, make_long_word_text(0), "de", "tiny"),
    ]
    rows += [(0, f"{prose(0, 80)} R&D", "en", "news")]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    )
    rejected = {
        row.doc_id: row.outliers
        for row in judge_quality(docs, min_peers=30).where("NOT kept").collect()
    }
    assert rejected == {
        1: ["symbols"],
        2: ["word_length"],
        3: ["word_length"],
        4: ["capitals"],
        5: ["word_length"],
    }


def test_repetition_below_base_threshold_uses_per_source_thresholds(spark):
    def make_repeated_phrase_text(seed):
        return f"{prose(seed, 20)} {prose(seed + 1000, 60)} {prose(seed, 20)}"

    def make_duplicate_line_text(seed):
        return "".join(f"{prose(1000 * line + seed, 20)}\nla\n" for line in range(5))

    # The texts are synthetic. The last ones are deliberate spam, which must not loosen the thresholds for its source.
    rows = [(0, prose(seed, 80), "en", "news") for seed in range(300)]
    rows += [
        (0, make_text(seed), "en", "songs")
        for make_text in (make_repeated_phrase_text, make_duplicate_line_text)
        for seed in range(20)
    ]
    rows += [(0, prose(seed, 80), "en", "songs") for seed in range(260)]
    rows += [
        (1, make_repeated_phrase_text(0), "en", "news"),
        (2, make_duplicate_line_text(0), "en", "news"),
    ]
    rows += [(3, "buy it now\n" * 30, "en", "news")] * 20
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    )
    rejected = judge_quality(docs).where("NOT kept AND NOT base_failed").collect()
    assert {row.doc_id: row.outliers for row in rejected} == {
        1: ["repeated_words"],
        2: ["duplicate_lines"],
    }


def test_base_rules_handle_boundary_values_and_edge_cases(spark):
    half_repeated = f"{prose(1, 25)} {prose(2, 50)} {prose(1, 25)}"
    texts = [
        *EDGE_CASE_TEXTS,
        prose(3, 49),
        f"{prose(1, 25)} {prose(2, 49)} {prose(1, 25)}",
        prose(3, 50),
        half_repeated,
    ]
    actual = (
        judge_quality(add_dirty_data(documents(spark, texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.base_failed, row.kept) for row in actual] == [(True, False)] * 19 + [
        (False, True)
    ] * 4
    assert judge_quality(documents(spark, [])).isEmpty()


def test_quality_filter_matches_sample_labels(spark, large_sample_dir):
    report = quality_report(spark, large_sample_dir).join(
        read_table(spark, large_sample_dir, "labels"), "doc_id"
    )
    outcomes = Counter(
        (row.quality, row.kept) for row in report.where("NOT base_failed").collect()
    )
    assert (
        outcomes[1, False] <= 0.001 * outcomes[1, True]
        and outcomes[0, True] <= 0.01 * outcomes[0, False]
    )
