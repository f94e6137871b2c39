"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import re
import string
from itertools import combinations

import numpy as np
import pytest

from adtally.llm.corpus import read_table
from adtally.llm.near_duplicates.classes import (
    near_duplicate_classes,
    near_duplicate_report,
)
from adtally.llm.near_duplicates.signatures import CirculantMinHash
from adtally.operators import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    prose,
    add_dirty_data,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def compute_expected_clusters(texts, shingle_size):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
        )
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            intersection_size = len(left & right)
            if 5 * intersection_size >= 4 * (
                len(left) + len(right) - intersection_size
            ):
                clusters.update(
                    dict.fromkeys(
                        merged := clusters[left_id] | clusters[right_id], merged
                    )
                )
    return {
        doc_id: (
            doc_id,
            len(shingle_sets[doc_id]),
            min(members),
            doc_id == min(members),
        )
        for doc_id, members in clusters.items()
    }


def test_signature_uses_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash()
    shingles = np.random.default_rng(1).integers(0, 1 << 20, 1500)
    initial_permutation, shifted_permutations = minhash.permutations()
    values = shifted_permutations[:, 0]
    assert (np.sort(initial_permutation) == np.arange(len(values))).all() and (
        np.sort(values) == np.arange(len(values))
    ).all()
    for shift in (0, 1, 199):
        assert (
            minhash.signature(shingles)[shift]
            == np.roll(values, -shift)[initial_permutation[shingles]].min()
        )


def test_signature_and_band_collision_rates_follow_jaccard_similarity():
    minhash = CirculantMinHash()
    shingles = np.random.default_rng(2).integers(0, 1 << 62, (300, 100))
    left = list(shingles[:, :90])
    right = list(shingles[:, 10:])
    signature_matches = [
        minhash.signature(a) == minhash.signature(b) for a, b in zip(left, right)
    ]
    band_matches = minhash.buckets(left) == minhash.buckets(right)
    assert np.mean(signature_matches) == pytest.approx(0.8, abs=0.01)
    assert (
        band_matches.mean() == pytest.approx(0.8**5, abs=0.02)
        and band_matches.any(axis=1).all()
    )


def make_edge_case_corpus():
    words = prose(1, 400).split()
    passage = prose(2, 100)
    # The pair with 80 and 100 shingles is exactly at the Jaccard threshold; the next pair is just below it.
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É b",
        "é b",
        prose(3, 84),
        prose(3, 104),
        prose(4, 83),
        prose(4, 104),
    ]
    texts += [" ".join(words[start : start + 104]) for start in range(0, 290, 10)]
    texts += [
        replace_random_words(prose(5, 120), seed, 1 + seed % 3) for seed in range(150)
    ]
    texts += [f"{passage} {prose(100 + seed, 8 + seed % 25)}" for seed in range(150)]
    return [
        *texts,
        prose(6, 30_000),
        replace_random_words(prose(6, 30_000), 0, 300),
        prose(6, 20_000),
    ]


# Single-row bands hash dissimilar texts into the same LSH buckets, so pivot comparisons alone cannot resolve them.
def test_finds_all_near_duplicates_in_high_collision_buckets(spark):
    passage = prose(2, 300)
    texts = [
        f"{passage} {prose(100 + seed // 2, 45)} {prose(500 + seed, 2)}"
        for seed in range(120)
    ]
    actual = collect_by_id(
        near_duplicate_classes(
            documents(spark, texts), minhash=CirculantMinHash(bands=4, band_rows=1)
        )
    )
    assert actual == compute_expected_clusters(dict(enumerate(texts)), 5)
    assert sum(row.kept for row in actual.values()) == 60


@pytest.mark.parametrize(
    "broadcast_bytes",
    [joins.MAX_BROADCAST_BYTES, pytest.param(0, marks=pytest.mark.slow)],
)
def test_clusters_match_brute_force_on_chains_large_buckets_and_dirty_data(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = make_edge_case_corpus()
    actual = collect_by_id(
        near_duplicate_classes(add_dirty_data(documents(spark, texts)))
    )
    assert actual == compute_expected_clusters(dict(enumerate(texts)), 5)


def test_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert collect_by_id(
        near_duplicate_report(spark, sample_dir)
    ) == compute_expected_clusters(texts, 4)
