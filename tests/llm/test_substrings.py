"""Tests the column-wise Burrows-Wheeler transform (BWT) and substring removal against brute-force references."""

import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pytest

from adtally.llm.batches import lengths_to_offsets
from adtally.llm.corpus import read_table
from adtally.llm.substrings.fragments import split_into_fragments
from adtally.llm.substrings.removal import (
    repeated_substring_report,
    without_repeated_substrings,
)
from adtally.llm.substrings.transform import SuffixBlock, sorted_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    prose,
    add_dirty_data,
)


def compute_expected_removals(texts, window_bytes):
    """Return the removed byte ranges and the remaining bytes for each document ID."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        is_removed = bytearray(len(data))
        for start in range(len(data) - window_bytes + 1):
            if data[start : start + window_bytes] in seen:
                is_removed[start : start + window_bytes] = b"\1" * window_bytes
            seen.add(data[start : start + window_bytes])
        runs = [
            list(positions)
            for flag, positions in groupby(range(len(data)), is_removed.__getitem__)
            if flag
        ]
        remaining_bytes = bytes(
            byte for byte, flag in zip(data, is_removed) if not flag
        )
        result[doc_id] = [(run[0], run[-1] + 1) for run in runs], remaining_bytes
    return result


def collect_removals(docs, **options):
    rows_by_id = collect_by_id(without_repeated_substrings(docs, **options))
    return {
        doc_id: ([tuple(span) for span in row.removed], bytes(row.kept))
        for doc_id, row in rows_by_id.items()
    }


@pytest.mark.parametrize("block_rows", [1, 7, 1000])
@pytest.mark.parametrize("alphabet", [b"a", b"abc", bytes(range(256))])
def test_bwt_lcp_and_suffix_array_match_naive_sort(tmp_path, block_rows, alphabet):
    for seed in range(8):
        rng = random.Random(seed)
        strings = [
            bytes(rng.choices(alphabet, k=rng.randint(0, 9)))
            for _ in range(rng.randint(1, 8))
        ]
        strings += (
            [alphabet[start : start + 8] for start in range(0, len(alphabet), 8)]
            if block_rows > 1
            else []
        )
        data, offsets = b"".join(strings), lengths_to_offsets(
            [len(string) for string in strings]
        )
        blocks = sorted_suffixes(
            np.frombuffer(data, np.uint8), offsets, str(tmp_path), block_rows
        )
        rows = SuffixBlock(*map(np.concatenate, zip(*blocks)))

        suffixes = [
            data[pos : offsets[offsets > pos][0]] if pos >= 0 else b""
            for pos in rows.start
        ]
        assert suffixes == sorted(
            string[pos:] for string in strings for pos in range(len(string) + 1)
        )
        assert rows.common.tolist() == [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
        ]
        ranks = {byte: rank for rank, byte in enumerate(sorted(set(data)), 1)}
        is_nonempty = rows.start >= 0
        assert rows.symbol[is_nonempty].tolist() == [
            0 if pos in offsets else ranks[data[pos - 1]]
            for pos in rows.start[is_nonempty]
        ]
    assert not list(tmp_path.iterdir())


def test_equal_windows_have_equal_anchors_regardless_of_offset():
    passage = prose(1, 200).encode()
    anchors = {}
    for text in (passage, b"xy" + passage, prose(2, 11_000).encode() + passage):
        fragments = split_into_fragments(text, 100)
        assert (
            fragments.windows.sum() == len(text) - 99 and fragments.windows.max() <= 51
        )
        for start, anchor in enumerate(np.repeat(fragments.anchor, fragments.windows)):
            assert anchors.setdefault(text[start : start + 100], anchor) == anchor


@pytest.mark.parametrize("period", [1, 3, 17, 49])
def test_fragment_count_is_bounded_for_periodic_text(period):
    fragments = split_into_fragments(
        prose(1, 20).encode()[:period] * (200_000 // period), 100
    )
    assert len(fragments.start) < 4200 and fragments.windows.max() <= 101


def test_removes_only_later_duplicates_of_full_windows(spark):
    passage = prose(1, 40)[:100]
    texts = [
        f"1{passage}2",
        f"3{passage}4",
        f"5{passage[:99]}6",
        passage[:50],
        passage[50:],
    ]
    actual = collect_removals(documents(spark, texts))
    assert [spans for spans, _ in map(actual.get, range(5))] == [
        [],
        [(1, 101)],
        [],
        [],
        [],
    ]
    assert actual[1][1] == b"34"


@pytest.mark.parametrize(
    "window, max_per_anchor", [(100, 50_000), (100, 3), (7, 20), (1, 50_000)]
)
def test_removal_matches_brute_force_search(spark, window, max_per_anchor):
    base, line = prose(1, 300), prose(2, 14)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        "abc" * 200,
        "ab" * 80 + "é" * 90,
        prose(3, 15_000) + base[:400] + prose(3, 50),
    ]
    texts += [
        (prose(size, 20)[: size % 53 + 1] * size)[:size] for size in range(101, 260)
    ]
    texts += [replace_random_words(base, seed, 5) for seed in range(10)]
    texts += [
        f"{prose(seed, 9, vocabulary=2)} {line} {prose(-seed, 9, vocabulary=2)}"
        for seed in range(60)
    ]
    actual = collect_removals(
        add_dirty_data(documents(spark, texts)),
        window_bytes=window,
        max_per_anchor=max_per_anchor,
    )
    assert actual == compute_expected_removals(dict(enumerate(texts)), window)


def test_line_repeated_in_thousands_of_contexts_spills_to_disk(spark):
    line = prose(2, 15)
    texts = [
        f"{prose(seed, 20, vocabulary=3)} {line} {prose(seed + 9000, 20, vocabulary=3)}"
        for seed in range(3000)
    ]
    assert collect_removals(documents(spark, texts)) == compute_expected_removals(
        dict(enumerate(texts)), 100
    )


def test_empty_input(spark):
    assert collect_removals(documents(spark, [])) == {}


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    report = collect_by_id(repeated_substring_report(spark, sample_dir))
    for doc_id, (spans, remaining_bytes) in compute_expected_removals(
        texts, 100
    ).items():
        size = len(texts[doc_id].encode())
        assert report.pop(doc_id) == (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
    assert not report
