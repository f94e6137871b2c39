"""Exact substring deduplication: remove every fixed-length byte window that occurs earlier in the corpus.

Column-wise BWT construction takes one iteration per byte of the longest string, and each iteration scans the whole
index. That would be quadratic on whole documents, so we index fragments of at most two windows in length, batched so
that all fragments with the same anchor stay together:

1. Count anchors. A fragment with a unique anchor cannot contain a duplicate window and need not be shuffled.
2. Deduplicate the remaining fragments and repartition them by anchor.
3. Sort the suffixes of each batch. Rows whose longest common prefix (LCP) covers a full window are duplicates,
   and the earliest of them is the first occurrence.
4. Remove the windows of each document's shared fragments, except for first occurrences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    length,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    struct,
    xxhash64,
)

from adtally.folders import ScratchTables, new_scratch_path
from adtally.llm.batches import (
    Columns,
    iter_rows,
    get_binary_buffers,
    map_batches,
    map_partitions,
    map_rows,
    concat_ranges,
)
from adtally.llm.corpus import deduplicate_by_id, read_table, as_utf8_bytes
from adtally.llm.substrings.fragments import Fragments, split_into_fragments
from adtally.llm.substrings.transform import BLOCK_ROWS, SuffixBlock, sorted_suffixes
from adtally.operators.joins import broadcast_if_small, spread

# Fragments are independent unless they share an anchor, so each task sorts them in cache-friendly batches.
_FRAGMENTS_PER_BATCH = 16_384
_MAX_CACHED_FRAGMENTS = 100_000


def without_repeated_substrings(
    docs: DataFrame,
    window_bytes: int = 100,
    max_per_anchor: int = 50_000,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Remove from each document every window of ``window_bytes`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start offset. Windows are matched against the input, may overlap,
    and never span documents. The result has ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as ``(start, end)``
    and the ``kept`` bytes, which may contain partial UTF-8 characters. Null text is treated as empty, text is never
    truncated, duplicate and null ids are handled by ``deduplicate_by_id``, and other columns are ignored.

    An anchor with more than ``max_per_anchor`` distinct fragments would overload one task, so its fragments are
    split into single windows, each with its own anchor. An index of more than ``block_rows`` suffixes spills to the
    shared folder on every iteration; if file I/O is expensive, a limit of a few million rows keeps nearly all
    indexes in memory. Neither limit affects the result.
    """
    spark = docs.sparkSession
    texts = deduplicate_by_id(docs.select("doc_id", "text")).select(
        col("doc_id").cast("long"), as_utf8_bytes("text")
    )
    sort_suffixes = partial(
        sorted_suffixes,
        folder=new_scratch_path(spark, "generations"),
        block_rows=block_rows,
    )
    with ScratchTables(spark, "substrings") as scratch:
        unique_fragments = scratch.keep(_find_unique_fragments(texts, window_bytes))
        shared_fragments = map_partitions(
            texts.join(unique_fragments, "doc_id", "left"),
            partial(_iter_shared_fragment_rows, window_bytes=window_bytes),
            "anchor long, fragment binary, doc_id long, start long",
        )
        fragments = scratch.store(_deduplicate_fragments(shared_fragments))
        fragments = _reduce_anchor_skew(
            fragments, window_bytes, max_per_anchor, scratch
        )
        first_occurrences = map_partitions(
            spread(fragments, "anchor").sortWithinPartitions("anchor"),
            partial(
                _find_first_occurrence_runs,
                window_bytes=window_bytes,
                sort_suffixes=sort_suffixes,
            ),
            "doc_id long, start long, windows long",
        )
        runs = flatten(collect_list(array("start", "windows"))).alias("originals")
        first_occurrences = scratch.keep(first_occurrences.groupBy("doc_id").agg(runs))
    return map_rows(
        texts.join(unique_fragments, "doc_id", "left").join(
            first_occurrences, "doc_id", "left"
        ),
        partial(_remove_repeated_spans, window_bytes=window_bytes),
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier 100-byte window, with a digest of the remaining bytes."""
    return without_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _find_unique_fragments(texts: DataFrame, window_bytes: int) -> DataFrame:
    """Return a sparse bitset per document of fragments with a unique anchor, as flattened (word index, bits) pairs."""

    def extract_anchors(batch: pa.RecordBatch) -> Columns:
        doc_anchors = [
            split_into_fragments(text, window_bytes).anchor
            for text in batch["text"].to_pylist()
        ]
        counts = np.array([len(anchors) for anchors in doc_anchors])
        return [
            np.concatenate(doc_anchors),
            np.repeat(batch["doc_id"].to_numpy(), counts),
            concat_ranges(0 * counts, counts),
        ]

    anchor_counts = (
        map_batches(texts, extract_anchors, "anchor long, doc_id long, place int")
        .groupBy("anchor")
        .agg(
            count("*").alias("uses"),
            F.min("doc_id").alias("doc_id"),
            F.min("place").alias("place"),
        )
    )
    bitset_words = (
        anchor_counts.filter("uses = 1")
        .groupBy("doc_id", expr("place DIV 64").alias("word"))
        .agg(expr("bit_or(shiftleft(1L, place % 64))").alias("bits"))
    )
    return bitset_words.groupBy("doc_id").agg(
        flatten(collect_list(array("word", "bits"))).alias("lone")
    )


def _get_shared_fragments(
    text: bytes, lone: list[int] | None, window_bytes: int
) -> Fragments:
    fragments = split_into_fragments(text, window_bytes)
    bitset_words = np.zeros(len(fragments.start) // 64 + 1, "<i8")
    if lone:
        bitset_words[lone[::2]] = lone[1::2]
    is_shared = (
        np.unpackbits(
            bitset_words.view(np.uint8), count=len(fragments.start), bitorder="little"
        )
        == 0
    )
    return Fragments(*(values[is_shared] for values in fragments))


def _iter_shared_fragment_rows(
    batches: Iterable[pa.RecordBatch], window_bytes: int
) -> Iterator[Columns]:
    """Yield fragments with a shared anchor, deduplicated map-side to the earliest occurrence in a bounded cache."""
    cache: dict[tuple[int, bytes], tuple[int, int]] = {}
    for doc_id, text, unique_bitset in iter_rows(batches):
        for anchor, start, num_windows in zip(
            *(
                values.tolist()
                for values in _get_shared_fragments(text, unique_bitset, window_bytes)
            )
        ):
            key = (anchor, text[start : start + num_windows + window_bytes - 1])
            position = (doc_id, start)
            if cache.setdefault(key, position) > position:
                cache[key] = position
            if len(cache) == _MAX_CACHED_FRAGMENTS:
                yield [*zip(*cache), *zip(*cache.values())]
                cache = {}
    yield [*zip(*cache), *zip(*cache.values())]


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Keep the earliest copy of each fragment. Later copies cannot contain the first occurrence of a window."""
    earliest = fragments.groupBy("anchor", "fragment").agg(
        F.min(struct("doc_id", "start")).alias("first")
    )
    return earliest.select("anchor", "fragment", "first.*")


def _reduce_anchor_skew(
    fragments: DataFrame, window_bytes: int, max_per_anchor: int, scratch: ScratchTables
) -> DataFrame:
    hot_anchors = scratch.store(
        fragments.groupBy("anchor")
        .count()
        .filter(col("count") > max_per_anchor)
        .drop("count")
    )
    hot_anchors = broadcast_if_small(hot_anchors)
    window = col("fragment").substr(col("shift") + 1, lit(window_bytes))
    exploded_windows = (
        fragments.join(hot_anchors, "anchor", "left_semi")
        .withColumn(
            "shift", explode(sequence(lit(0), length("fragment") - window_bytes))
        )
        .withColumns(
            {
                "anchor": xxhash64(window),
                "fragment": window,
                "start": col("start") + col("shift"),
            }
        )
    )
    return fragments.join(hot_anchors, "anchor", "left_anti").unionByName(
        _deduplicate_fragments(exploded_windows)
    )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no anchor spans two batches. The input must be sorted by anchor."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while buffer.num_rows > _FRAGMENTS_PER_BATCH:
            anchors = buffer["anchor"].to_numpy()
            end = np.searchsorted(
                anchors, anchors[_FRAGMENTS_PER_BATCH - 1], side="right"
            )
            if end == buffer.num_rows:
                break
            yield buffer.slice(0, end)
            buffer = buffer.slice(end)
    if buffer is not None:
        yield buffer


def _find_first_occurrence_runs(
    batches: Iterable[pa.RecordBatch], window_bytes: int, sort_suffixes: Callable
) -> Iterator[Columns]:
    """Yield runs of consecutive windows that are first occurrences in their batch, and therefore in the corpus."""
    for batch in _rebatch_by_anchor(batches):
        _, anchor_idx, anchor_counts = np.unique(
            batch["anchor"].to_numpy(), return_inverse=True, return_counts=True
        )
        # Fragments with a unique anchor need not be indexed. Sort the others first and in corpus order, so that window
        # offsets in the concatenated buffer also follow corpus order.
        is_unique = anchor_counts[anchor_idx] == 1
        doc_ids = batch["doc_id"].to_numpy()
        starts = batch["start"].to_numpy()
        order = np.lexsort([starts, doc_ids, is_unique])
        data, offsets = get_binary_buffers(batch["fragment"].take(order))
        is_first_occurrence = np.zeros(len(data), bool)
        is_first_occurrence[
            concat_ranges(offsets[:-1], np.diff(offsets) - window_bytes + 1)
        ] = True
        shared_offsets = offsets[: np.count_nonzero(~is_unique) + 1]
        for duplicates in _find_duplicate_windows(
            sort_suffixes(data[: shared_offsets[-1]], shared_offsets), window_bytes
        ):
            is_first_occurrence[duplicates] = False

        window_starts = np.flatnonzero(is_first_occurrence)
        fragment_idx = np.searchsorted(offsets, window_starts, side="right") - 1
        run_start_idx = np.flatnonzero(
            np.diff(window_starts + fragment_idx, prepend=-2) > 1
        )
        fragment_idx = fragment_idx[run_start_idx]
        doc_offsets = (
            starts[order[fragment_idx]]
            + window_starts[run_start_idx]
            - offsets[fragment_idx]
        )
        yield [
            doc_ids[order[fragment_idx]],
            doc_offsets,
            np.diff(run_start_idx, append=len(window_starts)),
        ]


def _find_duplicate_windows(
    blocks: Iterable[SuffixBlock], window_bytes: int
) -> Iterator[np.ndarray]:
    """Yield all start offsets except the earliest in each run of suffixes with an LCP of at least ``window_bytes``."""
    min_starts = np.array([-1], np.int32)
    for block in blocks:
        # A run can span blocks, so carry over the earliest start of the previous block's last run.
        starts = np.concatenate([min_starts[-1:], block.start])
        matches_previous = np.concatenate(
            [[False], block.common >= window_bytes, [True]]
        )
        run_rows = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
        run_start_idx = np.flatnonzero(~matches_previous[run_rows])
        starts = starts[run_rows]
        min_starts = np.minimum.reduceat(starts, run_start_idx)
        yield starts[
            starts != np.repeat(min_starts, np.diff(run_start_idx, append=len(starts)))
        ]


def _remove_repeated_spans(
    doc_id: int,
    text: bytes,
    lone: list[int] | None,
    originals: list[int] | None,
    window_bytes: int,
) -> Iterator[tuple]:
    shared = _get_shared_fragments(text, lone, window_bytes)
    run_starts, run_lengths = np.array(originals or [], np.int64).reshape(-1, 2).T
    # First-occurrence runs lie within the shared fragments, so bounds with an odd count delimit the duplicate windows.
    bounds = np.concatenate(
        [
            shared.start,
            shared.start + shared.windows,
            run_starts,
            run_starts + run_lengths,
        ]
    )
    bounds, counts = np.unique(bounds, return_counts=True)
    removed_spans: list[tuple[int, int]] = []
    for start, end in bounds[counts % 2 == 1].reshape(-1, 2).tolist():
        if removed_spans and start <= removed_spans[-1][1]:
            start = removed_spans.pop()[0]
        removed_spans.append((start, end + window_bytes - 1))
    offsets = [0, *(offset for span in removed_spans for offset in span), len(text)]
    yield doc_id, len(text), removed_spans, b"".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
