"""Detect benchmark passages in documents using a set similarity join with prefix filtering.

A passage is a set of word shingles. If a document span must contain r of its n shingles, then it contains at least
one of any n - r + 1 of them (Chaudhuri, Ganti and Kaushik, 2006). Only the passage's n - r + 1 shingles that are
rarest in the corpus are therefore used as join keys. Length and position filters prune the candidates, and the
rest are verified against the actual words, in windows of the passage's length.

The corpus is scanned twice and never shuffled. In each scan, a fixed-size bitmap filter drops shingles that are not
in the benchmark. A very large benchmark raises the false positive rate, which costs time but never loses a match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    unhex,
)

from adtally.folders import ScratchTables
from adtally.llm.batches import (
    Columns,
    map_batches,
    map_partitions,
    lengths_to_offsets,
    concat_ranges,
)
from adtally.llm.corpus import deduplicate_by_id, read_table, as_utf8_bytes
from adtally.llm.words import LOWER_ALPHANUMERIC_SPLIT, TokenizedTexts, shingle_hashes
from adtally.operators.columns import with_column_once
from adtally.operators.joins import join_lookup

SHINGLE_WORDS = 3
_FILTER_BITS = 1 << 26
_WORDS_PER_BATCH = 1 << 18


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    passage_words: int | None = 10,
    min_percent: int | None = None,
) -> DataFrame:
    """Return each document's ``n_words``, matching benchmark ``item_ids``, and ``hits`` as spans of word positions.

    Texts are tokenized into alphanumeric words, with A-Z lowercased. Every ``passage_words`` consecutive words of
    an item form a passage. A shorter item is a single passage, as is every item if ``passage_words`` is None. By
    default a passage must match verbatim. With ``min_percent``, a window of the passage's length only needs to
    contain that percentage of its distinct shingles, which also detects edited copies.

    ``hits`` are maximal zero-based ``(start, end)`` spans, and ``item_ids`` are sorted strings. Null and empty texts
    produce no words or passages. Items with the same ID count as one; an item with a null ID produces hits but is
    not listed. Duplicate and null document IDs are handled by ``deduplicate_by_id``. Other columns are ignored.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text")).select(
        col("doc_id").cast("long"), as_utf8_bytes("text")
    )
    with ScratchTables(docs.sparkSession, "contamination") as scratch:
        item_passages = scratch.store(
            _build_benchmark_passages(benchmark, passage_words)
        )
        passages = item_passages.drop("item_id").dropDuplicates(["passage"])
        prefixes = scratch.store(
            _select_prefix_shingles(passages, texts, min_percent or 100, scratch)
        )
        occurrences = scratch.store(_find_prefix_occurrences(texts, prefixes))
        candidates = join_lookup(
            occurrences.filter("shingle IS NOT NULL"), prefixes, ["shingle"], "doc_id"
        )
        matches = scratch.store(
            _verify_candidates(candidates, verbatim=min_percent is None)
        )

        item_lookup = item_passages.select("passage", "item_id").distinct()
        matched_items = join_lookup(
            matches.select("doc_id", "passage").distinct(),
            item_lookup,
            ["passage"],
            "doc_id",
        )
        return scratch.keep(
            occurrences.filter("shingle IS NULL")
            .join(
                matched_items.groupBy("doc_id").agg(
                    collect_set("item_id").alias("item_ids")
                ),
                "doc_id",
                "left",
            )
            .join(_merge_match_spans(matches), "doc_id", "left")
            .select(
                "doc_id",
                col("n_words").cast("long"),
                coalesce(sort_array("item_ids"), array()).alias("item_ids"),
                coalesce("hits", array()).alias("hits"),
            )
        )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per document the number of words in ten-word benchmark passages and a digest of the matched item IDs."""
    results = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return results.select(
        "doc_id",
        "n_words",
        aggregate(
            "hits", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        ).alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


class _ShingleFilter:
    """Approximate membership filter for shingles. Uses a fixed 8 MB bitmap and may return false positives."""

    def __init__(self, shingles: DataFrame) -> None:
        bit_index = pmod("shingle", lit(_FILTER_BITS))
        by_bitmap_word = shingles.groupBy(shiftright(bit_index, 6).alias("word"))
        table = by_bitmap_word.agg(
            expr("bit_or(shiftleft(1L, int(shingle & 63)))").alias("bits")
        ).toArrow()
        self._bits = np.zeros(_FILTER_BITS // 64, np.int64)
        self._bits[table["word"].to_numpy()] = table["bits"].to_numpy()
        self._sizes = [size for (size,) in shingles.select("size").distinct().collect()]

    def find(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each shingle size, yield the hashes that pass the filter, their text indices and in-text positions."""
        for size in self._sizes:
            shingles = shingle_hashes(words.hashes, size)
            positions = np.flatnonzero(
                self._bits[(shingles & (_FILTER_BITS - 1)) >> 6] >> (shingles & 63) & 1
            )
            text_idx = np.searchsorted(words.offsets, positions, side="right") - 1
            in_bounds = positions + size <= words.offsets[text_idx + 1]
            positions = positions[in_bounds]
            text_idx = text_idx[in_bounds]
            yield shingles[positions], text_idx, positions - words.offsets[text_idx]


def _broadcast_filter(shingles: DataFrame) -> Broadcast[_ShingleFilter]:
    return shingles.sparkSession.sparkContext.broadcast(_ShingleFilter(shingles))


def _build_benchmark_passages(
    benchmark: DataFrame, passage_words: int | None
) -> DataFrame:
    """Split items into passages, each with a digest as its key, its ``words`` and ``shingles`` of ``size`` words."""

    def split_into_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = TokenizedTexts.of(batch["text"], LOWER_ALPHANUMERIC_SPLIT)
            lengths = (
                np.minimum(words.counts, passage_words)
                if passage_words
                else words.counts
            )
            for size in range(1, SHINGLE_WORDS + 1):
                counts = np.where(
                    np.minimum(lengths, SHINGLE_WORDS) == size,
                    words.counts - lengths + 1,
                    0,
                )
                item_idx = np.repeat(np.arange(len(counts)), counts)
                starts = concat_ranges(words.offsets[:-1], counts)
                shingles_per_passage = lengths[item_idx] - size + 1
                shingles = shingle_hashes(words.hashes, size)[
                    concat_ranges(starts, shingles_per_passage)
                ]
                yield [
                    batch["item_id"].take(item_idx),
                    np.full(len(item_idx), size),
                    _build_word_lists(words, starts, lengths[item_idx]),
                    pa.ListArray.from_arrays(
                        lengths_to_offsets(shingles_per_passage), shingles
                    ),
                ]

    items = benchmark.select(col("item_id").cast("string"), as_utf8_bytes("text"))
    passages = map_partitions(
        items,
        split_into_passages,
        "item_id string, size int, words array<binary>, shingles array<long>",
    )
    words = col("words").cast("array<string>")
    return passages.withColumns(
        {"words": words, "passage": unhex(sha2(array_join(words, " "), 256))}
    )


def _build_word_lists(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths),
        words.vocabulary.take(words.codes[concat_ranges(starts, lengths)]),
    )


def _select_prefix_shingles(
    passages: DataFrame, texts: DataFrame, min_percent: int, scratch: ScratchTables
) -> DataFrame:
    """Select enough of each passage's rarest shingles that any match contains one, each with its first ``offset``."""
    distinct_shingles = array_distinct("shingles")
    passages = passages.withColumn(
        "required", ceil(F.size(distinct_shingles) * min_percent / 100)
    )
    passages = scratch.store(
        passages.withColumn(
            "prefix_size", F.size(distinct_shingles) - col("required") + 1
        )
    )
    passage_shingles = passages.select(
        "passage", "size", "prefix_size", explode(distinct_shingles).alias("shingle")
    )

    batch_counts = map_batches(
        texts,
        partial(_count_shingles, wanted=_broadcast_filter(passage_shingles)),
        "shingle long, uses long",
    )
    frequencies = scratch.store(
        batch_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    )
    rarity = row_number().over(
        Window.partitionBy("passage").orderBy(asc_nulls_first("uses"), "shingle")
    )
    ranked = join_lookup(
        passage_shingles, frequencies, ["shingle"], "passage", "left"
    ).withColumn("rarity", rarity)
    # Shingles absent from the corpus count towards the prefix size, but are dropped because they cannot match.
    prefixes = (
        ranked.filter("rarity <= prefix_size AND uses > 0")
        .select("passage", "shingle")
        .join(passages, "passage")
    )
    offset = (
        (array_position("shingles", col("shingle")) - 1).cast("int").alias("offset")
    )
    return prefixes.select("shingle", "passage", "size", "words", "required", offset)


def _count_shingles(
    batch: pa.RecordBatch, wanted: Broadcast[_ShingleFilter]
) -> Columns:
    candidates = [
        shingles
        for shingles, _, _ in wanted.value.find(
            TokenizedTexts.of(batch["text"], LOWER_ALPHANUMERIC_SPLIT)
        )
    ]
    return (
        np.unique(np.concatenate(candidates), return_counts=True) if candidates else []
    )


def _find_prefix_occurrences(texts: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each prefix shingle's ``position`` and context words, plus one row per document with a null shingle."""
    prefix_filter = _broadcast_filter(prefixes)
    max_words = prefixes.agg(F.max(F.size("words"))).first()[0] or 1
    chunk_size = _WORDS_PER_BATCH // max_words + 1

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = TokenizedTexts.of(batch["text"], LOWER_ALPHANUMERIC_SPLIT)
            doc_ids = batch["doc_id"].to_numpy()
            counts = words.counts
            yield [doc_ids, counts, *[[None] * len(doc_ids)] * 4]
            for occurrences in prefix_filter.value.find(words):
                for offset in range(0, len(occurrences[0]), chunk_size):
                    shingles, text_idx, position = (
                        values[offset : offset + chunk_size] for values in occurrences
                    )
                    start = np.maximum(position - max_words + 1, 0)
                    end = np.minimum(position + max_words, counts[text_idx])
                    context = _build_word_lists(
                        words, words.offsets[text_idx] + start, end - start
                    )
                    yield [
                        doc_ids[text_idx],
                        counts[text_idx],
                        shingles,
                        position,
                        start,
                        context,
                    ]

    schema = "doc_id long, n_words int, shingle long, position int, context_start int, context array<binary>"
    return map_partitions(texts, scan_partition, schema).withColumn(
        "context", col("context").cast("array<string>")
    )


def _verify_candidates(candidates: DataFrame, verbatim: bool) -> DataFrame:
    """Return the ``start`` and ``end`` of every window around a candidate that matches its passage."""
    position = col("position")
    size = col("size")
    n_words = col("n_words")
    width = least(F.size("words"), n_words)
    # The window must fit in the document and cover the shingle. A verbatim match must also align with its offset.
    min_start = greatest(position + size - width, lit(0))
    max_start = least(position, n_words - width)
    if verbatim:
        min_start = greatest(min_start, position - col("offset"))
        max_start = least(max_start, position - col("offset"))
    is_long_enough = n_words - size + 1 >= col("required")
    windows = candidates.filter(is_long_enough & (min_start <= max_start)).withColumn(
        "start", explode(sequence(min_start, max_start))
    )
    windows = with_column_once(
        windows, "window", F.slice("context", expr("start - context_start + 1"), width)
    )

    window_shingles = _shingle_strings(col("window"), size)
    passage_shingles = _shingle_strings(col("words"), size)
    windows = windows.filter(
        F.size(array_intersect(window_shingles, passage_shingles)) >= col("required")
    )
    if verbatim:
        windows = windows.filter(col("window") == col("words"))
    return windows.select(
        "doc_id", "passage", "start", (col("start") + width).alias("end")
    )


def _shingle_strings(words: Column, size: Column) -> Column:
    starts = sequence(lit(1), greatest(F.size(words) - size + 1, lit(1)))
    return transform(starts, lambda start: array_join(F.slice(words, start, size), " "))


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent match spans into ``hits``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        matches.groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "hit"
            )
        )
    )
    return spans.groupBy("doc_id").agg(sort_array(collect_list("hit")).alias("hits"))
