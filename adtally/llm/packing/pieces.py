"""Tokenize documents and split them into pieces that fit in a sequence."""

from __future__ import annotations

import os
from functools import cache, partial
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from adtally.llm.batches import (
    Columns,
    build_binary_array,
    get_binary_buffers,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
)
from adtally.llm.corpus import deduplicate_by_id, as_utf8_bytes
from adtally.llm.words import WHITESPACE_SPLIT, TokenizedTexts

TOKEN_DTYPE = np.dtype("<u4")
_WORD_CACHE_SIZE = 400_000
_WORDS_PER_CALL = 250
_SEPARATOR = b" ^ "


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Each row has ``doc_id``, the zero-based ``piece`` index, the piece's ``start`` token offset in the document, its
    ``length``, and the token ``ids`` as little-endian uint32 values. A null or empty text yields one piece containing
    only ``end_id``. Duplicate and null ids are handled by ``deduplicate_by_id``, and other columns are ignored.

    ``tokenizer_file`` must be a ``tokenizers`` file that every executor can read. Set ``by_word`` if the tokenizer
    drops whitespace and never merges across it: each word is then tokenized once and cached, which is several
    times faster.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text")).select(
        col("doc_id").cast("long"), as_utf8_bytes("text")
    )
    tokenize_batch = partial(
        _tokenize_and_split_batch,
        tokenizer_file=tokenizer_file,
        capacity=capacity,
        end_id=end_id,
        by_word=by_word,
    )
    return map_batches(
        texts,
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _tokenize_and_split_batch(
    batch: pa.RecordBatch,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    by_word: bool,
) -> Columns:
    encoder = _get_encoder(tokenizer_file)
    ids, offsets = (
        encoder.by_word(batch["text"]) if by_word else encoder.whole(batch["text"])
    )
    ids = np.insert(ids, offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    n_pieces = -(-doc_lengths // capacity)
    piece_indices = concat_ranges(0 * n_pieces, n_pieces)
    starts = piece_indices * capacity
    lengths = np.minimum(np.repeat(doc_lengths, n_pieces) - starts, capacity)
    return [
        np.repeat(batch["doc_id"].to_numpy(), n_pieces),
        piece_indices,
        starts,
        lengths,
        build_binary_array(ids, lengths_to_offsets(lengths)),
    ]


class _Encoder:
    """Encodes binary texts as a flat array of token ids with per-text offsets."""

    def __init__(self, tokenizer_file: str) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator_ids = self._encode(_SEPARATOR)
        # Two-generation cache: a word is evicted after going unused for two rotations.
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._encode(text) for text in texts.to_pylist()]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts.of(texts, WHITESPACE_SPLIT)
        distinct_words = words.distinct()
        if len(self._recent) > _WORD_CACHE_SIZE:
            self._recent, self._older = {}, self._recent
        ids = pa.array(list(map(self._recent.get, distinct_words)), pa.binary())
        cache_misses = list(
            compress(
                distinct_words, ids.is_null().to_numpy(zero_copy_only=False).tolist()
            )
        )
        ids = pc.replace_with_mask(
            ids, ids.is_null(), pa.array(self._learn(cache_misses), pa.binary())
        )
        data, offsets = get_binary_buffers(ids.take(words.codes))
        return data.view(TOKEN_DTYPE), offsets[words.offsets] // TOKEN_DTYPE.itemsize

    def _learn(self, words: list[bytes]) -> list[bytes]:
        """Return token ids for words missing from the recent cache, and add them to it."""
        cached_ids = list(map(self._older.get, words))
        uncached = [word for word, ids in zip(words, cached_ids) if ids is None]
        batches = (
            uncached[start : start + _WORDS_PER_CALL]
            for start in range(0, len(uncached), _WORDS_PER_CALL)
        )
        new_ids = chain.from_iterable(map(self._encode_each, batches))
        ids_per_word = [next(new_ids) if ids is None else ids for ids in cached_ids]
        self._recent.update(zip(words, ids_per_word))
        return ids_per_word

    def _encode_each(self, words: list[bytes]) -> list[bytes]:
        """Encode words as one separator-joined string, since call overhead exceeds the cost of encoding a word.

        Falls back to one call per word if a word contains the separator or the separator is not a single token.
        """
        ids = self._encode(_SEPARATOR.join(words))
        splits = np.flatnonzero(np.isin(ids, self._separator_ids))
        if len(self._separator_ids) != 1 or len(splits) != len(words) - 1:
            return [self._encode(word).tobytes() for word in words]
        data, size = ids.tobytes(), TOKEN_DTYPE.itemsize
        return [
            data[start + size : end]
            for start, end in pairwise([-size, *(splits * size).tolist(), len(data)])
        ]

    def _encode(self, text: bytes) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoded.ids, TOKEN_DTYPE)


@cache
def _get_encoder(tokenizer_file: str) -> _Encoder:
    """Return one encoder per worker process, so its word cache is reused across tasks."""
    # Spark gives a task one core, so the tokenizer must not start threads of its own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(tokenizer_file)
