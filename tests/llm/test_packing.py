"""Test the packing plan against per-chunk best-fit decreasing, and packed sequences against tokenizer output."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from adtally.llm.corpus import read_table
from adtally.llm.packing.pieces import TOKEN_DTYPE, tokenize_into_pieces
from adtally.llm.packing.plan import plan_slots
from adtally.llm.packing.sequences import (
    WORD_TOKENIZER,
    assemble_sequences,
    packed_documents,
    assign_pieces_to_sequences,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    get_tokenizer_path,
    add_dirty_data,
)


def compute_best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


def compute_contiguous_loads(placements):
    """Return sorted sequence loads, asserting ``(sequence, offset, length)`` placements are contiguous from 0."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@pytest.mark.parametrize("seed", range(25))
def test_histogram_plan_matches_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(
        rng.sample(range(1, 41), rng.randint(1, 20)), k=rng.randint(1, 300)
    )
    slots = list(plan_slots(Counter(lengths), 40))
    placements = {
        (run.length, rank): (
            run.first_sequence + sequence,
            run.first_offset + slot_index * run.length,
            run.length,
        )
        for run in slots
        for rank in range(run.first_rank, run.end_rank)
        for sequence, slot_index in [divmod(rank - run.first_rank, run.per_sequence)]
    }
    assert set(placements) == {
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    }
    assert compute_contiguous_loads(placements.values()) == compute_best_fit_loads(
        lengths, 40
    )


def test_plan_stays_small_for_a_trillion_chunks():
    assert (
        sum(
            1
            for _ in plan_slots(
                {length: 10**11 // length for length in range(1, 2049)}, 2048
            )
        )
        < 50_000
    )


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        list(plan_slots({9: 1}, 8))


@pytest.mark.parametrize(
    "name, by_word", [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_unpacked_sequences_match_tokenizer_output(spark, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        prose(1, 5000),
        "It's e\u0301 \u0301 ΟΔΟΣ\x1c\u2003x <|endoftext|>!",
    ]
    texts += ["x^2 ^ ^^", *(prose(seed % 5, 6) for seed in range(100))]
    chunks_df = tokenize_into_pieces(
        add_dirty_data(documents(spark, texts)),
        get_tokenizer_path(name),
        capacity=64,
        by_word=by_word,
    )
    assigned_df = assign_pieces_to_sequences(chunks_df, capacity=64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_DTYPE)
        for row in assemble_sequences(assigned_df).collect()
    }

    unpacked = defaultdict(list)
    for row in assigned_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(unpacked[row.doc_id]) == 64 * row.piece
        unpacked[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    encodings = Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    assert unpacked == {
        doc_id: [*encoding.ids, 0] for doc_id, encoding in enumerate(encodings)
    }


def test_empty_input(spark):
    assert assign_pieces_to_sequences(
        tokenize_into_pieces(documents(spark, []), get_tokenizer_path())
    ).isEmpty()


def test_packing_matches_best_fit_decreasing_on_sample_data(spark, sample_dir):
    rows = packed_documents(spark, sample_dir).collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc in read_table(spark, sample_dir, "documents").collect():
        token_ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 0], TOKEN_DTYPE
        )
        chunks = enumerate(np.split(token_ids, range(2048, len(token_ids), 2048)))
        expected += [
            (doc.doc_id, index, 2048 * index, len(chunk), zlib.crc32(chunk))
            for index, chunk in chunks
        ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    loads = compute_contiguous_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert loads == compute_best_fit_loads([row.length for row in rows], 2048)
