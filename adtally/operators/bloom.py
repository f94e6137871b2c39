"""A distributed Bloom filter, stored as a table so that it can scale beyond a single machine.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits of an item are in one 64-bit word. It is
built with an aggregation and probed with a join. Filters of the same size can be merged with a bitwise OR.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Gives a false positive rate of about 1 in 2,500.
BITS_PER_ITEM = 32
_NUM_HASHES = 8


def bloom_word_count(num_items: int) -> int:
    """Return the number of 64-bit words needed for ``num_items`` distinct items."""
    return num_items * BITS_PER_ITEM // 64 + 1


def build_bloom(df: DataFrame, columns: Sequence[str], num_words: int) -> DataFrame:
    """Build a Bloom filter with one row per non-zero word: ``word_no``, ``bits`` and the filter size in ``words``."""
    by_word = df.groupBy(_word_index(columns, num_words).alias("word_no"))
    return by_word.agg(bit_or(_bits(columns)).alias("bits")).withColumn(
        "words", lit(num_words).cast("bigint")
    )


def with_bloom_match(
    df: DataFrame, output_col: str, columns: Sequence[str], bloom_df: DataFrame
) -> DataFrame:
    """Add a column indicating whether the filter might contain each row. There are no false negatives."""
    size_row = bloom_df.select("words").first()
    probe_df = df.withColumn(
        "word_no", _word_index(columns, size_row.words if size_row else 1)
    )
    missing_bits = _bits(columns).bitwiseAND(bitwise_not(coalesce("bits", lit(0))))
    return probe_df.join(bloom_df, "word_no", "left").select(
        *df.columns, (missing_bits == 0).alias(output_col)
    )


def _word_index(columns: Sequence[str], num_words: int) -> Column:
    return pmod(xxhash64(lit("word"), *columns), lit(num_words))


def _bits(columns: Sequence[str]) -> Column:
    """Build a bitmask with one bit per six-bit chunk of a hash; shifts use only the low six bits of the distance."""
    hashed = xxhash64(lit("bits"), *columns)
    one = lit(1).cast("bigint")
    positions = (
        shiftright(hashed, 6 * i).bitwiseAND(63).cast("int") for i in range(_NUM_HASHES)
    )
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (call_function("shiftleft", one, pos) for pos in positions),
    )
