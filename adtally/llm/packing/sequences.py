"""Assign pieces to their planned slots and concatenate them into sequences."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from adtally.folders import materialize
from adtally.llm.corpus import read_table
from adtally.llm.packing.pieces import tokenize_into_pieces
from adtally.llm.packing.plan import SlotRange, plan_slots
from adtally.operators.joins import broadcast_if_small

WORD_TOKENIZER = "word_bpe_49k.json"


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both zero-based and contiguous, to the output of ``tokenize_into_pieces``.

    Only the length histogram, at most ``capacity`` rows, is collected to the driver for planning. Each piece is then
    assigned a slot by its rank among pieces of the same length. Ranking uses a hash of ``doc_id`` and ``piece``, so
    the result does not depend on the input partitioning. Empty input produces an empty result.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces, "pieces")
    histogram = dict(pieces.groupBy("length").count().collect())
    # Safe to broadcast: capacity bounds the plan to a few sequence ranges per length, with few lengths in each.
    slots = broadcast(
        _create_long_dataframe(
            spark, SlotRange._fields, list(plan_slots(histogram, capacity))
        )
    )
    slot_index = col("rank") - col("first_rank")
    return (
        _rank_within_length(pieces, histogram)
        .join(slots, "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .select(
            *pieces.columns,
            expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
                "sequence_id"
            ),
            (
                col("first_offset") + slot_index % col("per_sequence") * col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its binary ``ids`` and its pieces' ordered ``doc_ids`` and ``lengths``."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's position in sequences of 2,048 word tokens, replacing its token ids with a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER
    )
    pieces = tokenize_into_pieces(docs, tokenizer_file, by_word=True)
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_layout`` of all documents."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length, avoiding the skew of sorting a frequent length in one task.

    The n pieces of each length are hashed into about sqrt(n) shards. Each shard is ranked independently, then
    offset by the cumulative row count of the preceding shards.
    """
    shard_counts = [(length, isqrt(count)) for length, count in histogram.items()]
    sharded = pieces.join(
        broadcast(
            _create_long_dataframe(
                pieces.sparkSession, ["length", "shards"], shard_counts
            )
        ),
        "length",
    )
    sharded = sharded.withColumn("shard", pmod(xxhash64("doc_id", "piece"), "shards"))
    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", preceding_rows.alias("base"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("doc_id", "piece")
    )
    with_offsets = sharded.join(
        broadcast_if_small(materialize(shard_offsets, "shard-bases")),
        ["length", "shard"],
    )
    return with_offsets.withColumn("rank", col("base") + row_number - 1)


def _create_long_dataframe(
    spark: SparkSession, column_names: Sequence[str], rows: Sequence[tuple]
) -> DataFrame:
    columns = {
        name: pa.array([row[index] for row in rows], pa.int64())
        for index, name in enumerate(column_names)
    }
    return spark.createDataFrame(pa.table(columns))
