"""Packing of tokenized documents into fixed-length training sequences, with little padding and few splits."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
)

from courselake.llm.arrays import iter_text_blocks
from courselake.llm.packing_plan import Placement, plan_packing
from courselake.llm.steps import finish
from courselake.llm.tasks import Batches, select_id_and_text, map_rows
from courselake.llm.tokens import TOKEN_ID_DTYPE, encoder_for

BLOCK_BYTES = 2**21
MAX_BROADCAST_ROWS = 1_000_000

_CHUNK_SCHEMA = "doc_id long, start long, length int, doc_tokens long, ids binary, task int, rank_in_task long"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenize and pack documents, returning ``doc_id, start, length, doc_tokens, sequence_id, offset, ids`` per chunk.

    Each document is encoded as its token ids followed by ``end_id``, and each token belongs to exactly one chunk.
    ``ids`` stores them as little-endian 32-bit integers. Sequences are numbered from 0, and their chunks are contiguous
    from offset 0.

    Documents are split into full windows and a remainder. ``plan_packing`` bin-packs the chunk lengths, and the n-th
    chunk of a given length fills the n-th slot for that length. Chunks are split further only to keep the padding
    fraction of every sequence but the last within ``max_padding``; a value of 1 disables these splits.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates and rows with a null
    id. Chunks of equal length are assigned to slots in input order.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    tokenize_fn = partial(
        _tokenize_and_chunk, definition=definition, end_id=end_id, window=window
    )
    chunks_df = finish(
        map_rows(select_id_and_text(docs), tokenize_fn, _CHUNK_SCHEMA),
        compression="zstd",
    )

    # Rank chunks from per-partition counts, so the very common full-window length does not become a hot key.
    preceding_tasks = (
        Window.partitionBy("length")
        .orderBy("task")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts_df = chunks_df.groupBy("task", "length").count()
    counts_df = finish(
        counts_df.withColumn(
            "before", coalesce(F.sum("count").over(preceding_tasks), lit(0))
        )
    )
    histogram = np.zeros(window + 1, np.int64)
    n_count_rows = 0
    for length, n_chunks, n_tasks in (
        counts_df.groupBy("length").agg(F.sum("count"), count("*")).collect()
    ):
        histogram[length], n_count_rows = n_chunks, n_count_rows + n_tasks
    ranked_df = chunks_df.join(
        broadcast(counts_df) if n_count_rows <= MAX_BROADCAST_ROWS else counts_df,
        ["task", "length"],
    )

    placements = np.array(
        plan_packing(histogram, int(max_padding * window)), np.int64
    ).reshape(-1, 5)
    plan_df = spark.createDataFrame(
        pa.table(list(placements.T), names=Placement._fields)
    )
    assigned_df = (
        ranked_df.join(broadcast(plan_df), "length")
        .withColumn("turn", expr("before + rank_in_task - first_rank"))
        .where("turn >= 0 AND turn < n_pieces")
        .withColumn("position", expr("position + turn * stride"))
        .withColumn("fitting", expr(f"least(length, {window} - position % {window})"))
    )
    split_df = assigned_df.selectExpr(
        "*", "stack(2, 0L, fitting, fitting, length - fitting) AS (skipped, part)"
    )
    return split_df.where("part > 0").selectExpr(
        "doc_id",
        "start + skipped AS start",
        "part AS length",
        "doc_tokens",
        f"(position + skipped) div {window} AS sequence_id",
        f"(position + skipped) % {window} AS offset",
        f"substring(ids, int(skipped * {TOKEN_ID_DTYPE.itemsize} + 1), int(part * {TOKEN_ID_DTYPE.itemsize})) AS ids",
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Concatenate chunks into one row per sequence: ``sequence_id``, padded ``ids``, and ``lengths`` for attention masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded_ids = rpad(
        ids,
        window * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    sequences_df = pieces.groupBy("sequence_id").agg(sorted_chunks)
    return sequences_df.select(
        "sequence_id", padded_ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def _tokenize_and_chunk(
    batches: Batches, definition: Broadcast, end_id: int, window: int
) -> Iterator[tuple]:
    encoder = encoder_for(definition.value)
    eos_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    partition_id = TaskContext.get().partitionId()
    length_counts = Counter()
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        for doc_id, ids in zip(
            block.rows["doc_id"].to_pylist(), encoder.encode(block.texts)
        ):
            tokens = np.frombuffer(ids + eos_bytes, TOKEN_ID_DTYPE)
            for start in range(0, len(tokens), window):
                chunk = tokens[start : start + window]
                yield doc_id, start, len(chunk), len(
                    tokens
                ), chunk.tobytes(), partition_id, length_counts[len(chunk)]
                length_counts[len(chunk)] += 1
