"""Pack tokenized documents into as few training sequences as possible.

Only the histogram of piece lengths is collected to the driver (see `packing_plan`). Spark then
numbers the pieces within each length and joins each one to the matching slot in the plan.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.kernels.arrays import lengths_to_offsets, ranges, to_id_bytes
from salesmart.llm.kernels.encoder import shared_encoder
from salesmart.llm.packing_plan import PackingPattern, plan_packing
from salesmart.llm.runtime import (
    Batches,
    map_batches,
    slice_text_batches,
    add_exclusive_prefix_sum,
    sanitized_text,
)
from salesmart.session import materialize

_SLOT_COLUMNS = ("_length", "_first", "_end", "_per_sequence", "_sequence", "_place")


def chunk_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id` and split it into pieces of up to `capacity` tokens.

    Returns (doc_id, piece, start, length, ids), with `ids` encoded as little-endian uint32. Null or
    empty text yields only `end_id`. `tokenizer_path` must be readable from every executor.
    """

    def tokenize_and_chunk(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            ids, offsets = shared_encoder(tokenizer_path).encode(batch["text"], end_id)
            token_counts = np.diff(offsets)
            num_pieces = -(-token_counts // capacity)
            row_idx = np.repeat(np.arange(len(num_pieces)), num_pieces)
            piece_idx = ranges(0 * num_pieces, num_pieces)
            lengths = np.minimum(token_counts[row_idx] - piece_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": to_id_bytes(ids, lengths_to_offsets(lengths)),
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), sanitized_text())
    return map_batches(
        texts,
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and a token `offset`, leaving no gaps.

    Every row gets its own slot, including duplicates. Rows whose `length` is null or outside
    [1, `capacity`] cannot be packed and get nulls. Existing columns with these names are replaced.
    """
    length = F.col("length").cast("long")
    keyed_pieces = pieces.drop("sequence_id", "offset").select(
        F.when(length.between(1, capacity), length).alias("length"),
        # Cast to string because Spark cannot hash map columns.
        F.xxhash64(F.struct("*").cast("string")).alias("shuffled"),
        F.monotonically_increasing_id().alias("row"),
        F.struct("*").alias("piece"),
    )
    materialized = materialize(keyed_pieces, "pieces")
    length_counts = dict(
        materialized.where("length IS NOT NULL").groupBy("length").count().collect()
    )
    slots = _build_slot_table(
        pieces.sparkSession, plan_packing(length_counts, capacity)
    )
    # Sort without the payload so that the full pieces are shuffled only once, in the final join.
    lengths = materialized.drop("piece").where("length IS NOT NULL")
    numbered = add_exclusive_prefix_sum(
        lengths, F.lit(1), ["shuffled", "row"], "number", within=["length"]
    )
    join_condition = F.expr("length = _length AND number >= _first AND number < _end")
    assignments = numbered.join(F.broadcast(slots), join_condition).selectExpr(
        "row",
        "_sequence + (number - _first) DIV _per_sequence AS sequence_id",
        "_place + (number - _first) % _per_sequence * length AS offset",
    )
    return materialized.join(assignments, "row", "left").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine pieces into (sequence_id, doc_ids, lengths, ids); `lengths` define attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = packed.where("sequence_id IS NOT NULL").groupBy("sequence_id")
    return sequences.agg(pieces.alias("pieces")).select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def _build_slot_table(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Map ranges of piece numbers to sequences and offsets, with one row per pattern and length.

    There are only a few patterns per length, so the table size is bounded by the sequence capacity.
    """
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for pieces, num_sequences in patterns:
        offset = 0
        for length, count in sorted(pieces.items(), reverse=True):
            range_start = assigned_counts[length]
            assigned_counts[length] += count * num_sequences
            rows.append(
                (
                    length,
                    range_start,
                    assigned_counts[length],
                    count,
                    sequence_id,
                    offset,
                )
            )
            offset += count * length
        sequence_id += num_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
