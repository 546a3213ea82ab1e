"""Detect benchmark items in documents, allowing word substitutions, insertions and deletions.

Item-sized windows of each document are embedded by random walks and matched to items by sampled
signatures (`kernels.edit_index`). Candidates are verified by exact edit distance. The benchmark is
indexed in bounded-size blocks, which are broadcast, so the corpus is scanned but never shuffled.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.kernels.edit_index import ItemIndex
from salesmart.llm.kernels.words import Words, ascii_except, build_translation_table
from salesmart.llm.runtime import (
    Batches,
    filter_by_ids,
    map_batches,
    slice_text_batches,
    add_exclusive_prefix_sum,
    sanitized_text,
)
from salesmart.operators.relational import union_all
from salesmart.session import materialize

_PUNCTUATION_TABLE = build_translation_table(
    ascii_except(string.ascii_letters + string.digits)
)
_MATCH_SCHEMA = (
    "doc_id long, item_id long, item_words long, edit_distance long, end_word long"
)


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    edit_share: float = 0.2,
    recall: float = 0.95,
    block_bytes: int = 2**22,
    seed: int = 0,
) -> DataFrame:
    """Return (doc_id, item_id, item_words, edit_distance, end_word) per item found in a document.

    A passage matches a `benchmark` item (item_id, text) if the word-level edit distance is at most
    `edit_share` of the item's word count, ignoring case and ASCII punctuation. The closest passage
    is reported, with ties going to the first, and `end_word` is its end offset in words.

    There are no false positives, and exact copies are always found. Enough repetitions are used to
    achieve `recall` for copies at the maximum edit distance. Documents and items that are null or
    have no words never match. Items are deduplicated; each document row is checked independently.
    """
    if not (0 <= edit_share < 0.5 and 0 < recall < 1):
        raise ValueError(
            "the edit share must be below 0.5, and the recall between 0 and 1"
        )
    items = benchmark.select(F.col("item_id").cast("long"), sanitized_text()).distinct()
    with_offsets = add_exclusive_prefix_sum(
        items, F.octet_length("text") + 8, ["item_id", "text"], "bytes"
    )
    items = materialize(
        with_offsets.withColumn("block", F.expr(f"bytes DIV {block_bytes}")),
        "benchmark",
    )
    texts = documents.select(F.col("doc_id").cast("long"), sanitized_text())
    block_ids = [
        block_id for block_id, in items.select("block").distinct().collect()
    ] or [0]
    return union_all(
        _scan(texts, items.where(F.col("block") == block_id), edit_share, recall, seed)
        for block_id in block_ids
    )


def decontaminate(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows whose `doc_id` has a benchmark match, or is null and so cannot be verified."""
    matches = find_benchmark_items(documents, benchmark, **options)
    return filter_by_ids(documents.where("doc_id IS NOT NULL"), matches, "left_anti")


def _split_words(texts: pa.Array) -> Words:
    return Words.split(pc.utf8_lower(texts), _PUNCTUATION_TABLE)


def _scan(texts: DataFrame, block: DataFrame, *index_args) -> DataFrame:
    """Find and materialize the matches for one block of at most `block_bytes` plus one item."""
    items = block.toArrow().sort_by("bytes")
    words = _split_words(items["text"])
    hashes = np.split(words.hashes(), words.offsets[1:-1])
    lengths = np.diff(words.offsets)
    nonempty_idx = np.flatnonzero(lengths)
    metadata = [
        items["item_id"].take(nonempty_idx).combine_chunks(),
        pa.array(lengths[nonempty_idx]),
    ]
    index = ItemIndex([hashes[i] for i in nonempty_idx], *index_args)
    broadcast_index = texts.sparkSession.sparkContext.broadcast((index, metadata))

    def search_batches(batches: Batches) -> Batches:
        index, (item_ids, item_words) = broadcast_index.value
        for batch in slice_text_batches(batches):
            words = _split_words(batch["text"])
            if batch_matches := index.search(words.hashes(), words.offsets):
                doc_idx, item_idx, distances, end_offsets = map(
                    pa.array, zip(*batch_matches)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(doc_idx),
                        "item_id": item_ids.take(item_idx),
                        "item_words": item_words.take(item_idx),
                        "edit_distance": distances,
                        "end_word": end_offsets,
                    }
                )

    matches = materialize(
        map_batches(texts, search_batches, _MATCH_SCHEMA), "benchmark-matches"
    )
    broadcast_index.destroy()
    return matches
