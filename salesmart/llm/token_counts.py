"""Token totals by source, language and tokenizer version, updated incrementally from changes.

A change record is a `count_tokens` row with a change type. Totals are additive, so applying a batch
reads only that batch and the existing totals; the corpus is never recounted.
"""

from collections.abc import Sequence
from pathlib import PurePath

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.llm.kernels.encoder import shared_encoder
from salesmart.llm.runtime import (
    Batches,
    map_batches,
    slice_text_batches,
    sanitized_text,
)
from salesmart.sources.tables import Table

GROUP = ("source", "lang", "tokenizer")
INSERT = "insert"
DELETE = "delete"
REVISE = "revise"
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)
_COMMITTED_BATCHES_KEY = "committed_batches"


def count_tokens(
    documents: DataFrame, tokenizer_path: str, version: str | None = None
) -> DataFrame:
    """Return (doc_id, source, lang, n_tokens, tokenizer) per row; null or empty text has 0 tokens.

    `tokenizer_path` must be readable by all executors. `version` defaults to the file's stem.
    """

    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            _, offsets = shared_encoder(tokenizer_path).encode(batch["text"])
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )

    group_cols = [F.col(name).cast("string") for name in ("source", "lang")]
    texts = documents.select(
        F.col("doc_id").cast("long"), *group_cols, sanitized_text()
    )
    counts = map_batches(
        texts,
        count_batch_tokens,
        "doc_id long, source string, lang string, n_tokens long",
    )
    return counts.withColumn(
        "tokenizer", F.lit(version or PurePath(tokenizer_path).stem)
    )


def to_inserts(counts: DataFrame) -> DataFrame:
    """Convert token counts to insert records."""
    return _to_changes(counts, INSERT, F.lit(None))


def to_deletes(counts: DataFrame) -> DataFrame:
    """Convert token counts to delete records. Changing groups takes a delete and an insert."""
    return _to_changes(counts, DELETE, F.lit(None))


def to_updates(counts: DataFrame, previous_tokens: Column) -> DataFrame:
    """Convert token counts to update records that replace `previous_tokens` with `n_tokens`."""
    return _to_changes(counts, REVISE, previous_tokens)


def _to_changes(
    counts: DataFrame, change_type: str, previous_tokens: Column
) -> DataFrame:
    previous_tokens = previous_tokens.cast("long").alias("previous_tokens")
    return counts.select(
        F.lit(change_type).alias("change"), *GROUP, "n_tokens", previous_tokens
    )


def compute_signed_deltas(changes: DataFrame) -> DataFrame:
    """Return the signed `n_documents` and `n_tokens` deltas for each change record.

    Null counts are treated as 0 and a null change type is a no-op. An unknown type fails the job.
    """
    change_type = F.col("change")
    tokens = F.coalesce("n_tokens", F.lit(0))
    sign = (
        F.when(change_type == INSERT, 1)
        .when(change_type == DELETE, -1)
        .when((change_type == REVISE) | change_type.isNull(), 0)
        .otherwise(
            F.raise_error(F.concat(F.lit("unknown kind of change: "), change_type))
        )
    )
    update_delta = F.when(
        change_type == REVISE, tokens - F.coalesce("previous_tokens", F.lit(0))
    )
    return changes.select(
        *[F.col(name).cast("string") for name in GROUP],
        sign.cast("long").alias("n_documents"),
        update_delta.otherwise(sign * tokens).cast("long").alias("n_tokens"),
    )


class TokenTotals:
    """A persisted rollup. Null is a valid group key, and groups with all-zero totals are dropped."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, StructType.fromDDL(_TOTALS_SCHEMA))

    def read(self) -> DataFrame:
        return self._table.read()

    def commit(self, changes: DataFrame, batch_id: int) -> bool:
        """Apply a batch unless its id is already committed; return whether it was applied.

        The id is committed atomically with the totals, so retrying after any failure is idempotent.
        Batches may arrive out of order. The signature is compatible with `foreachBatch`.
        """
        base_version = self._table.current()
        committed_ranges = base_version.marks.get(_COMMITTED_BATCHES_KEY, [])
        if any(first <= batch_id <= last for first, last in committed_ranges):
            return False
        totals = (
            self.read()
            .unionByName(compute_signed_deltas(changes))
            .groupBy(*GROUP)
            .agg(
                F.sum("n_documents").alias("n_documents"),
                F.sum("n_tokens").alias("n_tokens"),
            )
            .where("n_documents != 0 OR n_tokens != 0")
        )
        staged = self._table.stage(totals)
        if staged.base.number != base_version.number:
            return self.commit(changes, batch_id)
        staged.replace_table(
            **{_COMMITTED_BATCHES_KEY: _add_batch_id(committed_ranges, batch_id)}
        )
        return True


def _add_batch_id(id_ranges: Sequence[Sequence[int]], batch_id: int) -> list[list[int]]:
    """Add a batch id to a sorted list of inclusive id ranges, merging adjacent ranges."""
    merged: list[list[int]] = []
    for first, last in sorted([*map(list, id_ranges), [batch_id, batch_id]]):
        if merged and merged[-1][1] + 1 == first:
            merged[-1][1] = last
        else:
            merged.append([first, last])
    return merged
