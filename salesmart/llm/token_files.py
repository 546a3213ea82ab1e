"""Store a tokenized corpus as grammar-compressed shards that support random access.

All token ids form a single stream ordered by `doc_id`. Spark writes two tables per directory:

    shards/  one row per shard: its offset in its partition, its documents and its `kernels.grammar`
    parts/   one row per write task: the stream offset of its first token

`parts` is written last, so its presence marks the output as complete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.llm.kernels.arrays import lengths_to_offsets, to_id_bytes
from salesmart.llm.kernels.encoder import shared_encoder
from salesmart.llm.kernels.grammar import Grammar
from salesmart.llm.runtime import (
    Batches,
    map_batches,
    slice_text_batches,
    sanitized_text,
)

_GRAMMAR_COLUMNS = ("alphabet", "rules", "expansions", "symbols")
_SHARD_SCHEMA = (
    "part int, start_in_part long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    + ", ".join(f"{name} binary" for name in _GRAMMAR_COLUMNS)
)
# Rows are large, so make the writer check its buffer size after every row and keep row groups small.
_ROW_GROUP_OPTIONS = {"parquet.block.size": 2**24, "parquet.page.size.row.check.min": 1}


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 2**21,
) -> None:
    """Tokenize each text, append `end_id`, and write the ids to a new directory in `doc_id` order.

    Each shard holds whole documents totalling about `shard_bytes` of text. Null or empty text
    encodes to just `end_id`. No rows are dropped: null `doc_id`s sort first, and duplicates are
    ordered by text hash. `tokenizer_path` must be readable by all executors.
    """
    schema = to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA))

    def compress(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for batch in slice_text_batches(batches, shard_bytes):
            ids, offsets = shared_encoder(tokenizer_path).encode(batch["text"], end_id)
            shard = {
                "part": partition_id,
                "start_in_part": start,
                "n_tokens": len(ids),
                "doc_ids": batch["doc_id"].to_pylist(),
                "doc_tokens": np.diff(offsets),
                **Grammar.compress(ids).to_bytes(),
            }
            yield pa.RecordBatch.from_pylist([shard], schema)
            start += len(ids)

    texts = documents.select(F.col("doc_id").cast("long"), sanitized_text())
    texts = texts.withColumn("tie_break", F.xxhash64("text"))
    sort_cols = ["doc_id", "tie_break"]
    sorted_texts = texts.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    shards = map_batches(sorted_texts, compress, _SHARD_SCHEMA)
    shards.write.options(**_ROW_GROUP_OPTIONS).parquet(
        f"{path}/shards", compression="zstd"
    )

    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    written_shards = _read_shards(documents.sparkSession, path)
    part_sizes = written_shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    start = F.coalesce(F.sum("n").over(preceding_window), F.lit(0))
    part_sizes.select("part", start.alias("part_start")).write.parquet(f"{path}/parts")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) per document, with ids as little-endian uint32."""

    def decode(batches: Batches) -> Batches:
        for shard, grammar in _iter_shards(batches):
            offsets = lengths_to_offsets(shard["doc_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_id_bytes(grammar.decode(), offsets),
                }
            )

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(_read_shards_with_offsets(spark, path), decode, schema)


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token range [`start`, `stop`) as one (start, ids) row per overlapping shard.

    Only those shards' files are read, and only symbols that overlap the range are expanded.
    """

    def decode(batches: Batches) -> Batches:
        for shard, grammar in _iter_shards(batches):
            overlap_start = max(start, shard["start"])
            ids = grammar.decode(overlap_start - shard["start"], stop - shard["start"])
            yield pa.record_batch({"start": [overlap_start], "ids": [ids.tobytes()]})

    first_part, last_part = (
        _read_part_offsets(spark, path)
        .selectExpr(
            *[
                f"max(if(part_start <= {offset:d}, part, 0))"
                for offset in (start, stop - 1)
            ]
        )
        .first()
    )
    overlaps_range = f"greatest(start, {start:d}) < least(start + n_tokens, {stop:d})"
    shards = _read_shards_with_offsets(spark, path).where(
        F.col("part").between(first_part, last_part)
    )
    return map_batches(shards.where(overlaps_range), decode, "start long, ids binary")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _read_part_offsets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("part int, part_start long").parquet(f"{path}/parts")


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read shards with their global `start` offset. The broadcast has one row per write task."""
    shards = _read_shards(spark, path).join(
        F.broadcast(_read_part_offsets(spark, path)), "part"
    )
    return shards.withColumn("start", F.col("part_start") + F.col("start_in_part"))


def _iter_shards(batches: Batches) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for shard in batch.to_pylist():
            yield shard, Grammar.from_bytes(*[shard[name] for name in _GRAMMAR_COLUMNS])
