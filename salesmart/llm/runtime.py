"""Run Arrow batch functions on executors, and materialize and filter intermediate tables."""

import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from itertools import count, pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.ordering import running_total
from salesmart.session import materialize, new_scratch_path
from salesmart.sources.files import Folder

Batches = Iterable[pa.RecordBatch]
Materializer = Callable[[DataFrame, str], DataFrame]

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2**20
MAX_BROADCAST_IDS = 1_000_000

_ship_lock = Lock()


def ship_library(context: SparkContext) -> None:
    """Distribute this package so Python workers can import it even where it is not installed."""
    with _ship_lock:
        _ship_once(context)


@cache
def _ship_once(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    folder = Folder(spark, new_scratch_path(spark, "library"))
    folder.write_new("salesmart-tasks.zip", buffer.getvalue())
    context.addPyFile(f"{folder.uri}/salesmart-tasks.zip")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    ship_library(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


def sanitized_text() -> Column:
    """Return the `text` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def slice_bounds(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return (start, stop) row ranges, each covering at most `target_bytes` plus one text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // target_bytes
    )
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    )


def slice_text_batches(
    batches: Batches, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices containing roughly `target_bytes` of `text` each."""
    for batch in batches:
        for start, stop in slice_bounds(batch["text"], target_bytes):
            yield batch[start:stop]


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `materialize` variant for large intermediate tables, which are deleted on exit.

    Spark keeps shuffle files until their plan is garbage-collected, which can take half an hour, so
    each write also triggers garbage collection.
    """
    root = new_scratch_path(spark, "steps")
    step_ids = count()

    def materialize_step(df: DataFrame, label: str) -> DataFrame:
        step_path = f"{root}/{next(step_ids)}-{label}"
        df.write.parquet(step_path)
        gc.collect()
        spark._jvm.System.gc()
        return spark.read.schema(df.schema).parquet(step_path)

    try:
        yield materialize_step
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(root)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def filter_by_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on `doc_id`, broadcasting up to `MAX_BROADCAST_IDS` ids to avoid a shuffle."""
    ids = materialize(ids.select("doc_id"), "document-ids")
    can_broadcast = ids.count() <= MAX_BROADCAST_IDS
    return documents.join(F.broadcast(ids) if can_broadcast else ids, "doc_id", how)


def add_exclusive_prefix_sum(
    df: DataFrame,
    amount: Column,
    order_by: Sequence[str],
    output_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of `amount` over all preceding rows. `order_by` must be unique within a group."""
    partitioned = df.repartitionByRange(*within, *order_by)
    materialized = materialize(
        partitioned.withColumn("_range", F.spark_partition_id()), "ranges"
    )
    totals = running_total(
        materialized, amount, order_by, F.col("_range"), within, output_column
    )
    return totals.withColumn(output_column, F.col(output_column) - amount).drop(
        "_range"
    )


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` rows by hash, so the result is independent of partitioning."""
    return df.orderBy(F.xxhash64(*df.columns)).limit(limit)
