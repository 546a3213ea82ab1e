"""Replay a stored table through a streaming job to bootstrap or test the job."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.session import new_scratch_path

DEFAULT_REPLAY_BATCHES = 3


def split_into_batches(
    df: DataFrame, order_column: str, num_batches: int = DEFAULT_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split all rows into roughly equal batches, ordered by a numeric or timestamp column."""
    sort_key = F.coalesce(F.col(order_column).cast("long"), F.lit(0))
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        quantiles and df.agg(F.percentile_approx(sort_key, quantiles, 100)).first()[0]
    )
    if not bounds:
        return [df]
    inner_ranges = [
        (sort_key > low) & (sort_key <= high) for low, high in pairwise(bounds)
    ]
    return [
        df.where(predicate)
        for predicate in (sort_key <= bounds[0], *inner_ranges, sort_key > bounds[-1])
    ]


def replay(
    df: DataFrame,
    order_column: str,
    job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = DEFAULT_REPLAY_BATCHES,
) -> None:
    """Write `df` in batches. After each, `job` resumes from its checkpoint and catches up."""
    spark = df.sparkSession
    landing_dir = new_scratch_path(spark, "inbox")
    for batch in split_into_batches(df, order_column, num_batches):
        batch.write.mode("append").parquet(landing_dir)
        job(spark.readStream.schema(df.schema).parquet(landing_dir)).awaitTermination()
