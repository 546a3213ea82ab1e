"""Ranks, running totals and surrogate keys without sorting a whole group in one task.

All three split the sort order into buckets, process the buckets in parallel, and offset each by
the total of the preceding buckets. Only a group's per-bucket totals share one window partition.
The input is read more than once, so materialize it first if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from salesmart.operators.joins import join_on
from salesmart.session import shuffle_partitions

_BUCKETS_PER_LOG_UNIT = 1_000


def magnitude_bucket(value: Column) -> Column:
    """Return a log-scale bucket ID, non-decreasing in `value`. Each bucket is about 0.1% wide."""
    number = value.cast("double")
    return F.floor(F.signum(number) * F.log1p(F.abs(number)) * _BUCKETS_PER_LOG_UNIT)


def _add_bucket_offsets(
    df: DataFrame,
    amount: Column,
    local_expr: Column,
    partition_by: Sequence[str],
    name: str,
) -> DataFrame:
    """Add column `name`: the per-bucket `local_expr` plus the total `amount` of earlier buckets."""
    keys = [*partition_by, "_bucket"]
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        df.groupBy(*keys)
        .agg(F.sum(amount).alias("_size"))
        .select(*keys, F.sum("_size").over(preceding_window).alias("_offset"))
    )
    local_value = F.col(name)
    offset = F.col("_offset")
    return (
        join_on(df.withColumn(name, local_expr), offsets_df, keys, null_safe=True)
        .withColumn(name, F.coalesce(local_value + offset, local_value, offset))
        .drop("_bucket", "_offset")
    )


def running_total(
    df: DataFrame,
    amount: Column,
    order_by: Sequence[Column | str],
    bucket: Column,
    partition_by: Sequence[str] = (),
    name: str = "running_total",
) -> DataFrame:
    """Add the cumulative sum of `amount` up to each row, including ties.

    `bucket` must be non-decreasing in `order_by` order; its granularity controls parallelism.
    """
    window = Window.partitionBy(*partition_by, "_bucket").orderBy(*order_by)
    bucketed_df = df.withColumn("_bucket", bucket)
    return _add_bucket_offsets(
        bucketed_df, amount, F.sum(amount).over(window), partition_by, name
    )


def assign_surrogate_keys(
    df: DataFrame,
    name: str,
    natural_key: Sequence[str],
    max_key: Column,
    batch: str | None = None,
) -> DataFrame:
    """Assign consecutive surrogate keys from `max_key + 1`, in ascending `batch` order.

    `natural_key` uniquely identifies rows within a batch, so task retries assign the same keys.
    """
    shard = F.pmod(F.xxhash64(*natural_key), F.lit(shuffle_partitions(df.sparkSession)))
    bucketed_df = df.withColumn("_bucket", F.struct(batch, shard) if batch else shard)
    row_number = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(*natural_key)
    )
    numbered_df = _add_bucket_offsets(bucketed_df, F.lit(1), row_number, (), name)
    return numbered_df.withColumn(name, F.col(name) + max_key)


def weighted_rank(weight_col: str, window: WindowSpec) -> Column:
    """Return 1 plus the total weight of all strictly preceding rows in an ordered window."""
    ties_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    return F.sum(weight_col).over(window) - F.sum(weight_col).over(ties_window) + 1


def rank_by(
    df: DataFrame,
    value: Column,
    partition_by: Sequence[str] = (),
    name: str = "rank",
    weight: Column | None = None,
) -> DataFrame:
    """Rank the rows of each group by descending `value`, with nulls last.

    Ties share a rank and leave a gap. Each row counts as `weight` rows (default 1). Tied rows are
    counted and joined back on a salted key, so a very common value does not cause skew.
    """
    num_salts = F.lit(shuffle_partitions(df.sparkSession))
    salted_df = df.withColumns(
        {"_value": value, "_lane": F.pmod(F.xxhash64("*"), num_salts)}
    )
    keys = [*partition_by, "_value", "_lane"]
    bucket = F.coalesce(-magnitude_bucket(F.col("_value")), F.lit(2**63 - 1))
    weights_df = (
        salted_df.groupBy(*keys)
        .agg(F.sum(F.lit(1) if weight is None else weight).alias("_rivals"))
        .withColumn("_bucket", bucket)
    )
    window = Window.partitionBy(*partition_by, "_bucket").orderBy(F.desc("_value"))
    local_rank = weighted_rank("_rivals", window)
    ranks_df = _add_bucket_offsets(
        weights_df, F.col("_rivals"), local_rank, partition_by, name
    )
    return join_on(salted_df, ranks_df, keys, null_safe=True).drop(
        "_value", "_lane", "_rivals"
    )


def top_n(
    df: DataFrame, value_col: str, n: int, tiebreakers: Sequence[str], rank: str
) -> DataFrame:
    """Return the top `n` rows by `value_col` in descending order, with their `rank`.

    Ranking after the limit is exact because every higher-ranked row is also in the top `n`.
    """
    sort_cols = [F.desc(value_col), *tiebreakers]
    rank_expr = F.rank().over(Window.orderBy(F.desc(value_col))).cast("long")
    return (
        df.orderBy(*sort_cols).limit(n).withColumn(rank, rank_expr).orderBy(*sort_cols)
    )
