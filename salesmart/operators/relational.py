"""Relational DataFrame helpers shared by loads and reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each one's mapping key as a leading `label_col` column."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def group_by_all_labels(
    df: DataFrame, label_col: str, labels: Sequence[str]
) -> GroupedData:
    """Group by `label_col`, adding a null placeholder row per label so that no group is missing."""
    placeholder_df = df.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(label_col)
    )
    return union_all([df, placeholder_df]).groupBy(label_col)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_by: Sequence[Column | str] = (),
    aggs: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row by `order_by`, then `value_cols`, nulls first.

    `aggs` are computed over the whole group. Partial aggregation reduces each input partition to
    one row per key before the shuffle, regardless of the number of duplicates.
    """
    first_row = F.min(F.struct(*order_by, *value_cols)).alias("_first")
    agg_df = df.groupBy(*keys).agg(first_row, *aggs)
    agg_cols = agg_df.columns[len(keys) + 1 :]
    return agg_df.select(*keys, *[f"_first.`{name}`" for name in value_cols], *agg_cols)


def overlay(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `target_df` with `updates_df` upserted by `keys`. Each input is read once."""
    union_df = union_with_labels(
        {False: updates_df, True: target_df.select(updates_df.columns)}, "_is_old"
    )
    value_cols = [name for name in updates_df.columns if name not in keys]
    return keep_first(union_df, keys, value_cols, order_by=["_is_old"])


def filter_above_average(
    df: DataFrame, value: Column, baseline_filter: Column, scale: int | None = None
) -> DataFrame:
    """Return the rows whose `value` exceeds its mean over the rows matching `baseline_filter`.

    The mean is rounded to `scale` decimal places if given. If it is null, no rows are returned.
    """
    mean = F.try_divide(F.sum("_value"), F.count("_value"))
    mean_df = (
        df.where(baseline_filter)
        .select(value.alias("_value"))
        .agg(mean if scale is None else F.round(mean, scale))
    )
    return df.where(value > mean_df.scalar())
