"""Subtotals for drill-downs and cubes, computed from leaf cells instead of from every line."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import total
from salesmart.operators.skew import HotKeys, flag_possible_duplicates

GroupingSets = Sequence[Sequence[str]]


def rollup_grouping_sets(labels: Sequence[str]) -> GroupingSets:
    """Every prefix of `labels`, from all of them down to the grand total."""
    return [labels[:depth] for depth in range(len(labels), -1, -1)]


def cube_grouping_sets(labels: Sequence[str]) -> GroupingSets:
    """Every subset of `labels`, as in a cube."""
    return [
        subset
        for size in range(len(labels), -1, -1)
        for subset in combinations(labels, size)
    ]


def is_grouped_by(label: str, labels: Sequence[str]) -> Column:
    """Whether a row of `subtotals` over `labels` is for one value of `label`, not for all."""
    return F.getbit("all_mask", F.lit(len(labels) - 1 - labels.index(label))) == 0


def aggregate_grouping_sets(
    lines: DataFrame,
    levels: GroupingSets,
    sums: Mapping[str, str],
    orders: HotKeys | None = None,
) -> DataFrame:
    """One row per group at each of `levels`, with `line_count` and `sums` (name: amount column).

    `all_mask` has one bit per label, the first label highest, set where the row totals over it.
    Given the hot keys among the `orders`, there is an exact `order_count` too.

    Grouping sets copy each input row once per level, so they are applied to leaf cells only.
    """
    labels = list(dict.fromkeys(label for level in levels for label in level))
    leaf = list(labels)
    figures = [
        F.sum("line_count").alias("line_count"),
        *[total(name).alias(name) for name in sums],
    ]
    if orders:
        # An order of one line adds up like an amount and can shed its id. Only the other orders
        # are counted distinctly at every level.
        shared_id = F.when(F.col("may_repeat"), F.col("order_id"))
        lines = flag_possible_duplicates(lines, "order_id", orders).withColumn(
            "order_id", shared_id
        )
        leaf.append("order_id")
        single_lines = F.expr("sum(if(order_id IS NULL, line_count, 0))")
        figures.append(
            (single_lines + F.count_distinct("order_id")).alias("order_count")
        )
    leaves = lines.groupBy(*leaf).agg(
        F.count("*").alias("line_count"),
        *[total(amount).alias(name) for name, amount in sums.items()],
    )
    return leaves.groupingSets([list(level) for level in levels], *labels).agg(
        F.grouping_id().cast("int").alias("all_mask"), *figures
    )


def aggregate_rollup(
    lines: DataFrame,
    labels: Sequence[str],
    sums: Mapping[str, str],
    orders: HotKeys | None = None,
) -> DataFrame:
    """`subtotals` along a hierarchy, with `depth`: how many of `labels` a row is grouped by."""
    rows = aggregate_grouping_sets(lines, rollup_grouping_sets(labels), sums, orders)
    return rows.select(
        (len(labels) - F.bit_count("all_mask")).alias("depth"), "*"
    ).drop("all_mask")
