"""Measures that rank a cell's revenue among all reps or among a region's customers.

Slicers on the ranked members hide rows but never change a rank. Members with no revenue are
treated as 0, so they rank above those with negative revenue.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import or_zero
from salesmart.measures.scope import ContextMeasure, ReportScope
from salesmart.model.star import CUSTOMER, SALES_REP
from salesmart.operators.ordering import rank_by, weighted_rank
from salesmart.operators.relational import union_with_labels, union_all
from salesmart.session import materialize


def _union_rank_population(cells: DataFrame, peers: DataFrame) -> DataFrame:
    """Union cells with their ranking peers; `_weight` is the number of peers a row represents."""
    return union_with_labels({0: cells, 1: peers}, "_weight")


def rep_revenue_rank(scope: ReportScope, cells: DataFrame) -> DataFrame:
    """Rank across all rep names. Reps with the same name are merged; unknown reps group as null."""

    def get_rep_revenue(partition_cols: Sequence[str]) -> DataFrame:
        return scope.totals(
            [*partition_cols, "rep_name"], ["net_revenue"], ignoring=["rep_name"]
        )

    rep_names = (
        union_all([scope.star.members(SALES_REP), get_rep_revenue([])])
        .select("rep_name")
        .distinct()
    )
    partition_cols = scope.by_except(["rep_name"])
    revenue = or_zero("net_revenue")
    # Each partition has at most two rows per rep name, so a plain window is sufficient.
    window = Window.partitionBy(*partition_cols)
    active_rank = weighted_rank("_weight", window.orderBy(revenue.desc()))
    inactive_count = F.col("_names") - F.sum("_weight").over(window)
    return (
        _union_rank_population(cells, get_rep_revenue(partition_cols))
        .withColumn("_names", rep_names.agg(F.count("*")).scalar())
        .withColumn(
            "rep_revenue_rank",
            active_rank + F.when(revenue < 0, inactive_count).otherwise(0),
        )
        .where("_weight = 0")
        .drop("_names", "_weight")
    )


def _count_inactive_customers(
    home_regions: DataFrame, buyers: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Count customers with no sales as one weighted row per group, to avoid a row per customer."""
    region_counts = home_regions.groupBy("_home").agg(F.count("*").alias("residents"))
    group_counts = (
        buyers.groupBy(*partition_cols)
        .agg(F.count("*").alias("buyers"))
        .join(region_counts, "_home")
    )
    return group_counts.selectExpr(
        *partition_cols, "residents - buyers AS _weight"
    ).where("_weight > 0")


def revenue_rank_within_region(scope: ReportScope, cells: DataFrame) -> DataFrame:
    """Rank each cell among customers in the same home region as the cell's customer.

    Cells for unknown customers get a null rank. If the report is grouped by neither customer nor
    home region, cells are ranked among all customers.
    """
    rank_col = "revenue_rank_within_region"
    is_regional = CUSTOMER.key in scope.by or CUSTOMER.home_region in scope.by
    # Wrap in a struct to distinguish a customer with a null region from an unknown customer.
    home_region = F.struct(CUSTOMER.home_region if is_regional else F.lit(0))
    home_regions = scope.star.members(CUSTOMER).select(
        CUSTOMER.key, home_region.alias("_home")
    )
    if CUSTOMER.key in scope.by:
        cells = scope.star.look_up(cells, home_regions, CUSTOMER.key, "left")
    else:
        cells = cells.withColumn("_home", home_region)

    non_customer_cols = scope.by_except(CUSTOMER.attributes)
    partition_cols = [*non_customer_cols, "_home"]
    buyers = scope.totals(
        [*non_customer_cols, CUSTOMER.key],
        ["net_revenue"],
        ignoring=CUSTOMER.attributes,
    )
    buyers = scope.star.look_up(buyers, home_regions, CUSTOMER.key, "inner").drop(
        CUSTOMER.key
    )
    population = union_all(
        [
            _union_rank_population(cells, buyers),
            _count_inactive_customers(home_regions, buyers, partition_cols),
        ]
    )
    population = materialize(population, "customer-ranks")
    ranked = rank_by(
        population, or_zero("net_revenue"), partition_cols, rank_col, F.col("_weight")
    )
    rank = F.when(F.isnotnull("_home"), F.col(rank_col))
    return (
        ranked.where("_weight = 0").withColumn(rank_col, rank).drop("_home", "_weight")
    )


RANK_MEASURES = {
    "rep_revenue_rank": ContextMeasure(rep_revenue_rank, ignores=["rep_name"]),
    "revenue_rank_within_region": ContextMeasure(
        revenue_rank_within_region, ignores=CUSTOMER.attributes
    ),
}
