"""Full revenue rankings of reps and customers.

Missing revenue is treated as 0, so it ranks above negative revenue. Ties share a rank and leave a
gap. To compute a rank alongside other measures or with slicers applied, use `evaluate`.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import difference, or_zero, ratio, total
from salesmart.measures.core import aggregate, roll_up
from salesmart.model.star import CUSTOMER, DATE, SALES_REP, Star
from salesmart.operators.joins import lookup_join
from salesmart.operators.ordering import magnitude_bucket, rank_by, running_total
from salesmart.operators.relational import union_all
from salesmart.session import materialize

# Cumulative revenue share thresholds for class A and for classes A and B combined.
ABC_THRESHOLDS = (Decimal("0.80"), Decimal("0.95"))


def rep_ranking(star: Star, period_cols: Sequence[str] = ("year",)) -> DataFrame:
    """Rank all reps in every period, grouped by name. Unknown reps share a null name."""
    group_cols = [*period_cols, "rep_name"]
    sales = materialize(
        star.known(DATE).totals(group_cols, aggregate("net_revenue")), "rep-revenue"
    )
    rep_names = (
        star.members(SALES_REP).select("rep_name").union(sales.select("rep_name"))
    )
    # Each window partition holds one row per name in the rep dimension.
    rank_window = Window.partitionBy(*period_cols).orderBy(
        or_zero("net_revenue").desc()
    )
    return (
        union_all([sales, star.in_every_period(rep_names, period_cols)])
        .groupBy(*group_cols)
        .agg(roll_up("net_revenue"))
        .withColumn("rep_revenue_rank", F.rank().over(rank_window).cast("long"))
    )


def customer_ranking(star: Star) -> DataFrame:
    """Rank every customer by revenue within their home region. Scales to regions of any size."""
    customers = star.members(CUSTOMER).select(
        CUSTOMER.key, F.col(CUSTOMER.home_region).alias("region_key")
    )
    sales = star.totals([CUSTOMER.key], aggregate("net_revenue"))
    customer_totals = materialize(
        customers.join(sales, CUSTOMER.key, "left"), "customer-revenue"
    )
    return rank_by(
        customer_totals,
        or_zero("net_revenue"),
        ["region_key"],
        "revenue_rank_within_region",
    )


def customer_abc_classes(
    star: Star, thresholds: tuple[Decimal, Decimal] = ABC_THRESHOLDS
) -> DataFrame:
    """Classify known customers with positive revenue as A, B or C, in descending revenue order.

    Each class is filled until its threshold is reached; customers with equal revenue share a class.
    `cumulative_share` is the revenue share of all customers with equal or higher revenue.
    """
    revenue = F.col("net_revenue")
    sales = star.known(CUSTOMER).totals([CUSTOMER.key], aggregate("net_revenue"))
    customer_totals = materialize(sales.where(revenue > 0), "customer-revenue")
    cumulative_totals = running_total(
        customer_totals.groupBy(revenue).agg(total(revenue).alias("at_level")),
        F.col("at_level"),
        order_by=[revenue.desc()],
        bucket=-magnitude_bucket(revenue),
        name="so_far",
    ).withColumn("overall", customer_totals.agg(total(revenue)).scalar())

    cumulative_revenue = F.col("so_far")
    grand_total = F.col("overall")
    preceding_revenue = difference(cumulative_revenue, F.col("at_level"))
    below_a_threshold, below_b_threshold = (
        preceding_revenue < grand_total * F.lit(threshold) for threshold in thresholds
    )
    class_lookup = cumulative_totals.select(
        revenue,
        ratio(cumulative_revenue, grand_total).alias("cumulative_share"),
        F.when(below_a_threshold, "A")
        .when(below_b_threshold, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
    return lookup_join(customer_totals, class_lookup, "net_revenue")
