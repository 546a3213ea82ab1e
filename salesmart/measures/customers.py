"""Measures that override or remove a cell's customer filters.

Each is grouped by the report attributes that still affect it. The revenue share denominator stays
at that grain, since a share is not shown without revenue. The others are expanded to the report
grain, so they can add cells.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import total
from salesmart.measures.scope import ContextMeasure, ReportScope
from salesmart.model.star import CUSTOMER, DATE, REGION

ENTERPRISE = "Enterprise"


def all_customer_revenue(scope: ReportScope) -> DataFrame:
    """Compute the revenue share denominator: revenue from all customers, including unknown ones."""
    by = scope.by_except(CUSTOMER.attributes)
    revenue = scope.totals(by, ["net_revenue"], ignoring=CUSTOMER.attributes)
    return revenue.withColumnRenamed("net_revenue", "all_customer_revenue")


def enterprise_segment_revenue(scope: ReportScope) -> DataFrame:
    """Compute revenue with the cell's segment filter overridden to Enterprise."""
    return scope.spread(
        scope.rows(ignoring=["segment"])
        .where(F.col("segment") == ENTERPRISE)
        .groupBy(*scope.by_except(["segment"]))
        .agg(total("net_revenue").alias("enterprise_segment_revenue"))
    )


def new_customers_this_year(scope: ReportScope) -> DataFrame:
    """Count customers who signed up in the year of the cell's last calendar day.

    Counts dimension rows, including customers with no sales. Product and rep filters have no
    effect, and region attributes refer to the customer's home region.
    """
    star = scope.sliced(ignoring=["signup_year"])
    group_cols = scope.by_except(["signup_year"])
    group_cols = CUSTOMER.among(group_cols) + REGION.among(group_cols)
    customers = star.members(CUSTOMER).withColumn(
        "region_key", F.col(CUSTOMER.home_region)
    )
    signups = (
        star.attach(customers, [REGION], group_cols)
        .groupBy(*group_cols, "signup_year")
        .count()
    )
    date_cols = DATE.among(scope.by)
    # At most one row per calendar day, so it is safe to broadcast.
    years = (
        star.members(DATE).groupBy(*date_cols).agg(F.max("year").alias("signup_year"))
    )
    return scope.spread(
        signups.join(F.broadcast(years), "signup_year")
        .groupBy(*date_cols, *group_cols)
        .agg(F.sum("count").alias("new_customers_this_year"))
    )


CUSTOMER_MEASURES = {
    "all_customer_revenue": ContextMeasure(
        all_customer_revenue, ignores=CUSTOMER.attributes
    ),
    "enterprise_segment_revenue": ContextMeasure(
        enterprise_segment_revenue, ignores=["segment"], needs=["segment"], spreads=True
    ),
    "new_customers_this_year": ContextMeasure(new_customers_this_year, spreads=True),
}
