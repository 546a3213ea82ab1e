"""Queries for the five standard business questions.

Unlike the measures, these queries exclude sales with no matching key in a dimension they use.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.functions.money import rounded_quotient, total
from salesmart.measures.core import aggregate
from salesmart.model.star import CUSTOMER, DATE, PRODUCT, REGION, SALES_REP, Star
from salesmart.operators.ordering import top_n
from salesmart.operators.relational import filter_above_average
from salesmart.schemas import MONEY, MONEY_TOTAL

_RATE_SCALE = 9


def revenue_margin_by_region(star: Star, fiscal_year: str | None = None) -> DataFrame:
    """Return revenue, margin and margin percentage per country for one fiscal year.

    Defaults to the calendar's last fiscal year. Lines with a null cost contribute no margin.
    """
    country_totals = (
        star.known(REGION)
        .slice({"fiscal_year": [fiscal_year or star.calendar.last_fiscal_year]})
        .totals(
            ["continent", "country"],
            aggregate("net_revenue"),
            total(F.col("net_amount") - F.col("cost_amount")).alias("gross_margin"),
        )
    )
    margin_pct = rounded_quotient(F.col("gross_margin") * 100, F.col("net_revenue"), 1)
    report = country_totals.withColumn(
        "margin_pct", margin_pct.cast(DecimalType(28, 1))
    )
    return report.orderBy(F.desc("net_revenue"), "continent", "country")


def top_sales_reps(star: Star, n: int = 10) -> DataFrame:
    """Return the top `n` reps by revenue. Reps with the same name and title are combined."""
    rep_totals = star.known(SALES_REP).totals(
        ["rep_name", "title"], aggregate("net_revenue")
    )
    return top_n(
        rep_totals, "net_revenue", n, ["rep_name", "title"], rank="revenue_rank"
    )


def monthly_revenue_trend(star: Star) -> DataFrame:
    """Return revenue for each month with sales, and a running total across all years."""
    monthly_totals = star.known(DATE).totals(
        ["year", "month_num", "month_name"],
        total("net_amount").alias("monthly_revenue"),
    )
    # The unpartitioned window holds only one row per calendar month.
    running_total = F.sum("monthly_revenue").over(Window.orderBy("year", "month_num"))
    return monthly_totals.withColumn(
        "running_total", running_total.cast(MONEY_TOTAL)
    ).orderBy("year", "month_num")


def mean_line_value(net_amount: Column) -> Column:
    """Return the mean net amount per line, rounded to the cent."""
    return rounded_quotient(total(net_amount), F.count(net_amount), 2).cast(MONEY)


def segment_category_performance(star: Star) -> DataFrame:
    """Return order count, revenue and mean value per line (not order) by segment and category."""
    totals = (
        star.known(CUSTOMER, PRODUCT)
        .totals(
            ["segment", "category"],
            aggregate("net_revenue"),
            mean_line_value(F.col("net_amount")).alias("avg_order_value"),
            orders=True,
        )
        .select("segment", "category", "order_count", "net_revenue", "avg_order_value")
    )
    return totals.orderBy("segment", F.desc("net_revenue"), "category")


def _discount_rate() -> Column:
    return F.round(F.try_divide("discount_amount", "gross_amount"), _RATE_SCALE)


def discount_leakage(star: Star) -> DataFrame:
    """Count lines with an above-average discount rate and sum their discounts per rep name.

    The average is unweighted and covers all lines with a positive gross amount, regardless of rep.
    """
    high_discount_lines = filter_above_average(
        star.lines(), _discount_rate(), F.col("gross_amount") > 0, _RATE_SCALE
    )
    rep_totals = (
        star.with_tables(fact_sales=high_discount_lines)
        .known(SALES_REP)
        .totals(
            ["rep_name"],
            F.count("*").alias("above_avg_discount_orders"),
            total("discount_amount").alias("total_discount_given"),
        )
    )
    return rep_totals.orderBy(F.desc("total_discount_given"), "rep_name")
