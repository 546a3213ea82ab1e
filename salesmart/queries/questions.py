"""Standard business queries and their reconciliation against the measures."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.queries.context import FISCAL_YEAR, open_star
from salesmart.reports import questions, reconciliation


def revenue_margin_by_region(spark: SparkSession, data_dir: str, **view) -> DataFrame:
    """Return revenue and margin by country for the current fiscal year."""
    return questions.revenue_margin_by_region(
        open_star(spark, data_dir, **view), FISCAL_YEAR
    )


def top_sales_reps(spark: SparkSession, data_dir: str, **view) -> DataFrame:
    """Return the top ten reps by revenue."""
    return questions.top_sales_reps(open_star(spark, data_dir, **view))


def monthly_revenue_trend(spark: SparkSession, data_dir: str, **view) -> DataFrame:
    """Return monthly revenue with a running total."""
    return questions.monthly_revenue_trend(open_star(spark, data_dir, **view))


def segment_category_performance(
    spark: SparkSession, data_dir: str, **view
) -> DataFrame:
    """Return order count, revenue and mean line value by customer segment and product category."""
    return questions.segment_category_performance(open_star(spark, data_dir, **view))


def discount_leakage(spark: SparkSession, data_dir: str, **view) -> DataFrame:
    """Count lines with an above-average discount rate and sum their discounts for each rep."""
    return questions.discount_leakage(open_star(spark, data_dir, **view))


def reconcile_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the business query results against the dashboard measures."""
    return reconciliation.reconcile_measures(open_star(spark, data_dir), FISCAL_YEAR)
