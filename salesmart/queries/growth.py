"""Queries for revenue concentration, growth drivers and churn risk."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.queries.context import LOAD_DATE, open_star
from salesmart.reports import customers, growth, rankings


def customer_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers by cumulative revenue share: top 80% (A), next 15% (B), remainder (C)."""
    return rankings.customer_abc_classes(open_star(spark, data_dir))


def customer_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down yearly revenue change by new, returned, grown, shrunk and lost customers."""
    return growth.customer_revenue_bridge(open_star(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split yearly revenue change per category into volume, price, discount and other effects."""
    return growth.price_volume_bridge(open_star(spark, data_dir))


def overdue_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular customers whose inactivity exceeds their longest gap between purchases."""
    return customers.overdue_customers(open_star(spark, data_dir), LOAD_DATE)
