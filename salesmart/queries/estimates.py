"""Queries based on approximate aggregations and fitted models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.estimates import costs, discounts, forecast, segments, sketches
from salesmart.queries.context import LOAD_DATE, create_empty_warehouse, open_star


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and estimate distinct orders and customers from the sketches alone."""
    monthly_sketches = sketches.monthly_sketches(open_star(spark, data_dir))
    return sketches.rollup_distinct_counts(
        create_empty_warehouse(spark).replace("monthly_sketches", monthly_sketches)
    )


def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of line revenue by segment and category."""
    return sketches.line_value_quantiles(open_star(spark, data_dir))


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent customers (heavy hitters) in each region's order lines."""
    return sketches.frequent_customers(open_star(spark, data_dir))


def rep_discount_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rep's effect on the discount rate, controlling for customer effects."""
    return discounts.fit_rep_discount_effects(open_star(spark, data_dir).lines())


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers with purchases into four clusters by recency, frequency and revenue (RFM)."""
    profiles = segments.buying_profiles(open_star(spark, data_dir), LOAD_DATE)
    return segments.cluster_customers(profiles)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue by continent for the final quarter, training on earlier dates."""
    return forecast.forecast_revenue(
        open_star(spark, data_dir), cutoff=date(2025, 9, 30)
    )


def cost_ratio_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cost ratio of each sale from 2025 onward, training on earlier years."""
    return costs.predict_cost_ratios(
        open_star(spark, data_dir), cutoff=date(2025, 1, 1)
    )


def fill_missing_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a segment for customers without a valid one and for a holdout test set."""
    return segments.predict_segments(open_star(spark, data_dir))
