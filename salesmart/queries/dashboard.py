"""Queries for the dashboard datasets and slicer extracts."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.model.star import DIMENSIONS
from salesmart.plans import dashboard as refresh
from salesmart.queries.context import (
    DASHBOARD_SLICERS,
    create_empty_warehouse,
    open_star,
)
from salesmart.reports import access, customers, dashboard


def refresh_dashboard(spark: SparkSession, data_dir: str, **view) -> DataFrame:
    """Write all eight dashboard datasets and return the row count and revenue of each."""
    warehouse = create_empty_warehouse(spark)
    refresh.refresh_dashboard(warehouse, open_star(spark, data_dir, **view))
    return refresh.summarize_datasets(warehouse)


def serve_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's dashboard with slicers, row-level security and column masking applied."""
    star = open_star(spark, data_dir)
    return access.serve_dashboard(star, star.tables["report_users"], DASHBOARD_SLICERS)


def executive_kpis(spark: SparkSession, data_dir: str, **view) -> DataFrame:
    """Return the KPIs for the executive overview."""
    return dashboard.executive_kpis(open_star(spark, data_dir, **view))


def revenue_distribution(spark: SparkSession, data_dir: str, **view) -> DataFrame:
    """Return revenue share by product and category."""
    return dashboard.revenue_distribution(open_star(spark, data_dir, **view))


def revenue_vs_margin(spark: SparkSession, data_dir: str, **view) -> DataFrame:
    """Return revenue, gross margin and margin rate by country."""
    return dashboard.revenue_vs_margin(open_star(spark, data_dir, **view))


def top_products(spark: SparkSession, data_dir: str, **view) -> DataFrame:
    """Return the top five products by revenue."""
    return dashboard.top_products(open_star(spark, data_dir, **view))


def geography_drilldown(spark: SparkSession, data_dir: str, **view) -> DataFrame:
    """Roll up revenue by continent, country and state, including a grand total."""
    return dashboard.geography_drilldown(open_star(spark, data_dir, **view))


def product_matrix(spark: SparkSession, data_dir: str, **view) -> DataFrame:
    """Roll up core measures by category, subcategory and product, including a grand total."""
    return dashboard.product_matrix(open_star(spark, data_dir, **view))


def sales_rep_overview(spark: SparkSession, data_dir: str, **view) -> DataFrame:
    """Return revenue, gross margin and order count for every sales rep."""
    return dashboard.sales_rep_overview(open_star(spark, data_dir, **view))


def revenue_by_region_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by region for each role of the dimension: sale, customer and rep."""
    return dashboard.revenue_by_region_role(open_star(spark, data_dir))


def rep_territory_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each rep's revenue that comes from outside their home region."""
    return dashboard.rep_territory_coverage(open_star(spark, data_dir))


def calendar_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by year, quarter, month and day, with period-over-period change."""
    return dashboard.calendar_drilldown(open_star(spark, data_dir))


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue, cost and order count for every combination of the four slicers."""
    cube = dashboard.slicer_cube(open_star(spark, data_dir))
    return create_empty_warehouse(spark).replace("slicer_cube", cube)


def signup_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly active customers and revenue for each signup-year cohort."""
    return customers.signup_cohort_revenue(open_star(spark, data_dir))


def slice_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return FY2025 weekday sales in three categories to Enterprise and Mid-Market customers."""
    return open_star(spark, data_dir, slicers=DASHBOARD_SLICERS).lines()


def join_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the fact rows that match all five dimensions into one wide table."""
    attributes = [
        "full_date",
        "fiscal_year",
        "customer_name",
        "segment",
        "customer_region_key",
        "product_name",
        "category",
        "rep_name",
        "rep_region_key",
        "continent",
        "country",
    ]
    lines = open_star(spark, data_dir).known(*DIMENSIONS).lines(*attributes)
    return lines.select(
        "order_id", *attributes, "quantity", "net_amount", "cost_amount"
    )
