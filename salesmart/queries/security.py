"""Queries that apply row-level security and column masking for report users."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.model import security
from salesmart.model.star import Star
from salesmart.operators.relational import union_with_labels
from salesmart.queries.context import open_star
from salesmart.reports import access


def _load_star_and_grants(spark: SparkSession, data_dir: str) -> tuple[Star, DataFrame]:
    star = open_star(spark, data_dir)
    return star, security.resolve_access_grants(
        star.tables["report_users"], star.tables["dim_sales_rep"]
    )


def secure_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sales and customers visible to each manager in their own region."""
    return access.regional_visibility(*_load_star_and_grants(spark, data_dir))


def secure_by_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines visible to each rep, restricted to their own sales."""
    return access.rep_visible_sales(*_load_star_and_grants(spark, data_dir))


def secure_for_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's KPIs under role-based access, masking revenue for non-Finance users."""
    return access.kpis_per_user(*_load_star_and_grants(spark, data_dir))


def secured_rep_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank reps for each manager, using only sales in that manager's region."""
    return access.regional_leaderboards(*_load_star_and_grants(spark, data_dir))


def mask_confidential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmasked Finance view and the masked non-Finance view of the fact table."""
    fact = open_star(spark, data_dir).lines()
    views = {
        is_finance: security.mask_confidential(fact, is_finance)
        for is_finance in (True, False)
    }
    return union_with_labels(views, "is_finance")
