"""Standard reports built from the measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.measures import MEASURES, evaluate
from salesmart.model.security import resolve_access_grants, secure_for_user
from salesmart.model.star import DATE, SALES_REP, Star
from salesmart.queries.context import FISCAL_YEAR, open_star
from salesmart.reports import rankings


def _open_star_with_known_dates(spark: SparkSession, data_dir: str) -> Star:
    return open_star(spark, data_dir).known(DATE)


def core_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, margin, discount and order measures by month, segment and category."""
    measures = [
        "net_revenue",
        "gross_revenue",
        "total_discount",
        "total_cost",
        "gross_margin",
        "gross_margin_pct",
        "discount_pct_of_gross",
        "order_count",
        "average_order_value",
    ]
    by = ["year", "month_num", "segment", "category"]
    return evaluate(open_star(spark, data_dir), measures, by)


def net_revenue_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and year-over-year growth for each product."""
    measures = ["net_revenue", "net_revenue_py", "net_revenue_yoy_pct"]
    return evaluate(
        _open_star_with_known_dates(spark, data_dir),
        measures,
        ["product_key", "year", "month_num"],
    )


def net_revenue_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-, quarter- and year-to-date revenue by region and day."""
    measures = ["net_revenue", "net_revenue_mtd", "net_revenue_qtd", "net_revenue_ytd"]
    return evaluate(
        _open_star_with_known_dates(spark, data_dir),
        measures,
        ["region_key", "full_date"],
    )


def rolling_3_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing three-month revenue by customer and month."""
    measures = ["net_revenue", "rolling_3_month_revenue"]
    return evaluate(
        _open_star_with_known_dates(spark, data_dir),
        measures,
        ["customer_key", "year", "month_num"],
    )


def daily_time_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prior-year and rolling three-month revenue by region and day."""
    measures = ["net_revenue", "net_revenue_py", "rolling_3_month_revenue"]
    return evaluate(
        _open_star_with_known_dates(spark, data_dir),
        measures,
        ["region_key", "full_date"],
    )


def revenue_kpi_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rep's quarterly KPI status, based on year-over-year revenue growth."""
    star = _open_star_with_known_dates(spark, data_dir).known(SALES_REP)
    measures = [
        "net_revenue",
        "net_revenue_py",
        "net_revenue_yoy_pct",
        "revenue_kpi_status",
    ]
    return evaluate(
        star, measures, ["sales_rep_key", "year", "quarter"], include_empty=True
    )


def rep_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rep names by revenue within each year, including those with no sales."""
    return rankings.rep_ranking(open_star(spark, data_dir))


def revenue_rank_within_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by revenue within their home region, including those with no orders."""
    return rankings.customer_ranking(open_star(spark, data_dir))


def pct_of_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SMB customer's share of category revenue across all customers."""
    measures = [
        "line_count",
        "net_revenue",
        "all_customer_revenue",
        "pct_of_total_revenue",
    ]
    by = ["customer_key", "category"]
    filters = {"segment": ["SMB"]}
    return evaluate(open_star(spark, data_dir), measures, by, filters).drop(
        "line_count"
    )


def enterprise_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's revenue with Enterprise revenue in the same region and industry."""
    measures = ["line_count", "net_revenue", "enterprise_segment_revenue"]
    by = ["region_key", "industry", "segment"]
    revenue_df = evaluate(open_star(spark, data_dir), measures, by)
    return revenue_df.where("line_count > 0").drop("line_count")


def new_customers_this_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new customer signups by fiscal year, country and segment."""
    by = ["fiscal_year", "country", "segment"]
    return evaluate(open_star(spark, data_dir), ["new_customers_this_year"], by)


def sliced_measure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report this fiscal year's SMB sales, including measures that override those two filters."""
    measures = [
        "net_revenue",
        "net_revenue_py",
        "net_revenue_ytd",
        "rolling_3_month_revenue",
        "enterprise_segment_revenue",
        "pct_of_total_revenue",
    ]
    filters = {"fiscal_year": [FISCAL_YEAR], "segment": ["SMB"]}
    return evaluate(
        _open_star_with_known_dates(spark, data_dir),
        measures,
        ["month_num", "category"],
        filters,
    )


def evaluate_measures(
    spark: SparkSession,
    data_dir: str,
    measures: tuple[str, ...] = MEASURES,
    by: tuple[str, ...] = ("year", "quarter", "rep_name", "customer_key"),
    filters: dict | None = None,
    user_id: int | None = None,
) -> DataFrame:
    """Evaluate measures for the given grouping and filters, applying a user's access rules.

    Defaults to an account review: all measures by quarter, rep and customer for the current
    fiscal year. The default user is the first manager or rep with access, preferring Finance users.
    """
    star = open_star(spark, data_dir)
    users = star.tables["report_users"]
    if user_id is None:
        grants = resolve_access_grants(users, star.tables["dim_sales_rep"])
        scoped_users = grants.where("access_scope IN ('region', 'own')")
        default_user = scoped_users.orderBy(
            F.desc("is_finance"), F.desc("access_scope"), "user_id"
        ).first()
        user_id = default_user and default_user.user_id
    filters = {"fiscal_year": [FISCAL_YEAR]} if filters is None else filters
    return evaluate(secure_for_user(star, users, user_id), measures, by, filters)
