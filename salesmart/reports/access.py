"""Reports with row-level security and column masking, computed for all users at once.

The fact table is pre-aggregated by region or rep, so the cost does not grow with the user count.
`grants` is the output of `salesmart.model.security.resolve_access_grants`.
"""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import month_key
from salesmart.functions.money import or_zero, ratio
from salesmart.measures.core import SUMS, aggregate, measure
from salesmart.model.security import MANAGER, resolve_access_grants
from salesmart.model.star import CUSTOMER, REGION, Filters, Star
from salesmart.operators.joins import join_on, lookup_join
from salesmart.operators.subtotals import is_grouped_by, aggregate_grouping_sets

# Dashboard measures derived from confidential amounts.
_FINANCE_ONLY_MEASURES = (
    "net_revenue",
    "total_discount",
    "gross_margin",
    "gross_margin_pct",
    "average_order_value",
    "revenue_rank",
)


def regional_visibility(star: Star, grants: DataFrame) -> DataFrame:
    """Return each manager's visible line, customer and region counts, with unmasked revenue."""
    sales = star.totals(
        ["region_key"], F.count("*").alias("lines"), aggregate("net_revenue")
    )
    customers = (
        star.members(CUSTOMER)
        .groupBy(F.col(CUSTOMER.home_region).alias("region_key"))
        .agg(F.count("*").alias("customers"))
    )
    regions = star.members(REGION).select(
        "region_key", F.lit(1).cast("long").alias("regions")
    )
    managers = grants.where(F.col("user_role") == MANAGER)
    for region_totals in (sales, customers, regions):
        managers = managers.join(region_totals, "region_key", "left")
    counts = [
        or_zero(name).alias(f"visible_{name}")
        for name in ("lines", "customers", "regions")
    ]
    return managers.select("user_id", "region_key", *counts, "net_revenue")


def rep_visible_sales(star: Star, grants: DataFrame) -> DataFrame:
    """Return each identified rep's own order lines, excluding confidential amounts."""
    reps = grants.where(F.col("access_scope") == "own").select(
        "user_id", "sales_rep_key", F.col("user_name").alias("rep_name")
    )
    visible_cols = [
        "order_id",
        "date_key",
        "customer_key",
        "product_key",
        "quantity",
        "gross_amount",
    ]
    return lookup_join(star.lines(), reps, "sales_rep_key").select(
        *reps.columns, *visible_cols
    )


def kpis_per_user(star: Star, grants: DataFrame) -> DataFrame:
    """Return each user's visible line count, order count and revenue (null outside Finance)."""
    scope_keys = ["region_key", "sales_rep_key"]
    grouping_sets = [["region_key"], ["sales_rep_key"], []]
    scope_totals = aggregate_grouping_sets(
        star.lines(), grouping_sets, {"net_revenue": "net_amount"}, star.hot_orders()
    )
    scope = F.element_at(F.lit(["region", "own", "all"]), F.col("all_mask"))
    scope_totals = scope_totals.withColumn("access_scope", scope)
    return join_on(
        grants, scope_totals, ["access_scope", *scope_keys], "left", null_safe=True
    ).select(
        "user_id",
        "access_scope",
        or_zero("line_count").alias("visible_lines"),
        or_zero("order_count").alias("order_count"),
        F.when(F.col("is_finance"), F.col("net_revenue")).alias("net_revenue"),
    )


def regional_leaderboards(star: Star, grants: DataFrame) -> DataFrame:
    """Return each rep's revenue, rank and revenue share within each manager's region."""
    managers = grants.where(F.col("access_scope") == "region").select(
        "user_id", "region_key"
    )
    revenue = F.col("net_revenue")
    # Each window partition holds one row per rep.
    region_window = Window.partitionBy("region_key")
    rankings = star.totals(
        ["region_key", "sales_rep_key"], aggregate("net_revenue")
    ).withColumns(
        {
            "revenue_rank": F.rank()
            .over(region_window.orderBy(or_zero(revenue).desc()))
            .cast("long"),
            "revenue_share": ratio(revenue, F.sum(revenue).over(region_window)),
        }
    )
    return managers.join(rankings, "region_key").drop("region_key")


def serve_dashboard(
    star: Star, users: DataFrame, slicers: Filters | None = None
) -> DataFrame:
    """Compute every dashboard visual per user, filtered by `slicers` and the user's access scope.

    Each row holds the measures and revenue rank for one `label` of one `visual`. Users with no
    visible sales get no rows. Outside Finance, only order count and gross revenue are unmasked.
    """
    grants = resolve_access_grants(users, star.tables["dim_sales_rep"])
    star = star.slice(slicers or {})
    labels = {
        "month": month_key(),
        "country": F.col("country"),
        "category": F.col("category"),
        "product": F.col("product_key"),
        "rep": F.col("sales_rep_key"),
    }
    if CUSTOMER in star.required:
        # Customers outside a manager's region are hidden, so they never match a customer slicer.
        matching_region_key = F.when(
            F.col(CUSTOMER.home_region) == F.col("region_key"), F.col("region_key")
        )
        lines = star.lines("country", "category", CUSTOMER.home_region)
        lines = lines.withColumn("region_key", matching_region_key)
    else:
        lines = star.lines("country", "category")
    scope_keys = ["region_key", "sales_rep_key"]
    group_cols = [*labels, *scope_keys]
    grouping_sets = [
        list(filter(None, cols))
        for cols in product([None, *scope_keys], [*labels, None])
    ]
    visual_names = [F.when(is_grouped_by(name, group_cols), name) for name in labels]
    visual = F.coalesce(*visual_names, F.lit("total"))
    scope = (
        F.when(is_grouped_by("region_key", group_cols), "region")
        .when(is_grouped_by("sales_rep_key", group_cols), "own")
        .otherwise("all")
    )
    # Each window partition holds one row per month or per member of one small dimension.
    rank_window = Window.partitionBy("all_mask", *scope_keys).orderBy(
        or_zero("net_revenue").desc()
    )
    scope_totals = aggregate_grouping_sets(
        lines.withColumns(labels), grouping_sets, SUMS, star.hot_orders()
    ).withColumns(
        {
            "access_scope": scope,
            "visual": visual,
            "label": F.coalesce(*[F.col(name).cast("string") for name in labels]),
            "revenue_rank": F.rank().over(rank_window).cast("long"),
        }
    )
    masked_measures = [
        F.when(F.col("is_finance"), measure(name)).alias(name)
        for name in _FINANCE_ONLY_MEASURES
    ]
    user_totals = join_on(
        grants, scope_totals, ["access_scope", *scope_keys], null_safe=True
    )
    return user_totals.select(
        "user_id", "visual", "label", "order_count", "gross_revenue", *masked_measures
    )
