"""Datasets for the dashboard's visuals. Sales with unknown keys appear under null labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import difference, or_zero, ratio, total
from salesmart.measures import evaluate
from salesmart.measures.core import SUMS, aggregate, measure, roll_up
from salesmart.model.star import CUSTOMER, DATE, PRODUCT, REGION, SALES_REP, Star
from salesmart.operators.joins import join_on
from salesmart.operators.ordering import top_n
from salesmart.operators.relational import union_with_labels
from salesmart.operators.subtotals import (
    cube_grouping_sets,
    aggregate_rollup,
    rollup_grouping_sets,
    is_grouped_by,
    aggregate_grouping_sets,
)
from salesmart.session import materialize

GEOGRAPHY_HIERARCHY = ("continent", "country", "state_or_province")
PRODUCT_HIERARCHY = ("category", "subcategory", "product_key")
DATE_HIERARCHY = ("year", "quarter", "month_num", "day_num_in_month")
SLICER_COLUMNS = ("year", "continent", "segment", "category")

_MATRIX_SUMS = ("net_revenue", "total_discount", "total_cost")
_REP_MEASURES = ("net_revenue", "gross_margin", "order_count")


def _sums(*names: str) -> dict[str, str]:
    return {name: SUMS[name] for name in names}


def executive_kpis(star: Star) -> DataFrame:
    """Return the executive KPIs as a single row."""
    # Count orders separately so that only order IDs are shuffled, not the amounts.
    totals = star.totals(
        [], aggregate("net_revenue"), aggregate("total_cost")
    ).withColumn("order_count", star.totals([], orders=True).scalar())
    return _select_executive_kpis(star, totals)


def _select_executive_kpis(star: Star, totals: DataFrame) -> DataFrame:
    measure_names = ["net_revenue", "gross_margin", "gross_margin_pct", "order_count"]
    return totals.select(
        *map(measure, [*measure_names, "average_order_value"]),
        star.members(SALES_REP).agg(F.count("*")).scalar().alias("total_sales_reps"),
        star.members(PRODUCT).agg(F.count("*")).scalar().alias("total_products"),
    )


def revenue_distribution(star: Star) -> DataFrame:
    """Return revenue and share of total revenue for each product and its category."""
    products = star.totals(["product_key", "category"], aggregate("net_revenue"))
    categories = products.groupBy("category").agg(
        total("net_revenue").alias("category_revenue")
    )
    grand_total = products.agg(total("net_revenue")).scalar()
    return (
        join_on(products, categories, ["category"], null_safe=True)
        .withColumn("overall", grand_total)
        .select(
            "product_key",
            "category",
            "net_revenue",
            ratio(F.col("net_revenue"), F.col("overall")).alias("product_share"),
            "category_revenue",
            ratio(F.col("category_revenue"), F.col("overall")).alias("category_share"),
        )
    )


def revenue_vs_margin(star: Star, by: str = "country") -> DataFrame:
    """Return revenue, margin and margin rate grouped by the `by` attribute."""
    measure_names = ["net_revenue", "gross_margin", "gross_margin_pct", "line_count"]
    return evaluate(star, measure_names, [by]).drop("line_count")


def top_products(star: Star, n: int = 5) -> DataFrame:
    """Return the top `n` products by revenue, with their rank and margin rate."""
    products = star.known(PRODUCT).totals(
        ["product_key", "product_name"],
        aggregate("net_revenue"),
        aggregate("total_cost"),
    )
    ranked_products = top_n(
        products, "net_revenue", n, ["product_key"], rank="revenue_rank"
    )
    return ranked_products.select("*", measure("gross_margin_pct")).drop("total_cost")


def geography_drilldown(star: Star) -> DataFrame:
    """Return revenue in total (depth 0) and by continent, country and state (depth 3)."""
    return aggregate_rollup(
        star.lines(*GEOGRAPHY_HIERARCHY), GEOGRAPHY_HIERARCHY, _sums("net_revenue")
    ).drop("line_count")


def product_matrix(star: Star) -> DataFrame:
    """Return measures in total (depth 0) and by category, subcategory and product (depth 3)."""
    lines = star.lines(*PRODUCT_HIERARCHY)
    return _select_product_matrix(
        aggregate_rollup(
            lines, PRODUCT_HIERARCHY, _sums(*_MATRIX_SUMS), star.hot_orders()
        )
    )


def _select_product_matrix(subtotals: DataFrame) -> DataFrame:
    measure_names = [
        "net_revenue",
        "total_discount",
        "gross_margin",
        "gross_margin_pct",
        "order_count",
    ]
    return subtotals.select("depth", *PRODUCT_HIERARCHY, *map(measure, measure_names))


def sales_rep_overview(star: Star) -> DataFrame:
    """Return revenue, margin and order count for every rep, including reps with no sales."""
    return _build_rep_overview(star, evaluate(star, _REP_MEASURES, ["sales_rep_key"]))


def _build_rep_overview(star: Star, rep_totals: DataFrame) -> DataFrame:
    reps = star.members(SALES_REP).select("sales_rep_key", "rep_name", "title")
    overview = reps.join(rep_totals, "sales_rep_key", "left")
    return overview.withColumn("order_count", or_zero("order_count"))


def build_order_datasets(star: Star) -> dict[str, DataFrame]:
    """Build the three datasets with distinct order counts, keyed by name, shuffling lines once."""
    group_cols = [*PRODUCT_HIERARCHY, SALES_REP.key]
    grouping_sets = [*rollup_grouping_sets(PRODUCT_HIERARCHY), [SALES_REP.key]]
    subtotals = aggregate_grouping_sets(
        star.lines(*group_cols), grouping_sets, _sums(*_MATRIX_SUMS), star.hot_orders()
    )
    subtotals = materialize(subtotals, "order-subtotals")
    is_rep_total = is_grouped_by(SALES_REP.key, group_cols)
    product_totals = subtotals.where(~is_rep_total).withColumn(
        "depth", len(group_cols) - F.bit_count("all_mask")
    )
    grand_totals = product_totals.where("depth = 0").agg(
        *map(roll_up, [*_MATRIX_SUMS, "order_count"])
    )
    rep_totals = subtotals.where(is_rep_total).select(
        SALES_REP.key, *map(measure, _REP_MEASURES)
    )
    return {
        "executive_kpis": _select_executive_kpis(star, grand_totals),
        "product_matrix": _select_product_matrix(product_totals),
        "sales_rep_overview": _build_rep_overview(star, rep_totals),
    }


def revenue_by_region_role(star: Star) -> DataFrame:
    """Return line counts and revenue by sale region, customer region and rep region.

    A single scan aggregates the lines by each of the three keys; only the aggregates are joined.
    """
    roles = {"sale": REGION, "customer": CUSTOMER, "rep": SALES_REP}
    member_keys = ["region_role", "member"]
    measure_names = ["line_count", "net_revenue"]
    member_totals = (
        star.lines()
        .withColumnsRenamed({dim.key: role for role, dim in roles.items()})
        .unpivot("net_amount", list(roles), *member_keys)
        .groupBy(*member_keys)
        .agg(*map(aggregate, measure_names))
    )
    region_lookups = {
        role: star.members(dim)
        .select(dim.key, dim.home_region or dim.key)
        .toDF("member", "home")
        for role, dim in roles.items()
    }
    region_totals = (
        member_totals.join(
            union_with_labels(region_lookups, "region_role"), member_keys, "left"
        )
        .groupBy("region_role", "home")
        .agg(*map(roll_up, measure_names))
    )
    return (
        region_totals.join(
            star.members(REGION), F.col("home") == F.col("region_key"), "left"
        )
        .groupBy("region_role", "region_key", "continent", "country")
        .agg(*map(roll_up, measure_names))
    )


def rep_territory_coverage(star: Star) -> DataFrame:
    """Return the region count and revenue outside the home region for each rep with sales.

    If a rep has no home region, none of their sales count toward `away_revenue`.
    """
    rep_cols = ["sales_rep_key", "rep_name", SALES_REP.home_region]
    is_out_of_region = F.col("region_key") != F.col(SALES_REP.home_region)
    return (
        star.known(SALES_REP)
        .totals([*rep_cols, "region_key"], aggregate("net_revenue"))
        .groupBy(*rep_cols)
        .agg(
            F.count("*").alias("regions_served"),
            roll_up("net_revenue"),
            total(F.when(is_out_of_region, F.col("net_revenue"))).alias("away_revenue"),
        )
        .withColumn("away_share", ratio(F.col("away_revenue"), F.col("net_revenue")))
    )


def calendar_drilldown(star: Star) -> DataFrame:
    """Return period-over-period revenue by year (depth 1), quarter, month and day (depth 4)."""
    lines = star.known(DATE).lines(*DATE_HIERARCHY)
    sales = aggregate_rollup(
        lines, DATE_HIERARCHY, _sums("net_revenue"), star.hot_orders()
    ).drop("line_count")
    periods = aggregate_rollup(star.members(DATE), DATE_HIERARCHY, {}).where(
        "depth > 0"
    )
    # Each depth has at most one row per calendar day, which bounds the window and broadcast sizes.
    previous_revenue = F.lag("net_revenue").over(
        Window.partitionBy("depth").orderBy(*DATE_HIERARCHY)
    )
    return join_on(
        periods, F.broadcast(sales), ["depth", *DATE_HIERARCHY], "left", null_safe=True
    ).select(
        "depth",
        *DATE_HIERARCHY,
        "net_revenue",
        or_zero("order_count").alias("order_count"),
        previous_revenue.alias("previous_revenue"),
        difference(F.col("net_revenue"), previous_revenue).alias("revenue_change"),
    )


def slicer_cube(star: Star) -> DataFrame:
    """Return revenue, cost and exact order counts for every combination of dashboard slicers."""
    sums = _sums("net_revenue", "total_cost")
    cube = aggregate_grouping_sets(
        star.lines(*SLICER_COLUMNS),
        cube_grouping_sets(SLICER_COLUMNS),
        sums,
        star.hot_orders(),
    )
    return cube.select("all_mask", *SLICER_COLUMNS, *sums, "order_count")
