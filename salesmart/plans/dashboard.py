"""Refresh the stored datasets behind the dashboard's three pages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import or_zero, total
from salesmart.model.star import Star
from salesmart.model.summary import monthly_summary
from salesmart.operators.relational import union_with_labels
from salesmart.reports import dashboard, questions
from salesmart.session import run_concurrently
from salesmart.sources.tables import Draft
from salesmart.sources.warehouse import Warehouse

# Datasets that only sum amounts by month, product and region.
_ADDITIVE_DATASETS = {
    "monthly_revenue_trend": questions.monthly_revenue_trend,
    "revenue_distribution": dashboard.revenue_distribution,
    "revenue_vs_margin": dashboard.revenue_vs_margin,
    "geography_drilldown": dashboard.geography_drilldown,
    "top_products": dashboard.top_products,
}
# Datasets that count distinct orders and therefore need line-level fact rows.
_ORDER_DATASETS = {
    "executive_kpis": dashboard.executive_kpis,
    "product_matrix": dashboard.product_matrix,
    "sales_rep_overview": dashboard.sales_rep_overview,
}
DATASETS = {**_ADDITIVE_DATASETS, **_ORDER_DATASETS}


def refresh_dashboard(warehouse: Warehouse, star: Star, prefix: str = "") -> None:
    """Rebuild all datasets from `star` and publish them once all are staged.

    `star` may be filtered or secured for a user. Pass a table name `prefix` to store such a variant
    alongside the others. The additive and order-count datasets each share one fact table scan.
    """

    def stage_datasets(datasets: Mapping[str, DataFrame]) -> list[Draft]:
        return warehouse.stage_all({prefix + name: df for name, df in datasets.items()})

    def stage_additive() -> list[Draft]:
        summary = monthly_summary(star, "product_key", "region_key")
        return stage_datasets(
            {name: build(summary) for name, build in _ADDITIVE_DATASETS.items()}
        )

    order_drafts, additive_drafts = run_concurrently(
        warehouse.spark,
        lambda: stage_datasets(dashboard.build_order_datasets(star)),
        stage_additive,
    )
    warehouse.publish([*order_drafts, *additive_drafts])


def summarize_datasets(warehouse: Warehouse, prefix: str = "") -> DataFrame:
    """Return each stored dataset's row count and total revenue. Revenue excludes subtotal rows."""

    def compute_totals(df: DataFrame) -> DataFrame:
        revenue = F.col(
            "net_revenue" if "net_revenue" in df.columns else "monthly_revenue"
        )
        if "depth" in df.columns:
            revenue = F.when(F.col("depth") == 3, revenue)
        return df.agg(
            F.count("*").alias("row_count"),
            or_zero(total(revenue)).alias("revenue_total"),
        )

    totals_by_dataset = {
        name: compute_totals(warehouse.read(prefix + name)) for name in DATASETS
    }
    return union_with_labels(totals_by_dataset, "dataset")
