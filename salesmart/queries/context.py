"""The reporting period and inputs shared by the predefined queries."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.model.security import secure_for_user
from salesmart.model.star import Filters, Star
from salesmart.session import materialize, new_scratch_path
from salesmart.sources.exports import land_files
from salesmart.sources.folder import SourceFolder
from salesmart.sources.warehouse import Warehouse
from salesmart.transforms.facts import build_fact_sales
from salesmart.transforms.staging import clean_orders

LOAD_DATE = date(2026, 1, 1)
FISCAL_YEAR = "FY2025"
# Dashboard defaults: this fiscal year's weekday sales of three categories to larger customers.
DASHBOARD_SLICERS = {
    "fiscal_year": [FISCAL_YEAR],
    "is_weekend": [False],
    "segment": ["Enterprise", "Mid-Market"],
    "category": ["Field Sensors", "Routing Software", "Care Plans"],
}


def open_star(
    spark: SparkSession,
    data_dir: str,
    user_id: int | None = None,
    slicers: Filters | None = None,
) -> Star:
    """Return a star that reads the source tables in place.

    Queries that accept a `view` forward it here: a report user, slicers or both.
    """
    star = Star(SourceFolder(spark, data_dir))
    if user_id is not None:
        star = secure_for_user(star, star.tables["report_users"], user_id)
    return star.slice(slicers or {})


def create_empty_warehouse(spark: SparkSession, for_sql: bool = False) -> Warehouse:
    """Create a warehouse in shared scratch space, with a unique namespace if `for_sql` is set."""
    namespace = f"sales_{uuid.uuid4().hex[:12]}" if for_sql else None
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), namespace=namespace)


def create_seeded_warehouse(
    spark: SparkSession, sources: SourceFolder, *names: str
) -> Warehouse:
    """Create a warehouse seeded with copies of the named source tables."""
    warehouse = create_empty_warehouse(spark)
    warehouse.replace_all({name: sources[name] for name in names})
    return warehouse


def create_landing_folder(spark: SparkSession, sources: SourceFolder) -> str:
    """Create a landing folder containing all export files, and return its path."""
    folder = new_scratch_path(spark, "landing")
    land_files(sources["order_export_files"], folder)
    return folder


def build_fact_rows(sources: SourceFolder) -> DataFrame:
    """Build fact rows from raw orders, materializing the cleaned orders to avoid recomputation."""
    orders = materialize(clean_orders(sources["stg_orders_raw"]), "clean-orders")
    return build_fact_sales(orders, sources["dim_customer"], sources["dim_product"])
