"""Run streaming jobs by replaying a full source table in batches, restarting after each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.queries.context import create_empty_warehouse, create_seeded_warehouse
from salesmart.schemas import ORDER_COLUMNS, SOURCE_FILE
from salesmart.session import new_scratch_path
from salesmart.sources.exports import land_files
from salesmart.sources.folder import SourceFolder
from salesmart.sources.warehouse import HISTORY_TABLE
from salesmart.streaming import history, orders, summaries
from salesmart.streaming.replay import replay, split_into_batches


def stream_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the export files as they land, and count each file's staged records."""
    warehouse = create_empty_warehouse(spark)
    landing_dir = new_scratch_path(spark, "landing")
    for batch in split_into_batches(
        SourceFolder(spark, data_dir)["order_export_files"], "landed_at"
    ):
        land_files(batch, landing_dir)
        orders.stream_export_files(warehouse, landing_dir).awaitTermination()
    is_incomplete = F.expr(" OR ".join(f"{name} IS NULL" for name in ORDER_COLUMNS))
    staged_orders = warehouse.read("stg_orders_raw")
    return staged_orders.groupBy(SOURCE_FILE).agg(
        F.count("*").alias("record_count"),
        F.count_distinct("order_id").alias("distinct_order_ids"),
        F.count_if(is_incomplete).alias("incomplete_records"),
    )


def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned orders after deduplicating resends and applying late corrections."""
    warehouse = create_empty_warehouse(spark)
    raw_orders = SourceFolder(spark, data_dir)["stg_orders_raw"]
    replay(raw_orders, "exported_at", partial(orders.stream_clean_orders, warehouse))
    return orders.read_tracked_orders(warehouse)


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table incrementally from the raw order stream and return it."""
    sources = SourceFolder(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    job = partial(
        orders.stream_fact_load,
        warehouse,
        customers=sources["dim_customer"],
        products=sources["dim_product"],
    )
    replay(sources["stg_orders_raw"], "exported_at", job)
    return warehouse.read("fact_sales")


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of missing keys and invalid amounts in the order feed."""
    warehouse = create_empty_warehouse(spark)
    feed = SourceFolder(spark, data_dir)["stg_orders_raw"]
    replay(feed, "exported_at", partial(summaries.stream_feed_quality, warehouse))
    return warehouse.read("daily_feed_quality")


def stream_revenue_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay sales by order ID and return daily and month-to-date revenue per continent."""
    sources = SourceFolder(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    job = partial(
        summaries.stream_revenue_to_date, warehouse, regions=sources["dim_region"]
    )
    replay(sources["fact_sales"], "order_id", job)
    return warehouse.read("daily_revenue")


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply CRM extract rows in arrival order and return the updated customer history."""
    sources = SourceFolder(spark, data_dir)
    warehouse = create_seeded_warehouse(spark, sources, HISTORY_TABLE)
    job = partial(history.stream_customer_history, warehouse)
    replay(sources["crm_extracts"], "landed_at", job)
    return warehouse.read(HISTORY_TABLE)
