"""Streaming aggregations that maintain daily summary tables.

The state store holds one row per day and group, so no watermark is needed and late data is always
accepted. Each batch contains the new totals for the days that changed, so writes are idempotent.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.dates import utc_date
from salesmart.measures.core import aggregate
from salesmart.model.star import DATE, Star
from salesmart.operators.relational import overlay
from salesmart.quality.orders import quality_count_exprs
from salesmart.schemas import MONEY_TOTAL
from salesmart.session import with_shuffle_partition_limit
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.runner import MicroBatch, start_stream
from salesmart.transforms.staging import safe_cast_columns

# Kept low: each state partition writes files every batch, and there are only a few thousand totals.
_STATE_PARTITIONS = 4


def stream_feed_quality(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `daily_feed_quality`: missing key and invalid amount counts by UTC export date."""
    table = warehouse.table("daily_feed_quality")
    export_day = utc_date("exported_at").alias("export_day")
    counts = safe_cast_columns(feed).groupBy(export_day).agg(*quality_count_exprs())

    def upsert_batch(batch: MicroBatch) -> None:
        table.replace(overlay(table.read(), batch.rows, ["export_day"]))

    counts = with_shuffle_partition_limit(counts, _STATE_PARTITIONS)
    return start_stream(warehouse, "feed_quality", counts, upsert_batch, every)


def stream_revenue_to_date(
    warehouse: Warehouse, sales: DataFrame, regions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `daily_revenue`: daily and month-to-date revenue by continent.

    A late sale updates its own day's revenue and the running total for the rest of that month.
    """
    table = warehouse.table("daily_revenue")
    keys = ["continent", "full_date"]
    star = Star({"fact_sales": sales, "dim_region": regions}, warehouse.calendar).known(
        DATE
    )
    daily_totals = star.totals(keys, aggregate("line_count"), aggregate("net_revenue"))
    month_window = Window.partitionBy(
        "continent", F.trunc("full_date", "month")
    ).orderBy("full_date")
    month_to_date = F.sum("net_revenue").over(month_window).cast(MONEY_TOTAL)

    def upsert_batch(batch: MicroBatch) -> None:
        merged = overlay(table.read(), batch.rows, keys)
        table.replace(merged.withColumn("net_revenue_mtd", month_to_date))

    daily_totals = with_shuffle_partition_limit(daily_totals, _STATE_PARTITIONS)
    return start_stream(warehouse, "revenue_to_date", daily_totals, upsert_batch, every)
