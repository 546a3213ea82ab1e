"""Queries that maintain and report on the SCD Type 2 customer history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.history import (
    backfill_history,
    repair_stored_history,
    update_history,
)
from salesmart.quality import history as audits
from salesmart.queries.context import LOAD_DATE, open_star, create_seeded_warehouse
from salesmart.reports import customers
from salesmart.sources.folder import SourceFolder
from salesmart.sources.warehouse import HISTORY_TABLE
from salesmart.transforms import as_of
from salesmart.transforms.history import detect_changes


def scd2_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current customer snapshot into the history table and return the updated table."""
    sources = SourceFolder(spark, data_dir)
    warehouse = create_seeded_warehouse(spark, sources, HISTORY_TABLE)
    update_history(warehouse, sources["dim_customer"], LOAD_DATE)
    return warehouse.read(HISTORY_TABLE)


def scd2_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history table from dated CRM extracts and return the updated table."""
    sources = SourceFolder(spark, data_dir)
    warehouse = create_seeded_warehouse(spark, sources, HISTORY_TABLE)
    backfill_history(warehouse, sources["crm_extracts"])
    return warehouse.read(HISTORY_TABLE)


def detect_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's change type from a dry run of merging the current snapshot."""
    sources = SourceFolder(spark, data_dir)
    return detect_changes(sources[HISTORY_TABLE], sources["dim_customer"])


def audit_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose versions have gaps, overlaps or incorrect `is_current` flags."""
    return audits.audit_customer_history(SourceFolder(spark, data_dir)[HISTORY_TABLE])


def repair_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair validity gaps and overlaps in the history table and return the changed versions."""
    sources = SourceFolder(spark, data_dir)
    return repair_stored_history(create_seeded_warehouse(spark, sources, HISTORY_TABLE))


def join_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to the customer's segment and region as of the sale date."""
    star = open_star(spark, data_dir)
    lines = as_of.join_as_of(
        star.lines("full_date"),
        star.tables[HISTORY_TABLE],
        star.calendar,
        ["segment", "region_key"],
    )
    return lines.select(
        "order_id",
        "date_key",
        "customer_key",
        "product_key",
        "net_amount",
        "version.customer_sk",
        "version.segment",
        F.col("version.region_key").alias("customer_region_key"),
    )


def segment_revenue_then_and_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue by the customer's segment at the time of sale and current segment."""
    star = open_star(spark, data_dir)
    return customers.segment_revenue_then_and_now(star, star.tables[HISTORY_TABLE])


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer segment transitions by year."""
    return customers.segment_migration(SourceFolder(spark, data_dir)[HISTORY_TABLE])
