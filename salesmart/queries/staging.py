"""Ingest, stage and export orders and warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import handover
from salesmart.plans.staging import refresh_clean_orders, route_rejects, stage_exports
from salesmart.queries.context import (
    create_empty_warehouse,
    create_landing_folder,
    open_star,
)
from salesmart.schemas import ORDER_COLUMNS, RAW_ORDERS, SOURCE_FILE
from salesmart.session import new_scratch_path
from salesmart.sources.exports import read_raw_orders, to_source_layout
from salesmart.sources.folder import SourceFolder
from salesmart.sources.typed_csv import write_csv
from salesmart.sources.warehouse import STAR_TABLES


def _stage_and_read_exports(
    spark: SparkSession, data_dir: str, by_header: bool
) -> DataFrame:
    warehouse = create_empty_warehouse(spark)
    stage_exports(
        warehouse,
        create_landing_folder(spark, SourceFolder(spark, data_dir)),
        by_header,
    )
    return warehouse.read("stg_orders_raw").select(SOURCE_FILE, *ORDER_COLUMNS)


def load_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the export files and stage their records as strings, mapping columns by position."""
    return _stage_and_read_exports(spark, data_dir, by_header=False)


def map_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the export files and stage their records as strings, mapping columns by file header."""
    return _stage_and_read_exports(spark, data_dir, by_header=True)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim, cast and deduplicate the raw orders, then store and return the result."""
    warehouse = create_empty_warehouse(spark)
    refresh_clean_orders(warehouse, SourceFolder(spark, data_dir)["stg_orders_raw"])
    return warehouse.read("stg_orders_clean")


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store raw rows with a parseable order ID, and quarantine and return the rest."""
    warehouse = create_empty_warehouse(spark)
    route_rejects(warehouse, SourceFolder(spark, data_dir)["stg_orders_raw"])
    return warehouse.read("stg_orders_quarantine")


def export_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table to CSV in the source system's layout and read it back as raw orders."""
    export_dir = new_scratch_path(spark, "order-export")
    if not write_csv(to_source_layout(open_star(spark, data_dir)), export_dir):
        return spark.createDataFrame([], RAW_ORDERS)
    return read_raw_orders(spark, export_dir).select(ORDER_COLUMNS)


def load_star_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema to CSV, load it into typed tables and return their control totals."""
    sources = SourceFolder(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    export_dir = new_scratch_path(spark, "star-csv")
    handover.export_star_csv(
        spark, {name: sources[name] for name in STAR_TABLES}, export_dir
    )
    handover.load_star_csv(warehouse, export_dir)
    return handover.compute_star_control_totals(warehouse)
