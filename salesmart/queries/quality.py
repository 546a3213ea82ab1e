"""Data quality checks for the order feed and the fact table."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.relational import union_with_labels
from salesmart.quality import health, integrity, loads, orders
from salesmart.queries.context import build_fact_rows, open_star
from salesmart.session import materialize
from salesmart.sources.folder import SourceFolder
from salesmart.sources.warehouse import DECLARED_TABLES, DIMENSION_TABLES, HISTORY_TABLE
from salesmart.transforms.staging import clean_orders


def staging_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing keys and invalid amounts in the cleaned orders."""
    return orders.compute_staging_quality(
        clean_orders(SourceFolder(spark, data_dir)["stg_orders_raw"])
    )


def profile_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, padded, unparseable and distinct values per column of the raw orders."""
    return orders.profile_raw_orders(SourceFolder(spark, data_dir)["stg_orders_raw"])


def account_for_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw row counts and revenue by load outcome: loaded, or the reason for rejection."""
    sources = SourceFolder(spark, data_dir)
    return orders.account_for_raw_rows(
        sources["stg_orders_raw"], sources["dim_customer"], sources["dim_product"]
    )


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return separate counts of fact rows with orphaned customer and product keys."""
    return integrity.check_referential_integrity(open_star(spark, data_dir))


def find_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching dimension row, with affected row counts and revenue."""
    return integrity.find_orphan_keys(open_star(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the required columns of a freshly built fact table and the dimensions."""
    sources = SourceFolder(spark, data_dir)
    dimensions = {name: sources[name] for name in DIMENSION_TABLES}
    tables = {"fact_sales": build_fact_rows(sources), **dimensions}
    checks = {
        name: integrity.check_not_null(df, DECLARED_TABLES[name])
        for name, df in tables.items()
    }
    return union_with_labels(checks, "table_name")


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeated order IDs in the fact table, distinguishing exact duplicates from conflicts."""
    return integrity.check_grain(SourceFolder(spark, data_dir)["fact_sales"])


def audit_fact_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows whose stored gross or net amount differs from the recomputed value."""
    return integrity.audit_fact_amounts(SourceFolder(spark, data_dir)["fact_sales"])


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues by type in the fact and customer history tables."""
    star = open_star(spark, data_dir)
    return health.check_warehouse_health(star, star.tables[HISTORY_TABLE])


def preview_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the lines and revenue that merging the raw orders would remove and add per month."""
    sources = SourceFolder(spark, data_dir)
    batch = materialize(build_fact_rows(sources), "fact-batch")
    return loads.preview_merge(sources["fact_sales"], batch)


def find_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually low or high daily line counts per region, which may indicate a faulty load."""
    return loads.find_volume_anomalies(open_star(spark, data_dir))
