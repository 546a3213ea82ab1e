"""Jobs that load the staging tables."""

from pyspark.sql import DataFrame

from salesmart.quality.orders import compute_staging_quality
from salesmart.sources.exports import read_orders_by_header, read_raw_orders
from salesmart.sources.warehouse import Warehouse
from salesmart.transforms.staging import clean_orders, quarantine_rejects


def stage_exports(
    warehouse: Warehouse, folder: str, by_header: bool = False, **marks
) -> None:
    """Overwrite raw staging with the export files in `folder`, read by position or `by_header`."""
    read_orders = read_orders_by_header if by_header else read_raw_orders
    warehouse.table("stg_orders_raw").replace(
        read_orders(warehouse.spark, folder), **marks
    )


def refresh_clean_orders(warehouse: Warehouse, raw: DataFrame, **marks) -> None:
    """Overwrite the cleaned orders, and write their quality counts to `audit_staging_quality`."""
    draft = warehouse.table("stg_orders_clean").stage(clean_orders(raw))
    warehouse.table("audit_staging_quality").replace(
        compute_staging_quality(draft.read()), **marks
    )
    draft.replace_table(**marks)


def route_rejects(warehouse: Warehouse, raw: DataFrame) -> None:
    """Split `raw` into `stg_orders_accepted` and `stg_orders_quarantine`, overwriting both."""
    accepted, rejected = quarantine_rejects(raw)
    warehouse.replace_all(
        {"stg_orders_accepted": accepted, "stg_orders_quarantine": rejected}
    )
