"""Quarantine orders from rejected loads, and merge them once their customers and products exist.

Every step replaces whole orders by id, so retrying after a failure never loses or duplicates rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import find_unmatched, lookup_join
from salesmart.plans.facts import upsert_orders
from salesmart.quality.integrity import IntegrityError, flag_orphans
from salesmart.schemas import CUSTOMER_ATTRIBUTE_COLUMNS, FACT_SALES, INTEGER
from salesmart.session import materialize
from salesmart.sources.warehouse import HELD_ORDERS_TABLE, Warehouse
from salesmart.transforms.history import validate_extracts


def merge_or_quarantine(warehouse: Warehouse, batch: DataFrame) -> bool:
    """Merge a fact batch, or quarantine all of it if validation fails; return whether it merged.

    In both cases the batch supersedes any quarantined lines of the same orders.
    """
    quarantine = warehouse.table(HELD_ORDERS_TABLE)
    retained = find_unmatched(
        quarantine.read(), batch.select("order_id").distinct(), "order_id"
    )
    try:
        upsert_orders(warehouse, batch)
    except IntegrityError:
        quarantine.replace(
            retained.unionByName(_with_quarantine_reason(warehouse, batch))
        )
        return False
    quarantine.replace(retained)
    return True


def release_quarantined_orders(warehouse: Warehouse) -> None:
    """Merge the orders that no longer have orphaned lines, then remove them from quarantine."""
    quarantine = warehouse.table(HELD_ORDERS_TABLE)
    lines = materialize(
        _with_quarantine_reason(warehouse, quarantine.read()), "held-lines"
    )
    orphans = lines.where("reason != 'refused_batch'")
    blocked_ids = materialize(orphans.select("order_id").distinct(), "blocked-orders")
    upsert_orders(
        warehouse, find_unmatched(lines, blocked_ids, "order_id").drop("reason")
    )
    quarantine.replace(lookup_join(lines, blocked_ids, "order_id", "left_semi"))


def add_missing_customers(warehouse: Warehouse, extracts: DataFrame) -> None:
    """Insert the customers missing from `dim_customer`, using each one's latest valid extract."""
    customers = warehouse.table("dim_customer")
    accepted, _ = validate_extracts(extracts)
    latest = F.max_by(F.struct(*CUSTOMER_ATTRIBUTE_COLUMNS), "extract_date").alias(
        "latest"
    )
    latest_records = accepted.groupBy("customer_key").agg(latest)
    missing = latest_records.join(customers.read(), "customer_key", "left_anti")
    signup_year = F.lit(None).cast(INTEGER).alias("signup_year")
    customers.append(missing.select("customer_key", "latest.*", signup_year))


def _with_quarantine_reason(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Add a `reason` column: the line's orphaned key, or 'refused_batch' if its keys are valid."""
    flagged = flag_orphans(
        warehouse.star().with_tables(fact_sales=lines.select(FACT_SALES.names))
    )
    reason = (
        F.when(F.col("lacks_customer"), "orphaned_customer_key")
        .when(F.col("lacks_product"), "orphaned_product_key")
        .otherwise("refused_batch")
    )
    return flagged.select(*FACT_SALES.names, reason.alias("reason"))
