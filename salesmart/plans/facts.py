"""Jobs that write the fact table: full loads, monthly loads and incremental updates."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import month_key
from salesmart.functions.money import or_zero
from salesmart.model.star import CUSTOMER, Star
from salesmart.operators.joins import find_unmatched, lookup_join
from salesmart.operators.relational import union_with_labels
from salesmart.quality.integrity import (
    raise_on_violations,
    count_orphans_by_month,
    check_referential_integrity,
)
from salesmart.reports.customers import region_shifts
from salesmart.session import materialize
from salesmart.sources.tables import Draft
from salesmart.sources.warehouse import Warehouse
from salesmart.transforms.facts import find_restated_lines

MERGE_AUDIT_TABLE = "audit_fact_merges"


def count_orphans(
    fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Count the fact rows with an unknown customer and those with an unknown product."""
    tables = {"fact_sales": fact, "dim_customer": customers, "dim_product": products}
    return check_referential_integrity(Star(tables))


def stage_validated_fact(
    warehouse: Warehouse, fact: DataFrame, customers: DataFrame, products: DataFrame
) -> Draft:
    """Stage fact rows, write orphan counts to `audit_fact_orphans`, and raise on any orphan.

    Validation reads the staged files, so it checks exactly the data that will be published.
    """
    draft = warehouse.table("fact_sales").stage(fact)
    counts = count_orphans(draft.read(), customers, products)
    raise_on_violations(warehouse.replace("audit_fact_orphans", counts))
    return draft


def publish_valid_months(warehouse: Warehouse, star: Star) -> DataFrame:
    """Treat each month of the star's fact as one load, and publish those without orphans.

    A failed month leaves its partition unchanged and does not block other months. Returns the
    orphan counts, the `status` and the table's resulting row count for each month.
    """
    is_valid = F.expr("orphaned_customer_rows + orphaned_product_rows = 0")
    status = F.when(is_valid, "published").otherwise("failed")
    counts = count_orphans_by_month(star).drop("orphaned_rows")
    loads = warehouse.replace(
        "audit_monthly_loads", counts.withColumn("status", status)
    )
    lines = star.lines().withColumn("month_key", month_key())
    valid = lookup_join(
        lines, loads.where(is_valid).select("month_key"), "month_key", "left_semi"
    )
    fact = warehouse.table("fact_sales")
    fact.stage(valid).replace_partitions()

    published_counts = fact.scan().groupBy("month_key").count()
    return loads.join(published_counts, "month_key", "left").select(
        *loads.columns, or_zero("count").alias("published_rows")
    )


def replace_orders(
    warehouse: Warehouse,
    order_ids: DataFrame,
    months: Collection[int],
    rows: DataFrame,
    **marks,
) -> None:
    """Atomically delete the lines of `order_ids`, which must all be in `months`, and insert `rows`.

    Within those months, only the folders with a matching line are rewritten, so correcting a recent
    order leaves most of its partition untouched. All other rows are added as new files.
    """
    fact = warehouse.table("fact_sales")
    ids = order_ids.select("order_id")
    stale_folders = fact.folders_with(
        months, lambda df: lookup_join(df, ids, "order_id", "left_semi")
    )
    retained = find_unmatched(fact.read_folders(stale_folders), ids, "order_id")
    fact.stage(retained.unionByName(rows)).replace_folders(set(stale_folders), **marks)


def validate_batch(warehouse: Warehouse, batch: DataFrame) -> None:
    """Record orphan counts, then raise if `batch` references an unknown customer or product.

    Monthly counts are appended to `audit_fact_merges` under the next `merge_no`, and the batch
    totals overwrite `audit_fact_orphans`.
    """
    audit = warehouse.table(MERGE_AUDIT_TABLE)
    monthly_counts = count_orphans_by_month(
        warehouse.star().with_tables(fact_sales=batch)
    )
    draft = audit.stage(
        monthly_counts.withColumn("merge_no", F.lit(audit.current().number + 1))
    )
    draft.append()
    issues = {
        f"orphaned_{name}_key": f"orphaned_{name}_rows"
        for name in ("customer", "product")
    }
    totals = draft.read().agg(
        *[or_zero(F.sum(col)).alias(issue) for issue, col in issues.items()]
    )
    counts = totals.unpivot([], list(issues), "issue", "row_count")
    raise_on_violations(warehouse.replace("audit_fact_orphans", counts))


def upsert_orders(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Insert the batch's new orders into the fact table, and replace those that already exist.

    An order is replaced in full, even if it moves to another month. A batch with an unknown
    customer or product raises `IntegrityError` and leaves the fact unchanged. Returns each order
    in the batch with its `load_action`: 'replaced' or 'inserted'.
    """
    fact = warehouse.table("fact_sales")
    batch = materialize(batch, "fact-batch")
    validate_batch(warehouse, batch)
    existing = find_restated_lines(fact.read(), batch).select("order_id", "date_key")
    restated = materialize(existing.distinct(), "restated-orders")
    replace_orders(warehouse, restated, fact.layout.partitions_of(restated), batch)

    ids = {True: restated.select("order_id"), False: batch.select("order_id")}
    action = F.when(F.bool_or("was_stored"), "replaced").otherwise("inserted")
    return (
        union_with_labels(ids, "was_stored")
        .groupBy("order_id")
        .agg(action.alias("load_action"))
    )


def compact_fact(warehouse: Warehouse, max_writes: int = 1) -> list[int]:
    """Compact the month partitions with more than `max_writes` writes, and return their keys.

    Incremental loads add small files to a partition; this merges them and restores the clustering.
    """
    fact = warehouse.table("fact_sales")
    months = sorted(
        month for month, writes in fact.partitions().items() if writes > max_writes
    )
    if months:
        fact.stage(fact.read(months)).replace_partitions(months)
    return months


def restate_regions(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Update fact lines to their customer's current region, rewriting only the affected months.

    Returns the line count and revenue per old and new region.
    """
    fact = warehouse.table("fact_sales")
    snapshot = Star({"fact_sales": fact.read(), "dim_customer": customers})
    home_region = CUSTOMER.home_region
    # Customers buy many times a month and files are clustered by them, so distinct drops most rows.
    stored_regions = (
        fact.scan().select("month_key", CUSTOMER.key, "region_key").distinct()
    )
    joined = snapshot.attach(stored_regions, [CUSTOMER], [home_region], aggregated=True)
    stale = (
        joined.where(F.col(home_region) != F.col("region_key"))
        .select("month_key")
        .distinct()
    )
    if months := {row.month_key for row in stale.collect()}:
        lines = snapshot.with_tables(fact_sales=fact.read(months)).lines(home_region)
        restated = lines.withColumn("region_key", F.coalesce(home_region, "region_key"))
        fact.stage(restated).replace_partitions()
    return region_shifts(snapshot)
