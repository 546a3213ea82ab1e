"""Streaming jobs that load orders from export files into the fact table.

Late data is always accepted, so there is no watermark. The stored tables are the only state.

Deduplication depends only on row values, so partial results can be merged in any grouping. Each
batch therefore appends only its own deduplicated rows. Duplicates across batches are resolved on
read and when a block's writes are compacted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.dates import date_key
from salesmart.operators.joins import lookup_join
from salesmart.operators.relational import union_with_labels
from salesmart.plans.facts import count_orphans, replace_orders
from salesmart.quality.integrity import raise_on_violations
from salesmart.schemas import ORDER_COLUMNS
from salesmart.session import materialize, run_concurrently
from salesmart.sources.exports import read_raw_orders, watch_export_files
from salesmart.sources.tables import Table
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.runner import MicroBatch, start_stream
from salesmart.transforms.facts import build_fact_sales
from salesmart.transforms.staging import get_earliest_per_order, cast_raw_orders


def stream_export_files(
    warehouse: Warehouse, folder: str, every: str | None = None, **limits: int
) -> StreamingQuery:
    """Append the records of each export file that lands in `folder` to raw staging exactly once.

    `limits` are passed to `watch_export_files`.
    """
    staging = warehouse.table("stg_orders_raw")

    def append_batch(batch: MicroBatch) -> None:
        if not batch.is_in(staging):
            paths = [row.path for row in batch.rows.collect()]
            staging.append(read_raw_orders(warehouse.spark, paths), **batch.marks)
            staging.compact()

    files = watch_export_files(warehouse.spark, folder, **limits)
    return start_stream(warehouse, "export_files", files, append_batch, every)


def _deduplicate_orders(contenders: DataFrame) -> DataFrame:
    return get_earliest_per_order(contenders, F.sum("times_seen").alias("times_seen"))


def _deduplicate_raw_batch(raw: DataFrame) -> DataFrame:
    return _deduplicate_orders(cast_raw_orders(raw).withColumn("times_seen", F.lit(1)))


def _update_order_state(
    state_table: Table, deduplicated: DataFrame, batch: MicroBatch
) -> None:
    state_table.append(deduplicated, **batch.marks)
    state_table.compact(_deduplicate_orders)


def read_tracked_orders(warehouse: Warehouse) -> DataFrame:
    """Return the cleaned orders for all raw rows that `stream_clean_orders` has received."""
    return _deduplicate_orders(warehouse.read("stg_orders_tracked"))


def stream_clean_orders(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each batch into `stg_orders_tracked`, which `read_tracked_orders` reads."""
    state_table = warehouse.table("stg_orders_tracked")

    def upsert_batch(batch: MicroBatch) -> None:
        if not batch.is_in(state_table):
            _update_order_state(state_table, _deduplicate_raw_batch(batch.rows), batch)

    return start_stream(warehouse, "clean_orders", raw, upsert_batch, every)


def _get_order_changes(state_table: Table, incoming: DataFrame) -> DataFrame:
    """Return the deduplicated `before` and `after` rows per `order_ref` of the incoming ids."""
    stored = state_table.read(state_table.layout.partitions_of(incoming))
    matched = lookup_join(
        stored, incoming.select("order_id").distinct(), "order_id", "left_semi"
    )
    row = F.struct(*ORDER_COLUMNS)
    return (
        union_with_labels({True: matched, False: incoming}, "is_stored")
        .groupBy("order_id", "order_ref")
        .agg(
            F.min(F.when(F.col("is_stored"), row)).alias("before"),
            F.min(row).alias("after"),
        )
    )


def stream_fact_load(
    warehouse: Warehouse,
    raw: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the fact table to match a full build from all raw rows received so far.

    Every order's deduplicated row is stored in `stg_fact_orders`, even if it does not qualify for
    the fact table, because later rows must still be deduplicated against it. That table also gives
    the month partition of each order, so no other month is scanned. Resent rows and discarded
    duplicates leave the fact table unchanged, new orders append files, and within a month only the
    writes that contain a superseded line are rewritten. This stream must be the fact table's only
    writer.
    """
    state_table = warehouse.table("stg_fact_orders")
    fact = warehouse.table("fact_sales")

    def update_fact(incoming: DataFrame, commit_metadata: dict) -> None:
        order_changes = materialize(
            _get_order_changes(state_table, incoming), "order-contests"
        )
        changed_ids = (
            order_changes.where("NOT before <=> after").select("order_id").distinct()
        )
        if changed_ids.isEmpty():
            return
        affected = lookup_join(order_changes, changed_ids, "order_id", "left_semi")
        fact_rows = build_fact_sales(affected.select("after.*"), customers, products)
        fact_rows = materialize(fact_rows, "changed-lines")
        previous_keys = affected.select(
            "order_id", date_key("before.order_date").alias("date_key")
        )
        superseded = previous_keys.where("date_key IS NOT NULL")
        months, _ = run_concurrently(
            warehouse.spark,
            lambda: fact.layout.partitions_of(superseded),
            lambda: raise_on_violations(count_orphans(fact_rows, customers, products)),
        )
        replace_orders(warehouse, superseded, months, fact_rows, **commit_metadata)
        fact.compact()

    def upsert_batch(batch: MicroBatch) -> None:
        if batch.is_in(state_table):
            return
        # A row with an unparseable id can neither enter the fact table nor supersede a row in it.
        incoming = materialize(
            _deduplicate_raw_batch(batch.rows).dropna(subset="order_id"), "arrivals"
        )
        # Commit the order state last, so that a retry can still identify the superseded rows.
        if not batch.is_in(fact):
            update_fact(incoming, batch.marks)
        _update_order_state(state_table, incoming, batch)

    return start_stream(warehouse, "fact_load", raw, upsert_batch, every)
