"""Convert raw order strings to typed, deduplicated orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.functions.parsing import parse_as, parse_integer, trim
from salesmart.operators.relational import keep_first
from salesmart.schemas import CLEAN_ORDERS, ORDER_COLUMNS


def safe_cast_columns(df: DataFrame, schema: StructType = CLEAN_ORDERS) -> DataFrame:
    """Trim and cast the string columns listed in `schema`. Invalid values become null."""
    return df.withColumns(
        {field.name: parse_as(field.name, field.dataType) for field in schema}
    )


def cast_raw_orders(raw: DataFrame) -> DataFrame:
    """Cast raw orders and prepend `order_ref`, the trimmed id string, so '7' and '007' differ."""
    return safe_cast_columns(
        raw.select(trim("order_id").alias("order_ref"), *ORDER_COLUMNS)
    )


def get_earliest_per_order(
    orders: DataFrame, *aggregates: Column, undated_last: bool = False
) -> DataFrame:
    """Return the earliest row per `order_ref`, breaking ties by the smallest remaining values.

    Null dates sort first unless `undated_last` is set, and an order whose selected row has no date
    is excluded from the fact table. Selection depends only on row values, so batches can be
    deduplicated incrementally in any order.
    """
    order_by = [F.col("order_date").isNull()] if undated_last else []
    return keep_first(orders, ["order_ref"], ORDER_COLUMNS, order_by, aggregates)


def clean_orders(raw: DataFrame, undated_last: bool = False) -> DataFrame:
    """Cast and deduplicate orders by id string. Rows with invalid values are kept, with nulls."""
    return get_earliest_per_order(cast_raw_orders(raw), undated_last=undated_last).drop(
        "order_ref"
    )


def quarantine_rejects(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into those with a valid order id and rejected rows with a `reason`."""
    has_valid_id = parse_integer("order_id").isNotNull()
    reason = F.when(trim("order_id") != "", "invalid_order_id").otherwise(
        "missing_order_id"
    )
    return raw.where(has_valid_id), raw.where(~has_valid_id).withColumn(
        "reason", reason
    )
