"""Data quality metrics for the order feed, and row reconciliation from raw orders to the fact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import difference, or_zero, total
from salesmart.functions.parsing import parse_as, trim
from salesmart.operators.joins import lookup_join
from salesmart.operators.relational import group_by_all_labels
from salesmart.schemas import CLEAN_ORDERS
from salesmart.transforms.staging import get_earliest_per_order, cast_raw_orders

LOAD_OUTCOMES = (
    "duplicate",
    "no_order_id",
    "no_order_date",
    "unknown_customer",
    "unknown_product",
    "loaded",
)


def quality_count_exprs() -> list[Column]:
    """Return count expressions for typed orders: rows, missing keys, null or negative amounts."""
    return [
        F.expr("count(*) AS total_rows"),
        F.expr("count_if(order_id IS NULL) AS missing_order_id"),
        F.expr("count_if(customer_key IS NULL) AS missing_customer_key"),
        F.expr("count_if(net_amount IS NULL OR net_amount < 0) AS invalid_net_amount"),
    ]


def compute_staging_quality(orders: DataFrame) -> DataFrame:
    """Aggregate cleaned orders into one row of `quality_count_exprs`. These never fail a load."""
    return orders.agg(*quality_count_exprs())


def account_for_raw_rows(
    raw: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the raw row count and net amount per outcome; each row gets the first that applies."""
    orders = get_earliest_per_order(
        cast_raw_orders(raw),
        F.count("*").alias("sent"),
        total("net_amount").alias("net_sent"),
    )
    product_keys = products.select("product_key", F.lit(True).alias("has_product"))
    # Pre-aggregate by customer to avoid hot keys in the customer join.
    aggregated = (
        lookup_join(orders, product_keys, "product_key", "left")
        .groupBy(
            "customer_key",
            "has_product",
            F.isnotnull("order_id").alias("has_id"),
            F.isnotnull("order_date").alias("has_date"),
        )
        .agg(
            F.count("*").alias("chosen"),
            total("net_amount").alias("net_chosen"),
            (F.sum("sent") - F.count("*")).alias("displaced"),
            difference(total("net_sent"), total("net_amount")).alias("net_displaced"),
        )
    )
    customer_keys = customers.select("customer_key", F.lit(True).alias("has_customer"))
    outcome = (
        F.when(~F.col("has_id"), "no_order_id")
        .when(~F.col("has_date"), "no_order_date")
        .when(F.isnull("has_customer"), "unknown_customer")
        .when(F.isnull("has_product"), "unknown_product")
        .otherwise("loaded")
    )
    outcome_counts = (
        aggregated.join(customer_keys, "customer_key", "left")
        .withColumn("outcome", outcome)
        .selectExpr(
            "stack(2, outcome, chosen, net_chosen, 'duplicate', displaced, net_displaced)"
            " AS (outcome, row_count, net_amount)"
        )
    )
    return group_by_all_labels(outcome_counts, "outcome", LOAD_OUTCOMES).agg(
        or_zero(F.sum("row_count")).alias("row_count"),
        or_zero(total("net_amount")).alias("net_total"),
    )


def profile_raw_orders(raw: DataFrame) -> DataFrame:
    """Count the null, blank, unparseable, valid, padded and distinct values in each raw column.

    Values are grouped first, so each distinct string is trimmed and parsed only once.
    """
    unpivoted = raw.unpivot([], CLEAN_ORDERS.names, "column_name", "text")
    column, text = F.col("column_name"), F.col("text")
    typed = F.coalesce(
        *[
            F.when(
                column == field.name, parse_as("text", field.dataType).cast("string")
            )
            for field in CLEAN_ORDERS
        ]
    )
    parsed = (
        unpivoted.groupBy("column_name", "text")
        .count()
        .withColumns({"trimmed": trim("text"), "typed": typed})
    )
    checks = {
        "null_count": "text IS NULL",
        "blank_count": "trimmed = ''",
        "invalid_count": "trimmed != '' AND typed IS NULL",
        "valid_count": "typed IS NOT NULL",
        "padded_count": "trimmed != text",
    }
    counts = [
        f"coalesce(sum(if({cond}, count, 0)), 0) AS {name}"
        for name, cond in checks.items()
    ]
    return group_by_all_labels(parsed, "column_name", CLEAN_ORDERS.names).agg(
        *map(F.expr, counts),
        F.count_distinct("typed").alias("distinct_valid"),
        F.max(F.length(text)).cast("long").alias("max_length"),
    )
