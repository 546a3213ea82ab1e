"""Build sales fact rows from cleaned orders, or price them from list prices and rates."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import date_key
from salesmart.functions.money import extended_price, to_money
from salesmart.operators.joins import lookup_join
from salesmart.schemas import FACT_SALES

# The export has no cost data, so the load estimates cost as this fraction of net revenue.
DEFAULT_COST_RATIO = Decimal("0.45")


def drop_missing_keys(
    orders: DataFrame, columns: Sequence[str] = ("order_id", "order_date")
) -> DataFrame:
    """Drop orders with a null in any of `columns`."""
    return orders.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def resolve_keys(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Keep orders with a matching product and customer, and add the customer's `region_key`."""
    matched = lookup_join(
        orders, products.select("product_key"), "product_key", "left_semi"
    )
    return lookup_join(
        matched, customers.select("customer_key", "region_key"), "customer_key"
    )


def derive_amounts(
    orders: DataFrame, cost_ratio: Decimal = DEFAULT_COST_RATIO
) -> DataFrame:
    """Add `date_key`, the gross amount, and the discount and cost derived from the invoiced net."""
    gross, net = extended_price(), F.col("net_amount")
    return orders.withColumns(
        {
            "date_key": date_key("order_date"),
            "gross_amount": to_money(gross),
            "discount_amount": to_money(gross - net),
            "cost_amount": to_money(net * F.lit(cost_ratio)),
        }
    )


def build_fact_sales(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    cost_ratio: Decimal = DEFAULT_COST_RATIO,
) -> DataFrame:
    """Build one fact row per cleaned order with an id, a date, and a known customer and product."""
    resolved = resolve_keys(drop_missing_keys(orders), customers, products)
    return derive_amounts(resolved, cost_ratio).select(FACT_SALES.names)


def find_restated_lines(fact: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the existing fact rows whose `order_id` also appears in `batch`.

    Order ids increase over time, so filtering on the batch's id range skips most older files.
    """
    min_id, max_id = batch.agg(F.min("order_id"), F.max("order_id")).first()
    in_range = fact.where(F.col("order_id").between(min_id, max_id))
    return lookup_join(
        in_range, batch.select("order_id").distinct(), "order_id", "left_semi"
    )


def price_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Price the lines of known products from the list price, discount rate and cost rate.

    Each amount is rounded to cents before the next uses it, so gross minus discount equals net.
    """
    prices = products.select(
        "product_key", F.col("unit_list_price").alias("unit_price")
    )
    return (
        lookup_join(lines, prices, "product_key")
        .withColumn("gross_amount", to_money(extended_price()))
        .withColumn(
            "discount_amount", to_money(F.col("gross_amount") * F.col("discount_rate"))
        )
        .withColumn(
            "net_amount", to_money(F.col("gross_amount") - F.col("discount_amount"))
        )
        .withColumn("cost_amount", to_money(F.col("net_amount") * F.col("cost_rate")))
        .drop("discount_rate", "cost_rate")
    )
