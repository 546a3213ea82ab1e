"""Approximate aggregates with error bounds, using fixed-size sketches to avoid shuffling rows."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import to_money, total
from salesmart.measures.core import aggregate
from salesmart.model.star import DATE, Star

# 2^14 HyperLogLog buckets: 8 KB per sketch and a standard error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a normalized rank error below 0.14% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 2_048
# Keeps the error in a frequent customer's count below 0.1% of the region's lines.
_TRACKED_CUSTOMERS = 4_096

_CENT = Decimal("0.01")


def monthly_sketches(star: Star) -> DataFrame:
    """Compute the line count and HLL sketches of orders and customers per calendar month."""
    return star.known(DATE).totals(
        ["year", "month_num"],
        aggregate("line_count"),
        F.hll_sketch_agg("order_id", _DISTINCT_SKETCH_BITS).alias("orders"),
        F.hll_sketch_agg("customer_key", _DISTINCT_SKETCH_BITS).alias("customers"),
    )


def rollup_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Roll up sketches to distinct orders and customers per month (depth 2), year and all time."""
    periods = sketches.rollup("year", "month_num").agg(
        (2 - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )
    return periods.select("depth", *periods.drop("depth").columns)


def line_value_quantiles(star: Star) -> DataFrame:
    """Compute the mean and approximate p50, p90 and p99 of line revenue by segment and category.

    The sketch stores integer cents, not doubles, so each quantile is exactly an observed amount.
    """
    cents = (F.col("net_amount") * 100).cast("long")
    stats = star.where("net_amount IS NOT NULL").totals(
        ["segment", "category"],
        aggregate("line_count"),
        (total("net_amount").cast("double") / F.count("*")).alias("mean_value"),
        F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )

    def get_quantile(rank: float) -> Column:
        return to_money(
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)) * F.lit(_CENT)
        )

    ranks = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return stats.withColumns({name: get_quantile(q) for name, q in ranks.items()}).drop(
        "sketch"
    )


def frequent_customers(star: Star) -> DataFrame:
    """Find heavy hitters: customers with an estimated 1.5% or more of a region's lines.

    The result includes every customer with a true share of at least 2%, and none below 1%.
    """
    regions = star.totals(
        ["region_key"],
        F.count("*").alias("region_lines"),
        # At most 100 customers can each have a 1% share.
        F.expr(f"approx_top_k(customer_key, 100, {_TRACKED_CUSTOMERS})").alias(
            "leaders"
        ),
    )
    top_customers = regions.selectExpr(
        "*", "inline(leaders) AS (customer_key, approx_lines)"
    )
    return top_customers.where("approx_lines >= 0.015 * region_lines").select(
        "region_key", "customer_key", "region_lines", "approx_lines"
    )
