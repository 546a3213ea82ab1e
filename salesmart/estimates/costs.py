"""Estimate the ratio of cost to net revenue, as an alternative to the fact load's fixed ratio."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import to_date_key
from salesmart.model.star import PRODUCT, Star
from salesmart.operators.joins import lookup_join
from salesmart.session import materialize
from salesmart.transforms.facts import DEFAULT_COST_RATIO

# Weight of the prior, as a pseudo-count of order lines per product or category.
_PRIOR_WEIGHT = 1.0


def _actual_cost_ratio() -> Column:
    return F.try_divide(
        F.col("cost_amount").cast("double"), F.col("net_amount").cast("double")
    )


def _shrink_toward_prior(prefix: str, prior: Column) -> Column:
    estimate = (F.col(f"{prefix}_sum") + prior * _PRIOR_WEIGHT) / (
        F.col(f"{prefix}_lines") + _PRIOR_WEIGHT
    )
    return F.coalesce(estimate, prior)


def predict_cost_ratios(star: Star, cutoff: date) -> DataFrame:
    """Predict cost ratios for positive-revenue lines from `cutoff` on, training on earlier lines.

    Each product's mean ratio is shrunk toward its category's, which is shrunk toward the overall
    mean. New and unknown products fall back to the most specific estimate available.
    """
    has_revenue = F.col("net_amount") > 0
    is_training = F.col("date_key") < to_date_key(cutoff)
    clipped_ratio = F.least(F.greatest(_actual_cost_ratio(), F.lit(0.0)), F.lit(1.0))
    product_stats = (
        star.lines()
        .where(has_revenue & is_training & F.col("cost_amount").isNotNull())
        .groupBy("product_key")
        .agg(
            F.sum(clipped_ratio).alias("product_sum"),
            F.count("*").alias("product_lines"),
        )
    )
    dim_product = star.members(PRODUCT).select("product_key", "category")
    products = materialize(
        product_stats.join(dim_product, "product_key", "full"), "product-costs"
    )
    ratio_sum = F.sum("product_sum")
    line_count = F.sum("product_lines")
    global_mean = products.agg(
        F.coalesce(ratio_sum / line_count, F.lit(float(DEFAULT_COST_RATIO)))
    ).first()[0]
    category_stats = products.groupBy("category").agg(
        ratio_sum.alias("category_sum"), line_count.alias("category_lines")
    )
    model = products.join(category_stats, "category", "left").select(
        "product_key",
        _shrink_toward_prior(
            "product", _shrink_toward_prior("category", F.lit(global_mean))
        ).alias("ratio"),
    )

    scoring_lines = star.lines().where(has_revenue & ~is_training)
    return lookup_join(
        scoring_lines, materialize(model, "cost-model"), "product_key", "left"
    ).select(
        "order_id",
        "date_key",
        "product_key",
        "net_amount",
        _actual_cost_ratio().alias("actual_ratio"),
        F.coalesce("ratio", F.lit(global_mean)).alias("predicted_ratio"),
    )
