"""Base measures aggregated from a cell's fact rows, and measures derived from other measures."""

from collections.abc import Callable, Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import difference, or_zero, ratio, total
from salesmart.model.star import CUSTOMER, REGION, Star

# Minimum year-over-year revenue growth for "On Track". Less is "Watch"; a decline is "At Risk".
ON_TRACK_GROWTH = Decimal("0.10")

# Maps each summed measure to its source column in the fact table.
SUMS = {
    "net_revenue": "net_amount",
    "gross_revenue": "gross_amount",
    "total_discount": "discount_amount",
    "total_cost": "cost_amount",
}
COUNTS = ("order_count", "line_count")
AGGREGATES = (*SUMS, *COUNTS)


def aggregate(name: str) -> Column:
    """Return the aggregate expression over fact rows for one of `AGGREGATES`.

    Unlike in `Star.totals`, `order_count` here uses memory proportional to the number of orders.
    """
    if name == "order_count":
        return F.count_distinct("order_id").alias(name)
    if name == "line_count":
        return F.count("*").alias(name)
    return total(SUMS[name]).alias(name)


def roll_up(name: str) -> Column:
    """Re-aggregate an additive measure that was already computed at a finer grain."""
    return (total(name) if name in SUMS else or_zero(F.sum(name))).alias(name)


def aggregate_cells(
    star: Star, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute `measures`, a subset of `AGGREGATES`, grouped by the attributes in `by`."""
    if "order_count" in measures:
        additive_aggs = [aggregate(name) for name in measures if name != "order_count"]
        return star.totals(by, *additive_aggs, orders=True).select(*by, *measures)
    is_customer_rollup = CUSTOMER.among(by) and set(by) <= {
        *CUSTOMER.attributes,
        *REGION.attributes,
    }
    if not is_customer_rollup or CUSTOMER.key in by:
        return star.totals(by, *map(aggregate, measures))
    # Nearly all of a customer's rows fall in one cell, so pre-aggregate by customer before joining.
    per_customer = star.totals([CUSTOMER.key, *by], *map(aggregate, measures))
    return per_customer.groupBy(*by).agg(*map(roll_up, measures))


def growth(current: Column, prior: Column) -> Column:
    """Return the change relative to `prior`: 0 with no prior revenue, -1 with no current revenue."""
    return ratio(difference(current, prior), prior)


def kpi_status(current: Column, prior: Column) -> Column:
    """Classify growth using decimals and no division, so that 110 vs. 100 is exactly on track."""
    change = difference(current, prior)
    adjusted_change = F.when(prior < 0, -change).otherwise(change)
    return (
        F.when(change.isNull(), "No Data")
        .when(or_zero(prior) == 0, "Watch")
        .when(adjusted_change >= F.abs(prior) * F.lit(ON_TRACK_GROWTH), "On Track")
        .when(adjusted_change >= 0, "Watch")
        .otherwise("At Risk")
    )


# Maps each derived measure to its formula and two input measures.
FORMULAS: dict[str, tuple[Callable[[Column, Column], Column], str, str]] = {
    "gross_margin": (difference, "net_revenue", "total_cost"),
    "gross_margin_pct": (ratio, "gross_margin", "net_revenue"),
    "discount_pct_of_gross": (ratio, "total_discount", "gross_revenue"),
    "average_order_value": (ratio, "net_revenue", "order_count"),
    "net_revenue_yoy_pct": (growth, "net_revenue", "net_revenue_py"),
    "revenue_kpi_status": (kpi_status, "net_revenue", "net_revenue_py"),
    "pct_of_total_revenue": (ratio, "net_revenue", "all_customer_revenue"),
}


def get_base_measures(measures: Iterable[str]) -> list[str]:
    """Recursively resolve `measures` to the distinct base measures they depend on."""
    base_measures = []
    for name in measures:
        base_measures += (
            get_base_measures(FORMULAS[name][1:]) if name in FORMULAS else [name]
        )
    return list(dict.fromkeys(base_measures))


def measure(name: str) -> Column:
    """Build the expression for a measure from its base measure columns."""
    if name not in FORMULAS:
        return F.col(name)
    formula, left, right = FORMULAS[name]
    return formula(measure(left), measure(right)).alias(name)
