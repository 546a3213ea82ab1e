"""Revenue bridges that break down the change between consecutive calendar years.

Each bridge reconciles with the total change to the cent. The calendar's first year is excluded
because it has no prior year.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.functions.money import difference, or_zero, rounded_quotient, total
from salesmart.model.star import CUSTOMER, DATE, Star
from salesmart.schemas import MONEY_TOTAL

# Decimal overflow limits for revenue times units and for values to be summed, respectively.
_MAX_PRODUCT, _MAX_VALUE = 1e32, 1e20


def _has_prior_year(star: Star) -> Column:
    return F.col("year").between(star.calendar.start.year + 1, star.calendar.end.year)


def customer_revenue_bridge(star: Star) -> DataFrame:
    """Break down the revenue change per year and segment by customer movement.

    A customer's `movement` is 'new' in their first year with sales, 'returned' after an inactive
    year, and 'lost' in the first inactive year. For consecutive years with sales it is 'grown',
    'shrunk' or 'steady'.
    """
    year, revenue = F.col("year"), F.col("revenue")
    yearly_totals = star.known(DATE).totals(
        [CUSTOMER.key, "segment", "year"], or_zero(total("net_amount")).alias("revenue")
    )
    customer_window = Window.partitionBy(CUSTOMER.key).orderBy(year)
    last_active_year = F.lag(year).over(customer_window)
    prior_revenue = F.when(
        last_active_year == year - 1, F.lag(revenue).over(customer_window)
    )
    movement = (
        F.when(last_active_year.isNull(), "new")
        .when(prior_revenue.isNull(), "returned")
        .when(revenue > prior_revenue, "grown")
        .when(revenue < prior_revenue, "shrunk")
        .otherwise("steady")
    )
    churn_year = F.when(
        ~F.lead(year).over(customer_window).eqNullSafe(year + 1), year + 1
    )
    return (
        yearly_totals.withColumns(
            {
                "movement": movement,
                "change": difference(revenue, prior_revenue),
                "lost_in": churn_year,
            }
        )
        .selectExpr(
            "segment", "stack(2, year, movement, change, lost_in, 'lost', -revenue)"
        )
        .toDF("segment", "year", "movement", "change")
        .where(_has_prior_year(star))
        .groupBy("year", "segment", "movement")
        .agg(
            F.count("*").alias("customer_count"),
            total("change").alias("revenue_change"),
        )
    )


def _aggregate_by_product_year(star: Star) -> DataFrame:
    """Return sales totals and the change in revenue and returns for each product and year.

    The `now` and `before` structs hold current- and prior-year units, gross and net. They cover
    lines with a positive quantity and both amounts, and are null if the year has no such lines.
    """
    quantity = F.col("quantity")
    net_amount = F.col("net_amount")
    is_complete_sale = (
        (quantity > 0) & F.isnotnull("gross_amount") & net_amount.isNotNull()
    )
    sales_totals = F.struct(
        F.sum(F.when(is_complete_sale, quantity.cast(DecimalType(19, 0)))).alias(
            "units"
        ),
        total(F.when(is_complete_sale, F.col("gross_amount"))).alias("gross"),
        total(F.when(is_complete_sale, net_amount)).alias("net"),
    )
    product_cols = ["product_key", "category"]
    return (
        star.known(DATE)
        .totals(
            [*product_cols, "year"],
            F.when(F.bool_or(is_complete_sale), sales_totals).alias("sales"),
            total(net_amount).alias("revenue"),
            total(F.when(quantity < 0, net_amount)).alias("returned"),
        )
        .selectExpr(
            *product_cols,
            """stack(2, year, sales, NULL, revenue, returned,
                year + 1, NULL, sales, -revenue, -returned
            ) AS (year, now, before, revenue, returned)""",
        )
        .where(_has_prior_year(star))
        .groupBy(*product_cols, "year")
        .agg(
            F.max("now").alias("now"),
            F.max("before").alias("before"),
            total("revenue").alias("revenue_change"),
            total("returned").alias("returns_effect"),
        )
    )


def price_volume_bridge(star: Star) -> DataFrame:
    """Break down the change in reported revenue per year and category by driver.

    The volume effect is the change in a product's units at its prior-year net unit price. The price
    effect comes from the change in gross unit price, and the discount effect is the remaining
    change in its sales. The range effect covers products sold in only one of the two years, and the
    returns effect covers negative quantities. `other_effect` covers lines without a quantity or
    gross amount, and products whose value at prior-year prices could overflow the decimal type.
    """
    current, prior = F.col("now"), F.col("before")
    max_numerator = (
        F.greatest(F.abs(prior["net"]), F.abs(prior["gross"])).cast("double")
        * current["units"]
    )
    in_range = max_numerator < F.least(F.lit(_MAX_PRODUCT), _MAX_VALUE * prior["units"])

    def revalue_at_prior_price(amount_field: str) -> Column:
        numerator = F.when(in_range, prior[amount_field]) * current["units"]
        return rounded_quotient(numerator, prior["units"], 2).cast(MONEY_TOTAL)

    net_change = difference(current["net"], prior["net"])
    volume_effect = revalue_at_prior_price("net") - prior["net"]
    price_effect = current["gross"] - revalue_at_prior_price("gross")
    effects = {
        "volume_effect": volume_effect,
        "price_effect": price_effect,
        "discount_effect": net_change - volume_effect - price_effect,
        "range_effect": F.when(current.isNull() | prior.isNull(), net_change),
        "returns_effect": F.col("returns_effect"),
    }
    measures = {"revenue_change": F.col("revenue_change"), **effects}
    agg_exprs = [or_zero(total(expr)).alias(name) for name, expr in measures.items()]
    bridge = (
        _aggregate_by_product_year(star).groupBy("year", "category").agg(*agg_exprs)
    )
    return bridge.withColumn(
        "other_effect", F.expr(" - ".join(measures)).cast(MONEY_TOTAL)
    )
