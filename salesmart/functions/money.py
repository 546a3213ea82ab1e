"""Exact decimal arithmetic and null handling for measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.schemas import MONEY, MONEY_TOTAL


def to_money(amount: Column) -> Column:
    """Round to cents, half away from zero. Return null on overflow."""
    return amount.try_cast(MONEY)


def extended_price(
    quantity: str = "quantity", unit_price: str = "unit_price"
) -> Column:
    """Multiply quantity by price as decimal(38,2), which no 64-bit quantity can overflow."""
    return F.col(quantity).cast(DecimalType(19, 0)) * F.col(unit_price)


def total(amount: Column | str) -> Column:
    """Sum an amount with a type that is stable under re-aggregation; null if it has no values."""
    return F.sum(amount).cast(MONEY_TOTAL)


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def difference(left: Column, right: Column) -> Column:
    """Return `left - right`, treating a single null operand as 0; null if both are null."""
    return F.coalesce(left - right, left, -right).cast(MONEY_TOTAL)


def ratio(numerator: Column, divisor: Column) -> Column:
    """Divide without rounding: null for a null numerator, else 0 for a null or zero divisor."""
    quotient = numerator.cast("double") / divisor.cast("double")
    return F.when((numerator != 0) & (divisor != 0), quotient).when(
        numerator.isNotNull(), 0.0
    )


def rounded_quotient(numerator: Column, divisor: Column, scale: int) -> Column:
    """Divide totals and round once to `scale` (at most 5) places; null for a zero divisor.

    Spark rounds a quotient of wide decimals to six places, so rounding again can give the wrong
    result near a midpoint. Truncating to `scale + 1` places first avoids this double rounding.
    """
    scale_factor = F.lit(10 ** (scale + 1)).cast(DecimalType(scale + 2, 0))
    scaled = numerator * scale_factor
    truncated = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor)
    return F.round(truncated / scale_factor, scale)
