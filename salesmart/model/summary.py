"""A pre-aggregated star that lets several reports share a single scan of the fact table."""

from pyspark.sql import functions as F

from salesmart.functions.money import total
from salesmart.model.star import Star
from salesmart.session import materialize

_AMOUNT_COLUMNS = ("net_amount", "cost_amount")


def monthly_summary(star: Star, *keys: str) -> Star:
    """Return a star with the filtered fact rows summed by month and `keys`.

    Each row gets a `date_key` within its month. Reports that only sum revenue, cost or margin at
    this grain return the same results as on the original star. Rows with a null amount are grouped
    separately so that line-level margins stay correct.
    """
    valid_date_key = F.when(F.col("year").isNotNull(), F.col("date_key"))
    summary_df = (
        star.lines("year", "month_num")
        .groupBy("year", "month_num", *keys, *map(F.isnull, _AMOUNT_COLUMNS))
        .agg(
            F.min(valid_date_key).alias("date_key"),
            *[total(name).alias(name) for name in _AMOUNT_COLUMNS]
        )
        .select("date_key", *keys, *_AMOUNT_COLUMNS)
    )
    materialized_df = materialize(summary_df, "monthly-sales")
    return Star(star.tables, star.calendar).with_tables(fact_sales=materialized_df)
