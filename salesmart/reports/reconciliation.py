"""Reconcile the business queries with the dashboard's measures.

The two differ by design on imperfect data: a query drops sales with unknown keys, computes margin
per line and averages over lines, while a measure keeps such sales, subtracts totals and averages
over orders. This report shows where the results differ.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import rounded_quotient
from salesmart.measures import evaluate
from salesmart.measures.core import aggregate
from salesmart.model.star import Star
from salesmart.model.summary import monthly_summary
from salesmart.operators.joins import join_on
from salesmart.operators.relational import union_with_labels
from salesmart.quality.integrity import flag_orphans
from salesmart.reports import questions
from salesmart.schemas import MONEY_TOTAL


def _compare_measures(df: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    query_value, measure_value = (
        F.col(f"{side}_value").cast(MONEY_TOTAL) for side in ("query", "measure")
    )
    return df.select(
        *[
            F.col(name).cast("string").alias(f"label_{n}")
            for n, name in enumerate(label_cols, 1)
        ],
        query_value,
        measure_value,
        query_value.eqNullSafe(measure_value).alias("agrees"),
    )


def _compare(
    join_keys: Sequence[str], value_col: str, query_df: DataFrame, measure_df: DataFrame
) -> DataFrame:
    """Compare `value_col` in each row of `query_df` with the matching row of `measure_df`."""
    query_values = query_df.select(*join_keys, F.col(value_col).alias("query_value"))
    measure_values = measure_df.select(
        *join_keys, F.col(value_col).alias("measure_value")
    )
    return _compare_measures(
        join_on(query_values, measure_values, join_keys, "left", null_safe=True),
        join_keys,
    )


def _compare_order_values(star: Star) -> DataFrame:
    """Compare per-line and per-order averages by segment and category, joining customers once."""
    group_cols = ["segment", "category"]
    has_known_keys = ~(F.col("lacks_customer") | F.col("lacks_product"))
    avg_order_value = rounded_quotient(F.col("net_revenue"), F.col("order_count"), 2)
    averages = star.order_totals(
        flag_orphans(star, *group_cols),
        group_cols,
        F.bool_or(has_known_keys).alias("is_asked"),
        questions.mean_line_value(F.when(has_known_keys, F.col("net_amount"))).alias(
            "query_value"
        ),
        aggregate("net_revenue"),
    ).withColumn("measure_value", avg_order_value)
    return _compare_measures(averages.where("is_asked"), group_cols)


def reconcile_measures(star: Star, fiscal_year: str) -> DataFrame:
    """Return each row of four business queries with the matching measure and an `agrees` flag."""
    country_keys = ["continent", "country"]
    rep_keys = ["rep_name", "title"]
    month_keys = ["year", "month_num"]
    summary = monthly_summary(star, "region_key", "sales_rep_key")
    comparisons = {
        "revenue_margin_by_region": _compare(
            country_keys,
            "gross_margin",
            questions.revenue_margin_by_region(summary, fiscal_year),
            evaluate(
                summary, ["gross_margin"], country_keys, {"fiscal_year": [fiscal_year]}
            ),
        ),
        "top_sales_reps": _compare(
            rep_keys,
            "net_revenue",
            questions.top_sales_reps(summary),
            evaluate(summary, ["net_revenue"], rep_keys),
        ),
        "monthly_revenue_trend": _compare(
            month_keys,
            "monthly_revenue",
            questions.monthly_revenue_trend(summary),
            evaluate(summary, ["net_revenue"], month_keys).toDF(
                *month_keys, "monthly_revenue"
            ),
        ),
        "segment_category_performance": _compare_order_values(star),
    }
    return union_with_labels(comparisons, "question")
