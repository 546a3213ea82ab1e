"""Audit of the SCD Type 2 customer history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.transforms.history import OPEN_END_DATE


def audit_customer_history(history: DataFrame) -> DataFrame:
    """Return one row per customer and issue, with its number of `occurrences`.

    The issues are 'no_current', 'several_current', 'reversed' dates, a 'flag_mismatch' between
    `is_current` and the open end date, and a 'gap' or 'overlap' with versions that start earlier.
    Zero-length versions, caused by two changes in one day, are valid.

    Versions are aggregated to one row per start date before sorting: among those with the same
    start date, all but one count as overlaps, regardless of their order.
    """
    start = F.col("valid_from")
    end = F.col("valid_to")
    is_current = F.col("is_current")
    by_start_date = history.groupBy("customer_key", "valid_from").agg(
        F.count_if(is_current).alias("current"),
        F.count_if(end < start).alias("reversed"),
        F.count_if(is_current != (end == F.lit(OPEN_END_DATE))).alias("flag_mismatch"),
        F.count_if(start < end).alias("starting"),
        F.max(F.when(start < end, end)).alias("reach"),
    )
    prior_window = (
        Window.partitionBy("customer_key")
        .orderBy("valid_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_count = F.col("starting")
    covered_to = F.col("covered_to")
    current_count = F.sum("current")
    issues = {
        "no_current": (current_count == 0).cast("long"),
        "several_current": F.when(current_count > 1, current_count),
        "reversed": F.sum("reversed"),
        "flag_mismatch": F.sum("flag_mismatch"),
        "gap": F.count_if(start > covered_to),
        "overlap": F.count_if(start < covered_to)
        + F.sum(F.greatest(start_count - 1, F.lit(0))),
    }
    return (
        by_start_date.withColumn(
            "covered_to", F.when(start_count > 0, F.max("reach").over(prior_window))
        )
        .groupBy("customer_key")
        .agg(*[count.alias(issue) for issue, count in issues.items()])
        .unpivot("customer_key", list(issues), "issue", "occurrences")
        .where("occurrences > 0")
    )
