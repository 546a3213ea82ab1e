"""Preview the impact of a load, and detect volume anomalies from missed or duplicate loads."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from salesmart.functions.dates import month_key
from salesmart.functions.money import difference, or_zero, total
from salesmart.measures.core import aggregate, roll_up
from salesmart.model.star import DATE, Star
from salesmart.operators.relational import union_with_labels
from salesmart.transforms.facts import find_restated_lines


def preview_merge(fact: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the monthly line counts and revenue that merging `batch` would remove and add.

    This shows, before anything is written, whether a load restates months that Finance has closed.
    """
    is_new, net = F.col("is_new"), F.col("net_amount")
    removed, added = (or_zero(total(F.when(cond, net))) for cond in (~is_new, is_new))
    return (
        union_with_labels(
            {False: find_restated_lines(fact, batch), True: batch}, "is_new"
        )
        .groupBy(month_key().alias("month_key"))
        .agg(
            F.count_if(~is_new).alias("lines_removed"),
            F.count_if(is_new).alias("lines_added"),
            removed.alias("revenue_removed"),
            added.alias("revenue_added"),
            difference(added, removed).alias("revenue_change"),
        )
    )


def find_volume_anomalies(star: Star, **thresholds: float) -> DataFrame:
    """Return the days on which a region's line count is far below or above its baseline.

    A null `region_key` is the company-wide total, which reveals a missed day even if each region's
    volume is too low to show it. Days before a region's first sale are not evaluated.
    """
    keys = ["region_key", "full_date"]
    sales = star.known(DATE).totals(keys, aggregate("line_count"))
    rollup_key = F.explode(F.array_distinct(F.array("region_key", F.lit(None))))
    daily = (
        sales.withColumn("region_key", rollup_key)
        .groupBy(*keys)
        .agg(roll_up("line_count"))
    )
    next_sale = F.lead("full_date").over(
        Window.partitionBy("region_key").orderBy("full_date")
    )
    gap_end = F.coalesce(F.date_sub(next_sale, 1), F.lit(star.calendar.end))
    gap_filled = (
        daily.withColumn("days", F.sequence("full_date", gap_end))
        .select(
            "region_key",
            F.posexplode("days").alias("days_since", "full_date"),
            "line_count",
        )
        .selectExpr(*keys, "if(days_since = 0, line_count, 0) AS line_count")
    )
    return find_anomalous_days(gap_filled, **thresholds)


def find_anomalous_days(
    days: DataFrame, tolerance: float = 4.0, factor: float = 1.5
) -> DataFrame:
    """Find shortfalls and surpluses in a gap-free (region_key, full_date, line_count) series.

    The baseline, `usual_lines`, is the month's median level times the weekday's weight, so it
    tracks seasonality and trend. The level is floored at half the year's mean, so that an entire
    missing month is detected too.

    A day must deviate by more than `tolerance` standard deviations of a count and by more than
    `factor`. These limit false positives in low-volume and high-volume series, respectively.
    """
    actual = F.col("line_count")
    baseline = F.col("usual_lines")

    def region_window(*period: Column) -> WindowSpec:
        """Partition by region and `period`; a partition has at most one row per calendar day."""
        return Window.partitionBy("region_key", *period)

    weekday_mean = F.avg(actual).over(region_window(F.weekday("full_date")))
    level = F.greatest(
        F.percentile(F.try_divide(actual, "weight"), 0.5).over(
            region_window(F.last_day("full_date"))
        ),
        F.avg(actual).over(region_window(F.year("full_date"))) / 2,
    )
    # Anscombe transform: a count's square root has a standard deviation of about 0.5 at any volume.
    z_score = 2 * F.abs(F.sqrt(actual + 0.375) - F.sqrt(baseline + 0.375))
    return (
        days.withColumn(
            "weight", F.try_divide(weekday_mean, F.avg(actual).over(region_window()))
        )
        .select(*days.columns, F.round(level * F.col("weight"), 6).alias("usual_lines"))
        .where(
            (z_score > tolerance)
            & ~actual.between(baseline / factor, baseline * factor)
        )
        .withColumn(
            "finding", F.when(actual < baseline, "shortfall").otherwise("surplus")
        )
    )
