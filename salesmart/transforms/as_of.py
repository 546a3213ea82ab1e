"""Point-in-time join of each sale to the customer version valid on the sale date."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.model.calendar import Calendar
from salesmart.operators.joins import find_hot_join_keys, lookup_join


def build_customer_timeline(
    history: DataFrame, calendar: Calendar, attributes: Sequence[str]
) -> DataFrame:
    """Return history within the calendar as non-overlapping intervals (`start`, `stop`, `version`).

    Where versions overlap, the highest `customer_sk` takes precedence. Versions with equal bounds
    are deduplicated first, so the work per customer is bounded by the calendar length regardless
    of the number of versions.
    """
    end_exclusive = calendar.end + timedelta(days=1)
    intervals = (
        history.select(
            "customer_key",
            F.greatest("valid_from", F.lit(calendar.start)).alias("start"),
            F.least("valid_to", F.lit(end_exclusive)).alias("stop"),
            F.struct("customer_sk", *attributes).alias("version"),
        )
        .where("start < stop")
        .groupBy("customer_key", "start", "stop")
        .agg(F.max("version").alias("version"))
    )

    # Drop intervals fully covered by a later version with the same start, as they never apply.
    longest_first_window = Window.partitionBy("customer_key", "start").orderBy(
        F.desc("stop")
    )
    intervals = (
        intervals.repartition("customer_key")
        .withColumn("latest", F.max("version.customer_sk").over(longest_first_window))
        .where("version.customer_sk = latest")
    )

    # Split each interval wherever another starts or stops, so segments are identical or disjoint.
    customer_window = Window.partitionBy("customer_key")
    bounds = F.array_union(
        *[F.collect_set(name).over(customer_window) for name in ("start", "stop")]
    )
    split_points = F.filter(
        "bounds", lambda day: day.between(F.col("start"), F.col("stop"))
    )
    segments = (
        intervals.withColumn("bounds", bounds)
        .select("customer_key", "version", F.sort_array(split_points).alias("cuts"))
        .selectExpr(
            "customer_key",
            "version",
            "inline(arrays_zip(cuts, slice(cuts, 2, size(cuts)))) AS (start, stop)",
        )
        .where("stop IS NOT NULL")
        .groupBy("customer_key", "start", "stop")
        .agg(F.max("version").alias("version"))
    )

    # Merge adjacent segments that resolve to the same version.
    timeline_window = customer_window.orderBy("start")
    version_changed = F.col("version.customer_sk") != F.lag("version.customer_sk").over(
        timeline_window
    )
    return (
        segments.withColumn("takes_over", version_changed)
        .withColumn("period", F.count_if("takes_over").over(timeline_window))
        .groupBy("customer_key", "period", "version")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("period")
    )


def join_as_of(
    lines: DataFrame, history: DataFrame, calendar: Calendar, attributes: Sequence[str]
) -> DataFrame:
    """Add `version`, a struct of `customer_sk` and `attributes` as of each line's `full_date`.

    Overlaps are resolved on the history side, so a line matches at most once and the fact rows need
    no deduplication. Lines with no date or no valid version are kept, with a null `version`.
    """
    timeline = build_customer_timeline(history, calendar, attributes)
    hot_keys = find_hot_join_keys(lines, timeline, ["customer_key"])

    def to_month_bucket(day: Column) -> Column:
        """Bucket hot keys by month, so their lines are compared only to that month's intervals."""
        return F.when(hot_keys.is_hot(), F.year(day) * 12 + F.month(day)).otherwise(0)

    month_buckets = F.sequence(
        to_month_bucket(F.col("start")), to_month_bucket(F.date_sub("stop", 1))
    )
    return lookup_join(
        lines.withColumn("_month", to_month_bucket(F.col("full_date"))),
        timeline.withColumn("_month", F.explode(month_buckets)),
        ["customer_key", "_month"],
        "left",
        where=F.expr("start <= full_date AND full_date < stop"),
        hot=hot_keys,
    ).drop("_month", "start", "stop")
