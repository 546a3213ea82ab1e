"""Time intelligence measures: a cell's revenue with its date filter replaced by another period.

Dates are bucketed into numbered slots: months if the report never needs day grain, otherwise days.
A small bridge table, built from the calendar alone, maps slots to the cells and measures they
contribute to. Joining it to revenue per slot computes all time measures at once and, unlike a
row-based `lag`, handles gaps, month ends and leap days correctly.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import subtract_months
from salesmart.functions.money import difference, or_zero, total
from salesmart.measures.core import roll_up
from salesmart.measures.scope import ReportScope
from salesmart.model.calendar import Calendar
from salesmart.model.star import DATE, apply_filters
from salesmart.session import shuffle_partitions

# Start date functions for the periods that end on a cell's last calendar day.
_PERIOD_STARTS = {
    "net_revenue_mtd": lambda end: F.trunc(end, "month"),
    "net_revenue_qtd": lambda end: F.trunc(end, "quarter"),
    "net_revenue_ytd": lambda end: F.trunc(end, "year"),
    "rolling_3_month_revenue": lambda end: F.date_add(subtract_months(end, 3), 1),
}
PERIOD_MEASURES = ("net_revenue_py", *_PERIOD_STARTS)

_MONTH_GRAIN_ATTRIBUTES = {"year", "fiscal_year", "quarter", "month_num", "month_name"}
_DAY_GRAIN_ATTRIBUTES = {"date_key", "full_date", "day_num_in_month"}
_DAYS_IN_THREE_MONTHS = (89, 90, 91, 92)


@dataclass(frozen=True)
class Slots:
    """Calendar months or days, indexed from 0. Sales with no calendar date use slot `outside`."""

    calendar: Calendar
    monthly: bool

    @classmethod
    def for_report(cls, calendar: Calendar, attributes: Iterable[str]) -> "Slots":
        """Choose the coarsest slots that support a report grouped or sliced by `attributes`."""
        monthly = _MONTH_GRAIN_ATTRIBUTES.issuperset(DATE.among(attributes))
        return cls(calendar, monthly and calendar.has_whole_months)

    @property
    def attributes(self) -> list[str]:
        """The calendar attributes that identify a slot."""
        return ["year", "month_num"] if self.monthly else ["full_date"]

    @property
    def outside(self) -> int:
        end = self.calendar.end
        return (
            self._month(end.year, end.month) + 1
            if self.monthly
            else self.calendar.day_count
        )

    def of_day(self, day: Column) -> Column:
        """Return the slot index for a date; negative for dates before the calendar starts."""
        if self.monthly:
            return self._month(F.year(day), F.month(day))
        return F.datediff(day, F.lit(self.calendar.start))

    def of_row(self) -> Column:
        """Return the slot index computed from a row's `attributes` columns."""
        if self.monthly:
            slot = self._month(F.col("year"), F.col("month_num")).cast("int")
        else:
            slot = self.of_day(F.col("full_date"))
        return F.coalesce(slot, F.lit(self.outside))

    def _month(self, year, month):
        start = self.calendar.start
        return year * 12 + month - (start.year * 12 + start.month)


def period_revenue(
    scope: ReportScope, slots: Slots, measures: Sequence[str]
) -> DataFrame:
    """Compute the given time measures per cell, including cells with no sales of their own.

    `measures` may include 'net_revenue', whose period is the cell's own dates.
    """
    group_cols = scope.by_except(DATE.attributes)
    series = scope.rows(ignoring=DATE.attributes).select(
        *group_cols, slots.of_row().alias("slot"), "net_revenue"
    )
    if group_cols:
        # The last shuffle runs before rows fan out into periods, so fix the partition count to stop
        # AQE from coalescing partitions that look small. Each group has few rows per slot.
        series = series.repartition(
            shuffle_partitions(series.sparkSession), *group_cols
        )

    # At day grain, each sale would fan out into hundreds of periods. Use running totals instead,
    # and have each cell take the value on its last day.
    is_day_grain = not _DAY_GRAIN_ATTRIBUTES.isdisjoint(scope.by)
    running_measures = [
        name for name in measures if is_day_grain and name in _PERIOD_STARTS
    ]
    if running_measures:
        series = _add_running_totals(
            _fill_missing_days(series, group_cols, slots),
            group_cols,
            slots,
            running_measures,
        )

    def aggregate_period(name: str) -> Column:
        amount = F.col(name if name in running_measures else "net_revenue")
        return total(F.when(F.col(f"in_{name}"), amount)).alias(name)

    bridge = _build_period_bridge(scope, slots, measures, running_measures)
    return (
        series.join(F.broadcast(bridge), "slot")
        .groupBy(*scope.by)
        .agg(*map(aggregate_period, measures))
    )


def _build_period_bridge(
    scope: ReportScope,
    slots: Slots,
    measures: Sequence[str],
    running_measures: Sequence[str],
) -> DataFrame:
    """Build one row per calendar cell and contributing slot, with an `in_<name>` flag per measure."""
    date_cols = DATE.among(scope.by)
    day = F.col("full_date")
    days = slots.calendar.days(scope.star.spark, blank_row=True)
    for filters in (scope.star.filters, scope.filters):
        days = apply_filters(days, filters, DATE.attributes)
    days_in_cell = F.count("*").over(Window.partitionBy(*date_cols, F.last_day(day)))
    days = days.withColumn("whole_month", days_in_cell == F.dayofmonth(F.last_day(day)))

    def collect_slots(name: str) -> Column:
        if name == "net_revenue":
            return F.collect_set(slots.of_row())
        if name == "net_revenue_py":
            # Compare a full month with the full month a year earlier, including 29 February.
            month_end = F.when(F.col("whole_month"), subtract_months(day, 12))
            prior_year_dates = F.add_months(day, -12), month_end
            return F.array_union(
                *[F.collect_set(slots.of_day(date)) for date in prior_year_dates]
            )
        end = F.max(day)
        start = end if name in running_measures else _PERIOD_STARTS[name](end)
        return F.coalesce(F.sequence(slots.of_day(start), slots.of_day(end)), F.array())

    flags = [
        F.array_contains(name, F.col("slot")).alias(f"in_{name}") for name in measures
    ]
    return (
        days.groupBy(*date_cols)
        .agg(*[collect_slots(name).alias(name) for name in measures])
        .withColumn("slot", F.explode(F.array_distinct(F.concat(*measures))))
        .select(*date_cols, "slot", *flags)
    )


def _fill_missing_days(
    series: DataFrame, group_cols: Sequence[str], slots: Slots
) -> DataFrame:
    """Return one row per group and day from its first sale onward; filled days have null revenue."""
    next_sale_slot = F.lead("slot").over(
        Window.partitionBy(*group_cols).orderBy("slot")
    )
    return (
        series.groupBy(*group_cols, "slot")
        .agg(roll_up("net_revenue"))
        .withColumn(
            "days",
            F.sequence("slot", F.coalesce(next_sale_slot - 1, F.lit(slots.outside))),
        )
        .select(
            *group_cols, "net_revenue", F.posexplode("days").alias("idle_days", "slot")
        )
        .withColumn(
            "net_revenue", F.when(F.col("idle_days") == 0, F.col("net_revenue"))
        )
    )


def _add_running_totals(
    daily_revenue: DataFrame,
    group_cols: Sequence[str],
    slots: Slots,
    measures: Sequence[str],
) -> DataFrame:
    """Add each measure's revenue for the period ending on each day. The input must have no gaps."""
    day = F.date_add(F.lit(slots.calendar.start), "slot")
    window = Window.partitionBy(*group_cols).orderBy("slot")
    cumulative = F.struct(
        F.sum("net_revenue").over(window).alias("revenue"),
        F.count("net_revenue").over(window).alias("sale_days"),
    )

    def compute_revenue(name: str) -> Column:
        start = _PERIOD_STARTS[name](day)
        if name != "rolling_3_month_revenue":
            return F.sum("net_revenue").over(
                Window.partitionBy(*group_cols, start).orderBy("slot")
            )
        current = F.col("so_far")
        period_days = F.datediff(day, start) + 1
        lagged = F.coalesce(
            *[
                F.when(period_days == n, F.lag(current, n).over(window))
                for n in _DAYS_IN_THREE_MONTHS
            ]
        )
        has_sales = current["sale_days"] > or_zero(lagged["sale_days"])
        return F.when(has_sales, difference(current["revenue"], lagged["revenue"]))

    return daily_revenue.withColumn("so_far", cumulative).withColumns(
        {name: compute_revenue(name) for name in measures}
    )
