"""Contiguous reporting calendar and its date dimension."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.dates import to_date_key


@dataclass(frozen=True)
class Calendar:
    """All dates from `start` to `end`, inclusive. Fiscal years are named by their start year."""

    start: date = date(2023, 1, 1)
    end: date = date(2025, 12, 31)
    fiscal_start_month: int = 4

    def __post_init__(self):
        if self.end < self.start:
            raise ValueError("the calendar ends before it starts")
        if not 1 <= self.fiscal_start_month <= 12:
            raise ValueError("the fiscal year must start in a month from 1 to 12")

    @property
    def day_count(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def has_whole_months(self) -> bool:
        return self.start.day == 1 and (self.end + timedelta(days=1)).day == 1

    @property
    def last_fiscal_year(self) -> str:
        return f"FY{self.end.year - (self.end.month < self.fiscal_start_month)}"

    def days(self, spark: SparkSession, blank_row: bool = False) -> DataFrame:
        """Build the date dimension, which is bounded by the calendar and so safe to broadcast.

        `blank_row` adds an all-null row that represents sales outside the calendar range.
        """
        num_days = self.day_count
        date_expr = f"if(id < {num_days}, date_add(DATE '{self.start}', int(id)), NULL) AS full_date"
        fiscal_year_expr = f"year(add_months(full_date, {1 - self.fiscal_start_month}))"
        return (
            spark.range(0, num_days + blank_row, numPartitions=1)
            .selectExpr(date_expr)
            .selectExpr(
                "bigint(date_format(full_date, 'yyyyMMdd')) AS date_key",
                "full_date",
                "date_format(full_date, 'EEEE') AS day_of_week",
                "bigint(weekday(full_date) + 1) AS day_num_in_week",
                "bigint(dayofmonth(full_date)) AS day_num_in_month",
                "bigint(weekofyear(full_date)) AS week_of_year",
                "bigint(month(full_date)) AS month_num",
                "date_format(full_date, 'MMMM') AS month_name",
                "concat('Q', quarter(full_date)) AS quarter",
                "bigint(year(full_date)) AS year",
                f"concat('FY', {fiscal_year_expr}) AS fiscal_year",
                "weekday(full_date) >= 5 AS is_weekend",
            )
        )

    def key_range(self, filters: Mapping[str, Collection]) -> tuple[int, int]:
        """Return `date_key` bounds covering all dates that match `filters`, for scan pruning."""
        min_key = to_date_key(self.start)
        max_key = to_date_key(self.end)
        for attribute in filters.keys() & {"year", "fiscal_year", "full_date"}:
            key_ranges = [
                self._key_span(attribute, value)
                for value in filters[attribute]
                if value
            ]
            if key_ranges:
                min_key = max(min_key, min(low for low, _ in key_ranges))
                max_key = min(max_key, max(high for _, high in key_ranges))
        return min_key, max_key

    def _key_span(self, attribute: str, value) -> tuple[int, int]:
        if attribute == "full_date":
            date_key = to_date_key(date.fromisoformat(str(value)))
            return date_key, date_key
        start_month = self.fiscal_start_month if attribute == "fiscal_year" else 1
        min_key = int(str(value).removeprefix("FY")) * 10_000 + start_month * 100
        return min_key, min_key + 9_999
