"""Unoptimized reference implementation that evaluates each measure one cell at a time.

A cell is a filter context: a dict mapping each attribute to its set of allowed values.
"""

from calendar import monthrange
from datetime import date, timedelta
from fractions import Fraction
from itertools import product

from tests.support import read_rows

CUSTOMER_ATTRIBUTES = {
    "customer_key",
    "customer_name",
    "industry",
    "segment",
    "customer_region_key",
    "signup_year",
}
REGION_ATTRIBUTES = {"region_key", "continent", "country", "state_or_province"}


def _calendar_row(day: date) -> dict:
    return {
        "date_key": int(day.strftime("%Y%m%d")),
        "full_date": day,
        "day_num_in_month": day.day,
        "week_of_year": day.isocalendar().week,
        "month_num": day.month,
        "quarter": f"Q{(day.month + 2) // 3}",
        "year": day.year,
        "fiscal_year": f"FY{day.year - (day.month < 4)}",
        "is_weekend": day.weekday() > 4,
    }


CALENDAR_ROWS = [
    _calendar_row(date(2023, 1, 1) + timedelta(offset)) for offset in range(1096)
]
DATE = set(CALENDAR_ROWS[0])


def _month_end(day: date) -> date:
    return day.replace(day=monthrange(day.year, day.month)[1])


def _subtract_months(day: date, months: int) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def _filter_rows(rows: list[dict], cell: dict) -> list[dict]:
    for name, values in cell.items():
        rows = [row for row in rows if row.get(name) in values]
    return rows


def _keep_filters(cell: dict, attributes: set) -> dict:
    return {name: values for name, values in cell.items() if name in attributes}


def _remove_filters(cell: dict, attributes: set) -> dict:
    return _keep_filters(cell, set(cell) - attributes)


def _null_safe_subtract(left, right):
    return None if left is None and right is None else (left or 0) - (right or 0)


def _safe_divide(numerator, denominator) -> Fraction | None:
    if numerator is None:
        return None
    return Fraction(numerator) / Fraction(denominator) if denominator else Fraction(0)


def _growth_status(growth: Fraction | None) -> str:
    if growth is None:
        return "No Data"
    return (
        "On Track"
        if growth >= Fraction(1, 10)
        else "Watch" if growth >= 0 else "At Risk"
    )


class MeasureModel:
    def __init__(self, data_dir: str):
        def load_dimension(
            table: str, key: str, region_key_alias: str | None = None
        ) -> dict:
            rows = read_rows(data_dir, table)
            for row in rows if region_key_alias else []:
                row[region_key_alias] = row.pop("region_key")
            return {row[key]: row for row in rows}

        lookups = {
            "date_key": {day["date_key"]: day for day in CALENDAR_ROWS},
            "customer_key": load_dimension(
                "dim_customer", "customer_key", "customer_region_key"
            ),
            "product_key": load_dimension("dim_product", "product_key"),
            "sales_rep_key": load_dimension(
                "dim_sales_rep", "sales_rep_key", "rep_region_key"
            ),
            "region_key": load_dimension("dim_region", "region_key"),
        }
        self.lines = read_rows(data_dir, "fact_sales")
        for line in self.lines:
            for key, lookup in lookups.items():
                line.update(lookup.get(line[key], {}))
        self.customers = [
            {
                **row,
                "region_key": region_key,
                **lookups["region_key"].get(region_key, {}),
            }
            for row in lookups["customer_key"].values()
            for region_key in [row["customer_region_key"]]
        ]
        rep_name_rows = [*lookups["sales_rep_key"].values(), *self.lines]
        self.rep_names = {row.get("rep_name") for row in rep_name_rows}

    def total(self, cell: dict, column: str = "net_amount"):
        values = [
            line[column]
            for line in _filter_rows(self.lines, cell)
            if line[column] is not None
        ]
        return sum(values) if values else None

    def _time_measures(self, cell: dict) -> dict:
        days = {
            day["full_date"]
            for day in _filter_rows(CALENDAR_ROWS, _keep_filters(cell, DATE))
        }
        end = max(days, default=date(1999, 1, 1))

        def revenue_for(period):
            return self.total({**_remove_filters(cell, DATE), "full_date": set(period)})

        def revenue_since(start: date):
            return revenue_for(
                start + timedelta(offset) for offset in range((end - start).days + 1)
            )

        prior_year_days = {_subtract_months(day, 12) for day in days}
        if all(date(2025, 2, day_num) in days for day_num in range(1, 29)):
            prior_year_days.add(date(2024, 2, 29))
        rolling_cutoff = (
            _month_end(_subtract_months(end, 3))
            if end == _month_end(end)
            else _subtract_months(end, 3)
        )
        signup_filters = {
            **_keep_filters(cell, CUSTOMER_ATTRIBUTES | REGION_ATTRIBUTES),
            "signup_year": {end.year},
        }
        return {
            "net_revenue_py": revenue_for(prior_year_days),
            "net_revenue_mtd": revenue_since(end.replace(day=1)),
            "net_revenue_qtd": revenue_since(
                date(end.year, (end.month - 1) // 3 * 3 + 1, 1)
            ),
            "net_revenue_ytd": revenue_since(date(end.year, 1, 1)),
            "rolling_3_month_revenue": revenue_since(rolling_cutoff + timedelta(1)),
            "new_customers_this_year": len(_filter_rows(self.customers, signup_filters))
            or None,
        }

    def _rank(
        self, cell: dict, ignored_attributes: set, attribute: str, members
    ) -> int:
        cell_revenue = self.total(cell) or 0
        peer_revenues = [
            self.total(
                {**_remove_filters(cell, ignored_attributes), attribute: {member}}
            )
            for member in members
        ]
        return 1 + sum((revenue or 0) > cell_revenue for revenue in peer_revenues)

    def _regional_rank(self, cell: dict) -> int | None:
        region_filter = _keep_filters(cell, {"customer_region_key"})
        if "customer_key" in cell:
            matches = _filter_rows(
                self.customers, _keep_filters(cell, {"customer_key"})
            )
            if not matches:
                return None
            region_filter = {"customer_region_key": {matches[0]["customer_region_key"]}}
        peer_keys = [
            row["customer_key"] for row in _filter_rows(self.customers, region_filter)
        ]
        return self._rank(cell, CUSTOMER_ATTRIBUTES, "customer_key", peer_keys)

    def measures(self, cell: dict) -> dict:
        net, gross, discount, cost = (
            self.total(cell, f"{name}_amount")
            for name in ("net", "gross", "discount", "cost")
        )
        order_count = len({line["order_id"] for line in _filter_rows(self.lines, cell)})
        time_measures = self._time_measures(cell)
        growth = _safe_divide(
            _null_safe_subtract(net, time_measures["net_revenue_py"]),
            time_measures["net_revenue_py"],
        )
        values = {
            **time_measures,
            "net_revenue": net,
            "gross_revenue": gross,
            "total_discount": discount,
            "total_cost": cost,
            "gross_margin": _null_safe_subtract(net, cost),
            "gross_margin_pct": _safe_divide(_null_safe_subtract(net, cost), net),
            "discount_pct_of_gross": _safe_divide(discount, gross),
            "order_count": order_count,
            "average_order_value": _safe_divide(net, order_count),
            "net_revenue_yoy_pct": growth,
            "revenue_kpi_status": _growth_status(growth),
            "rep_revenue_rank": self._rank(
                cell, {"rep_name"}, "rep_name", self.rep_names
            ),
            "revenue_rank_within_region": self._regional_rank(cell),
            "pct_of_total_revenue": _safe_divide(
                net, self.total(_remove_filters(cell, CUSTOMER_ATTRIBUTES))
            ),
            "enterprise_segment_revenue": self.total(
                {**cell, "segment": {"Enterprise"}}
            ),
        }
        return {
            name: float(v) if isinstance(v, Fraction) else v
            for name, v in values.items()
        }

    def cells_with_lines(self, group_by: list[str], filters: dict) -> set[tuple]:
        return {
            tuple(line.get(name) for name in group_by)
            for line in _filter_rows(self.lines, filters)
        }

    def cells_with_values(
        self, measure_names: list[str], group_by: list[str], filters: dict
    ) -> set[tuple]:
        """Return the `group_by` value combinations for which any requested measure is non-null."""

        def distinct_values(name: str) -> set:
            rows = self.lines + (self.customers if name in CUSTOMER_ATTRIBUTES else [])
            return set(filters.get(name, [row.get(name) for row in rows]))

        def has_value(group_key: tuple) -> bool:
            results = self.measures(
                {
                    **filters,
                    **{name: {value} for name, value in zip(group_by, group_key)},
                }
            )
            return any(results[name] is not None for name in measure_names)

        return set(filter(has_value, product(*map(distinct_values, group_by))))
