"""Tests for growth reports and load monitoring, using hand-calculated expected results."""

from datetime import date, timedelta

import numpy as np
import pytest

from salesmart.functions.dates import to_date_key
from salesmart.measures import evaluate
from salesmart.model.calendar import Calendar
from salesmart.model.star import Star
from salesmart.quality.loads import (
    find_volume_anomalies,
    preview_merge,
    find_anomalous_days,
)
from salesmart.reports.customers import overdue_customers
from salesmart.reports.growth import customer_revenue_bridge, price_volume_bridge
from salesmart.reports.rankings import customer_abc_classes
from salesmart.schemas import DIM_CUSTOMER, DIM_PRODUCT, DIM_REGION, FACT_SALES
from tests.support import create_df, collect_tuples


@pytest.fixture
def star_of(spark):
    """Return a factory that builds a star schema from fact `rows` and space-separated `columns`."""

    def build_star(
        columns: str, rows: list[tuple], calendar: Calendar = Calendar()
    ) -> Star:
        fact_rows = [dict(zip(columns.split(), row)) for row in rows]
        tables = {
            "fact_sales": create_df(spark, FACT_SALES, fact_rows),
            "dim_customer": create_df(
                spark, DIM_CUSTOMER, [(key,) for key in range(1, 10)]
            ),
            "dim_product": create_df(spark, DIM_PRODUCT, []),
            "dim_region": create_df(spark, DIM_REGION, [(1,)]),
        }
        return Star(tables, calendar)

    return build_star


def test_abc_classes_use_cumulative_share_and_keep_ties_together(star_of):
    revenue = {1: 70, 2: 10, 3: 10, 4: 5, 5: 3, 6: 2, 7: -9, 99: 500}
    classes_df = customer_abc_classes(
        star_of("customer_key net_amount", list(revenue.items()))
    )
    assert sorted(collect_tuples(classes_df.drop("net_revenue"))) == [
        (1, 0.7, "A"),
        (2, 0.9, "A"),
        (3, 0.9, "A"),
        (4, 0.95, "B"),
        (5, 0.98, "C"),
        (6, 1.0, "C"),
    ]


def test_customer_inactive_for_a_year_is_classified_lost_then_returned(star_of):
    sales = [(1, 20230101, 10), (1, 20250101, 7), (2, 20240101, 5), (2, 20250101, 3)]
    bridge_df = customer_revenue_bridge(
        star_of("customer_key date_key net_amount", sales)
    )
    assert sorted(
        collect_tuples(bridge_df.select("year", "movement", "revenue_change"))
    ) == [
        (2024, "lost", -10),
        (2024, "new", 5),
        (2025, "returned", 7),
        (2025, "shrunk", -2),
    ]


def test_price_volume_effects_sum_to_revenue_change(star_of):
    sales = [
        (1, 20240101, 10, 100, 90),
        (1, 20250101, 20, 220, 176),
        (2, 20250101, 1, 5, 5),
    ]
    sales += [
        (1, 20240102, -1, -10, -9),
        (1, 20250102, None, 30, 30),
        (3, 20240102, 2, None, 4),
    ]
    star = star_of("product_key date_key quantity gross_amount net_amount", sales)
    bridge_df = price_volume_bridge(star).where("year = 2025").drop("year", "category")
    assert bridge_df.first().asDict() == {
        "revenue_change": 126,
        "volume_effect": 90,
        "price_effect": 20,
        "discount_effect": -24,
        "range_effect": 5,
        "returns_effect": 9,
        "other_effect": 26,
    }


def test_price_volume_bridge_reconciles_with_reported_category_revenue(odd):
    filters = {"year": [2024, 2025]}
    report_df = evaluate(
        Star(odd), ["net_revenue", "net_revenue_py"], ["year", "category"], filters
    )
    expected_changes = {
        row[:2]: (row[2] or 0) - (row[3] or 0) for row in collect_tuples(report_df)
    }
    bridge_rows = collect_tuples(price_volume_bridge(Star(odd)))
    assert {row[:2]: row[2] for row in bridge_rows} == expected_changes
    assert {row[:2]: sum(row[3:]) for row in bridge_rows} == expected_changes


def test_extreme_quantity_is_attributed_to_other_effect(star_of):
    sales = [(1, 20240101, 1, 10**15, 10**15), (1, 20250101, 2**63 - 1, 1, 1)]
    star = star_of("product_key date_key quantity gross_amount net_amount", sales)
    bridge_row = price_volume_bridge(star).where("year = 2025").first()
    assert bridge_row.revenue_change == bridge_row.other_effect == 1 - 10**15


def test_customer_is_overdue_only_after_exceeding_longest_purchase_gap(star_of):
    purchase_dates = {1: [20250101, 20250110], 2: [20250101, 20250111, 20250301]}
    sales = [
        (customer, date_key, 1)
        for customer in purchase_dates
        for date_key in purchase_dates[customer]
    ]
    star = star_of("customer_key date_key net_amount", sales)
    overdue_df = overdue_customers(star, date(2025, 1, 21), min_purchase_days=2)
    assert collect_tuples(overdue_df.select("customer_key", "longest_pause_days")) == [
        (1, 9)
    ]


def test_flags_missing_and_duplicate_loads_but_not_low_volume_weekends(star_of):
    calendar = Calendar(date(2024, 1, 1), date(2024, 3, 31))
    days = [calendar.start + timedelta(offset) for offset in range(calendar.day_count)]
    missing_day = date(2024, 3, 5)
    duplicated_day = date(2024, 3, 12)
    line_counts = {day: 5 if day.weekday() > 4 else 40 for day in days} | {
        missing_day: 0,
        duplicated_day: 80,
    }
    sales = [(1, to_date_key(day)) for day in days for _ in range(line_counts[day])]
    anomalies_df = find_volume_anomalies(
        star_of("region_key date_key", sales, calendar)
    )
    expected = [
        (missing_day, 0, 40.0, "shortfall"),
        (duplicated_day, 80, 40.0, "surplus"),
    ]
    assert set(collect_tuples(anomalies_df)) == {
        (region, *anomaly) for region in (1, None) for anomaly in expected
    }


@pytest.mark.parametrize("volume", [5, 500, 50_000])
def test_detects_anomalies_despite_seasonality_and_trend_at_any_volume(spark, volume):
    days = [
        Calendar.start + timedelta(offset) for offset in range(Calendar().day_count)
    ]
    weekday_factors = [1.2, 1.3, 1.3, 1.2, 1.1, 0.5, 0.4]
    month_factors = [0.7, 0.8, 1.1, 0.9, 1, 1.2, 0.8, 0.7, 1.1, 1, 1.2, 1.5]
    seasonality = [
        weekday_factors[day.weekday()] * month_factors[day.month - 1] for day in days
    ]
    trend = np.linspace(0.7, 1.3, len(days))
    region_counts = np.random.default_rng(0).poisson(
        volume * trend * seasonality, (24, len(days))
    )
    missing_day = date(2025, 6, 11)
    duplicated_day = date(2025, 1, 2)
    region_counts[:, days.index(missing_day)] = 0
    region_counts[:, days.index(duplicated_day)] *= 2
    series = {None: region_counts.sum(axis=0), **dict(enumerate(region_counts))}
    rows = [
        (key, *observation)
        for key, counts in series.items()
        for observation in zip(days, counts.tolist())
    ]
    anomalies_df = find_anomalous_days(
        create_df(spark, "region_key long, full_date date, line_count long", rows)
    )
    anomalies = set(
        collect_tuples(anomalies_df.select("region_key", "full_date", "finding"))
    )
    for key in series if volume > 5 else [None]:
        assert {
            (key, missing_day, "shortfall"),
            (key, duplicated_day, "surplus"),
        } <= anomalies
    assert len(
        {day for _, day, _ in anomalies} - {missing_day, duplicated_day}
    ) < 0.01 * len(days)


def test_merge_preview_shows_order_moving_between_months(star_of):
    target_star = star_of(
        "order_id date_key net_amount", [(1, 20240131, 10), (2, 20231201, 99)]
    )
    batch_star = star_of("order_id date_key net_amount", [(1, 20240201, 12)])
    preview_df = preview_merge(target_star.lines(), batch_star.lines()).select(
        "month_key", "revenue_change"
    )
    assert sorted(collect_tuples(preview_df)) == [(202401, -10), (202402, 12)]
