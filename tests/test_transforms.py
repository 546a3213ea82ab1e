"""Test order cleaning, fact building and the calendar against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from salesmart.model.calendar import Calendar
from salesmart.schemas import CLEAN_ORDERS, RAW_ORDERS
from salesmart.transforms.facts import derive_amounts, drop_missing_keys
from salesmart.transforms.staging import clean_orders, quarantine_rejects
from tests.support import collect_multiset, create_df, collect_tuples


def test_order_ids_are_deduplicated_as_trimmed_strings(spark):
    raw_df = create_df(
        spark, RAW_ORDERS, [("7", "2024-1-2"), (" 7 ", "2024-1-1"), ("007", "2024-1-3")]
    )
    cleaned_df = clean_orders(raw_df).select("order_id", "order_date")
    assert sorted(collect_tuples(cleaned_df)) == [
        (7, date(2024, 1, 1)),
        (7, date(2024, 1, 3)),
    ]


def test_unparseable_ids_are_kept_and_null_ids_are_deduplicated(spark):
    raw_df = create_df(spark, RAW_ORDERS, [(None,), (None,), ("a",), ("b",)])
    assert collect_tuples(clean_orders(raw_df).select("order_id")) == [(None,)] * 3


@pytest.mark.parametrize("undated_last, survivors", [(False, 0), (True, 1)])
def test_duplicate_with_null_date_drops_order_unless_nulls_sort_last(
    spark, undated_last, survivors
):
    raw_df = create_df(spark, RAW_ORDERS, [("1", "2024-01-01"), ("1", None)])
    assert drop_missing_keys(clean_orders(raw_df, undated_last)).count() == survivors


def test_accepted_and_quarantined_rows_add_up_to_the_input(odd):
    accepted_df, rejected_df = quarantine_rejects(odd["stg_orders_raw"])
    assert collect_multiset(accepted_df) + collect_multiset(
        rejected_df.drop("reason")
    ) == collect_multiset(odd["stg_orders_raw"])


def test_amounts_are_derived_from_net_amount(spark):
    orders_df = create_df(
        spark, CLEAN_ORDERS, [(1, "2024-03-09", 1, 1, 1, 1, "0.05", "0.10")]
    )
    row = derive_amounts(orders_df).first()
    assert (row.date_key, row.gross_amount) == (20240309, Decimal("0.05"))
    assert (row.discount_amount, row.cost_amount) == (Decimal("-0.05"), Decimal("0.05"))
    assert derive_amounts(orders_df, Decimal("0.3")).first().cost_amount == Decimal(
        "0.03"
    )


@pytest.mark.parametrize(
    "start_month, fiscal_year", [(1, "FY2024"), (4, "FY2024"), (7, "FY2023")]
)
def test_fiscal_year_can_start_in_any_month(spark, start_month, fiscal_year):
    calendar = Calendar(fiscal_start_month=start_month)
    dates_df = calendar.days(spark)
    assert dates_df.where("date_key = 20240401").first().fiscal_year == fiscal_year
    start_key, end_key = calendar.key_range({"fiscal_year": [fiscal_year]})
    in_range_df = dates_df.where(dates_df.date_key.between(start_key, end_key))
    assert collect_multiset(in_range_df) == collect_multiset(
        dates_df.where(dates_df.fiscal_year == fiscal_year)
    )


def test_calendar_rejects_end_date_before_start_date():
    with pytest.raises(ValueError):
        Calendar(date(2024, 1, 2), date(2024, 1, 1))
