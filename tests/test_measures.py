from datetime import date
from decimal import Decimal

import pytest

from salesmart.measures import MEASURES, evaluate
from salesmart.model.calendar import Calendar
from salesmart.model.star import DATE, Star
from salesmart.queries.measures import evaluate_measures
from salesmart.reports.rankings import customer_ranking, rep_ranking
from salesmart.schemas import DIM_CUSTOMER, DIM_SALES_REP, FACT_SALES
from tests.measure_model import MeasureModel
from tests.support import (
    collect_multiset,
    create_df,
    read_rows,
    same_value,
    collect_tuples,
)

REPORTS = [
    ([], {}),
    ([], {"year": [2024], "segment": ["SMB"], "rep_name": ["Ada"]}),
    (["segment"], {"segment": ["SMB", "Mid-Market"], "signup_year": [2022, 2024]}),
    (["fiscal_year", "country"], {"category": ["Care Plans", ""]}),
    (
        ["year", "month_num", "rep_name"],
        {"is_weekend": [False], "rep_name": ["Ada", "Bo"]},
    ),
    (["quarter", "customer_key"], {"fiscal_year": ["FY2024"], "continent": ["North"]}),
    (["full_date"], {"month_num": [2, 4, 5]}),
    (["day_num_in_month", "category"], {"year": [2024, 2025]}),
    (["date_key"], {"date_key": [20240229, 20250228, 20250230], "region_key": [1, 99]}),
    (
        ["week_of_year", "customer_region_key", "signup_year"],
        {"year": [2025], "month_num": [2]},
    ),
    (["sales_rep_key", "industry"], {"title": ["Senior"]}),
]


@pytest.fixture(scope="module")
def model(odd_dir) -> MeasureModel:
    return MeasureModel(odd_dir)


def assert_matches_model(model, report_df, by, filters) -> set[tuple]:
    rows = report_df.toArrow().to_pylist()
    group_keys = [tuple(row[name] for name in by) for row in rows]
    assert rows and len(set(group_keys)) == len(group_keys)
    for row in rows:
        expected = model.measures({**filters, **{name: {row[name]} for name in by}})
        mismatches = {
            n: (row[n], v)
            for n, v in expected.items()
            if not same_value(row.get(n, v), v)
        }
        assert not mismatches, row
    return set(group_keys)


@pytest.mark.parametrize("by, filters", REPORTS)
def test_measures_evaluated_together_match_reference(odd, model, by, filters):
    group_keys = assert_matches_model(
        model, evaluate(Star(odd), MEASURES, by, filters), by, filters
    )
    assert group_keys >= model.cells_with_lines(by, filters)


@pytest.mark.parametrize(
    "names, by, filters",
    [
        (["enterprise_segment_revenue"], ["year", "segment", "industry"], {}),
        (
            ["enterprise_segment_revenue"],
            ["customer_key", "segment"],
            {"segment": ["SMB"]},
        ),
        (
            ["new_customers_this_year"],
            ["year", "signup_year", "category"],
            {"year": [2023, 2024]},
        ),
        (
            ["net_revenue_py", "pct_of_total_revenue"],
            ["year", "quarter", "segment"],
            {},
        ),
    ],
)
def test_returns_exactly_the_non_empty_groups(odd, model, names, by, filters):
    group_keys = assert_matches_model(
        model, evaluate(Star(odd), names, by, filters), by, filters
    )
    assert group_keys == model.cells_with_values(names, by, filters)


@pytest.mark.parametrize("name", MEASURES)
def test_measures_evaluated_individually_match_reference(odd, model, name):
    by = ["year", "segment"]
    filters = {"year": [2024, 2025], "industry": ["Mills", "Rail"]}
    assert_matches_model(model, evaluate(Star(odd), [name], by, filters), by, filters)


@pytest.mark.parametrize("by", [["region_key"], ["year"], ["day_num_in_month"]])
def test_revenue_evaluated_with_time_measure_includes_sales_outside_calendar(
    odd, model, by
):
    report_df = evaluate(Star(odd), ["net_revenue", "net_revenue_ytd"], by)
    assert assert_matches_model(model, report_df, by, {}) >= model.cells_with_lines(
        by, {}
    )


def build_star_schema(
    spark, sales: list[tuple], calendar: Calendar = Calendar()
) -> Star:
    """Build a star schema from (date_key, net_amount, key) tuples, using key for both customer and rep."""
    fact_rows = [
        {
            "date_key": date_key,
            "net_amount": net_amount,
            "customer_key": key,
            "sales_rep_key": key,
        }
        for date_key, net_amount, key in sales
    ]
    customers = [(1, "A", "", "Enterprise"), (2, "B", "", "SMB")]
    tables = {
        "fact_sales": create_df(spark, FACT_SALES, fact_rows),
        "dim_customer": create_df(spark, DIM_CUSTOMER, customers),
        "dim_sales_rep": create_df(
            spark, DIM_SALES_REP, [(1, "Ada"), (2, "Bo"), (3, "Cy")]
        ),
    }
    return Star(tables, calendar)


def test_prior_year_february_includes_leap_day(spark):
    star = build_star_schema(spark, [(20240229, 7, 1)])
    report_df = evaluate(star, ["net_revenue_py"], ["month_num"], {"year": [2025]})
    assert collect_tuples(report_df) == [(2, 7)]


def test_leap_day_filter_maps_to_february_28_in_prior_year(spark):
    star = build_star_schema(spark, [(20230228, 7, 1)])
    report_df = evaluate(
        star, ["net_revenue_py"], filters={"full_date": [date(2024, 2, 29)]}
    )
    assert collect_tuples(report_df) == [(7,)]


def test_ytd_carries_forward_through_months_without_sales(spark):
    star = build_star_schema(spark, [(20240115, 10, 1), (20240402, 5, 1)])
    filters = {"year": [2024], "month_num": [2, 4]}
    report_df = evaluate(star, ["net_revenue_ytd"], ["month_num"], filters)
    assert sorted(collect_tuples(report_df)) == [(2, 10), (4, 15)]


def test_rolling_window_handles_calendar_ending_mid_month(spark):
    calendar = Calendar(date(2024, 1, 1), date(2024, 4, 15))
    star = build_star_schema(spark, [(20240115, 1, 1), (20240116, 10, 1)], calendar)
    report_df = evaluate(
        star, ["rolling_3_month_revenue"], ["month_num"], {"month_num": [3, 4]}
    )
    assert sorted(collect_tuples(report_df)) == [(3, 11), (4, 10)]


def test_status_thresholds_are_exact(spark):
    cases = {
        1: ("110", "100", "On Track"),
        2: ("109.99", "100", "Watch"),
        3: ("99.99", "100", "At Risk"),
        4: ("50", None, "Watch"),
        5: (None, "100", "At Risk"),
        6: (None, None, "No Data"),
        7: ("-110", "-100", "On Track"),
        8: ("0.33", "0.30", "On Track"),
    }
    sales = [
        (20250601, current_revenue, key)
        for key, (current_revenue, _, _) in cases.items()
    ]
    sales += [
        (20240601, prior_revenue, key) for key, (_, prior_revenue, _) in cases.items()
    ]
    report_df = evaluate(
        build_star_schema(spark, sales),
        ["revenue_kpi_status"],
        ["sales_rep_key"],
        {"year": [2025]},
        include_empty=True,
    )
    assert dict(collect_tuples(report_df)) == {
        key: status for key, (_, _, status) in cases.items()
    }


def test_measures_can_override_filters_but_not_star_slices(spark):
    star = build_star_schema(spark, [(20240101, 60, 1), (20240101, 40, 2)])
    measures = ["pct_of_total_revenue", "enterprise_segment_revenue"]
    smb_filter = {"segment": ["SMB"]}
    assert collect_tuples(evaluate(star, measures, ["segment"], smb_filter)) == [
        ("SMB", 0.4, Decimal(60))
    ]
    assert collect_tuples(evaluate(star.slice(smb_filter), measures, ["segment"])) == [
        ("SMB", 1.0, None)
    ]


def test_overridden_filter_still_determines_group_key(spark):
    star = build_star_schema(spark, [(20240101, 60, 1)])
    filters = {"segment": ["SMB"]}
    report_df = evaluate(
        star, ["enterprise_segment_revenue"], ["year", "segment"], filters
    )
    assert collect_tuples(report_df) == [(2024, "SMB", 60)]


def test_reps_without_sales_outrank_negative_revenue(spark):
    star = build_star_schema(spark, [(20240101, 5, 1), (20240101, -5, 2)])
    assert dict(collect_tuples(evaluate(star, ["rep_revenue_rank"], ["rep_name"]))) == {
        "Ada": 1,
        "Bo": 3,
    }


def test_rep_ranking_matches_rank_measure(odd):
    measures = ["net_revenue", "rep_revenue_rank"]
    by = ["year", "rep_name"]
    expected_df = evaluate(Star(odd).known(DATE), measures, by, include_empty=True)
    assert collect_multiset(rep_ranking(Star(odd))) == collect_multiset(expected_df)


def test_customer_ranking_matches_rank_measure(odd):
    rank_measure = "revenue_rank_within_region"
    by = ["customer_key", "customer_region_key"]
    expected_df = evaluate(
        Star(odd), ["net_revenue", rank_measure], by, include_empty=True
    )
    assert collect_multiset(customer_ranking(Star(odd))) == collect_multiset(
        expected_df.dropna(subset=rank_measure)
    )


@pytest.mark.parametrize(
    "arguments",
    [
        {"measures": ["profit"]},
        {"measures": []},
        {"measures": ["net_revenue"], "by": ["color"]},
        {"measures": ["net_revenue"], "filters": {"color": ["red"]}},
        {
            "measures": ["net_revenue"],
            "by": ["segment", "category"],
            "include_empty": True,
        },
    ],
)
def test_evaluate_rejects_invalid_arguments(odd, arguments):
    with pytest.raises(ValueError):
        evaluate(Star(odd), **arguments)


def test_account_review_includes_all_measures(spark, odd_dir, model):
    users = read_rows(odd_dir, "report_users")
    executive = next(
        u for u in users if u["user_role"] == "executive" and u["is_finance"]
    )
    report_df = evaluate_measures(spark, odd_dir, user_id=executive["user_id"])
    by = report_df.columns[: -len(MEASURES)]
    assert report_df.columns == [*by, *MEASURES]
    assert_matches_model(model, report_df, by, {"fiscal_year": ["FY2025"]})


def test_account_review_defaults_to_single_region(spark, odd_dir):
    assert (
        evaluate_measures(spark, odd_dir, ("order_count",), ("region_key",)).count()
        == 1
    )


def test_account_review_is_empty_without_users(spark, empty_dir):
    assert evaluate_measures(spark, empty_dir).isEmpty()
