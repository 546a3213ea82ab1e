"""Test reports and transforms against hand-calculated results on small synthetic tables."""

from decimal import Decimal

import pytest

from salesmart import schemas
from salesmart.queries.catalog import all_queries
from salesmart.queries.context import open_star
from salesmart.reports import access, dashboard, questions
from tests.odd_tables import write_tables
from tests.support import same_value, collect_tuples

_FACT_COLUMNS = (
    "order_id date_key customer_key product_key sales_rep_key region_key"
    " gross_amount discount_amount net_amount cost_amount"
).split()
_FACT_ROWS = [
    (1, 20250401, 1, 1, 1, 1, 100, 10, 90, 40),
    (1, 20250401, 1, 2, 1, 1, 50, 0, 50, None),
    (2, 20250331, 2, 1, 2, 2, 200, 60, 140, 70),
    (3, 20250602, 2, 2, 3, 1, -20, -10, -10, -5),
    # Orphan row: none of its foreign keys match a dimension, and its date is invalid.
    (4, 20250631, 9, 9, 9, 9, 10, 0, 10, 4),
    (5, 20250602, 3, 3, 3, 2, None, None, 40, None),
]
_RAW_ORDER_ROWS = [
    ("1", "2025-01-02", "1", "1", "1", "1", "5", "5"),
    (" 1", "2025-01-03", "1", "1", "1", "1", "5", "7"),
    ("x", "2025-01-02", "1", "1", "1", "1", "5", "11"),
    ("01", "", "1", "1", "1", "1", "5", "13"),
    ("3", "2025-01-02", "9", "9", "1", "1", "5", None),
]
TABLES = {
    "fact_sales": [dict(zip(_FACT_COLUMNS, row)) for row in _FACT_ROWS],
    "dim_customer": [
        (1, "A", None, "Enterprise", 1),
        (2, "B", None, "SMB", 2),
        (3, "C"),
    ],
    "dim_product": [
        (1, "Kit", "Care Plans", "Basic", "3.33"),
        (2, "Kit", "Care Plans", "Plus"),
        (3,),
    ],
    "dim_sales_rep": [
        (1, "Bo", "Lead", 1),
        (2, "Ada", "Lead", 2),
        (3, "Ada", None, 2),
        (4, "Cy"),
    ],
    "dim_region": [(1, "North", "Aland", "East"), (2, "North", "Bland", None)],
    "report_users": [
        (1, "Bo", "manager", False),
        (2, "Bo", "rep", True),
        (3, "Ada", "rep", True),
    ],
    "stg_orders_raw": [(*row, "2025-02-01T00") for row in _RAW_ORDER_ROWS],
    "unpriced_lines": [
        (1, 1, 1, 3, "0.05", "0.5"),
        (2, 1, 1, -1, None, "0.5"),
        (3, 1, 9, 1, 0, 0),
    ],
    "product_catalog": [
        (7, "Tools", [{"subcategory": "Saws"}, None]),
        (5, "Empty", []),
        (2, "Care", [{"subcategory": "Plans", "unit_list_price": Decimal(4)}]),
    ],
}

EXPECTED = {
    "revenue_margin_by_region": [
        ("North", "Aland", 130, 45, "34.6"),
        ("North", "Bland", 40, None, None),
    ],
    "top_sales_reps": [
        ("Ada", "Lead", 140, 1),
        ("Bo", "Lead", 140, 1),
        ("Ada", None, 30, 3),
    ],
    "monthly_revenue_trend": [
        (2025, 3, "March", 140, 140),
        (2025, 4, "April", 140, 280),
        (2025, 6, "June", 30, 310),
    ],
    "segment_category_performance": [
        (None, None, 1, 40, 40),
        ("Enterprise", "Care Plans", 1, 140, 70),
        ("SMB", "Care Plans", 2, 130, 65),
    ],
    # The mean of 0.1, 0, 0.3 and 0 is 0.1. Bo's rate equals it; the return's rate is 0.5.
    "discount_leakage": [("Ada", 2, 50)],
    "executive_kpis": [(320, 211, 211 / 320, 5, 64.0, 4, 3)],
    "revenue_distribution": [
        (1, "Care Plans", 230, 230 / 320, 270, 270 / 320),
        (2, "Care Plans", 40, 40 / 320, 270, 270 / 320),
        (3, None, 40, 40 / 320, 50, 50 / 320),
        (9, None, 10, 10 / 320, 50, 50 / 320),
    ],
    "revenue_vs_margin": [
        ("Aland", 130, 95, 95 / 130),
        ("Bland", 180, 110, 110 / 180),
        (None, 10, 6, 0.6),
    ],
    "top_products": [
        (1, "Kit", 230, 1, 120 / 230),
        (2, "Kit", 40, 2, 45 / 40),
        (3, None, 40, 2, 1.0),
    ],
    "geography_drilldown": [
        (0, None, None, None, 320),
        (1, "North", None, None, 310),
        (2, "North", "Aland", None, 130),
        (2, "North", "Bland", None, 180),
        (3, "North", "Aland", "East", 130),
        (3, "North", "Bland", None, 180),
        *[(depth, None, None, None, 10) for depth in (1, 2, 3)],
    ],
    "product_matrix": [
        (0, None, None, None, 320, 60, 211, 211 / 320, 5),
        (1, "Care Plans", None, None, 270, 60, 165, 165 / 270, 3),
        (1, None, None, None, 50, 0, 46, 46 / 50, 2),
        (2, "Care Plans", "Basic", None, 230, 70, 120, 120 / 230, 2),
        (2, "Care Plans", "Plus", None, 40, -10, 45, 45 / 40, 2),
        (2, None, None, None, 50, 0, 46, 46 / 50, 2),
        (3, "Care Plans", "Basic", 1, 230, 70, 120, 120 / 230, 2),
        (3, "Care Plans", "Plus", 2, 40, -10, 45, 45 / 40, 2),
        (3, None, None, 3, 40, None, 40, 1.0, 1),
        (3, None, None, 9, 10, 0, 6, 0.6, 1),
    ],
    "sales_rep_overview": [
        (1, "Bo", "Lead", 140, 100, 1),
        (2, "Ada", "Lead", 140, 70, 1),
        (3, "Ada", None, 30, 35, 2),
        (4, "Cy", None, None, None, 0),
    ],
    "reconcile_measures": [
        ("revenue_margin_by_region", "North", "Aland", 45, 95, False),
        ("revenue_margin_by_region", "North", "Bland", None, 40, False),
        ("top_sales_reps", "Ada", "Lead", 140, 140, True),
        ("top_sales_reps", "Bo", "Lead", 140, 140, True),
        ("top_sales_reps", "Ada", None, 30, 30, True),
        ("monthly_revenue_trend", "2025", "3", 140, 140, True),
        ("monthly_revenue_trend", "2025", "4", 140, 140, True),
        ("monthly_revenue_trend", "2025", "6", 30, 30, True),
        ("segment_category_performance", None, None, 40, 25, False),
        ("segment_category_performance", "Enterprise", "Care Plans", 70, 140, False),
        ("segment_category_performance", "SMB", "Care Plans", 65, 65, True),
    ],
    "secured_rep_ranking": [(1, 1, 140, 1, 140 / 130), (1, 3, -10, 2, -10 / 130)],
    "rep_territory_coverage": [
        (1, "Bo", 1, 1, 140, None, None),
        (2, "Ada", 2, 1, 140, None, None),
        (3, "Ada", 2, 2, 30, -10, -10 / 30),
    ],
    # 5% of 9.99 rounds up to 0.50, and half of 9.49 to 4.75.
    "price_lines": [
        (1, 1, 1, 3, "3.33", "9.99", "0.50", "9.49", "4.75"),
        (2, 1, 1, -1, "3.33", "-3.33", None, None, None),
    ],
    "build_dim_product": [
        (1, "Care - Plans", "Care", "Plans", 4),
        (2, "Tools - Saws", "Tools", "Saws", None),
        (3, None, "Tools", None, None),
    ],
    "account_for_raw_rows": [
        ("loaded", 1, 5),
        ("duplicate", 1, 7),
        ("no_order_id", 1, 11),
        ("no_order_date", 1, 13),
        ("unknown_customer", 1, 0),
        ("unknown_product", 0, 0),
    ],
    "profile_raw_orders": [
        ("order_id", 0, 0, 1, 4, 1, 2, 2),
        ("order_date", 0, 1, 0, 4, 0, 2, 10),
        *[(name, 0, 0, 0, 5, 0, 2, 1) for name in schemas.ORDER_COLUMNS[2:4]],
        *[(name, 0, 0, 0, 5, 0, 1, 1) for name in schemas.ORDER_COLUMNS[4:7]],
        ("net_amount", 1, 0, 0, 4, 0, 4, 2),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


def row_matches(row: tuple, expected_row: tuple) -> bool:
    """Return whether the rows match. Expected amounts with cents are given as strings."""
    pairs = zip(row, expected_row, strict=True)
    return all(
        same_value(actual, expected) or str(actual) == expected
        for actual, expected in pairs
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    rows = collect_tuples(all_queries()[name](spark, folder))
    missing = [
        expected
        for expected in EXPECTED[name]
        if not any(row_matches(row, expected) for row in rows)
    ]
    assert (missing, len(rows)) == ([], len(EXPECTED[name]))


def test_top_n_reports_break_ties_by_name_or_key(spark, folder):
    star = open_star(spark, folder)
    assert [row.rep_name for row in questions.top_sales_reps(star, 1).collect()] == [
        "Ada"
    ]
    assert [row.product_key for row in dashboard.top_products(star, 2).collect()] == [
        1,
        2,
    ]


def test_non_finance_manager_sees_own_region_with_masked_amounts(spark, folder):
    query = all_queries()["revenue_margin_by_region"]
    assert collect_tuples(query(spark, folder, user_id=1)) == [
        ("North", "Aland", None, None, None)
    ]
    rep_report_df = query(spark, folder, user_id=2, slicers={"subcategory": ["Plus"]})
    assert collect_tuples(rep_report_df) == [("North", "Aland", 50, None, None)]


def test_sales_to_out_of_region_customers_are_excluded_only_with_customer_slicer(
    spark, folder
):
    def collect_totals(slicers: dict) -> list[tuple]:
        star = open_star(spark, folder)
        dashboard_df = access.serve_dashboard(
            star, star.tables["report_users"], slicers
        )
        columns = [
            "user_id",
            "order_count",
            "gross_revenue",
            "net_revenue",
            "revenue_rank",
        ]
        return sorted(
            collect_tuples(dashboard_df.where("visual = 'total'").select(columns))
        )

    assert collect_totals({}) == [(1, 2, 130, None, None), (2, 1, 150, 140, 1)]
    assert collect_totals({"segment": ["Enterprise", "SMB"]})[0] == (
        1,
        1,
        150,
        None,
        None,
    )
