import pytest

from salesmart.measures import evaluate
from salesmart.model.security import secure_for_user
from salesmart.model.star import SALES_REP, Star
from salesmart.schemas import DIM_CUSTOMER, DIM_SALES_REP, FACT_SALES, REPORT_USERS
from tests.support import create_df, collect_tuples

# Synthetic test data. Two reps named Bo work in different regions.
REPS = [(1, "Ada", None, 1), (2, "Bo", None, 1), (3, "Bo", None, 2)]
CUSTOMERS = [(1, "Near", None, "SMB", 1, 2025), (2, "Far", None, "Enterprise", 2, 2025)]
# (customer_key, sales_rep_key, region_key, amount)
SALES = [(1, 1, 1, 10), (1, 2, 1, 20), (2, 1, 2, 400), (2, 3, 2, 8000)]


@pytest.fixture
def view_of(spark, odd):
    columns = [
        "customer_key",
        "sales_rep_key",
        "region_key",
        "net_amount",
        "gross_amount",
    ]
    fact_rows = [dict(zip(columns, (*sale, sale[-1]))) for sale in SALES]
    star = Star(odd).with_tables(
        fact_sales=create_df(spark, FACT_SALES, fact_rows),
        dim_sales_rep=create_df(spark, DIM_SALES_REP, REPS),
        dim_customer=create_df(spark, DIM_CUSTOMER, CUSTOMERS),
    )

    def build_secured_star(name, role, is_finance=True, user_id=1) -> Star:
        users_df = create_df(spark, REPORT_USERS, [(1, name, role, is_finance)])
        return secure_for_user(star, users_df, user_id)

    return build_secured_star


@pytest.mark.parametrize(
    "name, role, revenue",
    [
        (None, "executive", 8430),
        ("Ada", "manager", 30),
        ("Ada", "rep", 410),
        ("ada", "rep", None),
        ("Bo", "manager", None),
        ("Bo", "rep", None),
        ("Ada", "Executive", None),
        ("Ada", None, None),
    ],
)
def test_row_level_security_filters_by_role_and_denies_by_default(
    view_of, name, role, revenue
):
    assert collect_tuples(evaluate(view_of(name, role), ["net_revenue"])) == [
        (revenue,)
    ]


def test_unknown_user_sees_no_sales_or_reps(view_of):
    star = view_of("Ada", "executive", user_id=2)
    assert star.lines().isEmpty() and star.members(SALES_REP).isEmpty()


def test_rep_cannot_see_other_reps(view_of):
    assert collect_tuples(
        view_of("Ada", "rep").members(SALES_REP).select("rep_name")
    ) == [("Ada",)]


def test_measures_are_restricted_to_manager_region(view_of):
    measures = [
        "all_customer_revenue",
        "enterprise_segment_revenue",
        "new_customers_this_year",
    ]
    report_df = evaluate(
        view_of("Ada", "manager"), [*measures, "rep_revenue_rank"], ["rep_name"]
    )
    assert sorted(collect_tuples(report_df)) == [
        ("Ada", 10, None, 1, 2),
        ("Bo", 20, None, 1, 1),
    ]


@pytest.mark.parametrize("is_finance", [False, None])
def test_non_finance_users_see_only_gross_amounts(view_of, is_finance):
    measures = ["gross_revenue", "net_revenue", "total_discount", "gross_margin"]
    report_df = evaluate(view_of("Ada", "executive", is_finance), measures)
    assert collect_tuples(report_df) == [(8430, None, None, None)]
