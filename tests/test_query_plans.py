"""Test the physical plan properties that let jobs scale to a large fact table."""

import re

import pytest

from salesmart.measures import evaluate
from salesmart.model.star import Star
from salesmart.queries import (
    dashboard,
    growth,
    history,
    measures,
    quality,
    questions,
    security,
)
from salesmart.queries.catalog import all_queries
from salesmart.reports.questions import revenue_margin_by_region
from salesmart.sources.warehouse import STAR_TABLES
from salesmart.transforms.staging import cast_raw_orders
from tests.support import settings, without_broadcasts

REPORT_MODULES = {
    module.__name__
    for module in (dashboard, growth, history, measures, quality, questions, security)
}
REPORTS = [
    pytest.param(q, id=name)
    for name, q in all_queries().items()
    if q.__module__ in REPORT_MODULES
]


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode: str = "simple") -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain(mode)
        return capsys.readouterr().out

    return explain


def find_fact_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "fact_sales" in line
    ]


@pytest.mark.parametrize("query", REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(spark, odd_dir, plan_of, query):
    plan = plan_of(query(spark, odd_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_fiscal_year_report_prunes_partitions_files_and_columns(
    warehouse, odd, plan_of
):
    warehouse.replace_all({name: odd[name] for name in STAR_TABLES})
    [scan] = find_fact_scans(
        plan_of(revenue_margin_by_region(warehouse.star(), "FY2024"))
    )
    assert re.search(r"PartitionFilters: .*>= 202404\).*<= 202503\)", scan)
    assert "GreaterThanOrEqual(date_key,20240400)" in scan
    columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert columns == ["date_key", "region_key", "net_amount", "cost_amount"]


def test_large_customer_join_uses_salting_and_column_pruning(
    spark, sample_dir, plan_of
):
    with without_broadcasts(spark):
        plan = plan_of(questions.segment_category_performance(spark, sample_dir))
    assert "Broadcast" not in plan
    assert re.search(r"hashpartitioning\(customer_key#\d+L, _salt", plan)
    assert "unit_price" not in find_fact_scans(plan)[0]


def test_unused_dimensions_are_not_joined(odd, plan_of):
    plan = plan_of(
        evaluate(Star(odd), ["net_revenue"], ["customer_key"], {"region_key": [1]})
    )
    assert "Join" not in plan and "EqualTo(region_key,1)" in plan


def test_time_measures_share_one_scan(odd, plan_of):
    measure_names = [
        "net_revenue",
        "net_revenue_py",
        "net_revenue_ytd",
        "rolling_3_month_revenue",
    ]
    assert (
        len(
            find_fact_scans(
                plan_of(evaluate(Star(odd), measure_names, ["category", "full_date"]))
            )
        )
        == 1
    )


def test_time_measures_scan_only_required_month_partitions(warehouse, odd, plan_of):
    warehouse.replace_all({name: odd[name] for name in STAR_TABLES})
    slicer = {"fiscal_year": ["FY2025"]}
    report_df = evaluate(warehouse.star(), ["net_revenue_yoy_pct"], ["quarter"], slicer)
    [scan] = find_fact_scans(plan_of(report_df))
    assert re.search(r"PartitionFilters: .*>= 202404\).*<= 202512\)", scan)


@pytest.mark.parametrize(
    "query",
    [
        quality.find_orphan_keys,
        quality.referential_integrity,
        dashboard.revenue_by_region_role,
    ],
)
def test_foreign_key_lookups_share_one_scan(spark, odd_dir, plan_of, query):
    assert len(find_fact_scans(plan_of(query(spark, odd_dir)))) == 1


@pytest.mark.parametrize(
    "query",
    [
        dashboard.refresh_dashboard,
        questions.reconcile_measures,
        quality.audit_warehouse,
    ],
)
def test_composite_jobs_scan_fact_table_at_most_three_times(spark, sample_dir, query):
    def get_recent_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        jvm_executions = store.executionsList(
            max(store.executionsCount() - 100, 0), 100
        )
        executions = [jvm_executions.apply(i) for i in range(jvm_executions.size())]
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    baseline_id = max(get_recent_plans(), default=-1)
    explain_conf = {
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with without_broadcasts(spark), settings(spark, explain_conf):
        query(spark, sample_dir).collect()
    plans = [
        plan
        for execution_id, plan in get_recent_plans().items()
        if execution_id > baseline_id
    ]
    assert (
        2
        <= sum(
            len(find_fact_scans(plan.partition("== Initial Plan ==")[0]))
            for plan in plans
        )
        <= 3
    )


def test_row_parsing_codegen_stays_under_jit_method_size_limit(odd, plan_of):
    code = plan_of(cast_raw_orders(odd["stg_orders_raw"]), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8_000


def test_customer_ranking_within_region_uses_bucketed_windows(spark, odd_dir, plan_of):
    plan = plan_of(measures.revenue_rank_within_region(spark, odd_dir))
    windows = re.findall(r"windowspecdefinition\(.*?specifiedwindowframe", plan)
    assert windows and all("_bucket" in window for window in windows)
