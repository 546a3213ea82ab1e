"""End-to-end tests of the warehouse lifecycle through the CLI."""

from itertools import count

import pytest

from salesmart.cli import main
from salesmart.queries.catalog import all_queries
from salesmart.queries.context import create_landing_folder
from salesmart.schemas import CUSTOMER_HISTORY, FACT_SALES, REPORT_USERS
from salesmart.sources.warehouse import HISTORY_TABLE, STAR_TABLES
from tests.support import collect_multiset, create_df, collect_tuples


@pytest.fixture
def run(spark, tmp_path):
    run_ids = count()

    def run_command(*args):
        output_path = f"{tmp_path}/result-{next(run_ids)}"
        main([*map(str, args), "--output", output_path], spark)
        return spark.read.parquet(output_path)

    return run_command


def test_load_merge_and_report(spark, run, tmp_path, odd, odd_dir):
    root = tmp_path / "warehouse"
    landing_dir = create_landing_folder(spark, odd)
    run("setup", root)
    assert (
        run("load", root, landing_dir, odd_dir, "--date", "2026-01-01")
        .first()
        .total_rows
        > 0
    )
    assert [row.load_action for row in run("merge", root, landing_dir).collect()] == [
        "replaced"
    ]
    assert run("restate", root).isEmpty()
    assert run("backfill", root, f"{odd_dir}/crm_extracts.parquet").isEmpty()
    assert run("repair", root).isEmpty() and run("compact", root).isEmpty()
    assert run("refresh", root).count() == 8

    regions_df = run("ask", root, "regions").dropna(subset=["country", "net_revenue"])
    slicer_args = [
        "--slicer",
        "fiscal_year",
        "FY2025",
        "--slicer",
        "is_weekend",
        "true",
        "false",
    ]
    report_df = run(
        "measures", root, "net_revenue", "--by", "country", *slicer_args
    ).dropna()
    assert collect_multiset(report_df) and collect_multiset(
        report_df
    ) == collect_multiset(regions_df.select(report_df.columns))
    statement = """SELECT country, sum(net_amount) AS revenue
        FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_region USING (region_key)
        WHERE fiscal_year = 'FY2025' GROUP BY country"""
    assert collect_multiset(run("sql", root, statement).dropna()) == collect_multiset(
        report_df
    )
    unknown_user_args = ["--as-user", f"{odd_dir}/report_users.parquet", 999]
    assert collect_tuples(run("measures", root, "order_count", *unknown_user_args)) == [
        (0,)
    ]


def test_non_finance_manager_sees_own_region_with_masked_amounts(
    spark, run, warehouse, odd, tmp_path
):
    warehouse.replace_all({name: odd[name] for name in STAR_TABLES})
    create_df(spark, REPORT_USERS, [(1, "Idle", "manager", False)]).write.parquet(
        f"{tmp_path}/users"
    )
    manager_args = ["--as-user", tmp_path / "users", 1, "--slicer", "year", 2025]
    assert collect_tuples(run("ask", warehouse.root, "regions", *manager_args)) == [
        ("North", "Aland", *[None] * 3)
    ]
    visible_df = warehouse.star().slice({"region_key": [2], "year": [2025]}).lines()
    kpis_df = run("dataset", warehouse.root, "executive_kpis", *manager_args)
    order_count = visible_df.select("order_id").distinct().count()
    assert collect_tuples(kpis_df.select("net_revenue", "order_count")) == [
        (None, order_count)
    ]

    with pytest.raises(SystemExit, match="edition"):
        run("refresh", warehouse.root, *manager_args)
    run("refresh", warehouse.root, "--edition", "north", *manager_args)
    assert collect_multiset(warehouse.read("north_executive_kpis")) == collect_multiset(
        kpis_df
    )
    assert not warehouse.table("executive_kpis").exists()


def test_rejected_rows_are_quarantined_until_released(
    spark, run, warehouse, odd, tmp_path
):
    warehouse.replace_all({name: odd[name] for name in ("dim_customer", "dim_product")})
    lines_df = create_df(
        spark, FACT_SALES, [(1, 20240101, 1, 1), (2, 20240101, 999, 1)]
    )
    lines_df.write.parquet(f"{tmp_path}/lines")
    assert run("offer", warehouse.root, tmp_path / "lines").count() == 2
    assert collect_tuples(run("release", warehouse.root)) == [
        ("orphaned_customer_key", 1)
    ]


def test_audit_counts_violations_by_type(spark, run, warehouse, odd):
    # Synthetic errors: a duplicate, and a row with an invalid date, null rep and wrong gross amount.
    valid_line = (1, 20240101, 1, 1, 1, 1, 2, 5, 10, 1, 9, 4)
    lines = [valid_line, valid_line, (2, 20240230, 1, 1, None, 1, 2, 5, 11, 2, 9, 4)]
    expired_version = (1, 1, "A", None, "SMB", 1, "2024-01-01", "2024-02-01", False)
    tables = {name: odd[name] for name in STAR_TABLES}
    tables["fact_sales"] = create_df(spark, FACT_SALES, lines)
    warehouse.replace_all(
        {**tables, HISTORY_TABLE: create_df(spark, CUSTOMER_HISTORY, [expired_version])}
    )
    assert dict(collect_tuples(run("audit", warehouse.root).drop("table_name"))) == {
        "repeated_order_id": 2,
        "orphaned_date_key": 1,
        "orphaned_sales_rep_key": 1,
        "missing_sales_rep_key": 1,
        "wrong_gross_amount": 1,
        "no_current": 1,
    }


def test_csv_round_trip_preserves_control_totals(run, tmp_path, warehouse, odd):
    warehouse.replace_all({name: odd[name] for name in STAR_TABLES})
    export_totals_df = run("export-csv", warehouse.root, tmp_path / "csv")
    import_totals_df = run("import-csv", tmp_path / "copy", tmp_path / "csv")
    columns = ["table_name", "column_name", "row_count", "control_total"]
    assert collect_multiset(import_totals_df.select(columns)) == collect_multiset(
        export_totals_df.select(columns)
    )


def test_watch_stages_same_row_count_as_batch_load(spark, run, tmp_path, odd, odd_dir):
    summary_df = run("watch", tmp_path / "warehouse", create_landing_folder(spark, odd))
    assert collect_tuples(summary_df) == [
        (run("query", "load_raw_orders", odd_dir).count(),)
    ]


def test_nonexistent_warehouse_exits_with_error(run, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        run("ask", tmp_path / "elsewhere", "regions")


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys() and all(descriptions.values())
