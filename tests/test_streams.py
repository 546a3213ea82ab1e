"""Test streaming crash recovery and late data. Final tables are compared with SQL elsewhere."""

from datetime import date
from functools import partial

import pytest

from salesmart.queries import staging_sql, streams_sql
from salesmart.schemas import CRM_EXTRACTS, CUSTOMER_HISTORY, RAW_ORDERS
from salesmart.sources.exports import land_files
from salesmart.sources.warehouse import HISTORY_TABLE, REJECTED_EXTRACTS_TABLE
from salesmart.streaming import history, orders, summaries
from salesmart.streaming.replay import split_into_batches
from salesmart.transforms.history import OPEN_END_DATE
from tests.support import (
    assert_same_table,
    collect_multiset,
    crash_when_publishing,
    create_df,
    run_sql,
    settings,
    collect_tuples,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the stream source and runs `job` to completion."""

    def append_and_run(job, df) -> None:
        df.write.mode("append").parquet(f"{tmp_path}/inbox")
        job(
            spark.readStream.schema(df.schema).parquet(f"{tmp_path}/inbox")
        ).awaitTermination()

    return append_and_run


def fact_stream(warehouse, tables):
    dimensions = {
        "customers": tables["dim_customer"],
        "products": tables["dim_product"],
    }
    return partial(orders.stream_fact_load, warehouse, **dimensions)


@pytest.mark.parametrize(
    "table, crash_at",
    [
        ("stg_orders_tracked", ("stg_orders_tracked", True)),
        ("daily_feed_quality", ("daily_feed_quality", True)),
        ("daily_revenue", ("daily_revenue", True)),
        ("fact_sales", ("fact_sales", False)),
        ("fact_sales", ("fact_sales", True)),
        ("fact_sales", ("stg_fact_orders", True)),
    ],
)
def test_batch_replay_is_idempotent(warehouse, odd, odd_dir, deliver, table, crash_at):
    orders_source = (odd["stg_orders_raw"], "exported_at")
    sales_source = (odd["fact_sales"], "order_id")
    revenue_job = partial(
        summaries.stream_revenue_to_date, warehouse, regions=odd["dim_region"]
    )
    job, source, reference_sql = {
        "stg_orders_tracked": (
            partial(orders.stream_clean_orders, warehouse),
            orders_source,
            streams_sql.STREAM_CLEAN_ORDERS,
        ),
        "daily_feed_quality": (
            partial(summaries.stream_feed_quality, warehouse),
            orders_source,
            streams_sql.STREAM_FEED_QUALITY,
        ),
        "daily_revenue": (
            revenue_job,
            sales_source,
            streams_sql.STREAM_REVENUE_TO_DATE,
        ),
        "fact_sales": (
            fact_stream(warehouse, odd),
            orders_source,
            streams_sql.STREAM_FACT_LOAD,
        ),
    }[table]
    early_batch, middle_batch, late_batch = split_into_batches(*source)
    deliver(job, late_batch)
    with crash_when_publishing(*crash_at):
        deliver(job, early_batch)
    deliver(job, middle_batch)
    is_tracked = table == "stg_orders_tracked"
    actual_df = (
        orders.read_tracked_orders(warehouse) if is_tracked else warehouse.read(table)
    )
    assert_same_table(actual_df.toArrow(), run_sql(reference_sql, odd_dir))


def test_daily_totals_limit_state_store_partitions(
    spark, warehouse, odd, deliver, tmp_path
):
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        deliver(
            partial(summaries.stream_feed_quality, warehouse), odd["stg_orders_raw"]
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    assert (
        len(list(tmp_path.glob("warehouse/streams/feed_quality/state/0/[0-9]*"))) == 4
    )


def test_files_are_staged_exactly_once_after_crash(warehouse, odd, odd_dir, tmp_path):
    landing_dir = f"{tmp_path}/landing"
    first_batch, second_batch = split_into_batches(
        odd["order_export_files"], "landed_at", 2
    )
    land_files(first_batch, landing_dir)
    with crash_when_publishing("stg_orders_raw", after=True):
        orders.stream_export_files(warehouse, landing_dir).awaitTermination()
    land_files(first_batch.union(second_batch), landing_dir)
    orders.stream_export_files(warehouse, landing_dir).awaitTermination()
    expected = run_sql(staging_sql.LOAD_RAW_ORDERS, odd_dir)
    assert collect_multiset(
        warehouse.read("stg_orders_raw").select(expected.column_names)
    ) == collect_multiset(expected)


def test_wildcard_in_file_name_fails_stream_before_duplicating_rows(
    warehouse, tmp_path
):
    (tmp_path / "landing").mkdir()
    for name in ("a.csv", "b[1].csv"):
        (tmp_path / "landing" / name).write_text("header\n1\n")
    with pytest.raises(Exception, match="wildcard"):
        orders.stream_export_files(warehouse, f"{tmp_path}/landing").awaitTermination()
    assert not warehouse.table("stg_orders_raw").exists()


def test_corrections_update_and_delete_fact_rows(spark, warehouse, odd, deliver):
    steps = [
        (
            [("7", "2025-03-01", "1", "1"), ("007", "2025-03-02", "1", "1")],
            [20250301, 20250302],
        ),
        ([("7", "2025-02-01", "1", "1")], [20250201, 20250302]),
        ([("7", "2025-01-01", "999", "1")], [20250302]),
        ([("7", "2025-01-15", "1", "1")], [20250302]),
    ]
    for rows, expected_date_keys in steps:
        deliver(fact_stream(warehouse, odd), create_df(spark, RAW_ORDERS, rows))
        assert (
            sorted(row.date_key for row in warehouse.read("fact_sales").collect())
            == expected_date_keys
        )


def test_order_batch_rewrites_only_affected_files(spark, warehouse, odd, deliver):
    def ingest_and_list_files(rows: list[tuple]) -> list[set]:
        deliver(fact_stream(warehouse, odd), create_df(spark, RAW_ORDERS, rows))
        table_dfs = map(warehouse.read, ["fact_sales", "stg_fact_orders"])
        return [set(df.inputFiles()) for df in table_dfs]

    monthly_orders = [
        (str(month), f"2025-{month}-15", "1", "1") for month in range(1, 13)
    ]
    fact_files, staging_files = ingest_and_list_files(monthly_orders)
    assert (
        ingest_and_list_files([*monthly_orders, ("3", "2025-04-01", "1", "1")])[0]
        == fact_files
    )
    fact_files_after, staging_files_after = ingest_and_list_files(
        [("3", "2025-03-01", "1", "1")]
    )
    assert ["month_key=202503" in file for file in fact_files - fact_files_after] == [
        True
    ]
    assert staging_files < staging_files_after


def test_correcting_recent_order_preserves_older_files_in_partition(
    spark, warehouse, odd, deliver
):
    def ingest_and_list_files(*orders_and_days: tuple[int, int]) -> set:
        rows = [
            (str(order_id), f"2025-03-{day}", "1", "1")
            for order_id, day in orders_and_days
        ]
        deliver(fact_stream(warehouse, odd), create_df(spark, RAW_ORDERS, rows))
        return set(warehouse.read("fact_sales").inputFiles())

    initial_files = ingest_and_list_files((1, 11), (2, 12))
    recent_files = ingest_and_list_files((3, 23), (4, 24)) - initial_files
    final_files = ingest_and_list_files((3, 13))
    assert initial_files < final_files and not recent_files & final_files
    order_days = sorted(
        collect_tuples(
            warehouse.read("fact_sales").selectExpr("order_id", "date_key % 100")
        )
    )
    assert order_days == [(1, 11), (2, 12), (3, 13), (4, 24)]


def test_single_customer_batch_rewrites_one_history_file(spark, warehouse, deliver):
    def ingest_and_list_files(segment: str) -> set:
        extract = [(7, "A", None, segment, 1, "2026-02-02", "2030-01-01T00")]
        job = partial(history.stream_customer_history, warehouse)
        deliver(job, create_df(spark, CRM_EXTRACTS, extract))
        return set(warehouse.read(HISTORY_TABLE).inputFiles())

    versions = [
        (key, key, "A", None, "SMB", 1, "2025-01-01", OPEN_END_DATE, True)
        for key in range(200)
    ]
    history_df = warehouse.replace(
        HISTORY_TABLE, create_df(spark, CUSTOMER_HISTORY, versions).coalesce(1)
    )
    files_before = set(history_df.inputFiles())
    files_after = ingest_and_list_files("Enterprise")
    assert len(files_before) > 10 and len(files_before - files_after) == 1
    assert ingest_and_list_files("Enterprise") == files_after


@pytest.fixture
def receive(spark, warehouse, deliver):
    """Seed the history with one version and return a helper that streams extracts into it.

    The helper takes (customer, segment, date) tuples and returns all stored versions.
    """
    initial_version = (5, 1, "A", None, "SMB", 1, date(2025, 1, 1), OPEN_END_DATE, True)
    warehouse.replace(
        HISTORY_TABLE, create_df(spark, CUSTOMER_HISTORY, [initial_version])
    )
    job = partial(history.stream_customer_history, warehouse)

    def ingest_extracts(*extracts) -> list[tuple]:
        rows = [
            (key, "A", None, segment, 1, day, "2030-01-01T00")
            for key, segment, day in extracts
        ]
        deliver(job, create_df(spark, CRM_EXTRACTS, rows))
        history_df = warehouse.read(HISTORY_TABLE)
        return sorted(
            collect_tuples(history_df.select("customer_sk", "segment", "is_current"))
        )

    return ingest_extracts


def test_history_batch_rewrites_only_affected_year_partitions(warehouse, receive):
    history_table = warehouse.table(HISTORY_TABLE)
    receive((1, "Enterprise", "2026-02-02"), (1, "Mid-Market", "2027-02-02"))
    unaffected_files = set(history_table.read([2026, 2027]).inputFiles())
    first_version = (5, "SMB", False)
    last_version = (8, "Enterprise", True)
    middle_versions = [(6, "Enterprise", False), (7, "Mid-Market", False)]
    assert receive((1, "Enterprise", "2028-02-02")) == [
        first_version,
        *middle_versions,
        last_version,
    ]
    assert set(history_table.read([2026, 2027]).inputFiles()) == unaffected_files
    assert receive((1, "SMB", "2027-02-02")) == [first_version, (6, "Enterprise", True)]


def test_late_conflict_deletes_version_without_reusing_surrogate_key(
    warehouse, receive
):
    assert receive((1, "Enterprise", "2026-02-02")) == [
        (5, "SMB", False),
        (6, "Enterprise", True),
    ]
    with crash_when_publishing(HISTORY_TABLE):
        receive((1, "Enterprise", "2026-02-02"), (None, "SMB", "2026-02-02"))
    assert receive() == [(5, "SMB", False), (6, "Enterprise", True)]
    assert receive((1, "Mid-Market", "2026-02-02")) == [(5, "SMB", True)]
    with crash_when_publishing(HISTORY_TABLE, after=True):
        receive((2, "SMB", "2026-01-05"))
    assert receive() == [(5, "SMB", True), (7, "SMB", True)]
    reasons = collect_multiset(warehouse.read(REJECTED_EXTRACTS_TABLE).select("reason"))
    assert reasons == {("conflicting_rows",): 2, ("missing_customer_key",): 1}
