"""Tests for batch job idempotency and crash recovery."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from salesmart.model.star import Star
from salesmart.plans import facts, held_orders
from salesmart.plans.dashboard import DATASETS, refresh_dashboard
from salesmart.plans.load import load_warehouse
from salesmart.plans.staging import route_rejects
from salesmart.quality.integrity import IntegrityError
from salesmart.queries.context import (
    LOAD_DATE,
    create_landing_folder,
    create_seeded_warehouse,
)
from salesmart.schemas import CRM_EXTRACTS, FACT_SALES
from salesmart.sources.folder import SourceFolder
from salesmart.sources.warehouse import (
    HELD_ORDERS_TABLE,
    HISTORY_TABLE,
    REBUILDABLE_TABLES,
    Warehouse,
)
from tests.support import (
    assert_same_table,
    collect_multiset,
    crash_when_publishing,
    create_df,
    collect_tuples,
)

STAGES = ["stg_orders_raw", "stg_orders_clean", HISTORY_TABLE, "fact_sales"]
LOADED_TABLES = {
    *REBUILDABLE_TABLES,
    *STAGES,
    "audit_staging_quality",
    "audit_fact_orphans",
}


def versions(warehouse: Warehouse, table_names) -> dict[str, int]:
    return {name: warehouse.table(name).current().number for name in table_names}


@pytest.fixture(scope="module")
def exports(spark, odd_dir) -> str:
    return create_landing_folder(spark, SourceFolder(spark, odd_dir))


@pytest.fixture(scope="module")
def uninterrupted(spark, odd_dir, exports) -> Warehouse:
    sources = SourceFolder(spark, odd_dir)
    warehouse = create_seeded_warehouse(spark, sources, "fact_sales", HISTORY_TABLE)
    load_warehouse(warehouse, exports, sources, LOAD_DATE)
    return warehouse


@pytest.mark.parametrize("stage", STAGES)
def test_crashed_load_resumes_without_rerunning_completed_stages(
    spark, odd, exports, uninterrupted, stage
):
    warehouse = create_seeded_warehouse(spark, odd, "fact_sales", HISTORY_TABLE)
    with crash_when_publishing(stage):
        load_warehouse(warehouse, exports, odd, LOAD_DATE)
    assert collect_multiset(warehouse.read("fact_sales")) == collect_multiset(
        odd["fact_sales"]
    )

    for _ in range(2):
        load_warehouse(Warehouse(spark, warehouse.root), exports, odd, LOAD_DATE)
    assert versions(warehouse, STAGES) == versions(uninterrupted, STAGES)
    for name in LOADED_TABLES:
        assert collect_multiset(warehouse.read(name)) == collect_multiset(
            uninterrupted.read(name)
        ), name


def test_reloading_same_input_on_later_date_is_idempotent(warehouse, odd, exports):
    load_warehouse(warehouse, exports, odd, LOAD_DATE)
    initial_tables = {
        name: collect_multiset(warehouse.read(name)) for name in LOADED_TABLES
    }
    load_warehouse(warehouse, exports, odd, date(2026, 1, 2))
    assert warehouse.table("fact_sales").current().number == 2
    assert {
        name: collect_multiset(warehouse.read(name)) for name in LOADED_TABLES
    } == initial_tables


def test_fact_with_orphaned_keys_is_audited_and_not_published(warehouse, odd):
    with pytest.raises(IntegrityError) as exc_info:
        facts.stage_validated_fact(
            warehouse, odd["fact_sales"], odd["dim_customer"], odd["dim_product"]
        )
    assert (
        dict(collect_tuples(warehouse.read("audit_fact_orphans")))
        == exc_info.value.violations
    )
    assert not warehouse.table("fact_sales").exists()


def test_month_failing_validation_keeps_existing_rows(spark, warehouse, odd):
    warehouse.replace(
        "fact_sales", create_df(spark, FACT_SALES, [(1, 20240101), (2, 20240201)])
    )
    fact_rows = [(3, 20240102, 1, 1), (4, 20240202, 1, 1), (5, 20240203, 999, 1)]
    star = Star(odd).with_tables(fact_sales=create_df(spark, FACT_SALES, fact_rows))
    status_df = facts.publish_valid_months(warehouse, star).select(
        "month_key", "status"
    )
    assert dict(collect_tuples(status_df)) == {202401: "published", 202402: "failed"}
    assert sorted(collect_tuples(warehouse.read("fact_sales").select("order_id"))) == [
        (2,),
        (3,),
    ]


@pytest.fixture
def stocked(warehouse, odd) -> Warehouse:
    """Return a warehouse seeded with the customer and product dimensions but no sales."""
    warehouse.replace_all({name: odd[name] for name in ("dim_customer", "dim_product")})
    return warehouse


def test_upsert_with_orphaned_customer_key_is_not_published(spark, stocked):
    batch_df = create_df(
        spark, FACT_SALES, [(1, 20240101, 1, 1), (2, 20240201, 999, 1)]
    )
    with pytest.raises(IntegrityError, match="orphaned_customer_key: 1"):
        facts.upsert_orders(stocked, batch_df)
    assert not stocked.table("fact_sales").exists()
    audit_df = stocked.read(facts.MERGE_AUDIT_TABLE).select(
        "merge_no", "month_key", "orphaned_rows"
    )
    assert sorted(collect_tuples(audit_df)) == [(1, 202401, 0), (1, 202402, 1)]


def test_quarantined_orders_are_released_in_full_exactly_once(spark, stocked):
    def read_order_ids(table: str) -> list[int]:
        return sorted(row.order_id for row in stocked.read(table).collect())

    fact_rows = [
        (1, 20240101, 1, 1),
        (2, 20240101, 1, 1),
        (2, 20240201, 999, 1),
        (3, 20240101, 1, 999),
    ]
    assert not held_orders.merge_or_quarantine(
        stocked, create_df(spark, FACT_SALES, fact_rows)
    )
    assert collect_multiset(stocked.read(HELD_ORDERS_TABLE).select("reason")) == {
        ("refused_batch",): 2,
        ("orphaned_customer_key",): 1,
        ("orphaned_product_key",): 1,
    }
    with crash_when_publishing(HELD_ORDERS_TABLE):
        held_orders.release_quarantined_orders(stocked)
    assert (read_order_ids("fact_sales"), read_order_ids(HELD_ORDERS_TABLE)) == (
        [1],
        [1, 2, 2, 3],
    )

    extract_dates = {"SMB": "2026-01-05", "Enterprise": "2026-01-12"}
    extracts = [
        (999, "New", None, segment, 1, day, "2026-02-01T00")
        for segment, day in extract_dates.items()
    ]
    for _ in range(2):
        held_orders.add_missing_customers(
            stocked, create_df(spark, CRM_EXTRACTS, extracts)
        )
        held_orders.release_quarantined_orders(stocked)
        assert (read_order_ids("fact_sales"), read_order_ids(HELD_ORDERS_TABLE)) == (
            [1, 2, 2],
            [3],
        )
    new_customer_df = stocked.read("dim_customer").where("customer_key = 999")
    assert [row.segment for row in new_customer_df.collect()] == ["Enterprise"]

    assert held_orders.merge_or_quarantine(
        stocked, create_df(spark, FACT_SALES, [(3, 20240101, 1, 1)])
    )
    assert (read_order_ids("fact_sales"), read_order_ids(HELD_ORDERS_TABLE)) == (
        [1, 2, 2, 3],
        [],
    )


@pytest.mark.usefixtures("stocked")
def test_upsert_moves_orders_without_rewriting_unaffected_partitions(spark, warehouse):
    fact = warehouse.table("fact_sales")
    fact.replace(
        create_df(spark, FACT_SALES, [(1, 20240101), (1, 20240102), (2, 20240201)])
    )
    february_files = fact.read([202402]).inputFiles()
    batch_df = create_df(spark, FACT_SALES, [(1, 20240301, 1, 1), (3, 20240302, 1, 1)])
    with crash_when_publishing("fact_sales"):
        facts.upsert_orders(warehouse, batch_df)
    assert fact.read([202401]).count() == 2

    for _ in range(2):
        facts.upsert_orders(warehouse, batch_df)
        stored_rows = sorted(collect_tuples(fact.read().select("order_id", "date_key")))
        assert stored_rows == [(1, 20240301), (2, 20240201), (3, 20240302)]
    assert fact.read([202402]).inputFiles() == february_files


@pytest.mark.usefixtures("stocked")
def test_new_orders_append_files_until_partition_is_compacted(spark, warehouse):
    fact = warehouse.table("fact_sales")
    fact.replace(
        create_df(spark, FACT_SALES, [(1, 20240101), (2, 20240201)]), load="first"
    )
    initial_files = set(fact.read().inputFiles())
    february_files = fact.read([202402]).inputFiles()
    facts.upsert_orders(warehouse, create_df(spark, FACT_SALES, [(3, 20240102, 1, 1)]))
    assert initial_files < set(fact.read().inputFiles())

    rows = collect_multiset(fact.read())
    assert facts.compact_fact(warehouse, max_writes=2) == []
    assert facts.compact_fact(warehouse) == [202401]
    assert fact.partitions() == {202401: 1, 202402: 1}
    assert (collect_multiset(fact.read()), fact.mark("load")) == (rows, "first")
    assert fact.read([202402]).inputFiles() == february_files


def test_restate_regions_updates_only_region_key_and_is_idempotent(warehouse, odd):
    warehouse.replace("fact_sales", odd["fact_sales"])
    restatement_df = facts.restate_regions(warehouse, odd["dim_customer"])
    fact_df = warehouse.read("fact_sales")
    assert collect_multiset(fact_df.drop("region_key")) == collect_multiset(
        odd["fact_sales"].drop("region_key")
    )
    reported_counts_df = restatement_df.groupBy("new_region_key").agg(
        F.sum("line_count")
    )
    assert collect_multiset(fact_df.groupBy("region_key").count()) == collect_multiset(
        reported_counts_df
    )

    rerun_df = facts.restate_regions(warehouse, odd["dim_customer"])
    assert rerun_df.where("old_region_key != new_region_key").isEmpty()
    assert warehouse.table("fact_sales").current().number == 2


def test_route_rejects_adds_no_rows_on_rerun(warehouse, odd):
    for _ in range(2):
        route_rejects(warehouse, odd["stg_orders_raw"])
    row_counts = [
        warehouse.read(f"stg_orders_{suffix}").count()
        for suffix in ("accepted", "quarantine")
    ]
    assert sum(row_counts) == odd["stg_orders_raw"].count()


def test_dashboard_refresh_overwrites_each_dataset_with_its_report(warehouse, odd):
    refresh_dashboard(warehouse, Star(odd))
    star = Star(odd).slice({"year": [2024], "segment": ["SMB"]})
    refresh_dashboard(warehouse, star)
    for name, build_report in DATASETS.items():
        assert_same_table(warehouse.read(name).toArrow(), build_report(star).toArrow())
