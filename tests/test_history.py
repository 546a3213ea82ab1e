"""Tests for SCD Type 2 customer history against a row-by-row reference implementation."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from salesmart.model.calendar import Calendar
from salesmart.plans.history import (
    HISTORY_REPAIRS_TABLE,
    backfill_history,
    repair_stored_history,
    update_history,
)
from salesmart.quality.history import audit_customer_history
from salesmart.quality.integrity import IntegrityError
from salesmart.queries import history as history_queries
from salesmart.queries import history_sql, streams
from salesmart.queries.context import LOAD_DATE
from salesmart.schemas import CUSTOMER_ATTRIBUTE_COLUMNS, CUSTOMER_HISTORY, DIM_CUSTOMER
from salesmart.sources.warehouse import (
    HISTORY_TABLE,
    OPEN_PARTITIONS,
    REJECTED_EXTRACTS_TABLE,
)
from salesmart.transforms.as_of import build_customer_timeline
from salesmart.transforms.history import OPEN_END_DATE, ChangeRule, scd2_apply
from tests.odd_tables import SEGMENTS, generate_edge_case_rows, write_tables
from tests.support import (
    assert_same_table,
    collect_multiset,
    create_df,
    read_rows,
    run_sql,
    collect_tuples,
    without_broadcasts,
)


def reference_scd2_apply(
    history: list[dict], batch: list[dict], effective_date: date
) -> None:
    current_versions = defaultdict(list)
    for version in history:
        if version["is_current"]:
            current_versions[version["customer_key"]].append(version)
    for row in batch:
        for version in current_versions[row["customer_key"]]:
            pairs = [(version[name], row[name]) for name in ("segment", "region_key")]
            if any(None not in pair and pair[0] != pair[1] for pair in pairs):
                version.update(valid_to=effective_date, is_current=False)
        if not any(
            version["is_current"] for version in current_versions[row["customer_key"]]
        ):
            scd_fields = {
                "customer_sk": None,
                "valid_from": effective_date,
                "valid_to": OPEN_END_DATE,
            }
            history.append({**row, **scd_fields, "is_current": True})


def reference_validate_extracts(
    extracts: list[dict],
) -> tuple[dict[date, list[dict]], Counter]:
    columns = ["customer_key", *CUSTOMER_ATTRIBUTE_COLUMNS, "extract_date"]
    distinct_rows = defaultdict(set)
    for row in extracts:
        distinct_rows[row["customer_key"], row["extract_date"]].add(
            tuple(row[name] for name in columns)
        )
    batches, rejected = defaultdict(list), Counter()
    for (key, extract_date), rows in distinct_rows.items():
        if key is None or len(rows) > 1:
            reason = "missing_customer_key" if key is None else "conflicting_rows"
            rejected.update((*row, reason) for row in rows)
        else:
            batches[extract_date].append(dict(zip(columns, *rows)))
    return batches, rejected


def reference_scd2_backfill(data_dir: str) -> list[dict]:
    history = read_rows(data_dir, HISTORY_TABLE)
    batches, _ = reference_validate_extracts(read_rows(data_dir, "crm_extracts"))
    for extract_date in sorted(batches):
        reference_scd2_apply(history, batches[extract_date], extract_date)
    return history


def assert_same_history(
    actual_df, expected: list[dict], consecutive_keys: bool = True
) -> None:
    existing_keys = {version["customer_sk"] for version in expected} - {None}
    rows = collect_tuples(actual_df)
    assert actual_df.columns == CUSTOMER_HISTORY.names
    assert Counter(
        (key if key in existing_keys else None, *rest) for key, *rest in rows
    ) == Counter(
        tuple(version[name] for name in CUSTOMER_HISTORY.names) for version in expected
    )
    first_new_key = max(existing_keys, default=0) + 1
    new_versions = sorted(
        (row[0], row[6]) for row in rows if row[0] not in existing_keys
    )
    new_keys = [key for key, _ in new_versions]
    start_dates = [day for _, day in new_versions]
    assert len(set(new_keys)) == len(new_keys) and all(
        key >= first_new_key for key in new_keys
    )
    if consecutive_keys:
        assert new_keys == list(range(first_new_key, first_new_key + len(new_keys)))
        assert start_dates == sorted(start_dates)


def test_daily_merge_matches_reference(spark, data_dir):
    expected = read_rows(data_dir, HISTORY_TABLE)
    reference_scd2_apply(expected, read_rows(data_dir, "dim_customer"), LOAD_DATE)
    assert_same_history(history_queries.scd2_apply(spark, data_dir), expected)


def test_backfill_matches_one_merge_per_extract(spark, data_dir):
    assert_same_history(
        history_queries.scd2_backfill(spark, data_dir),
        reference_scd2_backfill(data_dir),
    )


def test_stream_matches_backfill_regardless_of_arrival_order(spark, data_dir):
    streamed_df = streams.stream_customer_history(spark, data_dir)
    assert_same_history(
        streamed_df, reference_scd2_backfill(data_dir), consecutive_keys=False
    )


def test_merge_creates_history_and_is_idempotent(warehouse, odd):
    update_history(warehouse, odd["dim_customer"], LOAD_DATE)
    initial_rows = collect_multiset(warehouse.read(HISTORY_TABLE))
    assert sorted(row[0] for row in initial_rows) == list(
        range(1, odd["dim_customer"].count() + 1)
    )
    update_history(warehouse, odd["dim_customer"], date(2026, 1, 2))
    assert collect_multiset(warehouse.read(HISTORY_TABLE)) == initial_rows


def test_merge_does_not_rewrite_closed_versions_or_reuse_surrogate_keys(
    spark, warehouse
):
    history = warehouse.table(HISTORY_TABLE)
    versions = [
        (9, 7, "A", None, "SMB", 1, "2025-01-01", LOAD_DATE, False),
        (2, 7, "A", None, "SMB", 2, LOAD_DATE, OPEN_END_DATE, True),
    ]
    history.replace(create_df(spark, CUSTOMER_HISTORY, versions))
    closed_version_files = set(history.read([LOAD_DATE.year]).inputFiles())
    update_history(
        warehouse, create_df(spark, DIM_CUSTOMER, [(7, "A", None, "SMB", 3)]), LOAD_DATE
    )
    assert closed_version_files < set(history.read([LOAD_DATE.year]).inputFiles())
    assert collect_tuples(
        history.read(OPEN_PARTITIONS).select("customer_sk", "region_key")
    ) == [(10, 3)]


def test_repaired_history_passes_audit_and_preserves_all_versions(warehouse, odd):
    warehouse.replace(HISTORY_TABLE, odd[HISTORY_TABLE])
    changes_df = repair_stored_history(warehouse)
    repaired_df = warehouse.read(HISTORY_TABLE)
    expiry_columns = ["valid_to", "is_current"]
    assert audit_customer_history(repaired_df).isEmpty()
    assert collect_multiset(repaired_df.drop(*expiry_columns)) == collect_multiset(
        odd[HISTORY_TABLE].drop(*expiry_columns)
    )
    assert repair_stored_history(warehouse).isEmpty()
    assert collect_multiset(changes_df) and collect_multiset(
        warehouse.read(HISTORY_REPAIRS_TABLE)
    ) == collect_multiset(changes_df)


def test_merge_rejects_null_and_duplicate_keys(spark, warehouse):
    batch_df = create_df(spark, DIM_CUSTOMER, [(1,), (1,), (2,), (None,)])
    with pytest.raises(IntegrityError) as exc_info:
        update_history(warehouse, batch_df, LOAD_DATE)
    assert exc_info.value.violations == {
        "missing_customer_key": 1,
        "repeated_customer_key": 2,
    }
    assert warehouse.read(HISTORY_TABLE).isEmpty()


@pytest.mark.parametrize(
    "rule, versions",
    [
        (ChangeRule(), 1),
        (ChangeRule(null_safe=True), 2),
        (ChangeRule(("customer_name",)), 2),
    ],
)
def test_change_rule_controls_tracked_columns_and_null_handling(spark, rule, versions):
    history = [(1, 7, "Old", "Rail", None, 1, "2024-01-01", OPEN_END_DATE, True)]
    batch_df = create_df(spark, DIM_CUSTOMER, [(7, "New", "Rail", "SMB", 1)])
    merged_df = scd2_apply(
        create_df(spark, CUSTOMER_HISTORY, history), batch_df, LOAD_DATE, rule
    )
    assert merged_df.count() == versions


def test_restarted_backfill_applies_each_extract_once(warehouse, odd, odd_dir):
    warehouse.replace(HISTORY_TABLE, odd[HISTORY_TABLE])
    extracts_df = odd["crm_extracts"]
    assert (
        len(
            backfill_history(
                warehouse, extracts_df.where("extract_date < '2026-02-01'")
            )
        )
        == 4
    )
    assert len(backfill_history(warehouse, extracts_df)) == 8
    assert backfill_history(warehouse, extracts_df) == []
    assert_same_history(warehouse.read(HISTORY_TABLE), reference_scd2_backfill(odd_dir))
    _, rejected = reference_validate_extracts(read_rows(odd_dir, "crm_extracts"))
    assert collect_multiset(warehouse.read(REJECTED_EXTRACTS_TABLE)) == rejected


def test_backfill_rejects_out_of_order_extract(warehouse, odd):
    backfill_history(
        warehouse, odd["crm_extracts"].where("extract_date > '2026-03-01'")
    )
    with pytest.raises(ValueError, match="2026-01-05"):
        backfill_history(warehouse, odd["crm_extracts"])


def test_timeline_resolves_overlaps_to_latest_version(spark):
    periods = {
        1: ("2020-01-01", OPEN_END_DATE),
        5: ("2024-01-01", "2024-07-01"),
        3: ("2024-02-01", "2024-03-01"),
        9: ("2025-01-01", "2025-01-01"),
    }
    rows = [
        {
            "customer_sk": key,
            "customer_key": 7,
            "valid_from": valid_from,
            "valid_to": valid_to,
        }
        for key, (valid_from, valid_to) in periods.items()
    ]
    timeline_df = build_customer_timeline(
        create_df(spark, CUSTOMER_HISTORY, rows), Calendar(), []
    )
    assert sorted(
        collect_tuples(timeline_df.select("start", "stop", "version.customer_sk"))
    ) == [
        (date(2023, 1, 1), date(2024, 1, 1), 1),
        (date(2024, 1, 1), date(2024, 7, 1), 5),
        (date(2024, 7, 1), date(2026, 1, 1), 1),
    ]


@pytest.fixture(scope="module")
def piled_up_dir(tmp_path_factory) -> str:
    """Write skewed tables: one customer has thousands of versions, about half starting on the same day."""
    rng, versions = random.Random(1), []
    for key in rng.sample(range(2_000_000), 3_000):
        valid_from = date(2023, 1, 1) + timedelta(
            rng.choice([420, rng.randrange(1_100)])
        )
        valid_to = valid_from + timedelta(rng.randrange(-1, 60))
        versions.append(
            (key, 1, "A", None, rng.choice(SEGMENTS), 1, valid_from, valid_to, False)
        )
    rows_by_table = {**generate_edge_case_rows(seed=1), HISTORY_TABLE: versions}
    return write_tables(tmp_path_factory.mktemp("piled_up"), rows_by_table)


@pytest.mark.parametrize(
    "name",
    [
        "segment_migration",
        "join_as_of",
        "audit_customer_history",
        "repair_customer_history",
    ],
)
def test_queries_match_reference_sql_on_skewed_history(spark, piled_up_dir, name):
    with without_broadcasts(spark):
        actual = getattr(history_queries, name)(spark, piled_up_dir).toArrow()
    assert_same_table(actual, run_sql(getattr(history_sql, name.upper()), piled_up_dir))
