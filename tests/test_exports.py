"""Tests for the positional, header-based and streaming order export readers, using synthetic files."""

import pytest
from pyspark.sql import functions as F

from salesmart.plans.load import merge_exports
from salesmart.plans.staging import stage_exports
from salesmart.sources.exports import (
    SOURCE_HEADER,
    read_orders_by_header,
    read_raw_orders,
)
from salesmart.streaming.orders import stream_export_files
from tests.support import collect_multiset, settings, collect_tuples


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.mark.parametrize("reader", ["position", "header", "stream"])
def test_readers_handle_quoted_line_breaks_and_wide_records(
    spark, warehouse, landing, reader
):
    records = {
        '1,"a\r",,4': ("1", "a\r", None, "4"),
        '2,"\r"': ("2", "\r", None, None),
        '3,"x\r\ny\n","""",""': ("3", "x\r\ny\n", '"', None),
        "4" + ",w" * 21_000: ("4", "w", "w", "w"),
        "5" + ',"q"' * 21_000: ("5", "q", "q", "q"),
        ' 6 ,12" pipe,\\,#': (" 6 ", '12" pipe', "\\", "#"),
        ",": (None, None, None, None),
    }
    for name, line_ending in {"lf.csv": "\n", "crlf.csv": "\r\n"}.items():
        lines = ["\ufeff", ",".join(SOURCE_HEADER), *records, "", ""]
        (landing / name).write_bytes(line_ending.join(lines).encode())
    if reader == "stream":
        stream_export_files(warehouse, str(landing)).awaitTermination()
        orders_df = warehouse.read("stg_orders_raw")
    else:
        read_orders = read_raw_orders if reader == "position" else read_orders_by_header
        orders_df = read_orders(spark, str(landing))
    actual_df = orders_df.select(
        "order_id", "order_date", "customer_key", "product_key"
    )
    assert collect_multiset(actual_df) == dict.fromkeys(records.values(), 2)


@pytest.mark.parametrize("reader", ["position", "header", "stream"])
def test_large_file_is_split_across_tasks_unless_it_has_multiline_records(
    spark, warehouse, landing, reader
):
    header = "order_date,OrderID"
    padding_rows = ["1,2" + "," * 8 + "x" * 1_000] * 5_000
    records = {
        header: ("order_date", "OrderID"),
        '"a\r","b,""c"""': ("a\r", 'b,"c"'),
        ' ,12" pipe': (" ", '12" pipe'),
        "4" + ',"q"' * 21_000: ("4", "q"),
    }
    files = {
        "by line+%é.csv": records,
        "spanning.csv": {'"x""\n\ny",3': ('x"\n\ny', "3")},
    }
    expected = {("small.csv", "7", "8"): 1}
    (landing / "small.csv").write_text(f"{header}\n7,8\n")
    for name, file_records in files.items():
        (landing / name).write_bytes(
            "\r\n".join(["\ufeff", header, *padding_rows, "", *file_records]).encode()
        )
        expected |= {(name, "1", "2"): len(padding_rows)} | {
            (name, *row): 1 for row in file_records.values()
        }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        if reader == "stream":
            stream_export_files(warehouse, str(landing)).awaitTermination()
        else:
            stage_exports(warehouse, str(landing), by_header=reader == "header")
    staged_df = warehouse.read("stg_orders_raw")
    columns = (
        ["order_date", "order_id"] if reader == "header" else ["order_id", "order_date"]
    )
    assert collect_multiset(staged_df.select("file_name", *columns)) == expected
    part_file_counts = collect_multiset(
        staged_df.select("file_name", F.input_file_name())
        .distinct()
        .select("file_name")
    )
    assert part_file_counts[("by line+%é.csv",)] >= 5
    assert part_file_counts[("spanning.csv",)] == 1


def test_stream_does_not_launch_one_task_per_file(spark, warehouse, landing):
    tracker = spark.sparkContext.statusTracker()
    original_conf = spark.conf.getAll
    files_per_run = 40 * spark.sparkContext.defaultParallelism
    for run in range(2):
        for order_id in range(run * files_per_run, (run + 1) * files_per_run):
            (landing / f"{order_id}.csv").write_text(f"OrderID\n{order_id}\n")
        query = stream_export_files(warehouse, str(landing), every="1 second")
        try:
            query.processAllAvailable()
            assert spark.streams.get(query.id) is not None
        finally:
            query.stop()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
        stages = [
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        ]
        assert 0 < sum(stage.numTasks for stage in stages) < files_per_run / 2
    assert spark.conf.getAll == original_conf
    staged_df = warehouse.read("stg_orders_raw").select("file_name", "order_id")
    assert collect_multiset(staged_df) == {
        (f"{order_id}.csv", str(order_id)): 1 for order_id in range(2 * files_per_run)
    }


def test_reading_explicit_paths_uses_session_filesystem_config(spark, landing):
    (landing / "a.csv").write_text("OrderID\n7\n")
    mount_key = "fs.viewfs.mounttable.exports.link./landing"
    spark.conf.set(mount_key, landing.as_uri())
    try:
        orders_df = read_raw_orders(spark, ["viewfs://exports/landing/a.csv"])
        assert collect_tuples(orders_df.select("file_name", "order_id")) == [
            ("a.csv", "7")
        ]
    finally:
        spark.conf.unset(mount_key)


def test_header_reader_maps_columns_per_file_without_shuffle(spark, landing, capsys):
    (landing / "a.csv").write_text("QTY ,Notes,quantity,OrderID\n2,x,3,7\n")
    (landing / "b.csv").write_text('order_id,"rep"\n8,5\n9\n')
    orders_df = read_orders_by_header(spark, str(landing))
    assert sorted(
        collect_tuples(
            orders_df.select("file_name", "order_id", "sales_rep_key", "quantity")
        )
    ) == [
        ("a.csv", "7", None, "2"),
        ("b.csv", "8", "5", None),
        ("b.csv", "9", None, None),
    ]
    orders_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_merge_loads_correct_amounts_from_reordered_columns(warehouse, odd, landing):
    warehouse.replace_all({name: odd[name] for name in ("dim_customer", "dim_product")})
    header = "OrderID,order_date,Customer_Key,Product_Key,Rep,qty,net_amount,unit_price"
    (landing / "swapped.csv").write_text(f"{header}\n7,2025-03-01,1,1,1,4,36,10\n")
    merge_exports(warehouse, str(landing))
    amounts_df = warehouse.read("fact_sales").select(
        "gross_amount", "discount_amount", "net_amount"
    )
    assert collect_tuples(amounts_df) == [(40, 4, 36)]
    assert set(dict(collect_tuples(warehouse.read("audit_fact_orphans"))).values()) == {
        0
    }
