from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesmart.model.star import Star
from salesmart.plans.handover import export_star_csv, load_star_csv
from salesmart.quality.integrity import IntegrityError
from salesmart.schemas import DIM_REGION
from salesmart.session import new_scratch_path
from salesmart.sources.exports import SOURCE_HEADER, land_files, to_source_layout
from salesmart.sources.tables import ConcurrentWriteError, Layout, Table
from salesmart.sources.typed_csv import write_csv
from salesmart.sources.warehouse import HISTORY_TABLE, STAR_TABLES, Warehouse
from tests.support import (
    collect_multiset,
    crash_when_publishing,
    create_df,
    read_rows,
    collect_tuples,
)


def test_staged_rows_are_invisible_until_published(spark, tmp_path):
    writer = Table(spark, tmp_path)
    reader = Table(spark, tmp_path)
    writer.replace(spark.range(2))
    snapshot_df = reader.read()
    staged_write = writer.stage(spark.range(5))
    assert reader.read().count() == 2
    staged_write.replace_table(load="second")
    assert (reader.read().count(), reader.mark("load")) == (5, "second")
    assert snapshot_df.count() == 2


def test_stale_write_raises_concurrent_write_error(spark, tmp_path):
    stale_write = Table(spark, tmp_path).stage(spark.range(1))
    Table(spark, tmp_path).replace(spark.range(2))
    with pytest.raises(ConcurrentWriteError):
        stale_write.replace_table()
    table = Table(spark, tmp_path)
    assert table.read().count() == 2
    assert [
        folder.rpartition("/")[2] for folder in table.unused_folders()
    ] == stale_write.folders


def test_write_rejects_mismatched_column_types(warehouse, odd):
    regions_df = odd["dim_region"]
    with pytest.raises(TypeError):
        warehouse.replace(
            "dim_region", regions_df.withColumn("region_key", regions_df.country)
        )


def test_fact_files_are_partitioned_by_month_and_sorted(tmp_path, warehouse, odd):
    warehouse.replace("fact_sales", odd["fact_sales"])
    assert collect_multiset(
        warehouse.replace("fact_sales", odd["fact_sales"])
    ) == collect_multiset(odd["fact_sales"])
    files = list(tmp_path.rglob("*.parquet"))
    assert files
    for file in files:
        rows = pq.ParquetFile(file).read().to_pylist()
        assert {f"month_key={row['date_key'] // 100}" for row in rows} == {
            file.parent.name
        }
        keys = [(row["customer_key"], row["product_key"]) for row in rows]
        assert keys == sorted(keys)
    february_files = warehouse.table("fact_sales").read([202402]).inputFiles()
    assert february_files and all("month_key=202402" in file for file in february_files)


def test_catalog_tables_reflect_each_published_snapshot(spark, tmp_path, odd):
    warehouse = Warehouse(spark, tmp_path, namespace="test_sales")
    warehouse.set_up()
    assert spark.catalog.getDatabase("test_sales").description
    assert spark.table("test_sales.fact_sales").dtypes == [
        *odd["fact_sales"].dtypes,
        ("month_key", "bigint"),
    ]

    warehouse.replace_all({name: odd[name] for name in ("fact_sales", HISTORY_TABLE)})
    fact_table = warehouse.table("fact_sales")
    fact_table.stage(fact_table.read([202402]).limit(1)).replace_partitions()
    assert collect_multiset(spark.table("test_sales.fact_sales")) == collect_multiset(
        fact_table.scan()
    )

    warehouse.set_up()
    assert spark.table("test_sales.fact_sales").isEmpty()
    assert collect_multiset(
        spark.table(f"test_sales.{HISTORY_TABLE}")
    ) == collect_multiset(odd[HISTORY_TABLE])


def test_single_month_query_reads_only_current_partition_files(spark, tmp_path, odd):
    warehouse = Warehouse(spark, tmp_path, namespace="monthly_sales")
    for _ in range(3):
        warehouse.replace("fact_sales", odd["fact_sales"])
    fact_table = warehouse.table("fact_sales")
    total_file_count = len(list(tmp_path.rglob("*.parquet")))
    february_df = spark.sql(
        "SELECT * FROM monthly_sales.fact_sales WHERE month_key = 202402"
    )
    assert set(february_df.inputFiles()) == set(fact_table.read([202402]).inputFiles())
    all_months_df = spark.table("monthly_sales.fact_sales")
    assert set(all_months_df.inputFiles()) == set(fact_table.read().inputFiles())
    assert total_file_count > 2.5 * len(fact_table.read().inputFiles())


def test_readers_see_previous_snapshot_of_all_tables_after_failed_load(
    spark, tmp_path, odd
):
    def get_visible_row_counts() -> set[int]:
        star = Warehouse(spark, tmp_path).star()
        catalog_dfs = [spark.table(f"whole_sales.{name}") for name in STAR_TABLES]
        return {df.count() for df in [*star.tables.values(), *catalog_dfs]}

    warehouse = Warehouse(spark, tmp_path, namespace="whole_sales")
    warehouse.replace_all({name: odd[name].limit(1) for name in STAR_TABLES})
    new_tables = {name: odd[name].limit(2) for name in STAR_TABLES}
    with crash_when_publishing("fact_sales"):
        warehouse.replace_all(new_tables)
    assert get_visible_row_counts() == {1}
    warehouse.replace_all(new_tables)
    assert get_visible_row_counts() == {2}
    warehouse.replace("dim_region", odd["dim_region"].limit(3))
    assert get_visible_row_counts() == {2, 3}


def test_table_exceeding_max_writes_is_compacted_into_one_folder(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(spark.range(100_000), batch=1)
    for expected_folder_count in (2, 3, 1, 2, 3):
        table.append(spark.range(1))
        table.compact(max_writes=3)
        assert len(table.current().folders) == expected_folder_count
    assert (table.read().count(), table.mark("batch")) == (100_005, 1)


def test_compaction_fully_rewrites_only_fragmented_partitions(spark, tmp_path):
    table = Table(
        spark, tmp_path, layout=Layout("parity", lambda: F.expr("int(id % 2)"))
    )
    table.append(spark.range(100_000))
    unaffected_files = set(table.read([1]).inputFiles())
    for _ in range(2):
        table.append(spark.range(1))
    table.compact(lambda df: df.distinct(), max_writes=2)
    assert table.partitions() == {0: 1, 1: 1}
    assert unaffected_files < set(table.read().inputFiles())
    assert table.read().count() == 100_000


def test_land_files_preserves_content(tmp_path, odd, odd_dir):
    contents = [
        row["csv_text"].encode() for row in read_rows(odd_dir, "order_export_files")
    ]
    for _ in range(2):
        assert land_files(odd["order_export_files"], tmp_path) == len(contents)
    assert sorted(file.read_bytes() for file in tmp_path.iterdir()) == sorted(contents)


def test_land_files_prevents_overwrites_and_path_traversal(spark, tmp_path):
    # The synthetic file name attempts a path traversal.
    schema = "file_name string, csv_text string"
    landing_dir = tmp_path / "landing"
    land_files(create_df(spark, schema, [("a/../../b.csv", "first")]), landing_dir)
    with pytest.raises(Exception, match="FileExistsError"):
        land_files(create_df(spark, schema, [("a/../../b.csv", "second")]), landing_dir)
    assert list(tmp_path.iterdir()) == [landing_dir]
    assert [file.read_text() for file in landing_dir.iterdir()] == ["first"]


def test_every_export_file_starts_with_the_source_header(tmp_path, odd):
    rows_written = write_csv(
        to_source_layout(Star(odd)).repartition(3), f"{tmp_path}/out"
    )
    assert rows_written == odd["fact_sales"].count()
    headers = [
        file.read_text().partition("\n")[0] for file in tmp_path.glob("out/*.csv")
    ]
    assert headers == [",".join(SOURCE_HEADER)] * 3


def test_empty_input_writes_no_csv(spark, tmp_path):
    assert write_csv(spark.range(0), f"{tmp_path}/out") == 0
    assert not list(tmp_path.iterdir())


def test_csv_round_trip_preserves_strings(spark, tmp_path, warehouse):
    # Synthetic labels covering whitespace, quoting, line break and encoding edge cases.
    labels = [
        " a ",
        'x,"y"',
        '""',
        "a\r\nb",
        "a\nb\\",
        "\r",
        "#",
        "\ufeffz",
        "日本",
        "\t",
        None,
    ]
    regions_df = create_df(
        spark, DIM_REGION, [(key, text, text, text) for key, text in enumerate(labels)]
    )
    assert export_star_csv(spark, {"dim_region": regions_df}, f"{tmp_path}/csv") == {
        "dim_region": 11
    }
    load_star_csv(warehouse, f"{tmp_path}/csv", ["dim_region"])
    assert collect_multiset(warehouse.read("dim_region")) == collect_multiset(
        regions_df
    )


def _write_source_tables(source_dir: Path, products: str) -> str:
    (source_dir / "dim_product").mkdir(parents=True)
    (source_dir / "dim_product/part.csv").write_bytes(
        f"key,name,a,b,price\r\n{products}\r\n".encode()
    )
    return str(source_dir)


def test_csv_load_accepts_crlf_line_endings(tmp_path, warehouse):
    load_star_csv(
        warehouse,
        _write_source_tables(tmp_path, "1,Kit,,,2.50\r\n2,,,,"),
        ["dim_product"],
    )
    loaded_df = warehouse.read("dim_product").select("product_key", "unit_list_price")
    assert sorted(collect_tuples(loaded_df)) == [(1, 2.5), (2, None)]


# Synthetic malformed records.
@pytest.mark.parametrize(
    "record", ["x,Kit,,,1", "1,Kit,,,cheap", "1,Kit,,,1e20", "1,Kit"]
)
def test_malformed_record_fails_csv_load(tmp_path, warehouse, record):
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        load_star_csv(
            warehouse, _write_source_tables(tmp_path, record), ["dim_product"]
        )
    assert not warehouse.table("dim_product").exists()


def test_null_primary_key_fails_entire_csv_load(tmp_path, warehouse):
    with pytest.raises(IntegrityError, match="dim_product.product_key"):
        load_star_csv(
            warehouse,
            _write_source_tables(tmp_path, ",Kit,,,1"),
            ["dim_region", "dim_product"],
        )
    assert not warehouse.table("dim_region").exists()


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")
