"""Helpers for building small tables and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.sources.files import Folder
from salesmart.sources.folder import SOURCE_TABLES

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Spark config per test dataset. The edge-case ("odd") set uses shuffle joins and a non-UTC time zone.
TABLE_SETS = {
    "sample": {},
    "odd": {**NO_BROADCASTS, "spark.sql.session.timeZone": "Asia/Tokyo"},
    "empty": {},
}


def _convert(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value + "+00:00")
    return value


def create_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted columns are null; dates may be ISO strings."""
    arrow_schema = to_arrow_schema(schema.toNullable())
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    columns = {
        f.name: [_convert(record.get(f.name), f.type) for record in records]
        for f in arrow_schema
    }
    return pa.table(columns, schema=arrow_schema)


def create_df(spark, schema: StructType | str, rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows))


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_multiset(result: DataFrame | pa.Table) -> Counter:
    return Counter(collect_tuples(result))


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SOURCE_TABLES:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql).arrow())


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_table(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match. Only floats are compared with a tolerance."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual_rows = collect_tuples(actual)
    expected_rows = collect_tuples(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark, values: dict):
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def without_broadcasts(spark):
    """Disable automatic broadcast joins, since production customer tables are too large for them."""
    return settings(spark, NO_BROADCASTS)


class SimulatedCrash(Exception):
    pass


@contextmanager
def crash_when_publishing(table_name: str, after: bool = False):
    """Inject a crash just before (or `after`) the table is published and assert the job fails."""
    original_write_new = Folder.write_new

    def failing_write_new(folder: Folder, name: str, text: str) -> None:
        is_target = folder.uri.endswith(f"/{table_name}")
        if after or not is_target:
            original_write_new(folder, name, text)
        if is_target:
            raise SimulatedCrash("simulated crash")

    with patch.object(Folder, "write_new", failing_write_new):
        with pytest.raises(Exception, match="simulated crash"):
            yield
