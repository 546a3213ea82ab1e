"""Export and import the star schema as CSV, one folder per table."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.relational import union_with_labels
from salesmart.quality.controls import compute_control_totals
from salesmart.quality.integrity import check_not_null, raise_on_violations
from salesmart.session import run_concurrently
from salesmart.sources.files import Folder
from salesmart.sources.tables import Draft
from salesmart.sources.typed_csv import read_typed_csv, write_csv
from salesmart.sources.warehouse import DECLARED_TABLES, STAR_TABLES, Warehouse


def export_star_csv(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, int]:
    """Write each non-empty table to `folder/<name>` and return the row counts by name."""
    write_tasks = [
        partial(write_csv, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    Folder(spark, folder).make()
    return dict(zip(tables, run_concurrently(spark, *write_tasks)))


def load_star_csv(
    warehouse: Warehouse, folder: str, names: Sequence[str] = STAR_TABLES
) -> None:
    """Overwrite each table from `folder/<name>` or `folder/<name>.csv`.

    A table is truncated if neither path exists. A type mismatch or a null in a required column
    fails the whole load.
    """
    input_folder = Folder(warehouse.spark, folder)
    if not input_folder.has(""):
        raise FileNotFoundError(folder)

    def stage(name: str) -> Draft:
        table = warehouse.table(name)
        schema = DECLARED_TABLES[name]
        source = next(filter(input_folder.has, [name, f"{name}.csv"]), None)
        if source is None:
            return table.stage(table.read().limit(0))
        draft = table.stage(
            read_typed_csv(warehouse.spark, f"{folder}/{source}", schema)
        )
        nulls = check_not_null(draft.read(), schema)
        raise_on_violations(
            nulls.selectExpr(f"'missing {name}.' || column_name", "null_count")
        )
        return draft

    warehouse.publish(
        run_concurrently(warehouse.spark, *[partial(stage, name) for name in names])
    )


def compute_star_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals for every column of the fact and dimension tables."""
    totals = {
        name: compute_control_totals(warehouse.read(name)) for name in STAR_TABLES
    }
    return union_with_labels(totals, "table_name")
