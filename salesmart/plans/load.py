"""The full warehouse load, from export files to a validated and published star schema."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from salesmart.plans.facts import stage_validated_fact, upsert_orders
from salesmart.plans.history import update_history
from salesmart.plans.staging import refresh_clean_orders, stage_exports
from salesmart.session import run_concurrently
from salesmart.sources.tables import Draft
from salesmart.sources.warehouse import DIMENSION_TABLES, HISTORY_TABLE, Warehouse
from salesmart.transforms.facts import build_fact_sales


@dataclass(frozen=True)
class ResumableLoad:
    """An idempotent load for one date, which can be restarted any number of times.

    Each stage commits the load id atomically with its table, so a restart can detect and skip
    completed stages from the stored tables alone. A second, different load on the same date
    needs its own `sequence`.
    """

    warehouse: Warehouse
    load_date: date
    sequence: int = 1

    @property
    def id(self) -> str:
        return f"{self.load_date}/{self.sequence}"

    def has_finished(self, table: str) -> bool:
        """Return whether this load has already published `table`."""
        return self.warehouse.table(table).mark("load") == self.id

    def prepare(
        self, raw: DataFrame, customers: DataFrame, products: DataFrame
    ) -> list[Draft]:
        """Publish cleaned orders and history; stage and validate the fact without publishing it."""

        def prepare_fact() -> list[Draft]:
            if not self.has_finished("stg_orders_clean"):
                refresh_clean_orders(self.warehouse, raw, load=self.id)
            if self.has_finished("fact_sales"):
                return []
            fact = build_fact_sales(
                self.warehouse.read("stg_orders_clean"), customers, products
            )
            return [stage_validated_fact(self.warehouse, fact, customers, products)]

        def load_history() -> None:
            if not self.has_finished(HISTORY_TABLE):
                update_history(self.warehouse, customers, self.load_date, load=self.id)

        drafts, _ = run_concurrently(self.warehouse.spark, prepare_fact, load_history)
        return drafts

    def publish(self, drafts: list[Draft]) -> None:
        """Publish the staged tables, and mark them as finished for this load."""
        self.warehouse.publish(drafts, load=self.id)

    def run(self, raw: DataFrame, customers: DataFrame, products: DataFrame) -> None:
        """Refresh the cleaned orders, history and the fact from staged rows."""
        self.publish(self.prepare(raw, customers, products))


def load_warehouse(
    warehouse: Warehouse,
    export_folder: str,
    dimensions: Mapping[str, DataFrame],
    load_date: date,
    sequence: int = 1,
    by_header: bool = False,
) -> None:
    """Load the export files and the four `dimensions`, or resume that load.

    The calendar, dimension and fact tables are published together in the final step, so a load
    that is interrupted or fails validation leaves the existing star unchanged.
    """
    load = ResumableLoad(warehouse, load_date, sequence)
    if load.has_finished("fact_sales"):
        return

    def stage_raw() -> None:
        if not load.has_finished("stg_orders_raw"):
            stage_exports(warehouse, export_folder, by_header, load=load.id)

    tables = {name: dimensions[name] for name in DIMENSION_TABLES}
    tables["dim_date"] = warehouse.calendar.days(warehouse.spark)
    staged, _ = run_concurrently(
        warehouse.spark, lambda: warehouse.stage_all(tables), stage_raw
    )
    dimension_drafts = dict(zip(tables, staged))

    fact_drafts = load.prepare(
        warehouse.read("stg_orders_raw"),
        dimension_drafts["dim_customer"].read(),
        dimension_drafts["dim_product"].read(),
    )
    load.publish([*staged, *fact_drafts])


def merge_exports(
    warehouse: Warehouse, export_folder: str, by_header: bool = True
) -> DataFrame:
    """Run an incremental load: stage the export files, then upsert their orders into the fact.

    Columns are matched by header name by default, since some files reorder or omit columns.
    Returns each upserted order with its `load_action`.
    """
    # This overwrites staging, so clear the load id to make an interrupted full load stage again.
    stage_exports(warehouse, export_folder, by_header, load=None)
    refresh_clean_orders(warehouse, warehouse.read("stg_orders_raw"), load=None)
    orders = warehouse.read("stg_orders_clean")
    star_tables = warehouse.star().tables
    batch = build_fact_sales(
        orders, star_tables["dim_customer"], star_tables["dim_product"]
    )
    return upsert_orders(warehouse, batch)
