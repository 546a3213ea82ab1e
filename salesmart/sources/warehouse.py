"""Warehouse tables, their physical layouts and the SQL namespace that exposes them."""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions.dates import floor_div, month_key
from salesmart.model.calendar import Calendar
from salesmart.model.star import Star
from salesmart.operators.relational import union_with_labels
from salesmart.session import run_concurrently
from salesmart.sources.files import Folder
from salesmart.sources.namespace import Namespace
from salesmart.sources.tables import Draft, Layout, Table, Version

DIMENSION_TABLES = {
    "dim_region": schemas.DIM_REGION,
    "dim_sales_rep": schemas.DIM_SALES_REP,
    "dim_customer": schemas.DIM_CUSTOMER,
    "dim_product": schemas.DIM_PRODUCT,
}
STAR_TABLES = (*DIMENSION_TABLES, "fact_sales")
_STORED_DIMENSIONS = (*DIMENSION_TABLES, "dim_date")
# Tables truncated during setup. Customer history is excluded because no load can rebuild it.
REBUILDABLE_TABLES = {
    "stg_orders_raw": schemas.STAGED_ORDERS,
    "dim_date": schemas.DIM_DATE,
    **DIMENSION_TABLES,
    "fact_sales": schemas.FACT_SALES,
}
HISTORY_TABLE = "dim_customer_scd2"
HELD_ORDERS_TABLE = "stg_held_orders"
REJECTED_EXTRACTS_TABLE = "stg_customer_rejects"
DECLARED_TABLES = {
    **REBUILDABLE_TABLES,
    HISTORY_TABLE: schemas.CUSTOMER_HISTORY,
    HELD_ORDERS_TABLE: schemas.QUARANTINED_LINES,
    REJECTED_EXTRACTS_TABLE: schemas.REJECTED_EXTRACTS,
    "stg_orders_clean": schemas.CLEAN_ORDERS,
    "stg_orders_tracked": schemas.TRACKED_ORDERS,
    "stg_fact_orders": schemas.TRACKED_ORDERS,
    "stg_customer_extracts": schemas.CRM_EXTRACTS,
    "stg_customer_baseline": schemas.CUSTOMER_HISTORY,
    "daily_feed_quality": schemas.DAILY_FEED_QUALITY,
    "daily_revenue": schemas.DAILY_REVENUE,
}

_IDS_PER_BLOCK = 10_000_000
_ID_BLOCKS = 4_096
_HASH_BUCKETS = 16
_MAX_YEAR = 9999

# The history partitions that hold open-ended SCD2 versions.
OPEN_PARTITIONS = range(_MAX_YEAR, _MAX_YEAR + _HASH_BUCKETS)


def _bucket(*columns: Column | str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(_HASH_BUCKETS))


def _id_block() -> Column:
    """Partition by order ID range, so that a batch of recent orders touches few partitions.

    Unparseable IDs are hashed into negative blocks by their raw text.
    """
    block = F.pmod(floor_div("order_id", _IDS_PER_BLOCK), F.lit(_ID_BLOCKS))
    return F.coalesce(block, -1 - _bucket("order_ref"))


def _customer_bucket() -> Column:
    """Bucket by customer key, or by the attribute columns when the key is null to avoid skew."""
    null_key_bucket = _bucket(*schemas.CUSTOMER_ATTRIBUTE_COLUMNS)
    return F.when(F.isnull("customer_key"), null_key_bucket).otherwise(
        _bucket("customer_key")
    )


def _history_partition() -> Column:
    """Partition closed SCD2 versions by end year and current versions by customer bucket."""
    end_year = F.when(~F.col("is_current"), F.year("valid_to"))
    return F.coalesce(end_year, OPEN_PARTITIONS.start + _customer_bucket())


LAYOUTS = {
    "fact_sales": Layout(
        "month_key", month_key, ("customer_key", "product_key"), public=True
    ),
    "dim_date": Layout(cluster_by=("date_key",)),
    HISTORY_TABLE: Layout("history_part", _history_partition),
    "stg_customer_baseline": Layout("history_part", _history_partition),
    "stg_customer_extracts": Layout(
        "customer_bucket", _customer_bucket, many_partitions=True
    ),
    REJECTED_EXTRACTS_TABLE: Layout(
        "customer_bucket", _customer_bucket, many_partitions=True
    ),
    "stg_orders_tracked": Layout("id_block", _id_block, many_partitions=True),
    "stg_fact_orders": Layout("id_block", _id_block, many_partitions=True),
}


class Warehouse:
    """A collection of tables stored under one root folder.

    With a `namespace`, each table can be queried as `namespace.table` once published or registered.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        calendar: Calendar = Calendar(),
        namespace: str | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, root).uri
        self.calendar = calendar
        self.namespace = (
            None if namespace is None else Namespace(spark, namespace, self.root)
        )
        self._tables: dict[str, Table] = {}

    def table(self, name: str) -> Table:
        """Return the named table, with its declared schema and layout if it has them."""
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark,
                f"{self.root}/{name}",
                DECLARED_TABLES.get(name),
                LAYOUTS.get(name, Layout()),
                on_publish=partial(self._show, name),
            )
        return self._tables[name]

    def table_names(self) -> list[str]:
        """Return the sorted names of all published tables."""
        names = Folder(self.spark, self.root).names_in("")
        return sorted(name for name in names if self.table(name).exists())

    def read(self, name: str) -> DataFrame:
        """Read the latest published version of a table."""
        return self.table(name).read()

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read back the published rows."""
        self.table(name).replace(rows)
        return self.read(name)

    def stage_all(self, tables: Mapping[str, DataFrame]) -> list[Draft]:
        """Stage several tables concurrently without publishing them."""
        write_jobs = [
            partial(self.table(name).stage, df) for name, df in tables.items()
        ]
        return run_concurrently(self.spark, *write_jobs)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables, publishing only after all writes succeed."""
        self.publish(self.stage_all(tables))

    def publish(self, drafts: Sequence[Draft], **marks) -> None:
        """Overwrite tables with their drafts. `star` sees fact and dimension changes atomically.

        Dimensions are published first, under a release ID that only the new fact version references.
        """
        drafts_by_name = {draft.table.name: draft for draft in drafts}
        fact_draft = drafts_by_name.pop("fact_sales", None)
        release_id = uuid.uuid4().hex
        release_markers = {}
        for name, draft in drafts_by_name.items():
            dimension_marker = (
                {_release_marker_key(name): release_id}
                if fact_draft and name in _STORED_DIMENSIONS
                else {}
            )
            draft.replace_table(**marks, **dimension_marker)
            release_markers |= dimension_marker
        if fact_draft:
            fact_draft.replace_table(**marks, **release_markers)
            self._show(*drafts_by_name)

    def star(self) -> Star:
        """Return a snapshot of the published star schema, isolated from later and unfinished loads."""
        fact_version = self.table("fact_sales").current()
        versions = {name: self._beside(fact_version, name) for name in DIMENSION_TABLES}
        versions["fact_sales"] = fact_version
        tables = {
            name: self.table(name).scan(version=version)
            for name, version in versions.items()
        }
        return Star(tables, self.calendar)

    def register(self) -> None:
        """Create the namespace if it is missing and register the published tables in it."""
        if self.namespace:
            self.namespace.create()
            self._show(*self.table_names())

    def set_up(self) -> None:
        """Create the namespace and history table if missing, and truncate staging and star tables."""
        self.register()
        self.table(HISTORY_TABLE).create_if_missing()
        tables_to_truncate = [*REBUILDABLE_TABLES, "stg_orders_clean"]
        run_concurrently(
            self.spark, *[self.table(name).clear for name in tables_to_truncate]
        )

    def describe(self) -> DataFrame:
        """Return the stored schemas and row counts of the tables that `set_up` creates."""
        names = [*REBUILDABLE_TABLES, HISTORY_TABLE]
        return union_with_labels(
            {name: _describe_table(self.table(name)) for name in names}, "table_name"
        )

    def _beside(self, fact_version: Version, dimension: str) -> Version:
        """Return the latest dimension version whose release ID is unset or matches `fact_version`."""
        table = self.table(dimension)
        marker_key = _release_marker_key(dimension)
        version = table.current()
        while version.marks.get(marker_key) not in (
            None,
            fact_version.marks.get(marker_key),
        ):
            version = table.version(version.number - 1)
        return version

    def _show(self, *names: str) -> None:
        for name in names if self.namespace else ():
            table = self.table(name)
            if name in _STORED_DIMENSIONS:
                self.namespace.show(
                    table, self._beside(self.table("fact_sales").current(), name)
                )
            else:
                self.namespace.show(table, table.current())


def _release_marker_key(dimension: str) -> str:
    return f"{dimension}_release"


def _describe_table(table: Table) -> DataFrame:
    fields = [
        field for field in table.current().schema if field.name != schemas.SOURCE_FILE
    ]
    column_structs = ", ".join(
        f"struct('{field.name}', {position}, '{field.dataType.simpleString()}', {not field.nullable})"
        for position, field in enumerate(fields, start=1)
    )
    return (
        table.read()
        .agg(F.count("*").alias("row_count"))
        .selectExpr(
            f"inline(array({column_structs})) AS (column_name, column_position, data_type, is_required)",
            "row_count",
        )
    )
