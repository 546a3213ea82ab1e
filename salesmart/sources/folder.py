"""A folder of source tables, each stored as `<name>.parquet`."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from salesmart import schemas

SOURCE_TABLES = {
    "fact_sales": schemas.FACT_SALES,
    "stg_orders_raw": schemas.ORDER_FEED,
    "order_export_files": schemas.EXPORT_FILES,
    "unpriced_lines": schemas.UNPRICED_LINES,
    "dim_customer": schemas.DIM_CUSTOMER,
    "dim_customer_scd2": schemas.CUSTOMER_HISTORY,
    "crm_extracts": schemas.CRM_EXTRACTS,
    "dim_product": schemas.DIM_PRODUCT,
    "dim_sales_rep": schemas.DIM_SALES_REP,
    "dim_region": schemas.DIM_REGION,
    "product_catalog": schemas.PRODUCT_CATALOG,
    "report_users": schemas.REPORT_USERS,
}


class SourceFolder(Mapping[str, DataFrame]):
    """Loads each table lazily, using its declared schema to avoid a schema inference job."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self._spark.read.schema(SOURCE_TABLES[name])
            self._opened[name] = reader.parquet(f"{self._path}/{name}.parquet")
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in SOURCE_TABLES

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)
