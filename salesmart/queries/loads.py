"""Queries that set up the warehouse and load its fact and dimension tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import month_key
from salesmart.functions.money import or_zero, total
from salesmart.measures.core import aggregate
from salesmart.operators.joins import lookup_join
from salesmart.operators.relational import union_with_labels, union_all
from salesmart.plans import facts as fact_jobs
from salesmart.plans import held_orders, load
from salesmart.queries.context import (
    LOAD_DATE,
    create_empty_warehouse,
    create_landing_folder,
    build_fact_rows,
    open_star,
    create_seeded_warehouse,
)
from salesmart.schemas import MONEY, MONEY_TOTAL, SOURCE_FILE
from salesmart.session import materialize, run_concurrently
from salesmart.sources.folder import SourceFolder
from salesmart.sources.warehouse import (
    HELD_ORDERS_TABLE,
    HISTORY_TABLE,
    REBUILDABLE_TABLES,
    STAR_TABLES,
    Warehouse,
)
from salesmart.transforms import facts, products
from salesmart.transforms.staging import clean_orders

_SALES_BY_CONTINENT = """
SELECT month_key, continent, count(*) AS line_count, count(full_date) AS calendar_lines,
    CAST(sum(net_amount) AS DECIMAL(28, 2)) AS net_revenue
FROM {sales}.fact_sales
    LEFT JOIN {sales}.dim_region USING (region_key)
    LEFT JOIN {sales}.dim_date USING (date_key)
GROUP BY month_key, continent
"""


def _sum_net_amount(rows: DataFrame) -> Column:
    """Return the sum of `net_amount`, or null if the column is missing or not of type MONEY."""
    has_typed_amounts = ("net_amount", MONEY.simpleString()) in rows.dtypes
    return (
        or_zero(total("net_amount"))
        if has_typed_amounts
        else F.lit(None).cast(MONEY_TOTAL)
    )


def _summarize_fact_partitions(warehouse: Warehouse) -> DataFrame:
    """Return the row count, customer count, date range and revenue of each fact partition."""
    fact_df = warehouse.table("fact_sales").scan()
    return fact_df.groupBy("month_key").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("customer_key").alias("customer_count"),
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
        aggregate("net_revenue"),
    )


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up and populate a warehouse, then rerun setup, which empties all but customer history."""
    sources = SourceFolder(spark, data_dir)
    warehouse = create_empty_warehouse(spark, for_sql=True)
    warehouse.set_up()
    tables = {
        name: sources[name]
        for name in sources.keys() & {*REBUILDABLE_TABLES, HISTORY_TABLE}
    }
    tables["stg_orders_raw"] = tables["stg_orders_raw"].select(
        "*", f"_metadata.{SOURCE_FILE}"
    )
    warehouse.replace_all(tables)
    warehouse.set_up()
    return warehouse.describe()


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load from the export files; return row count, key count and revenue per table."""
    sources = SourceFolder(spark, data_dir)
    warehouse, exports = run_concurrently(
        spark,
        lambda: create_seeded_warehouse(spark, sources, HISTORY_TABLE),
        lambda: create_landing_folder(spark, sources),
    )
    load.load_warehouse(warehouse, exports, sources, LOAD_DATE)

    def summarize_table(name: str) -> DataFrame:
        df = warehouse.read(name)
        key_column = "customer_key" if name == HISTORY_TABLE else df.columns[0]
        return df.agg(
            F.count("*").alias("row_count"),
            F.count_distinct(key_column).alias("distinct_keys"),
            _sum_net_amount(df).alias("net_total"),
        )

    table_names = [*REBUILDABLE_TABLES, "stg_orders_clean", HISTORY_TABLE]
    return union_with_labels(
        {name: summarize_table(name) for name in table_names}, "table_name"
    )


def resume_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a load just before it publishes the fact table, resume it and summarize both states."""
    sources = SourceFolder(spark, data_dir)
    inputs = [
        sources[name] for name in ("stg_orders_raw", "dim_customer", "dim_product")
    ]
    warehouse = create_seeded_warehouse(spark, sources, "fact_sales", HISTORY_TABLE)
    load.ResumableLoad(warehouse, LOAD_DATE).prepare(*inputs)
    table_names = ["stg_orders_clean", HISTORY_TABLE, "fact_sales"]
    tables_before_resume = {name: warehouse.read(name) for name in table_names}

    resumed_warehouse = Warehouse(spark, warehouse.root)
    load.ResumableLoad(resumed_warehouse, LOAD_DATE).run(*inputs)

    def summarize_table(name: str) -> DataFrame:
        df = resumed_warehouse.read(name)
        metrics_after = df.agg(
            F.count("*").alias("rows_after"), _sum_net_amount(df).alias("net_after")
        )
        count_before = tables_before_resume[name].agg(F.count("*")).scalar()
        return metrics_after.select(count_before.alias("rows_while_stopped"), "*")

    return union_with_labels(
        {name: summarize_table(name) for name in table_names}, "table_name"
    )


def build_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from raw orders, validate referential integrity and publish it."""
    sources = SourceFolder(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    dimensions = sources["dim_customer"], sources["dim_product"]
    cleaned_df = warehouse.replace(
        "stg_orders_clean", clean_orders(sources["stg_orders_raw"])
    )
    fact_df = facts.build_fact_sales(cleaned_df, *dimensions)
    fact_jobs.stage_validated_fact(warehouse, fact_df, *dimensions).replace_table()
    return warehouse.read("fact_sales")


def write_partitioned_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly fact partitions, clustered by customer and product, and summarize each."""
    return _summarize_fact_partitions(
        create_seeded_warehouse(spark, SourceFolder(spark, data_dir), "fact_sales")
    )


def enforce_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table by month, skipping any month that contains orphaned rows."""
    return fact_jobs.publish_valid_months(
        create_empty_warehouse(spark), open_star(spark, data_dir)
    )


def upsert_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw orders into the fact table and return each row with its load action."""
    sources = SourceFolder(spark, data_dir)
    warehouse, batch = run_concurrently(
        spark,
        lambda: create_seeded_warehouse(
            spark, sources, "fact_sales", "dim_customer", "dim_product"
        ),
        lambda: build_fact_rows(sources),
    )
    load_actions = fact_jobs.upsert_orders(warehouse, batch)
    lines = lookup_join(warehouse.read("fact_sales"), load_actions, "order_id", "left")
    return lines.fillna({"load_action": "kept"})


def merge_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge exported orders into the fact table, compact it and summarize each partition."""
    sources = SourceFolder(spark, data_dir)
    warehouse, exports = run_concurrently(
        spark,
        lambda: create_seeded_warehouse(
            spark, sources, "fact_sales", "dim_customer", "dim_product"
        ),
        lambda: create_landing_folder(spark, sources),
    )
    load.merge_exports(warehouse, exports)
    fact_jobs.compact_fact(warehouse)
    return _summarize_fact_partitions(warehouse)


def release_held_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge or quarantine all fact rows, then release quarantined orders as their customers arrive.

    The first load runs the referential integrity check on the whole batch. The second releases
    valid orders, and the third releases those whose customers arrive in the CRM extracts.
    The result reports the submitted, stored and still quarantined rows per load and month.
    """
    sources = SourceFolder(spark, data_dir)
    warehouse = create_seeded_warehouse(spark, sources, "dim_customer", "dim_product")

    def read_snapshot() -> DataFrame:
        fact_df = warehouse.read("fact_sales").selectExpr("date_key", "1L stored_rows")
        quarantined_df = warehouse.read(HELD_ORDERS_TABLE).selectExpr(
            "date_key", "1L held_rows", "net_amount"
        )
        return union_all([fact_df, quarantined_df]).withColumn("month_key", month_key())

    is_batch_valid = held_orders.merge_or_quarantine(warehouse, sources["fact_sales"])
    snapshots = {1: read_snapshot()}
    held_orders.release_quarantined_orders(warehouse)
    snapshots[2] = read_snapshot()
    held_orders.add_missing_customers(warehouse, sources["crm_extracts"])
    held_orders.release_quarantined_orders(warehouse)
    snapshots[3] = read_snapshot()

    column_renames = {"merge_no": "load_no", "row_count": "offered_rows"}
    audit_df = warehouse.read(fact_jobs.MERGE_AUDIT_TABLE).withColumnsRenamed(
        column_renames
    )
    status = F.when(
        (F.col("load_no") > 1) | F.lit(is_batch_valid), "published"
    ).otherwise("failed")
    count_columns = ["offered_rows", "orphaned_rows", "stored_rows", "held_rows"]
    return (
        union_all([union_with_labels(snapshots, "load_no"), audit_df])
        .groupBy("load_no", "month_key", status.alias("status"))
        .agg(
            *[or_zero(F.sum(name)).alias(name) for name in count_columns],
            or_zero(total("net_amount")).alias("held_revenue"),
        )
    )


def serve_sql_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load, an upsert and a restatement, querying the warehouse by table name after each."""
    sources = SourceFolder(spark, data_dir)
    warehouse = create_empty_warehouse(spark, for_sql=True)

    def query_sales_by_continent() -> DataFrame:
        statement = _SALES_BY_CONTINENT.format(sales=warehouse.namespace.name)
        return materialize(spark.sql(statement), "sales-by-continent")

    tables = {name: sources[name] for name in STAR_TABLES}
    tables["dim_date"] = warehouse.calendar.days(spark)
    _, batch = run_concurrently(
        spark, lambda: warehouse.replace_all(tables), lambda: build_fact_rows(sources)
    )
    after_load = query_sales_by_continent()
    fact_jobs.upsert_orders(warehouse, batch)
    after_upsert = query_sales_by_continent()
    fact_jobs.restate_regions(warehouse, warehouse.read("dim_customer"))
    return union_with_labels(
        {1: after_load, 2: after_upsert, 3: query_sales_by_continent()}, "load_no"
    )


def restate_fact_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update fact rows to their customer's current region and summarize the changes."""
    sources = SourceFolder(spark, data_dir)
    warehouse = create_seeded_warehouse(spark, sources, "fact_sales")
    return fact_jobs.restate_regions(warehouse, sources["dim_customer"])


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension and return it with the fact row count for each date."""
    star = open_star(spark, data_dir)
    dim_date = create_empty_warehouse(spark).replace(
        "dim_date", star.calendar.days(spark)
    )
    daily_counts = star.totals(["date_key"], F.count("*").alias("fact_rows"))
    return dim_date.join(daily_counts, "date_key", "left").withColumn(
        "fact_rows", or_zero("fact_rows")
    )


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the product catalog and write it as a dimension with consecutive surrogate keys."""
    catalog = SourceFolder(spark, data_dir)["product_catalog"]
    return create_empty_warehouse(spark).replace(
        "dim_product", products.build_dim_product(catalog)
    )


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amounts for unpriced lines from list prices and per-line discount and cost rates."""
    sources = SourceFolder(spark, data_dir)
    return facts.price_lines(sources["unpriced_lines"], sources["dim_product"])
