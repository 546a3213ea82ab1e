"""DuckDB reference SQL for the expected results of the load queries."""

from salesmart.queries.shared_sql import (
    BUILT_FACT_CTE,
    CALENDAR_CTE,
    EXTENDED_PRICE,
    MAPPED_RECORDS_CTE,
    MERGED_HISTORY_CTE,
    MONTH_KEY,
    NET_REVENUE,
    STAGED_RECORDS_CTE,
    total,
)

# (table name, query with the table's schema, number of leading columns that are required)
_TABLE_DEFINITIONS = [
    ("stg_orders_raw", "SELECT * EXCLUDE (exported_at) FROM stg_orders_raw", 0),
    ("dim_date", f"WITH {CALENDAR_CTE} SELECT * FROM calendar", 2),
    ("dim_region", "SELECT * FROM dim_region", 1),
    ("dim_sales_rep", "SELECT * FROM dim_sales_rep", 1),
    ("dim_customer", "SELECT * FROM dim_customer", 1),
    ("dim_product", "SELECT * FROM dim_product", 1),
    ("fact_sales", "SELECT * FROM fact_sales", 6),
    ("dim_customer_scd2", "SELECT * FROM dim_customer_scd2", 0),
]
CREATE_WAREHOUSE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, CAST(row_number() OVER () AS INT) column_position,
        replace(lower(column_type), 'varchar', 'string') AS data_type,
        row_number() OVER () <= {required_count} AS is_required,
        (SELECT count(*) FROM dim_customer_scd2 WHERE '{table}' = 'dim_customer_scd2') AS row_count
    FROM (DESCRIBE {schema_query})"""
    for table, schema_query, required_count in _TABLE_DEFINITIONS
)

# (table name, relation with the expected rows, key column, whether it has typed amounts)
_LOADED_TABLES = [
    ("stg_orders_raw", "staged", "order_id", False),
    ("stg_orders_clean", "cleaned", "order_id", True),
    ("fact_sales", "built", "order_id", True),
    ("dim_customer_scd2", "merged", "customer_key", False),
    ("dim_date", "calendar", "date_key", False),
    ("dim_region", "dim_region", "region_key", False),
    ("dim_sales_rep", "dim_sales_rep", "sales_rep_key", False),
    ("dim_customer", "dim_customer", "customer_key", False),
    ("dim_product", "dim_product", "product_key", False),
]
LOAD_WAREHOUSE = f"""
WITH {CALENDAR_CTE}, {MERGED_HISTORY_CTE}, {STAGED_RECORDS_CTE},
stg_orders_raw AS (SELECT *, NULL AS exported_at FROM staged), {BUILT_FACT_CTE}
""" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT {key_column}) AS distinct_keys,
        {f"coalesce({NET_REVENUE}, 0)" if has_typed_amounts else "NULL"} AS net_total
    FROM {relation}"""
    for table, relation, key_column, has_typed_amounts in _LOADED_TABLES
)

RESUME_WAREHOUSE_LOAD = f"""
WITH {MERGED_HISTORY_CTE}, {BUILT_FACT_CTE}
SELECT 'stg_orders_clean' AS table_name, count(*) AS rows_while_stopped, count(*) AS rows_after,
    coalesce({NET_REVENUE}, 0) AS net_after
FROM cleaned
UNION ALL SELECT 'dim_customer_scd2', count(*), count(*), NULL FROM merged
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales), count(*), coalesce({NET_REVENUE}, 0)
FROM built
"""

BUILD_FACT_SALES = f"WITH {BUILT_FACT_CTE} SELECT * FROM built"

_MONTHLY_METRICS = f"""{MONTH_KEY} AS month_key, count(*) AS row_count,
    count(DISTINCT customer_key) AS customer_count, min(date_key) AS first_date_key,
    max(date_key) AS last_date_key, {NET_REVENUE} AS net_revenue"""

WRITE_PARTITIONED_FACT = f"SELECT {_MONTHLY_METRICS} FROM fact_sales GROUP BY ALL"

MERGE_EXPORT_FILES = f"""
WITH {MAPPED_RECORDS_CTE}, stg_orders_raw AS (SELECT *, NULL AS exported_at FROM staged), {BUILT_FACT_CTE}
SELECT {_MONTHLY_METRICS}
FROM (SELECT * FROM fact_sales ANTI JOIN built USING (order_id) UNION ALL SELECT * FROM built)
GROUP BY ALL
"""

ENFORCE_INTEGRITY = f"""
WITH loads AS (
    SELECT {MONTH_KEY} AS month_key, count(*) AS row_count,
        count(*) - count(c.customer_key) AS orphaned_customer_rows,
        count(*) - count(p.product_key) AS orphaned_product_rows
    FROM fact_sales LEFT JOIN dim_customer AS c USING (customer_key)
        LEFT JOIN dim_product AS p USING (product_key)
    GROUP BY ALL)
SELECT *, if(orphaned_customer_rows > 0 OR orphaned_product_rows > 0, 'failed', 'published') status,
    if(status = 'failed', 0, row_count) AS published_rows
FROM loads
"""

UPSERT_FACT_SALES = f"""
WITH {BUILT_FACT_CTE}
SELECT *, 'kept' AS load_action FROM fact_sales ANTI JOIN built USING (order_id)
UNION ALL
SELECT *, if(order_id IN (SELECT order_id FROM fact_sales), 'replaced', 'inserted') FROM built
"""

RELEASE_HELD_ORDERS = f"""
WITH added AS (
    SELECT DISTINCT customer_key FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM crm_extracts)
    WHERE customer_key IS NOT NULL GROUP BY customer_key, extract_date HAVING count(*) = 1),
judged AS (
    SELECT *, CASE WHEN product_key NOT IN (SELECT product_key FROM dim_product) THEN 4
        WHEN customer_key IN (SELECT customer_key FROM dim_customer) THEN 1
        WHEN customer_key IN (SELECT customer_key FROM added) THEN 3 ELSE 4 END AS sound_from
    FROM fact_sales),
timed AS (
    SELECT *, max(sound_from) OVER () = 1 AS all_sound,
        if(all_sound, 1, greatest(max(sound_from) OVER (PARTITION BY order_id), 2)) AS stored_by
    FROM judged)
SELECT load_no, {MONTH_KEY} AS month_key,
    if(load_no > 1 OR all_sound, 'published', 'failed') AS status,
    count(*) FILTER (load_no IN (1, stored_by)) AS offered_rows,
    count(*) FILTER (load_no = 1 AND sound_from > 1) AS orphaned_rows,
    count(*) FILTER (stored_by <= load_no) AS stored_rows,
    count(*) FILTER (stored_by > load_no) AS held_rows,
    coalesce({total("if(stored_by > load_no, net_amount, 0)")}, 0) AS held_revenue
FROM (SELECT *, unnest([1, 2, 3]) AS load_no FROM timed) GROUP BY ALL
"""

SERVE_SQL_TABLES = f"""
WITH {CALENDAR_CTE}, {BUILT_FACT_CTE},
merged AS (SELECT * FROM fact_sales ANTI JOIN built USING (order_id) UNION ALL SELECT * FROM built),
loads AS (
    SELECT 1 AS load_no, date_key, region_key, net_amount FROM fact_sales
    UNION ALL SELECT 2, date_key, region_key, net_amount FROM merged
    UNION ALL SELECT 3, date_key, coalesce(c.region_key, merged.region_key), net_amount
    FROM merged LEFT JOIN dim_customer AS c USING (customer_key))
SELECT load_no, {MONTH_KEY} AS month_key, continent, count(*) AS line_count,
    count(*) FILTER (date_key IN (SELECT date_key FROM calendar)) AS calendar_lines,
    {NET_REVENUE} AS net_revenue
FROM loads LEFT JOIN dim_region USING (region_key) GROUP BY ALL
"""

RESTATE_FACT_REGION = f"""
SELECT f.region_key AS old_region_key, coalesce(c.region_key, f.region_key) AS new_region_key,
    count(*) AS line_count, count(DISTINCT f.customer_key) AS customer_count, {NET_REVENUE} AS net_revenue
FROM fact_sales AS f LEFT JOIN dim_customer AS c USING (customer_key) GROUP BY ALL
"""

BUILD_DIM_DATE = f"""
WITH {CALENDAR_CTE}
SELECT *, (SELECT count(*) FROM fact_sales AS f WHERE f.date_key = calendar.date_key) AS fact_rows
FROM calendar
"""

BUILD_DIM_PRODUCT = """
WITH entries AS (
    SELECT category_no, category, unnest(subcategories) AS entry,
        generate_subscripts(subcategories, 1) AS place
    FROM product_catalog)
SELECT row_number() OVER (ORDER BY category_no, place) AS product_key,
    category || ' - ' || entry.subcategory AS product_name, category,
    entry.subcategory AS subcategory, entry.unit_list_price AS unit_list_price
FROM entries
"""

PRICE_LINES = f"""
SELECT order_id, customer_key, product_key, quantity, unit_list_price AS unit_price,
    TRY_CAST({EXTENDED_PRICE} AS DECIMAL(18, 2)) AS gross_amount,
    TRY_CAST(round(CAST(gross_amount AS DECIMAL(28, 2)) * discount_rate, 2) AS DECIMAL(18, 2))
        AS discount_amount,
    TRY_CAST(CAST(gross_amount AS DECIMAL(28, 2)) - discount_amount AS DECIMAL(18, 2)) net_amount,
    TRY_CAST(round(CAST(net_amount AS DECIMAL(28, 2)) * cost_rate, 2) AS DECIMAL(18, 2)) cost_amount
FROM unpriced_lines JOIN dim_product USING (product_key)
"""
