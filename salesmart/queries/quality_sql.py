"""DuckDB SQL that computes the expected results of the data quality queries."""

from salesmart.queries.history_sql import AUDIT_CUSTOMER_HISTORY
from salesmart.queries.shared_sql import (
    BUILT_FACT_CTE,
    CALENDAR_CTE,
    CLEANED_ORDERS_CTE,
    EXTENDED_PRICE,
    MONTH_KEY,
    NET_REVENUE,
    FIELD_PARSERS,
    total,
    trimmed,
)

QUALITY_COUNTS = """count(*) AS total_rows, count(*) - count(order_id) AS missing_order_id,
    count(*) - count(customer_key) AS missing_customer_key,
    count(*) - count(*) FILTER (net_amount >= 0) AS invalid_net_amount"""

STAGING_QUALITY = f"WITH {CLEANED_ORDERS_CTE} SELECT {QUALITY_COUNTS} FROM cleaned"

PROFILE_RAW_ORDERS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count(text) AS null_count,
        count(*) FILTER (bare = '') AS blank_count,
        count(*) FILTER (bare <> '' AND typed IS NULL) AS invalid_count,
        count(typed) AS valid_count, count(*) FILTER (bare <> text) AS padded_count,
        count(DISTINCT typed) AS distinct_valid, max(length(text)) AS max_length
    FROM (SELECT {name} AS text, {trimmed(name)} AS bare, {parse(name)} AS typed
        FROM stg_orders_raw)""" for name, parse in FIELD_PARSERS.items())

ACCOUNT_FOR_RAW_ROWS = f"""
WITH {CLEANED_ORDERS_CTE},
judged AS (
    SELECT net_amount, CASE WHEN place > 1 THEN 'duplicate' WHEN order_id IS NULL THEN 'no_order_id'
        WHEN order_date IS NULL THEN 'no_order_date'
        WHEN c.customer_key IS NULL THEN 'unknown_customer'
        WHEN p.product_key IS NULL THEN 'unknown_product' ELSE 'loaded' END AS outcome
    FROM numbered LEFT JOIN dim_customer AS c USING (customer_key)
        LEFT JOIN dim_product AS p USING (product_key)),
outcomes AS (
    SELECT unnest(['duplicate', 'no_order_id', 'no_order_date', 'unknown_customer',
        'unknown_product', 'loaded']) AS outcome)
SELECT outcome, count(judged.outcome) AS row_count, coalesce({NET_REVENUE}, 0) AS net_total
FROM outcomes LEFT JOIN judged USING (outcome) GROUP BY 1
"""

REFERENTIAL_INTEGRITY = " UNION ALL ".join(
    f"""
    SELECT 'orphaned_{dimension}_key' AS issue, count(*) AS row_count
    FROM fact_sales ANTI JOIN dim_{dimension} USING ({dimension}_key)"""
    for dimension in ("customer", "product")
)

_DIMENSION_KEYS = {
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_sales_rep": "sales_rep_key",
    "dim_region": "region_key",
}

FIND_ORPHAN_KEYS = f"WITH {CALENDAR_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{key}' AS key_column, {key} AS key_value, count(*) AS row_count, {NET_REVENUE} AS net_revenue
    FROM fact_sales ANTI JOIN {table} USING ({key}) GROUP BY {key}"""
    for table, key in {**_DIMENSION_KEYS, "calendar": "date_key"}.items()
)

_REQUIRED_COLUMNS = [
    *[
        ("fact_sales", "built", key)
        for key in ["order_id", "date_key", *_DIMENSION_KEYS.values()]
    ],
    *[(table, table, key) for table, key in _DIMENSION_KEYS.items()],
]
CHECK_NOT_NULL = f"WITH {BUILT_FACT_CTE}" + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(*) = count({column}) AS passed
    FROM {relation}""" for table, relation, column in _REQUIRED_COLUMNS)

CHECK_GRAIN = """
SELECT order_id, count(*) AS row_count, count(DISTINCT line) AS distinct_rows,
    count(DISTINCT (date_key, customer_key, sales_rep_key)) AS distinct_headers
FROM fact_sales AS line GROUP BY 1 HAVING count(*) > 1
"""

AUDIT_FACT_AMOUNTS = f"""
WITH tested AS (
    SELECT order_id, date_key, product_key, 'gross' AS broken_rule, gross_amount AS stored_amount,
        CAST({EXTENDED_PRICE} AS DECIMAL(38, 2)) AS expected_amount
    FROM fact_sales
    UNION ALL
    SELECT order_id, date_key, product_key, 'net', net_amount,
        CAST(gross_amount AS DECIMAL(38, 2)) - discount_amount
    FROM fact_sales)
SELECT * FROM tested WHERE stored_amount <> expected_amount
"""

AUDIT_WAREHOUSE = f"""
WITH in_fact (issue, occurrences) AS (
    SELECT 'orphaned_' || key_column, row_count FROM ({FIND_ORPHAN_KEYS})
    UNION ALL
    SELECT 'missing_' || name, value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS('_id|_key')) FROM fact_sales) ON COLUMNS(*))
    UNION ALL SELECT 'repeated_order_id', row_count FROM ({CHECK_GRAIN})
    UNION ALL SELECT 'wrong_' || broken_rule || '_amount', 1 FROM ({AUDIT_FACT_AMOUNTS})),
findings AS (
    SELECT 'fact_sales' AS table_name, * FROM in_fact
    UNION ALL SELECT 'dim_customer_scd2', issue, occurrences FROM ({AUDIT_CUSTOMER_HISTORY}))
SELECT table_name, issue, CAST(sum(occurrences) AS BIGINT) AS occurrences
FROM findings WHERE findings.occurrences > 0 GROUP BY ALL
"""

PREVIEW_FACT_MERGE = f"""
WITH {BUILT_FACT_CTE},
moves AS (
    SELECT date_key, coalesce(net_amount, 0) AS net, 1 AS added FROM built
    UNION ALL
    SELECT date_key, coalesce(net_amount, 0), 0 FROM fact_sales SEMI JOIN built USING (order_id))
SELECT {MONTH_KEY} AS month_key, count(*) FILTER (added = 0) AS lines_removed,
    count(*) FILTER (added = 1) AS lines_added, {total("net * (1 - added)")} AS revenue_removed,
    {total("net * added")} AS revenue_added, {total("net * (2 * added - 1)")} AS revenue_change
FROM moves GROUP BY ALL
"""

FIND_VOLUME_ANOMALIES = f"""
WITH {CALENDAR_CTE},
sales AS (
    SELECT region_key, full_date, count(*) AS lines FROM fact_sales JOIN calendar USING (date_key)
    GROUP BY GROUPING SETS ((region_key, full_date), (full_date))),
series AS (SELECT region_key, min(full_date) AS first_sale FROM sales GROUP BY 1),
days AS (
    SELECT series.region_key, calendar.full_date, coalesce(lines, 0) AS line_count
    FROM series JOIN calendar ON calendar.full_date >= first_sale
        LEFT JOIN sales ON sales.region_key IS NOT DISTINCT FROM series.region_key
            AND sales.full_date = calendar.full_date),
weighted AS (
    SELECT *, avg(line_count) OVER (PARTITION BY region_key, isodow(full_date))
        / avg(line_count) OVER (PARTITION BY region_key) AS weight
    FROM days),
judged AS (
    SELECT * EXCLUDE (weight), round(weight * greatest(
        median(line_count / nullif(weight, 0)) OVER (PARTITION BY region_key, last_day(full_date)),
        avg(line_count) OVER (PARTITION BY region_key, year(full_date)) / 2), 6) AS usual_lines
    FROM weighted)
SELECT *, if(line_count < usual_lines, 'shortfall', 'surplus') AS finding FROM judged
WHERE abs(sqrt(line_count + 0.375) - sqrt(usual_lines + 0.375)) > 2
    AND line_count NOT BETWEEN usual_lines / 1.5 AND usual_lines * 1.5
"""
