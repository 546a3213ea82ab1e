"""DuckDB reference SQL for the expected results of the history queries."""

from salesmart.queries.shared_sql import CALENDAR_CTE, NET_REVENUE

DETECT_CUSTOMER_CHANGES = """
WITH compared AS (
    SELECT customer_key, count(c.customer_key) > 0 AS in_batch,
        count(h.customer_sk) AS current_versions,
        count(*) FILTER (h.segment <> c.segment OR h.region_key <> c.region_key) versions_to_close,
        bool_or((h.customer_name, h.industry, h.segment, h.region_key)
            IS DISTINCT FROM (c.customer_name, c.industry, c.segment, c.region_key)) AS differs
    FROM (SELECT * FROM dim_customer_scd2 WHERE is_current) AS h
        FULL JOIN dim_customer AS c USING (customer_key)
    GROUP BY 1)
SELECT customer_key,
    CASE WHEN NOT in_batch THEN 'absent' WHEN current_versions = 0 THEN 'new'
        WHEN versions_to_close > 0 THEN 'changed' WHEN differs THEN 'ignored'
        ELSE 'unchanged' END AS change_kind,
    current_versions, versions_to_close
FROM compared
"""

AUDIT_CUSTOMER_HISTORY = """
WITH ordered AS (
    SELECT customer_key, valid_from, max(valid_to) OVER (
        PARTITION BY customer_key ORDER BY valid_from, customer_sk
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to
    FROM dim_customer_scd2 WHERE valid_from < valid_to),
findings AS (
    SELECT customer_key, 'no_current' AS issue FROM dim_customer_scd2
    GROUP BY 1 HAVING NOT bool_or(is_current)
    UNION ALL
    SELECT customer_key, 'several_current' FROM dim_customer_scd2 WHERE is_current
    QUALIFY count(*) OVER (PARTITION BY customer_key) > 1
    UNION ALL SELECT customer_key, 'reversed' FROM dim_customer_scd2 WHERE valid_to < valid_from
    UNION ALL
    SELECT customer_key, 'flag_mismatch' FROM dim_customer_scd2
    WHERE is_current <> (valid_to = DATE '9999-12-31')
    UNION ALL SELECT customer_key, 'gap' FROM ordered WHERE valid_from > covered_to
    UNION ALL SELECT customer_key, 'overlap' FROM ordered WHERE valid_from < covered_to)
SELECT customer_key, issue, count(*) AS occurrences FROM findings GROUP BY ALL
"""

_SALES_AS_OF = f"""{CALENDAR_CTE},
winners AS (
    SELECT f.customer_key, date_key, max(customer_sk) AS customer_sk
    FROM (SELECT DISTINCT customer_key, date_key FROM fact_sales) AS f
        JOIN calendar USING (date_key)
        JOIN dim_customer_scd2 AS h
            ON h.customer_key = f.customer_key AND valid_from <= full_date AND full_date < valid_to
    GROUP BY ALL),
sales_as_of AS (
    SELECT order_id, date_key, f.customer_key, product_key, net_amount, customer_sk, segment,
        h.region_key AS customer_region_key
    FROM fact_sales AS f LEFT JOIN winners USING (customer_key, date_key)
        LEFT JOIN dim_customer_scd2 AS h USING (customer_sk))"""

JOIN_AS_OF = f"WITH {_SALES_AS_OF} SELECT * FROM sales_as_of"

SEGMENT_REVENUE_THEN_AND_NOW = f"""
WITH {_SALES_AS_OF}
SELECT year, s.segment AS segment_then, c.segment AS segment_now, count(*) AS line_count,
    count(DISTINCT s.customer_key) AS customer_count, {NET_REVENUE} AS net_revenue
FROM sales_as_of AS s JOIN calendar USING (date_key)
    LEFT JOIN dim_customer AS c USING (customer_key)
GROUP BY ALL
"""

SEGMENT_MIGRATION = """
WITH stays AS (
    SELECT * FROM dim_customer_scd2 WHERE segment IS NOT NULL AND valid_from < valid_to
    QUALIFY segment IS DISTINCT FROM
        lag(segment) OVER (PARTITION BY customer_key ORDER BY valid_from, customer_sk)),
moves AS (
    SELECT customer_key, valid_from, lag(segment) OVER in_order AS from_segment,
        segment AS to_segment, valid_from - lag(valid_from) OVER in_order AS days
    FROM stays WINDOW in_order AS (PARTITION BY customer_key ORDER BY valid_from, customer_sk))
SELECT year(valid_from) AS year, from_segment, to_segment, count(*) AS move_count,
    count(DISTINCT customer_key) AS customer_count, avg(days) AS avg_days_before_move
FROM moves WHERE from_segment IS NOT NULL GROUP BY ALL
"""

REPAIR_CUSTOMER_HISTORY = """
WITH candidates AS (
    SELECT * FROM dim_customer_scd2
    QUALIFY valid_from < valid_to
        OR NOT bool_or(valid_from < valid_to) OVER (PARTITION BY customer_key)),
kept AS (
    SELECT max(customer_sk) AS customer_sk, true AS is_kept,
        lead(valid_from) OVER (PARTITION BY customer_key ORDER BY valid_from) AS next_start
    FROM candidates GROUP BY customer_key, valid_from),
repaired AS (
    SELECT h.* REPLACE (
            if(is_kept, coalesce(next_start, DATE '9999-12-31'), valid_from) AS valid_to,
            if(is_kept, next_start IS NULL, false) AS is_current),
        h.valid_to AS old_valid_to, h.is_current AS was_current
    FROM dim_customer_scd2 AS h LEFT JOIN kept USING (customer_sk))
SELECT * FROM repaired WHERE valid_to <> old_valid_to OR is_current <> was_current
"""
