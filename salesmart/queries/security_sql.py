"""DuckDB SQL that computes the expected results of the access control queries."""

from salesmart.queries.shared_sql import GRANTS_CTE, NET_REVENUE, safe_divide

SECURE_BY_REGION = f"""
WITH {GRANTS_CTE}
SELECT user_id, region_key,
    (SELECT count(*) FROM fact_sales WHERE region_key = grants.region_key) AS visible_lines,
    (SELECT count(*) FROM dim_customer WHERE region_key = grants.region_key) AS visible_customers,
    (SELECT count(*) FROM dim_region WHERE region_key = grants.region_key) AS visible_regions,
    (SELECT {NET_REVENUE} FROM fact_sales WHERE region_key = grants.region_key) AS net_revenue
FROM grants WHERE user_role = 'manager'
"""

SECURE_BY_REP = f"""
WITH {GRANTS_CTE}
SELECT user_id, sales_rep_key, user_name AS rep_name, order_id, date_key, customer_key, product_key,
    quantity, gross_amount
FROM grants JOIN fact_sales USING (sales_rep_key)
"""

_KPI_AGGREGATES = (
    f"count(*) AS lines, count(DISTINCT order_id) AS orders, {NET_REVENUE} AS revenue"
)
SECURE_FOR_ROLE = f"""
WITH {GRANTS_CTE},
scoped AS (
    SELECT user_id, is_finance, coalesce(region_key, sales_rep_key, 0) AS scope_key,
        CASE WHEN user_role IN ('engineer', 'bi_developer', 'executive') THEN 'all'
            WHEN region_key IS NOT NULL THEN 'region' WHEN sales_rep_key IS NOT NULL THEN 'own'
            ELSE 'none' END AS access_scope
    FROM grants),
visible AS (
    SELECT 'all' AS access_scope, 0 AS scope_key, {_KPI_AGGREGATES} FROM fact_sales
    UNION ALL SELECT 'region', region_key, {_KPI_AGGREGATES} FROM fact_sales GROUP BY 2
    UNION ALL SELECT 'own', sales_rep_key, {_KPI_AGGREGATES} FROM fact_sales GROUP BY 2)
SELECT user_id, access_scope, coalesce(lines, 0) AS visible_lines, coalesce(orders, 0) order_count,
    CASE WHEN is_finance THEN revenue END AS net_revenue
FROM scoped LEFT JOIN visible USING (access_scope, scope_key)
"""

SECURED_REP_RANKING = f"""
WITH {GRANTS_CTE},
visible AS (
    SELECT user_id, f.sales_rep_key, {NET_REVENUE} AS net_revenue,
        rank() OVER (PARTITION BY user_id ORDER BY coalesce({NET_REVENUE}, 0) DESC) AS revenue_rank,
        sum({NET_REVENUE}) OVER (PARTITION BY user_id) AS seen
    FROM grants JOIN fact_sales AS f USING (region_key) GROUP BY 1, 2)
SELECT * EXCLUDE (seen), {safe_divide("net_revenue", "seen")} AS revenue_share FROM visible
"""

MASK_CONFIDENTIAL = """
SELECT true AS is_finance, * FROM fact_sales
UNION ALL
SELECT false, * REPLACE (NULL AS discount_amount, NULL AS net_amount, NULL AS cost_amount)
FROM fact_sales
"""
