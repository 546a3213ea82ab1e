"""DuckDB reference SQL for the expected contents of the dashboard datasets."""

from salesmart.queries.questions_sql import MONTHLY_REVENUE_TREND
from salesmart.queries.shared_sql import (
    CALENDAR_CTE,
    GRANTS_CTE,
    GROSS_MARGIN,
    NET_REVENUE,
    safe_divide,
    null_safe_subtract,
    total,
)

_ORDER_COUNT = "count(DISTINCT order_id)"

EXECUTIVE_KPIS = f"""
SELECT {NET_REVENUE} AS net_revenue, {GROSS_MARGIN} AS gross_margin, {safe_divide(GROSS_MARGIN, NET_REVENUE)} AS gross_margin_pct,
    {_ORDER_COUNT} AS order_count, {safe_divide(NET_REVENUE, _ORDER_COUNT)} AS average_order_value,
    (SELECT count(*) FROM dim_sales_rep) AS total_sales_reps,
    (SELECT count(*) FROM dim_product) AS total_products
FROM fact_sales
"""

REVENUE_DISTRIBUTION = f"""
WITH products AS (
    SELECT product_key, category, {NET_REVENUE} AS net_revenue,
        CAST(sum({NET_REVENUE}) OVER (PARTITION BY category) AS DECIMAL(28, 2)) AS category_revenue,
        sum({NET_REVENUE}) OVER () AS overall
    FROM fact_sales LEFT JOIN dim_product USING (product_key) GROUP BY 1, 2)
SELECT product_key, category, net_revenue, {safe_divide("net_revenue", "overall")} AS product_share,
    category_revenue, {safe_divide("category_revenue", "overall")} AS category_share
FROM products
"""

REVENUE_VS_MARGIN = f"""
SELECT country, {NET_REVENUE} AS net_revenue, {GROSS_MARGIN} AS gross_margin,
    {safe_divide(GROSS_MARGIN, NET_REVENUE)} AS gross_margin_pct
FROM fact_sales LEFT JOIN dim_region USING (region_key) GROUP BY 1
"""

TOP_PRODUCTS = f"""
SELECT product_key, product_name, {NET_REVENUE} AS net_revenue,
    rank() OVER (ORDER BY {NET_REVENUE} DESC NULLS LAST) AS revenue_rank,
    {safe_divide(GROSS_MARGIN, NET_REVENUE)} AS gross_margin_pct
FROM fact_sales JOIN dim_product USING (product_key)
GROUP BY 1, 2 ORDER BY revenue_rank, product_key LIMIT 5
"""

GEOGRAPHY_DRILLDOWN = f"""
SELECT CAST(3 - bit_count(grouping(continent, country, state_or_province)) AS INT) AS depth,
    continent, country, state_or_province, {NET_REVENUE} AS net_revenue
FROM fact_sales LEFT JOIN dim_region USING (region_key)
GROUP BY ROLLUP (continent, country, state_or_province) HAVING count(*) > 0
"""

PRODUCT_MATRIX = f"""
SELECT CAST(3 - bit_count(grouping(category, subcategory, product_key)) AS INT) AS depth,
    category, subcategory, product_key, {NET_REVENUE} AS net_revenue,
    {total("discount_amount")} AS total_discount, {GROSS_MARGIN} AS gross_margin,
    {safe_divide(GROSS_MARGIN, NET_REVENUE)} AS gross_margin_pct, {_ORDER_COUNT} AS order_count
FROM fact_sales LEFT JOIN dim_product USING (product_key)
GROUP BY ROLLUP (category, subcategory, product_key) HAVING count(*) > 0
"""

SALES_REP_OVERVIEW = f"""
SELECT sales_rep_key, rep_name, title, {NET_REVENUE} AS net_revenue, {GROSS_MARGIN} AS gross_margin,
    {_ORDER_COUNT} AS order_count
FROM dim_sales_rep LEFT JOIN fact_sales USING (sales_rep_key) GROUP BY 1, 2, 3
"""

_DATASETS = {
    "executive_kpis": (EXECUTIVE_KPIS, "net_revenue"),
    "monthly_revenue_trend": (MONTHLY_REVENUE_TREND, "monthly_revenue"),
    "revenue_distribution": (REVENUE_DISTRIBUTION, "net_revenue"),
    "revenue_vs_margin": (REVENUE_VS_MARGIN, "net_revenue"),
    "geography_drilldown": (GEOGRAPHY_DRILLDOWN, "if(depth = 3, net_revenue, NULL)"),
    "top_products": (TOP_PRODUCTS, "net_revenue"),
    "product_matrix": (PRODUCT_MATRIX, "if(depth = 3, net_revenue, NULL)"),
    "sales_rep_overview": (SALES_REP_OVERVIEW, "net_revenue"),
}
REFRESH_DASHBOARD = " UNION ALL ".join(f"""
    SELECT '{name}' AS dataset, count(*) AS row_count, coalesce({total(revenue_expr)}, 0) revenue_total
    FROM ({query})""" for name, (query, revenue_expr) in _DATASETS.items())

REVENUE_BY_REGION_ROLE = f"""
WITH roles AS (
    SELECT 'sale' AS region_role, region_key AS named, net_amount FROM fact_sales
    UNION ALL
    SELECT 'customer', c.region_key, net_amount
    FROM fact_sales LEFT JOIN dim_customer AS c USING (customer_key)
    UNION ALL
    SELECT 'rep', r.region_key, net_amount
    FROM fact_sales LEFT JOIN dim_sales_rep AS r USING (sales_rep_key))
SELECT region_role, region_key, continent, country, count(*) AS line_count, {NET_REVENUE} AS net_revenue
FROM roles LEFT JOIN dim_region ON named = region_key GROUP BY ALL
"""

CALENDAR_DRILLDOWN = f"""
WITH {CALENDAR_CTE},
periods AS (
    SELECT CAST(4 - bit_count(grouping(quarter, month_num, day_num_in_month)) AS INT) AS depth,
        year, quarter, month_num, day_num_in_month, {NET_REVENUE} AS net_revenue, {_ORDER_COUNT} AS order_count,
        min(full_date) AS first_day
    FROM calendar LEFT JOIN fact_sales USING (date_key)
    GROUP BY year, ROLLUP (quarter, month_num, day_num_in_month)),
compared AS (
    SELECT * EXCLUDE (first_day),
        lag(net_revenue) OVER (PARTITION BY depth ORDER BY first_day) AS previous_revenue
    FROM periods)
SELECT *, {null_safe_subtract("net_revenue", "previous_revenue")} AS revenue_change FROM compared
"""

SLICER_CUBE = f"""
WITH {CALENDAR_CTE}
SELECT CAST(grouping(year, continent, segment, category) AS INT) AS all_mask,
    year, continent, segment, category, {NET_REVENUE} AS net_revenue, {total("cost_amount")} AS total_cost,
    {_ORDER_COUNT} AS order_count
FROM fact_sales LEFT JOIN dim_region USING (region_key) LEFT JOIN calendar USING (date_key)
    LEFT JOIN dim_customer USING (customer_key) LEFT JOIN dim_product USING (product_key)
GROUP BY CUBE (year, continent, segment, category) HAVING count(*) > 0
"""

SIGNUP_COHORT_REVENUE = f"""
WITH {CALENDAR_CTE},
cohorts AS (SELECT signup_year, count(*) AS cohort_size FROM dim_customer GROUP BY 1),
years AS (SELECT *, unnest(range(2023, 2026)) AS year FROM cohorts),
cells AS (SELECT *, unnest(['Q1', 'Q2', 'Q3', 'Q4']) AS quarter FROM years),
sales AS (
    SELECT * FROM fact_sales JOIN calendar USING (date_key) JOIN dim_customer USING (customer_key))
SELECT c.signup_year, c.year, c.quarter, cohort_size,
    count(DISTINCT customer_key) AS active_customers,
    count(DISTINCT customer_key) / cohort_size AS active_share, {NET_REVENUE} AS net_revenue
FROM cells AS c LEFT JOIN sales AS s
    ON s.signup_year IS NOT DISTINCT FROM c.signup_year AND s.year = c.year
        AND s.quarter = c.quarter
GROUP BY 1, 2, 3, 4
"""

SLICE_STAR = f"""
WITH {CALENDAR_CTE}
SELECT f.* FROM fact_sales AS f JOIN calendar USING (date_key)
    JOIN dim_customer USING (customer_key) JOIN dim_product USING (product_key)
WHERE fiscal_year = 'FY2025' AND NOT is_weekend AND segment IN ('Enterprise', 'Mid-Market')
    AND category IN ('Field Sensors', 'Routing Software', 'Care Plans')
"""

SERVE_DASHBOARD = f"""
WITH {GRANTS_CTE},
seen AS (
    SELECT user_id, is_finance, f.*,
        unnest(['total', 'month', 'country', 'category', 'product', 'rep']) AS visual,
        unnest([NULL, CAST(date_key // 100 AS VARCHAR), country, category,
            CAST(product_key AS VARCHAR), CAST(f.sales_rep_key AS VARCHAR)]) AS label
    FROM ({SLICE_STAR}) AS f JOIN dim_customer AS c USING (customer_key)
        JOIN dim_product USING (product_key) LEFT JOIN dim_region r ON r.region_key = f.region_key
        JOIN grants AS g ON user_role IN ('engineer', 'bi_developer', 'executive')
            OR g.sales_rep_key = f.sales_rep_key
            OR g.region_key = f.region_key AND g.region_key = c.region_key),
figures AS (
    SELECT user_id, is_finance, visual, label, count(DISTINCT order_id) AS order_count,
        {total("gross_amount")} AS gross_revenue, {NET_REVENUE} AS net_revenue,
        {total("discount_amount")} AS total_discount, {GROSS_MARGIN} AS gross_margin,
        {safe_divide(GROSS_MARGIN, NET_REVENUE)} AS gross_margin_pct,
        {safe_divide(NET_REVENUE, "count(DISTINCT order_id)")} AS average_order_value,
        rank() OVER (PARTITION BY user_id, visual ORDER BY coalesce({NET_REVENUE}, 0) DESC) AS revenue_rank
    FROM seen GROUP BY 1, 2, 3, 4)
SELECT * EXCLUDE (is_finance) FROM figures WHERE is_finance
UNION ALL BY NAME
SELECT user_id, visual, label, order_count, gross_revenue FROM figures WHERE is_finance IS NOT TRUE
"""

JOIN_DIMENSIONS = f"""
WITH {CALENDAR_CTE}
SELECT order_id, full_date, fiscal_year, customer_name, segment, c.region_key customer_region_key,
    product_name, category, rep_name, r.region_key AS rep_region_key, continent, country, quantity,
    net_amount, cost_amount
FROM fact_sales JOIN dim_region USING (region_key) JOIN calendar USING (date_key)
    JOIN dim_customer AS c USING (customer_key) JOIN dim_product USING (product_key)
    JOIN dim_sales_rep AS r USING (sales_rep_key)
"""

REP_TERRITORY_COVERAGE = f"""
SELECT sales_rep_key, rep_name, r.region_key AS rep_region_key,
    count(DISTINCT f.region_key) AS regions_served, {NET_REVENUE} AS net_revenue,
    {total("CASE WHEN f.region_key <> r.region_key THEN net_amount END")} AS away_revenue,
    {safe_divide("away_revenue", "net_revenue")} AS away_share
FROM fact_sales AS f JOIN dim_sales_rep AS r USING (sales_rep_key) GROUP BY 1, 2, 3
"""
