"""DuckDB SQL that computes the expected results of the measure reports."""

from salesmart.queries.shared_sql import (
    CALENDAR_CTE,
    GROSS_MARGIN,
    NET_REVENUE,
    safe_divide,
    null_safe_subtract,
    total,
)

_SALES_CTE = f"{CALENDAR_CTE}, sales AS (SELECT * FROM fact_sales JOIN calendar USING (date_key))"
_YOY_GROWTH = safe_divide(
    null_safe_subtract("net_revenue", "net_revenue_py"), "net_revenue_py"
)


def _net_revenue_where(condition: str) -> str:
    return total(f"CASE WHEN {condition} THEN net_amount END")


CORE_MEASURES = f"""
WITH {CALENDAR_CTE}
SELECT year, month_num, segment, category, {NET_REVENUE} AS net_revenue,
    {total("gross_amount")} AS gross_revenue, {total("discount_amount")} AS total_discount,
    {total("cost_amount")} AS total_cost, {GROSS_MARGIN} AS gross_margin,
    {safe_divide(GROSS_MARGIN, NET_REVENUE)} AS gross_margin_pct,
    {safe_divide("sum(discount_amount)", "sum(gross_amount)")} AS discount_pct_of_gross,
    count(DISTINCT order_id) AS order_count,
    {safe_divide(NET_REVENUE, "count(DISTINCT order_id)")} AS average_order_value
FROM fact_sales LEFT JOIN calendar USING (date_key) LEFT JOIN dim_customer USING (customer_key)
    LEFT JOIN dim_product USING (product_key)
GROUP BY 1, 2, 3, 4
"""

NET_REVENUE_YOY = f"""
WITH {_SALES_CTE},
counted AS (SELECT *, unnest([0, 1]) AS years_later FROM sales WHERE net_amount IS NOT NULL),
cells AS (
    SELECT product_key, counted.year + years_later AS year, month_num,
        {_net_revenue_where("years_later = 0")} AS net_revenue,
        {_net_revenue_where("years_later = 1")} AS net_revenue_py
    FROM counted GROUP BY 1, 2, 3)
SELECT *, {_YOY_GROWTH} AS net_revenue_yoy_pct FROM cells WHERE year <= 2025
"""

_REGION_DAYS_CTE = f"""{_SALES_CTE},
grid AS (
    SELECT region_key, unnest((SELECT list(full_date) FROM calendar)) AS full_date
    FROM (SELECT DISTINCT region_key FROM sales)),
days AS (
    SELECT region_key, full_date, {NET_REVENUE} AS net_revenue
    FROM grid LEFT JOIN sales USING (region_key, full_date) GROUP BY ALL)"""


def _period_to_date_revenue(period: str) -> str:
    return f"""CAST(sum(net_revenue) OVER (
        PARTITION BY region_key, date_trunc('{period}', full_date) ORDER BY full_date
        ) AS DECIMAL(28, 2))"""


NET_REVENUE_TO_DATE = f"""
WITH {_REGION_DAYS_CTE}
SELECT *, {_period_to_date_revenue("month")} AS net_revenue_mtd, {_period_to_date_revenue("quarter")} AS net_revenue_qtd,
    {_period_to_date_revenue("year")} AS net_revenue_ytd
FROM days QUALIFY net_revenue_ytd IS NOT NULL
"""

DAILY_TIME_MEASURES = f"""
WITH {_REGION_DAYS_CTE},
bounded AS (
    SELECT *, CAST(full_date - INTERVAL 3 MONTH AS DATE) AS same_day,
        if(full_date = last_day(full_date), last_day(same_day), same_day) AS bound
    FROM days),
measured AS (
    SELECT region_key, full_date, net_revenue,
        (SELECT net_revenue FROM days AS earlier
            WHERE earlier.region_key = bounded.region_key
                AND earlier.full_date = bounded.full_date - INTERVAL 1 YEAR) AS net_revenue_py,
        CAST(sum(net_revenue) OVER (PARTITION BY region_key ORDER BY full_date
            ROWS full_date - bound - 1 PRECEDING) AS DECIMAL(28, 2)) AS rolling_3_month_revenue
    FROM bounded)
SELECT * FROM measured
WHERE coalesce(net_revenue, net_revenue_py, rolling_3_month_revenue) IS NOT NULL
"""

ROLLING_3_MONTH_REVENUE = f"""
WITH {_SALES_CTE},
counted AS (SELECT *, unnest([0, 1, 2]) AS months_later FROM sales WHERE net_amount IS NOT NULL),
moved AS (SELECT *, full_date + to_months(months_later) AS day FROM counted)
SELECT customer_key, year(day) AS year, month(day) AS month_num,
    {_net_revenue_where("months_later = 0")} AS net_revenue, {NET_REVENUE} AS rolling_3_month_revenue
FROM moved WHERE year(day) <= 2025 GROUP BY 1, 2, 3
"""

REVENUE_KPI_STATUS = f"""
WITH {_SALES_CTE},
years AS (SELECT sales_rep_key, unnest(range(2023, 2026)) AS year FROM dim_sales_rep),
grid AS (SELECT *, unnest(['Q1', 'Q2', 'Q3', 'Q4']) AS quarter FROM years),
cells AS (
    SELECT sales_rep_key, grid.year, quarter, {_net_revenue_where("sales.year = grid.year")} AS net_revenue,
        {_net_revenue_where("sales.year = grid.year - 1")} AS net_revenue_py
    FROM grid LEFT JOIN sales USING (sales_rep_key, quarter) GROUP BY 1, 2, 3)
SELECT *, {_YOY_GROWTH} AS net_revenue_yoy_pct,
    CASE WHEN net_revenue_yoy_pct IS NULL THEN 'No Data' WHEN net_revenue_yoy_pct < 0 THEN 'At Risk'
        WHEN net_revenue_yoy_pct > 0
            AND abs(coalesce(net_revenue, 0) - net_revenue_py) * 10 >= abs(net_revenue_py)
        THEN 'On Track' ELSE 'Watch' END AS revenue_kpi_status
FROM cells
"""

REP_REVENUE_RANK = f"""
WITH {_SALES_CTE},
named AS (SELECT * FROM sales LEFT JOIN dim_sales_rep USING (sales_rep_key)),
grid AS (
    SELECT unnest(range(2023, 2026)) AS year, rep_name
    FROM (SELECT rep_name FROM dim_sales_rep UNION SELECT rep_name FROM named))
SELECT grid.year, grid.rep_name, {NET_REVENUE} AS net_revenue,
    rank() OVER (PARTITION BY grid.year ORDER BY coalesce({NET_REVENUE}, 0) DESC) AS rep_revenue_rank
FROM grid LEFT JOIN named
    ON named.year = grid.year AND named.rep_name IS NOT DISTINCT FROM grid.rep_name
GROUP BY 1, 2
"""

REVENUE_RANK_WITHIN_REGION = f"""
SELECT customer_key, c.region_key, {NET_REVENUE} AS net_revenue,
    rank() OVER (PARTITION BY c.region_key ORDER BY coalesce({NET_REVENUE}, 0) DESC)
        AS revenue_rank_within_region
FROM dim_customer AS c LEFT JOIN fact_sales USING (customer_key) GROUP BY 1, 2
"""

_ENRICHED_SALES = """fact_sales AS f LEFT JOIN dim_customer USING (customer_key)
    LEFT JOIN dim_product USING (product_key)"""

PCT_OF_TOTAL_REVENUE = f"""
WITH cells AS (
    SELECT customer_key, category, {NET_REVENUE} AS net_revenue,
        CAST(sum({NET_REVENUE}) OVER (PARTITION BY category) AS DECIMAL(28, 2)) AS all_customer_revenue
    FROM {_ENRICHED_SALES} GROUP BY customer_key, category, segment QUALIFY segment = 'SMB')
SELECT *, {safe_divide("net_revenue", "all_customer_revenue")} AS pct_of_total_revenue FROM cells
"""

ENTERPRISE_SEGMENT_REVENUE = f"""
SELECT f.region_key, industry, segment, {NET_REVENUE} AS net_revenue,
    max({_net_revenue_where("segment = 'Enterprise'")}) OVER (PARTITION BY f.region_key, industry)
        AS enterprise_segment_revenue
FROM {_ENRICHED_SALES} GROUP BY 1, 2, 3
"""

NEW_CUSTOMERS_THIS_YEAR = """
WITH periods(fiscal_year, signup_year) AS (
    VALUES ('FY2022', 2023), ('FY2023', 2024), ('FY2024', 2025), ('FY2025', 2025))
SELECT fiscal_year, country, segment, count(DISTINCT customer_key) AS new_customers_this_year
FROM dim_customer JOIN periods USING (signup_year) LEFT JOIN dim_region USING (region_key)
GROUP BY ALL
"""

_SMB_FILTER = "segment = 'SMB' AND"
SLICED_MEASURE_REPORT = f"""
WITH {CALENDAR_CTE},
counted AS (
    SELECT category, segment, net_amount, year, month_num AS sold_in, unnest(range(4, 13)) AS cell
    FROM {_ENRICHED_SALES} JOIN calendar USING (date_key)),
cells AS (
    SELECT cell AS month_num, category,
        {_net_revenue_where(f"{_SMB_FILTER} year = 2025 AND sold_in = cell")} AS net_revenue,
        {_net_revenue_where(f"{_SMB_FILTER} year = 2024 AND sold_in = cell")} AS net_revenue_py,
        {_net_revenue_where(f"{_SMB_FILTER} year = 2025 AND sold_in <= cell")} AS net_revenue_ytd,
        {_net_revenue_where(f"{_SMB_FILTER} year = 2025 AND sold_in BETWEEN cell - 2 AND cell")}
            AS rolling_3_month_revenue,
        {_net_revenue_where("segment = 'Enterprise' AND year = 2025 AND sold_in = cell")}
            AS enterprise_segment_revenue,
        {_net_revenue_where("year = 2025 AND sold_in = cell")} AS everyone
    FROM counted GROUP BY 1, 2)
SELECT * EXCLUDE (everyone), {safe_divide("net_revenue", "everyone")} AS pct_of_total_revenue
FROM cells
WHERE coalesce(net_revenue_py, net_revenue_ytd, enterprise_segment_revenue) IS NOT NULL
"""
