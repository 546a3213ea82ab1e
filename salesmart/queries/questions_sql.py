"""DuckDB SQL that computes the expected results of the business queries."""

from salesmart.queries.shared_sql import (
    CALENDAR_CTE,
    GROSS_MARGIN,
    NET_REVENUE,
    total,
    rounded_quotient,
)

_MARGIN_PER_MILLE = rounded_quotient("gross_margin * 100000", "net_revenue * 100")
REVENUE_MARGIN_BY_REGION = f"""
WITH {CALENDAR_CTE},
countries AS (
    SELECT continent, country, {NET_REVENUE} AS net_revenue,
        {total("CAST(net_amount AS DECIMAL(28, 2)) - cost_amount")} AS gross_margin
    FROM fact_sales JOIN dim_region USING (region_key)
    WHERE date_key IN (SELECT date_key FROM calendar WHERE fiscal_year = 'FY2025')
    GROUP BY ALL)
SELECT *, CAST(CAST({_MARGIN_PER_MILLE} AS DECIMAL(28, 0)) * 0.1 AS DECIMAL(28, 1)) AS margin_pct
FROM countries ORDER BY net_revenue DESC NULLS LAST, continent NULLS FIRST, country NULLS FIRST
"""

TOP_SALES_REPS = f"""
WITH reps AS (
    SELECT rep_name, title, {NET_REVENUE} AS net_revenue
    FROM fact_sales JOIN dim_sales_rep USING (sales_rep_key) GROUP BY ALL)
SELECT *, rank() OVER (ORDER BY net_revenue DESC NULLS LAST) AS revenue_rank
FROM reps ORDER BY revenue_rank, rep_name NULLS FIRST, title NULLS FIRST LIMIT 10
"""

MONTHLY_REVENUE_TREND = f"""
WITH {CALENDAR_CTE},
months AS (
    SELECT year, month_num, month_name, {NET_REVENUE} AS monthly_revenue
    FROM fact_sales JOIN calendar USING (date_key) GROUP BY ALL)
SELECT *, (
    SELECT {total("monthly_revenue")} FROM months AS earlier
    WHERE earlier.year * 12 + earlier.month_num <= months.year * 12 + months.month_num
    ) AS running_total
FROM months ORDER BY 1, 2
"""


def _rounded_avg_net_amount(count_expr: str) -> str:
    return f"CAST({rounded_quotient('sum(net_amount) * 100', count_expr)} AS DECIMAL(28, 0)) * 0.01"


SEGMENT_CATEGORY_PERFORMANCE = f"""
SELECT segment, category, count(DISTINCT order_id) AS order_count, {NET_REVENUE} AS net_revenue,
    CAST({_rounded_avg_net_amount("count(net_amount)")} AS DECIMAL(18, 2)) AS avg_order_value
FROM fact_sales JOIN dim_customer USING (customer_key) JOIN dim_product USING (product_key)
GROUP BY 1, 2 ORDER BY segment NULLS FIRST, net_revenue DESC NULLS LAST, category NULLS FIRST
"""

# Represent rates as integers scaled by 1e9 to keep rounding exact.
_SCALED_DISCOUNT_RATE = rounded_quotient(
    "CAST(discount * 100 AS HUGEINT) * 1000000000", "gross * 100"
)
DISCOUNT_LEAKAGE = f"""
WITH widened AS (
    SELECT sales_rep_key, CAST(discount_amount AS DECIMAL(28, 2)) AS discount,
        CAST(gross_amount AS DECIMAL(28, 2)) AS gross
    FROM fact_sales),
rated AS (SELECT *, {_SCALED_DISCOUNT_RATE} AS rate FROM widened)
SELECT rep_name, count(*) AS above_avg_discount_orders, {total("discount")} total_discount_given
FROM rated JOIN dim_sales_rep USING (sales_rep_key)
WHERE rate > (SELECT {rounded_quotient("sum(rate)", "count(rate)")} FROM rated WHERE gross > 0)
GROUP BY 1 ORDER BY 3 DESC, rep_name NULLS FIRST
"""

# Each entry: query name, SQL, (two label columns, value column), (measure to compare, date filter).
_RECONCILIATION_CHECKS = [
    (
        "revenue_margin_by_region",
        REVENUE_MARGIN_BY_REGION,
        ("continent", "country", "gross_margin"),
        (GROSS_MARGIN, "fiscal_year = 'FY2025'"),
    ),
    (
        "top_sales_reps",
        TOP_SALES_REPS,
        ("rep_name", "title", "net_revenue"),
        (NET_REVENUE, "true"),
    ),
    (
        "monthly_revenue_trend",
        MONTHLY_REVENUE_TREND,
        ("year", "month_num", "monthly_revenue"),
        (NET_REVENUE, "true"),
    ),
    (
        "segment_category_performance",
        SEGMENT_CATEGORY_PERFORMANCE,
        ("segment", "category", "avg_order_value"),
        (_rounded_avg_net_amount("count(DISTINCT order_id)"), "true"),
    ),
]
RECONCILE_MEASURES = f"""
WITH {CALENDAR_CTE},
labelled AS (
    SELECT * FROM fact_sales LEFT JOIN dim_region USING (region_key)
        LEFT JOIN calendar USING (date_key) LEFT JOIN dim_sales_rep USING (sales_rep_key)
        LEFT JOIN dim_customer USING (customer_key) LEFT JOIN dim_product USING (product_key))
""" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS question, CAST(q.{label_1} AS VARCHAR) AS label_1,
        CAST(q.{label_2} AS VARCHAR) AS label_2, CAST(q.{value_column} AS DECIMAL(28, 2)) AS query_value,
        measure_value, query_value IS NOT DISTINCT FROM measure_value AS agrees
    FROM ({query}) AS q LEFT JOIN (
        SELECT {label_1}, {label_2}, CAST({measure} AS DECIMAL(28, 2)) AS measure_value
        FROM labelled WHERE {date_filter} GROUP BY 1, 2) AS m
    ON q.{label_1} IS NOT DISTINCT FROM m.{label_1} AND q.{label_2} IS NOT DISTINCT FROM m.{label_2}"""
    for name, query, (label_1, label_2, value_column), (
        measure,
        date_filter,
    ) in _RECONCILIATION_CHECKS
)
