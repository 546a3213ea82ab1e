"""DuckDB reference SQL for the expected results of the growth queries."""

from salesmart.queries.shared_sql import (
    CALENDAR_CTE,
    NET_REVENUE,
    safe_divide,
    total,
    rounded_quotient,
)

CUSTOMER_ABC_CLASSES = f"""
WITH buyers AS (
    SELECT customer_key, {NET_REVENUE} AS net_revenue
    FROM fact_sales SEMI JOIN dim_customer USING (customer_key) GROUP BY 1 HAVING net_revenue > 0),
placed AS (
    SELECT *, sum(net_revenue) OVER (ORDER BY net_revenue DESC) AS so_far,
        so_far - sum(net_revenue) OVER (PARTITION BY net_revenue) AS ahead,
        sum(net_revenue) OVER () AS overall
    FROM buyers)
SELECT customer_key, net_revenue, {safe_divide("so_far", "overall")} AS cumulative_share,
    CASE WHEN 100 * ahead < 80 * overall THEN 'A' WHEN 100 * ahead < 95 * overall THEN 'B'
        ELSE 'C' END AS abc_class
FROM placed
"""

CUSTOMER_REVENUE_BRIDGE = f"""
WITH {CALENDAR_CTE},
yearly AS (
    SELECT customer_key, year, coalesce({NET_REVENUE}, 0) AS revenue
    FROM fact_sales JOIN calendar USING (date_key) GROUP BY ALL),
compared AS (
    SELECT customer_key, year, coalesce(now, 0) - coalesce(prior, 0) AS change,
        CASE WHEN now IS NULL THEN 'lost'
            WHEN year = min(year) OVER (PARTITION BY customer_key) THEN 'new'
            WHEN prior IS NULL THEN 'returned' WHEN now > prior THEN 'grown'
            WHEN now < prior THEN 'shrunk' ELSE 'steady' END AS movement
    FROM (SELECT customer_key, year, revenue AS now FROM yearly)
        FULL JOIN (SELECT customer_key, year + 1 AS year, revenue AS prior FROM yearly)
        USING (customer_key, year))
SELECT year, segment, movement, count(*) AS customer_count, {total("change")} AS revenue_change
FROM compared LEFT JOIN dim_customer USING (customer_key) WHERE year IN (2024, 2025) GROUP BY ALL
"""


def _at_prior_year_rate(amount_expr: str) -> str:
    prior_year_cents = f"CAST(if(in_range, {amount_expr}, NULL) * 100 AS HUGEINT)"
    scaled_cents = rounded_quotient(f"{prior_year_cents} * units", "old_units")
    return f"CAST({scaled_cents} AS DECIMAL(30, 0)) * 0.01"


def _sum_or_zero(amount_expr: str) -> str:
    return f"coalesce({total(amount_expr)}, 0)"


PRICE_VOLUME_BRIDGE = f"""
WITH {CALENDAR_CTE},
lines AS (
    SELECT *, CASE WHEN quantity < 0 THEN 'return'
        WHEN quantity > 0 AND gross_amount IS NOT NULL AND net_amount IS NOT NULL THEN 'sale'
        ELSE 'other' END AS kind
    FROM fact_sales JOIN calendar USING (date_key)),
yearly AS (
    SELECT product_key, year, sum(quantity) AS units, sum(gross_amount) AS gross, {NET_REVENUE} AS net
    FROM lines WHERE kind = 'sale' GROUP BY ALL),
earlier AS (
    SELECT product_key, year + 1 AS year, units AS old_units, gross AS old_gross, net AS old_net
    FROM yearly),
compared AS (
    SELECT *, CAST(greatest(abs(old_net), abs(old_gross)) AS DOUBLE) * units
            < least(1e32, 1e20 * old_units) AS in_range,
        {_at_prior_year_rate("old_gross")} AS usual_gross, {_at_prior_year_rate("old_net")} AS usual_net,
        coalesce(net, 0) - coalesce(old_net, 0) AS change
    FROM yearly FULL JOIN earlier USING (product_key, year)),
moves AS (
    SELECT product_key, year, kind, net_amount AS moved FROM lines
    UNION ALL SELECT product_key, year + 1, kind, -net_amount FROM lines)
SELECT year, category, {_sum_or_zero("moved")} AS revenue_change,
    {_sum_or_zero("usual_net - old_net")} AS volume_effect,
    {_sum_or_zero("gross - usual_gross")} AS price_effect,
    {_sum_or_zero("(usual_gross - usual_net) - (gross - net)")} AS discount_effect,
    {_sum_or_zero("if(net IS NULL OR old_net IS NULL, change, 0)")} AS range_effect,
    {_sum_or_zero("if(kind = 'return', moved, 0)")} AS returns_effect,
    {_sum_or_zero("CASE WHEN kind = 'other' THEN moved WHEN NOT in_range THEN change END")} other_effect
FROM (FROM compared UNION ALL BY NAME FROM moves) LEFT JOIN dim_product USING (product_key)
WHERE year IN (2024, 2025) GROUP BY ALL
"""

OVERDUE_CUSTOMERS = f"""
WITH {CALENDAR_CTE},
purchases AS (
    SELECT *, full_date - lag(full_date) OVER (PARTITION BY customer_key ORDER BY full_date) pause
    FROM fact_sales JOIN calendar USING (date_key) WHERE net_amount > 0)
SELECT customer_key, count(DISTINCT full_date) AS purchase_days, max(full_date) AS last_purchase,
    max(pause) AS longest_pause_days, DATE '2026-01-01' - max(full_date) AS silent_days,
    {NET_REVENUE} AS net_revenue, segment
FROM purchases JOIN dim_customer USING (customer_key) GROUP BY ALL
HAVING purchase_days >= 5 AND silent_days > longest_pause_days
"""
