"""DuckDB batch queries that compute the expected final output of the streaming jobs."""

from salesmart.queries.loads_sql import BUILD_FACT_SALES
from salesmart.queries.quality_sql import QUALITY_COUNTS
from salesmart.queries.shared_sql import (
    CALENDAR_CTE,
    CLEANED_ORDERS_CTE,
    NET_REVENUE,
    ORDER_FIELDS,
    STAGED_RECORDS_CTE,
    TYPED_ORDERS_CTE,
)

STREAM_EXPORT_FILES = f"""
WITH {STAGED_RECORDS_CTE}
SELECT file_name, count(*) AS record_count, count(DISTINCT order_id) AS distinct_order_ids,
    count(*) FILTER (list_count([{ORDER_FIELDS}]) < 8) AS incomplete_records
FROM staged GROUP BY 1
"""

STREAM_CLEAN_ORDERS = f"""
WITH {CLEANED_ORDERS_CTE} SELECT order_ref, {ORDER_FIELDS}, times_seen FROM cleaned
"""

STREAM_FACT_LOAD = BUILD_FACT_SALES

STREAM_FEED_QUALITY = f"""
WITH {TYPED_ORDERS_CTE}
SELECT CAST(make_timestamp(epoch_us(exported_at)) AS DATE) AS export_day, {QUALITY_COUNTS}
FROM typed GROUP BY 1
"""

STREAM_REVENUE_TO_DATE = f"""
WITH {CALENDAR_CTE}
SELECT continent, full_date, count(*) AS line_count, {NET_REVENUE} AS net_revenue,
    CAST(sum({NET_REVENUE}) OVER (PARTITION BY continent, last_day(full_date) ORDER BY full_date)
        AS DECIMAL(28, 2)) AS net_revenue_mtd
FROM fact_sales JOIN calendar USING (date_key) LEFT JOIN dim_region USING (region_key)
GROUP BY 1, 2
"""
