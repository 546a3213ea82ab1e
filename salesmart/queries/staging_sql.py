"""DuckDB SQL that computes the expected results of the staging queries."""

from salesmart.queries.shared_sql import (
    CALENDAR_CTE,
    CLEANED_ORDERS_CTE,
    MAPPED_RECORDS_CTE,
    ORDER_FIELDS,
    STAGED_RECORDS_CTE,
    as_integer,
    trimmed,
)
from salesmart.schemas import FACT_SALES, TEXT
from salesmart.sources.warehouse import DIMENSION_TABLES

LOAD_RAW_ORDERS = f"WITH {STAGED_RECORDS_CTE} SELECT * FROM staged"

MAP_SOURCE_COLUMNS = f"WITH {MAPPED_RECORDS_CTE} SELECT * FROM staged"

CLEAN_ORDERS = f"WITH {CLEANED_ORDERS_CTE} SELECT {ORDER_FIELDS} FROM cleaned"

QUARANTINE_REJECTS = f"""
SELECT *, CASE WHEN coalesce({trimmed("order_id")}, '') = '' THEN 'missing_order_id'
    ELSE 'invalid_order_id' END AS reason
FROM stg_orders_raw WHERE {as_integer("order_id")} IS NULL
"""

EXPORT_RAW_ORDERS = f"""
WITH {CALENDAR_CTE},
dated AS (SELECT *, full_date AS order_date FROM fact_sales LEFT JOIN calendar USING (date_key))
SELECT CAST(COLUMNS(*) AS VARCHAR) FROM (SELECT {ORDER_FIELDS} FROM dated)
"""


def _control_totals_sql(table: str, column: str, is_text: bool) -> str:
    value_expr = f"nullif({column}, '')" if is_text else column
    numeric_expr = f"length({column})" if is_text else column
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({value_expr}) AS null_count, count(DISTINCT {value_expr}) AS distinct_count,
        CAST(coalesce(sum({numeric_expr}), 0) AS DECIMAL(38, 2)) AS control_total
    FROM {table}"""


LOAD_STAR_CSV = " UNION ALL ".join(
    _control_totals_sql(table, field.name, field.dataType == TEXT)
    for table, schema in {"fact_sales": FACT_SALES, **DIMENSION_TABLES}.items()
    for field in schema
)
