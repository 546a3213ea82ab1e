"""Shared DuckDB SQL fragments used to compute expected query results."""

CALENDAR_CTE = """calendar AS (
    SELECT CAST(strftime(day, '%Y%m%d') AS BIGINT) AS date_key, CAST(day AS DATE) AS full_date,
        dayname(day) AS day_of_week, isodow(day) AS day_num_in_week, day(day) AS day_num_in_month,
        week(day) AS week_of_year, month(day) AS month_num, monthname(day) AS month_name,
        'Q' || quarter(day) AS quarter, year(day) AS year,
        'FY' || (year(day) - CAST(month(day) < 4 AS INT)) AS fiscal_year,
        isodow(day) > 5 AS is_weekend
    FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days(day))"""

ORDER_FIELDS = """order_id, order_date, customer_key, product_key, sales_rep_key, quantity,
    unit_price, net_amount"""

MONTH_KEY = "date_key // 100 - CAST(date_key % 100 < 0 AS INT)"


def total(amount: str) -> str:
    return f"CAST(sum({amount}) AS DECIMAL(28, 2))"


def null_safe_subtract(left: str, right: str) -> str:
    """Build a SQL subtraction that treats a null operand as 0, or yields null if both are null."""
    return (
        f"CAST(CASE WHEN {left} IS NOT NULL OR {right} IS NOT NULL"
        f" THEN coalesce({left}, 0) - coalesce({right}, 0) END AS DECIMAL(28, 2))"
    )


def safe_divide(numerator: str, divisor: str) -> str:
    """Build an unrounded SQL division: null for a null numerator, else 0 for a null or zero divisor."""
    return (
        f"CASE WHEN {numerator} IS NULL THEN NULL WHEN coalesce({divisor}, 0) = 0 THEN 0"
        f" ELSE CAST({numerator} AS DOUBLE) / CAST({divisor} AS DOUBLE) END"
    )


def rounded_quotient(numerator: str, divisor: str) -> str:
    """Build a SQL integer division that rounds half away from zero."""
    numerator_sql = f"CAST({numerator} AS HUGEINT)"
    divisor_sql = f"nullif(CAST({divisor} AS HUGEINT), 0)"
    magnitude = (
        f"(2 * abs({numerator_sql}) + abs({divisor_sql})) // (2 * abs({divisor_sql}))"
    )
    return f"(sign({numerator_sql}) * sign({divisor_sql}) * ({magnitude}))"


NET_REVENUE = total("net_amount")
GROSS_MARGIN = null_safe_subtract("sum(net_amount)", "sum(cost_amount)")


def trimmed(text: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]"
    return f"regexp_replace({text}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def _cast_if_matches(text: str, pattern: str, sql_type: str) -> str:
    value = trimmed(text)
    return f"CASE WHEN regexp_full_match({value}, '{pattern}') THEN TRY_CAST({value} AS {sql_type}) END"


def as_integer(text: str) -> str:
    return _cast_if_matches(text, "[+-]?[0-9]+", "BIGINT")


def as_money(text: str) -> str:
    return _cast_if_matches(
        text, r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", "DECIMAL(18, 2)"
    )


def as_date(text: str) -> str:
    parsed_date = _cast_if_matches(text, "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "DATE")
    return f"CASE WHEN {trimmed(text)} NOT LIKE '0000%' THEN {parsed_date} END"


FIELD_PARSERS = {
    "order_id": as_integer,
    "order_date": as_date,
    "customer_key": as_integer,
    "product_key": as_integer,
    "sales_rep_key": as_integer,
    "quantity": as_integer,
    "unit_price": as_money,
    "net_amount": as_money,
}

_TYPED_COLUMNS = ", ".join(
    f"{parse('raw.' + name)} AS {name}" for name, parse in FIELD_PARSERS.items()
)
TYPED_ORDERS_CTE = f"""typed AS (
    SELECT {trimmed("raw.order_id")} AS order_ref, {_TYPED_COLUMNS}, exported_at
    FROM stg_orders_raw AS raw)"""

_DEDUP_ORDER_BY = ", ".join(f"{name} NULLS FIRST" for name in FIELD_PARSERS)
CLEANED_ORDERS_CTE = f"""{TYPED_ORDERS_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_ref ORDER BY {_DEDUP_ORDER_BY}) AS place,
        count(*) OVER (PARTITION BY order_ref) AS times_seen
    FROM typed),
cleaned AS (SELECT * FROM numbered WHERE place = 1)"""

EXTENDED_PRICE = "CAST(quantity AS DECIMAL(20, 0)) * unit_price"

BUILT_FACT_CTE = f"""{CLEANED_ORDERS_CTE},
built AS (
    SELECT order_id, CAST(strftime(order_date, '%Y%m%d') AS BIGINT) AS date_key, customer_key,
        product_key, sales_rep_key, region_key, quantity, unit_price,
        TRY_CAST({EXTENDED_PRICE} AS DECIMAL(18, 2)) AS gross_amount,
        TRY_CAST({EXTENDED_PRICE} - net_amount AS DECIMAL(18, 2)) AS discount_amount,
        net_amount,
        CAST(round(CAST(net_amount AS DECIMAL(28, 2)) * 0.45, 2) AS DECIMAL(18, 2)) AS cost_amount
    FROM cleaned JOIN dim_customer USING (customer_key) SEMI JOIN dim_product USING (product_key)
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL)"""

# Parse each CSV file's records into lists of fields. The header is record 1.
EXPORT_RECORDS_CTE = r"""split AS (
    SELECT file_name, list_filter(
        regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])+'),
        lambda record: record <> chr(13)) AS texts
    FROM order_export_files),
listed AS (
    SELECT file_name, unnest(texts) AS text, generate_subscripts(texts, 1) AS record_no FROM split),
records AS (
    SELECT file_name, record_no, list_transform(
        regexp_extract_all(',' || regexp_replace(text, '\r$', ''), ',((?:"[^"]*"|[^",])*)', 1),
        lambda field: nullif(
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        ) AS fields
    FROM listed)"""

_COLUMNS_BY_POSITION = ", ".join(
    f"fields[{n}] AS {name}" for n, name in enumerate(FIELD_PARSERS, start=1)
)
STAGED_RECORDS_CTE = f"""{EXPORT_RECORDS_CTE},
staged AS (SELECT file_name, {_COLUMNS_BY_POSITION} FROM records WHERE record_no > 1)"""

_COLUMNS_BY_NAME = ", ".join(
    f"fields[list_position(names, '{name}')] AS {name}" for name in FIELD_PARSERS
)
MAPPED_RECORDS_CTE = f"""{EXPORT_RECORDS_CTE},
headers AS (
    SELECT file_name, list_transform(fields, lambda name: CASE lower({trimmed("name")})
        WHEN 'orderid' THEN 'order_id' WHEN 'rep' THEN 'sales_rep_key' WHEN 'qty' THEN 'quantity'
        ELSE lower({trimmed("name")}) END) AS names
    FROM records WHERE record_no = 1),
staged AS (
    SELECT file_name, {_COLUMNS_BY_NAME} FROM records JOIN headers USING (file_name) WHERE record_no > 1)"""

GRANTS_CTE = """grants AS (
    SELECT user_id, user_name, user_role, is_finance,
        CASE WHEN user_role = 'manager' AND count(DISTINCT region_key) = 1
            AND count(region_key) = count(*) THEN any_value(region_key) END AS region_key,
        CASE WHEN user_role = 'rep' AND count(sales_rep_key) = 1
            THEN any_value(sales_rep_key) END AS sales_rep_key
    FROM report_users LEFT JOIN dim_sales_rep ON rep_name = user_name GROUP BY 1, 2, 3, 4)"""

MERGED_HISTORY_CTE = """judged AS (
    SELECT h.*, coalesce(
        is_current AND (h.segment <> c.segment OR h.region_key <> c.region_key), false) AS ends
    FROM dim_customer_scd2 AS h LEFT JOIN dim_customer AS c USING (customer_key)),
merged AS (
    SELECT * EXCLUDE (ends) REPLACE (
        CASE WHEN ends THEN DATE '2026-01-01' ELSE valid_to END AS valid_to,
        is_current AND NOT ends AS is_current)
    FROM judged
    UNION ALL
    SELECT NULL, * EXCLUDE (signup_year), DATE '2026-01-01', DATE '9999-12-31', true
    FROM dim_customer
    WHERE customer_key NOT IN (SELECT customer_key FROM judged WHERE is_current AND NOT ends))"""
