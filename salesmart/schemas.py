"""The declared schema of every table: the single source of truth for their structure."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INTEGER = LongType()
TEXT = StringType()
DATE = DateType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
RATE = DecimalType(5, 4)


def _required_fields(**columns: DataType) -> list[StructField]:
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in columns.items()
    ]


def _nullable_fields(**columns: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in columns.items()]


def required_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if not field.nullable]


CLEAN_ORDERS = StructType(
    _nullable_fields(
        order_id=INTEGER,
        order_date=DATE,
        customer_key=INTEGER,
        product_key=INTEGER,
        sales_rep_key=INTEGER,
        quantity=INTEGER,
        unit_price=MONEY,
        net_amount=MONEY,
    )
)
ORDER_COLUMNS = CLEAN_ORDERS.names

# All columns are strings so that malformed values cannot fail a load.
RAW_ORDERS = StructType(_nullable_fields(**dict.fromkeys(ORDER_COLUMNS, TEXT)))

# Lineage column stored with each staged record; not part of the order itself.
SOURCE_FILE = "file_name"
STAGED_ORDERS = StructType([*RAW_ORDERS, StructField(SOURCE_FILE, TEXT)])

# One deduplicated row per trimmed order ID string, with the number of raw rows for that ID.
TRACKED_ORDERS = StructType(
    [
        *_nullable_fields(order_ref=TEXT),
        *CLEAN_ORDERS,
        *_required_fields(times_seen=INTEGER),
    ]
)

DIM_DATE = StructType(
    _required_fields(date_key=INTEGER, full_date=DATE)
    + _nullable_fields(
        day_of_week=TEXT,
        day_num_in_week=INTEGER,
        day_num_in_month=INTEGER,
        week_of_year=INTEGER,
        month_num=INTEGER,
        month_name=TEXT,
        quarter=TEXT,
        year=INTEGER,
        fiscal_year=TEXT,
        is_weekend=BOOLEAN,
    )
)

DIM_REGION = StructType(
    _required_fields(region_key=INTEGER)
    + _nullable_fields(continent=TEXT, country=TEXT, state_or_province=TEXT)
)

DIM_SALES_REP = StructType(
    _required_fields(sales_rep_key=INTEGER)
    + _nullable_fields(rep_name=TEXT, title=TEXT, region_key=INTEGER, hire_year=INTEGER)
)

_CUSTOMER_ATTRIBUTE_FIELDS = _nullable_fields(
    customer_name=TEXT, industry=TEXT, segment=TEXT, region_key=INTEGER
)
CUSTOMER_ATTRIBUTE_COLUMNS = [field.name for field in _CUSTOMER_ATTRIBUTE_FIELDS]

DIM_CUSTOMER = StructType(
    _required_fields(customer_key=INTEGER)
    + _CUSTOMER_ATTRIBUTE_FIELDS
    + _nullable_fields(signup_year=INTEGER)
)

CUSTOMER_HISTORY = StructType(
    _nullable_fields(customer_sk=INTEGER, customer_key=INTEGER)
    + _CUSTOMER_ATTRIBUTE_FIELDS
    + _nullable_fields(valid_from=DATE, valid_to=DATE, is_current=BOOLEAN)
)

DIM_PRODUCT = StructType(
    _required_fields(product_key=INTEGER)
    + _nullable_fields(
        product_name=TEXT, category=TEXT, subcategory=TEXT, unit_list_price=MONEY
    )
)

FACT_SALES = StructType(
    _required_fields(
        order_id=INTEGER,
        date_key=INTEGER,
        customer_key=INTEGER,
        product_key=INTEGER,
        sales_rep_key=INTEGER,
        region_key=INTEGER,
    )
    + _nullable_fields(
        quantity=INTEGER,
        unit_price=MONEY,
        gross_amount=MONEY,
        discount_amount=MONEY,
        net_amount=MONEY,
        cost_amount=MONEY,
    )
)

# Lines from rejected loads, with the reason each is still quarantined.
QUARANTINED_LINES = StructType([*FACT_SALES, *_required_fields(reason=TEXT)])

ORDER_FEED = StructType([*RAW_ORDERS, *_required_fields(exported_at=TIMESTAMP)])

EXPORT_FILES = StructType(
    _required_fields(file_name=TEXT, landed_at=TIMESTAMP, csv_text=TEXT)
)

CRM_EXTRACTS = StructType(
    _nullable_fields(customer_key=INTEGER)
    + _CUSTOMER_ATTRIBUTE_FIELDS
    + _required_fields(extract_date=DATE, landed_at=TIMESTAMP)
)

REJECTED_EXTRACTS = StructType([*CRM_EXTRACTS[:-1], *_required_fields(reason=TEXT)])

UNPRICED_LINES = StructType(
    _required_fields(order_id=INTEGER)
    + _nullable_fields(
        customer_key=INTEGER,
        product_key=INTEGER,
        quantity=INTEGER,
        discount_rate=RATE,
        cost_rate=RATE,
    )
)

_CATALOG_ENTRY = StructType(_nullable_fields(subcategory=TEXT, unit_list_price=MONEY))
PRODUCT_CATALOG = StructType(
    _required_fields(category_no=INTEGER)
    + _nullable_fields(category=TEXT, subcategories=ArrayType(_CATALOG_ENTRY))
)

REPORT_USERS = StructType(
    _required_fields(user_id=INTEGER)
    + _nullable_fields(user_name=TEXT, user_role=TEXT, is_finance=BOOLEAN)
)

DAILY_FEED_QUALITY = StructType(
    _required_fields(
        export_day=DATE,
        total_rows=INTEGER,
        missing_order_id=INTEGER,
        missing_customer_key=INTEGER,
        invalid_net_amount=INTEGER,
    )
)

DAILY_REVENUE = StructType(
    _nullable_fields(continent=TEXT)
    + _required_fields(full_date=DATE, line_count=INTEGER)
    + _nullable_fields(net_revenue=MONEY_TOTAL, net_revenue_mtd=MONEY_TOTAL)
)
