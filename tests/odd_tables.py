"""Generate small source tables that cover edge cases. All names and data errors are synthetic.

Values are sampled from short lists, so ties, duplicates and skewed keys are common.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from salesmart.sources.folder import SOURCE_TABLES
from tests.support import create_arrow_table

MAX_LONG, MIN_LONG = 2**63 - 1, -(2**63)
SEGMENTS = ["Enterprise", "Mid-Market", "SMB", "SMB", "smb", "SMB ", None]
CATEGORIES = ["Field Sensors", "Care Plans", "care plans", "", None]
NAMES = [
    "Ada",
    "Ada",
    "ada",
    "Ada ",
    "Bo",
    "Zoë",
    "Zoe\u0308",
    "\U0001d538l",
    "Ａl",
    None,
]
EDGE_CASE_TEXTS = [
    "",
    " pad ",
    'a,"b"',
    '"',
    '""',
    "x\r\ny",
    "x\ny\\",
    "\r",
    "#1",
    "\\",
    "null",
    None,
]
REGIONS = [1, 1, 1, 2, 3, 4, 99]
DATE_KEYS = [
    *[
        20230101,
        20230228,
        20230301,
        20231130,
        20231231,
        20240131,
        20240201,
        20240228,
        20240229,
    ],
    *[
        20240331,
        20240401,
        20240430,
        20240531,
        20241231,
        20250101,
        20250228,
        20250401,
        20250405,
    ],
    *[20250430, 20250531, 20250930, 20251001, 20251231],
    *[20250230, 20251301, 20221231, 20260101, 0, -150, MIN_LONG],
]
AMOUNTS = [
    None,
    None,
    "0",
    "0.01",
    "10",
    "-10",
    "100",
    "110",
    "99.99",
    "12345.67",
    "-0.05",
]
INTEGER_TEXTS = [
    None,
    "",
    " ",
    "+1",
    "01",
    "1.0",
    "1,000",
    "１",
    "x",
    str(MAX_LONG),
    "9" * 19,
]
MONEY_TEXTS = [
    *[
        None,
        "",
        "0.05",
        "0.10",
        "-0.005",
        "2.",
        ".5",
        "1.5e2",
        "-1E-1",
        "NaN",
        "$1",
        "1,5",
    ],
    *["9999999999999999.99", "9999999999999999.995", "1e30", "12.344", "12.345"],
]
DATE_TEXTS = [
    *[
        None,
        "",
        "2024-1-5",
        "2024-02-29",
        "2025-02-29",
        "2025-12-31",
        "2025-06-01",
        "2025-06-01",
    ],
    *[
        "0001-01-01",
        "0000-01-01",
        "1582-10-10",
        "9999-12-31",
        "2024",
        "2024-01-05 10:00",
    ],
]
HEADERS = [
    [
        "OrderID ",
        " order_date",
        "Customer_Key",
        "Product_Key ",
        "Rep",
        "qty",
        "unit_price ",
    ],
    [
        "net_amount",
        "Notes\nmore",
        "QTY",
        "quantity",
        "\u00a0REP",
        "",
        "order_id",
        "orderid",
    ],
    [
        "order_id",
        "order_date",
        "customer_key",
        "product_key",
        *"abcdefghij",
        "Net_Amount",
    ],
    ["nothing", "known"],
]
FILE_NAMES = [
    *[
        "plain.csv",
        "two words.csv",
        "a+b%41.csv",
        "_hidden.csv",
        ".dot.csv",
        "09:30 +%.csv",
    ],
    *["packed.csv.gz", "no_suffix", "[x]{y}*.csv", "été.CSV", "k=v.csv", "a#b?c.csv"],
]


class _RandomDataGenerator(random.Random):
    def padded(self, text: str | None) -> str | None:
        pads = ["", "", "", " ", "\t", "\u00a0", "\u3000 ", "\n"]
        return text and self.choice(pads) + text + self.choice(pads)

    def key_text(self, max_key: int) -> str | None:
        valid_key = str(self.choice([1, self.randint(1, max_key)]))
        return self.padded(
            self.choice(INTEGER_TEXTS) if self.random() < 0.15 else valid_key
        )

    def instant(self) -> str:
        return (
            datetime(2025, 1, 1) + timedelta(hours=self.randint(0, 200))
        ).isoformat()

    def raw_order(self) -> list:
        order_date = self.padded(self.choice(DATE_TEXTS + ["2025-04-01"] * 30))
        amounts = [self.padded(self.choice(MONEY_TEXTS)) for _ in range(2)]
        return [
            self.key_text(400),
            order_date,
            *map(self.key_text, (22, 9, 13, 5)),
            *amounts,
        ]

    def fact_row(self) -> tuple:
        order_id = self.choice([1, self.randint(1, 200), self.randint(1, 200)])
        customer_key = self.choice([1, self.randint(1, 16), self.randint(10, 22)])
        keys = [
            customer_key,
            self.randint(1, 9),
            self.randint(1, 14),
            self.choice(REGIONS),
        ]
        quantity = self.choice([None, 0, 1, 1, -1, 11, MAX_LONG])
        return (
            order_id,
            self.choice(DATE_KEYS),
            *keys,
            quantity,
            *self.choices(AMOUNTS, k=5),
        )

    def details(self) -> tuple:
        name = self.choice(EDGE_CASE_TEXTS)
        industry = self.choice(["Mills", "Rail", None])
        return name, industry, self.choice(SEGMENTS), self.choice([*REGIONS, None])

    def version(self, surrogate_key: int) -> tuple:
        dates = [
            "2020-01-01",
            "2023-03-01",
            "2024-02-29",
            "2024-04-01",
            "2025-04-05",
            "2026-02-01",
        ]
        validity_period = self.choice(dates), self.choice([*dates, *["9999-12-31"] * 4])
        customer_key = self.choice([1, self.randint(2, 24), self.randint(2, 24)])
        return (
            surrogate_key,
            customer_key,
            *self.details(),
            *validity_period,
            self.random() < 0.3,
        )

    def extract_row(self) -> tuple:
        extract_date = date(2026, 1, 5) + timedelta(weeks=self.randint(0, 11))
        return (
            self.choice([None, *range(1, 28)]),
            *self.details(),
            extract_date,
            self.instant(),
        )

    def csv_text(self) -> str:
        def format_field(value: str | None) -> str:
            needs_quotes = value and any(char in value for char in ',"\r\n')
            if needs_quotes or self.random() < 0.1:
                return '"' + (value or "").replace('"', '""') + '"'
            return value or ""

        notes = ["a\r\nb", 'say "hi", \\', "  ", None]
        records = [self.choice(HEADERS)] + [
            (self.raw_order() + self.choices(notes, k=8))[
                self.choice([0] * 8 + [5, 15]) :
            ][: self.choice([1, 7, 8, 8, 8, 8, 16])]
            for _ in range(self.choice([0, 5, 30, 30]))
        ]
        line_endings = ["\n", "\r\n", "\r\n", "\n\n", "\r\n\r\n"]
        text = "".join(
            ",".join(map(format_field, record)) + self.choice(line_endings)
            for record in records
        )
        prefix = self.choice(["", "\ufeff", "\r\n", "\ufeff\n"])
        return prefix + self.choice([text, text.rstrip("\r\n")])


def generate_edge_case_rows(seed: int) -> dict[str, list]:
    rng = _RandomDataGenerator(seed)
    choice = rng.choice

    def with_duplicates(rows: list) -> list:
        return rows + rng.choices(rows, k=len(rows) // 8)

    entry = {"subcategory": "Kits", "unit_list_price": Decimal("1.50")}
    entry_arrays = [None, [], [entry], [entry, None, entry, {"subcategory": None}]]
    roles = [
        "manager",
        "manager",
        "rep",
        "rep",
        "engineer",
        "executive",
        "Manager",
        None,
    ]
    rates = [None, "0", "0.05", "0.125", "1", "-9.9999"]
    prices = [*AMOUNTS, "9999999999999999.99"]
    return {
        "fact_sales": with_duplicates([rng.fact_row() for _ in range(400)]),
        "stg_orders_raw": with_duplicates(
            [(*rng.raw_order(), rng.instant()) for _ in range(600)]
        ),
        "order_export_files": [
            *[(name, rng.instant(), rng.csv_text()) for name in FILE_NAMES],
            ("empty.csv", rng.instant(), ""),
            ("mark_only.csv", rng.instant(), "\ufeff"),
            ("blank_lines.csv", rng.instant(), "\r\n\n\r\n"),
        ],
        "unpriced_lines": with_duplicates(
            [
                (
                    n,
                    choice([1, None]),
                    choice([None, *range(10)]),
                    choice([None, 0, 1, -3, MAX_LONG]),
                )
                + (choice(rates), choice(rates))
                for n in range(200)
            ]
        ),
        "dim_customer": [
            (key, *rng.details(), choice([2022, 2023, 2024, 2025, None]))
            for key in [*range(1, 20), *range(25, 32)]
        ]
        + [(20, "Large buyer", "Mills", "Enterprise", 2, 2024)],
        "dim_customer_scd2": [
            rng.version(key) for key in rng.sample(range(1, 250_000), 120)
        ],
        "crm_extracts": with_duplicates([rng.extract_row() for _ in range(200)]),
        "dim_product": [
            (
                key,
                choice(EDGE_CASE_TEXTS),
                choice(CATEGORIES),
                choice(["Kits", None]),
                choice(prices),
            )
            for key in [*range(1, 8), 20]
        ],
        "dim_sales_rep": [
            (
                key,
                choice(NAMES),
                choice(["Senior", None]),
                choice([*REGIONS, None]),
                2020,
            )
            for key in range(1, 13)
        ]
        + [(50, "Idle", "Senior", 2, None)],
        "dim_region": [
            (1, "North", "Aland", "East"),
            (2, "North", "Aland", None),
            (3, None, None, None),
            (4, "South", "ALAND", "East"),
            (5, "West", "Cland", "Far"),
        ],
        "product_catalog": [
            (key, choice(CATEGORIES), choice(entry_arrays))
            for key in [MAX_LONG, MIN_LONG, *rng.sample(range(-300_000, 300_000), 20)]
        ],
        "report_users": [
            (
                user_id,
                choice([*NAMES, "Idle", "Nobody"]),
                choice(roles),
                choice([True, False, None]),
            )
            for user_id in range(1, 80)
        ],
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list]) -> str:
    """Write every source table to `output_dir`. Tables missing from `rows_by_table` are empty."""
    for name, schema in SOURCE_TABLES.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
