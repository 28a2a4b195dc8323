"""Generate a small warehouse dataset made up mostly of edge cases.

All names and malformed values are synthetic. IDs and amounts have low cardinality so that
ties, duplicates and conflicts are common, and every column contains nulls.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

# The last two IDs sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IDS = ["", " ", "7", "007", "a,b", "\uff5e", "\U0001f600"]
CUSTOMER_IDS = ["000000000"] * 12 + [f"C{n:02}" for n in range(30)] + EDGE_CASE_IDS
PRODUCT_IDS = (
    ["P00"] * 6 + [f"P{n:02}" for n in range(14)] + ["p01", "P01 "] + EDGE_CASE_IDS
)
STORE_IDS = ["S0"] * 14 + ["S1"] * 6 + ["S2", "S3", "s1"] + EDGE_CASE_IDS
AMOUNTS = [
    "0",
    "0.005",
    "0.004",
    "1.995",
    "2.5",
    "10",
    "10",
    "10",
    "33.3333333333",
    "100",
    "-4.445",
    "999.995",
]
TEXTS = [
    "",
    " ",
    "north",
    " North ",
    "North\t",
    "\u00a0North",
    "é",
    'say "hi"',
    "two\nlines",
    "back\\slash",
    "NA ",
]
NAMES = [
    "Ana Li",
    "ana  li",
    "Ana\tLi ",
    "Ana Lu",
    "Ana Luz",
    "Anna Luz",
    "Aná Li",
    "Naa Li",
    "A",
    "B",
    "AB",
    "",
    " ",
]
NAMES += ["Bo \U0001f600", "Bo x", "Bo"]
NUMBER_CELLS = [
    "1",
    "2",
    " 3 ",
    "+4",
    "2.0",
    "4e0",
    "-2",
    "0",
    "12.",
    "x",
    "1,200",
    "1.5d",
    "NaN",
    "",
    "Infinity",
]
PRICE_CELLS = NUMBER_CELLS + [
    "7.25",
    ".5",
    "0.00000000005",
    "1.2345678901",
    "1e40",
    "\t1",
]
DATE_CELLS = [
    "2025-07-01",
    "2025-06-30 23:59:59",
    "2025-05-02T00:00:00+07:00",
    "2024-02-29",
    "N/A",
    "",
]
SALES_HEADER = [
    "transaction_id",
    "transaction_date",
    "customer_id",
    "product_id",
    "store_id",
    "quantity",
]
CUSTOMER_HEADER = ["customer_id", "customer_name", "gender", "city", "signup_date"]
HEADERS = [
    ("sales", SALES_HEADER + ["total_price"]),
    ("sales", ["unit_price"] + SALES_HEADER),
    ("sales", SALES_HEADER + ["unit_price", "total_price", "quantity", "signup_date"]),
    (
        "sales",
        [f" {name.upper()}\u00a0" for name in reversed(SALES_HEADER + ["total_price"])],
    ),
    ("sales", SALES_HEADER),
    ("sales", SALES_HEADER[2:] + ["unit_price"]),
    ("sales", [""]),
    ("sales", None),
    ("Sales", SALES_HEADER + ["total_price"]),
    ("customers", CUSTOMER_HEADER),
    ("customers", CUSTOMER_HEADER),
    ("customers", ["signup_date", "city", "customer_id"]),
    ("customers", ["signup_date"]),
    ("customers", CUSTOMER_HEADER + ["city"]),
    ("customers", ["customer_id", "Signup_Date"]),
    ("products", ["price", "product_id"]),
    ("products", ["price", "product_id", ""]),
    (
        "stores",
        ["store_id", "store_name", "city", "region", "quantity", "transaction_date"],
    ),
    ("stores", ["store_id", "city"]),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def choose_nullable(values, null_rate=0.06):
        return None if rng.random() < null_rate else rng.choice(values)

    def generate_amount():
        text = choose_nullable(AMOUNTS)
        return text and Decimal(text)

    def with_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 8)

    dates = [
        date(2023, 12, 20) + timedelta(n)
        for n in range(575)
        if n % 7 < 3 and not 200 < n < 270
    ]
    txn_ids = [f"T{n}" for n in range(700)] + EDGE_CASE_IDS
    sales = []
    for _ in range(600):
        txn_id, txn_date, customer_id, store_id = (
            choose_nullable(txn_ids),
            choose_nullable(dates),
            choose_nullable(CUSTOMER_IDS),
            choose_nullable(STORE_IDS),
        )
        for _ in range(rng.choice([1, 1, 2, 3, 4, 8])):
            quantity = choose_nullable([1, 1, 1, 2, 3, 7, 0, -1, -3])
            sales.append(
                (
                    txn_id,
                    txn_date,
                    customer_id,
                    choose_nullable(PRODUCT_IDS),
                    store_id,
                    quantity,
                    generate_amount(),
                )
            )
    sales.append((None,) * 7)

    def generate_product():
        return (
            choose_nullable(PRODUCT_IDS[5:]),
            choose_nullable(NAMES),
            choose_nullable(TEXTS[:5]),
            choose_nullable(TEXTS[:3]),
            generate_amount(),
        )

    def generate_cell(column, malformed=False):
        column = column.strip().lower()
        if column.endswith("_date"):
            return rng.choice(
                ["2025-02-30", "2025-1-1", " 2025-01-01", "2025"]
                if malformed
                else DATE_CELLS
            )
        if column == "quantity":
            return rng.choice(
                ["2.5", "2147483648", "-1e-3"] if malformed else NUMBER_CELLS
            )
        ids_by_column = {
            "transaction_id": txn_ids,
            "customer_id": CUSTOMER_IDS[10:],
            "product_id": PRODUCT_IDS,
        }
        candidates = (
            PRICE_CELLS
            if column.endswith("price")
            else STORE_IDS if column == "store_id" else ids_by_column.get(column, TEXTS)
        )
        return rng.choice(candidates + ["null"])

    def generate_file_rows(header, count):
        return with_duplicates(
            [
                tuple(choose_nullable([generate_cell(column)]) for column in header)
                for _ in range(count)
            ]
        )

    def format_tsv_field(text):
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set('"\t\n') or rng.random() < 0.1
            else text
        )

    deliveries = []
    records = [(999, 1, "a record of no listed file")]
    for file_id, (dataset, header) in enumerate(HEADERS * 5):
        deliveries.append(
            (
                file_id,
                dataset,
                datetime(2025, 7, rng.randint(1, 3)),
                header and "\t".join(header),
            )
        )
        for record_no in range(1, rng.choice([1, 4, 7, 10])):
            fields = [
                format_tsv_field(generate_cell(column, rng.random() < 0.03))
                for column in header or ["note"]
            ]
            fields = rng.choices(
                [fields, fields[:-2], fields + [""], []], [40, 4, 1, 2]
            )[0]
            records.append((file_id, record_no, "\t".join(fields)))

    customers = [
        (
            choose_nullable(CUSTOMER_IDS[10:]),
            choose_nullable(NAMES),
            choose_nullable(TEXTS),
            choose_nullable(TEXTS[:5]),
            choose_nullable(dates),
        )
        for _ in range(50)
    ]
    unchanged_customers = [
        (*row[:4], row[4] and row[4].isoformat()) for row in customers[:30]
    ]
    unchanged_products = [generate_product() for _ in range(8)]
    return {
        "customers_raw": with_duplicates(customers),
        "products_raw": with_duplicates([generate_product() for _ in range(24)]),
        "stores_raw": with_duplicates(
            [
                (
                    store_id,
                    choose_nullable(NAMES[:2]),
                    choose_nullable(TEXTS[:4]),
                    choose_nullable(TEXTS[:3]),
                )
                for store_id in STORE_IDS[12:-3] + [None]
            ]
        ),
        "sales_transaction_raw": with_duplicates(sales),
        "customers_file": unchanged_customers
        + generate_file_rows(CUSTOMER_HEADER, 16)
        + [(None,) * 5],
        "products_file": generate_file_rows(
            ["product_id", "product_name", "category", "sub_category", "price"], 60
        ),
        "stores_file": generate_file_rows(
            ["store_id", "store_name", "city", "region", "floor_area"], 12
        ),
        "sales_file": generate_file_rows(
            SALES_HEADER + ["unit_price", "total_price", "till_note"], 90
        ),
        "sales_unit_file": generate_file_rows(SALES_HEADER + ["unit_price"], 90),
        "deliveries": deliveries,
        "delivery_records": records,
        "product_snapshots": [
            (date(2024, month, 1), *row)
            for month in (2, 3, 4, 6, 7, 11)
            for row in rng.sample(unchanged_products, 7)
            + [generate_product() for _ in range(8)]
        ]
        + [(date(2024, 9, 1), None, None, None, None, None)],
    }
