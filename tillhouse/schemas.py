"""Names and column types of the warehouse's input tables.

Every column is nullable and no id is a key. Ids are text, so leading zeros and case matter.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
AMOUNT = DecimalType(38, 10)

RAW_LAYER = "raw"
CUSTOMERS = "customers_raw"
PRODUCTS = "products_raw"
STORES = "stores_raw"
SALES = "sales_transaction_raw"
RAW_TABLES = (CUSTOMERS, PRODUCTS, STORES, SALES)

DELIVERIES = "deliveries"
DELIVERY_RECORDS = "delivery_records"
PRODUCT_SNAPSHOTS = "product_snapshots"

# Placeholder customer ID that point-of-sale systems assign to all anonymous sales.
WALK_IN_CUSTOMER = "000000000"


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_PRODUCT_COLUMN_TYPES = dict(
    product_id=TEXT, product_name=TEXT, category=TEXT, sub_category=TEXT, price=AMOUNT
)

SCHEMAS = {
    CUSTOMERS: _build_schema(
        customer_id=TEXT,
        customer_name=TEXT,
        gender=TEXT,
        city=TEXT,
        signup_date=DateType(),
    ),
    PRODUCTS: _build_schema(**_PRODUCT_COLUMN_TYPES),
    STORES: _build_schema(store_id=TEXT, store_name=TEXT, city=TEXT, region=TEXT),
    SALES: _build_schema(
        transaction_id=TEXT,
        transaction_date=DateType(),
        customer_id=TEXT,
        product_id=TEXT,
        store_id=TEXT,
        quantity=IntegerType(),
        total_price=AMOUNT,
    ),
    DELIVERIES: _build_schema(
        file_id=LongType(),
        dataset=TEXT,
        delivered_at=TimestampNTZType(),
        header_text=TEXT,
    ),
    DELIVERY_RECORDS: _build_schema(
        file_id=LongType(), record_no=LongType(), record_text=TEXT
    ),
    PRODUCT_SNAPSHOTS: _build_schema(snapshot_date=DateType(), **_PRODUCT_COLUMN_TYPES),
}
