"""Explicit schemas for every dataset the library reads.

No table has key or NOT NULL constraints, so any column may be null and rows may be duplicated.
Ids and zip prefixes are strings. Timestamps are timezone-naive and share one local time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
TIMESTAMP = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def _fields(**columns: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in columns.items()]


def _build_schema(**columns: DataType) -> StructType:
    return StructType(_fields(**columns))


ORDERS = _build_schema(
    order_id=STRING,
    customer_id=STRING,
    order_status=STRING,
    order_purchase_timestamp=TIMESTAMP,
    order_approved_at=TIMESTAMP,
    order_delivered_carrier_date=TIMESTAMP,
    order_delivered_customer_date=TIMESTAMP,
    order_estimated_delivery_date=TIMESTAMP,
)
ORDER_ITEMS = _build_schema(
    order_id=STRING,
    order_item_id=LONG,
    product_id=STRING,
    seller_id=STRING,
    shipping_limit_date=TIMESTAMP,
    price=DOUBLE,
    freight_value=DOUBLE,
)
CUSTOMERS = _build_schema(
    customer_id=STRING,
    customer_unique_id=STRING,
    customer_zip_code_prefix=STRING,
    customer_city=STRING,
    customer_state=STRING,
)
SELLERS = _build_schema(
    seller_id=STRING,
    seller_zip_code_prefix=STRING,
    seller_city=STRING,
    seller_state=STRING,
)
PRODUCTS = _build_schema(
    product_id=STRING,
    product_category_name=STRING,
    product_weight_g=DOUBLE,
    product_length_cm=DOUBLE,
    product_height_cm=DOUBLE,
    product_width_cm=DOUBLE,
)
ORDER_REVIEWS = _build_schema(
    review_id=STRING,
    order_id=STRING,
    review_score=INT,
    review_comment_title=STRING,
    review_comment_message=STRING,
    review_creation_date=TIMESTAMP,
)

# Schemas of the six raw tables, keyed by landing subdirectory.
RAW_SCHEMAS = {
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "order_reviews": ORDER_REVIEWS,
}

# A CDC update is two rows with is_update set: a DELETE of the old row and an INSERT of the new one.
ORDER_CHANGES = StructType(
    _fields(
        change_id=LONG, changed_at=TIMESTAMP, change_action=STRING, is_update=BOOLEAN
    )
    + ORDERS.fields
)
LATE_ORDER_ITEMS = StructType(ORDER_ITEMS.fields + _fields(loaded_at=TIMESTAMP))
LATE_ORDER_REVIEWS = StructType(ORDER_REVIEWS.fields + _fields(loaded_at=TIMESTAMP))
LANDING_RECORDS = _build_schema(
    file_path=STRING, record_no=LONG, landed_at=TIMESTAMP, record_text=STRING
)
# A record too large for one value is split into lines numbered by piece_no, which is otherwise null.
FRAMED_RECORDS = StructType(LANDING_RECORDS.fields + _fields(piece_no=LONG))

# Audit tables written alongside the raw tables. Their grains are, in order: one row per file load
# attempt, one per bad record, and one per continuation chunk of an oversized bad record.
LOAD_HISTORY = _build_schema(
    file_path=STRING,
    tbl=STRING,
    status=STRING,
    rows_loaded=LONG,
    data_records=LONG,
    bad_records=LONG,
    first_bad_record=LONG,
    reason=STRING,
    bad_column=STRING,
    load_no=INT,
    attempted_at=TimestampType(),
)
QUARANTINE = _build_schema(
    file_path=STRING,
    record_no=LONG,
    reason=STRING,
    bad_column=STRING,
    record_text=STRING,
)
QUARANTINE_PIECES = _build_schema(
    file_path=STRING, record_no=LONG, piece_no=LONG, record_text=STRING
)


def raw_table_name(table: str) -> str:
    """Return the storage name of a raw table, e.g. ``raw_orders`` for ``orders``."""
    return f"raw_{table}"


ORDERS_TABLE = raw_table_name("orders")

# Changes are merged into the orders table, so it is partitioned by the month of this column.
RAW_PARTITION_COLUMNS = {ORDERS_TABLE: "order_purchase_timestamp"}

# Schemas of all inputs, keyed by their name in the data directory.
INPUT_SCHEMAS = {
    **{raw_table_name(table): schema for table, schema in RAW_SCHEMAS.items()},
    "prior_orders": ORDERS,
    "order_changes": ORDER_CHANGES,
    "late_order_items": LATE_ORDER_ITEMS,
    "late_order_reviews": LATE_ORDER_REVIEWS,
    "landing_records": LANDING_RECORDS,
}
