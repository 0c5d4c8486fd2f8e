"""Schemas for the marketplace's source data and the published tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(12, 2)
TIME = TimestampNTZType()

LOAD_TIME = "ingestion_timestamp"

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
DISPATCHED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
PROMISED_AT = "order_estimated_delivery_date"
ORDER_DATES = (PURCHASED_AT, APPROVED_AT, DISPATCHED_AT, DELIVERED_AT, PROMISED_AT)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _types(*schemas: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for schema in schemas for field in schema}


# Order dates arrive as strings in several formats and are not parsed until the silver layer.
ORDERS = _schema(
    order_id=TEXT,
    customer_id=TEXT,
    order_status=TEXT,
    **dict.fromkeys(ORDER_DATES, TEXT),
)
ORDER_ITEMS = _schema(
    order_id=TEXT,
    order_item_id=INT,
    product_id=TEXT,
    seller_id=TEXT,
    shipping_limit_date=TIME,
    price=MONEY,
    freight_value=MONEY,
)
CUSTOMERS = _schema(
    customer_id=TEXT,
    customer_unique_id=TEXT,
    customer_zip_code_prefix=TEXT,
    customer_city=TEXT,
    customer_state=TEXT,
)
PRODUCTS = _schema(
    product_id=TEXT,
    product_category_name=TEXT,
    product_name_length=INT,
    product_description_length=INT,
    product_photos_qty=INT,
    product_weight_g=INT,
    product_length_cm=INT,
    product_height_cm=INT,
    product_width_cm=INT,
)
SELLERS = _schema(
    seller_id=TEXT, seller_zip_code_prefix=TEXT, seller_city=TEXT, seller_state=TEXT
)
PAYMENTS = _schema(
    order_id=TEXT,
    payment_sequential=INT,
    payment_type=TEXT,
    payment_installments=INT,
    payment_value=MONEY,
)
REVIEWS = _schema(
    review_id=TEXT,
    order_id=TEXT,
    review_score=INT,
    review_comment_title=TEXT,
    review_comment_message=TEXT,
    review_creation_date=TIME,
    review_answer_timestamp=TIME,
)

SOURCES = {
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "payments": PAYMENTS,
    "reviews": REVIEWS,
}

# Sources that are loaded incrementally. Products and sellers change only on a full load.
DELIVERED_SOURCES = ("orders", "order_items", "customers", "payments", "reviews")

# The join key that other tables use to reference each source.
SOURCE_KEYS = {
    **dict.fromkeys(SOURCES, "order_id"),
    "customers": "customer_id",
    "products": "product_id",
    "sellers": "seller_id",
}

ORDER_UPDATES = _schema(
    update_id=LONG, **_types(ORDERS), updated_at=TIME, received_at=TIME
)
LANDING_FILES = _schema(
    file_name=TEXT, source_name=TEXT, arrived_at=TIME, csv_text=TEXT
)
CATEGORY_TRANSLATIONS = _schema(
    product_category_name=TEXT, product_category_name_english=TEXT
)

_LINE_COLUMNS = (
    dict.fromkeys(("seller_id", "product_id", "customer_id"), TEXT)
    | _types(ORDERS, ORDER_ITEMS, CUSTOMERS, PRODUCTS, SELLERS)
    | dict.fromkeys(ORDER_DATES, TIME)
)

PUBLISHED = {
    "orders_consolidated": _schema(**_LINE_COLUMNS),
    "payments_summary": _schema(
        order_id=TEXT,
        total_payment_value=DOUBLE,
        payment_count=LONG,
        payment_types=ArrayType(TEXT),
    ),
    "customer_summary": _schema(
        customer_id=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
        total_orders=LONG,
        total_revenue=DOUBLE,
        avg_order_value=DOUBLE,
        avg_review_score=DOUBLE,
    ),
    "product_summary": _schema(
        product_category_name=TEXT,
        total_units_sold=LONG,
        total_revenue=DOUBLE,
        total_orders=LONG,
        avg_freight_value=DOUBLE,
    ),
    "seller_summary": _schema(
        seller_id=TEXT,
        seller_city=TEXT,
        seller_state=TEXT,
        total_orders=LONG,
        total_revenue=DOUBLE,
        avg_review_score=DOUBLE,
    ),
}


class SchemaMismatchError(ValueError):
    """Raised when a schema differs from a table's existing or declared schema."""


def require_schema(table: str, expected: StructType, actual: StructType) -> None:
    """Validate that column names, order and types match, ignoring nullability."""
    if expected.simpleString() != actual.simpleString():
        raise SchemaMismatchError(
            f"{table} must have the columns {expected.simpleString()}, "
            f"but the rows have {actual.simpleString()}"
        )
