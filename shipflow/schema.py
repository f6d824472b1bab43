"""Declared schemas and fixed value sets of the shipment data model.

The raw extract schema is declared, never inferred: every extract line is
read with these 43 columns (two load columns, then the 41 staging columns
in their declared order).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Load columns first, then the staging table's columns in declared order.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("extract_file", T.StringType()),
    ("line_no", T.LongType()),
    ("payment_type", T.StringType()),
    ("profit_per_order", T.DoubleType()),
    ("sales_per_customer", T.DoubleType()),
    ("category_id", T.DoubleType()),
    ("category_name", T.StringType()),
    ("customer_city", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_id", T.DoubleType()),
    ("customer_segment", T.StringType()),
    ("customer_state", T.StringType()),
    ("customer_zipcode", T.DoubleType()),
    ("department_id", T.DoubleType()),
    ("department_name", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("market", T.StringType()),
    ("order_city", T.StringType()),
    ("order_country", T.StringType()),
    ("order_customer_id", T.DoubleType()),
    ("order_date", T.StringType()),
    ("order_id", T.DoubleType()),
    ("order_item_cardprod_id", T.DoubleType()),
    ("order_item_discount", T.DoubleType()),
    ("order_item_discount_rate", T.DoubleType()),
    ("order_item_id", T.DoubleType()),
    ("order_item_product_price", T.DoubleType()),
    ("order_item_profit_ratio", T.DoubleType()),
    ("order_item_quantity", T.DoubleType()),
    ("sales", T.DoubleType()),
    ("order_item_total_amount", T.DoubleType()),
    ("order_profit_per_order", T.DoubleType()),
    ("order_region", T.StringType()),
    ("order_state", T.StringType()),
    ("order_status", T.StringType()),
    ("product_card_id", T.DoubleType()),
    ("product_category_id", T.DoubleType()),
    ("product_name", T.StringType()),
    ("product_price", T.DoubleType()),
    ("shipping_date", T.StringType()),
    ("shipping_mode", T.StringType()),
    ("label", T.DoubleType()),
]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])
RAW_NAMES = [n for n, _ in RAW_COLUMNS]

# Columns that order every extract line: file name sorts by extract day.
LINE_ORDER = ["extract_file", "line_no"]

# The item key that identifies one order item across extract lines.
ITEM_KEY = ["order_id", "customer_id", "product_card_id"]

# IDs stored as doubles in the raw table that become whole-number text.
ID_COLUMNS = [
    "order_id",
    "customer_id",
    "product_card_id",
    "order_customer_id",
    "order_item_cardprod_id",
    "category_id",
    "department_id",
    "product_category_id",
]

# Lines missing any of these cannot be used.
CRITICAL_COLUMNS = ["order_date", "shipping_date", "sales", "order_item_product_price"]

# Accepted payment types after upper-casing.
PAYMENT_TYPES = ["CASH", "DEBIT", "PAYMENT", "TRANSFER"]

# Shipping modes offered to customers, in the order the dashboard lists them.
SHIPPING_MODES = ["Standard Class", "Second Class", "First Class", "Same Day"]

# Declared maximum text lengths (characters) of the raw staging table.
TEXT_LIMIT_50 = [
    "payment_type",
    "customer_segment",
    "customer_state",
    "market",
    "order_region",
    "order_state",
    "order_status",
    "shipping_mode",
]
TEXT_LIMIT_255 = ["product_name", "order_date", "shipping_date"]
DEFAULT_TEXT_LIMIT = 100

# Columns of the weather lookup recording table.
WEATHER_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Parsed shape of a successful weather lookup body (other fields ignored).
WEATHER_BODY_SCHEMA = T.StructType(
    [
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("temp", T.DoubleType()),
                    T.StructField("humidity", T.DoubleType()),
                ]
            ),
        ),
        T.StructField(
            "weather",
            T.ArrayType(T.StructType([T.StructField("main", T.StringType())])),
        ),
    ]
)


def text_limit(column: str) -> int:
    """Declared character limit of a raw text column."""
    if column in TEXT_LIMIT_50:
        return 50
    if column in TEXT_LIMIT_255:
        return 255
    return DEFAULT_TEXT_LIMIT
