"""Declared schemas of the nine raw marketplace tables.

Raw tables are read with these schemas instead of inferring types, so every
run sees the same types regardless of the file contents.  Timestamps arrive as
text and are parsed by the load rule (see ``orderlens.sources.load``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDERS = "shop_orders"
CUSTOMERS = "shop_customers"
GEOLOCATION = "geo_points"
ORDER_ITEMS = "order_items"
PAYMENTS = "order_payments"
REVIEWS = "order_reviews"
PRODUCTS = "products"
SELLERS = "sellers"
CATEGORY_NAMES = "category_names"

RAW_TABLES: tuple[str, ...] = (
    ORDERS,
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    PAYMENTS,
    REVIEWS,
    PRODUCTS,
    SELLERS,
    CATEGORY_NAMES,
)

PRODUCT_MEASURES: tuple[str, ...] = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    ORDERS: _schema(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", S),
        ("order_approved_at", S),
        ("order_delivered_carrier_date", S),
        ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ),
    CUSTOMERS: _schema(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", L),
        ("customer_city", S),
        ("customer_state", S),
    ),
    GEOLOCATION: _schema(
        ("geolocation_zip_code_prefix", L),
        ("geolocation_lat", D),
        ("geolocation_lng", D),
        ("geolocation_city", S),
        ("geolocation_state", S),
    ),
    ORDER_ITEMS: _schema(
        ("order_id", S),
        ("order_item_id", L),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", S),
        ("price", D),
        ("freight_value", D),
    ),
    PAYMENTS: _schema(
        ("order_id", S),
        ("payment_sequential", L),
        ("payment_type", S),
        ("payment_installments", L),
        ("payment_value", D),
    ),
    REVIEWS: _schema(
        ("review_id", S),
        ("order_id", S),
        ("review_score", L),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", S),
        ("review_answer_timestamp", S),
    ),
    PRODUCTS: _schema(("product_id", S), ("product_category_name", S), *((m, D) for m in PRODUCT_MEASURES)),
    SELLERS: _schema(
        ("seller_id", S),
        ("seller_zip_code_prefix", L),
        ("seller_city", S),
        ("seller_state", S),
    ),
    CATEGORY_NAMES: _schema(("product_category_name", S), ("product_category_name_english", S)),
}

# Text columns that the load rule parses into timestamps, per table.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    ORDERS: (
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    ORDER_ITEMS: ("shipping_limit_date",),
    REVIEWS: ("review_creation_date", "review_answer_timestamp"),
}
