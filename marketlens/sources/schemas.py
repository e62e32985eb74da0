"""Declared layouts of the nine raw marketplace tables.

Every raw column is a nullable string, exactly as the CSV exports deliver it;
staging does the typing.  The column lists below are the tables' column names in
their export order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw table name -> its columns, in export order.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "market_orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "order_payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "order_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "products": (
        "product_id",
        "product_category_name",
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "sellers": (
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
    ),
    "geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    "product_category_name_translation": (
        "product_category_name",
        "product_category_name_english",
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_COLUMNS)


def raw_schema(table: str) -> T.StructType:
    """All-text schema of one raw table, in export column order."""
    if table not in RAW_COLUMNS:
        raise KeyError(f"unknown raw source {table!r}; declared sources: {', '.join(RAW_TABLES)}")
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])
