"""Staging models: one per raw source, renaming and typing columns only.

Each function keeps every raw row (no trimming, filtering or deduplication) and
maps to a single ``select``, so Catalyst folds it into whatever reads it and
prunes unused columns down to the Parquet scan.  Casts are strict: with ANSI
mode (Spark's default) a non-NULL value that does not parse fails the job
rather than silently becoming NULL.  Already-typed inputs pass through the same
casts unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numeric import COORDINATE, MEASURE, MONEY
from marketlens.sources.schemas import RAW_COLUMNS, raw_schema

TS = "timestamp_ntz"


def _as_text(name: str):
    return F.col(name).cast("string")


def stg_orders(raw: DataFrame) -> DataFrame:
    """Orders with IDs and status verbatim and the five lifecycle timestamps typed."""
    return raw.select(
        F.col("order_id"),
        F.col("customer_id"),
        F.col("order_status"),
        F.col("order_purchase_timestamp").cast(TS).alias("ordered_at"),
        F.col("order_approved_at").cast(TS).alias("approved_at"),
        F.col("order_delivered_carrier_date").cast(TS).alias("delivered_to_carrier_at"),
        F.col("order_delivered_customer_date").cast(TS).alias("delivered_to_customer_at"),
        F.col("order_estimated_delivery_date").cast(TS).alias("estimated_delivery_at"),
    )


def stg_customers(raw: DataFrame) -> DataFrame:
    """Customer records with address fields renamed; text kept verbatim."""
    return raw.select(
        F.col("customer_id"),
        F.col("customer_unique_id"),
        _as_text("customer_zip_code_prefix").alias("zip_code"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
    )


def stg_order_items(raw: DataFrame) -> DataFrame:
    """Order items with item number, shipping limit, price and freight typed."""
    return raw.select(
        F.col("order_id"),
        F.col("order_item_id").cast("int").alias("order_item_id"),
        F.col("product_id"),
        F.col("seller_id"),
        F.col("shipping_limit_date").cast(TS).alias("shipping_limit_at"),
        F.col("price").cast(MONEY).alias("price"),
        F.col("freight_value").cast(MONEY).alias("freight_value"),
    )


def stg_order_payments(raw: DataFrame) -> DataFrame:
    """Payment records with sequence, instalments and value typed."""
    return raw.select(
        F.col("order_id"),
        F.col("payment_sequential").cast("int").alias("payment_sequential"),
        F.col("payment_type"),
        F.col("payment_installments").cast("int").alias("payment_installments"),
        F.col("payment_value").cast(MONEY).alias("payment_value"),
    )


def stg_order_reviews(raw: DataFrame) -> DataFrame:
    """Review records with score and dates typed; comment text untouched."""
    return raw.select(
        F.col("review_id"),
        F.col("order_id"),
        F.col("review_score").cast("int").alias("review_score"),
        F.col("review_comment_title").alias("comment_title"),
        F.col("review_comment_message").alias("comment_message"),
        F.col("review_creation_date").cast(TS).alias("created_at"),
        F.col("review_answer_timestamp").cast(TS).alias("answered_at"),
    )


def stg_products(raw: DataFrame) -> DataFrame:
    """Products with counts as integers and weight and dimensions as exact decimals."""
    return raw.select(
        F.col("product_id"),
        F.col("product_category_name").alias("category_name"),
        F.col("product_name_length").cast("int").alias("name_length"),
        F.col("product_description_length").cast("int").alias("description_length"),
        F.col("product_photos_qty").cast("int").alias("photos_qty"),
        F.col("product_weight_g").cast(MEASURE).alias("weight_g"),
        F.col("product_length_cm").cast(MEASURE).alias("length_cm"),
        F.col("product_height_cm").cast(MEASURE).alias("height_cm"),
        F.col("product_width_cm").cast(MEASURE).alias("width_cm"),
    )


def stg_sellers(raw: DataFrame) -> DataFrame:
    """Sellers with address fields renamed; text kept verbatim."""
    return raw.select(
        F.col("seller_id"),
        _as_text("seller_zip_code_prefix").alias("zip_code"),
        F.col("seller_city").alias("city"),
        F.col("seller_state").alias("state"),
    )


def stg_geolocation(raw: DataFrame) -> DataFrame:
    """Geolocation points with coordinates as exact decimals; far-off points kept."""
    return raw.select(
        _as_text("geolocation_zip_code_prefix").alias("zip_code"),
        F.col("geolocation_lat").cast(COORDINATE).alias("latitude"),
        F.col("geolocation_lng").cast(COORDINATE).alias("longitude"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
    )


def stg_product_category_translations(raw: DataFrame) -> DataFrame:
    """Category translation lookup with its two columns renamed."""
    return raw.select(
        F.col("product_category_name").alias("category_name"),
        F.col("product_category_name_english").alias("category_name_english"),
    )


# Staging model name -> (raw source it reads, staging function).
STAGING_MODELS = {
    "stg_orders": ("market_orders", stg_orders),
    "stg_customers": ("customers", stg_customers),
    "stg_order_items": ("order_items", stg_order_items),
    "stg_order_payments": ("order_payments", stg_order_payments),
    "stg_order_reviews": ("order_reviews", stg_order_reviews),
    "stg_products": ("products", stg_products),
    "stg_sellers": ("sellers", stg_sellers),
    "stg_geolocation": ("geolocation", stg_geolocation),
    "stg_product_category_translations": ("product_category_name_translation", stg_product_category_translations),
}


def staged_columns(spark: SparkSession, model: str) -> list[tuple[str, str, str]]:
    """Raw column, staged column and staged type of each column: a staging model keeps all of its source's, in their order."""
    source, stage = STAGING_MODELS[model]
    staged = stage(spark.createDataFrame([], raw_schema(source)))
    return [(raw, name, kind) for raw, (name, kind) in zip(RAW_COLUMNS[source], staged.dtypes, strict=True)]
