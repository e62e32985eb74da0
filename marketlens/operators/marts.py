"""Fact and dimension marts.

Every mart is built from staged or intermediate DataFrames and is meant to be
stored (see :mod:`marketlens.plans.build`).  Measures follow the project's
definitions exactly, including the places where the obvious implementation
differs:

* revenue means item price for sellers (delivered orders only) and products
  (any order, even one missing from the orders table), but payments for people;
* totals of a seller or product without sales are 0, while their means stay
  NULL;
* a person's address in ``dim_customers`` is taken from one record (the
  smallest ``customer_id``), while the facts keep each order's own address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.intermediate import delivery_metrics
from marketlens.functions.numeric import mean_money

FCT_ORDERS_COLUMNS = (
    "order_id",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "order_status",
    "ordered_at",
    "approved_at",
    "estimated_delivery_at",
    "delivered_to_customer_at",
    "total_items",
    "total_items_price",
    "total_freight_value",
    "total_payment_value",
    "total_payment_installments",
    "hours_to_carrier",
    "days_to_deliver",
    "days_early_or_late",
)


def fct_orders(enriched: DataFrame) -> DataFrame:
    """Every order with its totals and, once it reached the customer, its durations.

    The durations are computed in place, guarded by the delivery timestamp,
    instead of joining the orders to a filtered copy of themselves; all three
    stay NULL until the customer has the order, even when the carrier
    timestamp is known.
    """
    reached = F.col("delivered_to_customer_at").isNotNull() & F.col("order_id").isNotNull()
    metrics = [F.when(reached, m) for m in delivery_metrics()]
    names = ("hours_to_carrier", "days_to_deliver", "days_early_or_late")
    return enriched.select(
        *FCT_ORDERS_COLUMNS[:14],
        *[m.alias(n) for m, n in zip(metrics, names)],
    )


def fct_reviews(reviews: DataFrame, orders_fact: DataFrame) -> DataFrame:
    """Every review row (repeats kept) with its order's buyer, value and delivery metrics."""
    facts = orders_fact.select(
        "order_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "total_payment_value",
        "days_to_deliver",
        "days_early_or_late",
    )
    return reviews.join(facts, "order_id", "left").select(
        "review_id",
        "order_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "total_payment_value",
        "days_to_deliver",
        "days_early_or_late",
        "review_score",
        "comment_title",
        "comment_message",
        F.col("created_at").alias("review_created_at"),
        F.col("answered_at").alias("review_answered_at"),
    )


def person_addresses(customers: DataFrame) -> DataFrame:
    """One address per person: city and state of the record with the smallest customer_id.

    ``min`` over a struct is a partial aggregate, so a person with very many
    records is reduced map-side instead of being gathered into one task, as
    a window would do.
    """
    first = customers.groupBy("customer_unique_id").agg(
        F.min(F.struct("customer_id", "city", "state")).alias("_first")
    )
    return first.select(
        "customer_unique_id",
        F.col("_first.city").alias("customer_city"),
        F.col("_first.state").alias("customer_state"),
    )


def dim_customers(customers: DataFrame, lifetime: DataFrame) -> DataFrame:
    """One row per person who ordered, with one address and lifetime metrics."""
    return person_addresses(customers).join(lifetime, "customer_unique_id", "inner").select(
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "total_orders",
        "lifetime_value",
        "avg_order_value",
        "first_order_at",
        "last_order_at",
        "total_items_purchased",
    )


def _item_metrics(items: DataFrame, key: str, names: dict[str, str]) -> DataFrame:
    agg = items.groupBy(key).agg(
        F.count_distinct("order_id").alias(names["orders"]),
        F.sum("price").alias(names["revenue"]),
        F.count("price").alias("_priced"),
        F.sum("freight_value").alias(names["freight"]),
        F.count("order_item_id").alias(names["units"]),
    )
    return agg.withColumn(names["mean"], mean_money(F.col(names["revenue"]), F.col("_priced"))).drop("_priced")


def delivered_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item rows whose order has status exactly ``delivered`` (inner join, repeats kept)."""
    delivered = orders.where(F.col("order_status") == "delivered").select("order_id")
    return items.join(delivered, "order_id", "inner")


def dim_sellers(sellers: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every seller with sales from delivered orders only; no sales gives 0 totals, NULL mean."""
    names = {"orders": "total_orders", "revenue": "total_revenue", "mean": "avg_item_price",
             "freight": "total_freight_value", "units": "total_items_sold"}
    metrics = _item_metrics(delivered_items(items, orders), "seller_id", names)
    zero = F.lit(0)
    return sellers.join(metrics, "seller_id", "left").select(
        "seller_id",
        F.col("city").alias("seller_city"),
        F.col("state").alias("seller_state"),
        F.coalesce("total_orders", zero.cast("bigint")).alias("total_orders"),
        F.coalesce("total_revenue", zero.cast("decimal(28,2)")).alias("total_revenue"),
        "avg_item_price",
        F.coalesce("total_freight_value", zero.cast("decimal(28,2)")).alias("total_freight_value"),
        F.coalesce("total_items_sold", zero.cast("bigint")).alias("total_items_sold"),
    )


def english_category(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Products with ``category_name_english``: the translation, else the original, else 'unknown'.

    The lookup is one row per category, small enough for Spark to broadcast by itself.
    """
    lookup = translations.select("category_name", "category_name_english")
    return products.join(lookup, "category_name", "left").withColumn(
        "category_name_english",
        F.coalesce(F.col("category_name_english"), F.col("category_name"), F.lit("unknown")),
    )


def dim_products(products: DataFrame, translations: DataFrame, items: DataFrame) -> DataFrame:
    """Every product with English category, attributes and sales from orders of any status."""
    names = {"orders": "total_orders", "revenue": "total_revenue", "mean": "avg_price",
             "freight": "total_freight_value", "units": "total_units_sold"}
    metrics = _item_metrics(items, "product_id", names)
    zero = F.lit(0)
    return english_category(products, translations).join(metrics, "product_id", "left").select(
        "product_id",
        "category_name",
        "category_name_english",
        "weight_g",
        "length_cm",
        "height_cm",
        "width_cm",
        "photos_qty",
        F.coalesce("total_orders", zero.cast("bigint")).alias("total_orders"),
        F.coalesce("total_revenue", zero.cast("decimal(28,2)")).alias("total_revenue"),
        "avg_price",
        F.coalesce("total_freight_value", zero.cast("decimal(28,2)")).alias("total_freight_value"),
        F.coalesce("total_units_sold", zero.cast("bigint")).alias("total_units_sold"),
    )
