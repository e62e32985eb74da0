"""Intermediate models: reusable joins and aggregates over the staged tables.

Items and payments are each reduced to one row per order *before* they meet
the orders, so the two never multiply each other and the joins move one small
row per order instead of every line.  Both reductions are keyed on
``order_id``, so the two left joins that follow share one hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import elapsed_days, elapsed_hours, mean_money

ENRICHED_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "order_status",
    "ordered_at",
    "approved_at",
    "delivered_to_carrier_at",
    "delivered_to_customer_at",
    "estimated_delivery_at",
    "total_items",
    "total_items_price",
    "total_freight_value",
    "total_payment_value",
    "total_payment_installments",
)


def item_totals(items: DataFrame) -> DataFrame:
    """One row per order: counted items, price total and freight total."""
    return items.groupBy("order_id").agg(
        F.count("order_item_id").alias("total_items"),
        F.sum("price").alias("total_items_price"),
        F.sum("freight_value").alias("total_freight_value"),
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """One row per order: payment total and number of payment records.

    The record count deliberately ignores ``payment_installments``: it counts
    rows with a sequence number.
    """
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.count("payment_sequential").alias("total_payment_installments"),
    )


def int_orders_enriched(
    orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """One row per staged order with buyer, item totals and payment totals.

    Orders without a customer record keep NULL buyer fields; missing totals
    become 0.
    """
    buyer = customers.select(
        "customer_id",
        "customer_unique_id",
        F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"),
    )
    zero = F.lit(0)
    return (
        orders.join(buyer, "customer_id", "left")
        .join(item_totals(items), "order_id", "left")
        .join(payment_totals(payments), "order_id", "left")
        .select(
            *ENRICHED_COLUMNS[:11],
            F.coalesce("total_items", zero.cast("bigint")).alias("total_items"),
            F.coalesce("total_items_price", zero.cast("decimal(28,2)")).alias("total_items_price"),
            F.coalesce("total_freight_value", zero.cast("decimal(28,2)")).alias("total_freight_value"),
            F.coalesce("total_payment_value", zero.cast("decimal(28,2)")).alias("total_payment_value"),
            F.coalesce("total_payment_installments", zero.cast("bigint")).alias("total_payment_installments"),
        )
    )


def int_customer_lifetime(enriched: DataFrame) -> DataFrame:
    """One row per person (plus a NULL group for orders without a customer record).

    The mean order value is the lifetime value over the order count, so unpaid
    orders lower it.  All measures are partial aggregates, so a very frequent
    person is combined map-side before the shuffle.
    """
    agg = enriched.groupBy("customer_unique_id").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("total_payment_value").alias("lifetime_value"),
        F.min("ordered_at").alias("first_order_at"),
        F.max("ordered_at").alias("last_order_at"),
        F.sum("total_items").alias("total_items_purchased"),
    )
    return agg.select(
        "customer_unique_id",
        "total_orders",
        "lifetime_value",
        mean_money(F.col("lifetime_value"), F.col("total_orders")).alias("avg_order_value"),
        "first_order_at",
        "last_order_at",
        "total_items_purchased",
    )


def delivery_metrics() -> list:
    """The three signed delivery durations as named column expressions."""
    return [
        elapsed_hours(F.col("ordered_at"), F.col("delivered_to_carrier_at")).alias("hours_to_carrier"),
        elapsed_days(F.col("ordered_at"), F.col("delivered_to_customer_at")).alias("days_to_deliver"),
        elapsed_days(F.col("delivered_to_customer_at"), F.col("estimated_delivery_at")).alias("days_early_or_late"),
    ]


def int_delivery_performance(enriched: DataFrame) -> DataFrame:
    """Orders that reached the customer (by timestamp, whatever the status), with durations.

    Positive ``days_early_or_late`` means early.
    """
    return enriched.where(F.col("delivered_to_customer_at").isNotNull()).select(
        "order_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "order_status",
        "ordered_at",
        "delivered_to_customer_at",
        "estimated_delivery_at",
        *delivery_metrics(),
    )
