"""Approximate, bounded-memory aggregates for dashboards over long histories.

Distinct counts use Spark's HyperLogLog sketches and quantiles its Greenwald-Khanna style sketch (``percentile_approx``); both are
partial aggregates whose state has a fixed size per group, whatever the group's
row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.time import month_start

# Binary logarithm of the registers of the distinct-count sketch.  Small groups are counted
# nearly exactly; the relative standard deviation of large ones is below 1%, so that 5% is never met.
SKETCH_LOG_REGISTERS = 14
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_by_month_state(enriched: DataFrame, log_registers: int = SKETCH_LOG_REGISTERS) -> DataFrame:
    """Exact orders and approximate distinct buyers per purchase month and customer state."""
    rows = enriched.where(F.col("customer_unique_id").isNotNull() & F.col("ordered_at").isNotNull())
    return rows.groupBy(month_start(F.col("ordered_at")).alias("order_month"), "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", log_registers)), F.lit(0)).cast("bigint").alias("approx_buyers"),
    )


def approx_delivery_quantiles(orders_fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days to deliver per customer state."""
    reached = orders_fact.where(F.col("days_to_deliver").isNotNull())
    agg = reached.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("days_to_deliver", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select("customer_state", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_distinct_buyers_per_seller(items: DataFrame, orders: DataFrame, customers: DataFrame,
                                      log_registers: int = SKETCH_LOG_REGISTERS) -> DataFrame:
    """Exact items and approximate distinct buyers per seller (items without a buyer still count)."""
    buyers = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_unique_id"), "customer_id", "inner"
    ).select("order_id", "customer_unique_id")
    rows = items.select("seller_id", "order_id").join(buyers, "order_id", "left")
    return rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", log_registers)), F.lit(0)).cast("bigint").alias("approx_buyers"),
    )


def approx_frequent_products(items: DataFrame, support: float = 0.005) -> DataFrame:
    """Products holding at least ``support`` of all units sold, with their unit counts.

    Per-product counts are combined map-side before the shuffle, so each task
    sends at most one row per product it saw; the total is a one-row aggregate
    of those counts, read back as one number.  The counts are exact, which is within any error bound.
    """
    units = items.where(F.col("order_item_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("est_units")
    )
    total = units.agg(F.sum("est_units")).first()[0] or 0
    return units.where(F.col("est_units") >= F.lit(total * support)).select("product_id", "est_units")
