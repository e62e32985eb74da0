"""Seller-side analyses: revenue concentration, scorecards and delivery between states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import MICROS_PER_DAY, elapsed_micros, mean_of_micros, money_cents, ratio
from marketlens.functions.next_event import next_two_events
from marketlens.functions.ranking import global_positions
from marketlens.operators.marts import delivered_items


def seller_revenue_pareto(sellers_dim: DataFrame) -> DataFrame:
    """Sellers ranked by delivered revenue with their cumulative share of all revenue.

    Ranking uses one range-sorted numbering of all sellers.  The running total
    is the sum of the revenue of every earlier range partition (one small row
    per partition) plus a running sum inside the seller's own partition.
    """
    earning = sellers_dim.where(F.col("total_revenue") > 0).select("seller_id", "total_revenue")
    ranked = global_positions(earning, [F.col("total_revenue").desc(), F.col("seller_id").asc()], "revenue_rank",
                              partitions=None)
    n_parts = int(ranked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Cut the ranks into contiguous blocks; each block's running sum stays inside one task.
    total_rows = ranked.count()
    block_size = max(1, -(-total_rows // n_parts))
    blocked = ranked.withColumn("_block", F.floor((F.col("revenue_rank") - 1) / F.lit(block_size)).cast("int"))
    cents = money_cents(F.col("total_revenue"))
    block_sums = blocked.groupBy("_block").agg(F.sum(cents).alias("_block_cents"))
    before = block_sums.select(
        "_block",
        F.coalesce(F.sum("_block_cents").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.sum("_block_cents").over(Window.partitionBy(F.lit(1))).alias("_all"),
    )
    within = Window.partitionBy("_block").orderBy("revenue_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = blocked.join(before, "_block").select(
        "seller_id", "revenue_rank", "total_revenue",
        (F.col("_before") + F.sum(cents).over(within)).alias("_cum_cents"), "_all",
    )
    return running.select(
        "seller_id",
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
        "total_revenue",
        (F.col("_cum_cents").cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)").alias("cumulative_revenue"),
        ratio(F.col("_cum_cents"), F.col("_all")).alias("cumulative_share"),
    )


def seller_scorecard(sellers_dim: DataFrame, items: DataFrame, orders: DataFrame, orders_fact: DataFrame,
                     reviews_fact: DataFrame) -> DataFrame:
    """Delivered orders and revenue, late share and review score per seller."""
    seller_orders = delivered_items(items, orders).select("seller_id", "order_id").distinct()
    late = (
        seller_orders.join(orders_fact.select("order_id", "days_early_or_late"), "order_id", "inner")
        .groupBy("seller_id")
        .agg(F.count(F.when(F.col("days_early_or_late") < 0, 1)).alias("late_orders"))
    )
    reviewed = (
        items.select("seller_id", "order_id").distinct()
        .join(reviews_fact.select("order_id", "review_score"), "order_id", "inner")
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("_score"),
             F.count("review_score").alias("_scored"))
    )
    joined = sellers_dim.select("seller_id", "seller_state", F.col("total_orders").alias("delivered_orders"),
                                "total_revenue").join(late, "seller_id", "left").join(reviewed, "seller_id", "left")
    return joined.select(
        "seller_id", "seller_state", "delivered_orders", "total_revenue",
        F.coalesce("late_orders", F.lit(0).cast("bigint")).alias("late_orders"),
        ratio(F.coalesce("late_orders", F.lit(0)), F.col("delivered_orders")).alias("late_share"),
        F.coalesce("reviews", F.lit(0).cast("bigint")).alias("reviews"),
        ratio(F.col("_score"), F.col("_scored")).alias("avg_review_score"),
    )


def state_delivery_matrix(items: DataFrame, sellers: DataFrame, orders_fact: DataFrame) -> DataFrame:
    """Delivery speed and lateness between seller and customer states, over order-seller pairs."""
    reached = orders_fact.where(F.col("days_to_deliver").isNotNull()).select(
        "order_id", "customer_state", "days_early_or_late",
        elapsed_micros(F.col("ordered_at"), F.col("delivered_to_customer_at")).alias("_us"),
    )
    pairs = (
        items.select("order_id", "seller_id").distinct()
        .join(reached, "order_id", "inner")
        .join(sellers.select("seller_id", F.col("state").alias("seller_state")), "seller_id", "left")
    )
    agg = pairs.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("_us").alias("_us"),
        F.count("_us").alias("_n"),
        F.count(F.when(F.col("days_early_or_late") < 0, 1)).alias("_late"),
        F.count("days_early_or_late").alias("_known"),
    )
    return agg.select(
        "seller_state", "customer_state", "pairs",
        mean_of_micros(F.col("_us"), F.col("_n"), MICROS_PER_DAY).alias("avg_days_to_deliver"),
        ratio(F.col("_late"), F.col("_known")).alias("late_share"),
    )


def response_to_low_reviews(reviews: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller, how long after a low review (score 1 or 2) its next delivery of another order came.

    Returns ``seller_id, low_reviews, followed_reviews, avg_days_to_next,
    max_days_to_next``.  A review counts once for each seller in its order, and each
    time it is repeated.  One without a date, or with no later delivery, isn't followed.
    """
    sold = items.select("order_id", "seller_id").distinct()
    low = reviews.where(F.col("review_score").isin(1, 2)).select("order_id", F.col("created_at").alias("at")).join(sold, "order_id")
    arrived = orders.where((F.col("order_status") == "delivered") & F.col("delivered_to_customer_at").isNotNull()) \
        .select("order_id", F.col("delivered_to_customer_at").alias("at")).distinct().join(sold, "order_id")
    cases = next_two_events(low, arrived.withColumnRenamed("order_id", "id"), "seller_id")
    # Of two deliveries at most one is the reviewed order's own.
    other = F.get(F.filter("upcoming", lambda e: e["id"] != F.col("order_id")), F.lit(0))["at"]
    waited = cases.withColumn("micros", elapsed_micros(F.col("at"), other))
    return waited.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("low_reviews"), F.count("micros").alias("followed_reviews"),
        mean_of_micros(F.sum("micros"), F.count("micros"), MICROS_PER_DAY).alias("avg_days_to_next"),
        (F.max("micros") / F.lit(float(MICROS_PER_DAY))).alias("max_days_to_next"))
