"""Product-category analyses: freight burden, monthly sales and categories bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import money_cents, ratio
from marketlens.functions.time import month_start
from marketlens.session import materialize


def product_categories(products_dim: DataFrame) -> DataFrame:
    """product_id -> category_name_english, one row per product."""
    return products_dim.select("product_id", "category_name_english")


def freight_ratio_by_category(items: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Per English category: items, price and freight totals, and freight relative to price."""
    agg = items.join(product_categories(products_dim), "product_id", "inner").groupBy("category_name_english").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
    )
    return agg.select(
        "category_name_english", "items",
        F.col("total_price").cast("decimal(28,2)").alias("total_price"),
        F.col("total_freight").cast("decimal(28,2)").alias("total_freight"),
        ratio(money_cents(F.col("total_freight")), money_cents(F.col("total_price"))).alias("freight_ratio"),
    )


def category_monthly_sales(items: DataFrame, orders: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Units, orders and revenue per purchase month and English category, all statuses."""
    rows = (
        items.join(orders.select("order_id", month_start(F.col("ordered_at")).alias("order_month")), "order_id", "inner")
        .join(product_categories(products_dim), "product_id", "inner")
    )
    return rows.groupBy("order_month", "category_name_english").agg(
        F.count("order_item_id").alias("units"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast("decimal(28,2)").alias("revenue"),
    )


def category_pair_copurchase(items: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Orders holding items of both categories, for every pair of different categories.

    Each order is first reduced to its sorted set of distinct categories, so an
    order contributes at most one entry per category however many items it
    has; the set size is bounded by the category vocabulary.  The pairs of
    one order are generated and counted inside the same task (partial
    aggregation), so only per-task pair counts cross the shuffle.
    """
    per_order = (
        items.join(product_categories(products_dim), "product_id", "inner")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("category_name_english")).alias("cats"))
        .where(F.size("cats") > 1)
    )
    pairs = per_order.select(
        F.explode(
            F.flatten(
                F.transform(
                    "cats",
                    lambda a, i: F.transform(
                        F.slice("cats", i + 2, F.size("cats")), lambda b: F.struct(a.alias("a"), b.alias("b"))
                    ),
                )
            )
        ).alias("pair")
    )
    return pairs.groupBy(F.col("pair.a").alias("category_a"), F.col("pair.b").alias("category_b")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def sales_cube(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Delivered sales by month, buyer state, seller state and category, with every subtotal.

    ``totalled`` tells which dimensions a row adds up: 1 for the month, 2 for the buyer's state,
    4 for the seller's state and 8 for the category, added together.  Those columns are NULL,
    as are values that are missing.  Orders and people are counted once in each row.
    """
    sold = orders.where(F.col("order_status") == "delivered").select("order_id", "customer_id", month_start(F.col("ordered_at")).alias("order_month"))
    buyer = customers.select("customer_id", "customer_unique_id", F.col("state").alias("customer_state"))
    dimensions = ["category_name_english", "seller_state", "customer_state", "order_month"]
    lines = materialize(
        items.join(sold, "order_id").join(buyer, "customer_id", "left")
        .join(sellers.select("seller_id", F.col("state").alias("seller_state")), "seller_id", "left")
        .join(product_categories(products_dim), "product_id", "left")
        .select(*dimensions, "order_id", "customer_unique_id", F.col("order_item_id").isNotNull().cast("bigint").alias("units"),
                F.col("price").alias("revenue"), F.col("freight_value").alias("freight")), "sold-items")

    group, measures = ["totalled", *dimensions], ["units", "revenue", "freight"]

    def subtotals(rows: DataFrame, due: Column) -> DataFrame:
        """Rows for which it is ``due`` once for every choice of dimensions to total, the others as they are."""
        choices = F.when(due, F.sequence(F.lit(0), F.lit(15))).otherwise(F.array("totalled"))
        kept = [F.when(F.col("totalled").bitwiseAND(1 << i) > 0, F.lit(None)).otherwise(F.col(d)).alias(d) for i, d in enumerate(reversed(dimensions))]
        return rows.withColumn("totalled", F.explode(choices)).select("totalled", *kept, *(c for c in rows.columns if c not in group))

    def subtotals_of_several(rows: DataFrame, key: str) -> DataFrame:
        """The subtotals of each order or person with several combinations of dimensions."""
        several = F.count(F.lit(1)).over(Window.partitionBy(key)) > 1
        return subtotals(rows.withColumn("several", several), F.col("several")).drop("several")

    # An order or person with one combination counts once in each of its subtotals, so the sums of the combination are enough for those.
    # Only one with several could count twice: its subtotals are made before it is counted, where all its rows lie together.
    lines = lines.withColumn("totalled", F.lit(None).cast("int"))
    sums = [F.sum(c).alias(c) for c in measures]
    orders_apart = lines.drop("customer_unique_id").repartition("order_id").groupBy(*group, "order_id").agg(*sums)
    by_order = subtotals_of_several(orders_apart, "order_id").groupBy(*group, "order_id").agg(*sums) \
        .groupBy(*group).agg(F.count("order_id").alias("orders"), *sums)
    people = lines.where(F.col("customer_unique_id").isNotNull()).select(*group, "customer_unique_id").distinct()
    by_person = subtotals_of_several(people.repartition("customer_unique_id"), "customer_unique_id").distinct() \
        .groupBy(*group).agg(F.count(F.lit(1)).alias("customers"))
    combinations = by_order.unionByName(by_person, allowMissingColumns=True).groupBy(*group).agg(*sums, F.sum("orders").alias("orders"), F.sum("customers").alias("customers"))
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)").alias(c)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return subtotals(combinations, F.col("totalled").isNull()).groupBy(*group).agg(
        count("units"), count("orders"), count("customers"), money("revenue"), money("freight"),
    ).select("totalled", *reversed(dimensions), "units", "orders", "customers", "revenue", "freight")
