"""What was paid for each order, split over its items to the cent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import money_cents


def item_payment_allocation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Every item row with ``due`` (price and freight) and ``paid``, its part of what the order's payments add up to.

    Parts are in proportion to ``due``, or equal where nothing is due; a negative ``due`` takes no part.
    Each is rounded down to whole cents, and the cents left over go one each to the rows that lost
    the largest fractions, so an order's parts add up exactly to its payments.  Items without an
    ``order_id`` have no payments.
    """
    totals = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.sum("payment_value").alias("_total"))
    zero = F.lit(0).cast("decimal(18,2)")
    due = (F.coalesce("price", zero) + F.coalesce("freight_value", zero)).cast("decimal(19,2)")
    rows = items.select("order_id", "order_item_id", "product_id", "seller_id", due.alias("due")).join(totals, "order_id", "left")
    # Rows without an order need not meet in one task.
    order = ["order_id", F.when(F.col("order_id").isNull(), F.xxhash64("order_item_id", "product_id", "seller_id", "due"))]
    whole = Window.partitionBy(*order)
    weight = F.greatest(money_cents(F.col("due")), F.lit(0))
    rows = rows.select("*", F.coalesce(money_cents(F.col("_total")), F.lit(0)).alias("_cents"), weight.alias("_weight"),
                       F.sum(weight).over(whole).alias("_weights"), F.count(F.lit(1)).over(whole).alias("_rows"))
    equal = F.col("_weights") == 0
    part = F.when(equal, 1).otherwise(F.col("_weight")).cast("decimal(19,0)")
    parts = F.when(equal, F.col("_rows")).otherwise(F.col("_weights")).cast("decimal(19,0)")
    rows = rows.withColumn("_share", F.col("_cents").cast("decimal(19,0)") * part).withColumn("_parts", parts)
    rows = rows.withColumn("_lost", F.pmod("_share", "_parts")).withColumn("_down", F.expr("(_share - _lost) div _parts"))
    by_loss = whole.orderBy(F.desc("_lost"), F.asc_nulls_last("order_item_id"), F.asc_nulls_last("product_id"),
                            F.asc_nulls_last("seller_id"), F.desc("due"))
    left_over = F.col("_cents") - F.sum("_down").over(whole)
    paid = F.col("_down") + F.when(F.row_number().over(by_loss) <= left_over, 1).otherwise(0)
    return rows.select("order_id", "order_item_id", "product_id", "seller_id", "due",
                       (paid.cast("decimal(20,0)") / 100).cast("decimal(28,2)").alias("paid"))
