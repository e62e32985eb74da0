"""Orders over time, against what is usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEKS = 8
LEAST_RATIO = 25  # squared deviation over the usual number of orders


def unusual_order_days(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """For each state and day, its orders, what is usual on that weekday, and whether the day breaks from it.

    ``customer_state, order_date, orders, usual_orders, unusual``.  Usual is the
    median of the same weekday in the eight weeks before, so one odd day hardly
    moves it, and later orders never change an earlier day.  Days without orders
    count as 0.  The first eight weeks of the table have no row.
    """
    placed = orders.where(F.col("ordered_at").isNotNull()).select("customer_id", F.col("ordered_at").cast("date").alias("order_date")) \
        .join(customers.where(F.col("state").isNotNull()).select("customer_id", F.col("state").alias("customer_state")), "customer_id")
    daily = placed.groupBy("customer_state", "order_date").agg(F.count(F.lit(1)).alias("orders"))
    # From here on there is a row for each state and calendar day, however many orders there are.
    span = daily.agg(F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day"))
    calendar = daily.select("customer_state").distinct().join(F.broadcast(span), F.lit(True)) \
        .select("customer_state", "first_day", F.explode(F.sequence("first_day", "last_day")).alias("order_date"))
    full = calendar.join(daily, ["customer_state", "order_date"], "left").fillna(0, ["orders"])
    state = Window.partitionBy("customer_state").orderBy("order_date")
    before = F.array_sort(F.array(*(F.lag("orders", 7 * week).over(state) for week in range(1, WEEKS + 1))))
    usual = (F.get(before, F.lit(WEEKS // 2 - 1)) + F.get(before, F.lit(WEEKS // 2))) / F.lit(2.0)
    apart = F.pow(F.col("orders") - F.col("usual_orders"), F.lit(2.0))
    return full.withColumn("usual_orders", usual).where(F.col("order_date") >= F.date_add("first_day", 7 * WEEKS)).select(
        "customer_state", "order_date", "orders", "usual_orders", (apart > LEAST_RATIO * F.greatest("usual_orders", F.lit(1.0))).alias("unusual"))
