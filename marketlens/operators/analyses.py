"""Business analyses over the marts and staged models.

Each function takes DataFrames and returns one.  Means of money and durations
are computed from exact decimal or integer-microsecond totals (see
:mod:`marketlens.functions.numeric`); top-k reports use ``orderBy().limit()``,
which Spark runs as a distributed top-k, and global rankings use
:func:`marketlens.functions.ranking.global_positions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketlens.functions.numeric import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    elapsed_micros,
    mean_money,
    mean_of_micros,
    money_cents,
    ratio,
    rounded_mean_of_micros,
)
from marketlens.functions.time import month_start

DELIVERED = "delivered"


def _micros_from(value_col: str, unit: int):
    """Integer microseconds behind a duration double (exact for any realistic span)."""
    return F.round(F.col(value_col) * F.lit(float(unit))).cast("bigint")


def monthly_state_contributions(orders_fact: DataFrame, sign: int = 1) -> DataFrame:
    """Per delivered order: its (month, state) group and what it adds to each running sum.

    With ``sign=-1`` the same rows retract their contribution, which lets a
    maintained aggregate replace an order's old version by its new one.
    """
    delivered = orders_fact.where(F.col("order_status") == DELIVERED)
    to_deliver = F.when(F.col("days_to_deliver").isNotNull(),
                        elapsed_micros(F.col("ordered_at"), F.col("delivered_to_customer_at")))
    margin = F.when(F.col("days_early_or_late").isNotNull(),
                    elapsed_micros(F.col("delivered_to_customer_at"), F.col("estimated_delivery_at")))
    s = F.lit(sign)
    return delivered.select(
        month_start(F.col("ordered_at")).alias("order_month"),
        "customer_state",
        s.cast("bigint").alias("total_orders"),
        (F.col("total_payment_value") * s).cast("decimal(38,2)").alias("_revenue"),
        (to_deliver * s).alias("_deliver_us"),
        F.when(to_deliver.isNotNull(), s).otherwise(0).cast("bigint").alias("_deliver_n"),
        (margin * s).alias("_margin_us"),
        F.when(margin.isNotNull(), s).otherwise(0).cast("bigint").alias("_margin_n"),
    )


MONTHLY_SUMS = ("total_orders", "_revenue", "_deliver_us", "_deliver_n", "_margin_us", "_margin_n")


def monthly_state_sums(contributions: DataFrame) -> DataFrame:
    """Running sums per (month, state) from signed contributions."""
    return contributions.groupBy("order_month", "customer_state").agg(
        *[F.sum(c).alias(c) for c in MONTHLY_SUMS]
    )


def monthly_state_report(sums: DataFrame) -> DataFrame:
    """The rounded, ordered monthly report from the running sums."""
    return sums.where(F.col("total_orders") > 0).select(
        "order_month",
        "customer_state",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.round(F.coalesce("_revenue", F.lit(0).cast("decimal(38,2)")), 2).cast("decimal(38,2)").alias("total_revenue"),
        rounded_mean_of_micros(F.col("_deliver_us"), F.col("_deliver_n"), MICROS_PER_DAY).alias("avg_days_to_deliver"),
        rounded_mean_of_micros(F.col("_margin_us"), F.col("_margin_n"), MICROS_PER_DAY).alias("avg_days_early_or_late"),
    ).orderBy(
        F.asc_nulls_last("order_month"), F.desc_nulls_last("total_revenue"), F.asc_nulls_last("customer_state")
    )


def monthly_state_revenue(orders_fact: DataFrame) -> DataFrame:
    """Delivered orders per purchase month and customer state, with revenue and rounded means."""
    return monthly_state_report(monthly_state_sums(monthly_state_contributions(orders_fact)))


def state_revenue(orders_fact: DataFrame) -> DataFrame:
    """Orders and payment total per customer state, all statuses."""
    return (
        orders_fact.groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("total_orders"),
             F.sum("total_payment_value").cast("decimal(38,2)").alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("customer_state"))
    )


def top_sellers(sellers_dim: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` sellers with the highest delivered revenue, ties by seller_id."""
    top = sellers_dim.orderBy(F.desc("total_revenue"), F.asc("seller_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("total_revenue"), F.asc("seller_id")))
    return top.select(
        rank.cast("int").alias("revenue_rank"),
        "seller_id", "seller_state", "total_revenue", "total_orders", "total_items_sold",
    )


def category_sales(products_dim: DataFrame) -> DataFrame:
    """Products, units, revenue and freight per English category (order counts are not summed)."""
    return (
        products_dim.groupBy("category_name_english")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.sum("total_units_sold").cast("bigint").alias("total_units"),
            F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
            F.sum("total_freight_value").cast("decimal(38,2)").alias("total_freight_value"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("category_name_english"))
    )


def delivery_times(orders_fact: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum of hours to carrier and days to deliver per state."""
    reached = orders_fact.where(F.col("days_to_deliver").isNotNull())
    hours_us = _micros_from("hours_to_carrier", MICROS_PER_HOUR)
    days_us = elapsed_micros(F.col("ordered_at"), F.col("delivered_to_customer_at"))
    agg = reached.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum(hours_us).alias("_h_us"), F.count(hours_us).alias("_h_n"),
        F.min("hours_to_carrier").alias("min_hours_to_carrier"),
        F.max("hours_to_carrier").alias("max_hours_to_carrier"),
        F.sum(days_us).alias("_d_us"), F.count(days_us).alias("_d_n"),
        F.min("days_to_deliver").alias("min_days_to_deliver"),
        F.max("days_to_deliver").alias("max_days_to_deliver"),
    )
    return agg.select(
        "customer_state",
        "delivered_orders",
        mean_of_micros(F.col("_h_us"), F.col("_h_n"), MICROS_PER_HOUR).alias("avg_hours_to_carrier"),
        "min_hours_to_carrier",
        "max_hours_to_carrier",
        mean_of_micros(F.col("_d_us"), F.col("_d_n"), MICROS_PER_DAY).alias("avg_days_to_deliver"),
        "min_days_to_deliver",
        "max_days_to_deliver",
    )


def delivery_punctuality(orders_fact: DataFrame) -> DataFrame:
    """Each order with a known margin labelled early (> 0), on_time (= 0) or late (< 0)."""
    margin = F.col("days_early_or_late")
    return orders_fact.where(margin.isNotNull()).select(
        "order_id", "customer_state", "order_status", "days_early_or_late",
        F.when(margin > 0, "early").when(margin == 0, "on_time").otherwise("late").alias("punctuality"),
    )


def review_score_drivers(reviews_fact: DataFrame) -> DataFrame:
    """Per review score: reviews, mean delivery days, mean margin and mean order value."""
    d_us = _micros_from("days_to_deliver", MICROS_PER_DAY)
    m_us = _micros_from("days_early_or_late", MICROS_PER_DAY)
    agg = reviews_fact.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(d_us).alias("_d_us"), F.count(d_us).alias("_d_n"),
        F.sum(m_us).alias("_m_us"), F.count(m_us).alias("_m_n"),
        F.sum("total_payment_value").alias("_v"), F.count("total_payment_value").alias("_v_n"),
    )
    return agg.select(
        "review_score",
        "reviews",
        mean_of_micros(F.col("_d_us"), F.col("_d_n"), MICROS_PER_DAY).alias("avg_days_to_deliver"),
        mean_of_micros(F.col("_m_us"), F.col("_m_n"), MICROS_PER_DAY).alias("avg_days_early_or_late"),
        mean_money(F.col("_v"), F.col("_v_n")).alias("avg_order_value"),
    )


def top_customers(customers_dim: DataFrame, n: int = 20, by: str = "lifetime_value") -> DataFrame:
    """The ``n`` people with the highest ``by`` (lifetime value or order count), ties by ID,
    flagged when repeat buyers."""
    if by not in ("lifetime_value", "total_orders"):
        raise ValueError("rank people by lifetime_value or total_orders")
    order = [F.desc(by), F.asc("customer_unique_id")]
    top = customers_dim.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("value_rank"),
        "customer_unique_id", "customer_state", "total_orders", "lifetime_value",
        (F.col("total_orders") > 1).alias("is_repeat"),
    )


def seller_state_revenue(sellers_dim: DataFrame) -> DataFrame:
    """Sellers, active sellers, delivered revenue and units per seller state."""
    return sellers_dim.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.count(F.when(F.col("total_orders") > 0, 1)).alias("active_sellers"),
        F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.sum("total_items_sold").cast("bigint").alias("total_items_sold"),
    )


def payment_reconciliation(enriched: DataFrame) -> DataFrame:
    """Orders whose payment total differs from item price plus freight, in exact decimals."""
    due = (F.col("total_items_price") + F.col("total_freight_value")).cast("decimal(29,2)")
    return enriched.select(
        "order_id", "order_status", due.alias("items_due"), "total_payment_value",
    ).where(F.col("total_payment_value") != F.col("items_due")).select(
        "order_id", "order_status", "items_due", "total_payment_value",
        (F.col("total_payment_value") - F.col("items_due")).cast("decimal(30,2)").alias("difference"),
    )


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Per payment type: records, orders, value, value share and mean instalments."""
    agg = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("payment_value"), F.lit(0).cast("decimal(28,2)")).alias("total_value"),
        F.sum("payment_installments").alias("_inst"),
        F.count("payment_installments").alias("_inst_n"),
    )
    # One row per payment type: the grand total over these few rows is cheap.
    grand = F.sum(money_cents(F.col("total_value"))).over(Window.partitionBy(F.lit(1)))
    return agg.select(
        "payment_type", "payments", "orders",
        F.col("total_value").cast("decimal(28,2)").alias("total_value"),
        ratio(F.col("_inst"), F.col("_inst_n")).alias("avg_installments"),
        ratio(money_cents(F.col("total_value")), grand).alias("value_share"),
    )


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Orders per purchase month and verbatim status, with the status's share of the month."""
    agg = orders.where(F.col("ordered_at").isNotNull()).groupBy(
        month_start(F.col("ordered_at")).alias("order_month"), "order_status"
    ).agg(F.count(F.lit(1)).alias("orders"))
    # After the aggregate a month holds one row per status, so this window is small.
    month_total = F.sum("orders").over(Window.partitionBy("order_month"))
    return agg.select("order_month", "order_status", "orders", ratio(F.col("orders"), month_total).alias("month_share"))


def weekday_hour_orders(orders: DataFrame) -> DataFrame:
    """Orders per ISO weekday (1 = Monday) and hour of the wall-clock purchase time."""
    ts = F.col("ordered_at")
    return orders.where(ts.isNotNull()).groupBy(
        (F.weekday(ts) + F.lit(1)).cast("int").alias("weekday"), F.hour(ts).cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("orders"))


def review_response_times(reviews: DataFrame) -> DataFrame:
    """Per review score: reviews, answered reviews, mean and maximum hours to answer."""
    us = elapsed_micros(F.col("created_at"), F.col("answered_at"))
    agg = reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(us).alias("answered"),
        F.sum(us).alias("_us"),
        F.max(us).alias("_max_us"),
    )
    return agg.select(
        "review_score", "reviews", "answered",
        mean_of_micros(F.col("_us"), F.col("answered"), MICROS_PER_HOUR).alias("avg_response_hours"),
        (F.col("_max_us") / F.lit(float(MICROS_PER_HOUR))).alias("max_response_hours"),
    )


# A text is present when it holds at least one character that is not Unicode
# white space (the White_Space property: tab to carriage return, space, next
# line, no-break space, ogham space, the en quad to hair space range, line and
# paragraph separators, narrow no-break, medium mathematical and ideographic space).
_NON_BLANK = r"[^\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def review_comment_coverage(reviews: DataFrame) -> DataFrame:
    """Per review score: reviews with a non-blank title or message and mean message length."""
    has_title = F.col("comment_title").rlike(_NON_BLANK)
    has_message = F.col("comment_message").rlike(_NON_BLANK)
    chars = F.when(has_message, F.char_length("comment_message"))
    agg = reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(has_title, 1)).alias("with_title"),
        F.count(F.when(has_message, 1)).alias("with_message"),
        F.sum(chars).alias("_chars"),
    )
    return agg.select("review_score", "reviews", "with_title", "with_message",
                      ratio(F.col("_chars"), F.col("with_message")).alias("avg_message_chars"))


def seller_shipping_compliance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: items handed to the carrier and how many after their shipping limit."""
    handed = items.select("order_id", "seller_id", "shipping_limit_at").join(
        orders.select("order_id", "delivered_to_carrier_at"), "order_id", "inner"
    ).where(F.col("shipping_limit_at").isNotNull() & F.col("delivered_to_carrier_at").isNotNull())
    agg = handed.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("handed_items"),
        F.count(F.when(F.col("delivered_to_carrier_at") > F.col("shipping_limit_at"), 1)).alias("late_items"),
    )
    return agg.select("seller_id", "handed_items", "late_items",
                      ratio(F.col("late_items"), F.col("handed_items")).alias("late_share"))


def monthly_revenue_growth(orders_fact: DataFrame) -> DataFrame:
    """Delivered revenue per month, running total and growth against the previous calendar month."""
    monthly = orders_fact.where(F.col("order_status") == DELIVERED).groupBy(
        month_start(F.col("ordered_at")).alias("order_month")
    ).agg(F.count(F.lit(1)).alias("total_orders"), F.sum("total_payment_value").alias("total_revenue"))
    # One row per month: a handful of rows, so an unpartitioned window is fine.
    by_month = Window.orderBy(F.asc_nulls_last("order_month"))
    running = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_month = F.lag("order_month").over(by_month)
    prev_rev = F.lag("total_revenue").over(by_month)
    is_adjacent = prev_month == F.add_months(F.col("order_month"), -1).cast("timestamp_ntz")
    cents, prev_cents = money_cents(F.col("total_revenue")), money_cents(prev_rev)
    return monthly.select(
        "order_month", "total_orders",
        F.col("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.sum("total_revenue").over(running).cast("decimal(38,2)").alias("cumulative_revenue"),
        F.when(is_adjacent, ratio(cents - prev_cents, prev_cents) * F.lit(100.0)).alias("growth_pct"),
    )


def review_backlog_daily(reviews: DataFrame) -> DataFrame:
    """Reviews still unanswered at the end of each day on which the backlog changed, per score.

    A review opens on its creation date and closes on the date it is answered
    (an unanswered review stays open).  Opening and closing events are
    counted per (score, day) first, so the running sum runs over one row per
    score and day, never over the reviews themselves.
    """
    opened = reviews.where(F.col("created_at").isNotNull()).select(
        "review_score", F.to_date("created_at").alias("day"), F.lit(1).alias("_open"), F.lit(0).alias("_close"))
    closed = reviews.where(F.col("created_at").isNotNull() & F.col("answered_at").isNotNull()).select(
        "review_score", F.to_date("answered_at").alias("day"), F.lit(0).alias("_open"), F.lit(1).alias("_close"))
    daily = opened.unionByName(closed).groupBy("review_score", "day").agg(
        F.sum("_open").cast("bigint").alias("opened"), F.sum("_close").cast("bigint").alias("answered"))
    running = Window.partitionBy("review_score").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("review_score", "day", "opened", "answered",
                        F.sum(F.col("opened") - F.col("answered")).over(running).cast("bigint").alias("backlog"))


def revenue_definitions_report(orders: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame,
                               enriched: DataFrame) -> DataFrame:
    """The four revenue figures of the marts side by side, per order status.

    Product and seller revenue are item prices, of listed products and of listed
    sellers' delivered orders; customer and report revenue are payments, of orders with a known
    buyer and of delivered orders.  Items without an order have a NULL status.
    """
    money, none = "decimal(38,2)", F.lit(0).cast("decimal(38,2)")
    listed = lambda df, key, name: df.select(key).distinct().withColumn(name, F.lit(True))
    delivered = F.col("order_status") == "delivered"
    sold = (items.join(orders.select("order_id", "order_status"), "order_id", "left")
            .join(listed(products, "product_id", "_product"), "product_id", "left")
            .join(listed(sellers, "seller_id", "_seller"), "seller_id", "left")
            .select("order_status", F.when(F.col("_product"), F.col("price")).alias("product_revenue"),
                    F.when(F.col("_seller") & delivered, F.col("price")).alias("seller_revenue"),
                    none.alias("customer_revenue"), none.alias("report_revenue")))
    paid = enriched.select("order_status", none.alias("product_revenue"), none.alias("seller_revenue"),
                           F.when(F.col("customer_unique_id").isNotNull(), F.col("total_payment_value")).alias("customer_revenue"),
                           F.when(delivered, F.col("total_payment_value")).alias("report_revenue"))
    figures = ("product_revenue", "seller_revenue", "customer_revenue", "report_revenue")
    return sold.unionByName(paid).groupBy("order_status").agg(
        *(F.coalesce(F.sum(c).cast(money), none).alias(c) for c in figures))


def monthly_kpis(orders_fact: DataFrame, reviews_fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """One row per calendar month with an order or a review: both side by side, with new customers.

    Orders, people and reviews each count in the month of their own date; rows without one count nowhere.
    """
    delivered = F.col("order_status") == DELIVERED
    counted = lambda df, at, **sums: df.where(F.col(at).isNotNull()).groupBy(month_start(F.col(at)).alias("month")).agg(
        *[total.alias(name) for name, total in sums.items()])
    one = F.count(F.lit(1))
    orders = counted(orders_fact, "ordered_at", orders=one, delivered_orders=F.count_if(delivered),
                     revenue=F.sum(F.when(delivered, F.col("total_payment_value"))),
                     _late=F.count_if(F.col("days_early_or_late") < 0), _dated=F.count("days_early_or_late"))
    people = counted(customers_dim, "first_order_at", new_customers=one)
    reviews = counted(reviews_fact, "review_created_at", reviews=one, _score=F.sum("review_score"), _scored=F.count("review_score"))
    months = orders.unionByName(people, allowMissingColumns=True).unionByName(reviews, allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    counts = ("orders", "delivered_orders", "new_customers", "reviews", "_late", "_dated", "_score", "_scored")
    # At most three rows per month are left to add up.
    sums = months.groupBy("month").agg(total("revenue").cast("decimal(38,2)").alias("revenue"), *[total(c).alias(c) for c in counts])
    return sums.where("orders > 0 or reviews > 0").select(
        "month", "orders", "delivered_orders", "revenue", F.try_divide("_late", "_dated").alias("late_share"),
        "new_customers", "reviews", F.try_divide("_score", "_scored").alias("avg_review_score"))
