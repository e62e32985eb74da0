"""Customer behaviour over time: cohorts, gaps between orders and RFM scores.

One person can account for a large share of all orders, so nothing here
gathers a person's orders into one task: orders are reduced to what a person can
have few of, or the person's aggregate is stored before it is joined, and
per-person sequences come from one global range-sorted numbering of all orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import MICROS_PER_DAY, elapsed_micros, ratio
from marketlens.functions.ranking import global_positions, run_number
from marketlens.functions.time import month_start, months_between_starts, wall_clock
from marketlens.session import checkpoint_root, materialize


def _dated_orders(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("customer_unique_id").isNotNull() & F.col("ordered_at").isNotNull())


def customer_cohort_retention(enriched: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort that orders again in each later month."""
    orders = _dated_orders(enriched).select("customer_unique_id", month_start(F.col("ordered_at")).alias("month")).distinct()
    # A person now has one row per month at most.
    cohorts = orders.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        orders.join(cohorts, "customer_unique_id")
        .select("cohort_month", months_between_starts(F.col("month"), F.col("cohort_month")).alias("months_since"),
                "customer_unique_id")
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
    )


def repeat_purchase_gaps(enriched: DataFrame) -> DataFrame:
    """For each person's second and later orders, the fractional days since the previous one.

    Orders are numbered once in the global order (person, time, order_id); the
    previous order of a person is simply the previous position, and a person's
    first position comes from a partial aggregate.
    """
    orders = _dated_orders(enriched).select("customer_unique_id", "order_id", "ordered_at")
    numbered = global_positions(orders, [F.col("customer_unique_id"), F.col("ordered_at"), F.col("order_id")], "pos")
    # Stored before the join, so that Spark can split the orders of a very frequent person over tasks.
    starts = materialize(numbered.groupBy("customer_unique_id").agg(F.min("pos").alias("_first")), "first-positions")
    prev = numbered.select(
        (F.col("pos") + F.lit(1)).alias("pos"),
        F.col("customer_unique_id").alias("_prev_person"),
        F.col("ordered_at").alias("_prev_at"),
    )
    return (
        numbered.join(starts, "customer_unique_id")
        .where(F.col("pos") > F.col("_first"))
        .join(prev, "pos")
        .where(F.col("_prev_person") == F.col("customer_unique_id"))
        .select(
            "customer_unique_id", "order_id",
            (F.col("pos") - F.col("_first") + F.lit(1)).cast("int").alias("order_seq"),
            (elapsed_micros(F.col("_prev_at"), F.col("ordered_at")) / F.lit(float(MICROS_PER_DAY))).alias("gap_days"),
        )
    )


def customer_rfm_scores(customers_dim: DataFrame, as_of) -> DataFrame:
    """Recency, frequency and monetary quintile scores (1..5) for every person.

    ``as_of`` is the reference time for recency (a timestamp value).  Each
    score cuts the people, sorted on one measure with ties by ID, into five
    consecutive runs whose sizes differ by at most one, larger runs first.
    """
    checkpoint_root(customers_dim.sparkSession)
    base = customers_dim.select(
        "customer_unique_id", "total_orders", "lifetime_value",
        (elapsed_micros(F.col("last_order_at"), wall_clock(as_of))
         / F.lit(float(MICROS_PER_DAY))).alias("recency_days"),
    )
    base = materialize(base, "rfm-base")
    total = base.count()
    tie = F.col("customer_unique_id").asc()
    scored = base
    for score, order in (
        ("r_score", F.col("recency_days").desc_nulls_first()),
        ("f_score", F.col("total_orders").asc_nulls_first()),
        ("m_score", F.col("lifetime_value").asc_nulls_first()),
    ):
        pos = global_positions(base.select("customer_unique_id", "recency_days", "total_orders", "lifetime_value"),
                               [order, tie], "_pos")
        ranks = pos.select("customer_unique_id", run_number(F.col("_pos"), F.lit(total), 5).alias(score))
        scored = scored.join(ranks, "customer_unique_id")
    return scored.select("customer_unique_id", "recency_days", "total_orders", "lifetime_value",
                         "r_score", "f_score", "m_score")


def customer_state_migration(customers: DataFrame, orders: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """People whose records name more than one state: records and orders per state, and which state the dimension shows."""
    per_record = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    known = customers.where(F.col("state").isNotNull()).withColumnRenamed("state", "customer_state")
    per_state = known.join(per_record, "customer_id", "left") \
        .groupBy("customer_unique_id", "customer_state").agg(
            F.count(F.lit(1)).alias("records"), F.coalesce(F.sum("_orders"), F.lit(0)).alias("orders"))
    # From here on a person has one row per state.
    moved = per_state.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("_states")).where("_states > 1")
    shown = customers_dim.select("customer_unique_id", F.col("customer_state").alias("_shown"))
    return per_state.join(moved, "customer_unique_id").join(shown, "customer_unique_id", "left").select(
        "customer_unique_id", "customer_state", "records", "orders",
        F.coalesce(F.col("_shown") == F.col("customer_state"), F.lit(False)).alias("in_dimension"))


def time_to_second_order(enriched: DataFrame) -> DataFrame:
    """How many people ordered again after how many days, and the share still waiting then.

    ``days, at_risk, second_orders, share_waiting``.  People without a second order
    count as waiting up to the table's latest order, so recent ones don't lower the
    share; the share is the product of what each day left waiting (Kaplan-Meier).
    """
    orders = _dated_orders(enriched).select("customer_unique_id", "ordered_at")
    # Spark keeps two orders of a person in each task before it brings them together.
    early = orders.withColumn("n", F.row_number().over(Window.partitionBy("customer_unique_id").orderBy("ordered_at"))).where("n <= 2")
    people = early.groupBy("customer_unique_id").agg(F.min("ordered_at").alias("first"), F.max(F.when(F.col("n") == 2, F.col("ordered_at"))).alias("second"))
    latest = orders.agg(F.max("ordered_at").alias("latest"))
    waited = elapsed_micros(F.col("first"), F.coalesce("second", "latest"))
    spans = people.join(F.broadcast(latest), F.lit(True)).select(
        F.floor(waited / F.lit(MICROS_PER_DAY)).cast("int").alias("days"), F.col("second").isNotNull().alias("again"))
    daily = spans.groupBy("days").agg(F.count(F.lit(1)).alias("people"), F.count(F.when(F.col("again"), 1)).alias("second_orders"))
    # One row per day of waiting at most.
    at_risk = F.sum("people").over(Window.orderBy(F.col("days").desc()))
    left = F.product(1 - F.col("second_orders") / F.col("at_risk")).over(Window.orderBy("days"))
    return daily.withColumn("at_risk", at_risk).where(F.col("second_orders") > 0).select("days", "at_risk", "second_orders", left.alias("share_waiting"))
