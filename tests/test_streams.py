"""Streaming jobs fed file by file, stopped and restarted between deliveries."""

from __future__ import annotations

from fixture import raw_frames
from helpers import spark_rows
from marketlens.operators import analyses
from marketlens.operators.marts import FCT_ORDERS_COLUMNS
from marketlens.plans.models import Models
from marketlens.streaming import jobs as streams
from marketlens.streaming.facts_store import ORDER_TABLES, OrderFactsStore
from pyspark.sql import functions as F


def deliver(frames, folders, table, df):
    df.coalesce(1).write.mode("append").parquet(folders[table])


def test_order_facts_stream_with_late_rows_and_restarts(spark, scratch):
    raw = raw_frames(spark)
    folders = {t: f"{scratch}/in/{t}" for t in ORDER_TABLES}
    # Deliveries out of order: items and payments before their orders; customers last.
    steps = [
        {"order_items": raw["order_items"], "order_payments": raw["order_payments"].where(F.col("order_id") != "o4"),
         "market_orders": raw["market_orders"].limit(0), "customers": raw["customers"].limit(0)},
        {"market_orders": raw["market_orders"], "order_payments": raw["order_payments"].where(F.col("order_id") == "o4")},
        {"customers": raw["customers"]},
    ]
    for step in steps:
        for t, df in step.items():
            deliver(raw, folders, t, df)
        streams.order_facts_stream(spark, folders, scratch + "/store", scratch + "/ckpt")
    store = OrderFactsStore(spark, scratch + "/store")
    want = Models(spark, raw=raw).fct_orders.select(*FCT_ORDERS_COLUMNS)
    assert sorted(spark_rows(store.facts()), key=str) == sorted(spark_rows(want), key=str)
    report = streams.monthly_state_revenue_from(store)
    assert spark_rows(report) == spark_rows(analyses.monthly_state_revenue(want))


def test_a_batch_is_read_once_before_it_is_merged(spark, scratch, monkeypatch):
    raw, unread = raw_frames(spark), []
    folders = {t: f"{scratch}/in/{t}" for t in ORDER_TABLES}
    for t in ORDER_TABLES:
        deliver(raw, folders, t, raw[t])

    def merge(store, batch, batch_id):
        plan = batch["market_orders"]._jdf.queryExecution().withCachedData()
        while plan.nodeName() != "InMemoryRelation":
            plan = plan.children().apply(0)
        unread.append(not plan.cacheBuilder().isCachedColumnBuffersLoaded())

    monkeypatch.setattr(OrderFactsStore, "apply_batch", merge)
    streams.order_facts_stream(spark, folders, scratch + "/store", scratch + "/ckpt")
    assert unread == [False]


def test_review_counts_and_alerts_survive_restarts(spark, scratch):
    raw = raw_frames(spark)
    reviews, orders = raw["order_reviews"], raw["market_orders"]
    for part in (reviews.where(F.col("review_id") == "r1"), reviews.where(F.col("review_id") != "r1")):
        part.coalesce(1).write.mode("append").parquet(scratch + "/reviews")
        streams.review_scores_stream(spark, scratch + "/reviews", scratch + "/scores", scratch + "/c1")
    for part in (orders.where(F.col("order_id") <= "o2"), orders.where(F.col("order_id") > "o2")):
        part.coalesce(1).write.mode("append").parquet(scratch + "/orders")
        streams.late_delivery_alerts_stream(spark, scratch + "/orders", scratch + "/alerts", scratch + "/c2")
        streams.hourly_orders_stream(spark, scratch + "/orders", scratch + "/hours", scratch + "/c3")
    # Restarting with nothing new changes nothing.
    streams.late_delivery_alerts_stream(spark, scratch + "/orders", scratch + "/alerts", scratch + "/c2")
    scores = streams.read_sink(spark, scratch + "/scores", "review_date date, review_score int, reviews bigint")
    assert sorted((str(r.review_date), r.review_score, r.reviews) for r in scores.collect()) == [
        ("2018-01-06", 5, 1), ("2018-02-12", 1, 1), ("2018-02-12", 5, 1), ("2018-02-21", 3, 1)]
    alerts = streams.read_sink(spark, scratch + "/alerts", "order_id string, customer_id string, "
                               "estimated_delivery_at timestamp_ntz, delivered_to_customer_at timestamp_ntz, "
                               "days_late double")
    assert [(r.order_id, r.days_late) for r in alerts.collect()] == [("o2", 1.5)]
    hours = streams.read_sink(spark, scratch + "/hours", "order_hour timestamp_ntz, orders bigint, canceled bigint")
    assert sum(r.orders for r in hours.collect()) == 5
    assert sum(r.canceled for r in hours.collect()) == 1
