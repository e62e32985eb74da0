"""The order-fact upsert store: any arrival order, repeated batches and restarts give fct_orders."""

from __future__ import annotations

from fixture import raw_frames
from helpers import spark_rows
from marketlens.operators import analyses
from marketlens.operators.marts import FCT_ORDERS_COLUMNS
from marketlens.plans.incremental import ReviewFactsAppender, merge_order_batches
from marketlens.plans.models import Models
from marketlens.streaming import facts_store
from marketlens.streaming.facts_store import ORDER_TABLES, OrderFactsStore
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def expected_facts(spark):
    return sorted(spark_rows(Models(spark, raw=raw_frames(spark)).fct_orders.select(*FCT_ORDERS_COLUMNS)), key=str)


def test_rows_arriving_before_what_they_refer_to(spark, scratch):
    raw = raw_frames(spark)
    # Items and payments first, then customers, then orders: every row arrives early.
    batches = [
        (0, {"order_items": raw["order_items"], "order_payments": raw["order_payments"]}),
        (1, {"customers": raw["customers"]}),
        (2, {"market_orders": raw["market_orders"].where(F.col("order_id") < "o3")}),
        (3, {"market_orders": raw["market_orders"].where(F.col("order_id") >= "o3")}),
    ]
    got = merge_order_batches(spark, scratch, batches)
    assert sorted(spark_rows(got), key=str) == expected_facts(spark)


def test_late_rows_update_stored_orders(spark, scratch):
    raw = raw_frames(spark)
    first_items = raw["order_items"].where(F.col("order_item_id") == "1")
    later_items = raw["order_items"].where(F.col("order_item_id") != "1")
    batches = [
        (0, {"market_orders": raw["market_orders"], "customers": raw["customers"], "order_items": first_items}),
        (1, {"order_payments": raw["order_payments"]}),
        (2, {"order_items": later_items}),
    ]
    got = merge_order_batches(spark, scratch, batches)
    assert sorted(spark_rows(got), key=str) == expected_facts(spark)


def test_repeated_and_resumed_batches_change_nothing(spark, scratch):
    raw = raw_frames(spark)
    b0 = {"market_orders": raw["market_orders"], "customers": raw["customers"]}
    b1 = {"order_items": raw["order_items"], "order_payments": raw["order_payments"]}
    store = OrderFactsStore(spark, scratch)
    store.apply_batch(b0, 0)
    store.apply_batch(b1, 1)
    store.apply_batch(b0, 0)  # delivered again: already committed
    assert store.is_committed(0) and store.is_committed(1)
    # A fresh store object on the same folder (a restarted job) sees the same table.
    again = OrderFactsStore(spark, scratch)
    again.apply_batch(b1, 1)
    assert sorted(spark_rows(again.facts()), key=str) == expected_facts(spark)


def test_abandoned_attempt_is_ignored(spark, scratch):
    raw = raw_frames(spark)
    store = OrderFactsStore(spark, scratch)
    # An attempt at batch 0 that died after writing some orders: it has no manifest.
    spark.createDataFrame([("o1",)], "order_id string").write.parquet(f"{scratch}/batches/batch-0-dead/orders/month=2018-01")
    assert not store.is_committed(0)
    store.apply_batch({t: raw[t] for t in ORDER_TABLES}, 0)
    assert sorted(spark_rows(store.facts()), key=str) == expected_facts(spark)


def test_a_batch_of_recent_orders_rewrites_no_older_month(spark, scratch):
    raw = raw_frames(spark)
    recent = F.col("order_id") == "o4"  # the only order of March
    store = OrderFactsStore(spark, scratch)
    store.apply_batch({t: raw[t] if t == "customers" else raw[t].where(~recent) for t in ORDER_TABLES}, 0)
    before = store._newest().months
    store.apply_batch({t: raw[t].where(recent) for t in ORDER_TABLES if t != "customers"}, 1)
    after = store._newest().months
    assert set(before) == {"2018-01", "2018-02"} and set(after) == {*before, "2018-03"}
    assert all(after[m] == before[m] for m in before)
    assert sorted(spark_rows(store.facts()), key=str) == expected_facts(spark)
    assert spark_rows(store.monthly_state_revenue()) == spark_rows(analyses.monthly_state_revenue(store.facts()))


def test_orders_that_share_a_buyer_record_all_get_it(spark, scratch):
    raw = raw_frames(spark)
    orders = raw["market_orders"].withColumn("customer_id", F.lit("c1"))
    store = OrderFactsStore(spark, scratch)
    store.apply_batch({"market_orders": orders.where("order_id = 'o1'"), "customers": raw["customers"]}, 0)
    store.apply_batch({"market_orders": orders.where("order_id != 'o1'")}, 1)
    assert [r.customer_unique_id for r in store.facts().collect()] == ["u1"] * 5


def test_a_batch_writes_only_its_own_orders(spark, scratch):
    raw = raw_frames(spark)
    store = OrderFactsStore(spark, scratch)
    store.apply_batch({t: raw[t] for t in ORDER_TABLES if t != "order_payments"}, 0)
    store.apply_batch({"order_payments": raw["order_payments"].where("order_id = 'o1'")}, 1)
    part = next(p for parts in store._newest().months.values() for p in parts if p.startswith("batch-1-"))
    assert [r.order_id for r in spark.read.parquet(f"{scratch}/orders/part={part}").collect()] == ["o1"]


def test_a_batch_keeps_the_rows_that_it_replaces(spark, scratch):
    raw = raw_frames(spark)
    store = OrderFactsStore(spark, scratch)
    store.apply_batch({t: raw[t] for t in ORDER_TABLES if t != "order_payments"}, 0)
    was = store._orders(store._newest(), {"2018-01", "2018-02"}).where("order_id = 'o1'").drop("part", "month")
    was = spark_rows(was)
    store.apply_batch({"order_payments": raw["order_payments"].where("order_id = 'o1'")}, 1)
    part = next(p for parts in store._newest().replaced.values() for p in parts)
    replaced = spark.read.parquet(f"{scratch}/replaced/part={part}")
    assert spark_rows(replaced.select(*(f.name for f in StructType.fromDDL(facts_store.STORED)))) == was


def test_repeated_orders_and_rows_without_an_order_id(spark, scratch):
    raw = raw_frames(spark)
    store = OrderFactsStore(spark, scratch)
    twice = {t: raw[t].unionByName(raw[t]) if t in ("market_orders", "customers") else raw[t] for t in ORDER_TABLES}
    lost = {t: raw[t].withColumn("order_id", F.lit(None).cast("string")) for t in ("order_items", "order_payments", "market_orders")}
    store.apply_batch({**twice, "order_items": twice["order_items"].unionByName(lost["order_items"])}, 0)
    store.apply_batch(lost, 1)
    store.apply_batch({"market_orders": raw["market_orders"]}, 2)
    assert sorted(spark_rows(store.facts()), key=str) == expected_facts(spark)
    assert spark_rows(store.monthly_state_revenue()) == spark_rows(analyses.monthly_state_revenue(store.facts()))


def test_months_of_many_parts_are_joined(spark, scratch, monkeypatch):
    monkeypatch.setattr(facts_store, "MOST_PARTS", 2)
    raw = raw_frames(spark)
    store = OrderFactsStore(spark, scratch)
    for i, table in enumerate(("order_items", "market_orders", "order_payments", "customers")):
        store.apply_batch({table: raw[table]}, i)
        assert all(len(parts) <= 2 for parts in store._newest().months.values())
    assert sorted(spark_rows(store.facts()), key=str) == expected_facts(spark)
    assert spark_rows(store.monthly_state_revenue()) == spark_rows(analyses.monthly_state_revenue(store.facts()))


def test_review_batches_append_once(spark, scratch):
    models = Models(spark, raw=raw_frames(spark))
    facts = models.fct_orders
    reviews = raw_frames(spark)["order_reviews"]
    appender = ReviewFactsAppender(spark, scratch + "/reviews")
    appender.append(0, reviews.where(F.col("review_id") == "r1"), facts)
    appender.append(1, reviews.where(F.col("review_id") != "r1"), facts)
    appender.append(1, reviews.where(F.col("review_id") != "r1"), facts)  # re-delivered
    assert sorted(spark_rows(appender.reviews()), key=str) == sorted(spark_rows(models.fct_reviews), key=str)


def test_what_is_not_stored_yet_costs_no_task(spark, scratch):
    nothing = OrderFactsStore(spark, scratch)._read("order_id string, totals struct<items:bigint,price:decimal(28,2)>")
    assert nothing.dtypes == [("order_id", "string"), ("totals", "struct<items:bigint,price:decimal(28,2)>")]
    assert "LocalTableScan <empty>" in nothing._jdf.queryExecution().executedPlan().toString()
