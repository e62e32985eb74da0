"""The models on a hand-worked marketplace, covering every known semantic trap."""

from __future__ import annotations

from decimal import Decimal

import pytest

from fixture import raw_frames
from marketlens.operators import analyses
from marketlens.plans.models import Models


@pytest.fixture(scope="module")
def models(spark):
    return Models(spark, raw=raw_frames(spark))


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_fct_orders_totals_and_durations(models):
    rows = by_key(models.fct_orders, "order_id")
    assert len(rows) == 5
    o1, o2, o3, o4, o5 = (rows[k] for k in ("o1", "o2", "o3", "o4", "o5"))
    # Payment records are counted, instalments ignored; items and payments never multiply.
    assert (o1["total_items"], o1["total_items_price"], o1["total_freight_value"]) == (3, Decimal("50.00"), Decimal("5.00"))
    assert (o1["total_payment_value"], o1["total_payment_installments"]) == (Decimal("55.00"), 2)
    assert (o1["hours_to_carrier"], o1["days_to_deliver"], o1["days_early_or_late"]) == (36.0, 4.5, 4.5)
    # Carrier before purchase is negative; noon after a midnight promise is late.
    assert (o2["hours_to_carrier"], o2["days_to_deliver"], o2["days_early_or_late"]) == (-3.0, 10.25, -1.5)
    # No delivery timestamp: every duration is NULL, even with a carrier timestamp.
    assert (o3["hours_to_carrier"], o3["days_to_deliver"], o3["days_early_or_late"]) == (None, None, None)
    # A canceled order can have delivery metrics; missing totals are 0.
    assert (o4["total_items"], o4["total_items_price"], o4["hours_to_carrier"], o4["days_to_deliver"],
            o4["days_early_or_late"]) == (0, Decimal("0.00"), None, 2.0, 0.0)
    assert (o5["total_payment_value"], o5["total_payment_installments"], o5["days_to_deliver"]) == (Decimal("0.00"), 0, None)


def test_delivery_performance_keeps_timestamped_orders_only(models):
    assert sorted(r.order_id for r in models.int_delivery_performance.collect()) == ["o1", "o2", "o4"]


def test_dim_customers(models):
    rows = by_key(models.dim_customers, "customer_unique_id")
    assert set(rows) == {"u1", "u2", "u3"}  # u4 never ordered
    u1, u2, u3 = rows["u1"], rows["u2"], rows["u3"]
    assert (u1["customer_city"], u1["customer_state"], u1["total_orders"], u1["lifetime_value"],
            u1["avg_order_value"], u1["total_items_purchased"]) == ("alpha", "SP", 2, Decimal("73.00"), 36.5, 4)
    assert (u2["lifetime_value"], u2["avg_order_value"]) == (Decimal("44.00"), 44.0)
    # The unpaid order lowers the mean order value.
    assert (u3["total_orders"], u3["lifetime_value"], u3["avg_order_value"], u3["total_items_purchased"]) == (
        2, Decimal("20.00"), 10.0, 1)


def test_dim_sellers_counts_delivered_orders_only(models):
    rows = by_key(models.dim_sellers, "seller_id")
    assert (rows["s1"]["total_orders"], rows["s1"]["total_revenue"], rows["s1"]["avg_item_price"],
            rows["s1"]["total_freight_value"], rows["s1"]["total_items_sold"]) == (2, Decimal("36.00"), 12.0, Decimal("4.00"), 3)
    assert (rows["s2"]["total_orders"], rows["s2"]["total_revenue"], rows["s2"]["avg_item_price"]) == (
        2, Decimal("35.00"), 17.5)
    # No delivered sales: totals 0, mean NULL.
    assert (rows["s3"]["total_orders"], rows["s3"]["total_revenue"], rows["s3"]["avg_item_price"],
            rows["s3"]["total_items_sold"]) == (0, Decimal("0.00"), None, 0)


def test_dim_products_any_status_and_categories(models):
    rows = by_key(models.dim_products, "product_id")
    assert (rows["p1"]["category_name_english"], rows["p1"]["total_orders"], rows["p1"]["total_revenue"],
            rows["p1"]["total_units_sold"]) == ("cat_a_en", 2, Decimal("36.00"), 3)
    # Untranslated keeps its name; shipped orders count.
    assert (rows["p2"]["category_name_english"], rows["p2"]["total_revenue"], rows["p2"]["avg_price"]) == (
        "cat_b", Decimal("70.00"), 35.0)
    assert (rows["p3"]["category_name"], rows["p3"]["category_name_english"]) == (None, "unknown")
    assert (rows["p4"]["total_orders"], rows["p4"]["total_revenue"], rows["p4"]["avg_price"],
            rows["p4"]["total_units_sold"]) == (0, Decimal("0.00"), None, 0)


def test_fct_reviews_keeps_every_row(models):
    rows = sorted((r.review_id, r.order_id, r.customer_state, r.total_payment_value, r.days_early_or_late, r.review_score)
                  for r in models.fct_reviews.collect())
    assert rows == [
        ("r1", "o1", "SP", Decimal("55.00"), 4.5, 5),
        ("r1", "o2", "RJ", Decimal("18.00"), -1.5, 5),
        ("r2", "o2", "RJ", Decimal("18.00"), -1.5, 1),
        ("r3", "o3", "MG", Decimal("44.00"), None, 3),
    ]


def test_comment_text_is_kept_verbatim(models):
    msgs = {(r.review_id, r.order_id): r.comment_message for r in models.stg_order_reviews.collect()}
    assert msgs[("r1", "o1")] == 'line one\nwith a comma, and a "quote"'
    assert msgs[("r2", "o2")] == ""
    assert msgs[("r3", "o3")] is None


def test_monthly_state_revenue(models):
    rows = [tuple(r) for r in analyses.monthly_state_revenue(models.fct_orders).collect()]
    assert [(r[0].month, r[1], r[2], r[3], r[4], r[5]) for r in rows] == [
        (1, "SP", 2, Decimal("55.00"), 4.5, 4.5),  # o5 counts in orders but not in the means
        (2, "RJ", 1, Decimal("18.00"), 10.25, -1.5),
    ]


def test_delivery_punctuality_labels(models):
    labels = {r.order_id: r.punctuality for r in analyses.delivery_punctuality(models.fct_orders).collect()}
    assert labels == {"o1": "early", "o2": "late", "o4": "on_time"}


def test_top_sellers_ties_and_ranks(models):
    rows = [(r.revenue_rank, r.seller_id) for r in analyses.top_sellers(models.dim_sellers, n=2).collect()]
    assert rows == [(1, "s1"), (2, "s2")]


def test_top_customers_by_order_count(models):
    rows = [(r.value_rank, r.customer_unique_id, r.total_orders, r.is_repeat)
            for r in analyses.top_customers(models.dim_customers, n=3, by="total_orders").collect()]
    assert rows == [(1, "u1", 2, True), (2, "u3", 2, True), (3, "u2", 1, False)]


def test_stored_marts(spark, models, scratch):
    from marketlens.plans.build import write_mart
    from marketlens.plans.storage import read_latest

    write_mart(models.dim_sellers.limit(0), scratch + "/dim_sellers")
    write_mart(models.dim_sellers, scratch + "/dim_sellers")  # the newer version replaces the empty one
    assert read_latest(spark, scratch + "/dim_sellers").count() == 3
