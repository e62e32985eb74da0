"""Order versions from successive loads, and deliveries that follow low reviews."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from marketlens.operators import sellers
from marketlens.plans.history import OrderHistory

ORDERS = "order_id string, order_status string, approved_at timestamp_ntz, delivered_to_carrier_at timestamp_ntz, delivered_to_customer_at timestamp_ntz"


def day(n):
    return dt.datetime(2018, 1, n)


def test_versions_of_orders(spark, scratch):
    history = OrderHistory(spark, scratch)
    load = lambda *rows: spark.createDataFrame(list(rows), ORDERS)
    first = load(("a", "created", None, None, None), ("b", "approved", day(1), None, None))
    second = load(("a", "created", None, None, None), ("b", "shipped", day(1), day(9), None), ("c", None, None, None, None))
    third = load(("b", "shipped", day(1), day(8), None), ("c", None, None, None, None), ("c", None, None, None, None))
    assert history.apply(first, day(10)) and history.apply(second, day(20))
    assert not history.apply(first, day(10)) and not history.apply(second, day(20))
    assert history.apply(third, day(30))  # "a" is missing, which ends nothing
    with pytest.raises(ValueError, match="older"):
        history.apply(first, day(15))
    expected = [
        ("a", 1, "created", None, None, None, day(10), None),
        ("b", 1, "approved", day(1), None, None, day(10), day(20)),
        ("b", 2, "shipped", day(1), day(9), None, day(20), day(30)),
        ("b", 3, "shipped", day(1), day(8), None, day(30), None),
        ("c", 1, None, None, None, None, day(20), None),
    ]
    assert sorted(map(tuple, OrderHistory(spark, scratch).versions().collect()), key=lambda r: r[:2]) == expected


def plain_response(reviews, items, orders):
    out = {}
    for order, score, at in reviews:
        if score in (1, 2):
            for seller in {s for o, s in items if o == order}:
                later = [t for o, status, t in orders if status == "delivered" and t and at and t > at and o != order and (o, seller) in items]
                out.setdefault(seller, []).append((min(later) - at).total_seconds() / 86400 if later else None)
    waits = {s: [w for w in v if w is not None] for s, v in out.items()}
    return {s: (len(v), len(waits[s]), sum(waits[s]) / len(waits[s]) if waits[s] else None, max(waits[s], default=None)) for s, v in out.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_next_delivery_after_a_low_review(spark, seed):
    rnd = random.Random(seed)
    hour = lambda n: dt.datetime(2018, 1, 1) + dt.timedelta(hours=n)
    orders = [(f"o{i}", rnd.choice(["delivered"] * 4 + ["Delivered", "shipped"]), hour(rnd.randrange(60)) if rnd.random() < 0.9 else None) for i in range(120)]
    # One seller has most items; orders may have several sellers, and one no items.
    items = [(o, rnd.choice(["s0"] * 6 + ["s1", "s2", "s3"])) for o, *_ in orders[1:] for _ in range(2)]
    reviews = [(o, rnd.choice([1, 2, 3, None]), t if rnd.random() < 0.5 else hour(rnd.randrange(70)) if rnd.random() < 0.9 else None) for o, _, t in orders]
    reviews += reviews[:20] + [("unknown", 1, hour(1))]
    frames = (spark.createDataFrame(reviews, "order_id string, review_score int, created_at timestamp_ntz"),
              spark.createDataFrame(items, "order_id string, seller_id string"),
              spark.createDataFrame(orders, "order_id string, order_status string, delivered_to_customer_at timestamp_ntz"))
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")  # so that a seller's rows are spread over tasks
    try:
        found = {r.seller_id: tuple(r)[1:] for r in sellers.response_to_low_reviews(*frames).collect()}
    finally:
        spark.conf.set(key, "true")
    expected = plain_response(reviews, set(items), orders)
    assert set(found) == set(expected)
    for seller, values in expected.items():
        assert found[seller] == pytest.approx(values), seller
    assert sellers.response_to_low_reviews(*(f.limit(0) for f in frames)).count() == 0
