"""Approximate aggregates stay within their stated error bounds of the brute-force answers."""

from __future__ import annotations

from collections import defaultdict
import math

import pytest

from helpers import duck_connection
from marketlens.plans import jobs


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


def test_distinct_buyers_by_month_state(spark, sf001, duck):
    got = {(r.order_month, r.customer_state): (r.orders, r.approx_buyers)
           for r in jobs.approx_distinct_buyers_by_month_state(spark, sf001).collect()}
    exact = duck.sql(
        "select date_trunc('month', order_purchase_timestamp::timestamp), customer_state, count(*), "
        "count(distinct customer_unique_id) from market_orders join customers using (customer_id) "
        "where order_purchase_timestamp is not null group by 1, 2").fetchall()
    assert len(got) == len(exact)
    for month, state, n, buyers in exact:
        orders, approx = got[(month, state)]
        assert orders == n
        assert abs(approx - buyers) <= 0.05 * buyers


def test_distinct_buyers_per_seller(spark, sf001, duck):
    got = {r.seller_id: (r.items, r.approx_buyers) for r in jobs.approx_distinct_buyers_per_seller(spark, sf001).collect()}
    exact = duck.sql(
        "select i.seller_id, count(*), count(distinct c.customer_unique_id) from order_items i "
        "left join market_orders o on i.order_id = o.order_id left join customers c on o.customer_id = c.customer_id "
        "group by 1").fetchall()
    assert len(got) == len(exact)
    for seller, n, buyers in exact:
        items, approx = got[seller]
        assert items == n and abs(approx - buyers) <= 0.05 * buyers


def test_delivery_quantiles_rank_error(spark, sf001, duck):
    got = {r.customer_state: r for r in jobs.approx_delivery_quantiles(spark, sf001).collect()}
    days = defaultdict(list)
    for state, value in jobs.fct_orders(spark, sf001).select("customer_state", "days_to_deliver").collect():
        if value is not None:
            days[state].append(value)
    values = [(state, sorted(found)) for state, found in days.items()]
    assert len(got) == len(values)
    for state, vals in values:
        row, n = got[state], len(vals)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vals[lo - 1] <= v <= vals[hi - 1], (state, q)


def test_frequent_products(spark, sf001, duck):
    got = {r.product_id: r.est_units for r in jobs.approx_frequent_products(spark, sf001).collect()}
    counts = dict(duck.sql("select product_id, count(*) from order_items where order_item_id is not null group by 1").fetchall())
    total = sum(counts.values())
    for p, n in counts.items():
        if n >= 0.005 * total:
            assert p in got
        if n < 0.004 * total:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * total
