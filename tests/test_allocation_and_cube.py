"""Payments split over items and the cube of delivered sales against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import product
from math import floor

from marketlens.operators.allocation import item_payment_allocation
from marketlens.operators.catalog import sales_cube

ITEMS = "order_id string, order_item_id int, product_id string, seller_id string, price decimal(18,2), freight_value decimal(18,2)"


def money(cents):
    return None if cents is None else Decimal(cents) / 100


def test_payments_split_to_the_cent(spark):
    rnd = random.Random(5)
    orders = [f"o{i}" for i in range(60)]
    items = [(o, rnd.choice([None, 1, 2, 3]), rnd.choice("pq"), rnd.choice("st"), rnd.choice([None, 0, 333, 1000, -50, rnd.randrange(9999)]),
              rnd.choice([None, 0, 1, 99])) for o in orders for _ in range(rnd.randrange(1, 8))]
    items += [("free", i, "p", "s", 0, None) for i in range(3)] + [(None, 1, "p", "s", 500, 0)] * 2 + items[:5]
    paid = [(rnd.choice(orders), rnd.choice([None, 1, 100, rnd.randrange(99999)])) for _ in range(80)] + [("free", 100), (None, 700), ("no items", 5)]
    totals, rows = defaultdict(int), defaultdict(list)
    for o, cents in paid:
        totals[o] += cents or 0
    totals[None] = 0
    for o, n, p, s, price, freight in items:
        rows[o].append((n, p, s, (price or 0) + (freight or 0)))
    expected = []
    for o, lines in rows.items():
        weights = [max(r[3], 0) for r in lines]
        if not sum(weights):
            weights = [1] * len(lines)
        shares = [Fraction(totals[o] * w, sum(weights)) for w in weights]
        order = sorted(range(len(lines)), key=lambda i: (floor(shares[i]) - shares[i], lines[i][0] is None, lines[i][0] or 0, lines[i][1:3], -lines[i][3]))
        more = set(order[:totals[o] - sum(map(floor, shares))])
        expected += [(o, *r[:3], money(r[3]), money(floor(shares[i]) + (i in more))) for i, r in enumerate(lines)]
    found = item_payment_allocation(spark.createDataFrame([(*r[:4], money(r[4]), money(r[5])) for r in items], ITEMS),
                                    spark.createDataFrame([(o, money(c)) for o, c in paid], "order_id string, payment_value decimal(18,2)"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str((*r[:4], *(v.quantize(Decimal("0.01")) for v in r[4:]))) for r in expected)


def test_sales_cube_holds_every_subtotal(spark):
    rnd = random.Random(8)
    at = [dt.datetime(2018, 1, 31, 23), dt.datetime(2018, 2, 1), None]
    orders = {f"o{i}": (f"c{i % 30}", rnd.choice(["delivered", "delivered", "Delivered", "shipped"]), rnd.choice(at)) for i in range(50)}
    people = {f"c{i}": (rnd.choice(["u1", "u2", "u3", None]), rnd.choice(["SP", "RJ", None])) for i in range(25)}
    sellers, categories = {"s1": "SP", "s2": "MG", "s3": None}, {"p1": "toys", "p2": "books"}
    items = [(rnd.choice([*orders, "lost"]), rnd.choice([None, 1, 2]), rnd.choice(["p1", "p2", "p9"]), rnd.choice(["s1", "s2", "s3", "s9", None]),
              rnd.choice([None, 100, 250]), rnd.choice([None, 10])) for _ in range(150)]
    cells = defaultdict(list)
    for o, n, p, s, price, freight in items:
        customer, status, ordered = orders.get(o, (None, None, None))
        if status == "delivered":
            person, state = people.get(customer, (None, None))
            values = (ordered and dt.datetime(2018, ordered.month, 1), state, sellers.get(s), categories.get(p))
            for whole in product([0, 1], repeat=4):
                cells[sum(w << i for i, w in enumerate(whole)), *(None if w else v for w, v in zip(whole, values))].append((n, o, person, price, freight))
    expected = {key: (sum(r[0] is not None for r in rows), len({r[1] for r in rows}), len({r[2] for r in rows} - {None}),
                      money(sum(r[3] or 0 for r in rows)), money(sum(r[4] or 0 for r in rows))) for key, rows in cells.items()}
    table = spark.createDataFrame
    found = sales_cube(
        table([(*r[:4], money(r[4]), money(r[5])) for r in items], ITEMS),
        table([(o, *r) for o, r in orders.items()], "order_id string, customer_id string, order_status string, ordered_at timestamp_ntz"),
        table([(c, *r) for c, r in people.items()], "customer_id string, customer_unique_id string, state string"),
        table(list(sellers.items()), "seller_id string, state string"),
        table(list(categories.items()), "product_id string, category_name_english string")).collect()
    assert len(found) == len(expected) and {tuple(r)[:5]: tuple(r)[5:] for r in found} == expected


def test_sales_cube_multiplies_only_orders_with_several_combinations(spark):
    table, n = spark.createDataFrame, 200
    at = dt.datetime(2018, 1, 1)
    items = [(f"o{i}", 1, "p1", "s1", money(100), money(10)) for i in range(n)] + [("o0", 2, "p2", "s1", money(100), None)]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan that ran is split into stages
    try:
        cube = sales_cube(
            table(items, ITEMS), table([(f"o{i}", f"c{i}", "delivered", at) for i in range(n)], "order_id string, customer_id string, order_status string, ordered_at timestamp_ntz"),
            table([(f"c{i}", f"u{i}", "SP") for i in range(n)], "customer_id string, customer_unique_id string, state string"),
            table([("s1", "MG")], "seller_id string, state string"), table([("p1", "toys"), ("p2", "books")], "product_id string, category_name_english string"))
        total = next(r for r in cube.collect() if r.totalled == 15)
        nodes, made = [cube._jdf.queryExecution().executedPlan()], 0
        while nodes:
            node = nodes.pop()
            if node.nodeName() == "Generate":
                made += node.metrics().apply("numOutputRows").value()
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert (total.units, total.orders, total.customers) == (n + 1, n, n)
    assert 0 < made < 4 * n  # 16 for each order and each person if all were multiplied
