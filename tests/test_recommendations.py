"""Recommended products are new to each person and follow the tastes of similar people."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from marketlens.operators.recommend import product_recommendations

PURCHASES = "customer_unique_id string, product_id string, units bigint"


def test_tastes_beat_best_sellers(spark):
    # Made-up people of six tastes, each with products of its own; a few products sell to everybody.
    rnd = random.Random(3)
    bought, held_out = defaultdict(set), {}
    for i in range(900):
        taste = i % 6
        while len(bought[i]) < 5:
            bought[i].add(f"all{rnd.randrange(10)}" if rnd.random() < 0.3 else f"t{taste}-{rnd.randrange(15)}")
        own = sorted(p for p in bought[i] if p[0] == "t")
        if i % 4 == 0 and own:
            held_out[f"u{i}"] = rnd.choice(own)
            bought[i].discard(held_out[f"u{i}"])
    catalog = {p for products in bought.values() for p in products}
    bought[900] = set(sorted(catalog)[:-3])  # who has bought nearly everything
    rows = [(f"u{i}", p, 1) for i, products in bought.items() for p in products]
    people = spark.createDataFrame([(f"u{i}",) for i in range(902)] * 2 + [(None,)], "customer_unique_id string")
    found = defaultdict(list)
    for r in product_recommendations(spark.createDataFrame(rows, PURCHASES), people, groups=8).orderBy("rank").collect():
        found[r.customer_unique_id].append(r.product_id)
        assert r.rank == len(found[r.customer_unique_id])

    sellers = [p for p, _ in sorted(Counter(p for _, p, _ in rows).items(), key=lambda x: (-x[1], x[0]))]
    assert found["u901"] == sellers[:10]  # bought nothing yet
    assert set(found["u900"]) == catalog - bought[900]
    for i in range(900):
        assert len(set(found[f"u{i}"])) == 10 and not bought[i] & set(found[f"u{i}"])
    plain = {u: [p for p in sellers if p not in bought[int(u[1:])]][:10] for u in held_out}
    hits = lambda lists: sum(p in lists[u] for u, p in held_out.items()) / len(held_out)
    assert hits(found) > 0.3 + hits(plain)  # about 0.5 and 0.0; k-means starts vary a little


def test_no_purchases(spark):
    people = spark.createDataFrame([("u1",)], "customer_unique_id string")
    assert product_recommendations(spark.createDataFrame([], PURCHASES), people).count() == 0
    one = product_recommendations(spark.createDataFrame([("u2", "p", 3)], PURCHASES), people.union(people))
    assert [tuple(r)[:3] for r in one.collect()] == [("u1", 1, "p")]


def test_candidates_are_not_moved_to_find_what_a_person_holds(spark):
    # A person has more candidates than purchases; they are sorted out where the person's own list is.
    bought = spark.createDataFrame([(f"u{i}", f"p{i % 7 + j}", 1) for i in range(30) for j in range(3)], PURCHASES)
    found = product_recommendations(bought, bought.select("customer_unique_id"), groups=2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" not in plan and "Window" not in plan
    assert found.count() == 30 * 6  # of nine products, each person holds three
