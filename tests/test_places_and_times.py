"""Cities, nearest sellers, words of complaint, waiting times and unusual days against plain loops."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from statistics import median

import pytest

from marketlens.functions.text import name_key
from marketlens.operators import cities, customers, geo, reviews, trends


def test_plain_form_of_names():
    assert name_key("  SÃO　 Paulo\t") == name_key("são paulo") == "sao paulo"
    assert name_key("İstanbul") == "istanbul" and name_key(" ") == ""


def test_cities_with_several_spellings(spark):
    people = [("c1", "u1", "1", "São Paulo", "SP"), ("c2", "u1", "1", "sao paulo ", "SP"), ("c3", "u2", "1", "SAO  PAULO", "SP"),
              ("c4", "u3", "1", "Sao Paulo", "RJ"), ("c5", "u4", "1", None, "SP"), ("c6", "u5", "1", "x", None)]
    shops = [("s1", "1", "SAO  PAULO", "SP"), ("s2", "1", "Niterói", "RJ")]
    points = [("1", -23.0, -46.0, "São Paulo", "SP"), ("1", -23.0, -46.0, "sao paulo ", "SP"), ("1", -24.0, -47.0, "São Paulo", "SP"),
              ("1", 50.0, 8.0, "São Paulo", "SP")]
    found = cities.dim_cities(
        spark.createDataFrame(people, "customer_id string, customer_unique_id string, zip_code string, city string, state string"),
        spark.createDataFrame(shops, "seller_id string, zip_code string, city string, state string"),
        spark.createDataFrame(points, "zip_code string, latitude double, longitude double, city string, state string"),
        spark.createDataFrame([("c1",), ("c1",), ("c3",), ("c5",), ("c9",)], "customer_id string"))
    assert sorted(map(tuple, found.collect())) == [
        ("RJ", "niteroi", "Niterói", 1, 0, 1, 0, None, None), ("RJ", "sao paulo", "Sao Paulo", 1, 1, 0, 0, None, None),
        ("SP", "sao paulo", "São Paulo", 3, 2, 1, 3, -23.5, -46.5)]


@pytest.mark.parametrize("seed, sellers, spread", [(1, 150, 8.0), (2, 3, 8.0), (3, 60, 0.02), (4, 0, 1.0)])
def test_nearest_sellers_equal_a_plain_search(spark, seed, sellers, spread):
    rnd = random.Random(seed)
    inside = lambda v, low, high: float(min(max(v, low), high))
    # Sellers crowd around one place, buyers are anywhere in the country; some zips have no known place.
    at = {f"z{i}": (inside(-23 + rnd.gauss(0, spread), -34, 6), inside(-46 + rnd.gauss(0, spread), -74, -34)) if i % 3 else
          (rnd.uniform(-34, 6), rnd.uniform(-74, -34)) for i in range(90)}
    at |= {"corner": (6.0, -34.0), "lost": (None, None)}
    shops = [(f"s{i}", rnd.choice([z for z in at if not z[1:].isdigit() or int(z[1:]) % 3] + ["nowhere"]), rnd.randrange(3)) for i in range(sellers)]

    def km(a, b):
        (p, q), (r, s) = (map(math.radians, at[z]) for z in (a, b))
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return round(2 * 6371 * math.asin(math.sqrt(min(1, h))), 3)

    known = {z for z, place in at.items() if place[0] is not None}
    expected = set()
    for area in known:
        near = sorted((km(area, z), -n, s, z) for s, z, n in shops if z in known)[:5]
        expected |= {(area, rank, s, z, d) for rank, (d, _, s, z) in enumerate(near, 1)}
    shop_schema = "seller_id string, zip_code string, total_orders bigint"
    found = geo.nearest_sellers(
        spark.createDataFrame([(z,) for z in at] * 2, "zip_code string"), spark.createDataFrame(shops, shop_schema),
        spark.createDataFrame(shops, shop_schema).drop("total_orders"),
        spark.createDataFrame([(z, *place) for z, place in at.items()], "zip_code string, latitude double, longitude double"))
    assert {tuple(r) for r in found.collect()} == expected


def test_words_of_complaint(spark):
    said = [(1, "Não chegou, NÃO chegou!"), (1, "Não chegou, NÃO chegou!"), (2, "quebrado 2x"), (5, "chegou bem"), (None, "bem 😀 é"), (1, "12 :("), (4, None), (4, "")]
    found = {r.word: tuple(r)[1:] for r in reviews.complaint_words(spark.createDataFrame(said, "review_score int, comment_message string")).collect()}
    third = 1 / 3
    assert found == {
        "nao": (2, 0, pytest.approx(2 * third), 0.0, None), "chegou": (2, 1, pytest.approx(2 * third), 0.5, pytest.approx(4 * third)),
        "quebrado": (1, 0, pytest.approx(third), 0.0, None), "x": (1, 0, pytest.approx(third), 0.0, None),
        "bem": (0, 2, 0.0, 1.0, 0.0), "e": (0, 1, 0.0, 0.5, 0.0)}


def test_waiting_time_to_the_second_order(spark):
    rnd = random.Random(6)
    day = lambda n: dt.datetime(2018, 1, 1) + dt.timedelta(days=n)
    orders = [(f"u{i % 25 if rnd.random() < 0.7 else 0}", day(rnd.choice([rnd.randrange(40), rnd.random() * 40]))) for i in range(60)] + [(None, day(90)), ("u1", None)]
    times = defaultdict(list)
    for person, at in orders:
        if person and at:
            times[person].append(at)
    end = max(max(t) for t in times.values())
    spans = [((sorted(t)[1] if len(t) > 1 else end) - min(t), len(t) > 1) for t in times.values()]
    again, left, expected = Counter(s.days for s, second in spans if second), 1.0, []
    for days in sorted(again):
        at_risk = sum(s.days >= days for s, _ in spans)
        left *= 1 - again[days] / at_risk
        expected.append((days, at_risk, again[days], pytest.approx(left)))
    frame = spark.createDataFrame(orders, "customer_unique_id string, ordered_at timestamp_ntz")
    assert sorted(map(tuple, customers.time_to_second_order(frame).collect())) == expected
    assert customers.time_to_second_order(frame.limit(0)).count() == 0


def test_unusual_days(spark):
    rnd = random.Random(7)
    first, counts = dt.date(2018, 1, 1), Counter()
    for i in range(120):
        if i != 80:  # a day without any order
            counts["SP", i] = 40 + 10 * (i % 7) + rnd.randint(-2, 2) + (90 if i == 100 else 0)
        if i % 9 == 0:
            counts["RJ", i] = 1
    at = lambda i: dt.datetime.combine(first, dt.time(13)) + dt.timedelta(days=i)
    orders = [("c" + state, at(i)) for (state, i), n in counts.items() for _ in range(n)] + [("cNone", at(500)), ("cSP", None)]
    buyers = spark.createDataFrame([("cSP", "SP"), ("cRJ", "RJ"), ("cNone", None)], "customer_id string, state string")
    found = trends.unusual_order_days(spark.createDataFrame(orders, "customer_id string, ordered_at timestamp_ntz"), buyers).collect()
    expected = {}
    for state in ("SP", "RJ"):
        for i in range(56, 120):
            usual = median(counts[state, i - 7 * w] for w in range(1, 9))
            expected[state, first + dt.timedelta(days=i)] = (counts[state, i], usual, (counts[state, i] - usual) ** 2 > 25 * max(usual, 1))
    assert {(r.customer_state, r.order_date): tuple(r)[2:] for r in found} == expected
    assert sorted((r.order_date - first).days for r in found if r.unusual) == [80, 100]
