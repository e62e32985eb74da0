"""Results of the business analyses, worked out by hand from their definitions.

To the small marketplace come an order without a customer record, an item whose
product and seller are unknown, and a payment and a review that are repeated.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fixture import raw_rows, write_location
from marketlens.plans import jobs

DAY = "2018-03-{:02} 00:00:00"


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    rows = raw_rows()
    rows["market_orders"].append(("o6", "c9", "delivered", DAY.format(10), DAY.format(10), DAY.format(11), DAY.format(12), DAY.format(20)))
    rows["order_items"].append(("o6", "1", "p9", "s9", DAY.format(11), "10.00", "1.00"))
    rows["order_payments"] += [("o6", "1", "boleto", "1", "11.00")] * 2
    rows["order_reviews"] += [("r4", "o6", "5", None, None, DAY.format(13), None)] * 2
    return write_location(spark, str(tmp_path_factory.mktemp("worked")), rows)


def month(n):
    return dt.datetime(2018, n, 1)


EXPECTED = {
    "category_sales": [
        ("cat_b", 1, 2, "70.00", "7.00"), ("cat_a_en", 2, 3, "36.00", "4.00"), ("unknown", 1, 1, "5.00", "0.50")],
    "delivery_times": [  # o4 was canceled but arrived, with no carrier date
        (None, 1, 24.0, 24.0, 24.0, 2.0, 2.0, 2.0), ("RJ", 1, -3.0, -3.0, -3.0, 10.25, 10.25, 10.25), ("SP", 2, 36.0, 36.0, 36.0, 3.25, 2.0, 4.5)],
    "review_score_drivers": [(1, 1, 10.25, -1.5, 18.0), (3, 1, None, None, 44.0), (5, 4, 4.6875, 4.75, 29.25)],
    "seller_state_revenue": [("MG", 1, 0, "0.00", 0), ("RJ", 1, 1, "35.00", 2), ("SP", 1, 1, "36.00", 3)],
    "payment_reconciliation": [
        ("o4", "canceled", "0.00", "20.00", "20.00"), ("o5", "delivered", "5.50", "0.00", "-5.50"), ("o6", "delivered", "11.00", "22.00", "11.00")],
    "monthly_revenue_growth": [
        (month(1), 2, "55.00", "55.00", None), (month(2), 1, "18.00", "73.00", -37 / 55 * 100), (month(3), 1, "22.00", "95.00", 4 / 18 * 100)],
    "freight_ratio_by_category": [("cat_a_en", 3, "36.00", "4.00", 1 / 9), ("cat_b", 2, "70.00", "7.00", 0.1), ("unknown", 1, "5.00", "0.50", 0.1)],
    "category_monthly_sales": [
        (month(1), "cat_a_en", 2, 1, "20.00"), (month(1), "cat_b", 1, 1, "30.00"), (month(1), "unknown", 1, 1, "5.00"),
        (month(2), "cat_a_en", 1, 1, "16.00"), (month(2), "cat_b", 1, 1, "40.00")],
    "customer_cohort_retention": [(month(1), 0, 2, 2, 1.0), (month(1), 1, 2, 1, 0.5), (month(1), 2, 2, 1, 0.5), (month(2), 0, 1, 1, 1.0)],
    "seller_scorecard": [
        ("s1", "SP", 2, "36.00", 1, 0.5, 3, 11 / 3), ("s2", "RJ", 2, "35.00", 0, 0.0, 1, 5.0), ("s3", "MG", 0, "0.00", 0, None, 1, 3.0)],
    "state_delivery_matrix": [(None, None, 1, 2.0, 0.0), ("RJ", "SP", 1, 4.5, 0.0), ("SP", "RJ", 1, 10.25, 1.0), ("SP", "SP", 1, 4.5, 0.0)],
    "category_pair_copurchase": [("cat_a_en", "cat_b", 1)],
    "seller_delivery_distance_bands": [("0-100", 1, 4.5, 0.0), ("unknown", 3, 16.75 / 3, 1 / 3)],
    "repeat_purchase_gaps": [("u1", "o2", 2, 31.25), ("u3", "o4", 2, 45.0)],
    "customer_rfm_scores": [("u1", 36.75, 2, "73.00", 1, 2, 3), ("u2", 35.0, 1, "44.00", 2, 1, 2), ("u3", 9.0, 2, "20.00", 3, 3, 1)],
    "seller_revenue_pareto": [("s1", 1, "36.00", "36.00", 36 / 71), ("s2", 2, "35.00", "71.00", 1.0)],
}
ORDERED = {"category_sales"}


@pytest.mark.parametrize("name", EXPECTED)
def test_result(spark, location, name):
    found = [tuple(r) for r in getattr(jobs, name)(spark, location).collect()]
    if name not in ORDERED:
        found.sort(key=lambda r: [(v is not None, v) for v in r[:2]])
    assert len(found) == len(EXPECTED[name])
    for got, expected in zip(found, EXPECTED[name]):
        for value, wanted in zip(got, expected, strict=True):
            assert value == (Decimal(wanted) if isinstance(value, Decimal) else pytest.approx(wanted) if isinstance(value, float) else wanted), (got, expected)


def test_distance_to_an_unknown_place_is_unknown(spark, location):
    found = {(r.order_id, r.seller_id): r.distance_km for r in jobs.order_distance(spark, location).collect()}
    assert found["o1", "s1"] == 0 and found["o1", "s2"] is None and found["o6", "s9"] is None
