"""Declared assertions on the hand-worked marketplace and on deliberately broken copies of it."""

from __future__ import annotations

import copy

import pytest

from fixture import raw_frames, raw_rows
from marketlens.operators import quality
from marketlens.plans.models import Models


def report(spark, rows=None, rules=quality.ALL_RULES):
    models = Models(spark, raw=raw_frames(spark, rows))
    out = quality.evaluate_rules(models.model, rules).collect()
    return {(r.model, r.column_name, r.check_name): r.failures for r in out}


def failing(rep):
    return {k: v for k, v in rep.items() if v}


def test_rule_list_is_complete():
    assert len(quality.ALL_RULES) == 61
    checks = [r.check for r in quality.ALL_RULES]
    assert (checks.count("unique"), checks.count("not_null"), checks.count("accepted_values")) == (12, 46, 3)
    assert (len(quality.STAGING_RULES), len(quality.INTERMEDIATE_RULES), len(quality.MART_RULES)) == (26, 13, 22)


def test_clean_fixture_passes_every_rule(spark):
    rep = report(spark)
    assert len(rep) == 61
    assert failing(rep) == {}


def mutate(fn):
    rows = copy.deepcopy(raw_rows())
    fn(rows)
    return rows


def test_repeated_seller_fails_uniqueness(spark):
    rows = mutate(lambda r: r["sellers"].append(r["sellers"][0]))
    assert failing(report(spark, rows)) == {
        ("stg_sellers", "seller_id", "unique"): 1, ("dim_sellers", "seller_id", "unique"): 1,
    }


def test_missing_customer_record(spark):
    rows = mutate(lambda r: r.__setitem__("customers", [c for c in r["customers"] if c[0] != "c3"]))
    assert failing(report(spark, rows)) == {
        ("int_orders_enriched", "customer_unique_id", "not_null"): 1,
        ("int_customer_lifetime", "customer_unique_id", "not_null"): 1,
        ("fct_orders", "customer_unique_id", "not_null"): 1,
        ("fct_reviews", "customer_unique_id", "not_null"): 1,
    }


def test_review_of_unknown_order(spark):
    rows = mutate(lambda r: r["order_reviews"].append(("r9", "o9", "4", None, None, None, None)))
    assert failing(report(spark, rows)) == {("fct_reviews", "customer_unique_id", "not_null"): 1}


def test_scores_outside_the_list(spark):
    def six(r):
        r["order_reviews"] = [(a, b, "6" if a == "r1" else c, *rest) for a, b, c, *rest in r["order_reviews"]]
    assert failing(report(spark, mutate(six))) == {
        ("stg_order_reviews", "review_score", "accepted_values"): 1,
        ("fct_reviews", "review_score", "accepted_values"): 1,
    }


def test_unknown_status(spark):
    def lost(r):
        r["market_orders"] = [(o[0], o[1], "lost" if o[0] == "o3" else o[2], *o[3:]) for o in r["market_orders"]]
    assert failing(report(spark, mutate(lost))) == {("fct_orders", "order_status", "accepted_values"): 1}


def test_missing_estimate(spark):
    def no_estimate(r):
        r["market_orders"] = [(*o[:7], None) if o[0] == "o1" else o for o in r["market_orders"]]
    assert failing(report(spark, mutate(no_estimate))) == {
        ("int_delivery_performance", "days_early_or_late", "not_null"): 1,
    }


def test_null_item_number_keeps_revenue_but_not_units(spark):
    def null_item(r):
        r["order_items"] = [(i[0], None, *i[2:]) if i[0] == "o2" else i for i in r["order_items"]]
    rows = mutate(null_item)
    assert failing(report(spark, rows)) == {}
    p1 = [p for p in Models(spark, raw=raw_frames(spark, rows)).dim_products.collect() if p.product_id == "p1"][0]
    assert (str(p1.total_revenue), p1.total_units_sold) == ("36.00", 2)


def test_unparseable_price_fails_the_read(spark):
    # "abc" is a made-up corrupt price, invented for this test.
    rows = mutate(lambda r: r["order_items"].__setitem__(0, (*r["order_items"][0][:5], "abc", "1.00")))
    with pytest.raises(Exception):
        Models(spark, raw=raw_frames(spark, rows)).stg_order_items.select("price").collect()


def test_single_checks_return_offenders(spark):
    rows = mutate(lambda r: r["sellers"].append(r["sellers"][0]))
    m = Models(spark, raw=raw_frames(spark, rows))
    assert [tuple(x) for x in quality.check_unique(m.stg_sellers, "seller_id").collect()] == [("s1", 2)]
    assert [x.product_id for x in quality.check_not_null(m.stg_products, "category_name").collect()] == ["p3"]
    bad = quality.check_accepted_values(m.stg_orders, "order_status", ["delivered", "shipped"]).collect()
    assert [tuple(x) for x in bad] == [("canceled", 1)]
