"""Physical plans have the shape that scales: pushed filters, pruned columns, shared partitioning,
no cartesian products and no windows over keys that can be very large groups."""

from __future__ import annotations

import re

import pytest

from marketlens.plans import jobs
from marketlens.plans.models import Models


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_status_filter_and_columns_reach_the_scan(spark, sf001):
    p = plan(jobs.monthly_state_revenue(spark, sf001))
    assert "EqualTo(order_status,delivered)" in p
    # The payment scan reads only the two columns it needs.
    assert "ReadSchema: struct<order_id:string,payment_value:string>" in p


def test_order_keyed_joins_share_one_partitioning(spark, sf001, no_broadcast):
    p = plan(Models(spark, sf001).fct_orders)
    by_order = re.findall(r"Exchange hashpartitioning\(order_id#\d+", p)
    # Orders (after the customer join), item totals and payment totals: one exchange each.
    assert len(by_order) == 3, p


def test_person_address_is_a_partial_aggregate_not_a_window(spark, sf001):
    p = plan(Models(spark, sf001).dim_customers)
    assert "Window" not in p
    assert "partial_min" in p


@pytest.mark.parametrize("name", [
    "order_distance", "seller_scorecard", "state_delivery_matrix", "category_pair_copurchase",
    "customer_cohort_retention", "referential_integrity_report", "approx_frequent_products",
    "quality_report", "seller_delivery_distance_bands",
])
def test_no_cartesian_products(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


@pytest.mark.parametrize("name", ["repeat_purchase_gaps", "customer_cohort_retention", "customer_rfm_scores"])
def test_no_window_over_a_person(spark, sf001, name):
    # A person can hold a large share of all orders; no window may gather one person's rows.
    p = plan(getattr(jobs, name)(spark, sf001))
    windows = [line for line in p.splitlines() if "Window [" in line]
    assert not any("customer_unique_id" in w.split("windowspecdefinition")[-1] for w in windows), windows


@pytest.mark.parametrize("name", ["repeat_purchase_propensity", "delivery_time_model"])
def test_models_score_features_that_were_stored_once(spark, sf0001, name):
    assert "Join" not in plan(getattr(jobs, name)(spark, sf0001))


def test_cube_moves_no_multiplied_rows(spark, sf0001):
    assert "Expand" not in plan(jobs.sales_cube(spark, sf0001))
