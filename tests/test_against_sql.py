"""Every exactly-defined job agrees with its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same_rows, duck_connection
from marketlens.operators.sql import reference_sql
from marketlens.plans import jobs

EXACT = [
    "stg_orders", "stg_customers", "stg_order_items", "stg_order_payments", "stg_order_reviews", "stg_products",
    "stg_sellers", "stg_geolocation", "stg_product_category_translations", "payment_type_mix",
    "order_status_funnel", "weekday_hour_orders", "review_response_times", "review_comment_coverage",
    "seller_shipping_compliance", "check_unique", "check_not_null", "check_accepted_values", "scan_source",
    "referential_integrity_report", "source_freshness", "zip_centroids", "order_distance", "review_backlog_daily",
]


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("name", EXACT)
def test_job_matches_reference_sql(spark, sf001, duck, name):
    df = getattr(jobs, name)(spark, sf001)
    rel = 1e-9 if name != "order_distance" else 1e-12
    assert_same_rows(df, duck, reference_sql(name), rel=rel)


@pytest.mark.parametrize("name", ["review_comment_coverage", "payment_type_mix", "order_status_funnel",
                                  "referential_integrity_report"])
def test_odd_rows(spark, data_root, name):
    """The copy with NULLs, repeated rows and repeated keys gives the same answers as SQL."""
    odd = os.path.join(data_root, "odd") if os.path.isdir(os.path.join(data_root, "odd")) else None
    if odd is None:
        pytest.skip("no odd copy of the tables")
    assert_same_rows(getattr(jobs, name)(spark, odd), duck_connection(odd), reference_sql(name))
