"""Results do not depend on input row order or on the number of partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from marketlens.operators import analyses, customers, graph, sellers
from marketlens.plans.models import Models
from marketlens.sources.schemas import RAW_TABLES
from marketlens.sources.tables import RawTables


def shuffled_raw(spark, location, parts):
    raw = RawTables(spark, location)
    return {t: raw[t].repartition(parts).orderBy(F.rand(seed=parts)) for t in RAW_TABLES}


def results(spark, raw):
    m = Models(spark, raw=raw)
    return {
        "fct_orders": m.fct_orders,
        "dim_customers": m.dim_customers,
        "monthly_state_revenue": analyses.monthly_state_revenue(m.fct_orders),
        "repeat_purchase_gaps": customers.repeat_purchase_gaps(m.int_orders_enriched),
        "customer_rfm_scores": customers.customer_rfm_scores(m.dim_customers, "2018-09-07 00:00:00"),
        "seller_revenue_pareto": sellers.seller_revenue_pareto(m.dim_sellers),
        "components": graph.product_copurchase_components(m.stg_products, m.stg_order_items),
    }


@pytest.mark.parametrize("parts", [3, 11])
def test_same_results_under_other_partitionings(spark, sf0001, parts):
    base = {k: sorted(spark_rows(v), key=str) for k, v in results(spark, RawTables(spark, sf0001)).items()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        other = {k: sorted(spark_rows(v), key=str) for k, v in results(spark, shuffled_raw(spark, sf0001, parts)).items()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for k in base:
        assert other[k] == base[k], k
