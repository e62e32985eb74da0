"""Analyses and checks read the marts that an earlier build stored, and nothing else."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fixture import raw_rows, write_location
from helpers import spark_rows
from marketlens.plans import build, jobs


def test_stored_marts_serve_analyses_and_checks(spark, scratch):
    raw, marts = write_location(spark, scratch + "/raw"), scratch + "/stored"
    build.model_build_run(spark, raw, target=marts)
    report = jobs.monthly_state_revenue(spark, raw, stored=marts)
    files = report.inputFiles()
    assert files and all("/stored/marts/fct_orders/" in f for f in files)
    assert spark_rows(report) == spark_rows(jobs.monthly_state_revenue(spark, raw))
    checks = build.marts_quality_report(spark, raw, stored=marts)
    assert all("/stored/marts/" in f for f in checks.inputFiles()) and checks.count() > 0

    # Worked out by hand; orders o1 and o2 have a delivery date to compare, as has the canceled o4.
    found = {r.month: tuple(r)[1:] for r in jobs.dashboard_monthly_kpis(spark, raw, marts).collect()}
    assert found == {
        dt.datetime(2018, 1, 1): (2, 2, Decimal("55.00"), 0.0, 2, 1, 5.0),
        dt.datetime(2018, 2, 1): (2, 1, Decimal("18.00"), 1.0, 1, 3, 3.0),
        dt.datetime(2018, 3, 1): (1, 0, Decimal("0.00"), 0.0, 0, 0, None),
    }


def test_a_value_no_mart_reads_still_fails_the_build(spark, scratch):
    rows = raw_rows()
    rows["geolocation"].append(("01001", "north", "-46.5", "alpha", "SP"))  # made up: not a latitude
    with pytest.raises(Exception, match="geolocation.geolocation_lat"):
        build.model_build_run(spark, write_location(spark, scratch + "/raw", rows), target=scratch + "/stored")


def test_a_build_publishes_views_of_the_raw_tables(spark, scratch):
    raw = write_location(spark, scratch + "/raw")
    build.model_build_run(spark, raw, target=scratch + "/stored")
    assert all(f"{scratch}/raw/" in f for f in spark.table("int_orders_enriched").inputFiles())
