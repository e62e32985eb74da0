"""Cases that must fail loudly, or keep every row, instead of losing data in silence."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixture import raw_frames
from marketlens.functions.numeric import rounded_mean_of_micros
from marketlens.functions.time import wall_clock
from marketlens.operators.learning import category_demand_forecast, customer_segments_kmeans
from marketlens.sources.csv_load import raw_csv_load
from marketlens.streaming.facts_store import OrderFactsStore


def test_batches_out_of_order_and_foreign_streams_are_refused(spark, scratch):
    orders = {"market_orders": raw_frames(spark)["market_orders"]}
    store = OrderFactsStore(spark, scratch)
    store.claim("first")
    store.apply_batch(orders, 0)
    store.apply_batch(orders, 2)
    with pytest.raises(ValueError, match="in order"):
        store.apply_batch(orders, 1)
    store.claim("first")
    with pytest.raises(ValueError, match="belongs"):
        store.claim("second")


def test_segments_hold_every_person(spark):
    rows = [(f"p{i}", float(i % 7), float(i % 5), None if i % 9 == 0 else i / 10) for i in range(90)]
    found = customer_segments_kmeans(spark.createDataFrame(rows, "customer_unique_id string, x1 double, x2 double, x3 double")).collect()
    assert {r.customer_unique_id for r in found} == {r[0] for r in rows}
    groups = {s: [r for r in found if r.segment == s] for s in range(5)}
    known = lambda values: [v for v in values if v is not None]
    centre = {s: [sum(known(r[x] for r in g)) / len(known(r[x] for r in g)) for x in ("x1", "x2", "x3")] for s, g in groups.items()}
    far = lambda r, s: sum((r[x] - c) ** 2 for x, c in zip(("x1", "x2", "x3"), centre[s]) if r[x] is not None)
    assert all(far(r, r.segment) <= min(far(r, s) for s in groups) + 1e-9 for r in found)


def test_forecast_keeps_categories_that_stopped_selling(spark):
    weekly = spark.createDataFrame([("toys", dt.date(2018, 8, 20), 26), ("fax", dt.date(2017, 1, 2), 9)],
                                   "category_name_english string, week_start date, units bigint")
    found = category_demand_forecast(weekly, dt.date(2018, 8, 20)).where("category_name_english = 'fax'").collect()
    assert [r.forecast_units for r in found] == [0.0] * 8


def test_mean_just_below_half_a_cent_rounds_down(spark):
    day = 86_400_000_000
    row = spark.createDataFrame([(10_000 * day // 200 - 1, 10_000)], "total bigint, n bigint")
    assert row.select(rounded_mean_of_micros(F.col("total"), F.col("n"), day)).first()[0] == 0.0


def test_given_times_do_not_move_between_time_zones(spark):
    shown = spark.range(1).select(wall_clock(dt.datetime(2018, 9, 7, 1, 2, 3)).cast("string")).first()[0]
    assert shown == "2018-09-07 01:02:03"


@pytest.mark.parametrize("text", ["SELLER_ID,seller_zip_code_prefix,seller_city,seller_state\na,1,b,c\n", ""])
def test_wrong_or_missing_headers_are_refused(spark, scratch, text):
    with open(f"{scratch}/sellers.csv", "w") as f:
        f.write(text)
    with pytest.raises(Exception):
        raw_csv_load(spark, scratch, scratch + "/raw", tables=["sellers"])
