"""Views that stay current, files landed exactly once, and rows set aside because they cannot be typed."""

from __future__ import annotations

import pytest

from fixture import raw_frames, raw_rows, write_location
from helpers import spark_rows
from marketlens.operators import quarantine
from marketlens.plans import build, views
from marketlens.plans.models import INTERMEDIATE_NAMES, MART_NAMES, STAGING_NAMES, Models
from marketlens.plans.storage import GrowingTable, read_latest
from marketlens.sources import landing
from marketlens.sources.csv_load import CSV_WRITE_OPTIONS
from marketlens.sources.schemas import RAW_COLUMNS, RAW_TABLES


def rows(df):
    return sorted(spark_rows(df), key=str)


def assert_views_equal(session, names, models):
    assert set(names) == {*STAGING_NAMES, *INTERMEDIATE_NAMES}
    for model, name in names.items():
        expected = models.model(model)
        assert session.table(name).dtypes == expected.dtypes, model
        assert rows(session.table(name)) == rows(expected), model


def test_views_show_rows_that_arrive_later_to_every_session(spark, scratch):
    write_location(spark, scratch)
    names = views.publish(spark, views.stored_source(scratch))
    reader = spark.newSession()
    assert_views_equal(reader, names, Models(spark, scratch))
    later = raw_rows()
    later["market_orders"] = [("o9", "c6", "delivered", *["2018-04-01 00:00:00"] * 4, None)]
    for table, df in raw_frames(spark, later).items():
        df.write.mode("append").parquet(f"{scratch}/{table}.parquet")
    assert_views_equal(reader, names, Models(spark, scratch))
    assert reader.table(names["int_orders_enriched"]).where("order_id = 'o9'").count() > 0


def test_views_equal_the_models_on_the_odd_rows_of_a_large_table(spark, sf0001):
    names = views.publish(spark, views.stored_source(sf0001))
    models = Models(spark, sf0001)
    for model in INTERMEDIATE_NAMES:
        assert spark.table(names[model]).exceptAll(models.model(model)).isEmpty(), model


def export(spark, path, table, data, columns=None):
    df = spark.createDataFrame(data, ", ".join(f"{c} string" for c in columns or RAW_COLUMNS[table]))
    df.write.options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def test_each_file_lands_once(spark, scratch):
    all_rows = raw_rows()
    for table in RAW_TABLES:
        assert landing.land_file(spark, scratch, table, export(spark, f"{scratch}/in/{table}-1.csv", table, all_rows[table][:1]))
    names = views.publish(spark, landing.landed_source(spark, scratch))
    reader = spark.newSession()
    for table in RAW_TABLES:
        if all_rows[table][1:]:
            # The last row comes twice in the file, and both stay.
            path = export(spark, f"{scratch}/in/{table}-2.csv", table, all_rows[table][1:] + all_rows[table][-1:])
            assert landing.land_file(spark, scratch, table, path)
            assert not landing.land_file(spark, scratch, table, path)
    twice = {t: r + r[-1:] if r[1:] else r for t, r in all_rows.items()}
    assert_views_equal(reader, names, Models(spark, raw=raw_frames(spark, twice)))
    assert landing.landed_table(spark, scratch, "sellers").ledger().count() == 2


def test_files_with_another_header_are_refused_whole(spark, scratch):
    good = export(spark, f"{scratch}/in/a.csv", "sellers", [("s1", "1", "x", "SP")])
    assert landing.land_file(spark, scratch, "sellers", good)
    columns = RAW_COLUMNS["sellers"]
    for i, wrong in enumerate((columns[::-1], [c.upper() for c in columns], columns[:3])):
        path = export(spark, f"{scratch}/in/wrong{i}.csv", "sellers", [("s2", "2", "y", "RJ")[:len(wrong)]], wrong)
        with pytest.raises(Exception, match="(?i)header"):
            landing.land_file(spark, scratch, "sellers", path)
    assert rows(landing.read_landed(spark, scratch, "sellers")) == [("s1", "1", "x", "SP")]


def test_a_stop_before_the_ledger_and_two_runs_at_once_leave_one_copy(spark, scratch):
    path = export(spark, f"{scratch}/in/a.csv", "sellers", [("s1", "1", "x", "SP")])
    half = spark.createDataFrame([("s1", "1", "x", "SP")], ", ".join(f"{c} string" for c in RAW_COLUMNS["sellers"]))
    half.write.parquet(f"{scratch}/sellers/rows/batch=a-stopped")
    assert landing.land_file(spark, scratch, "sellers", path)
    assert landing.read_landed(spark, scratch, "sellers").count() == 1
    spark.createDataFrame([("a.csv", "a-stopped", None)], GrowingTable.LEDGER).write.mode("append").parquet(f"{scratch}/sellers/ledger")
    assert landing.read_landed(spark, scratch, "sellers").count() == 1


# Made-up bad values, one table's row with two of them.
BAD = {
    "market_orders": ("o7", "c1", "delivered", "2018-02-30 00:00:00", None, None, None, "soon"),
    "order_items": ("o1", "4", "p1", "s1", "2018-01-03 00:00:00", "12,90", "1.00"),
    "order_payments": ("o1", "3", "voucher", "3.5", "7.00"),
    "geolocation": ("01001", "north", "-46.5", "alpha", "SP"),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_marts_are_built_without_the_rows_that_cannot_be_typed(spark, scratch, ansi):
    damaged = {t: r + [BAD[t]] * 2 if t in BAD else r for t, r in raw_rows().items()}
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        for _ in range(2):  # a rerun replaces marts and quarantine
            found = build.build_with_quarantine(spark, raw_frames(spark, damaged), scratch)
        assert sorted(map(tuple, found.collect())) == [
            ("geolocation", "geolocation_lat", 2), ("market_orders", "order_estimated_delivery_date", 2),
            ("market_orders", "order_purchase_timestamp", 2), ("order_items", "price", 2), ("order_payments", "payment_installments", 2)]
        with pytest.raises(ValueError, match="order_items.price"):
            build.require_typed(spark, raw_frames(spark, damaged))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    models = Models(spark, raw=raw_frames(spark))
    for name in MART_NAMES:
        assert rows(read_latest(spark, f"{scratch}/marts/{name}")) == rows(models.model(name)), name
    aside = read_latest(spark, f"{scratch}/quarantine/rows")
    assert aside.count() == 8 and {r.raw_row["price"] for r in aside.where("table_name = 'order_items'").collect()} == {"12,90"}


def test_clean_tables_have_nothing_to_set_aside(spark):
    raw = raw_frames(spark)
    build.require_typed(spark, raw)
    assert quarantine.bad_rows(raw, quarantine.typed_columns(spark)).isEmpty()
