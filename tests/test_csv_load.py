"""Raw CSV exports load exactly: text, NULL versus empty, repeats, and the header check."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fixture import raw_frames
from marketlens.plans.storage import store_table
from marketlens.sources.csv_load import CSV_WRITE_OPTIONS, csv_path, latest_raw_load, load_raw_csv, raw_csv_load
from marketlens.sources.schemas import RAW_COLUMNS, RAW_TABLES
from marketlens.sources.tables import RawTables


def export(spark, folder, frames):
    for t, df in frames.items():
        df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(csv_path(folder, t))


def multiset(df):
    return sorted(tuple("\0NULL" if v is None else v for v in r) for r in df.collect())


def test_round_trip_is_exact(spark, scratch):
    frames = raw_frames(spark)
    # Made-up review text with the awkward cases: surrounding spaces, emoji, quotes, commas and newlines.
    tricky = spark.createDataFrame(
        [("r7", "o1", "4", "  padded  ", "emoji 😀, \"quoted\"\r\nsecond line", "2018-01-06 00:00:00", None),
         ("r7", "o1", "4", "  padded  ", "emoji 😀, \"quoted\"\r\nsecond line", "2018-01-06 00:00:00", None)],
        frames["order_reviews"].schema)
    frames["order_reviews"] = frames["order_reviews"].unionByName(tricky)
    export(spark, scratch + "/exports", frames)
    counts = {r.table_name: r.rows for r in raw_csv_load(spark, scratch + "/exports", scratch + "/raw").collect()}
    assert counts == {t: frames[t].count() for t in RAW_TABLES}
    raw = RawTables(spark, latest_raw_load(spark, scratch + "/raw"))
    for t in RAW_TABLES:
        assert multiset(raw[t]) == multiset(frames[t]), t


def test_rerun_replaces_instead_of_appending(spark, scratch):
    frames = raw_frames(spark)
    export(spark, scratch + "/exports", frames)
    raw_csv_load(spark, scratch + "/exports", scratch + "/raw").collect()
    first = latest_raw_load(spark, scratch + "/raw")
    counts = {r.table_name: r.rows for r in raw_csv_load(spark, scratch + "/exports", scratch + "/raw").collect()}
    second = latest_raw_load(spark, scratch + "/raw")
    assert counts["market_orders"] == 5 and second != first
    assert RawTables(spark, second)["market_orders"].count() == 5


def test_header_mismatch_fails(spark, scratch):
    frames = raw_frames(spark)
    frames["sellers"].withColumnRenamed("seller_city", "city").write.options(**CSV_WRITE_OPTIONS).csv(scratch + "/bad")
    with pytest.raises(Exception):
        load_raw_csv(spark, scratch + "/bad", "sellers").collect()


def test_stored_ids_take_little_more_than_half_their_text(spark, scratch):
    n, hex_id = 20_000, lambda salt: F.md5(F.concat(F.lit(salt), F.col("id").cast("string")))  # ids made up for the test
    rows = spark.range(n).select(hex_id("a").alias("customer_id"), hex_id("b").alias("customer_unique_id"),
                                 *(F.lit("x").alias(c) for c in RAW_COLUMNS["customers"][2:]))
    rows.write.options(**CSV_WRITE_OPTIONS).csv(csv_path(scratch + "/exports", "customers"))
    raw_csv_load(spark, scratch + "/exports", scratch + "/raw", ["customers"])
    store_table(rows, scratch + "/mart")
    for folder in ("raw", "mart"):
        stored = sum(p.stat().st_size for p in Path(scratch, folder).rglob("*.parquet") if p.is_file())
        assert 0 < stored < 0.7 * n * 64
