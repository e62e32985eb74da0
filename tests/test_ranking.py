"""Global numbering and quintile runs match a single-window numbering."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.functions.ranking import global_positions, run_number


def test_positions_match_row_number(spark):
    # Heavy ties on the first key, broken by the unique second key.
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("k"), F.col("id").cast("string").alias("id"))
    order = [F.col("k").desc(), F.col("id").asc()]
    got = {r.id: r.position for r in global_positions(df, order, partitions=5).collect()}
    want = {r.id: r.rn for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert got == want


def test_runs_are_ntile(spark):
    for total in (1, 4, 5, 7, 23):
        df = spark.range(1, total + 1).select(F.col("id").alias("p"))
        got = [r.s for r in df.select(run_number(F.col("p"), F.lit(total), 5).alias("s")).orderBy("p").collect()]
        want = [r.s for r in df.select(F.ntile(5).over(Window.orderBy("p")).alias("s")).orderBy("p").collect()]
        assert got == want, total
