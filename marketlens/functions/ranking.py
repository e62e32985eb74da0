"""Global ordering without funnelling rows through one task.

A window with ``orderBy`` but no ``partitionBy`` moves every row into a single
partition.  :func:`global_positions` instead range-partitions the rows on the
sort key (which also splits a very frequent key value across tasks), numbers
them inside each partition, and adds the row counts of all earlier partitions.
Only one small row per partition is ever combined in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketlens.session import checkpoint_root, materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in its low 33 bits


def global_positions(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique tie-breaker) so that
    the positions are deterministic.  The numbered rows are written to shared
    storage once, so both passes over them see the same numbering.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    numbered = ranged.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_mid"), _LOCAL_BITS).alias("_part"),
        (F.col("_mid") - F.shiftleft(F.shiftright(F.col("_mid"), _LOCAL_BITS), _LOCAL_BITS)).alias("_local"),
    ).drop("_mid")
    numbered = materialize(numbered, "positions")
    # One row per partition: the number of rows before it.  Bounded by the
    # partition count, so it is broadcast.
    offsets = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = offsets.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return numbered.join(F.broadcast(offsets), "_part").select(
        *[c for c in numbered.columns if c not in ("_part", "_local")],
        (F.col("_offset") + F.col("_local") + F.lit(1)).alias(name),
    )


def run_number(position: Column, total: Column, runs: int) -> Column:
    """Run (1..``runs``) of a 1-based position when ``total`` rows are cut into
    ``runs`` consecutive runs whose sizes differ by at most one, larger runs first."""
    q = F.floor(total / F.lit(runs))
    r = total - q * F.lit(runs)
    big = r * (q + F.lit(1))
    first_part = F.floor((position - F.lit(1)) / (q + F.lit(1))) + F.lit(1)
    second_part = r + F.floor((position - big - F.lit(1)) / q) + F.lit(1)
    return F.when(position <= big, first_part).otherwise(second_part).cast("int")
