"""The next event after a moment, where one key may have any number of rows.

All moments and events are range-sorted together, so that a frequent key is spread
over many tasks.  Each task looks ahead among its own rows; what lies beyond its
last row is carried over from the tasks behind it, of which each passes on two
events per key and no more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize


def next_two_events(moments: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Add ``upcoming`` to ``moments``: an array of the next event or two after ``at``, and maybe later ones.

    ``moments`` has ``key, at`` and other columns, ``events`` has ``key, at, id``.
    Only later events count, not those at the same instant.  Each is a struct
    ``(at, id)``; the earliest comes first.  A moment without ``at`` has none.
    """
    own = [c for c in moments.columns if c not in (key, "at")]
    line = moments.select(key, "at", F.struct(*own).alias("moment"), F.lit(None).cast("struct<at:timestamp_ntz,id:string>").alias("event")) \
        .unionByName(events.select(key, "at", F.struct("at", "id").cast("struct<at:timestamp_ntz,id:string>").alias("event")), allowMissingColumns=True)
    is_moment, tie = F.col("event").isNull(), F.xxhash64("moment", "event")
    # Of rows at one instant, events come first, so that moments see only what lies behind them.
    placed = materialize(line.repartitionByRange(key, "at", is_moment, tie).withColumn("part", F.spark_partition_id()), "next-events")

    behind = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    back = Window.partitionBy("part", key).orderBy(F.col("at").desc(), is_moment.desc(), tie.desc())
    looked = placed.withColumn("later", F.last("event", ignorenulls=True).over(behind(back)))
    pair = F.when(~is_moment, F.struct(F.col("event").alias("first"), F.col("later").alias("second")))
    looked = looked.withColumn("pair", pair).withColumn("next", F.last("pair", ignorenulls=True).over(behind(back)))

    # One row for each key and task: its first two events, completed by and then carried to the tasks before it.
    heads = looked.where(~is_moment).groupBy("part", key).agg(F.min_by("pair", F.struct("at", tie.alias("tie"))).alias("head"))
    borders = placed.select("part", key).distinct().join(heads, ["part", key], "left")
    across = behind(Window.partitionBy(key).orderBy(F.col("part").desc()))
    after = F.last("head.first", ignorenulls=True).over(across)
    borders = borders.withColumn("whole", F.when(F.col("head").isNotNull(), F.struct(
        F.col("head.first").alias("first"), F.coalesce("head.second", after).alias("second"))))
    borders = borders.select("part", key, F.last("whole", ignorenulls=True).over(across).alias("beyond"))
    found = F.array_compact(F.array("next.first", "next.second", "beyond.first", "beyond.second"))
    return looked.where(is_moment).join(borders, ["part", key]).select(
        key, "at", "moment.*", F.when(F.col("at").isNotNull(), found).otherwise(F.array().cast("array<struct<at:timestamp_ntz,id:string>>")).alias("upcoming"))
