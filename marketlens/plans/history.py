"""Every state an order had in successive loads, with the time it was valid.

The raw table shows only an order's latest state.  Each load is compared with the
newest version known of every order, and only what changed is appended.  When a
version ended is not stored but read off its successor, so nothing stored ever
changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.plans.storage import GrowingTable

TRACKED = ("order_status", "approved_at", "delivered_to_carrier_at", "delivered_to_customer_at")
STORED = ("order_id", "version", *TRACKED, "valid_from")


class OrderHistory:
    """The version history of orders, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.table = spark, GrowingTable(spark, root)

    def apply(self, orders: DataFrame, loaded_at: dt.datetime) -> bool:
        """Record what changed in a load of staged orders; False, and nothing happens, if that load was applied before.

        Loads are applied in the order of their times; an unknown one that is older
        than the newest raises an error.  Of rows that share an ``order_id`` the one
        with the smallest values counts.
        """
        name = loaded_at.isoformat(timespec="microseconds")
        newest = self.table.ledger().agg(F.max("name")).first()[0]
        if newest is not None and name <= newest:
            if self.table.has(name):
                return False
            raise ValueError(f"load {name} is older than {newest}, the newest one applied")
        state = orders.groupBy("order_id").agg(F.min(F.struct(*TRACKED)).alias("state"))
        if newest is not None:
            versions = self.table.read(STORED).groupBy("order_id").agg(F.max(F.struct("version", *TRACKED)).alias("known"))
            state = state.join(versions, "order_id", "left")
        else:
            state = state.withColumn("known", F.lit(None).cast(f"struct<version:int,{','.join(f'{c}:string' for c in TRACKED)}>"))
        same = [F.col(f"state.{c}").eqNullSafe(F.col(f"known.{c}")) for c in TRACKED]
        changed = F.col("known").isNull() | ~(same[0] & same[1] & same[2] & same[3])
        return self.table.append(name, state.where(changed).select(
            "order_id", (F.coalesce("known.version", F.lit(0)) + 1).alias("version"), "state.*",
            F.lit(loaded_at).cast("timestamp_ntz").alias("valid_from")))

    def versions(self) -> DataFrame:
        """One row per version: ``order_id, version``, its values, ``valid_from``, and ``valid_to``, NULL for the newest."""
        following = Window.partitionBy("order_id").orderBy("version")  # as many rows as an order has versions
        return self.table.read(STORED).withColumn("valid_to", F.lead("valid_from").over(following))
