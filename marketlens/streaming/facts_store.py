"""The order fact table, kept current by numbered batches of raw rows.

Orders, buyer records, items and payments may arrive in any order, long after
the rows they refer to.  The store holds one row per order with the totals so far,
partitioned by purchase month.  What a batch says about an order is
added to its stored row.  Only the orders of the batch are written anew, as a
new part of their months, beside the rows that they replace; so a batch costs what
it holds, and not what the history holds.  A month of many parts is joined into one again.
Totals whose order has not arrived wait in a partition of their own, and buyer records
without an order in a small table.

Each attempt at a batch writes new folders, and last its manifest, which names
the parts of every month and the batches applied so far.  Readers follow the newest
manifest.  An attempt that died has none, and the batch is simply applied again.
Replaced rows and abandoned attempts are left for a retention job.

    <root>/orders/part=<part>/month=<month>/      orders in their latest version at that time
    <root>/replaced/part=<part>/month=<month>/    the rows of earlier parts that they replace
    <root>/batches/<part>/                        stored orders near the batch, buyer records, monthly sums, manifest
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.marks import marked_rows
from marketlens.operators import analyses, intermediate, marts, staging
from marketlens.plans.storage import child_names, path_exists
from marketlens.session import checkpoint_root
from marketlens.sources.schemas import RAW_COLUMNS

ORDER_TABLES = ("market_orders", "customers", "order_items", "order_payments")
#: The raw columns that order facts are made of.
COLUMNS_READ = {
    "market_orders": RAW_COLUMNS["market_orders"],
    "customers": ("customer_id", "customer_unique_id", "customer_city", "customer_state"),
    "order_items": ("order_id", "order_item_id", "price", "freight_value"),
    "order_payments": ("order_id", "payment_sequential", "payment_value"),
}
HEADER = ("customer_id string, order_status string, ordered_at timestamp_ntz, approved_at timestamp_ntz, "
          "delivered_to_carrier_at timestamp_ntz, delivered_to_customer_at timestamp_ntz, estimated_delivery_at timestamp_ntz")
BUYER = "customer_unique_id string, customer_city string, customer_state string"
TOTALS = {"total_items": "bigint", "total_items_price": "decimal(28,2)", "total_freight_value": "decimal(28,2)",
          "total_payment_value": "decimal(28,2)", "total_payment_installments": "bigint"}


def _struct(columns: str) -> str:
    return f"struct<{columns.replace(' ', ':').replace(',:', ',')}>"


#: ``header`` is NULL until the order itself arrives, ``buyer`` until its buyer record does.
STORED = f"order_id string, header {_struct(HEADER)}, buyer {_struct(BUYER)}, " + ", ".join(f"{c} {t}" for c, t in TOTALS.items())
RECORDS = f"customer_id string, buyer {_struct(BUYER)}"
REPLACED = "order_id string, was string"  # ``was`` is the part that holds the replaced row
MANIFEST = "applied array<struct<first:bigint,last:bigint>>, months map<string,array<string>>, replaced map<string,array<string>>"
WAITING = "waiting"  # the partition of totals without an order
UNDATED = "undated"
MOST_PARTS = 16  # a month of this many parts is written as one by the next batch


@dataclass
class Commit:
    """What the newest manifest says: its folder, runs of applied batches, and the parts of each month and of its replaced rows."""

    folder: str | None = None
    applied: list[tuple[int, int]] = field(default_factory=list)
    months: dict[str, list[str]] = field(default_factory=dict)
    replaced: dict[str, list[str]] = field(default_factory=dict)

    def has(self, batch_id: int) -> bool:
        return any(first <= batch_id <= last for first, last in self.applied)

    def with_batch(self, batch_id: int) -> list[tuple[int, int]]:
        if self.applied and self.applied[-1][1] == batch_id - 1:
            return [*self.applied[:-1], (self.applied[-1][0], batch_id)]
        return [*self.applied, (batch_id, batch_id)]


def _month(ordered_at: Column) -> Column:
    return F.coalesce(F.substring(ordered_at.cast("string"), 1, 7), F.lit(UNDATED))


def _partition() -> Column:
    return F.when(F.col("header").isNull(), F.lit(WAITING)).otherwise(_month(F.col("header.ordered_at")))


def _one_per_order(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Each order with ``changes`` as one row: what is known of it, and the sum of its totals."""
    rows = stored.withColumn("changed", F.lit(False)).unionByName(changes.withColumn("changed", F.lit(True)))
    return rows.groupBy("order_id").agg(
        F.max("header").alias("header"), F.max("buyer").alias("buyer"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in TOTALS.items()],
        F.bool_or("changed").alias("changed")).where("changed").drop("changed")


class OrderFactsStore:
    """Stored ``fct_orders`` kept current by :meth:`apply_batch`; one job at a time may write to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        checkpoint_root(spark)

    def _newest(self) -> Commit:
        names = [n for n in child_names(self.spark, f"{self.root}/batches") if n.startswith("batch-")]
        for name in sorted(names, key=lambda n: int(n.split("-")[1]), reverse=True):
            folder = f"{self.root}/batches/{name}"
            if path_exists(self.spark, f"{folder}/manifest/_SUCCESS"):
                row = self.spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").first()
                return Commit(folder, [tuple(r) for r in row.applied], dict(row.months), dict(row.replaced))
        return Commit()

    def claim(self, stream: str) -> None:
        """Tie the store to one stream, named by its checkpoint folder.

        Batches are known by number, and another stream would number its own from 0
        again: they would be taken for batches already applied.
        """
        path = f"{self.root}/stream"
        if path_exists(self.spark, f"{path}/_SUCCESS"):
            owner = self.spark.read.parquet(path).first()["checkpoint"]
            if owner != stream:
                raise ValueError(f"the store belongs to the stream with checkpoint {owner}")
        elif self._newest().folder:
            raise ValueError("the store holds batches that no stream applied")
        else:
            self.spark.createDataFrame([(stream,)], "checkpoint string").write.mode("overwrite").parquet(path)

    def is_committed(self, batch_id: int) -> bool:
        return self._newest().has(batch_id)

    # --- reads ----------------------------------------------------------------------------
    def _read(self, schema: str, *folders: str) -> DataFrame:
        if folders:
            return self.spark.read.schema(schema).parquet(*folders)
        # Known to be empty when a query is planned, so that whatever reads it costs nothing.
        return self.spark.range(1).where(F.lit(False)).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)])

    def _parts(self, kind: str, schema: str, by_month: Mapping[str, list[str]]) -> DataFrame:
        """Rows of these parts of months, with their ``part`` and ``month``."""
        schema = f"{schema}, part string, month string"
        live = [f"{month}/{part}" for month, parts in by_month.items() for part in parts]
        if not live:
            return self._read(schema)
        folder = f"{self.root}/{kind}"
        paths = sorted({f"{folder}/part={part}" for parts in by_month.values() for part in parts})
        return self.spark.read.schema(schema).option("basePath", folder).parquet(*paths).where(F.concat_ws("/", "month", "part").isin(live))

    def _orders(self, commit: Commit, months, keys: Mapping[str, DataFrame] | None = None) -> DataFrame:
        """The stored orders of some months; given ``keys``, those with one of these ids and a few others."""
        of = lambda by_month: {m: parts for m, parts in by_month.items() if m in months}
        rows = self._parts("orders", STORED, of(commit.months))
        if keys is not None and commit.months:
            rows = marked_rows(rows, keys)
        if not any(of(commit.replaced).values()):
            return rows
        replaced = self._parts("replaced", REPLACED, of(commit.replaced)).select("order_id", F.col("was").alias("part"))
        return rows.join(replaced, ["order_id", "part"], "left_anti").select(rows.columns)

    def facts(self) -> DataFrame:
        """The current fact table, with fct_orders' columns and types."""
        newest = self._newest()
        if not newest.folder:
            raise FileNotFoundError(f"no committed batch under {self.root} yet")
        return self._facts(self._orders(newest, newest.months.keys() - {WAITING}))

    def _facts(self, orders: DataFrame) -> DataFrame:
        return marts.fct_orders(orders.where(F.col("header").isNotNull()).select("order_id", "header.*", "buyer.*", *TOTALS))

    def _monthly_sums(self, commit: Commit) -> DataFrame:
        if commit.folder:  # one row per month and state
            return self.spark.read.parquet(f"{commit.folder}/monthly")
        return analyses.monthly_state_sums(analyses.monthly_state_contributions(self._facts(self._read(STORED))))

    def monthly_state_revenue(self) -> DataFrame:
        """The monthly delivered-revenue report as of the latest committed batch."""
        return analyses.monthly_state_report(self._monthly_sums(self._newest()))

    # --- writes ---------------------------------------------------------------------------
    def _changes(self, batch: Mapping[str, DataFrame], stored: DataFrame, records: DataFrame, arrived: DataFrame) -> DataFrame:
        """Rows of what the batch says about its orders, to be added to the stored ones.

        ``records`` are buyer records without an order so far, ``arrived`` those of this batch among them.
        """
        raw = lambda t: batch[t] if t in batch else self._read(", ".join(f"{c} string" for c in RAW_COLUMNS[t]))
        orders = staging.stg_orders(raw("market_orders")).select("order_id", F.struct(*(c.split()[0] for c in HEADER.split(", "))).alias("header"))
        # A new order's buyer is among the records, or known from another order of the same record.
        new = orders.select(F.col("header.customer_id").alias("customer_id")).distinct()
        known = stored.where(F.col("buyer").isNotNull()).select(F.col("header.customer_id").alias("customer_id"), "buyer").join(new, "customer_id", "left_semi")
        buyers = records.unionByName(known).groupBy("customer_id").agg(F.max("buyer").alias("buyer"))
        orders = orders.withColumn("customer_id", F.col("header.customer_id")).join(buyers, "customer_id", "left").drop("customer_id")
        without = stored.where(F.col("buyer").isNull() & F.col("header").isNotNull()).select("order_id", F.col("header.customer_id").alias("customer_id"))
        found = without.join(arrived, "customer_id").select("order_id", "buyer")
        rows = self._read(STORED)
        for part in (orders, found, intermediate.item_totals(staging.stg_order_items(raw("order_items"))),
                     intermediate.payment_totals(staging.stg_order_payments(raw("order_payments")))):
            rows = rows.unionByName(part, allowMissingColumns=True)
        return rows.where(F.col("order_id").isNotNull())

    def apply_batch(self, batch: Mapping[str, DataFrame], batch_id: int) -> None:
        """Merge one batch of raw rows (any subset of the four tables) by order_id.

        A batch that was applied already changes nothing; one older than the newest that was not is refused.
        """
        last = self._newest()
        if last.has(batch_id):
            return
        if last.applied and batch_id < last.applied[-1][1]:
            raise ValueError(f"batch {batch_id} comes after batch {last.applied[-1][1]} was applied; batches must come in order")
        part = f"batch-{batch_id}-{uuid.uuid4().hex[:12]}"
        folder = f"{self.root}/batches/{part}"

        def stored(df: DataFrame, name: str, schema: str) -> DataFrame:
            df.write.parquet(f"{folder}/{name}")
            return self._read(schema, f"{folder}/{name}")

        def by_month(df: DataFrame, kind: str) -> list[str]:
            path = f"{self.root}/{kind}/part={part}"
            df.hint("rebalance", "month").write.partitionBy("month").parquet(path)
            return [n.split("=", 1)[1] for n in child_names(self.spark, path) if n.startswith("month=")]

        arrived = self._read(RECORDS)
        if "customers" in batch:
            arrived = staging.stg_customers(batch["customers"]).select("customer_id", F.struct(
                "customer_unique_id", F.col("city").alias("customer_city"), F.col("state").alias("customer_state")).alias("buyer"))
        records = arrived.unionByName(self._read(RECORDS, *([f"{last.folder}/buyers"] if last.folder else [])))
        ids = lambda key, *tables: reduce(DataFrame.unionByName, [batch[t].select(key) for t in tables if t in batch], self._read(f"{key} string"))
        near = stored(self._orders(last, last.months, {
            "order_id": ids("order_id", "market_orders", "order_items", "order_payments"),
            "header.customer_id": ids("customer_id", "market_orders", "customers")}), "near", f"{STORED}, part string, month string")
        full = {m for m, parts in last.months.items() if len(parts) >= MOST_PARTS}
        whole = self._orders(last, full).drop("part", "month")  # all orders of these months are written anew
        near_others = near.where(~F.col("month").isin(sorted(full)))
        changes = self._changes(batch, near, records, arrived).unionByName(whole)
        written = by_month(_one_per_order(near_others.drop("part", "month"), changes).withColumn("month", _partition()), "orders")
        now = self._parts("orders", STORED, {m: [part] for m in written})
        old = near_others.join(now.select("order_id"), "order_id", "left_semi").withColumnRenamed("part", "was")
        replaced = by_month(old, "replaced")

        with_buyer = now.select("header", "buyer").unionByName(near.select("header", "buyer")).where(F.col("buyer").isNotNull())
        records.join(with_buyer.select(F.col("header.customer_id").alias("customer_id")), "customer_id", "left_anti").write.parquet(f"{folder}/buyers")
        before = self._parts("replaced", STORED, {m: [part] for m in replaced}).drop("part", "month").unionByName(whole)
        sums = [analyses.monthly_state_contributions(self._facts(rows), sign) for rows, sign in ((now, 1), (before, -1))]
        analyses.monthly_state_sums(reduce(DataFrame.unionByName, sums, self._monthly_sums(last))).write.parquet(f"{folder}/monthly")

        def extended(parts: Mapping[str, list[str]], added: list[str]) -> dict[str, list[str]]:
            kept = {m: p for m, p in parts.items() if m not in full}
            return {**kept, **{m: [*kept.get(m, []), part] for m in added}}

        self.spark.createDataFrame([(last.with_batch(batch_id), extended(last.months, written), extended(last.replaced, replaced))], MANIFEST) \
            .coalesce(1).write.parquet(f"{folder}/manifest")
