"""Structured Streaming jobs over raw marketplace rows arriving as files.

Each raw table streams from its own folder of Parquet files (one file per
delivery), read in arrival order.  Every job keeps its progress in a
checkpoint under the shared checkpoint folder, so a job stopped at any point
resumes where it left off, without losing or repeating rows:

* aggregates whose groups are calendar buckets (hours, days) keep their
  running counts in Spark's state store and publish the complete result each
  micro-batch as a new version of a small table (a re-run micro-batch
  publishes the same rows again);
* alerts are a stateless filter written to a file sink, whose commit log makes
  every alert appear exactly once;
* the order fact table is upserted by order_id through
  :class:`~marketlens.streaming.facts_store.OrderFactsStore`, whose batch
  numbers are the micro-batch IDs, so a re-run micro-batch is applied once.

No watermark is set: rows may arrive weeks late and must still count, and the
state these jobs keep is bounded by the calendar, not by the row count.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numeric import MICROS_PER_DAY, elapsed_micros
from marketlens.functions.time import hour_start
from marketlens.operators import staging
from marketlens.sources.schemas import RAW_COLUMNS, raw_schema
from marketlens.plans.storage import latest_version, path_exists, store_table
from marketlens.streaming.facts_store import COLUMNS_READ, ORDER_TABLES, OrderFactsStore


def raw_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a stream of Parquet files dropped into ``folder``, all that wait at once unless told otherwise."""
    reader = spark.readStream.schema(raw_schema(table))
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


# State-store partitions of the calendar aggregates: their state is one row per hour or
# day and score, so a few partitions hold it at any data size.
STATE_PARTITIONS = 8


@contextmanager
def _shuffle_partitions(spark: SparkSession, n: int | None):
    """Start a query with ``n`` shuffle partitions (a stateful query keeps the number it
    started with across restarts), restoring the session setting afterwards."""
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _run(writer, available_now: bool, spark: SparkSession | None = None, state_partitions: int | None = None):
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    if spark is None:
        query = writer.trigger(**trigger).start()
    else:
        with _shuffle_partitions(spark, state_partitions):
            query = writer.trigger(**trigger).start()
    if available_now:
        query.awaitTermination()
    return query


def _publish_each_batch(path: str):
    """Each micro-batch's complete result becomes a new version of the table at ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        store_table(batch, path)
    return write


def review_scores_stream(spark: SparkSession, reviews_folder: str, sink: str, checkpoint: str,
                         available_now: bool = True, files_per_trigger: int | None = None,
                         state_partitions: int = STATE_PARTITIONS):
    """Running count of reviews per creation date and score."""
    reviews = staging.stg_order_reviews(raw_stream(spark, reviews_folder, "order_reviews", files_per_trigger))
    counts = reviews.groupBy(F.to_date(F.col("created_at")).alias("review_date"), "review_score").agg(
        F.count(F.lit(1)).alias("reviews"))
    writer = (counts.writeStream.outputMode("complete").foreachBatch(_publish_each_batch(sink))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now, spark, state_partitions)


def hourly_orders_stream(spark: SparkSession, orders_folder: str, sink: str, checkpoint: str,
                         available_now: bool = True, files_per_trigger: int | None = None,
                         state_partitions: int = STATE_PARTITIONS):
    """Running count of placed and canceled orders per wall-clock purchase hour."""
    orders = raw_stream(spark, orders_folder, "market_orders", files_per_trigger)
    ts = F.col("order_purchase_timestamp").cast("timestamp_ntz")
    counts = orders.where(ts.isNotNull()).groupBy(hour_start(ts).alias("order_hour")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("order_status") == "canceled", 1)).alias("canceled"),
    )
    writer = (counts.writeStream.outputMode("complete").foreachBatch(_publish_each_batch(sink))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now, spark, state_partitions)


def late_delivery_alerts_stream(spark: SparkSession, orders_folder: str, sink: str, checkpoint: str,
                                available_now: bool = True, files_per_trigger: int | None = None):
    """One alert per order delivered after its estimated date, appended to a file sink."""
    orders = staging.stg_orders(raw_stream(spark, orders_folder, "market_orders", files_per_trigger))
    late = orders.where(F.col("delivered_to_customer_at") > F.col("estimated_delivery_at")).select(
        "order_id", "customer_id", "estimated_delivery_at", "delivered_to_customer_at",
        (elapsed_micros(F.col("estimated_delivery_at"), F.col("delivered_to_customer_at"))
         / F.lit(float(MICROS_PER_DAY))).alias("days_late"),
    )
    writer = (late.writeStream.outputMode("append").format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def order_facts_stream(spark: SparkSession, folders: Mapping[str, str], store_root: str, checkpoint: str,
                       available_now: bool = True, files_per_trigger: int | None = None):
    """Keep the order fact table under ``store_root`` current from four raw streams.

    ``folders`` maps each of market_orders, customers, order_items and
    order_payments to the folder its files arrive in.  The four streams are
    unioned into one (each row tagged with its table) so every micro-batch is
    one consistent upsert.
    """
    store = OrderFactsStore(spark, store_root)
    store.claim(checkpoint)
    tagged = []
    for table in ORDER_TABLES:
        s = raw_stream(spark, folders[table], table, files_per_trigger)
        tagged.append(s.select(F.lit(table).alias("_table"),
                               *[F.col(c).alias(f"{table}__{c}") for c in COLUMNS_READ[table]]))
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.count()  # the scans of a first query run side by side, and each would read the files to fill the cache
            per_table = {
                t: batch.where(F.col("_table") == t).select(*[
                    (F.col(f"{t}__{c}") if c in COLUMNS_READ[t] else F.lit(None).cast("string")).alias(c) for c in RAW_COLUMNS[t]])
                for t in ORDER_TABLES
            }
            store.apply_batch(per_table, batch_id)
        finally:
            batch.unpersist()

    writer = union.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(writer, available_now), store


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A sink as a batch DataFrame: the newest published version, or the committed files of a
    file sink; empty with ``schema`` before the first write."""
    version = latest_version(spark, path)
    if version is not None:
        return spark.read.schema(schema).parquet(version)
    if path_exists(spark, f"{path}/_spark_metadata"):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def monthly_state_revenue_from(store: OrderFactsStore) -> DataFrame:
    """The monthly revenue report kept by the stream: running sums per month and state,
    those of a micro-batch's months made anew, rounded when read."""
    return store.monthly_state_revenue()
