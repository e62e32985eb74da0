"""Checks on the raw tables themselves: dangling references and freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import MICROS_PER_HOUR, elapsed_micros

# (child table, child column, parent table, parent column) for every reference between raw tables.
REFERENCES = (
    ("market_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "market_orders", "order_id"),
    ("order_payments", "order_id", "market_orders", "order_id"),
    ("order_reviews", "order_id", "market_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
)


def orphans(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key has no equal parent key (exact match, repeats kept)."""
    keys = parent.select(F.col(parent_column).alias("_key")).where(F.col("_key").isNotNull())
    return child.select(F.col(child_column).alias("_key")).where(F.col("_key").isNotNull()).join(
        keys, "_key", "left_anti"
    )


def referential_integrity_report(raw) -> DataFrame:
    """One row per declared reference: orphan rows and distinct orphan values.

    ``raw`` maps raw table names to DataFrames.  Each reference is an anti-join,
    so only the unmatched keys leave the scan.
    """
    parts = []
    for child_t, child_c, parent_t, parent_c in REFERENCES:
        o = orphans(raw[child_t], child_c, raw[parent_t], parent_c)
        parts.append(o.agg(
            F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct("_key").alias("orphan_values"),
        ).select(
            F.lit(child_t).alias("child_table"), F.lit(child_c).alias("child_column"),
            F.lit(parent_t).alias("parent_table"), F.lit(parent_c).alias("parent_column"),
            "orphan_rows", "orphan_values",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_freshness(sources: dict[str, tuple[DataFrame, str]], as_of: str,
                     warn_after_hours: float, error_after_hours: float) -> DataFrame:
    """Latest timestamp, row count, age and status of each raw source.

    ``sources`` maps a source name to (raw table, timestamp column).  A source
    with no timestamp at all is an error.
    """
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    parts = []
    for name, (df, column) in sources.items():
        agg = df.agg(F.count(F.lit(1)).alias("rows"), F.max(F.col(column).cast("timestamp_ntz")).alias("latest_at"))
        age = elapsed_micros(F.col("latest_at"), as_of_ts) / F.lit(float(MICROS_PER_HOUR))
        parts.append(agg.select(F.lit(name).alias("source"), "rows", "latest_at", age.alias("age_hours")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = (
        F.when(F.col("age_hours").isNull() | (F.col("age_hours") > F.lit(float(error_after_hours))), "error")
        .when(F.col("age_hours") > F.lit(float(warn_after_hours)), "warn")
        .otherwise("pass")
    )
    return out.withColumn("status", status)
