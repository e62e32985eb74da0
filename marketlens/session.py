"""Session settings and shared storage locations.

:func:`create_session` gives a session with the settings this library is tuned
for (adaptive execution with skew-join splitting, ANSI casts, zone-less
timestamps).  On a cluster the caller's own session works as well; the library
only reads its settings.

Stored marts, checkpoints and stream state live under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never on a machine-local disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "marketlens.warehouse.dir"

#: Parquet options of tables that consist mostly of ids: Zstandard halves random hexadecimal text, Snappy leaves it as it is.
COMPACT = {"compression": "zstd"}

RECOMMENDED_CONF = {
    # Batch jobs need no web UI; it would only open a port on the driver.
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    # Aim post-shuffle partitions at ~256 MB once adaptive execution has seen the data.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}


def create_session(master: str | None = None, app_name: str = "marketlens", conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session; it must be set, because checkpoints,
    stream state and stored marts must survive the loss of any executor.  The
    session's RDD checkpoint folder is pointed there too when it is unset, so
    ``DataFrame.checkpoint`` writes to the same shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root, e.g. ``shared_dir(spark, "streams", "orders")``."""
    return "/".join([checkpoint_root(spark), "marketlens", *parts])


def warehouse_dir(spark: SparkSession) -> str:
    """Where stored marts and raw tables go: ``marketlens.warehouse.dir`` or a shared folder."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    return configured.rstrip("/") if configured else shared_dir(spark, "warehouse")


def materialize(df, purpose: str, **options: str):
    """Write ``df`` as Parquet to a fresh folder under the shared checkpoint folder and read it back.

    Cuts the lineage like ``DataFrame.checkpoint`` but stores columnar,
    compressed files, so later reads prune columns, and an executor lost
    afterwards costs nothing to recompute.  Each call writes a new folder.
    ``options`` are those of Spark's Parquet writer.
    """
    import uuid

    path = shared_dir(df.sparkSession, "work", purpose, uuid.uuid4().hex)
    df.write.mode("errorifexists").options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)
