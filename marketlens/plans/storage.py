"""Stored tables as immutable versions.

Every write of a table creates a new folder ``<table>/version=<stamp>`` and
never touches earlier versions; readers take the newest version whose write
completed (Spark's commit protocol leaves a ``_SUCCESS`` marker only then).
A rerun therefore fully replaces what readers see, a run stopped half-way
leaves no partial rows visible, and nothing the library did not write in the
same run is ever deleted.  Dropping superseded versions is a retention task
for the operators of the storage.

Tables that grow instead of being replaced are :class:`GrowingTable`.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import COMPACT, warehouse_dir

VERSION_PREFIX = "version="


def location_key(location: str) -> str:
    """A short stable folder name for a raw location, so builds of different inputs never collide."""
    return hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]


def table_path(spark: SparkSession, location: str, layer: str, name: str, target: str | None = None) -> str:
    base = target.rstrip("/") if target else f"{warehouse_dir(spark)}/{location_key(location)}"
    return f"{base}/{layer}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def has_empty_file(spark: SparkSession, path: str) -> bool:
    """Whether the file ``path``, or a data file directly in that folder, has no content."""
    fs, p = _fs(spark, path)
    return fs.exists(p) and any(f.isFile() and f.getLen() == 0 and f.getPath().getName()[0] not in "_."
                                for f in fs.listStatus(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def new_version_stamp() -> str:
    """A unique stamp that sorts by creation time."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest completed version of the table at ``path``."""
    versions = sorted((n for n in child_names(spark, path) if n.startswith(VERSION_PREFIX)), reverse=True)
    for name in versions:
        if path_exists(spark, f"{path}/{name}/_SUCCESS"):
            return f"{path}/{name}"
    return None


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The current (newest completed) version of a stored table."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no completed version of a table under {path}")
    return spark.read.parquet(version)


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and return that version, read back."""
    version = f"{path}/{VERSION_PREFIX}{new_version_stamp()}"
    df.write.mode("errorifexists").options(**COMPACT).parquet(version)
    return df.sparkSession.read.parquet(version)


class GrowingTable:
    """A table that grows by named batches, each appended exactly once.

    A batch's rows go into a folder of their own, and only then does the ledger
    name that folder.  Readers see the folders that the ledger names, one for each
    name, so a run that stops half-way leaves nothing visible and its batch can
    simply be appended again.  Nothing is ever overwritten or removed.

        <path>/rows/batch=<id>/     rows of one attempt
        <path>/ledger/              one row for each appended batch
    """

    LEDGER = "name string, batch string, added_at timestamp"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def ledger(self) -> DataFrame:
        """``name, batch, added_at`` of every appended batch."""
        if not path_exists(self.spark, f"{self.path}/ledger"):
            return self.spark.createDataFrame([], self.LEDGER)
        return self.spark.read.schema(self.LEDGER).parquet(f"{self.path}/ledger")

    def has(self, name: str) -> bool:
        return not self.ledger().where(F.col("name") == name).isEmpty()

    def append(self, name: str, rows: DataFrame) -> bool:
        """Append a batch; False, and nothing happens, if one of that name was appended before."""
        if self.has(name):
            return False
        batch = f"batch-{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(f"{self.path}/rows/batch={batch}")
        entry = self.spark.createDataFrame([(name, batch)], "name string, batch string").withColumn("added_at", F.current_timestamp())
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/ledger")  # one row, so one file
        return True

    def relation(self, columns) -> str:
        """The table in SQL, also for views that stay current.  Should two runs have appended the same batch at once, one counts."""
        ledger = f"SELECT min(batch) AS batch FROM parquet.`{self.path}/ledger` GROUP BY name"
        return f"(SELECT {', '.join(columns)} FROM parquet.`{self.path}/rows` LEFT SEMI JOIN ({ledger}) USING (batch))"

    def read(self, columns) -> DataFrame:
        """The rows of all appended batches."""
        if not path_exists(self.spark, f"{self.path}/ledger"):
            raise FileNotFoundError(f"nothing was appended under {self.path} yet")
        return self.spark.sql(f"SELECT * FROM {self.relation(columns)}")
