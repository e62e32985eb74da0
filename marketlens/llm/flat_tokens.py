"""Count the tokens of documents in flat token files that have no index.

A flat file is nothing but token ids, each document ended by a separator id.
Files are read in blocks of equal size, in parallel and wherever a document
happens to begin.  A block is searched for separators as one array; a document
that spans blocks is put together from the sums of the blocks before it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import materialize

BLOCK_TOKENS = 4_000_000


def token_files(folder: str) -> list[tuple[str, int]]:
    """Path and bytes of each ``.bin`` file in a folder, by name."""
    store, path = fs.FileSystem.from_uri(folder)
    found = store.get_file_info(fs.FileSelector(path))
    return sorted((f.path, f.size) for f in found if f.is_file and f.base_name.endswith(".bin"))


def count_tokens(spark: SparkSession, folder: str, separator: int, id_bytes: int = 2,
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file, ordinal, n_tokens``: the tokens of each document with its separator, numbered from 0 in its file.

    Ids after a file's last separator are no whole document and give no row.  An
    empty file, or folder, gives none either.
    """
    block_bytes = block_tokens * id_bytes
    files = spark.createDataFrame(token_files(folder), "path string, bytes bigint")
    blocks = files.where("bytes > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("bytes") - 1) / block_bytes))).alias("block"))
    blocks = blocks.repartition(F.xxhash64("path", "block"))

    def scan(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(row["path"]) as file:
                    ids = np.frombuffer(file.read_at(block_bytes, row["block"] * block_bytes), f"<u{id_bytes}")
                ends = np.flatnonzero(ids == separator) + 1
                yield pa.RecordBatch.from_pylist([row | {"tokens": len(ids), "ends": ends}], schema)

    schema = pa.schema([("path", pa.string()), ("block", pa.int64()), ("tokens", pa.int64()), ("ends", pa.list_(pa.int64()))])
    found = materialize(blocks.mapInArrow(scan, "path string, block bigint, tokens bigint, ends array<bigint>"), "separators")
    # A prefix scan over the blocks' totals: documents that ended earlier, and ids since the last separator.
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = found.select("path", "block", "tokens", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last")) \
        .withColumn("_begin", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    last_end = F.max(F.col("_begin") + F.col("last")).over(earlier)
    before = totals.select("path", "block", (F.col("_begin") - F.coalesce(last_end, F.lit(0))).alias("_open"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_done"))
    placed = found.join(before, ["path", "block"])
    sizes = F.transform("ends", lambda end, i: F.when(i == 0, end + F.col("_open")).otherwise(end - F.get("ends", i - 1)))
    return placed.select("path", "_done", F.posexplode(F.when(F.size("ends") > 0, sizes))).select(
        F.element_at(F.split("path", "/"), -1).alias("file"), (F.col("_done") + F.col("pos")).alias("ordinal"),
        F.col("col").alias("n_tokens"))
