"""Token ids in compressed files that allow reading one short document.

Each document's ids are compressed on their own with zstandard and a dictionary
shared by all: short documents compress well although none needs another to be
read.  A file is one Parquet part; its rows are blocks of documents in
ascending ``doc_id`` order, nulls first, each with the documents' compressed
frames one after another, where each frame ends, the token counts, and the
SHA-256 of the dictionary that reads them.  The dictionary lies beside the blocks.
Spark writes both, so a lost task is simply run again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.texts import doc_texts, slices
from marketlens.llm.tokens import crc32, encoder, with_end

BLOCK_BYTES = 4_000_000  # text in one block
SAMPLE_DOCS = 1_000  # documents that the dictionary is trained on
DICTIONARY_BYTES = 65_536
LEVEL = 3
REMEMBERED = 1_500_000  # pieces of text; a worker that writes files holds little else

BLOCKS = ("file int, block int, doc_ids array<bigint>, token_counts array<int>, frame_ends array<int>, "
          "frames binary, id_bytes int, dictionary_sha256 string")
DOCUMENTS = "file int, block int, doc_id bigint, before bigint, n_tokens bigint, ids_crc32 bigint"


def _serialized(ids: np.ndarray, ends: np.ndarray, id_bytes: int) -> list[bytes]:
    ids = ids.astype(f"<u{id_bytes}")
    return [ids[a:b].tobytes() for a, b in zip(np.r_[0, ends[:-1]], ends)]


def train_dictionary(docs: DataFrame, definition: str, end_id: int, id_bytes: int) -> bytes:
    """A dictionary trained on the ids of ``SAMPLE_DOCS`` documents, spread over the table by a hash of their id.

    It only makes files smaller; with too few documents to train on it is empty.
    """
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    rows = doc_texts(docs).join(F.broadcast(chosen.distinct()), "doc_id", "left_semi").limit(SAMPLE_DOCS).collect()
    ids, ends = encoder(definition).encode(pa.array([r.text for r in rows], pa.string()))
    ids, ends = with_end(ids, ends, end_id)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, _serialized(ids, ends, id_bytes)).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _dictionary(data: bytes, level: int | None = None) -> dict:
    """Arguments for a compressor of this level, or a decompressor, that uses the dictionary."""
    if not data:
        return {}
    shared = zstandard.ZstdCompressionDict(data)
    if level is not None:
        shared.precompute_compress(level=level)  # once for all documents, not for each
    return {"dict_data": shared}


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, id_bytes: int = 2) -> None:
    """Encode every text, append ``end_id``, and write the ids to a new folder ``path``.

    ``id_bytes`` is 2 for vocabularies up to 65,536 ids, else 4.  An empty or
    missing text is a document of the end id alone; an empty table gives files
    without blocks.
    """
    dictionary = train_dictionary(docs, definition, end_id, id_bytes)
    sha = hashlib.sha256(dictionary).hexdigest()

    def blocks(batches):
        file, block = TaskContext.get().partitionId(), 0
        compressor = zstandard.ZstdCompressor(level=LEVEL, **_dictionary(dictionary, LEVEL))
        for part in slices(batches, BLOCK_BYTES):
            ids, ends = with_end(*encoder(definition, remembered=REMEMBERED).encode(part.column("text")), end_id)
            frames = [compressor.compress(x) for x in _serialized(ids, ends, id_bytes)]
            yield pa.RecordBatch.from_pylist([{
                "file": file, "block": block, "doc_ids": part.column("doc_id"),
                "token_counts": np.diff(ends, prepend=0), "frame_ends": np.cumsum([len(x) for x in frames]),
                "frames": b"".join(frames), "id_bytes": id_bytes, "dictionary_sha256": sha}], _schema(BLOCKS))
            block += 1

    ordered = doc_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(f"{path}/blocks")
    docs.sparkSession.createDataFrame([(sha, bytearray(dictionary))], "sha256 string, dictionary binary") \
        .write.parquet(f"{path}/dictionary")


def _schema(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "binary": pa.binary(),
             "boolean": pa.bool_(), "double": pa.float64(),
             "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split(" ") for c in ddl.split(", "))])


def _reader(spark: SparkSession, path: str):
    """A function that gives the ids of the documents of a block at the given places."""
    sha, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    dictionary = bytes(dictionary)

    def read(row: dict, places) -> list[np.ndarray]:
        if row["dictionary_sha256"] != sha:
            raise ValueError("the block was written with another dictionary")
        reader = zstandard.ZstdDecompressor(**_dictionary(dictionary))
        ends = [0, *row["frame_ends"]]
        return [np.frombuffer(reader.decompress(row["frames"][ends[i]:ends[i + 1]]), f"<u{row['id_bytes']}") for i in places]

    return read


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of each document with this id; only its own frame is decompressed."""
    read = _reader(spark, path)
    rows = spark.read.parquet(f"{path}/blocks").where(F.array_contains("doc_ids", F.lit(doc_id).cast("long")))
    return [ids for r in rows.orderBy("file", "block").collect()
            for ids in read(r.asDict(), [i for i, d in enumerate(r.doc_ids) if d == doc_id])]


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold: per document its id, where its ids start among all, their count and checksum."""
    read = _reader(spark, path)

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = read(row, range(len(row["doc_ids"])))
                sizes = np.array([len(x) for x in ids], np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(ids), row["file"], np.int32)), pa.array(np.full(len(ids), row["block"], np.int32)),
                    pa.array(row["doc_ids"], pa.int64()), pa.array(np.cumsum(sizes) - sizes), pa.array(sizes),
                    pa.array([crc32(x) for x in ids], pa.int64())], schema=_schema(DOCUMENTS))

    blocks = spark.read.parquet(f"{path}/blocks")
    size = F.aggregate("token_counts", F.lit(0).cast("long"), lambda total, x: total + x)
    sizes = blocks.select("file", "block", size.alias("size"))
    earlier = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each file, then one for each block of one file.
    files = sizes.groupBy("file").agg(F.sum("size").alias("size")).select("file", earlier(Window.orderBy("file")).alias("_file"))
    starts = sizes.select("file", "block", earlier(Window.partitionBy("file").orderBy("block")).alias("_block")).join(files, "file")
    return blocks.mapInArrow(documents, DOCUMENTS).join(starts, ["file", "block"]).select(
        "doc_id", (F.col("_file") + F.col("_block") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
