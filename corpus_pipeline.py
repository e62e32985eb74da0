"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, all in whole, and
returns documents with the same columns; the last returns the place of every piece
of every document in the training sequences.  Between stages the documents are
written as Parquet, so that a lost executor never costs more than one stage's task.

A row is known by a hash of its ``doc_id`` and text.  Rows that repeat one
exactly are copies, of which deduplication leaves one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import jobs, mixing, packing, quality_classifier, secrets, simhash, tokens
from marketlens.session import materialize


def _row() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), "text").alias("_row")


def _keyed(docs: DataFrame) -> DataFrame:
    """What operators need of the documents, and the key of each row."""
    return docs.select(_row(), "doc_id", "text", "source")


def _whole(docs: DataFrame) -> DataFrame:
    """Each row as one value ``_doc`` beside its key, so that its columns may have any names."""
    return docs.select(_row(), F.struct(*(docs[c] for c in docs.columns)).alias("_doc"))


def _one_each(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """One row of ``docs`` for each row of ``chosen``, which has a ``_row`` and how many ``_copies`` of it there are."""
    found = _whole(docs).join(chosen, "_row")
    return found.where("_copies = 1").unionByName(found.where("_copies > 1").dropDuplicates(["_row"]))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on ``labels``, scores at 0.5 or more."""
    model = jobs.quality_model(spark, sf_dir, docs)
    name = "score_" + "_".join(docs.columns)  # longer than any column's name
    return quality_classifier.score(docs, model, name=name).where(F.col(name) >= 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest ``doc_id``."""
    found = simhash.near_duplicates(_keyed(docs), key="_row")
    ids = docs.select(_row(), F.col("doc_id").cast("long").alias("_id")).dropDuplicates(["_row"])
    rows = materialize(found.groupBy("_row", "component_id").agg(F.count(F.lit(1)).alias("_copies")).join(ids, "_row"), "near-duplicates")
    first = rows.groupBy("component_id").agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_row", "_copies")).alias("kept"))
    return _one_each(docs, first.select("kept._row", "kept._copies")).select("_doc.*")


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    found = secrets.scan_secrets(_keyed(docs), key="_row").where(F.size("spans") > 0).dropDuplicates(["_row"])
    marked = _whole(docs).join(materialize(found, "secret-spans"), "_row", "left")
    text = secrets.without_spans(F.col("_doc.text"), F.col("spans"))
    changed = {"text": text, "n_chars": F.char_length(text)}
    return marked.select(*(F.when(F.col("spans").isNotNull(), changed[c].cast(kind)).otherwise(F.col("_doc")[c]).alias(c)
                           if c in changed else F.col("_doc")[c].alias(c) for c, kind in docs.dtypes))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as the source mix uses it, always whole."""
    mixed = materialize(mixing.mix(_keyed(docs), key="_row"), "mixed")
    uses = mixing.training_stream(mixed, key="_row").groupBy("_row").agg(F.collect_list("position").alias("_positions"))
    copies = mixed.groupBy("_row").agg(F.count(F.lit(1)).alias("_copies")).join(uses, "_row")
    return _one_each(docs, copies).withColumn("_position", F.explode("_positions")) \
        .repartitionByRange("_position").sortWithinPartitions("_position").select("_doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokens.tokenizer_json("byte_bpe_50k.json"), end_id=0, capacity=2048)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", remove_secrets),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
