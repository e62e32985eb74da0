"""Document fingerprints by consistent weighted sampling.

A text is a set of terms, here its words, each weighing as often as it stands in
the text.  Every position of the fingerprint draws one (term, weight step) such
that two texts draw the same with a probability that equals their generalised
Jaccard similarity: the sum over terms of the smaller weight over that of the
larger.  The draws follow Ioffe's scheme.  Each term has, for each position, two
gamma variables and a uniform one, all taken from a hash of the term, so that
equal texts have equal fingerprints wherever they are computed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.texts import doc_texts

POSITIONS = 128
BATCH_CHARS = 2_000_000
DIGITS = 4  # hexadecimal digits for each position: 65,536 values
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


def _hashes(terms: np.ndarray, draw: int) -> np.ndarray:
    """A hash for each term and position."""
    k = np.arange(POSITIONS, dtype=np.uint64) + np.uint64(draw * POSITIONS + 1)
    return _mixed(terms[:, None] + k * _STEP)


def _uniform(hashes: np.ndarray, at: int) -> np.ndarray:
    """Numbers in (0, 1) from 21 of the bits."""
    bits = (hashes >> np.uint64(at) & np.uint64(0x1FFFFF)).astype(np.float32)
    return (bits + np.float32(0.5)) * np.float32(2.0 ** -21)


class Terms:
    """The random variables of a batch's distinct terms."""

    def __init__(self, terms: np.ndarray):
        one, two = _hashes(terms, 0), _hashes(terms, 1)
        self.r = -np.log(_uniform(one, 0) * _uniform(one, 21))  # gamma(2, 1), as is c
        self.log_c = np.log(-np.log(_uniform(two, 0) * _uniform(two, 21)))
        self.beta = _uniform(one, 42)
        self.once = self.log_c - self.r * (1 - self.beta)  # for weight 1

    def sample(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One signature: for each position, a hash of the drawn term and weight step."""
        value = self.once[terms]
        more = np.flatnonzero(weights > 1)
        if len(more):
            t = terms[more]
            r, beta = self.r[t], self.beta[t]
            step = np.floor(np.log(weights[more]).astype(np.float32)[:, None] / r + beta)
            value[more] = self.log_c[t] - r * (step + 1 - beta)
        # The value itself depends only on the term and the step, so the least one names what was drawn.
        drawn = _mixed(value.min(0).view(np.uint32).astype(np.uint64))
        return (drawn >> np.uint64(64 - 4 * DIGITS)).astype(">u2")


def signatures(texts: list[str]) -> np.ndarray:
    """One row of ``POSITIONS`` 16-bit values per text; a text without words has zeros alone."""
    number: dict[bytes, int] = {}
    counted = []
    for text in texts:
        ids = np.array([number.setdefault(w, len(number)) for w in text.encode().split()], np.int64)
        counted.append(np.unique(ids, return_counts=True))
    known = Terms(np.fromiter(map(xxhash.xxh64_intdigest, number), np.uint64, len(number)))
    out = np.zeros((len(texts), POSITIONS), ">u2")
    for i, (terms, weights) in enumerate(counted):
        if len(terms):
            out[i] = known.sample(terms, weights)
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Share of positions at which signatures agree, row by row: an estimate of the generalised Jaccard similarity."""
    empty = (one == 0).all(1) != (other == 0).all(1)
    return np.where(empty, 0.0, (one == other).mean(1))


def as_text(signature: np.ndarray) -> list[str]:
    """Each signature in hexadecimal digits."""
    return [row.tobytes().hex() for row in signature]


def with_successors(docs: DataFrame, parts: int) -> DataFrame:
    """``part, extra, key, doc_id, text``: the documents in at most ``parts`` ranges of ``doc_id``, missing ids first.

    The first document of each range also ends the range before it, marked as ``extra``, and the
    very first one the last range.  So each document's successor is in its own range.
    """
    texts = doc_texts(docs).withColumn("key", F.coalesce("doc_id", F.lit(-(1 << 63)).cast("long")))
    cuts = sorted({int(c) for c in texts.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)}) if parts > 1 else []
    part = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<bigint>"), lambda c: c <= F.col("key"))) if cuts else F.lit(0)
    texts = texts.withColumn("part", part)
    firsts = texts.groupBy("part").agg(F.min("key").alias("key"))  # one row for each range
    back = Window.orderBy("part")
    everything = back.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = firsts.select("key", F.coalesce(F.lag("part").over(back), F.last("part").over(everything)).alias("part"))
    extra = texts.drop("part").join(F.broadcast(firsts), "key").groupBy("part", "key", "doc_id").agg(F.min("text").alias("text"))
    columns = ["part", "extra", "key", "doc_id", "text"]
    return texts.withColumn("extra", F.lit(False)).select(columns).unionByName(extra.withColumn("extra", F.lit(True)).select(columns))


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by as many characters from the start of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


COMPARED = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they and the next document's are.

    The next document is that with the next ``doc_id``, after the last the first;
    a missing id comes first, and repeated ids follow each other by text.  Texts without
    words have a fingerprint of zeros, are like each other (1) and like no other text (0).
    """
    def pairs(batches):
        """Lists of rows in order, where each but the last is to be compared with the row after it."""
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("part", "extra", "doc_id", "text"))):
                rows.append(row)
                size += len(row[3])
                if size > BATCH_CHARS and len(rows) > 1:
                    yield rows
                    rows, size = rows[-1:], len(row[3])
        if len(rows) > 1:
            yield rows

    def run(batches):
        for rows in pairs(batches):
            texts = [r[3] for r in rows]
            kept = [i for i, r in enumerate(rows[:-1]) if not r[1]]
            changed = [edited(texts[i], texts[i + 1]) for i in kept]
            prints = signatures(texts + changed)
            own, after, new = prints[kept], prints[[i + 1 for i in kept]], prints[len(texts):]
            yield pa.RecordBatch.from_arrays([
                pa.array([rows[i][2] for i in kept], pa.int64()), pa.array([len(texts[i]) for i in kept], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
                pa.array(as_text(own), pa.string()), pa.array(as_text(new), pa.string()),
                pa.array(likeness(own, new)), pa.array(likeness(own, after))], names=[c.split()[0] for c in COMPARED.split(", ")])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = with_successors(docs, parts).repartition(parts, "part").sortWithinPartitions("part", "extra", "key", "text")
    return placed.mapInArrow(run, COMPARED)
