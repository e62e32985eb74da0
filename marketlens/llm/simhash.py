"""Near-duplicates by SimHash fingerprints that differ in few bits.

Candidates come from the binary Golay code, whose 4096 codewords of 23 bits lie so
that no word is more than 3 bits from one.  Two words at most 2 bits apart have a word
between them, 1 bit from each at most, and so share a codeword at most 4 bits from
both.  A fingerprint is cut into three segments.  If two fingerprints differ in at
most 2 bits, one segment at least is equal, and the next is at most 2 bits off.  Each
fingerprint thus gets, for each of its segments, the keys (segment, codeword
near the next segment), up to 6 of them.

Fingerprints with a common key are joined and their bits compared.  Where many share a
key, each is instead filed under itself and every word 1 bit away from it: two
are at most 2 bits apart exactly if they meet there, and linking each to the
smallest it meets gives the same components without comparing all pairs.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.texts import slices
from marketlens.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2  # what the candidate keys are made for
SEED = 42
BATCH_BYTES = 8_000_000
#: A fingerprint has 65 words at most 1 bit away; up to as many members, comparing pairs is no more work.
PAIRED = 65
#: First bit and width of each segment of the 64 bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
GOLAY_POLYNOMIAL = 0b101011100011  # generates the (23, 12) code


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of a text's word shingles, A to Z in lower case and repeats included; none for a text without words."""
    words = text.encode().lower().split()
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)] * bool(words)
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes, as a signed 64-bit integer."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    on = 2 * bits.sum(0, dtype=np.int64) > len(hashes)
    return int(np.packbits(on, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, key: str = "doc_id") -> DataFrame:
    """``key, fingerprint`` of every document; a text without words has fingerprint 0."""
    def run(batches):
        for part in slices(batches, BATCH_BYTES):
            found = [majority_bits(fingerprint(t, shingle_words)) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.int64())], names=[key, "fingerprint"])

    texts = docs.select(F.col(key).cast("long").alias(key), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"{key} bigint, fingerprint bigint")


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndrome of each low byte, middle byte and high byte of a word, and the errors of up to 4 bits of each syndrome."""
    word = np.arange(1 << 23, dtype=np.int32)
    rest = word.copy()
    for bit in range(22, 10, -1):  # the remainder of dividing by the polynomial
        rest ^= np.where(rest >> bit & 1, GOLAY_POLYNOMIAL << (bit - 11), 0).astype(np.int32)
    near = np.flatnonzero(np.bitwise_count(word) <= 4)
    near = near[np.argsort(rest[near], kind="stable")]
    counts = np.bincount(rest[near], minlength=2048)
    errors = np.full((2048, counts.max()), -1, np.int32)
    errors[np.repeat(np.arange(2048), counts), np.arange(len(near)) - np.repeat(np.cumsum(counts) - counts, counts)] = near
    return rest, errors


def golay_codewords(words: np.ndarray) -> np.ndarray:
    """The codewords at most 4 bits from each word of 23 bits, one row each, filled up with -1."""
    rest, errors = _golay()
    error = errors[rest[words]]
    return np.where(error < 0, -1, words[:, None] ^ error)


def candidate_keys(prints: DataFrame) -> DataFrame:
    """``key, fingerprint``: two fingerprints that differ in at most 2 bits have a key in common."""
    def run(batches):
        for batch in batches:
            bits = batch.column("fingerprint").to_numpy().view(np.uint64)
            part = [(bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
            for k in range(3):
                code = golay_codewords(part[(k + 1) % 3])
                row, column = np.nonzero(code >= 0)
                key = (part[k][row] << 25) | (code[row, column] << 2) | k
                yield pa.RecordBatch.from_arrays([pa.array(key), batch.column("fingerprint").take(pa.array(row))], names=["key", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(run, "key bigint, fingerprint bigint")


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints at most 2 bits apart, directly or through others."""
    keys = materialize(candidate_keys(prints), "keys")
    sizes = materialize(keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "key-sizes")
    shared = keys.join(sizes, "key")
    few = shared.where(F.col("members") <= PAIRED).select("key", F.col("fingerprint").alias("a"))
    pairs = few.join(few.withColumnRenamed("a", "b"), "key").where("a < b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    many = shared.where(F.col("members") > PAIRED).select("fingerprint").distinct()
    met = many.select("fingerprint", F.explode(flips).alias("flip")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("between"))
    least = materialize(met.groupBy("between").agg(F.min("fingerprint").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "least")
    return pairs.select("a", "b").unionByName(met.join(least, "between").select(F.col("fingerprint").alias("a"), "b")).where("a != b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, key: str = "doc_id") -> DataFrame:
    """``key, fingerprint, component_id`` for every document.

    Documents are linked when their fingerprints differ in at most 2 bits;
    ``component_id`` is the smallest key that links lead to, the document's own
    included, and NULL if all are NULL.  Texts without words are linked to
    each other and to any fingerprint as near to 0.
    """
    prints = materialize(fingerprints(docs, shingle_words, key), "fingerprints")
    groups = materialize(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct-fingerprints")
    component = connected_components(near_links(groups)).withColumnRenamed("node", "fingerprint")
    named = groups.join(component, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = materialize(materialize(named, "components").join(materialize(lowest, "lowest"), "component").select("fingerprint", "component_id"), "labels")
    return prints.join(labels, "fingerprint").select(key, "fingerprint", "component_id")
