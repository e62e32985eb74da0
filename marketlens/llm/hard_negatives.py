"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Every row is searched.  Rows are dealt at random into shards, each with an
inverted multi-index: the two halves of its vectors have a codebook each, and a
pair of codewords is a cell.  For an anchor, a heap gives the cells from the
highest possible score down, which is the sum of two half scores, each taken at
the edge of its codeword's radius.  The search ends once no further cell can
reach a window that is still open, so that the result is that of a plain search.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.vectors import is_finite, matrix, scaled
from marketlens.session import materialize

ROWS_PER_SHARD = 200_000
ANCHORS_PER_BLOCK = 20_000
ROWS_PER_CELL = 64
MOST_CODEWORDS = 64
TRAINED_ON = 4_096  # rows of a shard that its codebooks are fitted to
MOST = 1 << 24  # products of 64 such components still fit 64 bits
ANY = 1 << 60


def codebook(half: np.ndarray, size: int, rounds: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codewords of half vectors, the codeword of each and the largest distance to each codeword."""
    sample = half[::-(-len(half) // TRAINED_ON)]
    words = sample[np.linspace(0, len(sample) - 1, size).astype(int)]
    closest = lambda x: np.argmin((words ** 2).sum(1) - 2 * (x @ words.T), axis=1)
    for _ in range(rounds):
        code = closest(sample)
        words = np.stack([sample[code == w].mean(0) if (code == w).any() else words[w] for w in range(size)])
    code, radius = closest(half), np.zeros(size)
    np.maximum.at(radius, code, np.linalg.norm(half - words[code], axis=1))
    return words, code, radius


@dataclass
class CellIndex:
    """The rows of one shard, by cell."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray  # whole numbers

    def __post_init__(self):
        size = int(np.clip((len(self.ids) / ROWS_PER_CELL) ** 0.5, 1, MOST_CODEWORDS))
        self.middle = self.vectors.shape[1] // 2
        halves = np.split(self.vectors.astype(np.float64), [self.middle], axis=1)
        (*self.first, one), (*self.second, other) = ((words, radius, code) for words, code, radius in (codebook(h, size) for h in halves))
        cell = one * size + other
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = self.ids[order], self.labels[order], self.vectors[order]
        self.begins = np.searchsorted(cell[order], np.arange(size * size + 1))
        longest = np.sqrt((self.vectors.astype(np.float64) ** 2).sum(1).max(initial=0))
        self.exact_to = 2.0 ** 52 / max(longest, 1)  # doubles hold the products of shorter anchors exactly
        self.doubles = self.vectors.astype(np.float64)

    def cells(self, anchor: np.ndarray):
        """Every cell that has rows, as (highest possible score, first row, row after the last), the best first."""
        sides = []
        for half, (words, radius) in zip(np.split(anchor.astype(np.float64), [self.middle]), (self.first, self.second)):
            length = np.linalg.norm(half)
            most = words @ half + length * radius
            most += 1e-9 * (length * (np.linalg.norm(words, axis=1) + radius) + 1)  # never rounded down
            order = np.argsort(-most)
            sides.append((most[order].tolist(), order.tolist()))
        (a, first), (b, second) = sides
        begins, size = self.begins, len(a)
        heap = [(-a[0] - b[0], 0, 0)]
        while heap:
            score, i, j = heapq.heappop(heap)
            if j + 1 < size:
                heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            if not j and i + 1 < size:
                heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
            cell = first[i] * size + second[j]
            if begins[cell] < begins[cell + 1]:
                yield -score, begins[cell], begins[cell + 1]

    def search(self, anchor_id: int, label: int, anchor: np.ndarray, same_label: bool, windows: list[tuple[int, int]], count: int):
        """The first ``count`` rows of each window of scores, as (window, id, score): high scores first, then small ids."""
        exact = np.linalg.norm(anchor.astype(np.float64)) < self.exact_to
        vectors, anchor = (self.doubles, anchor.astype(np.float64)) if exact else (self.vectors.astype(np.int64), anchor.astype(np.int64))
        lowest, highest = min(low for low, _ in windows), max(high for _, high in windows)
        rows, scores = np.zeros(0, np.int64), np.zeros(0, vectors.dtype)
        new, waiting = [], 0

        def settle(needed):
            """Take in what was scored since; give the least score that any window still needs."""
            nonlocal rows, scores
            found = np.concatenate([np.arange(a, b) for a, b, _ in new]) if new else np.zeros(0, np.int64)
            score = np.concatenate([s for *_, s in new]) if new else scores[:0]
            good = (score >= needed) & (score <= highest) & ((self.labels[found] == label) == same_label) & (self.ids[found] != anchor_id)
            rows, scores = np.r_[rows, found[good]], np.r_[scores, score[good]]
            new.clear()
            least = []
            for low, high in windows:
                inside = scores[(scores >= low) & (scores <= high)]
                least.append(np.partition(inside, -count)[-count] if len(inside) >= count else low)
            needed = min(least)
            rows, scores = rows[scores >= needed], scores[scores >= needed]
            return needed

        needed = lowest
        for most, a, b in self.cells(anchor):
            if most < needed:
                break
            new.append((a, b, vectors[a:b] @ anchor))
            waiting += b - a
            if waiting >= 1_024:
                needed, waiting = settle(needed), 0
        settle(needed)
        order = np.lexsort((self.ids[rows], -scores))
        ids, scores = self.ids[rows][order], scores[order]
        for w, (low, high) in enumerate(windows):
            for i in np.flatnonzero((scores >= low) & (scores <= high))[:count]:
                yield w, int(ids[i]), int(scores[i])


def best_in_windows(rows: DataFrame, asked: DataFrame, same_label: bool, count: int) -> DataFrame:
    """For each anchor and window, the first ``count`` rows of the same or of another label: ``anchor_id, window, found_id, score, rank``.

    ``rows``: ``vec_id, label, vector``.  ``asked``: the same and ``lows, highs``, the windows of scores.
    Every block of anchors meets every shard of rows, whose sizes are bounded.
    """
    asked = materialize(asked, "anchors")
    shards = max(-(-rows.count() // ROWS_PER_SHARD), 2 * rows.sparkSession.sparkContext.defaultParallelism)
    blocks = max(1, -(-asked.count() // ANCHORS_PER_BLOCK))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = rows.select("*", part(shards).alias("shard"), every(blocks).alias("block"))
    asked = asked.select("*", part(blocks).alias("block"), every(shards).alias("shard"))
    schema = pa.schema([("anchor_id", pa.int64()), ("window", pa.int32()), ("found_id", pa.int64()), ("score", pa.int64())])

    def search(own: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and anchors.num_rows:
            width = max(matrix(t.column("vector")).shape[1] for t in (own, anchors))
            index = CellIndex(own.column("vec_id").to_numpy(), own.column("label").to_numpy(), matrix(own.column("vector"), width))
            for row, anchor in zip(anchors.drop_columns(["vector"]).to_pylist(), matrix(anchors.column("vector"), width)):
                windows = list(zip(row["lows"], row["highs"]))
                found += [(row["vec_id"], *f) for f in index.search(row["vec_id"], row["label"], anchor, same_label, windows, count)]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)] if found else
                                    [pa.array([], t) for t in schema.types], schema=schema)

    local = dealt.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")) \
        .applyInArrow(search, "anchor_id bigint, window int, found_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "found_id")  # ``count`` rows from each shard at most
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives for the anchors among ``vec_id, embedding, label``.

    An anchor's positives are the best-scoring other rows of its label.  For each,
    its hard negatives are the best-scoring rows of other labels whose score is at
    most the positive's and at least ``least_percent`` of it.  The score is the inner
    product of ``floor(scale * x)``; of equal scores the smaller ``vec_id`` is first.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without an id, label or finite vector take no part.  Of rows that share a
    ``vec_id`` the one with the smallest label and vector counts.  Vectors of unequal
    length compare as if the shorter ended in zeros.  An empty table gives an empty one.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding"))
    row = F.struct(F.col("label").cast("long").alias("label"), scaled(F.col("embedding"), scale, MOST).alias("vector"))
    kept = embeddings.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), row.alias("row"), is_anchor.alias("is_anchor"))
    rows = materialize(kept.groupBy("vec_id").agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor"))
                       .select("vec_id", "row.*", "is_anchor"), "mined-rows")
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    whole = anchors.select("*", F.array(F.lit(-ANY)).alias("lows"), F.array(F.lit(ANY)).alias("highs"))
    best = materialize(best_in_windows(rows, whole, True, positives), "positives")
    # Windows are numbered as the positives are ranked.
    ranked = F.array_sort(F.collect_list(F.struct("rank", "score")))
    low = lambda p: F.call_function("div", p["score"] * least_percent + 99, F.lit(100).cast("long"))  # rounded up; none is left below 0
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(ranked.alias("p")).select(
        "vec_id", F.transform("p", low).alias("lows"), F.transform("p", lambda p: p["score"]).alias("highs"))
    near = best_in_windows(rows, anchors.join(windows, "vec_id"), False, negatives)
    chosen = best.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return near.join(chosen, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
