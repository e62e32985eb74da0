"""Pack documents into fixed-length training sequences with little left over.

Best-fit decreasing: pieces are placed from the longest to the shortest, each
in the open sequence with the least room that still takes it.  Which sequence
gets which document of a length does not matter, so the plan is made for the
counts of pieces per length, at most as many numbers as a sequence has tokens.
It equals placing the pieces one by one, whatever their number, and Spark then
numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.texts import doc_texts, slices
from marketlens.llm.tokens import crc32, encoder, with_end
from marketlens.session import materialize

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
BATCH_BYTES = 4_000_000


class OpenRoom:
    """A segment tree over remaining room: which amounts of room some open sequence has."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.any = [False] * (2 * self.leaves)

    def set(self, room: int, is_open: bool) -> None:
        i = room + self.leaves
        self.any[i] = is_open
        while i > 1:
            i //= 2
            self.any[i] = self.any[2 * i] or self.any[2 * i + 1]

    def tightest(self, least: int) -> int | None:
        """The smallest open room of ``least`` or more."""
        i = least + self.leaves
        while not self.any[i]:
            while i & 1:  # a right child: nothing to its right under this parent
                i //= 2
            if not i:
                return None
            i += 1
        while i < self.leaves:
            i = 2 * i if self.any[2 * i] else 2 * i + 1
        return i - self.leaves


@dataclass
class Run:
    """Pieces ``rank`` to ``rank + count - 1`` of a length go into sequences from ``sequence`` on, ``each`` in each."""

    length: int
    rank: int
    count: int
    each: int
    sequence: int
    offset: int


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Best-fit decreasing for ``counts[length]`` pieces of each length."""
    room: dict[int, list[tuple[int, int]]] = {}  # room left: (first sequence, how many) of open sequences
    tree, plan, opened = OpenRoom(capacity), [], 0

    def put(left: int, first: int, n: int) -> None:
        if left and n:
            room.setdefault(left, []).append((first, n))
            tree.set(left, True)

    for length in sorted(counts, reverse=True):
        rank, rest = 0, counts[length]
        while rest:
            have = tree.tightest(length)
            each = (have or capacity) // length  # a sequence just used has the least room, so it is filled first
            if have is None:
                have, first, n = capacity, opened, -(-rest // each)
                opened += n
            else:
                first, n = room[have].pop()
                if not room[have]:
                    tree.set(have, False)
            full = min(n, rest // each)
            last = rest % each if full < n else 0
            if full:
                plan.append(Run(length, rank, full * each, each, first, capacity - have))
                put(have - each * length, first, full)
            if last:
                plan.append(Run(length, rank + full * each, last, last, first + full, capacity - have))
                put(have - last * length, first + full, 1)
            used = full + bool(last)
            put(have, first + used, n - used)
            rank, rest = rank + full * each + last, rest - full * each - last
    return plan


def token_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of every document, with where they start in it, their length and checksum.

    A document is its ids and ``end_id``.  One of more than ``capacity`` ids is cut
    so that only its first piece may be shorter.
    """
    def pieces(batches):
        for part in slices(batches, BATCH_BYTES):
            ids, ends = with_end(*encoder(definition).encode(part.column("text")), end_id)
            begins = np.r_[0, ends[:-1]]
            n = -(-(ends - begins) // capacity)
            doc = np.repeat(np.arange(len(ends)), n)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            to = ends[doc] - (n[doc] - 1 - piece) * capacity
            since = np.maximum(begins[doc], to - capacity)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(since - begins[doc]),
                 pa.array(to - since), pa.array([crc32(ids[a:b]) for a, b in zip(since, to)], pa.int64())],
                names=[c.split()[0] for c in PIECES.split(", ")])

    return doc_texts(docs).mapInArrow(pieces, PIECES)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Sequences are filled without gaps from offset 0.  All columns stay; which of
    several pieces of one length takes which place is arbitrary but fixed once
    returned.  An empty table gives an empty one.
    """
    # Written once with the task that wrote each row: the numbering below must not change between reads.
    stored = materialize(pieces.withColumn("_part", F.spark_partition_id()), "pieces")
    by_part = stored.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("_n").alias("n")).collect()}  # capacity rows at most
    plan = best_fit_plan(counts, capacity)
    runs = {length: [r for r in plan if r.length == length] for length in counts}
    table = {k: np.array([(r.rank, r.each, r.sequence, r.offset) for r in v], np.int64) for k, v in runs.items()}

    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # No group holds more than one task wrote.
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*[c for c in ("doc_id", "piece") if c in pieces.columns] or [F.lit(1)])) - 1
    ranked = stored.withColumn("_within", within).join(before, ["length", "_part"]) \
        .select(*pieces.columns, (F.col("_before") + F.col("_within")).alias("_rank"))

    def places(batches):
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for one in np.unique(length):
                rows, runs = np.flatnonzero(length == one), table[one]
                first, each, begin, at = runs[np.searchsorted(runs[:, 0], rank[rows], "right") - 1].T
                sequence[rows] = begin + (rank[rows] - first) // each
                offset[rows] = at + (rank[rows] - first) % each * one
            kept = batch.drop_columns(["_rank"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)],
                                             names=[*kept.schema.names, "sequence_id", "offset"])

    columns = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return ranked.mapInArrow(places, f"{columns}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, definition: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``capacity`` tokens."""
    return pack(token_pieces(docs, definition, end_id, capacity), capacity)
