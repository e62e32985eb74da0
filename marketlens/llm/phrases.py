"""Remove passages that an earlier document holds already.

A passage recurs if ``window`` consecutive words of it also start in a document
with a smaller ``doc_id``.  Documents are cut into shards.  Each shard names
its windows by hash, once each with the first and the last document that has it;
meeting the others' by hash confirms which recur and where they began.  Each shard
then joins confirmed windows that follow each other into passages, compiles these into an
Aho-Corasick automaton over word numbers, and streams its documents through it to find every
place where one stands.  No shard is told of a window more than once, however many documents
share it.  A shard holds whole documents, so memory grows with the longest text.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.texts import doc_texts

WINDOW = 13
SHARD_BYTES = 4_000_000
_FACTOR = 0x9E3779B97F4A7C15
#: Bytes of a window's hash that are sent; the part it is sent to tells the rest.
HASH_BYTES = 7
NO_ID = -(1 << 63)  # a missing doc_id comes before all others
PASSAGE = 64  # windows in a passage; longer ones are cut, so that few different passages can end at one word
WINDOWS = "part int, shard int, docs array<bigint>, counts array<int>, hashes binary"
PHRASES = "shard int, hashes array<bigint>, firsts array<bigint>"
CLEANED = "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"


class Shard:
    """The documents of a shard in ``doc_id`` order, their words as numbers, and a hash of each window."""

    def __init__(self, table: pa.Table, window: int):
        self.window = window
        ids = table.column("doc_id").fill_null(NO_ID).to_numpy()
        self.order = np.argsort(ids, kind="stable")
        self.doc_ids = ids[self.order]
        texts = table.column("text").to_pylist()
        self.words = [texts[i].encode().split() for i in self.order]
        number: dict[bytes, int] = {}
        self.numbers = np.fromiter((number.setdefault(w, len(number)) for doc in self.words for w in doc), np.int64)
        self.ends = np.cumsum([len(doc) for doc in self.words])
        known = np.fromiter(map(xxhash.xxh64_intdigest, number), np.uint64, len(number))[self.numbers]
        n = max(0, len(known) - window + 1)
        self.hashes = np.zeros(n, np.uint64)
        for i in range(window):
            self.hashes += known[i:i + n] * np.uint64(pow(_FACTOR, i + 1, 1 << 64))
        doc = np.repeat(np.arange(len(self.words)), np.diff(self.ends, prepend=0))
        self.starts = np.flatnonzero(doc[:n] == doc[window - 1:])  # windows within one document
        self.hashes, self.docs = self.hashes[self.starts], doc[self.starts]

    def letters(self) -> np.ndarray:
        """Each word as two letters: a node of the automaton is searched child by child, so it must not have many."""
        base = int(max(self.numbers, default=0) ** 0.5) + 1
        return np.column_stack([self.numbers // base, self.numbers % base + base])

    def passages(self, removable: np.ndarray, firsts: np.ndarray):
        """Start, end and latest first document of each run of removable windows (given by number, ascending)."""
        if not len(removable):
            return
        new = np.r_[True, (np.diff(self.starts[removable]) != 1) | (np.diff(self.docs[removable]) != 0)]
        run = np.flatnonzero(new)
        inside = np.arange(len(removable)) - np.repeat(run, np.diff(np.r_[run, len(removable)]))
        begin = np.flatnonzero(inside % PASSAGE == 0)
        last = np.r_[begin[1:], len(removable)] - 1
        yield from zip(self.starts[removable[begin]].tolist(), (self.starts[removable[last]] + self.window).tolist(),
                       np.maximum.reduceat(firsts, begin).tolist())


def _groups(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and the length of the array."""
    return np.r_[np.flatnonzero(np.r_[True, sorted_values[1:] != sorted_values[:-1]][:len(sorted_values)]), len(sorted_values)]


def _rows(ddl: str, rows: list[dict]) -> pa.Table:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "binary": pa.binary(),
             "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64())}
    return pa.Table.from_pylist(rows, pa.schema([(c, kinds[k]) for c, k in (x.split(" ") for x in ddl.split(", "))]))


def recurring_phrases(sharded: DataFrame, parts: int, window: int = WINDOW) -> DataFrame:
    """For each shard, the hashes of its windows that an earlier document than some of its own has, and the first such."""
    def windows(table: pa.Table) -> pa.Table:
        shard = Shard(table, window)
        order = np.argsort(shard.hashes, kind="stable")
        at = _groups(shard.hashes[order])
        first, last = order[at[:-1]], order[at[1:] - 1]
        told = np.sort(np.r_[first, last[shard.docs[last] != shard.docs[first]]])
        part = (shard.hashes[told] % np.uint64(parts)).astype(np.int64)
        told, part = told[np.argsort(part, kind="stable")], np.sort(part)
        at, rows = _groups(part), []
        for a, b in zip(at, at[1:]):
            docs = shard.docs[told[a:b]]
            runs = _groups(docs)
            rows.append({"part": part[a], "shard": table.column("shard")[0].as_py(), "docs": shard.doc_ids[docs[runs[:-1]]],
                         "counts": np.diff(runs), "hashes": shard.hashes[told[a:b]].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()})
        return _rows(WINDOWS, rows)

    def confirm(table: pa.Table) -> pa.Table:
        flat = lambda c: table.column(c).combine_chunks().flatten().to_numpy()
        docs = np.repeat(flat("docs"), flat("counts"))
        sent = [np.frombuffer(x.as_buffer(), np.uint8).reshape(-1, HASH_BYTES) for x in table.column("hashes")]
        sizes = np.array([len(x) for x in sent])
        hashes = np.zeros((len(docs), 8), np.uint8)
        hashes[:, :HASH_BYTES] = np.concatenate(sent)
        hashes = hashes.view("<i8").ravel()
        shard = np.repeat(table.column("shard").to_numpy(), sizes)
        order = np.lexsort((docs, hashes))
        docs, hashes, shard = docs[order], hashes[order], shard[order]
        at = _groups(hashes)
        first = np.repeat(docs[at[:-1]], np.diff(at))
        later = np.flatnonzero(docs > first)
        later = later[np.argsort(shard[later], kind="stable")]
        at = _groups(shard[later])
        return _rows(PHRASES, [{"shard": shard[later[a]], "hashes": hashes[later[a:b]], "firsts": first[later[a:b]]} for a, b in zip(at, at[1:])])

    return sharded.groupBy("shard").applyInArrow(windows, WINDOWS).groupBy("part").applyInArrow(confirm, PHRASES)


def remove_recurring(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` of every document: its words without those in recurring passages.

    Kept words are joined by one space.  Passages are judged on the documents as
    given, not on what is left of them.  A missing ``doc_id`` comes before all others, and rows
    with the same one do not count as earlier than each other.
    """
    texts = doc_texts(docs)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES // 2 * 2  # odd, so that the part adds to what the sent bytes tell
    sharded = texts.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).cast("int").alias("shard"), "doc_id", "text")

    def clean(table: pa.Table, phrases: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _rows(CLEANED, [])
        shard = Shard(table, window)
        letters = shard.letters()
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        if phrases.num_rows:
            hashes, firsts = (phrases.column(c).combine_chunks().flatten().to_numpy() for c in ("hashes", "firsts"))
            hashes, one = np.unique(hashes, return_index=True)
            own = (shard.hashes & np.uint64((1 << 8 * HASH_BYTES) - 1)).view(np.int64)
            place = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
            first = firsts[one[place]]
            removable = np.flatnonzero((hashes[place] == own) & (first < shard.doc_ids[shard.docs]))
            for start, end, latest in shard.passages(removable, first[removable]):
                automaton.add_word(tuple(letters[start:end].ravel().tolist()), (end - start, latest))
        automaton.make_automaton()
        rows, begin = [], 0
        for doc_id, words, end in zip(shard.doc_ids.tolist(), shard.words, shard.ends):
            removed = np.zeros(len(words) + 1, np.int64)
            if len(automaton) and len(words) >= window:
                for at, (length, latest) in automaton.iter(tuple(letters[begin:end].ravel().tolist())):
                    if latest < doc_id:
                        removed[at // 2 - length + 1] += 1
                        removed[at // 2 + 1] -= 1
            gone = np.cumsum(removed)[:-1] > 0
            kept = [w for w, g in zip(words, gone) if not g] if gone.any() else words
            rows.append({"doc_id": None if doc_id == NO_ID else doc_id, "n_words": len(words), "n_removed": int(gone.sum()),
                         "kept_text": b" ".join(kept).decode()})
            begin = end
        return _rows(CLEANED, rows)

    phrases = recurring_phrases(sharded, shards, window)
    return sharded.groupBy("shard").cogroup(phrases.groupBy("shard")).applyInArrow(clean, CLEANED)
