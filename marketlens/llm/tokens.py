"""Token ids of many texts at once.

Byte-pair tokenizers never merge across the start of a word, so a text may be
cut before each single space and the ids of the pieces joined.  A batch of
documents repeats most of its pieces; each distinct one is encoded once and its
ids are copied to every place where it stands.  The result equals encoding each
text as a whole.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import lru_cache
from itertools import chain, repeat
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: A space before more white space does not start a word: such texts are cut with care.
SPACE_RUN = r" [\t-\r \x1c-\x1f\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
WORD_START = re.compile(r" (?=\S)")
#: How byte-level vocabularies write a space.
BYTE_SPACE = "\u0120"
ENCODE_AT_ONCE = 500
#: Distinct pieces that a worker process remembers from one batch to the next: some 80 MB.
REMEMBERED = 400_000


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer, from ``folder`` or the one that ``TOKENIZER_DIR`` names.

    Tasks get this text, so executors need not see the folder.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pieces without the space before them, and for each text where its pieces end."""
    if pc.any(pc.match_substring_regex(texts, SPACE_RUN)).as_py():
        cut = pa.array([WORD_START.split(t) for t in texts.to_pylist()], pa.list_(pa.large_string()))
    else:
        cut = pc.split_pattern(texts, " ")
    return cut.flatten(), np.cumsum(pc.list_value_length(cut).to_numpy(zero_copy_only=False))


def _opening_ids(tokenizer: Tokenizer, definition: str) -> np.ndarray | None:
    """For each id whether it starts with a space, if the tokenizer keeps every byte of a text."""
    parts = json.loads(definition)
    if parts.get("normalizer") or (parts.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or any(t["lstrip"] for t in parts["added_tokens"]):
        return None
    opening = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
    opening[[i for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token[0] == BYTE_SPACE]] = True
    return opening


class Encoder:
    """Encodes texts as the tokenizer itself does.

    With ``literal``, the name of a control token in a text is ordinary text;
    otherwise it gives the control token's id, as the library's plain call does.
    """

    def __init__(self, definition: str, literal: bool = False, remembered: int | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = literal
        self.opening = _opening_ids(self.tokenizer, definition)
        self.remembered = remembered or REMEMBERED
        self._forget()

    def _forget(self, least: int | None = None) -> None:
        """Forget all pieces, or those that fewer than ``least`` batches had."""
        keep = np.flatnonzero(self.met >= least) if least else np.zeros(0, np.int64)
        if least:
            names = list(self.known)
            self.known = {names[i]: n for n, i in enumerate(keep.tolist())}
            self.ids = self.ids[np.repeat(self.met >= least, self.sizes)]
            self.sizes, self.met = self.sizes[keep], self.met[keep] // 2
        else:
            self.known: dict[str, int] = {}
            self.ids, self.sizes, self.met = np.zeros(0, np.uint32), np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _new_ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces that all start with a space, encoded as one text, and how many each has."""
        text = "".join(pieces)
        if self.opening is not None:
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            starts = np.flatnonzero(self.opening[ids])
            if len(starts) == len(pieces):  # else some piece has a space inside
                return ids, np.diff(starts, append=len(ids)).astype(np.int32)
        got = self.tokenizer.encode_batch([text], add_special_tokens=False)[0]
        begins = np.cumsum([0, *map(len, pieces)])
        starts = np.fromiter(map(itemgetter(0), got.offsets), np.int64, len(got))
        of = np.searchsorted(begins, starts, side="right") - 1
        return np.fromiter(got.ids, np.uint32, len(got)), np.bincount(of, minlength=len(pieces)).astype(np.int32)

    def _places(self, pieces: list[str]) -> np.ndarray:
        """Where in ``sizes`` each of these distinct pieces is; those not met before are encoded first."""
        if len(self.known) > self.remembered:
            self._forget(2)
            if len(self.known) > self.remembered // 2:
                self._forget()
        places = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        unknown = np.flatnonzero(places < 0)
        new = [pieces[i] for i in unknown]
        spaced = [p for p in new if p[:1] == " " and not p[1:2].isspace()]
        found = [self._new_ids(spaced[i:i + ENCODE_AT_ONCE]) for i in range(0, len(spaced), ENCODE_AT_ONCE)]
        if len(spaced) < len(new):
            others = [p for p in new if p[:1] != " " or p[1:2].isspace()]
            got = [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
            found.append((np.fromiter(chain.from_iterable(got), np.uint32), np.fromiter(map(len, got), np.int32, len(got))))
            new = spaced + others
        self.known.update(zip(new, range(len(self.sizes), len(self.sizes) + len(new))))
        self.ids, self.sizes = (np.concatenate([own, *more]) for own, more in zip((self.ids, self.sizes), zip(*found) if found else ((), ())))
        self.met = np.concatenate([self.met, np.zeros(len(new), np.int32)])
        places[unknown] = [self.known[pieces[i]] for i in unknown]
        self.met[places] += 1
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and for each text where its ids end."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        pieces, ends = _pieces(texts.cast(pa.large_string()))
        coded = pc.dictionary_encode(pieces)
        code = coded.indices.to_numpy().astype(np.int64) * 2 + 1
        code[np.r_[0, ends[:-1]]] -= 1  # a text's first piece has no space before it
        used = np.zeros(2 * len(coded.dictionary), bool)
        used[code] = True
        distinct, code = np.flatnonzero(used), (np.cumsum(used) - 1)[code]
        space = pa.array(["", " "], pa.large_string()).take(pa.array(distinct & 1))
        asked = pc.binary_join_element_wise(space, coded.dictionary.take(pa.array(distinct >> 1)), pa.scalar("", pa.large_string()))
        code = self._places(asked.to_numpy(zero_copy_only=False).tolist())[code]
        starts, size = np.cumsum(self.sizes) - self.sizes, self.sizes[code]
        until = np.cumsum(size)
        take = np.repeat((starts[code] - (until - size)).astype(np.int32), size)
        take += np.arange(len(take), dtype=np.int32)
        return self.ids[take], until[ends - 1]


@lru_cache(maxsize=1)
def encoder(definition: str, literal: bool = False, remembered: int | None = None) -> Encoder:
    """The encoder of this worker process; it stays from task to task with what it has learnt."""
    return Encoder(definition, literal, remembered)


def with_end(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same with ``end_id`` after each text's ids."""
    return np.insert(ids, ends, np.uint32(end_id)), ends + np.arange(1, len(ends) + 1)


def crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids written as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4", copy=False).tobytes())
