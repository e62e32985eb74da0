"""Tell the language of each word, also where a text changes between languages.

A linear-chain conditional random field labels the words of a text.  What speaks
for a language are a word's beginning and end, the pairs and triples of letters
in it, and whether a language's word list has it; learned transitions say how
seldom the language changes from one word to the next.  Forward-backward gives
each word's probabilities, whose sum over the text decides on the document.

The field learns from stretches of labelled documents, several languages in one
sequence, so that it has seen texts that switch.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.texts import WORD, doc_texts, slices

TRAINING_DOCS = 300  # of each language
STRETCHES, STRETCH = 6, 16  # of each training document, spread over its whole text, and words in each
FEATURES = 1 << 15  # affixes and letter groups share so many weights
BLOCK = 128  # words that forward-backward takes one after another; blocks run side by side
REMEMBERED = 400_000
BATCH_BYTES = 4_000_000
UNKNOWN = "und"


def forward_backward(emission: np.ndarray, sizes: np.ndarray, move: np.ndarray, with_pairs: bool = False):
    """Probability of each label for each word of many sequences, and the expected number of each transition.

    ``emission`` has a row for each word of all sequences, ``sizes`` each
    sequence's number of words.  Long sequences are cut into blocks, which are
    first reduced to the matrix that leads through them.
    """
    labels, blocks = emission.shape[1], -(-sizes // BLOCK)
    doc = np.repeat(np.arange(len(sizes)), blocks)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    begin = (np.cumsum(sizes) - sizes)[doc] + place * BLOCK
    length = np.minimum(sizes[doc] - place * BLOCK, BLOCK)
    order = np.argsort(-length, kind="stable")  # at each step, the blocks that still have a word come first
    active = np.searchsorted(-length[order], -np.arange(1, BLOCK + 1), side="right")
    enter, leave = np.full((len(doc), labels), 1 / labels), np.ones((len(doc), labels))

    cut = np.flatnonzero((blocks > 1)[doc])
    if len(cut):
        cut = cut[np.argsort(-length[cut], kind="stable")]
        through = np.broadcast_to(np.eye(labels), (len(cut), labels, labels)).copy()
        for t in range(BLOCK):
            n = np.searchsorted(-length[cut], -(t + 1), side="right")
            step = through[:n] @ move * emission[begin[cut[:n]] + t][:, None, :]
            through[:n] = step / step.sum((1, 2), keepdims=True)
        row = np.zeros(len(doc), np.int64)
        row[cut] = np.arange(len(cut))
        by_place = np.split(cut[np.argsort(place[cut], kind="stable")], np.cumsum(np.bincount(place[cut]))[:-1])
        for now in by_place[1:]:
            enter[now] = np.einsum("bi,bij->bj", enter[now - 1], through[row[now - 1]])
            enter[now] /= enter[now].sum(1, keepdims=True)
        for now in by_place[:0:-1]:
            leave[now - 1] = np.einsum("bij,bj->bi", through[row[now]], leave[now])
            leave[now - 1] /= leave[now - 1].sum(1, keepdims=True)

    # The words in the order in which they are taken: the first of all blocks, then the second of all, and so on.
    at = np.r_[0, np.cumsum(active)]
    taken = np.concatenate([begin[order[:n]] + t for t, n in enumerate(active)]) if len(doc) else np.zeros(0, np.int64)
    likely, chance = np.ascontiguousarray(emission[taken].T), np.empty((labels, len(taken)))
    ahead, behind, pairs = enter[order].T.copy(), leave[order].T.copy(), np.zeros((labels, labels))
    first = ahead.copy()
    for t, n in enumerate(active):
        now = slice(at[t], at[t + 1])
        ahead = move.T @ ahead[:, :n] * likely[:, now]
        if t % 16 == 15:
            ahead /= ahead.sum(0)
        chance[:, now] = ahead
    for t, n in reversed(list(enumerate(active))):
        now = slice(at[t], at[t + 1])
        reached = likely[:, now] * behind[:, :n]
        chance[:, now] *= behind[:, :n]
        if with_pairs:
            before = chance[:, at[t - 1]:at[t - 1] + n] if t else first[:, :n]
            pairs += before / (before * (move @ reached)).sum(0) @ reached.T * move
        behind[:, :n] = move @ reached
        if t % 16 == 15:
            behind[:, :n] /= behind[:, :n].sum(0)
    result = np.empty_like(emission)
    result[taken] = (chance / chance.sum(0)).T
    return result, pairs


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the affixes and letter groups of lower-case words, and how many each word has.

    Pairs and triples of letters, where a word's ends count as letters, and its
    first and last three and four letters.  A word without letters has none.
    """
    lettered = np.fromiter((any(map(str.isalpha, w)) for w in words), bool, len(words))
    marked = "".join(f"^{w}$" for w, has in zip(words, lettered) if has)
    letters = np.frombuffer(marked.encode("utf-32-le", "replace"), np.uint32)
    size = np.fromiter((len(w) + 2 for w, has in zip(words, lettered) if has), np.int64, lettered.sum())
    word, begin = np.repeat(np.arange(len(size)), size), np.cumsum(size) - size
    owners, numbers, group = [], [], letters
    for n in range(2, 6):
        group = group[:-1] * np.uint32(0x01000193) ^ letters[n - 1:]
        if n < 4:
            whole = np.arange(len(group))
            whole = whole[whole + n <= (begin + size)[word[whole]]]
        else:
            whole = np.concatenate([begin[size >= n], (begin + size - n)[size > n]])
        owners.append(word[whole])
        mixed = (group[whole] ^ group[whole] >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
        numbers.append((mixed >> np.uint32(17)).astype(np.int64))
    owner = np.concatenate(owners)
    order, many = np.argsort(owner, kind="stable"), np.zeros(len(words), np.int64)
    many[lettered] = np.bincount(owner, minlength=len(size))
    return np.concatenate(numbers)[order], many


@dataclass
class LanguageModel:
    languages: list[str]
    lexicon: dict[str, int] = field(default_factory=dict)  # word: number of the language whose list has it
    weights: np.ndarray = None  # of each feature, then of each word list, for each language
    transitions: np.ndarray = None  # logarithms

    def described(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The features of all words in one array, word lists included, and how many each has."""
        numbers, many = features(words)
        listed = np.fromiter((self.lexicon.get(w, -1) for w in words), np.int64, len(words))
        has = listed >= 0
        return np.insert(numbers, np.cumsum(many)[has], FEATURES + listed[has]), many + has

    def evidence(self, numbers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What each word says for each language, as logarithms; nothing if it has no features."""
        out = np.zeros((len(sizes), len(self.languages)))
        some = np.flatnonzero(sizes)
        if len(some):
            out[some] = np.add.reduceat(self.weights[numbers], (np.cumsum(sizes) - sizes)[some]) / np.sqrt(sizes[some])[:, None]
        return out

    def move(self) -> np.ndarray:
        return np.exp(self.transitions - self.transitions.max())


def likelihoods(evidence: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(evidence - evidence.max(1, keepdims=True), -30))


def _lexicon(stretches: list[tuple[int, list[str]]], languages: int) -> dict[str, int]:
    """Words that three stretches have, nine in ten of them in one language."""
    seen = defaultdict(lambda: np.zeros(languages))
    for label, words in stretches:
        for w in set(words):
            seen[w][label] += 1
    return {w: int(n.argmax()) for w, n in seen.items() if n.sum() >= 3 and n.max() >= 0.9 * n.sum() and any(map(str.isalpha, w))}


def fit(labelled: list[tuple[str, list[str]]], steps: int = 30, rate: float = 0.15, decay: float = 1e-4) -> LanguageModel:
    """Fit a field to stretches of words, each in one language.

    Stretches are joined in a random order into sequences, so the labels change
    where they meet.  Without stretches the model knows no language.
    """
    languages = sorted({lang for lang, _ in labelled})
    model = LanguageModel(languages)
    if not languages:
        return model
    number = {lang: i for i, lang in enumerate(languages)}
    stretches = [(number[lang], [w.lower() for w in words]) for lang, words in labelled]
    model.lexicon = _lexicon(stretches, len(languages))
    draw = np.random.default_rng(11)
    order = draw.permutation(len(stretches))
    words = [w for i in order for w in stretches[i][1]]
    truth = np.repeat([stretches[i][0] for i in order], [len(stretches[i][1]) for i in order])
    sizes = np.array([sum(len(stretches[i][1]) for i in order[a:a + 8]) for a in range(0, len(order), 8)])
    sizes = sizes[sizes > 0]
    distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
    code = np.fromiter(map(distinct.get, words), np.int64, len(words))
    numbers, many = model.described(list(distinct))
    owner, share = np.repeat(np.arange(len(many)), many), np.repeat(1 / np.sqrt(np.maximum(many, 1)), many)
    model.weights = np.zeros((FEATURES + len(languages), len(languages)))
    model.transitions = np.zeros((len(languages), len(languages)))
    wanted = np.eye(len(languages))[truth]
    first = np.ones(len(truth), bool)
    first[np.cumsum(sizes)[:-1]] = False
    met = np.zeros_like(model.transitions)
    later = np.flatnonzero(first[1:]) + 1
    np.add.at(met, (truth[later - 1], truth[later]), 1)
    moments = [np.zeros_like(p) for p in (model.weights, model.transitions) for _ in range(2)]
    for step in range(1, steps + 1):
        chance, pairs = forward_backward(likelihoods(model.evidence(numbers, many)[code]), sizes, model.move(), with_pairs=True)
        error = np.stack([np.bincount(code, e, len(many)) for e in (wanted - chance).T], axis=1)[owner] * share[:, None]
        slope = np.stack([np.bincount(numbers, e, len(model.weights)) for e in error.T], axis=1) / len(truth)
        for i, (p, s) in enumerate(((model.weights, slope - decay * model.weights), (model.transitions, (met - pairs) / len(truth)))):
            moments[2 * i] = 0.9 * moments[2 * i] + 0.1 * s
            moments[2 * i + 1] = 0.99 * moments[2 * i + 1] + 0.01 * s ** 2
            p += rate * moments[2 * i] / (1 - 0.9 ** step) / (np.sqrt(moments[2 * i + 1] / (1 - 0.99 ** step)) + 1e-9)
    return model


def fit_from(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> LanguageModel:
    """Fit on ``text, lang`` of at most ``training_docs`` documents of each language, chosen by a hash of the text.

    A document gives at most ``STRETCHES`` stretches of ``STRETCH`` words, spread
    over its whole text, so the sample's size doesn't depend on how long texts are.
    Rows without a language or words are not used.
    """
    named = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).where("lang is not null and text is not null")
    keys = named.select("lang", F.xxhash64("text").alias("hash")).distinct().withColumn("part", F.pmod("hash", F.lit(64)))
    for group in (["lang", "part"], ["lang"]):  # first of each part, so that no task gets all texts of a frequent language
        first = F.row_number().over(Window.partitionBy(*group).orderBy("hash"))
        keys = keys.withColumn("n", first).where(F.col("n") <= training_docs).drop("n")
    keys = keys.drop("part")
    chosen = named.withColumn("hash", F.xxhash64("text")).join(F.broadcast(keys), ["lang", "hash"])
    words = chosen.select("lang", "hash", F.regexp_extract_all("text", F.lit(f"({WORD})"), 1).alias("words")).where(F.size("words") > 0)
    begin = lambda i: F.floor(F.size("words") * i / STRETCHES).cast("int")
    parts = F.transform(F.sequence(F.lit(0), F.lit(STRETCHES - 1)), lambda i: F.slice(
        "words", begin(i) + 1, F.least(F.lit(STRETCH), begin(i + 1) - begin(i))))
    rows = words.select("lang", "hash", F.filter(parts, lambda p: F.size(p) > 0).alias("parts")).dropDuplicates(["lang", "hash"]).collect()
    return fit([(r.lang, list(p)) for r in sorted(rows, key=lambda r: (r.lang, r.hash)) for p in r.parts])


class _Labeller:
    """Labels texts with a model and remembers what it found out about words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self):
        self.known: dict[str, int] = {}
        self.likely, self.lettered = np.zeros((0, len(self.model.languages))), np.zeros(0, bool)

    def _codes(self, words: list[str]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self._forget()
        new = [w for w in words if w not in self.known]
        numbers, sizes = self.model.described(new)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.likely = np.concatenate([self.likely, likelihoods(self.model.evidence(numbers, sizes))])
        self.lettered = np.concatenate([self.lettered, sizes > 0])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def label(self, texts: pa.Array):
        """For each text its language, score and runs ``(language, first word, word after the last)``."""
        cut = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.utf8_lower(texts.cast(pa.large_string()))))
        sizes = pc.list_value_length(cut).to_numpy()
        coded = pc.dictionary_encode(cut.flatten())
        code = self._codes(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        chance, _ = forward_backward(self.likely[code], sizes, self.model.move())
        begins, lettered = np.cumsum(sizes) - sizes, self.lettered[code]
        shares = np.add.reduceat(chance * lettered[:, None], begins)
        total = shares.sum(1)
        best = np.where(total > 0, shares.argmax(1), -1)
        score = np.divide(shares.max(1), total, out=np.zeros(len(total)), where=total > 0)
        # A word without letters goes with the word before it.
        word = chance.argmax(1)
        starts = np.zeros(len(word), bool)
        starts[begins] = True
        starts[1:] |= word[1:] != word[:-1]
        at = np.flatnonzero(starts)
        text = np.searchsorted(begins, at, side="right") - 1
        until = np.r_[at[1:], len(word)] - begins[text]
        names = pa.array([*self.model.languages, None], pa.string())
        runs = pa.StructArray.from_arrays([names.take(pa.array(word[at])), pa.array((at - begins[text]).astype(np.int32)), pa.array(until.astype(np.int32))],
                                          ["lang", "start", "end"])
        offsets = pa.array(np.r_[0, np.cumsum(np.bincount(text, minlength=len(sizes)))].astype(np.int32))
        known = pa.array(best >= 0)
        runs = pc.if_else(known, pa.ListArray.from_arrays(offsets, runs), pa.scalar([], pa.list_(runs.type)))
        return pc.fill_null(names.take(pa.array(np.where(best < 0, len(names) - 1, best))), UNKNOWN), pa.array(np.minimum(score, 1.0)), runs


_LABELLER: list = []


def _labeller(model: LanguageModel) -> _Labeller:
    """One labeller for a worker process; it stays as long as its tasks use the same model."""
    if not _LABELLER or _LABELLER[0].model is not model:
        _LABELLER[:] = [_Labeller(model)]
    return _LABELLER[0]


def label(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, runs`` for each document.

    ``score`` is the expected share of the text's words in the predicted language,
    where words without letters don't count.  ``runs`` are the stretches of words in one language.
    A text without letters, or a missing one, is ``und`` with score 0 and no runs,
    and so is every text if the model knows no language.
    """
    if not model.languages:
        return doc_texts(docs).select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                                      F.array().cast("array<struct<lang:string,start:int,end:int>>").alias("runs"))
    sent = docs.sparkSession.sparkContext.broadcast(model)  # its size is set by FEATURES and the training documents

    def run(batches):
        labeller = _labeller(sent.value)
        for part in slices(batches, BATCH_BYTES):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *labeller.label(part.column("text"))],
                                             names=["doc_id", "lang_pred", "score", "runs"])

    return doc_texts(docs).mapInArrow(run, "doc_id bigint, lang_pred string, score double, runs array<struct<lang:string,start:int,end:int>>")
