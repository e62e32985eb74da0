"""Score documents for quality with a small network over random-indexing word vectors.

Random indexing gives every word a fixed sparse vector of a few +1 and -1; a word's
meaning is the sum of those of the words near it.  Words seen in few training
documents share the vector of their shape (case, digits, signs), so that new words
have one too.  A document is the mean and spread of its word vectors.  A network of
two layers turns that into odds, and a temperature, fitted on documents that the
network has not seen, turns odds into probabilities that can be trusted.

The model is fitted on the driver from at most ``max_training_docs`` labelled
documents.  Scoring reads every document whole.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.texts import doc_texts, slices

DIMENSIONS = 64
NONZERO = 8
NEAR = 2  # words on either side
VOCABULARY = 20_000
MIN_DOCS = 3
HIDDEN = 32
MAX_TRAINING_DOCS = 6_000
BATCH_BYTES = 8_000_000
_TOKEN = re.compile(r"[^\W\d_]+|\d+|(?:[^\w\s]|_)+")


def shape(token: str) -> str:
    """What kind of token it is: its case, digits, or its first sign and whether more follow."""
    if token[0].isdigit():
        return "<9>"
    if not token[0].isalpha():
        return f"<{token[0]}{'+' * (len(token) > 1)}>"
    return "<X>" if len(token) > 1 and token.isupper() else "<Xx>" if token[0].isupper() else "<x>"


def index_vector(word: str) -> np.ndarray:
    """The fixed sparse vector of a word, the same everywhere."""
    draw = np.random.default_rng(zlib.crc32(word.encode()))
    vector = np.zeros(DIMENSIONS, np.float32)
    vector[draw.choice(DIMENSIONS, NONZERO, replace=False)] = draw.choice([-1.0, 1.0], NONZERO)
    return vector


class Vocabulary(dict):
    """Number of each word; a word that isn't known has the number of its shape, the last one for a new shape."""

    def __missing__(self, token: str) -> int:
        return self.get(shape(token), 0)


@dataclass
class QualityModel:
    """Word vectors, network and temperature; without training data it gives ``prior`` to all."""

    prior: float = 0.5
    words: Vocabulary = field(default_factory=Vocabulary)
    vectors: np.ndarray | None = None
    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    layers: list[np.ndarray] = field(default_factory=list)
    temperature: float = 1.0

    def numbers(self, text: str) -> np.ndarray:
        return np.fromiter(map(self.words.__getitem__, _TOKEN.findall(text)), np.int64)

    def features(self, texts: list[str]) -> np.ndarray:
        """Mean and standard deviation of each text's word vectors; zeros for a text without words."""
        out = np.zeros((len(texts), 2 * DIMENSIONS), np.float32)
        for i, text in enumerate(texts):
            number, count = np.unique(self.numbers(text), return_counts=True)
            if len(number):
                vectors, weight = self.vectors[number], (count / count.sum()).astype(np.float32)
                mean = weight @ vectors
                out[i] = np.concatenate([mean, np.sqrt(np.maximum(weight @ vectors ** 2 - mean ** 2, 0))])
        return out

    def odds(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of good quality for each text, from 0 to 1."""
        if self.vectors is None:
            return np.full(len(texts), self.prior)
        return 1 / (1 + np.exp(-np.clip(self.odds(self.features(texts)) / self.temperature, -30, 30).astype(np.float64)))


def _word_vectors(model: QualityModel, texts: list[str]) -> None:
    docs = Counter()
    for text in texts:
        docs.update(set(_TOKEN.findall(text)))
    shapes = sorted({shape(w) for w in docs})
    common = sorted((w for w, n in docs.items() if n >= MIN_DOCS), key=lambda w: (-docs[w], w))[:VOCABULARY]
    model.words = Vocabulary((w, i) for i, w in enumerate(["", *shapes, *common]))
    index = np.array([index_vector(w) for w in model.words])
    # A word's own vector and its shape's stand beside its context, so that form counts as well as company.
    kinds = np.array([index[model.words.get(shape(w), 0)] if w and w[0] != "<" else index[i] for i, w in enumerate(model.words)])
    context = np.zeros_like(index)
    for text in texts:
        number = model.numbers(text)
        for away in range(1, NEAR + 1):
            np.add.at(context, number[away:], index[number[:-away]])
            np.add.at(context, number[:-away], index[number[away:]])
    norm = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-6)
    model.vectors = (norm(context) + norm(kinds)).astype(np.float32)


def _train(model: QualityModel, x: np.ndarray, y: np.ndarray, steps: int = 400, rate: float = 0.01, decay: float = 1e-3) -> None:
    """Full-batch Adam on the logistic loss, where both labels weigh the same in sum."""
    draw = np.random.default_rng(7)
    model.layers = [draw.normal(0, (2 * DIMENSIONS) ** -0.5, (2 * DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), draw.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    x = (x - model.centre) / model.scale
    first, second = ([np.zeros_like(p) for p in model.layers] for _ in range(2))
    for step in range(1, steps + 1):
        w1, b1, w2, b2 = model.layers
        hidden = np.tanh(x @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - y) * weight
        back = np.outer(error, w2) * (1 - hidden ** 2)
        for i, slope in enumerate((x.T @ back + decay * w1, back.sum(0), hidden.T @ error + decay * w2, np.array([error.sum()]))):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope ** 2
            model.layers[i] = model.layers[i] - rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)


def fit(texts: list[str], labels: list[int]) -> QualityModel:
    """Fit a model; every fifth text only sets the temperature.  With one label alone, its share is the score of all."""
    y = np.array(labels, np.float64)
    model = QualityModel(prior=float(y.mean()) if len(y) else 0.5)
    if len(y) < 10 or len(set(labels)) < 2:
        return model
    _word_vectors(model, texts)
    x = model.features(texts).astype(np.float64)
    held = np.arange(len(y)) % 5 == 0
    model.centre, model.scale = x[~held].mean(0), x[~held].std(0) + 0.02
    _train(model, x[~held], y[~held])
    odds = model.odds(x[held])
    loss = lambda t: np.logaddexp(0, np.where(y[held] == 1, -odds, odds) / t).mean()
    model.temperature = min(np.geomspace(0.25, 8, 60), key=loss)
    model.layers = [p.astype(np.float32) for p in model.layers]
    return model


def fit_from(docs: DataFrame, labels: DataFrame, max_training_docs: int = MAX_TRAINING_DOCS) -> QualityModel:
    """Fit on ``labels`` (doc_id, quality), or on so many of them, chosen by a hash of the id.

    Labels other than 0 and 1, and labels without a document, are not used.
    """
    chosen = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")) \
        .where("quality in (0, 1) and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_docs)
    rows = doc_texts(docs).join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(max_training_docs).collect()
    return fit([r.text for r in rows], [r.quality for r in rows])


def score(docs: DataFrame, model: QualityModel, with_text: bool = True, name: str = "_score") -> DataFrame:
    """``docs`` with a score, in column ``name``, for each text, with or without the text; a missing text scores as an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # its size is set by VOCABULARY
    kept = docs.columns if with_text else [c for c in docs.columns if c != "text"]

    def run(batches):
        for part in slices(batches, BATCH_BYTES):
            found = sent.value.scores([t or "" for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(found, pa.float64())], names=[*kept, name])

    kinds = dict(docs.dtypes)
    return docs.mapInArrow(run, ", ".join(f"`{c}` {kinds[c]}" for c in kept) + f", `{name}` double")
