"""Text quality, learned from labelled documents.

Words get vectors by random indexing: each word and each word form has a fixed sparse random vector, and a word's own
vector sums those of its neighbours in the training sample. A document is the mean of its words' vectors. A small
two-layer network turns it into a probability, which a temperature fitted on unseen labelled documents calibrates.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: The form of a word keeps the class of each letter, digits as 9 and all other characters.
FORM = {**{ord(c): "A" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}, **{ord(c): "a" for c in "abcdefghijklmnopqrstuvwxyz"},
        **{ord(c): "9" for c in "0123456789"}}
AGAIN, RARE = "<again>", "<rare>"
CACHE_WORDS = 200_000


class Model(NamedTuple):
    rows: dict[str, int]
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float


def word_form(word: str) -> str:
    """The first two and last three characters by class, such as ``Aaaa.`` or ``AA!!``; letters beyond ASCII are ``a``."""
    form = word.translate(FORM)
    if not form.isascii():
        form = "".join(c if c.isascii() else "A" if c.isupper() else "a" if c.isalpha() else "#" for c in form)
    return "~" + (form if len(form) < 6 else form[:2] + form[-3:])


def _row(word: str, rows: dict[str, int]) -> int:
    found = rows.get(word.lower())
    return found if found is not None else rows.get(word_form(word), rows[RARE])


def _index_vector(word: str, size: int) -> np.ndarray:
    """A fixed vector with eight entries of +1 or -1 at places that the word's hash chooses."""
    rng = np.random.default_rng(zlib.crc32(word.encode("utf-8", "surrogatepass")))
    vector = np.zeros(size, np.float32)
    vector[rng.choice(size, 8, replace=False)] = rng.choice([-1, 1], 8)
    return vector


def _word_vectors(texts: list[list[str]], size: int, most_words: int, least_texts: int) -> tuple[dict, np.ndarray]:
    """Rows of the words and forms that enough sample texts use, and their vectors by random indexing."""
    used = Counter(w for words in texts for w in {w.lower() for w in words})
    forms = Counter(f for words in texts for f in {word_form(w) for w in words})
    names = [AGAIN, RARE]
    for counts in (forms, used):
        names += [w for w, n in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:most_words] if n >= least_texts]
    rows = {name: i for i, name in enumerate(dict.fromkeys(names))}
    index = np.stack([_index_vector(name, size) for name in rows])
    vectors = index.copy()
    for words in texts:
        at = np.array([_row(w, rows) for w in words], np.int64)
        for apart in (1, 2):
            if len(at) > apart:
                np.add.at(vectors, at[apart:], index[at[:-apart]])
                np.add.at(vectors, at[:-apart], index[at[apart:]])
    return rows, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(words: list[str], rows: dict[str, int], vectors: np.ndarray, known: dict[str, int]) -> np.ndarray:
    """The mean vector of a text's words and repeated neighbours; ``known`` remembers rows from text to text."""
    if not words:
        return np.zeros(vectors.shape[1], np.float32)
    counts = Counter(words)
    if len(known) > CACHE_WORDS:
        known.clear()
    at = []
    for word in counts:
        row = known.get(word)
        if row is None:
            row = known[word] = _row(word, rows)
        at.append(row)
    total = np.fromiter(counts.values(), np.float32, len(counts)) @ vectors[at]
    return (total + sum(map(eq, words, words[1:])) * vectors[rows[AGAIN]]) / len(words)


def _forward(x: np.ndarray, weights: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ weights[0] + weights[1])
    return hidden, hidden @ weights[2] + weights[3]


def _train(x: np.ndarray, y: np.ndarray, hidden: int, rounds: int, decay: float) -> tuple[np.ndarray, ...]:
    """Fit the two layers to labels 0 and 1 by gradient descent with adaptive steps."""
    rng = np.random.default_rng(0)
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
               rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, rounds + 1):
        h, z = _forward(x, weights)
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / len(y)
        back = np.outer(error, weights[2]) * (1 - h * h)
        slopes = [x.T @ back + decay * weights[0], back.sum(0), h.T @ error + decay * weights[2], error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope * slope
            weights[i] = weights[i] - 0.01 * first[i] / (1 - 0.9 ** step) / (
                np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return tuple(weights)


def _temperature(z: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the network's output under which the labels ``y`` are likeliest."""
    choices = np.geomspace(0.25, 16, 61)
    loss = [np.logaddexp(0, np.where(y == 1, -z, z) / t).mean() for t in choices]
    return float(choices[int(np.argmin(loss))]) if len(z) else 1.0


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        sample_rows: int = 4000, sample_chars: int = 30_000_000, size: int = 128, most_words: int = 20_000,
        least_texts: int = 8) -> Model:
    """Learn from a bounded sample: ``sample_rows`` labelled documents, or as many as ``sample_chars`` allow.

    Rows without label or text are left out, and the order of a hash of the id picks the sample. A fifth of it serves
    to calibrate only. Without any labelled document, or with labels of one kind only, every score is the share of 1
    among the labels (0.5 without any).
    """
    chosen = (labels.filter(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("_id"))
              .agg(F.max(label_col).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(sample_rows))
    rows = (docs.filter(F.col(text_col).isNotNull()).join(F.broadcast(chosen), F.col(id_col) == F.col("_id"))
            .select(F.col(text_col), "_label").orderBy(F.xxhash64("_id"), "_id"))
    texts, y, chars = [], [], 0
    for text, label in rows.toLocalIterator():
        chars += len(text)
        if chars > sample_chars and texts:
            break
        texts.append(text.split())
        y.append(label)
    y = np.array(y, np.float64)
    words, vectors = _word_vectors(texts, size, most_words, least_texts)
    known: dict[str, int] = {}
    x = np.stack([pooled(t, words, vectors, known) for t in texts]) if texts else np.zeros((0, size))
    share = float(y.mean()) if len(y) else 0.5
    mean, spread = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(size), np.ones(size))
    if share in (0.0, 1.0) or not len(y):
        flat = np.log(max(share, 1e-6) / max(1 - share, 1e-6))
        return Model(words, vectors, mean, spread, (np.zeros((size, 1)), np.zeros(1), np.zeros(1), np.array([flat])), 1.0)
    x = (x - mean) / spread
    held = np.arange(len(y)) % 5 == 4
    weights = _train(x[~held], y[~held], 32, 400, 1e-3)
    return Model(words, vectors, mean, spread, weights, _temperature(_forward(x[held], weights)[1], y[held]))


def quality_score(docs: DataFrame, model: Model, text_col: str = "text") -> Column:
    """The probability (0 to 1) that a row's text is good, as a column of ``docs``. Null counts as the empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, known = shared.value, {}
        for texts in batches:
            x = np.zeros((len(texts), model.vectors.shape[1]))
            for i, text in enumerate(texts):
                x[i] = pooled((text.as_py() or "").split(), model.rows, model.vectors, known)
            z = _forward((x - model.mean) / model.spread, model.weights)[1] / model.temperature
            yield pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return F.arrow_udf(score, "double")(F.col(text_col))
