"""Text quality from random-indexing word vectors and a small network.

Every word has a sparse random index vector. Its word vector is what the index vectors of its neighbours add up to over
the training texts, so words used alike lie near each other. Rare words share the vector of their form: their case and
punctuation. A document is the mean of its words' vectors; a two-layer network turns that mean into a probability, whose
temperature is set on rows that the network did not see.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strataflow.llm import text as tx
from strataflow.llm.corpus import id_and_text, with_row
from strataflow.llm.labels import labelled_sample

#: Labelled documents that the vectors and the network are fitted on.
SAMPLE_ROWS = 6000
WIDTH = 64
#: Documents of the sample that a word must occur in to have a vector of its own.
LEAST_DOCS = 5
_LETTERS = bytes(b for b in range(256) if chr(b).isalnum() or b >= 0x80)
_AGAIN = b"\x00again"


def form(word: bytes) -> bytes:
    """Case and first punctuation marks of a word, such as ``A!!`` or ``a,``."""
    case = b"\x00A" if word.isupper() else b"\x00a" if word.islower() else b"\x00x"
    return case + word.translate(None, _LETTERS)[:3]


@dataclass
class QualityModel:
    """A fitted classifier, small enough to send to every worker."""

    terms: dict[bytes, int]
    vectors: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def codes(self, text: str) -> np.ndarray:
        """The vector number of each word; a word that repeats the one before it adds a mark."""
        words = text.encode().split()
        known = self.terms.get
        codes = [c if (c := known(w)) is not None else known(form(w), 0) for w in words]
        again = sum(map(operator.eq, words, words[1:]))
        return np.array(codes + [self.terms[_AGAIN]] * again, np.int64)

    def pooled(self, text: str) -> np.ndarray:
        codes = self.codes(text)
        return self.vectors[codes].mean(axis=0) if len(codes) else np.zeros(WIDTH, np.float32)

    def margins(self, pooled: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.layers
        return np.tanh(pooled @ first + bias) @ second + last

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probabilities of good quality."""
        if not texts:
            return np.zeros(0)
        margins = self.margins(np.stack([self.pooled(t or "") for t in texts]))
        return 1 / (1 + np.exp(-np.clip(margins / self.temperature, -30, 30)))


def _word_vectors(texts: list[str]) -> tuple[dict[bytes, int], np.ndarray]:
    """Terms of the sample and their vectors."""
    seen = Counter()
    for text in texts:
        seen.update(set(text.encode().split()))
    own = sorted(w for w, n in seen.items() if n >= LEAST_DOCS)
    terms = {t: i for i, t in enumerate([b"\x00other", _AGAIN, *sorted({form(w) for w in seen}), *own])}
    rng = np.random.default_rng(11)
    index = (rng.random((len(terms), WIDTH)) < 8 / WIDTH) * rng.choice([-1.0, 1.0], (len(terms), WIDTH))
    context = np.zeros_like(index)
    reader = QualityModel(terms, index, [])
    for text in texts:
        codes = reader.codes(text)
        for step in (1, 2):
            np.add.at(context, codes[step:], index[codes[:-step]])
            np.add.at(context, codes[:-step], index[codes[step:]])
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)
    return terms, (context + index / np.sqrt(8)).astype(np.float32)


def _train(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 600) -> list[np.ndarray]:
    """Fit the two layers by Adam on the logistic loss, both classes weighing the same."""
    rng = np.random.default_rng(5)
    layers = [rng.normal(0, 0.3, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.3, hidden), np.zeros(1)]
    mean, square = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    weight = np.where(y, 0.5 / max(1, y.sum()), 0.5 / max(1, (~y).sum()))
    for step in range(1, steps + 1):
        inner = np.tanh(x @ layers[0] + layers[1])
        error = weight * (1 / (1 + np.exp(-np.clip(inner @ layers[2] + layers[3], -30, 30))) - y)
        back = np.outer(error, layers[2]) * (1 - inner**2)
        slopes = [x.T @ back + 1e-4 * layers[0], back.sum(0), inner.T @ error + 1e-4 * layers[2], error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.999 * square[i] + 0.001 * slope**2
            layers[i] = layers[i] - 0.02 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return layers


def fit(texts: list[str], good: np.ndarray) -> QualityModel:
    """Fit a model on labelled texts. Without both labels every score is the share of good texts (0.5 without any)."""
    terms, vectors = _word_vectors(texts)
    model = QualityModel(terms, vectors, [np.zeros((WIDTH, 1)), np.zeros(1), np.zeros(1), np.zeros(1)])
    if good.all() or not good.any():
        model.layers[3] = np.array([0.0 if not len(good) else 30.0 if good.all() else -30.0])
        return model
    x = np.stack([model.pooled(t) for t in texts]).astype(np.float64)
    kept = np.arange(len(x)) % 5 > 0
    model.layers = _train(x[kept], good[kept])
    margins, truth = (model.margins(x[~kept]), good[~kept]) if (~kept).sum() > 50 else (model.margins(x), good)
    choices = np.geomspace(0.25, 16, 40)
    losses = [np.logaddexp(0, np.where(truth, -margins, margins) / t).mean() for t in choices]
    model.temperature = float(choices[int(np.argmin(losses))])
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``rows`` documents that ``labels.quality`` marks, none of them from the held-out fold."""
    return fit(*labelled_sample(docs, labels, "quality", rows))


def score_quality(docs: DataFrame, model: QualityModel, keep_rows: bool = False) -> DataFrame:
    """The probability that each whole text is of good quality: ``doc_id`` and ``score``, one row per input row.
    With ``keep_rows`` a struct ``row`` holds the input's other columns, and ``text`` the text.

    Only ``text`` is looked at. Null and empty texts have no words and get the score of a document without features.
    An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in tx.blocks(batches):
            scores = shared.value.scores(rows.column("text").to_pylist())
            text = {"text": rows.column("text")} if keep_rows else {}
            yield tx.result(rows, score=pa.array(scores, pa.float64()), **text)

    texts = id_and_text(docs, keep_rows)
    return texts.mapInArrow(run, with_row("doc_id long, score double" + ", text string" * keep_rows, texts))
