"""Toxic documents and their offending sentences, learned from document labels alone.

A document is a bag of sentences, and it is toxic if any of them is: one minus the product of the sentences' chances of
being clean (noisy-or). Training fits word weights so that this combination meets the documents' labels; the sentences
that raise a document's score then fall out without any sentence ever having been labelled. Besides whole words, their
openings carry weights, so that an ending that was never seen does not hide a known stem.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strataflow.llm import text as tx
from strataflow.llm.corpus import id_and_text
from strataflow.llm.labels import labelled_sample

#: Labelled documents that the weights are fitted on.
SAMPLE_ROWS = 8000
#: Documents of the sample that a word must occur in to have a weight.
LEAST_DOCS = 4
#: Standard errors by which a word's share of toxic documents must exceed that of all documents.
LEAST_EXCESS = 2.5
#: Sentences less likely to offend than this add nothing to their text, however many there are.
LEAST_CHANCE = 0.05
#: Bytes of the openings that count as stems.
STEMS = (4, 5, 6)
#: Distinct words whose weight a worker remembers.
KNOWN_WORDS = 1 << 20
#: Full stops, marks and line ends part sentences; other signs part words; A to Z become lower case.
_NORMAL = bytes(
    0x0A if b in b".!?\n" else b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)


def sentences(text: str) -> list[tuple[int, int, set[bytes]]]:
    """First and last byte (exclusive) and the distinct words of each sentence that has any."""
    out, at = [], 0
    for part in text.encode().translate(_NORMAL).split(b"\n"):
        if words := part.split():
            out.append((at, at + len(part), set(words)))
        at += len(part) + 1
    return out


def features(word: bytes) -> list[bytes]:
    """A word and its stems."""
    return [word, *(word[:n] + b"*" for n in STEMS if len(word) >= n)]


class _Weights(dict):
    """The summed weight of each word, worked out when it is first met."""

    def __init__(self, weights: dict[bytes, float]):
        self.of = weights.get

    def __missing__(self, word: bytes) -> float:
        if len(self) > KNOWN_WORDS:
            self.clear()
        self[word] = total = sum(self.of(f, 0.0) for f in features(word))
        return total


@dataclass
class ToxicityModel:
    """Weights of words and stems; those that are not listed weigh nothing."""

    weights: dict[bytes, float]
    bias: float

    @cached_property
    def by_word(self) -> _Weights:
        return _Weights(self.weights)

    def chances(self, words: list[set[bytes]]) -> np.ndarray:
        weight = self.by_word.__getitem__
        sums = np.array([sum(map(weight, own)) for own in words])
        chances = 1 / (1 + np.exp(-np.clip(sums + self.bias, -50, 50)))
        return np.where(chances >= LEAST_CHANCE, chances, 0.0)

    def judge(self, text: str, offending: float) -> tuple[float, list[dict]]:
        """The document's score, and the places (in characters) of sentences that reach ``offending`` by themselves."""
        parts = sentences(text)
        if not parts:
            return 0.0, []
        chances = self.chances([words for _, _, words in parts])
        bad = np.flatnonzero(chances >= offending)
        data = text.encode() if len(bad) else b""
        spans = [{"first": len(data[: parts[i][0]].decode()), "last": len(data[: parts[i][1]].decode())} for i in bad]
        return max(0.0, float(-np.expm1(np.log1p(-np.minimum(chances, 1 - 1e-12)).sum()))), spans


def _telling(texts: list[str], toxic: np.ndarray) -> list[bytes]:
    """Words and stems that toxic documents hold clearly more often than others do."""
    every, bad = Counter(), Counter()
    for text, mark in zip(texts, toxic, strict=True):
        own = {f for _, _, words in sentences(text) for w in words for f in features(w)}
        every.update(own)
        if mark:
            bad.update(own)
    share = toxic.mean()
    least = LEAST_EXCESS * np.sqrt(share * (1 - share))
    return sorted(w for w, n in bad.items() if every[w] >= LEAST_DOCS and n - share * every[w] > least * np.sqrt(every[w]))


def fit(texts: list[str], toxic: np.ndarray, steps: int = 300, sparse: float = 2e-5) -> ToxicityModel:
    """Fit word weights by proximal gradient steps on the noisy-or loss; a penalty keeps idle words at zero."""
    names = _telling(texts, toxic) if toxic.any() and not toxic.all() else []
    ids = {w: i for i, w in enumerate(names)}
    if not names:
        return ToxicityModel({}, 30.0 if len(toxic) and toxic.all() else -30.0)
    doc_of, pairs = [], []
    for doc, text in enumerate(texts):
        for _, _, words in sentences(text):
            pairs += [(len(doc_of), ids[f]) for w in words for f in features(w) if f in ids]
            doc_of.append(doc)
    doc_of, (at, word) = np.array(doc_of), np.array(pairs).T
    weights, bias = np.zeros(len(names)), -5.0
    mean, square = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1):
        sums = np.bincount(at, weights[word], len(doc_of)) + bias
        chance = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
        clean = np.exp(np.bincount(doc_of, np.log1p(-np.minimum(chance, 1 - 1e-12)), len(texts)))
        pull = np.where(toxic, -clean / np.maximum(1 - clean, 1e-6), 1.0)  # slope of the loss in a sentence's log-odds
        slope = pull[doc_of] * chance / len(texts)
        slopes = np.append(np.bincount(word, slope[at], len(names)), slope.sum())
        mean, square = 0.9 * mean + 0.1 * slopes, 0.99 * square + 0.01 * slopes**2
        rate = 0.1 / (np.sqrt(square / (1 - 0.99**step)) + 1e-5)
        moved = np.append(weights, bias) - rate * mean / (1 - 0.9**step)
        weights, bias = moved[:-1], min(moved[-1], -3.0)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate[:-1] * sparse, 0)
    return ToxicityModel({w: float(x) for w, x in zip(names, weights, strict=True) if abs(x) > 0.01}, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` documents that ``labels.toxic`` marks, none of them from the held-out fold."""
    return fit(*labelled_sample(docs, labels, "toxic", rows))


def score_toxicity(docs: DataFrame, model: ToxicityModel, offending: float = 0.5) -> DataFrame:
    """Score each whole text and locate its offending sentences.

    Returns one row per input row: ``doc_id``, ``score`` (the chance that the text is toxic) and ``sentences``, the places
    of sentences that reach ``offending`` alone, as character positions (the last exclusive). Only ``text`` is looked at.
    Sentences without a suspicious word add nothing, so a text does not become toxic by its length. Null and empty texts
    score 0. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in tx.blocks(batches):
            judged = [shared.value.judge(t or "", offending) for t in rows.column("text").to_pylist()]
            scores, places = zip(*judged, strict=True)
            columns = [rows.column("doc_id"), pa.array(scores, pa.float64()), pa.array(places, spans)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "sentences"])

    columns = id_and_text(docs)
    return columns.mapInArrow(run, "doc_id long, score double, sentences array<struct<first:long,last:long>>")
