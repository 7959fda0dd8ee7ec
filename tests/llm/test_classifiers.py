"""Both classifiers are fitted and judged on texts made up for these tests."""

import random
import zlib

import numpy as np
import pytest

from strataflow.llm import quality, toxicity
from strataflow.llm.labels import labelled_sample

PARTS = ["la", "ro", "mi", "ten", "sol", "ka", "pe", "du"]


def word(rng):
    return "".join(rng.choices(PARTS, k=rng.randint(1, 3)))


def line(rng, n):
    return " ".join(word(rng) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def marked(spark):
    """Texts, of which some are lists or shouting (bad quality) and some hold an insult made up for the test (toxic)."""
    rng = random.Random(8)
    rows, marks = [], []
    for i in range(900):
        lines = [line(rng, rng.randint(4, 12)) for _ in range(rng.randint(2, 9))]
        toxic = rng.random() < 0.3
        if toxic:
            at = rng.randrange(len(lines))
            lines[at] = lines[at][:-1] + f" grumbl{rng.choice(['er', 'ing', 'ox'])} {word(rng)}."
        text = " ".join(lines)
        good = rng.random() > 0.25
        if not good:
            text = text.upper().replace(" ", "!! ") if rng.random() < 0.5 else text.replace(" ", " | ")
        rows.append((i, text))
        marks.append((i, float(good), float(toxic), "x"))
    labels = spark.createDataFrame(marks + [(None, 1.0, 1.0, "x"), (9999, None, None, "x")], "doc_id long, quality double, toxic double, text string")
    return rows, marks, labels


ODD = [(5000, None), (5001, ""), (5002, "word " * 30000), (5003, "\x00 \x01"), (5003, "\x00 \x01"), (None, "no id.")]


def accuracy(scores, marks, column):
    kept = [m for m in marks if zlib.crc32(str(m[0]).encode()) % 5 == 0]
    return sum((scores[m[0]] >= 0.5) == (m[column] > 0) for m in kept) / len(kept)


def test_quality_on_held_out_rows(corpus, marked):
    rows, marks, labels = marked
    docs = corpus(rows + ODD)
    found = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    assert len(found) == len(rows) + len(ODD)
    assert all(0 <= r.score <= 1 for r in found)
    assert accuracy({r.doc_id: r.score for r in found}, marks, 1) > 0.95


def test_toxicity_on_held_out_rows(corpus, marked):
    rows, marks, labels = marked
    docs = corpus(rows + ODD)
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert len(found) == len(rows) + len(ODD)
    assert accuracy({r.doc_id: r.score for r in found}, marks, 2) > 0.95
    texts = dict(rows)
    places = [texts[r.doc_id][s.first : s.last] for r in found for s in r.sentences if r.doc_id in texts]
    assert sum("grumbl" in p.lower() for p in places) > 0.95 * len(places) > 100


def test_length_alone_does_not_condemn_a_text():
    rng = random.Random(9)
    texts = [" ".join(line(rng, 8) for _ in range(6)) for _ in range(600)]
    toxic = np.array([i % 4 == 0 for i in range(600)])
    model = toxicity.fit([t + " You grumbler." * bool(mark) for t, mark in zip(texts, toxic, strict=True)], toxic)
    clean = " ".join(line(rng, 8) for _ in range(20_000))
    assert model.judge(clean, 0.5)[0] < 0.5
    assert model.judge(clean + " You grumbler.", 0.5)[0] > 0.5


def test_sample_leaves_out_the_held_out_fold(corpus, marked):
    rows, marks, labels = marked
    docs = corpus(rows)
    texts, good = labelled_sample(docs, labels, "quality", 10_000)
    kept = [i for i, _ in rows if zlib.crc32(str(i).encode()) % 5]
    assert texts == [rows[i][1] for i in kept]
    assert good.tolist() == [marks[i][1] > 0 for i in kept]
    assert len(labelled_sample(docs, labels, "quality", 50)[0]) == 50


def test_without_labels_or_rows(corpus, marked):
    _, _, labels = marked
    none = labels.limit(0)
    docs = corpus([(1, "some text")])
    assert quality.score_quality(docs, quality.fit_quality(docs, none)).first().score == 0.5
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none)).first().score < 0.01
    assert quality.score_quality(corpus([]), quality.fit_quality(corpus([]), labels)).count() == 0
    assert toxicity.score_toxicity(corpus([]), toxicity.fit_toxicity(corpus([]), labels)).count() == 0
