import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from strataflow.llm import imatch


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdeé", k=4)) for _ in range(1500)]
    out = [(i * 3, " ".join(rng.choices(words, k=rng.choice([6, 60, 600])))) for i in range(300)]
    out += [(1, None), (2, ""), (4, "é"), (7, out[9][1]), (7, out[9][1]), (2000, "Word, WORD; word")]
    rng.shuffle(out)
    return out


def test_lexicon_holds_the_band(corpus, rows, monkeypatch):
    texts = {t or "" for _, t in rows}
    seen = Counter(w for t in texts for w in set(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower())))
    expected = {w for w, n in seen.items() if 0.02 * len(texts) <= n <= 0.1 * len(texts)}
    copied = rows + [(5000 + i, rows[i % 7][1]) for i in range(150)]
    for most in (imatch.BROADCAST_TERMS, 1):  # with and without a broadcast of the candidates and of the copies
        monkeypatch.setattr(imatch, "BROADCAST_TERMS", most)
        monkeypatch.setattr(imatch, "BROADCAST_COPIES", most)
        found = imatch.fit_lexicon(corpus(copied), (0.02, 0.1))
        codes = np.concatenate(list(imatch.term_codes(imatch.pa.array(sorted(expected)))))
        assert found.tolist() == sorted(codes.tolist())


def test_edited_texts_and_their_likeness(corpus, rows):
    docs = corpus(rows)
    lexicon = imatch.fit_lexicon(docs, (0.005, 0.2))
    got = sorted(imatch.edit_stability(docs, lexicon).collect(), key=lambda r: (r.doc_id, r.edited_sha256))
    ordered = sorted(rows, key=lambda r: (r[0], r[1] or ""))
    expected = []
    for i, (doc_id, text) in enumerate(ordered):
        text, after = text or "", ordered[(i + 1) % len(ordered)][1] or ""
        n = len(text) // 4
        expected.append((doc_id, len(text), hashlib.sha256((text[: len(text) - n] + after[:n]).encode()).hexdigest()))
    assert [(r.doc_id, r.n_chars, r.edited_sha256) for r in got] == sorted(expected, key=lambda r: (r[0], r[2]))
    long = [r for r in got if r.n_chars > 200 and r.near_next < 1]
    assert np.mean([r.near_edited > r.near_next + 0.1 for r in long]) > 0.97
    prints = {r.doc_id: r.fingerprint for r in imatch.fingerprints(docs, lexicon).collect()}
    assert prints == {r.doc_id: r.fingerprint for r in got}
    assert prints[27] == prints[7] and prints[1] == prints[2] != prints[4]


def test_edited_copies_stay_alike(corpus):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(301)]
    near = [f"{texts[0]} {' '.join(rng.choices(words, k=4))}" for _ in range(100)]
    for copies in ([texts[0]] * 100, near):
        docs = corpus([(3 * i, t) for i, t in enumerate(texts[1:])] + [(3 * i + 1, t) for i, t in enumerate(copies)])
        found = imatch.edit_stability(docs, imatch.fit_lexicon(docs)).where("doc_id % 3 = 1").toPandas()
        assert len(found) == 100 and found.near_edited.median() > 0.35 and found.near_edited.min() > 0.1


def test_few_rows(corpus):
    lexicon = imatch.fit_lexicon(corpus([]))
    assert len(lexicon) == 0 and imatch.edit_stability(corpus([]), lexicon).count() == 0
    alone = imatch.edit_stability(corpus([(None, "abcd efgh")]), lexicon).first()
    assert alone.edited_sha256 == hashlib.sha256(b"abcd efab").hexdigest() and alone.near_next == 1
