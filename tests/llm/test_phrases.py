import random
import re
from collections import Counter

import numpy as np

from strataflow.llm.phrases import collocations, frequent_prefixes


def expected(rows, least, longest, top):
    """All phrases counted one by one."""
    counts, totals = Counter(), Counter()
    for lang, text in [("und" if g is None else g, t) for g, t in rows]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *p[i:j]) for p, a in candidates.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and a >= counts[p[0], *p[i:j]]}
    found = []
    for (lang, *words), a in candidates.items():
        if (lang, *words) in inside:
            continue
        cuts = [(1000 * a * totals[lang] // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.append((lang, -score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]], totals[lang]))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    return out


def test_matches_counting_every_phrase(spark):
    rng = random.Random(8)
    words = ["The", "the", "of", "Énd", "and", "a", "|", "zebra", "été", "x1"]
    fixed = ["once upon a time there", "of the Énd", "for example", "one two three four five six"]
    rows = [(None, None), ("en", ""), ("en", " \t\n"), ("en", "the"), ("fr", "of"), (None, "no language here. no language here"), ("", "empty name, empty name")]
    for _ in range(300):
        parts = [rng.choice([rng.choice(fixed), " ".join(rng.choices(words, k=rng.randint(1, 7)))]) for _ in range(6)]
        rows.append((rng.choice(["en", "en", "fr", None]), rng.choice([" ", ". ", "\n", ",\t", "  "]).join(parts)))
    rows += [rows[-1]] * 3 + [("de", "sehr langer Text " * 40_000)]
    docs = spark.createDataFrame([(t, g, "w", 1) for g, t in rows], "text string, lang string, w0 string, n long").repartition(3)
    for least, top in ((2, 10_000), (8, 7)):
        got = sorted(tuple(r) for r in collocations(docs, least, 5, top).collect())
        assert got == sorted(expected(rows, least, 5, top))


def test_sorting_yields_every_frequent_prefix():
    rng = np.random.default_rng(2)
    words = rng.integers(0, 4, (4, 500))
    for i in range(1, 4):
        words[i][words[i - 1] == 0] = 0  # nothing follows a missing word
    counts = rng.integers(1, 4, 500)
    want = Counter()
    for column, n in zip(words.T.tolist(), counts.tolist(), strict=True):
        for k in range(1, 5):
            if 0 not in column[:k]:
                want[tuple(column[:k])] += n
    assert dict(frequent_prefixes(words, counts, 20)) == {p: n for p, n in want.items() if n >= 20}


def test_counts_beyond_64_bits(spark):
    from strataflow.llm.phrases import _scored

    a, n = 7 * 10**11 + 1, 3 * 10**13 + 7
    frequent = spark.createDataFrame([("en", [1, 2], a), ("en", [1], a + 5), ("en", [2], a + 9)], "lang string, codes array<long>, a long")
    totals = spark.createDataFrame([("en", n)], "lang string, n long")
    assert _scored(frequent, totals, 5).first().score == 1000 * a * n // ((a + 5) * (a + 9))


def test_empty_table(corpus):
    assert collocations(corpus([])).count() == 0
