import random

from strataflow.llm.substring_dedup import remove_repeated_passages


def expected(rows, window):
    """Brute force: every window against all that start earlier."""
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return out


def found(df):
    return [(r.doc_id, r.n_words, r.n_removed, r.kept) for r in df.collect()]


def order(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2], r[3]))


def test_matches_brute_force(corpus):
    rng = random.Random(3)
    phrase = [" ".join(rng.choices("abcdefgh", k=rng.randint(5, 30))) for _ in range(6)]
    rows = [(i * 3, " ".join(rng.choice(phrase) if rng.random() < 0.4 else rng.choice("ijklmnü") for _ in range(25))) for i in range(60)]
    rows += [(1, None), (4, ""), (7, " \t\n"), (200, rows[5][1]), (200, rows[5][1]), (None, rows[7][1]), (201, "one word"), (202, "z " * 500)]
    for window in (6, 20):
        assert order(found(remove_repeated_passages(corpus(rows), window))) == order(expected(rows, window))


def test_reports_maximal_repeats(corpus):
    text = " ".join(f"w{i}" for i in range(40))
    rows = {r.doc_id: r for r in remove_repeated_passages(corpus([(1, text), (2, f"x y {text} z")]), 20).collect()}
    assert [tuple(x) for x in rows[2].repeats] == [(2, 41)]
    assert rows[2].kept == "x y z"
    assert rows[1].n_removed == 0


def test_empty_table(corpus):
    assert remove_repeated_passages(corpus([])).count() == 0
