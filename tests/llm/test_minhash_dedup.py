import random
import re

from strataflow.llm import minhash_dedup
from strataflow.llm.minhash_dedup import near_duplicate_sets


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def groups(rows, n, percent):
    """Groups by comparing all pairs of full sets."""
    sets = [shingles(t, n) for _, t in rows]
    names = [i for i, _ in rows]
    near = [[b for b in range(len(rows)) if a == b or (sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))] for a in range(len(rows))]
    for _ in rows:
        names = [min((names[b] for b in near[a] if names[b] is not None), default=None) for a in range(len(rows))]
    return sorted(((i, len(s), g, i == g) for (i, _), s, g in zip(rows, sets, names, strict=True)), key=str)


def found(df):
    return sorted(((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in df.collect()), key=str)


def test_matches_comparing_all_pairs(corpus):
    rng = random.Random(3)
    vocabulary = [f"w{i}é" for i in range(400)]
    shared = rng.choices(vocabulary, k=70)  # a passage that many texts hold without being alike
    rows = []
    for family in range(14):
        base = rng.choices(vocabulary, k=rng.randint(30, 160)) + (shared if family % 2 else [])
        for _ in range(rng.randint(1, 12)):
            words = list(base)
            for _ in range(rng.randint(0, 5)):
                words[rng.randrange(len(words))] = "new" + str(rng.random())
            rows.append((3 * len(rows) + 1, " ".join(words)))
    rows += [(0, ""), (900, None), (901, " \n"), (902, "two words"), (903, "TWO \t words"), (904, "two words more")]
    rows += [(905, rows[3][1]), (905, rows[3][1]), (905, "another text under the same id"), (None, rows[4][1]), (None, "only here and without an id")]
    for n, percent in ((3, 85), (5, 80)):
        assert found(near_duplicate_sets(corpus(rows), n, percent)) == groups(rows, n, percent)


def test_large_group_of_near_copies_and_a_very_long_text(corpus):
    rng = random.Random(4)
    base = [f"w{rng.randrange(3000)}" for _ in range(150)]
    rows = []
    for i in range(600):
        words = list(base)
        words[rng.randrange(150)] = f"changed{i}"
        rows.append((i, " ".join(words)))
    long = [f"v{rng.randrange(50000)}" for _ in range(300_000)]
    rows += [(1000, " ".join(long)), (1001, " ".join(long[:-20_000])), (1002, " ".join(long[:-60_000]))]
    got = {r.doc_id: r.component_id for r in near_duplicate_sets(corpus(rows), 3, 85).collect()}
    assert {got[i] for i in range(600)} == {0}
    assert (got[1000], got[1001], got[1002]) == (1000, 1000, 1000 if 100 * (240_000 - 2) >= 85 * (280_000 - 2) else 1002)


def test_near_copies_that_are_alike_only_to_their_common_source(corpus):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    rows = [(0, " ".join(base))]
    for i in range(1, 600):
        words = list(base)
        for k in range(5):  # 15 of 198 shingles: 86% alike to the source, 75% to each other
            words[rng.randrange(3 + k * 39, 36 + k * 39)] = f"changed{i}_{k}"
        rows.append((i, " ".join(words)))
    assert {r.component_id for r in near_duplicate_sets(corpus(rows), 3, 85).collect()} == {0}


def test_no_pair_is_compared_twice(corpus, monkeypatch):
    rng = random.Random(7)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(150):
        words = list(base)
        for k in range(4):  # 12 of 198 shingles: 78 to 80% alike, so that pairs are proposed but refused
            words[rng.randrange(3 + k * 48, 45 + k * 48)] = f"changed{i}_{k}"
        rows.append((i, " ".join(words)))
    steps, confirmed = [], minhash_dedup._confirmed

    def counted(pairs, *rest):
        steps.append({(r.a, r.b) for r in pairs.collect()})
        return confirmed(pairs, *rest)

    monkeypatch.setattr(minhash_dedup, "_confirmed", counted)
    assert near_duplicate_sets(corpus(rows), 3, 85).where("kept").count() > 100
    assert all(steps) and len(set.union(*steps)) == sum(map(len, steps))


def test_empty_table(corpus):
    assert near_duplicate_sets(corpus([])).count() == 0
