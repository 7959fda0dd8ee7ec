import random

import numpy as np
import xxhash

from strataflow.llm import simhash_dedup
from strataflow.llm.simhash_dedup import near_duplicate_groups


def code(text, n=4):
    """The fingerprint, bit by bit."""
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(rows, bits):
    """Smallest id reachable from each row, by comparing all pairs."""
    codes = [code(t) for _, t in rows]
    names = [i for i, _ in rows]
    for _ in rows:
        for a in range(len(rows)):
            near = [names[b] for b in range(len(rows)) if (codes[a] ^ codes[b]).bit_count() <= bits]
            names[a] = min((x for x in near if x is not None), default=None)
    return sorted(((i, f"{c:016x}", g) for (i, _), c, g in zip(rows, codes, names, strict=True)), key=str)


def test_matches_brute_force(corpus, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "SHARD_ROWS", 64)
    monkeypatch.setattr(simhash_dedup, "_LEAF", 4)
    rng = random.Random(5)
    base = [" ".join(rng.choices(["Alpha", "beta", "gämma", "Delta", "eps"], k=120)) for _ in range(12)]
    rows = []
    for i in range(90):
        words = rng.choice(base).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"new{i}"
        rows.append((i * 2 + 1, " ".join(words)))
    rows += [(0, ""), (500, None), (501, "two words"), (502, "TWO  words"), (503, rows[3][1]), (503, rows[3][1]), (None, rows[4][1])]
    for bits in (4, 9):
        got = near_duplicate_groups(corpus(rows), 4, bits).collect()
        assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in got), key=str) == groups(rows, bits)


def test_search_joins_exactly_the_near_pairs(monkeypatch):
    monkeypatch.setattr(simhash_dedup, "_LEAF", 8)
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 2**63, 300, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (5, 300), dtype=np.uint64), axis=0)
    codes = np.unique(np.concatenate([seeds, seeds ^ flips]))
    parent = np.arange(len(codes))
    simhash_dedup._join_near(codes, np.arange(len(codes)), 4, parent)
    near = np.bitwise_count(codes[:, None] ^ codes) <= 4
    roots = simhash_dedup._roots(parent, np.arange(len(codes)))
    assert np.array_equal(roots, near.argmax(axis=1))  # seeds lie far apart, so groups are pairs


def test_linked_fingerprints_share_a_pair_of_parts():
    rng = random.Random(3)
    for bits, copies in ((0, 1), (4, 15), (9, 55)):
        masks = simhash_dedup._masks(bits)
        assert len(masks) == copies
        for _ in range(300):
            flips = sum(1 << b for b in rng.sample(range(64), bits))
            assert any(not flips & mask for mask in masks)


def test_empty_table(corpus):
    assert near_duplicate_groups(corpus([])).count() == 0
