import random

import numpy as np

from strataflow.llm import suffix_dedup
from strataflow.llm.corpus import on_shelves
from strataflow.llm.suffix_dedup import merge_runs, remove_repeated_bytes


def expected(rows, n):
    """Brute force: the smallest id that holds each string."""
    data = [(i if i is not None else -(2**63), (t or "").encode()) for i, t in rows]
    least = {}
    for i, b in data:
        for at in range(len(b) - n + 1):
            s = b[at : at + n]
            least[s] = min(least.get(s, i), i)
    out = []
    for (i, b), (doc_id, _) in zip(data, rows, strict=True):
        gone = set()
        for at in range(len(b) - n + 1):
            if least[b[at : at + n]] < i:
                gone.update(range(at, at + n))
        spans = sum(1 for x in gone if x - 1 not in gone)
        out.append((str(doc_id), len(b), len(gone), spans, bytes(x for at, x in enumerate(b) if at not in gone)))
    return sorted(out)


def test_matches_brute_force(corpus, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SHELF_BYTES", 4000)
    rng = random.Random(11)
    phrase = ["".join(rng.choices("abcdé \n", k=rng.randint(20, 120))) for _ in range(12)]
    rows = [(i * 2, "".join(rng.choice(phrase) if rng.random() < 0.5 else rng.choice("xyzü") * rng.randint(1, 9) for _ in range(14))) for i in range(70)]
    rows += [(1, None), (3, ""), (301, rows[3][1]), (301, rows[3][1]), (None, rows[4][1]), (302, "a" * 400), (303, "a" * 300), (5, "short")]
    rows += [(304, rows[6][1][:50]), (305, rows[6][1][:49]), (306, "ab" * 80), (307, "ba" * 80), (308, "\x00" * 90), (309, "\x00" * 70)]
    for length, wide in ((50, (16, 4096)), (30, (16, 4096)), (50, (1, 2)), (30, (3, 5))):
        monkeypatch.setattr(suffix_dedup, "WIDE_SHELVES", wide)
        got = remove_repeated_bytes(corpus(rows), length).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, len(r.repeats), bytes(r.kept)) for r in got) == expected(rows, length)


def test_a_shared_line_gathers_no_group(corpus, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SHELF_BYTES", 4000)
    rng = random.Random(12)
    line = "Permission is granted to anyone who obtains a copy of this made-up text, without charge. "
    most = []
    for n in (300, 1200):
        rows = [(i, "".join(rng.choices("abcdefgh ", k=150)) + line + "".join(rng.choices("abcdefgh ", k=150))) for i in range(n)]
        sent = suffix_dedup._exchanged(on_shelves(corpus(rows), 4000), 50)
        sizes = sent.selectExpr("bucket", "coalesce(length(shared), length(rest) div 8) AS n").groupBy("bucket").sum("n")
        suffixes = sent.where("shared is not null").selectExpr("coalesce(sum(length(shared)), 0)").first()[0]
        most.append((suffixes, sizes.agg({"sum(n)": "max"}).first()[0] / n))
    assert most[1][0] < 600  # under one for two documents: only openings that reach beyond the line, each in few documents
    assert most[1][1] < 1.3 * most[0][1]  # its windows spread over the buckets


def test_merge_orders_rows_and_their_common_prefixes():
    rng = np.random.default_rng(3)
    for count in (1, 2, 3, 9):
        runs = []
        for _ in range(count):
            rows = rng.integers(0, 2, (rng.integers(1, 40), 12)).astype(np.uint8)
            rows = rows[np.lexsort(rows.T[::-1])]
            runs.append((rows, suffix_dedup._shared(rows)))
        order, common = merge_runs(runs)
        merged = np.concatenate([r for r, _ in runs])[order]
        assert sorted(order.tolist()) == list(range(len(merged)))
        assert merged.tolist() == sorted(merged.tolist())
        assert common[1:].tolist() == suffix_dedup._shared(merged)[1:].tolist() and common[0] == 0


def test_front_coding_round_trip():
    rows = np.sort(np.random.default_rng(1).integers(0, 3, (50, 9)).astype(np.uint8).view("V9").ravel()).view(np.uint8).reshape(-1, 9)
    shared, rest = suffix_dedup._front_coded(rows)
    assert (suffix_dedup._decoded(np.frombuffer(shared, np.uint8), np.frombuffer(rest, np.uint8), 9) == rows).all()


def test_empty_table(corpus):
    assert remove_repeated_bytes(corpus([])).count() == 0
