import random
from collections import defaultdict

import numpy as np

from strataflow.llm.packing import LENGTHS, pack, pack_documents, token_counts
from strataflow.llm.tokens import Encoder, read_tokenizer


def test_pieces_lie_apart_in_the_shortest_sequence_that_holds_them():
    rng = random.Random(1)
    for lengths in (LENGTHS, (10,), (7, 16)):
        sizes = [min(max(lengths), int(rng.expovariate(3 / max(lengths)))) for _ in range(3000)]
        bins, starts, final = pack(sizes, lengths)
        taken = defaultdict(list)
        for b, s, n in zip(bins.tolist(), starts.tolist(), sizes, strict=True):
            taken[b].append((s, s + n))
        for b, spans in taken.items():
            spans.sort()
            assert spans[0][0] == 0 and all(x[1] == y[0] for x, y in zip(spans, spans[1:], strict=False))
            assert final[b] == min(n for n in lengths if n >= spans[-1][1])
        assert sum(sizes) / final.sum() > 0.97


def test_several_lengths_waste_less_than_one():
    sizes = np.random.default_rng(2).integers(300, 1000, 400)
    padding = [pack(sizes, lengths)[2].sum() - sizes.sum() for lengths in ((1024,), (512, 768, 1024), range(384, 1025, 64))]
    assert padding[0] > padding[1] > padding[2]


def test_packs_whole_documents(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 12_000), "x") for i in range(500)] + [(None, 5, "x"), (7, None, "x"), (8, -3, "x"), (9, 40, "x"), (9, 40, "x")]
    counts = spark.createDataFrame(rows, "doc_id long, n_tokens long, sequence string")
    found = pack_documents(counts, group_tokens=500_000).collect()
    sizes, taken = defaultdict(int), defaultdict(list)
    for r in found:
        sizes[r.doc_id] += r.n_tokens
        taken[r.pack_group, r.sequence, r.length].append((r.start, r.start + r.n_tokens))
    expected = defaultdict(int)
    for doc_id, n, _ in rows:
        expected[doc_id] += max(0, n or 0)
    assert sizes == expected
    assert len({g for g, _, _ in taken}) > 3
    for (_, _, length), spans in taken.items():
        spans.sort()
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:], strict=False)) and spans[-1][1] <= length
    assert pack_documents(counts.limit(0)).count() == 0


def test_counts_tokens_of_whole_texts(corpus):
    found = {r.doc_id: r.n_tokens for r in token_counts(corpus([(1, "a b c"), (2, None), (3, ""), (4, "x " * 9000)])).collect()}
    assert found == {1: 4, 2: 1, 3: 1, 4: 9002}


def test_counts_agree_with_the_encoder(corpus):
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices([" ", "  ", "\n", "\t", "a", "word", "'s", "12", "%%", "é"], k=60))) for i in range(100)]
    coder = Encoder(read_tokenizer(None))
    expected = {i: len(coder.encode([t])[0]) // 2 + 1 for i, t in rows}
    assert {r.doc_id: r.n_tokens for r in token_counts(corpus(rows)).collect()} == expected
