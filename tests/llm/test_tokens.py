import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from strataflow.llm import tokens

ODD = ["", " ", "  a", "a  b", "a \n\n b", "tab\t\tx \t", "\n\n", "don't 's  'll", "x\x1c y\x1f", "é\u3000ü \xa0 z", "end <|endoftext|> \n <|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokens.default_tokenizer())


def test_words_encode_like_whole_texts(tokenizer):
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "word", "'s", "12", "%%", "é", "\x1d", "\xa0", "!", "\u2003"]
    texts = ODD + ["".join(rng.choices(parts, k=30)) for _ in range(500)]
    coder = tokens.Encoder(tokens.read_tokenizer(None))
    assert coder.by_word
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert np.frombuffer(ids, coder.kind).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_round_trip(corpus, tokenizer, tmp, monkeypatch):
    monkeypatch.setattr(tokens, "BATCH_ROWS", 2)
    rng = random.Random(4)
    rows = [(i * 7 % 101, " ".join(rng.choices(["one", "two", "drei", "é"], k=rng.randint(0, 60)))) for i in range(80)]
    rows += [(500 + i, t) for i, t in enumerate(ODD)] + [(300, None), (301, "long " * 5000), (302, "same"), (302, "same")]
    files = tokens.write_sequences(corpus(rows), f"{tmp}/with space", length=16)
    got = [tuple(r) for r in tokens.read_documents(files).orderBy("start").collect()]
    start, expected = 0, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == expected


def test_sequences_and_masks(corpus, tmp):
    files = tokens.write_sequences(corpus([(1, "a b c"), (2, "d")]), tmp, length=4).collect()
    found = [tokens.TokenFile(r.file).reader.get_batch(0).to_pydict() for r in files]
    assert sum(sum(map(sum, f["mask"])) for f in found) == 6
    assert all(len(x) == 4 for f in found for x in [*f["ids"], *f["mask"]])


def test_empty_table(corpus, tmp):
    assert tokens.read_documents(tokens.write_sequences(corpus([]), tmp)).count() == 0
