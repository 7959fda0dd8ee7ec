"""All credentials here are made up for these tests."""

import random
import re

import pytest

from strataflow.llm.secrets import KINDS, Formats, Grammar, find_secrets, fit_formats

PATTERNS = {
    "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def expected(text):
    found = [(m.start(), KINDS.index(k), m.end()) for k, (p, g, n) in PATTERNS.items() for m in re.finditer(p, text or "") if len(m[g]) >= n]
    return [(KINDS[k], a, b) for a, k, b in sorted(found)]


def code(rng, letters, n):
    return "".join(rng.choices(letters, k=n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    out = []
    for i in range(400):
        parts = rng.choices(["né", "là", "the", "token", "words=", "of", "a" * 17, "é"], k=rng.randint(0, 20))
        parts += [f"AKIA{code(rng, upper, 16)}"] * (i % 3 == 0) + [f'API_key: "{code(rng, "0123456789abcdef", 32)}"'] * (i % 4 == 0)
        parts += [code(rng, "0123456789", 16)] * (i % 5 == 0) + [f"{code(rng, 'abcdef', 30)}"] * (i % 50 == 0)
        rng.shuffle(parts)
        out.append((i, " ".join(parts)))
    odd = ["", None, "toKen = abc12", "secret=abcdef", "passwd:'x.y-z/1+2=", "AKIAAKIA" + "A" * 11, "AKIA" + "B" * 16 + "c", "ſecret=abcdefg", "toKen=abcdefg", "x" * 200_000]
    return out + [(1000 + i, t) for i, t in enumerate(odd)] + [(5, "password=hunter22"), (None, "password=hunter22")]


def test_known_patterns(corpus, rows):
    docs = corpus(rows)
    found = find_secrets(docs, fit_formats(docs)).collect()
    got = sorted((str(r.doc_id), [tuple(s) for s in r.known]) for r in found)
    assert got == sorted((str(i), expected(t)) for i, t in rows)


def test_learned_formats(corpus, rows):
    formats = fit_formats(corpus(rows))
    bare = "3f9a0c77d1e2b4865a90"  # like the values of the assignments, without a name before it
    docs = corpus([(1, f"é see {bare} there"), (2, "card 4929123456781234 and " + "z" * 40 + "1 thisisonelongword2024ofmany"), (3, None)])
    found = {r.doc_id: r for r in find_secrets(docs, formats).collect()}
    assert [(s.first, s.last) for s in found[1].learned] == [(6, 26)]
    assert found[1].clean_text == "é see [secret] there"
    assert found[2].learned == [] and found[2].clean_text == docs.where("doc_id = 2").first().text
    assert found[3].clean_text is None


def test_frequent_bare_credentials(corpus):
    rng = random.Random(8)
    for n in (20, 10):  # lengths of hex values, too short for the pattern of those without a name
        keys = [code(rng, "0123456789abcdef", n - 2) + "7c" for _ in range(900)]
        rows = [(i, f"secret={k}") for i, k in enumerate(keys[:300])] + [(i, f"see {k} there") for i, k in enumerate(keys) if i >= 300]
        plain = ["card 4929123456781234", "call 555-7713", "on 2024-05-12", "model2024 of section12"]
        docs = corpus(rows + [(1000 + i, f"{plain[i % 4]} or {rng.randrange(10**9, 10**10)}") for i in range(100)])
        found = {r.doc_id: [(s.first, s.last) for s in r.learned] for r in find_secrets(docs, fit_formats(docs)).collect()}
        assert sum(found[i] == [(4, 4 + n)] for i in range(300, 900)) > 550
        assert not any(found[i] for i in [*range(300), *range(1000, 1100)])


def test_words_with_numbers_are_no_secrets(corpus):
    rng = random.Random(9)
    weak = ["dragon123", "sunshine1", "hunter22", "Monkey2020", "letmein12", "football7", "shadow99", "Welcome123"]
    keys = [code(rng, "0123456789abcdef", 18) + "7c" for _ in range(400)]
    rows = [(i, f"password={rng.choice(weak)}{i % 10} or secret={k}") for i, k in enumerate(keys[:200])]
    rows += [(i, f"see {k} there") for i, k in enumerate(keys) if i >= 200]
    ordinary = """figure12 Boeing747 1920x1080 section12 model2024 chapter10 version3 covid19 windows95 1500km 100mph area51 route66
        page101 table15 2024-05-12 555-7713 12345678 1990s-era formula1 apollo11 channel4 catch22 b2b-sales2 room101 3rd-party2
        Airbus380 GeForce4090 iPhone15 mp3player2 gate12b 10000m""".split()
    words = "a figure of Boeing section model chapter version covid windows area route page table formula apollo channel catch room"
    rows += [(1000 + i, f"{words} airbus force phone player gate party sales era: {t} is here") for i, t in enumerate(ordinary)]
    docs = corpus(rows)
    found = {r.doc_id: r.learned for r in find_secrets(docs, fit_formats(docs)).collect()}
    assert {t: found[1000 + i] for i, t in enumerate(ordinary) if found[1000 + i]} == {}
    assert sum(len(found[i]) == 1 for i in range(200, 400)) > 190


def test_grammar_merges_alike_states():
    rng = random.Random(1)
    grammar = Grammar([b"ID-" + code(rng, "0123456789", 12).encode() for _ in range(300)])
    assert grammar.score(b"ID-012345678901") > -3.5
    assert grammar.score(b"XX-012345678901") < grammar.least - 1
    assert grammar.score(b"ID-01234567890123456789") > -3.5


def test_every_example_counts(corpus):
    rng = random.Random(3)
    keys = {code(rng, "0123456789abcdef", 30) for _ in range(2500)}
    formats = fit_formats(corpus([(i, f"see {k} there") for i, k in enumerate([*keys, "7" * 24])]))
    assert formats.kinds[2].shortest == 24
    assert sum(n for c in formats.kinds[2].count for s, n in c.items() if s == -1) == len(keys) + 1


def test_every_document_teaches_its_words(corpus):
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["w" + "".join(letters[i // 26**k % 26] for k in range(4)) for i in range(22_000)]
    assert fit_formats(corpus(list(enumerate(words)))).words == {w.encode() for w in words}


def test_nothing_to_learn_from(corpus):
    empty = corpus([])
    formats = fit_formats(empty)
    assert formats == Formats({}, None)
    assert find_secrets(empty, formats).count() == 0
    assert find_secrets(corpus([(1, "x1" * 20)]), formats).first().learned == []
