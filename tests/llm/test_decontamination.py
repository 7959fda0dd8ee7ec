import pickle
import random
import re

from strataflow.llm import decontamination
from strataflow.llm.decontamination import remove_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(rows, items, window):
    out = []
    for doc_id, text in rows:
        own, hit, names = words(text), set(), set()
        for name, item in items:
            parts = words(item)
            size = min(window, len(parts))
            for j in range(len(parts) - size + 1) if size else ():
                for i in range(len(own) - size + 1):
                    if own[i : i + size] == parts[j : j + size]:
                        hit.update(range(i, i + size))
                        names.add(str(name))
        out.append((doc_id, len(own), len(hit), sorted(names)))
    return sorted(out, key=str)


def table(spark, items):
    return spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, spans string")


def test_matches_brute_force(spark, corpus, monkeypatch):
    rng = random.Random(2)
    line = lambda n: " ".join(rng.choices(["Aa", "b", "c,", "é", "d9"], k=n))
    items = [(i, line(rng.randint(3, 14))) for i in range(12)] + [(50, "unique"), (51, ""), (52, None), (3, line(9))]
    rows = [(i, line(rng.randint(0, 80))) for i in range(60)]
    rows += [(100 + i, f"start {t} end") for i, t in items] + [(None, items[0][1]), (7, rows[7][1]), (300, None)]
    for size, at_once in ((1 << 20, 16), (60, 16), (150, 2)):  # one automaton, several, several passes
        monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", size)
        monkeypatch.setattr(decontamination, "AUTOMATA", at_once)
        got = remove_benchmark_passages(corpus(rows), table(spark, items), window=6).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_hit, r.items) for r in got), key=str) == expected(rows, items, 6)


def test_cuts_passages_and_drops_covered_texts(spark, corpus):
    item = "one two three four five six seven eight nine ten eleven"
    other = " ".join(f"w{i}" for i in range(30))
    rows = [(1, f"Before, {item.upper()}! {other}"), (2, f"{item} end"), (3, other)]
    got = {r.doc_id: r for r in remove_benchmark_passages(corpus(rows), table(spark, [(1, item)])).collect()}
    assert got[1].clean_text == f"Before, ! {other}"
    assert got[2].clean_text is None and got[2].n_hit == 11
    assert got[3].clean_text == other and got[3].items == []


def test_automata_stay_small():
    rng = random.Random(4)
    known = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(5000)]
    items = [(str(i), " ".join(rng.choices(known, k=50))) for i in range(600)]
    benchmark = decontamination.Benchmark(10)
    benchmark.add(iter(items))
    assert len(pickle.dumps(benchmark)) < 15 * sum(len(t) for _, t in items)
    assert benchmark.find(f"x {items[7][1]} y")[1] == {"7"}


def test_empty_tables(spark, corpus):
    assert remove_benchmark_passages(corpus([]), table(spark, [])).count() == 0
    assert remove_benchmark_passages(corpus([(1, "a b")]), table(spark, [])).first().n_hit == 0
