"""Removal of benchmark passages from training texts, found with a suffix automaton of the benchmark items.

The automaton holds every run of words of every item. Training texts stream through it word by word; after each word it
knows the longest run of item words that ends there, so each window of an item is found wherever it occurs. Only stretches
whose neighbouring words also stand side by side in some item are streamed: elsewhere no run could grow.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow.llm import text as tx
from strataflow.llm.corpus import id_and_text, stored, with_row

#: Benchmark text that the driver turns into one automaton at a time.
AUTOMATON_BYTES = 1 << 20
#: Automata that a worker holds at once. A larger benchmark is searched in several passes over the texts.
AUTOMATA = 16
#: Digits, letters and everything outside ASCII make words; A to Z count as a to z.
WORD_BYTES = tx.byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_NORMAL = bytes(b + 32 if 0x41 <= b <= 0x5A else b if WORD_BYTES[b] else 0x20 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of letters and digits."""
    return (text or "").encode().translate(_NORMAL).split()


class _Runs:
    """An automaton under construction: for each state the states that follow, its longest run and its suffix link."""

    def __init__(self, items: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = array("i", [0]), array("i", [-1])
        for codes in items:
            last = 0
            for code in codes:
                last = self._extend(last, code)

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:  # a run that another item already brought
            old = self.next[last][code]
            return old if self.length[old] == self.length[last] + 1 else self._split(last, code, old)
        state = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = state
            last = self.link[last]
        if last >= 0:
            old = self.next[last][code]
            self.link[state] = old if self.length[old] == self.length[last] + 1 else self._split(last, code, old)
        return state

    def _state(self, follow: dict[int, int], length: int, link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, code: int, old: int) -> int:
        """Part the shorter runs of a state from its longer ones."""
        short = self._state(dict(self.next[old]), self.length[last] + 1, self.link[old])
        self.link[old] = short
        while last >= 0 and self.next[last].get(code) == old:
            self.next[last][code] = short
            last = self.link[last]
        return short


def _key(first: int, second: int) -> int:
    return first << 32 | second


def _flat(keys: np.ndarray, kind: str) -> array:
    """Numbers as an array that plain Python reads fast."""
    return array(kind, keys.astype(kind).tobytes())


class Automaton:
    """All runs of words of the items, and which windows of ``window`` words belong to which item.

    An item with fewer words is a window as a whole. Items are given as numbers of their words. States, steps and owners
    lie in sorted arrays, some 50 bytes for each word of the items.
    """

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.window = window
        self.shortest = min([window, *(len(codes) for _, codes in items)])
        self.names = [name for name, _ in items]
        runs = _Runs([codes for _, codes in items])
        self.length, self.link = runs.length, runs.link
        steps = np.fromiter((_key(s, c) for s, follow in enumerate(runs.next) for c in follow), np.int64)
        targets = np.fromiter((t for follow in runs.next for t in follow.values()), np.int32)
        del runs
        order = np.argsort(steps)
        self.steps, self.targets = _flat(steps[order], "q"), _flat(targets[order], "i")
        self.pairs = np.unique(np.fromiter((_key(*p) for _, codes in items for p in pairwise(codes)), np.int64))
        self.level = self._levels()
        windows, owners = array("q"), array("i")
        for number, (_, codes) in enumerate(items):
            size = min(window, len(codes))
            for _, state, length in self._stream(codes):
                if length >= size:
                    windows.append(_key(self._ancestor(state, size), size))
                    owners.append(number)
        owned = np.unique(np.rec.fromarrays([np.array(windows, np.int64), np.array(owners, np.int32)], names="window,owner"))
        self.windows, self.owners = _flat(owned.window, "q"), _flat(owned.owner, "i")
        self.sizes = sorted({len(codes) for _, codes in items if len(codes) < window})

    def _levels(self) -> array:
        """For each state, the one that its last ``window`` words lead to, or -1 where its runs are shorter."""
        level = array("i", [-1]) * len(self.length)
        for state in np.argsort(np.array(self.length), kind="stable").tolist():
            if self.length[state] >= self.window:
                above = self.link[state]
                level[state] = state if self.length[above] < self.window else level[above]
        return level

    def _ancestor(self, state: int, size: int) -> int:
        if size == self.window:
            return self.level[state]
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _step(self, state: int, code: int) -> int:
        """The state that a word leads to, or -1."""
        key = _key(state, code)
        at = bisect_left(self.steps, key)
        return self.targets[at] if at < len(self.steps) and self.steps[at] == key else -1

    def _stream(self, codes: list[int]) -> Iterator[tuple[int, int, int]]:
        """After each word: its position, the state, and the length of the longest run that ends there."""
        state = length = 0
        for i, code in enumerate(codes):
            after = self._step(state, code)
            while state and after < 0:
                state = self.link[state]
                length = self.length[state]
                after = self._step(state, code)
            if after >= 0:
                state = after
                length += 1
            yield i, state, length

    def _owners(self, state: int, size: int) -> list[str]:
        """The items that have the window of ``size`` words which ends in a state."""
        key = _key(self._ancestor(state, size), size)
        first = bisect_left(self.windows, key)
        return [self.names[i] for i in self.owners[first : bisect_left(self.windows, key + 1, first)]]

    def find(self, codes: np.ndarray) -> tuple[list[tuple[int, int]], set[str]]:
        """Where windows of the items occur, as (first word, words), and the items they belong to."""
        spans, items = [], set()
        for a, b in self._stretches(codes):
            for i, state, length in self._stream(codes[a:b].tolist()):
                for size in (self.window, *self.sizes):
                    if length >= size and (owners := self._owners(state, size)):
                        spans.append((a + i + 1 - size, size))
                        items.update(owners)
        return spans, items

    def _stretches(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """Runs of known words, cut where two neighbours never stand side by side in an item."""
        pairs = codes[:-1] << 32 | codes[1:]
        at = np.searchsorted(self.pairs, pairs)
        beside = np.append(self.pairs, -1)[at] == pairs
        beside &= (codes[:-1] >= 0) & (codes[1:] >= 0)
        edges = np.concatenate([[0], np.flatnonzero(~beside) + 1, [len(codes)]])
        long = (np.diff(edges) >= self.shortest) & (np.append(codes, -1)[edges[:-1]] >= 0)
        return list(zip(edges[:-1][long].tolist(), edges[1:][long].tolist(), strict=True))


class Benchmark:
    """Several automata with one numbering of words."""

    def __init__(self, window: int):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.automata: list[Automaton] = []

    def add(self, items: Iterator[tuple[str, str | None]]) -> None:
        number = self.numbers
        coded = [(name, [number.setdefault(w, len(number)) for w in words_of(text)]) for name, text in items]
        self.automata.append(Automaton([(name, codes) for name, codes in coded if codes], self.window))

    def find(self, text: str | None) -> tuple[list[tuple[int, int]], set[str]]:
        """Where windows of the items occur in a text, as (first word, words), and the items they belong to."""
        get = self.numbers.get
        codes = np.array([get(w, -1) for w in words_of(text)], np.int64)
        spans, items = [], set()
        for automaton in self.automata:
            more, names = automaton.find(codes)
            spans += more
            items |= names
        return spans, items


_SPAN = pa.struct([("first", pa.int64()), ("n", pa.int64())])
_FOUND = "spans array<struct<first:long,n:long>>, items array<string>"


def _search(benchmark):
    """Add what one part of the benchmark has in the texts to what earlier parts had."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = benchmark.value
        for rows in tx.blocks(batches):
            spans, items = rows.column("spans").to_pylist(), rows.column("items").to_pylist()
            for i, text in enumerate(rows.column("text")):
                more, names = part.find(text.as_py())
                if more:
                    spans[i] = spans[i] + [{"first": a, "n": n} for a, n in more]
                    items[i] = sorted(names.union(items[i]))
            found = {"spans": pa.array(spans, pa.list_(_SPAN)), "items": pa.array(items, pa.list_(pa.string()))}
            yield tx.result(rows, text=rows.column("text"), **found)

    return run


def _word_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    first, last, _ = tx.word_spans(np.frombuffer(data, np.uint8), np.array([0, len(data)]), WORD_BYTES)
    return first, last


def _clean(max_words: int, max_share: float):
    """Count the words that are hit, and cut out long hits or, beyond the share, the whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in tx.blocks(batches):
            data, starts = tx.flat(rows.column("text"))
            counts = np.diff(tx.word_spans(data, starts, WORD_BYTES)[2])
            hits, texts = np.zeros(len(counts), np.int64), rows.column("text").to_pylist()
            for i, spans in enumerate(rows.column("spans").to_pylist()):
                if spans:
                    first, n = np.array([[s["first"], s["n"]] for s in spans]).T
                    hit = tx.covered(counts[i], first, n)
                    hits[i] = hit.sum()
                    texts[i] = _without(texts[i], hit, max_words) if hits[i] <= max_share * counts[i] else None
            counted = {"n_words": pa.array(counts, pa.int64()), "n_hit": pa.array(hits), "items": rows.column("items")}
            yield tx.result(rows, **counted, clean_text=pa.array(texts, pa.string()))

    return run


def _without(text: str, hit: np.ndarray, max_words: int) -> str:
    data = text.encode()
    first, last = _word_bytes(data)
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist()
    kept, done = [], 0
    for a, b in zip(edges[::2], edges[1::2], strict=True):
        if b - a > max_words:
            kept.append(data[done : first[a]])
            done = last[b - 1]
    return b"".join([*kept, data[done:]]).decode()


def remove_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    max_words: int = 0,
    max_share: float = 0.5,
    keep_rows: bool = False,
) -> DataFrame:
    """Find windows of ``window`` benchmark words in training texts and take them out.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are ignored. Returns
    one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a window), ``items`` (ids whose windows occur,
    sorted as strings) and ``clean_text``: the text without hit passages of more than ``max_words`` words, or null where
    more than ``max_share`` of its words are hit (and where the text is null). With ``keep_rows`` a struct ``row`` holds the input's other columns.

    Words are runs of letters, digits and non-ASCII characters, A to Z in lower case. An item of fewer words than a
    window is one window; one without words has none. Null texts have no words. Items that share an id are one item,
    a null id reads as the empty string. Empty tables are fine.
    """
    texts = id_and_text(docs, keep_rows)
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = size // AUTOMATON_BYTES + 1
    empty = F.from_json(F.lit("[]"), "array<string>")
    found = texts.withColumns({"spans": F.from_json(F.lit("[]"), "array<struct<first:long,n:long>>"), "items": empty})
    for first in range(0, slices, AUTOMATA):
        benchmark = Benchmark(window)
        for part in range(first, min(first + AUTOMATA, slices)):
            rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == part).distinct()
            benchmark.add((r.item_id, r.text) for r in rows.toLocalIterator())
        shared = docs.sparkSession.sparkContext.broadcast(benchmark)
        searched = stored(found) if first else found  # so that no task holds two parts of the benchmark
        found = searched.mapInArrow(_search(shared), with_row(f"doc_id long, text string, {_FOUND}", texts))
    columns = "doc_id long, n_words long, n_hit long, items array<string>, clean_text string"
    return found.mapInArrow(_clean(max_words, max_share), with_row(columns, texts))
