"""Credentials in texts: known patterns, and formats learned from them.

Three patterns name credentials for certain. Their values, found in all documents, are the labelled examples for grammar
inference: the different examples of a kind are counted in a prefix tree of the beginnings they share, and states whose
continuations agree statistically are merged into a small probabilistic automaton. Every other token that holds a digit and is long enough
is then scored by each automaton and by one of ordinary tokens. It counts as a secret if it fits a kind of credential as
well as the examples do, and better than it fits the ordinary ones. Ordinary examples are only those that look it
(numbers, and words with numbers): what is merely unlabelled may be a credential, however often it occurs. Weak
passwords look ordinary too. They teach no format, or else ``figure12`` would be a secret for the sake of ``dragon12``;
and words that texts use keep their numbers.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow.llm import text as tx
from strataflow.llm.corpus import id_and_text, stored, with_row

#: Branches that an automaton's tree starts with, at most. What is counted in it are all examples.
BRANCHES = 1000
#: Plain words that are remembered, the most widespread first.
WORDS = 100_000
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(rb"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
_KEYWORDS = (b"passw", b"secret", b"token", b"api")
#: What tokens of numbers and plain words lack: very short words, mixed case, and three consonants or vowels in a row.
_STRANGE = re.compile(
    rb"(?<![A-Za-z])[A-Za-z]{1,2}(?![A-Za-z])|[a-z][A-Z]|[A-Z]{2}[a-z]"
    rb"|[b-df-hj-np-tv-xzB-DF-HJ-NP-TV-XZ]{3}|[aeiouyAEIOUY]{3}"
)
#: Words inside a token, also where only their capitals part them.
_PARTS = re.compile(rb"[A-Z]?[a-z]+|[A-Z]+")
_PLAIN = "(?<![0-9A-Za-z+/_=-])[A-Za-z]{3,20}(?![0-9A-Za-z+/_=-])"
#: Least length of an assignment's value.
VALUE_LENGTH = 6
#: Characters of a token that is looked at, and the length from which it is in any case. Shorter ones are if examples are.
_TOKEN = tx.byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), *((b, b) for b in b"+/_=-"))
_DIGIT = tx.byte_set((0x30, 0x39))
TOKEN_LENGTH = 16
MASK = "[secret]"

Span = tuple[int, int, int]  # first byte, number of the kind, last byte (exclusive)
Total = Callable[[Callable[[list[bytes]], Counter]], Mapping[tuple[int, int], int]]


def known_spans(data: bytes, tokens: list[tuple[int, int]]) -> list[Span]:
    """What the patterns find. ``tokens`` are the places of all long tokens, which hold every access key and hex value."""
    low = data.lower()
    found = []
    if any(k in low for k in _KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(data) if len(m[2]) >= VALUE_LENGTH]
    for a, b in tokens:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(data, a, b) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(data, a, b) if len(m[0]) >= 24]
    return sorted(found)


def long_tokens(rows: pa.RecordBatch, least: int) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    """Each text's bytes, with the places of its tokens of ``least`` bytes or more, at most ``TOKEN_LENGTH``.

    They hold a digit or could be all letters of a hex value.
    """
    data, starts = tx.flat(rows.column("text"))
    first, last, before = tx.word_spans(data, starts, _TOKEN)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
    whole = data.tobytes()
    long = last - first >= least
    long &= (digits[last] > digits[first]) | (last - first >= 20)
    for i, start in enumerate(starts[:-1]):
        own = np.flatnonzero(long[before[i] : before[i + 1]]) + before[i]
        yield whole[start : starts[i + 1]], list(zip((first[own] - start).tolist(), (last[own] - start).tolist(), strict=True))


class Grammar:
    """A probabilistic automaton inferred from example strings.

    It starts as the prefix tree of ``examples``. All it counts is counted by ``total``, which applies a function to lists
    of strings and adds up the numbers that it returns for each key: by default those of the examples, or of many more
    strings than would fit here.
    """

    def __init__(self, examples: Collection[bytes], total: Total | None = None, alpha: float = 0.05):
        total = total or (lambda count: count(examples))
        self.next: list[dict[int, int]] = [{}]
        self.merged = False
        for text in examples:
            self._add(text)
        self.slack = np.sqrt(0.5 * np.log(2 / alpha))
        self.count = self._counts(total(self.steps))
        kept, at = [0], 0
        while at < len(kept):  # states reached from kept ones are merged into one of them or kept themselves
            for symbol in sorted(self.next[kept[at]]):
                child = self.next[kept[at]][symbol]
                if child in kept:
                    continue
                same = next((k for k in kept if self._alike(k, child)), None)
                if same is None:
                    kept.append(child)
                else:
                    self.next[kept[at]][symbol] = same
                    self._fold(same, child)
            at += 1
        self.merged = True
        self.count = self._counts(total(self.steps))
        self.chance = [{s: np.log2(n / sum(c.values())) for s, n in c.items()} for c in self.count]
        own = sorted(total(self.marks).items())
        self.shortest = min((length for (_, length), _ in own), default=TOKEN_LENGTH)
        below = np.cumsum([n for _, n in own])
        self.least = own[np.searchsorted(below, below[-1] // 50, "right")][0][0] / 1000 if own else np.inf

    def steps(self, texts: Iterable[bytes]) -> Counter:
        """How often strings leave each state with each character; -1 is the end. In the tree, they are followed while they are in it."""
        found = Counter()
        for text in texts:
            state = 0
            for symbol in text:
                found[state, symbol] += 1
                after = self.next[state].get(symbol)
                if after is None and not self.merged:
                    break
                state = state if after is None else after
            else:
                found[state, -1] += 1
        return found

    def marks(self, texts: Iterable[bytes]) -> Counter:
        """How many strings have each score, in thousandths of a bit, and length."""
        return Counter((int(np.floor(1000 * self.score(text))), len(text)) for text in texts)

    def _counts(self, steps: Mapping[tuple[int, int], int]) -> list[dict[int, int]]:
        count = [defaultdict(int) for _ in self.next]
        for (state, symbol), n in steps.items():
            count[state][symbol] = n
        return count

    def _add(self, text: bytes) -> None:
        state = 0
        for symbol in text:
            if symbol not in self.next[state]:
                self.next[state][symbol] = len(self.next)
                self.next.append({})
            state = self.next[state][symbol]

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states' continuations differ by no more than chance allows (Hoeffding's bound), and so on below."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = sum(self.count[a].values()), sum(self.count[b].values())
            bound = self.slack * (n**-0.5 + m**-0.5)
            for symbol in self.count[a].keys() | self.count[b].keys():
                if abs(self.count[a].get(symbol, 0) / n - self.count[b].get(symbol, 0) / m) > bound:
                    return False
            if m > 1:
                todo += [(self.next[a][s], t) for s, t in self.next[b].items() if s in self.next[a] and self.next[a][s] != a]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to the state it is merged with, and its branches to that state's."""
        todo = [(into, tree)]
        while todo:
            into, tree = todo.pop()
            for symbol, n in self.count[tree].items():
                self.count[into][symbol] += n
            for symbol, below in self.next[tree].items():
                if symbol in self.next[into]:
                    todo.append((self.next[into][symbol], below))
                else:
                    self.next[into][symbol] = below

    def score(self, text: bytes) -> float:
        """Mean log-likelihood of a character; characters that never came at their place cost 20 bits."""
        state, total = 0, 0.0
        for symbol in text:
            chance = self.chance[state].get(symbol)
            total += -20.0 if chance is None else chance
            state = self.next[state].get(symbol, state)
        return total / max(1, len(text))


@dataclass
class Formats:
    """An automaton for each kind of credential that had examples, and one for ordinary tokens."""

    kinds: dict[int, Grammar]
    ordinary: Grammar | None
    words: frozenset[bytes] = frozenset()

    @property
    def shortest(self) -> int:
        """The length from which tokens are scored."""
        return min([TOKEN_LENGTH, *(g.shortest for g in self.kinds.values())])

    def is_plain(self, token: bytes) -> bool:
        """Whether a token is known words with numbers, or numbers with one short unit such as ``1920x1080``."""
        parts = _PARTS.findall(token)
        return len(parts) > 0 and (all(p.lower() in self.words for p in parts) or (len(parts) == 1 and len(parts[0]) <= 2))

    def kind(self, token: bytes) -> int | None:
        """The kind of credential that a token looks like, if any."""
        if self.is_plain(token):
            return None
        able = {k: g for k, g in self.kinds.items() if len(token) >= min(TOKEN_LENGTH, g.shortest)}
        scores = {k: s for k, g in able.items() if (s := g.score(token)) >= g.least - 0.1}
        if not scores or (self.ordinary and self.ordinary.score(token) >= max(scores.values()) - 0.1):
            return None
        return max(scores, key=scores.get)

    def spans(self, data: bytes, tokens: list[tuple[int, int]], known: list[Span]) -> list[Span]:
        """Further secrets among the tokens that no known span touches."""
        apart = [(a, b) for a, b in tokens if not any(a < y and x < b for x, _, y in known)]
        return [(a, k, b) for a, b in apart if _has_digit(data[a:b]) and (k := self.kind(data[a:b])) is not None]


def _has_digit(token: bytes) -> bool:
    return any(0x30 <= b <= 0x39 for b in token)


def _is_ordinary(token: bytes) -> bool:
    """Whether a token is made of numbers and plain words, with a digit at least."""
    return _has_digit(token) and not _STRANGE.search(token)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in tx.blocks(batches):
        kinds, values = [], []
        for data, tokens in long_tokens(rows, VALUE_LENGTH):
            known = known_spans(data, tokens)
            for a, kind, b in known:
                value = ASSIGN.match(data, a)[2] if kind == 0 else data[a:b]
                if kind or _STRANGE.search(value):
                    kinds.append(kind)
                    values.append(value)
            for a, b in tokens:
                if _is_ordinary(data[a:b]) and not any(a < y and x < b for x, _, y in known):
                    kinds.append(-1)
                    values.append(data[a:b])
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.int32()), pa.array(values, pa.binary())], ["kind", "value"])


def _totals(values: DataFrame) -> Total:
    """Apply a counting function to all values, in Spark's tasks, and add up its numbers."""

    def total(count: Callable[[list[bytes]], Counter]) -> dict[tuple[int, int], int]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                found = count(rows.column("value").to_pylist())
                columns = [[a for a, _ in found], [b for _, b in found], list(found.values())]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "n"])

        sums = values.mapInArrow(run, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).toArrow()
        keys = zip(sums.column("a").to_pylist(), sums.column("b").to_pylist(), strict=True)
        return dict(zip(keys, sums.column("n").to_pylist(), strict=True))

    return total


def _grammar(values: DataFrame, n: int) -> Grammar:
    """An automaton of all ``n`` different values.

    Its tree has the branches of every value at a fixed step in sorted order. Values with a common beginning stand together
    there, so no beginning that as many values share as the step is long can be missed.
    """
    step = -(-n // BRANCHES)
    places = values.select("value").orderBy("value").rdd.zipWithIndex()
    return Grammar(places.filter(lambda p: p[1] % step == 0).map(lambda p: bytes(p[0][0])).collect(), _totals(values))


def fit_formats(docs: DataFrame) -> Formats:
    """Learn credential formats and plain words from all documents.

    Null and empty texts teach nothing. Without any example of a kind, none of that kind is learned.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    found = stored(texts.mapInArrow(_examples, "kind int, value binary").distinct())
    sizes = sorted((r.kind, r["count"]) for r in found.groupBy("kind").count().collect())
    grammars = {k: _grammar(found.where(F.col("kind") == k), n) for k, n in sizes}
    plain = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(_PLAIN), F.lit(0)), F.lower))
    spread = texts.select(F.explode(plain).alias("word")).groupBy("word").count()
    words = spread.orderBy(F.desc("count"), "word").limit(WORDS).select("word").toArrow().column("word").to_pylist()
    return Formats({k: g for k, g in grammars.items() if k >= 0}, grammars.get(-1), frozenset(w.encode() for w in words))


def _places(data: bytes, spans: list[Span]) -> list[dict]:
    """Spans in characters instead of bytes."""
    return [{"kind": KINDS[k], "first": len(data[:a].decode()), "last": len(data[:b].decode())} for a, k, b in spans]


def _masked(data: bytes, spans: list[Span]) -> str:
    kept, done = [], 0
    for a, _, b in spans:
        if a >= done:
            kept += [data[done:a], MASK.encode()]
        done = max(done, b)
    return b"".join([*kept, data[done:]]).decode()


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))


def find_secrets(docs: DataFrame, formats: Formats, keep_rows: bool = False) -> DataFrame:
    """Find credentials in whole texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: ``doc_id``, ``known``
    (what the patterns find), ``learned`` (further tokens of a learned format) and ``clean_text``, the text with all of
    them masked. Spans hold their kind and their first and last (exclusive) character, in order of their start.
    With ``keep_rows`` a struct ``row`` holds the input's other columns.

    A null text has no secrets and stays null. An empty table gives an empty result.
    """
    shared, least = docs.sparkSession.sparkContext.broadcast(formats), formats.shortest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in tx.blocks(batches):
            known, learned, texts = [], [], rows.column("text").to_pylist()
            for i, (data, tokens) in enumerate(long_tokens(rows, least)):
                base = known_spans(data, tokens)
                more = shared.value.spans(data, tokens, base) if tokens else []
                known.append(_places(data, base))
                learned.append(_places(data, more))
                if base or more:
                    texts[i] = _masked(data, sorted(base + more))
            spans = {"known": pa.array(known, _SPANS), "learned": pa.array(learned, _SPANS)}
            yield tx.result(rows, **spans, clean_text=pa.array(texts, pa.string()))

    texts = id_and_text(docs, keep_rows)
    span = "array<struct<kind:string,first:long,last:long>>"
    return texts.mapInArrow(run, with_row(f"doc_id long, known {span}, learned {span}, clean_text string", texts))
