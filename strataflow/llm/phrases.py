"""Collocations: phrases that occur more often than their parts would by chance.

The words that follow a place in a text are that place's suffix. Suffixes are cut where a rare word or a rare pair of words
begins, because no frequent phrase can reach beyond it; equal ones are added up, and each bucket receives all suffixes with
the same three leading words. There a three-way quicksort works on one word of the suffixes at a time. The suffixes that
equal the pivot in a word share a phrase, and their number is its count; parts that are too small are left unsorted.

Which words and pairs are frequent is first counted exactly. The texts are then read with a bitmap of their hashes, whose
size is fixed: a wrong hit lets a rare suffix pass to the quicksort, which drops it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strataflow.llm import text as tx
from strataflow.llm.corpus import bucket_count, stored, union_all

#: Bits of the bitmaps of frequent words and pairs: 16 MB each.
FILTER_BITS = 27
#: Bits that one task prepares.
_SLICE_BITS = 20
#: Language of texts without one.
UNKNOWN = "und"

_BREAK = tx.byte_set((0x0A, 0x0D)) | np.isin(np.arange(256), list(b".,;:!?"))
_WORD = ~(_BREAK | tx.byte_set((0x20, 0x20), (0x09, 0x09)))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NEXT = np.uint64(0x9FB21C651E98DF25)


class _Words:
    """The words of a block of texts: their codes, which differ between languages, and where each piece ends."""

    def __init__(self, rows: pa.RecordBatch):
        data, starts = tx.flat(rows.column("text"))
        self.data = _LOWER[data]
        self.first, self.last, before = tx.word_spans(self.data, starts, _WORD)
        self.row = np.repeat(np.arange(rows.num_rows), np.diff(before))
        langs = rows.column("lang_code").to_numpy().view(np.uint64)[self.row]
        self.codes = tx.mixed(tx.word_codes(self.data, self.first, self.last) ^ langs)
        piece = np.cumsum(_BREAK[data])[self.first] if len(self.first) else self.first
        self.joined = (piece[1:] == piece[:-1]) & (self.row[1:] == self.row[:-1])  # whether a word's piece goes on

    def pairs(self) -> np.ndarray:
        return pair_codes(self.codes[:-1], self.codes[1:])

    def texts(self, at: np.ndarray) -> pa.Array:
        """The words at some places, as strings."""
        sizes = self.last[at] - self.first[at]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(at) else 0) + np.repeat(self.first[at] - (ends - sizes), sizes)
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(self.data[places]))


def pair_codes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return tx.mixed(a * _NEXT + b)


def _signed(codes: np.ndarray) -> pa.Array:
    return pa.array(codes.view(np.int64))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in tx.blocks(batches):
        words = _Words(rows)
        codes, at, counts = np.unique(words.codes, return_index=True, return_counts=True)
        langs = rows.column("lang").take(pa.array(words.row[at]))
        yield pa.RecordBatch.from_pydict({"lang": langs, "code": _signed(codes), "word": words.texts(at), "n": pa.array(counts)})


def _has(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    places = codes >> np.uint64(64 - FILTER_BITS)
    return (bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _count_pairs(frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(frequent.value, np.uint8)
        for rows in tx.blocks(batches):
            words = _Words(rows)
            known = _has(bitmap, words.codes)
            at = np.flatnonzero(words.joined & known[1:] & known[:-1])
            _, place, counts = np.unique(words.pairs()[at], return_index=True, return_counts=True)
            at = at[place]
            yield pa.RecordBatch.from_pydict({"a": _signed(words.codes[at]), "b": _signed(words.codes[at + 1]), "n": pa.array(counts)})

    return run


def _pair_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (batch.column(c).to_numpy().view(np.uint64) for c in ("a", "b"))
        yield pa.RecordBatch.from_pydict({"code": _signed(pair_codes(a, b))})


def _suffixes(frequent, longest: int):
    """Distinct suffixes of three words or more, with their numbers; missing words are zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(frequent.value, np.uint8)
        for rows in tx.blocks(batches):
            words = _Words(rows)
            if len(words.codes) < 3:
                continue
            goes_on = np.concatenate([words.joined & _has(bitmap, words.pairs()), np.zeros(longest, bool)])
            at = np.flatnonzero(goes_on[: len(words.codes)] & goes_on[1 : len(words.codes) + 1])
            codes = np.zeros((longest, len(at)), np.uint64)
            codes[0], whole, open_ = words.codes[at], words.codes[at], np.ones(len(at), bool)
            for i in range(1, longest):
                open_ = open_ & goes_on[at + i - 1]
                codes[i] = np.where(open_, words.codes[np.minimum(at + i, len(words.codes) - 1)], 0)
                whole = pair_codes(whole, codes[i])
            _, place, counts = np.unique(whole, return_index=True, return_counts=True)
            columns = {f"w{i}": _signed(codes[i][place]) for i in range(longest)}
            yield pa.RecordBatch.from_pydict(columns | {"n": pa.array(counts)})

    return run


def frequent_prefixes(words: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Every prefix of the suffixes that occurs ``least`` times, with its count, by a multikey three-way quicksort.

    ``words`` has a row for each word of the suffixes and a column for each suffix; zero stands for no word.
    """
    todo = [(np.arange(words.shape[1]), 0, ())]
    while todo:
        at, depth, prefix = todo.pop()
        while len(at):
            keys = words[depth, at]
            pivot = keys[len(at) // 2]
            same = at[keys == pivot]
            count = int(counts[same].sum())
            if pivot and count >= least:
                phrase = (*prefix, int(pivot))
                yield phrase, count
                if depth + 1 < len(words):
                    todo.append((same, depth + 1, phrase))
            less, more = at[keys < pivot], at[keys > pivot]
            less, more = (part if counts[part].sum() >= least else part[:0] for part in (less, more))
            if len(less) and len(more):
                todo.append((less, depth, prefix))
                at = more
            else:
                at = less if len(less) else more


def _sort(longest: int, least: int):
    def run(bucket: pa.Table) -> pa.Table:
        words = np.stack([bucket.column(f"w{i}").to_numpy() for i in range(longest)])
        found = [(p, n) for p, n in frequent_prefixes(words, bucket.column("n").to_numpy(), least) if len(p) > 2]
        return pa.table({"codes": pa.array([p for p, _ in found], pa.list_(pa.int64())), "a": pa.array([n for _, n in found], pa.int64())})

    return run


def _bits(rows: pa.Table) -> pa.Table:
    places = np.unique(rows.column("place").to_numpy())
    bits = np.zeros(1 << _SLICE_BITS, np.uint8)
    bits[places] = 1
    packed = np.packbits(bits, bitorder="little").tobytes()
    return pa.table({"slice": rows.column("slice")[:1], "bits": pa.array([packed], pa.binary())})


def _bitmap(codes: DataFrame) -> bytes:
    """A bitmap of the leading bits of all codes. Its size is fixed, so it can be sent to every task."""
    lead = F.shiftrightunsigned("code", 64 - FILTER_BITS)
    split = codes.select(F.shiftright(lead, _SLICE_BITS).cast("int").alias("slice"), (lead % (1 << _SLICE_BITS)).cast("int").alias("place"))
    whole = bytearray(1 << (FILTER_BITS - 3))
    size = 1 << (_SLICE_BITS - 3)
    for row in split.distinct().groupBy("slice").applyInArrow(_bits, "slice int, bits binary").toLocalIterator():
        whole[row.slice * size : (row.slice + 1) * size] = row.bits
    return bytes(whole)


def _scored(frequent: DataFrame, totals: DataFrame, longest: int) -> DataFrame:
    """The cut of each phrase that leaves it the lowest score."""
    counts = frequent.select("codes", "a")
    sizes = F.size("codes")
    cuts = frequent.where(sizes > 1).withColumn("k", F.explode(F.sequence(F.lit(1), sizes - 1)))
    cuts = cuts.withColumns({"left": F.slice("codes", 1, F.col("k")), "right": F.slice("codes", F.col("k") + 1, longest)})
    cuts = cuts.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right").join(totals, "lang")
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r")}
    over = cuts.withColumns({"above": exact["a"] * exact["n"] * 1000, "below": exact["l"] * exact["r"]})
    score = F.struct(F.expr("above div below").alias("score"), "k", "l", "r", "n")
    return over.groupBy("lang", "codes", "a").agg(F.min(score).alias("cut")).select("lang", "codes", "a", "cut.*")


def _spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Add ``phrase``, the words joined by spaces."""
    placed = phrases.select("codes", F.posexplode("codes").alias("at", "code")).join(words.select("code", "word"), "code")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
    return phrases.join(placed.groupBy("codes").agg(joined.alias("phrase")), "codes")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The strongest phrases of two to ``longest`` words in each language.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. Texts are lower-cased (A to Z) and cut into pieces at
    punctuation and line ends, and pieces into words at spaces and tabs. A phrase lies within a piece and occurs ``least``
    times or more. Cut in two, its score is 1000 times its count ``a`` times the number ``n`` of words in the language,
    divided by the counts ``l`` and ``r`` of both parts and rounded down; the lowest-scoring cut holds, the first of equals.
    Phrases that only occur within one longer phrase are left out.

    Returns the first ``top`` phrases of each language by score, count and spelling: ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n``, ``score``. Texts without a language have the language ``und``. Null and empty texts hold no words,
    and repeated rows count each time. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN))
    texts = docs.select(F.col("text").cast("string").alias("text"), lang.alias("lang")).withColumn("lang_code", F.xxhash64("lang"))

    words = texts.mapInArrow(_count_words, "lang string, code long, word string, n long")
    words = stored(words.groupBy("lang", "code").agg(F.first("word").alias("word"), F.sum("n").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = stored(words.where(F.col("n") >= least))

    known = spark.sparkContext.broadcast(_bitmap(words))
    pairs = texts.mapInArrow(_count_pairs(known), "a long, b long, n long")
    pairs = stored(pairs.groupBy("a", "b").agg(F.sum("n").alias("n")).where(F.col("n") >= least))

    known = spark.sparkContext.broadcast(_bitmap(pairs.mapInArrow(_pair_keys, "code long")))
    columns = [f"w{i}" for i in range(longest)]
    suffixes = texts.mapInArrow(_suffixes(known, longest), ", ".join(f"{c} long" for c in [*columns, "n"]))
    suffixes = suffixes.groupBy(*columns).agg(F.sum("n").alias("n"))
    bucket = F.pmod(F.xxhash64(*columns[:3]), F.lit(bucket_count(spark)))
    longer = suffixes.groupBy(bucket.alias("bucket")).applyInArrow(_sort(longest, least), "codes array<long>, a long")

    counted = [words.select(F.array("code").alias("codes"), F.col("n").alias("a")), pairs.select(F.array("a", "b").alias("codes"), F.col("n").alias("a"))]
    frequent = union_all([*counted, longer]).withColumn("code", F.col("codes")[0])
    frequent = stored(frequent.join(words.select("code", "lang"), "code").select("lang", "codes", "a"))

    inner = F.explode(F.array(F.slice("codes", 1, F.size("codes") - 1), F.slice("codes", 2, longest))).alias("codes")
    within = frequent.where(F.size("codes") > 2).select(inner, "a").groupBy("codes").agg(F.max("a").alias("within"))
    own = _scored(frequent, totals, longest).join(within, "codes", "left").where("within is null or within < a")
    ranked = _spelled(stored(own.drop("within")), words)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
