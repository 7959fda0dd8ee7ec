"""Document fingerprints by I-Match over randomised lexicons.

Only terms within a band of document frequencies tell documents apart: very common ones are everywhere, very rare ones are
often misspelt or unique. A fingerprint keeps a document's distinct terms from that band, in order, and hashes those that
lie in each of many random subsets of the lexicon. A small edit changes the hashes of the few subsets it touches. Subsets
come in four sizes, so that both short and long documents have some that hold just one or two of their terms.

Documents can have few terms in the band, such as near copies of a text that a tenth of the corpus repeats. So a fingerprint
also has the same subsets of all terms, which tell such documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow.llm import text as tx
from strataflow.llm.anchors import among
from strataflow.llm.corpus import id_and_text, in_parts, stored
from strataflow.llm.decontamination import WORD_BYTES

#: Shares of all documents that a term of the lexicon occurs in, at least and at most.
BAND = (0.001, 0.05)
#: Subsets of each size, and one part in how many of the lexicon they hold.
SUBSETS = 32
PARTS = (32, 256, 2048, 16384)
#: Terms whose documents are counted by broadcasting them; more are counted in a shuffle.
BROADCAST_TERMS = 1 << 22
#: Texts with copies that are told by broadcasting their hashes; with more, copies are dropped in a shuffle.
BROADCAST_COPIES = 1 << 22
#: The share of a document's terms that the lexicon must have to tell it apart.
LEAST_LISTED = 0.25
#: Distinct terms, summed over documents, that a task counts at once.
COUNTED = 1 << 23
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)


def term_codes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct terms of each text as sorted 64-bit hashes."""
    data, starts = tx.flat(texts)
    data = _LOWER[data]
    first, last, before = tx.word_spans(data, starts, WORD_BYTES)
    codes = tx.word_codes(data, first, last)
    for a, b in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
        yield np.unique(codes[a:b])


def _weights(rows: pa.RecordBatch, copies) -> np.ndarray:
    """What each row counts, so that all copies of a text count one together."""
    codes, counts = copies.value
    own = rows.column("own").to_numpy()
    found = among(codes, own)
    weights = np.ones(len(own))
    weights[found] = 1 / counts[np.searchsorted(codes, own[found])]
    return weights


def _common(least: float, copies):
    """Terms that reach the least share among a task's own texts. A term that reaches it overall does so somewhere.

    A term's rows are at least as many as its texts, so none is missed by counting rows here.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, texts, size = [], 0.0, 0
        for rows in tx.blocks(batches):
            waiting += term_codes(rows.column("text"))
            texts += _weights(rows, copies).sum() * (1 - 1e-9)  # sums of fractions are not exact
            size = size + sum(map(len, waiting[-rows.num_rows :]))
            if size > COUNTED:
                yield _codes(_reaching(waiting, least * texts))
                waiting, texts, size = [], 0.0, 0
        if waiting:
            yield _codes(_reaching(waiting, least * texts))

    return run


def _reaching(codes: list[np.ndarray], least: float) -> np.ndarray:
    terms, counts = np.unique(np.concatenate(codes), return_counts=True)
    return terms[counts >= least]


def _codes(codes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64))], ["code"])


def _counts(shared, copies):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in tx.blocks(batches):
            codes = list(term_codes(rows.column("text")))
            every, weights = np.concatenate(codes), np.repeat(_weights(rows, copies), list(map(len, codes)))
            if shared is not None:
                held = among(shared.value, every)
                every, weights = every[held], weights[held]
            terms, at = np.unique(every, return_inverse=True)
            counts = np.bincount(at, weights, len(terms)).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], ["code", "n"])

    return run


def _distinct_texts(docs: DataFrame) -> tuple[DataFrame, int, tuple[np.ndarray, np.ndarray]]:
    """All texts with their hash ``own``, how many distinct ones there are, and the hashes and row counts of those with copies."""
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    hashed = texts.withColumn("own", F.xxhash64("text"))
    copied = stored(hashed.groupBy("own").agg(F.count("*").alias("n")).where("n > 1"))
    several, extra = copied.agg(F.count("*"), F.coalesce(F.sum(F.col("n") - 1), F.lit(0))).first()
    total = texts.count() - extra
    if several > BROADCAST_COPIES:
        return stored(texts.distinct().withColumn("own", F.xxhash64("text"))), total, (np.zeros(0, np.int64), np.zeros(0, np.int64))
    found = copied.toArrow()
    codes, counts = found.column("own").to_numpy(), found.column("n").to_numpy()
    order = np.argsort(codes)
    return hashed, total, (codes[order], counts[order])


def fit_lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> np.ndarray:
    """Hashes of all terms whose share of distinct texts lies within ``band``, counted over all documents.

    Copies of a text count once, so that its terms do not become common words by being copied. Terms are runs of letters,
    digits and non-ASCII characters in lower case. As every one of them occurs in at least ``band[0]`` of the texts, there
    are at most 1 / ``band[0]`` times as many as a text has distinct terms on average, whatever the size of the corpus.
    """
    texts, total, copied = _distinct_texts(docs)
    copies = docs.sparkSession.sparkContext.broadcast(copied)
    common = texts.mapInArrow(_common(band[0], copies), "code long").distinct().limit(BROADCAST_TERMS + 1).toArrow().column("code")
    few = len(common) <= BROADCAST_TERMS
    shared = docs.sparkSession.sparkContext.broadcast(np.sort(common.to_numpy().view(np.uint64))) if few else None
    counted = texts.mapInArrow(_counts(shared, copies), "code long, n double").groupBy("code").agg(F.round(F.sum("n")).alias("n"))
    kept = counted.where(F.col("n").between(band[0] * total, band[1] * total)).select("code").toArrow()
    return np.sort(kept.column("code").to_numpy().view(np.uint64))


def fingerprint(terms: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """A 16-bit hash for each subset, zero where the document has none of its terms.

    The first half holds the subsets of the lexicon, the second half the same subsets of all terms.
    """
    listed = among(lexicon, terms)
    out = np.zeros((2, len(PARTS), SUBSETS), np.uint64)
    for i, parts in enumerate(PARTS):
        spread = tx.mixed(terms + np.uint64(i + 1))
        subset = spread % np.uint64(parts)
        inside = subset < SUBSETS
        at, hashes, own = subset[inside].astype(np.int64), tx.mixed(spread[inside]), listed[inside]
        np.add.at(out[0, i], at[own], hashes[own])
        np.add.at(out[1, i], at, hashes)
    return np.where(out > 0, out % np.uint64(65535) + np.uint64(1), np.uint64(0)).astype(np.uint16)


def _level(used: np.ndarray) -> int:
    """The smallest subsets of which a quarter are used."""
    enough = np.flatnonzero(used.sum(axis=1) >= SUBSETS // 4)
    return enough[-1] if len(enough) else 0


def _terms(half: np.ndarray) -> float:
    """About how many terms the subsets of a fingerprint's half were filled from."""
    at = _level(half > 0)
    free = max(0.5, (half[at] == 0).sum()) / SUBSETS
    return -PARTS[at] * np.log(free)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of subsets with equal hashes, among those that either document has terms of.

    It is taken from the smallest subsets of which a quarter have terms, and is close to the share of common terms. Terms
    of the lexicon are compared, unless they are less than ``LEAST_LISTED`` of either document's terms: then all are.
    """
    if np.array_equal(a, b):
        return 1.0
    half = int(any(_terms(x[0]) < LEAST_LISTED * _terms(x[1]) for x in (a, b)))
    a, b = a[half], b[half]
    used = (a > 0) | (b > 0)
    at = _level(used)
    return float(((a[at] == b[at]) & used[at]).sum() / max(1, used[at].sum()))


def _shown(print_: np.ndarray) -> str:
    return print_.astype(">u2").tobytes().hex()


def fingerprints(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (hex digits) of each whole text, one row per input row.

    Equal texts have equal fingerprints. Null and empty texts have a fingerprint of zeros. An empty table gives an empty
    result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in tx.blocks(batches):
            shown = [_shown(fingerprint(t, shared.value)) for t in term_codes(rows.column("text"))]
            yield tx.result(rows, fingerprint=pa.array(shown, pa.string()))

    return id_and_text(docs).mapInArrow(run, "doc_id long, fingerprint string")


def _with_followers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Blocks of a part's documents, each with the same rows moved up by one, so that every row meets the next one."""
    held = None
    for block in tx.blocks(batches):
        rows = pa.Table.from_batches([block])
        rows = pa.concat_tables([held, rows]) if held else rows
        if rows.num_rows > 1:
            yield rows.slice(0, rows.num_rows - 1), rows.slice(1)
        held = rows.slice(rows.num_rows - 1)


def _edited(text: str, follower: str, share: int) -> str:
    n = len(text) // share
    return text[: len(text) - n] + follower[:n]


def _compare(shared, share: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = shared.value
        for rows, after in _with_followers(batches):
            own = np.array(rows.column("borrowed").to_pylist()) == 0
            own &= np.array(rows.column("part").to_pylist()) == np.array(after.column("part").to_pylist())
            texts = [t or "" for t in rows.column("text").to_pylist()]
            last = after.column("text")[-1].as_py() or ""
            edited = [_edited(t, n, share) for t, n in zip(texts, [*texts[1:], last], strict=True)]
            prints = [fingerprint(t, lexicon) for t in term_codes(pa.array([*texts, last], pa.large_string()))]
            new = [fingerprint(t, lexicon) for t in term_codes(pa.array(edited, pa.large_string()))]
            found = {
                "doc_id": rows.column("doc_id").combine_chunks(),
                "n_chars": pa.array(list(map(len, texts)), pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                "fingerprint": pa.array(list(map(_shown, prints[:-1]))),
                "edited_fingerprint": pa.array(list(map(_shown, new))),
                "near_edited": pa.array(list(map(likeness, prints[:-1], new))),
                "near_next": pa.array(list(map(likeness, prints[:-1], prints[1:]))),
            }
            yield pa.RecordBatch.from_pydict(found).filter(pa.array(own))

    return run


def edit_stability(docs: DataFrame, lexicon: np.ndarray, share: int = 4) -> DataFrame:
    """How fingerprints hold when the end of every text is replaced by the start of the next one.

    One ``share``-th of a text's characters goes; as many come from the document with the next higher id (from the first
    one after the last). Returns one row per input row: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint`` and the likeness of the fingerprint to that of the edited text (``near_edited``) and to that of
    the next document (``near_next``).

    Null texts are empty ones. Null ids come first; rows that share an id are ordered by text. A single document follows
    itself. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    first = F.coalesce("doc_id", F.lit(-(2**63)))
    placed = in_parts(id_and_text(docs), count).withColumn("key", first)
    starts = placed.groupBy("part").agg(F.min("key").alias("key")).orderBy("part").collect()  # one row for each part
    heads = [(row.key, starts[i - 1].part) for i, row in enumerate(starts)]  # the part before each head borrows it
    table = spark.createDataFrame(heads, "key long, lender int")
    own = F.struct(F.col("part"), F.lit(0).alias("borrowed"))
    both = F.when(F.col("lender").isNotNull(), F.array(own, F.struct(F.col("lender").alias("part"), F.lit(1).alias("borrowed"))))
    places = placed.join(F.broadcast(table), "key", "left").select("doc_id", "text", F.explode(F.coalesce(both, F.array(own))).alias("at"))
    rows = places.select("at.part", "at.borrowed", "doc_id", "text").repartition(count, "part")
    ordered = rows.sortWithinPartitions("part", "borrowed", "doc_id", "text")
    columns = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string"
    shared = spark.sparkContext.broadcast(lexicon)
    return ordered.mapInArrow(_compare(shared, share), f"{columns}, near_edited double, near_next double")
