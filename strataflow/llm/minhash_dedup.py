"""Near-duplicate groups by MinHash signatures in an LSH forest.

Each text is the set of its word shingles, and its signature holds the smallest hash of that set under many hash functions.
A tree of the forest is one order of the signature's entries: texts are sorted by their entries in that order, so that
similar texts come to lie side by side. Where few texts share a short prefix the search stops there; crowded regions are
searched at a greater depth, one that leaves ``REGION`` texts at most. In a large group of near copies, texts may be alike
only to the one they were made from, and seldom lie beside it. So every text of a crowded region is also compared with the
most central ones there, at each depth.

The search has three steps. First each text is compared with its direct neighbours in a few trees, then with those in the
whole forest, which joins large groups of copies by a few links each. At last all texts of a region are compared. Each step
leaves out pairs that are in one group already and those that an earlier step has compared.
Signatures only propose links: every link is confirmed on the full sets. Equal sets are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow.llm import text as tx
from strataflow.llm.corpus import id_and_text, stored
from strataflow.llm.links import linked

TREES = 32
#: Entries of the signature that a tree sorts by. The first half belongs to this tree alone.
DEPTH = 16
#: Texts must share so many leading entries in a tree to be compared. A pair of likeness 0.85 does so in half of the trees.
LEAST_DEPTH = 4
#: Trees of the first step.
FIRST_TREES = 3
#: Texts in a region of the forest.
REGION = 48
#: Central texts of a crowded region, and how many of them, the likest, are proposed to each text.
CENTRES, PROPOSED = 8, 2
#: Likeness is first estimated from one bit of each entry. Pairs this far below the wanted likeness are dropped: 4.5 standard errors.
MARGIN = 0.15

_SIZE = TREES * DEPTH // 2
_RNG = np.random.default_rng(11)
_FACTORS = _RNG.integers(0, 2**31, _SIZE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RNG.integers(0, 2**32, _SIZE, dtype=np.uint32)
_ORDERS = (np.arange(TREES)[:, None] * (DEPTH // 2) + np.arange(DEPTH) * np.where(np.arange(DEPTH) < DEPTH // 2, 1, 19)) % _SIZE
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(rows: pa.RecordBatch, shingle: int) -> Iterator[np.ndarray]:
    """For each text the sorted, distinct 64-bit codes of its shingles.

    A text with fewer words is one shingle of its own; a text without words has none.
    """
    data, starts = tx.flat(rows.column("text"))
    data = _LOWER[data]
    first, last, before = tx.word_spans(data, starts, tx.NOT_SPACE)
    words = tx.word_codes(data, first, last)
    runs = tx.rolling_codes(words, shingle) if len(words) >= shingle else words[:0]
    for a, b in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
        if b - a >= shingle:
            yield np.unique(runs[a : b - shingle + 1])
        else:  # the count keeps a short text apart from every shingle
            whole = tx.span_codes(words[a:b], np.zeros(1, np.int64), np.full(1, b - a))
            yield tx.mixed(whole + np.uint64(b - a)) if b > a else words[:0]


def signature(codes: np.ndarray) -> np.ndarray:
    """16 bits of the smallest hash of a set under each hash function."""
    small = (codes >> np.uint64(32)).astype(np.uint32)
    least = np.full(_SIZE, 2**32 - 1, np.uint32)
    for part in range(0, len(small), 4096):
        np.minimum(least, (small[part : part + 4096] * _FACTORS[:, None] + _SHIFTS[:, None]).min(axis=1), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)


def _set_code(codes: np.ndarray) -> int:
    """A hash of a whole set; sets with equal hashes are taken as equal."""
    return int(tx.mixed(codes * np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64).view(np.int64)) if len(codes) else 0


def _sign(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in tx.blocks(batches):
            sets = list(shingle_sets(rows, shingle))
            columns = {
                "doc_id": rows.column("doc_id"),
                "text_key": rows.column("text_key"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "code": pa.array([_set_code(s) for s in sets], pa.int64()),
                "signature": pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _plant(trees: int):
    """Each signature's entries in the order of each tree, big-endian so that bytes sort like numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, _SIZE)
            bits = pa.array([row.tobytes() for row in np.packbits(signatures & 1, axis=1)], pa.binary())
            for tree, order in enumerate(_ORDERS[:trees]):
                entries = signatures[:, order].astype(">u2").tobytes()
                labels = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * DEPTH), batch.num_rows, [None, pa.py_buffer(entries)])
                columns = {"tree": pa.array(np.full(batch.num_rows, tree, np.int32)), "label": labels.cast(pa.binary()), "bits": bits}
                yield pa.RecordBatch.from_pydict(columns | {c: batch.column(c) for c in ("code", "root")})

    return run


def _regions(shared: np.ndarray) -> np.ndarray:
    """Number the regions of a sorted run of texts, given how many leading entries each shares with the next."""
    region = np.full(len(shared) + 1, -1)
    for depth in range(LEAST_DEPTH, DEPTH + 1):
        runs = np.concatenate([[0], np.cumsum(shared < depth)])
        fits = (region < 0) & (np.bincount(runs)[runs] <= REGION)
        region[fits] = runs[fits] * (DEPTH + 1) + depth
    return region


def _central(shared: np.ndarray, bits: np.ndarray, root: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of texts in crowded regions with central texts there that have another root, and the bits in which they differ.

    Central texts are those nearest to the majority of the region in each bit.
    """
    done = set()
    for depth in range(LEAST_DEPTH, DEPTH + 1):
        bounds = np.concatenate([[0], np.flatnonzero(shared < depth) + 1, [len(root)]])
        for i in np.flatnonzero(np.diff(bounds) > REGION):
            a, b = int(bounds[i]), int(bounds[i + 1])
            if (a, b) in done or (root[a:b] == root[a]).all():
                continue
            done.add((a, b))
            own = bits[a:b]
            ones = np.unpackbits(own.view(np.uint8), axis=1).sum(axis=0, dtype=np.int64)
            middle = np.packbits(2 * ones > b - a).view(np.uint64)
            centres = np.argsort(np.bitwise_count(own ^ middle).sum(axis=1), kind="stable")[:CENTRES]
            differ = np.stack([np.bitwise_count(own ^ own[c]).sum(axis=1, dtype=np.int64) for c in centres])
            differ[root[a:b] == root[a + centres][:, None]] = _SIZE
            for best in np.argsort(differ, axis=0, kind="stable")[:PROPOSED]:
                yield np.arange(a, b), a + centres[best], differ[best, np.arange(b - a)]


def _search(everywhere: bool, least: float):
    """Pairs of direct neighbours, of texts with central ones and, with ``everywhere``, of all texts in a region.

    Only pairs that may be alike enough are given.

    Pairs with the same root are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or rows.num_rows < 2:
            return
        code, root, tree = (rows.column(c).to_numpy() for c in ("code", "root", "tree"))
        labels = np.frombuffer(b"".join(rows.column("label").to_pylist()), ">u2").reshape(-1, DEPTH)
        bits = np.frombuffer(b"".join(rows.column("bits").to_pylist()), np.uint64).reshape(len(labels), -1)
        shared = np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1)
        shared[tree[1:] != tree[:-1]] = 0
        for at, centre, differ in _central(shared, bits, root):
            near = 1 - 2 * differ / _SIZE >= least - MARGIN
            one, other = code[at[near]], code[centre[near]]
            yield pa.RecordBatch.from_pydict({"a": pa.array(np.minimum(one, other)), "b": pa.array(np.maximum(one, other))})
        region = _regions(shared) if everywhere else None
        for step in range(1, REGION if everywhere else 2):
            close = region[step:] == region[:-step] if everywhere else np.zeros(len(code) - step, bool)
            close &= region[step:] >= 0 if everywhere else False
            if step == 1:
                close |= shared >= LEAST_DEPTH
            at = np.flatnonzero(close & (root[step:] != root[:-step]))
            differ = np.bitwise_count(bits[at] ^ bits[at + step]).sum(axis=1)  # half of the unequal entries
            at = at[1 - 2 * differ / _SIZE >= least - MARGIN]
            if len(at):
                a, b = np.minimum(code[at], code[at + step]), np.maximum(code[at], code[at + step])
                yield pa.RecordBatch.from_pydict({"a": pa.array(a), "b": pa.array(b)})
            elif step > 1 and not close.any():
                return

    return run


def _candidates(sets: DataFrame, trees: int, everywhere: bool, least: float) -> DataFrame:
    spark = sets.sparkSession
    planted = sets.select("code", "root", "signature").mapInArrow(_plant(trees), "tree int, label binary, bits binary, code long, root long")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = planted.repartitionByRange(parts, "tree", "label", "code").sortWithinPartitions("tree", "label", "root", "code")
    return ordered.mapInArrow(_search(everywhere, least), "a long, b long")


def _codes_of(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in tx.blocks(batches):
            sets = [s.tobytes() for s in shingle_sets(rows, shingle)]
            yield pa.RecordBatch.from_pydict({"code": rows.column("code"), "shingles": pa.array(sets, pa.binary())})

    return run


def _compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _confirmed(pairs: DataFrame, docs: DataFrame, sets: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs whose full sets are alike enough. ``pairs`` holds each pair once."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("code")).distinct().join(sets.select("code", "text_key"), "code")
    texts = docs.join(wanted, "text_key").dropDuplicates(["code"]).select("code", "text")
    full = stored(texts.mapInArrow(_codes_of(shingle), "code long, shingles binary"))
    left, right = (full.select(F.col("code").alias(k), F.col("shingles").alias(s)) for k, s in (("a", "left"), ("b", "right")))
    compared = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
    return stored(compared.mapInArrow(_compare(percent), "a long, b long"))


def near_duplicate_sets(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by steps between texts whose shingle sets share at least ``percent`` of all their shingles.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Returns one row per input row: ``doc_id``,
    ``n_shingles`` (distinct ones), ``component_id``, the smallest id in its group, itself included, and ``kept``, whether
    it is the one that names the group.

    Texts are lower-cased (A to Z) and split at white space. A text with fewer words than a shingle is one shingle. Null
    texts and texts without words have no shingles and are linked with nothing. Rows with a null id take part, but name a
    group only if it has no other row; their ``kept`` is true only then. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = id_and_text(docs).withColumn("text_key", F.xxhash64("text"))
    schema = "doc_id long, text_key long, n_shingles long, code long, signature binary"
    signed = stored(docs.mapInArrow(_sign(shingle), schema))
    firsts = [F.min("doc_id").alias("first_id"), F.min("text_key").alias("text_key"), F.first("signature").alias("signature")]
    sets = stored(signed.where("n_shingles > 0").groupBy("code").agg(*firsts))

    links = compared = spark.createDataFrame([], "a long, b long")
    for trees, everywhere in ((FIRST_TREES, False), (TREES, False), (TREES, True)):
        rooted = sets.join(linked(links), "code", "left").withColumn("root", F.coalesce("root", "code"))
        near = _candidates(stored(rooted), trees, everywhere, percent / 100).distinct()
        new = stored(near.join(compared, ["a", "b"], "left_anti"))
        links = links.union(_confirmed(new, docs, sets, shingle, percent))
        compared = compared.union(new)

    groups = linked(links).join(sets.select("code", "first_id"), "code")
    names = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = groups.join(names, "root").select("code", "component_id")
    named = sets.join(named, "code", "left").select("code", F.coalesce("component_id", "first_id").alias("component_id"))
    rows = signed.select("doc_id", "n_shingles", "code").join(named, "code", "left")
    group = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    return rows.select("doc_id", "n_shingles", group).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
