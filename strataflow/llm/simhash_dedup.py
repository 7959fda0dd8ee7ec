"""Near-duplicate groups by SimHash, linked through vantage-point trees.

Each text becomes a 64-bit fingerprint of its word shingles. Fingerprints that differ in at most ``max_bits`` bits are
linked, and linked documents form a group. Cut into ``max_bits + 2`` parts, two linked fingerprints have at least two parts
in common, so each fingerprint is sent once for every pair of parts (15 times for four bits, however large the corpus) and
meets those that share the pair.

There a vantage-point tree finds the partners. A vantage point cuts a set at the median distance to it. By the triangle
inequality only fingerprints within ``max_bits`` of that boundary can have partners on the other side; they visit both
sides as guests. Whole groups are joined at once and pairs are never listed: a fingerprint leaves a shard with one link at
most, however large its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow.llm import text as tx
from strataflow.llm.corpus import id_and_text, stored, with_row

#: Fingerprints that one task searches at a time, about.
SHARD_ROWS = 1 << 16
_LEAF = 128


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of the hashes of its shingles."""
    words = (text or "").encode().lower().split()  # on bytes, this touches ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    hashed = xxhash.xxh64_intdigest
    spans = zip(starts[: len(starts) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.array([hashed(joined[a:b], 42) for a, b in spans], ">u8")
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in tx.blocks(batches):
            codes = np.array([fingerprint(t.as_py(), shingle) for t in rows.column("text")], np.uint64)
            yield tx.result(rows, code=pa.array(codes.view(np.int64)))

    return run


def _masks(max_bits: int) -> list[int]:
    """Every pair of parts, as bits of a fingerprint, that two linked fingerprints may have in common.

    Of ``max_bits + 2`` parts, ``max_bits`` differing bits leave at least two untouched.
    """
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    parts = [(1 << b) - (1 << a) for a, b in pairwise(edges)]
    return [a | b for a, b in combinations(parts, 2)]


def _deal(codes: DataFrame, masks: list[int]) -> DataFrame:
    """Each ``code`` once for every mask, with a ``key`` that stands for the mask and the bits under it."""
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    keys = [F.xxhash64(F.lit(i), F.col("code").bitwiseAND(F.lit(mask).cast("long"))) for i, mask in enumerate(signed)]
    return codes.select("code", F.explode(F.array(*keys)).alias("key"))


def _cut(codes: np.ndarray, home: np.ndarray, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """A vantage point and the median distance to it, or None where no point tells the residents apart."""
    for point in codes[home[rng.integers(0, len(home), 3)]]:
        away = np.bitwise_count(codes[home] ^ point)
        radius = int(np.partition(away, (len(away) - 1) // 2)[(len(away) - 1) // 2])
        if radius < away.max():
            return point, radius
    return None


def _roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    above = parent[at]
    while not np.array_equal(above, at):
        at, above = above, parent[above]
    return at


def _join_near(codes: np.ndarray, members: np.ndarray, max_bits: int, parent: np.ndarray) -> None:
    """Search all partners among the members, and join what is linked in ``parent``."""
    rng = np.random.default_rng(0)
    todo = [(members, members)]
    while todo:
        home, near = todo.pop()
        cut = _cut(codes, home, rng) if len(home) > _LEAF else None
        if cut:
            point, radius = cut
            inside = np.bitwise_count(codes[home] ^ point) <= radius
            away = np.bitwise_count(codes[near] ^ point).astype(np.int64)
            todo += [(home[inside], near[away <= radius + max_bits]), (home[~inside], near[away > radius - max_bits])]
            continue
        rows = max(1, (1 << 18) // max(1, len(near)))
        for part in range(0, len(home), rows):
            linked = np.bitwise_count(codes[home[part : part + rows], None] ^ codes[near]) <= max_bits
            for i in np.flatnonzero(linked.sum(axis=1) > 1):
                roots = _roots(parent, near[linked[i]])
                parent[roots] = roots.min()


def _link(max_bits: int):
    def link(shard: pa.Table) -> pa.Table:
        codes, at = np.unique(shard.column("code").to_numpy().view(np.uint64), return_inverse=True)
        keys = shard.column("key").to_numpy()
        order = np.argsort(keys)
        edges = np.flatnonzero(np.diff(keys[order])) + 1
        starts, ends = np.append(0, edges), np.append(edges, len(keys))
        shared = ends - starts > 1
        parent = np.arange(len(codes))
        for a, b in zip(starts[shared].tolist(), ends[shared].tolist(), strict=True):
            _join_near(codes, np.unique(at[order[a:b]]), max_bits, parent)
        roots = _roots(parent, np.arange(len(codes)))
        apart = roots != np.arange(len(codes))
        return pa.table({"a": codes[apart].view(np.int64), "b": codes[roots[apart]].view(np.int64)})

    return link


def _merged(links: DataFrame) -> DataFrame | None:
    """For each linked ``code`` a ``root`` that all codes reachable from it share; None without links.

    Each pass moves every code to its smallest neighbour and keeps the links between what is still apart. Codes are
    hashes, so chains shorten by a fraction with each pass.
    """
    found = None
    links = stored(links.distinct())
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        up = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("code"), F.least("a", "b").alias("up")))
        if found is None:
            found = up.withColumnRenamed("up", "root")
        else:
            step = up.withColumnRenamed("code", "root")
            found = found.join(step, "root", "left").select("code", F.coalesce("up", "root").alias("root"))
        found = stored(found)
        moved = links.join(up.toDF("a", "up_a"), "a").join(up.toDF("b", "up_b"), "b")
        links = stored(moved.select(F.col("up_a").alias("a"), F.col("up_b").alias("b")).where("a <> b").distinct())
    return found


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4, keep_rows: bool = False) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``max_bits`` differing bits.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id in its group, itself included. With
    ``keep_rows`` a struct ``row`` holds the input's other columns.

    Texts are lower-cased (A to Z) and split at white space. A text shorter than a shingle is one shingle. Null and
    empty texts have fingerprint zero and are linked like any other. Rows with a null id take part, but never name a
    group unless it has no other row. An empty table gives an empty result.
    """
    texts = id_and_text(docs, keep_rows)
    prints = stored(texts.mapInArrow(_fingerprints(shingle), with_row("doc_id long, code long", texts)))
    codes = prints.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    masks = _masks(max_bits)
    shards = codes.count() * len(masks) // SHARD_ROWS + 1
    dealt = _deal(codes, masks).withColumn("shard", F.pmod("key", F.lit(shards)))
    roots = _merged(dealt.groupBy("shard").applyInArrow(_link(max_bits), "a long, b long"))
    if roots is None:
        named = codes.select("code", F.col("first_id").alias("component_id"))
    else:
        rooted = codes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
        names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
        named = rooted.join(names, "root").select("code", "component_id")
    shown = F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint")
    return prints.join(named, "code").select("doc_id", shown, "component_id", *(["row"] if keep_rows else []))
