"""An exchange that finds out which hashes repeat between shelves of documents, without sending rows for each of them.

A shelf sends each bucket one sorted array of its distinct hashes and gets back those that repeat. A hash is cut to 30 bits
within its bucket: chance matches only cost a later comparison. So a hash that a third of all documents share is sent once
by each shelf.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

KEYS = "bucket int, shelf long, keys binary"
_SCHEMA = pa.schema([("bucket", pa.int32()), ("shelf", pa.int64()), ("keys", pa.binary())])
_HIGH = np.uint64(32)


def bucket_of(codes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each 64-bit hash."""
    return ((codes >> _HIGH) % np.uint64(buckets)).astype(np.int64)


def keys(codes: np.ndarray, buckets: int) -> np.ndarray:
    """A hash's bucket and its lower bits. The last two bits are free for marks.

    Bit 0 marks a reference: only hashes that are one somewhere count. Bit 1 says that the shelf has the hash repeatedly.
    """
    return (bucket_of(codes, buckets).astype(np.uint64) << _HIGH) | (codes & np.uint64(0xFFFFFFFC))


def sent(shelf: pa.Table, marked: np.ndarray, buckets: int) -> pa.Table:
    """The distinct keys of a shelf, one row for each bucket. Keys that come several times are marked as repeated."""
    marked = np.sort(marked)
    heads = np.flatnonzero(np.diff(marked >> np.uint64(2), prepend=np.uint64(2**62 - 1)))
    if not len(heads):
        return _SCHEMA.empty_table()
    merged = np.bitwise_or.reduceat(marked, heads)
    merged |= (np.diff(heads, append=len(marked)) > 1).astype(np.uint64) << np.uint64(1)
    cuts = np.searchsorted(merged >> _HIGH, np.arange(buckets + 1).astype(np.uint64))
    small = merged.astype(np.uint32)
    used = np.flatnonzero(np.diff(cuts))
    shelves = np.full(len(used), shelf.column("shelf")[0].as_py())
    return pa.table([used, shelves, [small[cuts[b] : cuts[b + 1]].tobytes() for b in used]], schema=_SCHEMA)


def received(rows: pa.Table, kind: type, column: str = "keys") -> list[np.ndarray]:
    """The arrays that were sent."""
    return [np.frombuffer(x.as_buffer(), kind) for x in rows.column(column)]


def repeated(bucket: pa.Table) -> pa.Table:
    """Give back to each shelf those of its keys that are a reference somewhere and occur more than once."""
    parts = received(bucket, np.uint32)
    every = np.concatenate(parts)
    order = np.argsort(every >> np.uint32(2), kind="stable")
    groups = every[order]
    heads = np.flatnonzero(np.diff(groups >> np.uint32(2), prepend=np.uint32(2**32 - 1)))
    sizes = np.diff(heads, append=len(groups))
    marks = np.bitwise_or.reduceat(groups, heads)
    hit = np.zeros(len(every), bool)
    hit[order] = np.repeat((marks & 1 > 0) & ((sizes > 1) | (marks & 2 > 0)), sizes)
    cuts = np.cumsum([0, *map(len, parts)])
    hits = [part[hit[a:b]].tobytes() for part, a, b in zip(parts, cuts[:-1], cuts[1:], strict=True)]
    rows = pa.table([bucket.column("bucket"), bucket.column("shelf"), hits], schema=_SCHEMA)
    return rows.filter(pa.array([len(x) > 0 for x in hits]))


def answered(hits: pa.Table) -> np.ndarray:
    """All keys that a shelf got back, sorted and without marks."""
    numbers = hits.column("bucket").to_pylist()
    parts = [(np.uint64(b) << _HIGH) | (x & np.uint32(0xFFFFFFFC)) for b, x in zip(numbers, received(hits, np.uint32), strict=True)]
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *parts]))


def among(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values the sorted array ``known`` has."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
