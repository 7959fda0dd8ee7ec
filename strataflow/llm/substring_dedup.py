"""Removal of passages that already occurred, found by fixed-block anchors.

A repeated passage of ``window`` words covers, in its earlier place, a whole block of ``window // 2`` words that
starts at a multiple of that length. So it is enough to index those non-overlapping reference blocks and to probe
them with every rolling block of every document. Where a probe hits, the passage is grown to full windows on both
sides, and adjoining repeated windows merge into maximal repeats.

Documents are dealt to shelves of a few megabytes. Shelves and hash buckets exchange sorted arrays of distinct hashes
instead of rows, so a passage that a third of all documents share costs one entry for each shelf, and no pairs of
documents are ever listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strataflow.llm import anchors
from strataflow.llm import text as tx
from strataflow.llm.corpus import bucket_count, on_shelves

#: Text of one shelf; a task holds one shelf at a time.
SHELF_BYTES = 8 << 20
_NO_ID = -(2**63)

RESULT = "doc_id long, n_words long, n_removed long, repeats array<struct<first:long,last:long>>, kept string"


def _ordered(shelf: pa.Table) -> pa.Table:
    """A shelf's documents in reading order: by id, equal ids by text."""
    rows = shelf.select(["doc_id", "text"])
    keys = [("doc_id", "ascending"), ("text", "ascending")]
    return rows.take(pc.sort_indices(rows, sort_keys=keys, null_placement="at_start"))


def _windows(shelf: pa.Table, length: int) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of rows: the rows, word codes, words before each row, and first words of all whole windows."""
    for rows in tx.blocks([shelf]):
        data, starts = tx.flat(rows.column("text"))
        first, last, before = tx.word_spans(data, starts, tx.NOT_SPACE)
        yield rows, tx.word_codes(data, first, last), before, window_starts(before, length)


def window_starts(before: np.ndarray, length: int) -> np.ndarray:
    """First words of the windows of ``length`` words that stay within one text."""
    words = np.arange(before[-1])
    ends = np.repeat(before[1:], np.diff(before))
    return words[words + length <= ends]


def _by_bucket(bucket: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _probe(block: int, buckets: int):
    """Send the rolling-block hashes of a shelf to their buckets, with a mark on those of reference blocks."""

    def probe(shelf: pa.Table) -> pa.Table:
        found = []
        for _, codes, before, at in _windows(_ordered(shelf), block):
            rolling = tx.span_codes(codes, at, at + block)
            offset = at - np.repeat(before[:-1], np.diff(before))[at]
            found.append(anchors.keys(rolling, buckets) | (offset % block == 0).astype(np.uint64))
        return anchors.sent(shelf, np.concatenate([np.zeros(0, np.uint64), *found]), buckets)

    return probe


def _grow(block: int, window: int, buckets: int):
    """Grow the hits of a shelf to whole windows; send each distinct window with the smallest id that holds it."""

    def grow(shelf: pa.Table, hits: pa.Table) -> pa.Table:
        known = anchors.answered(hits)
        codes_of, ids_of = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for rows, codes, before, at in _windows(_ordered(shelf), block) if shelf.num_rows and len(known) else ():
            rolling = tx.span_codes(codes, at, at + block)
            hit = np.zeros(len(codes) + 1, np.int64)
            hit[at[anchors.among(known, anchors.keys(rolling, buckets))] + 1] = 1
            seen = np.cumsum(hit)
            whole = window_starts(before, window)
            whole = whole[seen[whole + window - block + 1] > seen[whole]]
            codes_of.append(tx.span_codes(codes, whole, whole + window))
            ids = rows.column("doc_id").fill_null(_NO_ID).to_numpy()
            ids_of.append(ids[np.searchsorted(before, whole, "right") - 1])
        codes, at = np.unique(np.concatenate(codes_of), return_index=True)  # the first of each, so the smallest id
        ids = np.concatenate(ids_of)[at]
        order, cuts = _by_bucket(anchors.bucket_of(codes, buckets), buckets)
        used = np.flatnonzero(np.diff(cuts))
        codes, ids = codes[order], ids[order]
        return pa.table(
            {
                "bucket": pa.array(used, pa.int32()),
                "shelf": pa.array(np.full(len(used), shelf.column("shelf")[0].as_py() if shelf.num_rows else 0), pa.int64()),
                "keys": pa.array([codes[cuts[b] : cuts[b + 1]].tobytes() for b in used], pa.binary()),
                "ids": pa.array([ids[cuts[b] : cuts[b + 1]].tobytes() for b in used], pa.binary()),
            }
        )

    return grow


def _earliest(bucket: pa.Table) -> pa.Table:
    """Tell each shelf which of its windows a document with a smaller id on another shelf holds too."""
    sent = anchors.received(bucket, np.uint64)
    codes = np.concatenate(sent)
    ids = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in bucket.column("ids")])
    order = np.lexsort((ids, codes))
    new = np.diff(codes[order], prepend=~codes[order[0]]) != 0
    late = np.zeros(len(codes), bool)
    late[order] = ~new
    cuts = np.cumsum([0, *map(len, sent)])
    keys = [part[late[a:b]].tobytes() for part, a, b in zip(sent, cuts[:-1], cuts[1:], strict=True)]
    out = pa.table({"shelf": bucket.column("shelf"), "keys": pa.array(keys, pa.binary())})
    return out.filter(pa.array([len(x) > 0 for x in keys]))


def _remove(window: int):
    """Cut the repeated windows out of a shelf's documents."""

    def remove(shelf: pa.Table, late: pa.Table) -> pa.Table:
        elsewhere = np.sort(np.concatenate([np.zeros(0, np.uint64), *anchors.received(late, np.uint64)]))
        parts = [x for x in _windows(_ordered(shelf), window)] if shelf.num_rows else []
        codes = [tx.span_codes(codes, at, at + window) for _, codes, _, at in parts]
        every = np.concatenate([np.zeros(0, np.uint64), *codes])
        repeated = np.ones(len(every), bool)
        repeated[np.unique(every, return_index=True)[1]] = False
        if len(elsewhere):
            repeated |= elsewhere[np.minimum(np.searchsorted(elsewhere, every), len(elsewhere) - 1)] == every
        done, out = 0, []
        for rows, _, before, at in parts:
            starts = at[repeated[done : done + len(at)]]
            done += len(at)
            out.append(_cut(rows, before, tx.covered(before[-1], starts, window)))
        return pa.concat_tables(out) if out else pa.table({name: pa.array([], kind) for name, kind in _COLUMNS.items()})

    return remove


_SPAN = pa.struct([("first", pa.int64()), ("last", pa.int64())])
_COLUMNS = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "repeats": pa.list_(_SPAN), "kept": pa.string()}


def _cut(rows: pa.Table, before: np.ndarray, gone: np.ndarray) -> pa.Table:
    kept, repeats, removed = [], [], []
    for text, a, b in zip(rows.column("text"), before[:-1].tolist(), before[1:].tolist(), strict=True):
        words = (text.as_py() or "").encode().split()
        out = gone[a:b]
        removed.append(int(out.sum()))
        if removed[-1]:
            edges = np.flatnonzero(np.diff(out, prepend=False, append=False)).tolist()
            repeats.append([{"first": x, "last": y - 1} for x, y in zip(edges[::2], edges[1::2], strict=True)])
            words = [words[i] for i in np.flatnonzero(~out).tolist()]
        else:
            repeats.append([])
        kept.append(b" ".join(words).decode())
    columns = [rows.column("doc_id"), np.diff(before), removed, repeats, kept]
    return pa.table({n: x.cast(k) if isinstance(x, pa.ChunkedArray) else pa.array(x, k) for (n, k), x in zip(_COLUMNS.items(), columns, strict=True)})


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by ``window`` words that also start earlier in the corpus.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. "Earlier" means in a document with a
    smaller id, or further ahead in the same one. Windows are judged on the texts as given, not on what is left.
    Returns one row per input row: its id, ``n_words``, ``n_removed``, the removed ``repeats`` as word positions
    (inclusive) and the ``kept`` words joined by one space.

    A null or empty text has no words. A null id counts as the smallest. Rows that share an id are separate documents,
    ordered by their texts, so of two equal rows the second is removed. An empty table gives an empty result.
    """
    if window < 2:
        raise ValueError("a window has two words or more")
    buckets = bucket_count(docs.sparkSession)
    block = window // 2
    shelves = on_shelves(docs, SHELF_BYTES)
    probes = shelves.groupBy("shelf").applyInArrow(_probe(block, buckets), anchors.KEYS)
    hits = probes.groupBy("bucket").applyInArrow(anchors.repeated, anchors.KEYS)
    grown = shelves.groupBy("shelf").cogroup(hits.groupBy("shelf"))
    windows = grown.applyInArrow(_grow(block, window, buckets), "bucket int, shelf long, keys binary, ids binary")
    late = windows.groupBy("bucket").applyInArrow(_earliest, "shelf long, keys binary")
    return shelves.groupBy("shelf").cogroup(late.groupBy("shelf")).applyInArrow(_remove(window), RESULT)
