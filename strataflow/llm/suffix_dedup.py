"""Removal of byte strings that an earlier document holds, by a distributed merge sort of suffixes.

A full suffix array has an entry for every byte. Here suffixes start only at anchors: each window of ``length`` bytes picks
the opening of ``OPENING`` bytes whose hash is smallest, so equal windows pick the same one and every repeat is seen from an
anchor inside it. Openings that no second document holds are set aside first.

Each shelf of documents sorts its suffixes, extended by the bytes before the anchor, into a run. Runs are exchanged
front-coded: every entry leaves out the prefix it shares with the one before. A loser tree merges the runs of a bucket. It
knows how far each candidate agrees with the last suffix it put out, so it looks at bytes only where two candidates agree
equally far. The prefixes common to neighbours fall out of the merge, and with them the groups that share an opening; within
a group, every window around the anchor is traced to the smallest document that holds it.

A line that very many documents share would gather a suffix from each of them in one group, as each goes on in its own way.
Such wide openings send no suffixes. Their windows are exchanged as hashes instead, so that Spark spreads them over all
buckets, and a shelf sends each window with its two smallest documents at most.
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
#: Text whose bytes are hashed at once; the arrays for it stay in the processor's cache.
BLOCK_BYTES = 1 << 18
#: Bytes at an anchor that suffixes must share to meet.
OPENING = 25
#: An opening is wide if so many shelves have it in several documents, or so many have it at all.
WIDE_SHELVES = (16, 4096)
#: Stands for bytes beyond a document's ends. It never occurs in UTF-8.
_BEYOND = 0xFF
_NO_ID = -(2**63)
_RUNS = "bucket int, shelf long, shared binary, rest binary, ids binary"
_TOLD = "shelf long, keys binary, late binary, ids binary"
_TOLD_SCHEMA = pa.schema([("shelf", pa.int64()), ("keys", pa.binary()), ("late", pa.binary()), ("ids", pa.binary())])
_RUN_SCHEMA = pa.schema([("bucket", pa.int32()), ("shelf", pa.int64()), ("shared", pa.binary()), ("rest", pa.binary()), ("ids", pa.binary())])

RESULT = "doc_id long, n_bytes long, n_removed long, repeats array<struct<first:long,last:long>>, kept binary"


class _Block:
    """Some documents of a shelf with their anchors."""

    def __init__(self, rows: pa.Table, length: int):
        self.rows, self.length = rows, length
        self.data, self.starts = tx.flat(rows.column("text"))
        self.codes = tx.byte_codes(self.data)
        self.at = self._anchors()
        self.doc = np.searchsorted(self.starts, self.at, "right") - 1
        self.doc_ids = rows.column("doc_id").fill_null(_NO_ID).to_numpy()
        self.ids = self.doc_ids[self.doc]

    def _anchors(self) -> np.ndarray:
        _, picked = self._windows()
        return picked[np.diff(picked, prepend=-1) > 0]  # windows pick in order

    def _windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Every window that lies within a document, and the first smallest opening in it."""
        n = len(self.data)
        if n < self.length:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        hashes = tx.rolling_codes(self.codes, OPENING)
        least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        wide, span = 1, self.length - OPENING + 1
        while 2 * wide <= span:
            least = np.minimum(least[:-wide], least[wide:])
            wide *= 2
        if wide < span:
            least = np.minimum(least[: len(least) - (span - wide)], least[span - wide :])
        ends = np.repeat(self.starts[1:], np.diff(self.starts))[: len(least)]
        first = np.flatnonzero(np.arange(self.length, self.length + len(least)) <= ends)
        return first, (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)

    def windows_of(self, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all windows that pick one of the flagged anchors, and the ids of their documents."""
        if not picked.any():
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        first, at = self._windows()
        first = first[picked[np.searchsorted(self.at, at)]]
        return tx.span_codes(self.codes, first, first + self.length), self._owners(first)

    def _owners(self, at: np.ndarray) -> np.ndarray:
        return self.doc_ids[np.searchsorted(self.starts, at, "right") - 1]

    def late_windows(self, codes: np.ndarray, least: np.ndarray, maybe: np.ndarray) -> np.ndarray:
        """Where windows start whose hash is among the sorted ``codes`` with a smaller id. ``maybe`` flags low hash bits."""
        if not len(codes) or len(self.data) < self.length:
            return np.zeros(0, np.int64)
        own = tx.rolling_codes(self.codes, self.length)
        at = np.flatnonzero(maybe[own & np.uint64(len(maybe) - 1)])
        at = at[anchors.among(codes, own[at])]
        at = at[at + self.length <= self.starts[np.searchsorted(self.starts, at, "right")]]
        return at[self._owners(at) > least[np.searchsorted(codes, own[at])]]

    def keys(self, buckets: int) -> np.ndarray:
        return anchors.keys(tx.span_codes(self.codes, self.at, self.at + OPENING), buckets)

    def contexts(self) -> np.ndarray:
        """A hash of all bytes that a window around each anchor can reach."""
        before = self.length - OPENING
        first = np.maximum(self.at - before, self.starts[self.doc])
        return tx.span_codes(self.codes, first, np.minimum(self.at + self.length, self.starts[self.doc + 1]))

    def suffixes(self, picked: np.ndarray) -> np.ndarray:
        """One row of bytes for each picked anchor: the suffix, then the bytes before it, nearest first."""
        steps = np.concatenate([np.arange(self.length), -np.arange(1, self.length - OPENING + 1)])
        places = self.at[picked, None] + steps
        doc = self.doc[picked]
        outside = (places < self.starts[doc, None]) | (places >= self.starts[doc + 1, None])
        rows = self.data[np.clip(places, 0, len(self.data) - 1)]
        rows[outside] = _BEYOND
        return rows


def _blocks(shelf: pa.Table, length: int) -> Iterator[_Block]:
    for rows in tx.blocks([shelf.select(["doc_id", "text"])], limit=BLOCK_BYTES):
        yield _Block(rows, length)


def _openings(length: int, buckets: int):
    """Send each document's distinct openings once, so that those found twice lie in two documents."""

    def run(shelf: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.uint64)]
        for block in _blocks(shelf, length):
            keys = block.keys(buckets)
            order = np.lexsort((keys, block.ids))
            again = (np.diff(keys[order], prepend=~keys[order[:1]]) == 0) & (np.diff(block.ids[order], prepend=~block.ids[order[:1]]) == 0)
            found.append(keys[order[~again]] | np.uint64(1))
        return anchors.sent(shelf, np.concatenate(found), buckets)

    return run


def _repeated(several: int, all_shelves: int):
    """Give back to each shelf its repeated openings, with the first bit set for wide ones only."""

    def run(bucket: pa.Table) -> pa.Table:
        hits = anchors.repeated(bucket)
        if not hits.num_rows:
            return hits
        parts = anchors.received(hits, np.uint32)
        every = np.concatenate(parts)
        _, same, shelves = np.unique(every >> np.uint32(2), return_inverse=True, return_counts=True)
        wide = (shelves >= all_shelves) | (np.bincount(same, every >> np.uint32(1) & np.uint32(1)) >= several)
        marked = np.split((every & np.uint32(0xFFFFFFFC)) | wide[same], np.cumsum([len(p) for p in parts])[:-1])
        return hits.set_column(2, hits.schema.field(2), pa.array([m.tobytes() for m in marked], pa.binary()))

    return run


def _answered(hits: pa.Table, wide: bool) -> np.ndarray:
    """The wide openings that a shelf got back, or the others."""
    parts = [x[(x & np.uint32(1) > 0) == wide].tobytes() for x in anchors.received(hits, np.uint32)]
    return anchors.answered(hits.set_column(2, hits.schema.field(2), pa.array(parts, pa.binary())))


def _window_rows(shelf: int, codes: np.ndarray, ids: np.ndarray, buckets: int) -> pa.Table:
    """Send each window with its two smallest documents, so that a window met twice lies in two documents."""
    order = np.lexsort((ids, codes))
    codes, ids = codes[order], ids[order]
    other = np.ones(len(codes), bool)
    other[1:] = (codes[1:] != codes[:-1]) | (ids[1:] != ids[:-1])
    codes, ids = codes[other], ids[other]
    third = np.zeros(len(codes), bool)
    third[2:] = codes[2:] == codes[:-2]
    codes, ids = codes[~third], ids[~third]
    bucket = anchors.bucket_of(codes, buckets)
    order = np.lexsort((ids, bucket))  # ids in a row compress well
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(cuts))
    parts = [order[cuts[b] : cuts[b + 1]] for b in used]
    columns = [used, np.full(len(used), shelf), [None] * len(used), [codes[p].tobytes() for p in parts], [ids[p].tobytes() for p in parts]]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, _RUN_SCHEMA, strict=True)], schema=_RUN_SCHEMA)


def _runs(length: int, buckets: int):
    """Sort a shelf's suffixes that others may share, and front-code them for each bucket. Add the windows of wide openings."""

    def run(shelf: pa.Table, hits: pa.Table) -> pa.Table:
        known, wide = _answered(hits, False), _answered(hits, True)
        if not shelf.num_rows or not len(known) + len(wide):
            return _RUN_SCHEMA.empty_table()
        rows, ids, bucket, windows = [], [], [], []
        for block in _blocks(shelf, length):
            keys = block.keys(buckets)
            picked = np.flatnonzero(anchors.among(known, keys))
            rows.append(block.suffixes(picked))
            ids.append(block.ids[picked])
            bucket.append((keys[picked] >> np.uint64(32)).astype(np.int64))
            windows.append(block.windows_of(anchors.among(wide, keys)))
        rows, ids, bucket = np.concatenate(rows), np.concatenate(ids), np.concatenate(bucket)
        order = np.lexsort((ids, rows.view(f"S{rows.shape[1]}").ravel(), bucket))
        rows, ids, bucket = rows[order], ids[order], bucket[order]
        shared = _shared(rows)
        new = (shared < rows.shape[1]) | (np.diff(bucket, prepend=-1) != 0)  # of equal suffixes the smallest id goes out
        rows, ids, bucket = rows[new], ids[new], bucket[new]
        cuts = np.searchsorted(bucket, np.arange(buckets + 1))
        used = np.flatnonzero(np.diff(cuts))
        coded = [_front_coded(rows[cuts[b] : cuts[b + 1]]) for b in used]
        number = shelf.column("shelf")[0].as_py()
        shared, rest = zip(*coded, strict=True) if coded else ([], [])
        columns = [used, np.full(len(used), number), shared, rest, [ids[cuts[b] : cuts[b + 1]].tobytes() for b in used]]
        suffixes = pa.table([pa.array(c, f.type) for c, f in zip(columns, _RUN_SCHEMA, strict=True)], schema=_RUN_SCHEMA)
        return pa.concat_tables([suffixes, _window_rows(number, *map(np.concatenate, zip(*windows, strict=True)), buckets)])

    return run


def _shared(rows: np.ndarray) -> np.ndarray:
    """How many first bytes each row has in common with the one before."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    differs[1:, :-1] = rows[1:] != rows[:-1]
    return differs.argmax(axis=1)


def _front_coded(rows: np.ndarray) -> tuple[bytes, bytes]:
    shared = _shared(rows)
    return shared.astype(np.uint8).tobytes(), rows[np.arange(rows.shape[1]) >= shared[:, None]].tobytes()


def _decoded(shared: np.ndarray, rest: np.ndarray, width: int) -> np.ndarray:
    """Rows from their front-coded form: a byte that was left out is that of the last row that has it."""
    own = np.arange(width) >= shared[:, None]
    rows = np.zeros(own.shape, np.uint8)
    rows[own] = rest
    source = np.maximum.accumulate(np.where(own, np.arange(len(rows))[:, None], 0), axis=0)
    return np.take_along_axis(rows, source, axis=0)


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs of equally long byte rows with a loser tree.

    A run is its rows and, for each, the length of the prefix shared with the row before. Returns the order of all rows,
    numbered run after run, and the length of the prefix that each shares with the one before it in that order.

    ``agree`` is how far a run's next row agrees with the last row put out. Of two candidates, the one that agrees further
    is smaller; bytes are looked at only if both agree equally far.
    """
    width = runs[0][0].shape[1]
    heads, agree, follow, first = [], [], [], 0
    for rows, shared in runs:
        data = rows.tobytes()
        values = [int.from_bytes(data[i : i + width]) for i in range(0, len(data), width)]
        follow.append(iter(zip(range(first + 1, first + len(values)), values[1:], shared[1:].tolist(), strict=True)))
        heads.append((first, values[0]))
        agree.append(0)
        first += len(values)
    size = 1 << (len(runs) - 1).bit_length()
    heads += [(0, 0)] * (size - len(runs))
    agree += [-1] * (size - len(runs))  # an empty run loses to every other
    losers = [0] * size
    order, common = [], []

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs."""
        if agree[a] != agree[b]:
            return (a, b) if agree[a] > agree[b] else (b, a)
        if agree[a] < 0:
            return a, b
        x, y = heads[a][1], heads[b][1]
        winner, loser = (a, b) if x <= y else (b, a)
        agree[loser] = width - ((x ^ y).bit_length() + 7) // 8
        return winner, loser

    best = [0] * size + list(range(size))  # winner below each node
    for node in range(size - 1, 0, -1):
        best[node], losers[node] = play(best[2 * node], best[2 * node + 1])
    run = best[1]
    for _ in range(first):
        order.append(heads[run][0])
        common.append(agree[run])
        number, value, shared = next(follow[run], (0, 0, -1))
        heads[run], agree[run] = (number, value), shared
        node = (run + size) >> 1
        while node:
            run, losers[node] = play(run, losers[node])
            node >>= 1
    return np.array(order), np.array(common)


def _trace(length: int):
    """Merge a bucket's runs; tell each shelf which windows around its anchors a smaller document holds."""
    before = length - OPENING
    width = length + before

    def run(bucket: pa.Table) -> pa.Table:
        windows = pc.is_null(bucket.column("shared"))
        return pa.concat_tables([suffixes(bucket.filter(pc.invert(windows))), _earliest(bucket.filter(windows))])

    def suffixes(bucket: pa.Table) -> pa.Table:
        if not bucket.num_rows:
            return _TOLD_SCHEMA.empty_table()
        coded = zip(*(anchors.received(bucket, np.uint8, c) for c in ("shared", "rest")), strict=True)
        runs = [(_decoded(shared, rest, width), shared) for shared, rest in coded]
        ids = np.concatenate(anchors.received(bucket, np.int64, "ids"))
        shelf = np.repeat(np.arange(len(runs)), [len(rows) for rows, _ in runs])
        order, common = merge_runs(runs)
        rows, ids, shelf = np.concatenate([r for r, _ in runs])[order], ids[order], shelf[order]
        heads = np.flatnonzero(common < width)  # of equal suffixes
        least = np.minimum.reduceat(ids, heads)
        group = np.cumsum(common[heads] < OPENING)
        late = np.zeros(len(ids), np.uint32)
        every = np.uint32((1 << before + 1) - 1)
        late[ids > np.repeat(least, np.diff(heads, append=len(ids)))] = every
        mixed = np.flatnonzero(np.bincount(group)[group] > 1)  # suffixes whose opening goes on in several ways
        texts = np.concatenate([rows[heads, length:][:, ::-1], rows[heads, :length]], axis=1)
        if len(mixed):
            codes = tx.byte_codes(np.ascontiguousarray(texts[mixed]).ravel())
            at = np.arange(len(mixed)) * width + before
            sizes = np.diff(heads, append=len(ids))[mixed]
            entries = np.repeat(heads[mixed] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            for back in range(before + 1):
                _, same = np.unique(tx.span_codes(codes, at - back, at - back + length), return_inverse=True)
                smallest = np.full(same.max() + 1, 2**63 - 1)
                np.minimum.at(smallest, same, least[mixed])
                late[entries] |= (ids[entries] > np.repeat(smallest[same], sizes)).astype(np.uint32) << np.uint32(back)
        told = np.flatnonzero(late)
        contexts = _context_codes(texts, length)[np.searchsorted(heads, told, "right") - 1]
        by_shelf = np.argsort(shelf[told], kind="stable")
        cuts = np.searchsorted(shelf[told][by_shelf], np.arange(len(runs) + 1))
        used = np.flatnonzero(np.diff(cuts))
        parts = [by_shelf[cuts[i] : cuts[i + 1]] for i in used]
        shelves = bucket.column("shelf").take(pa.array(used, pa.int64())).to_pylist()
        columns = [shelves, [contexts[p].tobytes() for p in parts], [late[told[p]].tobytes() for p in parts], [None] * len(used)]
        return pa.table(columns, schema=_TOLD_SCHEMA)

    return run


def _earliest(bucket: pa.Table) -> pa.Table:
    """Tell each shelf the smallest document of those windows that it also has in a later one."""
    if not bucket.num_rows:
        return _TOLD_SCHEMA.empty_table()
    parts = anchors.received(bucket, np.uint64, "rest")
    codes, ids = np.concatenate(parts), np.concatenate(anchors.received(bucket, np.int64, "ids"))
    order = np.argsort(codes)
    heads = np.flatnonzero(np.diff(codes[order], prepend=~codes[order[:1]]))
    least = np.empty_like(ids)
    least[order] = np.repeat(np.minimum.reduceat(ids[order], heads), np.diff(heads, append=len(codes)))
    late, cuts = ids > least, np.cumsum([0, *map(len, parts)])
    spans = [(shelf, slice(a, b)) for shelf, a, b in zip(bucket.column("shelf").to_pylist(), cuts[:-1], cuts[1:], strict=True) if late[a:b].any()]
    keys, firsts = ([x[s][late[s]].tobytes() for _, s in spans] for x in (codes, least))
    return pa.table([[shelf for shelf, _ in spans], keys, [None] * len(spans), firsts], schema=_TOLD_SCHEMA)


def _context_codes(texts: np.ndarray, length: int) -> np.ndarray:
    """The hashes that ``_Block.contexts`` gives the same texts."""
    width = texts.shape[1]
    inside = texts != _BEYOND
    first = inside.argmax(axis=1)
    last = width - inside[:, ::-1].argmax(axis=1)
    at = np.arange(len(texts)) * width
    return tx.span_codes(tx.byte_codes(np.ascontiguousarray(texts).ravel()), at + first, at + last)


def _remove(length: int):
    """Cut the repeated windows out of a shelf's documents."""
    before = length - OPENING

    def run(shelf: pa.Table, told: pa.Table) -> pa.Table:
        whole = pc.is_null(told.column("late"))
        wide, told = told.filter(whole), told.filter(pc.invert(whole))
        wide_codes = np.concatenate([np.zeros(0, np.uint64), *anchors.received(wide, np.uint64)])
        first_ids = np.concatenate([np.zeros(0, np.int64), *anchors.received(wide, np.int64, "ids")])
        order = np.argsort(wide_codes)
        wide_codes, first_ids = wide_codes[order], first_ids[order]
        maybe = np.zeros(1 << 22, bool)
        maybe[wide_codes & np.uint64(len(maybe) - 1)] = True
        contexts = np.concatenate([np.zeros(0, np.uint64), *anchors.received(told, np.uint64)])
        late = np.concatenate([np.zeros(0, np.uint32), *anchors.received(told, np.uint32, "late")])
        order = np.argsort(contexts)
        contexts, late = contexts[order], late[order]
        blocks = list(_blocks(shelf, length)) if shelf.num_rows else []
        codes = np.concatenate([np.zeros(0, np.uint64), *(b.contexts() for b in blocks)])
        ids = np.concatenate([np.zeros(0, np.int64), *(b.ids for b in blocks)])
        windows = np.zeros(len(codes), np.uint32)
        if len(contexts):
            found = anchors.among(contexts, codes)
            windows[found] = late[np.searchsorted(contexts, codes[found])]
        order = np.argsort(codes)
        heads = np.flatnonzero(np.diff(codes[order], prepend=~codes[order[:1]]))
        if len(heads):
            least = np.minimum.reduceat(ids[order], heads)
            later = ids[order] > np.repeat(least, np.diff(heads, append=len(codes)))
            windows[order[later]] = np.uint32((1 << before + 1) - 1)
        done, out = 0, []
        for block in blocks:
            own = windows[done : done + len(block.at)]
            done += len(own)
            out.append(_cut(block, own, before, block.late_windows(wide_codes, first_ids, maybe)))
        return pa.concat_tables(out) if out else pa.table({n: pa.array([], k) for n, k in _COLUMNS.items()})

    return run


_SPAN = pa.struct([("first", pa.int64()), ("last", pa.int64())])
_COLUMNS = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "repeats": pa.list_(_SPAN), "kept": pa.binary()}


def _cut(block: _Block, windows: np.ndarray, before: int, more: np.ndarray) -> pa.Table:
    """Cut out the windows flagged around each anchor, and ``more``, given by their starts."""
    hit = np.flatnonzero(windows)
    at, doc, windows = block.at[hit], block.doc[hit], windows[hit]
    starts = [more]
    for back in range(before + 1):
        first = at - back
        inside = (first >= block.starts[doc]) & (first + block.length <= block.starts[doc + 1])
        starts.append(first[inside & (windows >> np.uint32(back) & np.uint32(1) > 0)])
    gone = tx.covered(len(block.data), np.concatenate(starts), block.length)
    kept, repeats, removed = [], [], []
    whole = block.data.tobytes()
    for a, b in zip(block.starts[:-1].tolist(), block.starts[1:].tolist(), strict=True):
        edges = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False)).tolist()
        spans = list(zip(edges[::2], edges[1::2], strict=True))
        ends = [0, *(y for _, y in spans)]
        kept.append(b"".join(whole[a + x : a + y] for x, y in zip(ends, [*(x for x, _ in spans), b - a], strict=True)))
        repeats.append([{"first": x, "last": y - 1} for x, y in spans])
        removed.append(sum(y - x for x, y in spans))
    columns = [block.rows.column("doc_id"), pa.array(np.diff(block.starts)), removed, repeats, kept]
    return pa.table({n: c if isinstance(c, pa.ChunkedArray) else pa.array(c, k) for (n, k), c in zip(_COLUMNS.items(), columns, strict=True)})


def _exchanged(shelves: DataFrame, length: int) -> DataFrame:
    """What shelves send to buckets: runs of suffixes, and windows (without ``shared``) where an opening is wide."""
    buckets = bucket_count(shelves.sparkSession)
    found = shelves.groupBy("shelf").applyInArrow(_openings(length, buckets), anchors.KEYS)
    hits = found.groupBy("bucket").applyInArrow(_repeated(*WIDE_SHELVES), anchors.KEYS)
    return shelves.groupBy("shelf").cogroup(hits.groupBy("shelf")).applyInArrow(_runs(length, buckets), _RUNS)


def remove_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte covered by ``length`` bytes that also start in a document with a smaller id.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Texts are taken as UTF-8, matches never
    cross documents, and strings are judged on the texts as given, not on what is left. Returns one row per input row: its
    id, ``n_bytes``, ``n_removed``, the removed ``repeats`` as byte positions (inclusive) and the ``kept`` bytes.

    A null text is an empty one. A null id counts as the smallest. Rows that share an id count as one document, so none is
    removed for another's sake. ``length`` lies between 26 and 56. An empty table gives an empty result.
    """
    if not OPENING < length <= OPENING + 31:
        raise ValueError("length must lie between 26 and 56")
    shelves = on_shelves(docs, SHELF_BYTES)
    told = _exchanged(shelves, length).groupBy("bucket").applyInArrow(_trace(length), _TOLD)
    return shelves.groupBy("shelf").cogroup(told.groupBy("shelf")).applyInArrow(_remove(length), RESULT)
