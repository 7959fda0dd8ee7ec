"""Texts as flat byte arrays: word boundaries and rolling hashes for whole Arrow batches at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; a longer document is a block of its own.
BLOCK_BYTES = 2 << 20
_FACTOR = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, set for the bytes of the given inclusive ranges."""
    flags = np.zeros(256, bool)
    for first, last in ranges:
        flags[first : last + 1] = True
    return flags


#: Everything but the space and the control characters tab to carriage return.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more entry than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(tables: Iterable[pa.RecordBatch | pa.Table], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator:
    """Cut batches into runs of rows whose texts take at most ``limit`` bytes together, or a single row."""
    for table in tables:
        sizes = pc.fill_null(pc.binary_length(table.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < table.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield table.slice(first, last - first)
            first = last


def result(rows: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """Result columns for a block of documents: their ids, the given ones and the block's ``row``, if it has one."""
    kept = {"row": rows.column("row")} if "row" in rows.schema.names else {}
    return pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), **columns, **kept})


def word_spans(data: np.ndarray, starts: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text (one more entry than texts)."""
    inside = is_word[data]
    joined = np.zeros(len(data) + 1, bool)  # whether the byte before belongs to the same word
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[starts] = False
    first = np.flatnonzero(inside & ~joined[:-1])
    last = np.flatnonzero(inside & ~joined[1:]) + 1
    return first, last, np.searchsorted(first, starts)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _FACTOR, np.uint64), np.full(n, pow(_FACTOR, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` or more powers of the hash factor and of its inverse."""
    return _powers(1 << max(16, int(n).bit_length()))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes so that any part of them can serve as a key."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def span_codes(codes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``codes[first:last]``, equal for equal runs wherever they lie."""
    up, down = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mixed((sums[last] - sums[first]) * down[first])


def rolling_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """The hash that ``span_codes`` gives each run of ``length`` codes, for all places in a row."""
    up, down = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    runs = sums[length:] - sums[:-length]
    runs *= down[: len(runs)]
    return mixed(runs)


def word_codes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    return span_codes(_BYTE_CODES[data], first, last)


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A random 64-bit code for each byte, as input of ``span_codes``."""
    return _BYTE_CODES[data]


def covered(n: int, first: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Flags for the positions below ``n`` that a run starting at ``first`` covers."""
    steps = np.bincount(first, minlength=n + 1) - np.bincount(np.minimum(first + length, n), minlength=n + 1)
    return np.cumsum(steps[:n]) > 0
