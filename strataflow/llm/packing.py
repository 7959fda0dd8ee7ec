"""Packing of documents into training sequences of several permitted lengths.

Documents are dealt to groups by a hash of their ids, and each group is packed on its own: with thousands of documents in a
group, joining groups would save almost nothing. Within a group the longest pieces go first, each into the fullest open
sequence that still has room. Where none has, a new one opens at the permitted length that costs least for the pieces
that are still to come. At the end every sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow.llm import text as tx
from strataflow.llm.corpus import id_and_text, stored
from strataflow.llm.tokens import PIECE

#: Permitted lengths of a sequence, in tokens.
LENGTHS = (512, 1024, 2048, 4096)
#: Tokens of one group, about.
GROUP_TOKENS = 1 << 22
#: Distinct words whose length a worker remembers.
KNOWN_WORDS = 1 << 19
#: How the vocabulary's texts were split: short endings, letters, digits, signs, white space.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _Waiting:
    """Pieces that still have to be packed, by size. The bits of ``sizes`` say which sizes there are."""

    def __init__(self, sizes: np.ndarray):
        self.counts = np.bincount(sizes, minlength=1).tolist()
        self.sizes = sum(1 << n for n, count in enumerate(self.counts) if n and count)

    def take(self, size: int) -> None:
        self.counts[size] -= 1
        if size and not self.counts[size]:
            self.sizes ^= 1 << size

    def unfilled(self, room: int) -> int:
        """What stays free of ``room`` if the longest pieces that fit go in first."""
        sizes = self.sizes
        while room and (sizes := sizes & ((2 << room) - 1)):
            size = sizes.bit_length() - 1
            room -= size * min(self.counts[size], room // size)
            sizes ^= 1 << size
        return room


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence of each piece, its first token in it, and the length of each sequence.

    No piece may be longer than the greatest length. Pieces without tokens take no room.
    """
    lengths = sorted(lengths)
    sizes = np.asarray(sizes, np.int64)
    waiting = _Waiting(sizes)
    bins, starts = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    used: list[int] = []
    by_room: dict[int, list[int]] = {}  # open sequences by the room they have left
    rooms: list[int] = []  # its keys in order
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        waiting.take(size)
        at = bisect_left(rooms, size)
        if at == len(rooms):
            room = _cheapest(size, lengths, waiting)
            number = len(used)
            used.append(0)
        else:
            room = rooms[at]
            number = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
        bins[piece], starts[piece] = number, used[number]
        used[number] += size
        if room > size or not size:
            left = room - size
            if left not in by_room:
                by_room[left] = []
                rooms.insert(bisect_left(rooms, left), left)
            by_room[left].append(number)
    final = np.array(lengths)[np.searchsorted(lengths, used)] if used else np.zeros(0, np.int64)
    return bins, starts, final


def _cheapest(size: int, lengths: list[int], waiting: _Waiting) -> int:
    """The permitted length that would be padded least, for its length, by this piece and those that could join it."""
    fitting = [n for n in lengths if n >= size]
    wasted = [waiting.unfilled(n - size) / n for n in fitting]
    return fitting[int(np.argmin(wasted))]


class _Lengths(dict):
    """The number of tokens of each word, worked out when it is first met."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encode = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=table, special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        self[word] = n = len(self.encode(word))
        return n


@lru_cache(maxsize=1)
def _lengths(ranks: bytes) -> _Lengths:
    return _Lengths(ranks)


def _count_tokens(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _lengths(ranks.value).__getitem__
        for rows in tx.blocks(batches):
            counts = [sum(map(known, PIECE.findall(t or ""))) + 1 for t in rows.column("text").to_pylist()]
            yield tx.result(rows, n_tokens=pa.array(counts, pa.int64()))

    return run


def token_counts(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each whole text, its end mark included; a null or empty text has the mark only.

    ``ranks`` is the file of a byte-level vocabulary as tiktoken reads it; by default the one in TOKENIZER_DIR. Strings of
    special tokens count as ordinary text.
    """
    with open(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    return id_and_text(docs).mapInArrow(_count_tokens(shared), "doc_id long, n_tokens long")


def _pieces(sizes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents at ``longest`` tokens: the document, number and size of each piece."""
    counts = np.maximum(1, -(-sizes // longest))
    doc = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    return doc, number, np.minimum(sizes[doc] - number * longest, longest)


def _pack_group(lengths: Sequence[int]):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("n_tokens", "ascending")])
        doc, number, sizes = _pieces(group.column("n_tokens").to_numpy(), max(lengths))
        bins, starts, final = pack(sizes, lengths)
        return pa.table(
            {
                "doc_id": group.column("doc_id").take(pa.array(doc)),
                "piece": pa.array(number, pa.int64()),
                "n_tokens": pa.array(sizes, pa.int64()),
                "pack_group": pa.array(np.full(len(doc), group.column("pack_group")[0].as_py()), pa.int64()),
                "sequence": pa.array(bins, pa.int64()),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array(final[bins], pa.int64()),
            }
        )

    return run


def pack_documents(counts: DataFrame, lengths: Sequence[int] = LENGTHS, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Place every document in training sequences of the permitted ``lengths``.

    ``counts`` needs ``doc_id`` and ``n_tokens``; other columns are ignored. A document longer than the greatest length is
    cut into pieces of that length and a rest. Returns one row per piece: ``doc_id``, ``piece`` (its number within the
    document), ``n_tokens``, the sequence it lies in (``pack_group`` and ``sequence``), its ``start`` there, and the
    ``length`` of that sequence.

    Null or negative counts are taken as 0 and such a document takes no room. Rows that share an id are packed as separate
    documents. An empty table gives an empty result.
    """
    lengths = sorted(set(lengths))
    size = F.greatest(F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)), F.lit(0)).alias("n_tokens")
    rows = stored(counts.select(F.col("doc_id").cast("long").alias("doc_id"), size))
    groups = (rows.agg(F.sum("n_tokens")).first()[0] or 0) // group_tokens + 1
    dealt = rows.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(groups)))
    schema = "doc_id long, piece long, n_tokens long, pack_group long, sequence long, start long, length long"
    return dealt.groupBy("pack_group").applyInArrow(_pack_group(lengths), schema)
