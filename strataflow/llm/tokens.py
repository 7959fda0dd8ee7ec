"""Encoding of whole texts with a ready-made tokenizer, and sequences of token ids in Arrow files.

A file holds record batches of equal-length sequences: ``ids`` and ``mask`` are fixed-size lists, so the position of any
token is a matter of arithmetic and reading it from a memory-mapped file copies nothing. Texts run on from one sequence
into the next; only a file's last sequence is padded. A second file beside it lists the documents and their lengths.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strataflow.llm import text as tx
from strataflow.llm.corpus import id_and_text, in_parts, stored

#: Sequences in a record batch.
BATCH_ROWS = 128
#: Distinct words whose ids a worker remembers.
KNOWN_WORDS = 3 << 19
#: Unicode white space. A byte-level tokenizer never joins characters across these borders.
_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Ids of texts as raw bytes, with the ids of frequent words remembered.

    Words are encoded on their own only for byte-level tokenizers, which cut at white space, and only in texts without
    special tokens; all other texts are encoded whole. Either way the ids are those of the whole text.
    """

    def __init__(self, source: str):
        self.tokenizer = Tokenizer.from_str(source)
        parts = json.loads(source)
        split = parts.get("pre_tokenizer") or {}
        plain = not parts.get("normalizer") and split.get("type") == "ByteLevel" and split.get("use_regex", True)
        self.by_word = plain and not split.get("add_prefix_space")
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self.kind.char, e.ids).tobytes() for e in encoded]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        apart = [self.by_word and not any(s in text for s in self.special) for text in texts]
        pieces = [PIECE.findall(text) if cut else [] for text, cut in zip(texts, apart, strict=True)]
        new = list(set().union(*pieces).difference(self.known))
        self.known.update(zip(new, self._ids(new), strict=True))
        known = self.known.__getitem__
        whole = iter(self._ids([text for text, cut in zip(texts, apart, strict=True) if not cut]))
        return [b"".join(map(known, own)) if cut else next(whole) for own, cut in zip(pieces, apart, strict=True)]


@lru_cache(maxsize=1)
def encoder(source: str) -> Encoder:
    """The worker's encoder for a tokenizer given as JSON."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task for each core
    return Encoder(source)


def read_tokenizer(path: str | None) -> str:
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return file.read()


def store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    scheme, found, rest = path.partition("://")
    if not found or scheme == "file":
        return fs.LocalFileSystem(), rest if found else path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class _Writer:
    """One file of sequences and its list of documents."""

    def __init__(self, folder: str, part: int, length: int, kind: np.dtype):
        self.name = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}"
        self.part, self.length, self.kind = part, length, kind
        files, path = store(self.name)
        ids = pa.list_(pa.from_numpy_dtype(kind), length)
        self.schema = pa.schema([("ids", ids), ("mask", pa.list_(pa.bool_(), length))])
        self.out = files.open_output_stream(f"{path}.arrow")
        self.index = files.open_output_stream(f"{path}.docs.arrow")
        self.file = pa.ipc.new_file(self.out, self.schema)
        self.waiting, self.size, self.total = [], 0, 0
        self.docs: list[tuple[int | None, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((doc_id, len(ids) // self.kind.itemsize))
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= BATCH_ROWS * self.length * self.kind.itemsize:
            self._flush(whole=True)

    def _flush(self, whole: bool) -> None:
        ids = np.frombuffer(b"".join(self.waiting), self.kind)
        full = BATCH_ROWS * self.length
        used = len(ids) // full * full if whole else len(ids)
        for a in range(0, used, full):
            self._batch(ids[a : min(a + full, used)])
        self.total += used
        self.waiting = [ids[used:].tobytes()]
        self.size = len(self.waiting[0])

    def _batch(self, ids: np.ndarray) -> None:
        mask = np.zeros(-(-len(ids) // self.length) * self.length, bool)
        mask[: len(ids)] = True
        padded = np.zeros(len(mask), self.kind)
        padded[: len(ids)] = ids
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, mask)]
        self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> dict:
        self._flush(whole=False)
        self.file.close()
        self.out.close()
        doc_ids, sizes = zip(*self.docs, strict=True)
        table = pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": pa.array(sizes, pa.int64())})
        with pa.ipc.new_file(self.index, table.schema) as index:
            index.write_table(table)
        self.index.close()
        return {"part": self.part, "file": self.name, "n_tokens": self.total, "n_docs": len(self.docs)}


def _write(source, folder: str, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(source.value)
        end = np.array([end_id], coder.kind).tobytes()
        writer, done = None, []
        for rows in tx.blocks(batches):
            texts = [t or "" for t in rows.column("text").to_pylist()]
            for part, doc_id, ids in zip(rows.column("part").to_pylist(), rows.column("doc_id").to_pylist(), coder.encode(texts), strict=True):
                if writer is None or writer.part != part:
                    done += [writer.close()] if writer else []
                    writer = _Writer(folder, part, length, coder.kind)
                writer.add(doc_id, ids + end)
        done += [writer.close()] if writer else []
        if done:
            yield pa.RecordBatch.from_pylist(done, pa.schema(_FILES))

    return run


_FILES = [("part", pa.int32()), ("file", pa.string()), ("n_tokens", pa.int64()), ("n_docs", pa.int64())]


def write_sequences(
    docs: DataFrame, folder: str, length: int = 2048, tokenizer: str | None = None, end_id: int = 0
) -> DataFrame:
    """Write the token ids of all texts, in the order of their ids, as Arrow files of equal-length sequences.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. ``end_id`` follows every document.
    ``folder`` is a path or URI that all executors reach. Returns the list of files: ``part`` (their order), ``file``
    (without its endings ``.arrow`` and ``.docs.arrow``), ``n_tokens`` and ``n_docs``. Files of attempts that failed are
    not listed.

    A null text is encoded as an empty one, so it is an end id only. Null ids come first; rows that share an id are
    ordered by text. An empty table gives an empty list.
    """
    spark = docs.sparkSession
    source = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    files, path = store(folder)
    files.create_dir(path, recursive=True)
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = id_and_text(docs)
    ordered = in_parts(rows, count).repartition(count, "part").sortWithinPartitions("part", "doc_id", "text")
    return stored(ordered.mapInArrow(_write(source, folder, length, end_id), "part int, file string, n_tokens long, n_docs long"))


class TokenFile:
    """Random access to the tokens of one file; a local file is mapped, not read."""

    def __init__(self, name: str):
        files, path = store(name)
        local = isinstance(files, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(f"{path}.arrow") if local else files.open_input_file(f"{path}.arrow"))
        with files.open_input_file(f"{path}.docs.arrow") as index:
            self.docs = pa.ipc.open_file(index).read_all()
        self.length = self.reader.schema.field("ids").type.list_size
        self.last: tuple[int, np.ndarray] = (-1, np.zeros(0))

    def _batch(self, i: int) -> np.ndarray:
        if self.last[0] != i:
            self.last = i, self.reader.get_batch(i).column("ids").flatten().to_numpy()
        return self.last[1]

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``, counted from the start of the file."""
        size, parts = BATCH_ROWS * self.length, []
        while start < stop:
            batch, at = divmod(start, size)
            parts.append(self._batch(batch)[at : at + stop - start])
            start += len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate([np.zeros(0, np.uint16), *parts])


def _read(offsets: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            file = TokenFile(row["file"])
            for docs in file.docs.to_batches(max_chunksize=10_000):
                sizes = docs.column("n_tokens").to_numpy()
                starts = row["at"] + np.cumsum(sizes) - sizes
                row["at"] += int(sizes.sum())
                sums = [zlib.crc32(file.tokens(a, a + n).astype("<u4").tobytes()) for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
                columns = [docs.column("doc_id"), pa.array(starts + offsets[row["part"]]), pa.array(sizes), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return run


def read_documents(files: DataFrame) -> DataFrame:
    """Read written files back: per document its id, ``start`` among all tokens, ``n_tokens`` and ``ids_crc32``.

    ``files`` is the list that ``write_sequences`` returned. The checksum is taken over the ids as little-endian unsigned
    32-bit integers, whatever width the files use.
    """
    offsets, total = {}, 0
    for row in files.select("part", "n_tokens").orderBy("part").collect():  # one row for each file
        offsets[row.part] = total
        total += row.n_tokens
    listed = files.withColumn("at", F.lit(0).cast("long")).repartition(max(1, len(offsets)), "part")
    return listed.mapInArrow(_read(offsets), "doc_id long, start long, n_tokens long, ids_crc32 long")
