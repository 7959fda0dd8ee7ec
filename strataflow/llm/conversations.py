"""The prefix trie of conversations: which openings they share, and what sharing them would save.

Every node of the trie is a run of first turns. Conversations are sorted by the codes of their turns and cut into shards of
successive ones. In each shard the codes are numbered, and a ternary search tree takes up the distinct sequences, median
first, so that it stays balanced. One pass over its nodes, from the last to the first, adds up members, leaves and savings.

Openings at a border belong to both neighbours. A shard knows how many turns it shares with the one before and the one
after, so it counts each node, child and leaf exactly once for all shards; the parts of such a node are then simply added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataflow.llm.corpus import stored

#: Ids in one piece of a list that runs over several shards.
PIECE = 8192
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = "path binary, parent binary, conv_id long, parent_conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, its turns in order as (role, text).

    ``rows`` needs ``conv_id``, ``turn``, ``role`` and ``text``. A null turn number comes first, equal numbers are ordered by
    role and text, and a null role or text is empty. Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    said = F.struct("turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    turns = F.transform(F.array_sort(F.collect_list(said)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    known = rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
    return known.agg(turns.alias("turns"))


class SearchTree:
    """A ternary search tree over sequences of numbers. Node 0 is the root; a node's parent always has a smaller number."""

    def __init__(self, sequences: list[list[int]]):
        self.key, self.less, self.more, self.down, self.parent, self.depth = [-1], [0], [0], [0], [-1], [0]
        todo = [(0, len(sequences))]
        self.end = [0] * len(sequences)  # the node at which each sequence ends
        while todo:
            first, last = todo.pop()
            if first < last:
                middle = (first + last) // 2
                self.end[middle] = self.add(sequences[middle])
                todo += [(first, middle), (middle + 1, last)]

    def _new(self, key: int, parent: int) -> int:
        for column, value in ((self.key, key), (self.less, 0), (self.more, 0), (self.down, 0), (self.parent, parent)):
            column.append(value)
        self.depth.append(self.depth[parent] + 1)
        return len(self.key) - 1

    def add(self, sequence: list[int]) -> int:
        node = 0
        for key in sequence:
            at = self.down[node]
            if not at:
                at = self.down[node] = self._new(key, node)
            while self.key[at] != key:
                side = self.less if key < self.key[at] else self.more
                if not side[at]:
                    side[at] = self._new(key, node)
                at = side[at]
            node = at
        return node

    def path(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        nodes = [node]
        while nodes[-1]:
            nodes.append(self.parent[nodes[-1]])
        return nodes[::-1]


def _ids(ids: list[int]) -> bytes:
    return ",".join(map(str, ids)).encode()


class _Shard:
    """The trie of one shard's conversations, which are sorted by their codes and then by their ids."""

    def __init__(self, ids: list[int], codes: list[list[bytes]], sizes: list[list[int]]):
        numbers = {code: i for i, code in enumerate(sorted({c for own in codes for c in own}))}
        self.bytes_of = {c: n for own, sized in zip(codes, sizes, strict=True) for c, n in zip(own, sized, strict=True)}
        self.codes = list(numbers)
        distinct: list[list[int]] = []
        self.members: list[list[int]] = []
        for conv_id, own in zip(ids, codes, strict=True):
            sequence = [numbers[c] for c in own]
            if not distinct or distinct[-1] != sequence:
                distinct.append(sequence)
                self.members.append([])
            self.members[-1].append(conv_id)
        self.tree = SearchTree(distinct)

    def nodes(self, before: int, after: int) -> Iterator[tuple]:
        """Each node with this shard's share of its sums and the ids that end at it.

        ``before`` and ``after`` say how many first turns the neighbouring shards share with this one; -1 means that there is
        no neighbour. A node shared with the shard before is counted there, a leaf shared with the shard after is counted
        there.
        """
        tree = self.tree
        size = len(tree.key)
        opened, closed = [True] * size, [True] * size
        for node in tree.path(tree.end[0]):
            opened[node] = tree.depth[node] > before
        for node in tree.path(tree.end[-1]):
            closed[node] = tree.depth[node] > after
        ends: list[list[int]] = [[] for _ in range(size)]
        for node, members in zip(tree.end, self.members, strict=True):
            ends[node] = members
        count = [len(own) for own in ends]
        least = [min(own, default=None) for own in ends]
        children, leaves, saved = [0] * size, [0] * size, [0] * size
        for node in range(size - 1, -1, -1):
            if closed[node] and not tree.down[node]:
                leaves[node] += 1
            if node:
                text = self.bytes_of[self.codes[tree.key[node]]]
                saved[node] += text * (count[node] - opened[node])
                above = tree.parent[node]
                children[above] += opened[node]
                for column in (count, leaves, saved):
                    column[above] += column[node]
                least[above] = least[node] if least[above] is None else min(least[above], least[node])
        for node in range(size):
            yield node, opened[node] and closed[node], least[node], count[node], children[node], leaves[node], saved[node], ends[node]

    def key(self, node: int) -> bytes:
        """A hash of the node's turns, the same in all shards."""
        return hashlib.md5(b"".join(self.codes[self.tree.key[n]] for n in self.tree.path(node)[1:])).digest()


def _grow(shard: pa.Table) -> pa.Table:
    """A shard's nodes. Those that it shares with others carry a ``path`` and their ids in pieces, each a row of its own."""
    rows = sorted(zip(*(shard.column(c).to_pylist() for c in ("codes", "conv_id", "sizes")), strict=True), key=lambda r: r[:2])
    codes, ids, sizes = map(list, zip(*rows, strict=True))
    grown = _Shard(ids, codes, sizes)
    before, after, number = (shard.column(c)[0].as_py() for c in ("before", "after", "shard"))
    out, keys, least_of, whole_of = [], {}, {}, {}
    for node, whole, least, *sums, ends in grown.nodes(before, after):
        parent = grown.tree.parent[node]
        least_of[node], whole_of[node] = least, whole
        shared_parent = node > 0 and not whole_of[parent]
        for n, shared in ((node, not whole), (parent, shared_parent)):
            if shared and n not in keys:
                keys[n] = grown.key(n)
        row = {
            "path": None if whole else keys[node],
            "parent": keys[parent] if shared_parent else None,
            "conv_id": least,
            "parent_conv_id": None if shared_parent or not node else least_of[parent],
            "depth": grown.tree.depth[node],
            **dict(zip(_SUMS, sums, strict=True)),
        }
        out.append(row | {"ends_sha256": hashlib.sha256(_ids(ends)).hexdigest() if whole else None})
        if not whole:
            pieces = range(0, len(ends), PIECE)
            out += [{"path": keys[node], "shard": number, "piece": i, "ids": _ids(ends[i : i + PIECE])} for i in pieces]
    return pa.Table.from_pylist(out, _GROWN)


_GROWN = pa.schema(
    [("path", pa.binary()), ("parent", pa.binary()), *[(c, pa.int64()) for c in ("conv_id", "parent_conv_id", "depth", *_SUMS)]]
    + [("ends_sha256", pa.string()), ("shard", pa.int32()), ("piece", pa.int64()), ("ids", pa.binary())]
)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each path over its pieces in order; only the running hash is kept in memory."""

    def row(path: bytes, running) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"path": pa.array([path], pa.binary()), "ends_sha256": [running.hexdigest()]})

    path = running = None
    for batch in batches:
        for own, ids in zip(batch.column("path").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if own != path:
                if running:
                    yield row(path, running)
                path, running = own, hashlib.sha256(ids)
            else:
                running.update(b"," + ids)
    if running:
        yield row(path, running)


def _code(turn: Column) -> Column:
    role, text = (F.coalesce(turn[c].cast("string"), F.lit("")) for c in ("role", "text"))
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))


def _shared_turns(a: str, b: str) -> Column:
    """How many first turns two sequences have in common."""
    differ = F.transform(F.arrays_zip(a, b), lambda p: ~p[a].eqNullSafe(p[b]))
    return F.coalesce(F.nullif(F.array_position(differ, True), F.lit(0)) - 1, F.size(a)).cast("int")


def _neighbours(placed: DataFrame) -> DataFrame:
    """For each shard, how many turns its first and last conversations share with the shards beside it; -1 at the ends."""
    edges = placed.groupBy("shard").agg(F.min("codes").alias("first"), F.max("codes").alias("last"))
    order = Window.orderBy("shard")  # one row for each shard
    beside = edges.withColumns({"previous": F.lag("last").over(order), "next": F.lead("first").over(order)})
    before = F.when(F.col("previous").isNull(), -1).otherwise(_shared_turns("previous", "first"))
    after = F.when(F.col("next").isNull(), -1).otherwise(_shared_turns("last", "next"))
    return beside.select("shard", before.alias("before"), after.alias("after"))


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """Every distinct run of first turns, with the conversations that begin with it.

    ``conversations`` needs ``conv_id`` (integer, one row each) and ``turns``, a list of (role, text) as ``gather_turns``
    returns it; other columns are ignored. Returns one row for each node of the trie, from the root with no turns:
    ``conv_id``, the smallest among its members; ``depth``, its number of turns; ``parent_conv_id``, that of the node without
    the last turn (null for the root); ``n_convs``, its members; ``n_children``, the turns that follow it; ``n_leaves``, the
    nodes without children in its subtree, itself included; ``saved_tokens``, the bytes of text in its subtree that need not
    be stored or read again where members share a turn; and ``ends_sha256``, a hash of the ids of the conversations that end
    at it, in ascending order and joined by commas.

    Null turns and conversations without turns end at the root. A null role or text is empty. Rows without a ``conv_id`` are
    left out. An empty table gives an empty result.
    """
    spark = conversations.sparkSession
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    sizes = F.transform(turns, lambda t: F.coalesce(F.octet_length(t["text"]), F.lit(0)))
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.transform(turns, _code).alias("codes"), sizes.alias("sizes"))

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(rows.repartitionByRange(parts, "codes", "conv_id").withColumn("shard", F.spark_partition_id()))
    shards = placed.join(_neighbours(placed), "shard").groupBy("shard")
    grown = stored(shards.applyInArrow(_grow, f"{_NODE}, ends_sha256 string, shard int, piece long, ids binary"))

    nodes = grown.where("ids is null")
    sums = [F.sum(c).alias(c) for c in _SUMS]
    merged = nodes.where("path is not null").groupBy("path", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
    pieces = grown.where("ids is not null").select("path", "shard", "piece", "ids")
    hashed = pieces.repartition("path").sortWithinPartitions("path", "shard", "piece").mapInArrow(_digest, "path binary, ends_sha256 string")
    merged = stored(merged.join(hashed, "path", "left").fillna({"ends_sha256": hashlib.sha256().hexdigest()}))

    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    whole = nodes.where("path is null")
    above = merged.select(F.col("path").alias("parent"), F.col("conv_id").alias("above"))
    under = whole.where("parent is not null").drop("parent_conv_id").unionByName(merged, allowMissingColumns=True)
    under = under.join(above, "parent", "left").withColumn("parent_conv_id", F.col("above"))
    return whole.where("parent is null").select(columns).union(under.select(columns))
