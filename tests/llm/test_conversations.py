import hashlib
import random

from strataflow.llm.conversations import SearchTree, gather_turns, prefix_nodes

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(conversations):
    """Every node by looking at all conversations."""
    nodes = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv_id)
    rows = []
    for path, members in nodes.items():
        under = [p for p in nodes if p[: len(path)] == path]
        children = {p for p in under if len(p) == len(path) + 1}
        leaves = [p for p in under if not any(len(q) == len(p) + 1 and q[:-1] == p for q in under)]
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in under if p)
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(path))
        parent = min(nodes[path[:-1]]) if path else None
        rows.append((min(members), len(path), parent, len(members), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_matches_looking_at_every_opening(spark):
    rng = random.Random(6)  # all turns are made up for the test
    rows, want = [], {}
    for conv_id in range(120):
        turns = [(rng.choice(["user", "assistant", ""]), rng.choice(["hi", "hé", ""])) for _ in range(rng.choice([0, 1, 2, 3, 5]))]
        if conv_id % 3 == 0:  # a third of all conversations are the same
            turns = [("user", "hello"), ("assistant", "hello you"), ("user", "bye")]
        if conv_id in (7, 8):
            turns = [("user", f"turn {i}") for i in range(300 + conv_id)]
        want[conv_id] = turns
        rows.append((conv_id, [(r or None, t or None) for r, t in turns] if turns or conv_id % 2 else None, "x", -1))
    rows.append((None, [("user", "no id")], "x", 0))
    schema = "conv_id long, turns array<struct<role:string,text:string>>, codes string, depth int"
    got = prefix_nodes(spark.createDataFrame(rows, schema).repartition(3))
    assert got.columns == COLUMNS
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(want)


def test_search_tree_stays_balanced():
    tree = SearchTree([[i] for i in range(1023)])
    height = [0] * 1024
    for at in range(1023, 0, -1):
        height[at] = 1 + max(height[tree.less[at]] if tree.less[at] else 0, height[tree.more[at]] if tree.more[at] else 0)
    assert height[tree.down[0]] == 10


def test_turns_in_order(spark):
    # made-up turns
    rows = [(1, 2, "user", "c"), (1, 1, "user", "b"), (1, None, None, "a"), (1, 1, "assistant", None), (1, 1, "user", "b"), (None, 1, "user", "z")]
    got = gather_turns(spark.createDataFrame(rows, "conv_id int, turn long, role string, text string")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in got] == [(1, [("", "a"), ("assistant", ""), ("user", "b"), ("user", "b"), ("user", "c")])]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_nodes(gather_turns(empty)).count() == 0
